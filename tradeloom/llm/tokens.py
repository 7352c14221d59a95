"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.storage import whole_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the vocabulary's texts are split into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The one special token; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"

def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file's content (a few hundred KB), read once and sent with the tasks.

    ``path`` defaults to the byte-level BPE ranks in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb") as file:
        return file.read()


def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a whole text to its ids; texts are never cut or normalised."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def count_tokens(
    docs: DataFrame, vocabulary: bytes, text_col: str = "text", count_col: str = "n_tokens"
) -> DataFrame:
    """Replace the text column of ``docs`` by the number of tokens of the whole text.

    NULL and empty texts have 0 tokens; all other columns pass through unchanged.
    """
    kept = [c for c in docs.columns if c not in (text_col, count_col)]
    frame = docs.select(*(F.col(f"`{c}`") for c in kept), whole_text(text_col).alias(count_col))
    schema = frame.drop(count_col).schema.add(count_col, "long")
    return frame.mapInArrow(_counter(vocabulary, count_col), schema)


def _counter(vocabulary: bytes, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index(column)
            counts = [len(encode(text.as_py())) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(counts, pa.int64())], names=[*batch.schema.names[:at], column]
            )

    return count
