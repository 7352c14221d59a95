"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept as a Parquet table in the shared work folder, so a
lost executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm.exact_dedup import drop_exact_copies
from tradeloom.llm.mixing import sample_to_mix
from tradeloom.llm.packing import pack_documents
from tradeloom.llm.quality import drop_poor_documents
from tradeloom.llm.simhash_dedup import drop_near_copies
from tradeloom.llm.storage import stored
from tradeloom.llm.tokens import read_vocabulary
from tradeloom.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, learned from the table of labels."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources, languages and topics to the shares of the training mix."""
    return sample_to_mix(docs, read_vocabulary())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of the documents into sequences for training."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_exact_copy),
    ("SimHash near-dedup", keep_one_near_copy),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
