"""Secrets in texts, found by fixed patterns and by Markov models of characters.

Everything here is a Spark column expression or a DataFrame operation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import unused_name, whole_text
from tradeloom.session import read_table

#: Kind, pattern, group that holds the secret, and its least length. Kinds are listed in output order.
PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}+", 0, 24),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]

#: Strings that the character models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = ascii_letters + digits + "+/_=-"
_WIDTH = len(ALPHABET) + 1  # 0 stands for any other character

#: Strings whose characters show what ordinary identifiers look like; shorter ones than candidates, as there are more.
SAMPLE = "[A-Za-z0-9+/_=-]{10,}+"

#: Weight of equally likely characters in the model of random strings. The secrets of a corpus may all be of one
#: kind, such as hex digits, and the model must know others too.
UNIFORM = 0.5

#: How many sightings of a character outweigh the frequencies of single characters.
PRIOR = 20

#: Mean log-likelihood ratio per character from which a string counts as random.
RANDOM_FROM = 0.5


#: Lists grow in blocks of this many items: appending copies a list, so one long list would take time with its square.
BLOCK = 256

SPANS = "array<struct<start:int,kind:int,end:int,held:string>>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _fold(items: Column, step: Callable[[Column, Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Spans gathered from ``items`` in order.

    ``step`` takes the place reached so far (first 0) and an item, and gives the next place, a span
    and whether to keep it.
    """
    none = F.array().cast(SPANS)

    def add(state: Column, item: Column) -> Column:
        at, span, keep = step(state["at"], item)
        spans = F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0))
        return F.array_append(done, F.aggregate(block, F.struct(at.alias("at"), none.alias("spans")), add))

    def blocks(all_: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(all_, start, F.lit(BLOCK)))

    done = F.aggregate(_bind(items, blocks), F.array().cast(f"array<struct<at:int,spans:{SPANS}>>"), add_block)
    return F.flatten(F.transform(done, lambda block: block["spans"]))


def _spans(text: Column, kind: str, pattern: str, group: int, accept: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` is accepted.

    Matches and the texts between them alternate, so the running total of their lengths gives
    the places in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches).alias("held"),
    )

    def step(at: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = at + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))  # nothing follows the last gap
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), piece["held"].alias("held")
        )
        return end, span, piece["held"].isNotNull() & accept(piece["held"])

    return F.when(text.rlike(pattern), _fold(pieces, step)).otherwise(F.array().cast(SPANS))


def _with_separate(base: Column, added: Column) -> Column:
    """``base`` and those spans of ``added`` that overlap none of it, by start. Spans in ``added`` don't overlap."""

    def with_next(spans: Column) -> Column:
        return F.arrays_zip(spans.alias("span"), F.slice(spans, F.lit(2), F.greatest(F.size(spans), F.lit(1))).alias("next"))

    def step(covered: Column, item: Column) -> tuple[Column, Column, Column]:
        span = item["span"]
        is_base = span["kind"] != KINDS.index("random")
        free = (span["start"] >= covered) & F.coalesce(item["next"]["start"] >= span["end"], F.lit(True))
        return F.when(is_base, F.greatest(covered, span["end"])).otherwise(covered), span, is_base | free

    return F.when(F.size(added) > 0, _fold(_bind(F.array_sort(F.concat(base, added)), with_next), step)).otherwise(base)


def _base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then in the order of the kinds."""
    found = [
        _spans(text, kind, pattern, group, lambda held, least=least: F.length(held) >= least)
        for kind, pattern, group, least in PATTERNS
    ]
    return F.array_sort(F.concat(*found))


def _pair_codes(string: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    codes = F.transform(F.split(string, ""), lambda character: F.instr(F.lit(ALPHABET), character))
    pairs = F.sequence(F.lit(1), F.length(string) - 1)
    return _bind(codes, lambda code: F.transform(pairs, lambda i: F.get(code, i - 1) * _WIDTH + F.get(code, i)))


def train_character_model(texts: DataFrame, text_col: str = "text") -> list[float]:
    """Log-likelihood ratios of character pairs, random strings against ordinary identifiers.

    The fixed patterns label the samples: what they find are random strings, and all other longer
    strings are ordinary. Both models give the chance of a character after another. Rare pairs
    lean on how frequent the second character is alone; without samples a model is uniform. The
    result has one value per pair of the alphabet, whatever the input size.
    """
    text = whole_text(text_col)
    rest = text
    for _, pattern, *_ in PATTERNS:
        rest = F.regexp_replace(rest, pattern, " ")
    samples = texts.select(
        F.filter(F.transform(_base_spans(text), lambda span: span["held"]), lambda s: F.length(s) >= 16).alias("random"),
        F.regexp_extract_all(rest, F.lit(SAMPLE), F.lit(0)).alias("ordinary"),
    )
    labelled = samples.select(F.explode(F.create_map(F.lit(True), "random", F.lit(False), "ordinary")))
    pairs = labelled.select(F.col("key").alias("random"), F.explode("value").alias("string")).select(
        "random", F.explode(_pair_codes(F.col("string"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair] = n
    before = {kind: Counter() for kind in counts}
    after = {kind: Counter() for kind in counts}
    for kind, seen in counts.items():
        for pair, n in seen.items():
            before[kind][pair // _WIDTH] += n
            after[kind][pair % _WIDTH] += n

    def log_chance(kind: bool, pair: int) -> float:
        alone = (after[kind][pair % _WIDTH] + 1) / (totals[kind] + _WIDTH)
        learned = (counts[kind][pair] + PRIOR * alone) / (before[kind][pair // _WIDTH] + PRIOR)
        return math.log(UNIFORM / _WIDTH + (1 - UNIFORM) * learned if kind else learned)

    totals = {kind: seen.total() for kind, seen in after.items()}
    return [log_chance(True, pair) - log_chance(False, pair) for pair in range(_WIDTH * _WIDTH)]


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text") -> DataFrame:
    """Add ``secret_spans`` to every row: start, kind, end and the secret, by start.

    Kinds are numbered as in ``KINDS``. Beside the spans of the fixed patterns there is one for
    each long string that the character models find random and that overlaps none of those.
    Places count code points, ends are exclusive. NULL and empty texts have no spans.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def is_random(string: Column) -> Column:
        total = F.aggregate(_pair_codes(string), F.lit(0.0), lambda sum_, pair: sum_ + F.get(ratios, pair))
        return total >= RANDOM_FROM * (F.length(string) - 1)

    base, added = unused_name(docs, "base_spans"), unused_name(docs, "added_spans")
    text = whole_text(text_col)
    found = docs.withColumns({base: _base_spans(text), added: _spans(text, "random", CANDIDATE, 0, is_random)})
    return found.withColumn("secret_spans", _with_separate(F.col(base), F.col(added))).drop(base, added)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_character_model(docs)).select("doc_id", "secret_spans")

    def of_kind(number: int) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == number)).cast("long")

    random = KINDS.index("random")
    return found.select(
        "doc_id",
        *(of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(_listed(F.filter("secret_spans", lambda s: s["kind"] != random)), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"),
    )
