"""What each document filter removes, in every order in which the filters can be applied.

A state is the set of filters already applied, an edge the next filter. What an edge removes doesn't
depend on how its state was reached, so the edges are counted once and every order is read from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.storage import stored, whole_text
from tradeloom.session import read_table

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANKS = " \t\n\x0b\x0c\r"


def order_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every edge as (state, filter, number of orders through it); states are bit sets.

    The orders reaching a state are counted forwards from the empty set, those leaving it
    backwards from the full one; their product over an edge is the number of orders that use it.
    """
    full = (1 << filters) - 1
    absent = [[f for f in range(filters) if not state >> f & 1] for state in range(full + 1)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for f in absent[state]:
            reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << f] for f in absent[state])
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s in range(full + 1) for f in absent[s]]


def audit_filter_orders(
    docs: DataFrame, failures: Mapping[str, Column], outcomes: Mapping[str, Column], part: Column | None = None
) -> DataFrame:
    """Count what every step of every order of the filters keeps and removes.

    ``failures`` maps a one-letter name to a condition that holds where a document fails that
    filter; ``outcomes`` maps a column name to a condition on removed documents worth counting. NULL
    conditions don't hold. Returns one row per ``part``, ``filter_order`` and ``step`` (from 1) with
    ``kept``, ``removed``, ``redundant`` (failing, but gone before), ``unique_fails`` (failing this filter
    only), the outcomes among the removed, and ``shapley`` (removed by this filter, summed over all
    orders). Without documents there are no parts and no rows. Repeated rows count each. The orders
    grow with the factorial of the number of filters, so that six or seven are practical.
    """
    names = list(failures)
    masks = (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values()))
    counts = docs.groupBy(
        (F.lit("") if part is None else part).alias("part"), sum(masks, F.lit(0)).alias("failed")
    ).agg(F.count(F.lit(1)).alias("n"), *(F.count_if(c).alias(name) for name, c in outcomes.items()))

    edges = F.array(*(F.struct(F.lit(s), F.lit(1 << f), F.lit(orders)) for s, f, orders in order_edges(len(names))))
    reached = counts.select("*", F.inline(edges).alias("state", "filter", "orders"))
    bit = F.col("filter")
    fails = F.col("failed").bitwiseAND(bit) != 0
    present = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(condition: Column, column: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    steps = reached.groupBy("part", "state", "filter", "orders").agg(
        total(present & ~fails).alias("kept"),
        total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"),
        *(total(present & fails, name).alias(name) for name in outcomes),
    )
    of_filter = Window.partitionBy("part", "filter")  # one row per state
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(of_filter))

    rows = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, state, 1 << f))
            state |= 1 << f
    orders = docs.sparkSession.createDataFrame(rows, "filter_order string, step int, state int, filter int")
    return steps.join(F.broadcast(orders), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *outcomes, "shapley"
    )


def text_failures(text: str) -> dict[str, Column]:
    """Failure conditions on a whole text column (NULL: empty): A, under 200 words; B, under half of
    the words distinct; C, over 2% capital letters; D, a symbol of code or markup."""
    whole = whole_text(text)
    trimmed = F.btrim(whole, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    n_words = F.size(words)
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n_words,
        "C": 100 * F.regexp_count(whole, F.lit("[A-Z]")) > 2 * F.length(whole),
        "D": whole.rlike(r"[#$%&*|]"),
    }


def with_repeats(docs: DataFrame, id_col: str, digest: list[str], out: str) -> DataFrame:
    """Add whether a row's ``digest`` columns also occur with a smaller id.

    The smallest id of each digest is joined back on digest and id together, so that the rows of a
    large group of copies spread over the tasks. A NULL id counts as larger than any other.
    """
    first = docs.groupBy(*digest).agg(F.min(id_col).alias("_first"))
    first = first.select(*(F.col(c).alias(f"_{c}") for c in digest), "_first")
    same = [F.col(c) == F.col(f"_{c}") for c in digest]
    joined = docs.join(first, [*same, F.col(id_col).eqNullSafe(F.col("_first"))], "left")
    return joined.withColumn(out, F.col(f"_{digest[0]}").isNull()).drop("_first", *(f"_{c}" for c in digest))


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per source, in all 120 orders, and which labels that costs.

    Filters A to D judge a text by itself (see ``text_failures``); E drops texts that a smaller id has.
    """
    docs = read_table(spark, tables_dir, "documents")
    text = whole_text("text")
    judged = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            F.sha2(text, 256).alias("digest"),
            *(failed.alias(name) for name, failed in text_failures("text").items()),
        ),
        "judged-documents",
    )
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = with_repeats(judged, "doc_id", ["digest"], "E").join(labels, "doc_id", "left")
    return audit_filter_orders(
        rows,
        {name: F.col(name) for name in "ABCDE"},
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
        F.col("part"),
    )
