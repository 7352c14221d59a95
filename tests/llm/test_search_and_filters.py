"""Ranked text search, shared lines and filter orders against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from tradeloom.llm.filter_audit import document_filter_orders, order_edges
from tradeloom.llm.lexical_search import search_texts
from tradeloom.llm.line_dedup import LineRuns, documents_without_shared_lines, drop_shared_lines

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLANKS = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ranked(docs, items, k):
    """Every document scored for every item, one by one."""
    counts = [(i, Counter(TERM.findall(lower(t or "")))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, n_docs = sum(c.total() for _, c in counts), len(counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(TERM.findall(lower(text or ""))) if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ß12", "A", "a"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 400])))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(200)] + [(5000, None), (5001, "--"), (5002, "w1 " * 400_000), (None, "w1 w2")]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(90)] + [(90, None), (91, "unknown"), (92, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("query", F.lit(1)).repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = ranked(docs, items, 10)
    for block_terms in (200_000, 300):  # one block of queries, and several
        got = search_texts(frame, queries, block_terms=block_terms)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == expected
    assert search_texts(frame.limit(0), queries).count() == search_texts(frame, queries.limit(0)).count() == 0


def without_shared_lines(docs, min_length=40, min_documents=5):
    def key(line):
        return lower(line.strip(BLANKS))

    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        rows.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(rows)


def test_shared_lines_stay_in_the_last_document(spark, tmp_path):
    rng = random.Random(5)
    pool = [f"Line {i} " + "é" * rng.choice([20, 31, 32, 33, 60]) for i in range(60)]
    docs = [(i, "\n".join(rng.choice(["", "\t ", " \r"]) + rng.choice([str.lower, str])(rng.choice(pool)) + rng.choice(["", " "])
                          for _ in range(rng.choice([0, 1, 3, 30])))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (203, (pool[0] + "\n") * 3000), (204, "x" * 300_000)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    got = documents_without_shared_lines(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == without_shared_lines(docs)
    assert sum(r[2] for r in without_shared_lines(docs)) > 400


def test_shared_lines_of_odd_rows(spark):
    line = "a line that is long enough to count as one of those"
    rows = spark.createDataFrame([(None, line), (1, line), (1, line), (2, "short")], "batch int, row_number string")
    kept = drop_shared_lines(rows, "batch", "row_number", min_documents=2).orderBy("batch", "n_dropped").collect()
    assert [(r.batch, r.n_dropped, r.kept_text) for r in kept] == [(None, 1, ""), (1, 0, line), (1, 1, ""), (2, 0, "short")]
    assert drop_shared_lines(rows.limit(0), "batch", "row_number").count() == 0


def test_runs_are_compacted_and_hold_each_line_once(spark):
    runs = LineRuns(spark, fan_in=2)
    for batch in range(5):
        keys = spark.range(batch * 10, batch * 10 + 30).selectExpr("id AS key_1", "-id AS key_2", f"{batch} AS holder")
        runs.add(keys)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = {r.key_1: r.holder for r in runs.lines().collect()}
    assert runs.lines().count() == len(held) == 70
    assert held[5] == 0 and held[29] == 0 and held[30] == 1 and held[69] == 4


def filter_failures(docs):
    first = {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, part or "", "".join(name for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != i,
        }.items() if fails)


def test_filter_orders_equal_applying_each_order(spark, tmp_path):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for i in range(150):
        text = " ".join(rng.choices(words[: rng.choice([20, 400])], k=rng.choice([0, 150, 250])))
        text += rng.choice(["", "", " #"]) + rng.choice(["", "ABC" * 20])
        docs.append((i, rng.choice([text, docs[rng.randrange(i)][1]]) if i else None, rng.choice(["s", "t", None, ""])))
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    judged = list(filter_failures(docs))
    expected, shapley = {}, Counter()
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = {(i, fails) for i, p, fails in judged if p == part}
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in d[1]}
                redundant = sum(name in fails for _, p, fails in judged if p == part) - len(gone)
                left -= gone
                shapley[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), redundant, sum(f == name for _, p, f in judged if p == part),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone))
    got = document_filter_orders(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"]
    rows = got.collect()
    assert len(rows) == len(expected) == 3 * 600
    for r in rows:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_every_order_passes_each_filter_once():
    edges = order_edges(4)
    assert len(edges) == 4 * 2**3
    for f in range(4):
        assert sum(orders for _, g, orders in edges if g == f) == math.factorial(4)
