"""Token counts, packing, page text and vector search on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeloom.llm import packing
from tradeloom.llm.html_text import extract_main_text, main_text
from tradeloom.llm.token_rollup import TokenRollup
from tradeloom.llm.tokens import count_tokens, encoder, read_vocabulary
from tradeloom.llm.vector_search import nearest_embeddings, top_inner_products
from tradeloom.session import scratch_path

TEXTS = ["", "  ", "one two\n\n three", "it's 12½ 一二 é😀", "x<|endoftext|> y", "a  b\t", "word " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_library(tokenizer):
    encode = encoder(read_vocabulary())
    for text in TEXTS:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(spark, tokenizer):
    texts = [*TEXTS, None, *("few words " * n for n in range(1, 60))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    pieces = packing.pack_documents(docs.repartition(2), read_vocabulary(), capacity=256, group_size=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 256
    assert len(by_sequence) * 256 - sum(p.length for p in pieces) < 256 * 8
    assert packing.pack_documents(docs.limit(0), read_vocabulary()).count() == 0


def test_differencing_balances_windows():
    lengths = [random.Random(i).randint(1, 2047) for i in range(500)]
    windows = packing.balanced_windows(lengths, 40)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(500)) and max(sums) - min(sums) < 60
    whole = packing.pack_whole(lengths, 2048)
    assert sorted(i for w in whole for i in w) == list(range(500))
    assert max(sum(lengths[i] for i in w) for w in whole) <= 2048
    assert packing.pack_whole([], 10) == [] and packing.pack_cutting([], 10) == []


def test_token_totals_follow_changes_once(spark):
    docs = spark.createDataFrame(
        [(1, "a", "en", "one two"), (2, "a", "en", None), (3, None, "de", "drei"), (3, None, "de", "drei")],
        "doc_id long, source string, lang string, text string",
    )
    counts = count_tokens(docs, read_vocabulary()).withColumn("tokenizer", F.lit("v1"))
    assert counts.columns == ["doc_id", "source", "lang", "n_tokens", "tokenizer"]
    none, n = F.lit(None).cast("long"), F.col("n_tokens")
    path = scratch_path(spark, "t-rollup")
    rollup = TokenRollup(spark, path)
    assert rollup.totals().count() == 0
    load = counts.withColumns({"tokens": n, "old_tokens": none})
    assert rollup.apply("load", load) and not rollup.apply("load", load)
    n_drei = count_tokens(docs.where("doc_id = 3").limit(1), read_vocabulary()).first().n_tokens

    def totals() -> dict:
        return {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}

    assert totals() == {("a", "en"): (2, 2), (None, "de"): (2, 2 * n_drei)}
    rollup.apply("revise", counts.where("doc_id = 1").withColumns({"tokens": n + 5, "old_tokens": n}))
    rollup.apply("delete", counts.where("doc_id = 3").withColumns({"tokens": none, "old_tokens": n}))
    assert totals() == {("a", "en"): (2, 7)}
    # The sums of a batch that never completed
    lost = spark.read.parquet(f"{path}/deltas").limit(1).withColumns({"batch": F.lit("lost"), "attempt": F.lit("x")})
    lost.write.mode("append").parquet(f"{path}/deltas")
    assert totals() == {("a", "en"): (2, 7)}


ARTICLE = "<h1>A &amp; B</h1><p>First   paragraph&nbsp;of the <b>story</b>.<p>Second one, with <a href=x>a link</a> in it."


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><a href=1>Home</a></nav><div class=ad>Buy</div><article>{ARTICLE}</article><footer>Us</footer>",
        f"<title>T</title><header><h1>Site</h1></header><div id=x>{ARTICLE}</div><section id=comments><p>Great!</section>",
        f"<script>var t='</p>';</script><main>{ARTICLE}<aside>See also</aside><form>Name<input></form></main>",
        f"<div class='cookie-notice'>We use cookies</div><article>{ARTICLE}<div hidden>no</div><!-- ad -->",
    ],
)
def test_main_text_of_pages(page):
    expected = "A & B\nFirst paragraph of the story.\nSecond one, with a link in it."
    assert main_text(f"<!DOCTYPE html><html><body>{page}</body></html>") == expected


PROSE = "".join(f"<p>Sentence {i} of a paragraph that tells the reader about the matter at hand in plain words." for i in range(6))
LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Other story {i}</a>" for i in range(8)) + "</ul>"


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "content-sidebar-wrap", "sidebar"])
def test_wrappers_named_after_a_sidebar_keep_the_article(name):
    page = f"<div class='{name}'><article>{PROSE}</article><div class=sidebar>{LINKS}</div></div>"
    assert main_text(page) == main_text(f"<article>{PROSE}</article>") != ""


@pytest.mark.parametrize("name", ["related-work", "search"])
def test_sections_named_after_their_heading_stay(name):
    section = f"<section id={name}><h2>Head</h2><p>Earlier systems looked at single machines only.</section>"
    page = f"<article><section id=intro>{PROSE}</section>{section}<div class=related>{LINKS}</div></article>"
    assert main_text(page).endswith("plain words.\nHead\nEarlier systems looked at single machines only.")


@pytest.mark.parametrize("inside", [
    "<div class=comments><p>I totally disagree with all that this writer has to say about it.</div>",
    "<div class='ad'><p>Buy the best shoes in the whole wide world today, at half the price.</div>",
    "<section class=newsletter><p>Leave your address and never miss one of our stories again.</section>",
    "<section id=comments><article class=comment><p>A long answer to the story, " + "with many words " * 90 + "</article></section>",
])
@pytest.mark.parametrize("tag", ["article", "main"])
def test_comments_and_adverts_inside_the_article_go(tag, inside):
    expected = main_text(f"<article>{PROSE}</article>")
    assert main_text(f"<{tag}>{PROSE}{inside}</{tag}>") == main_text(f"<{tag}>{inside}{PROSE}</{tag}>") == expected


def test_deeply_nested_pages_take_linear_time():
    for page in ("<span>" * 100_000 + "<p>deep</p>" * 1000, "<div><span>" * 50_000 + "deep"):
        start = time.perf_counter()
        assert "deep" in main_text(page) and time.perf_counter() - start < 20


def test_dense_articles_beside_the_core_stay():
    parts = "".join(f"<article><h2>Part {k}</h2>{PROSE}</article>" for k in range(3))
    text = main_text(f"<div id=content>{parts}</div><div class=teasers>{LINKS}</div>")
    assert [f"Part {k}" in text for k in range(3)] == [True] * 3 and "Other story" not in text


def test_pages_keep_their_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "<p>a<p>b", "x"), (None, "<nav>menu</nav>", None), (3, "<p>" * 3000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(r.text for r in found.collect()) == ["", "", "", "a\nb", "deep"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = [draw.integers(-50, 50, 6).tolist() for _ in range(300)] + [[7] * 6] * 150 + [[1, 2], [], [0] * 6]
    rows = [(i // 2 if i % 50 == 3 else i, v, 0) for i, v in enumerate(vectors)] + [(None, [9] * 6, 0), (999, None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>, score int").repartition(3)
    found = top_inner_products(table, F.col("vec_id") % 20 == 0, k=4, block=64).collect()
    held = [(i, np.pad(v, (0, 6 - len(v)))) for i, v, _ in rows if v is not None]
    expected = []
    for at, (query, q) in enumerate(held):
        if query is not None and query % 20 == 0:
            others = [(-int(q @ v), i is None, i) for n, (i, v) in enumerate(held) if n != at]
            best = sorted(others, key=lambda x: (x[0], x[1], x[2] or 0))[:4]
            expected += [(query, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0
    assert top_inner_products(table.limit(2), F.lit(True)).count() <= 2


def test_embeddings_with_large_components(spark, tmp_path):
    draw = np.random.default_rng(5)
    for scale, width in ((1.0, 8), (1e6, 8), (9e6, 1)):  # products beyond 2^53, then components beyond 2^31 too
        vectors = (draw.uniform(-1, 1, (120, width)) * scale).astype(np.float32).tolist()
        held = list(enumerate([*vectors, [float("inf")] * 8, [float("nan")] * 8, [None] * 8, None]))
        path = f"{tmp_path}/{scale}"
        spark.createDataFrame(held, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{path}/embeddings.parquet")
        steps = [[math.floor(256 * x) for x in v] for v in vectors]
        expected = []
        for query in range(0, 120, 50):
            scores = [(-sum(a * b for a, b in zip(steps[query], v)), i) for i, v in enumerate(steps) if i != query]
            expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)]
        assert sorted(map(tuple, nearest_embeddings(spark, path).collect())) == expected
    huge = spark.createDataFrame([(0, [3e38, 1.0]), (1, [3e38, 2.0])], "vec_id long, embedding array<float>")
    huge.write.parquet(f"{tmp_path}/huge/embeddings.parquet")
    assert [tuple(r) for r in nearest_embeddings(spark, f"{tmp_path}/huge").collect()] == [(0, 1, 1, 2**63 - 1)]
