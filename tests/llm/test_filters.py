"""Quality ranking, duplicates, repeated passages, mixing and secrets on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tradeloom.llm import mixing, quality, secrets, simhash_dedup, suffix_dedup
from tradeloom.llm.exact_dedup import drop_exact_copies, exact_copies
from tradeloom.llm.tokens import read_vocabulary
from tradeloom.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, kept string, score string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, repeated rows and ids, NULLs, an empty text, a long text and columns with names in use."""
    long = words(1, 4000)
    texts = [
        (1, "Same Text here"), (2, "same text HERE"), (2, "same text HERE"), (3, "same text here "), (4, None), (5, ""),
        (None, ""), (None, "only unnamed"), (6, "É differs"), (7, "é differs"), (8, long), (9, long.replace(long[:9], "x", 1)),
        (10, words(2, 80) + long[500:900]),
    ]
    rows = [(i, t, "en", "k", "s") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_grouping_in_memory(docs, keep):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[lower(row.text)].append(row.doc_id)
    found = exact_copies(docs, keep=keep, fan_in=2).collect()
    choose = min if keep == "smallest" else max
    expected = Counter()
    for text, ids in groups.items():
        best = choose((i for i in ids if i is not None), default=None)
        expected.update((i, best, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_columns_and_one_row_each(docs):
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    texts = [lower(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({lower(r.text) for r in docs.collect()})
    assert drop_exact_copies(docs.limit(0)).count() == 0


def plain_simhash(text: str) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", lower(text).encode())
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_matches_its_definition():
    for text in ["", " \t", "One", "one Two", "a b c d a b c", "É é x y \x0b z", words(3, 300)]:
        assert simhash_dedup.simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_near_links_match_all_pairs(spark, distance):
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for value in list(prints):
        for flips in range(1, 5):
            for bit in draw.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    found = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in signed], "print long"), distance)
    assert {(r.a, r.b) for r in found.collect()} == expected


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 130), 100) | dict.fromkeys(range(200, 203), 200)
    assert len(found) == len(expected) and {r.node: r.root for r in found} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_group_documents_and_keep_one(docs):
    found = simhash_dedup.near_copies(docs).collect()
    assert len(found) == docs.count()
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in found}
    assert groups[8, f"{simhash_dedup.simhash(words(1, 4000)):016x}"] == 8
    assert {r.component_id for r in found if r.doc_id in (8, 9)} == {8}
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {4}
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == len({r.group_print for r in found})
    assert simhash_dedup.near_copies(docs.limit(0)).count() == 0


def test_repeated_passages_match_all_windows(spark):
    """Shared passages of many lengths at many offsets, over many small blocks."""
    draw, shared = random.Random(4), words(5, 400)
    texts = [None, "", "short", "x" * 700, shared, shared]
    for i in range(60):
        at, size = draw.randrange(1500), draw.choice([150, 199, 200, 201, 213, 260, 332, 333, 470, 900])
        texts.append(words(10 + i, draw.randint(0, 60)) + shared[at : at + size] + words(100 + i, draw.randint(0, 60)))
    rows = [(i, t, "en", "k", "s") for i, t in enumerate(texts)]
    seen = Counter(b[k : k + 200] for t in texts for b in [(t or "").encode()] for k in range(len(b) - 199))
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    for found in suffix_dedup.remove_repeated_passages(docs, block_bytes=3000).collect():
        data = (texts[found.doc_id] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            gone[k : k + 200] |= seen[data[k : k + 200]] > 1
        assert found.n_bytes == len(data)
        assert bytes(found.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in found.removed) == gone.sum()
        assert len(found.removed) == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    assert suffix_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_covers_hold_every_distance():
    for cover, period in ((suffix_dedup.COVER, suffix_dedup.PERIOD), (suffix_dedup.FINE_COVER, suffix_dedup.FINE_PERIOD)):
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_quality_learns_from_pairs(spark):
    good = [(i, words(i, 60).capitalize() + ".", "en", "k", "s") for i in range(80)]
    poor = [(100 + i, words(i, 4) * 12 + " $$$ %%% !!", "en", "k", "s") for i in range(40)]
    docs = spark.createDataFrame([*good, *poor, (None, None, None, None, None), (300, "", "en", "k", "s")], DOCS)
    labels = spark.createDataFrame(
        [(i, int(i < 100)) for i in [*range(60), *range(100, 130)]] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int"
    )
    ranker = quality.train_ranker(docs, labels)
    scored = quality.score_documents(docs, ranker)
    assert scored.count() == docs.count() and scored.columns == ["doc_id", "text", "lang", "kept", "score", "predicted"]
    rows = scored.collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and (60 <= r.doc_id < 80 or 130 <= r.doc_id < 140)]
    assert sum(r.predicted == (r.doc_id < 100) for r in unseen) >= 0.9 * len(unseen)
    untrained = quality.score_documents(docs, quality.train_ranker(docs, labels.limit(0))).select("score").distinct()
    assert [round(r.score, 6) for r in untrained.collect()] == [0.7]


def test_quality_counts_every_labelled_pair(spark):
    """The weights are those of the least loss over all pairs, also of many more documents than one batch holds."""
    draw = np.random.default_rng(3)
    label = (draw.random(24_000) < 0.3).astype(int)
    features = draw.normal(size=(len(label), len(quality.FEATURES))) + label[:, None] * np.linspace(-0.6, 0.6, len(quality.FEATURES))
    features[:, 0] = 0.25  # a feature without any spread
    # Rare labels far from the rest weigh as much as their number says.
    features[:40], label[:40] = features[:40] + 3, 0
    rows = spark.createDataFrame(list(zip(features.tolist(), label.tolist(), strict=True)), "features array<double>, label int")
    ranker = quality.fit_ranker(rows.repartition(5))
    x = (features - ranker.mean) / ranker.scale
    good, poor = x[label == 1], x[label == 0]
    strengths, slope = (good @ ranker.weights, poor @ ranker.weights), np.zeros(x.shape[1])
    for strength, one in zip(strengths[0], good, strict=True):
        lost = 1 / (1 + np.exp(strength - strengths[1]))
        slope += lost.sum() * one - lost @ poor
    assert np.abs(1e-3 * ranker.weights - slope / len(good) / len(poor)).max() < 1e-3
    assert (ranker.scores(features) >= quality.GOOD_FROM).sum() == len(good)
    np.testing.assert_array_equal(ranker.weights, quality.fit_ranker(rows.repartition(2)).weights)


def test_raking_reaches_both_margins():
    cells = {("a", "x"): 50.0, ("a", "y"): 10.0, ("b", "x"): 5.0, ("b", "y"): 35.0}
    factors = mixing.rake(cells, [{"a": 0.3, "b": 0.7}, {"x": 0.5, "y": 0.5}])
    fitted = {key: cells[key] * f for key, f in factors.items()}
    assert sum(w for (s, _), w in fitted.items() if s == "a") == pytest.approx(30)
    assert sum(w for (_, t), w in fitted.items() if t == "x") == pytest.approx(50)


def test_mixing_follows_targets_and_handles_odd_rows(spark, docs):
    rows = [(i, "w " * 10, "en" if i % 4 else "de", "k", "s") for i in range(4000)]
    many = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_to_targets(many, {"lang": F.col("lang")}, {"lang": {"en": 0.5, "de": 0.5}}, keep_share=0.4)
    share = {r.lang: r["count"] for r in mixed.where("mix_sampled").groupBy("lang").count().collect()}
    assert share["de"] == pytest.approx(800, abs=90) and share["en"] == pytest.approx(800, abs=130)
    odd = mixing.mix_to_targets(docs, {"lang": F.col("lang"), "topic": mixing.topic_of(F.col("text"))})
    assert odd.count() == docs.count() and odd.where("mix_probability IS NULL").count() == 0
    assert mixing.mix_to_targets(docs.limit(0), {"lang": F.col("lang")}).count() == 0


def test_mixing_lifts_each_of_many_small_sources(spark):
    rows = [(i, f"s{i}", 100 if i < 200 else 2) for i in range(5200)]
    many = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mixing.mix_to_targets(many, {"source": F.col("source")}, weight=F.col("n"), keep_share=0.2).collect()
    kept = [r.n * r.mix_probability for r in mixed]
    small = sum(k for k, r in zip(kept, mixed, strict=True) if r.n == 2)
    assert sum(kept) == pytest.approx(6000) and small / sum(kept) == pytest.approx(0.618, abs=0.001)


def test_mixing_as_tables_equals_mixing_in_memory(spark, monkeypatch):
    rows = [(i, f"s{i % 7}", ("en", "de", "fr")[i % 3], i % 11) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long").coalesce(1)

    def chances() -> list[float]:
        by = {"source": F.col("source"), "lang": F.col("lang")}
        mixed = mixing.mix_to_targets(docs, by, {"lang": {"en": 0.4, "de": 0.6}}, F.col("n"), keep_share=0.6)
        return [r.mix_probability for r in mixed.orderBy("doc_id").collect()]

    in_memory = chances()
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    assert chances() == pytest.approx(in_memory, abs=1e-6) and 0.0 in in_memory


def test_documents_are_mixed_by_tokens(spark, tmp_path):
    """Texts without blanks, made up for the test, weigh as much as their tokens."""
    rows = [(i, "word " * 100, "en", "a") if i % 2 else (i, "一二三四五六七八九十" * 40, "zh", "b") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    chance = {r.source: r.mix_probability for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    assert chance["b"] < chance["a"]


def test_secret_spans_match_a_plain_scan(spark):
    """All keys and tokens here are made up for the test."""
    draw = random.Random(9)

    def key(n: int) -> str:
        return "".join(draw.choices(secrets.ALPHABET[:62], k=n))

    texts = [
        None, "", "token=token: abcdefgh", "PassWord = 'hunter22' é😀 api_key:\"" + key(30) + '"', "secret=abc secret=abcdef",
        "AKIA" + "A1" * 8 + " AKIAAKIA", "0123456789abcdef" * 2 + "g" + "ab" * 11, "see " + key(40) + " there",
        "anothermuchlongerordinaryidentifier stays", *(f"token={key(32)} ordinarylongidentifiername{'s' * i}" for i in range(40)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "k", "s") for i, t in enumerate(texts)], DOCS)
    # The lone key of row 7 is what the models must recognise, so they don't learn from it.
    found = secrets.find_secrets(docs, secrets.train_character_model(docs.where("doc_id <> 7"))).collect()
    random_kind = secrets.KINDS.index("random")
    for row in found:
        expected = []
        for kind, (_, pattern, group, least) in enumerate(secrets.PATTERNS):
            for match in re.finditer(pattern, row.text or "", re.A):
                if len(match[group]) >= least:
                    expected.append((match.start(), kind, match.end()))
        spans = [(s.start, s.kind, s.end) for s in row.secret_spans]
        assert [s for s in spans if s[1] != random_kind] == sorted(expected)
        if row.doc_id == 7:
            assert spans == [(4, random_kind, 44)]
        if row.doc_id == 8:
            assert spans == []


def test_filtering_stages_keep_columns_of_their_own_names(spark):
    rows = [(i, "Plain words make a good text, one after another. " * (i % 9 + 1), i % 2, f"own {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    docs = docs.withColumns({"source": F.lit("s"), "lang": F.lit("en"), "mix_sampled": F.col("score"), "mix_probability": F.col("score")})
    kept = [quality.drop_poor_documents(docs, docs.select("doc_id", F.lit(1).alias("quality"))),
            mixing.sample_to_mix(docs, read_vocabulary())]
    for frame in kept:
        assert frame.dtypes == docs.dtypes and frame.count() > 0
        assert frame.where("score <> concat('own ', doc_id) OR mix_sampled <> score OR mix_probability <> score").count() == 0
