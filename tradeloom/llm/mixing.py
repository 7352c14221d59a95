"""Mixing of sources, languages and topics to target weights."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import stored, unused_name, whole_text
from tradeloom.llm.tokens import count_tokens, read_vocabulary
from tradeloom.session import read_table

OTHER = "other"

#: Up to so many cells are raked in memory, more as Spark tables, which takes longer and gives the same.
CELLS_IN_MEMORY = 20_000

#: Raking ends once no factor changes by more than the tolerance, or after so many rounds.
TOLERANCE, ROUNDS = 1e-6, 60

#: Words that point to a topic; a document has the topic with the most of them.
TOPIC_WORDS = {
    "law": ("license", "licensed", "copyright", "rights", "terms", "warranty"),
    "software": ("function", "return", "import", "class", "code", "api", "token", "password"),
    "contact": ("email", "phone", "call", "address", "contact", "www", "http", "https"),
}


def topic_of(text: Column, topic_words: dict[str, tuple[str, ...]] = TOPIC_WORDS) -> Column:
    """The topic whose words occur most often in a whole text, else ``general``.

    Ties go to the topic listed first.
    """
    counts = [
        F.struct(
            F.regexp_count(text, F.lit(rf"(?i)\b(?:{'|'.join(words)})\b")).alias("n"),
            F.lit(-i).alias("order"),
            F.lit(topic).alias("topic"),
        )
        for i, (topic, words) in enumerate(topic_words.items())
    ]
    general = F.struct(F.lit(0).alias("n"), F.lit(1).alias("order"), F.lit("general").alias("topic"))
    return F.array_max(F.array(general, *counts))["topic"]


def tempered(weights: dict[str, float], power: float) -> dict[str, float]:
    """Shares proportional to ``weights`` raised to ``power``; below 1 it lifts small groups."""
    raised = {k: w**power for k, w in weights.items() if w > 0}
    return {k: w / sum(raised.values()) for k, w in raised.items()}


def rake(
    cells: dict[tuple[str, ...], float], targets: list[dict[str, float]], tolerance: float = TOLERANCE, rounds: int = ROUNDS
) -> dict[tuple[str, ...], float]:
    """Iterative proportional fitting: factors that bring the margins of ``cells`` to ``targets``.

    ``targets`` holds one margin per dimension of the cells' keys. In turn, each dimension's
    cells are scaled to its shares until no factor changes by more than ``tolerance``. A value without a
    target has a target of 0; targets of values that no cell has are shared among the others.
    """
    fitted = {key: weight for key, weight in cells.items() if weight > 0}
    total = sum(fitted.values())
    for _ in range(rounds):
        change = 0.0
        for at, target in enumerate(targets):
            margin: dict[str, float] = defaultdict(float)
            for key, weight in fitted.items():
                margin[key[at]] += weight
            known = sum(target.get(value, 0.0) for value, m in margin.items() if m > 0)
            if not known:
                continue
            factor = {v: total * target.get(v, 0.0) / known / m if m > 0 else 0.0 for v, m in margin.items()}
            change = max(change, *(abs(f - 1) for v, f in factor.items() if margin[v] > 0))
            fitted = {key: weight * factor[key[at]] for key, weight in fitted.items()}
        if change < tolerance:
            break
    return {key: fitted[key] / cells[key] for key in fitted}


def calibrated(cells: dict, factors: dict, keep_share: float) -> dict:
    """Chances proportional to ``factors``, 1 at most, that keep ``keep_share`` of the cells' weight.

    If the cells with a factor weigh less than that, they are kept whole.
    """

    def kept(scale: float) -> float:
        return sum(cells[key] * min(1.0, scale * f) for key, f in factors.items())

    wanted, low, high = keep_share * sum(cells.values()), 0.0, 1.0
    while kept(high) < wanted and any(0 < f and high * f < 1 for f in factors.values()):
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if kept(middle) < wanted else (low, middle)
    return {key: min(1.0, high * f) for key, f in factors.items()}


def _chances_of_many(
    cells: DataFrame,
    targets: dict[str, dict[str, float] | None],
    power: float,
    keep_share: float,
    chance: str,
    tolerance: float = TOLERANCE,
    rounds: int = ROUNDS,
) -> DataFrame:
    """What ``rake`` and ``calibrated`` compute, for any number of cells.

    ``cells`` has the columns that ``targets`` names and ``weight``. A cell's factor is the product of one
    factor per dimension, so only these, one row per value, are written anew in each round.
    Targets that contradict each other are never reached; ``rounds`` ends the attempt.
    """
    spark = cells.sparkSession
    weighty = cells.where("weight > 0")
    fitted, goals = weighty, {}
    for name, target in targets.items():
        if target is None:
            goal = weighty.groupBy(name).agg(F.pow(F.sum("weight"), F.lit(power)).alias("goal"))
        else:
            goal = spark.createDataFrame([(v, float(g)) for v, g in target.items() if g > 0], f"`{name}` string, goal double")
        reached = fitted.join(goal, name, "left_semi")
        if not reached.isEmpty():
            fitted, goals[name] = reached, goal
    fitted = stored(fitted, "mix-fitted")
    factors = {}
    for name, goal in goals.items():
        present = goal.join(fitted.select(name).distinct(), name)
        total = present.agg(F.sum("goal")).first()[0]
        factors[name] = stored(present.select(name, F.col("goal") / total, F.lit(1.0)).toDF(name, "goal", name + "_by"), "mix-factors")

    def scaled(frame: DataFrame, by: list[str], how: str) -> DataFrame:
        product = F.lit(1.0)
        for name in by:
            frame = frame.join(factors[name].select(name, name + "_by"), name, how)
            product = product * F.coalesce(name + "_by", F.lit(0.0))
        return frame.withColumn("factor", product)

    for _ in range(rounds):
        change = 0.0
        for name in factors:
            others = scaled(fitted, [n for n in factors if n != name], "inner")
            margin = others.groupBy(name).agg(F.sum(F.col("weight") * F.col("factor")).alias("margin"))
            by = F.col("goal") / F.col("margin")
            moved = F.abs(by / F.col(name + "_by") - 1).alias("change")
            new = factors[name].join(margin, name).select(name, "goal", by.alias(name + "_by"), moved)
            factors[name] = stored(new, "mix-factors")
            change = max(change, factors[name].agg(F.max("change")).first()[0])
        if change < tolerance:
            break

    raked = stored(scaled(weighty, list(factors), "left").select(*targets, "weight", "factor"), "mix-raked")
    wanted = keep_share * (raked.agg(F.sum("weight")).first()[0] or 0.0)
    # The kept weight grows ever slower with the scale, so each step comes closer from below.
    scale, full = 0.0, F.col("factor") * F.lit(0.0) >= 1
    while True:
        whole, rest = raked.agg(
            F.sum(F.when(full, F.col("weight")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight") * F.col("factor"))),
        ).first()
        better = (wanted - whole) / rest if rest else float("inf") if whole < wanted else scale
        if better <= scale * (1 + 1e-12):
            break
        scale = better
        if scale == float("inf"):
            break
        full = F.col("factor") * F.lit(scale) >= 1
    drawn = F.when(F.col("factor") > 0, F.least(F.lit(1.0), F.col("factor") * F.lit(scale))).otherwise(0.0)
    return raked.select(*targets, drawn.alias(chance))


def mix_to_targets(
    docs: DataFrame,
    dimensions: dict[str, Column],
    targets: dict[str, dict[str, float]] | None = None,
    weight: Column | None = None,
    id_col: str = "doc_id",
    power: float = 0.7,
    keep_share: float = 0.8,
    seed: int = 11,
    probability: str = "mix_probability",
    sampled: str = "mix_sampled",
) -> DataFrame:
    """Sample documents so that their tokens follow target shares in every dimension.

    ``dimensions`` names the groupings, such as source, language and topic. Each has a target
    share per value in ``targets``; a dimension left out gets the shares it has in ``docs``,
    tempered by ``power``, however many values it has. In a dimension with targets, values without
    one count as ``other``. ``weight`` is the number of tokens of a row (by default its words).

    Raking gives each cell a factor. Scaled so that about ``keep_share`` of all tokens stay, the factors are the
    chances with which the cells' documents are drawn, by a hash of ``seed`` and the id. No
    document is repeated, so a cell too small for its target is kept whole.
    Rows with the same id are drawn together. NULL values form the group ``unknown``.

    Returns ``docs`` with the columns ``probability`` and ``sampled`` added or replaced.
    """
    targets = dict(targets or {})
    names = [unused_name(docs, f"mix_{name}") for name in dimensions]
    factor = unused_name(docs, "mix_factor")
    weight = weight if weight is not None else F.regexp_count(whole_text("text"), F.lit(r"\S+"))
    groups = [F.coalesce(c.cast("string"), F.lit("unknown")) for c in dimensions.values()]
    tagged = [group.alias(name) for group, name in zip(groups, names, strict=True)]
    # One pass over the texts; all margins come from this small table.
    weights = stored(docs.groupBy(*tagged).agg(F.sum(weight).cast("double").alias("weight")), "mix-weights")
    merged = {
        name: F.when(F.col(name).isin(list(targets[dimension])), F.col(name)).otherwise(OTHER)
        for dimension, name in zip(dimensions, names, strict=True)
        if targets.get(dimension)
    }
    merged_weights = weights.withColumns(merged).groupBy(*names).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"))
    rows = merged_weights.limit(CELLS_IN_MEMORY + 1).collect()
    if len(rows) > CELLS_IN_MEMORY:
        goals = {name: targets.get(dimension) for dimension, name in zip(dimensions, names, strict=True)}
        table = _chances_of_many(stored(merged_weights, "mix-cells"), goals, power, keep_share, factor)
    else:
        cells = {tuple(row[:-1]): row[-1] for row in rows}
        for at, dimension in enumerate(dimensions):
            if dimension not in targets:
                margin: dict[str, float] = defaultdict(float)
                for key, n in cells.items():
                    margin[key[at]] += n
                targets[dimension] = tempered(margin, power)
        factors = rake(cells, [targets[d] for d in dimensions])
        chances = [(*key, chance) for key, chance in calibrated(cells, factors, keep_share).items()]
        schema = ", ".join(f"`{n}` string" for n in names) + f", `{factor}` double"
        table = F.broadcast(docs.sparkSession.createDataFrame(chances, schema))
    # Cells without tokens have no factor; their documents, all empty, are kept.
    chance = F.coalesce(factor, F.lit(1.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / float(1 << 53)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (probability, sampled)]
    return docs.select("*", *tagged).withColumns(merged).join(table, names, "left").select(
        *kept, chance.alias(probability), (draw < chance).alias(sampled)
    )


def _mixed(docs: DataFrame, topic: str, tokens: str, **names: str) -> DataFrame:
    by = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col(topic)}
    return mix_to_targets(docs, by, weight=F.col(tokens), **names)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With which chance each document enters the training mix, and whether it does."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    # The texts are read once, for topics and tokens; the rest needs only this narrow table.
    counted = stored(count_tokens(docs.withColumn("topic", topic_of(whole_text("text"))), read_vocabulary()), "mix-tokens")
    return _mixed(counted, "topic", "n_tokens").select("doc_id", "source", "lang", "mix_probability", "mix_sampled")


def sample_to_mix(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """The rows of ``docs`` that enter the training mix, weighed by their tokens."""
    topic, text, tokens = (unused_name(docs, f"mix_{name}_of_row") for name in ("topic", "text", "tokens"))
    tagged = docs.withColumns({topic: topic_of(whole_text("text")), text: F.col("text")})
    counted = stored(count_tokens(tagged, vocabulary, text, tokens), "mix-tokens")
    names = {name: unused_name(docs, f"mix_{name}") for name in ("probability", "sampled")}
    return _mixed(counted, topic, tokens, **names).where(F.col(names["sampled"])).select(*(F.col(f"`{c}`") for c in docs.columns))
