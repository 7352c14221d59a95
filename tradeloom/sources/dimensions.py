"""Dimension tables that generated values are drawn from: vocabularies and the pool of parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.generate import Choices, weighted_choices


def vocabulary(vocab: DataFrame, kind: str) -> DataFrame:
    """The non-null values of one kind, as column ``value``."""
    return vocab.where((F.col("kind") == kind) & F.col("value").isNotNull()).select("value")


def currency_choices(vocab: DataFrame) -> Choices:
    """Currencies to draw by weight: a label by its total weight, then each of its codes alike."""
    of_kind = vocab.where((F.col("kind") == "currency") & F.col("value").isNotNull()).select("value", "label", "weight")
    tier = Window.partitionBy("label")
    weight = F.sum("weight").over(tier) / F.count(F.lit(1)).over(tier)
    return weighted_choices(of_kind.select("value", weight.alias("weight")))


def counterparty_choices(counterparties: DataFrame) -> Choices:
    """Pooled counterparties to draw from: name, sector and jurisdiction."""
    return Choices.of(counterparties.select("name", "sector", "jurisdiction"))
