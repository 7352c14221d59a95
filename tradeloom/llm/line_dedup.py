"""Lines that many documents share, found with levelled sorted runs of line hashes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.storage import numbered, stored, whole_text
from tradeloom.session import read_table, scratch_database
from tradeloom.sources.tables import qualified

#: Space, tab, line feed, vertical tab, form feed and carriage return are stripped from a line's ends.
BLANKS = " \t\n\x0b\x0c\r"

#: Two 64-bit hashes of a line's key; together they stand for the key.
KEY = ["key_1", "key_2"]


class LineRuns:
    """The lines seen so far, as sorted runs of hashes, each hash once and with its first holder.

    A run is a table bucketed and sorted by hash, so a batch is compared with it by a merge join
    for which the run isn't shuffled. Each level holds fewer than ``fan_in`` runs; once it is full they
    are compacted into one run of the next level, so n batches leave about log n runs to compare.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 4) -> None:
        self.spark = spark
        self.fan_in = fan_in
        self.database, _ = scratch_database(spark, "line_runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, lines: DataFrame) -> str:
        table = qualified(self.database, f"run_{self.written}")
        self.written += 1
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        one_file_each = lines.repartition(buckets, *KEY)
        one_file_each.write.format("parquet").bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(table)
        return table

    def _runs(self) -> list[DataFrame]:
        return [self.spark.table(table) for level in self.levels for table in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines`` (KEY, holder): hashes that no run has, each with its largest holder."""
        fresh = lines.groupBy(*KEY).agg(F.max("holder").alias("holder"))
        for run in self._runs():
            fresh = fresh.join(run.select(*KEY).hint("merge"), KEY, "left_anti")
        level, table = 0, self._write(fresh)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(table)
            if len(self.levels[level]) < self.fan_in:
                return
            full, self.levels[level] = self.levels[level], []
            table = self._write(_union([self.spark.table(run) for run in full]))
            for run in full:
                self.spark.sql(f"DROP TABLE {run}")
            level += 1

    def lines(self) -> DataFrame:
        """Every hash seen, with its holder."""
        return _union(self._runs())


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _batch_of(docs: DataFrame, id_col: str, batches: int) -> Column:
    """The batch of a row: ranges of ids of similar size, the largest ids first and NULL ids last."""
    ranges = docs.select(id_col).repartitionByRange(batches, F.col(id_col).desc_nulls_last())
    least = ranges.groupBy(F.spark_partition_id()).agg(F.min(id_col)).collect()
    bounds = sorted((row[1] for row in least if row[1] is not None), reverse=True)[:-1]
    below = (F.when(F.col(id_col) >= F.lit(bound), 0).otherwise(1) for bound in bounds)
    return sum(below, F.lit(0))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = 40,
    min_documents: int = 5,
    batches: int = 8,
) -> DataFrame:
    """Take lines that many documents share out of all but one of them.

    A text is split at line feeds (NULL: one empty line). Lines count as equal if they are after blanks
    at both ends are stripped and A-Z lower-cased. A line of at least ``min_length`` characters found in
    ``min_documents`` documents or more stays only in the one with the largest id, as often as it is there.
    Documents go in ``batches`` from the largest ids down through ``LineRuns``, which leaves each
    line with its last holder; all other lines of that key are repeats, and only they are counted.

    Returns one row per input row: the id, ``kept_text``, ``n_lines`` (before) and ``n_dropped``. Of rows
    repeating an id one is the holder; a NULL id holds a line only if no row with an id does.
    """
    spark = docs.sparkSession
    rows, row = numbered(docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("_text")), "line-documents")
    lowered = F.translate("_text", ascii_uppercase, ascii_lowercase)
    split = rows.select(row, "_id", _batch_of(rows, "_id", batches).alias("batch"), F.posexplode(F.split(lowered, "\n")))
    key = F.btrim("col", F.lit(BLANKS))
    long = split.select(row, "_id", "batch", F.col("pos").alias("line"), key.alias("key")).where(F.length("key") >= min_length)
    lines = stored(
        long.select(
            F.xxhash64("key").alias(KEY[0]), F.xxhash64(F.lit(1), "key").alias(KEY[1]),
            F.struct(F.col("_id").isNotNull().alias("has_id"), F.col("_id").alias("id"), F.col(row).alias("row")).alias("holder"),
            "line", "batch",
        ),
        "lines",
    )
    runs = LineRuns(spark)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))

    # Lines outside their holder. The writer of a row (its number's upper bits) splits common lines.
    holders = runs.lines().select(*KEY, F.col("holder.row").alias("row"))
    repeats = lines.select(*KEY, F.col("holder.row").alias("row"), "line").join(holders, [*KEY, "row"], "left_anti")
    repeats = stored(repeats.withColumn("writer", F.shiftrightunsigned("row", 33)), "repeated-lines")
    by_writer = repeats.select(*KEY, "writer", "row").distinct().groupBy(*KEY, "writer").agg(F.count(F.lit(1)).alias("n"))
    common = by_writer.groupBy(*KEY).agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents - 1)
    common = by_writer.drop("n").join(common.drop("n"), KEY, "left_semi")
    dropped = repeats.join(common, [*KEY, "writer"], "left_semi").groupBy(F.col("row").alias(row)).agg(
        F.array_sort(F.collect_list("line")).alias("_dropped")
    )

    found = rows.join(dropped, row, "left").select(
        "_id", F.split("_text", "\n").alias("_lines"), F.coalesce("_dropped", F.array().cast("array<int>")).alias("_dropped")
    )
    n_lines, n_dropped = F.size("_lines"), F.size("_dropped")

    def stretch(i: Column) -> Column:
        """The lines between two dropped ones, so that a text is copied once however many lines go."""
        start = F.when(i == 0, 0).otherwise(F.get("_dropped", i - 1) + 1)
        end = F.when(i == n_dropped, n_lines).otherwise(F.get("_dropped", i))
        return F.slice("_lines", start + 1, end - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), n_dropped), stretch))
    return found.select(
        F.col("_id").alias(id_col),
        F.array_join(kept, "\n").alias("kept_text"),
        n_lines.cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, of dropped ones, and the digest of the text that stays."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
