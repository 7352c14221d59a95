"""Window operators: ranking, top-n, gaps and shares, neighbours, running and range totals.

A plain ``Window.partitionBy(group)`` puts every row of a group into one task. When one
group holds a large share of the rows (a hot counterparty, a dominant category) that task
holds a large share of the data. The ordered operators here therefore split every group
into range *chunks* of bounded size:

1. ``repartitionByRange`` on (group, order) cuts the global order into contiguous slices,
   and each row's slice number becomes its chunk;
2. each chunk goes to a task of its own, where a window over (group, chunk) computes local row numbers, running sums, lags and leads;
3. each chunk of a group that goes on over several chunks gets the totals of the group's earlier
   chunks and the boundary rows of the neighbouring chunks, by a window over chunk numbers;
4. joining that table back adds the earlier chunks' totals, which gives exact results.

At most one group goes on from a chunk to the next, so step 3's table has under two rows per chunk.
It is sent to every task, and the rows are not shuffled again.
Steps 3 and 4 read one checkpoint of step 2's output in the shared work folder, so both see
the same chunks. Every call writes its own, so a changed input always shows, and Spark
removes it with the result.
Ties of the whole ordering stay in one chunk; only they bound a chunk's size. Where rows equal
in every column are interchangeable copies, ``ordered_scan_with_copies`` counts the copies
map-side first, so even a group of copies holding a third of the table is split.
Top-n filters stay plain windows: Spark plans them as ``WindowGroupLimit``, which keeps
only the leading rows of every group in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from tradeloom.session import work_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_micros(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"")
    raise TypeError(f"unsupported group column type {dtype}")


def null_safe_keys(df: DataFrame, by: Sequence[str], prefix: str = "_g") -> tuple[list[Column], list[str]]:
    """Key columns that keep NULL as its own group: (value or a default, is-null flag) per column.

    Equi-joins and hash partitioning on these columns treat NULL like any other value.
    """
    exprs: list[Column] = []
    names: list[str] = []
    for i, b in enumerate(by):
        dtype = df.schema[b].dataType
        exprs.append(F.coalesce(F.col(b), _null_default(dtype)).alias(f"{prefix}k{i}"))
        exprs.append(F.col(b).isNull().alias(f"{prefix}n{i}"))
        names += [f"{prefix}k{i}", f"{prefix}n{i}"]
    return exprs, names


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    *,
    sums: Mapping[str, object] | None = None,
    previous: Mapping[str, object] | None = None,
    following: Mapping[str, object] | None = None,
    known: Mapping[str, object] | None = None,
    row_number: str | None = "row_number",
    group_size: str | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Exact running aggregates down each group of ``by`` in the order ``order``, skew-safe.

    Adds, for every row:

    * ``row_number``: its 1-based position in its group;
    * for each ``name -> column`` of ``sums``: the sum of the column's non-null values over
      this row and all earlier rows of the group (NULL while there is none);
    * for each entry of ``previous`` / ``following``: the column's value in the row just
      before / after (NULL at the ends of the group);
    * for each entry of ``known``: the column's last non-null value in any earlier row;
    * ``group_size``: the group's row count, when a name is given.

    ``order`` must be a total order up to interchangeable rows (rows equal in every order
    column may come in any order). ``chunks`` is the number of range slices (default: the
    session's shuffle partitions, merged by adaptive execution when they are small); a hot
    group spreads over many of them.
    """
    sums = dict(sums or {})
    previous = dict(previous or {})
    following = dict(following or {})
    known = dict(known or {})
    computed: list[Column] = []

    def names_of(values: Mapping[str, object], prefix: str) -> list[str]:
        """The columns that hold ``values``; those of ``df`` are read where they are, not held twice in each row."""
        names = []
        for i, c in enumerate(values.values()):
            if not (isinstance(c, str) and c in df.columns):
                computed.append(_col(c).alias(f"{prefix}{i}"))
                c = f"{prefix}{i}"
            names.append(c)
        return names

    sv, pv, fv, kv = names_of(sums, "_sv"), names_of(previous, "_pv"), names_of(following, "_fv"), names_of(known, "_kv")
    base = df.select("*", *computed)
    range_keys = [*[F.col(b).asc() for b in by], *order]
    # Without an explicit count the range exchange has the session's shuffle partitions and
    # adaptive execution may merge neighbouring ones; merged ranges stay contiguous and in
    # order, so partition ids still number the chunks in the group's order.
    ranged = base.repartitionByRange(int(chunks), *range_keys) if chunks else base.repartitionByRange(*range_keys)
    # Left to itself, the window would deal the chunks out by hash, and several chunks of a hot group would meet in
    # one task.
    tasks = int(chunks or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = ranged.withColumn("_chunk", F.spark_partition_id()).repartitionById(tasks, F.col("_chunk"))

    local_w = Window.partitionBy(*by, "_chunk").orderBy(*order)
    local_run = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.row_number().over(local_w).alias("_lrn")]
    for i, c in enumerate(sv):
        local_cols += [F.sum(c).over(local_run).alias(f"_ls{i}"), F.count(c).over(local_run).alias(f"_lc{i}")]
    local_cols += [F.lag(c).over(local_w).alias(f"_lp{i}") for i, c in enumerate(pv)]
    local_cols += [F.lead(c).over(local_w).alias(f"_lf{i}") for i, c in enumerate(fv)]
    local_before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols += [F.last(c, ignorenulls=True).over(local_before).alias(f"_lk{i}") for i, c in enumerate(kv)]
    if group_size:
        local_cols.append(F.count(F.lit(1)).over(Window.partitionBy(*by, "_chunk")).alias("_lsize"))
    # Both the per-chunk totals and the rows read this one materialisation: two separate
    # range exchanges would sample their bounds independently and could cut different chunks.
    work_dir(df.sparkSession)  # sets the checkpoint folder of a local session
    local = sliced.select("*", *local_cols).checkpoint()

    gk = [f"_g{i}" for i in range(len(by))]
    totals = local.groupBy(*(F.col(b).alias(g) for b, g in zip(by, gk)), F.col("_chunk").alias("_gchunk")).agg(
        F.max("_lrn").alias("_cnt"),
        *[F.sum(c).alias(f"_ts{i}") for i, c in enumerate(sv)],
        *[F.count(c).alias(f"_tc{i}") for i, c in enumerate(sv)],
        *[F.max_by(c, "_lrn").alias(f"_tl{i}") for i, c in enumerate(pv)],
        *[F.min_by(c, "_lrn").alias(f"_tf{i}") for i, c in enumerate(fv)],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_lrn"))).alias(f"_tk{i}") for i, c in enumerate(kv)],
    )
    chunk_w = Window.partitionBy(*gk).orderBy("_gchunk")
    earlier = chunk_w.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.col("_cnt"),
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_ocnt"),
        F.count(F.lit(1)).over(Window.partitionBy(*gk)).alias("_parts"),
    ]
    if group_size:
        offset_cols.append(F.sum("_cnt").over(Window.partitionBy(*gk)).alias("_gsize"))
    for i in range(len(sums)):
        offset_cols += [
            F.sum(f"_ts{i}").over(earlier).alias(f"_os{i}"),
            F.coalesce(F.sum(f"_tc{i}").over(earlier), F.lit(0)).alias(f"_oc{i}"),
        ]
    offset_cols += [F.lag(f"_tl{i}").over(chunk_w).alias(f"_pl{i}") for i in range(len(previous))]
    offset_cols += [F.lead(f"_tf{i}").over(chunk_w).alias(f"_nf{i}") for i in range(len(following))]
    offset_cols += [F.last(f"_tk{i}", ignorenulls=True).over(earlier).alias(f"_ok{i}") for i in range(len(known))]
    offsets = totals.select(*gk, "_gchunk", *offset_cols).where("_parts > 1")

    # A group within one chunk finds no offsets: what was computed in the chunk is whole.
    same_chunk = F.col("_chunk") == F.col("_gchunk")
    for b, g in zip(by, gk):
        same_chunk = same_chunk & F.col(b).eqNullSafe(F.col(g))
    joined = local.join(F.broadcast(offsets), same_chunk, "left")
    out = [F.col(c) for c in df.columns]
    if row_number:
        out.append((F.coalesce("_ocnt", F.lit(0)) + F.col("_lrn")).cast("bigint").alias(row_number))
    if group_size:
        out.append(F.coalesce("_gsize", "_lsize").cast("bigint").alias(group_size))
    for i, name in enumerate(sums):
        nonnull = F.coalesce(f"_oc{i}", F.lit(0)) + F.col(f"_lc{i}")
        total = F.coalesce(F.col(f"_os{i}"), F.lit(0)) + F.coalesce(F.col(f"_ls{i}"), F.lit(0))
        out.append(F.when(nonnull > 0, total).alias(name))
    for i, name in enumerate(previous):
        out.append(F.when(F.col("_lrn") == 1, F.col(f"_pl{i}")).otherwise(F.col(f"_lp{i}")).alias(name))
    for i, name in enumerate(following):
        out.append(F.when(F.col("_lrn") == F.col("_cnt"), F.col(f"_nf{i}")).otherwise(F.col(f"_lf{i}")).alias(name))
    out += [F.coalesce(f"_lk{i}", f"_ok{i}").alias(name) for i, name in enumerate(known)]
    return joined.select(*out)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on columns that may hold NULL, with NULL matching NULL; keeps the left's key columns."""
    lk, lnames = null_safe_keys(left, keys, "_jl")
    rk, _ = null_safe_keys(right, keys, "_jl")
    r = right.select(*rk, *[c for c in right.columns if c not in keys])
    out = left.select("*", *lk).join(r, on=lnames, how=how)
    return out.drop(*lnames)


def value_ranks(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    *,
    descending: bool = True,
    nulls_last: bool = True,
    chunks: int | None = None,
) -> DataFrame:
    """Per distinct (group, value): ``rank``, ``dense_rank`` and ``at_or_before`` (rows whose value
    ranks at or before it), by ``value`` in the given direction; NULL values tie with each other.

    Works on the distinct values, pre-aggregated before any shuffle, then scans them in order.
    """
    if descending:
        o = F.col(value).desc_nulls_last() if nulls_last else F.col(value).desc_nulls_first()
    else:
        o = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    distinct = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_vrows"))
    scanned = ordered_scan(distinct, by, [o], sums={"_vcum": "_vrows"}, row_number="dense_rank", chunks=chunks)
    return scanned.select(
        *by,
        value,
        (F.col("_vcum") - F.col("_vrows") + 1).cast("int").alias("rank"),
        F.col("dense_rank").cast("int"),
        F.col("_vcum").alias("at_or_before"),
    )


def ntile_of(row_number: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based row number in a group of ``n`` rows."""
    k = F.lit(int(tiles))
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return (
        F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((row_number - big - 1) / q) + 1)
        .cast("int")
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_break: Sequence[Column] = (),
    *,
    descending: bool = True,
    nulls_last: bool = True,
    tiles: int = 2,
    chunks: int | None = None,
    copies: bool = False,
) -> DataFrame:
    """All standard ranking measures of every row in its group, skew-safe.

    Adds ``row_number`` (in the order value, then ``tie_break``), ``rank``, ``dense_rank``,
    ``percent_rank`` ((rank - 1) / (n - 1), 0 for n = 1), ``cume_dist`` and ``tile``. With
    ``copies=True`` rows equal in every column are treated as interchangeable copies and
    collapsed before the scan (see ``ordered_scan_with_copies``).
    """
    if descending:
        o = F.col(value).desc_nulls_last() if nulls_last else F.col(value).desc_nulls_first()
    else:
        o = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    scan = ordered_scan_with_copies if copies else ordered_scan
    rows = scan(df, by, [o, *tie_break], row_number="_rn", group_size="_n", chunks=chunks)
    ranks = value_ranks(df, by, value, descending=descending, nulls_last=nulls_last, chunks=chunks)
    j = join_on_keys(rows, ranks, [*by, value])
    n = F.col("_n")
    return j.select(
        *df.columns,
        F.col("_rn").cast("int").alias("row_number"),
        F.col("rank"),
        F.col("dense_rank"),
        F.when(n > 1, (F.col("rank") - 1) / (n - 1)).otherwise(F.lit(0.0)).cast("double").alias("percent_rank"),
        (F.col("at_or_before") / n).cast("double").alias("cume_dist"),
        ntile_of(F.col("_rn"), n, tiles).alias("tile"),
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, out: str = "position"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, with their position in ``out``.

    The filter directly on the row number lets Spark plan a ``WindowGroupLimit`` before and
    after the shuffle, so a hot group sends only n rows of each task across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= int(n))


def top_values_per_group(df: DataFrame, by: Sequence[str], value: str, n: int, out: str = "position") -> DataFrame:
    """Rows holding one of the ``n`` highest distinct non-null values of their group, ties included.

    ``out`` is 1 for the highest value. Only distinct values are ranked; the at most n kept per
    group are joined back to the rows, so any number of tied rows spreads over the tasks.
    """
    distinct = df.where(F.col(value).isNotNull()).select(*by, value).distinct()
    best = top_n_per_group(distinct, by, [F.col(value).desc()], n, out)
    return join_on_keys(df, best, [*by, value], how="inner")


def group_stats(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """One row per group with the given aggregates; partial aggregation runs before the shuffle."""
    return df.groupBy(*by).agg(*aggs)


def with_group_stats(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach per-group aggregates to every row: an aggregate joined back, NULL keys matching.

    Unlike a window over the whole group, the aggregate is computed map-side first; the
    join back is broadcast by adaptive execution when the per-group table is small and
    split by its skew-join handling when one group is hot.
    """
    return join_on_keys(df, group_stats(df, by, aggs), by)


def compare_to_group(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``gap`` (group maximum minus value) and ``share`` (value over the group's sum)."""
    j = with_group_stats(df, by, [F.max(value).alias("_gmax"), F.sum(value).alias("_gsum")])
    return j.select(
        *df.columns,
        (F.col("_gmax") - F.col(value)).alias("gap"),
        F.try_divide(F.col(value).cast("double"), F.col("_gsum").cast("double")).alias("share"),
    )


def rolling_range(
    df: DataFrame,
    by: Sequence[str],
    position: str,
    below: int,
    above: int,
    *,
    value: str | None = None,
    count_name: str = "range_rows",
    sum_name: str = "range_sum",
    chunks: int | None = None,
) -> DataFrame:
    """For each row, the rows of its group whose ``position`` lies in
    ``[position - below, position + above]`` (inclusive): their count and the sum of ``value``.

    ``position`` must be an integral column (a number, days, microseconds). Rows with NULL
    position get the count (and sum) of their group's NULL-position rows. This is a RANGE
    window frame computed without a per-group window: distinct positions are aggregated,
    probe points at both frame edges are merged into them, and a skew-safe running count
    read at each probe gives the number of rows up to that edge.
    """
    vcol = F.col(value) if value else F.lit(None).cast("bigint")
    distinct = df.groupBy(*by, position).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(vcol).alias("_s"), F.count(vcol).alias("_cx")
    )
    present = distinct.where(F.col(position).isNotNull())
    pos = F.col(position).cast("bigint")
    data = present.select(*by, pos.alias("_pos"), F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("_of"),
                          "_c", "_s", "_cx")
    hi = present.select(*by, (pos + F.lit(int(above))).alias("_pos"), F.lit(1).alias("_kind"), pos.alias("_of"),
                        F.lit(0).cast("bigint").alias("_c"), F.lit(None).cast(data.schema["_s"].dataType).alias("_s"),
                        F.lit(0).cast("bigint").alias("_cx"))
    lo = present.select(*by, (pos - F.lit(int(below))).alias("_pos"), F.lit(-1).alias("_kind"), pos.alias("_of"),
                        F.lit(0).cast("bigint").alias("_c"), F.lit(None).cast(data.schema["_s"].dataType).alias("_s"),
                        F.lit(0).cast("bigint").alias("_cx"))
    events = data.unionByName(hi).unionByName(lo)
    scanned = ordered_scan(
        events,
        by,
        [F.col("_pos").asc(), F.col("_kind").asc()],
        sums={"_rc": "_c", "_rs": "_s", "_rcx": "_cx"},
        row_number=None,
        chunks=chunks,
    ).where(F.col("_kind") != 0)
    edges = scanned.groupBy(*by, F.col("_of").alias(position)).agg(
        F.max(F.when(F.col("_kind") == 1, F.coalesce("_rc", F.lit(0)))).alias("_hc"),
        F.max(F.when(F.col("_kind") == -1, F.coalesce("_rc", F.lit(0)))).alias("_lc"),
        F.max(F.when(F.col("_kind") == 1, F.col("_rs"))).alias("_hs"),
        F.max(F.when(F.col("_kind") == -1, F.col("_rs"))).alias("_ls"),
        F.max(F.when(F.col("_kind") == 1, F.coalesce("_rcx", F.lit(0)))).alias("_hx"),
        F.max(F.when(F.col("_kind") == -1, F.coalesce("_rcx", F.lit(0)))).alias("_lx"),
    )
    bands = edges.select(
        *by,
        F.col(position).cast(df.schema[position].dataType).alias(position),
        (F.col("_hc") - F.col("_lc")).alias(count_name),
        F.when(F.col("_hx") - F.col("_lx") > 0, F.coalesce("_hs", F.lit(0)) - F.coalesce("_ls", F.lit(0))).alias(sum_name),
    )
    null_bands = distinct.where(F.col(position).isNull()).select(
        *by, F.col(position), F.col("_c").alias(count_name), F.col("_s").alias(sum_name)
    )
    all_bands = bands.unionByName(null_bands.select(*bands.columns))
    j = join_on_keys(df, all_bands, [*by, position])
    cols = [*df.columns, count_name] + ([sum_name] if value else [])
    return j.select(*cols)


def neighbor_values(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, chunks: int | None = None
) -> DataFrame:
    """Add ``previous``, ``next``, ``first`` and ``last`` (the value in the neighbouring rows and at
    both ends of the group in ``order``) and ``change`` (value minus previous), skew-safe."""
    scanned = ordered_scan(
        df, by, order, previous={"previous": value}, following={"next": value}, row_number="_rn",
        group_size="_n", chunks=chunks,
    )
    ends = scanned.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_n"))).groupBy(*by).agg(
        F.max_by(F.col(value), F.col("_rn") == 1).alias("first"),
        F.max_by(F.col(value), F.col("_rn") == F.col("_n")).alias("last"),
    )
    joined = join_on_keys(scanned, ends, by)
    return joined.select(
        *df.columns, "previous", "next", "first", "last", (F.col(value) - F.col("previous")).alias("change")
    )


def over_row_frames(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    before: int,
    after: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    chunks: int | None = None,
) -> DataFrame:
    """Columns that depend on up to ``before`` rows before and ``after`` rows after each row, skew-safe.

    ``compute(rows, window)`` adds the columns to ``rows``, where ``window`` takes a group's rows in
    order. It first runs within range chunks, which is right for all rows but those whose frame reaches
    over the end of a chunk. These few are computed again together with the rows around them. So a
    row is laid out once, whatever the length of its frame, and no task gets a whole hot group.
    """
    key_exprs, gk = null_safe_keys(df, by)
    keys = [*gk, "_chunk"]
    range_keys = [*[F.col(k).asc() for k in gk], *order]
    base = df.select("*", *key_exprs)
    ranged = base.repartitionByRange(int(chunks), *range_keys) if chunks else base.repartitionByRange(*range_keys)
    placed = ranged.withColumn("_chunk", F.spark_partition_id())
    placed = placed.withColumn("_at", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    frames = Window.partitionBy(*keys).orderBy("_at")
    work_dir(df.sparkSession)  # sets the checkpoint folder of a local session
    local = compute(placed, frames).checkpoint()
    columns = [c for c in local.columns if c not in (*keys, "_at")]

    # Chunks of groups that have several, by the group-wide numbers (begin, end] of their rows. Chunks are
    # ranges, so at most one group goes on from a chunk to the next: this table has under two rows per chunk.
    group = Window.partitionBy(*gk)
    ordered = group.orderBy("_chunk")
    sizes = local.groupBy(*keys).agg(F.max("_at").alias("_rows"))
    parts = sizes.select(*keys, F.sum("_rows").over(ordered).alias("_end"), "_rows", F.count(F.lit(1)).over(group).alias("_parts"))
    parts = parts.where("_parts > 1").select(*keys, (F.col("_end") - F.col("_rows")).alias("_begin"), "_end")
    here, near = F.struct("_chunk", "_begin", "_end"), ordered.rowsBetween(-before, after)
    around = parts.withColumn("_near", F.collect_list(here).over(near)).withColumn("_from", F.explode("_near")).where(
        (F.col("_from._end") > F.col("_begin") - before) & (F.col("_from._begin") < F.col("_end") + after)
    )
    around = around.select(*gk, F.col("_chunk").alias("_to"), F.col("_from._chunk").alias("_chunk"),
                           F.col("_from._begin").alias("_offset"), "_begin", "_end")

    at, reach = F.col("_offset") + F.col("_at"), before + after
    start, end = F.col("_begin"), F.col("_end")
    needed = (F.lit(before > 0) & (at > start - before) & (at <= start + reach)) | (
        F.lit(after > 0) & (at > end - reach) & (at <= end + after)
    )
    at_edge = (F.col("_to") == F.col("_chunk")) & ((at <= start + before) | (at > end - after))
    context = local.join(F.broadcast(around), keys).where(needed).select(
        *df.columns, *gk, F.col("_to").alias("_chunk"), at.alias("_at"), at_edge.alias("_edge")
    )
    edges = compute(context, frames).where("_edge").select(*columns)
    inner = local.join(F.broadcast(parts), keys, "left").where(
        F.col("_end").isNull() | ((F.col("_at") > before) & (F.col("_at") <= end - start - after))
    )
    return inner.select(*columns).unionByName(edges)


def rolling_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    start: int | None,
    end: int = 0,
    *,
    sum_name: str = "rolling_sum",
    count_name: str = "rolling_count",
    chunks: int | None = None,
) -> DataFrame:
    """Sum and count of the non-null ``value`` over the rows ``start .. end`` relative to each row
    (a ROWS frame; ``start=None`` means from the first row of the group), skew-safe.

    A frame from the group's first row reads the running sum of a skew-safe ordered scan at row
    ``r + end``. A finite frame is an ordinary window within range chunks (see ``over_row_frames``), so
    every sum adds only the frame's own values, with no cancellation between large running totals. The
    sum is NULL when the frame holds no non-null value.
    """
    end = int(end)
    if start is None:
        marked = df.withColumn("_nn", F.when(F.col(value).isNotNull(), 1).otherwise(0))
        scanned = ordered_scan(marked, by, order, sums={"_s": value, "_c": "_nn"}, row_number="_rn",
                               group_size="_n", chunks=chunks)
        keyed_cols, keys = null_safe_keys(scanned, by, "_r")
        base = scanned.select("*", *keyed_cols).withColumn("_at", F.least(F.col("_rn") + F.lit(end), F.col("_n")))
        running = base.select(*keys, F.col("_rn").alias("_at"), F.col("_s").alias("_fs"), F.col("_c").alias("_fc"))
        out = base.join(running, on=[*keys, "_at"], how="left")
        count = F.when(F.col("_at") >= 1, F.coalesce("_fc", F.lit(0))).otherwise(F.lit(0))
        return out.select(*df.columns, F.when(count > 0, F.col("_fs")).alias(sum_name),
                          count.cast("bigint").alias(count_name))
    start = int(start)
    if start > end:
        empty = F.sum(value).over(Window.partitionBy(*by).rowsBetween(0, 0))
        return df.select("*", F.when(F.lit(False), empty).alias(sum_name), F.lit(0).cast("bigint").alias(count_name))

    def frame(rows: DataFrame, window: WindowSpec) -> DataFrame:
        over = window.rowsBetween(start, end)
        return rows.select("*", F.sum(value).over(over).alias(sum_name), F.count(value).over(over).alias(count_name))

    return over_row_frames(df, by, order, max(0, -start), max(0, end), frame, chunks)


def median_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    rows: int,
    *,
    median_name: str = "median",
    count_name: str = "earlier_rows",
    chunks: int | None = None,
) -> DataFrame:
    """The exact median of ``value`` over the up to ``rows`` rows before each row, and their number, skew-safe.

    The median is a double, the mean of the middle two for an even number of values. NULL and NaN
    values count as rows but not for the median, which is NULL where no value is left. A task passes its
    rows once and keeps only the last ``rows`` values, in order of age and of size.
    """

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent, by_size = deque(), []
        for batch in batches:
            found, counts = [], []
            for first, v in zip(batch.column("_first").to_pylist(), batch.column("_value").to_pylist()):
                if first:
                    recent.clear()
                    by_size.clear()
                n = len(by_size)
                counts.append(len(recent))
                found.append((by_size[(n - 1) // 2] + by_size[n // 2]) / 2 if n else None)
                v = None if v is None or v != v else v
                recent.append(v)
                if v is not None:
                    insort(by_size, v)
                if len(recent) > rows and (oldest := recent.popleft()) is not None:
                    del by_size[bisect_left(by_size, oldest)]
            columns = [*batch.columns[:-2], pa.array(found, pa.float64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-2], median_name, count_name])

    def frame(placed: DataFrame, window: WindowSpec) -> DataFrame:
        schema = T.StructType([*placed.schema.fields, T.StructField(median_name, T.DoubleType()),
                               T.StructField(count_name, T.LongType())])
        marked = placed.select("*", (F.row_number().over(window) == 1).alias("_first"), F.col(value).cast("double").alias("_value"))
        return marked.mapInArrow(medians, schema)  # the window leaves each task's rows in order

    return over_row_frames(df, by, order, rows, 0, frame, chunks)


def expand_copies(df: DataFrame, copies: str, out: str = "_copy", block: int = 100_000) -> DataFrame:
    """One row per copy: a row with ``copies`` = m becomes m rows numbered 1..m in ``out``.

    Rows with at most ``block`` copies expand where they are. Rows with more are first cut into
    blocks of ``block`` copies, the (few) block rows are spread round-robin over the tasks, and
    each block expands in its own task, so a row standing for a third of the table never expands
    in one task.
    """
    block = int(block)
    small = df.where(F.col(copies) <= block).withColumn(out, F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                                                  F.col(copies).cast("bigint"))))
    big = df.where(F.col(copies) > block)
    blocks = big.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(copies) / F.lit(block)).cast("bigint") - 1))
    )
    # an explicit partition count: adaptive execution must not merge the few block rows back
    # into one task, since each of them expands into ``block`` rows
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, F.xxhash64(F.col("_block"), *[F.col(c) for c in big.columns]))
    first = F.col("_block") * F.lit(block) + 1
    last = F.least((F.col("_block") + 1) * F.lit(block), F.col(copies).cast("bigint"))
    spread = blocks.withColumn(out, F.explode(F.sequence(first, last))).drop("_block")
    return small.unionByName(spread)


def ordered_scan_with_copies(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    *,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    row_number: str | None = "row_number",
    group_size: str | None = None,
    chunks: int | None = None,
    block: int = 100_000,
) -> DataFrame:
    """``ordered_scan`` for tables whose rows equal in every column are interchangeable copies.

    Copies are counted map-side into one weighted row before any shuffle, the weighted rows are
    scanned, and the copies are expanded again in balanced blocks (``expand_copies``). A group of
    copies holding a large share of the table therefore never sits in one chunk or one task.
    ``sums``, ``previous`` and ``following`` name columns of ``df``.
    """
    sums = dict(sums or {})
    previous = dict(previous or {})
    following = dict(following or {})
    cols = list(df.columns)
    weighted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    scan_sums = {"_rows": "_m"}
    for i, c in enumerate(sums.values()):
        weighted = weighted.withColumn(f"_wx{i}", F.col(c) * F.col("_m")).withColumn(
            f"_wc{i}", F.when(F.col(c).isNotNull(), F.col("_m"))
        )
        scan_sums[f"_sx{i}"] = f"_wx{i}"
        scan_sums[f"_sc{i}"] = f"_wc{i}"
    scanned = ordered_scan(
        weighted, by, order, sums=scan_sums,
        previous={f"_pd{i}": c for i, c in enumerate(previous.values())},
        following={f"_fd{i}": c for i, c in enumerate(following.values())},
        row_number=None, chunks=chunks,
    )
    if group_size:
        scanned = with_group_stats(scanned, by, [F.sum("_m").alias("_gsize")])
    rows = expand_copies(scanned, "_m", "_j", block)
    j = F.col("_j")
    out = [F.col(c) for c in cols]
    if row_number:
        out.append((F.col("_rows") - F.col("_m") + j).cast("bigint").alias(row_number))
    if group_size:
        out.append(F.col("_gsize").cast("bigint").alias(group_size))
    for i, (name, c) in enumerate(sums.items()):
        nonnull_before = F.coalesce(F.col(f"_sc{i}"), F.lit(0)) - F.when(F.col(c).isNotNull(), F.col("_m")).otherwise(0)
        before = F.when(F.col(c).isNotNull(), F.col(f"_sx{i}") - F.col(c) * F.col("_m")).otherwise(F.col(f"_sx{i}"))
        value = F.when(
            F.col(c).isNotNull(), F.when(nonnull_before > 0, before).otherwise(F.lit(0)) + F.col(c) * j
        ).otherwise(F.when(nonnull_before > 0, before))
        out.append(value.alias(name))
    for i, (name, c) in enumerate(previous.items()):
        out.append(F.when(j == 1, F.col(f"_pd{i}")).otherwise(F.col(c)).alias(name))
    for i, (name, c) in enumerate(following.items()):
        out.append(F.when(j == F.col("_m"), F.col(f"_fd{i}")).otherwise(F.col(c)).alias(name))
    return rows.select(*out)
