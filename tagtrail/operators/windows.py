"""Window operators: newest row per key, change points, growth, ranks, ntiles.

Every window gets a total order (explicit tie-breakers), so results do not
depend on input partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.operators.lookup import bounded_broadcast
from tagtrail.operators.rates import fraction
from tagtrail.session import cut_lineage


def latest_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row per ``keys`` under ``order`` (put newest first).

    ``row_number() == 1`` is planned as a window group limit, so each task
    keeps one row per key before the window sort completes.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedupe_known_keys(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Newest row per ``keys`` where every key is set; rows with a NULL key all stay.

    Splitting the NULL-key rows off first keeps a NULL hot key (anonymous
    devices) out of the window's shuffle partition.
    """
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return latest_per_key(df.where(known), keys, order).unionByName(df.where(~known))


# Rows per range of the range-partitioned operators (each range is sorted by one task).
ROWS_PER_RANGE = 2_000_000


def in_ranges(df: DataFrame, order: list[Column], ranges: int | None = None) -> DataFrame:
    """``df`` in range partitions of ``order``, saved together with their number ``_part``.

    Boundaries come from a sample, and another run of the same plan may draw
    other ones. So the rows are saved with the number of their range, and sizes,
    last rows and positions are all derived from those saved rows. ``ranges``
    defaults to one per ``ROWS_PER_RANGE`` rows; a single range needs no boundaries.
    """
    saved = cut_lineage(df)  # sampling and partitioning read the rows, not the plan behind them
    if ranges is None:
        ranges = max(1, -(-saved.count() // ROWS_PER_RANGE))
    if ranges == 1:
        return saved.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(1)))  # always 0, and still a column to join on
    return cut_lineage(saved.repartitionByRange(ranges, *order).withColumn("_part", F.spark_partition_id()))


def with_positions(df: DataFrame, order: list[Column], out: str = "position", total: str = "total",
                   ranges: int | None = None) -> DataFrame:
    """``df`` with each row's place in ``order``, counted from 0, and the number of all rows.

    ``order`` must be total. A place is the place inside the range plus the rows
    of the ranges before it (one row per range), so no task sorts everything.
    """
    ranged = in_ranges(df, order, ranges)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias(total))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (ranged.withColumn("_inside", inside).join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_inside") + F.col("_offset")).drop("_part", "_inside", "_offset"))


def keep_changes(df: DataFrame, key: str, order: list[str], value: str, ranges: int | None = None) -> DataFrame:
    """First row per ``key`` and every row whose ``value`` differs from the previous row's.

    Rows are ordered by ``key`` then ``order`` (ascending). Instead of one
    window per key (a hot key would sit in one task), the rows are
    range-partitioned on the full sort order; each range computes ``lag``
    locally, and the first row of a range takes its predecessor from the last
    row of the preceding non-empty range (a table of one row per range).
    """
    sort = [key, *order]
    ranged = in_ranges(df, [F.col(c) for c in sort], ranges)
    w = Window.partitionBy("_part").orderBy(*sort)
    local = (ranged.withColumn("_prev_key", F.lag(key).over(w))
             .withColumn("_prev_val", F.lag(value).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    lasts = ranged.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(*sort)).alias("last"))
    prev_last = lasts.select(
        "_part", F.lag("last").over(Window.orderBy("_part")).alias("_before"))
    j = local.join(F.broadcast(prev_last), "_part", "left")
    first_in_range = F.col("_rn") == 1
    prev_key = F.when(first_in_range, F.col("_before.k")).otherwise(F.col("_prev_key"))
    prev_val = F.when(first_in_range, F.col("_before.v")).otherwise(F.col("_prev_val"))
    keep = prev_key.isNull() | (prev_key != F.col(key)) | ~prev_val.eqNullSafe(F.col(value))
    return j.where(keep).drop("_part", "_prev_key", "_prev_val", "_rn", "_before")


def with_previous(totals: DataFrame, keys, period: str, current, value: str, prev_name: str) -> DataFrame:
    """``keys`` and ``value`` of the ``current`` period, with ``prev_name`` = the value of the one before (NULL if none).

    ``totals`` holds both periods, with one row per ``keys`` and ``period``; it is read once. A NULL
    key names nothing, so it has no value before.
    """
    now = F.col(period) == F.lit(current)
    named = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return (totals.groupBy(*keys).agg(F.max(F.when(now, F.col(value))).alias(value),
                                      F.max(F.when(~now & named, F.col(value))).alias(prev_name))
            .where(F.col(value).isNotNull()))


def growth(value: str, prev: str) -> Column:
    """``value / prev`` to 4 places, NULL when ``prev`` is NULL or 0."""
    return fraction(value, prev, places=4, precision=20)


def with_rank_desc(df: DataFrame, metric: str, out: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``out`` = descending rank with gaps of ``metric`` over the
    whole frame; a NULL metric gets a NULL rank."""
    return with_ranks_desc(df, {metric: out}, ranges)


def with_ranks_desc(df: DataFrame, ranks: dict[str, str], ranges: int | None = None) -> DataFrame:
    """``df`` with descending ranks (gaps for ties, NULL metric -> NULL rank)
    for each ``metric -> output column`` of ``ranks``.

    A rank is one more than the number of rows with a larger value. So the rows are
    counted per value, and running totals over the different values give all
    ranks. However many rows share a value, or have none, they are only counted, and
    none of them is sorted. The rows are saved once for all ranks.
    """
    ranked = saved = cut_lineage(df)
    for metric, out in ranks.items():
        counts = saved.where(F.col(metric).isNotNull()).groupBy(F.col(metric).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        table = bounded_broadcast(_running_totals(counts, F.col("_value").desc(), "_n", "_larger", ranges))
        with_value = (ranked.where(F.col(metric).isNotNull()).join(table, F.col(metric) == F.col("_value"))
                      .select(*ranked.columns, (F.col("_larger") + 1).cast("int").alias(out)))
        ranked = with_value.unionByName(ranked.where(F.col(metric).isNull()).withColumn(out, F.lit(None).cast("int")))
    return ranked


def _running_totals(df: DataFrame, order: Column, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over all rows before this one in ``order``.

    Each range adds up its own rows and starts from the totals of the ranges before it.
    """
    ranged = in_ranges(df, [order], ranges)
    before = lambda w: F.coalesce(F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranged.groupBy("_part").agg(F.sum(value).alias(value)).select("_part", before(Window.orderBy("_part")).alias("_start"))
    return (ranged.withColumn(out, before(Window.partitionBy("_part").orderBy(order)))
            .join(F.broadcast(starts), "_part").withColumn(out, F.col(out) + F.col("_start")).drop("_part", "_start"))


def equal_count_buckets(df: DataFrame, value: str, tie: str, n: int = 10,
                        bucket_col: str = "bucket", ranges: int | None = None) -> DataFrame:
    """``ntile(n)`` over ``value`` descending (ties by ``tie`` ascending), without a global sort in one task.

    The bucket follows from a row's position by the ntile rule: with ``N`` rows,
    ``q = N div n`` and ``r = N mod n``, the first ``r`` buckets hold ``q + 1`` rows.
    """
    pos = with_positions(df, [F.col(value).desc(), F.col(tie).asc()], "_p", "_total", ranges)
    div = lambda a, b: F.call_function("div", a, b)
    q = div(F.col("_total"), F.lit(n))
    r = F.col("_total") % n
    big = r * (q + 1)
    bucket = (F.when(F.col("_p") < big, div(F.col("_p"), q + 1) + 1)
              .otherwise(r + div(F.col("_p") - big, F.greatest(q, F.lit(1))) + 1))
    return pos.withColumn(bucket_col, bucket.cast("int")).drop("_total", "_p")


def densify_hours(counts: DataFrame, keys: list[str], measures: list[str],
                  hour_col: str = "hour") -> DataFrame:
    """Every observed key combination x hours 0-23, measures 0 where absent.

    The hour spine is a 24-row literal, the only cross product in the jobs.
    """
    spine = counts.sparkSession.range(24).select(F.col("id").cast("int").alias(hour_col))
    base = counts.select(*keys).distinct().crossJoin(F.broadcast(spine))
    same = [F.col(f"b.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*keys, hour_col]]
    out = base.alias("b").join(counts.alias("c"), same, "left")
    return out.select(*[f"b.{k}" for k in [*keys, hour_col]],
                      *[f"c.{k}" for k in counts.columns if k not in [*keys, hour_col]]).fillna(0, subset=measures)
