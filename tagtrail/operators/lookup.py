"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task instead of being
# shuffled. Campaign mappings and code lists are far below it.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    The check reads at most ``max_rows + 1`` rows of the (small, filtered)
    dimension. Above the bound the join falls back to a shuffled join that AQE
    may still turn into a broadcast when the runtime size allows it.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


# Rows of one key that one task joins, where the dimension is too large to be shipped.
ROWS_PER_KEY = 1_000_000


def lookup_join(df: DataFrame, dim: DataFrame, on: dict[str, str], how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT,
                rows_per_key: int = ROWS_PER_KEY) -> DataFrame:
    """``df`` joined to ``dim`` where each column of ``on`` equals its partner in ``dim``.

    A dimension of at most ``max_rows`` rows is shipped to every task. Beyond that both
    sides are shuffled, and hot keys are split: a key with more than ``rows_per_key`` rows
    is dealt out over several tasks, each with its own copy of the key's few dimension rows.
    """
    same = [F.col(a) == F.col(b) for a, b in on.items()]
    if dim.limit(max_rows + 1).count() <= max_rows:
        return df.join(F.broadcast(dim), same, how)
    keys = list(on)
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    # At most one key for each ``rows_per_key`` rows.
    hot = F.broadcast(df.where(known).groupBy(*[F.col(k).alias(f"_hot_{k}") for k in keys])
                      .agg(F.ceil(F.count(F.lit(1)) / rows_per_key).alias("_parts")).where("_parts > 1"))
    parts = F.coalesce("_parts", F.lit(1))
    split = lambda rows, names: rows.join(hot, [F.col(n) == F.col(f"_hot_{k}") for k, n in zip(keys, names, strict=True)], "left")
    # Rows without a key match nothing and are dealt out as well.
    spread = F.when(known, F.pmod(F.xxhash64(*df.columns), parts)).otherwise(F.xxhash64(*df.columns))
    left = split(df, keys).select(*df.columns, spread.alias("_part"))
    right = split(dim, on.values()).select(*dim.columns, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_copy"))
    return left.join(right, [*same, F.col("_part") == F.col("_copy")], how).drop("_part", "_copy")


def lookup_campaign(df: DataFrame, mapping: DataFrame, key, channel: int | None = None,
                    detail: int | None = None, how: str = "inner") -> DataFrame:
    """Join tag parameters to campaigns through the mapping slice of a channel
    (and detail): adds ``campaign_id`` and ``mapped_detail``. ``how`` is
    'inner' (unmapped rows dropped) or 'left' (kept with NULLs)."""
    m = mapping
    if channel is not None:
        m = m.where(F.col("channel") == channel)
    if detail is not None:
        m = m.where(F.col("detail") == detail)
    dim = m.select(F.col("parameter").alias("_parameter"), "campaign_id",
                   F.col("detail").cast("tinyint").alias("mapped_detail"))
    rows = df.withColumn("_key", F.col(key) if isinstance(key, str) else key)
    return lookup_join(rows, dim, {"_key": "_parameter"}, how).drop("_key", "_parameter")
