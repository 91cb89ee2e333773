"""Scans of the nested analytics session log.

The log holds one row per session and daily shard for four properties. A
session that spans midnight, or arrives late, is stored again in a later
shard; rows that are identical except for ``shard_date`` are one session.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scan_sessions(sessions: DataFrame, properties, start: date | None = None,
                  end: date | None = None) -> DataFrame:
    """Rows of the given properties with ``start <= shard_date <= end``.

    The filters are literal predicates on the partition columns, so a
    partitioned log is pruned to the shards asked for and a flat file gets
    them as pushed Parquet filters.
    """
    cond = F.col("property").isin(list(properties))
    if start is not None:
        cond = cond & (F.col("shard_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("shard_date") <= F.lit(end))
    return sessions.where(cond)


def content_fingerprint(sessions: DataFrame) -> list[Column]:
    """Two independent hashes of every column except ``shard_date``.

    Copies of one session stored in several shards hash alike, so grouping on
    the hashes plus the session's key fields removes the copies without
    shuffling the nested rows themselves. The row is first rendered as JSON
    with NULL fields kept, because Spark's hash functions skip NULLs: hashing
    the values directly would not tell a NULL list from an empty one.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in sessions.columns if c != "shard_date"]),
                     {"ignoreNullFields": "false"})
    return [F.xxhash64(body).alias("fp1"), F.hash(body).alias("fp2")]


VISIT_FIELDS = ["property", "visitor_id", "visit_id", "start_epoch"]
# Repeated visit keys (a hash each) that are shipped to every task.
REPEATED_KEYS_LIMIT = 2_000_000


def with_fingerprint(sessions: DataFrame) -> DataFrame:
    """``sessions`` with the hashes ``fp1`` and ``fp2``, by which copies of a row are told from other rows.

    Only rows of one visit with the same start can be copies. A first, narrow scan finds
    the visits that are stored more than once; only their rows are rendered
    and hashed, all others get 0. If there are too many such visits to ship them to
    every task, every row is hashed instead.
    """
    again = (sessions.groupBy(*VISIT_FIELDS).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
             .select(F.xxhash64(*VISIT_FIELDS).alias("_visit")).distinct())
    if again.limit(REPEATED_KEYS_LIMIT + 1).count() > REPEATED_KEYS_LIMIT:
        return sessions.select("*", *content_fingerprint(sessions))
    marked = sessions.join(F.broadcast(again), F.xxhash64(*VISIT_FIELDS) == F.col("_visit"), "left")
    hashes = [F.when(F.col("_visit").isNotNull(), h).otherwise(F.lit(0)) for h in content_fingerprint(sessions)]
    return marked.select(*sessions.columns, *[h.alias(n) for h, n in zip(hashes, ("fp1", "fp2"), strict=True)])
