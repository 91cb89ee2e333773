"""Bag comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("web_sessions", "campaign_mapping", "mail_sends", "mail_recipients", "member_emails",
          "offer_log", "push_log", "shop_orders", "order_lines", "sku_catalog", "favorite_log",
          "shop_members", "notice_log", "new_arrival_lists", "legacy_log", "db_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, con, sql: str) -> int:
    cols = spark_df.columns
    got = bag(tuple(r[c] for c in cols) for r in spark_df.collect())
    want_rel = con.sql(sql)
    assert list(want_rel.columns) == cols, (want_rel.columns, cols)
    want = bag(want_rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]}, extra {list(extra)[:3]}")
    return sum(want.values())
