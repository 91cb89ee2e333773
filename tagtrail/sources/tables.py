"""Access to the input tables under one root folder.

Each table is Parquet, stored as ``<root>/<name>.parquet`` (a file or a
partitioned folder). Readers stay lazy so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy handles on the shop's input tables under ``root``."""

    NAMES = (
        "web_sessions", "campaign_mapping", "mail_sends", "mail_recipients",
        "member_emails", "offer_log", "push_log", "shop_orders", "order_lines",
        "sku_catalog", "favorite_log", "shop_members", "notice_log",
        "new_arrival_lists", "legacy_log", "db_log",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        # Each table is opened once per instance: opening lists its files,
        # which for a session log of thousands of shard folders is not free.
        if name in Tables.NAMES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.root, name)
            return self._frames[name]
        raise AttributeError(name)
