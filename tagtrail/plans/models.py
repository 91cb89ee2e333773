"""File exchange with an external prediction model.

Member features are computed from orders and member attributes; a training
set is published dated the day before the run, prediction features and the
member lists of sets A and B dated the run day. Scores come back as files
per set and are rendered with fixed decimals, joined to members and flagged.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import GUEST_MEMBER_ID
from tagtrail.functions.time import ntz_literal
from tagtrail.sources.files import fixed_decimals, publish_dated, read_scores

LABEL_DAYS = 30


def member_features(members: DataFrame, orders: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Per member, as of ``as_of``: orders and spend of the previous year, days
    since the last order, sex, age in whole years and membership days."""
    since = as_of - timedelta(days=365)
    o = orders.where((F.col("mall_id") == 1) & (F.col("member_id") != GUEST_MEMBER_ID)
                     & (F.col("ordered_at") >= ntz_literal(since)) & (F.col("ordered_at") < ntz_literal(as_of)))
    spend = (lines.where(F.col("cancel_flag") == 0).groupBy("order_id")
             .agg(F.sum(F.col("price") * F.col("quantity")).alias("amount")))
    per_member = (o.join(spend, "order_id", "left").groupBy("member_id")
                  .agg(F.count_distinct("order_id").alias("orders"),
                       F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
                       F.max("ordered_at").alias("last_order_at")))
    at = ntz_literal(as_of)
    m = members.select("member_id", "sex", "birthday", "joined_at")
    return (m.join(per_member, "member_id", "left").select(
        "member_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(20,2)").alias("spend"),
        F.timestamp_diff("DAY", F.col("last_order_at"), at).alias("days_since_order"),
        "sex", F.timestamp_diff("YEAR", F.col("birthday").cast("timestamp_ntz"), at).alias("age"),
        F.timestamp_diff("DAY", F.col("joined_at"), at).alias("member_days")))


def model_sets(members: DataFrame) -> DataFrame:
    """Members split into sets A and B by a stable hash of the member id."""
    return members.select("member_id", F.when(F.pmod(F.xxhash64("member_id"), F.lit(2)) == 0, "A")
                          .otherwise("B").alias("model_set"))


def training_set(members: DataFrame, orders: DataFrame, lines: DataFrame, day: date) -> DataFrame:
    """Features as of ``day - 30`` with the label 'ordered in the following 30 days'."""
    as_of = day - timedelta(days=LABEL_DAYS)
    f = member_features(members, orders, lines, as_of)
    later = (orders.where((F.col("mall_id") == 1) & (F.col("ordered_at") >= ntz_literal(as_of))
                          & (F.col("ordered_at") < ntz_literal(day)))
             .select("member_id").distinct().withColumn("label", F.lit(1)))
    return f.join(later, "member_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))


def export_model_inputs(members: DataFrame, orders: DataFrame, lines: DataFrame, run_day: date,
                        root: str) -> dict[str, str]:
    """Publish the training set (dated the day before) and, per set A and B,
    prediction features and member lists (dated the run day). Returns the folders."""
    out = {"training": publish_dated(training_set(members, orders, lines, run_day - timedelta(days=1)),
                                     root, run_day - timedelta(days=1), "training")}
    features = member_features(members, orders, lines, run_day).join(model_sets(members), "member_id")
    for s in ("A", "B"):
        part = features.where(F.col("model_set") == s)
        out[f"features_{s}"] = publish_dated(part.drop("model_set"), root, run_day, f"features_{s}")
        out[f"members_{s}"] = publish_dated(part.select("member_id"), root, run_day, f"members_{s}")
    return out


def import_model_scores(spark, score_paths: dict[str, str], members: DataFrame,
                        threshold: float) -> DataFrame:
    """Scores of sets A and B with ten fixed decimals, joined to members,
    flagged when at or above ``threshold``."""
    parts = []
    for s, path in score_paths.items():
        parts.append(read_scores(spark, path).withColumn("model_set", F.lit(s)))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    joined = scores.join(members.select(F.col("member_id").alias("id"), "sex", "mall_id"), "id")
    return joined.select("model_set", F.col("id").alias("member_id"),
                         fixed_decimals(F.col("score")).alias("score"),
                         (F.col("score").try_cast("decimal(38,10)") >= F.lit(threshold)).alias("flagged"),
                         "sex", "mall_id")
