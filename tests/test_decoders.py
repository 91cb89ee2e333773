"""Tag decoders and page classifiers on hand-written examples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tagtrail.functions.pages import app_screen_labels, version_at_least, web_page_labels
from tagtrail.functions.tags import (mail_device, new_arrival_email_id, push_tag_parts, send_date_of,
                                     token)
from tagtrail.plans.reports import age_band


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


def test_send_date_needs_a_valid_date(spark):
    assert _one(spark, "20240105_pc_w", send_date_of) == date(2024, 1, 5)
    assert _one(spark, "(not set)", send_date_of) is None
    assert _one(spark, "20241340_pc", send_date_of) is None
    assert _one(spark, None, send_date_of) is None


def test_tokens_drop_empty_pieces(spark):
    assert _one(spark, "a__b_c", lambda c: token(c, 2)) == "b"
    assert _one(spark, "a_b", lambda c: token(c, 3)) is None


def test_mail_device_and_email_ids(spark):
    assert _one(spark, "20240105_pc_w_12345678", mail_device) == 2
    assert _one(spark, "20240105_mo_w_12345678", mail_device) == 1
    assert _one(spark, "20240105", mail_device) == 99
    assert _one(spark, "2024010500001234567_PC_03", new_arrival_email_id) == 1234567
    assert _one(spark, "202401050000_PC_03", new_arrival_email_id) is None


def test_push_tags(spark):
    df = spark.createDataFrame([("x-PUSH_M001_01_20240105",), ("PUSH_P123_a_20241399",), ("nothing",)], "v string")
    parts = push_tag_parts(F.col("v"))
    got = [tuple(r) for r in df.select(parts["kind"], parts["key"], parts["send_date"]).collect()]
    assert got == [("M", "M001_01", date(2024, 1, 5)), ("P", "P123_a", None), (None, None, None)]


def test_web_page_labels(spark):
    cases = {
        "/": [1, 9],
        "/sp/shop/abc/": [2, 3, 9],
        "/men-brand/xyz/?q=1": [2, 4, 9],
        "/home-shop/abc/": [2, 9],
        "/search/?q=stone": [2, 6, 9],
        "/shop/abc/goods/123/": [7, 9],
        "/shop/": [8, 9],
        "/help/shop/": [8, 9],
        "/goods-sale/1/": [7, 9],
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: sorted(r.x) for r in df.select("p", web_page_labels(F.col("p")).alias("x")).collect()}
    assert got == {k: sorted(v) for k, v in cases.items()}


def test_app_versions_compare_numerically(spark):
    df = spark.createDataFrame([("5.10.0",), ("5.4.0",), ("5.3.9",), ("x",)], "v string")
    got = [r.x for r in df.select(version_at_least(F.col("v"), 5, 4, 0).alias("x")).collect()]
    assert got == [True, True, False, None]


def test_app_screen_labels(spark):
    rows = [("home/", "APPVIEW", "5.4.0", "ios", [1, 9]),
            ("home/", "APPVIEW", "5.3.0", "ios", [8, 9]),
            ("history", "APPVIEW", "4.0.0", "android", [1, 9]),
            ("search/?p_tbid=12", "APPVIEW", "6.0.0", "ios", [2, 4, 9]),
            ("home/search/?p_tycid=3", "APPVIEW", "6.0.0", "ios", [1, 2, 5, 9]),
            ("fav/search/?p_tycid=3", "APPVIEW", "6.0.0", "ios", [2, 5, 9]),
            ("search/top", "APPVIEW", "6.0.0", "ios", [8, 9]),
            ("tab/goods/5/", "APPVIEW", "6.0.0", "ios", [7, 9]),
            (None, "EVENT", "6.0.0", "ios", [9])]
    df = spark.createDataFrame([r[:4] for r in rows], "s string, t string, v string, o string")
    got = [sorted(r.x) for r in df.select(app_screen_labels(F.col("s"), F.col("t"), F.col("v"), F.col("o"))
                                          .alias("x")).collect()]
    assert got == [r[4] for r in rows]


def test_age_bands_at_boundaries(spark):
    rows = [(date(2004, 3, 1),), (date(2004, 2, 29),), (date(1964, 3, 1),), (date(1964, 2, 29),),
            (date(1900, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "b date")
    got = [r.x for r in df.select(age_band(F.col("b"), date(2024, 2, 29)).alias("x")).collect()]
    assert got == [1, 2, 9, 10, 99, 99]
