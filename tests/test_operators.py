"""Operators on small hand-built rows, checked against brute force in Python."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagtrail import session
from tagtrail.operators import windows
from tagtrail.operators.rates import fraction, percent
from tagtrail.operators.windows import (densify_hours, dedupe_known_keys, equal_count_buckets,
                                        keep_changes, with_rank_desc, with_ranks_desc)


def test_percent_rounds_exact_halves_up(spark):
    rows = [(2469, 20000), (1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1, 400)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [Decimal("12.35"), Decimal("12.50"), Decimal("33.33"), Decimal("66.67"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.25")]


def test_fraction_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (12345, 100000)], "a long, b long")
    got = [r[0] for r in df.select(fraction("a", "b")).collect()]
    assert got == [None, Decimal("0.3333"), Decimal("0.1235")]


def test_equal_count_buckets_match_ntile_rule(spark):
    rng = random.Random(7)
    for n_rows in (1, 9, 10, 23, 101):
        rows = [(i, float(rng.choice([5, 10, 10, 20, 30, rng.random() * 100]))) for i in range(n_rows)]
        df = spark.createDataFrame(rows, "member_id long, spend double")
        got = {r.member_id: r.decile for r in
               equal_count_buckets(df, "spend", "member_id", 10, "decile", ranges=4).collect()}
        order = sorted(rows, key=lambda r: (-r[1], r[0]))
        q, r = divmod(n_rows, 10)
        sizes = [q + 1 if b < r else q for b in range(10)]
        want, pos = {}, 0
        for b, size in enumerate(sizes, start=1):
            for m, _ in order[pos:pos + size]:
                want[m] = b
            pos += size
        assert got == want, n_rows


def test_keep_changes_matches_sequential_scan(spark):
    rng = random.Random(3)
    t0 = datetime(2024, 1, 1)
    rows = list({(f"v{rng.randint(0, 3)}", rng.randint(1, 3), t0 + timedelta(minutes=rng.randint(0, 50)))
                 for _ in range(300)})
    df = spark.createDataFrame(rows, "visitor_id string, member_id long, accessed_at timestamp_ntz")
    got = sorted(tuple(r) for r in keep_changes(df, "visitor_id", ["accessed_at", "member_id"],
                                                "member_id", ranges=8)
                 .select("visitor_id", "member_id", "accessed_at").collect())
    want, prev = [], None
    for v, m, t in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        if prev is None or prev[0] != v or prev[1] != m:
            want.append((v, m, t))
        prev = (v, m)
    assert got == sorted(want)


def test_dedupe_known_keys_keeps_all_anonymous_rows(spark):
    t = datetime(2024, 3, 1, 9)
    rows = [(1, None, t, datetime(2024, 1, 1)), (2, None, t, datetime(2024, 1, 2)),
            (3, 7, t, datetime(2024, 1, 1)), (4, 7, t, datetime(2024, 2, 1)), (5, 7, t, None)]
    df = spark.createDataFrame(rows, "id long, member_id long, sent_at timestamp_ntz, modified timestamp_ntz")
    got = sorted(r.id for r in dedupe_known_keys(
        df, ["member_id", "sent_at"], [F.col("modified").desc_nulls_last(), F.col("id").desc()]).collect())
    assert got == [1, 2, 4]


def test_rank_desc_gaps_and_null_metric(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 3.0), ("d", None)], "k string, m double")
    got = {r.k: r.rk for r in with_rank_desc(df, "m", "rk").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": None}


def test_rank_desc_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5, rng.random()])) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, m double")
    vals = [m for _, m in rows if m is not None]
    want = {k: (None if m is None else 1 + sum(v > m for v in vals)) for k, m in rows}
    assert {r.k: r.rk for r in with_rank_desc(df, "m", "rk", ranges=7).collect()} == want
    assert {r.k: r.rk for r in with_ranks_desc(df, {"m": "rk"}).collect()} == want


def test_densify_hours_gives_24_rows_per_key(spark):
    df = spark.createDataFrame([(1, 3, 5), (2, 23, 1)], "campaign_id long, hour int, sends long")
    out = densify_hours(df, ["campaign_id"], ["sends"]).collect()
    assert len(out) == 48
    assert sum(r.sends for r in out) == 6


def test_normalize_timestamps_shifts_zone_and_format(spark):
    from tagtrail.functions.time import normalize_timestamps
    df = spark.createDataFrame([("2024-03-01 15:30:00",), ("bad",)], "t string")
    got = [r.t for r in normalize_timestamps(df, ["t"], "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm").collect()]
    assert got == ["2024/03/02 00:30", None]


def test_lookup_campaign_inner_and_left(spark):
    from tagtrail.operators.lookup import lookup_campaign
    mapping = spark.createDataFrame([(1, 2, "mm001", 1001), (2, 2, "mm001", 5001), (3, 1, "N001_01", 6101)],
                                    "channel int, detail int, parameter string, campaign_id long")
    tags = spark.createDataFrame([("mm001",), ("zz",), (None,)], "source string")
    inner = lookup_campaign(tags, mapping, "source", channel=1, detail=2)
    assert [(r.source, r.campaign_id) for r in inner.collect()] == [("mm001", 1001)]
    left = lookup_campaign(tags, mapping, "source", channel=3, how="left")
    assert sorted((r.source or "", r.campaign_id or 0) for r in left.collect()) == [("", 0), ("mm001", 0), ("zz", 0)]


def test_materialize_replace_and_append(spark, tmp_path):
    from datetime import date
    from tagtrail.operators.refresh import StoredTable, materialize
    schema = "d date, v long"
    t = StoredTable(spark, str(tmp_path / "t"), spark.createDataFrame([], schema).schema, ["d"])
    materialize(t, spark.createDataFrame([(date(2024, 1, 1), 1)], schema), "append")
    materialize(t, spark.createDataFrame([(date(2024, 1, 2), 2)], schema), "append")
    assert t.read().count() == 2
    materialize(t, spark.createDataFrame([(date(2024, 1, 3), 3)], schema), "replace")
    assert [tuple(r) for r in t.read().collect()] == [(date(2024, 1, 3), 3)]


def test_long_running_report(spark):
    from tagtrail.plans.extracts import long_running_report
    now = datetime(2024, 3, 15, 12, 0, 0)
    # Made-up query and session log rows for the test.
    queries = spark.createDataFrame([
        (1, "etl", now - timedelta(minutes=30), now - timedelta(minutes=20), "select 'a'\tfrom t"),
        (2, "etl", now - timedelta(minutes=10), now - timedelta(seconds=100), "select 1"),
        (3, "etl", now - timedelta(minutes=50), None, "queued"),
        (4, "admin", now - timedelta(hours=2), now - timedelta(hours=2), "vacuum")],
        "session_id long, user_name string, submitted_at timestamp_ntz, started_at timestamp_ntz, text string")
    sessions = spark.createDataFrame([
        (7, "bi", now - timedelta(minutes=61), "active", "x" * 300),
        (8, "bi", now - timedelta(minutes=59), "active", "y"),
        (9, "bi", now - timedelta(hours=3), "idle", "z")],
        "session_id long, user_name string, connected_at timestamp_ntz, status string, text string")
    out = {(r.kind, r.session_id): r for r in long_running_report(queries, sessions, now, "admin").collect()}
    assert set(out) == {("query", 1), ("session", 7)}
    assert out[("query", 1)].seconds == 1200 and "\t" not in out[("query", 1)].text
    assert len(out[("session", 7)].text) == 200


def test_ranges_equal_one_plain_window_on_many_rows(spark):
    """Positions, ranks, buckets and changes over 8 ranges of 200,000 rows."""
    rows = spark.range(200_000).select(
        "id", F.xxhash64("id").alias("noise"), (F.abs(F.xxhash64("id", F.lit(1))) % 30_000).alias("value"),
        (F.abs(F.xxhash64("id", F.lit(2))) % 500).alias("key"), F.repeat(F.lit("x"), 20).alias("extra"))
    best = Window.orderBy(F.col("value").desc())
    ranked = windows.with_rank_desc(rows, "value", "r", ranges=8).withColumn("want", F.rank().over(best))
    assert ranked.count() == 200_000 and ranked.where("r <> want").isEmpty()
    tied = Window.orderBy(F.col("value").desc(), "id")
    split = windows.equal_count_buckets(rows, "value", "id", ranges=8).withColumn("want", F.ntile(10).over(tied))
    assert split.count() == 200_000 and split.where("bucket <> want").isEmpty()
    states = rows.withColumn("state", F.col("value") % 2)
    last = F.lag("state").over(Window.partitionBy("key").orderBy("id"))
    want = states.withColumn("last", last).where("last is null or last <> state").select("id")
    got = windows.keep_changes(states, "key", ["id"], "state", ranges=8).select("id")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://head:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session)


def test_allocation_in_whole_numbers(spark):
    from fractions import Fraction

    from tagtrail.operators.rates import allocate
    amounts = [("a", 1, 10), ("a", 2, 2), ("b", 1, 7), ("c", 1, 5), ("a", 3, 0), (None, 1, 3)]
    targets = [("a", "x", 1), ("a", "y", 1), ("a", "z", 5), ("b", "x", 9)]
    df = spark.createDataFrame(amounts, "k string, os int, n long")
    to = spark.createDataFrame(targets, "k string, name string, w int")
    for weight in ("w", None):
        want = []
        for k, os_code, n in amounts:
            mine = [(name, w if weight else 1) for j, name, w in targets if j == k] or [(None, 1)]
            quota = {name: Fraction(n * w, sum(w for _, w in mine)) for name, w in mine}
            share = {name: int(q) for name, q in quota.items()}
            for name in sorted(quota, key=lambda c: (share[c] - quota[c], c))[:n - sum(share.values())]:
                share[name] += 1
            want += [(k, os_code, s, name) for name, s in share.items()]
        got = [tuple(r) for r in allocate(df, to, ["k"], "n", ["name"], weight).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_rows_are_rendered_only_where_visits_repeat(spark):
    from tagtrail.sources.sessions import with_fingerprint
    schema = "property string, shard_date int, visitor_id string, visit_id long, start_epoch long, hits array<string>"
    rows = [("ios", 1, "a", 1, 5, []), ("ios", 2, "a", 1, 5, []), ("ios", 2, "a", 1, 5, None), ("ios", 1, "b", 1, 5, []), (None, 1, "c", 1, 5, None)]
    got = with_fingerprint(spark.createDataFrame(rows, schema)).collect()
    assert [r.fp1 == 0 for r in sorted(got, key=lambda r: (r.visitor_id, r.shard_date))] == [False] * 3 + [True] * 2
    assert len({(r.visitor_id, r.fp1, r.fp2) for r in got}) == 4


def test_hot_keys_of_a_large_dimension_are_split(spark):
    from tagtrail.operators.lookup import lookup_join
    rows = [(f"s{i % 50}" if i % 2 else "hot", i) for i in range(2000)] + [(None, -i) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "source string, n int")
    dim = spark.createDataFrame([(f"s{i}", i) for i in range(40)] + [("hot", 1), ("hot", 2), (None, 3)], "parameter string, campaign int")
    for how in ("inner", "left"):
        want = sorted(map(str, df.join(dim, df.source == dim.parameter, how).collect()))
        split = lookup_join(df, dim, {"source": "parameter"}, how, max_rows=10, rows_per_key=100)
        assert sorted(map(str, split.collect())) == want
