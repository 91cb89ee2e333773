"""Stored-table refreshes: windows, snapshots, slices, batch ranges, reruns."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tagtrail.operators.refresh import (StoredTable, refresh_batch_range, refresh_slice,
                                        refresh_snapshot, refresh_window)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _df(spark, rows):
    return spark.createDataFrame(rows, "d date, v long")


def test_window_replaces_days_empties_missing_and_drops_expired(spark, tmp_path):
    t = StoredTable(spark, str(tmp_path / "m"), _df(spark, []).schema, ["d"])
    start = _df(spark, [(date(2021, 12, 1), 1), (date(2024, 3, 1), 2), (date(2024, 3, 8), 3),
                        (date(2024, 3, 9), 4)])
    t.append(start)
    fresh = _df(spark, [(date(2024, 3, 8), 30), (date(2024, 3, 10), 50)])
    for _ in range(2):
        refresh_window(t, fresh, "d", date(2024, 3, 7), keep_from=date(2022, 2, 1))
        assert _bag(t.read()) == Counter({(date(2024, 3, 1), 2): 1, (date(2024, 3, 8), 30): 1,
                                          (date(2024, 3, 10), 50): 1})


def test_snapshot_and_slice(spark, tmp_path):
    t = StoredTable(spark, str(tmp_path / "s"), _df(spark, []).schema, ["d"])
    refresh_snapshot(t, _df(spark, [(date(2024, 3, 14), 1)]), "d", date(2024, 3, 14))
    refresh_snapshot(t, _df(spark, [(date(2024, 3, 15), 2), (date(2024, 3, 14), 9)]), "d", date(2024, 3, 15))
    assert _bag(t.read()) == Counter({(date(2024, 3, 14), 1): 1, (date(2024, 3, 15), 2): 1})
    refresh_slice(t, _df(spark, [(date(2024, 3, 14), 7)]), {"d": date(2024, 3, 14)})
    assert _bag(t.read()) == Counter({(date(2024, 3, 14), 7): 1, (date(2024, 3, 15), 2): 1})


def test_batch_range_keeps_rows_outside_the_range(spark, tmp_path):
    schema = "d date, t timestamp_ntz, v long"
    t = StoredTable(spark, str(tmp_path / "b"), spark.createDataFrame([], schema).schema, ["d"])
    old = [(date(2024, 3, 13), datetime(2024, 3, 13, 23, 0), 1),
           (date(2024, 3, 14), datetime(2024, 3, 14, 1, 0), 2),
           (date(2024, 3, 14), datetime(2024, 3, 14, 9, 0), 3)]
    t.append(spark.createDataFrame(old, schema))
    batch = spark.createDataFrame([(date(2024, 3, 14), datetime(2024, 3, 14, 2, 0), 20),
                                   (date(2024, 3, 14), datetime(2024, 3, 14, 8, 0), 30)], schema)
    for _ in range(2):
        refresh_batch_range(t, batch, "t", "d")
        assert sorted(r.v for r in t.read().collect()) == [1, 2, 3, 20, 30]
    batch2 = spark.createDataFrame([(date(2024, 3, 14), datetime(2024, 3, 14, 0, 30), 40),
                                    (date(2024, 3, 14), datetime(2024, 3, 14, 8, 30), 50)], schema)
    refresh_batch_range(t, batch2, "t", "d")
    assert sorted(r.v for r in t.read().collect()) == [1, 3, 40, 50]


def test_batch_range_empties_days_fully_inside_the_range(spark, tmp_path):
    schema = "d date, t timestamp_ntz, v long"
    t = StoredTable(spark, str(tmp_path / "c"), spark.createDataFrame([], schema).schema, ["d"])
    t.append(spark.createDataFrame([(date(2024, 3, 13), datetime(2024, 3, 13, 5, 0), 1),
                                    (date(2024, 3, 14), datetime(2024, 3, 14, 5, 0), 2),
                                    (date(2024, 3, 15), datetime(2024, 3, 15, 5, 0), 3)], schema))
    batch = spark.createDataFrame([(date(2024, 3, 13), datetime(2024, 3, 13, 6, 0), 10),
                                   (date(2024, 3, 15), datetime(2024, 3, 15, 4, 0), 30)], schema)
    refresh_batch_range(t, batch, "t", "d")
    assert sorted(r.v for r in t.read().collect()) == [1, 3, 10, 30]
    assert date(2024, 3, 14) not in {s["d"] for s in t.partitions()}


def test_full_replace_keeps_the_old_rows_if_the_new_ones_fail(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    table = StoredTable(spark, str(tmp_path / "whole"), rows.schema, ["part"])
    table.replace_all(rows)
    with pytest.raises(Exception, match="no rows today"):
        table.replace_all(rows.withColumn("n", F.expr("cast(raise_error('no rows today') as int)")))
    assert sorted(tuple(r) for r in table.read().select("n", "part").collect()) == [(1, "a"), (2, "b")]
    table.replace_all(table.read().where("n = 2"))
    assert [tuple(r) for r in table.read().select("n", "part").collect()] == [(2, "b")]
