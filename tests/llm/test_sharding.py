"""The Hilbert curve's defining properties, and the shards' law."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tagtrail.llm.sharding import hilbert_index, hilbert_shards


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(spark, axes, bits):
    side = 2**bits
    cells = spark.range(side**axes).select(*[(F.floor(F.col("id") / side**k) % side).cast("int").alias(f"c{k}") for k in range(axes)])
    rows = cells.withColumn("at", hilbert_index([F.col(c) for c in cells.columns], bits)).orderBy("at").collect()
    assert [r.at for r in rows] == list(range(side**axes))
    for a, b in zip(rows, rows[1:], strict=False):
        assert sum(abs(x - y) for x, y in zip(a[:axes], b[:axes], strict=True)) == 1


def shards_hold(rows, got, shards=16):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1


def test_shards(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = hilbert_shards(docs, ["lang", "source", "n_chars"]).collect()
    shards_hold([(r.doc_id, r.text) for r in docs.collect()], got)
    langs = {}
    of = {r.doc_id: r.lang for r in docs.collect()}
    for r in got:
        langs.setdefault(r.shard, set()).add(of[r.doc_id])
    assert sum(map(len, langs.values())) < 16 * len(set(of.values())) * 0.7  # most shards lack some language


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (4, "x" * 100_000), (5, "é"), (5, "é")]
    df = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], "doc_id long, text string, n long, slot string, curve int")
    shards_hold(rows, hilbert_shards(df, ["n", "slot", "curve"]).collect())
    assert hilbert_shards(df.limit(0), ["n", "slot"]).count() == 0
    unnumbered = spark.createDataFrame([(None, "a")], "doc_id long, text string")
    assert hilbert_shards(unnumbered, ["doc_id", "text"]).count() == 1
