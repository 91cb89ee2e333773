"""The quality classifier on held-out documents, and on odd input."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tagtrail.llm.quality import KEEP_SCORE, fit_quality, score_quality
from tagtrail.llm.runs import held_out


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out("doc_id"))))
    rows = scored.join(labels.where(held_out("doc_id")), "doc_id").select("quality", (F.col("score") >= KEEP_SCORE).alias("kept")).collect()
    assert len(rows) > 500
    assert sum(r.kept == bool(r.quality) for r in rows) / len(rows) > 0.98
    assert sum(r.kept for r in rows if r.quality) / sum(r.quality for r in rows) > 0.99


def test_odd_input(spark):
    docs = spark.createDataFrame([(1, None, 1.5), (2, "", 1.5), (None, "a b", 1.5), (4, "x " * 200_000, 1.5), (4, "a", 1.5)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0), (7, 0)], "doc_id long, quality int")
    both = spark.createDataFrame([(1, 1), (4, 0), (4, 1)], "doc_id long, quality int")
    for labels, low, high in ((none, 0.49, 0.51), (one, 0.99, 1), (both, 0, 1)):
        got = score_quality(docs, fit_quality(docs, labels))
        assert got.columns == ["doc_id", "text", "score"]
        assert [low <= r.score <= high for r in got.collect()] == [True] * 5
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0


def test_texts_are_sent_to_be_scored_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 7 else None) for i in range(1200)], "doc_id long, text string").coalesce(1)
    model = fit_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int"))
    scored = score_quality(docs, model)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"MapInArrow.*\n\W*Project \[struct\([^\]]*\) AS row#\d+\]", plan), plan
    assert [(r.doc_id, r.text) for r in scored.collect()] == [tuple(r) for r in docs.collect()]
