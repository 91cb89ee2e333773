"""Every stage of the pipeline on a small made-up corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name.replace(' ', '-')}"
        stage(spark, kept, f"{data_root}/sf0.01").write.parquet(path)
        after = spark.read.parquet(path)
        if (name, stage) != corpus_pipeline.STAGES[-1]:
            assert after.columns == docs.columns
            assert 0.6 * kept.count() < after.count() < kept.count(), name
        kept = after
    assert kept.where("not restored").isEmpty()
    assert kept.count() == kept.select("doc_id").distinct().count()


def test_one_row_of_repeated_documents_stays(spark, tmp_path):
    # Made-up texts; "near" differs from "long" in its last word.
    long = " ".join(f"w{k}" for k in range(60))
    near = long + " end"
    rows = [(1, "a b c"), (1, "a b c"), (None, "d e f"), (None, "d e f"), (3, "g h i"), (None, "g h i"),
            (4, "j k l"), (4, "m n o"), (5, long), (5, long), (6, near), (None, near), (7, ""), (7, ""), (8, None), (9, "p q r")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    got = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    expected = [(1, "a b c"), (None, "d e f"), (3, "g h i"), (4, "j k l"), (4, "m n o"), (5, long), (7, ""), (8, None), (9, "p q r")]
    assert sorted(map(str, [(r.doc_id, r.text) for r in got.collect()])) == sorted(map(str, expected))
