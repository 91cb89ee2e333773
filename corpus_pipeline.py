"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes what the one before kept. All but the last return the columns of
``documents``; each works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm import contamination, jaccard, lines, pieces, quality
from tagtrail.llm.texts import staged
from tagtrail.operators.lookup import bounded_broadcast
from tagtrail.session import fresh_path
from tagtrail.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` whose ``key`` isn't among the doc_id of ``ids``; rows without ``key`` stay."""
    gone = staged(ids.select(F.col("doc_id").alias(key)).distinct(), "dropped-documents")
    return docs.join(bounded_broadcast(gone, 1_000_000), key, "left_anti").select(*docs.columns)


def _told_apart(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id and text, with a number ``_row`` that no other has.

    The number is the doc_id, where there is one. Rows without doc_id, and further
    texts under the same doc_id, get a high number made from their content.
    """
    version = F.xxhash64("text")
    unclear = staged(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"), F.min(version).alias("_first"))
                     .where("_n > 1 or _id is null").select("_id", "_first"), "unclear-ids")
    numbered = F.col("doc_id").cast("long").alias("_row")
    if unclear.isEmpty():
        return docs.select("*", numbered)
    marked = docs.join(bounded_broadcast(unclear, 1_000_000), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    made = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    again = marked.where("_first is not null").dropDuplicates(["doc_id", "text"])
    own = F.when(F.col("doc_id").isNotNull() & (version == F.col("_first")), F.col("doc_id").cast("long")).otherwise(made)
    return staged(marked.where("_first is null").select(*docs.columns, numbered).union(again.select(*docs.columns, own.alias("_row"))), "single-documents")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model, "_quality").where(F.col("_quality") >= quality.KEEP_SCORE).drop("_quality")


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; a document left without text goes."""
    cut = lines.drop_repeated_passages(docs, "_removed").where("_removed = 0 or trim(text) <> ''")
    length = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one row of each document."""
    rows = _told_apart(docs)
    groups = jaccard.jaccard_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    return _without(rows, groups.where("component_id <> doc_id"), "_row").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return _without(docs, contamination.contained_items(docs, read_table(spark, folder, "benchmark")))


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the documents that are left."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_passages),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding and decoding", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written as Parquet and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = fresh_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
