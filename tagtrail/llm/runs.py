"""The corpus operators bound to a folder of input tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm import contamination, embeddings, jaccard, licenses, lines, ordering, pieces, quality, sharding, token_counts, whitening
from tagtrail.session import fresh_path
from tagtrail.sources.tables import read_table

SHARD_DIMENSIONS = ["lang", "source", "n_chars"]
# Steps of the grid to which embeddings are rounded before they are whitened.
GRID = 256
CONTEXT_TOKENS = 512


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for testing and so teaches no model: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Token windows of all documents written in training order; returns the index of
    the written records with a checksum of each record's ids."""
    target = fresh_path(spark, "training-order")
    ordering.write_shards(read_table(spark, folder, "documents"), target)
    return ordering.read_shards(spark, target).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike by 0.75 or more."""
    return jaccard.jaccard_groups(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and slightly misspelt notices of every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = quality.score_quality(documents.select("doc_id", "text"), quality.fit_quality(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return embeddings.embedding_groups(read_table(spark, folder, "embeddings"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return lines.drop_repeated_passages(read_table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, cut along a Hilbert curve over language, source and length."""
    shards = sharding.hilbert_shards(read_table(spark, folder, "documents"), SHARD_DIMENSIONS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain by 0.75 or more of their shingles."""
    return contamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place along the four components of widest spread, one row for each,
    with its squared distance from the mean vector in whole numbers.

    Vectors are rounded down to a grid first, so that sums over them are exact.
    """
    rows = read_table(spark, folder, "embeddings").where(whitening.is_usable("embedding"))
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("double"))
    whitened, model = whitening.whiten(rows.select("vec_id", on_grid.alias("embedding")))
    number = lambda x: F.try_multiply(F.lit(model.count), x)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: F.try_subtract(number(x), s))
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(float(e / model.total)) for e in model.variances]).cast("array<double>")
    return (whitened.select("vec_id", squares.alias("deviation"), F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("_at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
