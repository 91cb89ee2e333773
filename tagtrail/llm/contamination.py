"""Benchmark items inside documents, by size-partitioned MinHash containment.

The hash of a shingle is also its MinHash rank. Items are partitioned by their
number of shingles, since an item of ``n`` shingles is contained at a share ``t``
only if at least ``ceil(t * n)`` of them are in the document. Hence one of *any*
``n - ceil(t * n) + 1`` must be there, and the partition keeps that many smallest
hashes of an item as its sketch. A short item would leave no trace in a sketch
of a long document, so documents aren't sketched: all their shingles up to the
largest sketched hash are probes, and no contained item is missed. The candidate
pairs are then verified by exact containment over all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import SHINGLE_WORDS, staged
from tagtrail.operators.lookup import bounded_broadcast

CONTAINED_PERCENT = 75


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of the ``words``-word shingles of a text, repeated ones included.

    Letters are lower-cased and words split at white space; a text with fewer
    words is one shingle, one without words has none.
    """
    split = F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")

    def of(parts: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(parts) - words),
                           lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(words)]))
        return (F.when(F.size(parts) >= words, each)
                .when(F.size(parts) > 0, F.array(F.xxhash64(F.concat_ws(" ", parts)))).otherwise(F.array().cast("array<bigint>")))

    # The one-element array holds the words, so that a text is split once.
    return F.flatten(F.transform(F.array(split), of))


def contained_items(documents: DataFrame, benchmark: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles, containment`` of the items found in documents.

    An item counts as contained when at least ``percent`` / 100 of its distinct
    five-word shingles are in the document. Items and texts without words match
    nothing; an item of fewer than five words is found only where it is the whole
    text. Repeated rows give one row, of an id with several texts the fullest
    match. Only ids and texts are read, and either table may be empty.
    """
    items = staged(benchmark.select(F.col("item_id").alias("item_id"), F.array_sort(F.array_distinct(shingle_hashes(F.col("text")))).alias("s"))
                   .where("size(s) > 0").distinct()
                   .withColumn("item", F.xxhash64("item_id", "s")).withColumn("n_shingles", F.size("s")), "benchmark-items")
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    sketches = staged(items.select(F.explode(F.slice("s", F.lit(1), (F.col("n_shingles") - needed + 1).cast("int"))).alias("hash"), "item"),
                      "benchmark-sketches")
    highest = sketches.agg(F.max("hash")).first()[0]

    docs = documents.select(F.col("doc_id").alias("doc_id"), F.col("text").alias("text")).where("text is not null")
    probes = (docs.select("doc_id", F.xxhash64("text").alias("version"), F.explode(shingle_hashes(F.col("text"))).alias("hash"))
              .where(F.col("hash") <= F.lit(highest)))
    candidates = staged(probes.join(bounded_broadcast(sketches), "hash").select("doc_id", "version", "item").distinct(),
                        "benchmark-candidates")

    met = candidates.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    near = docs.withColumn("version", F.xxhash64("text"))
    near = near.join(bounded_broadcast(met, 1_000_000), near.doc_id.eqNullSafe(met["_id"]) & (near.version == met["_version"]), "left_semi")
    all_hashes = items.select("item", F.explode("s").alias("hash"))
    shared = (near.select("doc_id", "version", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("hash"))
              .join(bounded_broadcast(all_hashes, 1_000_000), "hash")
              .select("doc_id", "version", "item", "hash").distinct()
              .groupBy("doc_id", "version", "item").agg(F.count(F.lit(1)).alias("n_shared")))
    pair = candidates.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("item").alias("_item"))
    found = (shared.join(pair, shared.doc_id.eqNullSafe(pair["_id"]) & (shared.version == pair["_version"]) & (shared.item == pair["_item"]), "left_semi")
             .join(bounded_broadcast(items.select("item", "item_id", "n_shingles")), "item")
             .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent))
    best = F.max(F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shared", "n_shingles")).alias("b")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "b.n_shared", "b.n_shingles", "b.containment")
