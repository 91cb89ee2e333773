"""Removal of passages that stand in several documents, by chunks of lines.

Chunks are found by content alone. A rolling hash runs over the hashes of two
consecutive lines at a time, and a boundary lies where it stops being one that
other places have too. Inserted or moved text therefore shifts no boundary, and a
repeated passage is cut out exactly where it begins and ends. Its length counts as
a whole, however short its lines are. The first place of each line stays; in all
later places the chunk is removed after its lines have been compared byte by byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import staged
from tagtrail.operators.lookup import bounded_broadcast

# Repeated lines in a row are a chunk if they hold this many words together; a
# single line, if it is a paragraph of its own.
RUN_WORDS = 10
PARAGRAPH_WORDS = 25
# What counts as a word in scripts without spaces: two Chinese or Japanese characters,
# or four of Thai, Lao, Tibetan, Burmese or Khmer.
UNSPACED_WORD = r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]{1,2}|[\u0e00-\u109f\u1780-\u17ff]{1,4}"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(line: Column) -> Column:
    spaced = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    # Characters of those scripts take three bytes or more.
    return spaced + F.when(F.octet_length(line) > F.length(line) + 1, F.regexp_count(line, F.lit(UNSPACED_WORD))).otherwise(0)


def _seams(text: Column) -> Column:
    """Line pairs and paragraphs of a text: positions ``i, j``, hashes ``a, b`` and words ``n, m``.

    Blank lines are passed over. A paragraph has no ``j`` and ``m``, and -1 for ``b``.
    """
    described = F.filter(
        F.transform(_lines(text), lambda x, i: F.struct(
            i.alias("i"), F.xxhash64(x).alias("h"), F.when(F.trim(x) != "", _words(x)).otherwise(0).alias("n"))),
        lambda x: x["n"] > 0)
    # The one-element array holds the described lines, so that they are made once.
    pairs = F.flatten(F.transform(F.array(described), lambda all_lines: F.transform(
        all_lines, lambda x, k: F.struct(x.alias("x"), F.get(all_lines, k + 1).alias("y")))))
    seam = lambda x, j, b, m: F.struct(x["i"].alias("i"), j.alias("j"), x["h"].alias("a"), b.alias("b"), x["n"].alias("n"), m.alias("m"))
    return F.flatten(F.transform(pairs, lambda p: F.filter(F.array(
        F.when(p["y"].isNotNull(), seam(p["x"], p["y"]["i"], p["y"]["h"], p["y"]["n"])),
        F.when(p["x"]["n"] >= PARAGRAPH_WORDS, seam(p["x"], F.lit(None).cast("int"), F.lit(-1).cast("long"), F.lit(None).cast("int")))),
        lambda s: s.isNotNull())))


def _long_runs(pairs: Column) -> Column:
    """Positions of the lines in those runs of neighbouring ``pairs`` (``i, j, n, m``, sorted) that are long enough."""
    def cut(p: Column) -> Column:
        starts = F.filter(F.transform(p, lambda x, k: F.when((k == 0) | (F.get(p, k - 1)["j"] != x["i"]), k)), lambda k: k.isNotNull())
        return F.flatten(F.transform(F.array(starts), lambda s: F.transform(
            s, lambda k, r: F.slice(p, k + 1, F.coalesce(F.get(s, r + 1), F.size(p)) - k))))

    words = lambda run: F.aggregate(run, F.element_at(run, -1)["m"].cast("long"), lambda total, x: total + x["n"])
    runs = F.filter(F.flatten(F.transform(F.array(pairs), cut)), lambda run: words(run) >= RUN_WORDS)
    return F.flatten(F.transform(F.flatten(runs), lambda x: F.array(x["i"], x["j"])))


def drop_repeated_passages(documents: DataFrame, count_column: str = "lines_removed") -> DataFrame:
    """``documents`` without the chunks of lines that an earlier place has too.

    All columns stay, ``text`` is shortened and ``count_column`` (replaced if it
    exists) tells how many lines went. "Earlier" goes by doc_id, then position.
    Every different line survives somewhere, and lines that repeat alone or in a
    short run, such as a notice, stay everywhere. Missing texts stay missing, empty ones
    empty. Rows with the same doc_id and text are one document and lose the same
    lines. Columns of any name may stand beside ``doc_id`` and ``text``.
    """
    kept = documents.drop(count_column)
    docs = kept.select(F.struct(*[kept[c] for c in kept.columns]).alias("row"), F.col("doc_id").alias("doc_id"),
                       F.col("text").alias("text"), F.xxhash64("text").alias("version"))
    seams = docs.select("doc_id", "version", F.inline(_seams(F.col("text"))))
    repeated = staged(seams.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("doc_id", "version", "i")).alias("first"))
        .where("_n > 1").select("a", "b", "first"), "line-chunks")

    # Lines with one hash but different bytes; none of them may be removed.
    hashes = repeated.select(F.explode(F.array("a", "b")).alias("hash")).where("hash <> -1").distinct()
    lines = docs.select(F.explode(_lines(F.col("text"))).alias("line")).withColumn("hash", F.xxhash64("line"))
    different = staged(lines.join(bounded_broadcast(staged(hashes, "line-hashes"), 1_000_000), "hash", "left_semi")
                       .distinct().groupBy("hash").count().where("count > 1").select("hash"), "line-clashes")

    different = bounded_broadcast(different)
    later = (seams.join(repeated, ["a", "b"])
             .where(~F.struct("doc_id", "version", "i").eqNullSafe(F.col("first")))
             .join(different, F.col("a") == F.col("hash"), "left_anti").join(different, F.col("b") == F.col("hash"), "left_anti"))
    places = later.groupBy("doc_id", "version").agg(
        F.collect_set(F.when(F.col("j").isNotNull(), F.struct("i", "j", "n", "m"))).alias("pairs"),
        F.collect_set(F.when(F.col("j").isNull(), F.col("i"))).alias("paragraphs"))
    gone = staged(places.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"),
                                F.array_union(_long_runs(F.array_sort("pairs")), "paragraphs").alias("gone"))
                  .where(F.size("gone") > 0), "lines-removed")
    left = F.array_join(F.flatten(F.transform(F.array(_lines(F.col("text"))), lambda x: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")), lambda i: F.get(x, i)))), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    # Always by a shuffle: the removals grow with the documents.
    return (docs.join(gone.hint("merge"), docs.doc_id.eqNullSafe(gone["_id"]) & (docs.version == gone["_version"]), "left")
            .select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in kept.columns],
                    F.coalesce(F.size("gone"), F.lit(0)).alias(count_column)))
