"""Spelling variants of words, found with bit-sliced position indexes.

Two words are near if one inserted, deleted or replaced letter leads from one to the
other. Such a pair has an intact half: cut at the middle of the shorter word, either the
beginnings or the ends are equal. Words are therefore dealt to tiles by their halves, and
only words of one tile are compared.

A tile's index has one bit set for each position and letter: the words that have this
letter there. A word is matched against the whole tile at once by following it
letter by letter with four sets, 64 words in each machine word:

* ``exact``: words equal so far;
* ``replaced``: equal so far but for one letter;
* ``longer``: one letter more so far, so their next letters stand one position later;
* ``shorter``: one letter less so far, so their next letters stand one position earlier.

The form of a word is its most frequent near word, if that is much more frequent. Forms
have forms in turn; the last one is the word's root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import staged
from tagtrail.operators.lookup import bounded_broadcast

WORD = r"[A-Za-z\xc0-\xff]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times as frequent as a word its form is.
FORM_RATIO = 5
# Letters of the words of one tile together, about.
TILE_LETTERS = 10_000


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each word stands in the texts, with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in batches:
            counts = Counter()
            for text in batch.column(0).cast(pa.large_binary()):
                counts.update(find(text.as_py().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = documents.select(F.col("text").cast("string")).where("text is not null")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    """Code points of each word, filled up with zeros to ``length``."""
    return np.ascontiguousarray(words.astype(f"<U{length}")).view(np.uint32).reshape(len(words), length)


def near_pairs(words: np.ndarray, others: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``words`` and ``others`` that are near, in rising order.

    All words have ``length`` letters or one more. Pairs of two longer ones aren't looked for.
    """
    own, theirs = _letters(words, length + 1), _letters(others, length + 1)
    letters, codes = np.unique(own, return_inverse=True)
    codes = codes.reshape(own.shape)

    def bitsets(flags: np.ndarray) -> np.ndarray:
        flags = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
        return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)

    index = [bitsets(theirs[:, p] == letters[:, None]) for p in range(length + 1)]
    short, long = bitsets(np.stack([theirs[:, length] == 0, theirs[:, length] != 0]))
    none = np.zeros((len(words), len(short)), np.uint64)
    exact, replaced, longer, shorter = none | short | long, none, none, none
    for p in range(length):
        letter = codes[:, p]
        replaced = replaced & index[p][letter] | exact & ~index[p][letter]
        longer = (longer | exact) & index[p + 1][letter]
        shorter = shorter & index[p - 1][letter] | exact if p else exact
        exact = exact & index[p][letter]
    of_short = replaced & short | (longer | exact) & long
    of_long = (shorter & index[length - 1][codes[:, length]] | exact) & short
    found = np.where(own[:, length:] == 0, of_short, of_long)
    return np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, count=len(others), bitorder="little"))


def _tile_results(key: tuple, tile: pa.Table) -> pa.Table:
    """For each asking word of a tile: its near words' number, and the most frequent of them."""
    length, by_end = key[0].as_py(), key[1].as_py()
    half = length // 2
    counts, roles = tile["n"].to_numpy(), tile["role"].to_numpy()
    words = np.array(tile["word"].to_pylist(), str)
    order = np.lexsort((words, -counts))  # the first near word found is then the most frequent
    words, counts, roles = words[order], counts[order], roles[order]
    asking, others = np.flatnonzero(roles & 1), np.flatnonzero(roles & 2)
    found = []
    for part in np.array_split(asking, -(-len(asking) * length // TILE_LETTERS) or 1) if len(others) else []:
        i, j = near_pairs(words[part], words[others], length)
        i, j = part[i], others[j]
        # Equal beginnings are counted in the tile of that beginning only.
        same = words[i].astype(f"<U{half}") == words[j].astype(f"<U{half}")
        found.append(np.stack([i, j])[:, same != by_end])
    i, j = np.concatenate(found, 1) if found else np.zeros((2, 0), int)
    each, first, n_near = np.unique(i, return_index=True, return_counts=True)
    best = j[first]
    return pa.table({"word": pa.array(words[each].tolist(), pa.string()), "n_near": pa.array(n_near, pa.int64()),
                     "near": pa.array(words[best].tolist(), pa.string()), "near_n": pa.array(counts[best], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` of every word of ``vocabulary`` (word, n) that has near words:
    their number, and the most frequent one (of equals the first in code-point order)."""
    both = F.array(F.length("word"), F.length("word") - 1)  # as the shorter word of a pair, and as the longer one
    sized = vocabulary.select("word", "n", F.explode(both).alias("length")).where("length > 1")
    halves = F.array(F.struct(F.lit(False).alias("by_end"), F.expr("left(word, length div 2)").alias("half")),
                     F.struct(F.lit(True).alias("by_end"), F.expr("right(word, length - length div 2)").alias("half")))
    entries = sized.select("word", "n", "length", F.inline(halves))
    tiles = lambda name: F.ceil(F.count(F.lit(1)) * F.col("length") / TILE_LETTERS).alias(name)
    of_length = bounded_broadcast(entries.groupBy("length").agg(tiles("_tiles")))
    # A half of very many words is cut up: each part of its words asks each other part.
    hot = bounded_broadcast(entries.groupBy("length", "by_end", "half").agg(tiles("_cuts")).where("_cuts > 1"))
    dealt = (entries.join(of_length, "length").join(hot, ["length", "by_end", "half"], "left")
             .withColumn("_own", F.pmod(F.xxhash64("word"), F.coalesce("_cuts", F.lit(1)))))
    parts = F.sequence(F.lit(0).cast("long"), F.col("_cuts") - 1)
    place = lambda asks, answers, role: F.struct(asks.alias("asks"), answers.alias("answers"), F.lit(role).alias("role"))
    nothing = F.lit(-1).cast("long")
    places = F.when(F.col("_cuts").isNull(), F.array(place(nothing, nothing, 3))).otherwise(
        F.concat(F.transform(parts, lambda k: place(F.col("_own"), k, 1)), F.transform(parts, lambda k: place(k, F.col("_own"), 2))))
    bucket = F.when(F.col("_cuts").isNull(), F.pmod(F.xxhash64("half"), F.col("_tiles"))).otherwise(F.xxhash64("half"))
    found = (dealt.select("length", "by_end", bucket.alias("bucket"), "word", "n", F.inline(places))
             .groupBy("length", "by_end", "bucket", "asks", "answers")
             .applyInArrow(_tile_results, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("_order"), "near", "near_n")).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "_best.near", "_best.near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (word, form): where a chain of forms ends.

    Every round follows twice as many forms, so few are needed."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = staged(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")),
                      "word-roots")
        roots = step.select("word", "root")
        if step.where("_moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts of ``documents``
    with at least ``least_letters`` letters and ``least_count`` occurrences ``n``.

    ``n_near`` counts the words of this list that are one inserted, deleted or
    replaced letter away. ``form`` is the most frequent of them (of equals the first in
    code-point order) with ``form_n`` occurrences, if these are at least ``ratio`` times
    ``n``; else both are null. ``root`` is where following forms ends, or the word itself.
    Only ``text`` is read; missing texts have no words, and each repeated row counts.
    """
    known = staged(count_words(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    is_form = F.col("near_n") >= ratio * F.col("n")
    words = staged(known.join(near_words(known), "word", "left")
                   .select("word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    roots = last_forms(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
