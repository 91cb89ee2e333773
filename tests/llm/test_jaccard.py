"""The Jaccard join against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tagtrail.llm.jaccard import ALONE, LEAST_LISTS, jaccard_groups, join_keys, small_set_limit

SCHEMA = "doc_id long, text string, keys string, component string"


def word_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    k = min(5, len(words))
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def every_pair(rows) -> dict:
    sets = {}
    for i, text in rows:
        sets.setdefault(word_set(text), []).append(i)
    distinct = [s for s in sets if s]
    parent = {s: s for s in distinct}

    def top(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    by_shingle = {}
    for s in distinct:
        near = {id(o): o for x in s for o in by_shingle.get(x, ())}
        for o in near.values():
            if 100 * len(s & o) >= 75 * len(s | o):
                parent[top(s)] = top(o)
        for x in s:
            by_shingle.setdefault(x, []).append(s)
    least = {}
    for s in distinct:
        least[top(s)] = min(least.get(top(s), 1 << 62), *sets[s])
    return {i: (len(s), least[top(s)] if s else i) for s, ids in sets.items() for i in ids}


def check(spark, rows):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(df).collect()}
    assert got == every_pair(rows)


def test_edited_copies_of_all_sizes(spark):
    # Made-up texts: copies with a growing number of changed words, so that
    # similarities lie on both sides of the threshold.
    rng = random.Random(5)
    rows, n = [], 0
    for size in [1, 2, 4, 5, 6, 7, 8, 9, 12, 16, 20, 30, 40, 43, 44, 50, 58, 70, 100, 140, 260, 400, 900]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for edits in range(9):
            words = list(base)
            for _ in range(edits * max(1, size // 100)):
                words[rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            words += [f"t{edits}"] * (edits % 3 == 2)
            rows.append((n := n + 3, " ".join(words)))
    check(spark, rows)


def test_altered_copies_of_widespread_texts(spark):
    # Made-up texts with more than a hundred copies each: words changed, some of them
    # alike in several copies, ends cut off, own words added.
    rng = random.Random(8)
    rows = []
    for size in [24, 60, 150, 420]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(260):
            words = list(base)
            for _ in range(rng.randrange(2 + size // 20)):
                at = rng.randrange(size)
                words[at] = f"e{at}.{rng.choice([rng.randrange(3), rng.randrange(10**6)])}"
            words = words[:size - rng.choice([0, 0, rng.randrange(size // 3)])]
            words += [f"t{rng.randrange(10**6)}" for _ in range(rng.choice([0, 0, rng.randrange(size // 3)]))]
            rows.append((3 * len(rows) + 1, " ".join(words)))
    rng.shuffle(rows)
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "É é"), (8, "é é"),
                  (9, "a b c d e " * 5000), (10, "b c d e a " * 5000), (11, "x"), (12, " ")])
    again = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert {tuple(r) for r in jaccard_groups(again).collect()} == {(1, 1, 1), (None, 1, None)}
    assert jaccard_groups(again.limit(0)).count() == 0


def test_the_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs).collect()}
    assert got == every_pair(rows)


def test_large_sets_that_are_alike_always_share_lists():
    # Made-up sets just at the threshold, some with a share of heavy shingles, some with
    # all their hashes in the last quarter of the range.
    rng = np.random.default_rng(3)
    limit = small_set_limit(75)
    for size in [44] * 3000 + [60, 100, 400] * 200:
        low = int(rng.choice([0, 3])) << 62
        s = np.unique(rng.integers(low, 1 << 64, size, np.uint64))
        changed = size // 7
        other = np.unique(np.r_[s[rng.permutation(len(s))[changed:]], rng.integers(low, 1 << 64, changed, np.uint64)])
        heavy = np.sort(rng.permutation(np.union1d(s, other))[:size * rng.integers(0, 4) // 10])
        a, b = (join_keys(x, 75, limit, heavy) for x in (s, other))
        alone = {int(k) >> 2 for k in np.r_[a, b] if k & np.uint64(3) == ALONE}
        common = {int(k) >> 2 for k in a} & {int(k) >> 2 for k in b}
        assert len(common) >= LEAST_LISTS or common & alone


def test_pairs_at_the_exact_threshold(spark):
    """Sets of equal size that share just enough shingles, or one too few; texts made up for the test."""
    from tagtrail.llm.jaccard import _verified
    text = lambda start, stop: " ".join(f"w{i}" for i in range(start, stop))
    # 700 shingles each; 600 shared are 3/4 of 800 together.
    docs = spark.createDataFrame([(1, text(0, 704)), (2, text(100, 804)), (3, text(101, 805)), (4, text(99, 803))], "doc_id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 3)], "a long, b long")
    assert sorted(map(tuple, _verified(docs, pairs, 75).collect())) == [(1, 2), (1, 4), (2, 3)]


def test_sketches_rule_out_chance_pairs_only(spark):
    """Texts that share a passage but aren't alike go before full sets are compared; texts made up for the test."""
    from tagtrail.llm.jaccard import _described, _not_ruled_out
    rng = random.Random(4)
    text = lambda size: [f"w{rng.randrange(10**6)}" for _ in range(size)]
    rows, alike, others = [], [], []
    for size in [8, 30, 64, 66, 130, 500, 1030, 3000]:
        base, passage = text(size), text(size // 3)
        longer = [*base, *text(size // 5)]
        i = len(rows)
        rows += [(i, base), (i + 1, longer), (i + 2, passage + text(size)), (i + 3, passage + text(size))]
        alike.append((i, i + 1))
        others += [(i + 2, i + 3)] * (size >= 64)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    described = docs.mapInArrow(_described(75, np.empty(0, np.uint64)),
                                "doc_id long, n_shingles long, digest long, sketch array<long>, keys array<long>")
    left = _not_ruled_out(spark.createDataFrame(alike + others, "a long, b long"), described, 75)
    assert sorted(map(tuple, left.collect())) == alike


def test_a_passage_of_a_hundred_texts_is_heavy_in_any_table(spark):
    """A passage in 150 of 400,000 texts, so that its pairs don't grow with the table; texts made up for the test."""
    from tagtrail.llm.jaccard import heavy_shingles
    passage = F.when(F.col("id") < 150, " one two three four five").otherwise("")
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id").cast("string"), passage).alias("text"))
    assert len(heavy_shingles(docs)) == 1
