"""Contained benchmark items against comparing every item with every document."""

from __future__ import annotations

import random
import re

from tagtrail.llm.contamination import contained_items


def word_set(text):
    words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def every_pair(docs, items):
    sets = [(i, word_set(t)) for i, t in docs]
    return {(d, q, len(s & t), len(t)) for q, t in ((q, word_set(t)) for q, t in items) if t
            for d, s in sets if 100 * len(s & t) >= 75 * len(t)}


def check(spark, docs, items):
    d = spark.createDataFrame([(i, t, "h", 1) for i, t in docs], "doc_id long, text string, hash string, item int")
    q = spark.createDataFrame([(i, t, "h") for i, t in items], "item_id long, text string, hash string")
    got = contained_items(d, q).collect()
    assert {(r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in got} == every_pair(docs, items)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})


def test_edited_items_in_long_documents(spark):
    # Made-up texts: items put into documents with a growing number of changed words.
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(10**7)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(5, 60)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "only three words"), (43, items[0][1]), (44, "again " * 30)]
    docs = [(1, None), (2, ""), (3, " \n"), (4, "Only three  words"), (5, "has only three words"), (6, "AGAIN " * 7)]
    for i in range(10, 120):
        words = [word() for _ in range(rng.choice([0, 5, 300, 3000]))]
        for _, text in rng.sample(items[:40], rng.randrange(3)):
            part = text.upper().split()
            for _ in range(rng.randrange(4)):
                part[rng.randrange(len(part))] = word()
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        docs.append((i, "\n ".join(words)))
    check(spark, docs, items)


def test_tables(spark, data_root):
    read = lambda t, c: [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet").select(c, "text").collect()]
    docs, items = read("documents", "doc_id"), read("benchmark", "item_id")
    check(spark, docs, items)
    check(spark, docs[:3], [])
    check(spark, [], items)
