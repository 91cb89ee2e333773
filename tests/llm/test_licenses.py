"""License search: exact places by a plain word scan, edited notices by edit distance."""

from __future__ import annotations

import random
import re

from tagtrail.llm.licenses import LETTERS_PER_EDIT, PHRASES, Notice, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_scan(text):
    words = WORD.findall(lower(text))
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in at]
    return (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in find_licenses(df).collect()}
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    return got


def test_odd_texts(spark):
    got = check(spark, [
        (1, None, ""), (2, "", ""), (3, "MIT License", ""), (4, "mit  licence!", ""), (5, "Apache\nLicense apache-license", ""),
        (6, "CC BY cc by-nc 4.0", ""), (7, "permit license", ""), (8, "É mit license" * 2, ""), (9, "x " * 100_000 + "MIT license", ""),
        (10, "the GNU Generl Public Lisense", ""), (11, "unrelated words only", ""),
        (12, "cc by mit license " * 30_000, "")])
    assert got[4].labels == "mit" and got[4].base_labels == "" and 0 < got[4].score < 1
    assert got[10].labels == "gpl" and got[10].spans[0].edits == 2 and got[10].spans[0].first_word == 1
    assert got[7].labels == got[11].labels == "" and got[11].score == 0
    assert got[6].labels == "cc-by,cc-by-nc"
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_notice_within_the_bound_is_found():
    rng = random.Random(1)
    for words in ("gnu general public license", "mit license", "all rights reserved"):
        notice = Notice(words, "x")
        for _ in range(300):
            s = list(words)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(s))
                s[at:at + rng.randrange(2)] = rng.choice(["", "q", "z"])
            text = "".join(s)
            found = notice.places(b" some " + text.encode() + b" more ")
            if distance(text, words) <= len(words) // LETTERS_PER_EDIT and text == text.strip():
                assert found, text


def test_the_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    check(spark, [(r.doc_id, r.text, "") for r in docs])
