"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tagtrail.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def every_pair(texts, least_letters, least_count, ratio):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    known = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in known if is_near(w, v)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), known[form[w]] if form[w] else None) for w, n in known.items()}


def made_up_texts(rng: random.Random, letters: str, words: int) -> list[str]:
    """Words of few letters, made up for the test, so that many are near."""
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words)]
    return [" ".join(rng.choices(vocabulary, [1 / (i + 1) ** 1.2 for i in range(words)], k=400)) for _ in range(30)]


def test_near_pairs_of_short_words():
    words = np.array(["aa", "ab", "ba", "bb", "aab", "aba", "baa", "abb", "aaa", "cab"])
    i, j = spelling.near_pairs(words, words, 2)
    assert list(zip(words[i], words[j], strict=True)) == [
        (a, b) for a in words for b in words if is_near(a, b) and min(len(a), len(b)) == 2]


@pytest.mark.parametrize("tile_letters", [300, 10_000])
def test_variants_of_made_up_words(spark, monkeypatch, tile_letters):
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile_letters)  # the small one cuts up frequent halves
    texts = made_up_texts(random.Random(tile_letters), "abCé", 150)
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = spelling.spelling_variants(df, 2, 2, 2).collect()
    want = every_pair(texts, 2, 2, 2)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert len({r.root for r in got}) < len({r.form for r in got if r.form} | {r.word for r in got})


def test_odd_texts(spark):
    long_word = "ab" * 1_000
    # Misspelt words, made up for the test.
    texts = [None, "", "1234 --", "Étésété " * 5, "letter " * 30 + "leter " * 6 + "lettter," * 5 + "LETTER", f"{long_word} {long_word}a " * 5, "common-words " * 5] * 2
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = spelling.spelling_variants(df).collect()
    assert set(map(tuple, got)) == every_pair(texts, 6, 5, 5) and len(got) == 6
    assert spelling.spelling_variants(df.where("false")).count() == 0
