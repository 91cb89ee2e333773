"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import random
import re
import sys
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tagtrail.llm.token_counts import SPACE, TOKENIZER_FILE, TokenCounter, byte_batches, count_tokens, sections


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def whole(text: str | None, name: str = TOKENIZER_FILE) -> int:
    return len(tokenizer(name).encode(text or "", add_special_tokens=False))


def made_up_texts() -> list[str]:
    """Random strings of words, marks and every kind of white space, made up for the test."""
    rng = random.Random(5)
    parts = ["word", "It's", "don't", "1234", "東京都", "é", "…", "<|endoftext|>", "\U0001F600", "a\x1cb", " ", "  ", "\n", "\n\n", "\t",
             "\r\n", "\xa0", "\u3000", "\u2028", "\x85", "\x1f", "\u200b"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]


def test_pieces_give_the_tokens_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert counter.cut
    texts = made_up_texts()
    assert counter.count(texts) == [whole(t) for t in texts]


def test_white_space_is_complete():
    inside = {chr(c) for c in range(sys.maxunicode) if chr(c).isspace()} - set("\x1c\x1d\x1e\x1f")
    assert {chr(c) for c in range(sys.maxunicode) if re.match(f"[{SPACE}]", chr(c))} == inside


def test_sections_and_batches_lose_nothing():
    text = "one two  three\n\nfour" * 50 + "x" * 500
    parts = list(sections(text, 30))
    assert "".join(parts) == text and len(parts) > 10
    assert all(not a[-1].isspace() and b[0].isspace() for a, b in zip(parts, parts[1:], strict=False))
    assert list(sections("")) == [] and list(sections("x" * 99, 10)) == ["x" * 99]
    assert list(byte_batches(np.array([3, 3, 3, 50, 1, 1]), 7)) == [(0, 2), (2, 3), (3, 4), (4, 6)]
    assert list(byte_batches(np.array([], int), 7)) == []


def test_odd_rows(spark):
    long_text = "all the words of a long text, and more\n" * 60_000
    rows = [(1, "a b", None, 5), (1, "a b", "x", 5), (2, None, "x", 5), (None, "", "x", 5), (3, long_text, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    got = sorted(map(tuple, count_tokens(df, batch_bytes=10).collect()), key=str)
    want = [(i, len((t or "").encode()), whole(t)) for i, t, *_ in rows]
    assert got == sorted(want, key=str)
    assert count_tokens(df.where("false")).count() == 0


def test_other_tokenizers_see_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = made_up_texts()[:50]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(df, path).collect()} == {i: whole(t, "word_bpe_49k.json") for i, t in enumerate(texts)}
