"""Piece encoding against the library and plain merging, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tagtrail.llm.pieces import BLANK, Encoder, Pieces, decode_documents, default_model, encode_documents

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "x\ty\n\nz", "É漢字🙂 ok", "a▁b ▁", "<s> </s> <0x0A>", "\x00\x01", "word" * 300,
       "   lead and trail   ", "\n", "é"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(default_model())


def test_ids_equal_the_library(pieces, spark, data_root):
    model = SentencePieceProcessor(model_file=default_model())
    rng = random.Random(1)
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect() if r.text]
    texts += [t for t in ODD if BLANK not in t] + [" " * n + "a" + " " * n + "\n" for n in range(40)]
    for letters in (" \n\tabcé漢.", "  aein the", "abcdefghijklmnopqrst ", "..--==  \r\n", "漢字日本語中国人の是我", "aab0011  ''s"):
        texts += ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]
    wrong = [t for t, ids, want in zip(texts, Encoder(pieces)(texts), model.encode(texts, num_threads=1), strict=True) if ids.tolist() != want]
    assert wrong == []


def test_pieces_follow_each_other_as_merging_leaves_them(pieces):
    model = SentencePieceProcessor(model_file=default_model())
    rank = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size()) if len(model.id_to_piece(i)) > 1}

    def merge(parts):
        while options := [(rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in rank]:
            i = min(options)[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]
        return parts

    names = [n for n in rank if BLANK not in n and n.isalpha()]
    rng = random.Random(3)
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(3000)] + [(n, n) for n in names[:500]]
    ids = np.array([[model.piece_to_id(x) for x in p] for p in pairs])
    assert pieces.may_follow(ids[:, 0], ids[:, 1]).tolist() == [merge(list(a + b)) == [a, b] for a, b in pairs]


def test_odd_texts_are_restored(pieces):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\tabcé漢.▁") for _ in range(rng.randrange(60))) for _ in range(400)]
    assert [pieces.decode(x) for x in Encoder(pieces)(texts)] == texts


def test_documents(spark, data_root):
    rows = [(i, t, "", 0) for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")
    encoded = encode_documents(docs)
    got = {r.doc_id: r for r in encoded.collect()}
    assert (got[0].token_ids, got[0].n_tokens, got[0].restored) == (None, None, None)
    assert all(got[i].restored and got[i].n_tokens == len(got[i].token_ids) for i in range(1, len(rows)))
    assert {r.doc_id: r.text for r in decode_documents(encoded).collect()} == {i: t for i, t, *_ in rows}
    assert encode_documents(docs.limit(0)).count() == 0
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert encode_documents(table).where("not restored").count() == 0
