"""Training order: a true permutation, and shards that give every text back."""

from __future__ import annotations

import numpy as np
import pytest

from tagtrail.llm.ordering import Tokens, feistel_slots, read_ranks, read_shards, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_slots_are_a_permutation_of_their_key(total):
    one, two = (feistel_slots(np.arange(total), total, key) for key in (1, 2))
    assert sorted(one) == sorted(two) == list(range(total))
    assert total < 100 or (one != two).mean() > 0.9
    assert (feistel_slots(np.array([total - 1]), total, 1) == one[-1:]).all()  # any slot is computed alone


def test_tokens_equal_whole_text_encoding():
    tokens = Tokens(read_ranks())
    texts = ["", " ", "a", "  a  b \n\n c ", "　x  y", "a\x1cb !\x1c\x1d", "'s it's  ", "\t\ttab end \n", "É漢字🙂 ok", "New\nline. Next"]
    assert [np.frombuffer(x, np.uint16).tolist() for x in tokens.encode(texts)] == [tokens.encoding.encode_ordinary(t) for t in texts]


def test_blank_ends_in_any_order_of_new_words():
    """Made-up paragraphs with blank lines between and line breaks at the end, in many orders."""
    rng, ranks = np.random.default_rng(4), read_ranks()
    words, gaps, ends = ["p", "q", "of", "It's", "12", "é"], ["\n\n", " ", "\n", "  ", "\n\n\n"], ["\n", "\n\n", "  ", " \n", ""]
    for _ in range(40):
        texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.integers(1, 9))).rstrip() + rng.choice(ends) for _ in range(30)]
        tokens = Tokens(ranks)
        got = [np.frombuffer(x, np.uint16).tolist() for x in tokens.encode(texts)]
        assert got == [tokens.encoding.encode_ordinary(t) for t in texts]


def restored(rows, encoding):
    texts = {}
    for r in sorted(rows, key=lambda r: r.window):
        assert r.n_tokens * 2 == len(r.token_ids)
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, np.uint16).tolist())
    return {i: encoding.decode(ids) for i, ids in texts.items()}


def test_round_trip(spark, data_root, tmp_path):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "no id"), (-3, "é\r\n" * 3000)], "doc_id long, text string")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").union(odd)
    write_shards(docs, f"{tmp_path}/one", key=7, per_shard=500)
    rows = read_shards(spark, f"{tmp_path}/one").collect()
    encoding = Tokens(read_ranks()).encoding
    assert restored(rows, encoding) == {r.doc_id: r.text for r in docs.collect() if r.text}
    rows.sort(key=lambda r: (r.shard, r.record))
    assert [r.slot for r in rows] == sorted({r.slot for r in rows})  # every slot once, shards in order
    assert all(r.slot // 500 == r.shard for r in rows)
    write_shards(docs, f"{tmp_path}/two", key=8, per_shard=500)
    other = {(r.doc_id, r.window): r.slot for r in read_shards(spark, f"{tmp_path}/two").collect()}
    assert sum(other[r.doc_id, r.window] != r.slot for r in rows) > 0.9 * len(rows)


def test_no_text_at_all(spark, tmp_path):
    write_shards(spark.createDataFrame([(1, None)], "doc_id long, text string"), f"{tmp_path}/none")
    assert read_shards(spark, f"{tmp_path}/none").count() == 0
