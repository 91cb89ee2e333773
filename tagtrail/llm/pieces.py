"""SentencePiece encoding and decoding with a batched Viterbi search.

A vocabulary learned by merging gives every text one segmentation: the pieces left
when the best-ranked neighbours have been merged again and again. No merge joins two
neighbouring pieces of it, and no other segmentation has this property for all of its
neighbours. So a Viterbi search finds it: a piece may follow another only if merging
the two together would leave both as they are, and each position then has a single
piece that can end there. The ids are those of the library's own encoder.

A text is cut before every word, and each distinct word is solved once and remembered.
The unsolved words of a batch are grouped by length and advance together: for each
end position, the hashes of all substrings that end there are looked up in the sorted
keys of the pieces, and one vectorised maximum over those that may follow gives the
backpointer of every word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtrail.llm.texts import mixed

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
# Words remembered by one worker, and characters of text solved together.
REMEMBERED_WORDS = 400_000
CHARS_TOGETHER = 1_000_000
# Words from this length on, such as texts without blanks, are cut where no piece reaches across.
LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Pieces write a blank as BLANK. Should a text hold that sign itself, it becomes
# this code, which no piece has, and so is written as bytes.
STRAY_SIGN = "\U0010ffff"
_WORD = re.compile(" *[^ ]+| +$")


def _merged(piece: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """The merges that build ``piece`` from its characters: score, left and right part."""
    parts, merges = list(piece), []
    while len(parts) > 1:
        score, at = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if score == -np.inf:
            raise ValueError(f"merging never gives the piece {piece!r}")
        merges.append((score, parts[-at], parts[1 - at]))
        parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
    return merges


class Pieces:
    """The vocabulary of a model file learned by merging, ready for lookup by substring hash."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        self.bytes = [b""] * len(names)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(names[i][3:-1], 16)] = i
                self.bytes[i] = bytes([int(names[i][3:-1], 16)])
        for i in usual:
            self.bytes[i] = names[i].replace(BLANK, " ").encode()
        # Runs of blanks are merged last, from the left, and are put together by ``blanks``.
        self.runs = {len(names[i]): i for i in usual if not names[i].strip(BLANK)}
        usual = [i for i in usual if names[i] == BLANK or names[i].strip(BLANK)]
        if 1 not in self.runs or any(BLANK in names[i][1:] for i in usual):
            raise ValueError("pieces that span words aren't supported")
        keys = np.array([self._hash(names[i]) for i in usual], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usual, np.int32)[order]
        self.longest = max(len(names[i]) for i in usual)
        # The first key with each leading 20 bits. Most substrings are no piece and find -1.
        leading, first, same = np.unique(self.keys >> np.uint64(44), return_index=True, return_counts=True)
        self.first, self.most_alike = np.full(1 << 20, -1, np.int32), int(same.max())
        self.first[leading] = first
        self._learn_merges({names[i]: i for i in usual}, {names[i]: model.get_score(i) for i in usual if len(names[i]) > 1})

    def _learn_merges(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        """When each piece is merged (even numbers, -2 for characters), from which parts, and which pairs merge."""
        if any(x != int(x) for x in scores.values()):
            raise ValueError("the vocabulary wasn't learned by merging")
        self.time = np.full(len(self.bytes), -2, np.int64)
        self.left, self.right = np.zeros((2, len(self.bytes)), np.int64)
        pairs = {}
        for piece, score in scores.items():
            merges = _merged(piece, scores)
            if merges != sorted(merges, key=lambda m: -m[0]):
                raise ValueError(f"the parts of {piece!r} are merged later than itself")
            self.time[ids[piece]] = -2 * int(score)
            self.left[ids[piece]], self.right[ids[piece]] = ids[merges[-1][1]], ids[merges[-1][2]]
            for i in range(1, len(piece)):
                if piece[:i] in ids and piece[i:] in ids:
                    pairs[ids[piece[:i]] * len(self.bytes) + ids[piece[i:]]] = -2 * int(score)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_times = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.answers = None
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for piece in scores for a, b in zip(piece, piece[1:], strict=False)])

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        h = np.zeros(1, np.uint64)
        for c in piece:
            h = h * _BASE + np.uint64(ord(c) + 1)
        return mixed(h)[0]

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``b`` after piece ``a`` apart; -1 stands for none.

        The latest answers are remembered, as twice the pair plus the answer.
        """
        if self.answers is None:
            self.answers = np.full(1 << 20, np.iinfo(np.int64).max)
        pair = a.astype(np.int64) * len(self.bytes) + b
        slot = (pair.view(np.uint64) * _BASE) >> np.uint64(44)
        answer = self.answers[slot]
        new = np.flatnonzero(answer >> 1 != pair)
        answer[new] = pair[new] * 2 + self._stay_apart(a[new], b[new])
        self.answers[slot[new]] = answer[new]
        return (answer & 1).astype(bool)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The answers of ``may_follow``, worked out.

        Merges are undone from the last to the first. While two parts touch, their
        own merge must not come before the one that made either of them larger.
        Of equal merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        at = np.flatnonzero(a >= 0)
        a, b, until = a[at].astype(np.int64), b[at].astype(np.int64), np.full(len(at), np.iinfo(np.int64).max)
        while len(at):
            key = a * len(self.bytes) + b
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = (self.pairs[place] == key) & (self.pair_times[place] < until)
            apart[at[joined]] = False
            times = self.time[a], self.time[b]
            second = times[1] >= times[0]
            until = np.where(second, times[1] + 1, times[0])
            a, b = np.where(second, a, self.right[a]), np.where(second, self.left[b], b)
            more = ~joined & (until > 0)
            at, a, b, until = at[more], a[more], b[more], until[more]
        return apart

    def blanks(self, n: int) -> bytes:
        """Piece ids of ``n`` blanks in a row."""
        ids = []
        for size in sorted(self.runs, reverse=True):
            ids += [self.runs[size]] * (n // size)
            n %= size
        return np.array(ids, np.int32).tobytes()

    def cut(self, word: str) -> list[str]:
        """``word`` cut between all characters that are neighbours in no piece."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = [0, *(np.flatnonzero(~np.isin(codes[:-1] << 32 | codes[1:], self.neighbours)) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def solve(self, words: list[str]) -> list[bytes]:
        """Piece ids (32-bit) of words of one length, all advanced together."""
        n, size = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size)
        before = np.zeros((size + 1, n), np.uint64)
        for i in range(size):
            before[i + 1] = before[i] * _BASE + (codes[:, i] + np.uint64(1))
        power = np.cumprod(np.r_[np.uint64(1), np.full(min(size, self.longest), _BASE)], dtype=np.uint64)
        back, piece = np.zeros((size + 1, n), np.int32), np.full((size + 1, n), -1, np.int32)
        for end in range(1, size + 1):
            starts = np.arange(max(0, end - self.longest), end)
            keys = mixed(before[end] - before[starts] * power[end - starts][:, None])
            place = self.first[keys >> np.uint64(44)]
            at = np.nonzero(place >= 0)
            place, key = place[at], keys[at]
            for _ in range(self.most_alike - 1):
                place = np.minimum(place + (self.keys[place] < key), len(self.keys) - 1)
            hit = self.keys[place] == key
            start, word, ids = at[0][hit], at[1][hit], self.ids[place[hit]]
            fits = self.may_follow(piece[starts[start], word], ids)
            # A character without a piece stands alone; all others have one piece that fits.
            found = np.full(keys.shape, -2, np.int32)
            found[-1] = -1
            found[start[fits], word[fits]] = ids[fits]
            take = found.argmax(0)
            back[end], piece[end] = starts[take], found[take, np.arange(n)]
        # All words are read back together, from their ends; one column for each piece.
        row, at, columns = np.arange(n), np.full(n, size), []
        while at.any():
            columns.append(np.where(at > 0, piece[at, row], -2))
            at = back[at, row]
        table = np.stack(columns[::-1], 1)
        ends = np.r_[0, np.cumsum((table != -2).sum(1))] * 4
        raw = table[table != -2].astype(np.int32).tobytes()
        ids = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        for i in np.flatnonzero((table == -1).any(1)).tolist():
            ids[i] = self._with_bytes(words[i], back[:, i].tolist(), piece[:, i].tolist())
        return ids

    def _with_bytes(self, word: str, back: list[int], piece: list[int]) -> bytes:
        """The ids of a word in which some characters are written as bytes."""
        ids, end = [], len(word)
        while end:
            if piece[end] < 0:
                char = BLANK if word[end - 1] == STRAY_SIGN else word[end - 1]
                ids += self.byte_ids[list(char.encode("utf-8", "replace"))[::-1]].tolist()
            else:
                ids.append(piece[end])
            end = back[end]
        return np.array(ids[::-1], np.int32).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the blank before the first word is no part of it."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes texts, remembering the words solved so far."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        # Every word is kept without the one blank before it, which all words have.
        cut = [[] if not t else t.split(" ") if "  " not in t and t[-1] != " " and t[0] != " "
               else [w[1:] for w in _WORD.findall(" " + t)] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set().union(*cut) - self.known.keys()
        # More blanks before a word change no merge within it, but join a blank that stays alone.
        spaced = [w for w in new if w[:1] == " "]
        words = {w.lstrip(" ") for w in new} - self.known.keys()
        plain = {w: BLANK + w.replace(BLANK, STRAY_SIGN) for w in words}
        long = {w: self.pieces.cut(plain.pop(w)) for w in words if len(w) >= LONG_WORD}
        solved = self._solve(set(plain.values()).union(*long.values()))
        self.known.update(zip(plain, map(solved.__getitem__, plain.values()), strict=True))
        self.known.update((w, b"".join(map(solved.__getitem__, parts))) for w, parts in long.items())
        alone = self.pieces.blanks(1)
        for w in spaced:
            ids, n = self.known[w.lstrip(" ")], len(w) - len(w.lstrip(" "))
            self.known[w] = self.pieces.blanks(n + 1) + ids[4:] if ids[:4] == alone else self.pieces.blanks(n) + ids
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in cut]

    def _solve(self, parts: set[str]) -> dict[str, bytes]:
        by_size: dict[int, list[str]] = {}
        for p in parts:
            by_size.setdefault(len(p), []).append(p)
        solved = {}
        for size, same in by_size.items():
            step = max(1, 2_000_000 // (size + 1) // self.pieces.longest)
            for i in range(0, len(same), step):
                solved.update(zip(same[i:i + step], self.pieces.solve(same[i:i + step]), strict=True))
        return solved


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    group, chars = [], 0
    for t in texts:
        group.append(t)
        chars += len(t or "")
        if chars >= CHARS_TOGETHER:
            yield group
            group, chars = [], 0
    yield group


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, token_ids, n_tokens, restored`` for every row of ``documents``.

    ``restored`` says that decoding the ids gives the text again. An empty text
    has no tokens; a missing one has null in all three. The model file is read
    once where the job is built and travels with the tasks. Only ``doc_id`` and
    ``text`` are read.
    """
    pieces = Pieces(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(pieces)
        for batch in batches:
            done = 0
            for texts in _groups(batch.column(1).to_pylist()):
                ids = encode([t or "" for t in texts])
                null = np.array([t is None for t in texts], bool)
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32(), mask=np.r_[null, False])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *ids]))),
                    pa.array([None if t is None else len(x) for t, x in zip(texts, ids, strict=True)], pa.int64()),
                    pa.array([None if t is None else pieces.decode(x) == t for t, x in zip(texts, ids, strict=True)], pa.bool_())],
                    ["doc_id", "token_ids", "n_tokens", "restored"])
                done += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, token_ids``; null ids give a null text."""
    pieces = Pieces(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x.as_py() is None else pieces.decode(np.array(x.as_py(), np.int32)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")
