"""License notices in texts, found with a few spelling errors allowed.

A notice of ``m`` letters may differ in up to ``m // 10`` letters. Cut into one
piece more than that, at least one piece of every such occurrence is intact, so
exact search for the pieces finds all places worth looking at. There the
``regex`` library matches the whole notice with the errors bounded and gives the
span and the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import as_bytes

# Phrases counted only where their words stand exactly.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices searched with errors; words as in the normalised text.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "apache license": "apache",
    "mozilla public license": "mpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "reserved",
}
LETTERS_PER_EDIT = 10

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Upper-case ASCII to lower case, everything outside words to a blank.
_PLAIN = bytes(c if c in _WORD_BYTES else 32 for c in bytes(range(256)).lower())


class Notice:
    """One notice with its exact seeds and its bounded-error pattern."""

    def __init__(self, words: str, label: str):
        self.text, self.label = words.encode(), label
        self.edits = len(words) // LETTERS_PER_EDIT
        cuts = [len(words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?<= )(?:%s){e<=%d}(?= )" % (self.text, self.edits), regex.BESTMATCH)

    def places(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Start -> (end, edits) of the occurrences in a normalised, blank-padded text."""
        found: dict[int, tuple[int, int]] = {}
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                low = max(0, at - offset - self.edits - 1)
                high = at - offset + len(self.text) + self.edits + 1
                if m := self.pattern.search(text, low, high):
                    found[m.start()] = (m.end(), sum(m.fuzzy_counts))
                at = text.find(seed, at + 1)
        return found


def _starts(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def scan(text: bytes | None, phrases: dict[bytes, str], notices: list[Notice]) -> dict:
    """Words, exact phrases and notices of one text."""
    words = (text or b"").translate(_PLAIN).split()
    plain = b" " + b" ".join(words) + b" "
    exact = sorted((at, label) for phrase, label in phrases.items() for at in _starts(plain, phrase))
    close = [(a, b, edits, n) for n in notices for a, (b, edits) in n.places(plain).items()]
    # Word numbers, by one pass over the blanks of texts that hold any place.
    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32) if exact or close else np.zeros(0, int)
    word = lambda at: np.searchsorted(blanks, np.array(at, int)).tolist()
    exact = list(zip(word([at for at, _ in exact]), [label for _, label in exact], strict=True))
    spans = [{"label": n.label, "first_word": first - 1, "last_word": last - 1, "edits": edits, "likeness": 1 - edits / len(n.text)}
             for (_, _, edits, n), first, last in zip(close, word([c[0] for c in close]), word([c[1] for c in close]), strict=True)]
    return {
        "n_words": len(words), "n_base": len(exact), "first_word": exact[0][0] if exact else None,
        "last_word": exact[-1][0] if exact else None, "base_labels": ",".join(sorted({x for _, x in exact})),
        "labels": ",".join(sorted({x for _, x in exact} | {s["label"] for s in spans})),
        "score": 1.0 if exact else max((s["likeness"] for s in spans), default=0.0),
        "spans": sorted(spans, key=lambda s: (s["first_word"], s["label"])),
    }


_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64()), ("likeness", pa.float64())])
_FIELDS = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
           ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))]


def find_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """License phrases and notices of every row of ``documents``.

    Words are runs of digits, a-z (A-Z lower-cased) and non-ASCII characters.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands
    exactly), ``first_word`` and ``last_word`` (their smallest and largest start,
    words counted from 0, else null), ``base_labels``, ``labels`` (with those of
    the notices), ``score`` (likeness of the best match, 0 without any) and
    ``spans``: label, first and last word, edits and likeness of each notice.
    A missing text counts as empty. Rows stay apart even if repeated; only
    ``doc_id`` and ``text`` are read.
    """
    exact = {f" {p} ".encode(): label for p, label in (phrases or PHRASES).items()}
    fuzzy = list((notices or NOTICES).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*x) for x in fuzzy]
        for batch in batches:
            found = [scan(text, exact, known) for text in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array([x[c] for x in found], kind) for c, kind in _FIELDS],
                                             ["doc_id", *(c for c, _ in _FIELDS)])

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, "
        "last_word bigint, base_labels string, labels string, score double, "
        "spans array<struct<label: string, first_word: bigint, last_word: bigint, edits: bigint, likeness: double>>")
