"""Token counts of whole texts, encoded in batches that return lengths only.

Texts are read in batches of about equal size in bytes, whatever their number. A
byte-level tokenizer never joins a visible character with white space after it, so
a text may be cut there without changing a token: long texts are read in sections,
and equal pieces of a batch (mostly a word with the space before it) are encoded
once. Nothing but a piece's number of tokens is kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 4_000_000
SECTION_CHARS = 1_000_000
# Remembered pieces, in characters together; beyond that a task starts afresh.
REMEMBERED_CHARS = 20_000_000
# Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_EDGE = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def sections(text: str, size: int = SECTION_CHARS) -> Iterator[str]:
    """Parts of ``text`` of ``size`` characters or a little more, each but the last
    ending before white space; a part without white space stays whole."""
    at = 0
    while at < len(text):
        edge = _EDGE.search(text, at + size)
        end = edge.start() if edge else len(text)
        yield text[at:end]
        at = end


def _may_be_cut(settings: dict) -> bool:
    """Whether pieces give the tokens of the whole text: bytes are merged within words
    only, nothing is added or rewritten, and no special token takes white space along."""
    split = settings.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return (plain and not settings.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"]))


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file's own library gives them.

    Nothing is added, cut off or filled up. A special token's string in a text is
    that token, as is the library's default.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = _may_be_cut(json.loads(definition))
        self.known: dict[str, int] = {}
        self.room = REMEMBERED_CHARS

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if not self.cut:
            return self._lengths(texts)
        totals = [0] * len(texts)
        waiting, chars = [], 0
        for i, text in enumerate(texts):
            for section in sections(text):
                waiting.append((i, _PIECE.findall(section)))
                chars += len(section)
                if chars >= SECTION_CHARS:
                    self._add(waiting, totals)
                    waiting, chars = [], 0
        self._add(waiting, totals)
        return totals

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        new = list(set().union(*(pieces for _, pieces in waiting)).difference(self.known))
        self.known.update(zip(new, self._lengths(new), strict=True))
        for i, pieces in waiting:
            totals[i] += sum(map(self.known.__getitem__, pieces))
        self.room -= sum(map(len, new))
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED_CHARS


def byte_batches(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes each; a larger row is a range of its own."""
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents``.

    ``tokenizer_path`` names a tokenizer's .json file, by default the byte-level one
    in the folder TOKENIZER_DIR. A missing text counts as an empty one, which has
    no tokens. Repeated rows and rows without doc_id give a result each; an
    empty table gives an empty one. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        counter = TokenCounter(definition)
        for batch in batches:
            sizes = np.asarray(batch.column(1))
            for start, end in byte_batches(sizes, batch_bytes):
                rows = batch.slice(start, end - start)
                counts = counter.count(rows.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(counts, pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
