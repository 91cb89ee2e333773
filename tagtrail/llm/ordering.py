"""Training-order materialisation: token sequences in a keyed random order, on disk.

Documents become windows of a fixed number of token ids. Every window has a
number: UTF-8 bytes bound the tokens of a text, so a first look at text lengths
gives each document a block of numbers without encoding anything. A keyed
permutation sends the number to the window's slot in the training order: a
Feistel network permutes the next larger power of four, and values outside the
range of numbers walk on along their cycle until they are back inside. Slots of
numbers that no window needed stay free and take no space.

Runs of slots are shards, and range partitions write them: flat files of records
of one fixed length in slot order. A trainer reads them one after the other and
resumes at record ``r`` of a shard by the offset ``r * record bytes``.

A record is an array of 16-bit words: slot (4 words), doc_id (4), number of the
window in its document (2), number of tokens (1), the ids padded with 0, and an
end mark (``RECORD_END``).
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import mixed

WINDOW = 512
SLOTS_PER_SHARD = 32_768
TEXTS_TOGETHER = 300
NO_ID = -(1 << 63)
HEAD = np.dtype([("slot", "<i8"), ("doc_id", "<i8"), ("window", "<u4"), ("n_tokens", "<u2")])
RECORD_END = "\r\n"
ROUNDS = 4
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# That pattern never joins a character with white space after it, so a text may be
# encoded in runs of white space and what follows, and equal runs only once.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
REMEMBERED_RUNS = 600_000


class Tokens:
    """Encodes texts to 16-bit token ids; every different word is encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        runs = [_RUN.findall(" " + t) for t in texts]
        firsts = [self.encoding.encode_ordinary(r[0][1:])  for r in runs]
        if len(self.known) > REMEMBERED_RUNS:
            self.known.clear()
        # A run starts with white space and ends with another character, so new runs can be encoded
        # as one text and the ids dealt back by their lengths in bytes. A run of white space only,
        # from the end of a text, would join the run after it and is encoded on its own.
        new = set().union(*runs).difference(self.known)
        blank = [r for r in new if r.isspace()]
        self.known.update((r, np.array(self.encoding.encode_ordinary(r), np.uint16).tobytes()) for r in blank)
        new = list(new.difference(blank))
        ids = np.array(self.encoding.encode_ordinary("".join(new)), np.uint16)
        lengths = np.fromiter(map(len, map(str.encode, new)), np.int64, len(new))
        ends = (np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths)) * 2 + 2).tolist()
        raw = ids.tobytes()
        self.known.update(zip(new, (raw[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        return [np.array(f, np.uint16).tobytes() + b"".join(map(self.known.__getitem__, r[1:])) for f, r in zip(firsts, runs, strict=True)]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary of a rank file, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def feistel_slots(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` in the permutation of ``0 .. total - 1`` chosen by ``key``."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(ROUNDS))
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & low
        for k in keys:
            left, right = right, left ^ (mixed(right + k) & low)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _blocks(windows: int):
    """Upper bound of a text's windows: no token is shorter than a byte."""
    return F.ceil(F.octet_length("text") / windows)


def write_shards(documents: DataFrame, folder: str, key: int = 0, window: int = WINDOW,
                 per_shard: int = SLOTS_PER_SHARD, ranks: dict[bytes, int] | None = None) -> None:
    """Write the token windows of ``documents`` to ``folder`` in the order of ``key``.

    Missing and empty texts have no window. Repeated rows are written as often as
    they occur. Only ``doc_id`` (a missing one is kept as such) and ``text`` are
    read. The input is read twice and must give the same partitions both times,
    which files do; if a partition holds more text than before, the job fails.
    """
    ranks = ranks or read_ranks()
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string"))
    # One row per input partition.
    sizes = dict(docs.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(_blocks(window))).collect())
    parts = sorted(sizes)
    ends = np.cumsum([sizes[p] or 0 for p in parts])
    total = int(ends[-1]) if parts else 0
    starts = {p: int(e - (sizes[p] or 0)) for p, e in zip(parts, ends, strict=True)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = Tokens(ranks), TaskContext.get().partitionId()
        number, limit = starts.get(part, 0), starts.get(part, 0) + (sizes.get(part) or 0)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_TOGETHER):
                some = batch.slice(at, TEXTS_TOGETHER)
                ids = [np.frombuffer(x, np.uint16) for x in tokens.encode([t or "" for t in some.column(1).to_pylist()])]
                first = number + np.cumsum([0, *(-(-len((t.as_py() or "").encode()) // window) for t in some.column(1))])
                number = int(first[-1])
                if number > limit:
                    raise ValueError("the input's partitions changed between two reads; save it first")
                counts = np.array([-(-len(x) // window) for x in ids])
                order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                slots = feistel_slots(np.repeat(first[:-1], counts) + order, total, key)
                docs = np.repeat(np.asarray(some.column(0)), counts)
                pieces = [x[i:i + window] for x in ids for i in range(0, len(x), window)]
                heads = np.zeros(len(pieces), HEAD)
                heads["slot"], heads["doc_id"], heads["window"], heads["n_tokens"] = slots, docs, order, list(map(len, pieces))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots), pa.array([h.tobytes() + p.tobytes() for h, p in zip(heads, pieces, strict=True)], pa.binary())],
                    ["slot", "record"])

    shard = F.floor(F.col("slot") / per_shard)
    padded = F.call_function("rpad", F.col("record"), F.lit(HEAD.itemsize + 2 * window), F.lit(bytearray(1)))
    rows = docs.mapInArrow(run, "slot long, record binary").withColumn("shard", shard)
    # The ranges are known, so no sample is taken, for which every text would be encoded once more.
    (rows.repartitionById(max(1, -(-total // per_shard)), F.col("shard").cast("int")).sortWithinPartitions("shard", "slot")
     .select("shard", padded.cast("string").alias("record"))
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(folder))


def read_shards(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """``shard, record, slot, doc_id, window, n_tokens, token_ids`` of written shards.

    ``record`` counts a shard's records from 0; ``token_ids`` are 16-bit
    little-endian numbers. A file that isn't a whole number of records is an error.
    """
    kind = np.dtype([*HEAD.descr, ("ids", "<u2", window), ("end", f"S{len(RECORD_END)}")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = np.frombuffer(content.as_buffer(), kind)
                if (rows["end"] != RECORD_END.encode()).any():
                    raise ValueError(f"{path} holds records of another length")
                ids = [r[:n].tobytes() for r, n in zip(rows["ids"], rows["n_tokens"], strict=True)]
                shard = int(re.search(r"/shard=(\d+)/", path)[1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), shard)), pa.array(np.arange(len(rows))), pa.array(rows["slot"].astype(np.int64)),
                    pa.array(rows["doc_id"].astype(np.int64), mask=rows["doc_id"] == NO_ID), pa.array(rows["window"].astype(np.int32)),
                    pa.array(rows["n_tokens"].astype(np.int32)), pa.array(ids, pa.binary())],
                    ["shard", "record", "slot", "doc_id", "window", "n_tokens", "token_ids"])

    schema = "shard long, record long, slot long, doc_id long, window int, n_tokens int, token_ids binary"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", "content").mapInArrow(run, schema)
