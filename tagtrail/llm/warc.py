"""WARC archives: writing, reading, and a fixity audit of replicas with hash trees.

Every record is a gzip member of its own, so damage to stored bytes spoils no other.
The stored bytes of every record of an archive are hashed. Hashes of the records that begin in one
range of offsets are hashed together in offset order, ranges are joined
``2 ** FAN_BITS`` at a time, and so on up to one root per archive. Two
replicas with equal roots are equal. Where roots differ, only the differing
branches are followed down, level by level, to the damaged records. There, records
are matched by content and record id as well, as a changed length moves all later ones.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.llm.texts import staged

RECORD_GAP = "\r\n\r\n"
HEAD = re.compile(rb"WARC/[\d.]+\r\n(?:[^\r\n]+\r\n)*?(?i:content-length):[ \t]*(\d{1,18})[ \t]*\r\n(?:[^\r\n]+\r\n)*\r\n")
MEMBER_START = b"\x1f\x8b\x08"
# Bytes that are unpacked at a time, and bytes of records that are passed on together.
UNPACK_BYTES = 1 << 16
BATCH_BYTES = 1 << 24
# A leaf range covers 2 ** LEAF_BITS bytes; each level joins 2 ** FAN_BITS ranges.
LEAF_BITS = 16
FAN_BITS = 4
LEVELS = 4


def warc_record(page_id: Column, url: Column, html: Column, date: str) -> Column:
    """One resource record, without the gap after it; missing values are written as empty."""
    body = F.coalesce(html, F.lit(""))
    target = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "%0A")
    return F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), target, F.lit(f"\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit(RECORD_GAP), body)


def _packed(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte, as the length at its end does below 16 MB."""
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def packed_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``archive, page_id, record`` of ``pages`` (page_id, url, html): one archive per input partition, each record a gzip member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [_packed(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(members, pa.binary())], ["archive", "page_id", "record"])

    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"), date)
    return (pages.select(F.spark_partition_id().alias("archive"), F.col("page_id").cast("string"), F.concat(record, F.lit(RECORD_GAP)).cast("binary").alias("record"))
            .mapInArrow(run, "archive int, page_id string, record binary").withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType)))


def write_packed(records: DataFrame, folder: str) -> None:
    """Write ``records`` as ``packed_records`` gives them.

    An archive is a folder ``archive=<number>`` with one file, its records in order
    of page_id. Nothing is shuffled, so archives are as large as input partitions.
    """
    # The writer ends each row with a zero byte, which is the last one of the record.
    stored = F.substring("record", F.lit(1), F.octet_length("record") - 1).cast("string")
    (records.sortWithinPartitions("archive", "page_id", "record").select("archive", stored.alias("record"))
     .write.partitionBy("archive").option("lineSep", "\0").text(folder))


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives, each record gzipped by itself."""
    write_packed(packed_records(pages, date), folder)


def _record_end(content: bytes, at: int) -> int | None:
    """Where the record at ``at`` ends by its stated length, if the gap after it is there."""
    head = HEAD.match(content, at)
    end = head.end() + int(head[1]) if head else 0
    return end + 4 if head and content.startswith(RECORD_GAP.encode(), end) else None


def split_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of each record, by the lengths that the records state.

    A record without a readable head or a right length reaches to the next one that has both.
    """
    at = 0
    while at < len(content):
        end, start = _record_end(content, at), at
        while end is None:
            start = content.find(b"WARC/", start + 1)
            if start < 0:
                end = len(content)
            elif content.endswith(RECORD_GAP.encode(), at, start) and _record_end(content, start):
                end = start
        yield at, content[at:end]
        at = end


def _unpacked(data: bytes, at: int, step: int = UNPACK_BYTES, most: int | None = None) -> tuple[bytes, int | None]:
    """What the gzip member at ``at`` holds, and its end; without an end if it is damaged or longer than ``most``."""
    stream, parts, last = zlib.decompressobj(31), [], len(data) if most is None else min(len(data), at + most)
    try:
        while at < last and not stream.eof:
            parts.append(stream.decompress(data[at:min(at + step, last)]))
            at = min(at + step, last)
    except zlib.error:
        return b"".join(parts), None
    return b"".join(parts), at - len(stream.unused_data) if stream.eof else None


def _next_member(data: bytes, at: int) -> int:
    """The first place from ``at`` on where a gzip member with a WARC record begins, or the end."""
    while (at := data.find(MEMBER_START, at)) >= 0:
        if _unpacked(data, at, 64, 1024)[0].startswith(b"WARC/"):
            return at
        at += 1
    return len(data)


def stored_records(data: bytes) -> Iterator[tuple[int, bytes, bool, str]]:
    """Offset, content, whether it could be unpacked, and hash of each record of a stored archive, gzipped or not.

    Of a damaged gzip member, the content is what could be unpacked before the damage.
    Records that share a member have its offset and are hashed unpacked.
    """
    if data.startswith(b"WARC/") or _next_member(data, 0) == len(data) and HEAD.search(data):
        yield from ((at, record, True, sha256(record).hexdigest()) for at, record in split_records(data))
        return
    at = 0
    while at < len(data):
        content, end = _unpacked(data, at)
        whole = end is not None
        if not whole:
            content, end = _unpacked(data, at, 16)[0], _next_member(data, at + 1)
        stored, records = data[at:end], [x for _, x in split_records(content)]
        if len(records) > 1:
            yield from ((at, x, whole or k < len(records) - 1, sha256(x).hexdigest()) for k, x in enumerate(records))
        elif records or not whole and stored.strip(b"\0"):  # neither empty members nor padding
            yield at, content, whole, sha256(stored).hexdigest()
        at = end


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, offset, record, readable, hash`` of all archives under ``folder``.

    ``archive`` is the path below ``folder`` without the file's own name, ``offset``
    counts stored bytes and ``hash`` is that of the stored bytes. A record that can't
    be unpacked isn't ``readable``. A task holds one archive at a time.
    """
    names = ["archive", "offset", "record", "readable", "hash"]

    def as_batch(name: str, found: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.binary(), pa.bool_(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([name] * len(found)), *[pa.array(x, t) for x, t in zip(zip(*found, strict=True), kinds, strict=True)]], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found, size = [], 0
                for record in stored_records(content.as_py()):
                    found.append(record)
                    size += len(record[1])
                    if size >= BATCH_BYTES:
                        yield as_batch(path.split("/")[-2], found)
                        found, size = [], 0
                if found:
                    yield as_batch(path.split("/")[-2], found)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", "content").mapInArrow(run, "archive string, offset long, record binary, readable boolean, hash string")


def _joined(nodes: DataFrame, bits: int) -> DataFrame:
    """Parents of ``archive, at, hash``: one node for each run of ``2 ** bits`` numbers."""
    children = F.array_sort(F.collect_list(F.struct("at", "hash")))
    return (nodes.groupBy("archive", F.shiftright("at", bits).alias("up")).agg(children.alias("c"))
            .select("archive", F.col("up").alias("at"), F.sha2(F.to_json("c"), 256).alias("hash")))


def hash_tree(records: DataFrame, replica: int = 0) -> list[DataFrame]:
    """Levels of ``archive, at, hash`` from single records (``at`` = offset) up to the roots.

    Records that can't be unpacked are equal to none of another ``replica``.
    """
    name = F.regexp_extract(F.substring("record", 1, 2000).cast("string"), r"(?i)\nWARC-Record-ID:[ \t]*([^\r\n]+)\r\n", 1)
    leaves = records.select("archive", F.col("offset").alias("at"), F.when(name != "", name).alias("id"), "readable",
                            F.when(F.col("readable"), F.col("hash")).otherwise(F.concat("hash", F.lit(f" {replica}"))).alias("hash"))
    levels = [staged(leaves, "fixity-records")]
    for bits in (LEAF_BITS, *[FAN_BITS] * (LEVELS - 1), 62):
        levels.append(staged(_joined(levels[-1], bits), "fixity-level"))
    return levels


def _matched(one: DataFrame, two: DataFrame) -> DataFrame:
    """``archive, a, b``: the records of both sides that aren't equal, with their partner if there is one."""
    record = F.struct("at", "id", "readable", "hash", "side")
    sides = [F.array_sort(F.collect_list(F.when(F.col("side") == n, record))) for n in (1, -1)]
    # Equal records at one place cancel out, then equal ones that have moved.
    left = (one.withColumn("side", F.lit(1)).union(two.withColumn("side", F.lit(-1)))
            .groupBy("archive", "at", "id", "readable", "hash").agg(F.sum("side").alias("n")).where("n <> 0")
            .select("archive", "at", "id", "readable", "hash", F.explode(F.array_repeat(F.signum("n").cast("int"), F.abs("n").cast("int"))).alias("side"))
            .groupBy("archive", "hash").agg(sides[0].alias("a"), sides[1].alias("b"))
            .select("archive", F.inline(F.concat(F.slice("a", F.size("b") + 1, F.size("a")), F.slice("b", F.size("a") + 1, F.size("b"))))))
    # A record whose id can't be read, or trusted, is taken for the one at its place in the other replica.
    there = F.max(F.when(F.col("readable"), F.col("id"))).over(Window.partitionBy("archive", "at"))
    known = left.withColumn("id", F.when(F.col("readable"), F.coalesce("id", there)).otherwise(F.coalesce(there, "id")))
    return (known.groupBy("archive", F.coalesce("id", F.col("at").cast("string"))).agg(sides[0].alias("a"), sides[1].alias("b"))
            .select("archive", F.inline(F.arrays_zip("a", "b"))))


def damaged_records(one: DataFrame, two: DataFrame) -> DataFrame:
    """``archive, offset, page_id, state`` of the records in which two replicas differ.

    Takes the records of both, as ``read_warc`` gives them. ``state`` is ``damaged``
    (can't be unpacked in one of them, or in both), ``changed``, ``missing`` (only in
    the first) or ``extra`` (only in the second). Intact records that have only moved
    aren't reported. ``offset`` is the place in the first replica, or else in the second.
    ``page_id`` is null where the record's head can't be read in either. Equal replicas
    without damage, empty ones too, give no row.
    """
    trees = [hash_tree(one, 1), hash_tree(two, 2)]
    open_nodes = None
    for level in range(len(trees[0]) - 1, -1, -1):
        sides = []
        for tree in trees:
            nodes = tree[level]
            if open_nodes is not None:
                bits = 62 if level == LEVELS else LEAF_BITS if level == 0 else FAN_BITS
                up = open_nodes.select("archive", F.col("at").alias("up"))
                nodes = nodes.withColumn("up", F.shiftright("at", bits)).join(up, ["archive", "up"], "left_semi").drop("up")
            sides.append(nodes)
        if level:
            a, b = sides[0].alias("a"), sides[1].alias("b")
            both = a.join(b, ["archive", "at"], "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
            open_nodes = staged(both.select("archive", "at"), "fixity-open")
    state = (F.when(~F.coalesce("a.readable", F.lit(True)) | ~F.coalesce("b.readable", F.lit(True)), "damaged")
             .when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed"))
    page = F.regexp_extract(F.coalesce("a.id", "b.id"), r"urn:page:(-?\d+)>", 1).try_cast("bigint")
    return _matched(*sides).select("archive", F.coalesce("a.at", "b.at").alias("offset"), page.alias("page_id"), state.alias("state"))
