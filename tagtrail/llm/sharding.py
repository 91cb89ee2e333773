"""Shards in Hilbert-curve order, for files that can be skipped by several columns.

Each dimension is cut into bins of about equal row counts. The bins are the
coordinates of a cell, and cells are numbered along a Hilbert curve, which keeps
neighbours in all dimensions close together. Rows sorted by that number and cut
into runs give files whose value ranges are narrow in every dimension, so a
reader with a filter on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.windows import with_positions

BITS = 5
SHARDS = 16


def ordered_number(value: Column, kind: str) -> Column:
    """A number that sorts like ``value``; of texts, by their first six bytes."""
    if kind != "string":
        return value.cast("double")
    return F.conv(F.rpad(F.hex(F.substring(value.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double")


def hilbert_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell with ``bits``-bit coordinates.

    The transpose form: rotations and reflections are undone from the highest bit
    down, the Gray code is resolved, and the coordinates' bits are interleaved.
    """
    n = len(coordinates)
    bit = lambda q: F.call_function("shiftleft", F.lit(1), q)

    def turned(x: Column, step: Column) -> Column:
        level, axis = F.lit(bits - 1) - F.floor(step / n).cast("int"), (step % n).cast("int")
        low, here, first = bit(level) - 1, F.get(x, axis), F.get(x, F.lit(0))
        set_here = here.bitwiseAND(bit(level)) != 0
        swap = first.bitwiseXOR(here).bitwiseAND(low)
        return F.transform(x, lambda v, k: F.when((k == 0) & set_here, v.bitwiseXOR(low))
                           .when(~set_here & ((k == 0) | (k == axis)) & (axis != 0), v.bitwiseXOR(swap)).otherwise(v))

    def gray(x: Column) -> Column:
        return F.transform(x, lambda _, k: F.aggregate(F.slice(x, 1, k + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))

    def flipped(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        mask = F.aggregate(F.sequence(F.lit(1), F.lit(bits - 1)), F.lit(0), lambda a, q: F.when(
            last.bitwiseAND(bit(q)) != 0, a.bitwiseXOR(bit(q) - 1)).otherwise(a))
        return F.transform(x, lambda v: v.bitwiseXOR(mask))

    def woven(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(bits * n - 1)), F.lit(0).cast("long"), lambda a, s: a * 2 + F.when(
            F.get(x, s % n).bitwiseAND(bit(F.lit(bits - 1) - F.floor(s / n).cast("int"))) != 0, 1).otherwise(0))

    turns = F.sequence(F.lit(0), F.lit((bits - 1) * n - 1))
    steps = F.aggregate(turns, F.array(*[c.cast("int") for c in coordinates]), turned)
    for step in (gray, flipped, woven):  # one-element arrays, so that each step is made once
        steps = F.get(F.transform(F.array(steps), step), F.lit(0))
    return steps


def bins(df: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """For each column, the expression of its bin of about equal row counts.

    The bounds come from approximate quantiles over all rows: at most 2 ** bits
    numbers a column reach the driver. Nulls are in the first bin.
    """
    kinds = dict(df.dtypes)
    numbers = [ordered_number(F.col(f"`{c}`"), kinds[c]) for c in columns]
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = df.agg(*[F.percentile_approx(x, shares, 10_000) for x in numbers]).first()

    def cell(x: Column, edges: list[float] | None) -> Column:
        if not edges:
            return F.lit(0)
        edges = sorted(set(edges))
        below = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < x))
        # Few different values are spread over the whole axis, or only its finest bits would tell them apart.
        return F.coalesce(F.floor(below * 2**bits / (len(edges) + 1)).cast("int"), F.lit(0))

    return [cell(x, edges) for x, edges in zip(numbers, bounds, strict=True)]


def hilbert_shards(documents: DataFrame, columns: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    The numbers of rows in two shards differ by one at most. ``slot`` counts a
    shard's rows from 0 without gaps, in curve order. ``size`` is the text's UTF-8
    bytes plus one, and a missing text counts as empty in it and in
    ``text_crc32``. Rows of one cell are ordered by doc_id, then checksum and size;
    rows equal in all of these are interchangeable. Other columns are only read if
    they are dimensions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select(
        F.col("doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), hilbert_index(bins(documents, columns, bits), bits).alias("curve"))
    placed = with_positions(keyed, [F.col(c).asc() for c in ("curve", "doc_id", "text_crc32", "size")])
    div = lambda a, b: F.call_function("div", a, b)
    shard = div(F.col("position") * shards, F.col("total"))
    first = div(shard * F.col("total") + shards - 1, F.lit(shards))  # smallest position of the shard
    return placed.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"),
                         (F.col("position") - first).cast("long").alias("slot"), "curve")
