"""Near-duplicate embeddings by comparing tiles in principal-component order.

Vectors are scaled to length one and packed into blocks; every pair of blocks is
one tile, compared inside one task. A tile turns its vectors to the principal
axes and sums products over the leading axes. What the remaining axes can add is
at most the product of the two remaining lengths, so that product is summed like
one more axis and gives an upper bound of the cosine. Bounds are taken in single
precision for a strip of rows at a time. Rows and columns of a strip with a bound
that reaches the threshold are decided by the full cosine in double precision.

Every vector meets every other one, so the work grows with the square of the
number of *different* vectors: equal vectors are one entry with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.components import connected_components
from tagtrail.llm.texts import staged

MIN_COSINE = 0.9
BLOCK_ROWS = 2048
# Axes summed to bound the cosine of a pair.
LEADING_AXES = 24
# Rows of a tile bounded at once, few enough for their bounds to stay in a processor's cache.
STRIP_ROWS = 256
# More than rounding to single precision takes from the bound of two unit vectors.
SINGLE_ERROR = 1e-5


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, padded with zeros to ``width``."""
    ends = np.asarray(column.offsets)
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], sizes)] = \
        np.asarray(column.values)[ends[0]:ends[-1]]
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # lengths of tiny or huge values neither vanish nor overflow
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes, widest spread first, from the second moments of all unit vectors.

    Each task sums its own ``width`` x ``width`` table; the driver receives only
    the final one.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column(0), width))
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist())], ["axis", "row"])

    parts = (vectors.select("vector").mapInArrow(moments, "axis int, row array<double>")
             .select("axis", F.posexplode("row")).groupBy("axis", "pos").agg(F.sum("col").alias("value")))
    table = np.zeros((width, width))
    for axis, pos, value in parts.collect():
        table[axis, pos] = value
    return np.linalg.eigh(table)[1][:, ::-1]


def _leading(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Places of unit vectors on the leading axes and, last, the length that remains, in single precision."""
    p = x @ axes[:, :LEADING_AXES]
    return np.column_stack([p, np.sqrt(np.maximum(1 - (p * p).sum(1), 0))]).astype(np.float32)


def tile_links(x: np.ndarray, y: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of all pairs of unit vectors with cosine >= ``least``."""
    px, py = _leading(x, axes), _leading(y, axes)
    found = []
    for start in range(0, len(x), STRIP_ROWS):
        alive = px[start:start + STRIP_ROWS] @ py.T >= least - SINGLE_ERROR
        rows, cols = start + np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        i, j = np.nonzero(x[rows] @ y[cols].T >= least)
        found.append((rows[i], cols[j]))
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _tiles(width: int, axes: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in batch.to_pylist():
                same = t["one"] == t["two"]
                ids = [np.frombuffer(t[f"ids{s}"], np.int64) for s in "ab"]
                weights = [np.frombuffer(t[f"weights{s}"], np.int64) for s in "ab"]
                sizes = [np.frombuffer(t[f"sizes{s}"], np.int32) for s in "ab"]
                x, y = (_unit(np.frombuffer(t[f"vectors{s}"], np.float64).reshape(-1, width)) for s in "ab")
                i, j = tile_links(x, y, axes, least)
                keep = (sizes[0][i] == sizes[1][j]) & ((i != j) if same else True)
                i, j = i[keep], j[keep]
                if not len(i):
                    continue
                links = [np.bincount(i, weights[1][j], len(x)), np.bincount(j, weights[0][i], len(y))]
                # Linked vectors of the tile take the smallest id they reach in it.
                low = [ids[0].copy(), ids[1].copy()]
                while True:
                    before = low[0].sum() + low[1].sum()
                    np.minimum.at(low[0], i, low[1][j])
                    np.minimum.at(low[1], j, low[0][i])
                    if low[0].sum() + low[1].sum() == before:
                        break
                sides = (0,) if same else (0, 1)
                hit = [np.flatnonzero(links[s]) for s in sides]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([v[s][h] for s, h in zip(sides, hit, strict=True)]).astype(np.int64))
                     for v in (ids, low, links)], ["node", "reaches", "n_links"])
    return run


def _packed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        vectors = table["vector"].combine_chunks()
        raw = lambda c, kind: table[c].to_numpy().astype(kind).tobytes()
        yield pa.RecordBatch.from_pylist([{
            "block": table["block"][0].as_py(), "ids": raw("node", np.int64), "weights": raw("weight", np.int64),
            "sizes": raw("size", np.int32), "vectors": _matrix(vectors, width).tobytes()}], schema=pa.schema(
                [("block", pa.int32()), ("ids", pa.binary()), ("weights", pa.binary()), ("sizes", pa.binary()), ("vectors", pa.binary())]))
    return run


def embedding_groups(embeddings: DataFrame, least: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two vectors link when their cosine is at least ``least``. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest vec_id
    reachable, ``kept`` marks one vector of each group. Vectors that are null,
    empty, all zero, or hold a null or non-finite component link with nothing, as
    do vectors of different length with each other. Only ``vec_id`` and
    ``embedding`` are read; a row without vec_id has no component and isn't kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    classes = staged(rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight")), "embedding-classes")
    n, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    blocks = -(-n // block_rows)
    packed = staged(
        classes.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"))
        .groupBy("block").applyInArrow(lambda t: pa.Table.from_batches(_packed(width)(t.to_batches())),
                                       "block int, ids binary, weights binary, sizes binary, vectors binary"),
        "embedding-blocks")
    side = lambda s, name: packed.select(F.col("block").alias(name), *[F.col(c).alias(c + s) for c in ("ids", "weights", "sizes", "vectors")])
    tiles = (side("a", "one").withColumn("two", F.explode(F.sequence("one", F.lit(blocks - 1))))
             .join(side("b", "two"), "two"))
    found = staged(tiles.mapInArrow(_tiles(width, principal_axes(classes, width), least),
                                    "node bigint, reaches bigint, n_links bigint"), "embedding-links")
    groups = connected_components(found, "node", "reaches")
    links = found.groupBy("node").agg(F.sum("n_links").alias("_links"))
    of_class = staged(classes.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("_links", F.lit(0)) + F.col("weight") - 1).alias("_links"),
        F.coalesce("component", "node").alias("_group")), "embedding-groups")
    joined = rows.withColumn("_key", F.when(usable, F.col("vector"))).join(of_class, F.col("_key") == F.col("_vector"), "left")
    group = F.when(F.col("vec_id").isNotNull(), F.coalesce("_group", "vec_id"))
    return joined.select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
                         group.alias("component_id"), F.coalesce(group == F.col("vec_id"), F.lit(False)).alias("kept"))
