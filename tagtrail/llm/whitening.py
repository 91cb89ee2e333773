"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X of a table of vectors are turned into X = U B V' step by step:
Xv gives the next columns of U, X'u the next ones of V. Each step is one pass over
the rows, spread over all tasks, and works on a few columns at once (as many as
components are wanted), so equal deviations are told apart and fewer passes are
needed; B is then bidiagonal in blocks of that width. The singular value
decomposition of the small B gives the components and their deviations.

Columns of U are as long as the table. They are never stored: each is X times a short
coefficient vector, which the next pass applies to the rows it reads. New columns of
U and V are made orthogonal to all earlier ones. The driver holds a few numbers
for each pair of dimension and step, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import staged

COMPONENTS = 4
# Error of a component, as a share of the largest variance, at which steps end.
TOLERANCE = 1e-13


@dataclass
class Whitening:
    """What was learned: ``count`` different vectors with ``sums`` by dimension, the
    components (columns of ``axes``) with their ``variances``, the ``total`` variance of all
    dimensions, and ``identity_error``, the largest entry by which the covariance
    of the whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def is_usable(vector: str):
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), width)


def _summed_pass(fit: DataFrame, mean: np.ndarray, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_rows(X)`` over all tasks' centred rows X."""
    shape = of_rows(np.zeros((0, len(mean)))).shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += of_rows(_matrix(batch.column(0), len(mean)) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    sums = fit.select("vector").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape)
    out.ravel()[sums["at"].to_numpy(int)] = sums["value"]
    return out


def singular_components(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                        tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` first right singular vectors (as columns) and singular values of X,
    which is only seen through ``multiply``: for columns w it returns X'(Xw).

    Fewer are returned where X has a lower rank.
    """
    rng = np.random.default_rng(0)
    v_all = np.linalg.qr(rng.normal(size=(width, min(wanted, width))))[0]
    v, seen = v_all, np.zeros((width, 0))
    w_all, z_all, b = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((0, 0))
    while True:
        z = multiply(v)
        seen = np.hstack([seen, z])
        w, shared = v, np.zeros((w_all.shape[1], v.shape[1]))
        for _ in range(2):  # what earlier columns of U hold; rounding leaves a rest the first time
            part = w_all.T @ z
            w, z, shared = w - w_all @ part, z - z_all @ part, shared + part
        squares, turn = np.linalg.eigh(w.T @ z)
        new = squares > max(squares[-1], (b * b).sum(0).max(initial=0)) * 1e-15
        lengths, turn = np.sqrt(squares[new]), turn[:, new]
        w_all, z_new = np.hstack([w_all, w @ turn / lengths]), z @ turn / lengths
        z_all = np.hstack([z_all, z_new])
        b = np.block([[b, shared], [np.zeros((new.sum(), b.shape[1])), lengths[:, None] * turn.T]])

        _, values, right = np.linalg.svd(b)
        values = np.pad(values, (0, len(right) - len(values)))[:wanted]
        found = v_all @ right[:wanted].T
        error = np.abs(seen @ right[:wanted].T - found * values ** 2).max()
        if v_all.shape[1] == width or error <= tolerance * values[0] ** 2:
            real = values > values[0] * 1e-7
            return found[:, real], values[real]
        # The columns after those of V are orthogonal to them; random ones follow where X'u brings nothing new.
        more = np.linalg.qr(np.hstack([v_all, z_new / (values[0] or 1), rng.normal(size=v.shape)]))[0]
        v = more[:, v_all.shape[1]:][:, :wanted]
        v_all = np.hstack([v_all, v])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns components from each different vector of ``vectors.vector`` once.

    All vectors must have one length and finite entries. Without two different
    vectors there is no variance, and the result has no components.
    """
    fit = staged(vectors.select(F.col("vector").cast("array<double>")).distinct(), "whitening-vectors")
    sums = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).toPandas()
    count, sums = int(sums["n"].max()) if len(sums) else 0, sums.sort_values("pos")["sum"].to_numpy()
    if count < 2:
        return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    mean, width = sums / count, len(sums)
    total = float(_summed_pass(fit, mean, lambda x: (x * x).sum(0)).sum()) / count
    multiply = lambda w: _summed_pass(fit, mean, lambda x: x.T @ (x @ w))
    axes, values = singular_components(multiply, width, components)
    scaled = axes / values * np.sqrt(count)
    covariance = scaled.T @ multiply(scaled) / count
    return Whitening(count, sums, axes, values ** 2 / count, total, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``vec_id, vector, whitened`` for every usable row of ``embeddings``, and what was learned.

    ``whitened`` holds the vector's place along each component, in deviations from
    the mean; there may be fewer components than asked for. Rows whose vector is null or
    holds a null or non-finite entry are left out. Shorter vectors are filled up with
    zeros to the length of the longest. Repeated rows and rows without vec_id stay.
    Only ``vec_id`` and ``embedding`` are read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.when(is_usable("embedding"), F.col("embedding")).cast("array<double>")
                             .alias("vector")).where("vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    model = fit_whitening(rows, components)
    mean, scaled = model.sums / max(model.count, 1), model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (_matrix(batch.column(1), width) - mean) @ scaled
            ends = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, places.ravel())],
                                             ["vec_id", "vector", "whitened"])

    return rows.mapInArrow(run, "vec_id long, vector array<double>, whitened array<double>"), model
