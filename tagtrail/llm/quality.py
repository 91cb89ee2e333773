"""Quality classifier: linear support vectors over naive Bayes features.

A document is the set of its byte n-grams (one to three bytes, so that letters
of every script, punctuation, case and layout count) and of its word n-grams that
repeat one word, which share a feature per length. Each n-gram is weighted by
the log ratio of its smoothed document counts in good and bad documents, taken
over *all* training rows. On these features a linear hinge-loss model is fitted
by dual coordinate descent, from a bounded sample of the training rows. The
margin becomes a probability through a logistic curve fitted on the same sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import as_bytes
from tagtrail.operators.lookup import bounded_broadcast

FEATURE_BITS = 18
# Word n-grams that repeat one word count up to this length.
MAX_REPEAT = 64
# Largest number of training rows whose features the fit reads.
FIT_ROWS = 6000
PENALTY = 1.0
PASSES = 12
KEEP_SCORE = 0.3
# Scored rows that a task returns at once.
ROWS_TOGETHER = 500


@dataclass
class QualityModel:
    """``ratios`` weigh the n-grams, ``weights`` are the support-vector weights times the ratios."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, grams: np.ndarray) -> float:
        size = np.sqrt((self.ratios[grams] ** 2).sum())
        margin = self.bias + (self.weights[grams].sum() / size if size else 0.0)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def longest_repeat(text: bytes) -> int:
    """Length of the longest run of one word standing next to itself."""
    words = text.split()
    same = np.fromiter(map(eq, words, words[1:]), bool, max(0, len(words) - 1))
    breaks = np.flatnonzero(np.r_[True, ~same, True])
    return int(np.diff(breaks).max()) if words else 0


def gram_finder():
    """A function from a text to the sorted numbers of its n-grams."""
    seen = np.zeros(1 << FEATURE_BITS, bool)

    def grams(text: bytes | None) -> np.ndarray:
        b = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
        code = b.copy()
        for n in range(1, 4):
            if len(b) < n:
                break
            if n > 1:
                code = code[:-1] * np.uint32(256) + b[n - 1:]
            seen[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
        lengths = np.arange(2, 1 + min(MAX_REPEAT, longest_repeat(text or b"")), dtype=np.uint32)
        seen[((lengths + np.uint32(1 << 31)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        return found
    return grams


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, grams = np.zeros((2, 1 << FEATURE_BITS), np.int64), gram_finder()
    for batch in batches:
        for text, good in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            counts[good, grams(text)] += 1
    some = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, counts[0, some], counts[1, some])], ["gram", "bad", "good"])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams = gram_finder()
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array([grams(t).astype(np.int32).tobytes() for t in as_bytes(batch.column(0))], pa.binary())], ["good", "grams"])


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model of unit-length sparse rows.

    ``rows`` hold the features of each example, ``values`` their common values;
    ``costs`` bound the dual variable of each example.
    """
    w, bias, duals, rng = np.zeros(len(values)), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    sizes = [np.sqrt((values[r] ** 2).sum()) or 1.0 for r in rows]
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            x = values[rows[i]] / sizes[i]
            gradient = signs[i] * (w[rows[i]] @ x + bias) - 1
            new = min(max(duals[i] - gradient / 2, 0.0), costs[i])  # unit row plus the constant of the bias: length 2
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                w[rows[i]] += step * x
                bias += step
                duals[i] = new
    return w, bias


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Model of ``labels.quality`` (1 good, 0 bad) from the texts of ``documents``.

    Only ``doc_id``, ``text`` and ``quality`` are read. Rows without a label or
    with another value are no training rows; of several labels of one document
    the lowest counts. With a single class, or no training row at all, the model
    gives every text the share of good rows (0.5 without any).
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")))
    rows = documents.select("doc_id", F.col("text").cast("string")).join(bounded_broadcast(known), "doc_id")
    counts = np.zeros((2, 1 << FEATURE_BITS))
    # At most 2 ** FEATURE_BITS rows, whatever the input.
    summed = (rows.select("text", "good").mapInArrow(_class_counts, "gram long, bad long, good long")
              .groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))).toPandas()
    counts[0, summed["gram"]], counts[1, summed["gram"]] = summed["bad"], summed["good"]
    shares = (counts + 1) / (counts + 1).sum(1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])

    total = rows.groupBy("good").count().collect()
    size = {r.good: r["count"] for r in total}
    if len(size) < 2:
        share = float(next(iter(size), 0.5))
        return QualityModel(ratios, np.zeros_like(ratios), 0.0, 0.0, np.log((share + 1e-3) / (1 - share + 1e-3)))
    # The same number of rows of either class, chosen by a hash of the id.
    part = F.when(F.col("good") == 1, fit_rows / 2 / size[1]).otherwise(fit_rows / 2 / size[0])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    sample = chosen.select("text", "good").mapInArrow(_grams, "good int, grams binary").limit(2 * fit_rows).collect()
    sparse = [np.frombuffer(r.grams, np.int32) for r in sample]
    signs = np.array([1.0 if r.good else -1.0 for r in sample])
    w, bias = dual_coordinate_descent(sparse, ratios, signs, np.full(len(sparse), PENALTY))
    weights = w * ratios
    margins = np.array([bias + weights[g].sum() / (np.sqrt((ratios[g] ** 2).sum()) or 1.0) for g in sparse])
    # Either class counts as much as it has rows in the whole training table.
    share = np.where(signs > 0, size[1] / (signs > 0).sum(), size[0] / (signs < 0).sum())
    slope, shift = _logistic(margins, signs > 0, share / share.mean())
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), float(bias), slope, shift)


def _logistic(margins: np.ndarray, good: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins, by Newton steps with a small penalty."""
    x, a = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        a = a - np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2,
                                x.T @ (share * (p - good)) + 1e-2 * a)
    return float(a[0]), float(a[1])


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``documents`` with ``column``: the probability that the text is good.

    Every column and row stays; missing and empty texts get the score of a text
    without n-grams. A column of that name is replaced.
    """
    kept = documents.drop(column)
    at = [c.lower() for c in kept.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = gram_finder()
        for batch in batches:
            # Rows go back in small parts, so that neither side holds all texts a second time.
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                rows = batch.column(0).slice(start, ROWS_TOGETHER)
                scores = [model.score(grams(t)) for t in as_bytes(rows.field(at).cast(pa.string(), safe=False))]
                yield pa.RecordBatch.from_arrays([rows, pa.array(scores, pa.float64())], ["row", column])

    row = F.struct(*[kept[c] for c in kept.columns])
    kind = kept.select(row.alias("row")).schema["row"].dataType.simpleString()
    return kept.select(row.alias("row")).mapInArrow(run, f"row {kind}, `{column}` double").select("row.*", column)
