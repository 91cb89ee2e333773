"""Words and shingles of whole texts, hashed inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from tagtrail.session import fresh_path

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that ranges and low bits are even."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    return h * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a text.

    A-Z count as a-z; words are split at ASCII white space. A text with fewer
    words is one shingle; an empty or missing text has none.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, parts), np.uint64, len(parts))
    k = min(words, len(each))
    n = len(each) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = out * _ODD + each[i:i + n]
    return np.unique(mixed(out))


def as_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of a string column, one text at a time."""
    return (x.as_py() for x in column.cast(pa.large_binary()))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the written rows, so a lost executor costs only its own
    tasks, not the steps before.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporarily_staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to the shared folder while the block runs, and removed at its end.

    For large intermediate rows: what later steps need is derived and staged inside the block.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps whose results are staged.

    Spark keeps them until the driver's garbage collector finds that no plan needs them,
    which a driver with little to do may not run for half an hour.
    """
    spark._jvm.System.gc()
