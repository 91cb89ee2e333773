"""Idempotent refreshes of stored, date-partitioned Parquet tables.

A stored table is Parquet at a path, partitioned by a date (or slice) column
and registered in the session catalog over that path. Changes are expressed
as Spark SQL on whole partitions:

* clearing a partition is ``INSERT OVERWRITE ... PARTITION (col = v)`` of an
  empty result, so Spark's writer removes that partition's files;
* inserting fresh rows is a dynamic partition overwrite, which rewrites only
  the partitions present in the fresh rows.

A refresh first clears every partition its window covers (so a day without
fresh rows ends empty, as with delete-then-insert), then inserts. Rerunning
the same refresh therefore yields the same table. Rows that must survive in a
partially replaced partition are staged in the shared folder before the
partition is rewritten, so a table is never overwritten while it is read.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrail.functions.time import ntz_literal
from tagtrail.session import fresh_path


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "\\'") + "'"


def _parse_partition_value(text: str, type_name: str):
    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    if type_name == "date":
        return date.fromisoformat(text)
    if type_name in ("tinyint", "smallint", "int", "bigint"):
        return int(text)
    return text


class StoredTable:
    """A partitioned Parquet table at ``path`` with a fixed schema.

    ``schema`` lists the data columns in their public order; partition columns
    are stored last, as Spark does for partitioned tables.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_cols):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)
        self.name = "stored_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        data = [f for f in schema.fields if f.name not in self.partition_cols]
        parts = [schema[c] for c in self.partition_cols]
        self.stored_order = [f.name for f in data + parts]
        self._types = {f.name: f.dataType.simpleString() for f in schema.fields}
        self._register()

    def _register(self) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         for f in [self.schema[c] for c in self.stored_order])
        part = ", ".join(f"`{c}`" for c in self.partition_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
            f"PARTITIONED BY ({part}) LOCATION '{self.path}'")
        try:
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        except Exception as err:
            # A new table has no folder yet, hence nothing to recover.
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise

    # -- reading

    def read(self) -> DataFrame:
        """The stored rows, columns in the public order."""
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    def partitions(self) -> list[dict]:
        """Partition values present in the table (metadata, one entry per partition)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            spec = {}
            for piece in row[0].split("/"):
                k, v = piece.split("=", 1)
                spec[k] = _parse_partition_value(v, self._types[k])
            out.append(spec)
        return out

    # -- writing

    def clear(self, spec: dict) -> None:
        """Empty one partition: Spark's writer removes its files, then the
        partition entry is dropped from the catalog."""
        where = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in spec.items())
        nulls = ", ".join(f"CAST(NULL AS {self._types[c]}) AS `{c}`"
                          for c in self.stored_order if c not in spec)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({where}) "
                       f"SELECT {nulls} WHERE false")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({where})")

    def clear_where(self, predicate) -> int:
        """Empty every present partition whose spec satisfies ``predicate``; returns how many."""
        n = 0
        for spec in self.partitions():
            if predicate(spec):
                self.clear(spec)
                n += 1
        return n

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Rewrite exactly the partitions present in ``df`` with ``df``'s rows.

        ``insertInto`` takes the overwrite mode from the session, so dynamic
        mode is set for this write only and the previous value restored.
        """
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, None)
        self.spark.conf.set(key, "dynamic")
        try:
            (df.select(*[F.col(c).cast(self._types[c]).alias(c) for c in self.stored_order])
             .write.insertInto(self.name, overwrite=True))
        finally:
            if before is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, before)

    def append(self, df: DataFrame) -> None:
        (df.select(*[F.col(c).cast(self._types[c]).alias(c) for c in self.stored_order])
         .write.insertInto(self.name, overwrite=False))

    def replace_all(self, df: DataFrame) -> None:
        """Replace all rows (full refresh).

        The new rows are computed and saved first: if they fail, the old table stays,
        and ``df`` may read this very table. Their partitions are then overwritten, and
        only afterwards are the others emptied, so the table is never empty in between.
        """
        fresh = _stage(self, df, "replacement")
        self.overwrite_partitions(fresh)
        present = {tuple(r) for r in fresh.select(*self.partition_cols).distinct().collect()}
        self.clear_where(lambda spec: tuple(spec[c] for c in self.partition_cols) not in present)


def materialize(table: StoredTable, df: DataFrame, mode: str = "replace") -> StoredTable:
    """Recreate the table from ``df`` (``mode='replace'``) or append ``df`` to it."""
    if mode == "replace":
        table.replace_all(df)
    elif mode == "append":
        table.append(df)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return table


def _in_window(value, since, until) -> bool:
    return value is not None and value >= since and (until is None or value < until)


def _stage(table: StoredTable, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back (small, computed rows)."""
    path = fresh_path(table.spark, name)
    df.write.parquet(path)
    return table.spark.read.parquet(path)


def refresh_window(table: StoredTable, fresh: DataFrame, date_col: str, since: date,
                   keep_from: date | None = None, until: date | None = None) -> StoredTable:
    """Replace ``[since, until)`` of ``date_col`` with ``fresh`` and drop rows before ``keep_from``.

    The fresh rows are staged once; the days they cover are rewritten by one
    dynamic overwrite, and only then are the window's days without fresh rows
    and the expired days emptied, so a failure never leaves a half-empty
    window behind what was stored. Partitions outside the window and after
    ``keep_from`` are not touched.
    """
    cond = F.col(date_col) >= F.lit(since)
    if until is not None:
        cond = cond & (F.col(date_col) < F.lit(until))
    if keep_from is not None:
        cond = cond & (F.col(date_col) >= F.lit(keep_from))
    staged = _stage(table, fresh.where(cond), "fresh")
    table.overwrite_partitions(staged)
    present = {r[0] for r in staged.select(date_col).distinct().collect()}

    def doomed(spec):
        v = spec[date_col]
        if v is None:
            return False
        return (_in_window(v, since, until) and v not in present) or (keep_from is not None and v < keep_from)
    table.clear_where(doomed)
    return table


def refresh_snapshot(table: StoredTable, fresh: DataFrame, day_col: str, day: date,
                     keep_from: date | None = None) -> StoredTable:
    """Replace only the snapshot of ``day`` and drop snapshots before ``keep_from``."""
    return refresh_window(table, fresh.where(F.col(day_col) == F.lit(day)), day_col, day,
                          keep_from, until=day + (date.resolution))


def refresh_slice(table: StoredTable, fresh: DataFrame, spec: dict) -> StoredTable:
    """Replace one slice (one partition spec) of a shared table."""
    cond = F.lit(True)
    for k, v in spec.items():
        cond = cond & (F.col(k) == F.lit(v))
    staged = _stage(table, fresh.where(cond), "slice")
    if staged.take(1):
        table.overwrite_partitions(staged)
    else:
        table.clear(spec)
    return table


def refresh_full(table: StoredTable, fresh: DataFrame) -> StoredTable:
    table.replace_all(fresh)
    return table


def refresh_batch_range(table: StoredTable, batch: DataFrame, time_col: str, date_col: str,
                        keep_from: date | None = None) -> StoredTable:
    """Delete stored rows with ``time_col`` between the batch's min and max
    (both inclusive) and rows before ``keep_from``, then append the batch.

    The bounds are one aggregate row. Only the partitions (days) the range
    touches are rewritten: their surviving rows are staged in the shared
    folder first, then those days are overwritten with survivors plus batch
    rows (days left without rows are emptied afterwards). An empty batch only
    drops expired rows.
    """
    spark = table.spark
    staged_batch_path = fresh_path(spark, "batch")
    batch.write.parquet(staged_batch_path)
    staged = spark.read.parquet(staged_batch_path)
    lo, hi = staged.agg(F.min(time_col), F.max(time_col)).first()
    if keep_from is not None:
        table.clear_where(lambda s: s[date_col] is not None and s[date_col] < keep_from)
    if lo is None:
        return table
    as_day = lambda v: v.date() if isinstance(v, datetime) else v
    as_lit = lambda v: ntz_literal(v) if isinstance(v, datetime) else F.lit(v)
    lo_day, hi_day = as_day(lo), as_day(hi)
    touched = F.col(date_col).between(F.lit(lo_day), F.lit(hi_day))
    survivors = table.read().where(touched & ~F.col(time_col).between(as_lit(lo), as_lit(hi)))
    surv_path = fresh_path(spark, "survivors")
    survivors.write.parquet(surv_path)
    kept = spark.read.parquet(surv_path)
    rewritten = kept.unionByName(staged)
    # Rewrite the touched days in one dynamic overwrite first, so a failure
    # before its commit leaves the table as it was; then empty the touched
    # days that kept no row at all.
    table.overwrite_partitions(rewritten)
    present = {r[0] for r in rewritten.select(date_col).distinct().collect()}
    table.clear_where(lambda s: s[date_col] is not None and lo_day <= s[date_col] <= hi_day
                      and s[date_col] not in present)
    return table
