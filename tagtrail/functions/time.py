"""Time conversions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrail.config import BUSINESS_ZONE


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_from_epoch(epoch: Column | str) -> Column:
    """UTC wall clock (timestamp_ntz) of epoch seconds."""
    return F.timestamp_add("SECOND", F.col(epoch) if isinstance(epoch, str) else epoch, _epoch())


def local_from_epoch(epoch: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Business wall clock (timestamp_ntz) of epoch seconds."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_from_epoch(epoch))


def local_date_from_epoch(epoch: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    return F.to_date(local_from_epoch(epoch, zone))


def ntz_literal(value) -> Column:
    """A wall-clock literal (datetime or date) as timestamp_ntz, independent of the session zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")


def normalize_timestamps(df, columns, in_format: str, out_format: str, from_zone: str = "UTC",
                         to_zone: str = BUSINESS_ZONE):
    """Parse text time columns written in ``in_format`` as wall clock of
    ``from_zone`` and re-render them in ``out_format`` as wall clock of
    ``to_zone``. Unparsable values become NULL."""
    out = df
    for c in columns:
        parsed = F.try_to_timestamp(F.col(c), F.lit(in_format)).cast("timestamp_ntz")
        moved = F.convert_timezone(F.lit(from_zone), F.lit(to_zone), parsed)
        out = out.withColumn(c, F.date_format(moved, out_format))
    return out
