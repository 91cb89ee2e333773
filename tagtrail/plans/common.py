"""Pieces shared by the channel marts: date windows and visit-row filters."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.config import DAILY_RETENTION_MONTHS, MART_WINDOW_DAYS

DAY = timedelta(days=1)


def days(n: int) -> timedelta:
    return timedelta(days=n)


def send_window(run_date: date, length: int = MART_WINDOW_DAYS) -> tuple[date, date]:
    """Send days ``[run_date - length, run_date)`` recomputed by a daily run."""
    return run_date - days(length), run_date


def retention_start(run_date: date, months: int = DAILY_RETENTION_MONTHS) -> date:
    """First day of the month ``months`` before ``run_date``'s month."""
    m = run_date.year * 12 + (run_date.month - 1) - months
    return date(m // 12, m % 12 + 1, 1)


def month_bounds(month: date) -> tuple[date, date]:
    """``[first day, first day of next month)`` of ``month``."""
    start = month.replace(day=1)
    nxt = date(start.year + (start.month // 12), start.month % 12 + 1, 1)
    return start, nxt


def previous_month(month: date) -> date:
    start = month.replace(day=1)
    return (start - DAY).replace(day=1)


def day_between(col: Column, since: date, until: date) -> Column:
    """``since <= col < until`` for a date column."""
    return (col >= F.lit(since)) & (col < F.lit(until))


def of_kind(visits: DataFrame, channel: int, detail) -> DataFrame:
    """Visit-history rows of one channel and one detail (or a list of details)."""
    details = detail if isinstance(detail, (list, tuple)) else [detail]
    return visits.where((F.col("channel") == channel) & F.col("detail").isin(*details))


def within_send_window(visits: DataFrame, since: date, until: date,
                       days_after: int = MART_WINDOW_DAYS) -> DataFrame:
    """Visit rows whose send day is in ``[since, until)`` and whose visit day is
    in ``[send day, send day + days_after)``."""
    vday = F.to_date("visit_time")
    return visits.where(day_between(F.col("send_date"), since, until)
                        & (vday >= F.col("send_date"))
                        & (vday < F.date_add("send_date", days_after)))
