"""Stored jobs: compute a mart and refresh its stored table idempotently.

Each function takes the input :class:`~tagtrail.sources.tables.Tables`, the
folder of stored tables and the run date. Daily marts replace their last
eight send days and drop rows past 25 months; snapshots replace one day;
monthly reports replace one month and keep two years; rankings and device
lists are replaced whole; the visit history is merged by the batch's visit
time range. Rerunning any job for the same date leaves its table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail import config
from tagtrail.operators.refresh import (StoredTable, refresh_batch_range, refresh_full,
                                        refresh_slice, refresh_snapshot, refresh_window)
from tagtrail.plans import extracts, items, line, mail, push, reports, visits
from tagtrail.plans.common import days, month_bounds, retention_start, send_window
from tagtrail.session import fresh_path
from tagtrail.sources.tables import Tables


def _table(spark: SparkSession, folder: str, name: str, df: DataFrame, partition_cols) -> StoredTable:
    return StoredTable(spark, f"{folder.rstrip('/')}/{name}", df.schema, partition_cols)


def mart_visits(t: Tables, run_date: date, layouts=visits.ALL_LAYOUTS) -> DataFrame:
    """Visit-history rows of the shards a daily mart run reads (D-8..D-1)."""
    since, until = send_window(run_date)
    return visits.visit_history(t.web_sessions, t.campaign_mapping, since, until - days(1), layouts)


def staged(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so several
    consumers share one computation and lineage is cut."""
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- daily marts

class DailyMart(NamedTuple):
    """How a daily mart is computed from the tables and visit rows for days ``[since, until)``.

    ``date_col`` is its day, ``layouts`` the tag layouts whose visits it counts, and
    ``window`` the number of days that a daily run recomputes.
    """

    compute: Callable[[Tables, DataFrame, date, date], DataFrame]
    layouts: tuple
    date_col: str = "send_date"
    window: int = config.MART_WINDOW_DAYS


def personal_results(t: Tables, rows: DataFrame, since: date, until: date) -> DataFrame:
    """Personalised mail and LINE results of send days ``[since, until)``.

    The shown goods and what members bought or favourited around them are
    computed once, for the result and the credit of both channels."""
    goods = (t.offer_log, t.sku_catalog, t.shop_orders, t.order_lines, t.favorite_log, since, until)
    shown = staged(items.shown_goods(t.offer_log, t.sku_catalog, since, until), t.spark, "shown-goods")
    happened = items.outcomes(t.shop_orders, t.order_lines, t.sku_catalog, t.favorite_log)
    known = {"shown": shown, "known_outcomes": staged(items.nearby_outcomes(happened, shown), t.spark, "outcomes")}
    return items.personal_daily(
        items.personal_deliveries(t.offer_log, t.mail_sends, t.mail_recipients, t.member_emails, since, until),
        shown, items.personal_mail_item_attribution(*goods, **known),
        items.personal_line_item_attribution(*goods, **known), rows, since, until)


PUSH_LAYOUTS = ("push_webview", "push_app")
DAILY_MARTS = {
    "mass_mail_daily": DailyMart(lambda t, v, a, b: mail.mass_mail_daily(v, t.mail_sends, t.mail_recipients, a, b), ("mail_mass",)),
    "transactional_mail_daily": DailyMart(lambda t, v, a, b: mail.transactional_mail_daily(v, t.mail_sends, t.mail_recipients, a, b),
                                          ("mail_transactional",)),
    "new_arrival_daily": DailyMart(lambda t, v, a, b: mail.new_arrival_daily(v, t.mail_sends, t.mail_recipients, a, b), ("mail_new_arrival",)),
    "line_daily": DailyMart(lambda t, v, a, b: line.line_daily(v, a, b), ("line_mass", "line_timeline", "line_rich_menu"), "day"),
    "notice_sends_daily": DailyMart(lambda t, v, a, b: line.notice_sends_daily(t.notice_log, t.campaign_mapping, a, b), (), "day", 1),
    "notice_visits_daily": DailyMart(lambda t, v, a, b: line.notice_visits_daily(v, a, b), ("notice_web", "notice_app"), "day", 2),
    "push_daily": DailyMart(lambda t, v, a, b: push.push_daily(push.push_campaign_results(t.push_log, t.notice_log, v, a, b)), PUSH_LAYOUTS),
    "personal_daily": DailyMart(personal_results, ("mail_personal", "line_personal")),
    "push_sends": DailyMart(lambda t, v, a, b: push.push_sends(t.push_log, a, b), (), "day"),
    "push_clicks": DailyMart(lambda t, v, a, b: push.push_clicks(v, a, b), PUSH_LAYOUTS),
}
# The marts that show results, without the two that only feed the push results.
CHANNEL_MARTS = tuple(n for n in DAILY_MARTS if n not in ("push_sends", "push_clicks"))


def refresh_daily_mart(t: Tables, folder: str, name: str, run_date: date, rows: DataFrame | None = None) -> StoredTable:
    """Replace the mart's last days before ``run_date`` and drop rows past 25 months.

    ``rows`` are visit-history rows of the run's shards, read here if missing."""
    mart = DAILY_MARTS[name]
    since = run_date - days(mart.window)
    if rows is None and mart.layouts:
        rows = visits.visit_history(t.web_sessions, t.campaign_mapping, since, run_date - days(1), mart.layouts)
    fresh = mart.compute(t, rows, since, run_date)
    return refresh_window(_table(t.spark, folder, name, fresh, [mart.date_col]), fresh, mart.date_col, since, retention_start(run_date))


def backfill_range(t: Tables, folder: str, name: str, start: date, end: date, rows: DataFrame | None = None) -> StoredTable:
    """Recompute the daily mart ``name`` for days ``[start, end)`` and replace only that range.

    Sessions are read up to eight days past the range, so every send day in
    it gets its whole visit window (the same cap as the daily run).
    """
    mart = DAILY_MARTS[name]
    if rows is None and mart.layouts:
        rows = visits.visit_history(t.web_sessions, t.campaign_mapping, start, end + days(7), mart.layouts)
    fresh = mart.compute(t, rows, start, end)
    return refresh_window(_table(t.spark, folder, name, fresh, [mart.date_col]), fresh, mart.date_col, start, until=end)


def backfill_channel_results(t: Tables, folder: str, start: date, end: date) -> dict[str, StoredTable]:
    """Recompute every channel mart for days ``[start, end)``; other days stay as they are.

    The sessions are decoded once for all marts."""
    rows = staged(visits.visit_history(t.web_sessions, t.campaign_mapping, start, end + days(7)), t.spark, "backfill-visits")
    return {name: backfill_range(t, folder, name, start, end, rows) for name in CHANNEL_MARTS}


def mart_totals(tables: dict[str, StoredTable]) -> DataFrame:
    """Rows and revenue of each stored channel mart and day.

    The personalised mart repeats visit revenue on each page area, so it counts once for a send."""
    parts = []
    for name, table in tables.items():
        rows, day = table.read(), DAILY_MARTS[name].date_col
        revenue = next((c for c in ("revenue", "revenue_all", "revenue_total", "visit_revenue") if c in rows.columns), None)
        value = F.col(revenue) if revenue else F.lit(None).cast("bigint")
        if name == "personal_daily":
            first_area = Window.partitionBy(day, "campaign_id", "channel", "device").orderBy("area_type")
            rows = rows.withColumn(revenue, F.when(F.row_number().over(first_area) == 1, value))
        parts.append(rows.groupBy(F.lit(name).alias("mart"), F.col(day).alias("day"))
                     .agg(F.count(F.lit(1)).alias("mart_rows"), F.sum(value).cast("bigint").alias("revenue")))
    return reduce(DataFrame.unionByName, parts)


def visit_history_batch(t: Tables, run_date: date) -> DataFrame:
    """Visit history of the run's two shard days, with its visit-date partition column."""
    vh = visits.visit_history(t.web_sessions, t.campaign_mapping, run_date - days(2), run_date - days(1))
    return vh.withColumn("visit_date", F.to_date("visit_time"))


def refresh_visit_history(t: Tables, folder: str, run_date: date,
                          batch: DataFrame | None = None) -> StoredTable:
    """Merge the run's visit history by its visit-time range; drop rows past 25 months."""
    batch = batch if batch is not None else visit_history_batch(t, run_date)
    table = _table(t.spark, folder, "visit_history", batch, ["visit_date"])
    return refresh_batch_range(table, batch, "visit_time", "visit_date", retention_start(run_date))


def refresh_snapshot_table(t: Tables, folder: str, name: str, fresh: DataFrame, run_date: date) -> StoredTable:
    table = _table(t.spark, folder, name, fresh, ["day"])
    return refresh_snapshot(table, fresh, "day", run_date, retention_start(run_date))


def refresh_mail_audience(t: Tables, folder: str, run_date: date) -> StoredTable:
    """Store the mail audience of ``run_date``."""
    fresh = mail.mail_audience(t.member_emails, t.mail_recipients, t.mail_sends, run_date)
    return refresh_snapshot_table(t, folder, "mail_audience", fresh, run_date)


def active_visitors(t: Tables, folder: str, run_date: date) -> DataFrame:
    """Visitors active through push in the year before ``run_date``, from push opens stored by day.

    A run adds the days since the last one and drops those past the year, so it reads
    one new shard day, not the whole year. For an earlier date than the last
    run's the sessions are read.
    """
    start, end = push.active_period(run_date)
    empty = push.push_open_days(t.web_sessions.limit(0), start, end)
    table = _table(t.spark, folder, "push_open_days", empty, ["day"])
    last = max((s["day"] for s in table.partitions()), default=None)
    if last is not None and last > end:
        return push.push_active_visitors(t.web_sessions, run_date)
    since = start if last is None else min(last + days(1), end)
    refresh_window(table, push.push_open_days(t.web_sessions, since, end), "day", since, start)
    return table.read().select("os", "visitor_id").distinct()


def refresh_push_audience(t: Tables, folder: str, run_date: date) -> StoredTable:
    """Store the push audience of ``run_date``."""
    fresh = push.push_audience(t.push_log, active_visitors(t, folder, run_date), run_date)
    return refresh_snapshot_table(t, folder, "push_audience", fresh, run_date)


HOURLY_SCHEMA = {"channel": "tinyint", "detail": "tinyint", "campaign_id": "bigint", "device": "tinyint", "os": "tinyint",
                 "hour": "int", "sends": "bigint", "opens": "bigint", "clicks": "bigint", "items": "bigint"}


def refresh_hourly(t: Tables, folder: str, channel: int, detail: int, fresh: DataFrame) -> StoredTable:
    """Replace one channel's slice of the shared hourly mart; columns that ``fresh`` lacks are NULL."""
    known = {"channel": F.lit(channel), "detail": F.lit(detail), **{c: F.col(c) for c in fresh.columns if c not in ("channel", "detail")}}
    shaped = fresh.select(*[known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in HOURLY_SCHEMA.items()])
    return refresh_slice(_table(t.spark, folder, "hourly", shaped, ["channel", "detail"]), shaped, {"channel": channel, "detail": detail})


def refresh_new_arrival_hourly(t: Tables, folder: str, run_date: date, rows: DataFrame | None = None) -> StoredTable:
    """Replace the new-arrival slice of the shared hourly mart."""
    rows = rows if rows is not None else mart_visits(t, run_date, ("mail_new_arrival",))
    return refresh_hourly(t, folder, visits.MAIL, visits.NEW_ARRIVAL,
                          mail.new_arrival_hourly(rows, t.mail_sends, t.mail_recipients, *send_window(run_date)))


def personal_hours(t: Tables, since: date, until: date) -> DataFrame:
    """Hour-of-day profile of the personalised mails and LINE messages sent on ``[since, until)``."""
    goods = (t.offer_log, t.sku_catalog, t.shop_orders, t.order_lines, t.favorite_log, since, until)
    return items.personal_hourly(
        items.personal_deliveries(t.offer_log, t.mail_sends, t.mail_recipients, t.member_emails, since, until),
        items.personal_mail_item_attribution(*goods), items.personal_line_item_attribution(*goods))


def daily_channel_results(t: Tables, folder: str, run_date: date) -> dict[str, StoredTable]:
    """The whole daily run: audience snapshots, visit history, then every
    daily and hourly channel mart over its last days."""
    # Sessions are decoded once per shard range: the two-day batch feeds the
    # history refresh, the eight-day window every mart.
    batch = staged(visit_history_batch(t, run_date), t.spark, "visit-batch")
    window = staged(mart_visits(t, run_date), t.spark, "visit-window")
    out = {"mail_audience": refresh_mail_audience(t, folder, run_date), "push_audience": refresh_push_audience(t, folder, run_date),
           "visit_history": refresh_visit_history(t, folder, run_date, batch)}
    for name in DAILY_MARTS:
        out[name] = refresh_daily_mart(t, folder, name, run_date, window)
    refresh_new_arrival_hourly(t, folder, run_date, window)
    personal = staged(personal_hours(t, *send_window(run_date)), t.spark, "personal-hours")
    for channel in (visits.MAIL, visits.LINE):
        refresh_hourly(t, folder, channel, visits.PERSONAL, personal.where(F.col("channel") == channel))
    pushes = staged(push.push_hourly(t.push_log, t.notice_log, window, *send_window(run_date)), t.spark, "push-hours")
    for detail in (visits.NEW_ARRIVAL, visits.MASS, visits.PERSONAL):
        refresh_hourly(t, folder, visits.PUSH, detail, pushes.where(F.col("detail") == detail))
    # Clicks whose tag leads to no campaign have no detail.
    out["hourly"] = refresh_hourly(t, folder, visits.PUSH, 0, pushes.where("detail is null"))
    return out


# ---------------------------------------------------------------- monthly reports

def refresh_month(t: Tables, folder: str, name: str, fresh: DataFrame, month: date,
                  keep_months: int = config.MONTHLY_RETENTION_MONTHS) -> StoredTable:
    """Replace one month of a monthly report and drop months older than ``keep_months``."""
    table = _table(t.spark, folder, name, fresh, ["month"])
    start, nxt = month_bounds(month)
    return refresh_window(table, fresh, "month", start, retention_start(start, keep_months), until=nxt)


def replace_whole(t: Tables, folder: str, name: str, fresh: DataFrame, partition_col: str) -> StoredTable:
    table = _table(t.spark, folder, name, fresh, [partition_col])
    return refresh_full(table, fresh)


def monthly_site_report(t: Tables, folder: str, month: date) -> dict[str, StoredTable]:
    """The whole monthly run: page, screen, landing, price-type, payment and
    audience reports replace their month; rankings are replaced whole."""
    s = t.web_sessions
    # The month's page and app hits (with the month before, for rankings) are
    # computed once and staged; every report below reads them.
    traffic = reports.MonthTraffic(s, month, stage=lambda df, name: staged(df, t.spark, name))
    sales = reports.valid_sales_lines(t.shop_orders, t.order_lines, *month_bounds(month))
    member_days = staged(reports.member_visit_days(s, t.shop_members, month, traffic), t.spark, "member-days")
    visitors = reports.price_type_visitors(s, month, traffic)
    monthly = {
        "web_page_report": reports.web_page_report(s, month, traffic),
        "app_screen_report": reports.app_screen_report(s, month, traffic),
        "landing_page_report": reports.landing_page_report(s, month, traffic),
        "price_type_report": reports.price_type_report(visitors, sales, month),
        "payment_report": reports.payment_report(t.shop_orders, t.order_lines, month),
        "new_visitor_report": reports.new_visitor_report(s, month),
        "audience_by_sex": reports.audience_by_sex(member_days, t.shop_members, month),
        "audience_by_age": reports.audience_by_age(member_days, t.shop_members, month),
        "audience_by_spend_decile": reports.audience_by_spend_decile(
            member_days, t.shop_orders, t.order_lines, month),
    }
    out = {name: refresh_month(t, folder, name, df, month) for name, df in monthly.items()}
    web = reports.web_entity_visitors(s, month, traffic)
    app = reports.app_brand_visitors(s, month, traffic)
    rankings = {
        "shop_sales_ranking": reports.sales_ranking(t.shop_orders, t.order_lines, t.sku_catalog, month, "shop_name"),
        "brand_sales_ranking": reports.sales_ranking(t.shop_orders, t.order_lines, t.sku_catalog, month, "brand_name"),
        "shop_visitor_ranking": reports.shop_visitor_ranking(web, t.sku_catalog, month),
        "brand_visitor_ranking": reports.brand_visitor_ranking(web, app, t.sku_catalog, month),
    }
    for name, df in rankings.items():
        out[name] = replace_whole(t, folder, name, df, "month")
    return out


def summary(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    """One row per stored table with its row count (a run report)."""
    parts = [tb.read().select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
             for name, tb in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- extracts stored

def store_ab_test_visits(t: Tables, folder: str, run_date: date) -> StoredTable:
    """Merge yesterday's A/B visits into the stored table by the batch's send-day range."""
    batch = extracts.ab_test_visits(t.web_sessions, t.campaign_mapping, run_date - days(1))
    table = _table(t.spark, folder, "ab_test_visits", batch, ["send_date"])
    return refresh_batch_range(table, batch, "send_date", "send_date")


def store_app_error_events(t: Tables, folder: str, run_date: date) -> StoredTable:
    """Merge the last two days' error events by the batch's start-time range."""
    batch = extracts.app_error_events(t.web_sessions, run_date - days(2), run_date - days(1)).withColumn(
        "started_date", F.to_date("started_at"))
    table = _table(t.spark, folder, "app_error_events", batch, ["started_date"])
    return refresh_batch_range(table, batch, "started_at", "started_date")


def store_identities(t: Tables, folder: str) -> StoredTable:
    """Recreate the identity link table."""
    links = extracts.stitch_identities(t.web_sessions, t.campaign_mapping, t.member_emails).withColumn(
        "accessed_month", F.trunc("accessed_at", "month"))
    return replace_whole(t, folder, "identity_links", links, "accessed_month")


def store_unsupported_apps(t: Tables, folder: str) -> StoredTable:
    """Replace the list of app users on unsupported devices."""
    return replace_whole(t, folder, "unsupported_app_devices", extracts.unsupported_app_devices(t.web_sessions), "os")


def store_unsupported_members(t: Tables, folder: str, day: date) -> StoredTable:
    """Replace the list of members whose newest mobile web device before ``day`` is unsupported."""
    fresh = extracts.unsupported_web_members(t.web_sessions, extracts.two_months_before(day), day)
    return replace_whole(t, folder, "unsupported_web_members", fresh, "os")
