"""Monthly site reports: pages, screens, landings, price types, payments,
rankings and audiences.

Web reports read *report traffic*: the first web property's rows of the
report period with copies removed, every row of a visitor seen with the
crawler signature removed, and in-app web views (source NULL, 'ios' or
'android') removed. Each report scans that traffic once and explodes page
categories as labels, so one pass serves all nine categories.

Visitor counts are sums of daily uniques. They are computed by reducing to
one row per (day, group, visitor) with per-visitor measures, then counting
rows, so several distinct measures share one shuffle and a hot visitor is
folded by partial aggregation before it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.config import (APP_PROPERTIES, BOT_SIGNATURE, CHECKOUT_PATH, GUEST_MEMBER_ID,
                             REPORT_WEB_PROPERTY, WEB_PROPERTIES)
from tagtrail.functions.pages import (ALL, PRODUCT, app_screen_labels, is_app_uid, member_id_of,
                                      query_number, traffic_source_class, web_device,
                                      web_page_labels, stripped_path)
from tagtrail.functions.time import local_date_from_epoch, ntz_literal
from tagtrail.operators.lookup import bounded_broadcast
from tagtrail.operators.rates import count_if, fraction
from tagtrail.operators.windows import equal_count_buckets, growth, with_previous, with_ranks_desc
from tagtrail.plans.common import DAY, month_bounds, previous_month
from tagtrail.sources.sessions import scan_sessions, with_fingerprint

SUBSCRIPTION_PAYMENT = 13
GIVEAWAY_DISCOUNT = 2


# ---------------------------------------------------------------- traffic
#
# Copies of a session row (re-stored in a later shard, or repeated) must count
# once. Rows whose visit key repeats carry a content fingerprint over every
# column but the shard date; rows are reduced to the narrow columns a report needs (hits
# exploded with their array position) and then made distinct. Copies give
# identical narrow rows and collapse, genuine repeats inside one row keep
# their positions, and the distinct runs as a hash aggregation over narrow
# rows instead of sorting whole nested sessions. Reports of distinct visitors
# only are the same with copies and leave both steps out.


def bot_signature(device: str = "device") -> Column:
    lang, browser, version = BOT_SIGNATURE
    d = F.col(device)
    return F.coalesce((d["language"] == lang) & (d["browser"] == browser)
                      & (d["browser_version"] == version), F.lit(False))


def _keys() -> list:
    return ["visitor_id", "visit_id", "start_epoch",
            F.trunc("shard_date", "month").alias("month"),
            local_date_from_epoch("start_epoch").alias("day")]


def without_flagged(df: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows of visitors not in ``flagged``.

    The flagged set (the crawler and the few visitors sharing its signature)
    is broadcast behind a size check, so the anti join runs map-side and the
    crawler's rows, a large share of all traffic, never meet in one task.
    """
    return df.join(bounded_broadcast(flagged), "visitor_id", "left_anti")


def _report_web(sessions: DataFrame, start: date, end: date) -> tuple[DataFrame, DataFrame]:
    """Rows of the report property without in-app web views, and the visitors
    seen with the crawler signature in the same period (to be removed)."""
    web = scan_sessions(sessions, [REPORT_WEB_PROPERTY], start, end)
    flagged = web.where(bot_signature()).select("visitor_id").distinct()
    source = F.col("traffic.source")
    return web.where(source.isNotNull() & ~source.isin(*APP_PROPERTIES)), flagged


def _report_hit(h: Column) -> Column:
    return (h["type"] == "PAGE") & h["page"]["path"].isNotNull() & ~h["page"]["path"].contains("?app=1")


def _is_checkout(h: Column) -> Column:
    return (h["type"] == "PAGE") & (F.regexp_replace(h["page"]["path"], "^/sp", "") == CHECKOUT_PATH)


def report_sessions(sessions: DataFrame, start: date, end: date) -> DataFrame:
    """Report-traffic sessions (copies included, flagged visitors removed) with
    their new-visit flag and whether they have report page hits, some under '/sp/'."""
    web, flagged = _report_web(sessions, start, end)
    page_hits = F.filter("hits", _report_hit)
    rows = web.select(*_keys(), F.col("totals.new_visits").alias("new_visits"),
                      (F.size(page_hits) > 0).alias("has_page"),
                      F.exists(page_hits, lambda h: h["page"]["path"].startswith("/sp/")).alias("any_sp"))
    return without_flagged(rows, flagged)


def flagged_visitors(sessions: DataFrame, start: date, end: date) -> DataFrame:
    """Visitors with a crawler-signature row on the report property in shards ``start..end``."""
    return _report_web(sessions, start, end)[1]


def page_hits(sessions: DataFrame, start: date, end: date, once: bool = True) -> DataFrame:
    """Page hits of the report property's rows without in-app web views, flagged
    visitors *not yet* removed (see :func:`report_page_hits`). ``once`` drops copies."""
    web, _flagged = _report_web(sessions, start, end)
    web = with_fingerprint(web) if once else web
    copies = ["fp1", "fp2"] if once else []
    exploded = web.select(
        *_keys(), F.col("traffic.source").alias("source"), F.col("traffic.medium").alias("medium"),
        F.col("geo.network_location").alias("network"), F.col("totals.bounces").alias("bounces"),
        F.array_max(F.transform(F.filter("hits", _is_checkout), lambda h: h["hit_number"])).alias("checkout_hit"),
        *copies, F.posexplode(F.filter("hits", _report_hit)).alias("pos", "h"))
    hits = exploded.select(
        "visitor_id", "visit_id", "start_epoch", "month", "day", "source", "medium", "network", "bounces",
        "checkout_hit", *copies, "pos", F.col("h.hit_number").alias("hit_number"),
        F.coalesce(F.col("h.is_entrance"), F.lit(False)).alias("is_entrance"),
        F.col("h.page.path").alias("path"), F.col("h.custom_variables").alias("custom_variables"))
    path = F.col("path")
    return (hits.distinct() if once else hits).withColumn("device", web_device(path)).withColumn("labels", web_page_labels(path))


def report_page_hits(sessions: DataFrame, start: date, end: date, once: bool = True) -> DataFrame:
    """Report-traffic page hits (flagged visitors removed) with
    device, labels and the session's last checkout hit number. ``once`` drops copies."""
    return without_flagged(page_hits(sessions, start, end, once), flagged_visitors(sessions, start, end))


class MonthTraffic:
    """The session-log inputs of one report month and the month before it.

    Built once per monthly run and passed to every report: page hits and app
    hits of both months are computed (copies removed) once, optionally staged
    in the shared folder, and each report takes its month (and, for the web,
    removes the visitors flagged in its own period).
    """

    def __init__(self, sessions: DataFrame, month: date, stage=None):
        self.sessions = sessions
        self.month = month.replace(day=1)
        self.prev = previous_month(self.month)
        first, last = month_bounds(self.prev)[0], _month_shards(self.month)[1]
        keep = stage if stage is not None else (lambda df, name: df)
        self.web2 = keep(page_hits(sessions, first, last), "report-page-hits")
        self.app2 = keep(app_hits(sessions, first, last), "report-app-hits")
        self.flag1 = keep(flagged_visitors(sessions, *_month_shards(self.month)), "report-flagged-month")
        self.flag2 = keep(flagged_visitors(sessions, first, last), "report-flagged-two-months")

    def web_month(self) -> DataFrame:
        return without_flagged(self.web2.where(F.col("month") == F.lit(self.month)), self.flag1)

    def web_two_months(self) -> DataFrame:
        return without_flagged(self.web2, self.flag2)

    def app_month(self) -> DataFrame:
        return self.app2.where(F.col("month") == F.lit(self.month))

    def app_two_months(self) -> DataFrame:
        return self.app2


def _web_hits(sessions, month, traffic, once=True):
    return traffic.web_month() if traffic is not None else report_page_hits(sessions, *_month_shards(month), once)


def _app_hits(sessions, month, traffic, once=True):
    return traffic.app_month() if traffic is not None else app_hits(sessions, *_month_shards(month), once)


def app_hits(sessions: DataFrame, start: date, end: date, once: bool = True) -> DataFrame:
    """Hits of app session rows of shards ``start..end``. ``once`` drops copies of rows."""
    app = scan_sessions(sessions, APP_PROPERTIES, start, end)
    app = with_fingerprint(app) if once else app
    copies = ["fp1", "fp2"] if once else []
    exploded = app.select(*_keys(), "property", *copies, F.posexplode("hits").alias("pos", "h"))
    hits = exploded.select("visitor_id", "visit_id", "start_epoch", "month", "day", "property",
                           *copies, "pos", F.col("h.type").alias("hit_type"),
                           F.col("h.app.screen_name").alias("screen_name"),
                           F.col("h.app.app_version").alias("app_version"))
    return hits.distinct() if once else hits


def app_sessions(sessions: DataFrame, start: date, end: date) -> DataFrame:
    """App session rows of shards ``start..end`` (copies included) with their new-visit flag."""
    app = scan_sessions(sessions, APP_PROPERTIES, start, end)
    return app.select(*_keys(), F.col("totals.new_visits").alias("new_visits"))


def _month_shards(month: date) -> tuple[date, date]:
    start, nxt = month_bounds(month)
    return start, nxt - DAY


def sum_daily_uniques(df: DataFrame, keys: list[str], visitor: str = "visitor_id") -> DataFrame:
    """Distinct visitors per day and ``keys``, summed over days."""
    return (df.select("day", *keys, visitor).distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("users")))


# ---------------------------------------------------------------- extracts of the traffic

def flagged_bot_visitors(sessions: DataFrame, month: date) -> DataFrame:
    """Visitors with a crawler-signature row in the month, with their row counts."""
    start, end = _month_shards(month)
    web = scan_sessions(sessions, [REPORT_WEB_PROPERTY], start, end)
    rows = (with_fingerprint(web).select("visitor_id", "visit_id", "start_epoch", bot_signature().alias("signature"), "fp1", "fp2")
            .distinct())
    per = rows.groupBy("visitor_id").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                                         count_if(F.col("signature")).alias("signature_sessions"))
    return per.where(F.col("signature_sessions") > 0)


def classify_web_pages(sessions: DataFrame) -> DataFrame:
    """One row per unique web page hit with a path and each of its categories."""
    web = scan_sessions(sessions, WEB_PROPERTIES)
    page = lambda h: (h["type"] == "PAGE") & h["page"]["path"].isNotNull()
    hits = (with_fingerprint(web).select("visitor_id", "visit_id", "start_epoch", "property", "fp1", "fp2",
                       F.posexplode(F.filter("hits", page)).alias("pos", "h"))
            .select("visitor_id", "visit_id", "start_epoch", "property", "fp1", "fp2", "pos",
                    F.col("h.hit_number").alias("hit_number"), F.col("h.page.path").alias("path"))
            .distinct())
    labeled = hits.select("visitor_id", "visit_id", "start_epoch", "hit_number", "path",
                          F.explode(web_page_labels(F.col("path"))).alias("category"))
    return labeled.withColumn("category", F.col("category").cast("int"))


# ---------------------------------------------------------------- page, screen and landing reports

def web_page_report(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """Per device and page category: users, views, bounce rate and later-checkout conversion rate."""
    hits = _web_hits(sessions, month, traffic)
    labeled = hits.select("*", F.explode("labels").alias("category"))
    later_checkout = F.coalesce(F.col("hit_number") < F.col("checkout_hit"), F.lit(False))
    per_visitor = labeled.groupBy("day", "device", "category", "visitor_id").agg(
        F.count(F.lit(1)).alias("views"), count_if(F.col("is_entrance")).alias("entrances"),
        count_if(F.col("is_entrance") & (F.col("bounces") == 1)).alias("bounced"),
        F.max(later_checkout).alias("converted"))
    out = per_visitor.groupBy("device", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.sum("views").cast("bigint").alias("views"),
        F.sum("entrances").alias("entrances"), F.sum("bounced").alias("bounced"),
        count_if(F.col("converted")).alias("converted"))
    return out.select(F.lit(month).alias("month"), F.col("device").cast("tinyint"),
                      F.col("category").cast("int"), "users", "views",
                      fraction("bounced", "entrances").alias("bounce_rate"),
                      fraction("converted", "users").alias("conversion_rate"))


def app_screen_report(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """Per screen category: users and views of the apps, as device 3, rates NULL."""
    hits = _app_hits(sessions, month, traffic)
    labels = app_screen_labels(F.col("screen_name"), F.col("hit_type"), F.col("app_version"),
                               F.col("property"))
    labeled = hits.select("day", "visitor_id", F.explode(labels).alias("category"))
    per_visitor = labeled.groupBy("day", "category", "visitor_id").agg(F.count(F.lit(1)).alias("views"))
    out = per_visitor.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("users"),
                                              F.sum("views").cast("bigint").alias("views"))
    return out.select(F.lit(month).alias("month"), F.lit(3).cast("tinyint").alias("device"),
                      F.col("category").cast("int"), "users", "views",
                      F.lit(None).cast("decimal(10,4)").alias("bounce_rate"),
                      F.lit(None).cast("decimal(10,4)").alias("conversion_rate"))


def landing_page_report(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """Entrance hits per device, page category (1-8) and source class: users and bounce rate."""
    hits = _web_hits(sessions, month, traffic).where("is_entrance")
    labeled = hits.select("*", F.explode(F.filter("labels", lambda x: x != ALL)).alias("category"),
                          traffic_source_class(F.col("medium"), F.col("source"), F.col("network"))
                          .alias("source_class"))
    per_visitor = labeled.groupBy("day", "device", "category", "source_class", "visitor_id").agg(
        F.count(F.lit(1)).alias("entrances"), count_if(F.col("bounces") == 1).alias("bounced"))
    out = per_visitor.groupBy("device", "category", "source_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"), F.sum("entrances").alias("entrances"),
        F.sum("bounced").alias("bounced"))
    return out.select(F.lit(month).alias("month"), F.col("device").cast("tinyint"),
                      F.col("category").cast("int"), "source_class", "users",
                      fraction("bounced", "entrances").alias("bounce_rate"))


def price_type_visitors(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """Product-page users per device and price type (1 full, 2 sale), web and app."""
    web = (_web_hits(sessions, month, traffic, once=False)
           .where(F.array_contains("labels", PRODUCT))
           .select("day", "device", F.col("path").alias("page"), "visitor_id"))
    screen = F.col("screen_name")
    app = (_app_hits(sessions, month, traffic, once=False)
           .where((F.col("hit_type") == "APPVIEW") & (screen.contains("/goods/") | screen.startswith("goods-sale")))
           .select("day", F.lit(3).cast("tinyint").alias("device"), screen.alias("page"), "visitor_id"))
    both = web.unionByName(app).withColumn(
        "price_type", F.when(F.col("page").contains("goods-sale"), 2).otherwise(1).cast("tinyint"))
    out = sum_daily_uniques(both, ["device", "price_type"])
    return out.select(F.lit(month).alias("month"), "device", "price_type", "users")


def new_visitor_report(sessions: DataFrame, month: date) -> DataFrame:
    """Users per device and new-visit flag, web (sessions with a report page hit) and app."""
    start, end = _month_shards(month)
    web = (report_sessions(sessions, start, end).where("has_page")
           .select("day", "visitor_id", F.coalesce("new_visits", F.lit(0)).alias("new_visit"),
                   F.when(F.col("any_sp"), 2).otherwise(1).cast("tinyint").alias("device")))
    app = app_sessions(sessions, start, end).select(
        "day", "visitor_id", F.coalesce("new_visits", F.lit(0)).alias("new_visit"),
        F.lit(3).cast("tinyint").alias("device"))
    out = sum_daily_uniques(web.unionByName(app), ["device", "new_visit"])
    return out.select(F.lit(month).alias("month"), "device", F.col("new_visit").cast("int"), "users")


# ---------------------------------------------------------------- members

def member_visit_days(sessions: DataFrame, members: DataFrame, month: date,
                      traffic: MonthTraffic | None = None) -> DataFrame:
    """Distinct (day, device, member) of logged-in visits: web by the member
    variable on page hits, app by the app token of the session."""
    start, end = _month_shards(month)
    web = (_web_hits(sessions, month, traffic, once=False)
           .select("day", "device", F.explode("custom_variables").alias("v"))
           .where(F.col("v.name") == "mid")
           .select("day", "device", member_id_of(F.col("v.value")).alias("member_id"))
           .where(F.col("member_id").isNotNull()))
    app_scan = scan_sessions(sessions, APP_PROPERTIES, start, end)
    uids = (app_scan.select(local_date_from_epoch("start_epoch").alias("day"),
                            F.explode(F.filter("custom_dimensions", lambda d: d["index"] == 2)).alias("d"))
            .select("day", F.col("d.value").alias("uid")).distinct())
    tokens = members.select("member_id", F.explode("app_uids").alias("uid")).distinct()
    app = uids.join(tokens, "uid").select("day", F.lit(3).cast("tinyint").alias("device"), "member_id")
    return web.unionByName(app).distinct()


def _member_days_with(member_days: DataFrame, members: DataFrame, cols) -> DataFrame:
    return member_days.join(members.select("member_id", *cols), "member_id")


def audience_by_sex(member_days: DataFrame, members: DataFrame, month: date) -> DataFrame:
    """Logged-in member-days per device and sex (NULL sex is its own group)."""
    j = _member_days_with(member_days, members, ["sex"])
    out = j.groupBy("device", "sex").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return out.select(F.lit(month).alias("month"), "device", F.col("sex").cast("int"), "users")


def age_band(birthday: Column, at: date) -> Column:
    """1 under 20, five-year bands 2-9 from 20 to 59, 10 from 60, 99 unknown."""
    age = F.timestamp_diff("YEAR", birthday.cast("timestamp_ntz"), ntz_literal(at))
    unknown = birthday.isNull() | (birthday == F.lit(date(1900, 1, 1)))
    return (F.when(unknown, 99).when(age < 20, 1).when(age >= 60, 10)
            .otherwise(F.call_function("div", age - 20, F.lit(5)) + 2).cast("int"))


def audience_by_age(member_days: DataFrame, members: DataFrame, month: date) -> DataFrame:
    """Logged-in member-days per device and age band at the day before the month."""
    at = month.replace(day=1) - DAY
    j = _member_days_with(member_days, members, [age_band(F.col("birthday"), at).alias("age_band")])
    out = j.groupBy("device", "age_band").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return out.select(F.lit(month).alias("month"), "device", "age_band", "users")


def audience_by_spend_decile(member_days: DataFrame, orders: DataFrame, lines: DataFrame,
                             month: date) -> DataFrame:
    """Logged-in member-days per device and spend decile of the previous twelve
    months (1 top; 99 without spend). Deciles come from a range-partitioned
    ntile, not a single-task global sort."""
    start = date(month.year - 1, month.month, 1)
    sales = valid_sales_lines(orders, lines, start, month.replace(day=1))
    spend = (sales.where(F.col("member_id") != GUEST_MEMBER_ID)
             .groupBy("member_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("spend")))
    deciles = equal_count_buckets(spend, "spend", "member_id", 10, "decile").select("member_id", "decile")
    j = member_days.join(deciles, "member_id", "left").withColumn(
        "decile", F.coalesce("decile", F.lit(99)).cast("int"))
    out = j.groupBy("device", "decile").agg(F.count(F.lit(1)).cast("bigint").alias("users"))
    return out.select(F.lit(month).alias("month"), "device", "decile", "users")


# ---------------------------------------------------------------- sales

def order_device(uid: Column, site: Column) -> Column:
    """Sales device: 3 app token, else 1 PC site, 2 smartphone sites 2-4, else NULL."""
    app = F.coalesce(is_app_uid(uid), F.lit(False))
    return (F.when(app, 3).when(site == 1, 1).when(site.isin(2, 3, 4), 2)).cast("tinyint")


def valid_sales_lines(orders: DataFrame, lines: DataFrame, since: date, until: date) -> DataFrame:
    """Order lines counted as sales, ordered on ``[since, until)``: main mall,
    originals, no subscription, no giveaway line, known device."""
    o = (orders.where((F.col("mall_id") == 1) & (F.col("order_id") == F.col("original_order_id"))
                      & (F.col("payment_type") != SUBSCRIPTION_PAYMENT)
                      & (F.col("ordered_at") >= ntz_literal(since)) & (F.col("ordered_at") < ntz_literal(until)))
         .select("order_id", "member_id", "ordered_at",
                 order_device(F.col("uid"), F.col("site_id")).alias("device"))
         .where(F.col("device").isNotNull()))
    ln = lines.where(~F.coalesce(F.col("discount_type") == GIVEAWAY_DISCOUNT, F.lit(False)))
    return ln.join(o, "order_id").select("line_id", "order_id", "member_id", "ordered_at", "device",
                                         "sku_id", "price", "quantity", "price_type")


def price_type_report(visitors: DataFrame, sales_lines: DataFrame, month: date) -> DataFrame:
    """Sales per device and price type (1 full; 2 and 4 sale) merged with product-page users."""
    pt = F.when(F.col("price_type") == 1, 1).when(F.col("price_type").isin(2, 4), 2).cast("tinyint")
    sales = (sales_lines.withColumn("pt", pt).where(F.col("pt").isNotNull())
             .groupBy("device", F.col("pt").alias("price_type"))
             .agg(F.sum(F.col("price") * F.col("quantity")).cast("decimal(28,2)").alias("sales")))
    users = visitors.select("device", "price_type", "users")
    merged = users.join(sales, ["device", "price_type"], "full")
    return merged.select(F.lit(month).alias("month"), F.col("device").cast("tinyint"),
                         F.col("price_type").cast("tinyint"), F.col("users").cast("bigint"), "sales")


def payment_report(orders: DataFrame, lines: DataFrame, month: date) -> DataFrame:
    """Distinct orders per device, member type (1 member, 2 guest) and payment group."""
    start, nxt = month_bounds(month)
    o = orders.where((F.col("mall_id") == 1) & (F.col("order_id") == F.col("original_order_id"))
                     & (F.col("payment_type") != SUBSCRIPTION_PAYMENT)
                     & (F.col("ordered_at") >= ntz_literal(start)) & (F.col("ordered_at") < ntz_literal(nxt)))
    eligible = lines.where(~F.coalesce(F.col("discount_type") == GIVEAWAY_DISCOUNT, F.lit(False)))
    o = o.join(eligible.select("order_id"), "order_id", "left_semi")
    uid, site = F.col("uid"), F.col("site_id")
    not_app = ~is_app_uid(uid)
    device = (F.when(is_app_uid(uid), 3).when((site == 1) & not_app, 1)
              .when(site.isin(2, 3, 4) & not_app, 2)).cast("tinyint")
    member_type = F.when(F.col("member_id") == GUEST_MEMBER_ID, 2).otherwise(1).cast("tinyint")
    p = F.col("payment_type")
    group = (F.when(p == 2, 1).when(p == 1, 2).when(p == 12, 3).when(p == 11, 4).otherwise(5)).cast("tinyint")
    out = (o.groupBy(device.alias("device"), member_type.alias("member_type"), group.alias("payment_group"))
           .agg(F.count_distinct("order_id").cast("bigint").alias("orders")))
    return out.select(F.lit(month).alias("month"), "device", "member_type", "payment_group", "orders")


def _two_month_sales(orders, lines, catalog, month, name_col):
    sales = (valid_sales_lines(orders, lines, previous_month(month), month_bounds(month)[1])
             .withColumn("month", F.trunc(F.to_date("ordered_at"), "month")))
    dim = bounded_broadcast(catalog.select("sku_id", F.col(name_col).alias("name")))
    return (sales.join(dim, "sku_id").where(F.col("name").isNotNull())
            .groupBy("month", "name").agg(F.sum(F.col("price") * F.col("quantity"))
                                          .cast("decimal(28,2)").alias("sales")))


def _rank_months(totals: DataFrame, month: date, keys: list[str], value: str, prev_name: str) -> DataFrame:
    """This month's ``totals`` with the month before, growth, and ranks by value and growth."""
    out = with_previous(totals, keys, "month", month, value, prev_name).withColumn("growth", growth(value, prev_name))
    return with_ranks_desc(out, {value: f"{value}_rank", "growth": "growth_rank"})


def sales_ranking(orders: DataFrame, lines: DataFrame, catalog: DataFrame, month: date,
                  name_col: str) -> DataFrame:
    """Last month's sales per name (shop or brand), with the month before,
    growth and ranks. No top-k cut."""
    out = _rank_months(_two_month_sales(orders, lines, catalog, month, name_col), month, ["name"], "sales", "previous_sales")
    return out.select(F.lit(month).alias("month"), F.col("name").alias(name_col), "sales",
                      "previous_sales", "growth", "sales_rank", "growth_rank")


# ---------------------------------------------------------------- entity visitors and rankings

def web_entity_visitors(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """Web users per shop slug (kind 1) and brand slug (kind 2) for the month and the one before."""
    prev = previous_month(month)
    start, end = month_bounds(prev)[0], _month_shards(month)[1]
    hits = traffic.web_two_months() if traffic is not None else report_page_hits(sessions, start, end, once=False)
    s = stripped_path(F.col("path"))
    shop = F.array_contains("labels", 3)
    brand = F.array_contains("labels", 4)
    kind = F.when(shop, 1).when(brand, 2).cast("tinyint")
    slug = F.regexp_extract(s, r"^/[a-z-]*(shop|brand)/([^/]+)/$", 2)
    ent = hits.select("month", "day", "visitor_id", kind.alias("kind"), slug.alias("slug")).where(
        F.col("kind").isNotNull())
    out = sum_daily_uniques(ent, ["month", "kind", "slug"])
    return out.select("month", "kind", "slug", "users")


def app_brand_visitors(sessions: DataFrame, month: date, traffic: MonthTraffic | None = None) -> DataFrame:
    """App users per brand id from brand searches for the month and the one before."""
    prev = previous_month(month)
    start, end = month_bounds(prev)[0], _month_shards(month)[1]
    screen = F.col("screen_name")
    hits = ((traffic.app_two_months() if traffic is not None else app_hits(sessions, start, end, once=False))
            .where((F.col("hit_type") == "APPVIEW") & (screen.startswith("search/") | screen.contains("/search/")))
            .select("month", "day", "visitor_id", query_number(screen, "p_tbid").alias("brand_id"))
            .where(F.col("brand_id").isNotNull()))
    return sum_daily_uniques(hits, ["month", "brand_id"]).select("month", "brand_id", "users")


def shop_visitor_ranking(web: DataFrame, catalog: DataFrame, month: date) -> DataFrame:
    """Open main-mall shops ranked by last month's web users and by growth."""
    shops = (catalog.where(F.col("shop_is_open") & (F.col("mall_id") == 1))
             .select("shop_id", "shop_name", F.col("shop_slug").alias("slug")).distinct())
    users = web.where(F.col("kind") == 1).join(bounded_broadcast(shops), "slug").select(
        "month", "shop_id", "shop_name", "users")
    out = _rank_months(users, month, ["shop_id", "shop_name"], "users", "previous_users")
    return out.select(F.lit(month).alias("month"), "shop_id", "shop_name", "users", "previous_users",
                      "growth", "users_rank", "growth_rank")


def brand_visitor_ranking(web: DataFrame, app: DataFrame, catalog: DataFrame, month: date) -> DataFrame:
    """Brands ranked by last month's web plus app users per brand name, and by growth."""
    brands = (catalog.where(F.col("brand_id").isNotNull())
              .select("brand_id", "brand_name", "brand_slug").distinct())
    dim = bounded_broadcast(brands)
    w = (web.where(F.col("kind") == 2).join(dim, F.col("slug") == F.col("brand_slug"))
         .select("month", "brand_name", "users"))
    a = app.join(dim, "brand_id").select("month", "brand_name", "users")
    totals = (w.unionByName(a).groupBy("month", "brand_name")
              .agg(F.sum("users").cast("bigint").alias("users")))
    out = _rank_months(totals, month, ["brand_name"], "users", "previous_users")
    return out.select(F.lit(month).alias("month"), "brand_name", "users", "previous_users", "growth",
                      "users_rank", "growth_rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Sales lines of March 2024.
VALID_SALES_LINES_SQL = """
SELECT l.line_id, l.order_id, o.member_id, o.ordered_at,
       CAST(CASE WHEN o.uid LIKE 'S6%' OR o.uid LIKE 'S9%' THEN 3 WHEN o.site_id = 1 THEN 1
                 WHEN o.site_id IN (2, 3, 4) THEN 2 END AS TINYINT) AS device,
       l.sku_id, l.price, l.quantity, l.price_type
FROM shop_orders o JOIN order_lines l USING (order_id)
WHERE o.mall_id = 1 AND o.order_id = o.original_order_id AND o.payment_type <> 13
  AND o.ordered_at >= TIMESTAMP '2024-03-01' AND o.ordered_at < TIMESTAMP '2024-04-01'
  AND (l.discount_type IS NULL OR l.discount_type <> 2)
  AND (o.uid LIKE 'S6%' OR o.uid LIKE 'S9%' OR o.site_id IN (1, 2, 3, 4))
"""

# Payment report of March 2024.
PAYMENT_REPORT_SQL = """
SELECT DATE '2024-03-01' AS month,
       CAST(CASE WHEN o.uid LIKE 'S6%' OR o.uid LIKE 'S9%' THEN 3
                 WHEN o.site_id = 1 AND NOT (o.uid LIKE 'S6%' OR o.uid LIKE 'S9%') THEN 1
                 WHEN o.site_id IN (2, 3, 4) AND NOT (o.uid LIKE 'S6%' OR o.uid LIKE 'S9%') THEN 2 END AS TINYINT) AS device,
       CAST(CASE WHEN o.member_id = 1000000 THEN 2 ELSE 1 END AS TINYINT) AS member_type,
       CAST(CASE o.payment_type WHEN 2 THEN 1 WHEN 1 THEN 2 WHEN 12 THEN 3 WHEN 11 THEN 4 ELSE 5 END AS TINYINT)
         AS payment_group,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM shop_orders o
WHERE o.mall_id = 1 AND o.order_id = o.original_order_id AND o.payment_type <> 13
  AND o.ordered_at >= TIMESTAMP '2024-03-01' AND o.ordered_at < TIMESTAMP '2024-04-01'
  AND EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id
              AND (l.discount_type IS NULL OR l.discount_type <> 2))
GROUP BY ALL
"""

# Crawler-flagged visitors of March 2024.
FLAGGED_BOT_VISITORS_SQL = """
WITH r AS (
  SELECT DISTINCT * EXCLUDE (shard_date) FROM web_sessions
  WHERE property = 'web_main' AND shard_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
)
SELECT visitor_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE device.language = 'en-us' AND device.browser = 'Chrome'
                             AND device.browser_version = '41.0.2272.96') AS BIGINT) AS signature_sessions
FROM r GROUP BY visitor_id HAVING signature_sessions > 0
"""


def _frac_sql(a: str, b: str, places: int = 4, precision: int = 10) -> str:
    """Fraction rounded half up to ``places``, NULL on a zero denominator (integer arithmetic)."""
    unit = 10 ** places
    return (f"CASE WHEN {b} = 0 THEN NULL ELSE CAST(CAST((CAST({a} AS HUGEINT) * {2 * unit} + {b}) // (2 * {b})"
            f" AS DECIMAL(38,0)) / {unit} AS DECIMAL({precision},{places})) END")


def _web_labels_sql(path: str) -> str:
    s = f"split_part(regexp_replace({path}, '^/sp', ''), '?', 1)"
    product = f"(regexp_matches({s}, '^/shop/[^/]+/goods/[^/]+/$') OR contains({s}, 'goods-sale'))"
    excl = (f"({s} IN ('/shop/', '/brand/', '/category/') OR {product} OR starts_with({s}, '/help/')"
            f" OR ends_with({s}, '/info/'))")
    top = f"({s} IN ('/', '/default.html'))"
    listing = f"(regexp_matches({s}, '^/[a-z-]*(shop|brand|category|search)/') AND NOT {excl})"

    def entity(kind):
        pat = f"^/([a-z-]*){kind}/[^/]+/$"
        return f"(regexp_matches({s}, '{pat}') AND regexp_extract({s}, '{pat}', 1) <> 'home-' AND NOT {excl})"

    search = f"(regexp_matches({s}, '^/[a-z-]*search/') AND NOT {excl})"
    return ("list_filter([" + ", ".join([
        f"CASE WHEN {top} THEN 1 END", f"CASE WHEN {listing} THEN 2 END",
        f"CASE WHEN {entity('shop')} THEN 3 END", f"CASE WHEN {entity('brand')} THEN 4 END",
        f"CASE WHEN {entity('category')} THEN 5 END", f"CASE WHEN {search} THEN 6 END",
        f"CASE WHEN {product} THEN 7 END", f"CASE WHEN NOT ({top} OR {listing} OR {product}) THEN 8 END",
        "9"]) + "], lambda x: x IS NOT NULL)")


def _report_hits_sql(first: str, last: str) -> str:
    """Report-traffic page hits of web_main shards ``first..last`` (ISO dates)."""
    return f"""
WITH w AS (
  SELECT DISTINCT date_trunc('month', shard_date) AS month, * EXCLUDE (shard_date) FROM web_sessions
  WHERE property = 'web_main' AND shard_date BETWEEN DATE '{first}' AND DATE '{last}'
), flagged AS (
  SELECT DISTINCT visitor_id FROM w WHERE device.language = 'en-us' AND device.browser = 'Chrome'
    AND device.browser_version = '41.0.2272.96'
), t AS (
  SELECT *, CAST(make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS DATE) AS day,
         list_max(list_transform(list_filter(hits, lambda h: h.type = 'PAGE'
             AND regexp_replace(h.page.path, '^/sp', '') = '/order/complete/'), lambda h: h.hit_number)) AS checkout
  FROM w WHERE traffic.source IS NOT NULL AND traffic.source NOT IN ('ios', 'android')
    AND visitor_id NOT IN (SELECT visitor_id FROM flagged)
), u AS (SELECT *, unnest(hits) AS h FROM t)
SELECT CAST(month AS DATE) AS month, day, visitor_id, visit_id, traffic.source AS source, traffic.medium AS medium,
       geo.network_location AS network, totals.bounces AS bounces, checkout, h.hit_number AS hit_number,
       coalesce(h.is_entrance, false) AS entrance, h.page.path AS path, h.custom_variables AS vars,
       CASE WHEN starts_with(h.page.path, '/sp/') THEN 2 ELSE 1 END AS device,
       {_web_labels_sql('h.page.path')} AS labels
FROM u WHERE h.type = 'PAGE' AND h.page.path IS NOT NULL AND NOT contains(h.page.path, '?app=1')
"""


WEB_PAGE_REPORT_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-03-01', '2024-03-31')}),
l AS (SELECT *, unnest(labels) AS category FROM ph),
g AS (
  SELECT device, category, count(DISTINCT (day, visitor_id)) AS users, count(*) AS views,
         count(*) FILTER (WHERE entrance) AS ent, count(*) FILTER (WHERE entrance AND bounces = 1) AS bounced,
         count(DISTINCT (day, visitor_id)) FILTER (WHERE hit_number < checkout) AS conv
  FROM l GROUP BY ALL
)
SELECT DATE '2024-03-01' AS month, CAST(device AS TINYINT) AS device, CAST(category AS INTEGER) AS category,
       CAST(users AS BIGINT) AS users, CAST(views AS BIGINT) AS views,
       {_frac_sql('bounced', 'ent')} AS bounce_rate, {_frac_sql('conv', 'users')} AS conversion_rate
FROM g
"""

LANDING_PAGE_REPORT_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-03-01', '2024-03-31')}),
l AS (SELECT *, unnest(labels) AS category,
             CASE WHEN medium = 'organic' THEN 1 WHEN medium IN ('email', 'mailmag', 'mailpersonal') THEN 2
                  WHEN medium = 'cpc' THEN 3
                  WHEN source = '(direct)' AND network IS DISTINCT FROM 'cloud provider' THEN 4
                  WHEN medium IN ('line', 'linepersonal') THEN 5 ELSE 6 END AS source_class
      FROM ph WHERE entrance),
g AS (
  SELECT device, category, source_class, count(DISTINCT (day, visitor_id)) AS users, count(*) AS ent,
         count(*) FILTER (WHERE bounces = 1) AS bounced
  FROM l WHERE category <> 9 GROUP BY ALL
)
SELECT DATE '2024-03-01' AS month, CAST(device AS TINYINT) AS device, CAST(category AS INTEGER) AS category,
       CAST(source_class AS INTEGER) AS source_class, CAST(users AS BIGINT) AS users,
       {_frac_sql('bounced', 'ent')} AS bounce_rate
FROM g
"""

_APP_HITS_SQL = """
WITH a AS (
  SELECT DISTINCT date_trunc('month', shard_date) AS month, * EXCLUDE (shard_date) FROM web_sessions
  WHERE property IN ('ios', 'android') AND shard_date BETWEEN DATE '{first}' AND DATE '{last}'
)
SELECT CAST(month AS DATE) AS month, CAST(make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS DATE) AS day,
       visitor_id, property, totals.new_visits AS new_visits, h.type AS hit_type, h.app.screen_name AS screen,
       h.app.app_version AS version
FROM (SELECT *, unnest(hits) AS h FROM a)
"""


def _app_labels_sql() -> str:
    parts = "list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INTEGER))"
    key = f"[coalesce({parts}[1], 0), coalesce({parts}[2], 0), coalesce({parts}[3], 0)]"
    ok = "regexp_matches(version, '^[0-9]+(\\.[0-9]+)*$')"
    new = (f"CASE WHEN NOT {ok} OR version IS NULL THEN NULL WHEN property = 'ios' THEN {key} >= [5, 4, 0]"
           f" ELSE {key} >= [5, 0, 0] END")
    view = "hit_type = 'APPVIEW'"
    top = (f"({view} AND coalesce((({new}) AND starts_with(screen, 'home/')) OR "
           f"(NOT ({new}) AND screen IN ('history', 'newitem', 'favorite')), false))")
    product = f"({view} AND coalesce(contains(screen, '/goods/') OR starts_with(screen, 'goods-sale'), false))"
    listing = (f"({view} AND coalesce((starts_with(screen, 'search/') OR contains(screen, '/search/'))"
               f" AND NOT regexp_matches(screen, '^search/top($|\\?)'), false))")
    brand = f"({listing} AND regexp_matches(screen, '[?&]p_tbid=[0-9]+(&|$)'))"
    cat = f"({listing} AND NOT {brand} AND regexp_matches(screen, '[?&]p_tycid=[0-9]+(&|$)'))"
    return ("list_filter([" + ", ".join([
        f"CASE WHEN {top} THEN 1 END", f"CASE WHEN {listing} THEN 2 END", f"CASE WHEN {brand} THEN 4 END",
        f"CASE WHEN {cat} THEN 5 END", f"CASE WHEN {listing} AND NOT {brand} AND NOT {cat} THEN 6 END",
        f"CASE WHEN {product} THEN 7 END", f"CASE WHEN {view} AND NOT ({top} OR {listing} OR {product}) THEN 8 END",
        "9"]) + "], lambda x: x IS NOT NULL)")


APP_SCREEN_REPORT_SQL = f"""
WITH a AS ({_APP_HITS_SQL.format(first='2024-03-01', last='2024-03-31')}),
l AS (SELECT *, unnest({_app_labels_sql()}) AS category FROM a)
SELECT DATE '2024-03-01' AS month, CAST(3 AS TINYINT) AS device, CAST(category AS INTEGER) AS category,
       CAST(count(DISTINCT (day, visitor_id)) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS views,
       CAST(NULL AS DECIMAL(10,4)) AS bounce_rate, CAST(NULL AS DECIMAL(10,4)) AS conversion_rate
FROM l GROUP BY category
"""

PRICE_TYPE_VISITORS_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-03-01', '2024-03-31')}),
a AS ({_APP_HITS_SQL.format(first='2024-03-01', last='2024-03-31')}),
x AS (
  SELECT day, device, path AS page, visitor_id FROM ph WHERE list_contains(labels, 7)
  UNION ALL
  SELECT day, 3, screen, visitor_id FROM a
  WHERE hit_type = 'APPVIEW' AND (contains(screen, '/goods/') OR starts_with(screen, 'goods-sale'))
)
SELECT DATE '2024-03-01' AS month, CAST(device AS TINYINT) AS device,
       CAST(CASE WHEN contains(page, 'goods-sale') THEN 2 ELSE 1 END AS TINYINT) AS price_type,
       CAST(count(DISTINCT (day, visitor_id)) AS BIGINT) AS users
FROM x GROUP BY ALL
"""

NEW_VISITOR_REPORT_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-03-01', '2024-03-31')}),
s AS (
  SELECT day, visitor_id, visit_id, bool_or(starts_with(path, '/sp/')) AS sp FROM ph GROUP BY ALL
), web AS (
  SELECT ph.day, ph.visitor_id, CASE WHEN s.sp THEN 2 ELSE 1 END AS device, coalesce(w.new_visits, 0) AS nv
  FROM (SELECT DISTINCT month, day, visitor_id, visit_id FROM ph) ph
  JOIN s USING (day, visitor_id, visit_id)
  JOIN (SELECT DISTINCT visitor_id, visit_id, CAST(make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS DATE)
               AS day, totals.new_visits AS new_visits
        FROM web_sessions WHERE property = 'web_main'
          AND shard_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31') w USING (day, visitor_id, visit_id)
), a AS ({_APP_HITS_SQL.format(first='2024-03-01', last='2024-03-31')}),
x AS (SELECT day, visitor_id, device, nv FROM web
      UNION ALL SELECT day, visitor_id, 3, coalesce(new_visits, 0) FROM a)
SELECT DATE '2024-03-01' AS month, CAST(device AS TINYINT) AS device, CAST(nv AS INTEGER) AS new_visit,
       CAST(count(DISTINCT (day, visitor_id)) AS BIGINT) AS users
FROM x GROUP BY ALL
"""

MEMBER_VISIT_DAYS_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-03-01', '2024-03-31')}),
web AS (
  SELECT day, device, TRY_CAST(v.value AS BIGINT) AS member_id
  FROM (SELECT day, device, unnest(vars) AS v FROM ph)
  WHERE v.name = 'mid' AND regexp_matches(v.value, '^[0-9]+$')
), uids AS (
  SELECT DISTINCT CAST(make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS DATE) AS day, d.value AS uid
  FROM (SELECT *, unnest(custom_dimensions) AS d FROM web_sessions
        WHERE property IN ('ios', 'android') AND shard_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
  WHERE d.index = 2
), tokens AS (SELECT DISTINCT member_id, unnest(app_uids) AS uid FROM shop_members)
SELECT DISTINCT day, CAST(device AS TINYINT) AS device, member_id FROM web WHERE member_id IS NOT NULL
UNION
SELECT DISTINCT u.day, CAST(3 AS TINYINT), t.member_id FROM uids u JOIN tokens t USING (uid)
"""

AUDIENCE_BY_SEX_SQL = f"""
SELECT DATE '2024-03-01' AS month, d.device, CAST(m.sex AS INTEGER) AS sex, CAST(count(*) AS BIGINT) AS users
FROM ({MEMBER_VISIT_DAYS_SQL}) d JOIN shop_members m USING (member_id) GROUP BY ALL
"""

AUDIENCE_BY_AGE_SQL = f"""
WITH j AS (
  SELECT d.device, m.birthday, year(age(DATE '2024-02-29', m.birthday)) AS age
  FROM ({MEMBER_VISIT_DAYS_SQL}) d JOIN shop_members m USING (member_id)
)
SELECT DATE '2024-03-01' AS month, device,
       CAST(CASE WHEN birthday IS NULL OR birthday = DATE '1900-01-01' THEN 99 WHEN age < 20 THEN 1
                 WHEN age >= 60 THEN 10 ELSE 2 + (age - 20) // 5 END AS INTEGER) AS age_band,
       CAST(count(*) AS BIGINT) AS users
FROM j GROUP BY ALL
"""

_SALES_LINES_SQL = """
SELECT l.*, o.member_id, o.ordered_at FROM shop_orders o JOIN order_lines l USING (order_id)
WHERE o.mall_id = 1 AND o.order_id = o.original_order_id AND o.payment_type <> 13
  AND o.ordered_at >= TIMESTAMP '{first}' AND o.ordered_at < TIMESTAMP '{until}'
  AND (l.discount_type IS NULL OR l.discount_type <> 2)
  AND (o.uid LIKE 'S6%' OR o.uid LIKE 'S9%' OR o.site_id IN (1, 2, 3, 4))
"""

AUDIENCE_BY_SPEND_DECILE_SQL = f"""
WITH spend AS (
  SELECT member_id, sum(price * quantity) AS spend
  FROM ({_SALES_LINES_SQL.format(first='2023-03-01', until='2024-03-01')}) WHERE member_id <> 1000000
  GROUP BY member_id
), dec AS (SELECT member_id, ntile(10) OVER (ORDER BY spend DESC, member_id) AS decile FROM spend)
SELECT DATE '2024-03-01' AS month, d.device, CAST(coalesce(dec.decile, 99) AS INTEGER) AS decile,
       CAST(count(*) AS BIGINT) AS users
FROM ({MEMBER_VISIT_DAYS_SQL}) d LEFT JOIN dec USING (member_id) GROUP BY ALL
"""


def _ranking_sql(name_col: str) -> str:
    sales = lambda first, until: f"""
      SELECT k.{name_col} AS name, CAST(sum(s.price * s.quantity) AS DECIMAL(28,2)) AS sales
      FROM ({_SALES_LINES_SQL.format(first=first, until=until)}) s JOIN sku_catalog k USING (sku_id)
      WHERE k.{name_col} IS NOT NULL GROUP BY 1"""
    return f"""
WITH cur AS ({sales('2024-03-01', '2024-04-01')}), prev AS ({sales('2024-02-01', '2024-03-01')}),
g AS (
  SELECT cur.name, cur.sales, prev.sales AS previous_sales,
         CASE WHEN prev.sales IS NULL OR prev.sales = 0 THEN NULL ELSE
           CAST(CAST((CAST(cur.sales * 100 AS HUGEINT) * 20000 + CAST(prev.sales * 100 AS HUGEINT))
                     // (2 * CAST(prev.sales * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 10000 AS DECIMAL(20,4)) END AS growth
  FROM cur LEFT JOIN prev USING (name)
)
SELECT DATE '2024-03-01' AS month, name AS {name_col}, sales, previous_sales, growth,
       CAST(rank() OVER (ORDER BY sales DESC) AS INTEGER) AS sales_rank,
       CAST(CASE WHEN growth IS NULL THEN NULL
                 ELSE rank() OVER (PARTITION BY growth IS NULL ORDER BY growth DESC) END AS INTEGER) AS growth_rank
FROM g
"""


SHOP_SALES_RANKING_SQL = _ranking_sql("shop_name")
BRAND_SALES_RANKING_SQL = _ranking_sql("brand_name")

WEB_ENTITY_VISITORS_SQL = f"""
WITH ph AS ({_report_hits_sql('2024-02-01', '2024-03-31')}),
e AS (
  SELECT month, day, visitor_id,
         CASE WHEN list_contains(labels, 3) THEN 1 WHEN list_contains(labels, 4) THEN 2 END AS kind,
         regexp_extract(split_part(regexp_replace(path, '^/sp', ''), '?', 1),
                        '^/[a-z-]*(shop|brand)/([^/]+)/$', 2) AS slug
  FROM ph
)
SELECT month, CAST(kind AS TINYINT) AS kind, slug, CAST(count(DISTINCT (day, visitor_id)) AS BIGINT) AS users
FROM e WHERE kind IS NOT NULL GROUP BY ALL
"""

APP_BRAND_VISITORS_SQL = f"""
WITH a AS ({_APP_HITS_SQL.format(first='2024-02-01', last='2024-03-31')})
SELECT month, CAST(regexp_extract(screen, '[?&]p_tbid=([0-9]+)(&|$)', 1) AS BIGINT) AS brand_id,
       CAST(count(DISTINCT (day, visitor_id)) AS BIGINT) AS users
FROM a WHERE hit_type = 'APPVIEW' AND (starts_with(screen, 'search/') OR contains(screen, '/search/'))
  AND regexp_matches(screen, '[?&]p_tbid=[0-9]+(&|$)')
GROUP BY ALL
"""


def _visitor_ranking_sql(users_sql: str, key: str, extra_col: str | None) -> str:
    inner = f"cur.{extra_col}," if extra_col else ""
    extra = f"{extra_col}," if extra_col else ""
    return f"""
WITH u AS ({users_sql}),
g AS (
  SELECT cur.{key}, {inner} cur.users, prev.users AS previous_users,
         {_frac_sql('cur.users', 'prev.users', 4, 20)} AS growth
  FROM (SELECT * FROM u WHERE month = DATE '2024-03-01') cur
  LEFT JOIN (SELECT {key}, users FROM u WHERE month = DATE '2024-02-01') prev USING ({key})
)
SELECT DATE '2024-03-01' AS month, {key}, {extra} users, previous_users, growth,
       CAST(rank() OVER (ORDER BY users DESC) AS INTEGER) AS users_rank,
       CAST(CASE WHEN growth IS NULL THEN NULL
                 ELSE rank() OVER (PARTITION BY growth IS NULL ORDER BY growth DESC) END AS INTEGER) AS growth_rank
FROM g
"""


SHOP_VISITOR_RANKING_SQL = _visitor_ranking_sql(f"""
  SELECT v.month, s.shop_id, any_value(s.shop_name) AS shop_name, CAST(sum(v.users) AS BIGINT) AS users
  FROM ({WEB_ENTITY_VISITORS_SQL}) v
  JOIN (SELECT DISTINCT shop_id, shop_name, shop_slug FROM sku_catalog WHERE shop_is_open AND mall_id = 1) s
    ON v.kind = 1 AND v.slug = s.shop_slug
  GROUP BY v.month, s.shop_id, s.shop_name""", "shop_id", "shop_name")

BRAND_VISITOR_RANKING_SQL = _visitor_ranking_sql(f"""
  WITH b AS (SELECT DISTINCT brand_id, brand_name, brand_slug FROM sku_catalog WHERE brand_id IS NOT NULL)
  SELECT month, brand_name, CAST(sum(users) AS BIGINT) AS users FROM (
    SELECT v.month, b.brand_name, v.users FROM ({WEB_ENTITY_VISITORS_SQL}) v JOIN b ON v.kind = 2 AND v.slug = b.brand_slug
    UNION ALL
    SELECT a.month, b.brand_name, a.users FROM ({APP_BRAND_VISITORS_SQL}) a JOIN b USING (brand_id))
  GROUP BY ALL""", "brand_name", None)

PRICE_TYPE_REPORT_SQL = f"""
WITH s AS (
  SELECT CAST(CASE WHEN o.uid LIKE 'S6%' OR o.uid LIKE 'S9%' THEN 3 WHEN o.site_id = 1 THEN 1 ELSE 2 END AS TINYINT)
           AS device,
         CAST(CASE WHEN l.price_type = 1 THEN 1 ELSE 2 END AS TINYINT) AS price_type,
         CAST(sum(l.price * l.quantity) AS DECIMAL(28,2)) AS sales
  FROM ({_SALES_LINES_SQL.format(first='2024-03-01', until='2024-04-01')}) l JOIN shop_orders o USING (order_id)
  WHERE l.price_type IN (1, 2, 4) GROUP BY ALL
), v AS ({PRICE_TYPE_VISITORS_SQL})
SELECT DATE '2024-03-01' AS month, coalesce(v.device, s.device) AS device,
       coalesce(v.price_type, s.price_type) AS price_type, v.users, s.sales
FROM v FULL OUTER JOIN s ON v.device = s.device AND v.price_type = s.price_type
"""

CLASSIFY_WEB_PAGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT * EXCLUDE (shard_date) FROM web_sessions WHERE property IN ('web_main', 'web_other')
), h AS (SELECT visitor_id, visit_id, start_epoch, unnest(hits) AS h FROM r)
SELECT visitor_id, visit_id, start_epoch, h.hit_number AS hit_number, h.page.path AS path,
       CAST(unnest({_web_labels_sql('h.page.path')}) AS INTEGER) AS category
FROM h WHERE h.type = 'PAGE' AND h.page.path IS NOT NULL
"""
