"""Visit attribution: decode campaign tags of session logs into visit history.

Web sessions of the two web properties are decoded once into *visit rows*
(one per visitor, visit, Tokyo visit time and traffic tag, with revenue and a
conversion flag). Each channel branch is then a filter, an optional lookup in
the campaign mapping and a regrouping of those rows; app branches read the
app properties' screen names and events. Because all web branches consume the
same visit-row DataFrame, Spark reuses its shuffle and the log is scanned once
per property group.

All tag layouts form one rule table: each rule is a condition on a visit row
plus the expressions of its output columns and, when needed, a lookup key
into the campaign mapping. A visit row becomes an array of the rules it
satisfies, which is exploded, joined once to the (broadcast) mapping and
grouped once per layout. Web properties and app properties are each scanned
once however many layouts are asked for.

Every layout returns the 12 visit-history columns of :data:`HISTORY_SCHEMA`.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.config import APP_PROPERTIES, CHECKOUT_PATH, OS_CODES, WEB_PROPERTIES
from tagtrail.functions.tags import (
    coded_device, int_or_null, mail_device, new_arrival_email_id, push_tag_parts,
    send_date_of, token,
)
from tagtrail.functions.time import local_from_epoch
from tagtrail.operators.lookup import lookup_join
from tagtrail.sources.sessions import content_fingerprint, scan_sessions

HISTORY_SCHEMA = [
    ("send_date", "date"), ("channel", "tinyint"), ("detail", "tinyint"),
    ("campaign_id", "bigint"), ("device", "tinyint"), ("os", "tinyint"),
    ("visitor_id", "string"), ("email_id", "bigint"), ("offer_id", "bigint"),
    ("visit_time", "timestamp_ntz"), ("converted_visitor_id", "string"),
    ("revenue", "bigint"),
]
HISTORY_COLUMNS = [c for c, _ in HISTORY_SCHEMA]
VISIT_KEY = ["visitor_id", "visit_id", "visit_time", "source", "medium", "campaign"]

# Channel and detail codes of the visit history.
MAIL, LINE, PUSH, WEB_NOTICE, APP_NOTICE = 1, 2, 3, 4, 5
NEW_ARRIVAL, MASS, TRANSACTIONAL, PERSONAL, TIMELINE, RICH_MENU = 1, 2, 3, 4, 5, 6
NEW_ARRIVAL_SOURCES = ("ni_m", "ni_u_m")


def _is_checkout(h: Column) -> Column:
    return (h["type"] == "PAGE") & (F.regexp_replace(h["page"]["path"], "^/sp", "") == CHECKOUT_PATH)


def _notice_label(h: Column) -> Column:
    """Cleaned on-site notice label of an event hit, NULL when it does not qualify."""
    label = h["event"]["label"]
    ok = (h["type"] == "EVENT") & (h["event"]["category"] == "notice") & label.isNotNull() \
        & ~label.contains("/")
    return F.when(ok, F.substring_index(label, "!", 1))


def web_row_projection(web: DataFrame) -> DataFrame:
    """Row-level pieces of web session rows that the visit rows need (no shuffle).

    One row per input row: the visit key, whole-unit revenue, whether the row
    itself shows a browser checkout, its cleaned notice labels, and a content
    fingerprint that recognises copies of the row in other shards.
    """
    source = F.col("traffic.source")
    converting = (source.isNotNull() & ~source.isin(*APP_PROPERTIES)
                  & F.exists("hits", _is_checkout))
    labels = F.array_sort(F.array_distinct(
        F.filter(F.transform("hits", _notice_label), lambda x: x.isNotNull())))
    return web.select(
        "visitor_id", "visit_id",
        local_from_epoch("start_epoch").alias("visit_time"),
        F.col("traffic.source").alias("source"),
        F.col("traffic.medium").alias("medium"),
        F.col("traffic.campaign").alias("campaign"),
        F.coalesce(F.expr("totals.revenue_micros div 1000000"), F.lit(0)).alias("rev"),
        F.coalesce(converting, F.lit(False)).alias("converting"),
        labels.alias("notice_labels"),
        *content_fingerprint(web),
    )


def visit_rows_from_projection(rows: DataFrame) -> DataFrame:
    """Visit rows from row projections: copies merged, one row per visit key,
    conversion taken over every row of the visitor's visit.

    The rows are hash-partitioned by visitor and visit once; the copy merge,
    the per-key aggregation and the per-visit conversion window all run
    inside that partitioning. A hot visitor is spread by its visit ids.
    """
    parted = rows.repartition("visitor_id", "visit_id")
    unique = parted.groupBy(*VISIT_KEY, "fp1", "fp2", "notice_labels", "converting").agg(
        F.max("rev").alias("rev"))
    per_key = (unique.groupBy(*VISIT_KEY)
               .agg(F.sum("rev").cast("bigint").alias("revenue"),
                    F.max("converting").alias("converting"),
                    F.array_distinct(F.flatten(F.collect_set("notice_labels"))).alias("notice_labels")))
    converted = F.max("converting").over(Window.partitionBy("visitor_id", "visit_id"))
    return per_key.select(
        *VISIT_KEY,
        send_date_of(F.col("campaign")).alias("send_date"),
        F.when(converted, F.col("visitor_id")).alias("converted_visitor_id"),
        "revenue", "notice_labels",
    )


class VisitRows:
    """Decoded web visit rows of a shard range, shared by every web layout."""

    def __init__(self, sessions: DataFrame, start: date | None, end: date | None):
        web = scan_sessions(sessions, WEB_PROPERTIES, start, end)
        self.rows = visit_rows_from_projection(web_row_projection(web))


def visit_sessions(sessions: DataFrame, start: date, end: date) -> DataFrame:
    """Visit rows of web shards ``start..end``: Tokyo visit time, tag send date,
    conversion flag and whole-unit revenue per visitor, visit and traffic tag."""
    return VisitRows(sessions, start, end).rows.drop("notice_labels")


# ---------------------------------------------------------------- rule table

# Fields of one rule match. ``m_class``/``m_key`` address the mapping;
# ``mode`` says how the lookup applies: 'inner' (a match is required and gives
# campaign and detail), 'left' (a match gives them, no match keeps NULLs),
# 'anti' (no match is required; campaign comes from the tag) or 'none'.
RULE_SCHEMA = [
    ("layout", "string"), ("m_class", "string"), ("m_key", "string"), ("mode", "string"),
    ("fixed_detail", "tinyint"), ("tag_campaign_id", "bigint"),
] + [(c, t) for c, t in HISTORY_SCHEMA if c not in ("detail", "campaign_id")]


def rule(cond: Column, layout: str, *, m_class=None, m_key=None, mode="none", detail=None,
         campaign_id=None, **cols) -> Column:
    """One rule: when ``cond`` holds, a struct describing the output row."""
    values = {"layout": F.lit(layout), "m_class": m_class, "m_key": m_key, "mode": F.lit(mode),
              "fixed_detail": detail, "tag_campaign_id": campaign_id, **cols}
    fields = []
    for name, typ in RULE_SCHEMA:
        v = values.get(name)
        if v is None:
            v = F.col(name) if name in ("send_date", "visitor_id", "visit_time",
                                         "converted_visitor_id", "revenue") else F.lit(None)
        elif not isinstance(v, Column):
            v = F.lit(v)
        fields.append(v.cast(typ).alias(name))
    return F.when(cond, F.struct(*fields))


def cls(channel, detail=None) -> Column:
    return F.lit(f"{channel}/{'*' if detail is None else detail}")


def lookup_dimension(mapping: DataFrame) -> DataFrame:
    """The mapping addressed three ways: by channel and detail, by channel, by parameter only."""
    classes = F.array(F.concat_ws("/", "channel", "detail"),
                      F.concat(F.col("channel").cast("string"), F.lit("/*")), F.lit("*/*"))
    return mapping.select(
        F.explode(classes).alias("d_class"), F.col("parameter").alias("d_key"),
        F.col("campaign_id").alias("d_campaign_id"), F.col("detail").cast("tinyint").alias("d_detail"))


def web_rules(names) -> list[Column]:
    """Rules of the web layouts over visit-row columns."""
    source, medium, campaign = F.col("source"), F.col("medium"), F.col("campaign")
    src3 = token(source, 3)
    out = []
    if "line_mass" in names:
        out.append(rule(F.lit(True), "line_mass", m_class=cls(LINE, MASS), m_key=source,
                        mode="inner", channel=LINE, detail=MASS))
    if "line_timeline" in names:
        out.append(rule(F.lit(True), "line_timeline", m_class=cls(LINE, TIMELINE), m_key=source,
                        mode="inner", channel=LINE, detail=TIMELINE))
    if "line_rich_menu" in names:
        out.append(rule(F.lit(True), "line_rich_menu", m_class=cls(LINE, RICH_MENU), m_key=source,
                        mode="inner", channel=LINE, detail=RICH_MENU, send_date=F.lit(None)))
    if "line_personal" in names:
        lp = (medium == "linepersonal") & campaign.isNotNull()
        short = F.length(campaign) <= 12
        # Older tags: the third source token is a mapped parameter.
        out.append(rule(lp & short, "line_personal", m_class=cls(LINE, PERSONAL), m_key=src3,
                        mode="inner", channel=LINE, detail=PERSONAL))
        # Newer tags carry the campaign id and the offer id themselves.
        out.append(rule(lp & ~short, "line_personal", channel=LINE, detail=PERSONAL,
                        campaign_id=int_or_null(src3), offer_id=int_or_null(token(campaign, 2))))
    if "mail_mass" in names:
        device = mail_device(campaign)
        last8 = F.substring(campaign, -8, 8)
        email = F.when((device == 2) & (F.length(campaign) >= 13) & last8.rlike("^[0-9]{8}$"),
                       last8.cast("bigint"))
        out.append(rule(F.lit(True), "mail_mass", m_class=cls(MAIL, MASS), m_key=source,
                        mode="inner", channel=MAIL, detail=MASS, device=device, email_id=email))
    if "mail_new_arrival" in names:
        na = (medium == "mailmag") & source.isin(*NEW_ARRIVAL_SOURCES)
        out.append(rule(na, "mail_new_arrival", m_class=F.lit("*/*"), m_key=source, mode="inner",
                        channel=MAIL, detail=NEW_ARRIVAL, device=mail_device(campaign),
                        email_id=new_arrival_email_id(campaign)))
    if "mail_personal" in names:
        mp = medium == "mailpersonal"
        # Generation 2: the first ten characters of source token 3 are mapped.
        out.append(rule(mp, "mail_personal", m_class=cls(MAIL, PERSONAL),
                        m_key=F.substring(src3, 1, 10), mode="inner", channel=MAIL,
                        detail=PERSONAL, device=coded_device(token(source, 5))))
        # Generation 3: source token 3 is an unmapped, numeric campaign id.
        out.append(rule(mp & int_or_null(src3).isNotNull(), "mail_personal",
                        m_class=cls(MAIL, PERSONAL), m_key=src3, mode="anti", channel=MAIL,
                        detail=PERSONAL, campaign_id=int_or_null(src3),
                        device=coded_device(token(source, 4)),
                        offer_id=int_or_null(token(campaign, 2))))
    if "mail_transactional" in names:
        out.append(rule(F.lit(True), "mail_transactional", m_class=cls(MAIL, TRANSACTIONAL),
                        m_key=source, mode="inner", channel=MAIL, detail=TRANSACTIONAL))
    if "push_webview" in names:
        tag = push_tag_parts(campaign)
        inapp = source.isin(*APP_PROPERTIES) & tag["found"]
        os_code = F.when(source == "ios", 1).when(source == "android", 2)
        visitor = F.when(tag["kind"] == "M", F.col("visitor_id"))
        common = dict(channel=PUSH, os=os_code, visitor_id=visitor, send_date=tag["send_date"],
                      converted_visitor_id=F.lit(None))
        out.append(rule(inapp & (tag["kind"] != "P"), "push_webview", m_class=cls(PUSH),
                        m_key=tag["key"], mode="left", **common))
        out.append(rule(inapp & (tag["kind"] == "P"), "push_webview", detail=PERSONAL,
                        campaign_id=tag["number"].cast("bigint"), **common))
    return out


def app_rules(names) -> list[Column]:
    """Rules of the app layouts over exploded app hits (column ``hit``)."""
    out = []
    if "push_app" in names:
        prefix = "push_type="
        tag = push_tag_parts(F.col("hit.app.screen_name"), prefix)
        view = (F.col("hit.type") == "APPVIEW") & tag["found"]
        common = dict(channel=PUSH, os=F.col("os"), send_date=tag["send_date"],
                      converted_visitor_id=F.lit(None), revenue=F.lit(0))
        out.append(rule(view & (tag["kind"] == "S"), "push_app", m_class=cls(PUSH, MASS),
                        m_key=tag["key"], mode="inner", **common))
        out.append(rule(view & (tag["kind"] == "N"), "push_app", m_class=cls(PUSH, NEW_ARRIVAL),
                        m_key=tag["key"], mode="inner", **common))
        out.append(rule(view & (tag["kind"] == "P"), "push_app", detail=PERSONAL,
                        campaign_id=tag["number"].cast("bigint"), **common))
    if "notice_app" in names:
        notice = (F.col("hit.type") == "EVENT") & (F.col("hit.event.category") == "notice")
        out.append(rule(notice, "notice_app", m_class=cls(APP_NOTICE), m_key=F.col("hit.event.label"),
                        mode="inner", channel=APP_NOTICE, os=F.col("os"), send_date=F.lit(None),
                        converted_visitor_id=F.lit(None), revenue=F.lit(0)))
    return out


def _matches(df: DataFrame, rules: list[Column], extra: Column | None = None) -> DataFrame:
    arr = F.array(*rules) if rules else None
    if extra is not None:
        arr = extra if arr is None else F.concat(arr, extra)
    return df.select(F.explode(F.filter(arr, lambda r: r.isNotNull())).alias("r")).select("r.*")


def _web_matches(rows: DataFrame, names) -> DataFrame:
    notice = None
    if "notice_web" in names:
        # One match per session and distinct cleaned label.
        notice = F.transform("notice_labels", lambda label: rule(
            F.lit(True), "notice_web", m_class=cls(WEB_NOTICE), m_key=label, mode="inner",
            channel=WEB_NOTICE, send_date=F.lit(None)))
    return _matches(rows, web_rules(names), notice)


def app_hit_projection(app: DataFrame) -> DataFrame:
    """Push-open and notice hits of app session rows, with visitor, Tokyo visit time and OS (no shuffle)."""
    os_code = F.when(F.col("property") == "ios", OS_CODES["ios"]).when(
        F.col("property") == "android", OS_CODES["android"])
    wanted = lambda h: (((h["type"] == "APPVIEW") & h["app"]["screen_name"].contains("push_type=PUSH_"))
                        | ((h["type"] == "EVENT") & (h["event"]["category"] == "notice")))
    return app.select("visitor_id", local_from_epoch("start_epoch").alias("visit_time"),
                      os_code.alias("os"), F.explode(F.filter("hits", wanted)).alias("hit"))


def _app_matches(hits: DataFrame, names) -> DataFrame | None:
    rules = app_rules(names)
    if not rules:
        return None
    return _matches(hits, rules)


def resolve(matches: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply the mapping lookups of rule matches and group each layout's rows."""
    joined = lookup_join(matches, lookup_dimension(mapping), {"m_class": "d_class", "m_key": "d_key"}, "left")
    mode = F.col("mode")
    found = F.col("d_key").isNotNull()
    kept = joined.where((mode.isin("left", "none")) | ((mode == "inner") & found)
                        | ((mode == "anti") & ~found))
    from_map = mode.isin("inner", "left")
    rows = kept.select(
        "layout",
        *[(F.when(from_map, F.col("d_campaign_id")).otherwise(F.col("tag_campaign_id"))
           if c == "campaign_id" else
           F.coalesce(F.col("fixed_detail"), F.when(from_map, F.col("d_detail")))
           if c == "detail" else F.col(c)).cast(t).alias(c)
          for c, t in HISTORY_SCHEMA])
    keys = [c for c in HISTORY_COLUMNS if c != "revenue"]
    return (rows.groupBy("layout", *keys)
            .agg(F.sum("revenue").cast("bigint").alias("revenue"))
            .select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------- public entry points

WEB_LAYOUTS = ("line_mass", "line_personal", "line_timeline", "line_rich_menu", "mail_mass",
               "mail_new_arrival", "mail_personal", "mail_transactional", "push_webview",
               "notice_web")
APP_LAYOUTS = ("push_app", "notice_app")
ALL_LAYOUTS = WEB_LAYOUTS + APP_LAYOUTS


def history_from_parts(visit_rows: DataFrame | None, app_hits: DataFrame | None,
                       mapping: DataFrame, layouts=ALL_LAYOUTS) -> DataFrame:
    """Visit-history rows of the given layouts from decoded web visit rows and app hits."""
    layouts = tuple(layouts)
    parts = []
    if visit_rows is not None and any(n in WEB_LAYOUTS for n in layouts):
        parts.append(_web_matches(visit_rows, layouts))
    if app_hits is not None:
        app = _app_matches(app_hits, layouts)
        if app is not None:
            parts.append(app)
    return resolve(reduce(DataFrame.unionByName, parts), mapping)


def visit_history(sessions: DataFrame, mapping: DataFrame, start: date | None, end: date | None,
                  layouts=ALL_LAYOUTS) -> DataFrame:
    """Bag union of the visit-history rows of the given tag layouts for
    shards ``start..end``; a session may feed several layouts."""
    layouts = tuple(layouts)
    web = VisitRows(sessions, start, end).rows if any(n in WEB_LAYOUTS for n in layouts) else None
    app = None
    if any(n in APP_LAYOUTS for n in layouts):
        app = app_hit_projection(scan_sessions(sessions, APP_PROPERTIES, start, end))
    return history_from_parts(web, app, mapping, layouts)


def visits_layout(name: str, sessions: DataFrame, mapping: DataFrame, start: date,
                  end: date) -> DataFrame:
    """Visit-history rows of one tag layout."""
    if name not in ALL_LAYOUTS:
        raise ValueError(f"unknown tag layout {name!r}")
    return visit_history(sessions, mapping, start, end, (name,))


# Traffic mediums of mail, LINE and push tags.
TAG_MEDIUMS = ("email", "mailmag", "mailpersonal", "line", "linepersonal", "push")
TAG_LAYOUTS = tuple(n for n in WEB_LAYOUTS if n != "notice_web")


def with_mapped(visit_rows: DataFrame, mapping: DataFrame, layouts=TAG_LAYOUTS) -> DataFrame:
    """``visit_rows`` with ``mapped``: whether any rule of ``layouts`` gives the row a campaign.

    All rules are tried on each row and looked up together. The answers are gathered by
    visit key, by which the rows are partitioned already.
    """
    rules = F.filter(F.array(*web_rules(layouts)), lambda r: r.isNotNull())
    tried = (visit_rows.withColumn("_rule", F.explode_outer(rules))
             .withColumns({"m_class": F.col("_rule.m_class"), "m_key": F.col("_rule.m_key")}))
    looked_up = lookup_join(tried, lookup_dimension(mapping), {"m_class": "d_class", "m_key": "d_key"}, "left")
    mode = F.col("_rule.mode")
    from_tag = (mode == "none") | ((mode == "anti") & F.col("d_key").isNull())
    campaign = F.when(mode.isin("inner", "left"), F.col("d_campaign_id")).when(from_tag, F.col("_rule.tag_campaign_id"))
    others = [c for c in visit_rows.columns if c not in VISIT_KEY]
    return looked_up.groupBy(*VISIT_KEY).agg(*[F.first(c).alias(c) for c in others], F.max(campaign.isNotNull()).alias("mapped"))


def unmapped_campaign_tags(sessions: DataFrame, mapping: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Campaign tags that lead to no campaign, per medium, source and push key, with visits,
    visitors, revenue and the time of the first and last visit.

    A tag counts as mapped if any mail, LINE or push rule finds a campaign for the row.
    """
    rows = VisitRows(sessions, start, end).rows.where(F.col("medium").isin(*TAG_MEDIUMS))
    tag = push_tag_parts(F.col("campaign"))
    key = F.when(F.col("source").isin(*APP_PROPERTIES) & tag["found"], tag["key"])
    return (with_mapped(rows, mapping).where("not mapped")
            .groupBy("medium", "source", key.alias("push_key"))
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("visitor_id").alias("visitors"), F.sum("revenue").alias("revenue"),
                 F.min("visit_time").alias("first_visit"), F.max("visit_time").alias("last_visit")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Visit rows of web shards 2024-03-13..2024-03-14 (run date 2024-03-15).
VISIT_SESSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT * EXCLUDE (shard_date) FROM web_sessions
  WHERE property IN ('web_main', 'web_other')
    AND shard_date BETWEEN DATE '2024-03-13' AND DATE '2024-03-14'
), v AS (
  SELECT visitor_id, visit_id,
         make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS visit_time,
         traffic.source AS source, traffic.medium AS medium, traffic.campaign AS campaign,
         CASE WHEN regexp_matches(left(traffic.campaign, 8), '^[0-9]{8}$')
              THEN CAST(try_strptime(left(traffic.campaign, 8), '%Y%m%d') AS DATE) END AS send_date,
         coalesce(totals.revenue_micros // 1000000, 0) AS rev,
         coalesce(traffic.source NOT IN ('ios', 'android')
                  AND len(list_filter(hits, lambda h: h.type = 'PAGE'
                      AND regexp_replace(h.page.path, '^/sp', '') = '/order/complete/')) > 0, false) AS conv
  FROM r
), w AS (
  SELECT *, bool_or(conv) OVER (PARTITION BY visitor_id, visit_id) AS conv_any FROM v
)
SELECT visitor_id, visit_id, visit_time, source, medium, campaign, any_value(send_date) AS send_date,
       CASE WHEN bool_or(conv_any) THEN visitor_id END AS converted_visitor_id,
       CAST(sum(rev) AS BIGINT) AS revenue
FROM w GROUP BY visitor_id, visit_id, visit_time, source, medium, campaign
"""


def _mass_mail_layout_sql(visit_rows_sql: str) -> str:
    """Mass-mail visit-history rows over the visit rows of ``visit_rows_sql``."""
    return f"""
WITH vs AS ({visit_rows_sql}),
t AS (
  SELECT vs.*, m.campaign_id,
         list_filter(string_split(vs.campaign, '_'), lambda x: x <> '')[2] AS tok2
  FROM vs JOIN campaign_mapping m ON m.channel = 1 AND m.detail = 2 AND m.parameter = vs.source
), d AS (
  SELECT *, CASE left(upper(tok2), 2) WHEN 'PC' THEN 2 WHEN 'MO' THEN 1 ELSE 99 END AS device FROM t
)
SELECT send_date, CAST(1 AS TINYINT) AS channel, CAST(2 AS TINYINT) AS detail, campaign_id,
       CAST(device AS TINYINT) AS device, CAST(NULL AS TINYINT) AS os, visitor_id,
       CASE WHEN device = 2 AND length(campaign) >= 13 AND regexp_matches(right(campaign, 8), '^[0-9]{{8}}$')
            THEN CAST(right(campaign, 8) AS BIGINT) END AS email_id,
       CAST(NULL AS BIGINT) AS offer_id, visit_time, converted_visitor_id,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM d GROUP BY ALL
"""


# Mass-mail visit-history rows of the run's two shard days.
VISITS_MAIL_MASS_SQL = _mass_mail_layout_sql(VISIT_SESSIONS_SQL)


def _tok(text: str, n: int) -> str:
    """DuckDB: the nth non-empty '_' piece of ``text``."""
    return f"list_filter(string_split({text}, '_'), lambda t: t <> '')[{n}]"


def _int(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^-?[0-9]+$') THEN TRY_CAST({text} AS BIGINT) END"


_HISTORY_SELECT = """CAST({send_date} AS DATE) AS send_date, CAST({channel} AS TINYINT) AS channel,
       CAST({detail} AS TINYINT) AS detail, CAST({campaign} AS BIGINT) AS campaign_id,
       CAST({device} AS TINYINT) AS device, CAST({os} AS TINYINT) AS os, {visitor} AS visitor_id,
       CAST({email} AS BIGINT) AS email_id, CAST({offer} AS BIGINT) AS offer_id, visit_time,
       {converted} AS converted_visitor_id"""


def _history_select(**kw) -> str:
    base = dict(send_date="send_date", device="NULL", os="NULL", visitor="visitor_id", email="NULL",
                offer="NULL", converted="converted_visitor_id")
    base.update(kw)
    return _HISTORY_SELECT.format(**base)


def _web_layout_sql(select: str, source: str, where: str = "TRUE", revenue: str = "sum(revenue)") -> str:
    return f"""
WITH vs AS ({VISIT_SESSIONS_SQL})
SELECT {select}, CAST({revenue} AS BIGINT) AS revenue
FROM {source} WHERE {where} GROUP BY ALL
"""


def _mapped(channel: int, detail: int, key: str) -> str:
    return (f"vs JOIN campaign_mapping m ON m.channel = {channel} AND m.detail = {detail} "
            f"AND m.parameter = {key}")


_MAIL_DEVICE = (f"CASE left(upper({_tok('campaign', 2)}), 2) WHEN 'PC' THEN 2 WHEN 'MO' THEN 1 ELSE 99 END")
_CODED = lambda tok: f"CASE {tok} WHEN '1' THEN 1 WHEN '2' THEN 2 ELSE 99 END"

VISITS_LINE_MASS_SQL = _web_layout_sql(_history_select(channel=2, detail=2, campaign="m.campaign_id"),
                                       _mapped(2, 2, "vs.source"))
VISITS_LINE_TIMELINE_SQL = _web_layout_sql(_history_select(channel=2, detail=5, campaign="m.campaign_id"),
                                           _mapped(2, 5, "vs.source"))
VISITS_LINE_RICH_MENU_SQL = _web_layout_sql(
    _history_select(send_date="NULL", channel=2, detail=6, campaign="m.campaign_id"), _mapped(2, 6, "vs.source"))
VISITS_MAIL_TRANSACTIONAL_SQL = _web_layout_sql(
    _history_select(channel=1, detail=3, campaign="m.campaign_id"), _mapped(1, 3, "vs.source"))

VISITS_LINE_PERSONAL_SQL = f"""
WITH vs AS ({VISIT_SESSIONS_SQL}),
t AS (SELECT *, {_tok('source', 3)} AS s3, {_tok('campaign', 2)} AS c2 FROM vs
      WHERE medium = 'linepersonal' AND campaign IS NOT NULL)
SELECT {_history_select(channel=2, detail=4, campaign="m.campaign_id")}, CAST(sum(revenue) AS BIGINT) AS revenue
FROM t JOIN campaign_mapping m ON m.channel = 2 AND m.detail = 4 AND m.parameter = t.s3
WHERE length(campaign) <= 12 GROUP BY ALL
UNION ALL
SELECT {_history_select(channel=2, detail=4, campaign=_int("s3"), offer=_int("c2"))},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM t WHERE length(campaign) > 12 GROUP BY ALL
"""

VISITS_MAIL_NEW_ARRIVAL_SQL = f"""
WITH vs AS ({VISIT_SESSIONS_SQL}),
t AS (SELECT *, substr({_tok('campaign', 1)}, 13) AS tail FROM vs
      WHERE medium = 'mailmag' AND source IN ('ni_m', 'ni_u_m'))
SELECT {_history_select(channel=1, detail=1, campaign="m.campaign_id", device=_MAIL_DEVICE,
                        email="CASE WHEN regexp_matches(tail, '^[0-9]+$') THEN TRY_CAST(tail AS BIGINT) END")},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM t JOIN campaign_mapping m ON m.parameter = t.source GROUP BY ALL
"""

VISITS_MAIL_PERSONAL_SQL = f"""
WITH vs AS ({VISIT_SESSIONS_SQL}),
t AS (SELECT *, {_tok('source', 3)} AS s3, {_tok('source', 4)} AS s4, {_tok('source', 5)} AS s5,
             {_tok('campaign', 2)} AS c2 FROM vs WHERE medium = 'mailpersonal')
SELECT {_history_select(channel=1, detail=4, campaign="m.campaign_id", device=_CODED("s5"))},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM t JOIN campaign_mapping m ON m.channel = 1 AND m.detail = 4 AND m.parameter = left(t.s3, 10)
GROUP BY ALL
UNION ALL
SELECT {_history_select(channel=1, detail=4, campaign=_int("s3"), device=_CODED("s4"), offer=_int("c2"))},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM t WHERE {_int("s3")} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.channel = 1 AND m.detail = 4 AND m.parameter = t.s3)
GROUP BY ALL
"""

_PUSH_RE = "PUSH_([MSNP])([0-9]{3})_([^_]+)_([0-9]{8})"

VISITS_PUSH_WEBVIEW_SQL = f"""
WITH vs AS ({VISIT_SESSIONS_SQL}),
t AS (SELECT *, regexp_extract(campaign, '{_PUSH_RE}', 1) AS kind, regexp_extract(campaign, '{_PUSH_RE}', 2) AS num,
             regexp_extract(campaign, '{_PUSH_RE}', 3) AS sub, regexp_extract(campaign, '{_PUSH_RE}', 4) AS d8
      FROM vs WHERE source IN ('ios', 'android') AND regexp_matches(campaign, '{_PUSH_RE}')),
k AS (SELECT *, CAST(try_strptime(d8, '%Y%m%d') AS DATE) AS sd,
             CASE source WHEN 'ios' THEN 1 ELSE 2 END AS os_code FROM t)
SELECT {_history_select(send_date="sd", channel=3, detail="m.detail", campaign="m.campaign_id", os="os_code",
                        visitor="CASE WHEN kind = 'M' THEN visitor_id END", converted="CAST(NULL AS VARCHAR)")},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM k LEFT JOIN campaign_mapping m ON m.channel = 3 AND m.parameter = kind || num || '_' || sub
WHERE kind <> 'P' GROUP BY ALL
UNION ALL
SELECT {_history_select(send_date="sd", channel=3, detail=4, campaign="CAST(num AS BIGINT)", os="os_code",
                        visitor="CAST(NULL AS VARCHAR)", converted="CAST(NULL AS VARCHAR)")},
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM k WHERE kind = 'P' GROUP BY ALL
"""

_APP_ROWS = """
SELECT DISTINCT visitor_id, make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS visit_time,
       CASE property WHEN 'ios' THEN 1 ELSE 2 END AS os_code, h.type AS hit_type,
       h.app.screen_name AS screen, h.event.category AS category, h.event.label AS label
FROM (SELECT *, unnest(hits) AS h FROM web_sessions
      WHERE property IN ('ios', 'android') AND shard_date BETWEEN DATE '2024-03-13' AND DATE '2024-03-14')
"""

_APP_PUSH_RE = "push_type=" + _PUSH_RE

VISITS_PUSH_APP_SQL = f"""
WITH a AS ({_APP_ROWS}),
t AS (SELECT *, regexp_extract(screen, '{_APP_PUSH_RE}', 1) AS kind, regexp_extract(screen, '{_APP_PUSH_RE}', 2) AS num,
             regexp_extract(screen, '{_APP_PUSH_RE}', 3) AS sub,
             CAST(try_strptime(regexp_extract(screen, '{_APP_PUSH_RE}', 4), '%Y%m%d') AS DATE) AS sd
      FROM a WHERE hit_type = 'APPVIEW' AND regexp_matches(screen, '{_APP_PUSH_RE}'))
SELECT DISTINCT {_history_select(send_date="sd", channel=3, detail="m.detail", campaign="m.campaign_id", os="os_code",
                                 converted="CAST(NULL AS VARCHAR)")}, CAST(0 AS BIGINT) AS revenue
FROM t JOIN campaign_mapping m ON m.channel = 3 AND m.parameter = kind || num || '_' || sub
 AND ((t.kind = 'S' AND m.detail = 2) OR (t.kind = 'N' AND m.detail = 1))
UNION ALL
SELECT DISTINCT {_history_select(send_date="sd", channel=3, detail=4, campaign="CAST(num AS BIGINT)", os="os_code",
                                 converted="CAST(NULL AS VARCHAR)")}, CAST(0 AS BIGINT) AS revenue
FROM t WHERE kind = 'P'
"""

VISITS_NOTICE_APP_SQL = f"""
WITH a AS ({_APP_ROWS})
SELECT DISTINCT {_history_select(send_date="NULL", channel=5, detail="m.detail", campaign="m.campaign_id",
                                 os="os_code", converted="CAST(NULL AS VARCHAR)")}, CAST(0 AS BIGINT) AS revenue
FROM a JOIN campaign_mapping m ON m.channel = 5 AND m.parameter = a.label
WHERE a.hit_type = 'EVENT' AND a.category = 'notice'
"""

VISITS_NOTICE_WEB_SQL = f"""
WITH r AS (
  SELECT DISTINCT * EXCLUDE (shard_date) FROM web_sessions
  WHERE property IN ('web_main', 'web_other') AND shard_date BETWEEN DATE '2024-03-13' AND DATE '2024-03-14'
), lab AS (
  SELECT DISTINCT visitor_id, visit_id, make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS visit_time,
         traffic.source AS source, traffic.medium AS medium, traffic.campaign AS campaign,
         split_part(h.event.label, '!', 1) AS label
  FROM (SELECT *, unnest(hits) AS h FROM r)
  WHERE h.type = 'EVENT' AND h.event.category = 'notice' AND h.event.label IS NOT NULL
    AND NOT contains(h.event.label, '/')
), vs AS ({VISIT_SESSIONS_SQL})
SELECT {_history_select(send_date="NULL", channel=4, detail="m.detail", campaign="m.campaign_id",
                        visitor="vs.visitor_id", converted="vs.converted_visitor_id")
          .replace("visit_time,", "vs.visit_time,")},
       CAST(sum(vs.revenue) AS BIGINT) AS revenue
FROM vs JOIN lab ON vs.visitor_id = lab.visitor_id AND vs.visit_id = lab.visit_id
 AND vs.visit_time = lab.visit_time AND vs.source IS NOT DISTINCT FROM lab.source
 AND vs.medium IS NOT DISTINCT FROM lab.medium AND vs.campaign IS NOT DISTINCT FROM lab.campaign
JOIN campaign_mapping m ON m.channel = 4 AND m.parameter = lab.label
GROUP BY ALL
"""

VISIT_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (
        VISITS_LINE_MASS_SQL, VISITS_LINE_PERSONAL_SQL, VISITS_LINE_TIMELINE_SQL, VISITS_LINE_RICH_MENU_SQL,
        VISITS_MAIL_MASS_SQL, VISITS_MAIL_NEW_ARRIVAL_SQL, VISITS_MAIL_PERSONAL_SQL,
        VISITS_MAIL_TRANSACTIONAL_SQL, VISITS_PUSH_WEBVIEW_SQL, VISITS_PUSH_APP_SQL, VISITS_NOTICE_WEB_SQL,
        VISITS_NOTICE_APP_SQL))

# Tags of all shard days that no mail, LINE or push rule maps to a campaign.
UNMAPPED_CAMPAIGN_TAGS_SQL = f"""
WITH vs AS ({VISIT_SESSIONS_SQL.replace("DATE '2024-03-13'", "DATE '2000-01-01'").replace("DATE '2024-03-14'", "DATE '2100-01-01'")}),
t AS (
  SELECT *, list_filter(string_split(source, '_'), lambda x: x <> '')[3] AS tok3,
         CASE WHEN source IN ('ios', 'android') THEN regexp_extract(campaign, 'PUSH_([MSNP][0-9]{{3}}_[^_]+)_[0-9]{{8}}', 1) END AS k
  FROM vs WHERE medium IN ('email', 'mailmag', 'mailpersonal', 'line', 'linepersonal', 'push')
), u AS (
  SELECT *, nullif(k, '') AS push_key,
    EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.parameter = source
            AND (m.channel = 2 AND m.detail IN (2, 5, 6) OR m.channel = 1 AND m.detail IN (2, 3)
                 OR medium = 'mailmag' AND source IN ('ni_m', 'ni_u_m'))) AS by_source,
    EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.channel = 2 AND m.detail = 4 AND m.parameter = tok3) AS by_line,
    EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.channel = 1 AND m.detail = 4 AND m.parameter = left(tok3, 10)) AS by_mail,
    EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.channel = 1 AND m.detail = 4 AND m.parameter = tok3) AS known_mail,
    EXISTS (SELECT 1 FROM campaign_mapping m WHERE m.channel = 3 AND m.parameter = k) AS by_push,
    regexp_full_match(tok3, '-?[0-9]+') AS numeric
  FROM t
)
SELECT medium, source, push_key, count(*) AS visits, count(DISTINCT visitor_id) AS visitors, CAST(sum(revenue) AS BIGINT) AS revenue,
       min(visit_time) AS first_visit, max(visit_time) AS last_visit
FROM u
WHERE NOT coalesce(by_source OR by_push OR k LIKE 'P%', false)
  AND NOT coalesce(medium = 'linepersonal' AND (length(campaign) <= 12 AND by_line OR length(campaign) > 12 AND numeric), false)
  AND NOT coalesce(medium = 'mailpersonal' AND (by_mail OR numeric AND NOT known_mail), false)
GROUP BY ALL
"""
