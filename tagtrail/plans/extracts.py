"""Identity, experiment, device and monitoring extracts of the session log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.config import (APP_PROPERTIES, ERROR_EVENT_NAME, ERROR_EVENT_PREFIX, EXEMPT_DB_USERS,
                             SUPPORTED_ANDROID_MODEL_PREFIXES, SUPPORTED_IOS_MODEL, WEB_PROPERTIES)
from tagtrail.functions.pages import member_id_of
from tagtrail.functions.tags import mail_device, new_arrival_email_id
from tagtrail.functions.time import local_from_epoch, utc_from_epoch
from tagtrail.operators.lookup import bounded_broadcast
from tagtrail.operators.windows import keep_changes, latest_per_key
from tagtrail.plans.visits import NEW_ARRIVAL_SOURCES, visit_sessions
from tagtrail.sources.sessions import scan_sessions

TOKYO_OFFSET_SECONDS = 9 * 3600


def session_hits_flat(sessions: DataFrame) -> DataFrame:
    """One row per hit of every session row, with the session's key fields and Tokyo visit time."""
    hits = sessions.select("property", "shard_date", "visitor_id", "visit_id",
                           local_from_epoch("start_epoch").alias("visit_time"),
                           F.explode("hits").alias("h"))
    return hits.select("property", "shard_date", "visitor_id", "visit_id", "visit_time",
                       F.col("h.hit_number").alias("hit_number"), F.col("h.type").alias("hit_type"),
                       F.col("h.is_entrance").alias("is_entrance"), F.col("h.page.path").alias("path"),
                       F.col("h.app.screen_name").alias("screen_name"),
                       F.col("h.event.category").alias("event_category"),
                       F.col("h.event.label").alias("event_label"))


def app_uid(dims: str = "custom_dimensions") -> Column:
    """Value of the first session custom dimension with index 2 (the app uid)."""
    return F.try_element_at(F.filter(dims, lambda d: d["index"] == 2), F.lit(1))["value"]


def hit_member_ids(hits: str = "hits") -> Column:
    """Distinct member ids from 'mid' custom variables on any hit of the row."""
    values = F.flatten(F.transform(hits, lambda h: F.coalesce(
        F.transform(F.filter(h["custom_variables"], lambda v: v["name"] == "mid"), lambda v: v["value"]),
        F.array().cast("array<string>"))))
    return F.array_distinct(F.filter(F.transform(values, member_id_of), lambda m: m.isNotNull()))


def stitch_identities(sessions: DataFrame, mapping: DataFrame, member_emails: DataFrame) -> DataFrame:
    """Visitor-to-member timeline: first link and each change of member per visitor.

    Links come from mail tags (email id decoded from new-arrival or mass mail
    campaigns, then the address's member) and from logged-in member
    variables. No transitive merging across visitors.
    """
    web = scan_sessions(sessions, WEB_PROPERTIES)
    source, medium, campaign = F.col("traffic.source"), F.col("traffic.medium"), F.col("traffic.campaign")
    rows = web.select("visitor_id", local_from_epoch("start_epoch").alias("accessed_at"),
                      source.alias("source"), medium.alias("medium"), campaign.alias("campaign"), "hits")
    mass_sources = mapping.where((F.col("channel") == 1) & (F.col("detail") == 2)).select(
        F.col("parameter").alias("source"))
    any_sources = mapping.select(F.col("parameter").alias("source"))
    c = F.col("campaign")
    na = (rows.where((F.col("medium") == "mailmag") & F.col("source").isin(*NEW_ARRIVAL_SOURCES)
                     & (F.length(c) >= 19))
          .join(bounded_broadcast(any_sources.distinct()), "source", "left_semi")
          .select("visitor_id", "accessed_at", new_arrival_email_id(c).alias("email_id")))
    last8 = F.substring(c, -8, 8)
    mass_email = F.when((mail_device(c) == 2) & (F.length(c) >= 13) & last8.rlike("^[0-9]{8}$"),
                        last8.cast("bigint"))
    mass = (rows.where(F.length(c) >= 16)
            .join(bounded_broadcast(mass_sources.distinct()), "source", "left_semi")
            .select("visitor_id", "accessed_at", mass_email.alias("email_id")))
    emails = member_emails.where(F.col("member_id").isNotNull()).select("email_id", "member_id")
    by_mail = (na.unionByName(mass).where(F.col("email_id").isNotNull())
               .join(emails, "email_id").select("visitor_id", "member_id", "accessed_at"))
    by_login = rows.select("visitor_id", "accessed_at", F.explode(hit_member_ids()).alias("member_id"))
    links = by_mail.unionByName(by_login.select("visitor_id", "member_id", "accessed_at")).distinct()
    return keep_changes(links, "visitor_id", ["accessed_at", "member_id"], "member_id").select(
        "visitor_id", "member_id", "accessed_at")


def ab_test_visits(sessions: DataFrame, mapping: DataFrame, day: date) -> DataFrame:
    """PC new-arrival visits of shard ``day`` made on their send day: revenue
    per send day, email id and topics-link flag (campaign ending '_PC_03')."""
    rows = visit_sessions(sessions, day, day)
    c = F.col("campaign")
    known = bounded_broadcast(mapping.select(F.col("parameter").alias("source")).distinct())
    picked = (rows.where((F.col("medium") == "mailmag") & F.col("source").isin(*NEW_ARRIVAL_SOURCES))
              .join(known, "source", "left_semi")
              .select("send_date", "visit_time", "revenue", new_arrival_email_id(c).alias("email_id"),
                      mail_device(c).alias("device"),
                      F.when(c.endswith("_PC_03"), 1).otherwise(0).cast("tinyint").alias("topics_flag"))
              .where((F.col("device") == 2) & F.col("email_id").isNotNull()
                     & (F.to_date("visit_time") == F.col("send_date"))))
    return (picked.groupBy("send_date", "email_id", "topics_flag")
            .agg(F.sum("revenue").cast("bigint").alias("revenue")))


def app_error_events(sessions: DataFrame, start: date, end: date) -> DataFrame:
    """Distinct app measurement-error events of shards ``start..end`` with uid,
    app version and device; rows missing a required field are rejected."""
    app = scan_sessions(sessions, APP_PROPERTIES, start, end)
    is_error = lambda h: (h["type"] == "EVENT") & (
        h["event"]["category"].startswith(ERROR_EVENT_PREFIX) | (h["event"]["category"] == ERROR_EVENT_NAME))
    ev = app.select(utc_from_epoch("start_epoch").alias("started_at"), "visitor_id",
                    app_uid().alias("uid"), F.col("visit_id").cast("string").alias("visit_id"),
                    "device", F.explode(F.filter("hits", is_error)).alias("h"))
    out = ev.select("started_at", "visitor_id", "uid", "visit_id",
                    F.col("h.event.category").alias("category"),
                    F.col("h.app.app_version").alias("app_version"),
                    F.col("device.marketing_name").alias("marketing_name"),
                    F.col("device.info").alias("device_info"), F.col("device.model").alias("model"),
                    F.col("device.os").alias("os"), F.col("device.os_version").alias("os_version"))
    required = ["started_at", "visitor_id", "uid", "visit_id"]
    return out.dropna(subset=required).distinct()


def is_unsupported(os_name: Column, model: Column) -> Column:
    """Android outside the supported model families, or iOS other than iPhone."""
    supported_android = F.lit(False)
    for p in SUPPORTED_ANDROID_MODEL_PREFIXES:
        supported_android = supported_android | F.coalesce(model.startswith(p), F.lit(False))
    return (((os_name == "Android") & ~supported_android)
            | ((os_name == "iOS") & ~model.eqNullSafe(SUPPORTED_IOS_MODEL)))


def _newest_device():
    return [F.col("start_epoch").desc(), F.col("visit_id").desc(), F.col("model").asc_nulls_last()]


def unsupported_app_devices(sessions: DataFrame) -> DataFrame:
    """Each app uid's newest session on an unsupported device (filter, then latest)."""
    app = scan_sessions(sessions, APP_PROPERTIES)
    rows = (app.select(app_uid().alias("uid"), "start_epoch", "visit_id",
                       F.col("device.info").alias("device_info"), F.col("device.model").alias("model"),
                       F.col("device.os").alias("os"))
            .where(F.col("uid").isNotNull() & F.coalesce(is_unsupported(F.col("os"), F.col("model")), F.lit(False))))
    newest = latest_per_key(rows, ["uid"], _newest_device())
    return newest.select("uid", local_from_epoch("start_epoch").alias("started_at"), "device_info",
                         "model", "os")


def _tokyo_epoch(day: date) -> int:
    """Epoch seconds of Tokyo midnight starting ``day``."""
    return int((datetime(day.year, day.month, day.day) - datetime(1970, 1, 1)).total_seconds()) - TOKYO_OFFSET_SECONDS


def unsupported_web_members(sessions: DataFrame, since: date, until: date) -> DataFrame:
    """Members whose newest mobile web session with a Tokyo start day in
    ``[since, until)`` is on an unsupported device (latest, then filter).

    The period filter is a range on ``start_epoch``, pushed into the scan.
    """
    web = scan_sessions(sessions, WEB_PROPERTIES).where(
        (F.col("start_epoch") >= _tokyo_epoch(since)) & (F.col("start_epoch") < _tokyo_epoch(until))
        & F.col("device.os").isin("iOS", "Android"))
    rows = web.select("start_epoch", "visit_id", F.col("device.os").alias("os"),
                      F.col("device.model").alias("model"),
                      F.explode(hit_member_ids()).alias("member_id"))
    newest = latest_per_key(rows, ["member_id"], _newest_device())
    return (newest.where(F.coalesce(is_unsupported(F.col("os"), F.col("model")), F.lit(False)))
            .select("member_id", local_from_epoch("start_epoch").alias("started_at"), "os", "model"))


def two_months_before(day: date) -> date:
    m = day.year * 12 + day.month - 1 - 2
    return date(m // 12, m % 12 + 1, 1)


def clean_sql_text(text: Column, length: int = 200) -> Column:
    """Query text cut to ``length`` characters with tabs, line breaks and quotes blanked."""
    return F.translate(F.substring(text, 1, length), "\t\r\n'\"", "     ")


def running_in(db_log: DataFrame, as_of: datetime | None) -> tuple[DataFrame, DataFrame]:
    """Queries and sessions of the database's log that had begun and not ended at ``as_of``.

    A query has the user of its session, if that is in the log.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    sessions = db_log.where(F.col("kind") == "session")
    alive = lambda df: df.where((F.col("started_at") <= now) & F.coalesce(F.col("ended_at") > now, F.lit(True)))
    users = sessions.select(F.col("entry_id").alias("session_id"), "user_name")
    queries = (alive(db_log.where(F.col("kind") == "query")).select("session_id", "submitted_at", "started_at", F.col("sql_text").alias("text"))
               .join(users, "session_id", "left"))
    return queries, alive(sessions).select(F.col("entry_id").alias("session_id"), "user_name", F.col("started_at").alias("connected_at"),
                                           "status", F.col("sql_text").alias("text"))


def long_running_report(queries: DataFrame, db_sessions: DataFrame, as_of: datetime | None,
                        exempt: str = EXEMPT_DB_USERS, query_seconds: int = 900,
                        session_minutes: int = 60) -> DataFrame:
    """Queries running longer than ``query_seconds`` and active sessions open
    at least ``session_minutes`` as of ``as_of``, without users whose whole name matches ``exempt``.

    ``queries``: (session_id, user_name, submitted_at, started_at, text);
    a query not yet started has duration 0. ``db_sessions``: (session_id,
    user_name, connected_at, status, text). Report only; nothing is stopped.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    watched = ~F.coalesce(F.col("user_name").rlike(f"^(?:{exempt})$"), F.lit(False))

    def report(rows: DataFrame, kind: str, since: str) -> DataFrame:
        seconds = F.coalesce(F.timestamp_diff("SECOND", F.col(since), now), F.lit(0))
        return rows.where(watched).select(F.lit(kind).alias("kind"), "session_id", "user_name", F.col(since).alias("since"),
                                          seconds.alias("seconds"), clean_sql_text(F.col("text")).alias("text"))

    return (report(queries, "query", "started_at").where(F.col("seconds") > query_seconds)
            .unionByName(report(db_sessions.where(F.col("status") == "active"), "session", "connected_at")
                         .where(F.col("seconds") >= session_minutes * 60)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TOKYO = "make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR"
_UID = "list_filter(custom_dimensions, lambda d: d.index = 2)[1].value"
_UNSUPPORTED = ("((os = 'Android' AND NOT (coalesce(starts_with(model, 'SO-'), false) OR "
                "coalesce(starts_with(model, 'SC-'), false) OR coalesce(starts_with(model, 'SH-'), false)))"
                " OR (os = 'iOS' AND model IS DISTINCT FROM 'iPhone'))")

SESSION_HITS_FLAT_SQL = f"""
SELECT property, shard_date, visitor_id, visit_id, {_TOKYO} AS visit_time, h.hit_number AS hit_number,
       h.type AS hit_type, h.is_entrance AS is_entrance, h.page.path AS path, h.app.screen_name AS screen_name,
       h.event.category AS event_category, h.event.label AS event_label
FROM (SELECT *, unnest(hits) AS h FROM web_sessions)
"""

STITCH_IDENTITIES_SQL = f"""
WITH r AS (
  SELECT visitor_id, {_TOKYO} AS accessed_at, traffic.source AS src, traffic.medium AS med,
         traffic.campaign AS c, hits FROM web_sessions WHERE property IN ('web_main', 'web_other')
), na AS (
  SELECT visitor_id, accessed_at, substr(list_filter(string_split(c, '_'), lambda t: t <> '')[1], 13) AS tail
  FROM r WHERE med = 'mailmag' AND src IN ('ni_m', 'ni_u_m') AND length(c) >= 19
    AND src IN (SELECT parameter FROM campaign_mapping)
), mass AS (
  SELECT visitor_id, accessed_at, c FROM r WHERE length(c) >= 16
    AND src IN (SELECT parameter FROM campaign_mapping WHERE channel = 1 AND detail = 2)
    AND left(upper(list_filter(string_split(c, '_'), lambda t: t <> '')[2]), 2) = 'PC'
    AND regexp_matches(right(c, 8), '^[0-9]{{8}}$')
), ids AS (
  SELECT visitor_id, accessed_at, TRY_CAST(tail AS BIGINT) AS email_id FROM na WHERE regexp_matches(tail, '^[0-9]+$')
  UNION ALL SELECT visitor_id, accessed_at, CAST(right(c, 8) AS BIGINT) FROM mass
), by_mail AS (
  SELECT i.visitor_id, e.member_id, i.accessed_at FROM ids i JOIN member_emails e USING (email_id)
  WHERE e.member_id IS NOT NULL
), by_login AS (
  SELECT visitor_id, TRY_CAST(v.value AS BIGINT) AS member_id, accessed_at
  FROM (SELECT visitor_id, accessed_at, unnest(h.custom_variables) AS v
        FROM (SELECT visitor_id, accessed_at, unnest(hits) AS h FROM r))
  WHERE v.name = 'mid' AND regexp_matches(v.value, '^[0-9]+$')
), links AS (
  SELECT DISTINCT * FROM (SELECT * FROM by_mail UNION ALL SELECT * FROM by_login) WHERE member_id IS NOT NULL
), o AS (
  SELECT *, lag(member_id) OVER (PARTITION BY visitor_id ORDER BY accessed_at, member_id) AS prev FROM links
)
SELECT visitor_id, member_id, accessed_at FROM o WHERE prev IS NULL OR prev <> member_id
"""

APP_ERROR_EVENTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT make_timestamp(start_epoch * 1000000) AS started_at, visitor_id, {_UID} AS uid,
         CAST(visit_id AS VARCHAR) AS visit_id, h.event.category AS category, h.app.app_version AS app_version,
         device.marketing_name AS marketing_name, device.info AS device_info, device.model AS model,
         device.os AS os, device.os_version AS os_version
  FROM (SELECT *, unnest(hits) AS h FROM web_sessions
        WHERE property IN ('ios', 'android') AND shard_date BETWEEN DATE '2024-03-13' AND DATE '2024-03-14')
  WHERE h.type = 'EVENT' AND (starts_with(h.event.category, 'scan_error') OR h.event.category = 'measurement_error'))
WHERE started_at IS NOT NULL AND visitor_id IS NOT NULL AND uid IS NOT NULL AND visit_id IS NOT NULL
"""

UNSUPPORTED_APP_DEVICES_SQL = f"""
WITH r AS (
  SELECT {_UID} AS uid, start_epoch, visit_id, device.info AS device_info, device.model AS model, device.os AS os
  FROM web_sessions WHERE property IN ('ios', 'android')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY start_epoch DESC, visit_id DESC, model ASC NULLS LAST) AS rn
  FROM r WHERE uid IS NOT NULL AND {_UNSUPPORTED}
)
SELECT uid, {_TOKYO} AS started_at, device_info, model, os FROM n WHERE rn = 1
"""

UNSUPPORTED_WEB_MEMBERS_SQL = f"""
WITH r AS (
  SELECT start_epoch, visit_id, device.os AS os, device.model AS model, hits FROM web_sessions
  WHERE property IN ('web_main', 'web_other') AND device.os IN ('iOS', 'Android')
    AND CAST({_TOKYO} AS DATE) >= DATE '2024-02-01' AND CAST({_TOKYO} AS DATE) < DATE '2024-04-01'
), m AS (
  SELECT DISTINCT start_epoch, visit_id, os, model, TRY_CAST(v.value AS BIGINT) AS member_id
  FROM (SELECT *, unnest(h.custom_variables) AS v FROM (SELECT *, unnest(hits) AS h FROM r))
  WHERE v.name = 'mid' AND regexp_matches(v.value, '^[0-9]+$')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY start_epoch DESC, visit_id DESC, model ASC NULLS LAST)
           AS rn
  FROM m WHERE member_id IS NOT NULL
)
SELECT member_id, {_TOKYO} AS started_at, os, model FROM n WHERE rn = 1 AND {_UNSUPPORTED}
"""


def _ab_test_sql() -> str:
    from tagtrail.plans.visits import VISIT_SESSIONS_SQL
    one_day = VISIT_SESSIONS_SQL.replace("DATE '2024-03-13'", "DATE '2024-03-14'")
    return f"""
WITH vs AS ({one_day}),
t AS (
  SELECT *, list_filter(string_split(campaign, '_'), lambda t: t <> '') AS toks FROM vs
  WHERE medium = 'mailmag' AND source IN ('ni_m', 'ni_u_m') AND source IN (SELECT parameter FROM campaign_mapping)
), e AS (
  SELECT send_date, revenue, visit_time, campaign, substr(toks[1], 13) AS tail,
         CASE left(upper(toks[2]), 2) WHEN 'PC' THEN 2 WHEN 'MO' THEN 1 ELSE 99 END AS device FROM t
)
SELECT send_date, TRY_CAST(tail AS BIGINT) AS email_id,
       CAST(CASE WHEN ends_with(campaign, '_PC_03') THEN 1 ELSE 0 END AS TINYINT) AS topics_flag,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM e WHERE device = 2 AND regexp_matches(tail, '^[0-9]+$') AND CAST(visit_time AS DATE) = send_date
GROUP BY ALL
"""


AB_TEST_VISITS_SQL = _ab_test_sql()
