"""Views of members over all channels: credit for orders, and how often members are contacted."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import ATTRIBUTION_WINDOW_DAYS, GUEST_MEMBER_ID
from tagtrail.functions.time import ntz_literal
from tagtrail.operators.attribution import latest_at
from tagtrail.plans.extracts import STITCH_IDENTITIES_SQL
from tagtrail.plans.items import MAIN_MALL
from tagtrail.plans.visits import LINE, MAIL, VISIT_HISTORY_SQL

CAMPAIGN = ["channel", "detail", "campaign_id"]


def order_amounts(orders: DataFrame, lines: DataFrame, since: date) -> DataFrame:
    """``order_id, member_id, ordered_at, amount`` of members' original main-mall orders
    from ``since`` on; tax is included and rounded for each unit. An order without an
    uncancelled line has no amount and is left out."""
    own = orders.where((F.col("mall_id") == MAIN_MALL) & (F.col("order_id") == F.col("original_order_id"))
                       & (F.col("member_id") != GUEST_MEMBER_ID) & (F.col("ordered_at") >= ntz_literal(since)))
    amount = F.round(F.col("price") * (F.lit(1) + F.col("tax_rate")), 0) * F.col("quantity")
    return (lines.where(F.col("cancel_flag") == 0).select("order_id", "price", "quantity")
            .join(own.select("order_id", "member_id", "ordered_at", "tax_rate"), "order_id")
            .groupBy("order_id", "member_id", "ordered_at").agg(F.sum(amount).cast("bigint").alias("amount")))


def member_visits(visits: DataFrame, identities: DataFrame, member_emails: DataFrame, offers: DataFrame) -> DataFrame:
    """``member_id, visit_time`` and the campaign of visits whose member is known.

    The mail's address tells the member, or else the offer, or else the member that
    the visitor was last linked to at that time.
    """
    rows = (visits.where(F.col("campaign_id").isNotNull()).select("visitor_id", "email_id", "offer_id", "visit_time", *CAMPAIGN)
            .join(member_emails.select("email_id", F.col("member_id").alias("_by_email")), "email_id", "left")
            .join(offers.select("offer_id", F.col("member_id").alias("_by_offer")), "offer_id", "left")
            .select("visitor_id", "visit_time", *CAMPAIGN, F.coalesce("_by_email", "_by_offer").alias("member_id")))
    linked = latest_at(rows.where("member_id is null").drop("member_id"), identities, "visitor_id", "visit_time", "accessed_at",
                       ["member_id"], -F.col("member_id"))
    return (rows.where("member_id is not null").unionByName(linked).where("member_id is not null")
            .select("member_id", "visit_time", *CAMPAIGN))


def cross_channel_order_credit(orders: DataFrame, visits: DataFrame, days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Orders, members and revenue per channel, detail and campaign, each order counted once.

    An order is credited to its member's last visit of any channel in the ``days``
    before it; visits at the same time rank by the lowest codes. Orders without such a
    visit form one row without a campaign.
    """
    touched = latest_at(orders, visits, "member_id", "ordered_at", "visit_time", ["visit_time", *CAMPAIGN], F.struct(*CAMPAIGN))
    in_time = F.col("visit_time") >= F.col("ordered_at") - F.lit(timedelta(days=days))
    return (touched.select("member_id", "amount", *[F.when(in_time, F.col(c)).alias(c) for c in CAMPAIGN])
            .groupBy(*CAMPAIGN)
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("member_id").alias("members"), F.sum("amount").alias("revenue")))


def member_contact_load(mail_sends: DataFrame, mail_recipients: DataFrame, member_emails: DataFrame, offers: DataFrame,
                        push_log: DataFrame, notice_log: DataFrame) -> DataFrame:
    """Messages per member and week (named by its Monday) over all channels.

    A mail article counts once for a member, whichever logs and addresses it is in, and a
    push once per send time, so neither resends nor second devices add to the load.
    """
    delivered = offers.where(F.col("status") == "0")

    def contacts(rows: DataFrame, kind: str, message: str | None) -> DataFrame:
        """One row per member, week and message; without ``message`` every row is one."""
        day = F.to_date("sent_at")
        keyed = rows.where(F.col("member_id").isNotNull()).select(
            "member_id", F.date_sub(day, F.weekday(day)).alias("week"), *([F.col(message).alias("_message")] if message else []))
        if message:
            keyed = keyed.where(F.col("_message").isNotNull()).distinct()
        return keyed.groupBy("member_id", "week").agg(F.count(F.lit(1)).alias(kind))

    mails = (mail_recipients.select("article_id", "email_id").join(mail_sends.select("article_id", "sent_at"), "article_id")
             .join(member_emails.select("email_id", "member_id"), "email_id").select("member_id", "sent_at", "article_id")
             .unionByName(delivered.where(F.col("channel") == MAIL).select("member_id", "sent_at", "article_id")))
    parts = [contacts(mails, "mails", "article_id"),
             contacts(delivered.where(F.col("channel") == LINE), "line_messages", None),
             contacts(push_log, "pushes", "sent_at"),
             contacts(notice_log.where(F.col("kind") == "member"), "notices", None)]
    kinds = ["mails", "line_messages", "pushes", "notices"]
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    summed = both.groupBy("member_id", "week").agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds])
    return summed.withColumn("total", sum((F.col(k) for k in kinds[1:]), F.col(kinds[0])))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL_VISITS = VISIT_HISTORY_SQL.replace("DATE '2024-03-13'", "DATE '2000-01-01'").replace("DATE '2024-03-14'", "DATE '2100-01-01'")

# Members' orders from 2024-01-09 on by their last campaign visit.
CROSS_CHANNEL_ORDER_CREDIT_SQL = f"""
WITH o AS (
  SELECT o.order_id, o.member_id, o.ordered_at, CAST(sum(round(l.price * (1 + o.tax_rate), 0) * l.quantity) AS BIGINT) AS amount
  FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id AND l.cancel_flag = 0
  WHERE o.mall_id = 1 AND o.order_id = o.original_order_id AND o.member_id <> 1000000 AND o.ordered_at >= TIMESTAMP '2024-01-09'
  GROUP BY ALL
), ids AS ({STITCH_IDENTITIES_SQL}),
known AS (SELECT visitor_id, accessed_at, max(member_id) AS member_id FROM ids GROUP BY ALL),
v AS (SELECT * FROM ({_ALL_VISITS}) WHERE campaign_id IS NOT NULL),
m AS (
  SELECT coalesce(e.member_id, f.member_id, k.member_id) AS member_id, v.visit_time, v.channel, v.detail, v.campaign_id
  FROM v LEFT JOIN member_emails e ON e.email_id = v.email_id LEFT JOIN offer_log f ON f.offer_id = v.offer_id
  ASOF LEFT JOIN known k ON k.visitor_id = v.visitor_id AND v.visit_time >= k.accessed_at
), best AS (
  SELECT o.order_id, min(struct_pack(t := -epoch_us(m.visit_time), a := m.channel, b := m.detail, c := m.campaign_id)) AS x
  FROM o JOIN m ON m.member_id = o.member_id AND m.visit_time <= o.ordered_at AND m.visit_time >= o.ordered_at - INTERVAL 8 DAY
  GROUP BY ALL
)
SELECT CAST(x.a AS TINYINT) AS channel, CAST(x.b AS TINYINT) AS detail, x.c AS campaign_id, count(*) AS orders,
       count(DISTINCT member_id) AS members, CAST(sum(amount) AS BIGINT) AS revenue
FROM o LEFT JOIN best USING (order_id) GROUP BY ALL
"""

# Messages per member and week.
MEMBER_CONTACT_LOAD_SQL = """
WITH mails AS (
  SELECT DISTINCT e.member_id, CAST(date_trunc('week', s.sent_at) AS DATE) AS week, s.article_id
  FROM mail_recipients r JOIN mail_sends s USING (article_id) JOIN member_emails e USING (email_id)
  UNION
  SELECT member_id, CAST(date_trunc('week', sent_at) AS DATE), article_id FROM offer_log
  WHERE channel = 1 AND status = '0' AND article_id IS NOT NULL
), x AS (
  SELECT member_id, week, 1 AS m, 0 AS l, 0 AS p, 0 AS n FROM mails
  UNION ALL SELECT member_id, CAST(date_trunc('week', sent_at) AS DATE), 0, 1, 0, 0 FROM offer_log WHERE channel = 2 AND status = '0'
  UNION ALL SELECT member_id, CAST(date_trunc('week', sent_at) AS DATE), 0, 0, 1, 0 FROM (SELECT DISTINCT member_id, sent_at FROM push_log)
  UNION ALL SELECT member_id, CAST(date_trunc('week', sent_at) AS DATE), 0, 0, 0, 1 FROM notice_log WHERE kind = 'member'
)
SELECT member_id, week, CAST(sum(m) AS BIGINT) AS mails, CAST(sum(l) AS BIGINT) AS line_messages, CAST(sum(p) AS BIGINT) AS pushes,
       CAST(sum(n) AS BIGINT) AS notices, CAST(sum(m + l + p + n) AS BIGINT) AS total
FROM x WHERE member_id IS NOT NULL GROUP BY ALL
"""
