"""Item-level attribution inputs and results for new-arrival and personalised sends.

* ``purchases_by_goods`` and ``favorites_by_goods`` turn orders and
  favourites into outcomes keyed by member and goods;
* ``personal_deliveries`` unifies personalised mail and LINE sends;
* the item attributions credit outcomes to the last touch within a day,
  per attribution partition (see :mod:`tagtrail.operators.attribution`);
* ``personal_daily`` and ``personal_hourly`` are the personalised marts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.time import ntz_literal
from tagtrail.operators.attribution import attribute_last_touch
from tagtrail.operators.lookup import bounded_broadcast, lookup_campaign
from tagtrail.operators.rates import count_if
from tagtrail.operators.windows import densify_hours, latest_per_key
from tagtrail.plans.common import day_between
from tagtrail.plans.mail import legacy_mails
from tagtrail.plans.visits import PERSONAL

MAIN_MALL = 1


def sku_goods(catalog: DataFrame) -> DataFrame:
    """SKU to goods, a dimension of at most a few tens of thousands of rows."""
    return bounded_broadcast(catalog.select("sku_id", "goods_id"))


def purchases_by_goods(orders: DataFrame, lines: DataFrame, catalog: DataFrame,
                       since: date | None = None) -> DataFrame:
    """Uncancelled main-mall spend per order time, member and goods.

    A line's amount is ``round_half_up(price * (1 + tax_rate)) * quantity``,
    in decimals. The guest member id is a member like any other; the grouping
    key includes order time and goods, so guest orders spread over tasks.
    """
    o = orders.where(F.col("mall_id") == MAIN_MALL)
    if since is not None:
        o = o.where(F.col("ordered_at") >= ntz_literal(since))
    o = o.select("order_id", "member_id", "ordered_at", "tax_rate")
    ln = lines.where(F.col("cancel_flag") == 0).select("order_id", "sku_id", "price", "quantity")
    joined = ln.join(o, "order_id").join(sku_goods(catalog), "sku_id")
    unit = F.round(F.col("price") * (F.lit(1) + F.col("tax_rate")), 0)
    return (joined.groupBy("ordered_at", "member_id", "goods_id")
            .agg(F.sum(unit * F.col("quantity")).cast("bigint").alias("amount")))


def favorites_by_goods(favorites: DataFrame, catalog: DataFrame, since: date | None = None) -> DataFrame:
    """Favourites merged by id (archived copy wins over the live one), reduced
    to distinct (member, goods, added, deleted)."""
    merged = latest_per_key(favorites, ["favorite_id"],
                            [F.col("archived").desc(), F.col("deleted_at").desc_nulls_last()])
    if since is not None:
        merged = merged.where(F.col("added_at") >= ntz_literal(since))
    return (merged.select("member_id", "sku_id", "added_at", "deleted_at")
            .join(sku_goods(catalog), "sku_id")
            .select("member_id", "goods_id", "added_at", "deleted_at").distinct())


def outcomes(orders: DataFrame, lines: DataFrame, catalog: DataFrame, favorites: DataFrame,
             since: date | None = None) -> DataFrame:
    """Purchases and favourites as one outcome table (kind, outcome_at, amount)."""
    p = purchases_by_goods(orders, lines, catalog, since).select(
        "member_id", "goods_id", F.lit("purchase").alias("kind"),
        F.col("ordered_at").alias("outcome_at"), "amount",
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    f = favorites_by_goods(favorites, catalog, since).select(
        "member_id", "goods_id", F.lit("favorite").alias("kind"),
        F.col("added_at").alias("outcome_at"), F.lit(None).cast("bigint").alias("amount"),
        "deleted_at")
    return p.unionByName(f)


DELIVERY_TYPES = {"system": "tinyint", "offer_id": "bigint", "campaign_id": "bigint",
                  "member_id": "bigint", "email_id": "bigint", "channel": "tinyint", "device": "tinyint",
                  "sent_at": "timestamp_ntz", "opened_at": "timestamp_ntz",
                  "clicked_at": "timestamp_ntz", "converted_at": "timestamp_ntz"}


def personal_deliveries(offers: DataFrame, mail_sends: DataFrame, recipients: DataFrame,
                        member_emails: DataFrame, since: date, until: date) -> DataFrame:
    """Personalised sends of days ``[since, until)`` in one schema.

    System 1: delivered offers (mail and LINE) as logged. System 2: older
    personalised mails (type ``PA_M...``) matched to members through their
    default address.
    """
    s1 = (offers.where((F.col("status") == "0") & day_between(F.to_date("sent_at"), since, until))
          .select(F.lit(1).alias("system"), "offer_id", "campaign_id", "member_id", "email_id",
                  "channel", "device", "sent_at", "opened_at", "clicked_at", "converted_at"))
    heads = (mail_sends.where(F.col("type_name").startswith("PA_M")
                              & day_between(F.to_date("sent_at"), since, until))
             .select("article_id", "campaign_id", "mobile_flag", "sent_at"))
    defaults = member_emails.where(F.coalesce("is_default", F.lit(False))).select("email_id", "member_id")
    s2 = (recipients.join(bounded_broadcast(heads), "article_id").join(defaults, "email_id")
          .select(F.lit(2).alias("system"), F.lit(None).cast("bigint").alias("offer_id"),
                  "campaign_id", "member_id", "email_id", F.lit(1).alias("channel"),
                  F.when(F.col("mobile_flag") == 1, 1).otherwise(2).alias("device"),
                  "sent_at", "opened_at", F.lit(None).cast("timestamp_ntz").alias("clicked_at"),
                  F.lit(None).cast("timestamp_ntz").alias("converted_at")))
    cast = lambda df: df.select(*[F.col(c).cast(t).alias(c) for c, t in DELIVERY_TYPES.items()])
    return cast(s1).unionByName(cast(s2)).distinct()


def advertised_goods(offers: DataFrame, catalog: DataFrame, channel: int, since: date,
                     until: date, with_area: bool) -> DataFrame:
    """Delivered offers of one channel sent on ``[since, until)`` with each
    undeleted advertised goods (and page area), one row per offer, area and goods."""
    o = offers.where((F.col("status") == "0") & (F.col("channel") == channel)
                     & day_between(F.to_date("sent_at"), since, until))
    items = (o.select("offer_id", "campaign_id", "device", "member_id", "sent_at", "opened_at",
                      F.explode("contents").alias("c"))
             .where((F.col("c.contents_type") == "goods") & F.col("c.deleted_at").isNull())
             .select("*", F.col("c.area_type").alias("area_type"), F.col("c.sku_id").alias("sku_id"))
             .drop("c")
             .join(sku_goods(catalog), "sku_id"))
    cols = ["offer_id", "campaign_id", "device", "member_id", "goods_id", "sent_at", "opened_at"]
    if with_area:
        cols.insert(3, "area_type")
    return items.select(*cols).distinct()


def personal_mail_item_attribution(offers: DataFrame, catalog: DataFrame, orders: DataFrame,
                                   lines: DataFrame, favorites: DataFrame, since: date,
                                   until: date, days_after: int = 8, shown: DataFrame | None = None,
                                   known_outcomes: DataFrame | None = None) -> DataFrame:
    """Outcomes credited to the last open of an advertised goods within one day,
    per campaign, device, member, page area and goods.

    Unopened touches are dropped before ``lead``; the eight-day limit on the
    open is applied after it, so a late open still ends the previous touch.
    ``shown`` (of :func:`shown_goods`) and ``known_outcomes`` (of :func:`nearby_outcomes`)
    spare a run that has them the way over the tables.
    """
    advertised = (advertised_goods(offers, catalog, 1, since, until, with_area=True) if shown is None
                  else shown.where(F.col("channel") == 1).drop("channel"))
    touches = (advertised
               .where(F.col("opened_at").isNotNull())
               .withColumn("eligible", F.to_date("opened_at") < F.date_add(F.to_date("sent_at"), days_after)))
    credited = attribute_last_touch(
        touches, outcomes(orders, lines, catalog, favorites) if known_outcomes is None else known_outcomes,
        ["campaign_id", "device", "member_id", "area_type", "goods_id"], "opened_at", "offer_id",
        eligible_col="eligible")
    return credited.select("offer_id", "campaign_id", F.col("device").cast("tinyint"),
                           F.col("area_type").cast("int"), "member_id", "goods_id", "opened_at",
                           "kind", "outcome_at", F.col("amount").cast("bigint"))


def personal_line_item_attribution(offers: DataFrame, catalog: DataFrame, orders: DataFrame,
                                   lines: DataFrame, favorites: DataFrame, since: date,
                                   until: date, shown: DataFrame | None = None,
                                   known_outcomes: DataFrame | None = None) -> DataFrame:
    """Outcomes credited to the last LINE delivery of an advertised goods within
    one day, per campaign, device, member and goods (no page area).

    ``shown`` and ``known_outcomes`` as in :func:`personal_mail_item_attribution`."""
    touches = (advertised_goods(offers, catalog, 2, since, until, with_area=False) if shown is None
               else shown.where(F.col("channel") == 2).drop("channel", "area_type"))
    credited = attribute_last_touch(touches, outcomes(orders, lines, catalog, favorites) if known_outcomes is None else known_outcomes,
                                    ["campaign_id", "device", "member_id", "goods_id"], "sent_at", "offer_id")
    return credited.select("offer_id", "campaign_id", F.col("device").cast("tinyint"),
                           "member_id", "goods_id", "sent_at", "kind", "outcome_at",
                           F.col("amount").cast("bigint"))


def shown_goods(offers: DataFrame, catalog: DataFrame, since: date, until: date) -> DataFrame:
    """Every goods shown in the personalised mails and LINE messages sent on ``[since, until)``, by page area."""
    mail = advertised_goods(offers, catalog, 1, since, until, with_area=True).withColumn("channel", F.lit(1))
    line = advertised_goods(offers, catalog, 2, since, until, with_area=False).withColumn("channel", F.lit(2))
    return mail.unionByName(line, allowMissingColumns=True).withColumn("channel", F.col("channel").cast("tinyint"))


def nearby_outcomes(happened: DataFrame, shown: DataFrame, window: timedelta = timedelta(days=1)) -> DataFrame:
    """The ``happened`` outcomes from the first open or LINE delivery of ``shown`` goods to ``window`` after the last."""
    touched_at = F.when(F.col("channel") == 1, F.col("opened_at")).otherwise(F.col("sent_at"))
    first, last = shown.agg(F.min(touched_at), F.max(touched_at)).first()
    if first is None:
        return happened.where(F.lit(False))
    return happened.where(F.col("outcome_at").between(ntz_literal(first), ntz_literal(last + window)))


def _with_send_key(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("send_key", F.coalesce(F.concat(F.lit("o"), F.col("offer_id").cast("string")),
                                                        F.concat(F.lit("e"), F.col("email_id").cast("string"))))


def _is_pc_mail():
    """Only PC mails tell reliably whether they were opened."""
    return (F.col("channel") == 1) & (F.col("device") == 2)


def _credited_items(mail_items: DataFrame, line_items: DataFrame) -> DataFrame:
    """Credited purchases and favourites of both channels; a LINE message has no page areas."""
    both = mail_items.withColumn("channel", F.lit(1)).unionByName(line_items.withColumn("channel", F.lit(2)), allowMissingColumns=True)
    return both.withColumn("channel", F.col("channel").cast("tinyint"))


def personal_daily(deliveries: DataFrame, shown: DataFrame, mail_items: DataFrame, line_items: DataFrame,
                   visits: DataFrame, since: date, until: date, days_after: int = 8) -> DataFrame:
    """Personalised results per send day, campaign, channel, device and page area.

    Each area that showed goods has a row with the goods shown, bought and favourited
    there (a goods counts once for each offer) and their revenue. Measures of the send (a send is its offer id, else
    its email id) repeat on every area row: PC mail opens and offer clicks within
    ``days_after`` days, the conversions of these clicks, and the revenue of visits from the send day on,
    where a NULL device counts as PC.
    """
    keys = ["send_date", "campaign_id", "channel", "device"]
    d = _with_send_key(deliveries).withColumn("send_date", F.to_date("sent_at"))
    in_time = lambda at: F.coalesce(F.to_date(at) < F.date_add("send_date", days_after), F.lit(False))
    clicked = in_time("clicked_at") & F.col("offer_id").isNotNull()
    per_send = d.groupBy(*keys, "send_key").agg(
        F.max(in_time("opened_at") & _is_pc_mail()).alias("o"), F.max(clicked).alias("c"),
        F.max(clicked & F.col("converted_at").isNotNull()).alias("v"), F.max(F.col("system") == 2).alias("older"))
    sends = per_send.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sends"), count_if(F.col("o")).alias("opens"), count_if(F.col("c")).alias("clicks"),
        count_if(F.col("v")).alias("conversions"), F.max("older").alias("_older"))

    # A goods shown by an offer, with what it led to: one row each, so that areas without outcomes stay.
    goods = ["offer_id", "campaign_id", "channel", "device", "area_type", "goods_id"]
    is_purchase = F.col("kind") == "purchase"
    outcome = (_credited_items(mail_items, line_items)
               .groupBy(*goods).agg(F.max(is_purchase).alias("bought"), F.max(~is_purchase).alias("liked"),
                                    F.sum(F.when(is_purchase, F.col("amount"))).alias("amount")))
    displayed = shown.select(F.to_date("sent_at").alias("send_date"), *[F.col(c).cast(outcome.schema[c].dataType) for c in goods]).distinct()
    areas = (displayed.unionByName(outcome, allowMissingColumns=True)
             .groupBy(*goods).agg(F.max("send_date").alias("send_date"), F.max("bought").alias("bought"), F.max("liked").alias("liked"),
                                  F.sum("amount").alias("amount"))
             .groupBy(*keys, "area_type").agg(
                 F.count(F.lit(1)).alias("items_shown"), count_if(F.col("bought")).alias("items_bought"),
                 F.sum("amount").alias("item_revenue"), count_if(F.col("liked")).alias("items_favourited")))

    # Sends of the offer log earn only visits whose tag carries an offer id; older mails earn the rest, too.
    revenue = (visits.where(F.col("channel").isin(1, 2) & (F.col("detail") == 4) & day_between(F.col("send_date"), since, until)
                            & (F.to_date("visit_time") >= F.col("send_date")))
               .groupBy("send_date", "campaign_id", "channel", F.coalesce("device", F.lit(2)).cast("tinyint").alias("device"))
               .agg(F.sum("revenue").alias("_all"), F.sum(F.when(F.col("offer_id").isNotNull(), F.col("revenue"))).alias("_of_offers")))
    measures = {"items_shown": F.col("items_shown"), "items_bought": F.col("items_bought"), "item_revenue": F.col("item_revenue"),
                "items_favourited": F.col("items_favourited"),
                "visit_revenue": F.when(F.col("_older"), F.col("_all")).otherwise(F.col("_of_offers"))}
    return (sends.join(areas, keys, "left").join(revenue, keys, "left")
            .select(*keys, "area_type", "sends", "opens", "clicks", "conversions",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in measures.items()]))


def personal_hourly(deliveries: DataFrame, mail_items: DataFrame, line_items: DataFrame) -> DataFrame:
    """Hour-of-day profile per channel, campaign and device: sends, opens of PC mails and
    offer-log clicks by their own hour, and bought items by purchase hour, 24
    rows per key."""
    d = _with_send_key(deliveries)
    keys = ["channel", "campaign_id", "device"]
    ev = (d.select(*keys, F.hour("sent_at").alias("hour"), "send_key", F.lit("send").alias("event"))
          .unionByName(d.where(F.col("opened_at").isNotNull() & _is_pc_mail()).select(
              *keys, F.hour("opened_at").alias("hour"), "send_key", F.lit("open").alias("event")))
          .unionByName(d.where(F.col("clicked_at").isNotNull()).select(
              *keys, F.hour("clicked_at").alias("hour"), "send_key", F.lit("click").alias("event"))))
    items = (_credited_items(mail_items, line_items)
             .where(F.col("kind") == "purchase")
             .select(*keys, F.hour("outcome_at").alias("hour"),
                     F.concat_ws(":", F.col("offer_id").cast("string"), F.col("goods_id").cast("string")).alias("send_key"),
                     F.lit("item").alias("event")))
    counts = ev.unionByName(items).distinct().groupBy(*keys, "hour").agg(
        count_if(F.col("event") == "send").alias("sends"), count_if(F.col("event") == "open").alias("opens"),
        count_if(F.col("event") == "click").alias("clicks"), count_if(F.col("event") == "item").alias("items"))
    dense = densify_hours(counts, keys, ["sends", "opens", "clicks", "items"])
    return dense.select(F.col("channel").cast("tinyint"), "campaign_id", F.col("device").cast("tinyint"),
                        F.col("hour").cast("int"), "sends", "opens", "clicks", "items")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Purchases since 2024-03-07 per order time, member and goods.
PURCHASES_BY_GOODS_SQL = """
SELECT o.ordered_at, o.member_id, k.goods_id,
       CAST(sum(round(l.price * (1 + o.tax_rate), 0) * l.quantity) AS BIGINT) AS amount
FROM shop_orders o JOIN order_lines l USING (order_id) JOIN sku_catalog k USING (sku_id)
WHERE o.mall_id = 1 AND o.ordered_at >= TIMESTAMP '2024-03-07' AND l.cancel_flag = 0
GROUP BY ALL
"""

# Favourites added since 2024-03-07, archived copy first.
FAVORITES_BY_GOODS_SQL = """
WITH one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY favorite_id ORDER BY archived DESC) AS rn FROM favorite_log)
  WHERE rn = 1
)
SELECT DISTINCT one.member_id, k.goods_id, one.added_at, one.deleted_at
FROM one JOIN sku_catalog k USING (sku_id)
WHERE one.added_at >= TIMESTAMP '2024-03-07'
"""

# LINE item attribution for send days 2024-03-07..2024-03-14: pairs of touch and credited outcome.
PERSONAL_LINE_ITEM_ATTRIBUTION_SQL = """
WITH touch AS (
  SELECT DISTINCT o.offer_id, o.campaign_id, o.device, o.member_id, k.goods_id, o.sent_at
  FROM offer_log o, unnest(o.contents) AS u(c) JOIN sku_catalog k ON k.sku_id = c.sku_id
  WHERE o.status = '0' AND o.channel = 2
    AND CAST(o.sent_at AS DATE) BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'
    AND c.contents_type = 'goods' AND c.deleted_at IS NULL
), nxt AS (
  SELECT *, lead(sent_at) OVER (PARTITION BY campaign_id, device, member_id, goods_id
                                ORDER BY sent_at, offer_id) AS next_at
  FROM touch
), purchase AS (
  SELECT o.member_id, k.goods_id, o.ordered_at AS outcome_at,
         CAST(sum(round(l.price * (1 + o.tax_rate), 0) * l.quantity) AS BIGINT) AS amount
  FROM shop_orders o JOIN order_lines l USING (order_id) JOIN sku_catalog k USING (sku_id)
  WHERE o.mall_id = 1 AND l.cancel_flag = 0 GROUP BY ALL
), fav AS (
  SELECT DISTINCT f.member_id, k.goods_id, f.added_at AS outcome_at, f.deleted_at
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY favorite_id
        ORDER BY archived DESC) AS rn FROM favorite_log) WHERE rn = 1) f
  JOIN sku_catalog k USING (sku_id)
)
SELECT n.offer_id, n.campaign_id, CAST(n.device AS TINYINT) AS device, n.member_id, n.goods_id, n.sent_at,
       'purchase' AS kind, p.outcome_at, p.amount
FROM nxt n JOIN purchase p ON p.member_id = n.member_id AND p.goods_id = n.goods_id
 AND p.outcome_at > n.sent_at AND p.outcome_at <= n.sent_at + INTERVAL 1 DAY
 AND (n.next_at IS NULL OR p.outcome_at < n.next_at)
UNION ALL
SELECT n.offer_id, n.campaign_id, CAST(n.device AS TINYINT), n.member_id, n.goods_id, n.sent_at,
       'favorite', f.outcome_at, CAST(NULL AS BIGINT)
FROM nxt n JOIN fav f ON f.member_id = n.member_id AND f.goods_id = n.goods_id
 AND f.outcome_at > n.sent_at AND f.outcome_at <= n.sent_at + INTERVAL 1 DAY
 AND (n.next_at IS NULL OR f.outcome_at < n.next_at)
 AND (f.deleted_at IS NULL OR f.deleted_at > n.sent_at)
"""


def new_arrival_item_attribution(mail_sends: DataFrame, recipients: DataFrame, member_emails: DataFrame, lists: DataFrame,
                                 orders: DataFrame, lines: DataFrame, catalog: DataFrame, favorites: DataFrame,
                                 since: date, until: date, days_after: int = 8) -> DataFrame:
    """Purchases and favourites credited to each open of a PC new-arrival mail that listed the goods.

    One row per send day, campaign, member, goods and time of opening, credited or not. An outcome
    counts for the last open at most one day before it. Opens ``days_after`` days after the
    send or later get no row, but still end the one before.
    """
    sent = (mail_sends.where((F.col("mail_kind") == "new_arrival") & (F.col("mobile_flag") == 0)
                             & day_between(F.to_date("sent_at"), since, until))
            .select("article_id", "campaign_id", F.to_date("sent_at").alias("send_date")))
    members = member_emails.where(F.col("member_id").isNotNull()).select("email_id", "member_id")
    listed = lists.select("campaign_id", "send_date", "email_id", F.explode("goods_ids").alias("goods_id"))
    touches = (recipients.where(F.col("opened_at").isNotNull()).select("article_id", "email_id", "opened_at")
               .join(sent, "article_id").join(members, "email_id").join(listed, ["campaign_id", "send_date", "email_id"])
               .select("send_date", "campaign_id", "member_id", "goods_id", "opened_at").distinct())
    touch = ["campaign_id", "member_id", "goods_id", "opened_at"]
    opens = touches.select(*touch).distinct()
    is_purchase = F.col("kind") == "purchase"
    credited = (attribute_last_touch(opens, outcomes(orders, lines, catalog, favorites), touch[:3], "opened_at", "goods_id")
                .groupBy(*touch).agg(count_if(is_purchase).alias("purchases"), F.sum("amount").alias("revenue"),
                                     count_if(~is_purchase).alias("favourites")))
    measures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("purchases", "revenue", "favourites")]
    return (touches.where(F.to_date("opened_at") < F.date_add("send_date", days_after)).join(credited, touch, "left")
            .select("send_date", *touch, *measures))


def legacy_personal_deliveries(legacy_log: DataFrame, mapping: DataFrame, cutover: date) -> DataFrame:
    """Personalised mails and LINE messages of the older system before ``cutover``, in the delivery schema.

    These logs know no offers, clicks or conversions: a send is known by its email id,
    or else by its member (``send_key``). A send without either can't be counted and is left out.
    """
    mails = legacy_mails(legacy_log, mapping, PERSONAL, cutover).withColumn("channel", F.lit(1))
    messages = (lookup_campaign(legacy_log.where(F.col("kind") == "line"), mapping, "campaign_code", 2, PERSONAL)
                .where(F.col("sent_at") < ntz_literal(cutover)).select("campaign_id", "member_id", "sent_at", F.lit(2).alias("channel")))
    rows = mails.unionByName(messages, allowMissingColumns=True).withColumn("system", F.lit(3))
    key = F.coalesce(F.concat(F.lit("email:"), F.col("email_id").cast("string")), F.concat(F.lit("member:"), F.col("member_id").cast("string")))
    return (rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in DELIVERY_TYPES.items()])
            .withColumn("send_key", key).where("send_key is not null").distinct())


# ---------------------------------------------------------------- more reference SQL (DuckDB)

_OUTCOMES = """
  SELECT o.member_id, k.goods_id, o.ordered_at AS at, CAST(sum(round(l.price * (1 + o.tax_rate), 0) * l.quantity) AS BIGINT) AS amount,
         CAST(NULL AS TIMESTAMP) AS deleted_at, true AS bought
  FROM shop_orders o JOIN order_lines l USING (order_id) JOIN sku_catalog k USING (sku_id)
  WHERE o.mall_id = 1 AND l.cancel_flag = 0 GROUP BY o.member_id, k.goods_id, o.ordered_at
  UNION ALL
  SELECT DISTINCT f.member_id, k.goods_id, f.added_at, 0, f.deleted_at, false
  FROM (SELECT *, row_number() OVER (PARTITION BY favorite_id ORDER BY archived DESC) AS rn FROM favorite_log) f
  JOIN sku_catalog k USING (sku_id) WHERE rn = 1
"""

# Credit of PC new-arrival mails sent from January to March 2024.
NEW_ARRIVAL_ITEM_ATTRIBUTION_SQL = f"""
WITH t AS (
  SELECT DISTINCT CAST(s.sent_at AS DATE) AS send_date, s.campaign_id, e.member_id, g.goods_id, r.opened_at
  FROM mail_sends s JOIN mail_recipients r USING (article_id) JOIN member_emails e USING (email_id)
  JOIN (SELECT campaign_id, send_date, email_id, unnest(goods_ids) AS goods_id FROM new_arrival_lists) g
    ON g.campaign_id = s.campaign_id AND g.send_date = CAST(s.sent_at AS DATE) AND g.email_id = r.email_id
  WHERE s.mail_kind = 'new_arrival' AND s.mobile_flag = 0 AND r.opened_at IS NOT NULL AND e.member_id IS NOT NULL
    AND g.goods_id IS NOT NULL AND s.sent_at >= TIMESTAMP '2024-01-01' AND s.sent_at < TIMESTAMP '2024-04-01'
), n AS (
  SELECT *, (SELECT min(u.opened_at) FROM t u WHERE u.campaign_id = t.campaign_id AND u.member_id = t.member_id
             AND u.goods_id = t.goods_id AND u.opened_at > t.opened_at) AS next_at FROM t
), o AS ({_OUTCOMES})
SELECT n.send_date, n.campaign_id, n.member_id, n.goods_id, n.opened_at, count(*) FILTER (o.bought) AS purchases,
       CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS revenue, count(*) FILTER (NOT o.bought) AS favourites
FROM n LEFT JOIN o ON o.member_id = n.member_id AND o.goods_id = n.goods_id AND o.at > n.opened_at AND o.at <= n.opened_at + INTERVAL 1 DAY
  AND (n.next_at IS NULL OR o.at < n.next_at) AND (o.deleted_at IS NULL OR o.deleted_at > n.opened_at)
WHERE CAST(n.opened_at AS DATE) < n.send_date + 8
GROUP BY ALL
"""

# Personalised deliveries of send days 2024-03-07..2024-03-14.
PERSONAL_DELIVERIES_SQL = """
SELECT DISTINCT * FROM (
  SELECT CAST(1 AS TINYINT) AS system, offer_id, campaign_id, member_id, email_id, CAST(channel AS TINYINT) AS channel,
         CAST(device AS TINYINT) AS device, sent_at, opened_at, clicked_at, converted_at
  FROM offer_log WHERE status = '0' AND CAST(sent_at AS DATE) BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'
  UNION ALL
  SELECT CAST(2 AS TINYINT), CAST(NULL AS BIGINT), s.campaign_id, e.member_id, r.email_id, CAST(1 AS TINYINT),
         CAST(CASE WHEN s.mobile_flag = 1 THEN 1 ELSE 2 END AS TINYINT), s.sent_at, r.opened_at,
         CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)
  FROM mail_sends s JOIN mail_recipients r USING (article_id)
  JOIN member_emails e ON e.email_id = r.email_id AND e.is_default
  WHERE starts_with(s.type_name, 'PA_M') AND CAST(s.sent_at AS DATE) BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'
)
"""

# Mail item attribution for send days 2024-03-07..2024-03-14 (last open, per page area).
PERSONAL_MAIL_ITEM_ATTRIBUTION_SQL = """
WITH touch AS (
  SELECT DISTINCT o.offer_id, o.campaign_id, o.device, c.area_type, o.member_id, k.goods_id, o.sent_at, o.opened_at
  FROM offer_log o, unnest(o.contents) AS u(c) JOIN sku_catalog k ON k.sku_id = c.sku_id
  WHERE o.status = '0' AND o.channel = 1 AND o.opened_at IS NOT NULL
    AND CAST(o.sent_at AS DATE) BETWEEN DATE '2024-03-07' AND DATE '2024-03-14'
    AND c.contents_type = 'goods' AND c.deleted_at IS NULL
), nxt AS (
  SELECT *, lead(opened_at) OVER (PARTITION BY campaign_id, device, member_id, area_type, goods_id
                                  ORDER BY opened_at, offer_id) AS next_at
  FROM touch
), kept AS (SELECT * FROM nxt WHERE CAST(opened_at AS DATE) < CAST(sent_at AS DATE) + 8),
purchase AS (
  SELECT o.member_id, k.goods_id, o.ordered_at AS outcome_at,
         CAST(sum(round(l.price * (1 + o.tax_rate), 0) * l.quantity) AS BIGINT) AS amount
  FROM shop_orders o JOIN order_lines l USING (order_id) JOIN sku_catalog k USING (sku_id)
  WHERE o.mall_id = 1 AND l.cancel_flag = 0 GROUP BY ALL
), fav AS (
  SELECT DISTINCT f.member_id, k.goods_id, f.added_at AS outcome_at, f.deleted_at
  FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY favorite_id
        ORDER BY archived DESC) AS rn FROM favorite_log) WHERE rn = 1) f
  JOIN sku_catalog k USING (sku_id)
)
SELECT n.offer_id, n.campaign_id, CAST(n.device AS TINYINT) AS device, CAST(n.area_type AS INTEGER) AS area_type,
       n.member_id, n.goods_id, n.opened_at, 'purchase' AS kind, p.outcome_at, p.amount
FROM kept n JOIN purchase p ON p.member_id = n.member_id AND p.goods_id = n.goods_id
 AND p.outcome_at > n.opened_at AND p.outcome_at <= n.opened_at + INTERVAL 1 DAY
 AND (n.next_at IS NULL OR p.outcome_at < n.next_at)
UNION ALL
SELECT n.offer_id, n.campaign_id, CAST(n.device AS TINYINT), CAST(n.area_type AS INTEGER), n.member_id, n.goods_id,
       n.opened_at, 'favorite', f.outcome_at, CAST(NULL AS BIGINT)
FROM kept n JOIN fav f ON f.member_id = n.member_id AND f.goods_id = n.goods_id
 AND f.outcome_at > n.opened_at AND f.outcome_at <= n.opened_at + INTERVAL 1 DAY
 AND (n.next_at IS NULL OR f.outcome_at < n.next_at)
 AND (f.deleted_at IS NULL OR f.deleted_at > n.opened_at)
"""
