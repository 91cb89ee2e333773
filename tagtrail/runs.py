"""Ready-to-run jobs: each takes a Spark session and the folder of input tables.

These bind the library's DataFrame functions to the input tables under one
root folder and to the shop's standard run dates (:mod:`tagtrail.config`), so
that a scheduler or a notebook can run any job by name. Daily jobs run for
``RUN_DATE`` and cover the days before it; monthly jobs report
``REPORT_MONTH``. Jobs that store results write under the cluster's shared
folder (``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail import config
from tagtrail.plans import extracts, interests, items, jobs, line, mail, members, models, push, reports, visits
from tagtrail.plans.common import days, month_bounds, send_window
from tagtrail.session import fresh_path
from tagtrail.sources import files
from tagtrail.sources.tables import Tables

D = config.RUN_DATE
PUSH_LAYOUTS = ("push_webview", "push_app")


def _daily_shards(run_date=D):
    """Session shards of the two days before ``run_date``."""
    return run_date - days(2), run_date - days(1)


def _mart_args(run_date=D):
    """Send window of a daily mart run: send days D-8..D-1."""
    return send_window(run_date)


def _mart_visits(t: Tables, layouts, run_date=D) -> DataFrame:
    """Visit-history rows of the given layouts over the shards of a mart run (D-8..D-1)."""
    since, until = send_window(run_date)
    return visits.visit_history(t.web_sessions, t.campaign_mapping, since, until - days(1), layouts)


# ---------------------------------------------------------------- visit attribution

def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visit rows of the run's two web shard days: Tokyo visit time, tag send date, conversion flag, whole-unit revenue."""
    t = Tables(spark, root)
    return visits.visit_sessions(t.web_sessions, *_daily_shards())


def _layout(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        t = Tables(spark, root)
        return visits.visits_layout(name, t.web_sessions, t.campaign_mapping, *_daily_shards())
    job.__name__ = f"visits_{name}"
    job.__doc__ = f"Visit-history rows of the {name.replace('_', ' ')} tag layout for the run's two shard days."
    return job


visits_line_mass = _layout("line_mass")
visits_line_personal = _layout("line_personal")
visits_line_timeline = _layout("line_timeline")
visits_line_rich_menu = _layout("line_rich_menu")
visits_mail_mass = _layout("mail_mass")
visits_mail_new_arrival = _layout("mail_new_arrival")
visits_mail_personal = _layout("mail_personal")
visits_mail_transactional = _layout("mail_transactional")
visits_push_webview = _layout("push_webview")
visits_push_app = _layout("push_app")
visits_notice_web = _layout("notice_web")
visits_notice_app = _layout("notice_app")


def visit_history(spark: SparkSession, root: str) -> DataFrame:
    """The visit history of the run's two shard days: every tag layout, bag union."""
    t = Tables(spark, root)
    return visits.visit_history(t.web_sessions, t.campaign_mapping, *_daily_shards())


# ---------------------------------------------------------------- mail

def mass_mail_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mass mail funnel per send day (D-8..D-1) and campaign: sends, PC opens, clickers, converters, revenue, rates."""
    t = Tables(spark, root)
    return jobs.refresh_daily_mart(t, fresh_path(spark, "marts"), "mass_mail_daily", D).read()


def transactional_mail_daily(spark: SparkSession, root: str) -> DataFrame:
    """Transactional mail per send day and campaign: sends by carrier, opens, visit rows, conversions, revenue."""
    t = Tables(spark, root)
    return mail.transactional_mail_daily(_mart_visits(t, ("mail_transactional",)), t.mail_sends,
                                         t.mail_recipients, *_mart_args())


def new_arrival_daily(spark: SparkSession, root: str) -> DataFrame:
    """New-arrival mail per send day, campaign and edition: distinct emails sent, opened, clicked, converted; revenue."""
    t = Tables(spark, root)
    return mail.new_arrival_daily(_mart_visits(t, ("mail_new_arrival",)), t.mail_sends,
                                  t.mail_recipients, *_mart_args())


def new_arrival_hourly(spark: SparkSession, root: str) -> DataFrame:
    """New-arrival mail by hour of day: distinct sends, opens and clicks per campaign and edition, 24 rows each."""
    t = Tables(spark, root)
    stored = jobs.refresh_new_arrival_hourly(t, fresh_path(spark, "marts"), D).read()
    return stored.drop("channel", "detail", "os", "items")


def mail_audience(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshot per mail list type: reachable subscribed addresses and openers of the past year."""
    t = Tables(spark, root)
    return jobs.refresh_mail_audience(t, fresh_path(spark, "marts"), D).read()


# ---------------------------------------------------------------- LINE and notices

def line_daily(spark: SparkSession, root: str) -> DataFrame:
    """LINE clickers, converters and revenue: mass and timeline by send day, rich menu by visit day."""
    t = Tables(spark, root)
    return line.line_daily(_mart_visits(t, ("line_mass", "line_timeline", "line_rich_menu")),
                           *_mart_args())


def notice_visits_daily(spark: SparkSession, root: str) -> DataFrame:
    """On-site and in-app notice clickers, converters and revenue per visit day and campaign, all/iOS/Android."""
    t = Tables(spark, root)
    since, until = _daily_shards()
    rows = visits.visit_history(t.web_sessions, t.campaign_mapping, since, until,
                                ("notice_web", "notice_app"))
    return line.notice_visits_daily(rows, since, until + days(1))


def notice_sends_daily(spark: SparkSession, root: str) -> DataFrame:
    """Notices sent on the day before the run, per campaign and notice channel, to members and devices."""
    t = Tables(spark, root)
    return line.notice_sends_daily(t.notice_log, t.campaign_mapping, D - days(1), D)


# ---------------------------------------------------------------- members and tags over all channels

def cross_channel_order_credit(spark: SparkSession, root: str) -> DataFrame:
    """Members' orders, each credited to the member's last campaign visit in any channel."""
    t = Tables(spark, root)
    identities = extracts.stitch_identities(t.web_sessions, t.campaign_mapping, t.member_emails)
    visited = members.member_visits(visits.visit_history(t.web_sessions, t.campaign_mapping, None, None), identities, t.member_emails, t.offer_log)
    return members.cross_channel_order_credit(members.order_amounts(t.shop_orders, t.order_lines, config.CREDIT_SINCE), visited)


def member_contact_load(spark: SparkSession, root: str) -> DataFrame:
    """Messages per member and week over mail, LINE, push and notices."""
    t = Tables(spark, root)
    return members.member_contact_load(t.mail_sends, t.mail_recipients, t.member_emails, t.offer_log, t.push_log, t.notice_log)


def unmapped_campaign_tags(spark: SparkSession, root: str) -> DataFrame:
    """Campaign tags of the session log that lead to no campaign, with their visits and revenue."""
    t = Tables(spark, root)
    return visits.unmapped_campaign_tags(t.web_sessions, t.campaign_mapping)


# ---------------------------------------------------------------- push

def push_sends(spark: SparkSession, root: str) -> DataFrame:
    """Push sends per day, OS, category (and item for personalised pushes), a member's send time once."""
    t = Tables(spark, root)
    return push.push_sends(t.push_log, *send_window(D))


def push_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Push clicks, conversions and revenue per send day, detail, OS and campaign, with campaigns per day."""
    t = Tables(spark, root)
    return push.push_clicks(_mart_visits(t, PUSH_LAYOUTS), *_mart_args())


def push_campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """Push sends and clicks per campaign under the campaign rules (mass sends split evenly)."""
    t = Tables(spark, root)
    return push.push_campaign_results(t.push_log, t.notice_log, _mart_visits(t, PUSH_LAYOUTS), *_mart_args())


def push_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily push mart: iOS, Android and total measures per campaign with per-OS rates."""
    return push.push_daily(push_campaign_results(spark, root))


def push_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Push sends and clicks by hour of day, campaign and OS, 24 rows each."""
    t = Tables(spark, root)
    return push.push_hourly(t.push_log, t.notice_log, _mart_visits(t, PUSH_LAYOUTS), *_mart_args())


def push_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct OS and visitor with a native or web-view push open in the past year."""
    t = Tables(spark, root)
    return push.push_active_visitors(t.web_sessions, D)


def push_audience(spark: SparkSession, root: str) -> DataFrame:
    """Daily push audience per OS: opted-in members per category on their newest device, active visitors."""
    t = Tables(spark, root)
    return jobs.refresh_push_audience(t, fresh_path(spark, "marts"), D).read()


# ---------------------------------------------------------------- item attribution

def purchases_by_goods(spark: SparkSession, root: str) -> DataFrame:
    """Uncancelled main-mall spend per order time, member and goods (tax included, rounded per unit)."""
    t = Tables(spark, root)
    return items.purchases_by_goods(t.shop_orders, t.order_lines, t.sku_catalog, config.OUTCOMES_SINCE)


def favorites_by_goods(spark: SparkSession, root: str) -> DataFrame:
    """Favourites merged by id (archived copy wins): distinct member, goods, added and deleted times."""
    t = Tables(spark, root)
    return items.favorites_by_goods(t.favorite_log, t.sku_catalog, config.OUTCOMES_SINCE)


def personal_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Personalised mail and LINE deliveries of the send window in one schema."""
    t = Tables(spark, root)
    return items.personal_deliveries(t.offer_log, t.mail_sends, t.mail_recipients, t.member_emails,
                                     *send_window(D))


def personal_mail_item_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and favourites credited to the last open of an advertised goods within one day."""
    t = Tables(spark, root)
    return items.personal_mail_item_attribution(t.offer_log, t.sku_catalog, t.shop_orders,
                                                t.order_lines, t.favorite_log, *send_window(D))


def personal_line_item_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and favourites credited to the last LINE delivery of an advertised goods within one day."""
    t = Tables(spark, root)
    return items.personal_line_item_attribution(t.offer_log, t.sku_catalog, t.shop_orders,
                                                t.order_lines, t.favorite_log, *send_window(D))


def personal_daily(spark: SparkSession, root: str) -> DataFrame:
    """Personalised results per send day, campaign, channel, device and page area."""
    t = Tables(spark, root)
    return jobs.personal_results(t, _mart_visits(t, ("mail_personal", "line_personal")), *_mart_args())


def personal_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Personalised sends, opens, clicks and bought items by hour of day, 24 rows per key."""
    return jobs.personal_hours(Tables(spark, root), *_mart_args())


def new_arrival_item_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and favourites credited to each open of a PC new-arrival mail that listed the goods, first quarter."""
    t = Tables(spark, root)
    return items.new_arrival_item_attribution(t.mail_sends, t.mail_recipients, t.member_emails, t.new_arrival_lists, t.shop_orders,
                                              t.order_lines, t.sku_catalog, t.favorite_log, *config.QUARTER)


def new_arrival_legacy_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """New-arrival deliveries for backfills: the older system's log up to the change of systems, then the current one."""
    t = Tables(spark, root)
    current = mail.new_arrival_deliveries(t.mail_sends, t.mail_recipients, *config.QUARTER)
    return mail.legacy_new_arrival_deliveries(t.legacy_log, t.campaign_mapping, current, config.QUARTER[0])


def personal_legacy_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Personalised mails and LINE messages that the older system sent."""
    t = Tables(spark, root)
    return items.legacy_personal_deliveries(t.legacy_log, t.campaign_mapping, config.QUARTER[0])


# ---------------------------------------------------------------- monthly reports

M = config.REPORT_MONTH


def flagged_bot_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitors removed from the month's web reports for the crawler signature, with session counts."""
    return reports.flagged_bot_visitors(Tables(spark, root).web_sessions, M)


def classify_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every unique web page hit with each of its page categories."""
    return reports.classify_web_pages(Tables(spark, root).web_sessions)


def web_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly web page report per device and category: users, views, bounce and conversion rates."""
    t = Tables(spark, root)
    return jobs.refresh_month(t, fresh_path(spark, "reports"), "web_page_report", reports.web_page_report(t.web_sessions, M), M).read()


def app_screen_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly app screen report per category: users and views."""
    return reports.app_screen_report(Tables(spark, root).web_sessions, M)


def landing_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly landing report per device, category and traffic source class: users and bounce rate."""
    return reports.landing_page_report(Tables(spark, root).web_sessions, M)


def search_term_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly search terms: searching sessions, users, and sessions that go on to a product page or an order."""
    return interests.search_term_report(Tables(spark, root).web_sessions, M)


def related_goods(spark: SparkSession, root: str) -> DataFrame:
    """For each goods item the ten others that its buyers bought most often, as suggestions for mails and product pages."""
    t = Tables(spark, root)
    return interests.related_goods(t.shop_orders, t.order_lines, t.sku_catalog)


def viewed_goods_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Goods that members lately viewed on the site or in the app but never bought, to fill reminder mails."""
    t = Tables(spark, root)
    return interests.viewed_goods_reminders(t.web_sessions, t.shop_members, t.shop_orders, t.order_lines, t.sku_catalog, D)


def price_type_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly product-page users per device and price type, web and app."""
    return reports.price_type_visitors(Tables(spark, root).web_sessions, M)


def valid_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the report month that count as sales."""
    t = Tables(spark, root)
    return reports.valid_sales_lines(t.shop_orders, t.order_lines, *month_bounds(M))


def price_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per device and price type merged with product-page users."""
    t = Tables(spark, root)
    return reports.price_type_report(reports.price_type_visitors(t.web_sessions, M),
                                     reports.valid_sales_lines(t.shop_orders, t.order_lines,
                                                               *month_bounds(M)), M)


def payment_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distinct orders per device, member type and payment group."""
    t = Tables(spark, root)
    return reports.payment_report(t.shop_orders, t.order_lines, M)


def shop_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Last month's shop sales ranked by sales and by growth over the month before."""
    t = Tables(spark, root)
    ranking = reports.sales_ranking(t.shop_orders, t.order_lines, t.sku_catalog, M, "shop_name")
    return jobs.replace_whole(t, fresh_path(spark, "reports"), "shop_sales_ranking", ranking, "month").read()


def brand_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Last month's brand sales ranked by sales and by growth over the month before."""
    t = Tables(spark, root)
    ranking = reports.sales_ranking(t.shop_orders, t.order_lines, t.sku_catalog, M, "brand_name")
    return jobs.replace_whole(t, fresh_path(spark, "reports"), "brand_sales_ranking", ranking, "month").read()


def web_entity_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly web users per shop and brand slug for the report month and the one before."""
    return reports.web_entity_visitors(Tables(spark, root).web_sessions, M)


def app_brand_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly app users per brand id from brand searches, two months."""
    return reports.app_brand_visitors(Tables(spark, root).web_sessions, M)


def shop_visitor_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Open main-mall shops ranked by last month's web users and by growth."""
    t = Tables(spark, root)
    ranking = reports.shop_visitor_ranking(reports.web_entity_visitors(t.web_sessions, M), t.sku_catalog, M)
    return jobs.replace_whole(t, fresh_path(spark, "reports"), "shop_visitor_ranking", ranking, "month").read()


def brand_visitor_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Brands ranked by last month's web and app users and by growth."""
    t = Tables(spark, root)
    ranking = reports.brand_visitor_ranking(reports.web_entity_visitors(t.web_sessions, M),
                                            reports.app_brand_visitors(t.web_sessions, M), t.sku_catalog, M)
    return jobs.replace_whole(t, fresh_path(spark, "reports"), "brand_visitor_ranking", ranking, "month").read()


def new_visitor_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly users per device and new-visit flag, web and app."""
    return reports.new_visitor_report(Tables(spark, root).web_sessions, M)


def member_visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct day, device and member of logged-in visits in the report month."""
    t = Tables(spark, root)
    return reports.member_visit_days(t.web_sessions, t.shop_members, M)


def audience_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Monthly logged-in member-days per device and sex."""
    t = Tables(spark, root)
    return reports.audience_by_sex(reports.member_visit_days(t.web_sessions, t.shop_members, M),
                                   t.shop_members, M)


def audience_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Monthly logged-in member-days per device and age band."""
    t = Tables(spark, root)
    return reports.audience_by_age(reports.member_visit_days(t.web_sessions, t.shop_members, M),
                                   t.shop_members, M)


def audience_by_spend_decile(spark: SparkSession, root: str) -> DataFrame:
    """Monthly logged-in member-days per device and spend decile of the previous year."""
    t = Tables(spark, root)
    return reports.audience_by_spend_decile(reports.member_visit_days(t.web_sessions, t.shop_members, M),
                                            t.shop_orders, t.order_lines, M)


# ---------------------------------------------------------------- extracts

def session_hits_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of every session row with the session's key fields and Tokyo visit time."""
    return extracts.session_hits_flat(Tables(spark, root).web_sessions)


def stitch_identities(spark: SparkSession, root: str) -> DataFrame:
    """Visitor-to-member timeline: first link and each change of member per visitor."""
    return jobs.store_identities(Tables(spark, root), fresh_path(spark, "extracts")).read().drop("accessed_month")


def ab_test_visits(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's PC new-arrival visits on their send day: revenue per send day, email and topics flag."""
    return jobs.store_ab_test_visits(Tables(spark, root), fresh_path(spark, "extracts"), D).read()


def app_error_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct app measurement-error events of the last two days with uid, version and device."""
    return jobs.store_app_error_events(Tables(spark, root), fresh_path(spark, "extracts"), D).read().drop("started_date")


def unsupported_app_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each app uid's newest session on an unsupported device."""
    return jobs.store_unsupported_apps(Tables(spark, root), fresh_path(spark, "extracts")).read()


def unsupported_web_members(spark: SparkSession, root: str) -> DataFrame:
    """Members whose newest mobile web device of the last two months is unsupported."""
    return jobs.store_unsupported_members(Tables(spark, root), fresh_path(spark, "extracts"), config.DEVICE_CHECK_DATE).read()


def long_running_report(spark: SparkSession, root: str) -> DataFrame:
    """Queries and sessions of the analytics database that had run too long when the last one in its log began."""
    log = Tables(spark, root).db_log
    return extracts.long_running_report(*extracts.running_in(log, as_of := log.agg(F.max("started_at")).first()[0]), as_of)


# ---------------------------------------------------------------- stored runs and file exchange

def mass_mail_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    """Unload the mass mail mart as TSV under the shared folder and read the lines back."""
    t = Tables(spark, root)
    out = fresh_path(spark, "mass-mail-tsv")
    files.export_tsv(mail.mass_mail_daily(_mart_visits(t, ("mail_mass",)), t.mail_sends,
                                          t.mail_recipients, *_mart_args()), out)
    return files.read_text_lines(spark, out)


def visit_history_csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Export the visit history as gzip CSV shards and load them back strictly typed."""
    t = Tables(spark, root)
    vh = visits.visit_history(t.web_sessions, t.campaign_mapping, *_daily_shards())
    out = fresh_path(spark, "visit-history-csv")
    files.export_csv_shards(vh, out)
    good, _rejected = files.read_csv_shards(spark, out, vh.schema)
    return good


def daily_channel_results(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole daily job into a new folder of stored tables; one row per table."""
    t = Tables(spark, root)
    return jobs.summary(spark, jobs.daily_channel_results(t, fresh_path(spark, "daily-run"), D))


def monthly_site_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole monthly job into a new folder of stored tables; one row per table."""
    t = Tables(spark, root)
    return jobs.summary(spark, jobs.monthly_site_report(t, fresh_path(spark, "monthly-run"), M))


def export_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Publish model inputs under the shared folder and read the published rows back by dataset."""
    t = Tables(spark, root)
    out_root = fresh_path(spark, "model-inputs")
    folders = models.export_model_inputs(t.shop_members, t.shop_orders, t.order_lines, D, out_root)
    parts = [spark.read.option("header", True).csv(path).select(
        F.lit(name).alias("dataset"), F.col("member_id").cast("bigint").alias("member_id"))
        for name, path in sorted(folders.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
