"""The whole daily and monthly runs store exactly what the individual jobs return."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tagtrail import config, runs
from tagtrail.plans import jobs
from tagtrail.sources.tables import Tables


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_monthly_run_matches_each_report(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    stored = jobs.monthly_site_report(Tables(spark, root), str(tmp_path / "monthly"), config.REPORT_MONTH)
    for name, table in stored.items():
        expected = getattr(runs, name)(spark, root)
        assert _bag(table.read(), expected.columns) == _bag(expected, expected.columns), name


def test_daily_run_matches_each_mart(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    stored = jobs.daily_channel_results(Tables(spark, root), str(tmp_path / "daily"), config.RUN_DATE)
    for name in ("mail_audience", "push_audience", "mass_mail_daily", "transactional_mail_daily",
                 "new_arrival_daily", "line_daily", "push_sends", "push_clicks", "notice_visits_daily",
                 "visit_history", "notice_sends_daily", "push_daily", "personal_daily"):
        expected = getattr(runs, name)(spark, root)
        assert _bag(stored[name].read(), expected.columns) == _bag(expected, expected.columns), name
    hourly = stored["hourly"].read()
    for expected, rows in ((runs.new_arrival_hourly(spark, root), hourly.where("channel = 1 and detail = 1")),
                           (runs.personal_hourly(spark, root), hourly.where("channel < 3 and detail = 4")),
                           (runs.push_hourly(spark, root).drop("detail"), hourly.where("channel = 3"))):
        assert _bag(rows, expected.columns) == _bag(expected, expected.columns)


def test_csv_exchange_returns_the_visit_history(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    expected = runs.visit_history(spark, root)
    loaded = runs.visit_history_csv_exchange(spark, root)
    assert _bag(loaded, expected.columns) == _bag(expected, expected.columns)


def test_tsv_export_has_one_line_per_mart_row(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    mart = runs.mass_mail_daily(spark, root)
    lines = [r.line.split("\t") for r in runs.mass_mail_tsv_export(spark, root).collect()]
    assert len(lines) == mart.count() and all(len(f) == len(mart.columns) for f in lines)
    days = {f[0] for f in lines}
    assert all(len(d) == 10 and d[4] == "/" and d[7] == "/" for d in days)


def test_hourly_profiles_are_dense_and_sum_to_window_totals(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    for name, keys in (("push_hourly", ("detail", "campaign_id", "os")),
                       ("personal_hourly", ("channel", "campaign_id", "device")),
                       ("new_arrival_hourly", ("campaign_id", "device"))):
        rows = getattr(runs, name)(spark, root).collect()
        per_key = defaultdict(list)
        for r in rows:
            per_key[tuple(r[k] for k in keys)].append(r.hour)
        assert per_key and all(sorted(h) == list(range(24)) for h in per_key.values()), name
    rows = runs.personal_hourly(spark, root).collect()
    sends = Counter()
    for r in rows:
        sends[(r.channel, r.campaign_id, r.device)] += r.sends
    deliveries = runs.personal_deliveries(spark, root).withColumn(
        "k", F.coalesce(F.concat(F.lit("o"), F.col("offer_id").cast("string")),
                        F.concat(F.lit("e"), F.col("email_id").cast("string"))))
    want = Counter()
    for r in deliveries.select("channel", "campaign_id", "device", F.hour("sent_at").alias("h"), "k").distinct().collect():
        want[(r.channel, r.campaign_id, r.device)] += 1
    assert sends == want


def test_push_daily_totals_and_rates(spark, data_root):
    from decimal import ROUND_HALF_UP, Decimal
    root = os.path.join(data_root, "sf0.1")
    results = runs.push_campaign_results(spark, root).collect()
    daily = runs.push_daily(spark, root).collect()
    assert len(daily) == len({(r.send_date, r.detail, r.campaign_id) for r in results})
    for d in daily:
        assert d.sends_total == d.sends_ios + d.sends_android
        assert d.clicks_total == d.clicks_ios + d.clicks_android
        for os_name in ("ios", "android"):
            s, c = d[f"sends_{os_name}"], d[f"clicks_{os_name}"]
            want = Decimal(0) if s == 0 else (Decimal(c) * 100 / Decimal(s)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert d[f"click_rate_{os_name}"] == want


def test_model_inputs_round_trip(spark, data_root):
    from tagtrail.plans import models
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    published = _bag(runs.export_model_inputs(spark, root), ["dataset", "member_id"])
    sets = {r.member_id: r.model_set for r in models.model_sets(t.shop_members).collect()}
    want = Counter()
    for m, s in sets.items():
        want[(f"features_{s}", m)] += 1
        want[(f"members_{s}", m)] += 1
        want[("training", m)] += 1
    assert published == want


def test_personal_daily_measures(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    t = Tables(spark, root)
    per_key = defaultdict(lambda: defaultdict(lambda: [False, False, False]))
    for r in runs.personal_deliveries(spark, root).collect():
        key = (r.sent_at.date(), r.campaign_id, r.channel, r.device)
        flags = per_key[key][f"o{r.offer_id}" if r.offer_id is not None else f"e{r.email_id}"]
        in_time = lambda at, sent=r.sent_at: at is not None and at.date() < sent.date() + timedelta(days=8)
        flags[0] |= in_time(r.opened_at) and (r.channel, r.device) == (1, 2)
        flags[1] |= in_time(r.clicked_at) and r.offer_id is not None
        flags[2] |= in_time(r.clicked_at) and r.offer_id is not None and r.converted_at is not None
    goods = {r.sku_id: r.goods_id for r in t.sku_catalog.select("sku_id", "goods_id").collect()}
    shown = defaultdict(set)
    for r in t.offer_log.where("status = '0' and sent_at >= '2024-03-07' and sent_at < '2024-03-15'").collect():
        for c in r.contents or []:
            if c.contents_type == "goods" and c.deleted_at is None and c.sku_id in goods:
                area = c.area_type if r.channel == 1 else None
                shown[r.sent_at.date(), r.campaign_id, r.channel, r.device, area].add((r.offer_id, goods[c.sku_id]))
    bought, liked = defaultdict(set), defaultdict(set)
    for channel, job in ((1, runs.personal_mail_item_attribution), (2, runs.personal_line_item_attribution)):
        for r in job(spark, root).collect():
            (bought if r.kind == "purchase" else liked)[r.campaign_id, channel, r.device].add(
                (r.offer_id, r.area_type if channel == 1 else None, r.goods_id))
    rows = runs.personal_daily(spark, root).collect()
    assert {(r.send_date, r.campaign_id, r.channel, r.device) for r in rows} == set(per_key)
    for r in rows:
        sends = per_key[r.send_date, r.campaign_id, r.channel, r.device]
        assert (r.sends, r.opens, r.clicks, r.conversions) == (len(sends), *(sum(f[i] for f in sends.values()) for i in range(3)))
    areas = {(r.send_date, r.campaign_id, r.channel, r.device, r.area_type): r.items_shown for r in rows if r.items_shown}
    assert areas == {k: len(v) for k, v in shown.items()}
    for measure, want in (("items_bought", bought), ("items_favourited", liked)):
        got = Counter()
        for r in rows:
            got[r.campaign_id, r.channel, r.device] += r[measure]
        assert +got == Counter({k: len(v) for k, v in want.items()}), measure


def test_legacy_deliveries(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    codes = {(r.channel, r.detail, r.parameter): r.campaign_id for r in t.campaign_mapping.collect()}

    def day(text):
        try:
            return datetime.strptime(text, "%Y%m%d") if text and len(text) == 8 else None
        except ValueError:
            return None

    arrivals, personal = defaultdict(bool), defaultdict(bool)
    for r in t.legacy_log.collect():
        sent = day(r.contact_date) if r.kind == "mail" else r.sent_at
        if sent is None or sent >= datetime(2024, 1, 1):
            continue
        device = {1: 1, 2: 2, 3: 2}.get(r.channel_code)
        if r.kind == "mail" and (campaign := codes.get((1, 1, r.campaign_code))):
            arrivals[campaign, device, r.email_id, sent] |= bool(r.open_flag) and device == 2
        campaign = codes.get((1, 4, r.campaign_code) if r.kind == "mail" else (2, 4, r.campaign_code))
        key = f"email:{r.email_id}" if r.email_id else f"member:{r.member_id}" if r.member_id else None
        if campaign and key:
            personal[campaign, device, key, r.member_id, sent] |= bool(r.open_flag) and device == 2
    got = runs.new_arrival_legacy_deliveries(spark, root)
    assert {(r.campaign_id, r.device, r.email_id, r.sent_at): r.opened_at is not None
            for r in got.where("origin = 'legacy'").collect()} == arrivals
    assert got.where("origin = 'current'").count() > 0
    got = runs.personal_legacy_deliveries(spark, root).collect()
    assert {(r.campaign_id, r.device, r.send_key, r.member_id, r.sent_at): r.opened_at is not None for r in got} == personal
    assert len(got) == len(personal)


def test_long_running_work_in_the_database_log(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    log = Tables(spark, root).db_log.collect()
    now = max(r.started_at for r in log if r.started_at)
    users = {r.entry_id: r.user_name for r in log if r.kind == "session"}
    exempt = lambda u: u is not None and (u in ("ADMIN", "SCHEDULER") or u.endswith("_BATCH"))
    want = Counter()
    for r in log:
        if r.started_at and (r.ended_at is None or r.ended_at > now):
            seconds = (now - r.started_at) // timedelta(seconds=1)
            if r.kind == "query" and seconds > 900 and not exempt(users.get(r.session_id)):
                want["query", r.session_id, seconds] += 1
            if r.kind == "session" and r.status == "active" and seconds >= 3600 and not exempt(r.user_name):
                want["session", r.entry_id, seconds] += 1
    assert want and _bag(runs.long_running_report(spark, root), ["kind", "session_id", "seconds"]) == want


def test_outcomes_credited_at_most_once_per_partition(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    mail = Counter((r.campaign_id, r.device, r.member_id, r.area_type, r.goods_id, r.kind, r.outcome_at)
                   for r in runs.personal_mail_item_attribution(spark, root).collect())
    line = Counter((r.campaign_id, r.device, r.member_id, r.goods_id, r.kind, r.outcome_at)
                   for r in runs.personal_line_item_attribution(spark, root).collect())
    assert mail and line
    assert max(mail.values()) == 1 and max(line.values()) == 1


def test_results_ignore_input_partitioning(spark, data_root):
    from datetime import date
    from tagtrail.plans import extracts, reports, visits
    root = os.path.join(data_root, "odd")
    t = Tables(spark, root)
    jobs_of = {
        "visit_history": lambda s: visits.visit_history(s, t.campaign_mapping, date(2024, 3, 13), date(2024, 3, 14)),
        "web_page_report": lambda s: reports.web_page_report(s, date(2024, 3, 1)),
        "unsupported_app_devices": lambda s: extracts.unsupported_app_devices(s),
        "stitch_identities": lambda s: extracts.stitch_identities(s, t.campaign_mapping, t.member_emails),
    }
    for name, job in jobs_of.items():
        base = job(t.web_sessions)
        cols = base.columns
        want = _bag(base, cols)
        for n in (1, 7):
            assert _bag(job(t.web_sessions.repartition(n)), cols) == want, (name, n)


def test_push_results_count_every_send_and_click_once(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    detail_of = {1: 4, 7: 4, 2: 1, 3: 1, 6: 2}
    sends, by_os = Counter(), Counter()
    for r in runs.push_sends(spark, root).collect():
        sends[r.day, r.os, detail_of[r.category]] += r.sends
        by_os[r.os] += r.sends
    clicks, campaigns = Counter(), {}
    for r in runs.push_clicks(spark, root).collect():
        clicks[r.send_date, r.os, r.detail, r.campaign_id] += r.clicks
        if r.detail == 2 and r.campaign_id:
            campaigns.setdefault(r.send_date, set()).add(r.campaign_id)
    results = runs.push_campaign_results(spark, root).collect()
    got, shares = Counter(), {}
    for r in results:
        got[r.send_date, r.os, r.detail] += r.sends
        if r.detail == 2 and r.sends:
            shares.setdefault((r.send_date, r.os), {})[r.campaign_id] = r.sends
    assert +got == sends
    assert +Counter({(r.send_date, r.os, r.detail, r.campaign_id): r.clicks for r in results}) == clicks
    for (day, _), split in shares.items():
        assert split.keys() <= campaigns.get(day, {None}) and max(split.values()) - min(split.values()) <= 1
    assert any(r.detail == 4 and r.campaign_id and r.campaign_id > 7000 and r.sends for r in results)
    hourly = runs.push_hourly(spark, root).collect()
    assert sum(r.clicks for r in hourly) == sum(clicks.values())
    assert {o: sum(r.sends for r in hourly if r.os == o) for o in by_os} == by_os
