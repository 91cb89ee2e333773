"""Physical plans: partition filters reach the scan, no Python evaluation,
no cartesian product except the hour spine."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import date

import pytest

from tagtrail import runs
from tagtrail.plans import items
from tagtrail.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["visit_history", "mass_mail_daily", "web_page_report", "push_clicks",
                                  "personal_mail_item_attribution", "audience_by_spend_decile",
                                  "stitch_identities", "new_arrival_hourly"])
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    if name != "new_arrival_hourly":
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_session_scans_prune_shards(spark, data_root):
    plan = _plan(runs.visit_history(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(shard_date,2024-03-13)" in plan
    assert "LessThanOrEqual(shard_date,2024-03-14)" in plan
    assert "In(property, [web_main,web_other])" in plan


def test_personal_results_compute_outcomes_once(spark, data_root):
    """The credit of mails and of LINE messages reads stored outcomes, not the orders once more."""
    read = runs.personal_daily(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert any("offer_log" in f for f in read)
    assert not any(name in f for f in read for name in ("shop_orders", "order_lines", "favorite_log"))


def test_credit_is_the_same_from_shared_steps(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    for since in (date(2024, 3, 7), date(2030, 1, 1)):  # nothing was sent in 2030
        goods = (t.offer_log, t.sku_catalog, t.shop_orders, t.order_lines, t.favorite_log, since, date(2030, 1, 2))
        shown = items.shown_goods(*goods[:2], *goods[5:])
        known = items.nearby_outcomes(items.outcomes(*goods[2:4], t.sku_catalog, t.favorite_log), shown)
        for credit in (items.personal_mail_item_attribution, items.personal_line_item_attribution):
            alone, shared = credit(*goods), credit(*goods, shown=shown, known_outcomes=known)
            assert alone.columns == shared.columns
            assert sorted(map(str, alone.collect())) == sorted(map(str, shared.collect()))
