"""Search terms and related goods against plain loops over the same hits and orders."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from datetime import date
from urllib.parse import parse_qsl

import pytest

from compare import duck
from tagtrail import runs

# Page hits of March on the report property, without the crawler and app traffic.
HITS_SQL = """
WITH rows AS (SELECT DISTINCT * EXCLUDE (shard_date) FROM web_sessions
              WHERE property = 'web_main' AND shard_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31')
SELECT visitor_id, visit_id, CAST(make_timestamp(start_epoch * 1000000) + INTERVAL 9 HOUR AS DATE), h.hit_number, h.page.path
FROM (SELECT *, unnest(hits) AS h FROM rows WHERE traffic.source NOT IN ('ios', 'android'))
WHERE h.type = 'PAGE' AND h.page.path NOT LIKE '%?app=1%' AND visitor_id NOT IN (
  SELECT visitor_id FROM rows WHERE device.language = 'en-us' AND device.browser = 'Chrome' AND device.browser_version = '41.0.2272.96')
"""


def is_product(page):
    return "goods-sale" in page or (page.startswith("/shop/") and page.count("/") == 5 and page.split("/")[3] == "goods" and page[-1] == "/")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_terms(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    first, users, product, order = {}, defaultdict(set), defaultdict(int), defaultdict(int)
    for visitor, visit, day, number, url in duck(path).sql(HITS_SQL).fetchall():
        page, _, query = url.removeprefix("/sp").partition("?")
        session = visitor, visit
        if is_product(page):
            product[session] = max(product[session], number)
        if url.removeprefix("/sp") == "/order/complete/":
            order[session] = max(order[session], number)
        value = next((v for k, v in parse_qsl(query, keep_blank_values=True) if k == "q"), "")
        term = " ".join(unicodedata.normalize("NFKC", value).lower().split())
        if term and page.startswith("/search/") and not page.endswith("/info/"):
            first[term, session] = min(number, first.get((term, session), number))
            users[term].add((day, visitor))
    want = {t: [0, len(u), 0, 0] for t, u in users.items()}
    for (term, session), number in first.items():
        want[term][0] += 1
        want[term][2] += product[session] > number
        want[term][3] += order[session] > number
    got = runs.search_term_report(spark, path).collect()
    assert len(got) == len(want) > 0 and {r.month for r in got} == {date(2024, 3, 1)}
    assert {r.term: [r.searches, r.users, r.to_product, r.to_order] for r in got} == want
