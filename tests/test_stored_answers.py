"""Stored tables answer like the raw ones, also when they are extended step by step."""

import os

import pytest

from sellerlens.plans import reference_sql, stored
from tests.compare import compare, duck
from tests.conftest import data_root

REACH = """
WITH buyers AS (
    SELECT order_id, nullif(lower(trim(customer_email, ' ')), '') AS customer FROM order_records WHERE kind = 'shipments' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY id) = 1
)
SELECT market_place, count(DISTINCT order_id), count(DISTINCT sku), count(DISTINCT customer)
FROM order_lines LEFT JOIN buyers USING (order_id)
WHERE order_status = 'Completed' AND order_date >= '{0}' AND order_date < '{1}' GROUP BY 1
"""


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_reach_of_new_ranges_without_order_lines(spark, scratch, dataset):
    root, path = os.path.join(data_root(), dataset), os.path.join(scratch, "reach")
    stored.store_daily_reach(spark, root, path)
    ranges = [("2025-12-01", "2026-07-01"), ("2026-03-03", "2026-03-05"), ("2026-03-04", "2026-06-20")]
    # No table lies under the given root: the answer must come from the summaries.
    got = {(str(r.start_date), r.market_place): tuple(r)[3:] for r in stored.reach_by_range(spark, "/nowhere", ranges, path).collect()}
    want = {(a, r[0]): r[1:] for a, b in ranges for r in duck(root).execute(REACH.format(a, b)).fetchall()}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert all(g == e if e < 100 else abs(g - e) <= 0.05 * e for g, e in zip(got[key], exact)), key


def test_report_history_grows_day_by_day(spark, scratch):
    root = os.path.join(data_root(), "odd")
    for last in ("2026-04-30", "2026-05-01", "2026-05-31", "2026-05-31", "2026-07-01"):
        got = stored.returns_report_history(spark, root, last=last, path=os.path.join(scratch, "history"))
    compare(got, duck(root), reference_sql("returns_report_history"))
