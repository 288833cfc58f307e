"""Bids, statuses and fees over time, on rows made up for the tests."""
import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlens.functions import history
from sellerlens.operators import ad_history, ads, sales
from sellerlens.sources.schemas import SCHEMAS

D = lambda day, month=6: dt.date(2026, month, day)
GROUP = {"source": 1, "sub_source_id": 11, "marketplace_id": 1, "parent_id": "c1", "child_id": "g1"}


def table(spark, name, rows):
    """Rows given as dicts, with nulls in the columns that they leave out."""
    schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])
    return spark.createDataFrame([tuple(r.get(c) for c, _ in SCHEMAS[name]) for r in rows], schema)


def entity(day, id_=1, **more):
    return {**GROUP, "record_main_type": "ad_group", "snapshot_date": day, "ppc_etl_id": id_, **more}


def action(at, value, kind="bid_change_logs", id_=1, **more):
    return {**GROUP, "id": id_, "kind": "ad_actions", "record_id": "g1", "action_type": kind, "status": "success", "new_value": value, "action_datetime": at, **more}


def fact(day, spend, **more):
    return {**GROUP, "record_type": "ad", "date": day, "impressions": 10, "clicks": 1, "spend": Decimal(spend), "sales": Decimal(0), "orders": Decimal(0), **more}


def test_each_day_counts_for_the_bid_in_force(spark):
    entities = [entity(D(10), bid=Decimal("0.50")), entity(D(20), bid=Decimal("0.80")), entity(D(25), bid=None)]
    actions = [action(dt.datetime(2026, 6, 20, 9), "0.70"), action(dt.datetime(2026, 6, 20, 8), "0.60", id_=9), action(dt.datetime(2026, 6, 22), "paused"),
               action(dt.datetime(2026, 6, 22), "9", status="failed"), action(None, "9"), action(dt.datetime(2026, 6, 22), "9", record_id="c1")]
    facts = [fact(D(9), 1), fact(D(10), 2), fact(D(10), 2), fact(D(19), 4), fact(D(20), 8), fact(D(30), 16), fact(D(30), 32, source=3), fact(D(30), 64, parent_id=None)]
    got = ad_history.spend_at_bid(table(spark, "ad_daily", facts), table(spark, "ad_entities", entities), table(spark, "marketing_records", actions))
    rows = {(r.parent_id, r.bid and str(r.bid)): (r.days, float(r.spend)) for r in got.collect()}
    assert rows == {("c1", None): (1, 1), ("c1", "0.50"): (2, 8), ("c1", "0.70"): (2, 24), (None, None): (1, 64)}


def test_no_day_counts_in_two_status_periods(spark):
    entities = [entity(D(5), record_status="running"), entity(D(7), record_status="enabled"), entity(D(20), record_status="paused", id_=2)]
    actions = [action(dt.datetime(2026, 6, 10, 9), "paused", "ad_pause_logs"), action(dt.datetime(2026, 6, 20, 9), "active", "ad_active_logs")]
    facts = [fact(D(4), 1), fact(D(5), 2), fact(D(9), 4), fact(D(10), 8), fact(D(19), 16), fact(D(20), 32), fact(dt.date(2027, 6, 1), 64)]
    got = ad_history.ad_status_periods(table(spark, "ad_daily", facts), table(spark, "ad_entities", entities), table(spark, "marketing_records", actions))
    rows = sorted((r.period_start, r.period_end, r.status, float(r.spend)) for r in got.collect())
    assert rows == [(D(5), D(9), "active", 6), (D(10), D(19), "paused", 24), (D(20), None, "active", 96)]


def test_values_are_carried_across_slices_of_a_busy_group(spark):
    r = random.Random(8)
    rows = [(g, i, r.choice([None, None, None, i])) for g, n in (("busy", 3000), ("b", 3), (None, 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(7)
    got = {(x.g, x.i): x.last for x in history.carry_forward(df, ["g"], [F.col("i")], "v", "last").collect()}
    last = {}
    for g, i, v in rows:
        last[g] = v if v is not None else last.get(g)
        assert got[g, i] == last[g]


def test_a_change_in_two_marketplaces_counts_its_campaign_once(spark):
    change = ("campaign", 1, "c1", "status", D(1), "paused", "active")
    changes = spark.createDataFrame([change, change], "record_type string, source int, parent_id string, field string, changed_at date, old_value string, new_value string")
    row = ads.performance_after_change(changes, table(spark, "ad_daily", [fact(D(2), 5)])).collect()
    assert [(x.impressions, float(x.spend)) for x in row] == [(10, 5.0)]


def test_fees_are_split_over_lines_outside_the_window_too(spark):
    line = lambda id_, order, sku, day, total: {"order_item_info": id_, "order_id": order, "sku": sku, "order_status": "Completed", "source": 1, "quantity": 1,
                                                "order_total": total, "order_date": dt.datetime.combine(day, dt.time())}
    lines = [line(1, "o1", "HX1", D(31, 3), 20.0), line(2, "o1", "HX1", D(1, 4), 20.0), line(3, "o2", "HX2", D(2, 4), 0.0), line(4, "o2", "HX3", D(2, 4), 0.0)]
    fee = lambda order: {"id": 1, "order_id": order, "event": "ShipmentEventList", "charge_type": "Commission", "amount": -10.0}
    got = sales.sku_health(table(spark, "order_lines", lines), table(spark, "amazon_charges", [fee("o1"), fee("o2")]), table(spark, "ad_daily", []), table(spark, "stock_levels", []))
    assert {r.base_sku: r.fees for r in got.collect()} == {"HX1": -5.0, "HX2": -5.0, "HX3": -5.0}
