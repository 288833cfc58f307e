"""Hand-made rows with results worked out by hand or in whole numbers."""
import datetime as dt
from decimal import Decimal

from sellerlens.functions.money import int_ratio, money_per
from sellerlens.operators import ads, sales
from sellerlens.plans import versioned
from sellerlens.sources import storage


def test_ratios_just_below_a_half(spark):
    cases = [(10_000_000, 20_000_001, 0), (1, 2, 1), (10**12 - 1, 2 * 10**12, 0), (-1, 2, -1), (10**12, 2 * 10**12 - 1, 1)]
    rows = spark.createDataFrame(cases, "n long, d long, want long")
    assert all(r.got == r.want for r in rows.select("want", int_ratio("n", "d", 0).alias("got")).collect())
    one = spark.createDataFrame([(Decimal("1.00"), 201), (Decimal("1.00"), 200)], "m decimal(18,2), n long")
    assert [r.x for r in one.select(money_per("m", "n").alias("x")).collect()] == [Decimal("0.00"), Decimal("0.01")]


def test_unfinished_commit_is_passed_over(spark, scratch):
    versioned.commit_frame(spark, scratch, spark.range(3))
    open(f"{scratch}/{versioned.COMMITS}/0000000002.json", "w").close()
    assert versioned.read_current(spark, scratch).count() == 3
    versioned.commit_frame(spark, scratch, spark.range(5))
    assert versioned.read_current(spark, scratch).count() == 5
    assert not storage.create_text(spark, f"{scratch}/{versioned.COMMITS}/0000000003.json", "{}")


def test_changes_of_entities_without_marketplace(spark):
    day = dt.date(2026, 6, 1)
    rows = [(i, day + dt.timedelta(i), 1, None, None, "c", "0", "campaign", "name", status, None)
            for i, status in enumerate(["active", "paused"])]
    entities = spark.createDataFrame(rows, "ppc_etl_id long, snapshot_date date, source int, sub_source_id int, marketplace_id int, parent_id string,"
                                           " child_id string, record_main_type string, record_name string, record_status string, bid decimal(5,2)")
    history = ads.change_history(ads.detect_changes(entities), entities).collect()
    assert [(r.kind, r.name) for r in history] == [("pause", "name")]


def test_order_across_the_edge_of_the_window_counts_whole(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    rows = [("o", 1, at("2026-03-31T23:00:00"), 10.0), ("o", 2, at("2026-04-01T01:00:00"), 5.0), ("p", 3, at("2026-03-01T00:00:00"), 7.0)]
    lines = spark.createDataFrame(rows, "order_id string, order_item_info long, order_date timestamp_ntz, order_total double").selectExpr(
        "*", "'Completed' AS order_status", "2L AS source")
    got = sales.orders_sold(lines, dt.date(2026, 4, 1), dt.date(2026, 7, 1), 2).collect()
    assert sorted(r.order_item_info for r in got) == [1, 2]
