"""Jobs that write: the order-line load, keyed upserts and the published returns reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerlens.operators import returns as R
from sellerlens.operators import sales as S
from sellerlens.plans import ads, refresh
from sellerlens.plans import versioned as V
from sellerlens.sources import SchemaError, Tables, read_batch
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, os.path.join(data_root(), "odd"))


def test_order_line_load_is_rerunnable(spark, odd, scratch):
    path = os.path.join(scratch, "lines")
    lines = odd.order_lines
    distinct = lines.select("order_item_info").distinct().count()
    early = lines.filter(F.col("order_date") < F.lit("2026-03-01").cast("timestamp_ntz"))
    _, first = refresh.load_order_lines(spark, early, path)
    table, second = refresh.load_order_lines(spark, lines, path)
    _, third = refresh.load_order_lines(spark, lines, path)
    assert table.count() == distinct
    assert table.select("order_item_info").distinct().count() == distinct
    assert first["rows_written"] + second["rows_written"] == distinct
    assert third["rows_written"] == 0 and third["dropped_repeats"] == third["rows_read"]
    assert any(n.startswith("order_month=") for n in os.listdir(path))
    bad_month = table.filter(F.trunc(F.to_date("order_date"), "month") != F.col("order_month")).count()
    assert bad_month == 0
    reports = refresh.load_reports(spark, path).collect()
    assert sorted(r["rows_written"] for r in reports) == sorted(
        [first["rows_written"], second["rows_written"], third["rows_written"]])
    assert all(r["rows_read"] == r["rows_written"] + r["dropped_repeats"] for r in reports)


def test_order_line_load_rejects_a_mistyped_column(spark, odd, scratch):
    batch = odd.order_lines.withColumn("quantity", F.col("quantity").cast("string"))
    with pytest.raises(SchemaError):
        refresh.load_order_lines(spark, batch, os.path.join(scratch, "lines"))
    with pytest.raises(SchemaError):
        refresh.load_order_lines(spark, odd.order_lines.drop("sku"), os.path.join(scratch, "lines"))


def test_upsert_twice_changes_nothing(spark, odd, scratch):
    path = os.path.join(scratch, "skus")
    keys, measures = refresh.UPSERT_KEYS, ["return_count", "total_refunded"]
    june = R.sku_summary(odd.amazon_returns, "2026-06-01").select(*keys, *measures)
    july = R.sku_summary(odd.amazon_returns, "2026-07-01").select(*keys, *measures)
    V.commit_frame(spark, path, refresh.stamp(june, dt.datetime(2026, 6, 1, 6)))
    once = refresh.upsert_table(spark, path, july, keys, measures, dt.datetime(2026, 7, 1, 6))
    once_rows = sorted(once.drop("inserted").collect(), key=str)
    twice = refresh.upsert_table(spark, path, july, keys, measures, dt.datetime(2026, 7, 1, 6))
    assert sorted(twice.drop("inserted").collect(), key=str) == once_rows
    assert twice.filter("inserted").count() == 0
    assert once.count() == june.unionByName(july).select(*keys).distinct().count()


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_published_reports_keep_the_last_good_version(spark, odd, scratch, fmt):
    path = os.path.join(scratch, "published")
    reports = refresh.build_returns_reports(odd)
    low = {name: 1 for name in refresh.MAIN_FLOORS}
    manifest = refresh.publish_returns_reports(spark, reports, path, "2026-07-01", low, fmt)
    counts = {name: df.count() for name, df in reports.items()}
    got = {}
    for r in manifest.collect():
        got[r["report"]] = got.get(r["report"], 0) + r["rows"]
        assert r["fresh"]
    assert got == {n: c for n, c in counts.items() if c}
    good = refresh.current_report_folder(spark, path)

    # a main report under its floor: nothing is written, the last good version stays current
    high = dict(low, amazon_skus=10 ** 9)
    assert refresh.publish_returns_reports(spark, reports, path, "2026-07-02", high, fmt=fmt).count() == 0
    assert refresh.current_report_folder(spark, path) == good

    # an empty mismatch list: both previous lists are carried over, marked not fresh
    thin = dict(reports, ebay_mismatch=reports["ebay_mismatch"].limit(0))
    carried = refresh.publish_returns_reports(spark, thin, path, "2026-07-02", low, fmt)
    rows = {(r["report"], r["ccy"]): (r["rows"], r["fresh"]) for r in carried.collect()}
    before = {(r["report"], r["ccy"]): r["rows"] for r in manifest.collect()}
    for name in refresh.MISMATCH_REPORTS:
        for (rep, ccy), n in before.items():
            if rep == name:
                assert rows[(rep, ccy)] == (n, False)
    assert refresh.current_report_folder(spark, path) != good
    assert V.current(spark, path)["seq"] == 2
    skus = spark.read.format(fmt).load(os.path.join(refresh.current_report_folder(spark, path), "amazon_skus"))
    assert skus.count() == counts["amazon_skus"]


def test_change_log_rerun_adds_nothing(spark, scratch):
    root = os.path.join(data_root(), "odd")
    log = os.path.join(scratch, "change_log")
    first = sorted(ads.ad_change_capture(spark, root, log_path=log).collect(), key=str)
    again = sorted(ads.ad_change_capture(spark, root, log_path=log).collect(), key=str)
    assert first == again
    assert len(first) == ads.change_history(spark, root).count()


def test_reports_on_the_loaded_line_table_skip_other_months(spark, odd, scratch):
    table, _ = refresh.load_order_lines(spark, odd.order_lines, os.path.join(scratch, "lines"))
    on_table = S.revenue_summary(table)
    plan = on_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "(order_month" in plan
    assert sorted(on_table.collect(), key=str) == sorted(S.revenue_summary(odd.order_lines).collect(), key=str)
    rate = R.return_rate(table, odd.amazon_returns, odd.ebay_returns)
    assert sorted(rate.collect(), key=str) == sorted(
        R.return_rate(odd.order_lines, odd.amazon_returns, odd.ebay_returns).collect(), key=str)


def test_csv_batch_loads_like_parquet(spark, odd, scratch):
    csv_dir = os.path.join(scratch, "batch_csv")
    odd.order_lines.write.option("header", "true").csv(csv_dir)
    batch = read_batch(spark, csv_dir, "order_lines", "csv")
    table, report = refresh.load_order_lines(spark, batch, os.path.join(scratch, "lines"))
    assert report["rows_read"] == odd.order_lines.count()
    assert table.count() == odd.order_lines.select("order_item_info").distinct().count()

    # a batch missing a column fails the load and leaves the table as it was
    short_dir = os.path.join(scratch, "batch_short")
    odd.order_lines.drop("sku").write.option("header", "true").csv(short_dir)
    with pytest.raises(Exception):
        refresh.load_order_lines(spark, read_batch(spark, short_dir, "order_lines", "csv"), os.path.join(scratch, "lines"))
    assert refresh.read_line_table(spark, os.path.join(scratch, "lines")).count() == table.count()
