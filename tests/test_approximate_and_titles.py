"""Jobs with no exact SQL: approximate counts and percentiles against brute force, display titles on hand-made rows."""

import math
import os

import pytest

from sellerlens.operators import catalog as C
from sellerlens.plans import catalog, quality, returns
from tests.compare import duck
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_order_reach_within_tolerance(spark, dataset):
    root = os.path.join(data_root(), dataset)
    exact = duck(root).execute("""
        SELECT market_place, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
               count(DISTINCT order_id) AS orders, count(DISTINCT sku) AS skus
        FROM order_lines GROUP BY ALL""").fetchall()
    got = {(r["market_place"], r["month"]): r for r in quality.approx_order_reach(spark, root).collect()}
    assert len(got) == len(exact)
    for mp, month, lines, orders, skus in exact:
        r = got[(mp, month)]
        assert r["lines"] == lines
        for est, true in ((r["orders"], orders), (r["skus"], skus)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_refund_percentiles_are_refunds_in_the_rank_band(spark, dataset):
    root = os.path.join(data_root(), dataset)
    rows = duck(root).execute("""
        SELECT 'amazon', coalesce(currency, 'UNSPECIFIED'), regexp_replace(reason, '^CR-', ''), refunded_amount
        FROM amazon_returns WHERE refunded_amount IS NOT NULL
        UNION ALL
        SELECT 'ebay', coalesce(seller_currency, 'UNSPECIFIED'), reason, seller_refund_amount
        FROM ebay_returns WHERE res_his_order = 0 AND seller_refund_amount IS NOT NULL""").fetchall()
    groups = {}
    for platform, ccy, reason, refund in rows:
        groups.setdefault((platform, ccy, reason), []).append(refund)
    got = returns.refund_percentiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["platform"], r["ccy"], r["reason"])])
        n = len(values)
        assert r["n"] == n
        band = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a refund of its group"
            assert min(abs(k - target) for k in ranks) <= band


LISTING_COLS = ("id bigint, ref_id string, sku string, mapped_sku string, which_channel int, market_place string, "
                "sub_source bigint, wrong_sku bigint, title string")


def test_titles_follow_source_priority(spark):
    # made-up listings, one per priority case
    rows = [
        (1, "A1", "HX1", None, 1, "Amazon.de", 11, 0, "Garden Hose 20m"),          # own clean
        (2, "E1", "HX2-UK", None, 2, "EBAY_GB", 21, 0, "Ã©tau"),                    # garbled: falls to UK Amazon
        (3, "A2", "HX2-UK", None, 1, "Amazon.co.uk", 11, 0, "Garden Rake Steel"),
        (4, "E2", "HX3-FBA", None, 2, "EBAY_GB", 21, 0, "Ã©pÃ©e"),                  # garbled: falls to sibling
        (5, "A3", "HX3", None, 1, "Amazon.fr", 11, 0, "Trowel Set"),
        (6, "E3", "HX4", None, 2, "EBAY_GB", 21, 0, "   "),                         # blank: falls to any Amazon
        (7, "A4", "HX4", None, 1, "Amazon.es", 11, 0, "Ã±ora BOX"),
        (8, "E4", "HX5", None, 2, "EBAY_GB", 21, 0, "Ã¼ber Pot"),                   # only its own garbled title
        (9, "E5", "HX6", None, 2, "EBAY_GB", 21, 1, "Wrong Sku Listing"),           # wrong SKU: left out
        (10, "E6", "OLD", "HX1", 2, "EBAY_GB", 21, 0, None),                        # mapped SKU, no title
        (11, "E7", "HX7", None, 2, "EBAY_GB", 21, 0, "GARDEN RAKE"),                # capitals are a good title
        (13, "E9", "HX9", None, 2, "EBAY_GB", 21, 0, "CAFETEIRA SÃO PAULO"),        # a correct capital with a tilde
        (12, "E8", "HX8", None, 2, "EBAY_GB", 21, 0, "庭用ホース"),                  # so is a script without case
    ]
    df = spark.createDataFrame(rows, LISTING_COLS)
    got = {(r["ref_id"], r["sku"]): (r["title"], r["title_source"]) for r in C.resolve_titles(df).collect()}
    assert got[("A1", "HX1")] == ("Garden Hose 20m", "own")
    assert got[("E1", "HX2-UK")] == ("Garden Rake Steel", "amazon_uk")
    assert got[("E2", "HX3-FBA")] == ("Trowel Set", "sibling")
    assert got[("E3", "HX4")] == ("Ã±ora BOX", "amazon_any")
    assert got[("E4", "HX5")] == ("Ã¼ber Pot", "own_garbled")
    assert got[("E6", "HX1")] == ("Garden Hose 20m", "sibling")
    assert got[("E7", "HX7")] == ("GARDEN RAKE", "own") and got[("E8", "HX8")] == ("庭用ホース", "own")
    assert got[("E9", "HX9")] == ("CAFETEIRA SÃO PAULO", "own")
    assert not any(ref == "E5" for ref, _ in got)


def test_titles_one_row_per_listing_and_sku(spark):
    df = catalog.resolve_titles(spark, os.path.join(data_root(), "odd"))
    keys = C.LISTING_KEY + ["sku"]
    assert df.count() == df.select(*keys).distinct().count()
