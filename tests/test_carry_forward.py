"""Titles carried from the previous list: by SKU (last wins), else by listing id (first wins), else fresh."""

import os

from sellerlens.functions.frames import row_number_within
from sellerlens.operators import returns as R
from sellerlens.plans import returns
from tests.conftest import data_root


def brute_force(fresh_rows, previous_rows):
    by_sku, by_id = {}, {}
    for r in sorted(previous_rows, key=lambda r: r["position"]):
        v = (r["title"] or "").strip()
        if not v:
            continue
        by_sku[r["sku"]] = v
        if r["asin"] is not None:
            by_id.setdefault(r["asin"], v)
    out = {}
    for r in fresh_rows:
        own = (r["title"] or "").strip()
        out[(r["sku"], r["asin"], r["market_place"])] = by_sku.get(r["sku"]) or by_id.get(r["asin"]) or own or ""
    return out


def test_hand_made_priorities(spark):
    # made-up list rows
    previous = spark.createDataFrame([
        ("S1", "A1", "UK", 1, "Old One"), ("S1", "A9", "UK", 5, "Old One Later"),
        ("S2", "A2", "UK", 2, "By Id First"), ("S3", "A2", "UK", 3, "By Id Second"),
        ("S4", "A4", "UK", 4, "   "),
    ], "sku string, asin string, market_place string, position int, title string")
    fresh = spark.createDataFrame([
        ("S1", "A1", "UK", "New One"), ("S5", "A2", "UK", "New Five"),
        ("S4", "A4", "UK", "  Fresh Four  "), ("S6", None, "UK", None),
    ], "sku string, asin string, market_place string, title string")
    got = {r["sku"]: (r["title"], r["title_source"]) for r in R.carry_forward(fresh, previous).collect()}
    assert got == {"S1": ("Old One Later", "previous_sku"), "S5": ("By Id First", "previous_id"),
                   "S4": ("Fresh Four", "fresh"), "S6": ("", "none")}


def test_job_matches_brute_force(spark):
    root = os.path.join(data_root(), "sf0.01")
    previous = row_number_within(returns.mismatch_candidates(spark, root, as_of="2026-06-01"), [],
                                 R.mismatch_order(), "position").collect()
    fresh = returns.mismatch_candidates(spark, root).collect()
    got = returns.carried_titles(spark, root).collect()
    assert len(got) == len(fresh)
    expected = brute_force(fresh, previous)
    assert {(r["sku"], r["asin"], r["market_place"]): r["title"] for r in got} == expected
