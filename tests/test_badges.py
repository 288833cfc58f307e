"""Badge counts under several thresholds equal a row-by-row count over the candidate lists."""

import os

import pytest

from sellerlens.plans import returns
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_badge_counts_match_the_candidate_rows(spark, dataset):
    root = os.path.join(data_root(), dataset)
    lists = {"amazon": returns.mismatch_candidates(spark, root).collect(),
             "ebay": returns.bridged_mismatch_candidates(spark, root).collect()}
    got = returns.badge_thresholds(spark, root).collect()
    assert len(got) == 2 * len(returns.BADGE_THRESHOLDS)
    for r in got:
        rows = lists[r["platform"]]
        assert r["candidates"] == len(rows)
        expected = sum(1 for c in rows if c["nad_count"] >= r["min_count"] and float(c["pct_nad"]) >= r["min_pct"])
        assert r["badged"] == expected
    default = [r for r in got if (r["min_count"], r["min_pct"]) == (3, 40.0)]
    for r in default:
        assert r["badged"] == sum(1 for c in lists[r["platform"]] if c["badge"])
