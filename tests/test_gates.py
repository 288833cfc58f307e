"""Growth gates on made-up listings: one fails each gate, one passes all, one lacks its figures."""

from sellerlens.operators import gates as G
from sellerlens.sources import declared_ddl

PASSING = dict(market_place="UK", sub_source=11, listing_status="active", inventory_units=5, total_query_impression_count=1000, impression=1000,
               click=100, conversion=10, current_session=85, previous_session=100, current_bsr=120, previous_bsr=100, return_count=1, unit_sold=20,
               user_name="ann", category_name="Lamps")
CHANGES = {"scaler": {}, "G0": {"inventory_units": 0}, "G1": {"total_query_impression_count": 999}, "G2": {"current_session": 84},
           "G3": {"click": 90, "conversion": 9}, "G4": {"conversion": 8}, "G4.5": {"return_count": 2}, "G5": {"current_bsr": 121}}


def listings(spark):
    columns = [c.split()[0].strip("`") for c in declared_ddl("gates").split(", ")]
    rows = [PASSING | change | {"asin": name} for name, change in CHANGES.items()]
    # A second category in which nothing but the status is known.
    rows.append({"asin": "unknown", "listing_status": "active"})
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], declared_ddl("gates"))


def test_each_gate_fails_its_listing_only(spark):
    found = {r.asin: r.failed_gate for r in G.evaluate_gates(listings(spark)).collect()}
    # The category's ratios lie just below the passing listing's, since two others pull them down.
    assert found == {name: None if name == "scaler" else name for name in CHANGES} | {"unknown": None}


def test_watchlists_and_distribution(spark):
    evaluated = G.evaluate_gates(listings(spark))
    lists = {(r.watchlist, r.asin) for r in G.gate_watchlist(evaluated).collect()}
    assert {a for w, a in lists if w == "scalers"} == {"scaler", "unknown"}
    assert {a for w, a in lists if w == "high returns"} == {"G4.5"}
    assert {a for w, a in lists if w == "worsening rank"} == {"G5"}
    assert ("fading champions", "G2") in lists and ("session decline", "G2") in lists and ("low ctr", "G3") in lists
    counts = {(r.user_name, r.gate): r.listings for r in G.gate_distribution(evaluated).collect()}
    assert counts[("ann", "scaler")] == 1 and counts[(None, "scaler")] == 1 and sum(counts.values()) == 9


def test_stored_results_that_cannot_be_read_are_null(spark):
    texts = ['[{"gate_id": "G0", "gate_name": "x", "message": "ok"}]', "[]", '[{"gate_id": "G0", "ga', "", None]
    base = listings(spark).limit(1).drop("results")
    rows = base.crossJoin(spark.createDataFrame(list(enumerate(texts)), "n int, results string")).drop("id").withColumnRenamed("n", "id")
    found = {r.id: r.n_passed for r in G.gates_passed(rows).collect()}
    assert found == {0: 1, 1: 0, 2: None, 3: None, 4: None}
