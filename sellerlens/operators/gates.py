"""Growth gates: what holds an Amazon listing back in a half month.

The gates are asked in order and the first failed one names the listing's next
job: be found (G1, G2), be repaired (G3 to G5), or be scaled if none fails. A
gate whose figures are missing is not failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellerlens.functions.frames import join_null_safe
from sellerlens.functions.money import money_sum
from sellerlens.operators.sales import completed_lines

PERIOD = ["category_name", "market_place", "start_date"]
LISTING = ["id", "asin", "market_place", "sub_source", "start_date", "end_date", "user_name", "category_name"]
PASSED = "array<struct<gate_id:string,gate_name:string,message:string>>"


def _share(part: str, whole: str) -> Column:
    """Percentage as a double, null without a whole."""
    return F.try_divide(F.col(part) * 100.0, F.col(whole))


def _below(part: str, whole: str, all_part: str, all_whole: str) -> Column:
    """Whether part / whole is below the category's ratio, compared without division."""
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    return (F.col(whole) > 0) & (wide(part) * wide(all_whole) < wide(all_part) * wide(whole))


def _first_failed(least_query_impressions: int, all_converted: str) -> Column:
    """The first gate that a row fails; ``all_converted`` names the clicks that the category's conversions belong to."""
    col = F.col
    return (F.when((col("listing_status") != "active") | (col("inventory_units") <= 0), "G0")
            .when(col("total_query_impression_count") < least_query_impressions, "G1")
            .when((col("previous_session") > 0) & ((col("current_session") - col("previous_session")) * 100 < col("previous_session") * -15), "G2")
            .when(_below("click", "impression", "all_clicks", "all_impressions"), "G3")
            .when(_below("conversion", "click", "all_conversions", all_converted), "G4")
            .when((col("unit_sold") > 0) & (col("return_count") * 100 > col("unit_sold") * 5), "G4.5")
            .when(col("current_bsr") - col("previous_bsr") > 20, "G5"))


def evaluate_gates(gates: DataFrame, least_query_impressions: int = 1000) -> DataFrame:
    """First failed gate of every listing and half month, and its label.

    CTR and CVR are held against the category's ratio in the same marketplace
    and half month. Sessions may fall by 15%, returns reach 5% and the sales
    rank worsen by 20 places before their gates fail.
    """
    bench = gates.groupBy(*PERIOD).agg(F.sum("impression").alias("all_impressions"), F.sum("click").alias("all_clicks"),
                                       F.sum("conversion").alias("all_conversions"))
    both = gates.join(bench.toDF(*[f"b_{c}" for c in PERIOD], *bench.columns[3:]),
                      [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in PERIOD], "left")
    col, failed = F.col, _first_failed(least_query_impressions, "all_clicks")
    label = F.when(col("failed_gate").isNull(), "scaler").when(col("failed_gate") == "G0", "inactive") \
             .when(col("failed_gate").isin("G1", "G2"), "discovery").otherwise("repair")
    return both.select(*LISTING, failed.alias("failed_gate"), _share("click", "impression").alias("ctr"), _share("conversion", "click").alias("cvr"),
                       _share("return_count", "unit_sold").alias("return_rate"),
                       (_share("current_session", "previous_session") - 100).alias("session_change"),
                       (col("current_bsr") - col("previous_bsr")).alias("rank_change")).withColumn("label", label)


def gate_distribution(evaluated: DataFrame) -> DataFrame:
    """Listings per owner, half month and failed gate; those that fail none count as ``scaler``."""
    gate = F.coalesce("failed_gate", F.lit("scaler")).alias("gate")
    counts = evaluated.groupBy("user_name", "start_date", gate).agg(F.count(F.lit(1)).alias("listings"))
    return counts.withColumn("share", F.col("listings") / F.sum("listings").over(Window.partitionBy("user_name", "start_date")))


def gate_watchlist(evaluated: DataFrame) -> DataFrame:
    """Listings worth a look, one row for each list that a listing is on in a half month."""
    lists = {
        "scalers": F.col("failed_gate").isNull(),
        "high returns": F.col("return_rate") > 5,
        "worsening rank": F.col("rank_change") > 20,
        "session decline": F.col("failed_gate") == "G2",
        "low ctr": F.col("failed_gate") == "G3",
        "fading champions": (F.col("session_change") < -10) & (F.col("cvr") > 3),
    }
    on = F.array_compact(F.array(*[F.when(rule, name) for name, rule in lists.items()]))
    return evaluated.select(F.explode(on).alias("watchlist"), *evaluated.columns)


def gates_passed(gates: DataFrame) -> DataFrame:
    """Number and details of the gates in the stored results; null where the results cannot be read."""
    passed = F.from_json("results", PASSED)
    return gates.select(*LISTING, passed.alias("passed")).select(
        *LISTING, F.when(F.col("passed").isNotNull(), F.size("passed")).alias("n_passed"),
        F.array_join("passed.gate_id", ",").alias("gates"), F.array_join("passed.message", "; ").alias("messages"))


def gates_with_sales(gates: DataFrame, lines: DataFrame, least_query_impressions: int = 1000) -> DataFrame:
    """The gate that each listing fails in a half month, beside its completed Amazon sales, sessions and return rate.

    CTR and CVR are held against the ratio of the category in the same half
    month, over the rows that have both values.
    """
    period = ["start_date", "category_name"]
    both = lambda c, other: F.sum(F.when(F.col(other).isNotNull(), F.col(c)))
    bench = gates.groupBy(*period).agg(
        both("click", "impression").alias("all_clicks"), both("impression", "click").alias("all_impressions"),
        both("conversion", "click").alias("all_conversions"), both("click", "conversion").alias("all_converted"))
    judged = join_null_safe(gates, bench, period).withColumn("failed_gate", _first_failed(least_query_impressions, "all_converted"))
    sold = completed_lines(lines, sources=[1]).select("asin", "market_place", F.col("order_sub_source").alias("sub_source"), "order_id", "order_total",
                                                      F.to_date("order_date").alias("day"))
    spans = gates.select("id", "asin", "market_place", "sub_source", "start_date", "end_date")
    sales = (spans.join(sold, ["asin", "market_place", "sub_source"]).filter(F.col("day").between(F.col("start_date"), F.col("end_date")))
             .groupBy("id").agg(money_sum("order_total").cast("double").alias("revenue"), F.countDistinct("order_id").alias("orders")))
    return judged.join(sales, "id", "left").select(
        "id", "asin", "market_place", "sub_source", "start_date", "failed_gate", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).alias("orders"), F.col("current_session").alias("sessions"), _share("return_count", "unit_sold").alias("return_rate"))
