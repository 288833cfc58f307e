"""Data-quality checks: grains, join fan-out, key coverage, profiles, reconciliation, diffs, floors.

Each check returns a small report table, so it can run beside the reports it
guards and be published or alerted on like any other output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe, row_number_within
from sellerlens.functions.money import cents, exact, exact_sum, int_ratio, money_sum, pct
from sellerlens.operators.returns import (amazon_rows, default_report_order, ebay_rows, line_candidates,
                                          platform_returns, window_start, DEFAULT_AS_OF)

ORDER_ATTRIBUTES = ("order_date", "order_sub_source", "market_place", "order_status", "user_name", "fba_sales")
LOAD_REQUIRED = ("order_id", "sku", "order_date", "quantity", "item_price")


def _stack(df: DataFrame, keep: list[str], pairs: list[tuple[str, list]]) -> DataFrame:
    """Turn one row of per-column measures into one row per column."""
    rows = [F.struct(F.lit(name).alias("column_name"), *[c.alias(f"m{i}") for i, c in enumerate(cols)])
            for name, cols in pairs]
    return df.select(*keep, F.explode(F.array(*rows)).alias("x")).select(*keep, "x.*")


def grain_check(df: DataFrame, grain: str = "order_id", columns=ORDER_ATTRIBUTES) -> DataFrame:
    """Per column, how many groups of ``grain`` hold more than one distinct non-null value.

    One pass: per group, a column varies exactly when its min and max differ.
    """
    per = df.filter(F.col(grain).isNotNull()).groupBy(grain).agg(
        *[(F.min(c) != F.max(c)).alias(c) for c in columns])
    tot = per.agg(F.count(F.lit(1)).alias("groups"),
                  *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in columns])
    out = _stack(tot, ["groups"], [(c, [F.col(c)]) for c in columns])
    return out.select("column_name", "groups", F.col("m0").alias("varying_groups"),
                      (F.col("m0") == 0).alias("safe"))


def fanout_audit(ebay: DataFrame, lines: DataFrame) -> DataFrame:
    """How much joining eBay returns to order lines on order id alone inflates refunds."""
    rets = ebay_rows(ebay).select("return_id", "order_id", "ccy", F.coalesce("refund", F.lit(0.0)).alias("refund"))
    n = lines.join(rets.select("order_id").distinct(), "order_id", "left_semi") \
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    joined = rets.join(n, "order_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    agg = joined.groupBy("ccy").agg(
        F.count(F.lit(1)).alias("returns"),
        money_sum("refund").alias("true_total"),
        F.round(F.sum(exact("refund") * F.greatest("n", F.lit(1))), 2).cast("decimal(18,2)").alias("naive_total"),
        F.count_if(F.col("n") > 1).alias("fanout_returns"),
        F.countDistinct(F.when(F.col("n") > 1, F.col("order_id"))).alias("fanout_orders"),
    )
    infl = int_ratio(cents(F.col("naive_total") - F.col("true_total")), cents("true_total"), 2, 100).cast("double")
    return agg.select("ccy", "returns", "true_total", "naive_total", "fanout_returns", "fanout_orders",
                      infl.alias("inflation_pct"))


def bridge_coverage(ebay: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """How current eBay returns resolve to SKUs through order lines: one, several or none."""
    rets = ebay_rows(ebay, start=window_start(as_of, months)).drop("sku")
    n = line_candidates(rets, lines).select("order_id", "item_id", "n_skus").distinct()
    joined = rets.join(n, ["order_id", "item_id"], "left").withColumn("n", F.coalesce("n_skus", F.lit(0)))
    match = F.when(F.col("n") == 1, "one").when(F.col("n") > 1, "several").otherwise("none")
    agg = joined.groupBy("ccy", match.alias("match")).agg(F.count(F.lit(1)).alias("returns"),
                                                          money_sum("refund").alias("refund"))
    total = F.sum("returns").over(Window.partitionBy("ccy"))
    return agg.select("ccy", "match", "returns", pct(F.col("returns"), total, 1).cast("double").alias("share_pct"),
                      "refund")


def key_overlap(amazon: DataFrame, ebay: DataFrame, lines: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Share of return keys found in order lines; gates whether return rates can be trusted."""
    a_keys = amazon.select("sku").filter(F.col("sku").isNotNull()).distinct()
    a_seen = lines.filter(F.col("source") == 1).select("sku").distinct().withColumn("__f", F.lit(1))
    e_keys = ebay.filter(F.col("res_his_order") == 0).select(
        "order_id", F.col("item_id").cast("string").alias("item_id")).distinct()
    e_seen = lines.select("order_id", "item_id").distinct().withColumn("__f", F.lit(1))

    def row(name, keys, seen, on):
        return keys.join(seen, on, "left").agg(
            F.count(F.lit(1)).alias("left_keys"), F.count("__f").alias("found")).select(F.lit(name).alias("check"), "*")

    out = row("amazon_sku", a_keys, a_seen, ["sku"]).unionByName(row("ebay_line", e_keys, e_seen, ["order_id", "item_id"]))
    share = int_ratio("found", "left_keys", 4).cast("double")
    return out.select("check", "left_keys", "found", share.alias("share"),
                      F.coalesce(share >= F.lit(min_share), F.lit(False)).alias("passes"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Fill rate and distinct values of every column, in table order."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.countDistinct(F.col(c)).alias(f"d{i}")]
    one = df.agg(*aggs)
    out = _stack(one, ["rows"], [(c, [F.col(f"n{i}"), F.col(f"d{i}")]) for i, c in enumerate(cols)])
    return out.select("column_name", "rows", F.col("m0").alias("non_null"),
                      pct(F.col("m0"), F.col("rows"), 1).cast("double").alias("fill_pct"),
                      F.col("m1").alias("distinct_values"))


def reconcile(reasons: DataFrame, amazon_skus: DataFrame, ebay_skus: DataFrame, amazon: DataFrame, ebay: DataFrame,
              as_of=DEFAULT_AS_OF, months: int = 3, tolerance: float = 0.10) -> DataFrame:
    """Report totals per platform and currency: reason table vs source rows, SKU table vs reason table."""
    src = platform_returns(amazon, ebay, start=window_start(as_of, months)).groupBy("platform", "ccy").agg(
        money_sum("refund").alias("source_total"))
    rsn = reasons.groupBy("platform", "ccy").agg(F.sum("total_refunded").cast("decimal(18,2)").alias("reason_total"))
    skus = amazon_skus.select(F.lit("amazon").alias("platform"), "ccy", "total_refunded") \
        .unionByName(ebay_skus.select(F.lit("ebay").alias("platform"), "ccy", "total_refunded")) \
        .groupBy("platform", "ccy").agg(F.sum("total_refunded").cast("decimal(18,2)").alias("sku_total"))
    out = src.join(rsn, ["platform", "ccy"], "full").join(skus, ["platform", "ccy"], "full")
    z = lambda c: F.coalesce(c, F.lit(0).cast("decimal(18,2)"))
    out = out.select("platform", "ccy", z("source_total").alias("source_total"), z("reason_total").alias("reason_total"),
                     z("sku_total").alias("sku_total"))
    out = out.withColumn("reason_diff", (F.col("reason_total") - F.col("source_total")).cast("decimal(18,2)")) \
             .withColumn("sku_diff", (F.col("sku_total") - F.col("reason_total")).cast("decimal(18,2)"))
    tol = F.lit(tolerance).cast("decimal(18,2)")
    return out.withColumn("ok", (F.abs("reason_diff") <= tol) & (F.abs("sku_diff") <= tol))


def diff_snapshots(old: DataFrame, new: DataFrame, keys: list[str], rank_by: list[str], order) -> DataFrame:
    """Added, removed and changed rows between two runs, the changed columns and rank moves.

    Keys match null-safely (a null ASIN equals a null ASIN). Each run is
    ranked within ``rank_by`` by ``order`` on its own before the comparison.
    """
    values = [c for c in new.columns if c not in keys]
    o = row_number_within(old, rank_by, order, "__rank").select(
        *[F.col(k).alias(f"ok_{k}") for k in keys], *[F.col(c).alias(f"o_{c}") for c in values],
        F.col("__rank").alias("old_rank"), F.lit(True).alias("__in_old"))
    n = row_number_within(new, rank_by, order, "__rank").select(
        *[F.col(k).alias(f"nk_{k}") for k in keys], *[F.col(c).alias(f"n_{c}") for c in values],
        F.col("__rank").alias("new_rank"), F.lit(True).alias("__in_new"))
    cond = reduce(lambda a, b: a & b, [o[f"ok_{k}"].eqNullSafe(n[f"nk_{k}"]) for k in keys])
    both = o.join(n, cond, "full")
    in_old = F.coalesce("__in_old", F.lit(False))
    in_new = F.coalesce("__in_new", F.lit(False))
    key_cols = [F.when(in_old, F.col(f"ok_{k}")).otherwise(F.col(f"nk_{k}")).alias(k) for k in keys]
    diffs = [F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in values]
    changed = F.concat_ws(",", *diffs)
    status = (F.when(~in_old, "added").when(~in_new, "removed")
               .when(changed != "", "changed").otherwise("same"))
    return both.select(*key_cols, status.alias("status"),
                       F.when(status == "changed", changed).otherwise(F.lit("")).alias("changed_columns"),
                       "old_rank", "new_rank", (F.col("old_rank") - F.col("new_rank")).cast("int").alias("rank_move"))


def check_floors(counts: DataFrame, floors: dict[str, int]) -> DataFrame:
    """Row count of each report against its floor; an empty report always fails."""
    spark = counts.sparkSession
    fl = spark.createDataFrame([(k, int(v)) for k, v in floors.items()], "report string, floor bigint")
    out = fl.join(counts, "report", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    return out.select("report", "rows", "floor", ((F.col("rows") > 0) & (F.col("rows") >= F.col("floor"))).alias("passes"))


def load_check(lines: DataFrame, key: str = "order_item_info", required=LOAD_REQUIRED,
               batch_col: str = "synced_at") -> DataFrame:
    """Per load batch and required column: rows, duplicate keys and nulls."""
    per = lines.groupBy(F.to_date(batch_col).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("distinct_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(required)])
    out = _stack(per, ["batch_date", "rows", "distinct_keys"], [(c, [F.col(f"z{i}")]) for i, c in enumerate(required)])
    return out.select("batch_date", "column_name", "rows", "distinct_keys",
                      (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"), F.col("m0").alias("nulls"))


def approx_order_reach(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct orders and SKUs per marketplace and month.

    Theta sketches keep memory per group fixed. They count exactly up to
    ``2 ** precision`` distinct values and within about 1% beyond.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    distinct = lambda c: F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, precision)), F.lit(0)).cast("bigint")
    return lines.groupBy("market_place", month).agg(
        F.count(F.lit(1)).alias("lines"), distinct("order_id").alias("orders"), distinct("sku").alias("skus"))
