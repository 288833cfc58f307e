"""Listing texts, the shopping product feed and the bid automation's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one
from sellerlens.functions.money import dec_ratio, money_sum
from sellerlens.operators.order_records import of_kind
from sellerlens.operators.returns import _date_bounds

VALUE = "decimal(18,4)"


def listing_bullets(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Bullet points of each well-mapped listing row with their position.

    The display order is a number stored as text; points without a readable one come last.
    """
    bullets = of_kind(records, "bullets").filter(F.trim("points") != "").select(
        F.col("listing_id").alias("id"), "points", F.col("id").alias("bullet_id"), F.trim("view_order").try_cast("int").alias("view_order"))
    order = Window.partitionBy("id").orderBy(F.col("view_order").asc_nulls_last(), "bullet_id")
    placed = bullets.withColumn("position", F.row_number().over(order)).drop("bullet_id", "view_order")
    return listings.filter(F.col("wrong_sku") == 0).select("id", "ref_id", "market_place", "sub_source", "title").join(placed, "id")


def shopping_performance(ad_daily: DataFrame, records: DataFrame, start=None, end=None,
                         customer_id: int | None = None, by_group: bool = False) -> DataFrame:
    """Shopping metrics per product with its feed fields, for active merchant accounts.

    A product can be in the feed of several merchants and languages. It takes
    its fields from the first such row, so its metrics count once;
    ``customer_id`` keeps the feed of one ads account. ``by_group`` sums the
    variants of a group, and a product without a group stays on its own. All
    dates count unless ``start`` or ``end`` is given.
    """
    merchants = of_kind(records, "merchants").filter(F.col("is_active") == 1)
    if customer_id is not None:
        merchants = merchants.filter(F.col("customer_id") == customer_id)
    accounts = merchants.groupBy("merchant_id").agg(F.min("customer_name").alias("account"))
    feed = of_kind(records, "feed_products").select(
        "id", "merchant_id", F.lower("product_id").alias("product_id"), "title", "brand", "product_category", "availability",
        "item_group_id", "price", F.col("currency").alias("ccy"))
    products = pick_one(feed.join(accounts, "merchant_id"), ["product_id"], [F.col("id").asc()]).drop("id", "merchant_id")
    facts = ad_daily.filter((F.col("source") == 3) & (F.col("record_type") == "product") & _date_bounds("date", start, end, False))
    measures = ["impressions", "clicks", "spend", "sales", "orders"]
    rows = facts.groupBy(F.lower("record_id").alias("product_id")).agg(*[F.sum(m).alias(m) for m in measures]).join(products, "product_id")
    if by_group:
        group = F.coalesce(F.col("item_group_id").cast("string"), "product_id")
        fields = [F.min_by(c, "product_id").alias(c) for c in ("title", "brand", "product_category", "account")]
        rows = rows.groupBy(group.alias("product_group")).agg(F.count(F.lit(1)).alias("products"), *fields, *[F.sum(m).alias(m) for m in measures])
    return rows.withColumn("acos", dec_ratio("spend", "sales", 2, 100)).withColumn("roas", dec_ratio("sales", "spend", 2))


def automation_actions(records: DataFrame) -> DataFrame:
    """Firings of the bid automation's rules by action, outcome and actor.

    ``value_change`` sums new less old value where both are numbers (bids and
    budgets, not statuses). The other sums are the metrics that fired the rules.
    """
    actor = F.when(F.col("applied_by") == "0", "automatic").when(F.col("applied_by").isNotNull(), "manual").otherwise("unknown")
    change = F.col("new_value").try_cast(VALUE) - F.col("old_value").try_cast(VALUE)
    return of_kind(records, "ad_actions").withColumn("change", change).groupBy(
        "source", "action_type", "rule_triggered", F.col("status").alias("outcome"), actor.alias("actor")).agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("change") > 0).alias("raised"), F.count_if(F.col("change") < 0).alias("lowered"),
        money_sum("change").alias("value_change"), F.sum("perf_primary_impressions").alias("impressions"),
        F.sum("perf_primary_clicks").alias("clicks"), money_sum("perf_primary_spend").alias("spend"),
        money_sum("perf_primary_sales").alias("sales"), F.sum("perf_primary_orders").alias("orders"))
