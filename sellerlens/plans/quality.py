"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import quality as DQ
from sellerlens.operators import returns as R
from sellerlens.sources import Tables

AS_OF = R.DEFAULT_AS_OF

# Minimum rows of the four main returns reports; an empty report always fails.
REPORT_FLOORS = {"amazon_reasons": 40, "ebay_reasons": 20, "amazon_skus": 900, "ebay_skus": 250}


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how many groups of ``grain`` hold more than one distinct non-null value."""
    return DQ.grain_check(Tables(spark, root).order_lines)


def fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """How much joining eBay returns to order lines on order id alone inflates refunds."""
    t = Tables(spark, root)
    return DQ.fanout_audit(t.ebay_returns, t.order_lines)


def bridge_coverage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How current eBay returns resolve to SKUs through order lines: one, several or none."""
    t = Tables(spark, root)
    return DQ.bridge_coverage(t.ebay_returns, t.order_lines, as_of)


def key_overlap(spark: SparkSession, root: str, min_share: float = 0.9) -> DataFrame:
    """Share of return keys found in order lines; gates whether return rates can be trusted."""
    t = Tables(spark, root)
    return DQ.key_overlap(t.amazon_returns, t.ebay_returns, t.order_lines, min_share)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fill rate and distinct values of every column, in table order."""
    return DQ.profile_columns(Tables(spark, root).amazon_returns)


def reconcile_reports(spark: SparkSession, root: str, as_of=AS_OF, tolerance: float = 0.10) -> DataFrame:
    """Per-currency totals of the reason and SKU reports against the raw returns they came from."""
    t = Tables(spark, root)
    reasons = R.reason_summary(t.amazon_returns, t.ebay_returns, as_of)
    amazon_skus = R.sku_summary(t.amazon_returns, as_of)
    ebay_skus = R.allocated_sku_summary(R.allocate_refunds(t.ebay_returns, t.order_lines, as_of))
    return DQ.reconcile(reasons, amazon_skus, ebay_skus, t.amazon_returns, t.ebay_returns, as_of, tolerance=tolerance)


def diff_snapshots(spark: SparkSession, root: str, old_as_of="2026-06-01", new_as_of=AS_OF) -> DataFrame:
    """Added, removed and changed rows between two runs, the changed columns and rank moves."""
    amazon = Tables(spark, root).amazon_returns
    old, new = R.sku_summary(amazon, old_as_of), R.sku_summary(amazon, new_as_of)
    return DQ.diff_snapshots(old, new, ["ccy", "sku", "asin"], ["ccy"], R.default_report_order())


def _report_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Row counts of the four main returns reports."""
    t = Tables(spark, root)
    reasons = R.reason_summary(t.amazon_returns, t.ebay_returns, as_of)
    counts = reasons.groupBy(F.concat(F.col("platform"), F.lit("_reasons")).alias("report")).agg(
        F.count(F.lit(1)).alias("rows"))
    skus = R.sku_summary(t.amazon_returns, as_of).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("amazon_skus").alias("report"), "rows")
    ebay = R.allocated_sku_summary(R.allocate_refunds(t.ebay_returns, t.order_lines, as_of)) \
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ebay_skus").alias("report"), "rows")
    return counts.unionByName(skus).unionByName(ebay)


def check_floors(spark: SparkSession, root: str, as_of=AS_OF, floors: dict | None = None) -> DataFrame:
    """Row count of each report against its floor; an empty report always fails."""
    return DQ.check_floors(_report_counts(spark, root, as_of), floors or REPORT_FLOORS)


def load_check(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch and required column: rows, duplicate keys and nulls."""
    return DQ.load_check(Tables(spark, root).order_lines)


def approx_order_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct orders and SKUs per marketplace and month."""
    return DQ.approx_order_reach(Tables(spark, root).order_lines)
