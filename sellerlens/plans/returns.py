"""Return and refund jobs over the raw tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.frames import row_number_within
from sellerlens.operators import returns as R
from sellerlens.plans import versioned as V
from sellerlens.session import work_dir
from sellerlens.sources import Tables

AS_OF = R.DEFAULT_AS_OF


def conform_returns(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write the canonical returns table, partitioned by month of the return, and give it back.

    It holds every Amazon return and every current eBay return. Each run adds
    a complete new version; a stopped run leaves the last one current.
    """
    t = Tables(spark, root)
    rows = R.conform_returns(t.amazon_returns, t.ebay_returns)
    path = table_path or f"{work_dir(spark)}/returns_table/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    V.commit_frame(spark, path, rows, partition_by=["request_month"])
    return V.read_current(spark, path).select(*[c for c in rows.columns if c != "request_month"])


def reason_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Returns per platform, currency and reason in the window, with the count share."""
    t = Tables(spark, root)
    return R.reason_summary(t.amazon_returns, t.ebay_returns, as_of)


def sku_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Amazon returns per currency, SKU and ASIN with commonest reason and marketplace."""
    return R.sku_summary(Tables(spark, root).amazon_returns, as_of)


def allocate_refunds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Split each current eBay return evenly over the distinct SKUs of its order line."""
    t = Tables(spark, root)
    return R.allocate_refunds(t.ebay_returns, t.order_lines, as_of)


def allocated_sku_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """eBay returns per currency and SKU after allocation; split returns count under each SKU."""
    return R.allocated_sku_summary(allocate_refunds(spark, root, as_of))


def mismatch_candidates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Amazon SKUs whose returns say the listing misdescribes the product."""
    t = Tables(spark, root)
    return R.mismatch_candidates(t.amazon_returns, t.listings, as_of)


def bridged_mismatch_candidates(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """eBay SKUs with not-as-described returns, each return bridged to its smallest line SKU."""
    t = Tables(spark, root)
    return R.bridged_mismatch_candidates(t.ebay_returns, t.order_lines, t.listings, as_of)


# The report's review threshold (3 signal returns and 40%) first, then looser and stricter alternatives.
BADGE_THRESHOLDS = [(3, 40.0), (2, 25.0), (2, 40.0), (3, 25.0), (5, 50.0)]


def badge_thresholds(spark: SparkSession, root: str, as_of=AS_OF, thresholds=None) -> DataFrame:
    """Mismatch candidates per platform and how many the review badge flags under each threshold pair."""
    t = Tables(spark, root)
    pairs = thresholds or BADGE_THRESHOLDS
    amazon = R.badge_counts(R.mismatch_candidates(t.amazon_returns, t.listings, as_of), pairs)
    ebay = R.badge_counts(R.bridged_mismatch_candidates(t.ebay_returns, t.order_lines, t.listings, as_of), pairs)
    return amazon.select(F.lit("amazon").alias("platform"), "*").unionByName(
        ebay.select(F.lit("ebay").alias("platform"), "*"))


def carried_titles(spark: SparkSession, root: str, previous_as_of="2026-06-01", as_of=AS_OF) -> DataFrame:
    """The Amazon mismatch list of ``as_of`` with titles carried over from the list of ``previous_as_of``.

    Readers keep seeing the title they saw last time: the previous list's
    title for the SKU, else for the ASIN, else the fresh listing title.
    """
    t = Tables(spark, root)
    previous = R.mismatch_candidates(t.amazon_returns, t.listings, previous_as_of)
    previous = row_number_within(previous, [], R.mismatch_order(), "position")
    fresh = R.mismatch_candidates(t.amazon_returns, t.listings, as_of)
    return R.carry_forward(fresh, previous)


def reason_concentration(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per currency and reason: returns, SKUs affected and returns per SKU."""
    return R.reason_concentration(Tables(spark, root).amazon_returns, as_of)


def true_cost(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per currency and reason: refunds, return-label costs and their sum."""
    return R.true_cost(Tables(spark, root).amazon_returns, as_of)


def open_returns(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Returns whose status is set and is not ``CLOSED``, by platform, status and currency."""
    t = Tables(spark, root)
    return R.open_returns(t.amazon_returns, t.ebay_returns, as_of)


def return_comments(spark: SparkSession, root: str, as_of=AS_OF, n: int = 50) -> DataFrame:
    """The ``n`` largest-refund returns that carry a buyer comment, with their SKU."""
    t = Tables(spark, root)
    return R.return_comments(t.amazon_returns, t.ebay_returns, t.order_lines, as_of, n=n)


def refund_coverage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per platform and currency: how many returns have no refund amount yet."""
    t = Tables(spark, root)
    return R.refund_coverage(t.amazon_returns, t.ebay_returns, as_of)


def top_returned(spark: SparkSession, root: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` most returned SKUs per currency, with a full tie-break."""
    return R.top_returned(Tables(spark, root).amazon_returns, as_of, n=n)


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return trend over all history per month, platform and currency."""
    t = Tables(spark, root)
    return R.monthly_returns(t.amazon_returns, t.ebay_returns)


def returns_by_dimension(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Returns by marketplace and store, with the share of the platform's returns per currency."""
    t = Tables(spark, root)
    return R.returns_by_dimension(t.amazon_returns, t.ebay_returns, as_of)


def return_details(spark: SparkSession, root: str, start="2026-06-01", end="2026-06-08") -> DataFrame:
    """Current return rows of both platforms with request date in [start, end)."""
    t = Tables(spark, root)
    return R.return_details(t.amazon_returns, t.ebay_returns, start, end)


def revenue_at_risk(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each return beside the order lines of its order (detail only, nothing summed)."""
    t = Tables(spark, root)
    return R.revenue_at_risk(t.amazon_returns, t.ebay_returns, t.order_lines, as_of)


def return_rate(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Per channel and SKU: share of completed orders in the last ``days`` with any return."""
    t = Tables(spark, root)
    return R.return_rate(t.order_lines, t.amazon_returns, t.ebay_returns, as_of, days)


def refund_ledger(spark: SparkSession, root: str) -> DataFrame:
    """What each Amazon refund cost, per order line and currency, from settlement charges."""
    t = Tables(spark, root)
    return R.refund_ledger(t.amazon_returns, t.amazon_charges)


def refund_posting_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Whether and when each Amazon refund reached the ledger; fills missing amounts from it."""
    t = Tables(spark, root)
    return R.refund_posting_status(t.amazon_returns, t.amazon_charges, as_of)


def returns_breakdown(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Subtotals per currency at platform, marketplace and store level in one pass."""
    t = Tables(spark, root)
    return R.returns_breakdown(t.amazon_returns, t.ebay_returns, as_of)


def report_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Headline figures per platform and currency: returns, total, average and largest refund."""
    t = Tables(spark, root)
    return R.report_kpis(t.amazon_returns, t.ebay_returns, as_of)


def report_slice(spark: SparkSession, root: str, as_of=AS_OF, ccy: str = "GBP", search: str = "hx",
                 min_refund: float = 0.0, page: int = 1, page_size: int = 25) -> DataFrame:
    """One page of the SKU report after search and refund filters, sorted by return count."""
    return R.report_slice(sku_summary(spark, root, as_of), ccy=ccy, search=search, min_refund=min_refund,
                          page=page, page_size=page_size)


def refund_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of refunds per platform, currency and reason."""
    t = Tables(spark, root)
    return R.refund_percentiles(t.amazon_returns, t.ebay_returns)
