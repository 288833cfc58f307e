"""Revenue, fee and profit jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import sales as SL
from sellerlens.sources import Tables

START, END = SL.DEFAULT_START, SL.DEFAULT_END


def revenue_summary(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Completed revenue, units, lines and orders per channel, marketplace and store."""
    return SL.revenue_summary(Tables(spark, root).order_lines, start, end)


def fulfilment_split(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Amazon completed sales split into FBA and merchant-fulfilled per marketplace."""
    return SL.fulfilment_split(Tables(spark, root).order_lines, start, end)


def compare_periods(spark: SparkSession, root: str, as_of=END) -> DataFrame:
    """Last full month against the month before, per channel and marketplace."""
    return SL.compare_periods(Tables(spark, root).order_lines, as_of)


def amazon_fee_breakdown(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Signed settlement amounts per ASIN, event and charge type."""
    t = Tables(spark, root)
    return SL.amazon_fee_breakdown(t.amazon_charges, t.order_lines, start, end)


def amazon_net_profit(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Net profit per Amazon order: completed revenue plus fees and refund impact."""
    t = Tables(spark, root)
    return SL.amazon_net_profit(t.order_lines, t.amazon_charges, start, end)


def ebay_fee_breakdown(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """eBay fees per item, transaction type and fee type; debits and credits apart."""
    return SL.ebay_fee_breakdown(Tables(spark, root).ebay_fees, start, end)


def ebay_net_profit(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Net profit per eBay order: revenue - sale fees - net ad fees + refund fee reversals."""
    t = Tables(spark, root)
    return SL.ebay_net_profit(t.order_lines, t.ebay_fees, start, end)


def sku_health(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Per Amazon base SKU: revenue, allocated fees, ad spend, net profit and days of stock."""
    t = Tables(spark, root)
    return SL.sku_health(t.order_lines, t.amazon_charges, t.ad_daily, t.stock_levels, start, end)
