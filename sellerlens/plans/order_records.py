"""Jobs on orders with their shipping, payment and refund records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import order_records as OR
from sellerlens.sources import Tables


def orders_with_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the customer, carrier and tracking of its order."""
    t = Tables(spark, root)
    return OR.orders_with_shipping(t.order_lines, t.order_records)


def carrier_cost(spark: SparkSession, root: str) -> DataFrame:
    """Carrier charges of sold orders, each counted once, by carrier and currency."""
    t = Tables(spark, root)
    return OR.carrier_cost(t.order_lines, t.order_records)


def shopify_expense(spark: SparkSession, root: str) -> DataFrame:
    """Channel expense per Shopify order and currency, with its parts."""
    t = Tables(spark, root)
    return OR.shopify_expense(t.order_records)


def shopify_net_profit(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue minus channel expense per Shopify order."""
    t = Tables(spark, root)
    return OR.shopify_net_profit(t.order_lines, t.order_records)


def refunds_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Refund events and totals per Shopify order beside the order's value."""
    t = Tables(spark, root)
    return OR.refunds_per_order(t.order_lines, t.order_records)


def customer_returns(spark: SparkSession, root: str) -> DataFrame:
    """Orders, returned orders and return share per customer, to find serial returners."""
    t = Tables(spark, root)
    return OR.customer_returns(t.order_lines, t.order_records, t.amazon_returns, t.ebay_returns)


def landed_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, carrier cost, platform fees and net margin per order."""
    t = Tables(spark, root)
    return OR.landed_margin(t.order_lines, t.amazon_charges, t.ebay_fees, t.order_records)


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue less platform and carrier costs per channel, store and marketplace."""
    t = Tables(spark, root)
    return OR.monthly_profit(t.order_lines, t.amazon_charges, t.ebay_fees, t.order_records)


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each month of first purchase who buy again in later months."""
    t = Tables(spark, root)
    return OR.customer_cohorts(t.order_lines, t.order_records)
