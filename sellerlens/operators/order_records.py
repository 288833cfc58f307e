"""Shipping, payment and refund records beside the orders they belong to.

Costs are summed per order before they meet its revenue, so an order with
several lines never multiplies them. An order has one shipping record; of
repeated ones the smallest id counts. Amounts in different currencies are not
added up: reports either group by currency or mark the order as mixed. Where a
report takes ``start`` and ``end``, it covers all dates unless they are given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one
from sellerlens.functions.money import WIDE, exact, exact_sum, money_sum
from sellerlens.operators.sales import COMPLETED, EBAY_AD_FEES, SALE_CHARGES, charge_name, completed_lines, orders_sold

ORDER = ["source", "order_id"]
MONEY = "decimal(18,2)"


def of_kind(records: DataFrame, kind: str) -> DataFrame:
    return records.filter(F.col("kind") == kind)


def shipping_records(records: DataFrame) -> DataFrame:
    """The one shipping record of every order."""
    rows = of_kind(records, "shipments").filter(F.col("order_id").isNotNull())
    return pick_one(rows, ["order_id"], [F.col("id").asc()])


def orders_with_shipping(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Every order line once, with the customer, carrier and tracking of its order; lines without a record stay."""
    ship = shipping_records(records).select(
        "order_id", "customer_first_name", "customer_last_name", "customer_email", "carrier_name", "tracking_number",
        "shipment_status", "shipping_city", "shipping_country")
    return (lines.dropDuplicates(["order_item_info"])
            .select("order_item_info", "order_id", "source", "sku", "quantity", "order_total", "order_status", "order_date")
            .join(ship, "order_id", "left"))


def carrier_cost(lines: DataFrame, records: DataFrame, start=None, end=None) -> DataFrame:
    """Carrier charges of the orders with completed lines in [start, end), by carrier and currency."""
    sold = completed_lines(lines, start, end).select("order_id").distinct()
    charged = shipping_records(records).filter(F.col("carrier_charge").isNotNull()).join(sold, "order_id", "left_semi")
    return charged.groupBy("carrier_name", F.col("carrier_charge_currency").alias("ccy")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("carrier_charge").alias("carrier_cost"))


# ---------------------------------------------------------------- Shopify payments and refunds

def payment_cost() -> Column:
    """What a payment event costs the seller: null for events that are no channel expense."""
    kind, payout, origin, size = F.col("type"), F.col("payout_status"), F.col("source_type"), F.abs(exact("amount"))
    settled = payout.isin("paid", "in_transit")
    return (F.when((kind == "charge") & settled & (origin == "charge"), exact("fee"))
            .when((kind == "refund") & settled & (origin == "Payments::Refund"), size)
            .when((kind == "adjustment") & (F.col("amount") < 0) & payout.isin("paid", "pending"), size)
            .when((kind == "refund_failure") & (payout == "paid") & (origin == "Payments::Refund"), -size))


def payment_events(records: DataFrame) -> DataFrame:
    """Payment events of real orders (no tests, no payouts), with their ``cost``."""
    rows = of_kind(records, "shopify_payments").filter((F.col("test") == 0) & F.col("order_id").isNotNull())
    return rows.withColumn("cost", payment_cost())


def shopify_expense(records: DataFrame) -> DataFrame:
    """Channel expense per Shopify order and currency, with the parts it is made of."""
    part = lambda kind: money_sum(F.when(F.col("type") == kind, F.col("cost")))
    return payment_events(records).groupBy("order_id", F.col("currency").alias("ccy")).agg(
        part("charge").alias("charge_fees"), part("refund").alias("refunds"), part("adjustment").alias("adjustments"),
        (-part("refund_failure")).cast(MONEY).alias("failed_refunds"), money_sum("cost").alias("channel_expense"))


def shopify_net_profit(lines: DataFrame, records: DataFrame, start=None, end=None) -> DataFrame:
    """Completed revenue minus channel expense of every Shopify order sold in [start, end).

    An expense in several currencies cannot be taken off: ``channel_expense``
    and ``net_profit`` are null and ``mixed`` is true.
    """
    revenue = orders_sold(lines, start, end, 3).groupBy("order_id").agg(exact_sum("order_total").alias("revenue"))
    spent = payment_events(records).filter(F.col("cost").isNotNull()).groupBy("order_id").agg(
        F.sum("cost").alias("expense"), (F.min("currency") != F.max("currency")).alias("mixed"))
    mixed = F.coalesce("mixed", F.lit(False))
    expense = F.when(~mixed, F.coalesce("expense", F.lit(0).cast(WIDE)))
    return revenue.join(spent, "order_id", "left").select(
        "order_id", F.round("revenue", 2).cast(MONEY).alias("revenue"), F.round(expense, 2).cast(MONEY).alias("channel_expense"),
        F.round(F.col("revenue") - expense, 2).cast(MONEY).alias("net_profit"), mixed.alias("mixed"))


def refunds_per_order(lines: DataFrame, records: DataFrame, at_least: int = 1) -> DataFrame:
    """Refund events and totals per Shopify order and currency beside the order's value, null if it has no lines."""
    refunds = of_kind(records, "shopify_returns").groupBy("order_id", F.col("refund_currency").alias("ccy")).agg(
        F.count(F.lit(1)).alias("refunds"), money_sum("refund_amount").alias("refunded"), F.max("date").alias("last_refund")) \
        .filter(F.col("refunds") >= at_least)
    value = lines.filter(F.col("source") == 3).dropDuplicates(["order_item_info"]).groupBy("order_id").agg(
        money_sum("order_total").alias("order_value"))
    return refunds.join(value, "order_id", "left")


def customer_returns(lines: DataFrame, records: DataFrame, amazon: DataFrame, ebay: DataFrame) -> DataFrame:
    """Completed orders, returned orders and return share per customer email, over all channels.

    Emails are compared without outer spaces and in lower case. Several
    returns of one order count once.
    """
    customer = F.lower(F.trim("customer_email"))
    owners = shipping_records(records).select("order_id", customer.alias("customer")).filter(F.col("customer") != "")
    sold = lines.filter(F.col("order_status") == COMPLETED).select("order_id").distinct()
    returned = amazon.select("order_id", "request_date") \
        .unionByName(ebay.filter(F.col("res_his_order") == 0).select("order_id", F.to_date("request_date").alias("request_date"))) \
        .unionByName(of_kind(records, "shopify_returns").select("order_id", F.to_date("date").alias("request_date"))) \
        .groupBy("order_id").agg(F.max("request_date").alias("last_return"), F.lit(1).alias("returned"))
    orders = owners.join(sold, "order_id", "left_semi").join(returned, "order_id", "left")
    n, back = F.count(F.lit(1)), F.count("returned")
    return orders.groupBy("customer").agg(n.alias("orders"), back.alias("returned_orders"), (back / n).alias("return_share"),
                                          F.max("last_return").alias("last_return"))


# ---------------------------------------------------------------- margins over all channels

def platform_costs(charges: DataFrame, fees: DataFrame, records: DataFrame) -> DataFrame:
    """What each channel kept of an order: ``source, order_id, cost`` and the currencies that occur.

    Amazon: fees on shipments and all refund postings. eBay: sale fees and net
    advertising fees less refund reversals. Shopify: channel expense.
    """
    event, kind = F.col("event"), F.col("transaction_type")
    fee_event = (event == "ShipmentEventList") & ~charge_name().isin(*SALE_CHARGES)
    amazon = charges.filter(fee_event | (event == "RefundEventList")) \
                    .select(F.lit(1).cast("bigint").alias("source"), "order_id", (-exact("amount")).alias("cost"), "currency")
    ad = (kind == "NON_SALE_CHARGE") & F.col("fee_type").isin(*EBAY_AD_FEES)
    signed = F.when((kind == "SALE") | (ad & (F.col("booking_entry") == "DEBIT")), exact("fee")) \
              .when((kind == "REFUND") | (ad & (F.col("booking_entry") == "CREDIT")), -exact("fee"))
    ebay = fees.select(F.lit(2).cast("bigint").alias("source"), "order_id", signed.alias("cost"), F.col("fee_currency").alias("currency"))
    shopify = payment_events(records).select(F.lit(3).cast("bigint").alias("source"), "order_id", "cost", "currency")
    return (amazon.unionByName(ebay).unionByName(shopify).filter(F.col("cost").isNotNull()).groupBy(*ORDER)
            .agg(F.sum("cost").alias("platform"), F.min("currency").alias("low"), F.max("currency").alias("high")))


def order_margins(orders: DataFrame, charges: DataFrame, fees: DataFrame, records: DataFrame) -> DataFrame:
    """``orders`` (``source, order_id, revenue``, ...) with unrounded ``platform``, ``carrier`` and ``net``, and ``mixed``.

    ``mixed`` is true when the costs of an order are in more than one currency.
    """
    carrier = shipping_records(records).filter(F.col("carrier_charge").isNotNull()).select(
        "order_id", exact("carrier_charge").alias("carrier"), F.col("carrier_charge_currency").alias("carrier_ccy"))
    zero = F.lit(0).cast(WIDE)
    joined = orders.join(platform_costs(charges, fees, records), ORDER, "left").join(carrier, "order_id", "left")
    joined = joined.withColumn("platform", F.coalesce("platform", zero)).withColumn("carrier", F.coalesce("carrier", zero))
    # least and greatest pass over nulls, so a missing currency conflicts with nothing.
    mixed = F.coalesce(F.least("low", "carrier_ccy") != F.greatest("high", "carrier_ccy"), F.lit(False))
    return joined.withColumn("net", F.col("revenue") - F.col("platform") - F.col("carrier")).withColumn("mixed", mixed) \
                 .drop("low", "high", "carrier_ccy")


def landed_margin(lines: DataFrame, charges: DataFrame, fees: DataFrame, records: DataFrame,
                  start=None, end=None) -> DataFrame:
    """Revenue, carrier cost, platform fees and net margin of every order sold in [start, end).

    Where ``mixed`` is true the costs are in several currencies and the sums are no money amounts.
    """
    done = completed_lines(lines, sources=[1, 2, 3]).filter(F.col("order_id").isNotNull())
    chosen = completed_lines(lines, start, end, sources=[1, 2, 3]).select(*ORDER).distinct()
    orders = done.join(chosen, ORDER, "left_semi").groupBy(*ORDER).agg(F.coalesce(exact_sum("order_total"), F.lit(0).cast(WIDE)).alias("revenue"))
    two = lambda c: F.round(c, 2).cast(MONEY)
    return order_margins(orders, charges, fees, records).select(
        *ORDER, two("revenue").alias("revenue"), two("carrier").alias("carrier_cost"), two("platform").alias("platform_fees"),
        two("net").alias("net_margin"), "mixed")


def monthly_profit(lines: DataFrame, charges: DataFrame, fees: DataFrame, records: DataFrame) -> DataFrame:
    """Revenue less platform and carrier costs per month, channel, store and marketplace, before ad spend.

    An order counts where its earliest completed line was sold. Orders with
    costs in several currencies are only counted, in ``mixed_orders``.
    """
    first = F.min_by(F.struct(F.trunc("order_date", "month").alias("month"), F.col("order_sub_source").alias("store"), "market_place"),
                     F.struct(F.col("order_date").isNull(), "order_date", "order_item_info")).alias("first")
    orders = completed_lines(lines, sources=[1, 2, 3]).filter(F.col("order_id").isNotNull()) \
        .groupBy(*ORDER).agg(F.coalesce(exact_sum("order_total"), F.lit(0).cast(WIDE)).alias("revenue"), first)
    margins = order_margins(orders, charges, fees, records)
    total = lambda c: money_sum(F.when(~F.col("mixed"), F.col(c)))
    return margins.groupBy(F.col("first.month").alias("month"), "source", F.col("first.store").alias("store"),
                           F.col("first.market_place").alias("market_place")).agg(
        F.count_if(~F.col("mixed")).alias("orders"), F.count_if("mixed").alias("mixed_orders"), total("revenue").alias("revenue"),
        total("platform").alias("platform_cost"), total("carrier").alias("carrier_cost"), total("net").alias("net_profit"))


def customer_cohorts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """How many customers of each month of first purchase buy again in each later month, across all channels.

    A customer is an email address without outer spaces and in lower case; an
    order counts in the month of its earliest completed line.
    """
    email = F.lower(F.trim("customer_email"))
    buyers = shipping_records(records).select("order_id", email.alias("customer")).filter("customer != ''")
    orders = lines.filter(F.col("order_status") == COMPLETED).groupBy("order_id").agg(F.trunc(F.min("order_date").cast("date"), "month").alias("month"))
    # One row per customer and month, so a customer with many orders stays small.
    months = orders.join(buyers, "order_id").groupBy("customer", "month").agg(F.count(F.lit(1)).alias("orders"))
    first = months.groupBy("customer").agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    found = months.join(first, "customer").groupBy("cohort", after).agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    whole = found.filter("months_after = 0").select("cohort", F.col("customers").alias("__all"))
    return found.join(whole, "cohort").select("cohort", "months_after", "customers", "orders", (F.col("customers") / F.col("__all")).alias("share"))
