"""Revenue, fees and profit.

Revenue is the sum of ``order_total`` of completed lines (never price times
quantity). A line loaded twice counts once. Fees are booked per order (or per
order line) in the settlement tables, so they are summed per order first and
only then joined, which keeps a multi-line order from multiplying its fees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions import skus as S
from sellerlens.functions.money import WIDE, cents, exact, exact_sum, int_ratio, money_sum, pct
from sellerlens.operators.returns import _date_bounds, add_months, as_date, line_dates

COMPLETED = "Completed"
DEFAULT_START = dt.date(2026, 4, 1)
DEFAULT_END = dt.date(2026, 7, 1)

# Amazon shipment charges that are the sale itself rather than a channel fee.
SALE_CHARGES = ["Principal", "ShippingCharge", "Tax", "ShippingTax"]
# eBay non-sale fee types that are advertising.
EBAY_AD_FEES = ["AD_FEE", "PREMIUM_AD_FEES"]


def completed_lines(lines: DataFrame, start=None, end=None, sources=None) -> DataFrame:
    """Completed order lines in [start, end), each loaded line once."""
    cond = (F.col("order_status") == COMPLETED) & line_dates(lines, start, end)
    if sources:
        cond = cond & F.col("source").isin(*sources)
    return lines.filter(cond).dropDuplicates(["order_item_info"])


def orders_sold(lines: DataFrame, start, end, source: int) -> DataFrame:
    """All completed lines, of any date, of the orders with a completed line in [start, end)."""
    chosen = lines.filter((F.col("order_status") == COMPLETED) & line_dates(lines, start, end) & (F.col("source") == source))
    return completed_lines(lines, sources=[source]).join(chosen.select("order_id").distinct(), "order_id", "left_semi")


def charge_name(c="charge_type") -> Column:
    """Charge type without a batch suffix: ``Principal_2`` becomes ``Principal``."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "_[0-9]+$", "")


def money_double(c) -> Column:
    return F.round(c, 2).cast("double")


def revenue_summary(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                    dims=("source", "market_place", "order_sub_source")) -> DataFrame:
    """Completed revenue, units, lines and orders per channel, marketplace and store."""
    rows = completed_lines(lines, start, end)
    return rows.groupBy(*dims).agg(
        money_double(exact_sum("order_total")).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count("order_item_info").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def fulfilment_split(lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Amazon completed sales split into FBA and merchant-fulfilled per marketplace."""
    rows = completed_lines(lines, start, end, sources=[1])
    fulfil = F.when(F.coalesce("fba_sales", F.lit(False)), "FBA").otherwise("FBM")
    agg = rows.groupBy("market_place", fulfil.alias("fulfilment")).agg(
        F.round(exact_sum("order_total"), 2).alias("__rev"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("order_item_info").alias("lines"),
    )
    total = F.sum(cents("__rev")).over(Window.partitionBy("market_place"))
    return agg.select("market_place", "fulfilment", F.col("__rev").cast("double").alias("revenue"), "units", "lines",
                      pct(cents("__rev"), total, 1).cast("double").alias("share_pct"))


def compare_periods(lines: DataFrame, as_of=DEFAULT_END, dims=("source", "market_place")) -> DataFrame:
    """Last full month against the month before, per channel and marketplace.

    One conditional aggregation over both months: a key seen in only one of
    them still gets its row, with zeros for the other month.
    """
    end = as_date(as_of).replace(day=1)
    cur_start = add_months(end, -1)
    prior_start = add_months(cur_start, -1)
    rows = completed_lines(lines, prior_start, end)
    is_cur = F.col("order_date") >= F.lit(cur_start.isoformat()).cast("timestamp_ntz")
    agg = rows.groupBy(*dims).agg(
        F.round(F.coalesce(F.sum(F.when(is_cur, exact("order_total"))), F.lit(0).cast(WIDE)), 2).alias("__cur"),
        F.round(F.coalesce(F.sum(F.when(~is_cur, exact("order_total"))), F.lit(0).cast(WIDE)), 2).alias("__pri"),
        F.coalesce(F.sum(F.when(is_cur, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_current"),
        F.coalesce(F.sum(F.when(~is_cur, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_prior"),
    )
    change = F.col("__cur") - F.col("__pri")
    return agg.select(
        *dims,
        F.col("__cur").cast("double").alias("revenue_current"),
        F.col("__pri").cast("double").alias("revenue_prior"),
        "units_current", "units_prior",
        change.cast("double").alias("change"),
        int_ratio(cents(change), cents("__pri"), 1, 100).cast("double").alias("change_pct"),
    )


def line_asins(lines: DataFrame) -> DataFrame:
    """One ASIN per Amazon order line key (order_id, item_id); reloads collapse."""
    return lines.filter(F.col("source") == 1).groupBy("order_id", "item_id").agg(F.min("asin").alias("asin"))


def amazon_fee_breakdown(charges: DataFrame, lines: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Signed settlement amounts per ASIN, event and charge type."""
    ch = charges.filter(_date_bounds("date", start, end, False)) \
                .withColumn("item_key", F.col("item_id").cast("string"))
    asins = line_asins(lines.join(ch.select(F.col("order_id"), F.col("item_key").alias("item_id")).distinct(),
                                  ["order_id", "item_id"], "left_semi"))
    joined = ch.join(asins.withColumnRenamed("item_id", "item_key"), ["order_id", "item_key"], "left")
    return joined.groupBy("asin", "event", charge_name().alias("charge"), "currency").agg(
        money_sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("charges"),
    )


def amazon_order_fees(charges: DataFrame, orders: DataFrame) -> DataFrame:
    """Per Amazon order: channel fees from shipment events and the refund impact."""
    ch = charges.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    is_fee = (F.col("event") == "ShipmentEventList") & ~charge_name().isin(*SALE_CHARGES)
    return ch.groupBy("order_id").agg(
        exact_sum(F.when(is_fee, F.col("amount"))).alias("__fees"),
        exact_sum(F.when(F.col("event") == "RefundEventList", F.col("amount"))).alias("__refund"),
    )


def amazon_net_profit(lines: DataFrame, charges: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net profit per Amazon order: completed revenue plus fees and refund impact."""
    sold = orders_sold(lines, start, end, 1)
    rev = sold.groupBy("order_id", "market_place").agg(exact_sum("order_total").alias("__rev"))
    fees = amazon_order_fees(charges, rev)
    out = rev.join(fees, "order_id", "left")
    zero = F.lit(0).cast(WIDE)
    f, r = F.coalesce("__fees", zero), F.coalesce("__refund", zero)
    d = "decimal(18,2)"
    return out.select("order_id", "market_place",
                      F.round("__rev", 2).cast(d).alias("revenue"),
                      F.round(f, 2).cast(d).alias("channel_fees"),
                      F.round(r, 2).cast(d).alias("refund_impact"),
                      F.round(F.col("__rev") + f + r, 2).cast(d).alias("net_profit"))


def ebay_fee_breakdown(fees: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """eBay fees per item, transaction type and fee type; debits and credits apart."""
    rows = fees.filter(_date_bounds("transaction_date", start, end, False))
    debit = money_sum(F.when(F.col("booking_entry") == "DEBIT", F.col("fee")))
    credit = money_sum(F.when(F.col("booking_entry") == "CREDIT", F.col("fee")))
    agg = rows.groupBy("item_id", "transaction_type", "fee_type", "fee_currency").agg(
        debit.alias("debit"), credit.alias("credit"), F.count(F.lit(1)).alias("rows"))
    return agg.select("item_id", "transaction_type", "fee_type", "fee_currency", "debit", "credit",
                      (F.col("debit") - F.col("credit")).cast("decimal(18,2)").alias("net"), "rows")


def ebay_net_profit(lines: DataFrame, fees: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net profit per eBay order: revenue - sale fees - net ad fees + refund fee reversals."""
    sold = orders_sold(lines, start, end, 2)
    rev = sold.groupBy("order_id").agg(exact_sum("order_total").alias("__rev"))
    fee = F.coalesce("fee", F.lit(0.0))
    tt = F.col("transaction_type")
    is_ad = (tt == "NON_SALE_CHARGE") & F.col("fee_type").isin(*EBAY_AD_FEES)
    signed_ad = F.when(is_ad & (F.col("booking_entry") == "DEBIT"), exact(fee)) \
                 .when(is_ad & (F.col("booking_entry") == "CREDIT"), -exact(fee))
    per_order = fees.join(rev.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.sum(F.when(tt == "SALE", exact(fee))).alias("__sale"),
        F.sum(signed_ad).alias("__ad"),
        F.sum(F.when(tt == "REFUND", exact(fee))).alias("__ref"),
    )
    out = rev.join(per_order, "order_id", "left")
    zero = F.lit(0).cast(WIDE)
    s, a, r = (F.coalesce(c, zero) for c in ("__sale", "__ad", "__ref"))
    d = "decimal(18,2)"
    return out.select("order_id", F.round("__rev", 2).cast(d).alias("revenue"),
                      F.round(s, 2).cast(d).alias("sale_fees"), F.round(a, 2).cast(d).alias("ad_fees"),
                      F.round(r, 2).cast(d).alias("refund_reversals"),
                      F.round(F.col("__rev") - s - a + r, 2).cast(d).alias("net_profit"))


def sku_health(lines: DataFrame, charges: DataFrame, ad_daily: DataFrame, stock: DataFrame,
               start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per Amazon base SKU: revenue, allocated fees, ad spend, net profit and days of stock.

    Each order's channel fees are split over all its completed lines by revenue
    share, so fees are neither lost nor counted twice across the SKUs of a
    basket or the edge of the window; lines of an order without revenue bear
    equal shares. Every measure is aggregated per base SKU on its own before the
    final outer join, so no join multiplies another side's measure.
    """
    days = (as_date(end) - as_date(start)).days
    whole_orders = orders_sold(lines, start, end, 1)
    # order totals by aggregation (partial sums before the shuffle) rather than a window over raw lines
    order_rev = whole_orders.groupBy("order_id").agg(F.sum("order_total").alias("__order_rev"), F.count(F.lit(1)).alias("__lines"))
    share = F.when(F.col("__order_rev") != 0, F.coalesce("order_total", F.lit(0.0)) / F.col("__order_rev")).otherwise(1 / F.col("__lines"))
    sold = whole_orders.filter(line_dates(whole_orders, start, end)).withColumn("base_sku", S.strip_sku_suffixes("sku"))
    sold = sold.join(order_rev, "order_id").withColumn("__share", share)
    fees = amazon_order_fees(charges, sold).select("order_id", "__fees")
    alloc = sold.filter(F.col("base_sku").isNotNull()).join(fees, "order_id", "left")
    by_base = alloc.groupBy("base_sku").agg(
        exact_sum("order_total").alias("__rev"),
        F.sum("quantity").cast("bigint").alias("__units"),
        F.sum(F.col("__fees").cast("double") * F.col("__share")).alias("__fee"),
    )
    ads = ad_daily.filter((F.col("source") == 1) & (F.col("record_type") == "ad")
                          & _date_bounds("date", start, end, False)) \
                  .withColumn("base_sku", S.strip_sku_suffixes("sku")).filter(F.col("base_sku").isNotNull())
    spend = ads.groupBy("base_sku").agg(F.sum(exact("spend")).alias("__spend"))
    stocked = stock.groupBy(F.col("sku").alias("base_sku")).agg(F.sum("stock").alias("__stock"))
    out = by_base.join(spend, "base_sku", "full").join(stocked, "base_sku", "left")
    zero = F.lit(0).cast(WIDE)
    rev, sp = (F.coalesce(c, zero).cast("double") for c in ("__rev", "__spend"))
    fee = F.coalesce("__fee", F.lit(0.0))
    units = F.coalesce("__units", F.lit(0)).cast("bigint")
    stock_n = F.coalesce("__stock", F.lit(0)).cast("bigint")
    cover = F.when(units > 0, int_ratio(stock_n, units, 1, days).cast("double"))
    return out.select("base_sku", rev.alias("revenue"), units.alias("units"),
                      fee.alias("fees"), sp.alias("ad_spend"),
                      (rev + fee - sp).alias("net_profit"), stock_n.alias("stock"),
                      cover.alias("days_of_stock"))
