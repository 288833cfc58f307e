"""Return and refund reports.

Amazon returns carry their own SKU; eBay returns carry only the order and the
listing item, and keep their history as extra rows (``res_his_order > 0``).
Everything here keeps platforms and currencies apart: money is never added
across them.

Windows are applied to the raw date columns before anything else so the
filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe, pick_one, row_number_within, top_value
from sellerlens.functions.money import exact_sum, int_ratio, money, money_per, money_sum, pct

UNSPECIFIED = "UNSPECIFIED"
UNATTRIBUTED = "(UNATTRIBUTED — no matching order line)"
AMAZON_SIGNAL = "AMZ-PG-BAD-DESC"
EBAY_SIGNAL = "NOT_AS_DESCRIBED"
AMAZON_LINK = "https://www.amazon.co.uk/dp/"
EBAY_LINK = "https://www.ebay.co.uk/itm/"
DEFAULT_AS_OF = dt.date(2026, 7, 1)


# ---------------------------------------------------------------- windows

def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day, months: int) -> dt.date:
    """Calendar month shift; the day is clamped to the target month's length."""
    day = as_date(day)
    idx = day.year * 12 + day.month - 1 + months
    year, month = divmod(idx, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def window_start(as_of=DEFAULT_AS_OF, months: int = 3) -> dt.date:
    """Start of the rolling report window: ``as_of`` minus ``months``, inclusive."""
    return add_months(as_of, -months)


def line_dates(lines: DataFrame, start, end) -> Column:
    """Order-date window [start, end) on order lines.

    On the month-partitioned line table the same window is also stated on
    ``order_month``, so Spark skips the month folders outside it.
    """
    cond = _date_bounds("order_date", start, end, True)
    if "order_month" in lines.columns:
        if start is not None:
            cond = cond & (F.col("order_month") >= F.lit(as_date(start).replace(day=1).isoformat()).cast("date"))
        if end is not None:
            cond = cond & (F.col("order_month") < F.lit(as_date(end).isoformat()).cast("date"))
    return cond


def _date_bounds(c: str, start, end, is_timestamp: bool) -> Column:
    cond = F.lit(True)
    cast = "timestamp_ntz" if is_timestamp else "date"
    if start is not None:
        cond = cond & (F.col(c) >= F.lit(as_date(start).isoformat()).cast(cast))
    if end is not None:
        cond = cond & (F.col(c) < F.lit(as_date(end).isoformat()).cast(cast))
    return cond


# ---------------------------------------------------------------- adapters

def clean_reason(c) -> Column:
    """Amazon reason without one leading ``CR-`` (case-sensitive, start only)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^CR-", "")


def amazon_rows(amazon: DataFrame, start=None, end=None) -> DataFrame:
    """Amazon returns in the platform-neutral shape, optionally in [start, end)."""
    src = amazon.filter(_date_bounds("request_date", start, end, False))
    return src.select(
        F.lit("amazon").alias("platform"),
        F.lit(1).alias("channel"),
        F.col("id").alias("return_id"),
        F.col("request_date").alias("request_date"),
        "order_id",
        F.col("item_id").cast("string").alias("item_id"),
        F.col("item_id").alias("item_id_num"),
        "sku",
        "asin",
        F.col("reason").alias("reason_raw"),
        clean_reason("reason").alias("reason"),
        F.coalesce("currency", F.lit(UNSPECIFIED)).alias("ccy"),
        F.col("currency").alias("currency_raw"),
        F.col("refunded_amount").alias("refund"),
        F.col("qty").cast("double").alias("qty"),
        F.col("label_cost").alias("label_cost"),
        F.col("market_place").alias("marketplace"),
        F.col("sub_source").alias("store"),
        "status",
        "comments",
    )


def ebay_rows(ebay: DataFrame, start=None, end=None) -> DataFrame:
    """Current eBay returns (history rows dropped) in the platform-neutral shape."""
    src = ebay.filter((F.col("res_his_order") == 0) & _date_bounds("request_date", start, end, True))
    return src.select(
        F.lit("ebay").alias("platform"),
        F.lit(2).alias("channel"),
        F.col("id").alias("return_id"),
        F.to_date("request_date").alias("request_date"),
        "order_id",
        F.col("item_id").cast("string").alias("item_id"),
        F.col("item_id").alias("item_id_num"),
        F.lit(None).cast("string").alias("sku"),
        F.lit(None).cast("string").alias("asin"),
        F.col("reason").alias("reason_raw"),
        F.col("reason").alias("reason"),
        F.coalesce("seller_currency", F.lit(UNSPECIFIED)).alias("ccy"),
        F.col("seller_currency").alias("currency_raw"),
        F.col("seller_refund_amount").alias("refund"),
        F.col("return_qty").alias("qty"),
        F.lit(None).cast("double").alias("label_cost"),
        F.col("market_place_code").alias("marketplace"),
        F.col("sub_source").alias("store"),
        "status",
        "comments",
    )


def platform_returns(amazon: DataFrame, ebay: DataFrame, start=None, end=None) -> DataFrame:
    """Both platforms' current returns, one row each, optionally in [start, end)."""
    return amazon_rows(amazon, start, end).unionByName(ebay_rows(ebay, start, end))


def conform_returns(amazon: DataFrame, ebay: DataFrame) -> DataFrame:
    """Canonical returns table: every Amazon return and every current eBay return.

    Reasons lose one leading ``CR-`` (the raw code is kept), a missing
    currency becomes ``UNSPECIFIED``, eBay uses seller-side amounts, and money
    is decimal. Null refunds stay null so coverage can be measured.
    """
    rows = platform_returns(amazon, ebay)
    return rows.select(
        F.col("channel").cast("int").alias("channel"),
        "return_id", "request_date", "order_id", "item_id", "sku", "asin",
        "reason_raw", "reason", "ccy",
        money("refund").alias("refund"),
        money("qty").alias("qty"),
        money("label_cost").alias("label_cost"),
        "marketplace",
        F.col("store").cast("bigint").alias("store"),
        "status", "comments",
        F.trunc("request_date", "month").alias("request_month"),
    )


# ---------------------------------------------------------------- order-line bridge

def _line_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Order lines whose (order_id, item_id) is among ``keys`` (a semi join)."""
    return lines.join(keys.select("order_id", "item_id").distinct(), ["order_id", "item_id"], "left_semi")


def smallest_line_sku(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (order_id, item_id) of ``returns``: the smallest non-null line SKU."""
    bridged = _line_keys(lines.filter(F.col("sku").isNotNull()), returns)
    return bridged.groupBy("order_id", "item_id").agg(F.min("sku").alias("line_sku"))


def line_candidates(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct line SKUs (a null SKU is one value) per (order_id, item_id), with their count."""
    cands = _line_keys(lines, returns).select("order_id", "item_id", "sku").distinct()
    n = cands.groupBy("order_id", "item_id").agg(F.count(F.lit(1)).alias("n_skus"))
    return cands.join(n, ["order_id", "item_id"])


# ---------------------------------------------------------------- executed reports

def reason_summary(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Returns per platform, currency and reason in the window, with the count share."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    agg = rows.groupBy("platform", "ccy", "reason").agg(
        F.count(F.lit(1)).alias("return_count"),
        money_sum("refund").alias("total_refunded"),
        F.sum(F.coalesce("qty", F.lit(0.0))).cast("bigint").alias("units"),
        F.max("request_date").alias("last_return"),
    )
    total = F.sum("return_count").over(Window.partitionBy("platform", "ccy"))
    return agg.select(
        "platform", "ccy", "reason", "return_count",
        pct(F.col("return_count"), total, 1).cast("decimal(5,1)").alias("pct_of_count"),
        "total_refunded", "units", "last_return",
    )


def sku_summary(amazon: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Amazon returns per currency, SKU and ASIN with commonest reason and marketplace."""
    rows = amazon_rows(amazon, start=window_start(as_of, months)).filter(F.col("sku").isNotNull())
    keys = ["ccy", "sku", "asin"]
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("return_count"),
        money_sum("refund").alias("total_refunded"),
        F.sum(F.coalesce("qty", F.lit(0.0))).cast("bigint").alias("units"),
        F.mode("marketplace", deterministic=True).alias("marketplace"),
        F.max("request_date").alias("last_return"),
    )
    top = top_value(rows, keys, "reason", "top_reason")
    out = join_null_safe(agg, top, keys, "left")
    return out.select("ccy", "sku", "asin", "return_count", "total_refunded", "top_reason",
                      "units", "marketplace", "last_return")


def allocate_refunds(ebay: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Split each current eBay return evenly over the distinct SKUs of its order line.

    A return with no matching line keeps one unattributed row with the full
    amount, so per return the allocated refund always adds back up.
    """
    rets = ebay_rows(ebay, start=window_start(as_of, months)).drop("sku")
    cands = line_candidates(rets, lines)
    joined = rets.join(cands, ["order_id", "item_id"], "left")
    n = F.coalesce("n_skus", F.lit(0))
    share = F.greatest(n, F.lit(1))
    return joined.select(
        "return_id", "ccy", "reason", "marketplace", "request_date",
        F.when(F.col("n_skus").isNull() | F.col("sku").isNull(), F.lit(UNATTRIBUTED))
         .otherwise(F.col("sku")).alias("sku"),
        n.cast("bigint").alias("n_skus"),
        (F.coalesce("refund", F.lit(0.0)) / share).alias("alloc_refund"),
        (F.coalesce("qty", F.lit(0.0)) / share).alias("alloc_units"),
    )


def allocated_sku_summary(allocations: DataFrame) -> DataFrame:
    """eBay returns per currency and SKU after allocation; split returns count under each SKU."""
    keys = ["ccy", "sku"]
    agg = allocations.groupBy(*keys).agg(
        F.countDistinct("return_id").alias("return_count"),
        F.round(exact_sum("alloc_refund"), 2).cast("decimal(18,2)").alias("total_refunded"),
        F.round(exact_sum("alloc_units"), 1).cast("decimal(18,1)").alias("units"),
        F.mode("marketplace", deterministic=True).alias("marketplace"),
        F.max("request_date").alias("last_return"),
    )
    top = top_value(allocations, keys, "reason", "top_reason")
    out = agg.join(top, keys, "left")
    return out.select("ccy", "sku", "return_count", "total_refunded", "top_reason", "units",
                      "marketplace", "last_return")


def best_listing(listings: DataFrame, keys: list[str]) -> DataFrame:
    """One listing row per key: child first, highest price, then title, currency, type.

    Nulls sort last on every criterion and the listing id settles full ties.
    """
    order = [F.col("is_child").desc_nulls_last(), F.col("price").desc_nulls_last(),
             F.col("title").asc_nulls_last(), F.col("currency").asc_nulls_last(),
             F.col("product_type").asc_nulls_last(), F.col("id").asc()]
    return pick_one(listings, keys, order)


def review_badge(nad_count, pct_nad, min_count: int = 3, min_pct: float = 40.0) -> Column:
    """Review flag: enough signal returns and a high enough (rounded) share."""
    return (F.col(nad_count) >= min_count) & (F.col(pct_nad) >= F.lit(min_pct))


def mismatch_candidates(amazon: DataFrame, listings: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3,
                        signal: str = AMAZON_SIGNAL, min_count: int = 3, min_pct: float = 40.0) -> DataFrame:
    """Amazon SKUs whose returns say the listing misdescribes the product."""
    rows = amazon_rows(amazon, start=window_start(as_of, months))
    is_sig = F.col("reason_raw") == F.lit(signal)
    agg = (rows.groupBy("sku", "asin", F.col("marketplace").alias("market_place")).agg(
        F.count(F.lit(1)).alias("total_returns"),
        F.count_if(is_sig).alias("nad_count"),
        money_sum(F.when(is_sig, F.col("refund"))).alias("nad_refund"),
        F.max(F.when(is_sig, F.col("currency_raw"))).alias("ccy"),
    ).filter(F.col("nad_count") > 0))
    valid = listings.filter((F.col("which_channel") == 1) & (F.col("wrong_sku") == 0))
    best = best_listing(valid, ["ref_id", "market_place"]).select(
        F.col("ref_id").alias("asin"), "market_place", "title",
        F.col("price").alias("list_price"), F.col("currency").alias("list_currency"), "product_type")
    out = agg.join(best, ["asin", "market_place"], "left")
    out = out.withColumn("pct_nad", pct(F.col("nad_count"), F.col("total_returns"), 1).cast("decimal(5,1)"))
    return out.select(
        "sku", "asin", "market_place", "ccy", "total_returns", "nad_count", "pct_nad", "nad_refund",
        "title", "list_price", "list_currency", "product_type",
        F.concat(F.lit(AMAZON_LINK), F.col("asin")).alias("listing_link"),
        review_badge("nad_count", "pct_nad", min_count, min_pct).alias("badge"),
    )


def resolved_listing_sku() -> Column:
    """Listing SKU: the mapped SKU unless it is null or empty, else the listing's own."""
    return F.when(F.col("mapped_sku").isNull() | (F.col("mapped_sku") == ""), F.col("sku")) \
            .otherwise(F.col("mapped_sku"))


def bridged_mismatch_candidates(ebay: DataFrame, lines: DataFrame, listings: DataFrame,
                                as_of=DEFAULT_AS_OF, months: int = 3, signal: str = EBAY_SIGNAL,
                                min_count: int = 3, min_pct: float = 40.0) -> DataFrame:
    """eBay SKUs with not-as-described returns, each return bridged to its smallest line SKU."""
    rets = ebay_rows(ebay, start=window_start(as_of, months))
    bridged = rets.join(smallest_line_sku(rets, lines), ["order_id", "item_id"], "inner")
    is_sig = F.col("reason_raw") == F.lit(signal)
    agg = (bridged.groupBy(F.col("line_sku").alias("sku"), F.col("item_id_num").alias("item_id"), "ccy").agg(
        F.countDistinct("return_id").alias("total_returns"),
        F.countDistinct(F.when(is_sig, F.col("return_id"))).alias("nad_count"),
        money_sum(F.when(is_sig, F.col("refund"))).alias("nad_refund"),
    ).filter(F.col("nad_count") > 0))
    valid = listings.filter((F.col("which_channel") == 2) & (F.col("wrong_sku") == 0)) \
                    .withColumn("resolved_sku", resolved_listing_sku())
    best = best_listing(valid, ["resolved_sku"]).select(
        F.col("resolved_sku").alias("sku"), "title", F.col("price").alias("list_price"),
        F.col("currency").alias("list_currency"), "product_type")
    out = agg.join(best, ["sku"], "left")
    out = out.withColumn("pct_nad", pct(F.col("nad_count"), F.col("total_returns"), 1).cast("decimal(5,1)"))
    return out.select(
        "sku", "item_id", "ccy", "total_returns", "nad_count", "pct_nad", "nad_refund",
        "title", "list_price", "list_currency", "product_type",
        F.concat(F.lit(EBAY_LINK), F.col("item_id").cast("string")).alias("listing_link"),
        review_badge("nad_count", "pct_nad", min_count, min_pct).alias("badge"),
    )


def badge_counts(candidates: DataFrame, thresholds: list[tuple[int, float]]) -> DataFrame:
    """How many candidates a review badge would flag under other (min_count, min_pct) thresholds.

    ``thresholds`` is a short list of pairs chosen by the analyst; one pass
    over the candidates counts every pair at once.
    """
    counts = candidates.agg(F.count(F.lit(1)).alias("candidates"), *[
        F.count_if(review_badge("nad_count", "pct_nad", c, p)).alias(f"__b{i}")
        for i, (c, p) in enumerate(thresholds)])
    pairs = F.array(*[F.struct(F.lit(int(c)).alias("min_count"), F.lit(float(p)).alias("min_pct"),
                               F.col(f"__b{i}").alias("badged")) for i, (c, p) in enumerate(thresholds)])
    return counts.select("candidates", F.inline(pairs)).select("min_count", "min_pct", "candidates", "badged")


# ---------------------------------------------------------------- diagnostics

def reason_concentration(amazon: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per currency and reason: returns, SKUs affected and returns per SKU."""
    rows = amazon_rows(amazon, start=window_start(as_of, months))
    agg = rows.groupBy("ccy", "reason").agg(
        F.count(F.lit(1)).alias("returns"),
        F.countDistinct("sku").alias("skus_affected"),
        money_sum("refund").alias("refund"),
    )
    return agg.select("ccy", "reason", "returns", "skus_affected",
                      int_ratio("returns", "skus_affected", 2).cast("double").alias("returns_per_sku"),
                      "refund")


def true_cost(amazon: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per currency and reason: refunds, return-label costs and their sum."""
    rows = amazon_rows(amazon, start=window_start(as_of, months))
    agg = rows.groupBy("ccy", "reason").agg(
        F.count(F.lit(1)).alias("returns"),
        money_sum("refund").alias("refund"),
        money_sum("label_cost").alias("label_cost"),
    )
    return agg.withColumn("true_cost", (F.col("refund") + F.col("label_cost")).cast("decimal(18,2)"))


def open_returns(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Returns whose status is set and is not ``CLOSED``, by platform, status and currency."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    rows = rows.filter(F.col("status").isNotNull() & (F.col("status") != "CLOSED"))
    return rows.groupBy("platform", "status", "ccy").agg(
        F.count(F.lit(1)).alias("returns"), money_sum("refund").alias("refund"))


def return_comments(amazon: DataFrame, ebay: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF,
                    months: int = 3, n: int = 50) -> DataFrame:
    """The ``n`` largest-refund returns that carry a buyer comment, with their SKU."""
    start = window_start(as_of, months)
    has_text = F.col("comments").rlike("\\S")
    amz = amazon_rows(amazon, start=start).filter(has_text)
    eb = ebay_rows(ebay, start=start).filter(has_text)
    rows = amz.unionByName(eb)
    top = rows.orderBy(F.col("refund").desc_nulls_last(), F.col("platform").asc(), F.col("return_id").asc()).limit(n)
    # Only the chosen returns are looked up in the order lines.
    on_ebay = F.col("platform") == "ebay"
    found = top.join(smallest_line_sku(top.filter(on_ebay), lines), ["order_id", "item_id"], "left")
    return found.select("platform", "return_id", "request_date", F.when(on_ebay, F.col("line_sku")).otherwise(F.col("sku")).alias("sku"),
                        F.col("reason_raw").alias("reason"), "ccy", "refund", "comments")


def refund_coverage(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Per platform and currency: how many returns have no refund amount yet."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    agg = rows.groupBy("platform", "ccy").agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("refund").isNull()).alias("null_refunds"),
        money_sum("refund").alias("refund_reported"),
    )
    return agg.select("platform", "ccy", "returns", "null_refunds",
                      pct("null_refunds", "returns", 1).cast("decimal(5,1)").alias("pct_uncosted"),
                      "refund_reported")


def top_returned(amazon: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3, n: int = 10) -> DataFrame:
    """The ``n`` most returned SKUs per currency, with a full tie-break."""
    rows = amazon_rows(amazon, start=window_start(as_of, months)).filter(F.col("sku").isNotNull())
    agg = rows.groupBy("ccy", "sku").agg(F.count(F.lit(1)).alias("returns"), money_sum("refund").alias("refund"))
    w = Window.partitionBy("ccy").orderBy(F.col("returns").desc(), F.col("refund").desc(), F.col("sku").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("ccy", F.col("rank").cast("int").alias("rank"), "sku", "returns", "refund")


def monthly_returns(amazon: DataFrame, ebay: DataFrame) -> DataFrame:
    """Return trend over all history per month, platform and currency."""
    rows = platform_returns(amazon, ebay)
    return rows.groupBy("platform", F.trunc("request_date", "month").alias("month"), "ccy").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.coalesce("qty", F.lit(0.0))).cast("double").alias("units"),
        money_sum("refund").alias("refund"),
    )


def returns_by_dimension(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Returns by marketplace and store, with the share of the platform's returns per currency."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    agg = rows.groupBy("platform", "ccy", "marketplace", "store").agg(
        F.count(F.lit(1)).alias("returns"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("refund").alias("refund"),
    )
    total = F.sum("returns").over(Window.partitionBy("platform", "ccy"))
    return agg.select("platform", "ccy", "marketplace", F.col("store").cast("bigint").alias("store"), "returns",
                      pct(F.col("returns"), total, 1).cast("decimal(5,1)").alias("share_pct"), "orders", "refund")


def return_details(amazon: DataFrame, ebay: DataFrame, start, end) -> DataFrame:
    """Current return rows of both platforms with request date in [start, end)."""
    rows = platform_returns(amazon, ebay, start=start, end=end)
    return rows.select("platform", "return_id", "request_date", "order_id", "item_id", "sku",
                       F.col("reason_raw").alias("reason"), "ccy", "refund", "qty", "status")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with reloaded copies (same ``order_item_info``) counted once."""
    return lines.dropDuplicates(["order_item_info"])


def revenue_at_risk(amazon: DataFrame, ebay: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF,
                    months: int = 3) -> DataFrame:
    """Each return beside the order lines of its order (detail only, nothing summed)."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months)).select("platform", "return_id", "order_id")
    matched = distinct_lines(lines.join(rows.select("order_id").distinct(), "order_id", "left_semi"))
    out = rows.join(matched.select("order_id", "order_item_info", "sku", "order_total", "order_date",
                                   "order_sub_source", "order_status"), "order_id", "left")
    return out.select("platform", "return_id", "order_id", "order_item_info", "sku", "order_total", "order_date",
                      F.col("order_sub_source").alias("store"), "order_status")


def return_rate(lines: DataFrame, amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF,
                days: int = 90) -> DataFrame:
    """Per channel and SKU: share of completed orders in the last ``days`` with any return."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    sold = lines.filter(F.col("source").isin(1, 2) & (F.col("order_status") == "Completed")
                        & line_dates(lines, start, end) & F.col("sku").isNotNull()) \
                .select(F.col("source").cast("int").alias("channel"), "order_id", "sku")
    returned = (amazon.select(F.lit(1).alias("channel"), "order_id")
                .unionByName(ebay.filter(F.col("res_his_order") == 0).select(F.lit(2).alias("channel"), "order_id"))
                .distinct().withColumn("has_return", F.lit(True)))
    flagged = sold.join(returned, ["channel", "order_id"], "left")
    agg = flagged.groupBy("channel", "sku").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("has_return"), F.col("order_id"))).alias("returned_orders"),
    )
    return agg.withColumn("return_rate", pct("returned_orders", "orders", 2).cast("double"))


def _refund_events(charges: DataFrame, keys: DataFrame) -> DataFrame:
    ev = charges.filter(F.col("event") == "RefundEventList")
    return ev.join(keys, ["order_id", "item_id"], "left_semi")


def refund_ledger(amazon: DataFrame, charges: DataFrame) -> DataFrame:
    """What each Amazon refund cost, per order line and currency, from settlement charges."""
    keys = amazon.select("order_id", "item_id").distinct()
    ev = _refund_events(charges, keys)
    ct = F.col("charge_type")
    agg = ev.groupBy("order_id", "item_id", "currency").agg(
        money_sum(F.when(ct.startswith("Principal"), F.col("amount"))).alias("principal"),
        money_sum(F.when(ct.startswith("Tax"), F.col("amount"))).alias("tax"),
        money_sum(F.when(ct == "Commission", F.col("amount"))).alias("commission"),
        money_sum(F.when(ct == "RefundCommission", F.col("amount"))).alias("refund_fee"),
        money_sum(F.when(ct.startswith("DigitalServicesFee"), F.col("amount"))).alias("digital_fee"),
        money_sum("amount").alias("net"),
    )
    return agg.withColumn("paid_to_buyer", (-(F.col("principal") + F.col("tax"))).cast("decimal(18,2)"))


def refund_posting_status(amazon: DataFrame, charges: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Whether and when each Amazon refund reached the ledger; fills missing amounts from it."""
    rets = amazon.filter(F.col("request_date") >= F.lit(window_start(as_of, months)))
    ev = _refund_events(charges, rets.select("order_id", "item_id").distinct())
    ct = F.col("charge_type")
    posted = ev.groupBy("order_id", "item_id").agg(
        F.min("date").alias("first_posted"),
        exact_sum(F.when(ct.startswith("Principal") | ct.startswith("Tax"), F.col("amount"))).alias("__pt"),
    ).withColumn("posted", F.lit(True))
    out = rets.select(F.col("id").alias("return_id"), "order_id", "item_id", "refunded_amount") \
              .join(posted, ["order_id", "item_id"], "left")
    ledger = F.when(F.col("posted"), F.round(-F.coalesce("__pt", F.lit(0)), 2).cast("decimal(18,2)"))
    return out.select(
        "return_id", "refunded_amount",
        F.coalesce("posted", F.lit(False)).alias("posted"),
        "first_posted",
        ledger.alias("ledger_refund"),
        F.coalesce(money("refunded_amount"), ledger).alias("refund_filled"),
    )


def returns_breakdown(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Subtotals per currency at platform, marketplace and store level in one pass."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    sets = [["platform", "ccy"], ["platform", "ccy", "marketplace"], ["platform", "ccy", "marketplace", "store"]]
    agg = rows.groupingSets(sets, "platform", "ccy", "marketplace", "store").agg(
        F.count(F.lit(1)).alias("returns"),
        money_sum("refund").alias("refund"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 3, "platform").when(F.col("__gid") == 1, "marketplace").otherwise("store")
    return agg.select(level.alias("level"), "platform", "ccy", "marketplace",
                      F.col("store").cast("bigint").alias("store"), "returns", "refund")


def report_kpis(amazon: DataFrame, ebay: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Headline figures per platform and currency: returns, total, average and largest refund."""
    rows = platform_returns(amazon, ebay, start=window_start(as_of, months))
    agg = rows.groupBy("platform", "ccy").agg(
        F.count(F.lit(1)).alias("returns"),
        money_sum("refund").alias("total_refund"),
        money(F.max(F.coalesce("refund", F.lit(0.0)))).alias("max_refund"),
        F.countDistinct("reason").alias("reasons"),
    )
    return agg.select("platform", "ccy", "returns", "total_refund",
                      money_per("total_refund", "returns", 2).cast("decimal(18,2)").alias("avg_refund"),
                      "max_refund", "reasons")


def default_report_order() -> list[Column]:
    """Display order of the SKU report: refund, then count, then SKU and ASIN."""
    return [F.col("total_refunded").desc(), F.col("return_count").desc(),
            F.col("sku").asc(), F.col("asin").asc_nulls_last()]


def mismatch_order() -> list[Column]:
    """Published order of a mismatch list: NAD share, then NAD count, descending, then SKU and ASIN."""
    return [F.col("pct_nad").desc(), F.col("nad_count").desc(), F.col("sku").asc(), F.col("asin").asc_nulls_last(),
            F.col("market_place").asc_nulls_last()]


def carry_forward(fresh: DataFrame, previous: DataFrame, col: str = "title", sku: str = "sku",
                  listing_id: str = "asin") -> DataFrame:
    """Keep the display text a reader saw last time when a list is rebuilt.

    Each fresh row takes the previous list's non-blank ``col`` for its SKU
    (the last such row in the previous list's order wins), else the previous
    value for its listing id (the first such row wins), else its own trimmed
    value, else an empty string. ``previous`` must carry its published
    position as ``position``. Each lookup is reduced to one row per key before
    it is joined, so no fresh row is repeated.
    """
    value = F.when(F.trim(col) != "", F.trim(col))
    old = previous.select(sku, listing_id, "position", value.alias("__v")).filter(F.col("__v").isNotNull())
    by_sku = old.groupBy(sku).agg(F.max_by("__v", "position").alias("__by_sku"))
    by_id = old.filter(F.col(listing_id).isNotNull()).groupBy(listing_id).agg(F.min_by("__v", "position").alias("__by_id"))
    out = fresh.join(by_sku, sku, "left").join(by_id, listing_id, "left")
    own = F.when(F.trim(col) != "", F.trim(col))
    source = (F.when(F.col("__by_sku").isNotNull(), "previous_sku").when(F.col("__by_id").isNotNull(), "previous_id")
              .when(own.isNotNull(), "fresh").otherwise("none"))
    carried = F.coalesce("__by_sku", "__by_id", own, F.lit(""))
    return out.select(*[carried.alias(c) if c == col else F.col(c) for c in fresh.columns],
                      source.alias(f"{col}_source"))


def report_slice(skus: DataFrame, ccy: str = "GBP", search: str | None = "hx", min_refund: float = 0.0,
                 page: int = 1, page_size: int = 25) -> DataFrame:
    """One page of the SKU report after search and refund filters, sorted by return count.

    The default rank and the top-three flag are fixed on the unfiltered
    report before any filter applies.
    """
    base = skus.filter(F.col("ccy") == ccy)
    ranked = row_number_within(base, [], default_report_order(), "default_rank")
    ranked = ranked.withColumn("top3", F.col("default_rank") <= 3)
    if search:
        needle = search.lower()
        ranked = ranked.filter(F.lower("sku").contains(needle) | F.coalesce(F.lower("asin").contains(needle), F.lit(False)))
    ranked = ranked.filter(F.col("total_refunded") >= F.lit(min_refund).cast("decimal(18,2)"))
    order = [F.col("return_count").desc(), F.col("default_rank").asc()]
    page_rows = ranked.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
    w = Window.orderBy(*order)
    return page_rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        "sku", "asin", "return_count", "total_refunded", "default_rank", "top3")


def refund_percentiles(amazon: DataFrame, ebay: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of refunds per platform, currency and reason.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot reason
    never needs its refunds gathered in one place.
    """
    rows = platform_returns(amazon, ebay).filter(F.col("refund").isNotNull())
    agg = rows.groupBy("platform", "ccy", "reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("refund", [0.5, 0.9], accuracy).alias("__p"),
    )
    return agg.select("platform", "ccy", "reason", "n",
                      F.col("__p")[0].alias("p50"), F.col("__p")[1].alias("p90"))
