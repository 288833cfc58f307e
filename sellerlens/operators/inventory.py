"""Stock cover and the bridge from listings and ads to inventory.

Stock is a current snapshot per SKU and country. Measures from orders, ads
and traffic are aggregated per base SKU before they meet stock, and stock is
aggregated per SKU (and location) before it meets them, so neither side
multiplies the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions import skus as S
from sellerlens.functions.frames import pick_one
from sellerlens.functions.money import exact, int_ratio
from sellerlens.operators.ads_common import sponsored_brand_campaigns
from sellerlens.operators.catalog import LISTING_KEY, verify_base_skus
from sellerlens.operators.returns import _date_bounds, as_date
from sellerlens.operators.sales import completed_lines

DEFAULT_START = dt.date(2026, 4, 1)
DEFAULT_END = dt.date(2026, 7, 1)


def region_of(market_place) -> Column:
    """Warehouse region serving a marketplace: US, UK, else Germany."""
    mp = F.col(market_place) if isinstance(market_place, str) else market_place
    return (F.when(mp.isin("Amazon.com", "EBAY_US"), "US")
             .when(mp.isin("Amazon.co.uk", "EBAY_GB"), "UK").otherwise("DE"))


def stock_by_location(stock: DataFrame) -> DataFrame:
    """Stock per SKU and location (summed, negatives included)."""
    return stock.groupBy("sku", "location").agg(F.sum("stock").alias("stock"))


def stock_at(stock: DataFrame, location: str) -> DataFrame:
    """Stock per SKU at one location."""
    return stock.filter(F.col("location") == location).groupBy("sku").agg(F.sum("stock").alias("stock"))


def stock_totals(skus: DataFrame, stock: DataFrame, col: str = "sku") -> DataFrame:
    """Stock per requested base SKU and per location; SKUs with no stock row show zeros."""
    wanted = skus.select(F.col(col).alias("base_sku")).filter(F.col("base_sku").isNotNull()).distinct()
    loc = F.col("location")
    per = stock.groupBy(F.col("sku").alias("base_sku")).agg(
        F.sum(F.when(loc == "UK", F.col("stock"))).alias("uk"),
        F.sum(F.when(loc == "US", F.col("stock"))).alias("us"),
        F.sum(F.when(loc == "DE", F.col("stock"))).alias("de"),
        F.sum("stock").alias("total"),
    ).withColumn("in_stock_table", F.lit(True))
    out = wanted.join(per, "base_sku", "left")
    z = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("base_sku", z("uk"), z("us"), z("de"), z("total"),
                      F.coalesce("in_stock_table", F.lit(False)).alias("in_stock_table"))


def stock_status(stock: DataFrame, threshold: int = 10) -> DataFrame:
    """Out (<= 0), low (below the threshold) or in stock, per stock row."""
    s = F.col("stock")
    status = F.when(s <= 0, "out").when(s < threshold, "low").otherwise("in")
    return stock.select("sku", "location", "stock", status.alias("status"))


def listing_stock(listings: DataFrame, stock: DataFrame, channels=(1, 2)) -> DataFrame:
    """Each valid listing's base SKUs and their stock in the marketplace's region."""
    rows = listings.filter(F.col("which_channel").isin(*channels) & (F.col("wrong_sku") == 0)
                           & (F.col("is_parent") == 0))
    mapped = F.trim("mapped_sku")
    rows = rows.withColumn("lsku", F.when(mapped.isNull() | (mapped == ""), F.col("sku")).otherwise(mapped))
    verified = verify_base_skus(rows.select(F.col("lsku").alias("sku")), stock)
    verified = verified.select(F.col("sku").alias("lsku"), "base_sku", F.col("status").alias("sku_status"))
    tagged = rows.join(verified, "lsku", "left")
    one = pick_one(tagged.withColumn("region", region_of("market_place")),
                   LISTING_KEY + ["base_sku"], [F.col("id").asc()])
    regional = stock_by_location(stock).select(F.col("sku").alias("base_sku"), F.col("location").alias("region"),
                                               F.col("stock").alias("__stock"))
    out = one.join(regional, ["base_sku", "region"], "left")
    return out.select(*LISTING_KEY, "base_sku", F.coalesce("sku_status", F.lit("unresolved")).alias("sku_status"),
                      "region", F.coalesce("__stock", F.lit(0)).cast("bigint").alias("stock"))


def days_of_cover(lines: DataFrame, stock: DataFrame, start=dt.date(2026, 6, 1), end=DEFAULT_END) -> DataFrame:
    """Stock divided by average daily completed units, per inventory SKU."""
    days = (as_date(end) - as_date(start)).days
    sold = completed_lines(lines, start, end).select(S.strip_sku_suffixes("sku").alias("sku"), "quantity")
    units = sold.filter(F.col("sku").isNotNull()).groupBy("sku").agg(F.sum("quantity").alias("__units"))
    per = stock.groupBy("sku").agg(F.sum("stock").cast("bigint").alias("stock"))
    out = per.join(units, "sku", "left")
    u = F.coalesce("__units", F.lit(0)).cast("bigint")
    cover = F.when(u > 0, int_ratio("stock", u, 1, days).cast("double"))
    return out.select("sku", "stock", u.alias("units"), (u / F.lit(float(days))).alias("avg_daily"),
                      cover.alias("days_of_cover"))


def amazon_ad_rows(ad_daily: DataFrame, entities: DataFrame, start, end, drop_sponsored_brands: bool = True) -> DataFrame:
    """Amazon ad-grain facts in [start, end), optionally without Sponsored Brands campaigns."""
    rows = ad_daily.filter((F.col("source") == 1) & (F.col("record_type") == "ad")
                           & _date_bounds("date", start, end, False))
    if drop_sponsored_brands:
        sb = sponsored_brand_campaigns(entities).withColumnRenamed("campaign_id", "parent_id")
        rows = rows.join(sb, "parent_id", "left_anti")
    return rows


def spend_vs_stock(ad_daily: DataFrame, entities: DataFrame, stock: DataFrame, start=DEFAULT_START,
                   end=DEFAULT_END, n: int = 20, location: str = "UK") -> DataFrame:
    """Top ASINs by ad spend with their base SKUs and stock, exposing spend that cannot sell.

    Spend is summed per (ASIN, base SKU), stock per base SKU; each base SKU's
    stock is added once per ASIN however many ad rows name it.
    """
    rows = amazon_ad_rows(ad_daily, entities, start, end)
    rows = rows.filter(F.col("ref_id").isNotNull() & (F.col("ref_id") != "0") & F.col("sku").isNotNull()
                       & (F.col("sku") != "0") & ~F.col("sku").startswith(S.ALIAS_PREFIX))
    per = rows.groupBy("ref_id", S.strip_sku_suffixes("sku").alias("base_sku")).agg(F.sum(exact("spend")).alias("__sp"))
    known = stock.select(F.col("sku").alias("base_sku")).distinct().withColumn("__known", F.lit(True))
    local = stock_at(stock, location).withColumnRenamed("sku", "base_sku")
    per = per.join(local, "base_sku", "left").join(known, "base_sku", "left")
    agg = per.groupBy("ref_id").agg(
        F.round(F.sum("__sp"), 2).cast("decimal(18,2)").alias("spend"),
        F.array_join(F.array_sort(F.collect_set("base_sku")), ",").alias("skus"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("stock"),
        F.count_if(F.col("base_sku").isNotNull() & F.col("__known").isNull()).cast("int").alias("unverified"),
    )
    return agg.orderBy(F.col("spend").desc(), F.col("ref_id").asc()).limit(n)


def campaign_stock(ad_daily: DataFrame, stock: DataFrame, location: str = "UK") -> DataFrame:
    """Every Amazon campaign's advertised SKUs with their inventory SKU and stock."""
    rows = ad_daily.filter((F.col("source") == 1) & (F.col("record_type") == "ad")
                           & F.col("sku").isNotNull() & (F.col("sku") != "0"))
    pairs = rows.select(F.col("parent_id").alias("campaign_id"), "sku").distinct() \
                .withColumn("base_sku", S.strip_sku_segments("sku"))
    local = stock_at(stock, location).select(F.col("sku").alias("base_sku"), F.col("stock").alias("uk_stock"))
    known = stock.select(F.col("sku").alias("base_sku")).distinct().withColumn("in_stock_table", F.lit(True))
    out = pairs.join(local, "base_sku", "left").join(known, "base_sku", "left")
    return out.select("campaign_id", "sku", "base_sku", F.coalesce("uk_stock", F.lit(0)).cast("bigint").alias("uk_stock"),
                      F.coalesce("in_stock_table", F.lit(False)).alias("in_stock_table"))


def distinct_listing_days(traffic: DataFrame, keys=("ref_id", "which_channel", "sub_source", "date")) -> DataFrame:
    """Traffic with a listing-day stored twice counted once (its smallest id)."""
    return pick_one(traffic, list(keys), [F.col("id").asc()])


def visibility_vs_stock(traffic: DataFrame, listings: DataFrame, stock: DataFrame, start=DEFAULT_START,
                        end=DEFAULT_END, market_place: str = "Amazon.co.uk", n: int = 20,
                        location: str = "UK") -> DataFrame:
    """The most visible listings of one Amazon marketplace by organic impressions, with their stock."""
    rows = traffic.filter((F.col("which_channel") == 1) & (F.col("market_place") == market_place)
                          & _date_bounds("date", start, end, False))
    rows = distinct_listing_days(rows, ("ref_id", "date", "sub_source"))
    top = rows.groupBy("ref_id").agg(F.sum("impression").alias("impressions"), F.sum("click").alias("clicks")) \
              .orderBy(F.col("impressions").desc(), F.col("ref_id").asc()).limit(n)
    mapped = F.trim("mapped_sku")
    lsku = F.when(mapped.isNull() | (mapped == ""), F.col("sku")).otherwise(mapped)
    lst = listings.filter((F.col("which_channel") == 1) & (F.col("market_place") == market_place)
                          & (F.col("wrong_sku") == 0) & (F.col("is_parent") == 0)) \
                  .join(top.select("ref_id"), "ref_id", "left_semi") \
                  .select("ref_id", S.strip_sku_suffixes(lsku).alias("base_sku")) \
                  .filter(F.col("base_sku").isNotNull()).distinct()
    lst = lst.join(stock_at(stock, location).withColumnRenamed("sku", "base_sku"), "base_sku", "left")
    per = lst.groupBy("ref_id").agg(F.array_join(F.array_sort(F.collect_list("base_sku")), ",").alias("skus"),
                                    F.sum("stock").alias("__stock"))
    out = top.join(per, "ref_id", "left")
    return out.select("ref_id", F.col("impressions").cast("bigint").alias("impressions"),
                      F.col("clicks").cast("bigint").alias("clicks"), "skus",
                      F.coalesce("__stock", F.lit(0)).cast("bigint").alias("stock"))


def listed_quantity(listings: DataFrame) -> DataFrame:
    """Channel-side listed quantity by channel, marketplace and fulfilment."""
    rows = listings.filter((F.col("wrong_sku") == 0) & (F.col("is_parent") == 0))
    return rows.groupBy("which_channel", "market_place", "fulfilment").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("listed_quantity"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
    )
