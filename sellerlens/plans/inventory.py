"""Inventory jobs over the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions import skus as S
from sellerlens.operators import inventory as IV
from sellerlens.sources import Tables

START, END = IV.DEFAULT_START, IV.DEFAULT_END


def stock_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stock per requested base SKU and per location; SKUs with no stock row show zeros."""
    t = Tables(spark, root)
    bases = t.order_lines.select(S.strip_sku_suffixes("sku").alias("base_sku"))
    return IV.stock_totals(bases, t.stock_levels, "base_sku")


def stock_status(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Out (<= 0), low (below the threshold) or in stock, per stock row."""
    return IV.stock_status(Tables(spark, root).stock_levels, threshold)


def listing_stock(spark: SparkSession, root: str) -> DataFrame:
    """Each valid listing's base SKUs and their stock in the marketplace's region."""
    t = Tables(spark, root)
    return IV.listing_stock(t.listings, t.stock_levels)


def days_of_cover(spark: SparkSession, root: str, start=dt.date(2026, 6, 1), end=END) -> DataFrame:
    """Stock divided by average daily completed units, per inventory SKU."""
    t = Tables(spark, root)
    return IV.days_of_cover(t.order_lines, t.stock_levels, start, end)


def spend_vs_stock(spark: SparkSession, root: str, start=START, end=END, n: int = 20) -> DataFrame:
    """Top ASINs by ad spend with their base SKUs and stock, exposing spend that cannot sell."""
    t = Tables(spark, root)
    return IV.spend_vs_stock(t.ad_daily, t.ad_entities, t.stock_levels, start, end, n=n)


def campaign_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every Amazon campaign's advertised SKUs with their inventory SKU and stock."""
    t = Tables(spark, root)
    return IV.campaign_stock(t.ad_daily, t.stock_levels)


def visibility_vs_stock(spark: SparkSession, root: str, start=START, end=END, n: int = 20) -> DataFrame:
    """The most visible listings of one Amazon marketplace by organic impressions, with their stock."""
    t = Tables(spark, root)
    return IV.visibility_vs_stock(t.traffic_daily, t.listings, t.stock_levels, start, end, n=n)


def listed_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Channel-side listed quantity by channel, marketplace and fulfilment."""
    return IV.listed_quantity(Tables(spark, root).listings)
