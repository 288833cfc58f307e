"""Catalogue and SKU identity jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import catalog as C
from sellerlens.sources import Tables


def strip_sku_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU with its candidate base SKU by the suffix rule."""
    t = Tables(spark, root)
    return C.strip_sku_suffixes(C.seen_skus(t.listings, t.order_lines))


def strip_sku_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU with its inventory SKU by the segment rule."""
    t = Tables(spark, root)
    return C.strip_sku_segments(C.seen_skus(t.listings, t.order_lines))


def verify_base_skus(spark: SparkSession, root: str) -> DataFrame:
    """The first candidate base SKU that exists in stock; verified, ambiguous or unresolved."""
    t = Tables(spark, root)
    return C.verify_base_skus(t.listings.filter(F.col("wrong_sku") == 0), t.stock_levels)


def sku_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Inventory SKUs classed as combo (``+``), pack (ends ``PK``) or single."""
    return C.sku_kinds(Tables(spark, root).stock_levels)


def find_listings(spark: SparkSession, root: str, keyword: str = "Lamp") -> DataFrame:
    """Listing rows whose title contains ``keyword``, ignoring case."""
    return C.find_listings(Tables(spark, root).listings, keyword)


def listing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size per channel and marketplace."""
    return C.listing_coverage(Tables(spark, root).listings)


def identifier_map(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing-id to SKU pairs seen in orders, with line counts and first/last dates."""
    return C.identifier_map(Tables(spark, root).order_lines)


def bridge_issues(spark: SparkSession, root: str) -> DataFrame:
    """Listing keys whose SKU bridge is unsafe: several valid rows, conflicting maps, aliases."""
    return C.bridge_issues(Tables(spark, root).listings)


def sku_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group every SKU spelling the catalogue links, transitively, into one identity."""
    return C.sku_identity_groups(Tables(spark, root).listings)


def resolve_titles(spark: SparkSession, root: str) -> DataFrame:
    """Best display title for each listing's SKU, by source priority."""
    return C.resolve_titles(Tables(spark, root).listings)
