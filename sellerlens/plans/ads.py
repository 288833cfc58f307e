"""Advertising jobs over the raw tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import ad_history
from sellerlens.operators import ads as AD
from sellerlens.session import work_dir
from sellerlens.sources import Tables
from sellerlens.plans.versioned import append_new_rows

START, END = AD.DEFAULT_START, AD.DEFAULT_END


def ad_metrics(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Amazon ad metrics per advertised SKU, without Sponsored Brands campaigns."""
    t = Tables(spark, root)
    return AD.ad_metrics(t.ad_daily, t.ad_entities, start, end)


def campaign_totals(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Metrics per campaign at the right grain per platform, with its latest attributes."""
    t = Tables(spark, root)
    return AD.campaign_totals(t.ad_daily, t.ad_entities, start, end)


def strategy_split(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """eBay metrics per pricing model; cost per click and cost per sale never combined."""
    t = Tables(spark, root)
    return AD.strategy_split(t.ad_daily, t.ad_entities, start, end)


def cross_platform_totals(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Campaign-grain totals per platform, eBay split by pricing model."""
    t = Tables(spark, root)
    return AD.cross_platform_totals(t.ad_daily, t.ad_entities, start, end)


def ad_group_totals(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Ad rows rolled up to their ad group, with the group's latest name and bid."""
    t = Tables(spark, root)
    return AD.ad_group_totals(t.ad_daily, t.ad_entities, start, end)


def asset_totals(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Google asset metrics per asset group and asset, with the asset's kind."""
    t = Tables(spark, root)
    return AD.asset_totals(t.ad_daily, t.ad_entities, start, end)


def product_totals(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Google Shopping product metrics per campaign, parent product, variation and item."""
    t = Tables(spark, root)
    return AD.product_totals(t.ad_daily, t.ad_entities, start, end)


def keyword_performance(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Amazon keyword metrics per keyword, match type and campaign, with the campaign name."""
    t = Tables(spark, root)
    return AD.keyword_performance(t.search_term_daily, t.ad_entities, start, end)


def search_terms(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Metrics per shopper search term and the keyword or automatic target behind it."""
    return AD.search_terms(Tables(spark, root).search_term_daily, start, end)


def product_targets(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Metrics per targeted ASIN (upper-cased) and match type."""
    return AD.product_targets(Tables(spark, root).search_term_daily, start, end)


def match_type_summary(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Distinct keywords and metrics per keyword match type."""
    return AD.match_type_summary(Tables(spark, root).search_term_daily, start, end)


def _log_path(spark: SparkSession, root: str, name: str) -> str:
    """A persistent per-source folder under the shared work folder."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}/{tag}"


def ad_change_capture(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append changed statuses and bids to the persistent change log; return the whole log.

    Rerunning over the same snapshots appends nothing: rows already in the log
    (same entity, field and date) are left out before the append.
    """
    log_path = log_path or _log_path(spark, root, "ad_change_log")
    changes = AD.detect_changes(Tables(spark, root).ad_entities)
    return append_new_rows(spark, changes, log_path, AD.CHANGE_KEY)


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Change log rows with the entity's name, the kind of change and the numeric bid move."""
    t = Tables(spark, root)
    return AD.change_history(AD.detect_changes(t.ad_entities), t.ad_entities)


def performance_after_change(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Campaign metrics from each campaign change date to ``days`` later, both inclusive."""
    t = Tables(spark, root)
    return AD.performance_after_change(AD.detect_changes(t.ad_entities), t.ad_daily, days)


def spend_at_bid(spark: SparkSession, root: str) -> DataFrame:
    """Spend, clicks and sales of each ad group at every bid it ran at."""
    t = Tables(spark, root)
    return ad_history.spend_at_bid(t.ad_daily, t.ad_entities, t.marketing_records)


def ad_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each ad group was active or paused, with the spend inside each."""
    t = Tables(spark, root)
    return ad_history.ad_status_periods(t.ad_daily, t.ad_entities, t.marketing_records)
