"""Advertising reports.

``ad_daily`` mixes grains: Amazon reports spend on ``ad`` rows, eBay and
Google on ``campaign`` rows, and eBay also repeats it on ``ad`` rows. Every
report picks one grain per platform so no spend is counted twice, and eBay's
two pricing models (cost per click, cost per sale) are never added together.

Ratios are computed from summed measures, never averaged from daily ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe, pick_one
from sellerlens.functions.money import cents, dec_ratio, int_ratio
from sellerlens.operators.ads_common import latest_entities, sponsored_brand_campaigns
from sellerlens.operators.returns import _date_bounds

DEFAULT_START = dt.date(2026, 4, 1)
DEFAULT_END = dt.date(2026, 7, 1)

# eBay campaign subtypes and the pricing model each stands for.
EBAY_STRATEGIES = {"ON_SITE": "Advanced (CPC)", "COST_PER_SALE": "Standard (CPS)"}

ENTITY_KEY = ["source", "sub_source_id", "marketplace_id", "parent_id", "child_id", "record_main_type"]


def in_window(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    return df.filter(_date_bounds(col, start, end, False))


def metric_sums(orders_type: str = "decimal(18,2)") -> list[Column]:
    """Summed impressions, clicks, spend, sales and orders."""
    return [
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").cast("decimal(18,2)").alias("spend"),
        F.sum("sales").cast("decimal(18,2)").alias("sales"),
        F.sum("orders").cast(orders_type).alias("orders"),
    ]


def acos() -> Column:
    return dec_ratio("spend", "sales", 2, 100).cast("double")


def roas() -> Column:
    return dec_ratio("sales", "spend", 2).cast("double")


def ctr() -> Column:
    return int_ratio("clicks", "impressions", 2, 100).cast("double")


def cpc() -> Column:
    return int_ratio(cents("spend"), F.col("clicks") * 100, 2).cast("double")


def campaign_grain(ad_daily: DataFrame) -> DataFrame:
    """Facts at campaign grain with their campaign id: Amazon ad rows, eBay and Google campaign rows."""
    amazon = (F.col("source") == 1) & (F.col("record_type") == "ad")
    others = F.col("source").isin(2, 3) & (F.col("record_type") == "campaign")
    return ad_daily.filter(amazon | others).withColumn(
        "campaign_id", F.when(F.col("source") == 1, F.col("parent_id")).otherwise(F.col("record_id")))


def strategy_label(subtype: Column) -> Column:
    out = None
    for code, label in EBAY_STRATEGIES.items():
        out = F.when(subtype == code, label) if out is None else out.when(subtype == code, label)
    return out.otherwise(subtype)


def campaign_subtypes(entities: DataFrame) -> DataFrame:
    """Latest campaign attributes per (source, campaign id)."""
    latest = latest_entities(entities, "campaign", ["source", "parent_id"])
    return latest.select("source", F.col("parent_id").alias("campaign_id"), F.col("record_name").alias("name"),
                         F.col("record_subtype").alias("subtype"), F.col("record_status").alias("status"))


def ad_metrics(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Amazon ad metrics per advertised SKU, without Sponsored Brands campaigns."""
    rows = in_window(ad_daily, start, end).filter((F.col("source") == 1) & (F.col("record_type") == "ad"))
    rows = rows.join(sponsored_brand_campaigns(entities).withColumnRenamed("campaign_id", "parent_id"),
                     "parent_id", "left_anti")
    agg = rows.groupBy("sku").agg(*metric_sums())
    return agg.select("*", acos().alias("acos"), roas().alias("roas"), ctr().alias("ctr"), cpc().alias("cpc"))


def campaign_totals(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Metrics per campaign at the right grain per platform, with its latest attributes."""
    rows = campaign_grain(in_window(ad_daily, start, end))
    agg = rows.groupBy("source", "campaign_id").agg(*metric_sums())
    out = agg.join(campaign_subtypes(entities), ["source", "campaign_id"], "left")
    return out.select("source", "campaign_id", "name", "subtype", "status", "impressions", "clicks", "spend",
                      "sales", "orders", acos().alias("acos"), roas().alias("roas"))


def strategy_split(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """eBay metrics per pricing model; cost per click and cost per sale never combined."""
    rows = in_window(ad_daily, start, end).filter((F.col("source") == 2) & (F.col("record_type") == "campaign"))
    subs = campaign_subtypes(entities).filter(F.col("source") == 2).select(
        F.col("campaign_id").alias("record_id"), "subtype")
    per_campaign = rows.groupBy("record_id").agg(*metric_sums()).join(subs, "record_id", "left")
    agg = per_campaign.groupBy(strategy_label(F.col("subtype")).alias("strategy")).agg(
        F.count("record_id").alias("campaigns"), *metric_sums())
    return agg.select("*", acos().alias("acos"), roas().alias("roas"))


def cross_platform_totals(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Campaign-grain totals per platform, eBay split by pricing model."""
    rows = campaign_grain(in_window(ad_daily, start, end)).groupBy("source", "campaign_id").agg(*metric_sums())
    subs = campaign_subtypes(entities).select("source", "campaign_id", "subtype")
    rows = rows.join(subs, ["source", "campaign_id"], "left")
    strategy = F.when(F.col("source") == 2, strategy_label(F.col("subtype")))
    agg = rows.groupBy("source", strategy.alias("strategy")).agg(*metric_sums())
    return agg.select("*", acos().alias("acos"), roas().alias("roas"))


def ad_group_totals(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Ad rows rolled up to their ad group, with the group's latest name and bid."""
    rows = in_window(ad_daily, start, end).filter((F.col("record_type") == "ad") & F.col("source").isin(1, 2))
    agg = rows.groupBy("source", F.col("parent_id").alias("campaign_id"), F.col("child_id").alias("ad_group_id")).agg(
        F.countDistinct("record_id").alias("ads"), *metric_sums())
    groups = latest_entities(entities, "ad_group", ["source", "parent_id", "child_id"]).select(
        "source", F.col("parent_id").alias("campaign_id"), F.col("child_id").alias("ad_group_id"),
        F.col("record_name").alias("group_name"), "bid")
    out = agg.join(groups, ["source", "campaign_id", "ad_group_id"], "left")
    return out.select("source", "campaign_id", "ad_group_id", "group_name", "bid", "ads", "impressions", "clicks",
                      "spend", "sales", "orders")


def asset_totals(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Google asset metrics per asset group and asset, with the asset's kind."""
    rows = in_window(ad_daily, start, end).filter((F.col("source") == 3) & (F.col("record_type") == "asset"))
    agg = rows.groupBy(F.col("parent_id").alias("asset_group_id"), F.col("record_id").alias("asset_id")).agg(*metric_sums())
    kinds = latest_entities(entities, "asset", ["parent_id", "child_id"], source=3).select(
        F.col("parent_id").alias("asset_group_id"), F.col("child_id").alias("asset_id"),
        F.col("record_subtype").alias("asset_kind"))
    out = agg.join(kinds, ["asset_group_id", "asset_id"], "left")
    return out.select("asset_group_id", "asset_id", "asset_kind", "impressions", "clicks", "spend", "sales", "orders",
                      ctr().alias("ctr"))


def product_totals(ad_daily: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Google Shopping product metrics per campaign, parent product, variation and item."""
    rows = in_window(ad_daily, start, end).filter((F.col("source") == 3) & (F.col("record_type") == "product"))
    agg = rows.groupBy(F.col("parent_id").alias("campaign_id"), F.col("ref_id").alias("parent_product"),
                       F.col("sku").alias("variation"), F.col("record_id").alias("item")).agg(*metric_sums())
    names = campaign_subtypes(entities).filter(F.col("source") == 3).select(
        "campaign_id", F.col("name").alias("campaign_name"))
    out = agg.join(names, "campaign_id", "left")
    return out.select("campaign_id", "campaign_name", "parent_product", "variation", "item", "impressions", "clicks",
                      "spend", "sales", "orders", roas().alias("roas"))


def keyword_performance(targeting: DataFrame, entities: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Amazon keyword metrics per keyword, match type and campaign, with the campaign name."""
    rows = in_window(targeting, start, end).filter(F.col("type") == "keyword")
    agg = rows.groupBy("campaign_id", "keyword_id", "keyword_text", "match_type").agg(
        F.countDistinct("term").alias("terms"), *metric_sums("bigint"))
    names = campaign_subtypes(entities).filter(F.col("source") == 1).select(
        "campaign_id", F.col("name").alias("campaign_name"))
    out = agg.join(names, "campaign_id", "left")
    return out.select("campaign_id", "campaign_name", "keyword_id", "keyword_text", "match_type", "terms",
                      "impressions", "clicks", "spend", "sales", "orders", acos().alias("acos"), ctr().alias("ctr"))


def search_terms(targeting: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Metrics per shopper search term and the keyword or automatic target behind it."""
    rows = in_window(targeting, start, end).filter(F.col("type").isin("keyword", "auto"))
    mode = F.when(F.col("type") == "keyword", "manual").otherwise("automatic")
    agg = rows.groupBy(mode.alias("mode"), "term", "keyword_text").agg(
        F.countDistinct("date").alias("days"), *metric_sums("bigint"))
    return agg.select("*", acos().alias("acos"), int_ratio("orders", "clicks", 2, 100).cast("double").alias("cvr"))


def product_targets(targeting: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Metrics per targeted ASIN (upper-cased) and match type."""
    rows = in_window(targeting, start, end).filter(F.col("type") == "product_target")
    agg = rows.groupBy(F.upper(F.trim("term")).alias("target"), "match_type").agg(
        F.countDistinct("keyword_text").alias("expressions"), *metric_sums("bigint"))
    return agg.select("*", acos().alias("acos"))


def match_type_summary(targeting: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct keywords and metrics per keyword match type."""
    rows = in_window(targeting, start, end).filter(F.col("type") == "keyword")
    agg = rows.groupBy("match_type").agg(F.countDistinct("keyword_id").alias("keywords"), *metric_sums("bigint"))
    return agg.select("*", acos().alias("acos"), ctr().alias("ctr"))


# ---------------------------------------------------------------- change capture

CHANGE_KEY = ["source", "sub_source_id", "marketplace_id", "parent_id", "child_id", "record_type", "field", "changed_at"]


def entity_snapshots(entities: DataFrame) -> DataFrame:
    """One row per entity and snapshot date (its largest load id)."""
    return pick_one(entities, ENTITY_KEY + ["snapshot_date"], [F.col("ppc_etl_id").desc()])


def detect_changes(entities: DataFrame) -> DataFrame:
    """Changed statuses and bids between each snapshot date and the one before it.

    The previous date is the table's previous snapshot date; entities missing
    from either snapshot give no row. Old and new values are text, bids with
    two decimals, and the change is dated the day before the later snapshot.
    """
    snaps = entity_snapshots(entities).select(*ENTITY_KEY, "snapshot_date", "record_status",
                                              F.col("bid").cast("decimal(18,2)").cast("string").alias("__bid"))
    dates = entities.select("snapshot_date").distinct()
    # One row per snapshot day: small by construction, so broadcasting it is safe.
    pairs = dates.withColumn("prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))) \
                 .filter(F.col("prev_date").isNotNull())
    cur = snaps.join(F.broadcast(pairs), "snapshot_date")
    prev = snaps.select(*ENTITY_KEY, F.col("snapshot_date").alias("prev_date"),
                        F.col("record_status").alias("old_status"), F.col("__bid").alias("old_bid"))
    both = join_null_safe(cur, prev, ENTITY_KEY + ["prev_date"], "inner")
    fields = F.explode(F.array(
        F.struct(F.lit("status").alias("field"), F.col("old_status").alias("old_value"),
                 F.col("record_status").alias("new_value")),
        F.struct(F.lit("bid").alias("field"), F.col("old_bid").alias("old_value"), F.col("__bid").alias("new_value")),
    )).alias("f")
    exploded = both.select(*ENTITY_KEY, "snapshot_date", fields)
    changed = exploded.filter(~F.col("f.old_value").eqNullSafe(F.col("f.new_value")))
    return changed.select(
        F.col("source").cast("int").alias("source"), F.col("sub_source_id").cast("int").alias("sub_source_id"),
        F.col("marketplace_id").cast("int").alias("marketplace_id"), "parent_id", "child_id",
        F.col("record_main_type").alias("record_type"), F.col("f.field").alias("field"),
        F.col("f.old_value").alias("old_value"), F.col("f.new_value").alias("new_value"),
        F.date_sub("snapshot_date", 1).alias("changed_at"))


def change_history(changes: DataFrame, entities: DataFrame) -> DataFrame:
    """Change log rows with the entity's name, the kind of change and the numeric bid move."""
    names = entity_snapshots(entities).select(
        *[F.col(c) for c in ENTITY_KEY if c != "record_main_type"], F.col("record_main_type").alias("record_type"),
        F.date_sub("snapshot_date", 1).alias("changed_at"), F.col("record_name").alias("name"))
    keys = ["source", "sub_source_id", "marketplace_id", "parent_id", "child_id", "record_type", "changed_at"]
    out = join_null_safe(changes, names, keys, "left")
    new, old = F.col("new_value"), F.col("old_value")
    delta = F.when(F.col("field") == "bid", (new.cast("decimal(6,2)") - old.cast("decimal(6,2)")).cast("decimal(6,2)"))
    kind = (F.when((F.col("field") == "status") & (new == "paused"), "pause")
             .when((F.col("field") == "status") & new.isin("active", "running", "enabled"), "activate")
             .when(F.col("field") == "status", "status_other")
             .when(new.isNull() | old.isNull(), "bid_set")
             .when(delta > 0, "bid_up").when(delta < 0, "bid_down").otherwise("bid_set"))
    return out.select("source", "sub_source_id", "marketplace_id", "parent_id", "child_id", "record_type", "field",
                      "changed_at", "old_value", "new_value", "name", kind.alias("kind"), delta.alias("delta"))


def performance_after_change(changes: DataFrame, ad_daily: DataFrame, days: int = 7) -> DataFrame:
    """Campaign metrics from each campaign change date to ``days`` later, both inclusive.

    Facts are first summed per campaign and day; the change joins them on
    the campaign with a date band, so each change sees at most ``days + 1``
    daily rows. A campaign that changes alike in several marketplaces is one change.
    """
    camp = changes.filter(F.col("record_type") == "campaign").select(
        "source", F.col("parent_id").alias("campaign_id"), "field", "changed_at", "old_value", "new_value").distinct()
    daily = campaign_grain(ad_daily).groupBy("source", "campaign_id", "date").agg(
        F.sum("impressions").alias("i"), F.sum("clicks").alias("c"), F.sum("spend").alias("s"),
        F.sum("sales").alias("v"))
    cond = ((camp.source == daily.source) & (camp.campaign_id == daily.campaign_id)
            & (daily.date >= camp.changed_at) & (daily.date <= F.date_add(camp.changed_at, days)))
    joined = camp.join(daily, cond, "left").select(camp["*"], daily["date"], "i", "c", "s", "v")
    agg = joined.groupBy("source", "campaign_id", "field", "changed_at", "old_value", "new_value").agg(
        F.countDistinct("date").alias("days"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(18,2)").alias("spend"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("decimal(18,2)").alias("sales"),
    )
    return agg.select("source", "campaign_id", "field", "changed_at", "old_value", "new_value", "days",
                      "impressions", "clicks", "spend", "sales")
