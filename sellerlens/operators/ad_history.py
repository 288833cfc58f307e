"""Bids and statuses of ad groups over time, and what was spent under each.

Both are known from two sources: daily snapshots of the ad entities, and the
log of the bid automation. On one date a logged action outranks a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.history import facts_in_periods, periods, value_on_day
from sellerlens.operators.order_records import of_kind

AD_GROUP = ["source", "sub_source_id", "marketplace_id", "parent_id", "child_id"]
MONEY = "decimal(18,2)"
BID = "decimal(10,2)"
#: Names of one and the same status on different platforms.
ACTIVE = ("running", "enabled", "active")


def _last_of_day(snapshots: DataFrame, records: DataFrame, snapshot_value: Column, action_types: list[str], action_value: Column, name: str) -> DataFrame:
    """The last known value of every ad group and day on which one is known."""
    seen = snapshots.filter(F.col("record_main_type") == "ad_group").select(
        *AD_GROUP, F.col("snapshot_date").alias("day"), F.lit(0).alias("rank"), F.lit(None).cast("timestamp_ntz").alias("at"), F.col("ppc_etl_id").alias("id"), snapshot_value.alias(name))
    done = of_kind(records, "ad_actions").filter(
        F.col("action_type").isin(action_types) & (F.col("status") == "success") & (F.col("record_id") == F.col("child_id"))).select(
        *AD_GROUP, F.to_date("action_datetime").alias("day"), F.lit(1).alias("rank"), F.col("action_datetime").cast("timestamp_ntz").alias("at"), "id", action_value.alias(name))
    known = seen.unionByName(done).filter(F.col(name).isNotNull() & F.col("day").isNotNull())
    return known.groupBy(*AD_GROUP, "day").agg(F.max_by(name, F.struct("rank", "at", "id")).alias(name))


def known_bids(ad_entities: DataFrame, records: DataFrame) -> DataFrame:
    """``bid`` of each ad group on each ``day`` one was seen or set."""
    return _last_of_day(ad_entities, records, F.col("bid").cast(BID), ["bid_change_logs"], F.col("new_value").try_cast(BID), "bid")


def known_statuses(ad_entities: DataFrame, records: DataFrame) -> DataFrame:
    """``status`` of each ad group on each ``day`` one was seen or set."""
    plain = lambda c: F.when(F.col(c).isin(*ACTIVE), "active").otherwise(F.col(c))
    return _last_of_day(ad_entities, records, plain("record_status"), ["ad_pause_logs", "ad_active_logs"], plain("new_value"), "status")


def _daily(ad_daily: DataFrame, measures: list[str]) -> DataFrame:
    """Sums of the ad rows per ad group and day: small however many ads a group has."""
    ads = ad_daily.filter(F.col("record_type") == "ad")
    return ads.groupBy(*AD_GROUP, F.col("date").alias("day")).agg(*[F.sum(m).alias(m) for m in measures])


def _sums(measures: list[str]) -> list[Column]:
    whole = ("impressions", "clicks")
    return [F.coalesce(F.sum(m), F.lit(0)).cast("bigint" if m in whole else MONEY).alias(m) for m in measures]


def spend_at_bid(ad_daily: DataFrame, ad_entities: DataFrame, records: DataFrame) -> DataFrame:
    """What each Amazon or eBay ad group's spend bought at every bid it ran at.

    Each day counts for the bid known last by its end. Days before the first
    known bid form a row with a null bid, so spend adds up to that of the facts.
    """
    measures = ["impressions", "clicks", "spend", "sales", "orders"]
    days = _daily(ad_daily.filter(F.col("source").isin(1, 2)), measures)
    priced = value_on_day(days, known_bids(ad_entities, records), AD_GROUP, "day", "bid")
    return priced.groupBy(*AD_GROUP, "bid").agg(F.count(F.lit(1)).alias("days"), *_sums(measures))


def ad_status_periods(ad_daily: DataFrame, ad_entities: DataFrame, records: DataFrame) -> DataFrame:
    """Status history of every ad group as periods, with the spend inside each.

    Spend in a period that is not active is money spent while the group counted as paused.
    """
    measures = ["impressions", "clicks", "spend", "sales"]
    spans = periods(known_statuses(ad_entities, records), AD_GROUP, "day", "status")
    dated = facts_in_periods(spans, _daily(ad_daily, measures), AD_GROUP, "day")
    return dated.groupBy(*AD_GROUP, "period_start", "period_end", "status").agg(*_sums(measures))
