"""Jobs on the messages of all channels and the support app's own data."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import inbox as IN
from sellerlens.plans import versioned as V
from sellerlens.session import work_dir
from sellerlens.sources import Tables


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of JSON-encoded eBay and Shopify messages, with attachments as rows."""
    t = Tables(spark, root)
    return IN.decode_messages(t.support_records)


def confirmed_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """A message's root cause where a log entry confirms it."""
    t = Tables(spark, root)
    return IN.confirmed_root_causes(t.buyer_messages, t.support_records)


def ebay_inbound_counts(spark: SparkSession, root: str) -> DataFrame:
    """Buyer messages per eBay store and response date."""
    t = Tables(spark, root)
    return IN.ebay_inbound_counts(t.support_records)


def shopify_inbound_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customer mail per Shopify store and day, without mailers, suppliers and own mailboxes."""
    t = Tables(spark, root)
    return IN.shopify_inbound_counts(t.support_records)


def tag_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Messages per classifier tag with a sample and its evidence."""
    t = Tables(spark, root)
    return IN.tag_breakdown(t.buyer_messages, t.support_records)


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary phrases by type, author and day."""
    t = Tables(spark, root)
    return IN.phrase_report(t.support_records)


def search_activity(spark: SparkSession, root: str) -> DataFrame:
    """Support app log rows with store and user names."""
    t = Tables(spark, root)
    return IN.search_activity(t.support_records)


def activity_volume(spark: SparkSession, root: str) -> DataFrame:
    """Support app actions per day, channel and action."""
    t = Tables(spark, root)
    return IN.activity_volume(t.support_records)


def support_inbox(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Write the inbox of all channels, partitioned by source and month received, and return it.

    Each run writes the whole table as a new version, so a rerun neither loses
    nor doubles messages and a stopped run leaves the last version current.
    """
    t = Tables(spark, root)
    inbox = IN.support_inbox(t.buyer_messages, t.support_records)
    path = table_path or f"{work_dir(spark)}/support_inbox/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    parts = inbox.withColumn("source_part", F.col("source")).withColumn("month", F.date_format("received_at", "yyyy-MM"))
    V.commit_frame(spark, path, parts, partition_by=["source_part", "month"])
    return V.read_current(spark, path).select(*inbox.columns)
