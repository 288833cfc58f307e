"""Shared pieces of the advertising tables.

``ad_entities`` holds one row per entity and daily snapshot. Reports take an
entity's attributes from the latest snapshot in which it appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one


def latest_entities(entities: DataFrame, main_type: str, keys: list[str], source=None) -> DataFrame:
    """Latest snapshot row of every entity of ``main_type`` (largest load id on ties)."""
    rows = entities.filter(F.col("record_main_type") == main_type)
    if source is not None:
        rows = rows.filter(F.col("source") == source)
    return pick_one(rows, keys, [F.col("snapshot_date").desc(), F.col("ppc_etl_id").desc()])


def sponsored_brand_campaigns(entities: DataFrame) -> DataFrame:
    """Amazon campaign ids whose latest campaign row is Sponsored Brands (``SB``)."""
    latest = latest_entities(entities, "campaign", ["parent_id"], source=1)
    return latest.filter(F.col("record_subtype") == "SB").select(F.col("parent_id").alias("campaign_id"))
