"""Jobs on listing texts, the product feed and the bid automation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import marketing as MK
from sellerlens.sources import Tables


def listing_bullets(spark: SparkSession, root: str) -> DataFrame:
    """Bullet points of each listing row in their display order."""
    t = Tables(spark, root)
    return MK.listing_bullets(t.listings, t.marketing_records)


def shopping_performance(spark: SparkSession, root: str) -> DataFrame:
    """Shopping metrics per product with its feed fields, for active merchant accounts."""
    t = Tables(spark, root)
    return MK.shopping_performance(t.ad_daily, t.marketing_records)


def automation_actions(spark: SparkSession, root: str) -> DataFrame:
    """Rule firings of the bid automation by action, outcome and actor, with value change and metrics."""
    t = Tables(spark, root)
    return MK.automation_actions(t.marketing_records)
