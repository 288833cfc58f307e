"""The stored table of listing days, kept by month.

Every refresh writes the months it was asked for into a new folder; a commit
then names the folder that holds each month. Months that were not asked for
stay where they are, and a stopped run changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators import listing_days as L
from sellerlens.plans import versioned as V
from sellerlens.plans.refresh import _tag
from sellerlens.session import work_dir
from sellerlens.sources import Tables, storage

#: Where each source keeps its day.
DAYS = {"order_lines": "order_date", "traffic_daily": "date", "ad_daily": "date", "amazon_returns": "request_date", "ebay_returns": "request_date"}


def _within(rows: DataFrame, day: str, months: list[dt.date] | None) -> DataFrame:
    """Rows of the given months; the bounds stand on the raw column, so they reach the scan."""
    if months is None:
        return rows
    kind, inside = rows.schema[day].dataType, F.lit(False)
    for first in months:
        after = (first + dt.timedelta(days=31)).replace(day=1)
        inside = inside | ((F.col(day) >= F.lit(first).cast(kind)) & (F.col(day) < F.lit(after).cast(kind)))
    return rows.filter(inside)


def refresh_listing_days(spark: SparkSession, tables, path: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Count the given months anew from the raw tables, all if None, and return the whole stored table.

    A rerun replaces its months and doubles none. Order lines that arrive late
    correct their day when their month is refreshed. ``tables`` has the five
    raw tables as attributes.
    """
    work_dir(spark)
    chosen = None if months is None else sorted({m.replace(day=1) for m in months})
    facts = L.listing_day_facts(*[_within(getattr(tables, name), day, chosen) for name, day in DAYS.items()])
    version, folder = V.new_folder(spark, path)
    facts.withColumn("month", F.date_format("day", "yyyy-MM")).repartitionByRange("month", "day", "ref_id") \
         .write.mode("errorifexists").partitionBy("month").parquet(f"{path}/{folder}")
    before = V.current(spark, path) if chosen is not None else None
    kept = {m: f for m, f in (before or {}).get("months", {}).items() if m not in {f"{c:%Y-%m}" for c in chosen}}
    written = [n.removeprefix("month=") for n in storage.list_names(spark, f"{path}/{folder}") if n.startswith("month=")]
    V.commit(spark, path, version, folder, {"months": kept | dict.fromkeys(written, folder)})
    return read_listing_days(spark, path, facts.schema)


def read_listing_days(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table: every month from the folder that the newest commit names for it."""
    months = (V.current(spark, path) or {}).get("months", {})
    if not months:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}/month={month}" for month, folder in sorted(months.items())])


def listing_day_facts(spark: SparkSession, root: str, table_path: str | None = None, months=None) -> DataFrame:
    """Sales, organic traffic, ads and returns per listing and day in one stored table, from which the
    cross-channel reports can be read without joining the raw tables again."""
    path = table_path or f"{work_dir(spark)}/listing_days/{_tag(root)}"
    return refresh_listing_days(spark, Tables(spark, root), path, months)
