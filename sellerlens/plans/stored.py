"""Jobs that keep a small table and answer from it.

Each takes the folder of its stored table; by default that is a new one per
call under the shared work folder. A later call on the same folder reuses what
is there.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.money import money_sum
from sellerlens.operators import stored_answers as A
from sellerlens.operators.returns import as_date
from sellerlens.plans import versioned
from sellerlens.session import work_dir
from sellerlens.sources import Tables

RANGES = [("2025-12-01", "2026-07-01"), ("2026-04-01", "2026-07-01"), ("2026-02-10", "2026-05-05"), ("2026-06-17", "2026-06-24")]


def _folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def store_daily_reach(spark: SparkSession, root: str, path: str) -> None:
    """Store one summary of customers, orders and SKUs per day and marketplace as the next version at ``path``."""
    t = Tables(spark, root)
    versioned.commit_frame(spark, path, A.daily_reach(t.order_lines, t.order_records))


def reach_by_range(spark: SparkSession, root: str, ranges: list[tuple[str, str]] = RANGES, path: str | None = None) -> DataFrame:
    """Distinct customers, orders and SKUs per marketplace for any date ranges, from the summaries stored at ``path``."""
    path = path or _folder(spark, "daily_reach")
    if versioned.current(spark, path) is None:
        store_daily_reach(spark, root, path)
    return A.reach_in_ranges(versioned.read_current(spark, path), ranges)


def returns_report_history(spark: SparkSession, root: str, first="2026-04-01", last="2026-07-01", path: str | None = None) -> DataFrame:
    """The three-month return reasons as each day's report would have shown them, from ``first`` to ``last``.

    The table at ``path`` is extended by the days after its latest one, whose
    totals are carried on; days that it has stay as they were reported.
    """
    path, first, last = path or _folder(spark, "return_reasons"), as_date(first), as_date(last)
    state = versioned.current(spark, path) or {"seq": 0, "parts": [], "last": None}
    stored = lambda parts: reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/{p}") for p in parts])
    done = state["last"] and dt.date.fromisoformat(state["last"])
    if not done or done < last:
        t = Tables(spark, root)
        carried = stored(state["parts"][-1:]).filter(F.col("report_date") == F.lit(done)) if done else None
        rows = A.extend_reasons(t.amazon_returns, t.ebay_returns, done + dt.timedelta(days=1) if done else first, last, carried)
        part = f"days-{uuid.uuid4().hex}"
        rows.write.parquet(f"{path}/{part}")
        state = versioned.commit(spark, path, state["seq"] + 1, "", {"parts": [*state["parts"], part], "last": last.isoformat()})
    return A.reason_reports(stored(state["parts"]).filter(F.col("report_date").between(F.lit(first), F.lit(last))))


def store_titles(spark: SparkSession, root: str, path: str) -> None:
    """Store the distinct listing titles, their pieces and their products under ``path``."""
    listings = Tables(spark, root).listings
    A.distinct_titles(listings).write.parquet(f"{path}/titles")
    titles = spark.read.parquet(f"{path}/titles")
    # Sorted by piece, so a search reads only the row groups that can hold its pieces.
    A.title_pieces(titles).repartitionByRange("piece", "title_id").sortWithinPartitions("piece").write.parquet(f"{path}/pieces")
    named = listings.select(F.lower("title").alias("title"), "ref_id")
    named.join(titles, "title").select("title_id", "ref_id").distinct().write.parquet(f"{path}/products")
    versioned.commit(spark, path, 1, "")


def search_term_titles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every shopper search term with its spend and the listings whose title contains it, to find demand that no title mentions."""
    path = path or _folder(spark, "titles")
    if versioned.current(spark, path) is None:
        store_titles(spark, root, path)
    days = Tables(spark, root).search_term_daily.filter(F.col("type").isin("keyword", "auto"))
    terms = days.groupBy(F.lower(F.trim("term")).alias("term")).agg(
        F.sum("clicks").alias("clicks"), money_sum("spend").alias("spend"), F.sum("orders").alias("orders")).filter("term != ''")
    found = A.titles_with_terms(terms, *[spark.read.parquet(f"{path}/{name}") for name in ("titles", "pieces", "products")])
    return terms.join(found, "term", "left").fillna(0, ["listings", "products"])
