"""Questions answered from small stored tables instead of the raw ones.

Each has a part that prepares rows for storage, reading the raw tables once,
and a part that answers from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe
from sellerlens.functions.money import WIDE, exact, pct
from sellerlens.operators.order_records import shipping_records
from sellerlens.operators.returns import platform_returns, window_start
from sellerlens.operators.sales import COMPLETED

# ---------------------------------------------------------------- reach over date ranges

#: Sketches count exactly up to 2**14 distinct values and within about 1% beyond.
PRECISION = 14


def daily_reach(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Sketches of the orders, SKUs and customers of every day and marketplace with completed lines."""
    email = F.lower(F.trim("customer_email"))
    buyers = shipping_records(records).select("order_id", F.when(email != "", email).alias("customer"))
    done = lines.filter(F.col("order_status") == COMPLETED).select(F.to_date("order_date").alias("day"), "market_place", "order_id", "sku")
    sketch = lambda c: F.theta_sketch_agg(c, PRECISION)
    return done.join(buyers, "order_id", "left").groupBy("day", "market_place").agg(
        sketch("order_id").alias("orders"), sketch("sku").alias("skus"), sketch("customer").alias("customers"))


def reach_in_ranges(days: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """Distinct orders, SKUs and customers per date range (end excluded) and marketplace, from :func:`daily_reach` rows."""
    wanted = F.array(*[F.struct(F.lit(a).cast("date").alias("start_date"), F.lit(b).cast("date").alias("end_date")) for a, b in ranges])
    inside = F.filter(wanted, lambda r: (F.col("day") >= r["start_date"]) & (F.col("day") < r["end_date"]))
    count = lambda c: F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(c, PRECISION)), F.lit(0)).cast("bigint").alias(c)
    return (days.withColumn("range", F.explode(inside)).select("range.*", "market_place", "orders", "skus", "customers")
            .groupBy("start_date", "end_date", "market_place").agg(count("orders"), count("skus"), count("customers")))


# ---------------------------------------------------------------- return reasons day by day

REASON = ["platform", "ccy", "reason"]
TOTALS = ["n", "refund", "units"]
MONTHS = 3


def _leaves_on(day: Column) -> Column:
    """First report day whose window no longer holds a return of ``day``; a day that a month lacks becomes its last."""
    after = F.date_add(day, 1)
    moved = F.add_months(after, MONTHS)
    return F.date_add(moved, (F.dayofmonth(moved) < F.dayofmonth(after)).cast("int"))


def extend_reasons(amazon: DataFrame, ebay: DataFrame, first: dt.date, last: dt.date, carried: DataFrame | None = None) -> DataFrame:
    """Totals of each return reason for every report day from ``first`` to ``last``.

    ``carried`` has the totals of the day before ``first``. Only returns that
    enter or leave the window after that day are read and added or taken off;
    without it the totals start from the returns in the window on ``first``.
    """
    start = F.lit(first).cast("date")
    rows = platform_returns(amazon, ebay, start=window_start(first - dt.timedelta(days=1), MONTHS), end=last + dt.timedelta(days=1)).select(
        *REASON, F.col("request_date").cast("date").alias("day"), F.coalesce(exact("refund"), F.lit(0)).cast(WIDE).alias("refund"),
        F.coalesce(exact("qty"), F.lit(0)).cast(WIDE).alias("units"))
    daily = rows.groupBy(*REASON, "day").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).cast(WIDE).alias(c) for c in ("refund", "units")])
    daily = daily.withColumn("leaves", _leaves_on(F.col("day")))
    if carried is None:
        daily = daily.filter(F.col("leaves") > start)
        entering = daily.withColumn("at", F.greatest("day", start))
    else:
        entering = daily.filter(F.col("day") >= start).withColumn("at", F.col("day"))
    leaving = daily.filter((F.col("leaves") >= start) & (F.col("leaves") <= F.lit(last).cast("date")))
    changes = entering.select(*REASON, "at", *TOTALS, F.col("day").alias("last_return")).unionByName(
        leaving.select(*REASON, F.col("leaves").alias("at"), *[(-F.col(c)).alias(c) for c in TOTALS], F.lit(None).cast("date").alias("last_return")))
    if carried is not None:
        changes = changes.unionByName(carried.select(*REASON, start.alias("at"), *TOTALS, "last_return"))

    # One row per reason and day with a change: no more than a calendar for any reason.
    steps = changes.groupBy(*REASON, "at").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("last_return").alias("last_return"))
    order = Window.partitionBy(*REASON).orderBy("at")
    until = F.coalesce(F.date_sub(F.lead("at").over(order), 1), F.lit(last).cast("date"))
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select(*REASON, F.sequence("at", until).alias("days"), *[F.sum(c).over(sofar).alias(c) for c in TOTALS],
                          F.max("last_return").over(sofar).alias("last_return")).withColumn("report_date", F.explode("days"))
    return totals.filter("n > 0").select("report_date", *REASON, F.col("n").cast("bigint").alias("n"), *[F.col(c).cast(WIDE).alias(c) for c in TOTALS[1:]], "last_return")


def reason_reports(totals: DataFrame) -> DataFrame:
    """The reports that readers saw, from the stored totals."""
    all_ = F.sum("n").over(Window.partitionBy("report_date", "platform", "ccy"))
    return totals.select("report_date", *REASON, F.col("n").alias("return_count"), pct(F.col("n"), all_, 1).cast("decimal(5,1)").alias("pct_of_count"),
                         F.round("refund", 2).cast("decimal(18,2)").alias("total_refunded"), F.col("units").cast("bigint").alias("units"), "last_return")


# ---------------------------------------------------------------- words in titles

def _pieces(text: str) -> Column:
    """The distinct three-letter pieces of a text, or the whole of a shorter one."""
    long_ = F.transform(F.sequence(F.lit(1), F.char_length(text) - 2), lambda i: F.substring(F.col(text), i, F.lit(3)))
    return F.when(F.char_length(text) >= 3, F.array_distinct(long_)).otherwise(F.array(text))


def distinct_titles(listings: DataFrame) -> DataFrame:
    """``title_id, title, listings``: lower-cased titles, each once, with the number of rows that carry it."""
    return listings.filter(F.col("title").isNotNull()).groupBy(F.lower("title").alias("title")).agg(
        F.min("id").alias("title_id"), F.count(F.lit(1)).alias("listings"))


def title_pieces(titles: DataFrame) -> DataFrame:
    """``piece, title_id``: every one-, two- and three-letter piece of every title."""
    cut = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("title") - n + 1, F.lit(1))), lambda i: F.substring(F.col("title"), i, F.lit(n)))
    return titles.select("title_id", F.explode(F.array_distinct(F.flatten(F.array(cut(1), cut(2), cut(3))))).alias("piece"))


def titles_with_terms(terms: DataFrame, titles: DataFrame, pieces: DataFrame, products: DataFrame) -> DataFrame:
    """``term, listings, products`` of the terms that any title contains.

    A term is compared in full only with the titles that hold its rarest
    piece. ``products`` has the distinct ``title_id, ref_id``.
    """
    wanted = terms.select("term", F.explode(_pieces("term")).alias("piece"))
    common = pieces.join(wanted.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count(F.lit(1)).alias("titles"))
    rarest = wanted.join(common, "piece", "left").groupBy("term").agg(F.min_by("piece", F.struct(F.coalesce("titles", F.lit(0)), "piece")).alias("piece"))
    found = rarest.join(pieces, "piece").join(titles, "title_id").filter(F.contains("title", "term")).select("term", "title_id", "listings")
    rows = found.groupBy("term").agg(F.sum("listings").alias("listings"))
    refs = found.join(products, "title_id").select("term", "ref_id").distinct().groupBy("term").agg(F.count("ref_id").alias("products"))
    return join_null_safe(rows, refs, ["term"])
