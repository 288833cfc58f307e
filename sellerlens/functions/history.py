"""Values that change over time: the one in force on a day, periods, and dates joined to periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe
from sellerlens.session import work_dir

#: Days in a bin of the join of dates to periods.
BIN_DAYS = 32


def carry_forward(df: DataFrame, by: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` up to and including each row, per ``by`` group in ``order``.

    The rows are cut into slices of one sorted order, so a busy group spans
    many tasks. A slice starts with the last value of the slices before it;
    only the one group that a slice begins in the middle of can need it, so
    these values are no more than there are slices. Null keys form a group.
    """
    work_dir(df.sparkSession)
    everything = [*map(F.col, by), *order]
    rows = (df.repartitionByRange(*everything).sortWithinPartitions(*everything)
            .withColumn("__place", F.monotonically_increasing_id()).checkpoint().withColumn("__slice", F.shiftrightunsigned("__place", 33)))
    inside = Window.partitionBy("__slice", *by).orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("__slice")
    ends = rows.groupBy("__slice", *by).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("__place"))).alias("__last"))
    starts = (ends.select("__slice", *by, F.lag("__slice").over(earlier).alias("__before"),
                          F.last("__last", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("__start"))
              .filter("__before IS NOT NULL").drop("__before"))
    return (join_null_safe(rows, F.broadcast(starts), ["__slice", *by])
            .withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(inside), "__start")).drop("__place", "__slice", "__start"))


def value_on_day(facts: DataFrame, known: DataFrame, by: list[str], day: str, value: str) -> DataFrame:
    """As-of join: add to ``facts`` the ``value`` known last by the end of each row's day, null before the first.

    ``known`` has one row per group and day with a non-null ``value``.
    """
    columns = [F.col(c) for c in facts.columns]
    both = (facts.select(*columns, F.lit(None).cast(known.schema[value].dataType).alias("__known"), F.lit(1).alias("__fact"))
            .unionByName(known.select(*by, day, F.col(value).alias("__known"), F.lit(0).alias("__fact")), allowMissingColumns=True))
    # A day's own value comes before its facts.
    return carry_forward(both, by, [F.col(day), F.col("__fact")], "__known", value).filter("__fact = 1").drop("__known", "__fact")


def periods(known: DataFrame, by: list[str], day: str, value: str) -> DataFrame:
    """Turn known values into periods: ``by``, ``period_start``, ``period_end`` (null for the last) and ``value``.

    ``known`` has one row per group and day at most, so a group is never
    larger than its calendar. A period starts where the value differs from the
    one known before and ends the day before the next period.
    """
    order = Window.partitionBy(*by).orderBy(day)
    changed = known.withColumn("__before", F.lag(value).over(order)).filter(~F.col(value).eqNullSafe(F.col("__before")))
    return changed.select(*by, F.col(day).alias("period_start"), F.date_sub(F.lead(day).over(order), 1).alias("period_end"), value)


def facts_in_periods(spans: DataFrame, facts: DataFrame, by: list[str], day: str) -> DataFrame:
    """Interval join: every period with the facts of its group dated inside it; periods without facts stay, with nulls.

    Periods are cut into bins of days, and a fact meets only the periods of its
    group that reach into its bin. Dates are compared exactly afterwards.
    """
    as_bin = lambda date: F.floor(F.unix_date(date) / BIN_DAYS)
    # An open period needs no bins beyond the last fact.
    last_day = facts.agg(F.max(day)).first()[0]
    end = F.greatest(F.col("period_start"), F.coalesce("period_end", F.lit(last_day).cast("date")))
    binned = spans.withColumn("__bin", F.explode(F.sequence(as_bin(F.col("period_start")), as_bin(end))))
    inside = join_null_safe(binned.select(*by, "__bin", "period_start", "period_end"), facts.withColumn("__bin", as_bin(F.col(day))), [*by, "__bin"], "inner")
    inside = inside.filter((F.col(day) >= F.col("period_start")) & (F.col("period_end").isNull() | (F.col(day) <= F.col("period_end"))))
    return join_null_safe(spans, inside.drop("__bin", "period_end"), [*by, "period_start"])
