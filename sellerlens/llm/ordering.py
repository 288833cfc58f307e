"""Running totals over a sorted table, and plans handed back to the rows they are for.

Both are plain DataFrame operations in which no task has to hold a whole
group, however many rows share one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe, row_number_within
from sellerlens.session import work_dir

#: Rows of one id that may meet in one task.
TOGETHER = 1000


def running_total(df: DataFrame, group: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier in ``order``.

    The rows are range-partitioned by group and order, so a large group spans
    many tasks. Each task adds up its own slice; the sums of the slices before
    it, one row per task and group, give its starting value. The sorted rows
    are checkpointed so that a task that runs again sees the same slices.
    ``group`` must not be null.
    """
    work_dir(df.sparkSession)
    keys = [F.col(group), *order]
    rows = (df.withColumn("__value", value).repartitionByRange(*keys).sortWithinPartitions(*keys)
            .withColumn("__place", F.monotonically_increasing_id()).checkpoint())
    rows = rows.withColumn("__slice", F.shiftrightunsigned("__place", 33))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "__slice").agg(F.sum("__value").alias("__sum"))
    starts = starts.select(group, "__slice", F.coalesce(
        F.sum("__sum").over(before.partitionBy(group).orderBy("__slice")), F.lit(0)).alias("__start"))
    inside = F.coalesce(F.sum("__value").over(before.partitionBy(group, "__slice").orderBy("__place")), F.lit(0))
    return (rows.withColumn("__inside", inside).join(starts, [group, "__slice"])
            .withColumn(name, F.col("__start") + F.col("__inside"))
            .drop("__value", "__place", "__slice", "__start", "__inside"))


def hand_out(rows: DataFrame, plan: DataFrame, id_col: str, ties: list[str]) -> DataFrame:
    """Add to every row the columns of a plan row with the same id, each plan row being used once.

    ``plan`` has as many rows for an id as ``rows`` has. Null ids match each
    other. Rows that share an id are numbered in the order of the ``ties``
    columns and matched by number: within one task for up to ``TOGETHER``
    rows, in slices spread over many tasks for ids with more.
    """
    work_dir(rows.sparkSession)
    given = plan.withColumnRenamed(id_col, "__id").checkpoint()
    same_id = F.col(id_col).eqNullSafe(F.col("__id"))
    counts = given.groupBy("__id").count().filter("count > 1").checkpoint()
    if counts.isEmpty():
        return rows.join(given, same_id).drop("__id")
    many = counts.filter(F.col("count") > TOGETHER).select("__id")
    if many.isEmpty():
        return _match_in_tasks(rows, given, id_col, ties)
    theirs = join_null_safe(given, many, ["__id"], "left_semi"), join_null_safe(given, many, ["__id"], "left_anti")
    columns = [F.col(c) for c in given.columns if c != "__id"]
    numbered = row_number_within(rows.join(many, same_id, "left_semi"), [id_col], [F.xxhash64(*ties)], "__no")
    places = row_number_within(theirs[0], ["__id"], columns, "__place")
    spread = numbered.join(places, same_id & (F.col("__no") == F.col("__place"))).drop("__id", "__no", "__place")
    return _match_in_tasks(rows.join(many, same_id, "left_anti"), theirs[1], id_col, ties).unionByName(spread)


def _match_in_tasks(rows: DataFrame, given: DataFrame, id_col: str, ties: list[str]) -> DataFrame:
    """Match the rows of each id by number; both sides meet by one key, so the rows are moved once."""
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null"))
    columns = [c for c in given.columns if c != "__id"]
    plans = given.groupBy(key("__id").alias("__key")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("__plans"))
    numbered = rows.withColumn("__key", key(id_col))
    numbered = numbered.withColumn("__no", F.row_number().over(Window.partitionBy("__key").orderBy(F.xxhash64(*ties))))
    chosen = F.element_at("__plans", F.col("__no"))
    return numbered.join(plans, "__key").select(*[F.col(c) for c in rows.columns], *[chosen[c].alias(c) for c in columns])
