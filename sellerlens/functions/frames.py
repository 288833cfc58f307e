"""DataFrame helpers: null-safe joins, pick-one, most frequent value, ranking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.session import work_dir


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null; the result keeps the left keys.

    Spark plans ``<=>`` conditions as ordinary hash or sort-merge equi-joins.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def pick_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """First row per ``keys`` by ``order`` (which must end in a unique tie-break).

    The ``row_number() == 1`` filter lets Spark keep only the leading row of
    each key inside every map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def top_value(df: DataFrame, keys: list[str], value: str, out: str,
              nulls_compete: bool = True) -> DataFrame:
    """Most frequent ``value`` per ``keys``; ties go to the smallest by code point.

    With ``nulls_compete`` a null value is a candidate that loses every tie;
    otherwise nulls are ignored and the result is null only when all are null.
    Counts are taken per (keys, value) first, so a hot key never gathers its
    raw rows in one task.
    """
    src = df if nulls_compete else df.filter(F.col(value).isNotNull())
    counts = src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    rank_key = F.struct(
        (-F.col("__n")).alias("a"),
        F.col(value).isNull().alias("b"),
        F.coalesce(F.col(value), F.lit("")).alias("c"),
    )
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), rank_key).alias(out))


def running_total_within(df: DataFrame, by: list[str], order: list[Column], weight: str, name: str) -> DataFrame:
    """Sum of ``weight`` up to and including each row, per ``by`` group in ``order``.

    Like ``row_number_within`` this works on sorted slices: each task sums up its
    own slice, and the totals of the slices before it and of earlier groups shift the result.
    """
    spark = df.sparkSession
    work_dir(spark)
    order_all = [F.col(c) for c in by] + list(order)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(slices, *order_all).sortWithinPartitions(*order_all) \
               .withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("__slice", F.shiftrightunsigned("__mid", 33))
    before = placed.groupBy("__slice").agg(F.sum(weight).alias("__w")).select(
        "__slice", F.coalesce(F.sum("__w").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    total = placed.withColumn(name, F.sum(weight).over(Window.partitionBy("__slice").orderBy("__mid"))) \
                  .join(F.broadcast(before), "__slice").withColumn(name, F.col(name) + F.col("__before"))
    first = total.groupBy(*by).agg(F.min(F.col(name) - F.col(weight)).alias("__first"))
    return join_null_safe(total, first, by, "inner").withColumn(name, F.col(name) - F.col("__first")) \
        .drop("__mid", "__slice", "__before", "__first")


def row_number_within(df: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    """1-based position per ``by`` groups in ``order``, computed without a single hot task.

    Rows are range-partitioned on (by, order) and sorted inside each range, so
    every task holds a slice of the order. The slice sizes (one small row per
    task) give each task its starting offset; the position is that offset
    plus the row's place in the slice, minus the offset where its group
    starts. The sorted slices are checkpointed first so both passes see the
    same slices even if a task is retried.
    """
    spark = df.sparkSession
    work_dir(spark)
    order_all = [F.col(c) for c in by] + list(order)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = df.repartitionByRange(n, *order_all).sortWithinPartitions(*order_all)
    sorted_ = sorted_.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("__mid"), 33)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    sized = sorted_.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = sized.withColumn(
        "__start", F.sum("__cnt").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("__part", F.coalesce("__start", F.lit(0)).alias("__start"))
    pos = (sorted_.withColumn("__part", part).join(F.broadcast(offsets), "__part")
           .withColumn("__g", F.col("__start") + local + 1))
    if by:
        first = pos.groupBy(*by).agg(F.min("__g").alias("__first"))
        pos = join_null_safe(pos, first, by, "inner").withColumn("__g", F.col("__g") - F.col("__first") + 1)
    return pos.withColumn(name, F.col("__g").cast("int")).drop("__mid", "__part", "__start", "__g", "__first")
