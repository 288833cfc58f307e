"""Structured Streaming running totals over arriving table files.

Tables arrive as Parquet files in a folder; each stream reads new files as
they land. Progress and running aggregates are checkpointed, so a restart
resumes from the last committed micro-batch without losing or double
counting rows, and results go to an updatable keyed table
(``KeyedTableSink``) whose final rows do not depend on arrival order or batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlens.functions.frames import join_null_safe
from sellerlens.functions.money import money_sum
from sellerlens.operators import returns as R
from sellerlens.plans.refresh import append_new_lines, in_months, read_line_table
from sellerlens.sources import declared_ddl, storage
from sellerlens.sources.tables import table_path
from sellerlens.streaming.sink import KeyedTableSink

RETURNS_KEY = ["platform", "ccy", "reason"]
SALES_KEY = ["market_place", "order_day"]
COMPLETED = "Completed"
LINE_COLUMNS = ["order_item_info", "order_id", "market_place", "order_date", "quantity", "order_total"]


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    A table stored as a folder streams every part file added to it; a table
    stored as a single file streams that file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(declared_ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)


# ---------------------------------------------------------------- returns

def returns_totals(amazon: DataFrame, ebay: DataFrame) -> DataFrame:
    """Running returns, refund, units and latest date per platform, currency and reason.

    Works on streaming or static frames alike; eBay history rows are dropped
    and Amazon reasons lose one leading ``CR-`` as in the batch reports.
    """
    rows = R.platform_returns(amazon, ebay)
    return rows.groupBy(*RETURNS_KEY).agg(
        F.count(F.lit(1)).alias("returns"),
        money_sum("refund").alias("refund"),
        F.sum(F.coalesce("qty", F.lit(0.0))).cast("double").alias("units"),
        F.max("request_date").cast("date").alias("last_return"),
    )


# ---------------------------------------------------------------- daily sales

def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per marketplace and order day of completed lines, each given once."""
    return lines.groupBy("market_place", F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        money_sum("order_total").cast("double").alias("revenue"))


class DailySalesSink:
    """Keeps daily sales right however late a line arrives.

    Completed lines of a micro-batch join a line table, from which the days
    that the batch touches are counted anew. A batch that is run again after a
    stop finds its lines in the table and counts the same days once more.
    """

    def __init__(self, run_path: str):
        self.lines = f"{run_path}/lines"
        self.totals = KeyedTableSink(f"{run_path}/table", SALES_KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = batch.filter(F.col("order_status") == COMPLETED).select(*LINE_COLUMNS).persist()
        try:
            touched = done.select("market_place", F.to_date("order_date").alias("order_day")).distinct()
            months = [r[0] for r in touched.select(F.trunc("order_day", "month")).distinct().collect()]
            if months:
                append_new_lines(spark, done, self.lines)
                stored = read_line_table(spark, self.lines).filter(in_months(months)).withColumn("order_day", F.to_date("order_date"))
                self.totals(daily_sales(join_null_safe(stored, touched, SALES_KEY, "left_semi")), batch_id)
        finally:
            done.unpersist()


# ---------------------------------------------------------------- running queries

def start_batches(rows: DataFrame, sink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hand the changed rows of every micro-batch to ``sink``."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_returns_totals(spark: SparkSession, root: str, run_path: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    amazon = read_stream(spark, root, "amazon_returns", max_files_per_trigger)
    ebay = read_stream(spark, root, "ebay_returns", max_files_per_trigger)
    return start_batches(returns_totals(amazon, ebay), KeyedTableSink(f"{run_path}/table", RETURNS_KEY),
                         f"{run_path}/checkpoint", available_now)


def start_daily_sales(spark: SparkSession, root: str, run_path: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = read_stream(spark, root, "order_lines", max_files_per_trigger)
    return start_batches(lines, DailySalesSink(run_path), f"{run_path}/checkpoint", available_now)


def read_totals(spark: SparkSession, run_path: str, keys: list[str]) -> DataFrame | None:
    return KeyedTableSink(f"{run_path}/table", keys).read(spark)
