"""Returns joined to their orders as both arrive, in any order.

Order lines of a micro-batch join a month-partitioned line table, and the
matches are counted anew for the returns that arrived and for those that the
new lines may belong to. A return can only match lines of the ``max_days``
before it, so nothing older is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.plans.refresh import append_new_lines, read_line_table
from sellerlens.sources import storage
from sellerlens.streaming.sink import KeyedTableSink

LINE = ["channel", "order_id", "item_id"]
RETURN = ["channel", "return_id", "order_id", "item_id", "request_date"]


def orders_and_returns(lines: DataFrame, amazon: DataFrame, ebay: DataFrame) -> DataFrame:
    """One stream of Amazon and eBay order lines and returns; lines have no ``return_id``."""
    def returned(df: DataFrame, channel: int) -> DataFrame:
        return df.select(F.lit(channel).alias("channel"), F.col("id").alias("return_id"), "order_id", F.col("item_id").cast("string").alias("item_id"),
                         F.col("request_date").cast("date").alias("request_date"))

    sold = lines.filter(F.col("source").isin(1, 2) & F.col("item_id").isNotNull())
    sold = sold.select(F.col("source").cast("int").alias("channel"), "order_id", "item_id", "order_item_info", "order_date")
    return (sold.unionByName(returned(amazon, 1), allowMissingColumns=True)
            .unionByName(returned(ebay.filter("res_his_order = 0"), 2), allowMissingColumns=True))


def match_returns(returns: DataFrame, lines: DataFrame, max_days: int) -> DataFrame:
    """Every return with the number and first date of its order lines from ``max_days`` before it to its own day."""
    day = F.to_date("order_date")
    near = F.datediff("request_date", day).between(0, max_days)
    found = (returns.select("channel", "return_id", "order_id", "item_id", "request_date").join(lines, LINE).filter(near)
             .groupBy("channel", "return_id").agg(F.countDistinct("order_item_info").alias("lines"), F.min(day).alias("ordered_on")))
    return (returns.join(found, ["channel", "return_id"], "left").select(*RETURN, F.coalesce("lines", F.lit(0)).alias("lines"), "ordered_on")
            .withColumn("days_to_return", F.datediff("request_date", "ordered_on")))


class MatchSink:
    """``foreachBatch`` target that keeps the order lines and one row per return under ``run_path``."""

    def __init__(self, run_path: str, max_days: int):
        self.lines, self.max_days = f"{run_path}/lines", max_days
        self.table = KeyedTableSink(f"{run_path}/table", ["channel", "return_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.checkpoint()
        new_lines = rows.filter("return_id IS NULL").select(*LINE, "order_item_info", "order_date")
        append_new_lines(spark, new_lines, self.lines)
        returns, known = rows.filter("return_id IS NOT NULL").select(*RETURN), self.table.read(spark)
        if known is not None:
            days = new_lines.groupBy(*LINE).agg(F.min(F.to_date("order_date")).alias("first"), F.max(F.to_date("order_date")).alias("last"))
            waiting = known.join(days, LINE).filter((F.col("request_date") >= F.col("first")) & (F.col("request_date") <= F.date_add("last", self.max_days)))
            returns = returns.unionByName(waiting.select(*RETURN)).dropDuplicates(["channel", "return_id"])
        returns = returns.checkpoint()
        first, last = returns.agg(F.min("request_date"), F.max("request_date")).first()
        if not returns.isEmpty():
            self.table(match_returns(returns, self._lines_between(spark, first, last), self.max_days), batch_id)

    def _lines_between(self, spark: SparkSession, first, last) -> DataFrame:
        """Stored lines of the months that returns from ``first`` to ``last`` can reach back to."""
        if not any(n.startswith("order_month=") for n in storage.list_names(spark, self.lines)):
            return spark.createDataFrame([], "channel int, order_id string, item_id string, order_item_info long, order_date timestamp_ntz")
        month = F.trunc(F.date_sub(F.lit(first).cast("date"), self.max_days), "month")
        return read_line_table(spark, self.lines).filter((F.col("order_month") >= month) & (F.col("order_month") <= F.lit(last).cast("date"))).drop("order_month")
