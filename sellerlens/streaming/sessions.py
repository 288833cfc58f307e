"""Contact sessions of customers, kept right whatever order their messages arrive in.

A late message can join two sessions into one, and a message can turn out to
be a copy or to come from one of the own mailboxes only after it was counted.
Instead of dropping what a watermark calls too late, each micro-batch adds its
messages to a message table and counts the sessions of the customers anew
whom the batch concerns. Messages behind the watermark are counted in a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one
from sellerlens.operators.order_records import of_kind
from sellerlens.plans.versioned import append_new_rows
from sellerlens.sources import storage
from sellerlens.streaming.sink import KeyedTableSink

CUSTOMER = ["source", "customer"]
#: Senders that are no customers: platforms, mailers and suppliers, invented like all addresses of the sample data.
NO_CUSTOMERS = ("ebay", "no-reply@notify.example.invalid", "seller-alerts@notify.example.invalid", "no-reply@mailer.example.invalid",
                "mailer@platform.example.invalid", "stock@northquay.example.invalid")


def _address(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def contact_messages(buyer_messages: DataFrame, records: DataFrame) -> DataFrame:
    """``source, id, message_id, customer, at, mailbox`` of every customer message; works on streams and tables alike."""
    def rows(df: DataFrame, source: int, sender: str, at: str, to: Column) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "id", "message_id", _address(sender).alias("customer"), F.col(at).alias("at"), to.alias("mailbox"))

    nobody = F.lit(None).cast("string")
    ebay = of_kind(records, "ebay_messages").filter((F.col("folder_id") == 0) & F.col("ext_message_id").isNotNull())
    return (rows(buyer_messages, 1, "from_msg", "date", nobody).unionByName(rows(ebay, 2, "sender_id", "receive_date", nobody))
            .unionByName(rows(of_kind(records, "shopify_messages"), 3, "from_msg", "receive_date", _address("to_msg"))))


def sessions(messages: DataFrame, mailboxes: DataFrame, gap_hours: int, excluded: tuple[str, ...]) -> DataFrame:
    """Sessions of the given messages: a pause of ``gap_hours`` or more starts a new one.

    Of the rows that share a message id only the one with the smallest id
    counts. ``mailboxes`` has the addresses that receive mail of source 3.
    """
    named = pick_one(messages.filter("message_id IS NOT NULL"), ["source", "message_id"], [F.col("id")])
    once = named.unionByName(messages.filter("message_id IS NULL"))
    real = once.filter(F.col("at").isNotNull() & (F.col("customer") != "") & ~F.col("customer").isin(*excluded))
    own = mailboxes.filter("mailbox IS NOT NULL").select(F.lit(3).alias("source"), F.col("mailbox").alias("customer")).distinct()
    # A session window still takes in what comes exactly at its end.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    return (real.join(own, CUSTOMER, "left_anti").groupBy(*CUSTOMER, F.session_window("at", gap))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("messages")).drop("session_window"))


class SessionSink:
    """``foreachBatch`` target that keeps the messages, the sessions and a log of late messages under ``run_path``."""

    def __init__(self, run_path: str, gap_hours: int, excluded: tuple[str, ...]):
        self.messages, self.late = f"{run_path}/messages", f"{run_path}/late"
        self.gap_hours, self.excluded = gap_hours, excluded
        self.table = KeyedTableSink(f"{run_path}/table", CUSTOMER)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch that runs again after a stop finds its messages here and only counts once more.
        stored = append_new_rows(spark, batch.withColumn("batch", F.lit(batch_id)), self.messages, ["source", "id"])
        new = stored.filter(F.col("batch") == batch_id)
        newest = stored.filter(F.col("batch") < batch_id).groupBy("source").agg(F.max("at").alias("newest"))
        behind = new.join(newest, "source").filter(F.col("at") < F.col("newest") - F.make_interval(hours=F.lit(self.gap_hours)))
        append_new_rows(spark, behind.groupBy("batch", "source").agg(F.count(F.lit(1)).alias("late")), self.late, ["batch", "source"])

        # Customers who wrote, whose message has got a copy, or whose address turned out to be an own mailbox.
        copies = stored.join(new.select("source", "message_id").distinct(), ["source", "message_id"], "left_semi").select(*CUSTOMER)
        touched = new.select(*CUSTOMER).union(copies).union(new.select("source", "mailbox")).filter("customer IS NOT NULL").distinct().checkpoint()
        theirs = stored.join(touched, CUSTOMER, "left_semi")
        with_copies = stored.join(theirs.select("source", "message_id").distinct(), ["source", "message_id"], "left_semi")
        relevant = with_copies.unionByName(theirs.filter("message_id IS NULL"))
        counted = sessions(relevant, stored.select("mailbox"), self.gap_hours, self.excluded)
        # A customer without sessions keeps a row of nulls, which replaces the sessions counted before.
        self.table(touched.join(counted, CUSTOMER, "left"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        found = self.table.read(spark)
        return None if found is None else found.filter("first_at IS NOT NULL")


def late_messages(spark: SparkSession, run_path: str) -> DataFrame:
    """``batch, source, late``: messages that came more than the session gap behind the newest of earlier batches."""
    path = f"{run_path}/late"
    if not storage.has_data_files(spark, path):
        return spark.createDataFrame([], "batch long, source int, late long")
    return spark.read.parquet(path)
