"""Messages of all channels in one shape, and the support app's logs, tags and phrases.

Sources are 1 Amazon, 2 eBay and 3 Shopify. Row ids repeat between them, so a
message is always named by its source and id together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.frames import pick_one
from sellerlens.operators.order_records import of_kind

SYSTEM_SENDER = "eBay"
UNCONFIRMED = "suggested, not confirmed"
#: Senders of automatic mail and names of suppliers, invented like all addresses of the sample data.
MAILERS = ("mailer@platform.example.invalid", "no-reply@mailer.example.invalid")
SUPPLIERS = ("northquay",)


def decoded(c: str) -> Column:
    """Text of a column that may hold a JSON string; anything else stays as stored."""
    # JSON functions need an array or object around a value.
    values = F.from_json(F.concat(F.lit("["), F.col(c), F.lit("]")), "array<string>")
    return F.when(F.col(c).rlike(r'^\s*"') & (F.size(values) == 1), F.coalesce(values[0], F.col(c))).otherwise(F.col(c))


def channel_messages(buyer_messages: DataFrame, records: DataFrame) -> DataFrame:
    """All message rows of the three channels with plain text and whether they await a reply."""
    open_ = (F.col("no_reply") == 0) & (F.col("is_resolved") == 0)
    waits = lambda condition: F.coalesce(condition, F.lit(False)).alias("awaiting_reply")
    shared = ["message_id", F.col("id").alias("row_id"), F.col("sub_source").alias("store")]
    amazon = buyer_messages.select(
        F.lit(1).alias("source"), *shared, F.col("from_msg").alias("sender"), F.col("date").alias("received_at"), "subject",
        F.col("message_content").alias("body"), waits(open_), F.col("message_id").alias("tag_key"), "root_cause")
    text = [F.col("receive_date").alias("received_at"), decoded("subject").alias("subject"), decoded("message_content").alias("body")]
    inbox = ((F.col("no_reply") == 0) & (F.col("reply_status") == 0) & (F.col("folder_id") == 0)
             & F.col("ext_message_id").isNotNull() & (F.col("sender_id") != SYSTEM_SENDER))
    ebay = of_kind(records, "ebay_messages").select(
        F.lit(2).alias("source"), *shared, F.col("sender_id").alias("sender"), *text, waits(inbox),
        F.col("ext_message_id").cast("string").alias("tag_key"), "root_cause")
    shopify = of_kind(records, "shopify_messages").select(
        F.lit(3).alias("source"), *shared, F.col("from_msg").alias("sender"), *text, waits(open_),
        F.col("message_id").alias("tag_key"), "root_cause")
    return amazon.unionByName(ebay).unionByName(shopify)


def confirmations(records: DataFrame) -> DataFrame:
    """Messages whose root cause was confirmed in the support app: ``source, row_id, confirmed_on``."""
    named = F.try_variant_get(F.try_parse_json("data"), "$.message_row_id", "string").try_cast("bigint")
    return (of_kind(records, "app_logs").filter(F.col("action") == "root_cause_confirmed")
            .groupBy(F.col("source").cast("int").alias("source"), named.alias("row_id")).agg(F.min("date").alias("confirmed_on"), F.lit(True).alias("confirmed")))


def message_tags(records: DataFrame) -> DataFrame:
    """The tag of each message: ``source, tag_key, tag, evidence``; the smallest id counts."""
    source = F.when(F.col("channel") == "amazon", 1).when(F.col("channel") == "ebay", 2).when(F.col("channel") == "shopify", 3)
    tags = of_kind(records, "tags").select("id", source.alias("source"), F.col("message_id").alias("tag_key"),
                                           F.col("tag_name").alias("tag"), F.col("phrase").alias("evidence"))
    return pick_one(tags.filter("source IS NOT NULL AND tag_key IS NOT NULL"), ["source", "tag_key"], [F.col("id").asc()]).drop("id")


def decode_messages(records: DataFrame) -> DataFrame:
    """Plain subject and body of eBay and Shopify messages, one row per attachment (null if there is none)."""
    rows = records.filter(F.col("kind").isin("ebay_messages", "shopify_messages"))
    urls = F.from_json("attachments", "array<string>")
    return rows.select(F.when(F.col("kind") == "ebay_messages", 2).otherwise(3).alias("source"), F.col("id").alias("row_id"), "message_id",
                       decoded("subject").alias("subject"), decoded("message_content").alias("body"), F.explode_outer(urls).alias("attachment"))


def confirmed_root_causes(buyer_messages: DataFrame, records: DataFrame) -> DataFrame:
    """Root cause of every message that has one, shown only if a log entry of its source confirms that message."""
    caused = channel_messages(buyer_messages, records).filter(F.trim("root_cause") != "").select("source", "row_id", "message_id", "store", "root_cause")
    known = caused.join(confirmations(records), ["source", "row_id"], "left")
    shown = F.when(F.col("confirmed"), F.col("root_cause")).otherwise(UNCONFIRMED)
    return known.select("source", "row_id", "message_id", "store", shown.alias("root_cause"), "confirmed_on")


def support_inbox(buyer_messages: DataFrame, records: DataFrame) -> DataFrame:
    """Every message of every channel once, with its text, reply state, tag and confirmed root cause."""
    rows = channel_messages(buyer_messages, records).filter(F.col("message_id").isNotNull())
    once = pick_one(rows, ["source", "message_id"], [F.col("row_id").asc()])
    joined = once.join(message_tags(records), ["source", "tag_key"], "left").join(confirmations(records), ["source", "row_id"], "left")
    return joined.select("source", "message_id", "row_id", "store", "sender", "received_at", "subject", "body", "awaiting_reply", "tag",
                         F.when(F.col("confirmed"), F.col("root_cause")).alias("confirmed_cause"))


def ebay_inbound_counts(records: DataFrame) -> DataFrame:
    """Buyer messages per known eBay store and response date, without the platform's and the stores' own."""
    stores = of_kind(records, "stores").filter(F.col("ss_source") == 2).select("sub_source").distinct()
    rows = of_kind(records, "ebay_messages").filter(F.col("ext_message_id").isNotNull() & (F.col("sender_id") != SYSTEM_SENDER))
    own = stores.select(F.col("sub_source").cast("string").alias("sender_id"))
    return (rows.join(stores, "sub_source", "left_semi").join(own, "sender_id", "left_anti")
            .groupBy("sub_source", F.to_date("response_date").alias("day")).agg(F.countDistinct("message_id").alias("messages")))


def shopify_inbound_counts(records: DataFrame, mailers=MAILERS, suppliers=SUPPLIERS) -> DataFrame:
    """Customer mail per Shopify store and day, without mailers, suppliers and the store's own mailboxes.

    Own mailboxes are the addresses that mail was sent to. Mail without a sender counts.
    """
    rows = of_kind(records, "shopify_messages").withColumn("sender", F.lower(F.trim("from_msg")))
    own = rows.select(F.lower(F.trim("to_msg")).alias("sender")).filter("sender != ''").distinct()
    unwanted = F.col("sender").isin(*mailers)
    for name in suppliers:
        unwanted = unwanted | F.coalesce(F.lower("from_name").contains(name), F.lit(False))
    return (rows.filter(~F.coalesce(unwanted, F.lit(False))).join(own, "sender", "left_anti")
            .groupBy("sub_source", F.to_date("receive_date").alias("day")).agg(F.countDistinct("message_id").alias("messages")))


def tag_breakdown(buyer_messages: DataFrame, records: DataFrame) -> DataFrame:
    """Messages per channel and classifier tag, with a sample message and the phrase that gave it its tag."""
    messages = channel_messages(buyer_messages, records).filter(F.col("message_id").isNotNull()) \
        .groupBy("source", "tag_key").agg(F.min("row_id").alias("row_id"), F.min_by("subject", "row_id").alias("subject"))
    found = messages.join(message_tags(records), ["source", "tag_key"])
    return found.groupBy("source", "tag").agg(
        F.count(F.lit(1)).alias("messages"), F.min("row_id").alias("sample_row_id"),
        F.min_by("subject", "row_id").alias("sample_subject"), F.min_by("evidence", "row_id").alias("sample_evidence"))


def staff_names(records: DataFrame) -> DataFrame:
    return of_kind(records, "staff").groupBy("user_id").agg(F.min("user_name").alias("user_name"))


def phrase_report(records: DataFrame, send_type: int | None = None, text: str | None = None) -> DataFrame:
    """Dictionary phrases by type and author, with how often each was entered and the entries of its type that day.

    Phrases are compared without outer spaces and in lower case; blank ones are left out.
    """
    entries = of_kind(records, "phrases").withColumn("phrase", F.lower(F.trim("phrase"))).filter("phrase != ''")
    if send_type is not None:
        entries = entries.filter(F.col("send_type") == send_type)
    if text is not None:
        entries = entries.filter(F.col("phrase").contains(text.lower()))
    counts = entries.groupBy("send_type", F.to_date("created_at").alias("day"), F.col("add_by").alias("user_id"), "phrase") \
                    .agg(F.count(F.lit(1)).alias("entries"))
    per_day = F.sum("entries").over(Window.partitionBy("send_type", "day")).alias("entries_of_type_that_day")
    return counts.select("*", per_day).join(staff_names(records), "user_id", "left")


def search_activity(records: DataFrame, start=None, end=None, source: int | None = None, store: int | None = None,
                    action: str | None = None, user_id: int | None = None, text: str | None = None) -> DataFrame:
    """Support app log rows, filtered by whatever is given, with store and user names."""
    rows = of_kind(records, "app_logs")
    equal = {"source": source, "sub_source": store, "action": action, "user_id": user_id}
    for name, value in equal.items():
        rows = rows if value is None else rows.filter(F.col(name) == value)
    rows = rows if start is None else rows.filter(F.col("date") >= F.lit(start).cast("date"))
    rows = rows if end is None else rows.filter(F.col("date") < F.lit(end).cast("date"))
    rows = rows if text is None else rows.filter(F.lower("data").contains(text.lower()))
    stores = of_kind(records, "stores").groupBy("sub_source").agg(F.min("ss_name").alias("store_name"))
    return rows.select("id", "date", "source", "sub_source", "action", "data", "user_id") \
               .join(stores, "sub_source", "left").join(staff_names(records), "user_id", "left")


def activity_volume(records: DataFrame) -> DataFrame:
    """Support app actions and the users behind them per day, channel and action."""
    return of_kind(records, "app_logs").groupBy("date", "source", "action").agg(
        F.count(F.lit(1)).alias("actions"), F.countDistinct("user_id").alias("users"))
