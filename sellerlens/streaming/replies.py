"""Alerts for buyer questions that nobody answered in time.

Questions and replies of one buyer about one item meet in keyed state,
whichever arrives first. A timer wakes the state when a question falls due, so
an alert needs no further message. A reply that arrives late but was sent in
time withdraws its alert. State is kept for good: forgetting a question would
make the alerts depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sellerlens.operators.inbox import SYSTEM_SENDER
from sellerlens.operators.order_records import of_kind

KEY = ["buyer", "item_id"]
QUESTION = "id bigint, sub_source bigint, asked bigint, answered bigint, marked boolean, told bigint"
ALERTS = "id bigint, sub_source bigint, item_id string, buyer string, asked bigint, due bigint, replied bigint, overdue boolean"
#: In ``told``: no alert was raised, or one was raised while no reply was known.
SILENT, UNANSWERED = -2, -1


def stateful_session(spark: SparkSession, available_now: bool = True) -> SparkSession:
    """A session of the same application whose streams can keep several state variables per key.

    A stream with timers asks for batches without data to the end of time. A
    run over the files at hand must not wait for that: its timers fire with
    the next file. A stream that stays up wakes by the clock.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", str(not available_now).lower())
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return own


def _micros(c: str):
    return F.unix_micros(F.col(c).cast("timestamp"))


def questions_and_replies(records: DataFrame) -> DataFrame:
    """Rows with an ``id`` are questions, the others replies to a buyer about an item; times in microseconds."""
    rows = of_kind(records, "ebay_messages")
    asked = rows.filter((F.col("folder_id") == 0) & (F.col("no_reply") == 0) & F.col("ext_message_id").isNotNull()
                        & F.col("receive_date").isNotNull() & (F.col("sender_id") != SYSTEM_SENDER))
    marked = F.coalesce(F.col("reply_status") == 1, F.lit(False))
    asked = asked.select(F.col("sender_id").alias("buyer"), "item_id", "id", "sub_source", _micros("receive_date").alias("at"),
                         F.when(marked, _micros("response_date")).alias("answered"), marked.alias("marked"))
    sent = rows.filter((F.col("folder_id") == 1) & F.col("item_id").isNotNull() & F.col("receiver_id").isNotNull() & F.col("receive_date").isNotNull())
    return asked.unionByName(sent.select(F.col("receiver_id").alias("buyer"), "item_id", _micros("receive_date").alias("at")), allowMissingColumns=True)


class OverdueQuestions(StatefulProcessor):
    """Raises, completes and withdraws the alerts of one buyer and item."""

    def __init__(self, limit_hours: int):
        self.limit = limit_hours * 3_600_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.questions = handle.getListState("questions", QUESTION)
        self.replies = handle.getListState("replies", "at bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        questions, replies, now = list(self.questions.get()), [r[0] for r in self.replies.get()], timerValues.getCurrentProcessingTimeInMs()
        for r in rows:
            if r.id is None:
                replies.append(r.at)
                self.replies.appendValue((r.at,))
            else:
                questions.append((r.id, r.sub_source, r.at, r.answered, r.marked, SILENT))
                due = -(-(r.at + self.limit) // 1000)
                if due > now:
                    self.handle.registerTimer(due)
        yield from self._tell(key, questions, replies, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._tell(key, list(self.questions.get()), [r[0] for r in self.replies.get()], timerValues.getCurrentProcessingTimeInMs())

    def _tell(self, key, questions: list, replies: list[int], now: int) -> Iterator[Row]:
        """Rows for the questions about which there is something new to say."""
        kept = []
        for id_, store, asked, answered, marked, told in questions:
            due = asked + self.limit
            times = [t for t in replies if t >= asked] + ([answered] if answered is not None else [])
            replied = min(times, default=None)
            late = replied > due if times else not marked
            state = SILENT if not late or due > now * 1000 else UNANSWERED if replied is None else replied
            if state != told:
                yield Row(id=id_, sub_source=store, item_id=key[1], buyer=key[0], asked=asked, due=due, replied=replied, overdue=state != SILENT)
            kept.append((id_, store, asked, answered, marked, state))
        if kept:
            self.questions.put(kept)

    def close(self) -> None:
        pass


def overdue_questions(records: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Stream of changed alerts, one row per question and change; ``overdue`` is false where an alert is withdrawn."""
    changed = questions_and_replies(records).groupBy(*KEY).transformWithState(OverdueQuestions(limit_hours), ALERTS, "Update", "ProcessingTime")
    moment = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    return changed.select("id", "sub_source", "item_id", "buyer", moment("asked").alias("received_at"), moment("due").alias("due_at"),
                          moment("replied").alias("replied_at"), "overdue")
