"""Streaming jobs run to completion over the tables under a root.

Each call streams the tables' files with an available-now trigger (every file
present when it starts, in micro-batches) and returns the keyed result table.
Pass ``run_path`` to keep the checkpoint and table between calls: a later
call on the same path resumes from the committed offsets and state and only
processes files that arrived since.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import work_dir
from sellerlens.streaming import matching as M
from sellerlens.streaming import replies as P
from sellerlens.streaming import sessions as C
from sellerlens.streaming.sink import KeyedTableSink
from sellerlens.streaming import totals as S

RETURNS_SCHEMA = "platform string, ccy string, reason string, returns bigint, refund decimal(18,2), " \
                 "units double, last_return date"
SALES_SCHEMA = "market_place string, order_day date, lines bigint, orders bigint, units bigint, revenue double"

MATCH_SCHEMA = "channel int, return_id bigint, order_id string, request_date date, lines bigint, ordered_on date, days_to_return int"
SESSION_SCHEMA = "source int, customer string, first_at timestamp_ntz, last_at timestamp_ntz, messages bigint"
ALERT_SCHEMA = "id bigint, sub_source bigint, item_id string, buyer string, received_at timestamp_ntz, due_at timestamp_ntz, " \
               "replied_at timestamp_ntz"


def _run_path(spark: SparkSession, root: str, name: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{name}/{tag}/{uuid.uuid4().hex[:12]}"


def _finish(spark: SparkSession, query, run_path: str, keys: list[str], schema: str) -> DataFrame:
    query.awaitTermination()
    out = S.read_totals(spark, run_path, keys)
    if out is None:
        return spark.createDataFrame([], schema)
    return out.select(*[c.split()[0] for c in schema.split(", ")])


def returns_stream_totals(spark: SparkSession, root: str, run_path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running returns totals per platform, currency and reason over every returns file."""
    run_path = run_path or _run_path(spark, root, "returns_totals")
    q = S.start_returns_totals(spark, root, run_path, True, max_files_per_trigger)
    return _finish(spark, q, run_path, S.RETURNS_KEY, RETURNS_SCHEMA)


def daily_sales_stream(spark: SparkSession, root: str, run_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Completed sales per marketplace and order day over every order-line file."""
    run_path = run_path or _run_path(spark, root, "daily_sales")
    q = S.start_daily_sales(spark, root, run_path, True, max_files_per_trigger)
    return _finish(spark, q, run_path, S.SALES_KEY, SALES_SCHEMA)


def overdue_replies(spark: SparkSession, root: str, run_path: str | None = None, max_files_per_trigger: int | None = None,
                    limit_hours: int = 24, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """eBay buyer questions without a reply within ``limit_hours`` that had fallen due by ``as_of``."""
    run_path = run_path or _run_path(spark, root, "overdue_replies")
    records = S.read_stream(P.stateful_session(spark), root, "support_records", max_files_per_trigger)
    sink = KeyedTableSink(f"{run_path}/table", ["id"])
    S.start_batches(P.overdue_questions(records, limit_hours), sink, f"{run_path}/checkpoint").awaitTermination()
    alerts = sink.read(spark)
    if alerts is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return alerts.filter(F.col("overdue") & (F.col("due_at") <= F.lit(as_of).cast("timestamp_ntz"))).drop("overdue")


def support_sessions(spark: SparkSession, root: str, run_path: str | None = None, max_files_per_trigger: int | None = None,
                     gap_hours: int = 72, excluded: tuple[str, ...] = C.NO_CUSTOMERS) -> DataFrame:
    """Contact sessions per customer and channel, so that one complaint in five mails counts once."""
    run_path = run_path or _run_path(spark, root, "support_sessions")
    buyer, records = (S.read_stream(spark, root, t, max_files_per_trigger) for t in ("buyer_messages", "support_records"))
    sink = C.SessionSink(run_path, gap_hours, excluded)
    S.start_batches(C.contact_messages(buyer, records), sink, f"{run_path}/checkpoint").awaitTermination()
    found = sink.read(spark)
    return spark.createDataFrame([], SESSION_SCHEMA) if found is None else found.select(*[c.split()[0] for c in SESSION_SCHEMA.split(", ")])


def returns_matched_stream(spark: SparkSession, root: str, run_path: str | None = None, max_files_per_trigger: int | None = None,
                           max_days: int = 60) -> DataFrame:
    """Every return with its order's lines and date, whichever of the two arrived first."""
    run_path = run_path or _run_path(spark, root, "returns_matched")
    tables = [S.read_stream(spark, root, t, max_files_per_trigger) for t in ("order_lines", "amazon_returns", "ebay_returns")]
    sink = M.MatchSink(run_path, max_days)
    S.start_batches(M.orders_and_returns(*tables), sink, f"{run_path}/checkpoint").awaitTermination()
    found = sink.table.read(spark)
    return spark.createDataFrame([], MATCH_SCHEMA) if found is None else found.select(*[c.split()[0] for c in MATCH_SCHEMA.split(", ")])
