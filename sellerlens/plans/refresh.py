"""Daily returns refresh, bulk loads and keyed upserts: the jobs that write.

Each writes a complete new version of its output and only then moves the
version's commit marker (see ``sellerlens.plans.versioned``), so a failed or
interrupted run leaves the last good output current and readers never see a
partial table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
import json
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.frames import join_null_safe
from sellerlens.operators import returns as R
from sellerlens.plans import versioned as V
from sellerlens.session import work_dir
from sellerlens.sources import Tables, check_schema, storage

AS_OF = R.DEFAULT_AS_OF

# Minimum rows of the four main reports; an empty report always fails.
MAIN_FLOORS = {"amazon_reasons": 40, "amazon_skus": 900, "ebay_reasons": 20, "ebay_skus": 250}
MISMATCH_REPORTS = ("amazon_mismatch", "ebay_mismatch")
MANIFEST_SCHEMA = "report string, ccy string, rows bigint, fresh boolean"
LOAD_REPORTS = "_load_reports"


def _tag(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def build_returns_reports(t: Tables, as_of=AS_OF) -> dict[str, DataFrame]:
    """The six reports of the daily returns refresh, keyed by report name.

    The plans are independent, so they are analysed side by side.
    """
    builders = {
        "amazon_reasons": lambda: R.reason_summary(t.amazon_returns, t.ebay_returns, as_of)
                                   .filter(F.col("platform") == "amazon"),
        "ebay_reasons": lambda: R.reason_summary(t.amazon_returns, t.ebay_returns, as_of)
                                 .filter(F.col("platform") == "ebay"),
        "amazon_skus": lambda: R.sku_summary(t.amazon_returns, as_of),
        "ebay_skus": lambda: R.allocated_sku_summary(R.allocate_refunds(t.ebay_returns, t.order_lines, as_of)),
        "amazon_mismatch": lambda: R.mismatch_candidates(t.amazon_returns, t.listings, as_of),
        "ebay_mismatch": lambda: R.bridged_mismatch_candidates(t.ebay_returns, t.order_lines, t.listings, as_of),
    }
    for name in ("amazon_returns", "ebay_returns", "order_lines", "listings"):
        getattr(t, name)
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        built = dict(zip(builders, pool.map(lambda b: b(), builders.values())))
    return built


def current_report_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the committed version of a published report set, if any."""
    c = V.current(spark, path)
    return f"{path.rstrip('/')}/{c['folder']}" if c else None


def publish_returns_reports(spark: SparkSession, reports: dict[str, DataFrame], path: str, as_of,
                            floors: dict[str, int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Guard the reports with row floors and publish them as one dated version.

    Returns the manifest (report, ccy, rows, fresh) of the new current
    version, or no rows when a main report is empty or under its floor, in
    which case nothing is written and the previous version stays current.
    If either mismatch report is empty, both previous mismatch reports are
    carried into the new version unchanged and marked not fresh; without a
    previous version both are published as built. A rerun for
    the same ``as_of`` publishes a new version that replaces it as current.

    The reports are kept in executor memory (spilling to disk) between the
    count and the write; they are deterministic, so a lost partition is
    simply recomputed. The six reports are counted, and later written, by
    concurrent Spark jobs.
    ``fmt`` is the file format of the published folders (``parquet``,
    ``json`` for a page that embeds the data, or ``csv`` with a header); a
    published set keeps one format, so carried lists are read back in it.
    """
    floors = dict(MAIN_FLOORS if floors is None else floors)
    kept = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in reports.items()}
    try:
        per_ccy = rows_per_ccy(kept)
        counts = {name: sum(n for (r, _), n in per_ccy.items() if r == name) for name in kept}
        if any(counts.get(n, 0) == 0 or counts.get(n, 0) < f for n, f in floors.items()):
            return spark.createDataFrame([], MANIFEST_SCHEMA)

        previous = current_report_folder(spark, path)
        carry = previous is not None and any(counts[n] == 0 for n in MISMATCH_REPORTS)
        day = V.as_iso(as_of)
        version, folder = V.new_folder(spark, path, label=day)
        target = f"{path.rstrip('/')}/{folder}"
        fresh = {name: not (name in MISMATCH_REPORTS and carry) for name in kept}
        carried = {}

        def write(name: str) -> None:
            df = kept[name]
            if fresh[name]:
                _writer(df, fmt).save(f"{target}/{name}")
            elif previous and storage.exists(spark, f"{previous}/{name}"):
                old = _reader(spark, fmt, df.schema).load(f"{previous}/{name}")
                _writer(old, fmt).save(f"{target}/{name}")
                carried[name] = _reader(spark, fmt, df.schema).load(f"{target}/{name}")

        # the six writes are independent Spark jobs; submitting them together keeps the cluster busy
        with ThreadPoolExecutor(max_workers=len(kept)) as pool:
            list(pool.map(write, kept))
        V.commit(spark, path, version, folder, {"as_of": day, "fresh": fresh, "format": fmt})
        rows = [(r, ccy, n, True) for (r, ccy), n in per_ccy.items() if fresh.get(r)]
        rows += [(r, ccy, n, False) for (r, ccy), n in rows_per_ccy(carried).items()]
        return spark.createDataFrame(rows, MANIFEST_SCHEMA)
    finally:
        for df in kept.values():
            df.unpersist()


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("errorifexists").partitionBy("ccy").format(fmt)
    return w.option("header", "true") if fmt == "csv" else w


def _reader(spark: SparkSession, fmt: str, schema):
    r = spark.read.format(fmt)
    if fmt != "parquet":
        r = r.schema(schema)
    return r.option("header", "true") if fmt == "csv" else r


def rows_per_ccy(reports: dict[str, DataFrame]) -> dict[tuple[str, str], int]:
    """Row counts per (report, ccy); a few rows per report reach the driver.

    Each report is counted by its own Spark job and the jobs are submitted
    together, so small reports do not wait for large ones.
    """
    def count(item):
        name, df = item
        rows = df.groupBy(F.col("ccy").cast("string").alias("ccy")).agg(F.count(F.lit(1)).alias("rows")).collect()
        return {(name, r["ccy"]): int(r["rows"]) for r in rows}

    out: dict[tuple[str, str], int] = {}
    if reports:
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            for part in pool.map(count, reports.items()):
                out.update(part)
    return out


def returns_report_refresh(spark: SparkSession, root: str, as_of=AS_OF, publish_path: str | None = None,
                           floors: dict[str, int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Daily returns refresh: build, guard and publish the six return reports; return the manifest."""
    path = publish_path or f"{work_dir(spark)}/returns_reports/{_tag(root)}"
    return publish_returns_reports(spark, build_returns_reports(Tables(spark, root), as_of), path, as_of, floors, fmt)


# ---------------------------------------------------------------- order line load

def in_months(months: list) -> Column:
    """Whether a line's ``order_month`` is among ``months``; lines without a date have a null month."""
    known = F.col("order_month").isin([m for m in months if m is not None])
    return F.coalesce(known, F.lit(None in months))


def append_new_lines(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Append the lines of ``batch`` that the month-partitioned table at ``path`` lacks; return their number."""
    work_dir(spark)
    incoming = batch.withColumn("order_month", F.trunc(F.to_date("order_date"), "month")) \
                    .dropDuplicates(["order_item_info"])
    if any(n.startswith("order_month=") for n in storage.list_names(spark, path)):
        months = [r[0] for r in incoming.select("order_month").distinct().collect()]
        loaded = read_line_table(spark, path, ["order_item_info"]).filter(in_months(months))
        incoming = join_null_safe(incoming, loaded, ["order_month", "order_item_info"], "left_anti")
    fresh = incoming.select(*batch.columns, "order_month").checkpoint()
    fresh.repartitionByRange("order_month", "order_item_info").write.mode("append") \
         .partitionBy("order_month").parquet(path)
    return fresh.count()


def load_order_lines(spark: SparkSession, batch: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Load a batch of raw order lines into the clean line table at ``path``.

    The batch's schema is enforced. Lines repeated in the batch, or already
    in the table, collapse to one (reloaded rows are identical, so they fall
    in the same order month). Only the months the batch touches are read to
    find lines already loaded, and only new lines are appended, partitioned
    by order month. Spark commits the append as one job; if a run stops
    part way, the rerun finds whatever landed and appends only the rest, so
    a rerun or a restart leaves exactly one copy of each line.
    Returns the table and a load report.
    """
    check_schema(batch, "order_lines")
    written = append_new_lines(spark, batch, path)
    read_rows = batch.count()
    report = {"rows_read": read_rows, "rows_written": written, "dropped_repeats": read_rows - written,
              "loaded_at": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")}
    # kept beside the table; Spark's readers skip folders whose names start with "_"
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
    storage.create_text(spark, f"{path.rstrip('/')}/{LOAD_REPORTS}/{name}", json.dumps(report, sort_keys=True))
    return read_line_table(spark, path, batch.columns), report


def load_reports(spark: SparkSession, path: str) -> DataFrame:
    """Every load report of the line table at ``path``: rows read, written and dropped as repeats."""
    return spark.read.schema("loaded_at string, rows_read bigint, rows_written bigint, dropped_repeats bigint") \
                .json(f"{path.rstrip('/')}/{LOAD_REPORTS}") \
                .select(F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "rows_read", "rows_written",
                        "dropped_repeats")


def read_line_table(spark: SparkSession, path: str, cols: list[str] | None = None) -> DataFrame:
    """The clean line table with ``order_month`` typed as a date."""
    table = spark.read.parquet(path)
    cols = cols or [c for c in table.columns if c != "order_month"]
    return table.select(*cols, F.col("order_month").cast("date").alias("order_month"))


def order_lines_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load the raw order lines into the clean, month-partitioned line table; return the table."""
    path = table_path or f"{work_dir(spark)}/order_line_table/{_tag(root)}"
    table, _ = load_order_lines(spark, Tables(spark, root).order_lines, path)
    return table


# ---------------------------------------------------------------- keyed upsert

UPSERT_KEYS = ["ccy", "sku", "asin"]


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], measures: list[str], now) -> DataFrame:
    """Insert-or-update ``updates`` into ``target`` by ``keys`` (null equals null).

    Keys only in the target keep their row; keys in the updates take the
    update's measures and ``updated_at = now``; ``created_at`` survives for
    keys already present; ``inserted`` marks keys new to the target.
    Applying the same updates twice gives the same rows, with no inserts.
    """
    ts = F.lit(V.as_iso_ts(now)).cast("timestamp_ntz")
    t = target.select(*[F.col(k).alias(f"t_{k}") for k in keys], *[F.col(m).alias(f"t_{m}") for m in measures],
                      F.col("created_at").alias("t_created"), F.col("updated_at").alias("t_updated"),
                      F.lit(True).alias("__t"))
    u = updates.select(*[F.col(k).alias(f"u_{k}") for k in keys], *[F.col(m).alias(f"u_{m}") for m in measures],
                       F.lit(True).alias("__u"))
    cond = reduce(lambda a, b: a & b, [t[f"t_{k}"].eqNullSafe(u[f"u_{k}"]) for k in keys])
    j = t.join(u, cond, "full")
    in_t = F.coalesce("__t", F.lit(False))
    in_u = F.coalesce("__u", F.lit(False))
    return j.select(
        *[F.when(in_t, F.col(f"t_{k}")).otherwise(F.col(f"u_{k}")).alias(k) for k in keys],
        *[F.when(in_u, F.col(f"u_{m}")).otherwise(F.col(f"t_{m}")).alias(m) for m in measures],
        F.when(in_t, F.col("t_created")).otherwise(ts).alias("created_at"),
        F.when(in_u, ts).otherwise(F.col("t_updated")).alias("updated_at"),
        (~in_t).alias("inserted"),
    )


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], measures: list[str],
                 now) -> DataFrame:
    """Apply ``upsert`` to the current version at ``path`` and commit the result as the next version."""
    work_dir(spark)
    current = V.read_current(spark, path)
    if current is None:
        schema = updates.select(*keys, *measures).schema
        current = spark.createDataFrame([], schema).withColumn("created_at", F.lit(None).cast("timestamp_ntz")) \
                       .withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    merged = upsert(current, updates, keys, measures, now).checkpoint()
    V.commit_frame(spark, path, merged)
    return V.read_current(spark, path)


def stamp(df: DataFrame, at) -> DataFrame:
    """Rows as first written at ``at``: created and updated at that moment."""
    ts = F.lit(V.as_iso_ts(at)).cast("timestamp_ntz")
    return df.withColumn("created_at", ts).withColumn("updated_at", ts)


def report_upsert(spark: SparkSession, root: str, table_path: str | None = None,
                  first_as_of="2026-06-01", first_run=dt.datetime(2026, 6, 1, 6, 0),
                  as_of=AS_OF, run_at=dt.datetime(2026, 7, 1, 6, 0)) -> DataFrame:
    """Keep the Amazon SKU report as a keyed table: load the June run, then upsert the July run.

    Each call starts its own table folder, so the result shows exactly one
    insert-or-update of the later run onto the earlier one.
    """
    amazon = Tables(spark, root).amazon_returns
    path = table_path or f"{work_dir(spark)}/sku_report_table/{_tag(root)}/{uuid.uuid4().hex[:12]}"
    measures = ["return_count", "total_refunded"]
    first = R.sku_summary(amazon, first_as_of).select(*UPSERT_KEYS, *measures)
    V.commit_frame(spark, path, stamp(first, first_run))
    updates = R.sku_summary(amazon, as_of).select(*UPSERT_KEYS, *measures)
    out = upsert_table(spark, path, updates, UPSERT_KEYS, measures, run_at)
    return out.select(*UPSERT_KEYS, *measures, "created_at", "updated_at", "inserted")
