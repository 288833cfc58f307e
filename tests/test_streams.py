"""Streaming totals equal the batch totals whatever the arrival order, batch size or restarts."""

import os
import shutil

import duckdb

from sellerlens.plans import reference_sql, streams
from tests.compare import compare, duck
from tests.conftest import data_root


def split_table(src: str, dest_dir: str, order: str, parts: int) -> list[str]:
    """Write the rows of ``src`` in ``order`` as ``parts`` files of ``dest_dir``; return their paths."""
    os.makedirs(dest_dir, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"part-{i:04d}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') ORDER BY {order} LIMIT {size} OFFSET {i * size}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def staged(scratch: str, table: str, order: str, parts: int) -> tuple[str, str, list[str]]:
    """Stage a table's parts outside the stream folder so a test can release them one by one."""
    src = os.path.join(data_root(), "odd", f"{table}.parquet")
    stage = os.path.join(scratch, "stage", table)
    return src, os.path.join(scratch, "tables", f"{table}.parquet"), split_table(src, stage, order, parts)


def release(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copyfile(p, os.path.join(folder, os.path.basename(p)))


def test_daily_sales_survives_restart_and_reloads(spark, scratch):
    # lines arrive in sync order; a line without a sync time arrives with its order
    src, folder, parts = staged(scratch, "order_lines", "coalesce(synced_at, order_date), order_item_info", 5)
    run = os.path.join(scratch, "run")
    release(parts[:2], folder)
    streams.daily_sales_stream(spark, os.path.join(scratch, "tables"), run_path=run, max_files_per_trigger=1)
    release(parts[2:], folder)
    # the most recent lines are loaded a second time after everything else
    shutil.copyfile(parts[-1], os.path.join(folder, "part-9999.parquet"))
    out = streams.daily_sales_stream(spark, os.path.join(scratch, "tables"), run_path=run, max_files_per_trigger=1)
    compare(out, duck(os.path.join(data_root(), "odd")), reference_sql("daily_sales_stream"))


def test_old_lines_that_arrive_after_newer_ones_count(spark, scratch):
    _, folder, parts = staged(scratch, "order_lines", "order_date DESC, order_item_info", 5)
    release(parts, folder)
    out = streams.daily_sales_stream(spark, os.path.join(scratch, "tables"), max_files_per_trigger=1)
    compare(out, duck(os.path.join(data_root(), "odd")), reference_sql("daily_sales_stream"))


def test_returns_totals_in_small_batches_equal_batch_totals(spark, scratch):
    _, amazon_dir, a_parts = staged(scratch, "amazon_returns", "request_date DESC, id", 4)
    _, ebay_dir, e_parts = staged(scratch, "ebay_returns", "id", 3)
    release(a_parts, amazon_dir)
    release(e_parts, ebay_dir)
    out = streams.returns_stream_totals(spark, os.path.join(scratch, "tables"), max_files_per_trigger=1)
    compare(out, duck(os.path.join(data_root(), "odd")), reference_sql("returns_stream_totals"))


def test_returns_totals_resume_without_double_counting(spark, scratch):
    _, amazon_dir, a_parts = staged(scratch, "amazon_returns", "id", 4)
    _, ebay_dir, e_parts = staged(scratch, "ebay_returns", "id", 2)
    run = os.path.join(scratch, "run")
    root = os.path.join(scratch, "tables")
    release(a_parts[:1], amazon_dir)
    release(e_parts[:1], ebay_dir)
    streams.returns_stream_totals(spark, root, run_path=run)
    # the same run again with no new files changes nothing
    streams.returns_stream_totals(spark, root, run_path=run)
    release(a_parts[1:], amazon_dir)
    release(e_parts[1:], ebay_dir)
    out = streams.returns_stream_totals(spark, root, run_path=run)
    compare(out, duck(os.path.join(data_root(), "odd")), reference_sql("returns_stream_totals"))


def test_returns_match_orders_that_arrive_before_or_after_them(spark, scratch):
    # Late orders first, early returns first: many returns wait for their order and the other way round.
    staged_tables = [staged(scratch, t, order, 3) for t, order in
                     [("order_lines", "order_date DESC, order_item_info"), ("amazon_returns", "request_date, id"), ("ebay_returns", "request_date, id")]]
    root, run = os.path.join(scratch, "tables"), os.path.join(scratch, "run")
    for _, folder, parts in staged_tables:
        release(parts[:1], folder)
    streams.returns_matched_stream(spark, root, run_path=run)
    for _, folder, parts in staged_tables:
        release(parts[1:], folder)
    out = streams.returns_matched_stream(spark, root, run_path=run, max_files_per_trigger=1)
    compare(out, duck(os.path.join(data_root(), "odd")), reference_sql("returns_matched_stream"))
