"""Persistent outputs: append-only logs and versioned tables with a commit log.

A versioned table is a folder of version folders plus a ``_commits`` folder.
Writers build the next version completely, then add one commit file naming
it; the newest commit is the current version. A failed or interrupted write
adds no commit, so the previous version stays current and readers never see a
half-written table. Commit files are created without overwrite, which is
atomic on the file systems Spark writes to, and older versions stay for
rollback.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from sellerlens.session import work_dir
from sellerlens.sources import storage

COMMITS = "_commits"


def _join(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append ``rows`` whose ``key`` is not yet in the log at ``path``; return the whole log.

    The new rows are checkpointed before the append, so the rows written are
    exactly the rows checked against the log even if a task is retried.
    """
    work_dir(spark)
    if storage.has_data_files(spark, path):
        existing = spark.read.parquet(path)
        fresh = rows.join(existing.select(*key), [existing[k].eqNullSafe(rows[k]) for k in key], "left_anti")
    else:
        fresh = rows
    fresh = fresh.checkpoint()
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


def _commit_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the commit files of the table at ``path``, newest first."""
    names = [n for n in storage.list_names(spark, _join(path, COMMITS)) if n.endswith(".json") and n[:-5].isdigit()]
    return sorted(names, reverse=True)


def current(spark: SparkSession, path: str) -> dict | None:
    """The newest readable commit (its ``folder``, ``seq`` and any metadata), or None.

    Only the newest file is opened; one that a stopped writer left unfinished is passed over.
    """
    for name in _commit_names(spark, path):
        try:
            return json.loads(storage.read_text(spark, _join(_join(path, COMMITS), name)))
        except ValueError:
            continue
    return None


def current_version(spark: SparkSession, path: str) -> int | None:
    c = current(spark, path)
    return None if c is None else int(c["version"])


def new_folder(spark: SparkSession, path: str, label: str = "") -> tuple[int, str]:
    """A fresh, never-used version number and folder name for the next write."""
    taken = [int(n[1:7]) for n in storage.list_names(spark, path) if n.startswith("v") and n[1:7].isdigit()]
    version = max(taken, default=0) + 1
    tag = f"-{label}" if label else ""
    return version, f"v{version:06d}{tag}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, path: str, version: int, folder: str, meta: dict | None = None) -> dict:
    """Make ``folder`` (relative to ``path``) the current version by adding a commit file."""
    names = _commit_names(spark, path)
    seq = int(names[0][:-5]) + 1 if names else 1
    record = {"seq": seq, "version": version, "folder": folder,
              "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), **(meta or {})}
    name = _join(_join(path, COMMITS), f"{seq:010d}.json")
    if not storage.create_text(spark, name, json.dumps(record, sort_keys=True)):
        raise RuntimeError(f"another writer committed version {seq} of {path} first")
    return record


def read_current(spark: SparkSession, path: str, name: str | None = None) -> DataFrame | None:
    c = current(spark, path)
    if c is None:
        return None
    target = _join(path, c["folder"]) if name is None else _join(_join(path, c["folder"]), name)
    return spark.read.parquet(target)


def commit_frame(spark: SparkSession, path: str, df: DataFrame, meta: dict | None = None,
                 partition_by: list[str] | None = None) -> dict:
    """Write ``df`` as the next version at ``path`` and make it current.

    The version folder is new; the write fails rather than replace anything.
    """
    version, folder = new_folder(spark, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_join(path, folder))
    return commit(spark, path, version, folder, meta)


def as_iso(day) -> str:
    """A date (or ISO text) as ``YYYY-MM-DD``."""
    if isinstance(day, dt.datetime):
        return day.date().isoformat()
    if isinstance(day, dt.date):
        return day.isoformat()
    return dt.date.fromisoformat(str(day)).isoformat()


def as_iso_ts(moment) -> str:
    """A timestamp (or ISO text) as ``YYYY-MM-DD HH:MM:SS``."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    return moment.strftime("%Y-%m-%d %H:%M:%S")
