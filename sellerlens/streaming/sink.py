"""An updatable result table for streaming aggregations.

Streams run in ``update`` output mode: each micro-batch carries the groups
whose totals changed, with their full current values. ``KeyedTableSink``
replaces those groups in a versioned table (see
``sellerlens.plans.versioned``) and records the batch id with the commit.
A batch replayed after a restart is recognised by its id and skipped, and
because rows carry totals rather than increments, applying one twice could
not double count anyway.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sellerlens.plans import versioned as V


class KeyedTableSink:
    """``foreachBatch`` target that upserts rows by ``keys`` (null equals null) into the table at ``path``."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def last_batch(self, spark: SparkSession) -> int:
        c = V.current(spark, self.path)
        return -1 if c is None else int(c.get("batch_id", -1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= self.last_batch(spark):
            return
        current = V.read_current(spark, self.path)
        if current is None:
            merged = batch
        else:
            cond = reduce(lambda a, b: a & b, [current[k].eqNullSafe(batch[k]) for k in self.keys])
            merged = current.join(batch, cond, "left_anti").unionByName(batch)
        V.commit_frame(spark, self.path, merged, {"batch_id": batch_id})

    def read(self, spark: SparkSession) -> DataFrame | None:
        return V.read_current(spark, self.path)
