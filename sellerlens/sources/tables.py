"""Checked readers for the raw tables.

``read_table`` loads one Parquet table and verifies its declared columns.
No data is selected or cached here: Spark prunes columns and pushes filters
into the scan from whatever the operators ask for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sellerlens.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """A source table misses a declared column or has it with another type."""


def check_schema(df: DataFrame, name: str, required: list[tuple[str, str]] | None = None) -> DataFrame:
    """Fail unless ``df`` carries every declared column with its declared type."""
    required = SCHEMAS[name] if required is None else required
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c, _ in required if c not in actual]
    if missing:
        raise SchemaError(f"{name}: missing columns {missing}")
    wrong = [(c, actual[c], t) for c, t in required if actual[c] != t]
    if wrong:
        raise SchemaError(f"{name}: mistyped columns (column, found, declared) {wrong}")
    return df


def table_path(root: str, name: str) -> str:
    """Tables sit as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, name) if name in SCHEMAS else df


class Tables:
    """Lazy, checked access to the tables under one root: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def declared_ddl(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def read_batch(spark: SparkSession, path: str, name: str, fmt: str = "csv") -> DataFrame:
    """Read a delivered batch file (CSV with a header, or JSON lines) with a table's declared schema.

    Parsing fails on the first malformed value instead of turning it into a
    null, and a CSV header must name the declared columns in order, so a
    missing or mistyped column fails the read.
    """
    reader = spark.read.schema(declared_ddl(name)).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    return reader.format(fmt).load(path)
