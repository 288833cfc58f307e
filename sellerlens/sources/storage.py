"""Small file operations on the storage that holds tables and job outputs.

Commit markers, listings and short JSON documents go through Hadoop's
FileSystem layer, the one Spark itself uses to read and write tables, so they
work the same on local disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, uri: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs(spark, uri)
    return bool(fs.exists(path))


def is_dir(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs(spark, uri)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under ``uri`` (none if it does not exist)."""
    fs, path = _fs(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path))


def has_data_files(spark: SparkSession, uri: str) -> bool:
    """Whether a table folder holds at least one Parquet part."""
    return any(n.endswith(".parquet") for n in list_names(spark, uri))


def read_text(spark: SparkSession, uri: str) -> str:
    fs, path = _fs(spark, uri)
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, uri: str, text: str) -> bool:
    """Write a new file holding ``text``; False (nothing written) if it already exists.

    The text goes to a temporary file that is then renamed, so a stop in
    between never leaves a file with part of the text under its final name.
    Renaming is one step on local disks and HDFS; on object stores it is a
    copy, so only one writer at a time should commit to a table there.
    """
    fs, path = _fs(spark, uri)
    if fs.exists(path):
        return False
    draft = _fs(spark, f"{uri}.{uuid.uuid4().hex}.tmp")[1]
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(path) and fs.rename(draft, path):
        return True
    fs.delete(draft, False)
    return False
