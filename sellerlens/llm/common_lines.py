"""Lines that many documents share, found with levelled runs of line hashes.

A store keeps the number of documents behind every line hash. Each batch of
documents adds one sorted run of its own counts, without the lines that are
already settled as common: these are taken out by an anti join with the
settled runs. Once a level has ``fan`` runs they are merged into one run of
the next level, and the lines that reach the limit in that merge are settled.
A line is thus rewritten only as often as there are levels, however many
batches come in, and a common line costs nothing after it is settled.

Two different lines share a 64-bit hash with a chance of about one in 2**64.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.plans import versioned
from sellerlens.session import work_dir

SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hashes(text: Column, min_chars: int) -> Column:
    """Hash of every line's key, null for keys shorter than ``min_chars``.

    A key is the line without outer ASCII white space and with A-Z in lower case.
    """
    def hashed(key: Column) -> Column:
        # ``lower`` is much faster than ``translate`` and does the same to plain ASCII.
        plain = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, CAPITALS, CAPITALS.lower()))
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(plain))

    return F.transform(F.transform(_lines(text), lambda line: F.btrim(line, F.lit(SPACE))), hashed)


def _text_key(text: Column) -> list[Column]:
    """128 bits that tell texts apart; copies of a text share their key, so they are worked on once."""
    return [F.xxhash64(text).alias("__k1"), F.xxhash64(F.lit(1), text).alias("__k2")]


class LineRuns:
    """Document counts of lines, kept as runs under ``folder``.

    ``least`` documents make a line common. The newest commit in the folder
    names the runs in use, so a stopped job leaves the store as it was and a
    batch that is added again under its name changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = 10, fan: int = 3):
        self.spark, self.folder, self.least, self.fan = spark, folder.rstrip("/"), least, fan
        state = versioned.current(spark, self.folder) or {}
        self.levels, self.settled, self.batches = (state.get(k, []) for k in ("levels", "settled", "batches"))

    def _read(self, runs: list[str]) -> DataFrame:
        """``hash, n`` of all rows of some runs."""
        if not runs:
            return self.spark.range(0).select(F.col("id").alias("hash"), F.col("id").alias("n"))
        return reduce(DataFrame.union, [self.spark.read.schema("hash long, n long").parquet(f"{self.folder}/{r}") for r in runs])

    def _merged(self, runs: list[str]) -> DataFrame:
        return self._read(runs).groupBy("hash").agg(F.sum("n").alias("n"))

    def add(self, hashes: DataFrame, batch: str) -> None:
        """Count a batch: ``hashes`` has one row per document, an array column ``hashes`` with nulls for lines to ignore."""
        if batch in self.batches:
            return
        counts = hashes.select(F.explode(F.array_distinct("hashes")).alias("hash")).filter("hash IS NOT NULL").groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
        fresh = counts.join(self._read(self.settled).hint("merge"), "hash", "left_anti") if self.settled else counts
        self.levels = self.levels or [[]]
        self.levels[0].append(self._write(fresh))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan:
                self._compact(level)
        self.batches = [*self.batches, batch]
        versioned.commit(self.spark, self.folder, len(self.batches), "", {"levels": self.levels, "settled": self.settled, "batches": self.batches})

    def _write(self, rows: DataFrame, *by: str) -> str:
        name = f"run-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(*by, "hash").write.partitionBy(*by).parquet(f"{self.folder}/{name}")
        return name

    def _compact(self, level: int) -> None:
        """Merge the runs of a level into one of the next, and settle the lines that have become common."""
        marked = self._merged(self.levels[level]).withColumn("common", (F.col("n") >= self.least).cast("int"))
        # One row of each kind at least keeps both folders there to read; hash null matches nothing.
        marks = self.spark.range(2).select(F.lit(None).cast("long").alias("hash"), F.lit(0).cast("long").alias("n"), F.col("id").cast("int").alias("common"))
        name = self._write(marked.unionByName(marks), "common")
        self.levels[level] = []
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append(f"{name}/common=0")
        self.settled = [*self.settled, f"{name}/common=1"]

    def common(self) -> DataFrame:
        """``hash`` of every line that ``least`` documents or more hold."""
        late = self._merged([r for level in self.levels for r in level]).filter(F.col("n") >= self.least)
        return late.select("hash").union(self._read(self.settled).select("hash")).filter("hash IS NOT NULL").distinct()


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, min_chars: int = 1,
                      batches: int = 4, folder: str | None = None) -> DataFrame:
    """Take the lines that ``least`` documents or more share out of every document.

    Returns one row per input row: the id, ``n_lines`` before dropping,
    ``n_dropped`` and the ``kept`` text. Lines count as equal without outer
    white space and whatever the case of A-Z; those under ``min_chars``
    characters stay. Null and empty texts are one empty line. Rows with equal
    ids or texts are documents of their own; other columns are ignored; an
    empty table gives an empty result. The documents are counted in
    ``batches`` parts; ``folder`` is where the runs go, by default a new one
    in the shared work folder.
    """
    spark = docs.sparkSession
    folder = folder or f"{work_dir(spark)}/common_lines/{uuid.uuid4().hex}"
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(*_text_key(text), _hashes(text, min_chars).alias("hashes"))
    keyed.withColumn("batch", F.pmod("__k1", F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("__k1 long, __k2 long, hashes array<long>, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", least)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch), str(batch))

    places = lines.select("__k1", "__k2", F.posexplode("hashes").alias("at", "hash")).filter("hash IS NOT NULL")
    dropped = places.join(runs.common(), "hash", "left_semi").groupBy("__k1", "__k2").agg(F.sort_array(F.collect_set("at")).alias("__dropped"))

    def kept(all_lines: Column) -> Column:
        """The stretches between dropped lines, joined again."""
        ends = F.concat(F.array(F.lit(-1)), F.col("__dropped"), F.array(F.size(all_lines)))
        stretches = F.transform(F.sequence(F.lit(0), F.size("__dropped")), lambda i: F.slice(
            all_lines, F.get(ends, i) + 2, F.get(ends, i + 1) - F.get(ends, i) - 1))
        return F.array_join(F.flatten(stretches), "\n")

    rows = docs.select(F.col(id_col).alias("__id"), text.alias("__text"), *_text_key(text)).join(dropped, ["__k1", "__k2"], "left")
    cleaned = F.transform(F.array(_lines(F.col("__text"))), kept)[0]
    return rows.select(F.col("__id").alias(id_col), F.size(_lines(F.col("__text"))).cast("long").alias("n_lines"),
                       F.coalesce(F.size("__dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                       F.when(F.col("__dropped").isNull(), F.col("__text")).otherwise(cleaned).alias("kept"))
