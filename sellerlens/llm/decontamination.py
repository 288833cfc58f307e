"""Benchmark passages in training text.

A benchmark item is the set of its ten-word windows. Their hashes go to every
task as one set, and the words of every document are scanned against it. A
stretch of ten words always covers one whole block of five words counted from
the start of the document, so a first look at these blocks alone finds every
document that can hold a window; only those are scanned word by word. Hits are
verified by comparing the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 10
#: So many window hashes are sent to the tasks at once; a larger benchmark is scanned for in several passes.
SET_SIZE = 500_000
PLACES = "array<struct<start:int,length:int,hash:bigint,phrase:string>>"


def words(text: str) -> Column:
    """Lower-cased words of a text column; an empty array for null."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    return F.filter(F.split(plain, BETWEEN_WORDS), lambda w: w != "")


def _run(tokens: Column, start: Column, length: int) -> list[Column]:
    """The words from ``start`` on, one by one: ``slice`` would copy the whole text each time."""
    return [F.get(tokens, (start + k).cast("int")) for k in range(length)]


def _windows(tokens: Column, length: int, step: int = 1) -> Column:
    """Hashes of the runs of ``length`` words that start at every ``step``-th word."""
    last = F.floor((F.size(tokens) - length) / step)
    starts = F.when(last >= 0, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array().cast("array<long>"))
    return F.transform(starts, lambda i: F.xxhash64(*_run(tokens, i * step, length)))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, length, hash, phrase``: the distinct windows of every item; one for an item of fewer words."""
    items = benchmark.select(F.col(id_col).alias("item_id"), words(text_col).alias("tokens")).filter(F.size("tokens") > 0)
    items = items.withColumn("length", F.least(F.lit(WINDOW), F.size("tokens")))
    starts = F.sequence(F.lit(1), F.size("tokens") - F.col("length") + 1)
    phrases = F.transform(starts, lambda i: F.slice("tokens", i, F.col("length")))
    # The hash of an array of words equals that of the same words given one by one.
    return (items.select("item_id", "length", F.explode(phrases).alias("phrase"))
            .select("item_id", "length", F.xxhash64("phrase").alias("hash"), F.array_join("phrase", " ").alias("phrase")).distinct())


def _places(tokens: Column, length: int, hashes: list[int], blocks: list[int]) -> Column:
    """``(start, length, hash, phrase)`` of the runs of words whose hash is in the set."""
    block = (length + 1) // 2
    suspect = F.exists(_windows(tokens, block, block), lambda h: h.isin(blocks))
    runs = F.transform(_windows(tokens, length), lambda h, i: F.when(h.isin(hashes), F.struct(i.alias("start"), h.alias("hash"))))
    found = F.transform(F.filter(runs, lambda r: r.isNotNull()), lambda r: F.struct(
        r["start"].alias("start"), F.lit(length).alias("length"), r["hash"].alias("hash"),
        F.concat_ws(" ", *_run(tokens, r["start"], length)).alias("phrase")))
    return F.when(suspect, found).otherwise(F.array().cast(PLACES))


def scanner(benchmark: DataFrame, text_col: str = "text") -> Column:
    """A column ``(n_words, hits)`` for documents: word count, and the places of benchmark windows.

    The words are bound to a lambda variable, so a text is split once however
    often the scan refers to its words.
    """
    windows = benchmark_windows(benchmark).select("length", "hash", "phrase").distinct()
    passes = []
    for length, n in sorted(map(tuple, windows.groupBy("length").count().collect())):
        parts = -(-n // SET_SIZE)
        for part in range(parts):
            chunk = windows.filter((F.col("length") == length) & (F.pmod("hash", F.lit(parts)) == part))
            block = _windows(F.split("phrase", " "), (length + 1) // 2)
            hashes = [r.hash for r in chunk.select("hash").distinct().collect()]
            blocks = [r.h for r in chunk.select(F.explode(block).alias("h")).distinct().collect()]
            passes.append((length, hashes, blocks))

    def scan(tokens):
        hits = F.concat(*[_places(tokens, *p) for p in passes]) if passes else F.array().cast(PLACES)
        return F.struct(F.size(tokens).cast("long").alias("n_words"), hits.alias("hits"))

    return F.transform(F.array(words(text_col)), scan)[0]


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``items`` (ids of the items with
    occurring windows as sorted strings) and ``contaminated``. Null texts have
    no words. Items without words match nothing; items without an id count
    as hits but are not listed. Other columns are ignored; an empty table on
    either side is fine.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), scanner(benchmark, text_col).alias("scan"))
    places = rows.select("id", "row", "scan.n_words", F.explode_outer("scan.hits").alias("hit")).select("id", "row", "n_words", "hit.*")
    items = benchmark_windows(benchmark).groupBy("hash", "phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    matched = places.join(items, ["hash", "phrase"], "left")
    order = Window.partitionBy("row").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    covered = F.coalesce(F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), end - F.greatest(F.col("start"), covered))
    return (matched.withColumn("fresh", F.when(F.col("items").isNotNull(), fresh))
            .groupBy("row").agg(F.first("id").alias(id_col), F.first("n_words").alias("n_words"),
                                F.coalesce(F.sum("fresh"), F.lit(0)).cast("long").alias("n_hit"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .drop("row").withColumn("contaminated", F.col("n_hit") > 0))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", most: float = 0.0) -> DataFrame:
    """The rows of ``docs`` with at most the share ``most`` of their words in benchmark windows.

    All columns are kept, and rows stay where they are: nothing is shuffled.
    Texts that are null or without words are clean.
    """
    def cover(s, h):
        end = F.greatest(s["end"], h["start"] + h["length"])
        return F.struct(end.alias("end"), (s["hit"] + end - F.greatest(s["end"], h["start"])).alias("hit"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    clean = F.transform(F.array(scanner(benchmark, text_col)), lambda scan: F.aggregate(
        F.array_sort(scan["hits"]), start, cover, lambda s: s["hit"]) <= F.lit(float(most)) * scan["n_words"])[0]
    return docs.filter(clean)
