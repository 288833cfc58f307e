"""Documents drawn so that the sample resembles a target text collection.

Word runs are counted in hashed buckets over the whole corpus and the whole
target. A bucket's gain says how much commoner it is in the target, a
document's weight is the mean gain of its word runs, and Gumbel noise on top
turns "the highest scores" into a random draw in proportion to the weights.

The draw needs every document's exact rank. Ranks come from parallel sorting
by regular sampling: every task sorts its own rows into a run, rows at regular
distances in the runs give the splitters, the pieces between splitters are
exchanged and merged, and the sizes of the earlier pieces give each piece its
first rank. The driver sees only bucket counts and splitters, whose numbers
are parameters.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.session import work_dir

#: Regular samples for each piece that the sorted rows are cut into.
SAMPLES = 16
#: Remembered word runs of a task.
REMEMBERED = 1_000_000
#: Everything but digits, letters and characters beyond ASCII parts words.
BETWEEN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


class _Buckets(dict):
    """Bucket of a word run, worked out when it is first seen."""

    def __init__(self, buckets: int, longest: int):
        super().__init__()
        self.buckets, self.longest = buckets, longest

    def __missing__(self, run: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[run] = bucket = zlib.crc32(run) % self.buckets
        return bucket

    def of(self, text: bytes | None) -> tuple[int, list[int]]:
        """Number of words of a text, and the bucket of every run of one to ``longest`` words."""
        words = (text or b"").lower().translate(BETWEEN).split()
        found = [self[w] for w in words]
        for n in range(2, self.longest + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), found


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = _Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch[0]:
                total += np.bincount(of.of(text.as_py())[1], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full, "n": total[full]})

    out = np.zeros(buckets, np.int64)
    parts = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _scored(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int, min_words: int, seed: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Buckets(len(gains), longest)
        for batch in batches:
            rows = []
            for key, text in zip(batch[1].to_pylist(), batch[2]):
                n_words, found = of.of(text.as_py())
                weight = int(gains[found].sum()) // len(found) if found else 0
                h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
                rows.append((len(found), weight, weight + noise, n_words < min_words))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch[0], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.bool_(),)))],
                                             ["id", "n_features", "weight", "score", "short"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    return columns.mapInArrow(score, f"id {kind}, n_features long, weight long, score long, short boolean")


def with_ranks(rows: DataFrame, percent: int) -> DataFrame:
    """Replace ``short`` by ``rank``: 1, 2, 3, ... for the highest ``percent`` of the scores of rows that aren't short.

    Equal scores are ranked by ``id``, a null id last.
    """
    spark = rows.sparkSession
    work_dir(spark)
    order = [F.col("short"), F.col("score").desc(), F.col("id").asc_nulls_last()]
    runs = rows.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, n_long = runs.agg(F.count(F.lit(1)), F.count_if(~F.col("short"))).first()
    drawn = n_long * percent // 100

    key = lambda short, score, id_, place: (short, -score, id_ is None, id_, place)
    step = max(1, n // (pieces * SAMPLES))
    # Each run starts counting somewhere else, so runs shorter than a step are sampled too.
    regular = F.pmod(F.col("place") + F.xxhash64(F.shiftrightunsigned("place", 33)), F.lit(step)) == 0
    samples = sorted(key(*r) for r in runs.filter(regular).select("short", "score", "id", "place").collect())
    splitters = samples[SAMPLES::SAMPLES]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("short", "score", "id", "place")))
            yield batch.append_column("piece", pa.array([bisect_right(splitters, key(*k)) for k in keys], pa.int32()))

    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_features long, weight long, score long"
    cut_runs = runs.mapInArrow(cut, f"{columns}, short boolean, place long, piece int")
    first, at = {}, 0
    for piece, size in sorted(map(tuple, cut_runs.groupBy("piece").count().collect())):
        first[piece], at = at, at + size

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rank = None, 0
        for batch in batches:
            ranks = []
            for piece in batch["piece"].to_pylist():
                now, rank = piece, (rank if piece == now else first[piece]) + 1
                ranks.append(rank if rank <= drawn else None)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "n_features", "weight", "score")), pa.array(ranks, pa.int64())],
                                             ["id", "n_features", "weight", "score", "rank"])

    merged = cut_runs.repartitionById(len(splitters) + 1, "piece").sortWithinPartitions("piece", *order, "place")
    return merged.mapInArrow(number, f"{columns}, rank long")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, likelier the more they resemble ``target``.

    Returns one row per input row: the id, ``n_features`` (its runs of one to
    ``longest`` words), ``weight``, ``score`` and ``rank`` (null if not
    drawn). Null and empty texts have no features and weight 0. Rows that
    repeat an id get the same noise and ranks of their own; a null id draws as
    an empty one. Other columns are ignored; an empty table gives an empty
    result, and an empty target weighs rare buckets higher.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest))
    return with_ranks(_scored(docs, gains, id_col, text_col, longest, min_words, seed), percent).withColumnRenamed("id", id_col)
