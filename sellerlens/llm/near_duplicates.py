"""Near-duplicate groups of texts with b-bit MinHash.

A text is the set of its distinct five-word shingles. Texts with equal sets
collapse to one class first, so a text copied a million times costs one row.
Each class gets 256 minima; bands of several minima propose candidates, the
retained low bits of the minima estimate their similarity, and the full
shingle sets of the survivors decide. The length of the bands and the lowest
estimate that survives follow from the similarity asked for.

Classes that share a band are not paired with each other wholesale. In every
round a class is compared with one leader, that of most of its bands, and the
groups that this finds are merged. That settles nearly all of a large family
in a round or two. Classes whose bands still hold several groups then get
longer signatures of single bits, precise enough that hardly any pair but the
linked ones passes the estimate across groups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.graph import linked_components
from sellerlens.session import brief_shuffles, work_dir

WIDTH = 5
MINIMA, KEPT_BITS = 256, 2
#: Minima of the longer signatures, of which one bit each is kept.
FINE_MINIMA = 2048
#: Leaders go on linking classes while they link more than one in so many.
FEW = 50
#: Chance that two texts just similar enough share no band.
MISSED = 1e-4



def _permutations(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks and odd factors of ``n`` random permutations of 32-bit numbers."""
    random = np.random.default_rng(seed)
    return random.integers(0, 2**32, n, dtype=np.uint32), random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


_SHORT, _FINE = _permutations(MINIMA, 20240229), _permutations(FINE_MINIMA, 7)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; no words give an empty array.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WIDTH + 1
    out = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        out = (out ^ h[i:i + n]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def minima(hashes: np.ndarray, permutations: tuple[np.ndarray, np.ndarray] = _SHORT) -> np.ndarray:
    """The smallest value of each random permutation of the hashes."""
    masks, factors = permutations
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(masks), 2**32 - 1, np.uint32)
    step = 131_072 // len(masks)
    for i in range(0, len(low), step):
        np.minimum(out, ((low[i:i + step, None] ^ masks) * factors).min(axis=0), out=out)
    return out


def band_rows(percent: int) -> int:
    """Most minima a band can have if pairs of this similarity are to share one: 8 at 85%, 6 at 80%."""
    return next((r for r in range(MINIMA, 1, -1) if (1 - (percent / 100) ** r) ** (MINIMA // r) <= MISSED), 1)


def estimate_floor(percent: int, n: int = MINIMA, bits: int = KEPT_BITS, errors: float = 5) -> float:
    """Similarity some standard errors of the estimate below ``percent``; candidates estimated lower are not compared in full."""
    chance = 0.5 ** bits
    match = chance + (1 - chance) * percent / 100
    return percent / 100 - errors * (match * (1 - match) / n) ** 0.5 / (1 - chance)


FEATURES = (T.StructType().add("n_shingles", T.LongType()).add("set_key", T.BinaryType())
            .add("bits", T.ArrayType(T.LongType())).add("bands", T.ArrayType(T.LongType())))


def _features(width: int):
    @F.pandas_udf(FEATURES)
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingles(text)
            if not len(s):
                rows.append((0, None, None, None))
                continue
            m = minima(s)
            planes = [np.packbits((m >> np.uint32(b) & np.uint32(1)).astype(np.uint8)).view(np.int64) for b in range(KEPT_BITS)]
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63
                     for i, band in enumerate(m[:MINIMA // width * width].reshape(-1, width))]
            rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), np.concatenate(planes), bands))
        return pd.DataFrame(rows, columns=FEATURES.names)
    return features


def estimated_similarity(a: str, b: str):
    """Similarity from two columns of packed low bits, corrected for chance matches.

    Minima of different shingles still agree in all kept bits with chance c,
    so the observed share of matches is c + (1 - c) * similarity.
    """
    longs = MINIMA // 64
    differ = F.lit(0)
    for i in range(longs):
        x = F.lit(0).cast("long")
        for plane in range(KEPT_BITS):
            k = plane * longs + i
            x = x.bitwiseOR(F.col(a)[k].bitwiseXOR(F.col(b)[k]))
        differ = differ + F.bit_count(x)
    chance = 0.5 ** KEPT_BITS
    return ((1 - differ / MINIMA) - chance) / (1 - chance)


FINE = [f"b{i}" for i in range(FINE_MINIMA // 64)]


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in FINE]))
def _fine_bits(texts: pd.Series) -> pd.DataFrame:
    """One bit of each minimum of the longer signature, in columns of 64 bits."""
    # A middle bit: the low ones hardly depend on the permutation.
    rows = [np.packbits((minima(shingles(text), _FINE) >> np.uint32(9) & np.uint32(1)).astype(np.uint8)).view(np.int64) for text in texts]
    return pd.DataFrame(np.array(rows).reshape(-1, len(FINE)), columns=FINE)


@lru_cache(maxsize=256)
def _recent_shingles(text: str) -> np.ndarray:
    return shingles(text)


def _linked(percent: int):
    @F.pandas_udf(T.BooleanType())
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            s, t = _recent_shingles(x), _recent_shingles(y)
            common = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * common >= percent * (len(s) + len(t) - common))
        return pd.Series(out, dtype="bool")
    return linked


def _open_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, group, band, lead`` of the classes in bands that hold several groups; ``lead`` is the band's smallest group and id."""
    placed = members.join(groups, "id")
    lead = placed.groupBy("band").agg(F.min(F.struct("group", "id")).alias("lead"), F.max("group").alias("last")) \
                 .filter(F.col("lead.group") < F.col("last")).drop("last")
    return placed.join(lead, "band")


def _leaders(open_: DataFrame, bits: DataFrame, floor: float, turn: int) -> DataFrame:
    """One pair ``(a, b)`` per class, and their groups: with the leader that most of its bands have, ties going to another one each turn."""
    met = open_.filter(F.col("group") != F.col("lead.group")).groupBy("id", "group", "lead").agg(F.count(F.lit(1)).alias("bands"))
    best = (met.groupBy(F.col("id").alias("a"), "group").agg(F.max_by("lead", F.struct("bands", F.xxhash64("lead.id", F.lit(turn)))).alias("lead"))
            .select("a", "group", F.col("lead.id").alias("b"), F.col("lead.group").alias("other")))
    return (best.join(bits.select(F.col("id").alias("a"), F.col("bits").alias("bits_a")), "a")
            .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("bits_b")), "b")
            .filter(estimated_similarity("bits_a", "bits_b") >= floor).select("a", "b", "group", "other"))


def _across(open_: DataFrame, texts: DataFrame, floor: float) -> DataFrame:
    """Pairs ``(a, b)`` of classes that share a band but no group, and their groups, with an estimated similarity of ``floor`` or more."""
    waiting = open_.select("id").distinct()
    fine = texts.join(waiting, "id", "left_semi").select("id", _fine_bits("text").alias("f")).select("id", "f.*").checkpoint()
    one = open_.select("id", "group", "band").join(fine, "id")
    two = one.toDF("other_id", "other", "band", *[f"o{c}" for c in FINE])
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"o{c}"))) for c in FINE), F.lit(0))
    # Two bits of different shingles still agree half of the time. The estimate is part of
    # the join, so only pairs that pass it leave the band.
    return (one.join(two, "band").filter((F.col("group") < F.col("other")) & (1 - 2 * differ / FINE_MINIMA >= floor))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b"), "group", "other").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 85) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``
    (true for that smallest id). Texts without words, null ones included, are
    linked with nothing and kept. Rows that repeat an id share its fate. Ids
    must be sortable; a null id forms its own row and is never linked. Other
    columns are ignored; an empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        features = rows.withColumn("f", _features(band_rows(percent))("text")).select("id", "f.*").checkpoint()
        named = features.filter(F.col("set_key").isNotNull() & F.col("id").isNotNull())
        classes = named.groupBy("set_key").agg(F.min("id").alias("id"))
        leaders = named.join(classes, ["set_key", "id"], "left_semi").select("id", "bits", "bands")

        banded = leaders.select("id", F.explode("bands").alias("band"))
        shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
                       .filter(F.col("first") < F.col("last")).select("band")
        members = banded.join(shared, "band", "left_semi").distinct().checkpoint()
        ids = members.select("id").distinct().checkpoint()
        bits = leaders.join(ids, "id", "left_semi").select("id", "bits").checkpoint()
        texts = rows.join(ids, "id", "left_semi").dropDuplicates(["id"]).checkpoint()

        groups = ids.withColumn("group", F.col("id"))
        linked, turn, last = _linked(percent), 0, False
        while True:
            open_ = _open_bands(members, groups).checkpoint()
            pairs = (_across(open_, texts, estimate_floor(percent, FINE_MINIMA, 1, 4)) if last
                     else _leaders(open_, bits, estimate_floor(percent), turn))
            found = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                     .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                     .filter(linked("text_a", "text_b")).select(F.col("group").alias("a"), F.col("other").alias("b")).checkpoint())
            n = found.count()
            if n:
                merged = linked_components(found).withColumnRenamed("node", "group")
                groups = groups.join(merged, "group", "left").select("id", F.coalesce("group_id", "group").alias("group")).checkpoint()
            if last:
                break
            # Once leaders link only a few of the waiting classes, the rest is compared across groups.
            last = n * FEW <= open_.select("id").distinct().count()
            turn += 1

    merged = classes.join(groups, "id", "left").select("set_key", F.coalesce("group", "id").alias("group"))
    return (features.select("id", "n_shingles", "set_key").join(merged, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, that with the smallest id, all columns kept.

    Rows that repeat an id count as copies of one another: one of them stays.
    Rows without an id are grouped like all others, those with equal texts as
    copies, and give way to a row that has one.
    """
    key = F.col(id_col)
    if not docs.filter(key.isNull()).isEmpty():
        key = F.struct(key.isNull().alias("none"), key.alias("id"), F.when(key.isNull(), F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("text"))
    keyed = docs.withColumn("__key", key)
    removed = near_duplicate_groups(keyed, "__key", text_col, percent).filter(~F.col("kept")).select("__key").distinct()
    left = keyed.join(removed, "__key", "left_anti")
    # Only rows with a repeated id are brought together.
    repeated = keyed.groupBy("__key").count().filter("count > 1").select("__key").checkpoint()
    if repeated.isEmpty():
        return left.drop("__key")
    once = left.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    return left.join(repeated, "__key", "left_anti").unionByName(once).drop("__key")
