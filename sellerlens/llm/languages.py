"""Language of a text by bit-sliced Bloom filters of character four-grams.

All languages share one table. Each of its places holds one bit per language,
so looking up an n-gram returns every language that contains it at once. The
bits are added up over a text, the matches to expect by chance are taken off,
and the language with the most matches wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Different texts per language used for fitting; drawn by their hash, so the number varies a little.
TRAINING_DOCUMENTS = 400
PLACES = 1 << 20
LENGTH = 4
#: A language contains an n-gram if it uses it at least this often, and not much more rarely than another one does.
LEAST_RATE, LEAST_SHARE = 2e-5, 0.2
UNKNOWN = "und"
LANGUAGE = T.StructType().add("language", T.StringType()).add("score", T.DoubleType())


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, and a blank for all else."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()[0])
    return out


def _grams(text: str | None) -> np.ndarray:
    """Hashes of the four-grams of the letters of a text, with one blank between words."""
    if not text:
        return np.empty(0, np.uint64)
    a = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    a = np.concatenate(([32], a, [32])).astype(np.uint64)
    a = a[np.concatenate(([True], (a[1:] != 32) | (a[:-1] != 32)))]
    if len(a) < 3:
        return np.empty(0, np.uint64)
    a = np.concatenate((a, np.full(LENGTH - 1, 32, np.uint64)))
    h = np.zeros(len(a) - LENGTH + 1, np.uint64)
    for i in range(LENGTH):
        h = (h ^ a[i:i + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
    return h


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return grams & np.uint64(PLACES - 1), grams >> np.uint64(40) & np.uint64(PLACES - 1)


@dataclass(frozen=True)
class LanguageFilters:
    """``table[k]`` has the bits of languages 8k to 8k+7; ``chance`` is how often each filter matches anything."""

    languages: tuple[str, ...]
    table: np.ndarray
    chance: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        grams = _grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        one, two = _places(grams)
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        found = np.concatenate([np.bincount(plane[one] & plane[two], minlength=256) @ bits for plane in self.table])
        sure = (found[:len(self.languages)] / len(grams) - self.chance) / (1 - self.chance)
        best = int(sure.argmax())
        return self.languages[best], float(np.clip(sure[best], 0, 1))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn one filter per value of ``lang_col`` from about ``TRAINING_DOCUMENTS`` different texts of each, or all if there are fewer.

    Copies of a text count once, however many there are.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # One row per language.
    shares = known.groupBy("lang").agg((F.lit(float(TRAINING_DOCUMENTS)) / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 11) * F.lit(2.0 ** -53)
    rows = known.join(F.broadcast(shares), "lang").filter(drawn < F.col("share")).select("lang", "text").distinct()
    texts: dict[str, list[str]] = {}
    for r in rows.toLocalIterator():
        texts.setdefault(r.lang, []).append(r.text)
    languages = tuple(sorted(texts))
    counted = [np.unique(np.concatenate([_grams(t) for t in texts[x]]), return_counts=True) for x in languages]
    rates = [(g, n / max(1, n.sum())) for g, n in counted]
    every = np.unique(np.concatenate([g for g, _ in rates])) if rates else np.empty(0, np.uint64)
    most = np.zeros(len(every))
    for g, rate in rates:
        at = np.searchsorted(every, g)
        most[at] = np.maximum(most[at], rate)
    table = np.zeros((-(-len(languages) // 8), PLACES), np.uint8)
    chance = np.zeros(len(languages))
    for i, (g, rate) in enumerate(rates):
        one, two = _places(g[(rate >= LEAST_RATE) & (rate >= LEAST_SHARE * most[np.searchsorted(every, g)])])
        plane, bit = table[i // 8], np.uint8(1 << i % 8)
        plane[one] |= bit
        plane[two] |= bit
        chance[i] = ((plane & bit) > 0).mean() ** 2
    return LanguageFilters(languages, table, chance)


def language(filters: LanguageFilters, spark, text_col: str = "text") -> Column:
    """``(language, score)`` of a text column; ``und`` with score 0 for null and for texts without letters."""
    sent = spark.sparkContext.broadcast(filters)

    @F.pandas_udf(LANGUAGE)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.identify(t) for t in texts], columns=LANGUAGE.names)
    return identify(F.col(text_col))
