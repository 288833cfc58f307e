"""Toxic text found by compression against two Zstandard dictionaries.

One dictionary is trained on ordinary text, the other holds the same words plus
the phrases that set toxic texts apart. A text is read in windows of several
words. The bytes that the second dictionary saves over the first in the best
window give the score, by a table made from labelled texts that trained neither
dictionary.

Labels are per document while toxicity sits in a few words, so a dictionary of
whole toxic documents would mostly hold ordinary text. The phrases are therefore
words and beginnings of words that stand in clearly more distinct contexts in
toxic texts: languages that build new words from a stem repeat the stem, not the
word. Counting contexts keeps copies of one document from adding up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.samples import labelled_texts

#: Documents used for fitting, at most; two thirds train the dictionaries, the others make the table of scores.
TRAINING_DOCUMENTS = 12_000
#: Lengths of the word beginnings that are counted.
BEGINNINGS = (4, 10)
#: A phrase is more than twice as frequent in toxic text, by a likelihood ratio test at so many standard
#: errors. The number of phrases tried calls for a strict test.
RATIO, ERRORS = 2.0, 6.0
#: Ordinary words in each dictionary: the commonest, and so many for each time that ordinary words are taken for toxic ones.
COMMON_WORDS, MISTAKEN_WORDS, CORRECTIONS = 1_500, 2_000, 2
#: Words in a window; words that save fewer bytes than this count as saving none.
WINDOW, LEAST_SAVED = 32, 4
#: Windows that save more bytes than this score alike.
MOST_SAVED = 40
#: Labelled texts that the overall share of toxic ones weighs against those of each number of bytes.
PRIOR_TEXTS = 5
#: Zstandard leaves tiny inputs raw and finds no match near their end, so each word stands between two
#: marks that both dictionaries contain.
MARK = b"\n0123456789ABCDEF\n"
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries, and the score for 0, 1, 2, ... bytes saved in the best window."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstandard.ZstdCompressionDict(content + MARK, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=params)


class _Savings(dict):
    """Bytes that the toxic dictionary saves on a word, worked out when the word is first seen."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self.plain, self.other = _compressor(ordinary), _compressor(toxic)

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        between = MARK + b" " + word + b" " + MARK
        saved = len(self.plain.compress(between)) - len(self.other.compress(between))
        self[word] = saved = saved if saved >= LEAST_SAVED else 0
        return saved


@lru_cache(maxsize=4)
def _savings(ordinary: bytes, toxic: bytes) -> _Savings:
    return _Savings(ordinary, toxic)


def _best_window(text: str | None, savings: _Savings) -> int:
    """Most bytes saved in any ``WINDOW`` words in a row; 0 for texts without words."""
    saved = np.array([0] + [savings[w] for w in WORD.findall((text or "").lower().encode())]).cumsum()
    width = min(WINDOW, len(saved) - 1)
    return min(int((saved[width:] - saved[:len(saved) - width]).max()), MOST_SAVED)


def _saved(ordinary: bytes, toxic: bytes, col: str) -> Column:
    @F.pandas_udf(T.IntegerType())
    def saved(texts: pd.Series) -> pd.Series:
        savings = _savings(ordinary, toxic)
        return texts.map(lambda text: _best_window(text, savings)).astype("int32")
    return saved(F.col(col))


def _contexts(sample: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: distinct pairs of neighbours of each word in toxic and ordinary texts."""
    tokens = F.split(F.lower("text"), r"[^a-z0-9\x{80}-\x{10FFFF}]+")
    around = F.transform(F.array(tokens), lambda t: F.transform(t, lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get(t, i - 1), F.lit(0), F.get(t, i + 1)).alias("context"))))[0]
    seen = sample.select("label", F.explode(around).alias("w")).select("label", "w.*").filter("word != ''").distinct()
    return seen.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary"))


def _phrases(counts: DataFrame) -> list[str]:
    """Words (ending in a space) and beginnings of words that set toxic texts apart, the most telling last."""
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    t, o = (float(x or 0) + 1 for x in totals)
    lengths = F.sequence(F.lit(BEGINNINGS[0]), F.least(F.length("word"), F.lit(BEGINNINGS[1])))
    starts = F.when(F.length("word") >= BEGINNINGS[0], F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n)))
    pieces = F.concat(F.array(F.concat("word", F.lit(" "))), F.coalesce(starts, F.array().cast("array<string>")))
    summed = counts.select(F.explode(pieces).alias("piece"), "toxic", "ordinary").groupBy("piece").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    seen, share = F.col("toxic") + F.col("ordinary"), RATIO * t / (RATIO * t + o)

    def surprise(count, expected):
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    evidence = surprise("toxic", seen * share) + surprise("ordinary", seen * (1 - share))
    found = (summed.filter(F.col("toxic") > seen * share).withColumn("evidence", evidence)
             .filter(F.col("evidence") > ERRORS ** 2 / 2).orderBy("evidence", "piece").collect())
    # A beginning that one longer phrase continues nearly always says nothing of its own.
    return [r.piece for r in found if not any(
        q.piece != r.piece and q.piece.startswith(r.piece) and q.toxic >= 0.8 * r.toxic for q in found)]


def _dictionaries(counts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary.

    Ordinary words that share a part with a phrase would save bytes too. Such words join both dictionaries,
    but for those that contain a whole phrase, which would hide it.
    """
    phrases = _phrases(counts)
    telling = F.lit(False)
    for phrase in phrases:
        telling = telling | F.concat("word", F.lit(" ")).contains(phrase)
    usual = counts.filter(~telling & (F.col("ordinary") > 0)).orderBy(F.col("ordinary").desc(), "word")
    words = [r.word for r in usual.limit(COMMON_WORDS).collect()]
    for correction in range(CORRECTIONS + 1):
        ordinary = " ".join(["", *words, ""]).encode()
        toxic = ordinary + "".join(" " + p for p in phrases).encode() + b" "
        if phrases and correction < CORRECTIONS:
            mistaken = usual.filter(_saved(ordinary, toxic, "word") > 0).limit(MISTAKEN_WORDS).collect()
            words = [r.word for r in reversed(mistaken)] + words
    return ordinary, toxic


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn both dictionaries and the scores from labelled documents.

    Null texts and labels are left out, and further columns are ignored. A text's copies are all on one side of
    the split. Without labelled texts every document scores 0.
    """
    sample = labelled_texts(docs, labels, label_col, TRAINING_DOCUMENTS, id_col, text_col)
    apart = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    ordinary, toxic = _dictionaries(_contexts(sample.filter(~apart)).checkpoint())
    table = np.zeros((MOST_SAVED + 1, 2))
    for r in sample.filter(apart).select("label", _saved(ordinary, toxic, "text").alias("saved")).groupBy("saved", "label").count().collect():
        table[r.saved, r.label] += r["count"]
    share = table[:, 1].sum() / max(1.0, table.sum())
    scores = (table[:, 1] + PRIOR_TEXTS * share) / (table.sum(axis=1) + PRIOR_TEXTS)
    return ToxicityModel(ordinary, toxic, tuple(float(x) for x in np.maximum.accumulate(scores)))


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Score from 0 to 1 of a text column, higher for likelier toxic; null and empty texts save no bytes."""
    return F.get(F.array(*map(F.lit, model.scores)), _saved(model.ordinary, model.toxic, text_col))
