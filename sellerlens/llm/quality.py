"""Text quality from counting rules and a hashed n-gram classifier.

The rules measure length, symbols and repetition. Texts that pass them are
judged by a logistic regression on hashed words and byte trigrams, fitted on
labelled texts, with its scores turned into probabilities on texts it was not
fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.samples import labelled_texts

#: Documents used for fitting, at most.
TRAINING_DOCUMENTS = 3_000
FEATURES = 1 << 16
#: Texts that are good with at least this probability are kept.
KEEP_FROM = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                        + [T.StructField("good", T.DoubleType())])


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _features(raw: bytes, words: np.ndarray) -> np.ndarray:
    """Feature of every word and of every byte trigram of a text; trigrams use the upper half."""
    b = np.frombuffer(raw, np.uint8).astype(np.uint32)
    grams = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(17)
    return np.concatenate((words & np.uint64(FEATURES // 2 - 1), grams + np.uint64(FEATURES // 2))).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, and the line that turns a mean weight into log odds of a good text."""

    weights: np.ndarray
    slope: float
    intercept: float

    def good(self, raw: bytes, words: np.ndarray) -> float:
        f = _features(raw, words)
        mean = self.weights[f].mean() if len(f) else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * mean + self.intercept, -50, 50))))


def repeated_words(words: np.ndarray) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    if len(words) < 3:
        return 0
    mix = np.uint64(0x9E3779B97F4A7C15)
    h = ((words[:-2] * mix ^ words[1:-1]) * mix ^ words[2:]) * mix
    _, which, times = np.unique(h, return_inverse=True, return_counts=True)
    starts = times[which] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i:len(words) - 2 + i] |= starts
    return int(inside.sum())


def measure(text: str | None, model: QualityModel) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    hashes = _word_hashes(words)
    lines = [x for x in raw.split(b"\n") if x.strip(BLANKS)] if b"\n" in raw else []
    chars = len(text or "") - len(raw) + len(raw.translate(None, BLANKS))
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(hashes), model.good(raw, hashes))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit the classifier on three quarters of a labelled sample and its probabilities on the rest.

    With labels of one kind only, or none, every text counts as good.
    """
    rows = labelled_texts(docs, labels, label_col, TRAINING_DOCUMENTS, id_col, text_col).collect()
    rows.sort(key=lambda r: xxhash.xxh3_64_intdigest(r.text))
    y = np.array([r.label for r in rows], float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 10.0)
    texts = [np.unique(_features(r.text.encode(), _word_hashes(r.text.encode().split())), return_counts=True) for r in rows]
    row = np.repeat(np.arange(len(rows)), [len(f) for f, _ in texts])
    feature = np.concatenate([f for f, _ in texts])
    value = np.concatenate([n / max(1, n.sum()) for _, n in texts])
    # Rare features are scaled up, so all can weigh alike.
    typical = np.sqrt(np.bincount(feature, value ** 2, FEATURES) / len(rows)) + 1e-4
    value = value / typical[feature]
    fitted = np.arange(len(rows)) % 4 != 3
    weight = np.where(fitted, np.where(y == 1, 0.5 / y[fitted].mean(), 0.5 / (1 - y[fitted].mean() or 1)), 0) / fitted.sum()
    w, speed = np.zeros(FEATURES), np.zeros(FEATURES)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[feature], len(rows)), -50, 50)))
        speed = 0.9 * speed - 0.02 * (np.bincount(feature, value * (weight * (p - y))[row], FEATURES) + 1e-4 * w)
        w += speed
    means = np.bincount(row, value * w[feature], len(rows))
    middle, spread = means[fitted].mean(), means[fitted].std() + 1e-9
    slope, intercept = _calibrate((means[~fitted] - middle) / spread, y[~fitted])
    return QualityModel(w / typical, slope / spread, intercept - slope * middle / spread)


def _calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Line from scores to log odds by Newton steps, held in place by a weak prior."""
    x = np.stack((scores, np.ones(len(scores))), axis=1)
    line, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        gradient = x.T @ (p - y) + line - prior
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        line = line - np.clip(step, -1, 1)
    return float(line[0]), float(line[1])


def text_quality(model: QualityModel, spark, text_col: str = "text") -> Column:
    """Measures of a text column, a struct of ``MEASURES``; null texts have no words.

    ``word_chars`` are the characters of words, ``n_symbols`` the characters
    of ``#*$%&|<>``, ``n_dup_lines`` the lines with words that equal an
    earlier line, ``n_repeat_words`` the words in repeated three-word windows
    and ``good`` the probability of a good text.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, sent.value) for t in texts], columns=MEASURES.names)
    return measures(F.col(text_col))


def judge_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with their measures, ``base_failed`` (too short or too repetitive) and ``kept``."""
    out = docs.withColumn("__m", text_quality(model, docs.sparkSession, text_col))
    m = {n: F.col(f"__m.{n}") for n in MEASURES.names}
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    return out.withColumns({**m, "base_failed": failed, "kept": ~failed & (m["good"] >= KEEP_FROM)}).drop("__m")
