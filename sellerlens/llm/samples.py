"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of about ``most`` labelled documents, or of all if there are fewer.

    The hash of the id decides which, so the same tables give the same sample.
    The chosen labels are few enough to be sent to every task, which spares a
    shuffle of the texts. Rows with a null text or label are left out.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label).cast("int").alias("label")).distinct()
    share = min(1.0, most / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("__id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).filter(F.col("text").isNotNull())
    return rows.join(F.broadcast(chosen), "__id").select("text", "label")
