"""The corpus operators applied to the tables under a folder.

Every job takes a session and the folder and reads ``documents``, ``labels``,
``benchmark``, ``pages`` or ``conversations`` from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm import (chat, common_lines, decontamination, languages, mixing, near_duplicates, quality, resampling, sharding,
                            token_files, toxicity, url_templates)
from sellerlens.session import work_dir
from sellerlens.sources.tables import read_table

#: Verdicts on parts of the web that need no judgement.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
TOXIC_FROM = 0.3


def _fold(folds: int):
    """Fold of a document, decided by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document from a model that has not seen the labels of the held-out quarter."""
    docs, held_out = read_table(spark, root, "documents"), _fold(4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus, sources weighted 5, 2, 1 in turn."""
    plan = mixing.plan_mix(read_table(spark, root, "documents"))
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    extra = {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)}
    placed = sharding.plan_shards(read_table(spark, root, "documents"), extra=extra)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document from filters that have not seen the held-out fifth."""
    docs, held_out = read_table(spark, root, "documents"), _fold(5) == 0
    filters = languages.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.language(filters, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read each document's place, length and checksum back from them."""
    folder = f"{work_dir(spark)}/token_files/{uuid.uuid4().hex}"
    files = token_files.write_token_files(read_table(spark, root, "documents"), folder, token_files.vocabulary())
    return token_files.read_token_files(spark, folder, files)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items they come from."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every web page."""
    return url_templates.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what their formatted text says when read back."""
    return chat.read_back(chat.format_turns(turns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counting measures of every document and whether it is worth keeping."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality(docs, read_table(spark, root, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).drop("text")


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document stand in ten documents or more, and a digest of the text without them."""
    cleaned = common_lines.drop_common_lines(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn likelier the more their words resemble those of the benchmark."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
