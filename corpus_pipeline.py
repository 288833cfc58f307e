"""From raw documents to shuffled training shards.

Each stage takes a session, the documents that the stage before left, and the
folder of the other tables. Its result is written and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sellerlens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from sellerlens.llm.jobs import TOXIC_FROM
from sellerlens.session import work_dir
from sellerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 80% of their passages."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source meets its share."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in shuffled order with their shard and slot."""
    return sharding.shard_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("decontamination", drop_leaks), ("mixing", mix), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written under the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
