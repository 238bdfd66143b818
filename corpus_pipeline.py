"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.llm.language_id import in_known_language
from tagstream.llm.mixing import mixed_documents
from tagstream.llm.near_dedup import without_near_duplicates
from tagstream.llm.packing import pack_documents
from tagstream.llm.tables import Workspace, documents, pass_small_batches
from tagstream.llm.toxicity import not_toxic


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    pass_small_batches(spark)
    return in_known_language(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    pass_small_batches(spark)
    return not_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    pass_small_batches(spark)
    return without_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    pass_small_batches(spark)
    return pack_documents(docs)


STAGES = [("language_id", language_id), ("toxicity", toxicity), ("near_dedup", near_dedup), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    work = Workspace(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name)
    return docs
