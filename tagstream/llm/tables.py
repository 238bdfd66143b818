"""Reading the corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.session import run_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def numbered_columns(docs: DataFrame) -> list[str]:
    """Names for all columns but ``text`` that no added column can clash with."""
    return [name if name == "text" else f"column {i}" for i, name in enumerate(docs.columns)]


def pass_small_batches(spark: SparkSession) -> None:
    """Pass whole texts to Python workers at most 1,000 at a time.

    Executors and workers keep memory for the largest batch they have had, long
    after the query has ended. Smaller batches take no more time.
    """
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= 1000:
        spark.conf.set(_BATCH_ROWS, "1000")


class Workspace:
    """A fresh folder of intermediate tables for one run, shared by all executors.

    Writing a table cuts its lineage: an executor lost later costs only the
    tasks after the written table.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = run_dir(spark, name)
        self._count = 0

    def folder(self, name: str) -> str:
        self._count += 1
        return f"{self.path}/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        folder = self.folder(name)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)
