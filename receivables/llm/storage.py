"""Folders for tables and files that an operator writes and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from receivables.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own, not made yet, below the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet in the shared folder and read back, so that
    later steps neither repeat their making nor depend on an executor that held them."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
