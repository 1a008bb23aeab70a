"""Shared steps of the text operators: reading tables, cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.session import checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the saved rows, so a lost executor costs no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
