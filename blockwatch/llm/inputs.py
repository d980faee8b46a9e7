"""Readers of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, for columns that an operator needs in between."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def columns_except(df: DataFrame, *replaced: str) -> list[str]:
    """The columns of ``df`` without those that an operator's results replace."""
    return [c for c in df.columns if c.lower() not in replaced]
