"""The domestic-violence exclusion list as exported (CSV), and its coverage date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.functions.text import strip_ws
from blockwatch.sources.tables import normalize_columns, require

NULL_TOKENS = ("", "N/A", "NA", "NULL", "None", "#N/A", "nan", "NaN", "n/a", "null")


def load_blocklist(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Rows of the list CSV as text, missing-value tokens as null, ``source_date_end`` as a date.

    The header may start with a byte-order mark; names are normalized to snake_case.
    """
    raw = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    df = normalize_columns(raw)
    for c in df.columns:
        df = df.withColumn(c, F.when(~strip_ws(F.col(c)).isin(*null_tokens), F.col(c)))
    if "source_date_end" in df.columns:
        df = df.withColumn("source_date_end", F.try_to_date(strip_ws(F.col("source_date_end")), "yyyy-MM-dd"))
    return require(df, ("case_number",), path)


def listed_numbers(blocklist: DataFrame) -> DataFrame:
    """Distinct non-empty case numbers, trimmed and uppercased (per district when the list has one)."""
    keys = ["district"] if "district" in blocklist.columns else []
    e = F.upper(strip_ws(F.col("case_number")))
    return blocklist.select(*keys, e.alias("case_number")).where(F.col("case_number") != "").distinct()


def coverage_end(blocklist: DataFrame) -> DataFrame:
    """One row: the latest ``source_date_end`` and the number of list rows."""
    return blocklist.agg(F.max("source_date_end").alias("source_date_end"), F.count(F.lit(1)).alias("n_rows"))
