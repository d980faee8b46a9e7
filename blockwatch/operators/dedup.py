"""Keeping the first export row per record in load order.

Exports arrive as yearly files followed by monthly files; when a record appears
in both, the yearly row wins.  Load order is (folder rank, file name, row
number).  Deduplication is an aggregate, not a window: ``min`` over a struct that
leads with the load order keeps the first row and is combined map-side, so a
record key held by millions of rows (null IDs collapse into one record per
district) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLS = ("_folder_rank", "source_file", "source_row")


def folder_rank(source_file: Column) -> Column:
    """0 for the yearly folder, 1 for monthly, 2 for anything else."""
    return (
        F.when(source_file.startswith("yearly/"), F.lit(0))
        .when(source_file.startswith("monthly/"), F.lit(1))
        .otherwise(F.lit(2))
    )


def with_load_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_folder_rank", folder_rank(F.col("source_file")))


def first_by_load_order(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the earliest in load order.  Null keys form one group.

    ``columns`` limits what is carried through the shuffle; the load-order
    columns are always kept.
    """
    df = with_load_order(df)
    keep = [c for c in (columns if columns is not None else df.columns) if c not in keys and c not in ORDER_COLS]
    packed = F.struct(*[F.col(c) for c in ORDER_COLS], *[F.col(c) for c in keep])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*")
