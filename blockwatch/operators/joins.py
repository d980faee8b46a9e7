"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast hint for a global aggregate, which has exactly one row."""
    return F.broadcast(df)


def growing(df: DataFrame) -> DataFrame:
    """Merge-join hint for a table that grows with the data.

    Spark judges a table by its compressed files, and a list of neighbours by
    the rows before they are spread over cells.  Both can look small enough to
    broadcast when their rows no longer fit the driver.
    """
    return df.hint("merge")
