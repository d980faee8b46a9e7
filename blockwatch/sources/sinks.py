"""Writers for job outputs.

Every sink writes a fixed column list and fails when a column is missing.
Partitioned tables use dynamic partition overwrite, so a rerun replaces only
the partitions it rewrites.  A table that must never be half written or lost is
replaced as a whole, and what it held before stays beside it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.sources.tables import require


def write_table(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Writes ``columns`` of ``df`` in that order; CSV gets a header row."""
    require(df, columns, path)
    w = df.select(*columns).write.mode(mode)
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Overwrites only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list[str], fmt: str = "parquet") -> None:
    """Makes the partitions ``values`` hold what ``df`` has for them, nothing included; leaves all others as they are."""
    df = df.where(F.col(partition_col).isin(values))
    write_partitioned(df, path, partition_col, fmt)
    filled = {r[0] for r in df.select(partition_col).distinct().collect()}
    hadoop = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    for value in values:
        folder = f"{path}/{partition_col}={quote(value)}"
        if value not in filled and hadoop(folder).getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).exists(hadoop(folder)):
            df.drop(partition_col).limit(0).write.mode("overwrite").format(fmt).save(folder)


def replace_table(df: DataFrame, path: str, check: Callable[[DataFrame], None] = lambda written: None) -> str | None:
    """Puts ``df`` in the place of the Parquet table at ``path``, which it may have been read from.

    The new table is written aside and given to ``check`` as written.  If that
    raises, the old table stays as it is.  Otherwise the old one is renamed and
    the new one takes its name; returns the old one's new name, or None if
    there was no table.  Nothing is deleted.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex
    path = path.rstrip("/")
    aside, before = f"{path}.new-{mark}", f"{path}.before-{mark}"
    df.write.parquet(aside)
    check(spark.read.schema(df.schema).parquet(aside))
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    had = fs.exists(hadoop(path))
    if had and not fs.rename(hadoop(path), hadoop(before)):
        raise OSError(f"{path} could not be renamed; it is unchanged")
    if not fs.rename(hadoop(aside), hadoop(path)):
        if had:
            fs.rename(hadoop(before), hadoop(path))
        raise OSError(f"{aside} could not take the place of {path}, which is unchanged")
    return before if had else None


def write_json_document(spark: SparkSession, doc: dict, path: str) -> None:
    """Writes one small JSON document (a run summary or findings list) as a single text file."""
    spark.createDataFrame([(json.dumps(doc, default=str, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Writes one text line per row (for line-delimited JSON or GeoJSON)."""
    df.select(column).write.mode("overwrite").text(path)
