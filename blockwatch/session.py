"""Session helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "blockwatch") -> SparkSession:
    """A local session for development and tests: UTC, adaptive execution, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by the driver and all executors for intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``.  A local session that names
    none gets a temporary folder; on a cluster, executors would not see that.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="blockwatch-ckpt-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Cuts lineage by writing ``df`` as a Parquet table in the shared checkpoint folder.

    Used where a plan reads the same intermediate more than once (a two-pass
    scaling, a panel built from one event table).  The table is computed once
    and read back column-pruned; a lost executor recomputes nothing upstream.
    The table is deleted when the session's JVM ends.  A table that is read part
    by part names the column that tells the parts, so that each read sees its own files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/blockwatch-{uuid.uuid4().hex}"
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
