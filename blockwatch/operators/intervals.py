"""Joins of events with those that follow them within some days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.session import materialize

#: Later events of one key that share a time bucket, about; a key with more gets narrower buckets.
BUCKET_ROWS = 10_000


def _day(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def join_following(first: DataFrame, later: DataFrame, keys: list[str], first_ts: str, later_ts: str, days: int,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs rows of equal ``keys`` where ``later_ts`` comes after ``first_ts``, by ``days`` days at most.

    Rows meet in time buckets.  How many later events a key has in its fullest
    period of ``days`` sets how wide its buckets are, from ``days`` down to one
    day, so that a busy key is dealt to many tasks and a quiet one is copied
    into two buckets only.
    """
    later = materialize(later)
    fullest = later.groupBy(*keys, F.floor(_day(F.col(later_ts)) / days).alias("period")).count().groupBy(*keys).agg(
        F.max("count").alias("most"))
    width = materialize(fullest.select(*keys, F.greatest(F.lit(1), F.floor(days / F.ceil(F.col("most") / bucket_rows))).cast(
        "int").alias("bucket_days")))
    begin = _day(F.col(first_ts))
    spread = first.join(width, keys).withColumn("bucket", F.explode(F.sequence(
        F.floor(begin / F.col("bucket_days")), F.floor((begin + days) / F.col("bucket_days")))))
    placed = later.join(width, keys).withColumn("bucket", F.floor(_day(F.col(later_ts)) / F.col("bucket_days"))).drop("bucket_days")
    seconds = F.timestamp_diff("SECOND", F.col(first_ts), F.col(later_ts))
    return spread.drop("bucket_days").join(placed, [*keys, "bucket"]).where((seconds > 0) & (seconds <= days * 86400)).drop("bucket")
