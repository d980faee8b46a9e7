"""Reporting-cycle lookups.

The calendar has one row per Monday-to-Sunday week.  Date-range lookups become
equi-joins on the calendar day against the calendar expanded to one row per
day; the calendar is fixed-size, so the expanded table is bounded and joins by
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def cycle_28day(cycle_id: Column) -> Column:
    """Text before the last ``W`` of a week's ID, or the whole ID when it has none."""
    return F.regexp_replace(cycle_id, "W[^W]*$", "")


def calendar_days(calendar: DataFrame) -> DataFrame:
    """(day, cycle_id, cycle_28day, start_date, end_date) for every day of every week."""
    days = calendar.select(
        "cycle_id", "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("_day"))
    return days.withColumn("cycle_28day", cycle_28day(F.col("cycle_id")))


def assign_cycle(df: DataFrame, calendar: DataFrame, ts_col: str = "event_ts", how: str = "left") -> DataFrame:
    """Adds the week (``cycle_id``) and ``cycle_28day`` whose dates contain the event's calendar day."""
    days = calendar_days(calendar).select("_day", "cycle_id", "cycle_28day")
    return df.withColumn("_day", F.to_date(F.col(ts_col))).join(days, "_day", how).drop("_day")


def weeks_ending_by(calendar: DataFrame, last_end) -> DataFrame:
    return calendar.where(F.col("end_date") <= F.lit(last_end))


def cycles_28(calendar: DataFrame, last_end) -> DataFrame:
    """28-day cycles whose last week ends by ``last_end``: cycle_28day, start, end and order number."""
    c = calendar.withColumn("cycle_28day", cycle_28day(F.col("cycle_id"))).groupBy("cycle_28day").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return c.where(F.col("end_date") <= F.lit(last_end))
