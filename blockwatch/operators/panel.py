"""Dense place-by-period panels.

Sparse event aggregates are zero-filled against the calendar, so that ``lag``
and rolling frames never skip a silent period.  Each place's series is bounded
by the number of periods (or days) in the calendar, so per-place windows stay
small however many events a hot place has.  Citywide ranks are computed from
counts per score value rather than by sorting every place of a period in one
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockwatch.operators import calendar as cal

HORIZON_END = dt.date(2026, 3, 31)


def indexed_cycles(calendar: DataFrame, last_end: dt.date = HORIZON_END) -> DataFrame:
    """28-day cycles ending by ``last_end`` with a 0-based index in date order.

    The calendar has a fixed number of rows, so numbering it in one partition is cheap.
    """
    cycles = cal.cycles_28(calendar, last_end)
    return cycles.withColumn("ci", F.row_number().over(Window.orderBy("start_date")) - 1)


def indexed_weeks(calendar: DataFrame, last_end: dt.date = HORIZON_END) -> DataFrame:
    return cal.weeks_ending_by(calendar, last_end).withColumn("cycle_28day", cal.cycle_28day(F.col("cycle_id")))


def dense(keys: DataFrame, periods: DataFrame, key: str = "location_key") -> DataFrame:
    """Every key paired with every period: the bounded period table is packed into one broadcast row."""
    packed = periods.agg(F.collect_list(F.struct(*periods.columns)).alias("_p"))
    return keys.select(key).distinct().crossJoin(F.broadcast(packed)).select(key, F.inline("_p"))


def cycle_scores_panel(events: DataFrame, calendar: DataFrame, last_end: dt.date = HORIZON_END) -> DataFrame:
    """(location_key, cycle_28day, ci, start_date, end_date, score, prior, n_calls), zero-filled."""
    cycles = indexed_cycles(calendar, last_end)
    tagged = cal.assign_cycle(events, calendar, how="inner")
    sums = tagged.groupBy("location_key", "cycle_28day").agg(
        F.sum("severity").cast("long").alias("score"), F.count_if(F.col("source") == "CAD").alias("n_calls"))
    panel = dense(events, cycles).join(sums, ["location_key", "cycle_28day"], "left").fillna(
        {"score": 0, "n_calls": 0})
    w = Window.partitionBy("location_key").orderBy("ci")
    return panel.withColumn("prior", F.coalesce(F.lag("score").over(w), F.lit(0)).cast("long"))


def with_top_flag(panel: DataFrame, share: float = 0.10, period: str = "cycle_28day") -> DataFrame:
    """``top``: score > 0 and fewer than ``share`` of the period's scoring places score strictly higher.

    Counts per (period, score value) give each period's lowest top score, so no
    task holds all places of a period and places without a score meet nothing.
    """
    pos = panel.where(F.col("score") > 0)
    per_value = pos.groupBy(period, "score").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(period).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_value = per_value.withColumn("_higher", F.sum("_c").over(w) - F.col("_c"))
    totals = per_value.groupBy(period).agg(F.sum("_c").alias("_n_pos"))
    lowest = per_value.join(totals, period).where(F.col("_higher") < F.lit(share) * F.col("_n_pos")).groupBy(period).agg(
        F.min("score").alias("_lowest"))
    top = F.coalesce(F.col("score") >= F.col("_lowest"), F.lit(False))
    return panel.join(F.broadcast(lowest), period, "left").withColumn("top", top).drop("_lowest")  # a row for each period


def daily_rolling(events: DataFrame, calendar: DataFrame, last_end: dt.date = HORIZON_END,
                  window_days: int = 28, baseline_days: int = 90) -> DataFrame:
    """Per place and week end E with S(E) > 0: S(E) (severity over E-27..E), and mean and sample SD of S over E-90..E-1.

    S only changes when a day with events enters or leaves its window.  One
    sweep over these change points, and the days that are asked for, adds up
    the runs of equal sums between them, so rows grow with events and not with
    days, and all sums are exact.
    """
    weeks = indexed_weeks(calendar, last_end).select("cycle_id", "end_date")
    daily = events.groupBy("location_key", F.to_date("event_ts").alias("day")).agg(
        F.sum("severity").cast("long").alias("x")).where("x <> 0")
    reach = weeks.select("cycle_id", "end_date", F.explode(F.sequence(F.date_sub("end_date", window_days - 1), "end_date")).alias("day"))
    bounds = F.array(F.struct(F.col("end_date").alias("day"), F.lit(1).alias("sign")),
                     F.struct(F.date_sub("end_date", baseline_days).alias("day"), F.lit(-1).alias("sign")))
    asked = daily.join(F.broadcast(reach), "day").select("location_key", "cycle_id", "end_date").distinct().select(
        "location_key", "cycle_id", F.inline(bounds))  # the calendar bounds the broadcast
    changes = daily.select("location_key", F.inline(F.array(
        F.struct("day", "x"), F.struct(F.date_add("day", window_days).alias("day"), (-F.col("x")).alias("x")))))
    points = changes.unionByName(asked.select("location_key", "day", F.lit(0).cast("long").alias("x"))).groupBy(
        "location_key", "day").agg(F.sum("x").alias("x"))

    w = Window.partitionBy("location_key").orderBy("day")
    points = points.withColumn("s", F.sum("x").over(w)).withColumn("_days", F.datediff(F.lead("day").over(w), "day"))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    points = points.select("location_key", "day", "s", F.coalesce(F.sum(F.col("s") * F.col("_days")).over(before), F.lit(0)).alias("_p1"),
                           F.coalesce(F.sum(F.col("s") * F.col("s") * F.col("_days")).over(before), F.lit(0)).alias("_p2"))
    n, total, squares = baseline_days, F.col("_sum"), F.col("_sq")
    return asked.join(points, ["location_key", "day"]).groupBy("location_key", "cycle_id").agg(
        F.max(F.when(F.col("sign") == 1, F.col("s"))).alias("score"),
        F.sum(F.col("sign") * F.col("_p1")).alias("_sum"), F.sum(F.col("sign") * F.col("_p2")).alias("_sq")).where("score > 0").select(
        "location_key", "cycle_id", "score", (total / n).alias("baseline_mean"),
        F.sqrt(F.greatest(F.lit(0), n * squares - total * total) / F.lit(n * (n - 1))).alias("baseline_sd"))


def rolling_outliers(events: DataFrame, calendar: DataFrame, last_end: dt.date = HORIZON_END) -> DataFrame:
    r = daily_rolling(events, calendar, last_end)
    flag = (F.col("baseline_sd") > 0) & (F.col("score") > F.col("baseline_mean") + 2 * F.col("baseline_sd"))
    return r.withColumn("outlier", F.coalesce(flag, F.lit(False)))


def classify(panel: DataFrame, outliers: DataFrame, calendar: DataFrame, priority: str = "written") -> DataFrame:
    """Chronic, Persistent, Emerging, Diminishing or One-off per (place, cycle); first match wins.

    In the ``written`` order, every place that is active in both cycles is at
    least Persistent.  ``change_first`` tests for Emerging and Diminishing before
    that, so that a place which is still active can be either.
    """
    if priority not in ("written", "change_first"):
        raise ValueError(f"unknown priority {priority!r}")
    weeks = indexed_weeks(calendar).groupBy("cycle_28day").agg(F.max_by("cycle_id", "end_date").alias("_last_week"))
    flagged = outliers.where("outlier").select("location_key", F.col("cycle_id").alias("_last_week"),
                                               F.lit(True).alias("_outlier"))
    p = with_top_flag(panel).join(F.broadcast(weeks), "cycle_28day", "left").join(
        flagged, ["location_key", "_last_week"], "left")
    w = Window.partitionBy("location_key").orderBy("ci")
    chronic = F.col("top") & F.coalesce(F.lag("top", 1).over(w), F.lit(False)) & F.coalesce(
        F.lag("top", 2).over(w), F.lit(False))
    p = p.withColumn("_chronic", chronic)
    s, pr = F.col("score"), F.col("prior")
    lasting = [((s > 0) & (pr > 0), "Persistent")]
    changing = [(((pr > 0) & (s >= 2 * pr)) | F.coalesce(F.col("_outlier"), F.lit(False)), "Emerging"),
                ((pr > 0) & (s < 0.5 * pr), "Diminishing")]
    label = F.when(F.col("_chronic"), F.lit("Chronic"))
    for rule, name in (lasting + changing if priority == "written" else changing + lasting):
        label = label.when(rule, F.lit(name))
    return p.withColumn("classification", label.when(s > 0, F.lit("One-off")).otherwise(F.lit("")))
