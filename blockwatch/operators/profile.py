"""The persistent location profile: one row per place.

All per-place measures (volume, active weeks and months, decayed sums, trend
windows, weekday, time-bin and month-band counts) come from a single grouped
aggregate, combined map-side, so a place holding a large share of all events
costs no more than any other.  Modes and shares are then read from the small
count columns of each place.  Min-max scaling uses a one-row global aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.dates import ts_literal
from blockwatch.operators.joins import one_row
from blockwatch.session import materialize

PROFILE_COLUMNS = [
    "location_key", "location_display", "persistent_risk_score", "total_incidents", "active_weeks_count",
    "active_months_count", "recency_weighted_incidents", "severity_weighted_incidents", "trend_90d",
    "weekend_share", "weekday_share", "top_dow_1", "top_dow_1_share", "top_dow_2", "top_dow_2_share",
    "top_time_window_1", "top_time_window_1_share", "top_time_window_2", "top_time_window_2_share",
    "top_day_of_month_band", "deployment_window_recommendation", "confidence_band", "notes",
]

MISSING = "—"  # em dash for a missing part of a deployment window


def share(n: Column, total: Column) -> Column:
    """n / total rounded half-up to 3 places in exact integer arithmetic; 0 when total is 0."""
    n, total = n.cast("long"), total.cast("long")
    return F.when(total > 0, ((F.lit(2000) * n + total) / (F.lit(2) * total)).cast("long") / F.lit(1000.0)).otherwise(
        F.lit(0.0)
    )


def _ranked(labels, counts_prefix: str) -> Column:
    """Labels sorted by count descending, ties in calendar order: array<struct<n, label>>."""
    items = [
        F.struct(F.col(f"{counts_prefix}{i}").alias("n"), F.lit(-i).alias("o"), F.lit(lab).alias("label"))
        for i, lab in enumerate(labels)
    ]
    return F.sort_array(F.array(*items), asc=False)


def location_activity(events: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Per-place counts and sums over the event table."""
    a = ts_literal(anchor)
    ts = F.col("event_ts")
    cut90 = F.timestamp_add("DAY", F.lit(-90), a)
    cut180 = F.timestamp_add("DAY", F.lit(-180), a)
    order = F.struct(
        F.when(F.col("source") == "CAD", 0).otherwise(1), F.col("_folder_rank"), F.col("source_file"),
        F.col("source_row"),
    )
    aggs = [
        F.min_by("location_display", order).alias("location_display"),
        F.count(F.lit(1)).alias("total_incidents"),
        F.size(F.collect_set("iso_week")).cast("long").alias("active_weeks_count"),
        F.size(F.collect_set("year_month")).cast("long").alias("active_months_count"),
        F.sum("decay").alias("recency_weighted_incidents"),
        F.sum(F.col("severity") * F.col("decay")).alias("severity_weighted_incidents"),
        F.count_if((ts > cut90) & (ts <= a)).alias("last_90d_count"),
        F.count_if((ts > cut180) & (ts <= cut90)).alias("prior_90d_count"),
        F.count_if(F.col("is_weekend")).alias("weekend_count"),
        F.count_if(F.col("source") == "CAD").alias("cad_count"),
        F.count_if(F.col("source") == "RMS").alias("rms_count"),
        F.max(ts).alias("last_event_ts"),
    ]
    aggs += [F.count_if(F.col("dow") == d).alias(f"_dow{i}") for i, d in enumerate(config.DOW_NAMES)]
    aggs += [F.count_if(F.col("time_bin") == b).alias(f"_tod{i}") for i, b in enumerate(config.TIME_BINS)]
    aggs += [F.count_if(F.col("dom_band") == b).alias(f"_dom{i}") for i, (_, b) in enumerate(config.MONTH_BANDS)]
    return events.groupBy("location_key").agg(*aggs)


def _trend(last: Column, prior: Column) -> Column:
    ratio = last / prior
    return (
        F.when(prior == 0, F.when(last == 0, F.lit("flat")).otherwise(F.lit("up")))
        .when(ratio >= 1.2, F.lit("up"))
        .when(ratio <= 0.8, F.lit("down"))
        .otherwise(F.lit("flat"))
    )


def add_modes(df: DataFrame) -> DataFrame:
    """Top weekdays, time bins and month band with their shares."""
    dows = _ranked(config.DOW_NAMES, "_dow")
    tods = _ranked(config.TIME_BINS, "_tod")
    doms = _ranked([b for _, b in config.MONTH_BANDS], "_dom")
    tod_total = sum((F.col(f"_tod{i}") for i in range(len(config.TIME_BINS))), F.lit(0))
    total = F.col("total_incidents")

    def pick(arr, idx):
        item = F.element_at(arr, idx)
        return F.when(item["n"] > 0, item["label"]).otherwise(F.lit("")), F.when(item["n"] > 0, item["n"]).otherwise(0)

    d1, d1n = pick(dows, 1)
    d2, d2n = pick(dows, 2)
    t1, t1n = pick(tods, 1)
    t2, t2n = pick(tods, 2)
    m1, _ = pick(doms, 1)
    return (
        df.withColumn("trend_90d", _trend(F.col("last_90d_count"), F.col("prior_90d_count")))
        .withColumn("weekend_share", share(F.col("weekend_count"), total))
        .withColumn("weekday_share", share(total - F.col("weekend_count"), total))
        .withColumn("top_dow_1", d1).withColumn("top_dow_1_share", share(d1n, total))
        .withColumn("top_dow_2", d2).withColumn("top_dow_2_share", share(d2n, total))
        .withColumn("top_time_window_1", t1).withColumn("top_time_window_1_share", share(t1n, tod_total))
        .withColumn("top_time_window_2", t2).withColumn("top_time_window_2_share", share(t2n, tod_total))
        .withColumn("top_day_of_month_band", m1)
    )


def minmax_scale(df: DataFrame, columns: list[str], suffix: str = "_n") -> DataFrame:
    """(x - min) / (max - min) over all rows; a constant column scales to 0."""
    bounds = df.agg(*[F.min(c).alias(f"_min_{c}") for c in columns], *[F.max(c).alias(f"_max_{c}") for c in columns])
    out = df.crossJoin(one_row(bounds))
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(c + suffix, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out.drop(*[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns])


def composite_risk(df: DataFrame, weights=config.RISK_WEIGHTS) -> DataFrame:
    cols = ["total_incidents", "active_months_count", "recency_weighted_incidents", "severity_weighted_incidents"]
    out = minmax_scale(df, cols)
    w = weights
    score = (
        F.lit(w[0]) * F.col("total_incidents_n") + F.lit(w[1]) * F.col("active_months_count_n")
        + F.lit(w[2]) * F.col("recency_weighted_incidents_n") + F.lit(w[3]) * F.col("severity_weighted_incidents_n")
    )
    return out.withColumn("persistent_risk_score", F.round(score, 4)).drop(*[c + "_n" for c in cols])


def confidence_band(total: Column, months: Column, weeks: Column) -> Column:
    return (
        F.when((total >= 20) & (months >= 6) & (weeks >= 10), F.lit("high"))
        .when((total >= 8) & (months >= 3), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def recommendation(df: DataFrame) -> DataFrame:
    def part(c):
        return F.when(F.col(c) == "", F.lit(MISSING)).otherwise(F.col(c))

    dow2 = F.when(F.col("top_dow_2") != "", F.concat(F.lit("+"), F.col("top_dow_2"))).otherwise(F.lit(""))
    rec = F.concat(part("top_dow_1"), dow2, F.lit(" / "), part("top_time_window_1"), F.lit(" / "),
                   part("top_day_of_month_band"))
    notes = F.concat_ws(
        "; ",
        F.when(F.col("total_incidents") < 8, F.lit("low-volume location (briefing caveat)")),
        F.when(F.col("rms_count") == 0, F.lit("CAD-only (no RMS Part 1 confirmation)")),
        F.when(F.col("cad_count") == 0, F.lit("RMS-only (no CAD disorder signal)")),
        F.when(F.col("top_time_window_1_share") == 0.0, F.lit("time-of-day data sparse")),
    )
    return (
        df.withColumn("deployment_window_recommendation", rec)
        .withColumn("confidence_band", confidence_band(F.col("total_incidents"), F.col("active_months_count"),
                                                       F.col("active_weeks_count")))
        .withColumn("notes", notes)
    )


def location_profile(events: DataFrame, anchor: dt.datetime, keep_extra: bool = False) -> DataFrame:
    """Events to the 23-column profile.

    Rank order is risk descending, then key; sinks and top-N reports sort, the
    profile itself stays unsorted so that no range-partitioning pass reruns it.
    """
    act = materialize(location_activity(events, anchor))
    act = act.withColumn("recency_weighted_incidents", F.round("recency_weighted_incidents", 3)).withColumn(
        "severity_weighted_incidents", F.round("severity_weighted_incidents", 3)
    )
    prof = recommendation(composite_risk(add_modes(act)))
    cols = PROFILE_COLUMNS + (["cad_count", "rms_count", "last_event_ts", "last_90d_count", "prior_90d_count"]
                              if keep_extra else [])
    return prof.select(*cols)
