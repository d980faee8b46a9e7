"""The dashboard feed: one row per place and weekly cycle, 28 columns.

Places are block keys (not raw address text), and places with only serious
reports are kept (a full join of call and report aggregates).  Each column is
an aggregate of the place's week or a join to another job's per-place output
(classification, movers, displacement, confidence, quality flags), so the feed
is a chain of small keyed joins.  Lists of record IDs can grow with the data,
so the feed carries their counts; ``integration_feed_sources`` is the long
table of the IDs behind them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.dates import decay_weight, dow_name, time_bin
from blockwatch.functions.rules import call_points, cycle_report_points
from blockwatch.functions.text import offense_code, strip_ws
from blockwatch.operators import events as ev
from blockwatch.operators import panel as pn
from blockwatch.operators.calendar import cycle_28day
from blockwatch.plans import cleaning, linkage, spatial
from blockwatch.plans.cycle import cycles_from_calendar, match_window, window_days
from blockwatch.plans.panels import LAST_END, confidence_by_cycle
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

FEED_COLUMNS = [
    "location", "post", "pdzone", "grid", "latitude", "longitude", "weighted_score", "raw_count", "self_init_count",
    "rms_part1_count", "risk_level", "classification", "top_call_types", "time_pattern", "dow_pattern", "trend_pct",
    "precursor_pattern", "precursor_cases", "displacement_flag", "displacement_candidate", "confidence",
    "source_reports", "last_incident_date", "unique_officers", "cycle_7day", "cycle_28day", "data_quality_flags",
    "cycle_id",
]
C = config.CycleParams()


PLACE = ["cycle_id", "location_key"]


def _cycle_calls(inputs: Inputs, cycles: DataFrame) -> DataFrame:
    """Calls with their week and place; the key is empty where an address names none."""
    calls = ev.date_calls(ev.first_calls(inputs, ["grid", "officer"])).where(F.col("event_ts").isNotNull())
    calls = match_window(ev.located(calls, "full_address_2"), window_days(cycles, "call_start", "call_end"), False)
    return calls.withColumn("_patrol", F.coalesce(F.lower(F.col("how_reported")) == "self-initiated", F.lit(False)))


def _cycle_reports(inputs: Inputs, cycles: DataFrame) -> DataFrame:
    """Kept serious reports with place and each week whose report window they fall into."""
    reports = ev.date_reports(ev.first_reports(inputs), per_row_fallback=False).where(F.col("event_ts").isNotNull())
    reports = ev.kept_reports(reports, inputs)
    value = F.col("total_value_stolen")
    reports = reports.withColumn("_pts", cycle_report_points(offense_code(F.col("nibrs_classification")), value))
    reports = ev.located(reports.where(F.col("_pts") > 0), "full_address").where(F.col("location_key") != "")
    return match_window(reports, window_days(cycles, "report_start", "report_end"), False)


def _mode(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Most frequent non-blank value of ``col`` per place and week (ties: smallest)."""
    v = strip_ws(F.col(col))
    counts = df.where(v.isNotNull() & (v != "")).groupBy(*PLACE, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*PLACE).agg(F.min_by("_v", F.struct(-F.col("_n"), F.col("_v"))).alias(alias))


def integration_feed(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END, params: config.CycleParams = C,
                     risk_breaks: tuple[float, float] = (5.0, 10.0)) -> DataFrame:
    """The dashboard feed: one row per place and week of the calendar that ends by ``last_end``.

    Records, events and classes are computed once for all weeks.
    """
    inputs = ev.with_first_records(Inputs(spark, data_dir), ["grid", "officer", "time_dispatched", "time_spent"])
    cycles = cycles_from_calendar(inputs.calendar, last_end)
    found = materialize(_cycle_calls(inputs, cycles))
    calls = found.where(F.col("location_key") != "")
    reports = materialize(_cycle_reports(inputs, cycles).withColumn("_d", decay_weight(F.col("event_ts"), F.col("analysis_date"))))
    demand = calls.where(~F.col("_patrol")).withColumn("_pts", call_points(F.col("incident"), config.CYCLE_CALL_RULES))
    demand = demand.where(F.col("_pts") > 0).withColumn("_d", decay_weight(F.col("event_ts"), F.col("analysis_date")))
    call_agg = demand.groupBy(*PLACE).agg(
        F.sum(F.col("_pts") * F.col("_d")).alias("_t1"), F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("_d") == 1.0).alias("_current"), F.min_by("location_display", F.struct("event_ts", "location_display")).alias("_disp_c"))
    rep_agg = reports.groupBy(*PLACE).agg(
        F.sum(F.col("_pts") * F.col("_d")).alias("_t2"), F.count(F.lit(1)).alias("rms_part1_count"),
        F.count_distinct("district", F.coalesce("case_number", F.lit(""))).alias("source_reports"), F.max("event_ts").alias("_last_r"),
        F.min_by("location_display", F.struct("event_ts", "location_display")).alias("_disp_r"))
    whole = calls.groupBy(*PLACE).agg(F.max("event_ts").alias("_last_c"), F.count_distinct("officer").alias("unique_officers"),
                                      F.count_if("_patrol").alias("self_init_count"))
    out = call_agg.join(rep_agg, PLACE, "full").fillna({"raw_count": 0, "rms_part1_count": 0, "source_reports": 0, "_current": 0})
    boost = F.when(F.col("_current") >= params.boost_min_calls, F.lit(params.boost)).otherwise(F.lit(1.0))
    out = out.withColumn("weighted_score", (F.coalesce("_t1", F.lit(0.0)) + F.coalesce("_t2", F.lit(0.0))) * boost)
    out = out.join(whole, PLACE, "left").fillna({"self_init_count": 0, "unique_officers": 0}).withColumn(
        "cycle_28day", cycle_28day(F.col("cycle_id")))

    # Call mix, time and weekday patterns of each week's demand calls.
    types = demand.groupBy(*PLACE, strip_ws(F.col("incident")).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    wt = Window.partitionBy(*PLACE).orderBy(F.desc("_n"), "_t")
    top3 = types.withColumn("_r", F.row_number().over(wt)).where("_r <= 3").groupBy(*PLACE).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_r", "_t"))), lambda x: x["_t"]), "; ")
        .alias("top_call_types"))
    tb = demand.withColumn("_bin", time_bin(F.hour("event_ts"))).withColumn("_dow", dow_name(F.col("event_ts")))
    for per_week in (top3, _mode(tb, "_bin", "time_pattern"), _mode(tb, "_dow", "dow_pattern"), _mode(calls, "pd_zone", "post"),
                     _mode(calls, "grid", "grid"), confidence_by_cycle(found).select(*PLACE, "confidence")):
        out = out.join(per_week, PLACE, "left")

    # What other jobs say of each place, by week, by 28-day cycle and for all time.
    events = materialize(ev.persistent_events(inputs))
    classes = materialize(pn.classify(pn.cycle_scores_panel(events, inputs.calendar, last_end),
                                      pn.rolling_outliers(events, inputs.calendar, last_end), inputs.calendar))
    centroids = materialize(spatial.centroids(inputs))
    month = ["location_key", "cycle_28day"]
    changes = classes.select(*month, "classification", F.when(F.col("prior") > 0, F.round(
        100.0 * (F.col("score") - F.col("prior")) / F.col("prior"), 1)).alias("trend_pct"))
    moved = spatial.displaced(classes, spatial.neighbours(centroids)).select(*month, "displacement_flag", F.col("candidate").alias("displacement_candidate"))
    week_of = calls.select(F.col("district").alias("call_district"), F.col("report_number_new").alias("call_id"), "cycle_id")
    links = linkage.precursors(inputs).join(week_of, ["call_district", "call_id"]).groupBy(
        "cycle_id", F.col("call_key").alias("location_key")).agg(
        F.format_string("Primary %d; Extended %d", F.count_if(F.col("link") == "Primary"), F.count_if(F.col("link") == "Extended"))
        .alias("precursor_pattern"), F.count_distinct("report_district", "case_number").alias("precursor_cases"))
    points = centroids.select("location_key", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    qc = cleaning.checked_locations(inputs).select("location_key", F.col("flags").alias("data_quality_flags"))
    out = (out.join(links, PLACE, "left").join(changes, month, "left").join(moved, month, "left")
           .join(points, "location_key", "left").join(qc, "location_key", "left"))
    lo, hi = risk_breaks
    risk = (F.when(F.col("weighted_score") >= hi, F.lit("High")).when(F.col("weighted_score") >= lo, F.lit("Medium"))
            .otherwise(F.lit("Low")))
    last = F.greatest(F.col("_last_c"), F.col("_last_r"))
    return out.select(
        F.coalesce("_disp_c", "_disp_r").alias("location"), "post", F.col("post").alias("pdzone"), "grid", "latitude",
        "longitude", "weighted_score", "raw_count", "self_init_count", "rms_part1_count", risk.alias("risk_level"),
        F.coalesce("classification", F.lit("")).alias("classification"), "top_call_types", "time_pattern",
        "dow_pattern", "trend_pct", F.coalesce("precursor_pattern", F.lit("")).alias("precursor_pattern"),
        F.coalesce("precursor_cases", F.lit(0)).alias("precursor_cases"),
        F.coalesce("displacement_flag", F.lit(False)).alias("displacement_flag"), "displacement_candidate",
        F.coalesce("confidence", F.lit("Low")).alias("confidence"), "source_reports",
        F.to_date(last).alias("last_incident_date"), "unique_officers", F.col("cycle_id").alias("cycle_7day"),
        "cycle_28day", F.coalesce("data_quality_flags", F.lit("")).alias("data_quality_flags"),
        "cycle_id", "location_key",
    )


def integration_feed_sources(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """The reports behind each row's ``source_reports``: one row per week, place and report."""
    inputs = Inputs(spark, data_dir)
    reports = _cycle_reports(inputs, cycles_from_calendar(inputs.calendar, last_end))
    return reports.select(*PLACE, "district", "case_number").distinct()


def run_integration_feed(spark: SparkSession, data_dir: str, out_dir: str, last_end: dt.date = LAST_END) -> None:
    """Writes the feed and the reports behind it, by week; a rerun replaces the weeks that it covers."""
    sinks.write_partitioned(integration_feed(spark, data_dir, last_end), f"{out_dir}/feed", "cycle_id")
    sinks.write_partitioned(integration_feed_sources(spark, data_dir, last_end), f"{out_dir}/feed_sources", "cycle_id")
