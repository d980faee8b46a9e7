"""Weekly cycle scores: which raw addresses score highest in a reporting week.

Calls and reports are matched to cycles by an equi-join on the calendar day
against a day-expanded cycle table (the calendar is fixed-size, so that table is
bounded), then aggregated per (cycle, address).  One run and a backfill over
every week share the same plan; a single run is a one-row cycle table.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.dates import decay_weight, ts_literal
from blockwatch.functions.rules import call_points, cycle_report_points
from blockwatch.functions.text import offense_code
from blockwatch.operators import events as ev
from blockwatch.operators import exclusion
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

SCORE_COLUMNS = [
    "location", "tier1_sum", "raw_count", "citizen_incidents_current_cycle", "tier2_sum", "rms_part1_count",
    "location_boost", "weighted_score", "self_init_count", "cycle_id", "cycle_7day", "cycle_28day",
]
C = config.CycleParams()


class CycleGateError(RuntimeError):
    """The run must not proceed (blank cycle ID or a stale exclusion list)."""


def cycle_28day(cycle_id):
    """Text before the last ``W`` of a cycle ID, or the whole ID when it has none."""
    return F.regexp_replace(cycle_id, "W[^W]*$", "")


def cycles_from_params(spark: SparkSession, p: config.CycleParams) -> DataFrame:
    if not p.cycle_id or not p.cycle_id.strip():
        raise CycleGateError("cycle_id is blank")
    return spark.createDataFrame(
        [(p.cycle_id, p.call_start, p.call_end, p.report_start, p.report_end, p.analysis_date)],
        "cycle_id string, call_start date, call_end date, report_start date, report_end date, analysis_date date",
    )


def cycles_from_calendar(calendar: DataFrame, last_end: dt.date, report_days_after: int = 14) -> DataFrame:
    """One cycle per calendar week ending on or before ``last_end``."""
    return calendar.where(F.col("end_date") <= F.lit(last_end)).select(
        "cycle_id", F.col("start_date").alias("call_start"), F.col("end_date").alias("call_end"),
        F.col("start_date").alias("report_start"),
        F.date_add(F.col("end_date"), report_days_after).alias("report_end"),
        F.col("end_date").alias("analysis_date"),
    )


def window_days(cycles: DataFrame, start: str, end: str) -> DataFrame:
    """(cycle, day) for every day of a window; windows end at 00:00 of their last day."""
    days = cycles.select(
        "cycle_id", "analysis_date", F.col(end).alias("_win_end"),
        F.explode(F.sequence(F.col(start), F.col(end))).alias("_day"),
    )
    return days


def match_window(df: DataFrame, days: DataFrame, include_end_day: bool) -> DataFrame:
    """Adds the cycles, with their ``analysis_date``, whose window holds a row; windows may overlap."""
    out = df.withColumn("_day", F.to_date("event_ts")).join(days, "_day")
    if not include_end_day:
        out = out.where(F.col("event_ts") <= F.col("_win_end").cast("timestamp_ntz"))
    return out.drop("_day", "_win_end")


def blocklist_gate(inputs: Inputs, report_start: dt.date) -> None:
    """Halts when the exclusion list is missing or its coverage ends before the report window starts."""
    row = inputs.blocklist.agg(F.max("source_date_end").alias("end"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0 or row["end"] is None:
        raise CycleGateError("exclusion list is missing or has no coverage date")
    if row["end"] < report_start:
        raise CycleGateError(f"exclusion list coverage ends {row['end']}, before the report window {report_start}")


def cycle_calls(inputs: Inputs, cycles: DataFrame, include_end_day: bool = False) -> DataFrame:
    """Deduplicated calls in each cycle's call window, with ``patrol``, the ``points`` they have as demand, and ``decay``."""
    calls = ev.date_calls(ev.dedup_calls(inputs.calls)).where(F.col("event_ts").isNotNull())
    calls = match_window(calls, window_days(cycles, "call_start", "call_end"), include_end_day)
    patrol = F.coalesce(F.lower(F.col("how_reported")) == F.lit("self-initiated"), F.lit(False)) \
        if "how_reported" in calls.columns else F.lit(False)
    points = F.when(F.col("patrol"), F.lit(0)).otherwise(call_points(F.col("incident"), config.CYCLE_CALL_RULES))
    return calls.withColumn("patrol", patrol).withColumn("points", points).withColumn(
        "decay", decay_weight(F.col("event_ts"), F.col("analysis_date")))


def cycle_reports(inputs: Inputs, cycles: DataFrame, include_end_day: bool = False, parse_currency: bool = False) -> DataFrame:
    """Deduplicated reports in each cycle's report window, with ``exclusion_reason``, ``points`` and ``decay``."""
    reports = ev.date_reports(ev.dedup_reports(inputs.reports), per_row_fallback=False)
    reports = match_window(reports.where(F.col("event_ts").isNotNull()), window_days(cycles, "report_start", "report_end"),
                           include_end_day)
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    reports = exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number", exclusion.REPORT_TYPE_COLUMNS)
    value = F.col("total_value_stolen") if "total_value_stolen" in reports.columns else F.lit(None).cast("string")
    return reports.withColumn("points", cycle_report_points(
        offense_code(F.col("nibrs_classification")), value, parse_currency)).withColumn(
            "decay", decay_weight(F.col("event_ts"), F.col("analysis_date")))


def score_cycles(inputs: Inputs, cycles: DataFrame, boost_min_calls: int = C.boost_min_calls,
                 boost: float = C.boost, include_end_day: bool = False, parse_currency: bool = False) -> DataFrame:
    """Cycle scores per (cycle_id, raw call address)."""
    return score_locations(cycle_calls(inputs, cycles, include_end_day),
                           cycle_reports(inputs, cycles, include_end_day, parse_currency), boost_min_calls, boost)


def score_locations(calls: DataFrame, reports: DataFrame, boost_min_calls: int = C.boost_min_calls, boost: float = C.boost) -> DataFrame:
    """Scores per (cycle_id, raw call address) from ``cycle_calls`` and ``cycle_reports``."""
    by_call, by_report = (["cycle_id", F.col(c).alias("location")] for c in ("full_address_2", "full_address"))
    calls = calls.where(F.col("full_address_2").isNotNull())
    call_agg = calls.where(F.col("points") > 0).groupBy(*by_call).agg(
        F.sum(F.col("points") * F.col("decay")).alias("tier1_sum"),
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(F.col("decay") == 1.0).alias("citizen_incidents_current_cycle"),
    )
    presence = calls.where(F.col("patrol")).groupBy(*by_call).agg(F.count(F.lit(1)).alias("self_init_count"))
    reports = exclusion.kept(reports).where((F.col("points") > 0) & F.col("full_address").isNotNull())
    report_agg = reports.groupBy(*by_report).agg(
        F.sum(F.col("points") * F.col("decay")).alias("tier2_sum"),
        F.count(F.lit(1)).alias("rms_part1_count"),
    )
    out = call_agg.join(report_agg, ["cycle_id", "location"], "left").join(presence, ["cycle_id", "location"], "left")
    out = out.fillna({"tier2_sum": 0.0, "rms_part1_count": 0, "self_init_count": 0})
    b = F.when(F.col("citizen_incidents_current_cycle") >= boost_min_calls, F.lit(boost)).otherwise(F.lit(1.0))
    out = out.withColumn("location_boost", b).withColumn(
        "weighted_score", (F.col("tier1_sum") + F.col("tier2_sum")) * F.col("location_boost"))
    out = out.withColumn("cycle_7day", F.col("cycle_id")).withColumn("cycle_28day", cycle_28day(F.col("cycle_id")))
    return out.select(*SCORE_COLUMNS)


def cycle_scores(spark: SparkSession, data_dir: str, params: config.CycleParams = C) -> DataFrame:
    """Scores of each raw call address for one weekly cycle, behind the cycle-ID and coverage gates."""
    inputs = Inputs(spark, data_dir)
    cycles = cycles_from_params(spark, params)
    blocklist_gate(inputs, params.report_start)
    return score_cycles(inputs, cycles, params.boost_min_calls, params.boost, params.include_end_day, params.parse_currency)


def top_locations(spark: SparkSession, data_dir: str, n: int = 5, params: config.CycleParams = C) -> DataFrame:
    """Top cycle-score addresses with a 1-based rank and a geocoding single line."""
    top = cycle_scores(spark, data_dir, params).orderBy(F.desc("weighted_score"), "location").limit(n)
    w = Window.orderBy(F.desc("weighted_score"), "location")  # over at most n rows
    return top.select(F.row_number().over(w).alias("rank"), *SCORE_COLUMNS,
                      F.translate(F.col("location"), '"', "").alias("SingleLine"))


def patrol_feedback(spark: SparkSession, data_dir: str, params: config.CycleParams = C) -> DataFrame:
    """Addresses where officer-initiated calls are at least twice the scored demand calls."""
    return cycle_scores(spark, data_dir, params).select(
        "location", "raw_count", "self_init_count",
        (F.col("self_init_count") >= 2 * F.col("raw_count")).alias("patrol_heavy"))


def cycle_scores_backfill(spark: SparkSession, data_dir: str, last_end: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Cycle scores for every calendar week ending by ``last_end`` in one plan."""
    inputs = Inputs(spark, data_dir)
    cycles = cycles_from_calendar(inputs.calendar, last_end)
    cols = ["cycle_id"] + [c for c in SCORE_COLUMNS if c != "cycle_id"]
    return score_cycles(inputs, cycles).select(*cols)


def run_cycle(spark: SparkSession, data_dir: str, out_dir: str, params: config.CycleParams = C) -> dict:
    """Production run: scores partitioned by cycle, excluded reports and a data-quality note.

    A rerun replaces its cycle's scores, also when nothing scores any more.
    """
    inputs = Inputs(spark, data_dir)
    scores = materialize(cycle_scores(spark, data_dir, params))
    partition = f"{out_dir}/scores/cycle_id={quote(params.cycle_id)}"
    columns = [c for c in scores.columns if c != "cycle_id"]
    sinks.write_table(scores, partition, columns)
    report_end = params.report_end + dt.timedelta(days=1 if params.include_end_day else 0)
    reports = ev.date_reports(ev.dedup_reports(inputs.reports), per_row_fallback=False).where(
        (F.col("event_ts") >= ts_literal(params.report_start)) & (
            F.col("event_ts") < ts_literal(report_end) if params.include_end_day else F.col("event_ts") <= ts_literal(report_end)))
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    screened = exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number",
                                            exclusion.REPORT_TYPE_COLUMNS)
    sinks.write_table(exclusion.excluded(screened), f"{out_dir}/excluded_reports",
                      ["district", "case_number", "standard_case_number", "exclusion_reason"])
    counts = screened.agg(*[v.alias(k) for k, v in exclusion.reason_counts(screened).items()]).first().asDict()
    note = {"cycle_id": params.cycle_id, "analysis_date": str(params.analysis_date),
            "call_window": [str(params.call_start), str(params.call_end)],
            "report_window": [str(params.report_start), str(params.report_end)],
            "exclusions": counts,
            "locations_scored": scores.count()}
    sinks.write_json_document(spark, note, f"{out_dir}/data_quality_note")
    return note


def run_cycle_scores_backfill(spark: SparkSession, data_dir: str, out_dir: str,
                              last_end: dt.date = dt.date(2026, 3, 31)) -> int:
    """Writes every week's scores partitioned by cycle_id, and returns their number; only the cycles present are overwritten."""
    scores = materialize(cycle_scores_backfill(spark, data_dir, last_end))
    sinks.write_partitioned(scores, f"{out_dir}/scores", "cycle_id")
    return scores.count()
