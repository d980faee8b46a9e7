"""Staging of the two feeds and the unified event fact table.

Calls and reports are deduplicated in load order, dated, filtered to a window,
scored and keyed by place.  Filters that remove most rows (window, severity,
origin, disposition) run before the address rules, which are the most
expensive per-row work.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions import dates
from blockwatch.functions.address import add_location
from blockwatch.functions.rules import (
    call_points,
    disposition_excluded,
    origin_is_self_initiated,
    report_points,
)
from blockwatch.functions.text import offense_code, strip_ws
from blockwatch.operators import exclusion
from blockwatch.operators.dedup import first_by_load_order
from blockwatch.session import materialize
from blockwatch.sources.tables import Inputs

CALL_KEY = ["district", "report_number_new"]
REPORT_KEY = ["district", "case_number"]

# Columns carried through deduplication by default; jobs that need more pass them explicitly.
CALL_COLUMNS = [
    "incident", "how_reported", "full_address_2", "pd_zone", "time_of_call", "disposition", "latitude",
    "longitude", "source_file", "source_row",
]
CALL_DETAIL_COLUMNS = ["time_dispatched", "time_spent", "time_response", "officer", "grid"]
REPORT_COLUMNS = [
    "incident_date", "incident_time", "report_date", "report_time", "incident_type_1", "incident_type_2",
    "incident_type_3", "full_address", "nibrs_classification", "total_value_stolen", "pd_zone",
    "officer_of_record", "source_file", "source_row",
]


def _present(df: DataFrame, cols: list[str], key: list[str]) -> list[str]:
    return [c for c in dict.fromkeys(cols) if c in df.columns and c not in key]


def dedup_calls(calls: DataFrame, extra: list[str] = ()) -> DataFrame:
    """First row per (district, report_number_new) in load order, with the default and ``extra`` columns.

    The call time is parsed before the shuffle, so later filters on it read a
    plain column instead of re-running the parser.
    """
    calls = calls.withColumn("_ts_call", dates.parse_timestamp(F.col("time_of_call")))
    return first_by_load_order(calls, CALL_KEY, _present(calls, CALL_COLUMNS + list(extra) + ["_ts_call"], CALL_KEY))


def dedup_reports(reports: DataFrame, extra: list[str] = ()) -> DataFrame:
    """First row per (district, case_number) in load order, with incident and report dates parsed.

    It has the default and ``extra`` columns.
    """
    reports = reports.withColumn("_ts_incident", dates.parse_timestamp(F.col("incident_date")))
    if "report_date" in reports.columns:
        reports = reports.withColumn("_ts_report", dates.parse_timestamp(F.col("report_date")))
    return first_by_load_order(reports, REPORT_KEY,
                               _present(reports, REPORT_COLUMNS + list(extra) + ["_ts_incident", "_ts_report"], REPORT_KEY))


def with_first_records(inputs: Inputs, calls: list[str] = ()) -> Inputs:
    """``inputs`` with calls and kept reports deduplicated, dated and located once, for jobs that read them many times.

    Calls have the default columns and those named in ``calls``.
    """
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    reports = exclusion.kept(exclusion.classify_exclusion(dedup_reports(inputs.reports), inputs.blocklist, vocab, "case_number",
                                                          exclusion.REPORT_TYPE_COLUMNS))
    return replace(inputs, first_calls=materialize(add_location(dedup_calls(inputs.calls, calls), "full_address_2")),
                   first_reports=materialize(add_location(reports, "full_address")))


def first_calls(inputs: Inputs, extra: list[str] = ()) -> DataFrame:
    """Deduplicated calls, as ``inputs`` holds them or from its table."""
    return dedup_calls(inputs.calls, extra) if inputs.first_calls is None else inputs.first_calls


def first_reports(inputs: Inputs) -> DataFrame:
    """Deduplicated reports, as ``inputs`` holds them (kept ones only, with ``exclusion_reason``) or from its table."""
    return dedup_reports(inputs.reports) if inputs.first_reports is None else inputs.first_reports


def located(df: DataFrame, raw_col: str, locality: config.Locality = config.Locality()) -> DataFrame:
    """Place keys for the address in ``raw_col``, unless the rows have them."""
    return df if "location_key" in df.columns else add_location(df, raw_col, locality)


def kept_reports(reports: DataFrame, inputs: Inputs) -> DataFrame:
    """Reports that the exclusion keeps; those with an ``exclusion_reason`` are not screened again."""
    if "exclusion_reason" not in reports.columns:
        vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
        reports = exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number", exclusion.REPORT_TYPE_COLUMNS)
    return exclusion.kept(reports)


def date_calls(calls: DataFrame) -> DataFrame:
    if "_ts_call" in calls.columns:
        return calls.withColumnRenamed("_ts_call", "event_ts")
    return calls.withColumn("event_ts", dates.parse_timestamp(F.col("time_of_call")))


def date_reports(reports: DataFrame, per_row_fallback: bool = True) -> DataFrame:
    """Incident date, falling back to the report date row by row (or never)."""
    inc = F.col("_ts_incident") if "_ts_incident" in reports.columns else dates.parse_timestamp(F.col("incident_date"))
    ts = inc
    if per_row_fallback and "report_date" in reports.columns:
        rep = F.col("_ts_report") if "_ts_report" in reports.columns else dates.parse_timestamp(F.col("report_date"))
        ts = F.coalesce(inc, rep)
    return reports.withColumn("event_ts", ts)


def in_window(start: dt.datetime, end: dt.datetime):
    return F.col("event_ts").between(dates.ts_literal(start), dates.ts_literal(end))


def flag_calls(calls: DataFrame, params: config.PersistentParams) -> DataFrame:
    """Adds the persistent filter flags and severity to dated calls."""
    sev = call_points(F.col("incident"), config.PERSISTENT_CALL_RULES)
    citizen = ~origin_is_self_initiated(F.col("how_reported")) if "how_reported" in calls.columns else F.lit(True)
    disp_ok = ~disposition_excluded(F.col("disposition")) if "disposition" in calls.columns else F.lit(True)
    return (
        calls.withColumn("_in_horizon", F.coalesce(in_window(params.horizon_start, params.horizon_end), F.lit(False)))
        .withColumn("severity", sev)
        .withColumn("_citizen", citizen)
        .withColumn("_disp_ok", disp_ok)
    )


def persistent_calls(inputs: Inputs, params: config.PersistentParams = config.PersistentParams()) -> DataFrame:
    """Kept calls of the persistent product with place keys."""
    return scored_calls(date_calls(first_calls(inputs)), params)


def scored_calls(dated: DataFrame, params: config.PersistentParams, min_severity: int = 1) -> DataFrame:
    """The calls that count, with place keys, among deduplicated and dated ones.

    With ``min_severity`` 0, calls of types without points count too.
    """
    calls = flag_calls(dated, params)
    calls = calls.where(F.col("_in_horizon") & (F.col("severity") >= min_severity) & F.col("_citizen") & F.col("_disp_ok"))
    calls = located(calls, "full_address_2", params.locality)
    return calls.where(F.col("location_key") != F.lit("")).drop("_in_horizon", "_citizen", "_disp_ok")


def screened_reports(inputs: Inputs, per_row_fallback: bool = True) -> DataFrame:
    """Deduplicated, dated reports with ``exclusion_reason`` (all dates)."""
    reports = date_reports(dedup_reports(inputs.reports), per_row_fallback)
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    return exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number", exclusion.REPORT_TYPE_COLUMNS)


def persistent_reports(inputs: Inputs, params: config.PersistentParams = config.PersistentParams(),
                       window: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Kept, scored reports of the persistent product with place keys."""
    return scored_reports(date_reports(first_reports(inputs), True), inputs, params, window)


def scored_reports(dated: DataFrame, inputs: Inputs, params: config.PersistentParams,
                   window: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """The reports that count, with place keys, among deduplicated and dated ones."""
    start, end = window or (params.horizon_start, params.horizon_end)
    reports = kept_reports(dated.where(in_window(start, end)), inputs)
    reports = reports.withColumn("offense_code", offense_code(F.col("nibrs_classification")))
    reports = reports.withColumn("severity", report_points(F.col("offense_code"), config.PERSISTENT_REPORT_POINTS))
    reports = located(reports.where(F.col("severity") > 0), "full_address", params.locality)
    return reports.where(F.col("location_key") != F.lit(""))


EVENT_COLUMNS = [
    "source", "district", "event_id", "event_ts", "location_key", "location_display", "incident_type",
    "severity", "decay", "iso_week", "year_month", "dow", "hour", "time_bin", "dom_band", "is_weekend",
]


def _call_events(calls: DataFrame) -> DataFrame:
    return calls.select(
        F.lit("CAD").alias("source"), "district", F.col("report_number_new").alias("event_id"), "event_ts",
        "location_key", "location_display", strip_ws(F.col("incident")).alias("incident_type"), "severity",
        F.col("pd_zone") if "pd_zone" in calls.columns else F.lit(None).cast("string").alias("pd_zone"),
        F.col("latitude") if "latitude" in calls.columns else F.lit(None).cast("string").alias("latitude"),
        F.col("longitude") if "longitude" in calls.columns else F.lit(None).cast("string").alias("longitude"),
        F.lit(None).cast("string").alias("incident_type_1"),
        F.lit(None).cast("string").alias("incident_type_2"),
        F.lit(None).cast("string").alias("incident_type_3"),
        "_folder_rank", "source_file", "source_row",
    )


def _report_events(reports: DataFrame) -> DataFrame:
    return reports.select(
        F.lit("RMS").alias("source"), "district", F.col("case_number").alias("event_id"), "event_ts",
        "location_key", "location_display", F.col("offense_code").alias("incident_type"), "severity",
        F.col("pd_zone") if "pd_zone" in reports.columns else F.lit(None).cast("string").alias("pd_zone"),
        F.lit(None).cast("string").alias("latitude"), F.lit(None).cast("string").alias("longitude"),
        *[F.col(c) if c in reports.columns else F.lit(None).cast("string").alias(c) for c in exclusion.REPORT_TYPE_COLUMNS],
        "_folder_rank", "source_file", "source_row",
    )


def enrich(events: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Adds decay and calendar features."""
    out = events.withColumn("decay", dates.decay_weight(F.col("event_ts"), anchor))
    for name, expr in dates.calendar_columns(F.col("event_ts")).items():
        out = out.withColumn(name, expr)
    return out


def unify(calls: DataFrame, reports: DataFrame, anchor: dt.datetime) -> DataFrame:
    """Union of kept calls and reports (no cross-source dedup) with decay and calendar features.

    Carries ``pd_zone``, raw coordinates, report type labels and load order for
    downstream jobs; ``EVENT_COLUMNS`` is the published projection.
    """
    return enrich(_call_events(calls).unionByName(_report_events(reports)), anchor)


def persistent_events(inputs: Inputs, params: config.PersistentParams = config.PersistentParams()) -> DataFrame:
    """The full event table of the persistent product."""
    return unify(persistent_calls(inputs, params), persistent_reports(inputs, params), params.anchor)
