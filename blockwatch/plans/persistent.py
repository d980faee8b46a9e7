"""Persistent-hotspot product: which places stay active over the horizon, and when.

``persistent_hotspots`` returns the ranked 23-column location profile.
``run_persistent`` is the production job: it writes the event fact table
(partitioned by month), the excluded reports, the profile, a briefing table and
a run summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.operators import events as ev
from blockwatch.operators import exclusion
from blockwatch.operators.funnel import filter_funnel as _funnel
from blockwatch.operators.profile import PROFILE_COLUMNS, location_profile
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()


def unified_events(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Kept calls and reports, one row each, with place, severity, decay and calendar features."""
    return ev.persistent_events(Inputs(spark, data_dir), params).select(*ev.EVENT_COLUMNS)


def persistent_hotspots(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Every place ranked by persistent risk, with trend, busiest times, confidence and notes."""
    return location_profile(ev.persistent_events(Inputs(spark, data_dir), params), params.anchor)


def filter_funnel(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Rows left after each filter stage, per feed."""
    return _funnel(Inputs(spark, data_dir), params)


def exclude_sensitive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated report with its standard case number and exclusion reason."""
    screened = ev.screened_reports(Inputs(spark, data_dir))
    return screened.select("district", "case_number", "standard_case_number", "exclusion_reason")


def location_keys(spark: SparkSession, data_dir: str, locality: config.Locality = config.Locality()) -> DataFrame:
    """Each distinct raw address of both feeds with its place key, display and row count."""
    inputs = Inputs(spark, data_dir)
    raw = inputs.calls.select(F.col("full_address_2").alias("raw_address")).unionByName(
        inputs.reports.select(F.col("full_address").alias("raw_address"))
    )
    counts = raw.where(F.col("raw_address").isNotNull()).groupBy("raw_address").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return add_location(counts, "raw_address", locality).select("raw_address", "location_display", "location_key",
                                                               "n_rows")


def address_repairs(spark: SparkSession, data_dir: str, locality: config.Locality = config.Locality()) -> DataFrame:
    """Raw addresses that the place rules misread or drop, with the place each one belongs to.

    Either key may be empty.  The list shows what a change to ``strict_tokens`` would move.
    """
    keys = location_keys(spark, data_dir, locality).drop("location_display")
    read = add_location(keys, "raw_address", locality, "corrected_key", "corrected_display", strict_tokens=True)
    return read.where(F.col("corrected_key") != F.col("location_key")).select(
        "raw_address", "location_key", "corrected_key", "n_rows")


def briefing_from_profile(profile: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` profile rows as rank, place, risk, volume, months, trend, days, bins and confidence."""
    top = profile.orderBy(F.desc("persistent_risk_score"), "location_key").limit(n)
    days = F.when(F.col("top_dow_2") == "", F.col("top_dow_1")).otherwise(
        F.concat(F.col("top_dow_1"), F.lit("+"), F.col("top_dow_2")))
    # The window runs over at most n rows, after the limit.
    w = Window.orderBy(F.desc("persistent_risk_score"), "location_key")
    return top.select(
        F.row_number().over(w).alias("rank"),
        F.col("location_display").alias("place"),
        F.col("persistent_risk_score").alias("risk"),
        F.col("total_incidents").alias("volume"),
        F.col("active_months_count").alias("months"),
        F.col("trend_90d").alias("trend"),
        days.alias("days"),
        F.col("top_time_window_1").alias("time_bin"),
        F.col("top_day_of_month_band").alias("month_band"),
        F.round(F.col("weekend_share") * 100, 1).alias("weekend_pct"),
        F.col("confidence_band").alias("confidence"),
    )


def briefing_table(spark: SparkSession, data_dir: str, n: int = 10, params: config.PersistentParams = P) -> DataFrame:
    """Top places as one command-staff table."""
    return briefing_from_profile(persistent_hotspots(spark, data_dir, params), n)


def risk_classes(spark: SparkSession, data_dir: str, bounds=config.RISK_CLASS_BOUNDS,
                 params: config.PersistentParams = P) -> DataFrame:
    """Map legend class 1..5 from the risk score; bounds are inclusive upper limits."""
    s = F.col("persistent_risk_score")
    cls = None
    for i, b in enumerate(bounds):
        cls = F.when(s <= b, F.lit(i + 1)) if cls is None else cls.when(s <= b, F.lit(i + 1))
    cls = cls.otherwise(F.lit(len(bounds)))
    return persistent_hotspots(spark, data_dir, params).select("location_key", "persistent_risk_score",
                                                              cls.alias("risk_class"))


def deployment_tier():
    """Tier A: high confidence and risk >= 0.70; B: high or medium and >= 0.55; else C."""
    s, b = F.col("persistent_risk_score"), F.col("confidence_band")
    return (F.when((b == "high") & (s >= 0.70), F.lit("A"))
            .when(b.isin("high", "medium") & (s >= 0.55), F.lit("B")).otherwise(F.lit("C")))


def deployment_tiers(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """The deployment tier of every persistent place."""
    return persistent_hotspots(spark, data_dir, params).select("location_key", "confidence_band",
                                                              "persistent_risk_score", deployment_tier().alias("tier"))


def calibrate_confidence(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Share of places per confidence band with activity in the follow-up window after the horizon."""
    inputs = Inputs(spark, data_dir)
    profile = location_profile(ev.persistent_events(inputs, params), params.anchor)
    later = config.PersistentParams(horizon_start=params.followup_start, horizon_end=params.followup_end,
                                    anchor=params.anchor, locality=params.locality)
    follow = ev.persistent_calls(inputs, later).select("location_key").unionByName(
        ev.persistent_reports(inputs, later).select("location_key")
    ).distinct().withColumn("_recurred", F.lit(True))
    joined = profile.select("location_key", "confidence_band").join(follow, "location_key", "left")
    return joined.groupBy("confidence_band").agg(
        F.count(F.lit(1)).alias("n_places"),
        F.count_if(F.coalesce(F.col("_recurred"), F.lit(False))).alias("n_recurred"),
    ).withColumn("recurrence_rate", F.col("n_recurred") / F.col("n_places"))


def run_persistent(spark: SparkSession, data_dir: str, out_dir: str, params: config.PersistentParams = P) -> dict:
    """Production run: writes events, excluded reports, the profile, a briefing table and a run summary.

    The events are computed once.  The written event table keeps months of
    earlier runs; the profile and the summary are of this run's events alone.
    """
    inputs = Inputs(spark, data_dir)
    events = materialize(ev.persistent_events(inputs, params))
    sinks.write_partitioned(events, f"{out_dir}/events", "year_month")
    screened = ev.screened_reports(inputs)
    sinks.write_table(exclusion.excluded(screened), f"{out_dir}/excluded_reports",
                      ["district", "case_number", "standard_case_number", "exclusion_reason", "source_file",
                       "source_row"])
    prof = materialize(location_profile(events, params.anchor))
    sinks.write_table(prof.orderBy(F.desc("persistent_risk_score"), "location_key"), f"{out_dir}/profile",
                      PROFILE_COLUMNS, fmt="csv")
    n_locations = prof.count()
    if n_locations == 0:
        raise ValueError("no locations were scored")
    brief = briefing_from_profile(prof, 10)
    sinks.write_table(brief, f"{out_dir}/briefing", brief.columns, fmt="csv")
    funnel = {f"{r['feed']}.{r['stage']}": r["n"] for r in filter_funnel(spark, data_dir, params).collect()}
    summary = {
        "product": "persistent_hotspots",
        "horizon_start": str(params.horizon_start), "horizon_end": str(params.horizon_end),
        "anchor": str(params.anchor), "locality": f"{params.locality.city}, {params.locality.state}",
        "stage_counts": funnel, "locations_scored": n_locations,
    }
    sinks.write_json_document(spark, summary, f"{out_dir}/run_summary")
    return summary


# The report exclusion stated in SQL over views named like the input tables (DuckDB dialect).
REPORT_EXCLUSION_SQL = r"""
WITH ordered AS (
  SELECT *, row_number() OVER (
           PARTITION BY district, case_number
           ORDER BY CASE WHEN starts_with(source_file, 'yearly/') THEN 0
                         WHEN starts_with(source_file, 'monthly/') THEN 1 ELSE 2 END,
                    source_file, source_row) AS rn
  FROM rms_reports
), reports AS (
  SELECT district, case_number, incident_type_1, incident_type_2, incident_type_3,
         regexp_replace(upper(regexp_replace(coalesce(case_number, ''), '^\s+|\s+$', '', 'g')),
                        '[^0-9A-Z\-]', '', 'g') AS cleaned
  FROM ordered WHERE rn = 1
), vocab AS (
  SELECT DISTINCT v AS label FROM (
    SELECT lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS v FROM incident_type_map
    UNION ALL SELECT lower(regexp_replace(canonical, '^\s+|\s+$', '', 'g')) FROM incident_type_map
  ) WHERE v IS NOT NULL
      AND regexp_matches(v, 'domestic|restraining|stalking|violation.*restraining|2c[:\s]*25|tro\b|fro\b')
  UNION
  SELECT DISTINCT lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) FROM (
    SELECT incident AS v FROM call_type_categories UNION ALL SELECT incident_norm FROM call_type_categories
  ) WHERE lower(v) LIKE '%domestic%'
), listed AS (
  SELECT DISTINCT district, upper(regexp_replace(case_number, '^\s+|\s+$', '', 'g')) AS entry
  FROM dv_blocklist WHERE upper(regexp_replace(case_number, '^\s+|\s+$', '', 'g')) <> ''
), types AS (
  SELECT district, case_number,
         lower(regexp_replace(unnest([incident_type_1, incident_type_2, incident_type_3]), '^\s+|\s+$', '', 'g')) AS t
  FROM reports
), flagged AS (
  SELECT DISTINCT district, case_number FROM types
  WHERE t IS NOT NULL AND t <> '' AND (
    regexp_matches(t, 'domestic\s*violence|domestic\s*dispute|2c[:\s]*25[\-\s]*21|restraining\s*order|\btro\b|\bfro\b|service\s*-?\s*tro')
    OR t IN (SELECT label FROM vocab))
), typed AS (
  SELECT r.district, r.case_number,
         CASE WHEN regexp_full_match(cleaned, '\d{2}-\d{6}[A-Z]?') THEN cleaned ELSE '' END AS standard_case_number,
         f.district IS NOT NULL AS dv_type
  FROM reports r LEFT JOIN flagged f
    ON f.district = r.district AND f.case_number IS NOT DISTINCT FROM r.case_number
)
SELECT t.district, t.case_number, t.standard_case_number,
       CASE WHEN t.standard_case_number <> '' AND l.entry IS NOT NULL THEN 'dv_case_match'
            WHEN t.dv_type THEN 'type_fallback' ELSE 'kept' END AS exclusion_reason
FROM typed t LEFT JOIN listed l ON l.district = t.district AND l.entry = t.standard_case_number
"""


def run_filter_funnel(spark: SparkSession, data_dir: str, out_path: str, params: config.PersistentParams = P) -> dict:
    """Writes the stage counts with the run parameters as one JSON document."""
    counts = [r.asDict() for r in filter_funnel(spark, data_dir, params).orderBy("feed", "stage_order").collect()]
    doc = {"horizon_start": str(params.horizon_start), "horizon_end": str(params.horizon_end),
           "anchor": str(params.anchor), "stages": counts}
    sinks.write_json_document(spark, doc, out_path)
    return doc


def run_unified_events(spark: SparkSession, data_dir: str, out_dir: str, params: config.PersistentParams = P) -> int:
    """Writes the event table partitioned by year_month, and returns its rows; only the months present are overwritten."""
    events = materialize(unified_events(spark, data_dir, params))
    sinks.write_partitioned(events, out_dir, "year_month")
    return events.count()


def run_exclude_sensitive_reports(spark: SparkSession, data_dir: str, quarantine_dir: str) -> DataFrame:
    """Writes excluded reports with their reason and load-order tags to a quarantine table; returns kept ones."""
    screened = ev.screened_reports(Inputs(spark, data_dir))
    sinks.write_table(exclusion.excluded(screened), quarantine_dir,
                      ["district", "case_number", "standard_case_number", "exclusion_reason", "source_file",
                       "source_row"])
    return exclusion.kept(screened)
