"""The weekly cycle scores stated in SQL (DuckDB dialect), for tests of the Spark plan."""

from __future__ import annotations

from blockwatch import config
from blockwatch.plans.persistent_sql import (
    _dedup, _exclusion_ctes, _parse_ts, _plain_number, _rules, _standard, _cleaned_number,
)

_C = config.CycleParams()


def _decay(ts: str, anchor: str) -> str:
    age = f"date_sub('day', {ts}, TIMESTAMP '{anchor}')"
    return (f"CAST(CASE WHEN {ts} IS NULL THEN 0.0 WHEN {age} <= 28 THEN 1.0 WHEN {age} <= 90 THEN 0.75 "
            f"WHEN {age} <= 180 THEN 0.5 ELSE 0.25 END AS DOUBLE)")


def _report_points(code: str, value: str) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {v}" for k, v in config.CYCLE_REPORT_POINTS.items())
    larceny = ", ".join(f"'{c}'" for c in config.LARCENY_CODES)
    return (f"CASE WHEN {code} IN ({larceny}) AND coalesce({_plain_number(value)}, 0.0) < {config.LARCENY_MIN_VALUE} "
            f"THEN 0 ELSE CASE {code} {arms} ELSE 0 END END")


def cycle_scores_sql(p: config.CycleParams = _C) -> str:
    anchor = f"{p.analysis_date} 00:00:00"
    code = "regexp_extract(upper(regexp_replace(nibrs_classification, '^\\s+|\\s+$', '', 'g')), '^(\\d{2}[A-Z]|\\d{3})\\b', 1)"
    return f"""
WITH calls AS (
  SELECT *, {_parse_ts('time_of_call')} AS event_ts FROM {_dedup('cad_calls', 'report_number_new')}
), win AS (
  SELECT *, coalesce(lower(how_reported) = 'self-initiated', false) AS patrol FROM calls
  WHERE event_ts BETWEEN TIMESTAMP '{p.call_start} 00:00:00' AND TIMESTAMP '{p.call_end} 00:00:00'
    AND full_address_2 IS NOT NULL
), demand AS (
  SELECT full_address_2 AS location, {_rules('incident', config.CYCLE_CALL_RULES)} AS pts,
         {_decay('event_ts', anchor)} AS d
  FROM win WHERE NOT patrol
), call_agg AS (
  SELECT location, sum(pts * d) AS tier1_sum, count(*) AS raw_count, count_if(d = 1.0) AS citizen
  FROM demand WHERE pts > 0 GROUP BY location
), presence AS (
  SELECT full_address_2 AS location, count(*) AS self_init_count FROM win WHERE patrol GROUP BY 1
), reports AS (
  SELECT *, {_parse_ts('incident_date')} AS event_ts, {_cleaned_number('case_number')} AS cleaned
  FROM {_dedup('rms_reports', 'case_number')}
), {_exclusion_ctes('reports')}, kept AS (
  SELECT r.* FROM reports r
  LEFT JOIN flagged f ON f.district = r.district AND f.case_number IS NOT DISTINCT FROM r.case_number
  LEFT JOIN listed l ON l.district = r.district AND l.entry = {_standard('r.cleaned')}
  WHERE r.event_ts BETWEEN TIMESTAMP '{p.report_start} 00:00:00' AND TIMESTAMP '{p.report_end} 00:00:00'
    AND l.entry IS NULL AND f.district IS NULL
), scored AS (
  SELECT full_address AS location, {_report_points(code, 'total_value_stolen')} AS pts, {_decay('event_ts', anchor)} AS d
  FROM kept WHERE full_address IS NOT NULL
), report_agg AS (
  SELECT location, sum(pts * d) AS tier2_sum, count(*) AS rms_part1_count FROM scored WHERE pts > 0 GROUP BY location
)
SELECT c.location, CAST(c.tier1_sum AS DOUBLE) AS tier1_sum, c.raw_count, c.citizen AS citizen_incidents_current_cycle,
       CAST(coalesce(r.tier2_sum, 0) AS DOUBLE) AS tier2_sum, coalesce(r.rms_part1_count, 0) AS rms_part1_count,
       CAST(CASE WHEN c.citizen >= {p.boost_min_calls} THEN {p.boost} ELSE 1.0 END AS DOUBLE) AS location_boost,
       CAST((c.tier1_sum + coalesce(r.tier2_sum, 0))
            * CASE WHEN c.citizen >= {p.boost_min_calls} THEN {p.boost} ELSE 1.0 END AS DOUBLE) AS weighted_score,
       coalesce(s.self_init_count, 0) AS self_init_count, '{p.cycle_id}' AS cycle_id, '{p.cycle_id}' AS cycle_7day,
       regexp_replace('{p.cycle_id}', 'W[^W]*$', '') AS cycle_28day
FROM call_agg c LEFT JOIN report_agg r USING (location) LEFT JOIN presence s USING (location)
"""


CYCLE_SCORES_SQL = cycle_scores_sql()

PATROL_FEEDBACK_SQL = f"""
SELECT location, raw_count, self_init_count, self_init_count >= 2 * raw_count AS patrol_heavy
FROM ({CYCLE_SCORES_SQL})
"""

TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY weighted_score DESC, location) AS INTEGER) AS rank, *,
       replace(location, '"', '') AS "SingleLine"
FROM ({CYCLE_SCORES_SQL}) ORDER BY weighted_score DESC, location LIMIT 5
"""


def _decay_col(ts: str, anchor: str) -> str:
    age = f"date_sub('day', {ts}, CAST({anchor} AS TIMESTAMP))"
    return (f"CAST(CASE WHEN {ts} IS NULL THEN 0.0 WHEN {age} <= 28 THEN 1.0 WHEN {age} <= 90 THEN 0.75 "
            f"WHEN {age} <= 180 THEN 0.5 ELSE 0.25 END AS DOUBLE)")


def cycle_scores_backfill_sql(last_end: str = "2026-03-31", report_days_after: int = 14) -> str:
    code = "regexp_extract(upper(regexp_replace(nibrs_classification, '^\\s+|\\s+$', '', 'g')), '^(\\d{2}[A-Z]|\\d{3})\\b', 1)"
    return f"""
WITH weeks AS (
  SELECT cycle_id, start_date, end_date FROM cycle_calendar WHERE end_date <= DATE '{last_end}'
), calls AS (
  SELECT *, {_parse_ts('time_of_call')} AS event_ts FROM {_dedup('cad_calls', 'report_number_new')}
), win AS (
  SELECT c.*, w.cycle_id, w.end_date, coalesce(lower(c.how_reported) = 'self-initiated', false) AS patrol
  FROM calls c JOIN weeks w
    ON c.event_ts BETWEEN CAST(w.start_date AS TIMESTAMP) AND CAST(w.end_date AS TIMESTAMP)
  WHERE c.full_address_2 IS NOT NULL
), demand AS (
  SELECT cycle_id, full_address_2 AS location, {_rules('incident', config.CYCLE_CALL_RULES)} AS pts,
         {_decay_col('event_ts', 'end_date')} AS d
  FROM win WHERE NOT patrol
), call_agg AS (
  SELECT cycle_id, location, sum(pts * d) AS tier1_sum, count(*) AS raw_count, count_if(d = 1.0) AS citizen
  FROM demand WHERE pts > 0 GROUP BY ALL
), presence AS (
  SELECT cycle_id, full_address_2 AS location, count(*) AS self_init_count FROM win WHERE patrol GROUP BY ALL
), reports AS (
  SELECT *, {_parse_ts('incident_date')} AS event_ts, {_cleaned_number('case_number')} AS cleaned
  FROM {_dedup('rms_reports', 'case_number')}
), {_exclusion_ctes('reports')}, kept AS (
  SELECT r.* FROM reports r
  LEFT JOIN flagged f ON f.district = r.district AND f.case_number IS NOT DISTINCT FROM r.case_number
  LEFT JOIN listed l ON l.district = r.district AND l.entry = {_standard('r.cleaned')}
  WHERE l.entry IS NULL AND f.district IS NULL AND r.full_address IS NOT NULL
), scored AS (
  SELECT w.cycle_id, k.full_address AS location, {_report_points(code, 'k.total_value_stolen')} AS pts,
         {_decay_col('k.event_ts', 'w.end_date')} AS d
  FROM kept k JOIN weeks w
    ON k.event_ts BETWEEN CAST(w.start_date AS TIMESTAMP)
                      AND CAST(w.end_date + INTERVAL {report_days_after} DAY AS TIMESTAMP)
), report_agg AS (
  SELECT cycle_id, location, sum(pts * d) AS tier2_sum, count(*) AS rms_part1_count
  FROM scored WHERE pts > 0 GROUP BY ALL
)
SELECT c.cycle_id, c.location, CAST(c.tier1_sum AS DOUBLE) AS tier1_sum, c.raw_count,
       c.citizen AS citizen_incidents_current_cycle,
       CAST(coalesce(r.tier2_sum, 0) AS DOUBLE) AS tier2_sum, coalesce(r.rms_part1_count, 0) AS rms_part1_count,
       CAST(CASE WHEN c.citizen >= 3 THEN 1.25 ELSE 1.0 END AS DOUBLE) AS location_boost,
       CAST((c.tier1_sum + coalesce(r.tier2_sum, 0)) * CASE WHEN c.citizen >= 3 THEN 1.25 ELSE 1.0 END AS DOUBLE)
         AS weighted_score,
       coalesce(s.self_init_count, 0) AS self_init_count, c.cycle_id AS cycle_7day,
       regexp_replace(c.cycle_id, 'W[^W]*$', '') AS cycle_28day
FROM call_agg c LEFT JOIN report_agg r USING (cycle_id, location) LEFT JOIN presence s USING (cycle_id, location)
"""


CYCLE_SCORES_BACKFILL_SQL = cycle_scores_backfill_sql()

_OFFENSE = "regexp_extract(upper(regexp_replace(nibrs_classification, '^\\s+|\\s+$', '', 'g')), '^(\\d{2}[A-Z]|\\d{3})\\b', 1)"

PUBLISH_CYCLES_SQL = f"""
WITH weeks AS (
  SELECT cycle_id, start_date, end_date FROM cycle_calendar WHERE end_date <= DATE '2026-03-31'
), calls AS (
  SELECT *, {_parse_ts('time_of_call')} AS event_ts FROM {_dedup('cad_calls', 'report_number_new')}
), reports AS (
  SELECT *, {_parse_ts('incident_date')} AS event_ts, {_cleaned_number('case_number')} AS cleaned
  FROM {_dedup('rms_reports', 'case_number')}
), {_exclusion_ctes('reports')}, screened AS (
  SELECT r.event_ts, l.entry IS NOT NULL AS by_number, l.entry IS NULL AND f.district IS NOT NULL AS by_type,
         {_report_points(_OFFENSE, 'r.total_value_stolen')} AS pts
  FROM reports r
  LEFT JOIN flagged f ON f.district = r.district AND f.case_number IS NOT DISTINCT FROM r.case_number
  LEFT JOIN listed l ON l.district = r.district AND l.entry = {_standard('r.cleaned')}
), call_counts AS (
  SELECT w.cycle_id, count(*) AS n_calls,
         count_if(c.full_address_2 IS NOT NULL AND NOT coalesce(lower(c.how_reported) = 'self-initiated', false)
                  AND {_rules('incident', config.CYCLE_CALL_RULES)} > 0) AS n_scored_calls
  FROM calls c JOIN weeks w ON c.event_ts BETWEEN CAST(w.start_date AS TIMESTAMP) AND CAST(w.end_date AS TIMESTAMP) GROUP BY 1
), report_counts AS (
  SELECT w.cycle_id, count(*) AS n_reports, count_if(by_number) AS n_case_match, count_if(by_type) AS n_type_fallback,
         count_if(NOT by_number AND NOT by_type AND pts > 0) AS n_scored_reports
  FROM screened s JOIN weeks w
    ON s.event_ts BETWEEN CAST(w.start_date AS TIMESTAMP) AND CAST(w.end_date + INTERVAL 14 DAY AS TIMESTAMP) GROUP BY 1
), places AS (
  SELECT cycle_id, count(*) AS n_locations, first(location ORDER BY weighted_score DESC, location) AS top_location
  FROM ({CYCLE_SCORES_BACKFILL_SQL}) GROUP BY 1
)
SELECT w.cycle_id,
       CASE WHEN (SELECT max(source_date_end) FROM dv_blocklist) >= w.start_date THEN 'released' ELSE 'held' END AS status,
       coalesce(n_calls, 0), coalesce(n_reports, 0), coalesce(n_case_match, 0), coalesce(n_type_fallback, 0),
       coalesce(n_scored_calls, 0), coalesce(n_scored_reports, 0), coalesce(n_locations, 0), top_location
FROM weeks w LEFT JOIN call_counts USING (cycle_id) LEFT JOIN report_counts USING (cycle_id) LEFT JOIN places USING (cycle_id)
"""
