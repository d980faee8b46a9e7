"""Jobs on exported records stated in SQL over views named like the input tables (DuckDB dialect)."""

from blockwatch.plans.cleaning_sql import STAGE_EXPORTS_SQL
from blockwatch.plans.persistent import REPORT_EXCLUSION_SQL
from blockwatch.plans.persistent_sql import DEPLOYMENT_TIERS_SQL, PERSISTENT_HOTSPOTS_SQL, UNIFIED_EVENTS_SQL

_LOAD_ORDER = """CASE WHEN starts_with(source_file, 'yearly/') THEN 0
                      WHEN starts_with(source_file, 'monthly/') THEN 1 ELSE 2 END, source_file, source_row"""

_FIRST_COPIES = f"""
first_calls AS (
  SELECT *, report_number_new AS id FROM cad_calls
  QUALIFY row_number() OVER (PARTITION BY district, report_number_new ORDER BY {_LOAD_ORDER}) = 1
), first_reports AS (
  SELECT *, case_number AS id FROM rms_reports
  QUALIFY row_number() OVER (PARTITION BY district, case_number ORDER BY {_LOAD_ORDER}) = 1
)"""

PROPERTY_LOSS_SQL = rf"""
WITH staged AS ({STAGE_EXPORTS_SQL}), screened AS ({REPORT_EXCLUSION_SQL}), {_FIRST_COPIES}, valued AS (
  SELECT r.district, coalesce(s.year_month, 'unknown') AS month, r.total_value_stolen AS stolen,
         regexp_extract(upper(regexp_replace(coalesce(r.nibrs_classification, ''), '^\s+|\s+$', '', 'g')),
                        '^(\d{{2}}[A-Z]|\d{{3}})\b', 1) AS offense_code,
         try_cast(regexp_extract(regexp_replace(r.total_value_stolen, '[\s$,]', '', 'g'),
                                 '^[+-]?(\d+\.?\d*|\.\d+)$') AS double) AS value
  FROM first_reports r
  JOIN screened x ON x.district = r.district AND x.case_number IS NOT DISTINCT FROM r.id AND x.exclusion_reason = 'kept'
  JOIN staged s ON s.feed = 'rms' AND s.district = r.district AND s.id IS NOT DISTINCT FROM r.id
)
SELECT district, month, offense_code, count(*), count(value), coalesce(sum(value), 0.0),
       count(*) FILTER (value >= 500 AND offense_code BETWEEN '23A' AND '23H' AND regexp_matches(stolen, '[$,]'))
FROM valued GROUP BY ALL
"""

CYCLE_READINESS_SQL = rf"""
WITH staged AS ({STAGE_EXPORTS_SQL}), {_FIRST_COPIES}, dated AS (
  SELECT s.feed, s.district, s.event_ts::date AS day,
         trim(coalesce(c.full_address_2, r.full_address, ''), E' \t\r\n') = '' AS no_address,
         trim(coalesce(r.nibrs_classification, ''), E' \t\r\n') = '' AS no_offense
  FROM staged s
  LEFT JOIN first_calls c ON s.feed = 'cad' AND c.district = s.district AND c.id IS NOT DISTINCT FROM s.id
  LEFT JOIN first_reports r ON s.feed = 'rms' AND r.district = s.district AND r.id IS NOT DISTINCT FROM s.id
  WHERE s.event_ts IS NOT NULL
), listed AS (
  SELECT district, max(source_date_end) AS blocklist_end FROM dv_blocklist GROUP BY 1
), districts AS (
  SELECT district FROM cad_calls UNION SELECT district FROM rms_reports
), counted AS (
  SELECT d.district, w.cycle_id, w.start_date, any_value(l.blocklist_end) AS blocklist_end,
         count(*) FILTER (e.feed = 'cad' AND e.day <= w.end_date) AS n_calls, count(*) FILTER (e.feed = 'rms') AS n_reports,
         count(*) FILTER (e.feed = 'cad' AND e.day <= w.end_date AND no_address) AS c0,
         count(*) FILTER (e.feed = 'rms' AND no_address) AS r0, count(*) FILTER (e.feed = 'rms' AND no_offense) AS r1
  FROM districts d CROSS JOIN cycle_calendar w LEFT JOIN listed l USING (district)
  LEFT JOIN dated e ON e.district = d.district AND e.day BETWEEN w.start_date AND w.end_date + 14
  WHERE w.end_date <= DATE '2026-03-31' GROUP BY ALL
), shares AS (
  SELECT *, c0 / nullif(n_calls, 0) AS a, r0 / nullif(n_reports, 0) AS b, r1 / nullif(n_reports, 0) AS c FROM counted
), judged AS (
  SELECT *, (n_calls = 0)::int + (n_reports = 0)::int + (blocklist_end IS NULL OR blocklist_end < start_date)::int AS errors,
         coalesce(a > 0.1, false)::int + coalesce(b > 0.1, false)::int + coalesce(c > 0.2, false)::int AS warnings FROM shares
)
SELECT district, cycle_id, n_calls, n_reports, a, b, c, blocklist_end, errors, warnings,
       CASE WHEN errors > 0 THEN 'halt' WHEN warnings > 0 THEN 'caution' ELSE 'clear' END
FROM judged
"""

_CALL_FIELDS = """incident full_address_2 pd_zone grid time_of_call time_dispatched time_out time_in time_spent time_response
officer disposition response_type cad_notes latitude longitude""".split()
_REPORT_FIELDS = """incident_date incident_time report_date report_time incident_type_1 incident_type_2 incident_type_3 full_address
nibrs_classification total_value_stolen narrative officer_of_record case_status pd_zone grid""".split()


def _revisions(table: str, feed: str, number: str, origin: str, fields: list[str]) -> str:
    ranked = f"""SELECT *, {origin} AS origin, row_number() OVER (PARTITION BY district, {number}, {origin} ORDER BY {_LOAD_ORDER}) AS n,
                 count(*) OVER (PARTITION BY district, {number}, {origin}) AS copies FROM {table} WHERE {number} IS NOT NULL"""
    return " UNION ALL ".join(f"""
SELECT '{feed}', a.district, a.{number}, a.origin, '{field}', a.{field}, b.{field} FROM ({ranked}) a JOIN ({ranked}) b
ON a.n = 1 AND b.n = b.copies AND a.district = b.district AND a.{number} = b.{number} AND a.origin IS NOT DISTINCT FROM b.origin
WHERE a.{field} IS DISTINCT FROM b.{field}""" for field in fields)


REVISED_RECORDS_SQL = (
    _revisions("cad_calls", "cad", "report_number_new", r"lower(regexp_replace(how_reported, '^\s+|\s+$', '', 'g'))", _CALL_FIELDS)
    + " UNION ALL " + _revisions("rms_reports", "rms", "case_number", "NULL::varchar", _REPORT_FIELDS))

PATROL_SCHEDULE_SQL = f"""
WITH tiers AS ({DEPLOYMENT_TIERS_SQL}), profile AS ({PERSISTENT_HOTSPOTS_SQL}), events AS ({UNIFIED_EVENTS_SQL}), {_FIRST_COPIES},
votes AS (
  SELECT e.location_key, e.district, trim(c.pd_zone, E' \\t\\r\\n') AS post, count(*) AS n
  FROM events e JOIN first_calls c ON e.source = 'CAD' AND c.district = e.district AND c.id IS NOT DISTINCT FROM e.event_id
  WHERE trim(c.pd_zone, E' \\t\\r\\n') <> '' GROUP BY ALL
), home AS (
  SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY n DESC, district, post) = 1
), due AS (
  SELECT h.district, h.post, unnest([p.top_dow_1, p.top_dow_2]) AS dow, p.top_time_window_1 AS time_bin, location_key,
         CASE t.tier WHEN 'A' THEN 'Mandatory' ELSE 'Discretionary' END AS duty, p.persistent_risk_score AS risk
  FROM profile p JOIN tiers t USING (location_key) LEFT JOIN home h USING (location_key) WHERE t.tier IN ('A', 'B')
)
SELECT district, post, dow, time_bin,
       row_number() OVER (PARTITION BY district, post, dow, time_bin ORDER BY duty DESC, risk DESC, location_key),
       location_key, duty, risk
FROM due WHERE dow <> ''
"""
