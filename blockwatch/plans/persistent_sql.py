"""The persistent event table and location profile stated in SQL (DuckDB dialect).

These statements restate the jobs in ``persistent`` independently, over views
named like the input tables, so tests can compare the Spark plans with them.
Repeated row expressions (trimming, date parsing, address keys) are spelled
out by the small builders below when the module loads.
"""

from __future__ import annotations

from blockwatch import config


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _parse_ts(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({s}, '%m/%d/%Y %H:%M') "
        f"WHEN regexp_full_match({s}, '\\d{{1,6}}(\\.\\d+)?') "
        f"THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST({s} AS DECIMAL(20,10)) * 86400, 0) AS BIGINT)) "
        f"END"
    )


def _trim_chars(x: str) -> str:
    return f"trim({x}, ' ,')"


def _cleaned_address(x: str, loc: config.Locality) -> str:
    s1 = _strip(f"regexp_replace({_strip(x)}, '^[,&]+', '')")
    s2 = _trim_chars(f"regexp_replace({s1}, '(?i),?\\s*{loc.city},?\\s*{loc.state}[,\\s]*\\d{{0,5}}\\s*$', '')")
    s3 = f"regexp_replace({_trim_chars(f'regexp_replace({s2}, {_UNIT}, {_EMPTY}, {_G})')}, '\\s+', ' ', 'g')"
    for long, short in config.STREET_SUFFIXES:
        s3 = f"regexp_replace({s3}, '(?i)\\b(?:{short}\\.?|{long})\\b', '{short}', 'g')"
    return s3


_UNIT = "'(?i)\\b(?:apt\\.?|unit|suite|ste\\.?|#)\\s*[\\w-]+'"
_EMPTY = "''"
_G = "'g'"


def _display(c: str) -> str:
    legs = f"list_filter(list_transform(string_split({c}, '&'), lambda x: trim(x, ' ,')), lambda x: x <> '')"
    ordered = (f"list_transform(list_sort(list_transform({legs}, lambda x, i: {{'k': lower(x), 'i': i, 'v': x}})), "
               f"lambda e: e.v)")
    block = "'^(\\d+)\\s+(.+)$'"
    street = f"trim(regexp_extract({c}, {block}, 2), ' ,')"
    hundred = f"CAST(TRY_CAST(regexp_extract({c}, {block}, 1) AS HUGEINT) // 100 * 100 AS VARCHAR)"
    return (
        f"CASE WHEN {c} IS NULL THEN '' "
        f"WHEN contains({c}, '&') THEN array_to_string({ordered}, ' & ') "
        f"WHEN regexp_matches({c}, {block}) THEN CASE WHEN {street} = '' THEN '' "
        f"ELSE {hundred} || ' Block ' || {street} END "
        f"WHEN regexp_matches({c}, '^[A-Za-z].+') THEN {c} ELSE '' END"
    )


def _rules(x: str, rules) -> str:
    t = f"lower({_strip(x)})"
    arms = " ".join(f"WHEN contains({t}, '{k}') THEN {v}" for k, v in rules)
    return f"coalesce(CASE {arms} ELSE 0 END, 0)"


def _load_rank() -> str:
    return ("CASE WHEN starts_with(source_file, 'yearly/') THEN 0 "
            "WHEN starts_with(source_file, 'monthly/') THEN 1 ELSE 2 END")


def _exclusion_ctes(reports: str) -> str:
    """CTEs ``vocab``, ``listed`` and ``flagged`` for a CTE of deduplicated reports named ``reports``."""
    return f"""vocab AS (
  SELECT DISTINCT v AS label FROM (
    SELECT lower({_strip('raw')}) AS v FROM incident_type_map
    UNION ALL SELECT lower({_strip('canonical')}) FROM incident_type_map
  ) WHERE v IS NOT NULL AND regexp_matches(v, '{"|".join(config.DV_VOCABULARY_KEYWORDS)}')
  UNION
  SELECT DISTINCT lower({_strip('v')}) FROM (
    SELECT incident AS v FROM call_type_categories UNION ALL SELECT incident_norm FROM call_type_categories
  ) WHERE lower(v) LIKE '%domestic%'
), listed AS (
  SELECT DISTINCT district, upper({_strip('case_number')}) AS entry FROM dv_blocklist
  WHERE upper({_strip('case_number')}) <> ''
), types AS (
  SELECT district, case_number, lower({_strip('unnest([incident_type_1, incident_type_2, incident_type_3])')}) AS t
  FROM {reports}
), flagged AS (
  SELECT DISTINCT district, case_number FROM types
  WHERE t IS NOT NULL AND t <> '' AND (regexp_matches(t, '{"|".join(config.DV_ROW_PATTERNS)}')
                                       OR t IN (SELECT label FROM vocab))
)"""


def _standard(cleaned: str) -> str:
    return f"CASE WHEN regexp_full_match({cleaned}, '\\d{{2}}-\\d{{6}}[A-Z]?') THEN {cleaned} ELSE '' END"


def _cleaned_number(x: str) -> str:
    return f"regexp_replace(upper({_strip(f'coalesce({x}, {_EMPTY})')}), '[^0-9A-Z\\-]', '', 'g')"


def _dedup(table: str, key: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY district, {key} "
            f"ORDER BY {_load_rank()}, source_file, source_row) AS rn FROM {table}) WHERE rn = 1)")


def _plain_number(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({s} AS DOUBLE) END"


_P = config.PersistentParams()
_START = _P.horizon_start.strftime("%Y-%m-%d %H:%M:%S")
_END = _P.horizon_end.strftime("%Y-%m-%d %H:%M:%S")
_ANCHOR = _P.anchor.strftime("%Y-%m-%d %H:%M:%S")
_REPORT_POINTS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in config.PERSISTENT_REPORT_POINTS.items())
_DV_ROW = "|".join(config.DV_ROW_PATTERNS)
_DV_KEYWORDS = "|".join(config.DV_VOCABULARY_KEYWORDS)
_SELF = ", ".join(f"'{v}'" for v in config.SELF_INITIATED)
_DISP = ", ".join(f"'{v}'" for v in config.EXCLUDED_DISPOSITIONS)
_BINS = ", ".join(f"'{b}'" for b in config.TIME_BINS)
_DOWS = ", ".join(f"'{d}'" for d in config.DOW_NAMES)

_EVENT_CTES = f"""
WITH calls AS (
  SELECT *, {_parse_ts('time_of_call')} AS event_ts, {_load_rank()} AS folder_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY district, report_number_new
                                     ORDER BY {_load_rank()}, source_file, source_row) AS rn FROM cad_calls)
  WHERE rn = 1
), kept_calls AS (
  SELECT 'CAD' AS source, district, report_number_new AS event_id, event_ts, {_strip('incident')} AS incident_type,
         {_rules('incident', config.PERSISTENT_CALL_RULES)} AS severity,
         {_cleaned_address('full_address_2', _P.locality)} AS addr, folder_rank, source_file, source_row, pd_zone,
         latitude, longitude
  FROM calls
  WHERE event_ts BETWEEN TIMESTAMP '{_START}' AND TIMESTAMP '{_END}'
    AND {_rules('incident', config.PERSISTENT_CALL_RULES)} > 0
    AND NOT coalesce(lower({_strip('how_reported')}) IN ({_SELF}), false)
    AND NOT coalesce(lower({_strip('disposition')}) IN ({_DISP}), false)
), reports AS (
  SELECT *, coalesce({_parse_ts('incident_date')}, {_parse_ts('report_date')}) AS event_ts,
         {_load_rank()} AS folder_rank,
         regexp_replace(upper({_strip("coalesce(case_number, '')")}), '[^0-9A-Z\\-]', '', 'g') AS cleaned
  FROM (SELECT *, row_number() OVER (PARTITION BY district, case_number
                                     ORDER BY {_load_rank()}, source_file, source_row) AS rn FROM rms_reports)
  WHERE rn = 1
), vocab AS (
  SELECT DISTINCT v AS label FROM (
    SELECT lower({_strip('raw')}) AS v FROM incident_type_map
    UNION ALL SELECT lower({_strip('canonical')}) FROM incident_type_map
  ) WHERE v IS NOT NULL AND regexp_matches(v, '{_DV_KEYWORDS}')
  UNION
  SELECT DISTINCT lower({_strip('v')}) FROM (
    SELECT incident AS v FROM call_type_categories UNION ALL SELECT incident_norm FROM call_type_categories
  ) WHERE lower(v) LIKE '%domestic%'
), listed AS (
  SELECT DISTINCT district, upper({_strip('case_number')}) AS entry FROM dv_blocklist
  WHERE upper({_strip('case_number')}) <> ''
), types AS (
  SELECT district, case_number, lower({_strip('unnest([incident_type_1, incident_type_2, incident_type_3])')}) AS t
  FROM reports
), flagged AS (
  SELECT DISTINCT district, case_number FROM types
  WHERE t IS NOT NULL AND t <> '' AND (regexp_matches(t, '{_DV_ROW}') OR t IN (SELECT label FROM vocab))
), kept_reports AS (
  SELECT 'RMS' AS source, r.district, r.case_number AS event_id, r.event_ts,
         regexp_extract(upper({_strip('r.nibrs_classification')}), '^(\\d{{2}}[A-Z]|\\d{{3}})\\b', 1) AS incident_type,
         {_cleaned_address('r.full_address', _P.locality)} AS addr, r.folder_rank, r.source_file, r.source_row, r.pd_zone
  FROM reports r
  LEFT JOIN flagged f ON f.district = r.district AND f.case_number IS NOT DISTINCT FROM r.case_number
  LEFT JOIN listed l ON l.district = r.district
       AND l.entry = CASE WHEN regexp_full_match(r.cleaned, '\\d{{2}}-\\d{{6}}[A-Z]?') THEN r.cleaned ELSE '' END
  WHERE r.event_ts BETWEEN TIMESTAMP '{_START}' AND TIMESTAMP '{_END}'
    AND l.entry IS NULL AND f.district IS NULL
), scored_reports AS (
  SELECT source, district, event_id, event_ts, incident_type,
         CASE incident_type {_REPORT_POINTS} ELSE 0 END AS severity, addr, folder_rank, source_file, source_row, pd_zone,
         NULL AS latitude, NULL AS longitude
  FROM kept_reports
), events AS (
  SELECT * FROM kept_calls UNION ALL SELECT * FROM scored_reports WHERE severity > 0
), keyed AS (
  SELECT *, {_display('addr')} AS location_display FROM events
), dated AS (
  SELECT *, date_sub('day', event_ts, TIMESTAMP '{_ANCHOR}') AS age
  FROM keyed WHERE location_display <> ''
), events_full AS (
  SELECT source, district, event_id, event_ts, lower(location_display) AS location_key, location_display,
       incident_type, CAST(severity AS INTEGER) AS severity,
       CAST(CASE WHEN age <= 28 THEN 1.0 WHEN age <= 90 THEN 0.75 WHEN age <= 180 THEN 0.5 ELSE 0.25 END AS DOUBLE) AS decay,
       strftime(event_ts, '%G-W%V') AS iso_week, strftime(event_ts, '%Y-%m') AS year_month,
       [{_DOWS}][isodow(event_ts)] AS dow, CAST(hour(event_ts) AS INTEGER) AS hour,
       [{_BINS}][hour(event_ts) // 4 + 1] AS time_bin,
       CASE WHEN day(event_ts) <= 10 THEN 'early (1-10)' WHEN day(event_ts) <= 20 THEN 'mid (11-20)'
            ELSE 'late (21-31)' END AS dom_band,
       isodow(event_ts) >= 6 AS is_weekend,
         folder_rank, source_file, source_row, pd_zone, latitude, longitude
  FROM dated
)"""

UNIFIED_EVENTS_SQL = _EVENT_CTES + """
SELECT source, district, event_id, event_ts, location_key, location_display, incident_type, severity, decay,
       iso_week, year_month, dow, hour, time_bin, dom_band, is_weekend
FROM events_full
"""


def _share(n: str, total: str) -> str:
    return f"CAST(CASE WHEN {total} > 0 THEN ((2000 * ({n}) + {total}) // (2 * {total})) / 1000.0 ELSE 0.0 END AS DOUBLE)"


def _ranked(labels, prefix: str) -> str:
    items = ", ".join(f"{{'n': {prefix}{i}, 'o': {-i}, 'l': '{lab}'}}" for i, lab in enumerate(labels))
    return f"list_sort([{items}], 'DESC')"


_DOW_COUNTS = ",\n    ".join(f"count_if(dow = '{d}') AS dw{i}" for i, d in enumerate(config.DOW_NAMES))
_TOD_COUNTS = ",\n    ".join(f"count_if(time_bin = '{b}') AS td{i}" for i, b in enumerate(config.TIME_BINS))
_DOM_COUNTS = ",\n    ".join(f"count_if(dom_band = '{b}') AS dm{i}" for i, (_, b) in enumerate(config.MONTH_BANDS))
_TOD_TOTAL = " + ".join(f"td{i}" for i in range(len(config.TIME_BINS)))
_W = config.RISK_WEIGHTS

_PROFILE_CTES = _EVENT_CTES + f"""
, firsts AS (
  SELECT location_key, location_display FROM (
    SELECT location_key, location_display, row_number() OVER (
             PARTITION BY location_key
             ORDER BY CASE WHEN source = 'CAD' THEN 0 ELSE 1 END, folder_rank, source_file, source_row) AS rn
    FROM events_full) WHERE rn = 1
), agg AS (
  SELECT location_key, count(*) AS total_incidents, count(DISTINCT iso_week) AS active_weeks_count,
    count(DISTINCT year_month) AS active_months_count,
    CAST(round(sum(decay), 3) AS DOUBLE) AS recency_weighted_incidents,
    CAST(round(sum(severity * decay), 3) AS DOUBLE) AS severity_weighted_incidents,
    count_if(event_ts > TIMESTAMP '{_ANCHOR}' - INTERVAL 90 DAY AND event_ts <= TIMESTAMP '{_ANCHOR}') AS last90,
    count_if(event_ts > TIMESTAMP '{_ANCHOR}' - INTERVAL 180 DAY
             AND event_ts <= TIMESTAMP '{_ANCHOR}' - INTERVAL 90 DAY) AS prior90,
    count_if(is_weekend) AS weekend, count_if(source = 'CAD') AS cad_count, count_if(source = 'RMS') AS rms_count,
    {_DOW_COUNTS},
    {_TOD_COUNTS},
    {_DOM_COUNTS}
  FROM events_full GROUP BY location_key
), modes AS (
  SELECT *, {_ranked(config.DOW_NAMES, 'dw')} AS dows, {_ranked(config.TIME_BINS, 'td')} AS tods,
         {_ranked([b for _, b in config.MONTH_BANDS], 'dm')} AS doms, {_TOD_TOTAL} AS tod_total
  FROM agg
), shaped AS (
  SELECT *,
    CASE WHEN prior90 = 0 THEN CASE WHEN last90 = 0 THEN 'flat' ELSE 'up' END
         WHEN last90 / prior90 >= 1.2 THEN 'up' WHEN last90 / prior90 <= 0.8 THEN 'down' ELSE 'flat' END AS trend_90d,
    {_share('weekend', 'total_incidents')} AS weekend_share,
    {_share('total_incidents - weekend', 'total_incidents')} AS weekday_share,
    CASE WHEN dows[1].n > 0 THEN dows[1].l ELSE '' END AS top_dow_1,
    {_share('CASE WHEN dows[1].n > 0 THEN dows[1].n ELSE 0 END', 'total_incidents')} AS top_dow_1_share,
    CASE WHEN dows[2].n > 0 THEN dows[2].l ELSE '' END AS top_dow_2,
    {_share('CASE WHEN dows[2].n > 0 THEN dows[2].n ELSE 0 END', 'total_incidents')} AS top_dow_2_share,
    CASE WHEN tods[1].n > 0 THEN tods[1].l ELSE '' END AS top_time_window_1,
    {_share('CASE WHEN tods[1].n > 0 THEN tods[1].n ELSE 0 END', 'tod_total')} AS top_time_window_1_share,
    CASE WHEN tods[2].n > 0 THEN tods[2].l ELSE '' END AS top_time_window_2,
    {_share('CASE WHEN tods[2].n > 0 THEN tods[2].n ELSE 0 END', 'tod_total')} AS top_time_window_2_share,
    CASE WHEN doms[1].n > 0 THEN doms[1].l ELSE '' END AS top_day_of_month_band
  FROM modes
), scaled AS (
  SELECT *,
    CASE WHEN max(total_incidents) OVER () = min(total_incidents) OVER () THEN 0.0
         ELSE (total_incidents - min(total_incidents) OVER ())
              / (max(total_incidents) OVER () - min(total_incidents) OVER ()) END AS f_n,
    CASE WHEN max(active_months_count) OVER () = min(active_months_count) OVER () THEN 0.0
         ELSE (active_months_count - min(active_months_count) OVER ())
              / (max(active_months_count) OVER () - min(active_months_count) OVER ()) END AS p_n,
    CASE WHEN max(recency_weighted_incidents) OVER () = min(recency_weighted_incidents) OVER () THEN 0.0
         ELSE (recency_weighted_incidents - min(recency_weighted_incidents) OVER ())
              / (max(recency_weighted_incidents) OVER () - min(recency_weighted_incidents) OVER ()) END AS r_n,
    CASE WHEN max(severity_weighted_incidents) OVER () = min(severity_weighted_incidents) OVER () THEN 0.0
         ELSE (severity_weighted_incidents - min(severity_weighted_incidents) OVER ())
              / (max(severity_weighted_incidents) OVER () - min(severity_weighted_incidents) OVER ()) END AS s_n
  FROM shaped
)
, profile AS (
SELECT s.location_key, f.location_display,
  CAST(round({_W[0]} * f_n + {_W[1]} * p_n + {_W[2]} * r_n + {_W[3]} * s_n, 4) AS DOUBLE) AS persistent_risk_score,
  total_incidents, active_weeks_count, active_months_count, recency_weighted_incidents, severity_weighted_incidents,
  trend_90d, weekend_share, weekday_share, top_dow_1, top_dow_1_share, top_dow_2, top_dow_2_share,
  top_time_window_1, top_time_window_1_share, top_time_window_2, top_time_window_2_share, top_day_of_month_band,
  CASE WHEN top_dow_1 = '' THEN '—' ELSE top_dow_1 END
    || CASE WHEN top_dow_2 <> '' THEN '+' || top_dow_2 ELSE '' END
    || ' / ' || CASE WHEN top_time_window_1 = '' THEN '—' ELSE top_time_window_1 END
    || ' / ' || CASE WHEN top_day_of_month_band = '' THEN '—' ELSE top_day_of_month_band END
    AS deployment_window_recommendation,
  CASE WHEN total_incidents >= 20 AND active_months_count >= 6 AND active_weeks_count >= 10 THEN 'high'
       WHEN total_incidents >= 8 AND active_months_count >= 3 THEN 'medium' ELSE 'low' END AS confidence_band,
  concat_ws('; ',
    CASE WHEN total_incidents < 8 THEN 'low-volume location (briefing caveat)' END,
    CASE WHEN rms_count = 0 THEN 'CAD-only (no RMS Part 1 confirmation)' END,
    CASE WHEN cad_count = 0 THEN 'RMS-only (no CAD disorder signal)' END,
    CASE WHEN top_time_window_1_share = 0.0 THEN 'time-of-day data sparse' END) AS notes
FROM scaled s JOIN firsts f USING (location_key)
)"""

PERSISTENT_HOTSPOTS_SQL = _PROFILE_CTES + "\nSELECT * FROM profile\n"

# Products derived from the profile.
RISK_CLASSES_SQL = _PROFILE_CTES + """
SELECT location_key, persistent_risk_score,
       CASE WHEN persistent_risk_score <= 0.50 THEN 1 WHEN persistent_risk_score <= 0.60 THEN 2
            WHEN persistent_risk_score <= 0.70 THEN 3 WHEN persistent_risk_score <= 0.85 THEN 4 ELSE 5 END AS risk_class
FROM profile
"""

DEPLOYMENT_TIERS_SQL = _PROFILE_CTES + """
SELECT location_key, confidence_band, persistent_risk_score,
       CASE WHEN confidence_band = 'high' AND persistent_risk_score >= 0.70 THEN 'A'
            WHEN confidence_band IN ('high', 'medium') AND persistent_risk_score >= 0.55 THEN 'B' ELSE 'C' END AS tier
FROM profile
"""

BRIEFING_TABLE_SQL = _PROFILE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY persistent_risk_score DESC, location_key) AS INTEGER) AS rank,
       location_display AS place, persistent_risk_score AS risk, total_incidents AS volume,
       active_months_count AS months, trend_90d AS trend,
       CASE WHEN top_dow_2 = '' THEN top_dow_1 ELSE top_dow_1 || '+' || top_dow_2 END AS days,
       top_time_window_1 AS time_bin, top_day_of_month_band AS month_band,
       CAST(round(weekend_share * 100, 1) AS DOUBLE) AS weekend_pct, confidence_band AS confidence
FROM profile ORDER BY persistent_risk_score DESC, location_key LIMIT 10
"""

# Products derived from the event table.
CITYWIDE_WEEKLY_TREND_SQL = _EVENT_CTES + """
SELECT iso_week, source, incident_type, count(*) AS n_events, CAST(sum(severity) AS BIGINT) AS severity_sum,
       CAST(sum(severity * decay) AS DOUBLE) AS decayed_sum
FROM events_full GROUP BY ALL
"""

POST_WORKLOAD_SQL = _EVENT_CTES + """
SELECT district,
       CASE WHEN pd_zone IS NULL OR regexp_replace(pd_zone, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
            ELSE regexp_replace(pd_zone, '^\\s+|\\s+$', '', 'g') END AS post,
       year_month, count_if(source = 'CAD') AS n_cad, count_if(source = 'RMS') AS n_rms,
       CAST(sum(severity) AS BIGINT) AS severity_sum, CAST(sum(severity * decay) AS DOUBLE) AS weighted,
       count(DISTINCT location_key) AS n_places
FROM events_full GROUP BY ALL
"""

YEAR_OVER_YEAR_SQL = _EVENT_CTES + """
, monthly AS (SELECT location_key, year_month, count(*) AS n FROM events_full GROUP BY ALL),
shifted AS (
  SELECT location_key, strftime(strptime(year_month || '-01', '%Y-%m-%d') + INTERVAL 12 MONTH, '%Y-%m') AS year_month,
         n AS n_prior_year FROM monthly)
SELECT location_key, year_month, coalesce(m.n, 0) AS n_events, coalesce(s.n_prior_year, 0) AS n_prior_year,
       CASE WHEN coalesce(s.n_prior_year, 0) = 0 THEN NULL
            ELSE CAST(round(100.0 * (coalesce(m.n, 0) - s.n_prior_year) / s.n_prior_year, 1) AS DOUBLE) END AS pct_change
FROM monthly m FULL JOIN shifted s USING (location_key, year_month)
WHERE year_month BETWEEN '2025-01' AND '2026-03'
"""

ASSIGN_CYCLES_SQL = _EVENT_CTES + """
SELECT e.source, e.district, e.event_id, c.cycle_id,
       CASE WHEN c.cycle_id IS NULL THEN NULL ELSE regexp_replace(c.cycle_id, 'W[^W]*$', '') END AS cycle_28day,
       CAST(year(e.event_ts) AS VARCHAR) AS ytd_label
FROM events_full e LEFT JOIN cycle_calendar c
  ON CAST(e.event_ts AS DATE) BETWEEN c.start_date AND c.end_date
"""

TEMPORAL_DISTRIBUTION_SQL = _EVENT_CTES + """
, long AS (
  SELECT location_key, 'time_bin' AS dimension, time_bin AS value FROM events_full
  UNION ALL SELECT location_key, 'dow', dow FROM events_full
  UNION ALL SELECT location_key, 'incident_type', incident_type FROM events_full
), counts AS (
  SELECT location_key, dimension, value, count(*) AS n FROM long GROUP BY ALL
  UNION ALL SELECT NULL, dimension, value, count(*) FROM long GROUP BY dimension, value
)
SELECT location_key, dimension, value, n, n / sum(n) OVER (PARTITION BY location_key, dimension) AS share
FROM counts
"""


_TARGETS = ", ".join(f"('{k}', {v})" for k, v in config.POST_TARGETS.items())

TOP_BY_POST_SQL = _PROFILE_CTES + f"""
, votes AS (
  SELECT location_key, district, {_strip('pd_zone')} AS post, count(*) AS n FROM events_full
  WHERE source = 'CAD' AND {_strip('pd_zone')} <> '' GROUP BY ALL
), home AS (
  SELECT location_key, district, post FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY n DESC, district, post) AS r FROM votes)
  WHERE r = 1
), targets(post, n) AS (VALUES {_TARGETS}
), ranked AS (
  SELECT h.district, h.post, p.location_key, p.persistent_risk_score,
         row_number() OVER (PARTITION BY h.district, h.post ORDER BY p.persistent_risk_score DESC, p.location_key) AS rank
  FROM profile p JOIN home h USING (location_key) WHERE p.confidence_band <> 'low'
)
SELECT r.district, r.post, CAST(r.rank AS INTEGER) AS rank, r.location_key, r.persistent_risk_score
FROM ranked r JOIN targets t USING (post) WHERE r.rank <= t.n
"""

_LOC = _P.locality
_B = config.BoundingBox()

GEOCODE_LOCATIONS_SQL = _PROFILE_CTES + f"""
, lines AS (
  SELECT location_key, location_display || ', {_LOC.city}, {_LOC.state}, {_LOC.postcode}' AS single_line FROM profile
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY single_line
                                 ORDER BY CASE WHEN status = 'M' THEN 0 ELSE 1 END, score DESC,
                                          lon NULLS FIRST, lat NULLS FIRST) AS r
    FROM gazetteer WHERE status IN ('M', 'T')) WHERE r = 1
), joined AS (
  SELECT l.location_key, l.single_line, b.status, b.match_addr, b.lon, b.lat, b.score,
         b.status IS NOT NULL AND b.lon IS NOT NULL AND b.lat IS NOT NULL AS ok
  FROM lines l LEFT JOIN best b USING (single_line)
)
SELECT location_key, single_line, CASE WHEN ok THEN status ELSE 'failed' END AS geocode_status,
       CASE WHEN ok THEN match_addr END AS match_addr, CASE WHEN ok THEN lon END AS lon,
       CASE WHEN ok THEN lat END AS lat, CASE WHEN ok THEN score END AS score,
       CASE WHEN ok THEN NOT (lat BETWEEN {_B.lat_min} AND {_B.lat_max} AND lon BETWEEN {_B.lon_min} AND {_B.lon_max})
       END AS outside_box
FROM joined
"""

# Features carry the 22 profile columns other than the key, plus the matched address.
POINT_FEATURES_SQL = f"""
SELECT location_key, lon, lat, CAST(23 AS INTEGER) AS n_attributes
FROM ({GEOCODE_LOCATIONS_SQL}) WHERE geocode_status <> 'failed'
"""
