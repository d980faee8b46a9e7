"""Cycle panels and decisions stated in SQL (DuckDB dialect), for tests of the Spark plans."""

from __future__ import annotations

from blockwatch.plans.persistent_sql import _EVENT_CTES

_LAST_END = "2026-03-31"

_PANEL_CTES = _EVENT_CTES + f"""
, weeks AS (
  SELECT cycle_id, start_date, end_date, regexp_replace(cycle_id, 'W[^W]*$', '') AS cycle_28day FROM cycle_calendar
), cycles AS (
  SELECT cycle_28day, min(start_date) AS start_date, max(end_date) AS end_date FROM weeks GROUP BY cycle_28day
  HAVING max(end_date) <= DATE '{_LAST_END}'
), indexed AS (SELECT *, row_number() OVER (ORDER BY start_date) - 1 AS ci FROM cycles
), places AS (SELECT DISTINCT location_key FROM events_full
), sums AS (
  SELECT e.location_key, w.cycle_28day, sum(e.severity) AS score
  FROM events_full e JOIN weeks w ON CAST(e.event_ts AS DATE) BETWEEN w.start_date AND w.end_date GROUP BY ALL
), grid AS (
  SELECT p.location_key, c.cycle_28day, c.ci, CAST(coalesce(s.score, 0) AS BIGINT) AS score
  FROM places p CROSS JOIN indexed c LEFT JOIN sums s USING (location_key, cycle_28day)
), panel AS (
  SELECT *, CAST(coalesce(lag(score) OVER (PARTITION BY location_key ORDER BY ci), 0) AS BIGINT) AS prior FROM grid
), days AS (
  SELECT p.location_key, CAST(d.generate_series AS DATE) AS day
  FROM places p CROSS JOIN generate_series(
    (SELECT min(end_date) FROM weeks WHERE end_date <= DATE '{_LAST_END}') - INTERVAL 118 DAY,
    (SELECT max(end_date) FROM weeks WHERE end_date <= DATE '{_LAST_END}'), INTERVAL 1 DAY) AS d
), daily AS (
  SELECT location_key, CAST(event_ts AS DATE) AS day, sum(severity) AS x FROM events_full GROUP BY ALL
), series AS (
  SELECT d.location_key, d.day, coalesce(x, 0) AS x FROM days d LEFT JOIN daily USING (location_key, day)
), rolling AS (
  SELECT location_key, day, sum(x) OVER (PARTITION BY location_key ORDER BY day
                                         RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS s
  FROM series
), baseline AS (
  SELECT location_key, day, s,
         avg(s) OVER b AS baseline_mean, stddev_samp(s) OVER b AS baseline_sd
  FROM rolling
  WINDOW b AS (PARTITION BY location_key ORDER BY day
               RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), outliers AS (
  SELECT b.location_key, w.cycle_id, CAST(b.s AS BIGINT) AS score, b.baseline_mean, b.baseline_sd,
         coalesce(b.baseline_sd > 0 AND b.s > b.baseline_mean + 2 * b.baseline_sd, false) AS outlier
  FROM baseline b JOIN weeks w ON w.end_date = b.day
  WHERE w.end_date <= DATE '{_LAST_END}' AND b.s > 0
), ranked AS (
  SELECT *, count(*) FILTER (WHERE score > 0) OVER (PARTITION BY cycle_28day) AS n_pos,
         rank() OVER (PARTITION BY cycle_28day ORDER BY score DESC) - 1 AS higher
  FROM panel
), topped AS (
  SELECT *, score > 0 AND higher < 0.1 * n_pos AS top FROM ranked
), last_weeks AS (
  SELECT cycle_28day, arg_max(cycle_id, end_date) AS last_week FROM weeks GROUP BY cycle_28day
), classified AS (
  SELECT t.location_key, t.cycle_28day, t.score, t.prior,
    CASE WHEN t.top AND coalesce(lag(t.top, 1) OVER w, false) AND coalesce(lag(t.top, 2) OVER w, false) THEN 'Chronic'
         WHEN t.score > 0 AND t.prior > 0 THEN 'Persistent'
         WHEN (t.prior > 0 AND t.score >= 2 * t.prior) OR coalesce(o.outlier, false) THEN 'Emerging'
         WHEN t.prior > 0 AND t.score < 0.5 * t.prior THEN 'Diminishing'
         WHEN t.score > 0 THEN 'One-off' ELSE '' END AS classification
  FROM topped t JOIN last_weeks lw USING (cycle_28day)
  LEFT JOIN outliers o ON o.location_key = t.location_key AND o.cycle_id = lw.last_week
  WINDOW w AS (PARTITION BY t.location_key ORDER BY t.ci)
)"""

ROLLING_OUTLIERS_SQL = _PANEL_CTES + "\nSELECT * FROM outliers\n"

CLASSIFY_HOTSPOTS_SQL = _PANEL_CTES + "\nSELECT * FROM classified WHERE score > 0 OR prior > 0\n"

CYCLE_MOVERS_SQL = _PANEL_CTES + """
, changes AS (
  SELECT *, CASE WHEN prior = 0 THEN NULL ELSE CAST(round(100.0 * (score - prior) / prior, 1) AS DOUBLE) END AS pct
  FROM panel
), top_places AS (
  SELECT cycle_28day, CAST(row_number() OVER (PARTITION BY cycle_28day
                                              ORDER BY pct DESC, score DESC, location_key) AS INTEGER) AS rank,
         location_key, score, prior, pct AS pct_change
  FROM changes WHERE pct IS NOT NULL
), city AS (
  SELECT cycle_28day, CAST(sum(score) AS BIGINT) AS score, CAST(sum(prior) AS BIGINT) AS prior FROM panel GROUP BY ALL
)
SELECT cycle_28day, 0 AS rank, NULL AS location_key, score, prior,
       CASE WHEN prior = 0 THEN NULL ELSE CAST(round(100.0 * (score - prior) / prior, 1) AS DOUBLE) END AS pct_change
FROM city
UNION ALL SELECT * FROM top_places WHERE rank <= 10
"""

EFFECTIVENESS_SQL = _PANEL_CTES + """
, prev_top AS (
  SELECT location_key, ci, score FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_28day ORDER BY score DESC, location_key) AS r
    FROM panel WHERE score > 0) WHERE r <= 5
)
SELECT n.cycle_28day, p.location_key, p.score AS prior_score, n.score,
       CASE WHEN n.score = 0 THEN 'Resolved or Displaced' WHEN n.score < 0.75 * p.score THEN 'Possible Effect'
            ELSE 'No Observed Effect' END AS outcome
FROM prev_top p JOIN panel n ON n.location_key = p.location_key AND n.ci = p.ci + 1
"""

CYCLE_ROLLUP_SQL = _EVENT_CTES + f"""
, weeks AS (SELECT cycle_id, end_date FROM cycle_calendar WHERE end_date <= DATE '{_LAST_END}'
), periods AS (
  SELECT cycle_id, end_date, '7day' AS grain, end_date - INTERVAL 6 DAY AS start FROM weeks
  UNION ALL SELECT cycle_id, end_date, '28day', end_date - INTERVAL 27 DAY FROM weeks
  UNION ALL SELECT cycle_id, end_date, 'ytd', CAST(date_trunc('year', end_date) AS DATE) FROM weeks
), places AS (SELECT DISTINCT location_key FROM events_full
), sums AS (
  SELECT e.location_key, p.cycle_id, p.grain, sum(e.severity) AS score, count(*) AS volume,
         count_if(e.source = 'CAD') AS cad
  FROM events_full e JOIN periods p ON CAST(e.event_ts AS DATE) BETWEEN CAST(p.start AS DATE) AND p.end_date
  GROUP BY ALL
)
SELECT pl.location_key, p.cycle_id, p.grain, CAST(coalesce(s.score, 0) AS BIGINT) AS score,
       CAST(coalesce(s.volume, 0) AS BIGINT) AS volume,
       coalesce(s.cad, 0) / (date_diff('day', CAST(p.start AS DATE), p.end_date) + 1) AS calls_per_day
FROM places pl CROSS JOIN periods p LEFT JOIN sums s
  ON s.location_key = pl.location_key AND s.cycle_id = p.cycle_id AND s.grain = p.grain
"""
