"""Grid statistics stated in SQL (DuckDB dialect), for tests of the Spark plans."""

from __future__ import annotations

import math

from blockwatch import config
from blockwatch.operators.spatial import grid_shape, neighbour_offsets
from blockwatch.plans.persistent_sql import _EVENT_CTES, _plain_number

_BOX = config.BoundingBox()
_FX = config.FEET_PER_DEGREE * math.cos(math.radians(config.REFERENCE_LATITUDE))
_FY = config.FEET_PER_DEGREE


def _points_cte() -> str:
    lat, lon = _plain_number("latitude"), _plain_number("longitude")
    return f"""
, raw_points AS (
  SELECT district, event_id, severity, {lat} AS lat, {lon} AS lon FROM events_full WHERE source = 'CAD'
), points AS (
  SELECT district, event_id, severity, {_FX!r} * (lon - ({_BOX.lon_min})) AS x, {_FY!r} * (lat - {_BOX.lat_min}) AS y
  FROM raw_points
  WHERE lat BETWEEN {_BOX.lat_min} AND {_BOX.lat_max} AND lon BETWEEN {_BOX.lon_min} AND {_BOX.lon_max}
)"""


def _offsets_values(offsets) -> str:
    return ", ".join(f"({dc}, {dr})" for dc, dr in offsets)


def _gi_ctes(cell: float, distance: float) -> str:
    """CTEs ending in ``gi`` (col, row, x_i, gi_z) over the whole city grid; needs ``events_full``."""
    ncols, nrows = grid_shape(cell)
    n = ncols * nrows
    offs = neighbour_offsets(cell, distance, include_self=True)
    return _points_cte() + f"""
, counts AS (
  SELECT CAST(floor(x / {cell}) AS BIGINT) AS col, CAST(floor(y / {cell}) AS BIGINT) AS row, count(*) AS x_i
  FROM points GROUP BY ALL
), grid AS (
  SELECT range % {ncols} AS col, range // {ncols} AS row FROM range({n})
), offs(dc, dr) AS (VALUES {_offsets_values(offs)}
), filled AS (
  SELECT g.col, g.row, coalesce(c.x_i, 0) AS x_i FROM grid g LEFT JOIN counts c USING (col, row)
), moments AS (
  SELECT sum(x_i) / {n} AS mean, sqrt(sum(x_i * x_i) / {n} - (sum(x_i) / {n}) ^ 2) AS s FROM filled
), nb AS (
  SELECT f.col, f.row, sum(g.x_i) AS swx, count(*) AS sw
  FROM filled f JOIN offs o ON true
  JOIN filled g ON g.col = f.col + o.dc AND g.row = f.row + o.dr
  GROUP BY f.col, f.row
), gi AS (
  SELECT f.col, f.row, f.x_i,
         CASE WHEN m.s * sqrt(({n} * nb.sw - nb.sw * nb.sw) / {n - 1}) > 0
              THEN (nb.swx - m.mean * nb.sw) / (m.s * sqrt(({n} * nb.sw - nb.sw * nb.sw) / {n - 1})) ELSE 0 END AS gi_z
  FROM filled f JOIN nb USING (col, row) CROSS JOIN moments m
)"""


def getis_ord_sql(cell: float = 500.0, distance: float = 1000.0) -> str:
    return _EVENT_CTES + _gi_ctes(cell, distance) + """
SELECT CAST(col AS INTEGER) AS col, CAST(row AS INTEGER) AS row, CAST(x_i AS BIGINT) AS n_points, gi_z,
       CAST(CASE WHEN abs(gi_z) >= 2.576 THEN 99 WHEN abs(gi_z) >= 1.960 THEN 95 WHEN abs(gi_z) >= 1.645 THEN 90 ELSE 0 END
            * CASE WHEN gi_z < 0 THEN -1 ELSE 1 END AS INTEGER) AS band
FROM gi
WHERE x_i > 0 OR abs(gi_z) >= 1.645
"""


def local_moran_sql(cell: float = 500.0, distance: float = 1000.0) -> str:
    ncols, nrows = grid_shape(cell)
    n = ncols * nrows
    offs = neighbour_offsets(cell, distance, include_self=False)
    return _EVENT_CTES + _points_cte() + f"""
, counts AS (
  SELECT CAST(floor(x / {cell}) AS BIGINT) AS col, CAST(floor(y / {cell}) AS BIGINT) AS row, count(*) AS x_i
  FROM points GROUP BY ALL
), offs(dc, dr) AS (VALUES {_offsets_values(offs)}
), moments AS (
  SELECT sum(x_i) / {n} AS mean, sum(x_i * x_i) / {n} - (sum(x_i) / {n}) ^ 2 AS m2 FROM counts
), nb AS (
  SELECT c.col, c.row,
         count(*) FILTER (WHERE c.col + o.dc BETWEEN 0 AND {ncols - 1} AND c.row + o.dr BETWEEN 0 AND {nrows - 1}) AS k,
         coalesce(sum(g.x_i), 0) AS swx
  FROM counts c JOIN offs o ON true
  LEFT JOIN counts g ON g.col = c.col + o.dc AND g.row = c.row + o.dr
  GROUP BY c.col, c.row
), stats AS (
  SELECT c.col, c.row, c.x_i, c.x_i - m.mean AS z, nb.swx - m.mean * nb.k AS lag, m.m2
  FROM counts c JOIN nb USING (col, row) CROSS JOIN moments m
)
SELECT CAST(col AS INTEGER) AS col, CAST(row AS INTEGER) AS row, CAST(x_i AS BIGINT) AS n_points,
       z / m2 * lag AS local_i,
       CASE WHEN z > 0 AND lag > 0 THEN 'HH' WHEN z < 0 AND lag < 0 THEN 'LL' WHEN z > 0 AND lag < 0 THEN 'HL'
            WHEN z < 0 AND lag > 0 THEN 'LH' ELSE '' END AS quadrant
FROM stats
"""


def kernel_density_sql(cell: float = 100.0, radius: float = 500.0) -> str:
    reach = int(math.ceil(radius / cell)) + 1
    return _EVENT_CTES + _points_cte() + f"""
, cand AS (
  SELECT p.severity AS w, p.x, p.y, CAST(floor(p.x / {cell}) AS BIGINT) + dc.range AS col,
         CAST(floor(p.y / {cell}) AS BIGINT) + dr.range AS row
  FROM points p CROSS JOIN range({-reach}, {reach + 1}) dc CROSS JOIN range({-reach}, {reach + 1}) dr
), d AS (
  SELECT col, row, w, (x - (col + 0.5) * {cell}) ^ 2 + (y - (row + 0.5) * {cell}) ^ 2 AS d2 FROM cand
)
SELECT CAST(col AS INTEGER) AS col, CAST(row AS INTEGER) AS row,
       {3.0 / (math.pi * radius * radius)!r} * sum(w * (1 - d2 / {radius * radius}) ^ 2) AS density
FROM d WHERE d2 < {radius * radius} GROUP BY col, row
HAVING sum(w * (1 - d2 / {radius * radius}) ^ 2) > 0
"""


GETIS_ORD_SQL = getis_ord_sql()
LOCAL_MORAN_SQL = local_moran_sql()
KERNEL_DENSITY_SQL = kernel_density_sql()


def _centroid_ctes() -> str:
    """CTE ``centroids`` (location_key, lat, lon, x, y) from deduplicated calls; needs the keyed-call helpers."""
    from blockwatch.plans.cleaning_sql import _in_box, _key
    from blockwatch.plans.persistent_sql import _dedup

    lat, lon = _plain_number("latitude"), _plain_number("longitude")
    return f"""
, ccalls AS (
  SELECT {_key('full_address_2')} AS location_key, {lat} AS lat, {lon} AS lon FROM {_dedup('cad_calls', 'report_number_new')}
), centroids AS (
  SELECT location_key, avg(lat) AS lat, avg(lon) AS lon,
         {_FX!r} * (avg(lon) - ({_BOX.lon_min})) AS x, {_FY!r} * (avg(lat) - {_BOX.lat_min}) AS y
  FROM ccalls WHERE location_key <> '' AND {_in_box('lat', 'lon')} GROUP BY location_key
)"""


def priority_overlay_sql(n: int = 50, cell: float = 500.0, z_min: float = 1.96) -> str:
    from blockwatch.plans.persistent_sql import _PROFILE_CTES

    return _PROFILE_CTES + _gi_ctes(cell, 1000.0) + _centroid_ctes() + f"""
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY persistent_risk_score DESC, location_key) AS INTEGER) AS rank, location_key
  FROM profile ORDER BY persistent_risk_score DESC, location_key LIMIT {n}
)
SELECT t.rank, t.location_key, CAST(floor(c.x / {cell}) AS INTEGER) AS col, CAST(floor(c.y / {cell}) AS INTEGER) AS row,
       CASE WHEN c.location_key IS NULL THEN NULL ELSE coalesce(g.gi_z >= {z_min}, false) END AS in_priority_zone
FROM top t LEFT JOIN centroids c USING (location_key)
LEFT JOIN gi g ON g.col = CAST(floor(c.x / {cell}) AS BIGINT) AND g.row = CAST(floor(c.y / {cell}) AS BIGINT)
"""


def displacement_sql(inner_ft: float = 300.0, outer_ft: float = 900.0) -> str:
    from blockwatch.plans.panels_sql import _PANEL_CTES

    return _PANEL_CTES + _centroid_ctes() + f"""
, ring AS (
  SELECT a.location_key, b.location_key AS other FROM centroids a JOIN centroids b ON a.location_key <> b.location_key
  WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) BETWEEN {inner_ft} AND {outer_ft}
), dim AS (
  SELECT c.location_key, c.cycle_28day, c.prior FROM classified c JOIN centroids USING (location_key)
  WHERE c.classification = 'Diminishing'
), scored AS (
  SELECT d.location_key, d.cycle_28day, r.other, coalesce(p.score, 0) AS s
  FROM dim d JOIN ring r USING (location_key)
  LEFT JOIN panel p ON p.location_key = r.other AND p.cycle_28day = d.cycle_28day
), agg AS (
  SELECT location_key, cycle_28day, sum(s) AS ring_score FROM scored GROUP BY ALL
), cand AS (
  SELECT location_key, cycle_28day, other AS candidate FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key, cycle_28day ORDER BY s DESC, other) AS r FROM scored)
  WHERE r = 1 AND s > 0
)
SELECT d.location_key, d.cycle_28day, d.prior, CAST(coalesce(a.ring_score, 0) AS BIGINT) AS ring_score,
       coalesce(a.ring_score, 0) >= 0.5 * d.prior AS displacement_flag, c.candidate
FROM dim d LEFT JOIN agg a USING (location_key, cycle_28day) LEFT JOIN cand c USING (location_key, cycle_28day)
"""


PRIORITY_OVERLAY_SQL = priority_overlay_sql()
DISPLACEMENT_SQL = displacement_sql()
