"""Planar geometry on a local feet grid, expressed as grid-cell equi-joins.

Points are projected to feet around the south-west corner of the city box.
Proximity joins never compare all pairs: each side is keyed by grid cell
(a cell at least as wide as the search radius) and only neighbouring cells
are joined, then an exact distance filter applies.  Identical coordinates are
collapsed with a weight first, so a place with many calls at one point is a
single row in every spatial join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.rules import in_box
from blockwatch.functions.text import parse_double

BOX = config.BoundingBox()
FT = config.FEET_PER_DEGREE
COS_REF = math.cos(math.radians(config.REFERENCE_LATITUDE))


def feet_y(lat: Column, box: config.BoundingBox = BOX) -> Column:
    return F.lit(FT) * (lat - F.lit(box.lat_min))


def feet_x(lon: Column, box: config.BoundingBox = BOX) -> Column:
    return F.lit(FT * COS_REF) * (lon - F.lit(box.lon_min))


def with_valid_point(df: DataFrame, lat_col: str = "latitude", lon_col: str = "longitude",
                     box: config.BoundingBox = BOX) -> DataFrame:
    """Keeps rows whose text coordinates parse inside the box; adds lat, lon, x, y (feet)."""
    lat, lon = parse_double(F.col(lat_col)), parse_double(F.col(lon_col))
    out = df.withColumn("_lat", lat).withColumn("_lon", lon).where(in_box(F.col("_lat"), F.col("_lon"), box))
    return out.withColumn("x", feet_x(F.col("_lon"), box)).withColumn("y", feet_y(F.col("_lat"), box)).withColumnRenamed(
        "_lat", "lat").withColumnRenamed("_lon", "lon")


def cell_of(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    return F.floor(x / size).cast("long"), F.floor(y / size).cast("long")


def neighbour_cells(cx: Column, cy: Column, reach: int = 1) -> Column:
    """array<struct<ncx, ncy>> of the (2·reach+1)² cells around (cx, cy)."""
    offs = F.sequence(F.lit(-reach), F.lit(reach))
    return F.flatten(F.transform(offs, lambda dx: F.transform(
        offs, lambda dy: F.struct((cx + dx).alias("ncx"), (cy + dy).alias("ncy")))))


def near_pairs(left: DataFrame, right: DataFrame, radius: float, lkey: str, rkey: str,
               include_self: bool = True) -> DataFrame:
    """Pairs (lkey, rkey, d) with distance d <= radius, by a 3×3 grid-cell join.

    Both inputs carry x, y in feet; cells are ``radius`` wide.
    """
    lcx, lcy = cell_of(F.col("x"), F.col("y"), radius)
    l_ = left.select(F.col(lkey).alias("_lk"), F.col("x").alias("_lx"), F.col("y").alias("_ly"),
                     F.inline(neighbour_cells(lcx, lcy)))
    rcx, rcy = cell_of(F.col("x"), F.col("y"), radius)
    r_ = right.select(F.col(rkey).alias("_rk"), F.col("x").alias("_rx"), F.col("y").alias("_ry"),
                      rcx.alias("ncx"), rcy.alias("ncy"))
    j = l_.join(r_, ["ncx", "ncy"])
    d = F.sqrt((F.col("_lx") - F.col("_rx")) ** 2 + (F.col("_ly") - F.col("_ry")) ** 2)
    j = j.withColumn("d", d).where(F.col("d") <= radius)
    if not include_self:
        j = j.where(F.col("_lk") != F.col("_rk"))
    return j.select(F.col("_lk").alias(lkey + "_l" if lkey == rkey else lkey),
                    F.col("_rk").alias(rkey + "_r" if lkey == rkey else rkey), "d")


def point_segment_distance(px, py, x1, y1, x2, y2) -> Column:
    """Distance from a point to the closed segment between two endpoints."""
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(((px - x1) * dx + (py - y1) * dy) / len2)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    cx, cy = x1 + t * dx, y1 + t * dy
    return F.sqrt((px - cx) ** 2 + (py - cy) ** 2)


def point_in_ring(px: Column, py: Column, ring: Column, eps: float = 1e-12) -> Column:
    """True when (px, py) lies inside or on a closed ring of struct<lon, lat> (even-odd rule)."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), n - 1)

    def edge(i):
        a, b = F.element_at(ring, i), F.element_at(ring, i + 1)
        return F.struct(a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2"))

    edges = F.transform(idx, edge)

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((F.abs(cross) <= eps) & (px >= F.least(e["x1"], e["x2"]) - eps) & (px <= F.greatest(e["x1"], e["x2"]) + eps)
                & (py >= F.least(e["y1"], e["y2"]) - eps) & (py <= F.greatest(e["y1"], e["y2"]) + eps))

    def crosses(e):
        straddle = (e["y1"] > py) != (e["y2"] > py)
        xint = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddle & (px < xint)

    boundary = F.exists(edges, on_edge)
    n_cross = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    return boundary | (n_cross % 2 == 1)


def grid_shape(cell: float, box: config.BoundingBox = BOX) -> tuple[int, int]:
    """Number of columns and rows of ``cell``-foot squares covering the box."""
    width = FT * COS_REF * (box.lon_max - box.lon_min)
    height = FT * (box.lat_max - box.lat_min)
    return math.ceil(width / cell), math.ceil(height / cell)


def neighbour_offsets(cell: float, distance: float, include_self: bool) -> list[tuple[int, int]]:
    """Cell offsets whose centres lie within ``distance`` feet."""
    reach = int(distance // cell)
    out = []
    for dc in range(-reach, reach + 1):
        for dr in range(-reach, reach + 1):
            if (dc or dr or include_self) and (dc * dc + dr * dr) * cell * cell <= distance * distance:
                out.append((dc, dr))
    return out
