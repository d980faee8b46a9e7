"""Spatial jobs: centroids, zones, street snapping, clusters, density and hot spots.

Geometry runs on a local feet grid (see ``operators.spatial``).  Statistics
on the fixed city grid (Getis-Ord Gi*, local Moran's I) use the whole grid,
empty cells included, with global moments from a one-row aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.functions.text import is_blank, parse_double
from blockwatch.operators import events as ev
from blockwatch.operators import panel as pn
from blockwatch.operators import spatial as sp
from blockwatch.operators.joins import growing
from blockwatch.operators.profile import PROFILE_COLUMNS, location_profile
from blockwatch.operators.graph import connected_components
from blockwatch.sources import sinks
from blockwatch.session import materialize
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()
BOX = config.BoundingBox()


# ---------------------------------------------------------------- points


def centroids(inputs: Inputs, params: config.PersistentParams = P, box: config.BoundingBox = BOX) -> DataFrame:
    calls = ev.located(ev.first_calls(inputs), "full_address_2", params.locality)
    pts = sp.with_valid_point(calls.where(F.col("location_key") != ""), box=box)
    return pts.groupBy("location_key").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                           F.count(F.lit(1)).alias("n_points"))


def location_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean coordinates of each place's calls, ignoring points outside the city box."""
    return centroids(Inputs(spark, data_dir))


def demand_points(inputs: Inputs, params: config.PersistentParams = P) -> DataFrame:
    """Demand-call events with a valid point, in feet."""
    events = ev.persistent_events(inputs, params).where(F.col("source") == "CAD")
    return sp.with_valid_point(events)


# ---------------------------------------------------------------- zones


def zones_holding(points: DataFrame, zones: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Rows of ``points`` (lat, lon, ...) once for each zone they lie in or on, as ``zone`` (zone_id, district, post)."""
    lons, lats = F.col("ring.lon"), F.col("ring.lat")
    low, high = (lambda v: F.floor(F.array_min(v) / cell_deg)), (lambda v: F.floor(F.array_max(v) / cell_deg))
    cells = zones.select(F.struct("zone_id", "district", "post").alias("zone"), "ring",
                         F.explode(F.sequence(low(lons), high(lons))).alias("_cx"), low(lats).alias("_low"), high(lats).alias("_high"))
    cells = cells.select("zone", "ring", "_cx", F.explode(F.sequence("_low", "_high")).alias("_cy"))
    points = points.withColumn("_cx", F.floor(F.col("lon") / cell_deg)).withColumn("_cy", F.floor(F.col("lat") / cell_deg))
    return points.join(cells, ["_cx", "_cy"]).where(sp.point_in_ring(F.col("lon"), F.col("lat"), F.col("ring"))).drop("_cx", "_cy", "ring")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills a missing patrol post from the zone polygon containing the call's point."""
    inputs = Inputs(spark, data_dir)
    calls = ev.dedup_calls(inputs.calls).where(is_blank(F.col("pd_zone"))).select(
        "district", "report_number_new", parse_double(F.col("latitude")).alias("lat"), parse_double(F.col("longitude")).alias("lon"))
    pts = calls.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = zones_holding(pts, inputs.zones).groupBy(F.col("district").alias("_d"), F.col("report_number_new").alias("_n")).agg(
        F.min("zone").alias("_z"))
    same = F.col("district").eqNullSafe(F.col("_d")) & F.col("report_number_new").eqNullSafe(F.col("_n"))
    return pts.join(best, same, "left").select("district", "report_number_new", F.col("_z.zone_id").alias("zone_id"),
                                               F.col("_z.post").cast("int").alias("post"))


# ---------------------------------------------------------------- streets


def snap_to_streets(spark: SparkSession, data_dir: str, max_ft: float = 150.0) -> DataFrame:
    """Snaps valid call points to the nearest street segment within ``max_ft`` and totals per segment."""
    inputs = Inputs(spark, data_dir)
    pts = sp.with_valid_point(ev.dedup_calls(inputs.calls))
    # Identical points are snapped once, with their multiplicity.
    locs = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    seg = inputs.segments.select(
        "segment_id", "street", sp.feet_x(F.col("lon1")).alias("x1"), sp.feet_y(F.col("lat1")).alias("y1"),
        sp.feet_x(F.col("lon2")).alias("x2"), sp.feet_y(F.col("lat2")).alias("y2"))
    cell = F.lit(max_ft)
    seg_cells = seg.select(
        "*", F.explode(F.sequence(F.floor((F.least("x1", "x2") - max_ft) / cell),
                                  F.floor((F.greatest("x1", "x2") + max_ft) / cell))).alias("cx"))
    seg_cells = seg_cells.select("*", F.explode(F.sequence(F.floor((F.least("y1", "y2") - max_ft) / cell),
                                                           F.floor((F.greatest("y1", "y2") + max_ft) / cell))).alias("cy"))
    lc = locs.withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell))
    j = lc.join(seg_cells.drop(), ["cx", "cy"])
    j = j.withColumn("d", sp.point_segment_distance(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"),
                                                    F.col("y2"))).where(F.col("d") <= max_ft)
    best = j.groupBy("x", "y", "w").agg(F.min_by(F.struct("segment_id", "street", "d"),
                                                 F.struct("d", "segment_id")).alias("_b"))
    return best.groupBy(F.col("_b.segment_id").alias("segment_id"), F.col("_b.street").alias("street")).agg(
        F.sum("w").alias("n_points"), (F.sum(F.col("_b.d") * F.col("w")) / F.sum("w")).alias("mean_offset_ft"))


# ---------------------------------------------------------------- clusters


#: Parts of a cell's side by which cells are compared before any of their points are.
CELL_PARTS = 8


def density_clusters(spark: SparkSession, pts: DataFrame, eps: float = 50.0, min_points: int = 5) -> DataFrame:
    """Density clusters of (district, event_id, x, y) points.

    A point is core when at least ``min_points`` points (itself included) lie
    within ``eps``; core points within ``eps`` of each other share a cluster,
    transitively; a non-core point within ``eps`` of a core point joins the
    cluster of its nearest core point.

    Points of one grid cell are always within ``eps`` of each other.  So a cell
    that holds ``min_points`` is core as a whole, neighbours are counted only
    for the few points of other cells, and clusters are chains of cells.
    """
    part = eps / 1.4143 / CELL_PARTS  # a cell's diagonal is just under eps
    key = F.struct("district", "event_id")
    pts = materialize(pts)
    locs = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min(key).alias("first")).select(
        "*", *(F.floor(F.col(c) / part).alias(f"p{c}") for c in "xy")).select(
        "*", *(F.floor(F.col(f"p{c}") / CELL_PARTS).alias(f"c{c}") for c in "xy"))
    full = locs.groupBy("cx", "cy").agg((F.sum("w") >= min_points).alias("full"))
    locs = materialize(locs.join(growing(full), ["cx", "cy"]))

    # Each location of a cell that isn't full, with all that lies within eps.
    few = locs.where(~F.col("full")).select(
        F.col("x").alias("x0"), F.col("y").alias("y0"), F.inline(sp.neighbour_cells(F.col("cx"), F.col("cy"), 2)))
    apart = F.sqrt((F.col("x") - F.col("x0")) ** 2 + (F.col("y") - F.col("y0")) ** 2)
    near = materialize(growing(few).join(locs.withColumnsRenamed({"cx": "ncx", "cy": "ncy"}), ["ncx", "ncy"]).withColumn("d", apart)
                       .where(F.col("d") <= eps).select("x0", "y0", "x", "y", "w", "first", "full", "d", "ncx", "ncy"))
    dense = materialize(near.groupBy("x0", "y0").agg(F.sum("w").alias("n")).where(F.col("n") >= min_points).select(
        F.col("x0").alias("x"), F.col("y0").alias("y"), F.lit(True).alias("dense")))
    core = materialize(locs.join(growing(dense), ["x", "y"], "left").where(F.col("full") | F.col("dense")).select(
        "x", "y", "first", "px", "py", "cx", "cy", _cell_id("cx", "cy").alias("cell")))

    labels = connected_components(spark, _linked_cells(core, eps, part),
                                  core.groupBy(F.col("cell").alias("node")).agg(F.min("first").alias("label")))
    labels = labels.withColumnRenamed("node", "cell")
    # Other locations join the cell of their nearest core location (ties: that one's first point).
    border = (near.join(growing(dense), ["x", "y"], "left").where(F.col("full") | F.col("dense"))
              .withColumn("cell", _cell_id("ncx", "ncy")).groupBy("x0", "y0").agg(
                  F.min_by("cell", F.struct("d", "first")).alias("cell"))
              .withColumnsRenamed({"x0": "x", "y0": "y"}).join(growing(core.select("x", "y")), ["x", "y"], "left_anti"))
    member = core.select("x", "y", "cell", F.lit(True).alias("core")).unionByName(
        border.select("x", "y", "cell", F.lit(False).alias("core"))).join(growing(labels), "cell")
    return pts.join(growing(member), ["x", "y"], "left").select(
        "district", "event_id",
        F.when(F.col("label").isNotNull(), F.concat_ws("/", F.col("label.district"), F.col("label.event_id"))).alias("cluster_id"),
        F.coalesce("core", F.lit(False)).alias("is_core"))


def _cell_id(cx: str, cy: str) -> Column:
    return F.shiftleft(F.col(cx), 32).bitwiseOR(F.col(cy).bitwiseAND(F.lit((1 << 32) - 1)))


def _linked_cells(core: DataFrame, eps: float, part: float) -> DataFrame:
    """Pairs (src, dst) of cells with core locations within ``eps`` of each other.

    Cells are cut into parts.  Most pairs are settled by two parts that are
    near enough wherever their points lie; points are compared only between
    parts of the other pairs that may be near enough.
    """
    parts = materialize(core.select("cell", "cx", "cy", "px", "py").distinct())
    right = parts.select(F.col("cell").alias("dst"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy"),
                         F.col("px").alias("qx"), F.col("py").alias("qy"))
    left = parts.select(F.col("cell").alias("src"), "px", "py", F.inline(sp.neighbour_cells(F.col("cx"), F.col("cy"), 2)))
    dx, dy = F.abs(F.col("px") - F.col("qx")), F.abs(F.col("py") - F.col("qy"))
    most = ((dx + 1) ** 2 + (dy + 1) ** 2) * part**2
    least = (F.greatest(dx - 1, F.lit(0)) ** 2 + F.greatest(dy - 1, F.lit(0)) ** 2) * part**2
    maybe = growing(left).join(right, ["ncx", "ncy"]).where(F.col("src") < F.col("dst")).where(least <= eps**2)
    sure = materialize(maybe.where(most <= eps**2).select("src", "dst").distinct())
    a = core.select(F.col("cell").alias("src"), "px", "py", F.col("x").alias("x0"), F.col("y").alias("y0"))
    b = core.select(F.col("cell").alias("dst"), F.col("px").alias("qx"), F.col("py").alias("qy"), "x", "y")
    apart = F.sqrt((F.col("x") - F.col("x0")) ** 2 + (F.col("y") - F.col("y0")) ** 2)
    compared = (maybe.select("src", "dst", "px", "py", "qx", "qy").join(growing(sure), ["src", "dst"], "left_anti")
                .join(growing(a), ["src", "px", "py"]).join(growing(b), ["dst", "qx", "qy"]).where(apart <= eps))
    return sure.unionByName(compared.select("src", "dst").distinct())


def cluster_points(spark: SparkSession, data_dir: str, eps: float = 50.0, min_points: int = 5) -> DataFrame:
    """Density clusters of demand-call points (core points within ``eps`` chain; border points join the nearest core)."""
    pts = demand_points(Inputs(spark, data_dir)).select("district", "event_id", "x", "y")
    return density_clusters(spark, pts, eps, min_points)


# ---------------------------------------------------------------- density


def kernel_density(spark: SparkSession, data_dir: str, cell: float = 100.0, radius: float = 500.0) -> DataFrame:
    """Severity-weighted quartic kernel density on a square grid."""
    pts = demand_points(Inputs(spark, data_dir))
    locs = pts.groupBy("x", "y").agg(F.sum("severity").cast("double").alias("w"))
    reach = int(math.ceil(radius / cell)) + 1
    cx, cy = sp.cell_of(F.col("x"), F.col("y"), cell)
    cand = locs.select("x", "y", "w", F.inline(sp.neighbour_cells(cx, cy, reach)))
    d2 = (F.col("x") - (F.col("ncx") + 0.5) * cell) ** 2 + (F.col("y") - (F.col("ncy") + 0.5) * cell) ** 2
    r2 = radius * radius
    k = F.col("w") * (1 - d2 / r2) ** 2
    dens = cand.where(d2 < r2).groupBy(F.col("ncx").cast("int").alias("col"), F.col("ncy").cast("int").alias("row")).agg(
        (F.lit(3.0 / (math.pi * r2)) * F.sum(k)).alias("density"))
    return dens.where(F.col("density") > 0)


# ---------------------------------------------------------------- grid statistics


def cell_counts(points: DataFrame, cell: float) -> DataFrame:
    cx, cy = sp.cell_of(F.col("x"), F.col("y"), cell)
    return points.groupBy(cx.alias("col"), cy.alias("row")).agg(F.count(F.lit(1)).alias("x_i"))


def _neighbour_sums(counts: DataFrame, offsets, ncols: int, nrows: int) -> DataFrame:
    """Σ x_j over neighbour cells j of every cell that has a non-empty neighbour."""
    offs = F.array(*[F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr in offsets])
    spread = counts.select("x_i", F.inline(F.transform(offs, lambda o: F.struct(
        (F.col("col") + o["dc"]).alias("col"), (F.col("row") + o["dr"]).alias("row")))))
    spread = spread.where(F.col("col").between(0, ncols - 1) & F.col("row").between(0, nrows - 1))
    return spread.groupBy("col", "row").agg(F.sum("x_i").alias("swx"))


def _n_neighbours(offsets, ncols: int, nrows: int):
    """Number of in-grid neighbour cells of (col, row), folded over the offset list."""
    offs = F.array(*[F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr in offsets])
    inside = lambda o: (F.col("col") + o["dc"]).between(0, ncols - 1) & (F.col("row") + o["dr"]).between(0, nrows - 1)
    return F.aggregate(offs, F.lit(0), lambda acc, o: acc + F.when(inside(o), 1).otherwise(0))


def grid_frame(spark: SparkSession, counts: DataFrame, cell: float, box: config.BoundingBox = BOX) -> tuple:
    """Every cell of the box grid with its count (0 when empty) and the grid shape."""
    ncols, nrows = sp.grid_shape(cell, box)
    grid = spark.range(ncols * nrows).select((F.col("id") % ncols).alias("col"), (F.col("id") / ncols).cast("long").alias("row"))
    full = grid.join(counts, ["col", "row"], "left").fillna({"x_i": 0})
    return full, ncols, nrows


def getis_ord_cells(spark: SparkSession, points: DataFrame, cell: float = 500.0, distance: float = 1000.0,
                    box: config.BoundingBox = BOX) -> DataFrame:
    counts = cell_counts(points, cell)
    full, ncols, nrows = grid_frame(spark, counts, cell, box)
    n = ncols * nrows
    offsets = sp.neighbour_offsets(cell, distance, include_self=True)
    moments = counts.agg((F.coalesce(F.sum("x_i"), F.lit(0)) / n).alias("_mean"),
                         F.coalesce(F.sum(F.col("x_i") ** 2), F.lit(0)).alias("_sq"))
    moments = moments.withColumn("_s", F.sqrt(F.col("_sq") / n - F.col("_mean") ** 2))
    sums = _neighbour_sums(counts, offsets, ncols, nrows)
    g = full.join(sums, ["col", "row"], "left").fillna({"swx": 0}).crossJoin(F.broadcast(moments))
    sw = _n_neighbours(offsets, ncols, nrows)
    g = g.withColumn("_sw", sw)
    den = F.col("_s") * F.sqrt((F.lit(n) * F.col("_sw") - F.col("_sw") ** 2) / F.lit(n - 1))
    z = F.when(den > 0, (F.col("swx") - F.col("_mean") * F.col("_sw")) / den).otherwise(F.lit(0.0))
    band = (F.when(F.abs(z) >= 2.576, 99).when(F.abs(z) >= 1.960, 95).when(F.abs(z) >= 1.645, 90).otherwise(0)
            * F.when(z < 0, -1).otherwise(1))
    g = g.withColumn("gi_z", z).withColumn("band", band.cast("int"))
    return g.where((F.col("x_i") > 0) | (F.col("band") != 0)).select(
        F.col("col").cast("int"), F.col("row").cast("int"), F.col("x_i").cast("long").alias("n_points"), "gi_z", "band")


def getis_ord(spark: SparkSession, data_dir: str, cell: float = 500.0, distance: float = 1000.0) -> DataFrame:
    """Getis-Ord Gi* hot and cold spots of demand-call counts on the city grid."""
    return getis_ord_cells(spark, demand_points(Inputs(spark, data_dir)), cell, distance)


def local_moran(spark: SparkSession, data_dir: str, cell: float = 500.0, distance: float = 1000.0) -> DataFrame:
    """Local Moran's I clusters (HH, LL) and outliers (HL, LH) on the city grid."""
    counts = cell_counts(demand_points(Inputs(spark, data_dir)), cell)
    ncols, nrows = sp.grid_shape(cell)
    n = ncols * nrows
    offsets = sp.neighbour_offsets(cell, distance, include_self=False)
    moments = counts.agg((F.sum("x_i") / n).alias("_mean"), F.sum(F.col("x_i") ** 2).alias("_sq"))
    moments = moments.withColumn("_m2", F.col("_sq") / n - F.col("_mean") ** 2)
    sums = _neighbour_sums(counts, offsets, ncols, nrows)
    g = counts.join(sums, ["col", "row"], "left").fillna({"swx": 0}).crossJoin(F.broadcast(moments))
    g = g.withColumn("_k", _n_neighbours(offsets, ncols, nrows))
    zi = F.col("x_i") - F.col("_mean")
    lag = F.col("swx") - F.col("_mean") * F.col("_k")
    g = g.withColumn("_z", zi).withColumn("_lag", lag).withColumn("local_i", F.col("_z") / F.col("_m2") * F.col("_lag"))
    q = (F.when((F.col("_z") > 0) & (F.col("_lag") > 0), "HH").when((F.col("_z") < 0) & (F.col("_lag") < 0), "LL")
         .when((F.col("_z") > 0) & (F.col("_lag") < 0), "HL").when((F.col("_z") < 0) & (F.col("_lag") > 0), "LH")
         .otherwise(""))
    return g.where(F.col("x_i") > 0).select(F.col("col").cast("int"), F.col("row").cast("int"),
                                            F.col("x_i").cast("long").alias("n_points"), "local_i", q.alias("quadrant"))


# ---------------------------------------------------------------- emerging hot spots

#: From this normal score on, a cell is a hot spot (or, below the negative, a cold one) and a trend counts.
SIGNIFICANT_Z = 1.96


def trend_z(values: Column) -> Column:
    """Mann-Kendall trend statistic of an array as a normal score (no tie correction); 0 for fewer than two values."""
    n = F.size(values)
    rises = F.transform(values, lambda v, i: F.aggregate(
        F.slice(values, i + 2, n), F.lit(0), lambda total, later: total + F.sign(later - v).cast("int")))
    s = F.aggregate(rises, F.lit(0), lambda total, x: total + x)
    return F.when(n < 2, 0.0).otherwise((s - F.sign(s)) / F.sqrt(n * (n - 1) * (2 * n + 5) / 18.0))


def emerging_patterns(cells: DataFrame) -> DataFrame:
    """Labels each cell of ``cells`` (col, row, ci, gi_z, x_i) by its hot-spot status and counts over the cycles.

    New: hot for the first time in the last cycle.  Intensifying, Diminishing
    and Persistent: hot last and in nine of ten cycles, by the trend of the
    counts.  Oscillating: hot last, but cold before.  Consecutive: hot only in
    the last cycles, two or more.  Sporadic: hot last and now and then before.
    Historical: hot in nine of ten earlier cycles, but not in the last.
    """
    series = cells.groupBy("col", "row").agg(F.array_sort(F.collect_list(F.struct("ci", "gi_z", "x_i"))).alias("s")).select(
        "col", "row", F.transform("s", lambda r: r["gi_z"] >= SIGNIFICANT_Z).alias("hot"),
        F.exists("s", lambda r: r["gi_z"] <= -SIGNIFICANT_Z).alias("cold"), F.transform("s", lambda r: r["x_i"].cast("double")).alias("counts"))
    series = series.select(
        "col", "row", "cold", F.size("hot").alias("n_cycles"), F.size(F.filter("hot", lambda h: h)).alias("n_hot"),
        F.element_at("hot", -1).alias("last"), trend_z(F.col("counts")).alias("trend_z"),
        (F.size("hot") - F.array_max(F.transform("hot", lambda h, i: F.when(h, 0).otherwise(i + 1)))).alias("run"))
    n, n_hot, last, z = (F.col(c) for c in ("n_cycles", "n_hot", "last", "trend_z"))
    lasting = F.when(z >= SIGNIFICANT_Z, "Intensifying").when(z <= -SIGNIFICANT_Z, "Diminishing").otherwise("Persistent")
    pattern = (F.when(last & (n_hot == 1), "New").when(last & (n_hot >= 0.9 * n), lasting).when(last & F.col("cold"), "Oscillating")
               .when(last & (F.col("run") == n_hot), "Consecutive").when(last, "Sporadic")
               .when((n > 1) & (n_hot >= 0.9 * (n - 1)), "Historical").otherwise(""))
    return series.select("col", "row", "n_cycles", "n_hot", "trend_z", pattern.alias("pattern"))


def emerging_hotspots(spark: SparkSession, data_dir: str, cell: float = 500.0, distance: float = 1000.0) -> DataFrame:
    """Cells labelled by how their Gi* hot-spot status and count trend evolve across 28-day cycles.

    Gi* is computed per cycle on the grid (cells near any point of that cycle);
    ``emerging_patterns`` says what the labels mean.
    """
    inputs = Inputs(spark, data_dir)
    from blockwatch.operators import calendar as cal

    pts = cal.assign_cycle(demand_points(inputs), inputs.calendar, how="inner")
    cycles = pn.indexed_cycles(inputs.calendar).select("cycle_28day", "ci")
    pts = pts.join(F.broadcast(cycles), "cycle_28day")
    ncols, nrows = sp.grid_shape(cell)
    n = ncols * nrows
    offsets = sp.neighbour_offsets(cell, distance, include_self=True)
    cx, cy = sp.cell_of(F.col("x"), F.col("y"), cell)
    counts = pts.groupBy("ci", cx.alias("col"), cy.alias("row")).agg(F.count(F.lit(1)).alias("x_i"))
    offs = F.array(*[F.struct(F.lit(dc).alias("dc"), F.lit(dr).alias("dr")) for dc, dr in offsets])
    spread = counts.select("ci", "x_i", F.inline(F.transform(offs, lambda o: F.struct(
        (F.col("col") + o["dc"]).alias("col"), (F.col("row") + o["dr"]).alias("row")))))
    spread = spread.where(F.col("col").between(0, ncols - 1) & F.col("row").between(0, nrows - 1))
    sums = spread.groupBy("ci", "col", "row").agg(F.sum("x_i").alias("swx"))
    moments = counts.groupBy("ci").agg((F.sum("x_i") / n).alias("_mean"), F.sum(F.col("x_i") ** 2).alias("_sq"))
    moments = moments.withColumn("_s", F.sqrt(F.col("_sq") / n - F.col("_mean") ** 2))
    cells = sums.select("col", "row").distinct()
    dense = pn.dense(cells.withColumn("cell", F.struct("col", "row")), cycles, key="cell").select(
        "cell.col", "cell.row", "ci", "cycle_28day")
    g = (dense.join(sums, ["ci", "col", "row"], "left").join(counts, ["ci", "col", "row"], "left")
         .fillna({"swx": 0, "x_i": 0}).join(F.broadcast(moments), "ci", "left").fillna({"_mean": 0.0, "_s": 0.0}))
    g = g.withColumn("_sw", _n_neighbours(offsets, ncols, nrows))
    den = F.col("_s") * F.sqrt((F.lit(n) * F.col("_sw") - F.col("_sw") ** 2) / F.lit(n - 1))
    g = g.withColumn("gi_z", F.when(den > 0, (F.col("swx") - F.col("_mean") * F.col("_sw")) / den).otherwise(0.0))
    return emerging_patterns(g).where(F.col("pattern") != "")


# ---------------------------------------------------------------- place overlays


def priority_overlay(spark: SparkSession, data_dir: str, n: int = 50, cell: float = 500.0,
                     z_min: float = 1.96, params: config.PersistentParams = P) -> DataFrame:
    """Which of the ``n`` highest-risk places have a centroid in a significant Gi* cell."""
    inputs = Inputs(spark, data_dir)
    events = ev.persistent_events(inputs, params)
    top = location_profile(events, params.anchor).orderBy(F.desc("persistent_risk_score"), "location_key").limit(n)
    w = Window.orderBy(F.desc("persistent_risk_score"), "location_key")  # over at most n rows
    top = top.select(F.row_number().over(w).alias("rank"), "location_key")
    cent = centroids(inputs, params).select("location_key", sp.feet_x(F.col("lon")).alias("x"),
                                            sp.feet_y(F.col("lat")).alias("y"))
    cx, cy = sp.cell_of(F.col("x"), F.col("y"), cell)
    cent = cent.select("location_key", cx.cast("int").alias("col"), cy.cast("int").alias("row"))
    gi = getis_ord_cells(spark, sp.with_valid_point(events.where(F.col("source") == "CAD")), cell).select(
        "col", "row", "gi_z")
    j = top.join(cent, "location_key", "left").join(gi, ["col", "row"], "left")
    flag = F.when(F.col("col").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("gi_z") >= z_min, F.lit(False)))
    return j.select("rank", "location_key", "col", "row", flag.alias("in_priority_zone"))


#: How far from a place its neighbours may be, in feet.
NEIGHBOUR_FT = 900.0


def neighbours(places: DataFrame, reach_ft: float = NEIGHBOUR_FT) -> DataFrame:
    """A stored index of the places near each place: location_key, other_key and distance_ft.

    ``places`` has one row per place with its point (location_key, lon, lat).
    Each is its own neighbour at distance 0, so the index also tells which
    places have a point.  All cycles and jobs that ask what lies around a place read it.
    """
    points = places.select("location_key", sp.feet_x(F.col("lon")).alias("x"), sp.feet_y(F.col("lat")).alias("y"))
    return materialize(sp.near_pairs(points, points, reach_ft, "location_key", "location_key").select(
        F.col("location_key_l").alias("location_key"), F.col("location_key_r").alias("other_key"), F.col("d").alias("distance_ft")))


def run_neighbours(spark: SparkSession, data_dir: str, out_path: str, reach_ft: float = NEIGHBOUR_FT) -> None:
    """Writes the index of neighbours of all places, for later runs of the jobs that take one."""
    index = neighbours(centroids(Inputs(spark, data_dir)), reach_ft)
    sinks.write_table(index, out_path, index.columns)


def displacement(spark: SparkSession, data_dir: str, inner_ft: float = 300.0, outer_ft: float = NEIGHBOUR_FT,
                 index: DataFrame | None = None) -> DataFrame:
    """For diminishing places, nearby activity in a ring that reaches half the prior volume.

    ``index`` is a stored table of neighbours that reaches ``outer_ft`` or further; without one it is built.
    """
    inputs = Inputs(spark, data_dir)
    events = materialize(ev.persistent_events(inputs, P))
    panel = pn.cycle_scores_panel(events, inputs.calendar)
    classes = materialize(pn.classify(panel, pn.rolling_outliers(events, inputs.calendar), inputs.calendar))
    return displaced(classes, index or neighbours(centroids(inputs), outer_ft), inner_ft, outer_ft)


def displaced(classes: DataFrame, index: DataFrame, inner_ft: float = 300.0, outer_ft: float = NEIGHBOUR_FT) -> DataFrame:
    """Displacement of classified places (location_key, cycle_28day, score, prior, classification), by an index of neighbours."""
    cycle = ["location_key", "cycle_28day"]
    declining = classes.where(F.col("classification") == "Diminishing").select(*cycle, "prior")
    # A place itself is one of its neighbours and adds nothing to the ring, so places with an empty ring stay.
    around = index.where((F.col("location_key") == F.col("other_key")) | F.col("distance_ft").between(inner_ft, outer_ft))
    scores = classes.where("score > 0").select(F.col("location_key").alias("other_key"), "cycle_28day", F.col("score").alias("_other"))
    ring = declining.join(around, "location_key").join(scores, ["other_key", "cycle_28day"], "left").withColumn(
        "_other", F.when(F.col("location_key") != F.col("other_key"), F.col("_other")))
    best = F.when(F.col("_other") > 0, F.struct(-F.col("_other"), F.col("other_key")))
    out = ring.groupBy(*cycle, "prior").agg(F.coalesce(F.sum("_other"), F.lit(0)).cast("long").alias("ring_score"),
                                            F.min_by("other_key", best).alias("candidate"))
    return out.select(*cycle, "prior", "ring_score", (F.col("ring_score") >= 0.5 * F.col("prior")).alias("displacement_flag"), "candidate")


#: How long after an event another of its kind counts as a repeat, in days, by band.
REPEAT_DAYS = {"0-14": 14, "15-30": 30}


def near_repeats(spark: SparkSession, data_dir: str, near_ft: float = 300.0, around_ft: float = NEIGHBOUR_FT,
                 index: DataFrame | None = None) -> DataFrame:
    """How much likelier serious reports of one kind are close to each other in place and time than chance would have it.

    Pairs are counted, never listed: events of a kind, place and day are one row
    with a count, and only places within ``around_ft`` and periods side by side meet.
    ``index`` is a stored table of neighbours that reaches ``around_ft`` or further; without one it is built.
    """
    inputs = Inputs(spark, data_dir)
    index = index or neighbours(centroids(inputs), around_ft)
    reports = ev.persistent_reports(inputs, P).join(index.select("location_key"), "location_key", "left_semi")
    daily = materialize(reports.groupBy("offense_code", "location_key", F.unix_date(F.to_date("event_ts")).alias("day")).agg(F.count("*").alias("n")))
    ring = index.where((F.col("location_key") <= F.col("other_key")) & (F.col("distance_ft") <= around_ft)).select(
        "location_key", "other_key", F.when(F.col("location_key") == F.col("other_key"), "same")
        .when(F.col("distance_ft") <= near_ft, "near").otherwise("around").alias("distance_band"))

    n, m = F.col("n"), F.col("m")
    longest = max(REPEAT_DAYS.values())
    apart = F.abs(F.col("day") - F.col("other_day"))
    band = F.when(apart <= REPEAT_DAYS["0-14"], "0-14").when(apart <= longest, "15-30")
    period = lambda day: F.floor(F.col(day) / (longest + 1))

    def pairs(same: Column) -> Column:
        """Pairs of two rows' events; a row has fewer with itself."""
        return F.sum(F.when(same, n * (n - 1) / 2).otherwise(n * m)).cast("long")

    def others(df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed({"location_key": "other_key", "day": "other_day", "n": "m"})

    by_place = daily.groupBy("offense_code", "location_key").agg(F.sum("n").alias("n"))
    by_distance = by_place.join(ring, "location_key").join(others(by_place), ["offense_code", "other_key"]).groupBy(
        "offense_code", "distance_band").agg(pairs(F.col("distance_band") == "same").alias("in_distance"))
    by_day = daily.groupBy("offense_code", "day").agg(F.sum("n").alias("n"))
    later = by_day.withColumn("other_day", F.explode(F.sequence(F.col("day"), F.col("day") + longest)))
    by_days = later.join(others(by_day), ["offense_code", "other_day"]).withColumn("day_band", band).groupBy("offense_code", "day_band").agg(
        pairs(F.col("day") == F.col("other_day")).alias("in_days"))
    near = daily.join(ring, "location_key").withColumn("period", F.explode(F.sequence(period("day") - 1, period("day") + 1)))
    both = near.join(others(daily).withColumn("period", period("other_day")), ["offense_code", "other_key", "period"]).where(apart <= longest)
    both = both.where((F.col("distance_band") != "same") | (F.col("day") <= F.col("other_day"))).withColumn("day_band", band).groupBy(
        "offense_code", "distance_band", "day_band").agg(
        pairs((F.col("distance_band") == "same") & (F.col("day") == F.col("other_day"))).alias("n_pairs"))

    codes = daily.groupBy("offense_code").agg(F.sum("n").alias("n")).where("n > 1").select("offense_code", (n * (n - 1) / 2).alias("all_pairs"))
    bands = codes.withColumn("distance_band", F.explode(F.array(*map(F.lit, ("same", "near", "around"))))).withColumn(
        "day_band", F.explode(F.array(*map(F.lit, REPEAT_DAYS))))
    out = bands.join(both, ["offense_code", "distance_band", "day_band"], "left").join(by_distance, ["offense_code", "distance_band"], "left").join(
        by_days, ["offense_code", "day_band"], "left").na.fill(0, ["n_pairs", "in_distance", "in_days"])
    expected = F.col("in_distance") * F.col("in_days") / F.col("all_pairs")
    return out.withColumn("n_expected", expected).select(
        "offense_code", "distance_band", "day_band", "n_pairs", "n_expected",
        F.when(F.col("n_expected") > 0, F.col("n_pairs") / F.col("n_expected")).alias("ratio"))


# ---------------------------------------------------------------- geocoding and export


def geocode(profile: DataFrame, gazetteer: DataFrame, loc: config.Locality = config.Locality(),
            box: config.BoundingBox = BOX) -> DataFrame:
    line = F.concat(F.col("location_display"), F.lit(f", {loc.city}, {loc.state}, {loc.postcode}"))
    prof = profile.withColumn("single_line", line)
    g = gazetteer.where(F.col("status").isin("M", "T"))
    rank = F.struct(F.when(F.col("status") == "M", 0).otherwise(1), -F.col("score"), F.col("lon"), F.col("lat"))
    best = g.groupBy("single_line").agg(F.min_by(F.struct("status", "match_addr", "lon", "lat", "score"), rank).alias("_w"))
    j = prof.join(best, "single_line", "left")
    lon, lat = F.col("_w.lon"), F.col("_w.lat")
    ok = F.col("_w").isNotNull() & lon.isNotNull() & lat.isNotNull()
    outside = ~(lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max))
    return j.select(
        "*", F.when(ok, F.col("_w.status")).otherwise(F.lit("failed")).alias("geocode_status"),
        F.when(ok, F.col("_w.match_addr")).alias("match_addr"), F.when(ok, lon).alias("lon"),
        F.when(ok, lat).alias("lat"), F.when(ok, F.col("_w.score")).alias("score"),
        F.when(ok, outside).alias("outside_box")).drop("_w")


def geocode_locations(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Persistent places geocoded against the gazetteer, with fallback to the best tied candidate."""
    inputs = Inputs(spark, data_dir)
    prof = location_profile(ev.persistent_events(inputs, params), params.anchor)
    return geocode(prof, inputs.gazetteer, params.locality).select(
        "location_key", "single_line", "geocode_status", "match_addr", "lon", "lat", "score", "outside_box")


ATTRIBUTE_COLUMNS = [c for c in PROFILE_COLUMNS if c != "location_key"] + ["match_addr"]


def _features(geocoded: DataFrame) -> DataFrame:
    numbers = {name for name, kind in geocoded.dtypes if kind.startswith(("int", "bigint", "double", "decimal"))}
    props = [F.col(c) if c in numbers else F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ATTRIBUTE_COLUMNS]
    feats = geocoded.where(F.col("geocode_status") != "failed").select(
        "location_key", "lon", "lat", F.struct(*props).alias("properties"))
    geom = F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))
    return feats.withColumn("feature", F.to_json(F.struct(F.lit("Feature").alias("type"), geom.alias("geometry"),
                                                          F.col("properties"))))


def point_features(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Geocoded places as point features: key, point and attribute count."""
    inputs = Inputs(spark, data_dir)
    prof = location_profile(ev.persistent_events(inputs, params), params.anchor)
    feats = _features(geocode(prof, inputs.gazetteer, params.locality))
    return feats.select("location_key", "lon", "lat", F.size(F.map_keys(F.from_json(
        F.to_json("properties"), "map<string,string>"))).alias("n_attributes"))


def run_point_features(spark: SparkSession, data_dir: str, out_path: str, params: config.PersistentParams = P) -> dict:
    """Writes one GeoJSON feature per line and reports how many places have no point."""
    inputs = Inputs(spark, data_dir)
    prof = location_profile(ev.persistent_events(inputs, params), params.anchor)
    geo = geocode(prof, inputs.gazetteer, params.locality)
    sinks.write_lines(_features(geo), "feature", out_path)
    return {"without_point": geo.where(F.col("geocode_status") == "failed").count()}


def run_geocode_locations(spark: SparkSession, data_dir: str, out_dir: str,
                          params: config.PersistentParams = P) -> dict:
    """Writes geocoded places and a run summary with the number of failed geocodes."""
    geo = geocode_locations(spark, data_dir, params)
    sinks.write_table(geo, f"{out_dir}/geocoded", geo.columns)
    written = spark.read.parquet(f"{out_dir}/geocoded")
    summary = {"places": written.count(), "failed": written.where(F.col("geocode_status") == "failed").count()}
    sinks.write_json_document(spark, summary, f"{out_dir}/run_summary")
    return summary
