"""One point, patrol post and grid for every place, from the best source there is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location, block_number, block_street
from blockwatch.functions.text import is_blank, strip_ws
from blockwatch.operators import events as ev
from blockwatch.plans import persistent, spatial
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

BOX = config.BoundingBox()


def commonest(counted: DataFrame, value: str, n: str) -> DataFrame:
    """Each place's non-null ``value`` with the largest sum of ``n``; ties go to the smallest."""
    totals = counted.where(F.col(value).isNotNull()).groupBy("location_key", value).agg(F.sum(n).alias("_n"))
    return totals.groupBy("location_key").agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(value))


def posts_and_grids(inputs: Inputs, loc: config.Locality) -> DataFrame:
    """How many deduplicated calls and reports name each (district, post) and grid at a place."""
    def rows(feed: DataFrame, address: str) -> DataFrame:
        post, grid = (F.when(~is_blank(F.col(c)), strip_ws(F.col(c))) if c in feed.columns else F.lit(None).cast("string")
                      for c in ("pd_zone", "grid"))
        return feed.select(F.col(address).alias("address"), F.when(post.isNotNull(), F.struct("district", post.alias("post"))).alias("beat"),
                           grid.alias("grid"))

    feeds = rows(ev.dedup_calls(inputs.calls, ["grid"]), "full_address_2").unionByName(
        rows(ev.dedup_reports(inputs.reports, ["grid"]), "full_address"))
    # Addresses are read after counting, once for each distinct text.
    counted = feeds.where(F.col("address").isNotNull()).groupBy("address", "beat", "grid").agg(F.count(F.lit(1)).alias("n"))
    return add_location(counted, "address", loc).where(F.col("location_key") != "").select("location_key", "beat", "grid", "n")


def in_box(lat: Column, lon: Column, box: config.BoundingBox = BOX) -> Column:
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def gazetteer_points(gazetteer: DataFrame, loc: config.Locality) -> DataFrame:
    """The best candidate inside the city for each gazetteer line of the locality, by lower-case place text."""
    tail = f", {loc.city}, {loc.state}, {loc.postcode}".lower()
    line = F.lower(F.col("single_line"))
    usable = gazetteer.where(F.col("status").isin("M", "T") & line.endswith(tail) & in_box(F.col("lat"), F.col("lon")))
    rank = F.struct(F.col("status") != "M", F.col("score").isNull(), -F.col("score"), F.col("lon"), F.col("lat"))
    return usable.groupBy(F.left(line, F.length(line) - len(tail)).alias("corrected_key")).agg(
        F.min_by(F.struct("lat", "lon"), rank).alias("gazetteer"))


def street_points(keys: DataFrame, segments: DataFrame) -> DataFrame:
    """The midpoint of the street segment that holds each block of ``keys`` (corrected_key)."""
    blocks = keys.select("corrected_key", block_number(F.col("corrected_key")).alias("house"),
                         block_street(F.col("corrected_key")).alias("street")).where(F.col("house").isNotNull()).distinct()
    middle = segments.select(F.lower("street").alias("street"), "from_house", "to_house", "segment_id",
                             F.struct(((F.col("lat1") + F.col("lat2")) / 2).alias("lat"), ((F.col("lon1") + F.col("lon2")) / 2).alias("lon")).alias("middle"))
    middle = middle.where(in_box(F.col("middle.lat"), F.col("middle.lon")))
    held = blocks.join(middle, "street").where(F.col("house").between(F.col("from_house"), F.col("to_house")))
    return held.groupBy("corrected_key").agg(F.min_by("middle", "segment_id").alias("street"))


def locate_places(spark: SparkSession, data_dir: str, loc: config.Locality = config.Locality()) -> DataFrame:
    """Every place with its point and the source of it, district, patrol post and grid.

    Points come from the place's calls, else the gazetteer, else its street
    segment; the latter two look up the place as its addresses read once typing
    differences are repaired.  Posts come from the place's own records, else from
    the zone around its point.
    """
    inputs = Inputs(spark, data_dir)
    keys = persistent.location_keys(spark, data_dir, loc).drop("location_display").where(F.col("location_key") != "")
    keys = add_location(keys, "raw_address", loc, "corrected_key", "corrected_display", strict_tokens=True)
    places = materialize(commonest(keys, "corrected_key", "n_rows"))
    located = places.join(
        spatial.centroids(inputs).select("location_key", F.struct("lat", "lon").alias("calls")), "location_key", "left").join(
        gazetteer_points(inputs.gazetteer, loc), "corrected_key", "left").join(
        street_points(places, inputs.segments), "corrected_key", "left")
    sources = ("calls", "gazetteer", "street")
    located = materialize(located.select(
        "location_key", F.coalesce(*sources).alias("point"),
        F.coalesce(*(F.when(F.col(s).isNotNull(), s) for s in sources)).alias("point_source")).select(
            "location_key", "point.lat", "point.lon", "point_source"))

    named = materialize(posts_and_grids(inputs, loc))
    beats = commonest(named, "beat", "n")
    around = spatial.zones_holding(located.join(beats, "location_key", "left_anti"), inputs.zones).groupBy("location_key").agg(F.min("zone").alias("zone"))
    out = located.join(beats, "location_key", "left").join(around, "location_key", "left").join(commonest(named, "grid", "n"), "location_key", "left")
    own = F.col("beat").isNotNull()
    return out.select("location_key", "lat", "lon", "point_source",
                      F.when(own, F.col("beat.district")).otherwise(F.col("zone.district")).alias("district"),
                      F.when(own, F.col("beat.post")).otherwise(F.col("zone.post").cast("string")).alias("post"), "grid")


def run_locate_places(spark: SparkSession, data_dir: str, out_dir: str, loc: config.Locality = config.Locality()) -> dict:
    """Writes the table of places for other jobs and reports how many have no point, and where the points come from."""
    places = materialize(locate_places(spark, data_dir, loc))
    sinks.write_table(places, f"{out_dir}/places", places.columns)
    by_source = {r[0] or "none": r[1] for r in places.groupBy("point_source").count().collect()}
    summary = {"places": sum(by_source.values()), "without_point": by_source.get("none", 0), "points_by_source": by_source}
    sinks.write_json_document(spark, summary, f"{out_dir}/run_summary")
    return summary
