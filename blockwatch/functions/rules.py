"""Scoring and classification rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.text import clean_lower, parse_double, parse_money


def call_points(incident: Column, rules=config.PERSISTENT_CALL_RULES) -> Column:
    """Points of the first rule whose substring occurs in the trimmed lowercase call type; else 0."""
    t = clean_lower(incident)
    expr = None
    for needle, pts in rules:
        cond = t.contains(needle)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0)).cast("int")


def report_points(code: Column, points: dict[str, int] = config.PERSISTENT_REPORT_POINTS) -> Column:
    """Points of an offense code from a lookup map; unknown codes score 0."""
    m = F.create_map(*[x for k, v in points.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code), F.lit(0)).cast("int")


def cycle_report_points(code: Column, value_stolen: Column, parse_currency: bool = False) -> Column:
    """Cycle offense points; larceny scores only when the stolen value parses and reaches the minimum.

    Plain numbers parse; ``parse_currency`` also reads amounts such as ``$1,200.00``.
    """
    base = report_points(code, config.CYCLE_REPORT_POINTS)
    value = F.coalesce((parse_money if parse_currency else parse_double)(value_stolen), F.lit(0.0))
    larceny = code.isin(*config.LARCENY_CODES)
    return F.when(larceny & (value < F.lit(config.LARCENY_MIN_VALUE)), F.lit(0)).otherwise(base).cast("int")


DV_ROW_REGEX = "(?i)" + "|".join(config.DV_ROW_PATTERNS)
DV_KEYWORD_REGEX = "(?i)" + "|".join(config.DV_VOCABULARY_KEYWORDS)


def dv_label(c: Column) -> Column:
    """True when a type label matches a domestic-violence pattern; null and blank are false."""
    t = clean_lower(c)
    return F.coalesce((t != F.lit("")) & t.rlike(DV_ROW_REGEX), F.lit(False))


def origin_is_self_initiated(how_reported: Column) -> Column:
    """Officer-initiated origin after trim and lowercase; null counts as citizen."""
    return F.coalesce(clean_lower(how_reported).isin(*config.SELF_INITIATED), F.lit(False))


def disposition_excluded(disposition: Column) -> Column:
    """Unfounded, canceled or checked-ok call; null is kept."""
    return F.coalesce(clean_lower(disposition).isin(*config.EXCLUDED_DISPOSITIONS), F.lit(False))


def in_box(lat: Column, lon: Column, box: config.BoundingBox = config.BoundingBox()) -> Column:
    """Both coordinates present and inside the box, edges included."""
    return F.coalesce(
        lat.between(F.lit(box.lat_min), F.lit(box.lat_max)) & lon.between(F.lit(box.lon_min), F.lit(box.lon_max)),
        F.lit(False),
    )
