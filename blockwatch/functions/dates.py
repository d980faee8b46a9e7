"""Timestamp parsing, recency decay and calendar features as column expressions.

Export cells carry dates as text in several shapes, or as spreadsheet day
serials.  Each shape is recognised by a pattern and assembled with
``try_make_timestamp_ntz``, so parsing never depends on the session time zone
and a bad cell becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.text import strip_ws

_YMD = r"^(\d{4})-(\d{2})-(\d{2})$"
_YMD_HMS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
_MDY_HM = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
_SERIAL = r"^\d{1,6}(\.\d+)?$"
# Spreadsheet day serials count days from this date.
SERIAL_EPOCH = "1899-12-30 00:00:00"


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def parse_timestamp(c: Column) -> Column:
    """Text to ``timestamp_ntz``.

    Accepted: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` (or with ``T``),
    ``MM/DD/YYYY HH:MM`` and day serials such as ``46090.88542`` (rounded to the
    second).  Anything else, including impossible dates, is null.
    """
    s = strip_ws(c)
    ymd = F.try_make_timestamp_ntz(
        _part(s, _YMD, 1), _part(s, _YMD, 2), _part(s, _YMD, 3), F.lit(0), F.lit(0), F.lit(0)
    )
    ymd_hms = F.try_make_timestamp_ntz(
        _part(s, _YMD_HMS, 1), _part(s, _YMD_HMS, 2), _part(s, _YMD_HMS, 3),
        _part(s, _YMD_HMS, 4), _part(s, _YMD_HMS, 5), _part(s, _YMD_HMS, 6),
    )
    mdy_hm = F.try_make_timestamp_ntz(
        _part(s, _MDY_HM, 3), _part(s, _MDY_HM, 1), _part(s, _MDY_HM, 2),
        _part(s, _MDY_HM, 4), _part(s, _MDY_HM, 5), F.lit(0),
    )
    seconds = F.round(s.cast("decimal(20,10)") * F.lit(86400), 0).cast("long")
    serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return (
        F.when(s.rlike(_YMD), ymd)
        .when(s.rlike(_YMD_HMS), ymd_hms)
        .when(s.rlike(_MDY_HM), mdy_hm)
        .when(s.rlike(_SERIAL), serial)
    )


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (dates become midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _anchor(anchor) -> Column:
    if isinstance(anchor, Column):
        return anchor.cast("timestamp_ntz")
    return ts_literal(anchor)


def whole_days_before(ts: Column, anchor) -> Column:
    """Whole elapsed days from ``ts`` to the anchor (a date, datetime or column); negative for later events."""
    return F.timestamp_diff("DAY", ts, _anchor(anchor))


def decay_weight(ts: Column, anchor, steps=config.DECAY_STEPS,
                 floor: float = config.DECAY_FLOOR) -> Column:
    """Step weight by age before the anchor; future events weigh the first step, null weighs 0."""
    days = whole_days_before(ts, anchor)
    expr = None
    for max_days, weight in steps:
        cond = days <= F.lit(max_days)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return F.when(ts.isNull(), F.lit(0.0)).otherwise(expr.otherwise(F.lit(floor)))


def iso_week(ts: Column) -> Column:
    """``YYYY-Www`` by ISO week-year."""
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), ts).cast("string"), F.lit("-W"),
        F.lpad(F.weekofyear(ts).cast("string"), 2, "0"),
    )


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def dow_name(ts: Column) -> Column:
    """``Mon`` .. ``Sun``."""
    return F.element_at(F.array(*[F.lit(d) for d in config.DOW_NAMES]), F.weekday(ts) + 1)


def time_bin(hour: Column) -> Column:
    """Four-hour bin label of an hour; null gives ``Unknown``."""
    labels = F.array(*[F.lit(b) for b in config.TIME_BINS])
    return F.coalesce(F.element_at(labels, F.floor(hour / 4).cast("int") + 1), F.lit(config.UNKNOWN_BIN))


def dom_band(ts: Column) -> Column:
    day = F.dayofmonth(ts)
    expr = None
    for last_day, label in config.MONTH_BANDS:
        cond = day <= F.lit(last_day)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(day.isNull(), F.lit(config.UNKNOWN_BIN)).otherwise(expr)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar features of one event timestamp."""
    hour = F.hour(ts)
    return {
        "iso_week": iso_week(ts),
        "year_month": year_month(ts),
        "dow": dow_name(ts),
        "hour": hour,
        "time_bin": time_bin(hour),
        "dom_band": dom_band(ts),
        "is_weekend": F.coalesce(F.weekday(ts) >= 5, F.lit(False)),
    }
