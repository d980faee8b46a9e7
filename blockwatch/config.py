"""Rule tables, thresholds and run parameters.

Everything a city would tune lives here as plain data: scoring rules, decay
steps, time bins, exclusion patterns and the windows of each product.  Jobs take
these as arguments so that a deployment can change them without code edits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Call severity rules, persistent product: (lowercase substring, points).
# The first rule whose substring occurs in the trimmed lowercase call type wins.
PERSISTENT_CALL_RULES: tuple[tuple[str, int], ...] = (
    ("shots fired", 5),
    ("weapon", 5),
    ("aggravated assault", 4),
    ("fight - armed", 4),
    ("fight -armed", 4),
    ("fight armed", 4),
    ("fight", 3),
    ("brawl", 3),
    ("disorderly group", 3),
    ("simple assault", 3),
    ("sexual assault", 4),
    ("disturbance", 2),
    ("suspicious", 2),
    ("group", 3),
)

# Call points, weekly cycle product: (lowercase substring, points), first match wins.
CYCLE_CALL_RULES: tuple[tuple[str, int], ...] = (
    ("shots fired", 5),
    ("weapon", 5),
    ("aggravated assault", 4),
    ("fight", 3),
    ("group", 3),
    ("suspicious", 2),
    ("ordinance", 1),
)

# Report points by offense code, persistent product.
PERSISTENT_REPORT_POINTS: dict[str, int] = {
    "09A": 10, "09B": 10, "120": 7, "13A": 5, "13B": 3, "13C": 2, "220": 3, "240": 2,
}

# Report points by offense code, weekly cycle product.  Larceny codes 23A-23H
# score only when the stolen value reaches LARCENY_MIN_VALUE.
CYCLE_REPORT_POINTS: dict[str, int] = {
    "09A": 10, "09B": 10, "120": 7, "13A": 5, "220": 3, "240": 2,
    "23A": 1, "23B": 1, "23C": 1, "23D": 1, "23E": 1, "23F": 1, "23G": 1, "23H": 1,
}
LARCENY_CODES: tuple[str, ...] = ("23A", "23B", "23C", "23D", "23E", "23F", "23G", "23H")
LARCENY_MIN_VALUE = 500.0

# Recency decay: (maximum whole days before the anchor, weight); older is the last weight.
DECAY_STEPS: tuple[tuple[int, float], ...] = ((28, 1.0), (90, 0.75), (180, 0.5))
DECAY_FLOOR = 0.25

# Four-hour time-of-day bins, hour 0 first.
TIME_BINS: tuple[str, ...] = (
    "Early Morning 00-03",
    "Morning 04-07",
    "Morning Peak 08-11",
    "Afternoon 12-15",
    "Evening Peak 16-19",
    "Night 20-23",
)
UNKNOWN_BIN = "Unknown"
DOW_NAMES: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Day-of-month bands: (last day of band, label).
MONTH_BANDS: tuple[tuple[int, str], ...] = ((10, "early (1-10)"), (20, "mid (11-20)"), (31, "late (21-31)"))

# Dispositions that remove a call from the persistent product (trimmed, lowercase).
EXCLUDED_DISPOSITIONS: tuple[str, ...] = ("unfounded", "canceled", "cancelled", "checked ok")
# Gone-on-arrival spellings (trimmed, lowercase).
GOA_DISPOSITIONS: tuple[str, ...] = ("goa", "g.o.a.", "gone on arrival")
# Officer-initiated origin spellings (trimmed, lowercase) for the persistent product.
SELF_INITIATED: tuple[str, ...] = ("self-initiated", "self initiated")

# Known call origins (lowercase) used by the pre-flight origin check.
ORIGIN_DOMAIN: tuple[str, ...] = (
    "9-1-1", "canceled call", "fax", "mail", "other - see notes", "phone", "radio",
    "self-initiated", "teletype", "virtual patrol", "walk-in", "email",
)

# Domestic-violence label patterns, matched case-insensitively anywhere in a type label.
DV_ROW_PATTERNS: tuple[str, ...] = (
    r"domestic\s*violence",
    r"domestic\s*dispute",
    r"2c[:\s]*25[\-\s]*21",
    r"restraining\s*order",
    r"\btro\b",
    r"\bfro\b",
    r"service\s*-?\s*tro",
)
# Keywords that pull a vocabulary cell into the domestic-violence type set.
DV_VOCABULARY_KEYWORDS: tuple[str, ...] = (
    r"domestic", r"restraining", r"stalking", r"violation.*restraining", r"2c[:\s]*25", r"tro\b", r"fro\b",
)

# Street suffix rewrites: (long form, short form); whole words, any case.
STREET_SUFFIXES: tuple[tuple[str, str], ...] = (
    ("Street", "St"), ("Avenue", "Ave"), ("Place", "Pl"), ("Boulevard", "Blvd"), ("Road", "Rd"),
    ("Drive", "Dr"), ("Court", "Ct"), ("Lane", "Ln"), ("Terrace", "Ter"), ("Parkway", "Pkwy"),
    ("Highway", "Hwy"),
)

# Persistent risk weights: frequency, persistence (active months), recency, severity.
RISK_WEIGHTS: tuple[float, float, float, float] = (0.2, 0.3, 0.2, 0.3)

# Map legend class upper bounds (inclusive), class 1 first.
RISK_CLASS_BOUNDS: tuple[float, ...] = (0.50, 0.60, 0.70, 0.85, 1.00)

# Places to brief per patrol post.
POST_TARGETS: dict[str, int] = {"5": 3, "6": 1, "7": 6, "8": 6, "9": 5}

# Header aliases for export columns: trimmed lowercase header -> column name.
COLUMN_ALIASES: dict[str, str] = {
    "case number": "case_number", "casenumber": "case_number",
    "incident type_1": "incident_type_1", "incidenttype1": "incident_type_1",
    "incident type_2": "incident_type_2", "incidenttype2": "incident_type_2",
    "incident type_3": "incident_type_3", "incidenttype3": "incident_type_3",
    "incident date": "incident_date", "incidentdate": "incident_date",
    "incident time": "incident_time", "incidenttime": "incident_time",
    "report date": "report_date", "reportdate": "report_date",
    "report time": "report_time", "reporttime": "report_time",
    "fulladdress": "full_address", "fulladdress2": "full_address_2",
    "how reported": "how_reported", "howreported": "how_reported",
    "time of call": "time_of_call", "timeofcall": "time_of_call",
    "time dispatched": "time_dispatched", "timedispatched": "time_dispatched",
    "time out": "time_out", "timeout": "time_out",
    "time in": "time_in", "timein": "time_in",
    "time spent": "time_spent", "timespent": "time_spent",
    "time response": "time_response", "timeresponse": "time_response",
    "response type": "response_type", "responsetype": "response_type",
    "cadnotes": "cad_notes", "pdzone": "pd_zone", "zonecalc": "pd_zone",
    "reportnumbernew": "report_number_new",
    "total value stolen": "total_value_stolen", "totalvaluestolen": "total_value_stolen",
    "total value recover": "total_value_recover", "totalvaluerecover": "total_value_recover",
    "officer of record": "officer_of_record", "officerofrecord": "officer_of_record",
    "nibrs classification": "nibrs_classification", "nibrsclassification": "nibrs_classification",
    "case_status": "case_status", "det_assigned": "det_assigned", "completecalc": "complete_calc",
    "reviewed by": "reviewed_by", "reviewedby": "reviewed_by", "dayofweek": "day_of_week",
    "hourminuetscalc": "hour_minuets_calc", "hour minuets calc": "hour_minuets_calc",
    "cyear": "c_year", "cmonth": "c_month",
    "reg state 1": "reg_state_1", "regstate1": "reg_state_1",
    "reg state 2": "reg_state_2", "regstate2": "reg_state_2",
    "incident date_between": "incident_date_between", "incident time_between": "incident_time_between",
}


@dataclass(frozen=True)
class BoundingBox:
    """City extent in degrees; points on an edge count as inside."""

    lat_min: float = 40.60
    lat_max: float = 41.30
    lon_min: float = -74.40
    lon_max: float = -73.60


@dataclass(frozen=True)
class Locality:
    """City and state text stripped from the end of addresses."""

    city: str = "Exampleton"
    state: str = "ZZ"
    postcode: str = "00001"


@dataclass(frozen=True)
class PersistentParams:
    """Parameters of the persistent-hotspot product."""

    horizon_start: dt.datetime = dt.datetime(2024, 1, 1)
    horizon_end: dt.datetime = dt.datetime(2026, 3, 31, 23, 59, 59)
    anchor: dt.datetime = dt.datetime(2026, 3, 31)
    locality: Locality = field(default_factory=Locality)
    # A place recurs when it has activity in this window after the horizon.
    followup_start: dt.datetime = dt.datetime(2026, 4, 1)
    followup_end: dt.datetime = dt.datetime(2026, 4, 14, 23, 59, 59)


@dataclass(frozen=True)
class CycleParams:
    """Parameters of one weekly cycle-score run.

    Windows end at 00:00 of their last day, unless ``include_end_day`` takes in
    the whole of it.  ``parse_currency`` reads stolen values such as ``$1,200``.
    """

    cycle_id: str = "CY_26C03W02"
    call_start: dt.date = dt.date(2026, 3, 9)
    call_end: dt.date = dt.date(2026, 3, 15)
    report_start: dt.date = dt.date(2026, 3, 9)
    report_end: dt.date = dt.date(2026, 3, 29)
    analysis_date: dt.date = dt.date(2026, 3, 15)
    boost_min_calls: int = 3
    boost: float = 1.25
    include_end_day: bool = False
    parse_currency: bool = False


# Feet per degree of latitude and the reference latitude for longitude scaling.
FEET_PER_DEGREE = 364_000.0
REFERENCE_LATITUDE = 40.85
