"""Column expressions checked against hand-worked vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions import dates
from blockwatch.functions.address import add_location
from blockwatch.functions.rules import call_points, cycle_report_points, dv_label, report_points
from blockwatch.operators.calendar import cycle_28day
from blockwatch.operators.profile import share


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


ADDRESSES = [
    ("125 Oak Street, Exampleton, ZZ, 00001", "100 Block Oak St"),
    ("99 Oak Avenue , Exampleton, ZZ, 00001", "0 Block Oak Ave"),
    ("200 OAK STREET Apt 2B", "200 Block OAK St"),
    ("Oak Street & Elm Avenue", "Elm Ave & Oak St"),
    ("Elm Avenue & Oak Street", "Elm Ave & Oak St"),
    ("& Oak Street", "Oak St"),
    ("Oak Street &", "Oak St"),
    ("5 Court Street", "0 Block Ct St"),
    ("25 Stewart Ave", "0 Block Ave"),
    ("10 Oak St #4", "0 Block Oak St #4"),
    ("10 Oak St.", "0 Block Oak St."),
    ("100 Block Oak St", "100 Block Block Oak St"),
    ("12A Oak St", ""),
    ("12-14 Oak St", ""),
    ("123", ""),
    ("   ", ""),
    (None, ""),
    ("1 Central Station Plaza, exampleton, zz 00001", "0 Block Central Station Plaza"),
    (", 450 Birch Rd Suite 210", "400 Block Birch Rd"),
]


def test_address_display_and_key(spark):
    df = spark.createDataFrame([(a,) for a, _ in ADDRESSES], "raw string")
    got = {r["raw"]: (r["location_display"], r["location_key"])
           for r in add_location(df, "raw").collect()}
    for raw, display in ADDRESSES:
        assert got[raw] == (display, display.lower()), raw


CALL_LABELS = [
    ("Shots Fired", 5, 5), ("Aggravated Assault", 4, 4), ("Fight - Armed", 3, 4), ("Fight - Unarmed", 3, 3),
    ("Simple Assault", 0, 3), ("Disturbance", 0, 2), ("Suspicious Person", 2, 2), ("Suspicious Group", 3, 2),
    ("City Ordinance", 1, 0), ("Medical Call", 0, 0), (None, 0, 0), ("  GROUP\n", 3, 3),
]


def test_call_points(spark):
    labels = [x[0] for x in CALL_LABELS]
    assert one_col(spark, labels, lambda c: call_points(c, config.CYCLE_CALL_RULES)) == [x[1] for x in CALL_LABELS]
    assert one_col(spark, labels, lambda c: call_points(c, config.PERSISTENT_CALL_RULES)) == [x[2] for x in CALL_LABELS]


def test_report_points(spark):
    df = spark.createDataFrame([("23C", "500"), ("23C", "499.99"), ("23C", "$1,200"), ("23C", None), ("13B", "1"),
                                ("120", None)], "c string, v string")
    got = [r[0] for r in df.select(cycle_report_points(F.col("c"), F.col("v"))).collect()]
    assert got == [1, 0, 0, 0, 0, 7]
    assert one_col(spark, ["13B", "13C", "23C", "zz"], report_points) == [3, 2, 0, 0]


def test_dv_labels(spark):
    true = ["Domestic Violence - 2C:25-21", "Domestic Dispute", "domestic dispute", "Service - TRO"]
    false = ["Simple Assault - 2C:12-1a", "Aggravated Assault - 2C:12-1b", "Shoplifting - 2C:20-11", "Fraud", None, ""]
    assert one_col(spark, true + false, dv_label) == [True] * 4 + [False] * 6


def test_timestamp_parsing(spark):
    vals = ["2026-03-09 21:15:00", "2026-03-09T21:15:00", "03/09/2026 21:15", "2026-03-09", "46090.88542",
            "N/A", "", None, "2026-13-01", " 2026-03-09 "]
    got = one_col(spark, vals, dates.parse_timestamp)
    t = dt.datetime(2026, 3, 9, 21, 15)
    assert got[:3] == [t, t, t]
    assert got[3] == dt.datetime(2026, 3, 9)
    assert got[4] == t
    assert got[5:9] == [None] * 4
    assert got[9] == dt.datetime(2026, 3, 9)


def test_decay_steps(spark):
    anchor = dt.datetime(2026, 3, 31)
    ages = [-5, 28, 29, 90, 91, 180, 181]
    ts = [anchor - dt.timedelta(days=a) for a in ages] + [anchor - dt.timedelta(days=28, hours=12), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = [r[0] for r in df.select(dates.decay_weight(F.col("t"), anchor)).collect()]
    assert got == [1.0, 1.0, 0.75, 0.75, 0.5, 0.5, 0.25, 1.0, 0.0]


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 3, 59),)], "t timestamp_ntz")
    cols = dates.calendar_columns(F.col("t"))
    r = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert (r.iso_week, r.year_month, r.dow, r.time_bin, r.dom_band, r.is_weekend) == (
        "2025-W01", "2024-12", "Mon", "Early Morning 00-03", "late (21-31)", False)


def test_cycle_28day(spark):
    assert one_col(spark, ["X_C01W02", "X_Q1", "WINTER"], cycle_28day) == ["X_C01", "X_Q1", ""]


@pytest.mark.parametrize("n,total,expected", [(1, 16, 0.063), (1, 80, 0.013), (2, 3, 0.667), (0, 0, 0.0)])
def test_share_rounds_half_up(spark, n, total, expected):
    df = spark.createDataFrame([(n, total)], "n long, t long")
    assert df.select(share(F.col("n"), F.col("t"))).first()[0] == expected


def test_point_in_ring_counts_edges_as_inside(spark):
    from blockwatch.operators.spatial import point_in_ring

    square = [{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 0.0, "lat": 1.0},
              {"lon": 0.0, "lat": 0.0}]
    pts = [(0.5, 0.5, True), (1.0, 0.5, True), (0.0, 0.0, True), (1.5, 0.5, False), (0.5, 1.0000001, False),
           (0.999, 0.999, True)]
    df = spark.createDataFrame([(x, y, square) for x, y, _ in pts],
                               "x double, y double, ring array<struct<lon double, lat double>>")
    got = [r[0] for r in df.select(point_in_ring(F.col("x"), F.col("y"), F.col("ring"))).collect()]
    assert got == [want for _, _, want in pts]


def test_point_segment_distance(spark):
    from blockwatch.operators.spatial import point_segment_distance

    df = spark.createDataFrame([(5.0, 3.0), (-4.0, 3.0), (13.0, 4.0)], "x double, y double")
    seg = [F.lit(0.0), F.lit(0.0), F.lit(10.0), F.lit(0.0)]
    got = [round(r[0], 9) for r in df.select(point_segment_distance(F.col("x"), F.col("y"), *seg)).collect()]
    assert got == [3.0, 5.0, 5.0]
