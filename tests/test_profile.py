"""Scoring formulas of the persistent profile against the published numbers and edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from blockwatch.operators.profile import composite_risk, confidence_band, minmax_scale

PUBLISHED = [
    (297, 19, 76.75, 225.25, 0.9077), (248, 21, 62.25, 177.0, 0.7953), (163, 27, 53.0, 142.25, 0.7366),
    (173, 27, 49.75, 140.25, 0.7322), (133, 27, 42.5, 108.0, 0.6431), (106, 26, 33.5, 86.0, 0.5605),
    (83, 26, 31.25, 78.0, 0.5284), (76, 26, 24.0, 57.5, 0.4773), (71, 26, 22.0, 52.0, 0.4614),
    (65, 24, 23.5, 68.25, 0.4598),
]


def test_published_risk_scores(spark):
    rows = [(f"k{i}", t, m, r, s) for i, (t, m, r, s, _) in enumerate(PUBLISHED)] + [("min", 1, 1, 0.25, 0.5)]
    df = spark.createDataFrame(rows, "location_key string, total_incidents long, active_months_count long, "
                                     "recency_weighted_incidents double, severity_weighted_incidents double")
    got = {r.location_key: r.persistent_risk_score for r in composite_risk(df).collect()}
    for i, row in enumerate(PUBLISHED):
        assert got[f"k{i}"] == row[4]


def test_single_location_scales_to_zero(spark):
    df = spark.createDataFrame([("a", 5.0)], "k string, v double")
    assert minmax_scale(df, ["v"]).first()["v_n"] == 0.0


def test_confidence_bands(spark):
    df = spark.createDataFrame([(20, 6, 10), (20, 6, 9), (8, 3, 3), (7, 7, 7)], "e long, m long, w long")
    got = [r[0] for r in df.select(confidence_band(F.col("e"), F.col("m"), F.col("w"))).collect()]
    assert got == ["high", "medium", "medium", "low"]
