"""Address tokens, interval links, dense point clusters and the exclusion list's replacement."""

import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.operators import graph
from blockwatch.operators.intervals import join_following
from blockwatch.plans import linkage, persistent, spatial
from blockwatch.session import materialize

LOC = config.Locality()


def plain_corrected_key(raw):
    """The corrected place key, from a list of words instead of Spark expressions."""
    s = raw.strip().lower().lstrip(",&").strip()
    s = re.sub(rf",?\s*{re.escape(LOC.city.lower())},?\s*{re.escape(LOC.state.lower())}[,\s]*\d{{0,5}}\s*$", "", s).strip(" ,")
    s = re.sub(r"#\s*[\w-]*", "", s)
    s = re.sub(r"\b(apt|unit|suite|ste)\b\.?\s*[\w-]+", "", s).strip(" ,")
    s = re.sub(r"\s+", " ", s)
    for long, short in config.STREET_SUFFIXES:
        s = re.sub(rf"\b({long.lower()}|{short.lower()})\b\.?", short.lower(), s)
    if "&" in s:
        return " & ".join(sorted(leg.strip(" ,") for leg in s.split("&") if leg.strip(" ,")))
    house = re.match(r"(\d+)([a-z]|-\d+)?\s+(block\s+)?(.+)$", s)
    if house:
        street = house[4].strip(" ,")
        return f"{int(house[1]) // 100 * 100} block {street}" if street else ""
    return s if re.match(r"[a-z].", s) else ""


@pytest.mark.parametrize("raw,key", [
    ("25 Stewart Ave", "0 block stewart ave"), ("12A Oak St", "0 block oak st"), ("112-14 Oak Street", "100 block oak st"),
    ("125 Oak St #4", "100 block oak st"), ("125 Oak St # 4B, Rear", "100 block oak st , rear"), ("125 Oak St. Apt. 2B", "100 block oak st"),
    ("  150 BLOCK OAK AVE. ", "100 block oak ave"), ("Main St. & 1st Avenue", "1st ave & main st"), ("9 Unity Place", "0 block unity pl"),
    ("123", ""), ("#4", ""), ("", ""), (None, ""), (f"12A Oak St, {LOC.city}, {LOC.state}, 00001", "0 block oak st"),
])
def test_tokens_are_read_by_their_role(spark, raw, key):
    df = add_location(spark.createDataFrame([(raw,)], "a string"), "a", strict_tokens=True)
    assert df.first().location_key == key


def test_address_repairs_equal_a_plain_version(spark, small_dir):
    keys = {r.raw_address: (r.location_key, r.n_rows) for r in persistent.location_keys(spark, small_dir).collect()}
    want = {(raw, key, fixed, n) for raw, (key, n) in keys.items() if (fixed := plain_corrected_key(raw)) != key}
    got = [tuple(r) for r in persistent.address_repairs(spark, small_dir).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def _folder(spark, small_dir, path, **tables):
    """Input tables for a test: those given, and the first rows' columns or the lookup tables of the small folder."""
    for name in ("cad_calls", "rms_reports", "dv_blocklist", "incident_type_map", "call_type_categories"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name in tables:
            kinds = dict(df.dtypes)
            df = spark.createDataFrame([tuple(row.get(c) for c in df.columns) for row in tables[name]],
                                       ", ".join(f"{c} {kinds[c]}" for c in df.columns))
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_precursor_links_equal_all_pairs(spark, small_dir, tmp_path):
    # Made-up calls and reports: one street, three blocks, types with and without points.
    start = dt.datetime(2025, 3, 1, 12)
    types = ["Noise Complaint", "Quality of Life", "Fight", "Suspicious Person", "Parking Complaint", None]
    calls = [{"report_number_new": f"25-{i:06d}", "district": "D001", "incident": types[i % 6], "how_reported": "9-1-1",
              "disposition": "Complete", "full_address_2": f"{100 * (i % 3) + 5} Oak St", "time_of_call": str(start + dt.timedelta(hours=31 * i)),
              "source_file": "yearly/a.xlsx", "source_row": i} for i in range(60)]
    codes = ["13A = Aggravated Assault", "240 = Motor Vehicle Theft", "90C = Disorderly Conduct", "23F = Theft"]
    reports = [{"case_number": f"25-{i:06d}", "district": "D001", "incident_date": str(start + dt.timedelta(hours=53 * i)),
                "incident_type_1": "Assault", "full_address": f"{100 * (i % 4) + 9} Oak St", "nibrs_classification": codes[i % 4],
                "source_file": "yearly/b.xlsx", "source_row": i} for i in range(50)]
    folder = _folder(spark, small_dir, tmp_path, cad_calls=calls, rms_reports=reports, dv_blocklist=[])
    want = set()
    for c in calls:
        if c["incident"] in (None, "Parking Complaint"):
            continue
        for r in reports:
            gap = dt.datetime.fromisoformat(r["incident_date"]) - dt.datetime.fromisoformat(c["time_of_call"])
            blocks = int(c["full_address_2"].split()[0]) // 100 - int(r["full_address"].split()[0]) // 100
            if r["nibrs_classification"][:3] != "90C" and abs(blocks) <= 1 and dt.timedelta() < gap <= dt.timedelta(days=30):
                want.add((c["report_number_new"], r["case_number"], gap.days, "Primary" if gap.days <= 14 else "Extended"))
    got = [(r.call_id, r.case_number, r.days, r.link) for r in linkage.precursor_links(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(call.endswith("0") for call, *_ in got)  # noise complaints, which have no points


@pytest.mark.parametrize("bucket_rows", [1, 7, 10_000])
def test_following_rows_are_found_whatever_the_buckets(spark, bucket_rows):
    start = dt.datetime(2024, 2, 20)
    first = [(k, i, start + dt.timedelta(hours=17 * i)) for k in ("a", "b", None) for i in range(40)]
    later = [(k, i, start + dt.timedelta(hours=5 * i)) for k, n in (("a", 200), ("b", 3), (None, 2)) for i in range(n)]
    pairs = join_following(spark.createDataFrame(first, "k string, i int, t timestamp_ntz"), spark.createDataFrame(later, "k string, j int, u timestamp_ntz"),
                           ["k"], "t", "u", 9, bucket_rows)
    got = sorted((r.k, r.i, r.j) for r in pairs.collect())
    assert got == sorted((k, i, j) for k, i, t in first for m, j, u in later if k and k == m and dt.timedelta() < u - t <= dt.timedelta(days=9))


def test_a_cell_full_of_distinct_points_is_one_cluster(spark):
    # 20,000 points in 30 feet, five more in reach of it, a lone one and a far cluster.
    crowd = [("D1", f"p{i:05d}", 1000 + (i % 200) * 0.15, 2000 + (i // 200) * 0.3) for i in range(20_000)]
    rest = [("D1", f"q{i}", 1070.0 + i, 2010.0) for i in range(5)] + [("D1", "r", 1140.0, 2010.0)] + [("D2", f"s{i}", 5000.0, 5000.0) for i in range(5)]
    out = spatial.density_clusters(spark, spark.createDataFrame(crowd + rest, "district string, event_id string, x double, y double"))
    got = {(r.cluster_id, r.is_core): r.n for r in out.groupBy("cluster_id", "is_core").agg(F.count("*").alias("n")).collect()}
    assert got == {("D1/p00000", True): 20_005, (None, False): 1, ("D2/s0", True): 5}


def test_clustering_brings_no_growing_table_to_the_driver(spark, monkeypatch):
    plans = []

    def planned(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, *args)

    for module in (spatial, graph):
        monkeypatch.setattr(module, "materialize", planned)
    points = [("D1", f"p{i}", 1000.0 + 20 * i, 2000.0) for i in range(30)]
    out = spatial.density_clusters(spark, spark.createDataFrame(points, "district string, event_id string, x double, y double"))
    plans.append(out._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not any("Broadcast" in plan for plan in plans)
