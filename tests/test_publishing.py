"""Weekly packages, and where places lie."""

import json

from pyspark.sql import functions as F

from blockwatch.plans import cycle, places, publishing


def partitions(spark, path):
    return {r.cycle_id for r in spark.read.parquet(path).select("cycle_id").distinct().collect()}


def test_only_weeks_that_the_list_covers_are_published(spark, tiny_dir, tmp_path):
    cases = spark.read.parquet(f"{tiny_dir}/rms_reports.parquet").select("district", "case_number").distinct()
    out = str(tmp_path / "out")

    def publish(until, listed):  # made-up lists, as files
        file = tmp_path / f"{until}-{listed}.csv"
        rows = cases.limit(listed).toPandas() if listed else cases.limit(1).toPandas().assign(case_number="none")
        rows.assign(source_date_end=until).to_csv(file, index=False)
        return {r.cycle_id: r for r in publishing.run_publish_cycles(spark, tiny_dir, out, str(file)).collect()}

    first = publish("2026-12-31", 0)
    assert {r.status for r in first.values()} == {"released"}
    want = cycle.cycle_scores_backfill(spark, tiny_dir).groupBy("cycle_id").count().collect()
    assert {(r.cycle_id, r["count"]) for r in want} == {(c, r.n_locations) for c, r in first.items() if r.n_locations}
    leaders = spark.read.parquet(f"{out}/top_locations")
    assert leaders.agg(F.max("rank")).first()[0] <= 5
    assert {(r.cycle_id, r.location) for r in leaders.where("rank = 1").collect()} == {
        (c, r.top_location) for c, r in first.items() if r.top_location}

    second = publish("2025-01-01", 10**6)
    held = {c for c, r in second.items() if r.status == "held"}
    later = spark.read.parquet(f"{tiny_dir}/cycle_calendar.parquet").where("start_date > '2025-01-01'").select("cycle_id").collect()
    assert held == {r.cycle_id for r in later} & set(second)
    assert all(second[c].n_calls == first[c].n_calls for c in first)
    notes = {r.cycle_id: json.loads(r.value) for r in spark.read.text(f"{out}/data_quality_notes").collect()}
    assert all(notes[c] == {k: v for k, v in (first if c in held else second)[c].asDict().items() if v is not None} for c in first)
    by_number = spark.read.parquet(f"{out}/excluded_reports").where("exclusion_reason = 'dv_case_match'")
    assert partitions(spark, f"{out}/scores") == {c for c, r in first.items() if r.n_locations}
    assert {r.cycle_id for r in by_number.select("cycle_id").distinct().collect()} == {
        c for c, r in second.items() if r.status == "released" and r.n_case_match}
    totals = json.loads(spark.read.text(f"{out}/preflight").first()[0])["totals"]
    assert totals["ERROR"] >= 1

    publish("2026-12-31", 0)  # weeks that no longer leave out a report lose the rows of the last run
    assert spark.read.parquet(f"{out}/excluded_reports").where("exclusion_reason = 'dv_case_match'").count() == 0


def test_places_take_the_best_point_and_the_commonest_post(spark, tmp_path):
    # Made-up places, one for each source of a point and of a post.
    calls = [("1", "105 Oak St", "5", "A1", "40.70", "-74.20"), ("2", "106 Oak St", "5", None, "0", "0"), ("3", "107 Oak St", " 6 ", "A2", None, None),
             ("4", "210 Elm St.", None, None, "50", "-74.2"), ("5", "310 Elm St", " ", "", None, None), ("6", "Nowhere Plaza", None, "B1", None, None),
             ("7", None, "5", "A1", "40.7", "-74.2"), ("8", "410 ELM ST", None, None, None, None), ("9", "510 Elm St", "8", "C2", None, None), ("10", "510 Elm St", "7", "C1", None, None)]
    tables = {
        "cad_calls": ([(n, "D1", "Theft", "2026-03-09", a, z, g, y, x, "monthly/a.xlsx", i) for i, (n, a, z, g, y, x) in enumerate(calls)],
                      "report_number_new string, district string, incident string, time_of_call string, full_address_2 string, pd_zone string, "
                      "grid string, latitude string, longitude string, source_file string, source_row long"),
        "rms_reports": ([("1", "D1", "2026-03-09", "101 Oak St", "13A", "6", "A2", "monthly/a.xlsx", 1), ("1", "D1", "2026-03-09", "101 Oak St", "13A", "6", "A2", "monthly/b.xlsx", 1)],
                        "case_number string, district string, incident_date string, full_address string, nibrs_classification string, pd_zone string, "
                        "grid string, source_file string, source_row long"),
        "gazetteer": ([(f"{line}, Exampleton, ZZ, 00001", status, x, y, score) for line, status, x, y, score in (
            ("200 BLOCK Elm St", "T", -74.1, 40.8, 99.0), ("200 Block Elm St", "M", -74.11, 40.8, 80.0), ("200 Block Elm St", "M", -74.12, 40.8, 80.0),
            ("200 Block Elm St", "M", 10.0, 40.8, 100.0), ("300 Block Elm St", "U", -74.1, 40.8, 100.0), ("400 Block Elm St", "T", -74.0, 41.0, None))],
            "single_line string, status string, lon double, lat double, score double"),
        "street_segments": ([(2, "ELM St", 300, 399, 40.9, -74.0, 40.92, -74.02), (1, "Elm St", 300, 350, 40.9, -74.0, 40.9, -74.02), (3, "Elm St", 500, 599, 50.0, 0.0, 50.0, 0.0)],
                            "segment_id long, street string, from_house int, to_house int, lat1 double, lon1 double, lat2 double, lon2 double"),
        "patrol_zones": ([(z, d, p, [(-74.05, 40.85), (-74.0, 40.85), (-74.0, 40.95), (-74.05, 40.95), (-74.05, 40.85)]) for z, d, p in (("Z2", "D2", 9), ("Z1", "D3", 8))],
                         "zone_id string, district string, post int, ring array<struct<lon: double, lat: double>>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r[0]: tuple(round(v, 6) if isinstance(v, float) else v for v in r[1:]) for r in places.locate_places(spark, str(tmp_path)).collect()}
    assert got == {
        "100 block oak st": (40.7, -74.2, "calls", "D1", "5", "A2"),
        "200 block elm st.": (40.8, -74.12, "gazetteer", None, None, None),
        "300 block elm st": (40.9, -74.01, "street", "D3", "8", None),
        "400 block elm st": (41.0, -74.0, "gazetteer", None, None, None),
        "500 block elm st": (None, None, None, "D1", "7", "C1"),
        "nowhere plaza": (None, None, None, None, None, "B1"),
    }
    assert places.run_locate_places(spark, str(tmp_path), str(tmp_path / "out"))["without_point"] == 2
    assert spark.read.parquet(str(tmp_path / "out" / "places")).count() == 6
