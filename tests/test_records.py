"""Runs from export files to scores, reruns into one folder, and the options of scoring."""

import csv
import datetime as dt
import io
import math
import zipfile
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from blockwatch.config import CycleParams, PersistentParams
from blockwatch.operators import events as ev
from blockwatch.plans import cycle, linkage, panels, persistent, records, spatial
from blockwatch.sources.exports import workbook_rows
from blockwatch.sources.tables import Inputs


def rows_of(spark, path):
    return sorted(map(str, spark.read.option("header", True).csv(path).collect()))


def test_export_folders_give_the_profile_of_the_tables(spark, tiny_dir, tmp_path):
    folders = {}
    for name in ("cad_calls", "rms_reports"):
        table = spark.read.parquet(f"{tiny_dir}/{name}.parquet").toPandas().sort_values("source_row")
        for file, rows in table.groupby("source_file"):
            path = tmp_path / name / file.replace(".xlsx", ".csv")
            path.parent.mkdir(parents=True, exist_ok=True)
            rows.drop(columns=["source_file", "source_row"]).to_csv(path, index=False, quoting=csv.QUOTE_ALL)
            folders.setdefault(name, set()).add(str(path.parent))
    calls, reports = (sorted(folders[n]) + [str(tmp_path / "missing")] for n in ("cad_calls", "rms_reports"))
    fates = records.run_score_exports(spark, calls, reports, tiny_dir, str(tmp_path / "out"))
    total = fates.groupBy().sum().first().asDict()
    n_scored = total.pop("sum(n_scored)")
    assert total.pop("sum(n_rows)") == sum(total.values()) + n_scored
    assert n_scored == persistent.unified_events(spark, tiny_dir).count()
    profile = spark.read.option("header", True).csv(str(tmp_path / "out" / "profile"))
    want = persistent.persistent_hotspots(spark, tiny_dir)
    keys = lambda df: {(r[0], float(r[1])) for r in df.select("location_key", "persistent_risk_score").collect()}
    assert keys(profile) == keys(want)

    # A made-up list of every case number, as a file, leaves out all reports whose number can be read.
    cases = spark.read.parquet(f"{tiny_dir}/rms_reports.parquet").select("district", "case_number").distinct().toPandas()
    cases.assign(source="dv_case_extract", source_date_end="2026-03-31").to_csv(tmp_path / "list.csv", index=False)
    listed = records.run_score_exports(spark, calls, reports, tiny_dir, str(tmp_path / "listed"), blocklist_file=str(tmp_path / "list.csv"))
    readable = persistent.unified_events(spark, tiny_dir).where((F.col("source") == "CAD") | ~F.col("event_id").rlike(r"^\d{2}-\d{6}[A-Z]?$"))
    assert 0 < listed.agg(F.sum("n_scored")).first()[0] <= readable.count() < n_scored


def test_first_tab_is_read_wherever_its_file_stands():
    book = io.BytesIO()
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet = f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>%s</t></is></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(book, "w") as z:  # a made-up workbook whose second file is the first tab
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                                      '<sheets><sheet name="b" r:id="rId7"/><sheet name="a" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                                 '<Relationship Id="rId7" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet % "second tab")
        z.writestr("xl/worksheets/sheet2.xml", sheet % "first tab")
    assert workbook_rows(book.getvalue()) == [["first tab"]]


def test_runs_into_one_folder_report_their_own_data(spark, tiny_dir, tmp_path):
    shorter = PersistentParams(horizon_end=dt.datetime(2025, 3, 31, 23, 59, 59), anchor=dt.datetime(2025, 3, 31))
    used, fresh = str(tmp_path / "used"), str(tmp_path / "fresh")
    persistent.run_persistent(spark, tiny_dir, used)
    assert persistent.run_persistent(spark, tiny_dir, used, shorter) == persistent.run_persistent(spark, tiny_dir, fresh, shorter)
    assert rows_of(spark, f"{used}/profile") == rows_of(spark, f"{fresh}/profile")

    week = CycleParams(cycle_id="CY_26C03W01", call_start=dt.date(2026, 3, 2), call_end=dt.date(2026, 3, 8))
    cycle.run_cycle(spark, tiny_dir, used)
    assert cycle.run_cycle(spark, tiny_dir, used, week) == cycle.run_cycle(spark, tiny_dir, fresh, week)
    silent = CycleParams(cycle_id=week.cycle_id, call_start=dt.date(2020, 1, 1), call_end=dt.date(2020, 1, 2))
    assert cycle.run_cycle(spark, tiny_dir, used, silent)["locations_scored"] == 0
    scores = spark.read.parquet(f"{used}/scores")
    assert {r.cycle_id for r in scores.select("cycle_id").distinct().collect()} <= {CycleParams().cycle_id}


def test_last_day_counts_when_it_is_included(spark, small_dir):
    whole = cycle.cycle_scores(spark, small_dir, CycleParams(include_end_day=True)).agg(F.sum("raw_count")).first()[0]
    longer = cycle.cycle_scores(spark, small_dir, CycleParams(call_end=dt.date(2026, 3, 16))).agg(F.sum("raw_count")).first()[0]
    part = cycle.cycle_scores(spark, small_dir).agg(F.sum("raw_count")).first()[0]
    assert part < whole <= longer


def test_weak_dispositions_count_less(spark, small_dir):
    rows = linkage.weight_dispositions(spark, small_dir)
    got = {r.disposition: r.w for r in rows.groupBy("disposition").agg(F.collect_set("weight").alias("w")).collect()}
    assert got["Unfounded"] == [0.25] and got["Gone on Arrival"] == [0.5] and got["Complete"] == [1.0]
    assert rows.where("weighted_severity <> severity * weight").count() == 0
    assert rows.where("weighted_severity < severity").count() > 0


def test_validated_decline_removes_a_place_from_the_roster(spark):
    # Made-up places that stay among the busiest while their score falls.
    def actions(validated, displaced):
        rows = [("a", f"c{i}", i, 30 - 10 * i, 40 - 10 * i if i else 0, True, 6, "Chronic", validated if i == 2 else None, displaced)
                for i in range(3)]
        places = spark.createDataFrame(rows, "location_key string, cycle_28day string, ci int, score long, prior long, top boolean, "
                                             "n_calls long, classification string, validated boolean, displaced boolean")
        return [r.action for r in panels.roster(places).orderBy("cycle_28day").collect()]

    assert actions(True, None) == actions(True, False) == ["admit", "keep", "remove"]
    assert actions(None, None) == actions(False, False) == actions(True, True) == ["admit", "keep", "keep"]


def test_every_hot_spot_pattern(spark):
    # Made-up cells: hot (h), cold (c) or neither in each of eleven cycles, with counts.
    flat, up = [5] * 11, list(range(11))
    cells = {"New": ("----------h", flat), "Intensifying": ("hhhhhhhhhhh", up), "Diminishing": ("hhhhh-hhhhh", up[::-1]), "Persistent": ("hhhhhhhhhhh", flat),
             "Oscillating": ("c-h-------h", flat), "Consecutive": ("--------hhh", flat), "Sporadic": ("--h-----hhh", flat),
             "Historical": ("hhhhhhhhhh-", flat), "": ("--h--h-----", up)}
    rows = [(i, 7, c, {"h": 2.5, "c": -2.5, "-": 0.0}[z], x) for i, (marks, counts) in enumerate(cells.values())
            for c, (z, x) in enumerate(zip(marks, counts))]
    got = {r.col: r for r in spatial.emerging_patterns(spark.createDataFrame(rows, "col long, row long, ci int, gi_z double, x_i long")).collect()}
    assert [got[i].pattern for i in range(len(cells))] == list(cells)
    assert got[1].n_cycles == 11 and got[1].n_hot == 11 and abs(got[1].trend_z - 54 / (11 * 10 * 27 / 18) ** 0.5) < 1e-12


def test_near_repeats_equal_all_pairs(spark, small_dir):
    points = {r.location_key: (r.lat * 364_000, r.lon * 364_000 * math.cos(math.radians(40.85)))
              for r in spatial.location_centroids(spark, small_dir).collect()}
    events = [(r.incident_type, r.location_key, r.event_ts.date()) for r in persistent.unified_events(spark, small_dir).where("source = 'RMS'").collect()
              if r.location_key in points]
    pairs, codes = Counter(), Counter(e[0] for e in events)
    for (a, p, d), (b, q, e) in combinations(events, 2):
        if a == b:
            feet, days = math.dist(points[p], points[q]), abs((d - e).days)
            near = "same" if p == q else "near" if feet <= 300 else "around" if feet <= 900 else None
            band = "0-14" if days <= 14 else "15-30" if days <= 30 else None
            pairs.update({(a, near, band): 1, (a, near, "all"): 1, (a, "all", band): 1})
    got = spatial.near_repeats(spark, small_dir).collect()
    assert len(got) == 6 * sum(n > 1 for n in codes.values()) > 0
    for r in got:
        n = codes[r.offense_code]
        expected = pairs[r.offense_code, r.distance_band, "all"] * pairs[r.offense_code, "all", r.day_band] / (n * (n - 1) / 2)
        assert r.n_pairs == pairs[r.offense_code, r.distance_band, r.day_band] and math.isclose(r.n_expected, expected)
        assert r.ratio is None if not expected else math.isclose(r.ratio, r.n_pairs / expected)


def test_post_briefing_sums_classified_places(spark, small_dir):
    got = panels.post_briefing(spark, small_dir).collect()
    classes = panels.classify_hotspots(spark, small_dir).collect()
    events = persistent.unified_events(spark, small_dir).collect()
    posts = {}
    for key, n in sorted(Counter((r.location_key, r.district, r.pd_zone.strip()) for r in _call_posts(spark, small_dir)).items(), key=lambda x: (-x[1], x[0])):
        posts.setdefault(key[0], key[1:])
    score, prior, top = Counter(), Counter(), {}
    kinds = Counter()
    for r in classes:
        k = (r.cycle_28day, *posts.get(r.location_key, (None, None)))
        score[k] += r.score
        prior[k] += r.prior
        kinds[k, r.classification] += 1
        if r.score > 0:
            top[k] = min(top.get(k, (1, "")), (-r.score, r.location_key))
    assert len(got) == len(score) == len({(r.cycle_28day, r.district, r.post) for r in got})
    weeks = [(r.start_date, r.end_date, r.cycle_id[: r.cycle_id.rindex("W")]) for r in spark.read.parquet(f"{small_dir}/cycle_calendar.parquet").collect()]
    cycle_of = {start + dt.timedelta(days=i): c for start, _, c in weeks for i in range(7)}
    days = Counter((cycle_of.get(e.event_ts.date()), *posts.get(e.location_key, (None, None)), e.dow) for e in events)
    order = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    for r in got:
        k = (r.cycle_28day, r.district, r.post)
        assert (r.score, r.prior, r.lead_place) == (score[k], prior[k], top.get(k, (0, None))[1])
        assert r.post_rank == 1 + sum(s > r.score for other, s in score.items() if other[0] == k[0])
        assert (r.n_chronic, r.n_persistent, r.n_emerging, r.n_diminishing, r.n_one_off) == tuple(
            kinds[k, c] for c in ("Chronic", "Persistent", "Emerging", "Diminishing", "One-off"))
        best = max(order, key=lambda d: (days[(*k, d)], -order.index(d)))
        assert r.dow == (best if days[(*k, best)] else None)


def _call_posts(spark, folder):
    events = ev.persistent_events(Inputs(spark, folder)).where("source = 'CAD' and trim(pd_zone) <> ''")
    return events.select("location_key", "district", "pd_zone").collect()
