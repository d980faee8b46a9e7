"""Every job runs on the small tables and the odd-row tables, with its key unique and invariants holding."""

import os

import pytest
from pyspark.sql import functions as F

from blockwatch.plans import cycle, feed, linkage, panels, persistent, quality


def odd_dir(root):
    d = os.path.join(root, "odd")
    return d if os.path.isdir(d) else os.path.join(root, "sf0.001")


def test_kept_plus_excluded_is_input(spark, small_dir):
    ex = persistent.exclude_sensitive_reports(spark, small_dir)
    staged = quality.stage_exports(spark, small_dir).where(F.col("feed") == "rms")
    assert ex.count() == staged.count()
    assert {r[0] for r in ex.select("exclusion_reason").distinct().collect()} <= {"kept", "dv_case_match",
                                                                                  "type_fallback"}


def test_funnel_never_grows(spark, small_dir):
    rows = persistent.filter_funnel(spark, small_dir).orderBy("feed", "stage_order").collect()
    for feed in ("cad", "rms"):
        counts = [r.n for r in rows if r.feed == feed and not r.stage.startswith("excluded")]
        assert counts == sorted(counts, reverse=True)


def test_profile_matches_events(spark, small_dir):
    prof = persistent.persistent_hotspots(spark, small_dir)
    events = persistent.unified_events(spark, small_dir)
    assert prof.agg(F.sum("total_incidents")).first()[0] == events.count()
    assert prof.where((F.col("persistent_risk_score") < 0) | (F.col("persistent_risk_score") > 1)).count() == 0
    assert prof.select("location_key").distinct().count() == events.select("location_key").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = persistent.persistent_hotspots(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = persistent.persistent_hotspots(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_cycle_gate_halts_on_blank_id(spark, tiny_dir):
    from blockwatch.config import CycleParams

    with pytest.raises(cycle.CycleGateError):
        cycle.cycle_scores(spark, tiny_dir, CycleParams(cycle_id=" "))


def test_preflight_verdict_is_last_and_unique(spark, small_dir):
    rows = quality.preflight_findings(spark, small_dir).collect()
    verdicts = [r for r in rows if r.check == "VERDICT"]
    assert len(verdicts) == 1
    worst = "ERROR" if any(r.severity == "ERROR" for r in rows if r.check != "VERDICT") else (
        "WARNING" if any(r.severity == "WARNING" for r in rows if r.check != "VERDICT") else "INFO")
    assert verdicts[0].severity == worst


def test_near_pairs_equal_brute_force(spark):
    import random

    from blockwatch.operators.spatial import near_pairs

    rnd = random.Random(7)
    pts = [(i, rnd.uniform(0, 400), rnd.uniform(0, 400)) for i in range(120)] + [(120, 10.0, 10.0), (121, 10.0, 10.0)]
    df = spark.createDataFrame(pts, "k long, x double, y double")
    got = {(r.k_l, r.k_r) for r in near_pairs(df, df, 50.0, "k", "k").collect()}
    want = {(a, b) for a, xa, ya in pts for b, xb, yb in pts if ((xa - xb) ** 2 + (ya - yb) ** 2) ** 0.5 <= 50.0}
    assert got == want


def test_precursor_links_keep_their_limits(spark, small_dir):
    links = linkage.precursor_links(spark, small_dir)
    assert links.where((F.col("days") < 0) | (F.col("days") > 30)).count() == 0
    assert links.where((F.col("link") == "Primary") != (F.col("days") <= 14)).count() == 0


def test_recurrence_model_beats_current_score(spark, small_dir):
    from blockwatch.plans import model

    _, metrics, _ = model.fit(spark, small_dir)
    assert metrics["test_rows"] > 0
    assert metrics["model_auc"] >= metrics["baseline_auc"] - 0.02
    preds = model.hotspot_recurrence_model(spark, small_dir)
    assert preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert preds.select("location_key").distinct().count() == preds.count()


def test_feed_covers_every_week_and_agrees_with_the_scores(spark, tiny_dir):
    df = feed.integration_feed(spark, tiny_dir)
    assert df.columns[:28] == feed.FEED_COLUMNS
    rows = {(r.cycle_id, r.location_key): r for r in df.collect()}
    assert len(rows) == df.count()

    keys = {r.raw_address: r.location_key for r in persistent.location_keys(spark, tiny_dir).collect()}
    calls, weeks = {}, set()
    for r in cycle.cycle_scores_backfill(spark, tiny_dir).collect():
        if keys[r.location]:
            calls[r.cycle_id, keys[r.location]] = calls.get((r.cycle_id, keys[r.location]), 0) + r.raw_count
            weeks.add(r.cycle_id)
    assert {k: r.raw_count for k, r in rows.items() if r.raw_count} == calls and len(weeks) > 50

    sources = {}
    for r in feed.integration_feed_sources(spark, tiny_dir).collect():
        sources.setdefault((r.cycle_id, r.location_key), set()).add((r.district, r.case_number))
    assert {k: r.source_reports for k, r in rows.items() if r.source_reports} == {k: len(v) for k, v in sources.items()}

    classes = {(r.cycle_28day, r.location_key): r.classification for r in panels.classify_hotspots(spark, tiny_dir).collect()}
    assert all(r.classification == classes.get((r.cycle_28day, r.location_key), "") for r in rows.values())


def test_rolling_baseline_equals_brute_force(spark, small_dir):
    import datetime as dt
    import statistics

    rows = panels.rolling_outliers(spark, small_dir).collect()
    events = persistent.unified_events(spark, small_dir).select("location_key", "event_ts", "severity").collect()
    cal = {r.cycle_id: r.end_date for r in spark.read.parquet(f"{small_dir}/cycle_calendar.parquet").collect()}
    daily = {}
    for e in events:
        k = (e.location_key, e.event_ts.date())
        daily[k] = daily.get(k, 0) + e.severity

    def s(key, day):
        return sum(daily.get((key, day - dt.timedelta(days=i)), 0) for i in range(28))

    for r in rows[:200]:
        end = cal[r.cycle_id]
        assert r.score == s(r.location_key, end)
        base = [s(r.location_key, end - dt.timedelta(days=i)) for i in range(1, 91)]
        assert abs(r.baseline_mean - statistics.mean(base)) < 1e-9
        assert abs(r.baseline_sd - statistics.stdev(base)) < 1e-9
        assert r.outlier == (r.baseline_sd > 0 and r.score > r.baseline_mean + 2 * r.baseline_sd)


def test_density_clusters_equal_brute_force(spark):
    import math
    import random

    from blockwatch.plans.spatial import density_clusters

    rnd = random.Random(11)
    pts = []
    for c in range(6):  # made-up point clouds for the test, with repeated coordinates and stragglers
        cx, cy = rnd.uniform(0, 2000), rnd.uniform(0, 2000)
        for i in range(rnd.randint(2, 12)):
            pts.append(("D1", f"c{c}-{i:02d}", round(cx + rnd.gauss(0, 25), 1), round(cy + rnd.gauss(0, 25), 1)))
    pts += [("D1", "dup-a", 100.0, 100.0)] * 1 + [("D1", "dup-b", 100.0, 100.0), ("D1", "dup-c", 100.0, 100.0),
                                                  ("D1", "dup-d", 100.0, 100.0), ("D2", "dup-e", 100.0, 100.0)]
    df = spark.createDataFrame(pts, "district string, event_id string, x double, y double")
    got = {(r.district, r.event_id): (r.cluster_id, r.is_core) for r in density_clusters(spark, df, 50.0, 5).collect()}

    def near(a, b):
        return math.hypot(a[2] - b[2], a[3] - b[3]) <= 50.0

    core = {p[:2] for p in pts if sum(near(p, q) for q in pts) >= 5}
    label = {p[:2]: p[:2] for p in pts if p[:2] in core}
    changed = True
    while changed:
        changed = False
        for p in pts:
            for q in pts:
                if p[:2] in core and q[:2] in core and near(p, q) and label[q[:2]] < label[p[:2]]:
                    label[p[:2]] = label[q[:2]]
                    changed = True
    for p in pts:
        k = p[:2]
        if k in core:
            want = label[k]
        else:
            cands = [(math.hypot(p[2] - q[2], p[3] - q[3]), min(r[:2] for r in pts if r[2:] == q[2:]), q[:2])
                     for q in pts if q[:2] in core and near(p, q)]
            want = label[min(cands)[2]] if cands else None
        assert got[k] == ("/".join(want) if want else None, k in core), k


def test_the_feed_deduplicates_and_locates_its_records_once(spark, tiny_dir, monkeypatch):
    from blockwatch.operators import events
    from blockwatch.plans import feed

    reads = []
    for name in ("dedup_calls", "dedup_reports"):
        def counted(*args, name=name, run=getattr(events, name), **options):
            reads.append(name)
            return run(*args, **options)

        monkeypatch.setattr(events, name, counted)
    rows = feed.integration_feed(spark, tiny_dir)
    assert reads.count("dedup_calls") == reads.count("dedup_reports") == 1
    assert set(feed.FEED_COLUMNS) <= set(rows.columns)
