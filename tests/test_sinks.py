"""Production runs write their outputs with fixed columns, partitions and summaries, and reruns are stable."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from blockwatch.config import CycleParams
from blockwatch.operators.profile import PROFILE_COLUMNS
from blockwatch.plans import cycle, persistent, quality, spatial


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-sinks-")


def read_json(path):
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    text = "".join(open(os.path.join(path, f)).read() for f in files)
    return json.loads(text)


def test_persistent_run_writes_every_output(spark, tiny_dir, out_dir):
    summary = persistent.run_persistent(spark, tiny_dir, out_dir)
    events = spark.read.parquet(f"{out_dir}/events")
    assert "year_month" in events.columns
    assert {d.split("=")[1] for d in os.listdir(f"{out_dir}/events") if d.startswith("year_month=")} == {
        r[0] for r in events.select("year_month").distinct().collect()}
    profile = spark.read.option("header", True).csv(f"{out_dir}/profile")
    assert profile.columns == PROFILE_COLUMNS
    risks = [float(r[0]) for r in profile.select("persistent_risk_score").collect()]
    assert risks == sorted(risks, reverse=True)
    excluded = spark.read.parquet(f"{out_dir}/excluded_reports")
    assert excluded.where(F.col("exclusion_reason") == "kept").count() == 0
    doc = read_json(f"{out_dir}/run_summary")
    assert doc["locations_scored"] == summary["locations_scored"] == profile.count()
    assert doc["stage_counts"]["cad.loaded"] >= doc["stage_counts"]["cad.located"]


def test_stage_exports_rerun_gives_same_tables(spark, tiny_dir, out_dir):
    quality.run_stage_exports(spark, tiny_dir, out_dir)
    first = spark.read.parquet(f"{out_dir}/calls").collect()
    quality.run_stage_exports(spark, tiny_dir, out_dir)
    second = spark.read.parquet(f"{out_dir}/calls").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    quarantine = spark.read.parquet(f"{out_dir}/calls_quarantine")
    assert {"source_file", "source_row"} <= set(quarantine.columns)


def test_preflight_status_and_document(spark, tiny_dir, out_dir):
    status = quality.run_preflight(spark, tiny_dir, f"{out_dir}/preflight")
    doc = read_json(f"{out_dir}/preflight")
    verdict = [f for f in doc["findings"] if f["check"] == "VERDICT"][0]
    assert status == (1 if verdict["severity"] == "ERROR" else 0)
    stale = quality.run_preflight(spark, tiny_dir, f"{out_dir}/stale", report_start=__import__("datetime").date(2030, 1, 1))
    assert stale == 1


def test_cycle_run_writes_scores_and_note(spark, tiny_dir, out_dir):
    note = cycle.run_cycle(spark, tiny_dir, out_dir)
    expected = cycle.cycle_scores(spark, tiny_dir)
    scores = spark.read.schema(expected.schema).parquet(f"{out_dir}/scores")
    assert scores.count() == note["locations_scored"] == expected.count()
    if note["locations_scored"]:
        assert any(d.startswith("cycle_id=") for d in os.listdir(f"{out_dir}/scores"))
    assert set(read_json(f"{out_dir}/data_quality_note")["exclusions"]) == {
        "excluded_dv_case_match", "excluded_type_fallback", "scoring_ready_rows"}


def test_cycle_gate_halts_on_stale_list(spark, tiny_dir):
    import datetime as dt

    late = CycleParams(report_start=dt.date(2030, 1, 1), report_end=dt.date(2030, 1, 7))
    with pytest.raises(cycle.CycleGateError):
        cycle.cycle_scores(spark, tiny_dir, late)


def test_event_and_quarantine_writers(spark, tiny_dir, out_dir):
    n = persistent.run_unified_events(spark, tiny_dir, f"{out_dir}/events")
    assert n == persistent.unified_events(spark, tiny_dir).count()
    kept = persistent.run_exclude_sensitive_reports(spark, tiny_dir, f"{out_dir}/quarantine")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert kept.count() + quarantined.count() == persistent.exclude_sensitive_reports(spark, tiny_dir).count()


def test_staged_and_quarantined_tables_keep_all_source_columns(spark, tiny_dir, out_dir):
    quality.run_stage_exports(spark, tiny_dir, out_dir)
    for name, source in (("calls", "cad_calls"), ("reports", "rms_reports")):
        columns = set(spark.read.parquet(f"{tiny_dir}/{source}.parquet").columns) | {"event_ts", "year_month"}
        assert set(spark.read.parquet(f"{out_dir}/{name}").columns) == columns
        assert set(spark.read.parquet(f"{out_dir}/{name}_quarantine").columns) == columns | {"quarantined"}


def test_feature_counts_are_whole_numbers(spark, tiny_dir, out_dir):
    spatial.run_point_features(spark, tiny_dir, f"{out_dir}/features")
    feature = json.loads(spark.read.text(f"{out_dir}/features").first()[0])
    assert all(isinstance(feature["properties"][c], int) for c in ("total_incidents", "active_weeks_count", "active_months_count"))
