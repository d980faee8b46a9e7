"""Publishing reporting weeks: from raw exports and an exclusion list to one package a week.

A week whose exclusion list ends before it starts is held: sensitive reports of
it might still be missing from the list.  Every week is accounted for, held or not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.operators import exclusion
from blockwatch.operators import quality as checks
from blockwatch.plans import cycle, quality
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.blocklist import load_blocklist
from blockwatch.sources.tables import Inputs

LAST_END = dt.date(2026, 3, 31)
RELEASED, HELD = "released", "held"


@dataclass
class Weeks:
    """What all products of the reporting weeks share, computed once."""

    status: DataFrame
    calls: DataFrame
    reports: DataFrame
    scores: DataFrame


def score_weeks(inputs: Inputs, last_end: dt.date) -> Weeks:
    """Status, matched calls and reports, and scores of every calendar week ending by ``last_end``."""
    cycles = cycle.cycles_from_calendar(inputs.calendar, last_end)
    covered = inputs.blocklist.agg(F.max("source_date_end").alias("covered"))  # one row
    status = cycles.crossJoin(covered).select(
        "cycle_id", F.when(F.col("covered") >= F.col("call_start"), RELEASED).otherwise(HELD).alias("status"))
    calls = materialize(cycle.cycle_calls(inputs, cycles).select("cycle_id", "full_address_2", "patrol", "points", "decay"))
    reports = materialize(cycle.cycle_reports(inputs, cycles).select(
        "cycle_id", "full_address", "points", "decay", "district", "case_number", "standard_case_number", "exclusion_reason",
        "source_file", "source_row"))
    return Weeks(status, calls, reports, materialize(cycle.score_locations(calls, reports)))


def account(weeks: Weeks) -> DataFrame:
    """One row per week: its status, what was read, excluded and scored, and its top location."""
    points, reason = F.col("points") > 0, F.col("exclusion_reason")
    calls = weeks.calls.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(points & F.col("full_address_2").isNotNull()).alias("n_scored_calls"))
    reports = weeks.reports.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(reason == exclusion.CASE_MATCH).alias("n_case_match"),
        F.count_if(reason == exclusion.TYPE_FALLBACK).alias("n_type_fallback"),
        F.count_if(points & (reason == exclusion.KEPT)).alias("n_scored_reports"))
    scores = weeks.scores.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.min_by("location", F.struct(-F.col("weighted_score"), F.col("location"))).alias("top_location"))
    out = weeks.status
    for part in (calls, reports, scores):
        out = out.join(part, "cycle_id", "left")
    numbers = ["n_calls", "n_reports", "n_case_match", "n_type_fallback", "n_scored_calls", "n_scored_reports", "n_locations"]
    return out.fillna(0, numbers).select("cycle_id", "status", *numbers, "top_location")


def publish_cycles(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """The account of every reporting week: released or held, with its rows read, excluded and scored."""
    return account(score_weeks(Inputs(spark, data_dir), last_end))


def run_publish_cycles(spark: SparkSession, data_dir: str, out_dir: str, blocklist_file: str | None = None,
                       last_end: dt.date = LAST_END, top: int = 5) -> DataFrame:
    """Writes the package of each released week and returns the account of all weeks.

    A package has scores, the ``top`` locations, the excluded reports with their
    reason and a data-quality note, each in the week's own partition.  Held weeks
    and weeks outside the run keep what an earlier run published.  The exclusion
    list comes from a CSV file, or from the data folder when none is given.
    """
    listed = load_blocklist(spark, blocklist_file) if blocklist_file else None
    inputs = Inputs(spark, data_dir, exported_blocklist=listed)
    latest = inputs.calendar.where(F.col("end_date") <= F.lit(last_end)).agg(F.max("start_date")).first()[0]
    if latest is None:
        raise ValueError(f"the calendar has no week ending by {last_end}")
    quality.write_findings(checks.preflight(inputs.calls, inputs.reports, inputs.blocklist, latest), f"{out_dir}/preflight", latest)

    weeks = score_weeks(inputs, last_end)
    accounts = materialize(account(weeks))
    released = [r.cycle_id for r in accounts.where(F.col("status") == RELEASED).select("cycle_id").collect()]
    order = Window.partitionBy("cycle_id").orderBy(F.desc("weighted_score"), "location")
    leaders = weeks.scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    left_out = exclusion.excluded(weeks.reports).select(
        "cycle_id", "district", "case_number", "standard_case_number", "exclusion_reason", "source_file", "source_row")
    note = accounts.select("cycle_id", F.to_json(F.struct(*accounts.columns)).alias("value"))
    for name, table, fmt in (("scores", weeks.scores, "parquet"), ("top_locations", leaders, "parquet"),
                             ("excluded_reports", left_out, "parquet"), ("data_quality_notes", note, "text")):
        sinks.replace_partitions(table, f"{out_dir}/{name}", "cycle_id", released, fmt)
    return accounts
