"""Data-quality jobs: the pre-flight report and export staging.

``preflight_findings`` lists findings on the raw exports and the exclusion list
with a verdict; ``run_preflight`` writes them as one JSON document and returns
a non-zero status on any error, so a scheduler can stop the scoring run.

``stage_exports`` turns raw exports into typed, deduplicated tables; rows whose
dates cannot be read are quarantined rather than dropped silently.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.functions.dates import year_month
from blockwatch.functions.text import is_blank, parse_double
from blockwatch.operators import events as ev
from blockwatch.operators import quality
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

REPORT_WINDOW_START = dt.date(2026, 3, 9)
LAST_END = dt.date(2026, 3, 31)


def preflight_findings(spark: SparkSession, data_dir: str, report_start: dt.date = REPORT_WINDOW_START) -> DataFrame:
    """Findings of every check on the raw exports and exclusion list, then the verdict."""
    inputs = Inputs(spark, data_dir)
    return quality.preflight(inputs.calls, inputs.reports, inputs.blocklist, report_start)


def run_preflight(spark: SparkSession, data_dir: str, out_path: str,
                  report_start: dt.date = REPORT_WINDOW_START) -> int:
    """Writes the findings and their number by severity as one JSON document; returns 1 when any is an ERROR, else 0."""
    return write_findings(preflight_findings(spark, data_dir, report_start), out_path, report_start)


def write_findings(findings: DataFrame, out_path: str, report_start: dt.date) -> int:
    rows = [r.asDict() for r in findings.collect()]
    sinks.write_json_document(findings.sparkSession, {"report_start": str(report_start), "totals": Counter(r["severity"] for r in rows),
                                                      "findings": rows}, out_path)
    return 1 if any(r["severity"] == quality.ERROR for r in rows) else 0


STAGE_COLUMNS = ["feed", "district", "id", "event_ts", "year_month", "quarantined"]
CALL_NUMERIC = ["latitude", "longitude", "time_spent", "time_response"]


def staged_calls(inputs: Inputs, extra: list[str] = ()) -> DataFrame:
    calls = ev.date_calls(ev.dedup_calls(inputs.calls, extra))
    for c in CALL_NUMERIC:
        if c in calls.columns:
            calls = calls.withColumn(c, parse_double(F.col(c)))
    return calls.withColumn("quarantined", F.col("event_ts").isNull()).withColumn(
        "year_month", year_month(F.col("event_ts")))


def staged_reports(inputs: Inputs, extra: list[str] = ()) -> DataFrame:
    reports = ev.date_reports(ev.dedup_reports(inputs.reports, extra), per_row_fallback=True)
    return reports.withColumn("quarantined", F.col("event_ts").isNull()).withColumn(
        "year_month", year_month(F.col("event_ts")))


def stage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept (deduplicated) call and report with its parsed time, month and quarantine flag."""
    inputs = Inputs(spark, data_dir)
    calls = staged_calls(inputs).select(F.lit("cad").alias("feed"), "district",
                                        F.col("report_number_new").alias("id"), "event_ts", "year_month", "quarantined")
    reports = staged_reports(inputs).select(F.lit("rms").alias("feed"), "district", F.col("case_number").alias("id"),
                                            "event_ts", "year_month", "quarantined")
    return calls.unionByName(reports)


def write_staged(inputs: Inputs, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes staged calls and reports by month and the rows without a date; returns this run's dated rows of both."""
    dated = []
    for name, df in (("calls", staged_calls(inputs, inputs.calls.columns)), ("reports", staged_reports(inputs, inputs.reports.columns))):
        df = materialize(df.drop("_ts_incident", "_ts_report"))
        good = df.where(~F.col("quarantined")).drop("quarantined")
        sinks.write_partitioned(good.drop("_folder_rank"), f"{out_dir}/{name}", "year_month")
        sinks.write_table(df.where(F.col("quarantined")), f"{out_dir}/{name}_quarantine",
                          [c for c in df.columns if c != "_folder_rank"])
        dated.append(good)
    return dated[0], dated[1]


def run_stage_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Writes staged calls and reports, with all source columns, partitioned by month, and the quarantined rows.

    Month partitions are overwritten dynamically, so rerunning on the same
    exports gives the same tables and touches only the months it rewrites.
    """
    write_staged(Inputs(spark, data_dir), out_dir)


def cycle_readiness(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END, report_days_after: int = 14) -> DataFrame:
    """Whether a district's exports are fit to score for each reporting week.

    Reports count up to ``report_days_after`` days past the week, as in scoring.
    Missing feeds and an exclusion list that ends before the week are errors;
    many blank addresses or offenses are warnings.  Rows are counted by district
    and day before they meet the weeks.
    """
    inputs = Inputs(spark, data_dir)
    calls, reports = staged_calls(inputs), staged_reports(inputs)
    weeks = inputs.calendar.where(F.col("end_date") <= F.lit(last_end)).select("cycle_id", "start_date", "end_date")

    def weekly(rows: DataFrame, days_after: int, **blank: str) -> DataFrame:
        name, *shares = blank
        daily = rows.where(F.col("event_ts").isNotNull()).groupBy("district", F.to_date("event_ts").alias("_day")).agg(
            F.count(F.lit(1)).alias(name), *(F.count_if(is_blank(F.col(blank[s]))).alias(s) for s in shares))
        days = weeks.select("cycle_id", F.explode(F.sequence("start_date", F.date_add("end_date", days_after))).alias("_day"))
        return daily.join(days, "_day").groupBy("district", "cycle_id").agg(
            F.sum(name).alias(name), *((F.sum(s) / F.sum(name)).alias(s) for s in shares))

    per_call = weekly(calls, 0, n_calls="", calls_no_address="full_address_2")
    per_report = weekly(reports, report_days_after, n_reports="", reports_no_address="full_address",
                        reports_no_offense="nibrs_classification")
    listed = inputs.blocklist.groupBy("district").agg(F.max("source_date_end").alias("blocklist_end"))
    districts = inputs.calls.select("district").union(inputs.reports.select("district")).distinct()
    table = districts.crossJoin(weeks).join(per_call, ["district", "cycle_id"], "left").join(
        per_report, ["district", "cycle_id"], "left").join(listed, "district", "left").fillna(0, ["n_calls", "n_reports"])

    def number(*rules) -> Column:
        return sum((F.coalesce(r, F.lit(False)).cast("int") for r in rules), F.lit(0))

    table = table.withColumn("n_errors", number(
        F.col("n_calls") == 0, F.col("n_reports") == 0,
        F.col("blocklist_end").isNull() | (F.col("blocklist_end") < F.col("start_date")))).withColumn("n_warnings", number(
            F.col("calls_no_address") > 0.1, F.col("reports_no_address") > 0.1, F.col("reports_no_offense") > 0.2))
    verdict = F.when(F.col("n_errors") > 0, "halt").when(F.col("n_warnings") > 0, "caution").otherwise("clear")
    return table.select("district", "cycle_id", "n_calls", "n_reports", "calls_no_address", "reports_no_address",
                        "reports_no_offense", "blocklist_end", "n_errors", "n_warnings", verdict.alias("verdict"))
