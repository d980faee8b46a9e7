"""What becomes of exported records: revisions that scoring loses, stolen values it misses, and the fate of every row.

``run_score_exports`` is the production job from folders of export files to
the persistent profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.functions.dates import year_month
from blockwatch.functions.rules import report_points
from blockwatch.functions.text import clean_lower, offense_code, parse_money
from blockwatch.operators import events as ev
from blockwatch.operators import exclusion
from blockwatch.operators.dedup import ORDER_COLS, with_load_order
from blockwatch.operators.profile import PROFILE_COLUMNS, location_profile
from blockwatch.plans.quality import write_staged
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.blocklist import load_blocklist
from blockwatch.sources.exports import read_exports, with_district
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()


def property_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stolen value per district, month and offense, and the larcenies that weekly scoring misses.

    Weekly scoring reads plain numbers only, so a larceny worth ``$1,200.00``
    gets no point; ``n_missed`` counts these.
    """
    reports = exclusion.kept(ev.screened_reports(Inputs(spark, data_dir)))
    text, value = F.col("total_value_stolen"), parse_money(F.col("total_value_stolen"))
    code = offense_code(F.col("nibrs_classification"))
    missed = code.isin(*config.LARCENY_CODES) & (value >= config.LARCENY_MIN_VALUE) & text.rlike("[$,]")
    return reports.groupBy("district", F.coalesce(year_month(F.col("event_ts")), F.lit("unknown")).alias("month"),
                           code.alias("offense_code")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.count(value).alias("n_valued"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_value"), F.count_if(missed).alias("n_missed"))


def revised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column in which the last exported copy of a call or report differs from the first, which scoring keeps.

    Radio follow-ups reuse a call's number, so copies of a call also share
    their origin.  Rows without a number are left out.
    """
    inputs = Inputs(spark, data_dir)
    return _revisions(inputs.calls, "cad", "report_number_new", clean_lower(F.col("how_reported"))).unionByName(
        _revisions(inputs.reports, "rms", "case_number", F.lit(None).cast("string")))


def _revisions(rows: DataFrame, feed: str, number: str, origin: Column) -> DataFrame:
    fields = [c for c in rows.columns if c not in ("district", number, "how_reported", "source_file", "source_row")]
    copy = F.struct(*ORDER_COLS, *fields)
    ends = with_load_order(rows).where(F.col(number).isNotNull()).groupBy(
        "district", F.col(number).alias("id"), origin.alias("origin")).agg(F.min(copy).alias("first"), F.max(copy).alias("last"))
    pairs = F.array(*(F.struct(F.lit(c).alias("field"), F.col("first")[c].alias("first_value"), F.col("last")[c].alias("last_value"))
                      for c in fields))
    return ends.where("first <> last").select(
        F.lit(feed).alias("feed"), "district", "id", "origin",
        F.inline(F.filter(pairs, lambda p: ~p["first_value"].eqNullSafe(p["last_value"]))))


FATES = ("undated", "outside", "sensitive", "unscored", "unlocated", "scored")


def row_fates(inputs: Inputs, params: config.PersistentParams = P) -> DataFrame:
    """For every export file, how many of its rows are scored and why the others are not."""
    calls = ev.flag_calls(ev.date_calls(ev.dedup_calls(inputs.calls)), params)
    counts = F.col("_in_horizon"), (F.col("severity") > 0) & F.col("_citizen") & F.col("_disp_ok")
    call_fates = _fates(inputs.calls, calls, "cad", "full_address_2", counts[0], F.lit(False), counts[1], params)
    reports = ev.screened_reports(inputs)
    points = report_points(offense_code(F.col("nibrs_classification")), config.PERSISTENT_REPORT_POINTS)
    return call_fates.unionByName(_fates(
        inputs.reports, reports, "rms", "full_address", ev.in_window(params.horizon_start, params.horizon_end),
        F.col("exclusion_reason") != exclusion.KEPT, points > 0, params))


def _fates(raw: DataFrame, kept: DataFrame, feed: str, address: str, inside: Column, sensitive: Column, scores: Column,
           params: config.PersistentParams) -> DataFrame:
    dropped = (F.when(F.col("event_ts").isNull(), "undated").when(~inside, "outside").when(sensitive, "sensitive")
               .when(~scores, "unscored"))
    rows = kept.select("source_file", dropped.alias("fate"), F.col(address).alias("address"))
    rows = add_location(rows.withColumn("address", F.when(F.col("fate").isNull(), F.col("address"))), "address", params.locality)
    fate = F.coalesce("fate", F.when(F.col("location_key") == "", "unlocated").otherwise("scored"))
    counted = rows.select("source_file", fate.alias("fate")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_kept"), *(F.count_if(F.col("fate") == f).alias(f"n_{f}") for f in FATES))
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    out = files.join(counted, "source_file", "left").fillna(0)
    return out.select(F.lit(feed).alias("feed"), "source_file", "n_rows", (F.col("n_rows") - F.col("_kept")).alias("n_duplicate"),
                      *(f"n_{f}" for f in FATES))


def score_exports(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """The fate of the rows of every export file in the persistent profile."""
    return row_fates(Inputs(spark, data_dir), params)


def run_score_exports(spark: SparkSession, call_folders: list[str], report_folders: list[str], data_dir: str, out_dir: str,
                      params: config.PersistentParams = P, blocklist_file: str | None = None) -> DataFrame:
    """From folders of export files to the persistent profile in one run; returns the fate of every file's rows.

    ``data_dir`` holds the lookup tables and, unless a CSV ``blocklist_file`` is
    given, the exclusion list.  Writes staged calls and reports, the profile and
    the fates.
    """
    calls, reports = (with_district(read_exports(spark, folders)) for folders in (call_folders, report_folders))
    inputs = Inputs(spark, data_dir, calls, reports, load_blocklist(spark, blocklist_file) if blocklist_file else None)
    staged_calls, staged_reports = write_staged(inputs, f"{out_dir}/staged")
    events = materialize(ev.unify(ev.scored_calls(staged_calls, params), ev.scored_reports(staged_reports, inputs, params),
                                  params.anchor))
    profile = location_profile(events, params.anchor).orderBy(F.desc("persistent_risk_score"), "location_key")
    sinks.write_table(profile, f"{out_dir}/profile", PROFILE_COLUMNS, fmt="csv")
    fates = materialize(row_fates(inputs, params))
    sinks.write_table(fates, f"{out_dir}/row_fates", fates.columns)
    return fates
