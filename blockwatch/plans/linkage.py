"""Precursor links, split-key merging, disposition weighting and coverage checks.

Precursor links are an interval join: calls are copied to the adjacent blocks,
and only calls and reports of one block and time bucket are compared.
Split place keys are found with deletion-neighbourhood keys (every spelling
and every spelling with one character removed), so only spellings within one
edit meet in the join; components then chain them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location, block_number, block_street
from blockwatch.functions.dates import ts_literal
from blockwatch.functions.rules import call_points
from blockwatch.functions.text import clean_lower, offense_code, strip_ws
from blockwatch.operators import events as ev
from blockwatch.operators import exclusion
from blockwatch.operators.intervals import join_following
from blockwatch.operators.profile import location_profile
from blockwatch.operators.graph import connected_components
from blockwatch.session import materialize
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()
DISORDER_WORDS = ("disturbance", "noise", "disorderly", "group", "fight", "suspicious", "quality of life")
SERIOUS_CODES = ("09A", "09B", "120", "13A", "220", "240") + config.LARCENY_CODES
REPORT_DATA_END = dt.datetime(2026, 4, 14, 23, 59, 59)


def precursor_links(spark: SparkSession, data_dir: str, primary_days: int = 14, extended_days: int = 30,
                    params: config.PersistentParams = P, data_end: dt.datetime = REPORT_DATA_END) -> DataFrame:
    """Disorder calls paired with later serious reports on the same or an adjacent block."""
    return precursors(Inputs(spark, data_dir), primary_days, extended_days, params, data_end)


def precursors(inputs: Inputs, primary_days: int = 14, extended_days: int = 30, params: config.PersistentParams = P,
               data_end: dt.datetime = REPORT_DATA_END) -> DataFrame:
    dated = ev.date_calls(ev.first_calls(inputs))
    incident = clean_lower(F.col("incident"))
    disorder = reduce(Column.__or__, (incident.contains(word) for word in DISORDER_WORDS))
    calls = ev.scored_calls(dated.where(disorder), params, min_severity=0).select(
        F.col("district").alias("call_district"), F.col("report_number_new").alias("call_id"),
        F.col("location_key").alias("call_key"), F.col("event_ts").alias("call_ts"))
    reports = ev.kept_reports(ev.date_reports(ev.first_reports(inputs), True).where(
        ev.in_window(params.horizon_start, data_end)), inputs)
    reports = reports.where(offense_code(F.col("nibrs_classification")).isin(*SERIOUS_CODES))
    reports = ev.located(reports, "full_address", params.locality).select(
        F.col("district").alias("report_district"), "case_number", F.col("location_key").alias("report_key"),
        F.col("event_ts").alias("report_ts"))

    number, street = block_number(F.col("call_key")), block_street(F.col("call_key"))
    near = calls.where(number.isNotNull()).select(
        "*", street.alias("street"), F.explode(F.array(*(number + d for d in (-100, 0, 100)))).alias("block"))
    placed = reports.where(block_number(F.col("report_key")).isNotNull()).select(
        "*", block_street(F.col("report_key")).alias("street"), block_number(F.col("report_key")).alias("block"))
    j = join_following(near, placed, ["street", "block"], "call_ts", "report_ts", extended_days)
    days = F.timestamp_diff("DAY", F.col("call_ts"), F.col("report_ts")).cast("int")
    complete = F.timestamp_add("DAY", F.lit(extended_days), F.col("call_ts")) <= ts_literal(data_end)
    return j.select("call_district", "call_id", "report_district", "case_number", "call_key", "report_key",
                    days.alias("days"),
                    F.when(days <= primary_days, F.lit("Primary")).otherwise(F.lit("Extended")).alias("link"),
                    complete.alias("window_complete"))


def merge_split_locations(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Each place key with the canonical key of its group of near spellings."""
    events = ev.persistent_events(Inputs(spark, data_dir), params)
    keys = events.where(F.col("location_key") != "").groupBy("location_key").agg(
        F.count(F.lit(1)).alias("n_events"))
    keys = materialize(keys)
    blocks = keys.where(block_number(F.col("location_key")).isNotNull()).select(
        "location_key", block_number(F.col("location_key")).alias("n"), block_street(F.col("location_key")).alias("s"))
    # Deletion neighbourhood: the street text itself and every copy with one character removed.
    deletions = F.expr("transform(sequence(1, greatest(length(s), 1)), i -> concat(substring(s, 1, i - 1), substring(s, i + 1)))")
    variants = blocks.select("location_key", "n", "s", F.explode(F.array_union(F.array(F.col("s")), deletions)).alias("v"))
    a = variants.select(F.col("location_key").alias("src"), "n", "v", F.col("s").alias("s1"))
    b = variants.select(F.col("location_key").alias("dst"), "n", "v", F.col("s").alias("s2"))
    pairs = a.join(b, ["n", "v"]).where((F.col("src") != F.col("dst")) & (F.levenshtein("s1", "s2") <= 1)).select(
        "src", "dst").distinct()
    labels = connected_components(
        spark, pairs, blocks.select(F.col("location_key").alias("node"), F.col("location_key").alias("label")))
    groups = labels.select(F.col("node").alias("location_key"), F.col("label").alias("_g")).join(keys, "location_key")
    canon = groups.groupBy("_g").agg(F.min_by("location_key", F.struct(-F.col("n_events"), F.col("location_key")))
                                     .alias("canonical_key"))
    mapped = groups.join(canon, "_g").select("location_key", "canonical_key")
    return keys.join(mapped, "location_key", "left").select(
        "location_key", F.coalesce(F.col("canonical_key"), F.col("location_key")).alias("canonical_key"), "n_events")


def weight_dispositions(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Calls with standardized origin and disposition and a disposition weight applied to their points.

    Standard values and weights come from the table of call values.  Spellings
    that it doesn't list stay as they are; dispositions without a weight count in full.
    """
    inputs = Inputs(spark, data_dir)
    calls = ev.date_calls(ev.dedup_calls(inputs.calls)).where(ev.in_window(params.horizon_start, params.horizon_end))
    values = inputs.call_values.where(F.col("raw").isNotNull())
    for field in ("how_reported", "disposition"):
        standard = values.where(F.col("field") == field).groupBy(clean_lower(F.col("raw")).alias(f"_{field}")).agg(
            F.min(F.struct("standard", "weight")).alias(f"_{field}_value"))
        calls = calls.withColumn(f"_{field}", F.coalesce(clean_lower(F.col(field)), F.lit(""))).join(standard, f"_{field}", "left")
    weight = F.coalesce(F.col("_disposition_value.weight"), F.lit(1.0))
    pts = call_points(F.col("incident"), config.PERSISTENT_CALL_RULES)
    return calls.select("district", "report_number_new",
                        F.coalesce("_how_reported_value.standard", strip_ws(F.col("how_reported"))).alias("origin"),
                        F.coalesce("_disposition_value.standard", strip_ws(F.col("disposition"))).alias("disposition"),
                        pts.alias("severity"), weight.alias("weight"), (pts * weight).alias("weighted_severity"))


def qc_coverage(spark: SparkSession, data_dir: str, first_month: str = "2024-01", last_month: str = "2026-03",
                params: config.PersistentParams = P) -> DataFrame:
    """Missing input months and sanity checks on the persistent output."""
    from blockwatch.plans.quality import stage_exports

    staged = stage_exports(spark, data_dir)
    months = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first_month + "-01")),
                                                       F.to_date(F.lit(last_month + "-01")),
                                                       F.expr("interval 1 month"))).alias("m"))
    months = months.select(F.date_format("m", "yyyy-MM").alias("year_month"))
    feeds = months.select(F.explode(F.array(F.lit("cad"), F.lit("rms"))).alias("feed"), "year_month")
    present = staged.where(F.col("year_month").isNotNull()).select("feed", "year_month").distinct()
    missing = feeds.join(present, ["feed", "year_month"], "left_anti").select(
        F.lit("MISSING_MONTH").alias("check"), F.concat_ws(" ", "feed", "year_month").alias("subject"),
        F.lit(0).cast("long").alias("n"), F.lit(False).alias("passed"))
    inputs = Inputs(spark, data_dir)
    prof = materialize(location_profile(ev.persistent_events(inputs, params), params.anchor))
    top10 = prof.orderBy(F.desc("persistent_risk_score"), "location_key").limit(10)
    s = F.col("persistent_risk_score")
    checks = prof.agg(F.count_if((s < 0) | (s > 1)).alias("SCORE_RANGE"), F.count(F.lit(1)).alias("PLACE_COUNT"))
    dups = prof.groupBy("location_key").count().agg(F.count_if(F.col("count") > 1).alias("DUPLICATE_KEYS"))
    low = top10.agg(F.count_if(F.col("confidence_band") == "low").alias("LOW_IN_TOP10"))
    reports = ev.date_reports(ev.dedup_reports(inputs.reports), True).where(
        ev.in_window(params.horizon_start, params.horizon_end))
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    screened = exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number",
                                            exclusion.REPORT_TYPE_COLUMNS)
    layers = screened.agg(
        (F.when(F.count_if(F.col("exclusion_reason") == exclusion.CASE_MATCH) == 0, 1).otherwise(0)
         + F.when(F.count_if(F.col("exclusion_reason") == exclusion.TYPE_FALLBACK) == 0, 1).otherwise(0))
        .alias("EXCLUSION_LAYERS"))
    row = checks.crossJoin(dups).crossJoin(low).crossJoin(layers)
    names = ["SCORE_RANGE", "DUPLICATE_KEYS", "LOW_IN_TOP10", "PLACE_COUNT", "EXCLUSION_LAYERS"]
    out = row.select(F.inline(F.array(*[F.struct(
        F.lit(n).alias("check"), F.lit("").alias("subject"), F.col(n).cast("long").alias("n"),
        ((F.col(n) > 0) if n == "PLACE_COUNT" else (F.col(n) == 0)).alias("passed")) for n in names])))
    return missing.unionByName(out)
