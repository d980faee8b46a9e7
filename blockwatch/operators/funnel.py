"""Stage counts of the persistent filters, computed in one pass per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.functions.rules import report_points
from blockwatch.functions.text import offense_code
from blockwatch.operators import events as ev
from blockwatch.operators import exclusion
from blockwatch.sources.tables import Inputs

CALL_STAGES = ["loaded", "deduplicated", "in_horizon", "relevant", "citizen", "disposition_kept", "located"]
REPORT_STAGES = ["loaded", "deduplicated", "in_horizon", "excluded_dv_case_match", "excluded_type_fallback",
                 "ready", "scored", "located"]


def _long_form(wide: DataFrame, feed: str, stages: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("n"))
             for i, s in enumerate(stages)]
    return wide.select(F.lit(feed).alias("feed"), F.inline(F.array(*pairs)))


def call_funnel(inputs: Inputs, params: config.PersistentParams) -> DataFrame:
    loaded = inputs.calls.agg(F.count(F.lit(1)).alias("loaded"))
    calls = ev.flag_calls(ev.date_calls(ev.dedup_calls(inputs.calls)), params)
    rel = F.col("_in_horizon") & (F.col("severity") > 0)
    cit = rel & F.col("_citizen")
    disp = cit & F.col("_disp_ok")
    # Address rules run only on rows that survive every other filter.
    keyed = add_location(calls.withColumn("_pass", disp).withColumn(
        "full_address_2", F.when(F.col("_pass"), F.col("full_address_2"))), "full_address_2", params.locality)
    wide = keyed.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("_in_horizon")).alias("in_horizon"),
        F.count_if(rel).alias("relevant"),
        F.count_if(cit).alias("citizen"),
        F.count_if(disp).alias("disposition_kept"),
        F.count_if(F.col("_pass") & (F.col("location_key") != "")).alias("located"),
    )
    return _long_form(loaded.crossJoin(wide), "cad", CALL_STAGES)


def report_funnel(inputs: Inputs, params: config.PersistentParams) -> DataFrame:
    loaded = inputs.reports.agg(F.count(F.lit(1)).alias("loaded"))
    reports = ev.date_reports(ev.dedup_reports(inputs.reports), True)
    reports = reports.withColumn("_in_horizon", F.coalesce(
        ev.in_window(params.horizon_start, params.horizon_end), F.lit(False)))
    vocab = exclusion.dv_vocabulary(inputs.type_map, inputs.call_categories)
    screened = exclusion.classify_exclusion(reports, inputs.blocklist, vocab, "case_number",
                                            exclusion.REPORT_TYPE_COLUMNS)
    sev = report_points(offense_code(F.col("nibrs_classification")), config.PERSISTENT_REPORT_POINTS)
    ready = F.col("_in_horizon") & (F.col("exclusion_reason") == exclusion.KEPT)
    scored = ready & (sev > 0)
    keyed = add_location(screened.withColumn("_pass", scored).withColumn(
        "full_address", F.when(F.col("_pass"), F.col("full_address"))), "full_address", params.locality)
    r = F.col("exclusion_reason")
    wide = keyed.agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("_in_horizon")).alias("in_horizon"),
        F.count_if(F.col("_in_horizon") & (r == exclusion.CASE_MATCH)).alias("excluded_dv_case_match"),
        F.count_if(F.col("_in_horizon") & (r == exclusion.TYPE_FALLBACK)).alias("excluded_type_fallback"),
        F.count_if(ready).alias("ready"),
        F.count_if(scored).alias("scored"),
        F.count_if(F.col("_pass") & (F.col("location_key") != "")).alias("located"),
    )
    return _long_form(loaded.crossJoin(wide), "rms", REPORT_STAGES)


def filter_funnel(inputs: Inputs, params: config.PersistentParams = config.PersistentParams()) -> DataFrame:
    return call_funnel(inputs, params).unionByName(report_funnel(inputs, params))
