"""Approximate and bounded-error summaries, plus response-time statistics.

Distinct places use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna ``percentile_approx``, and the busiest addresses come
from mergeable Misra-Gries summaries (one per partition) followed by an exact
count of the few surviving candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions import dates
from blockwatch.functions.rules import origin_is_self_initiated
from blockwatch.functions.text import parse_double, strip_ws
from blockwatch.operators import calendar as cal
from blockwatch.operators import events as ev
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()


def demand_calls(inputs: Inputs, params: config.PersistentParams = P) -> DataFrame:
    """Deduplicated demand calls dated in the horizon, with post, time bin and parsed minutes."""
    calls = ev.date_calls(ev.dedup_calls(inputs.calls, ["time_response", "time_spent"]))
    calls = calls.where(ev.in_window(params.horizon_start, params.horizon_end) & ~origin_is_self_initiated(
        F.col("how_reported")))
    post = strip_ws(F.col("pd_zone"))
    return calls.select(
        F.when(post != "", post).alias("post"), dates.time_bin(F.hour("event_ts")).alias("time_bin"),
        parse_double(F.col("time_response")).alias("response"), parse_double(F.col("time_spent")).alias("spent"))


def response_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch-to-arrival and on-scene minutes per patrol post and time bin for demand calls."""
    calls = demand_calls(Inputs(spark, data_dir))
    return calls.groupBy("post", "time_bin").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("response") == 0).alias("n_zero_response"),
        F.avg(F.when(F.col("response") > 0, F.col("response"))).alias("mean_response"),
        F.avg(F.when(F.col("spent") > 0, F.col("spent"))).alias("mean_spent"))


def approx_response_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive response minutes per post."""
    calls = demand_calls(Inputs(spark, data_dir)).where(F.col("response") > 0)
    q = F.percentile_approx("response", [0.5, 0.9], accuracy)
    return calls.groupBy("post").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "post", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_places(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct active places per 28-day cycle and source."""
    inputs = Inputs(spark, data_dir)
    events = cal.assign_cycle(ev.persistent_events(inputs, P), inputs.calendar, how="inner")
    return events.groupBy("cycle_28day", "source").agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("location_key", rsd).alias("n_places"))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with ``k`` counters; each count is low by at most n/(k+1)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        for pdf in batches:
            for addr, c in pdf["address"].value_counts().items():
                counters[addr] = counters.get(addr, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {a: c - cut for a, c in counters.items() if c > cut}
        yield pd.DataFrame({"address": list(counters.keys()), "c": list(counters.values())}, dtype=object).astype(
            {"c": "int64"})

    return summarize


def heavy_hitter_places(spark: SparkSession, data_dir: str, report_share: float = 0.005, floor_share: float = 0.004,
                        counters: int = 2_499) -> DataFrame:
    """Raw call addresses holding at least ``report_share`` of all keyed call rows.

    Candidates whose summed summaries could reach ``floor_share`` are counted
    exactly; addresses above the midpoint of the two shares are reported with
    their exact counts.  No address below ``floor_share`` can appear.
    """
    calls = Inputs(spark, data_dir).calls
    keyed = calls.select(strip_ws(F.col("full_address_2")).alias("address")).where(
        F.col("address").isNotNull() & (F.col("address") != ""))
    total = keyed.agg(F.count(F.lit(1)).alias("_n"))
    summaries = keyed.mapInPandas(_misra_gries(counters), "address string, c long")
    slack = 1.0 / (counters + 1)
    cands = (summaries.groupBy("address").agg(F.sum("c").alias("_lb")).crossJoin(F.broadcast(total))
             .where(F.col("_lb") >= (floor_share - slack) * F.col("_n")).select("address"))
    # At most 1 / (floor_share - slack) candidates survive, so the broadcast is bounded.
    exact = keyed.join(F.broadcast(cands), "address", "left_semi").groupBy("address").agg(
        F.count(F.lit(1)).alias("est_count"))
    mid = (report_share + floor_share) / 2
    hits = exact.crossJoin(F.broadcast(total)).where(F.col("est_count") >= mid * F.col("_n")).drop("_n")
    from pyspark.sql import Window

    # The hit list is bounded (at most 1 / mid rows), so one ordered frame is cheap.
    w = Window.orderBy(F.desc("est_count"), "address")
    return hits.select(F.row_number().over(w).alias("rank"), "address", "est_count")
