"""Cycle panels and the decisions built on them.

Rollups at 7-day, 28-day and year-to-date grain, rolling outliers, the
Chronic / Persistent / Emerging / Diminishing / One-off classification,
movers, effectiveness of last cycle's focus, year-over-year change,
distributions, workload and roster.  All read the persistent event table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.address import add_location
from blockwatch.functions.dates import ts_literal
from blockwatch.functions.rules import in_box
from blockwatch.functions.text import clean_lower, parse_double, strip_ws
from blockwatch.operators import events as ev
from blockwatch.operators import panel as pn
from blockwatch.operators.calendar import assign_cycle
from blockwatch.operators.profile import location_profile
from blockwatch.plans import spatial
from blockwatch.plans.persistent import deployment_tier
from blockwatch.session import materialize
from blockwatch.sources.tables import Inputs

P = config.PersistentParams()
LAST_END = dt.date(2026, 3, 31)


def _events(spark, data_dir, params=P):
    """The persistent event table, materialized once because panels read it more than once."""
    inputs = Inputs(spark, data_dir)
    return inputs, materialize(ev.persistent_events(inputs, params))


def cycle_rollup(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """Score, volume and calls per day for every place and week at 7-day, 28-day and year-to-date grain.

    The weeks of the calendar follow each other without gaps.  Each day's sums
    are added to its week once; the longer periods are sums of weeks, and the
    week in which a year begins also has the sums of the new year's days.
    """
    inputs, events = _events(spark, data_dir)
    weeks = pn.indexed_weeks(inputs.calendar, last_end).select("cycle_id", "end_date")
    some_end = weeks.agg(F.max("end_date")).first()[0]
    day = F.to_date("event_ts")
    end = F.date_add(day, F.pmod(F.datediff(F.lit(some_end), day), F.lit(7)))
    new_year = F.year(day) == F.year(end)
    measures = {"score": F.col("severity"), "volume": F.lit(1), "cad": F.when(F.col("source") == "CAD", 1).otherwise(0)}
    sums = events.groupBy("location_key", end.alias("end_date")).agg(
        *(F.sum(m).cast("long").alias(name) for name, m in measures.items()),
        *(F.sum(F.when(new_year, m).otherwise(0)).cast("long").alias(f"{name}_new") for name, m in measures.items()))
    zero = {name: F.lit(0).cast("long") for name in sums.columns[2:]}
    weekly = sums.unionByName(pn.dense(events, weeks.select("end_date")).select("location_key", "end_date").withColumns(zero)).groupBy(
        "location_key", "end_date").agg(*(F.sum(name).alias(name) for name in zero))

    by_place = Window.partitionBy("location_key").orderBy(F.unix_date("end_date"))
    month, year = by_place.rangeBetween(-21, 0), Window.partitionBy("location_key", F.year("end_date")).orderBy("end_date")
    periods = [("7day", F.lit(7), lambda name: F.col(name)), ("28day", F.lit(28), lambda name: F.sum(name).over(month)),
               ("ytd", F.dayofyear("end_date"), lambda name: F.sum(f"{name}_new").over(year))]
    grains = weekly.select("location_key", "end_date", *(
        F.struct(F.lit(grain).alias("grain"), days.alias("days"), *(total(name).alias(name) for name in measures)).alias(f"_{grain}")
        for grain, days, total in periods))
    return grains.join(F.broadcast(weeks), "end_date").select("location_key", "cycle_id", F.inline(F.array("_7day", "_28day", "_ytd"))).select(
        "location_key", "cycle_id", "grain", "score", "volume", (F.col("cad") / F.col("days")).alias("calls_per_day"))


def rolling_outliers(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """Weeks where a place's 28-day score exceeds its 90-day baseline by more than two SDs."""
    inputs, events = _events(spark, data_dir)
    return pn.rolling_outliers(events, inputs.calendar, last_end).select(
        "location_key", "cycle_id", "score", "baseline_mean", "baseline_sd", "outlier")


def _classified(spark, data_dir, last_end=LAST_END, priority="written"):
    inputs, events = _events(spark, data_dir)
    panel = pn.cycle_scores_panel(events, inputs.calendar, last_end)
    outliers = pn.rolling_outliers(events, inputs.calendar, last_end)
    return inputs, events, pn.classify(panel, outliers, inputs.calendar, priority)


def classify_hotspots(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END,
                      priority: str = "written") -> DataFrame:
    """Each place in each 28-day cycle with activity now or before, classified."""
    _, _, c = _classified(spark, data_dir, last_end, priority)
    return c.where((F.col("score") > 0) | (F.col("prior") > 0)).select(
        "location_key", "cycle_28day", "score", "prior", "classification")


def _pct(score, prior):
    return F.when(prior != 0, F.round(100.0 * (score - prior) / prior, 1))


def cycle_movers(spark: SparkSession, data_dir: str, n: int = 10, last_end: dt.date = LAST_END) -> DataFrame:
    """Citywide change per cycle and the ``n`` places with the largest rise."""
    inputs, events = _events(spark, data_dir)
    panel = pn.cycle_scores_panel(events, inputs.calendar, last_end)
    city = panel.groupBy("cycle_28day").agg(F.sum("score").cast("long").alias("score"),
                                            F.sum("prior").cast("long").alias("prior"))
    city = city.select("cycle_28day", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("location_key"),
                       "score", "prior", _pct(F.col("score"), F.col("prior")).alias("pct_change"))
    places = panel.withColumn("pct_change", _pct(F.col("score"), F.col("prior"))).where(F.col("pct_change").isNotNull())
    w = Window.partitionBy("cycle_28day").orderBy(F.desc("pct_change"), F.desc("score"), "location_key")
    top = places.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return city.unionByName(top.select("cycle_28day", "rank", "location_key", "score", "prior", "pct_change"))


def effectiveness(spark: SparkSession, data_dir: str, n: int = 5, last_end: dt.date = LAST_END) -> DataFrame:
    """Next-cycle outcome at each of the previous cycle's top places."""
    inputs, events = _events(spark, data_dir)
    panel = pn.cycle_scores_panel(events, inputs.calendar, last_end)
    w = Window.partitionBy("cycle_28day").orderBy(F.desc("score"), "location_key")
    top = panel.where(F.col("score") > 0).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    nxt = panel.select("location_key", (F.col("ci") - 1).alias("ci"), F.col("cycle_28day").alias("_next"),
                       F.col("score").alias("_next_score"))
    j = top.join(nxt, ["location_key", "ci"])
    s, p = F.col("_next_score"), F.col("score")
    outcome = (F.when(s == 0, F.lit("Resolved or Displaced")).when(s < 0.75 * p, F.lit("Possible Effect"))
               .otherwise(F.lit("No Observed Effect")))
    return j.select(F.col("_next").alias("cycle_28day"), "location_key", F.col("score").alias("prior_score"),
                    s.alias("score"), outcome.alias("outcome"))


def year_over_year(spark: SparkSession, data_dir: str, first: str = "2025-01", last: str = "2026-03") -> DataFrame:
    """Monthly event counts per place against the same month a year earlier."""
    _, events = _events(spark, data_dir)
    monthly = events.groupBy("location_key", "year_month").agg(F.count(F.lit(1)).alias("n"))
    shifted = monthly.select("location_key", F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))),
                                                                        12), "yyyy-MM").alias("year_month"),
                             F.col("n").alias("n_prior_year"))
    j = monthly.join(shifted, ["location_key", "year_month"], "full").fillna({"n": 0, "n_prior_year": 0})
    j = j.where(F.col("year_month").between(first, last))
    return j.select("location_key", "year_month", F.col("n").cast("long").alias("n_events"),
                    F.col("n_prior_year").cast("long"), _pct(F.col("n"), F.col("n_prior_year")).alias("pct_change"))


def temporal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributions by time bin, weekday and incident type, per place and citywide."""
    _, events = _events(spark, data_dir)
    long = events.select("location_key", F.inline(F.array(
        F.struct(F.lit("time_bin").alias("dimension"), F.col("time_bin").alias("value")),
        F.struct(F.lit("dow").alias("dimension"), F.col("dow").alias("value")),
        F.struct(F.lit("incident_type").alias("dimension"), F.col("incident_type").alias("value")),
    )))
    counts = long.groupingSets([["location_key", "dimension", "value"], ["dimension", "value"]],
                               "location_key", "dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    # The per-(place, dimension) frame holds one row per distinct value, a bounded set.
    w = Window.partitionBy("location_key", "dimension")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w)).select(
        "location_key", "dimension", "value", "n", "share")


def citywide_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide weekly counts of kept events by source and incident type."""
    _, events = _events(spark, data_dir)
    return events.groupBy("iso_week", "source", "incident_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("severity").cast("long").alias("severity_sum"),
        F.sum(F.col("severity") * F.col("decay")).alias("decayed_sum"))


def _post(c):
    p = strip_ws(c)
    return F.when(p.isNull() | (p == ""), F.lit("unknown")).otherwise(p)


def post_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly kept events, severity and weighted load per district and patrol post."""
    _, events = _events(spark, data_dir)
    return events.groupBy("district", _post(F.col("pd_zone")).alias("post"), "year_month").agg(
        F.count_if(F.col("source") == "CAD").alias("n_cad"), F.count_if(F.col("source") == "RMS").alias("n_rms"),
        F.sum("severity").cast("long").alias("severity_sum"),
        F.sum(F.col("severity") * F.col("decay")).alias("weighted"),
        F.count_distinct("location_key").alias("n_places"))


def _home_posts(events: DataFrame) -> DataFrame:
    """``_h``, the (district, post) that most of a place's calls name; ties go to the smallest."""
    post = strip_ws(F.col("pd_zone"))
    votes = (events.where((F.col("source") == "CAD") & post.isNotNull() & (post != ""))
             .groupBy("location_key", "district", post.alias("post")).agg(F.count(F.lit(1)).alias("_n")))
    return votes.groupBy("location_key").agg(
        F.min_by(F.struct("district", "post"), F.struct(-F.col("_n"), F.col("district"), F.col("post"))).alias("_h"))


def patrol_schedule(spark: SparkSession, data_dir: str, params: config.PersistentParams = P) -> DataFrame:
    """Which places each patrol post visits on which weekday and in which time window.

    Places of tier A are mandatory and those of tier B discretionary.  Each is
    due on its busiest weekdays in its busiest window.  ``stop`` is the order of
    visits; places without a known post form one group.
    """
    _, events = _events(spark, data_dir, params)
    places = location_profile(events, params.anchor).withColumn("_tier", deployment_tier()).where(F.col("_tier") != "C")
    due = places.join(_home_posts(events), "location_key", "left").select(
        F.col("_h.district").alias("district"), F.col("_h.post").alias("post"),
        F.explode(F.filter(F.array("top_dow_1", "top_dow_2"), lambda d: d != "")).alias("dow"),
        F.col("top_time_window_1").alias("time_bin"), "location_key",
        F.when(F.col("_tier") == "A", F.lit("Mandatory")).otherwise(F.lit("Discretionary")).alias("duty"),
        "persistent_risk_score")
    order = Window.partitionBy("district", "post", "dow", "time_bin").orderBy(
        F.desc("duty"), F.desc("persistent_risk_score"), "location_key")
    return due.select("district", "post", "dow", "time_bin", F.row_number().over(order).alias("stop"), "location_key",
                      "duty", "persistent_risk_score")


def top_by_post(spark: SparkSession, data_dir: str, targets: dict[str, int] | None = None,
                params: config.PersistentParams = P) -> DataFrame:
    """Best persistent places per patrol post up to its target, skipping low-confidence places."""
    targets = targets or config.POST_TARGETS
    inputs, events = _events(spark, data_dir, params)
    home = _home_posts(events)
    prof = location_profile(events, params.anchor).where(F.col("confidence_band") != "low")
    tmap = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v))])
    j = prof.join(home, "location_key").select("location_key", "persistent_risk_score", "_h.district", "_h.post")
    j = j.withColumn("_target", F.coalesce(F.try_element_at(tmap, F.col("post")), F.lit(0)))
    w = Window.partitionBy("district", "post").orderBy(F.desc("persistent_risk_score"), "location_key")
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max(targets.values(), default=0))
    return ranked.where(F.col("rank") <= F.col("_target")).select(
        "district", "post", "rank", "location_key", "persistent_risk_score")


def cycle_confidence(spark: SparkSession, data_dir: str, params: config.CycleParams = config.CycleParams(),
                     box: config.BoundingBox = config.BoundingBox()) -> DataFrame:
    """Confidence per place for the weekly cycle from call volume and data quality."""
    inputs = Inputs(spark, data_dir)
    calls = ev.date_calls(ev.dedup_calls(inputs.calls)).where(
        F.col("event_ts").between(ts_literal(params.call_start), ts_literal(params.call_end)))
    calls = add_location(calls, "full_address_2", config.Locality()).withColumn("cycle_id", F.lit(params.cycle_id))
    return confidence_by_cycle(calls, box).drop("cycle_id")


def confidence_by_cycle(calls: DataFrame, box: config.BoundingBox = config.BoundingBox()) -> DataFrame:
    """Confidence per (cycle_id, location_key) of keyed calls; those without a place lower it for their whole cycle."""
    empty_share = calls.groupBy("cycle_id").agg((F.count_if(F.col("location_key") == "") / F.count(F.lit(1))).alias("_empty"))
    bad = F.coalesce(clean_lower(F.col("disposition")).isin("unfounded", "canceled", "cancelled"), F.lit(False))
    point = in_box(parse_double(F.col("latitude")), parse_double(F.col("longitude")), box)
    per = calls.where(F.col("location_key") != "").groupBy("cycle_id", "location_key").agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(bad).alias("_bad"), F.count_if(point).alias("_pts"))
    per = per.join(F.broadcast(empty_share), "cycle_id")  # a row for each week of the calendar
    level = F.when(F.col("n_calls") >= 5, F.lit(2)).when(F.col("n_calls") >= 3, F.lit(1)).otherwise(F.lit(0))
    down = (F.col("_empty") > 0.10) | (F.col("_bad") / F.col("n_calls") > 0.30)
    level = F.greatest(level - F.when(down, F.lit(1)).otherwise(F.lit(0)), F.lit(0))
    names = F.element_at(F.array(F.lit("Low"), F.lit("Medium"), F.lit("High")), level + 1)
    return per.select("cycle_id", "location_key", "n_calls", names.alias("confidence"), (F.col("_pts") == 0).alias("no_coordinates"))


def roster(places: DataFrame) -> DataFrame:
    """Whether each place is on the roster in each cycle, and what was decided: admit, keep or remove.

    ``places`` has one row per place and cycle: location_key, cycle_28day, ci,
    score, prior, top, n_calls, classification, validated and displaced.  A
    place's cycles are few; they are sorted and folded over what is known of it.
    """
    def step(known: Column, now: Column) -> Column:
        quiet = now["n_calls"] < 3  # low confidence
        outside = F.when(now["top"], 0).otherwise(known["outside"] + 1)
        low = F.when(quiet, known["low"] + 1).otherwise(0)
        down = F.when(now["score"] < now["prior"], known["down"] + 1).otherwise(0)
        declined = (down >= 2) & F.coalesce(now["validated"], F.lit(False)) & ~F.coalesce(now["displaced"], F.lit(False))
        action = (F.when(~known["on"] & now["top"] & ~quiet, "admit").when(~known["on"], "")
                  .when((outside >= 2) | (low >= 2) | declined, "remove").otherwise("keep"))
        return F.struct(action.isin("admit", "keep").alias("on"), outside.alias("outside"), low.alias("low"), down.alias("down"),
                        F.concat(known["actions"], F.array(action)).alias("actions"))

    columns = ["cycle_28day", "score", "top", "n_calls", "classification", "validated"]
    start = F.struct(F.lit(False).alias("on"), *(F.lit(0).alias(c) for c in ("outside", "low", "down")), F.array().cast("array<string>").alias("actions"))
    series = places.groupBy("location_key").agg(F.array_sort(F.collect_list(F.struct("ci", "prior", "displaced", *columns))).alias("cycles"))
    decided = series.withColumn("actions", F.aggregate("cycles", start, step, lambda known: known["actions"]))
    return decided.select("location_key", F.inline(F.arrays_zip("cycles", "actions"))).select(
        "location_key", *(F.col(f"cycles.{c}") for c in columns), F.col("actions").isin("admit", "keep").alias("on_roster"),
        F.col("actions").alias("action"))


def hotspot_roster(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """The official roster per cycle: admit, keep or remove each place.

    A place is admitted when it is in the citywide top 10% with at least three
    calls (medium or high confidence).  It is removed after two cycles out of
    the top 10%, two low-confidence cycles, or two cycles in a row with a lower
    score than the one before, once a supervisor has validated the removal and
    unless its activity has only moved nearby.
    """
    inputs, _, c = _classified(spark, data_dir, last_end)
    c = materialize(c)
    val = inputs.validations.groupBy("location_key", "cycle_28day").agg(F.max("validated").alias("validated"))
    moved = spatial.displaced(c, spatial.neighbours(spatial.centroids(inputs))).select(
        "location_key", "cycle_28day", F.col("displacement_flag").alias("displaced"))
    return roster(c.join(val, ["location_key", "cycle_28day"], "left").join(moved, ["location_key", "cycle_28day"], "left"))


def _commonest(events: DataFrame, group: list[str], column: str, order: tuple[str, ...]) -> DataFrame:
    """The commonest value of ``column`` in each group; ties go to the one that ``order`` names first."""
    place = F.array_position(F.array(*map(F.lit, order)), F.col(column))
    return events.where(place > 0).groupBy(*group, column).agg(F.count("*").alias("_n"), F.min(place).alias("_place")).groupBy(*group).agg(
        F.min_by(column, F.struct(-F.col("_n"), F.col("_place"))).alias(column))


def post_briefing(spark: SparkSession, data_dir: str, last_end: dt.date = LAST_END) -> DataFrame:
    """What command staff need to know of each patrol post in each 28-day cycle.

    Places are counted at the post that most of their calls name; those without
    one form a group of their own.
    """
    group = ["cycle_28day", "district", "post"]
    inputs, events, classes = _classified(spark, data_dir, last_end)
    classes = materialize(classes)
    home = materialize(_home_posts(events).select("location_key", "_h.*"))
    moved = spatial.displaced(classes, spatial.neighbours(spatial.centroids(inputs))).where("displacement_flag").select(
        "location_key", "cycle_28day", F.lit(1).alias("displaced"))
    places = classes.where("score > 0 or prior > 0").join(home, "location_key", "left").join(moved, ["location_key", "cycle_28day"], "left")
    kinds = {"n_chronic": "Chronic", "n_persistent": "Persistent", "n_emerging": "Emerging", "n_diminishing": "Diminishing", "n_one_off": "One-off"}
    posts = places.groupBy(*group).agg(
        F.sum("score").alias("score"), F.sum("prior").alias("prior"),
        *(F.count_if(F.col("classification") == kind).alias(name) for name, kind in kinds.items()), F.count("displaced").alias("n_displaced"),
        F.min_by("location_key", F.when(F.col("score") > 0, F.struct(-F.col("score"), F.col("location_key")))).alias("lead_place"))
    posts = posts.withColumn("post_rank", F.rank().over(Window.partitionBy("cycle_28day").orderBy(F.desc("score"))))

    # A group's district and post may be null, which a join on equal columns would lose.
    def name_group(df: DataFrame) -> DataFrame:
        return df.withColumn("_group", F.to_json(F.struct(*group)))

    seen = name_group(assign_cycle(events, inputs.calendar, how="inner").join(home.withColumnRenamed("district", "_d"), "location_key", "left")
                      .drop("district").withColumnRenamed("_d", "district"))
    out = name_group(posts)
    for column, order in (("time_bin", config.TIME_BINS), ("dow", config.DOW_NAMES)):
        out = out.join(_commonest(seen, ["_group"], column, order), "_group", "left")
    return out.select(*group, "score", "prior", F.when(F.col("prior") != 0, 100.0 * (F.col("score") - F.col("prior")) / F.col("prior")).alias("pct_change"),
                      "post_rank", *kinds, "n_displaced", "lead_place", "time_bin", "dow")
