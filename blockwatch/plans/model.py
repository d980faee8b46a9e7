"""Next-cycle recurrence model: which places will be among the busiest next cycle.

Examples are (place, 28-day cycle) rows of the zero-filled cycle panel.
Features use only cycles up to the example's own: the scores of the last six
cycles, the running total and number of active cycles to date, demand calls in
the cycle, the shares of weekends and times of day in all events so far, and
whether the place is in the citywide top 10% now.  The label is
being in the top 10% in the next cycle.  A logistic regression (Spark ML) is
trained on cycles ending before a cut date and judged on later cycles with a
known next cycle, against the baseline of ranking by the current score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.operators import calendar as cal
from blockwatch.operators import events as ev
from blockwatch.operators import panel as pn
from blockwatch.session import materialize
from blockwatch.sources import sinks
from blockwatch.sources.tables import Inputs

TRAIN_BEFORE = dt.date(2025, 12, 1)
LAGS = 6
SHARES = ["weekend_share"] + [f"time_share{i}" for i in range(len(config.TIME_BINS))]
FEATURES = [f"lag{i}" for i in range(LAGS)] + ["cum_score", "active_cycles", "n_calls", "top_now"] + SHARES


def examples(spark: SparkSession, data_dir: str, params: config.PersistentParams = config.PersistentParams()
             ) -> DataFrame:
    """Panel rows with features, the next cycle's top flag as label (null when unknown)."""
    inputs = Inputs(spark, data_dir)
    events = materialize(ev.persistent_events(inputs, params))
    panel = pn.with_top_flag(pn.cycle_scores_panel(events, inputs.calendar))
    w = Window.partitionBy("location_key").orderBy("ci")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = [F.col("is_weekend").cast("boolean")] + [F.col("time_bin") == b for b in config.TIME_BINS]
    counts = cal.assign_cycle(events, inputs.calendar, how="inner").groupBy("location_key", "cycle_28day").agg(
        F.count(F.lit(1)).alias("n_events"), *(F.count_if(hit).alias(name) for name, hit in zip(SHARES, hits)))
    out = panel.join(counts, ["location_key", "cycle_28day"], "left").fillna(0, ["n_events", *SHARES])
    so_far = F.greatest(F.sum("n_events").over(run), F.lit(1))
    out = out.withColumns({name: F.sum(name).over(run) / so_far for name in SHARES})
    for i in range(LAGS):
        out = out.withColumn(f"lag{i}", F.log1p(F.coalesce(F.lag("score", i).over(w), F.lit(0)).cast("double")))
    out = (out.withColumn("cum_score", F.log1p(F.sum("score").over(run).cast("double")))
           .withColumn("active_cycles", F.sum(F.when(F.col("score") > 0, 1).otherwise(0)).over(run).cast("double"))
           .withColumn("n_calls", F.log1p(F.col("n_calls").cast("double")))
           .withColumn("top_now", F.col("top").cast("double"))
           .withColumn("label", F.lead(F.col("top").cast("double")).over(w)))
    return out


def fit(spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE):
    """Trains on cycles ending before ``train_before``; returns the model, held-out metrics and the examples."""
    ex = materialize(examples(spark, data_dir))
    known = ex.where(F.col("label").isNotNull())
    train = known.where(F.col("end_date") < F.lit(train_before))
    test = known.where(F.col("end_date") >= F.lit(train_before))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = pipe.fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    metrics = {
        "model_auc": evaluator.setRawPredictionCol("p").evaluate(scored),
        "baseline_auc": evaluator.setRawPredictionCol("lag0").evaluate(scored),
        "train_rows": train.count(), "test_rows": test.count(),
    }
    return model, metrics, ex


def hotspot_recurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each place of the panel is in the top 10% in the cycle after the last complete one."""
    model, _, ex = fit(spark, data_dir)
    last = ex.agg(F.max("ci").alias("_last"))
    current = ex.join(F.broadcast(last), F.col("ci") == F.col("_last")).drop("_last")
    return model.transform(current).select("location_key", vector_to_array("probability")[1].alias("probability"))


def run_recurrence_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fits, saves the model and the held-out ROC areas, and writes next-cycle probabilities."""
    model, metrics, ex = fit(spark, data_dir)
    model.write().overwrite().save(f"{out_dir}/model")
    sinks.write_json_document(spark, metrics, f"{out_dir}/metrics")
    last = ex.agg(F.max("ci").alias("_last"))
    current = ex.join(F.broadcast(last), F.col("ci") == F.col("_last")).drop("_last")
    preds = model.transform(current).select("location_key", vector_to_array("probability")[1].alias("probability"))
    sinks.write_table(preds, f"{out_dir}/probabilities", preds.columns)
    return metrics
