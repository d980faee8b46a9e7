"""Connected components on made-up graphs."""

import random

from pyspark.sql import functions as F

from blockwatch.operators import graph


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    materialize = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: rounds.append(1) or materialize(df))
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = spark.range(1002).select(F.col("id").alias("node"), (F.col("id") + 5).alias("label"))
    found = {r.node: r.label for r in graph.connected_components(spark, edges, labels).collect()}
    assert len(rounds) <= 20
    assert found == {n: 5 for n in range(1001)} | {1001: 1006}


def test_components_equal_repeated_merging(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    root = list(range(300))
    for _ in range(300):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    labels = spark.range(300).select(F.col("id").alias("node"), F.col("id").alias("label"))
    found = graph.connected_components(spark, spark.createDataFrame(edges, "src long, dst long"), labels).collect()
    assert {r.node: r.label for r in found} == dict(enumerate(root))
