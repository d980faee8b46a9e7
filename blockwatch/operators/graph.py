"""Connected components of an edge list in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.operators.joins import growing
from blockwatch.session import materialize


def connected_components(spark: SparkSession, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Gives every node the smallest label of its connected component.

    ``labels`` has (node, label) with a comparable label and one row per node;
    ``edges`` has (src, dst), each pair in at least one direction.

    Every round replaces a node's edges by edges to its smallest neighbour,
    first for the larger neighbours (large star), then for the smaller ones
    (small star).  Stars form in a number of rounds that grows with the
    logarithm of a component's diameter, and no round makes more edges than
    the one before.  Each round is a table in the shared checkpoint folder.
    """
    links = materialize(edges.where("src <> dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    total = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(growing(low), "a").where("b <> low").select(F.col("low").alias("a"), "b").distinct()
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(growing(low), "b").select(
            F.col("low").alias("a"), F.when(F.col("a") == F.col("low"), F.col("b")).otherwise(F.col("a")).alias("b"))
        links = materialize(small.distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == total:
            break
        total = state
    members = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    rooted = labels.join(growing(members), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("label").alias("label"))
    return rooted.select("node", "root").join(growing(smallest), "root").select("node", "label")
