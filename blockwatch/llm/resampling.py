"""Draws the documents of a corpus that are most like a target, by importance resampling.

Runs of one to three words are hashed into a fixed number of buckets.  How much
more common each bucket is in the target than in the corpus gives an array of
gains, from which every document's weight is summed.  Random noise added to the
weights turns taking the highest into drawing without replacement.

The draw doesn't sort the corpus.  A distributed quickselect finds the last
score that is drawn: random pivots split what is left, exact counts tell which
part holds it, and so on.  Only the winners are sorted and ranked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

BUCKETS = 10_000
#: Shorter documents are never drawn.
MIN_WORDS = 20
#: Documents to draw of every hundred that are long enough.
PERCENT = 5
SEED = 42
#: Pivots that split the candidates in each round of the selection.
PIVOTS = 15

#: Digits, lowered ASCII letters and the bytes of all other characters; the rest becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words, and the buckets of all runs of one to three words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    after = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, after[1:], one))  # a checksum goes on from that of the words before
    three = map(crc32, after[2:], two)
    n = len(words)
    found = np.fromiter(chain(one, two, three), np.uint32, n + max(n - 1, 0) + max(n - 2, 0))
    return n, found % np.uint32(BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows of ``texts`` (text) fall into each bucket."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for part in parts:
            for text in part["text"]:
                total += np.bincount(features(text)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target."""
    size, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(row_id: str, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id alone."""
    h = int.from_bytes(hashlib.sha256(f"{seed}:{row_id}".encode()).digest()[:4])
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` for each row of ``docs`` (id, text)."""
    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def score(text: pd.Series, row_id: pd.Series) -> pd.DataFrame:
        rows = []
        for t, i in zip(text, row_id):
            n, found = features(t)
            weight = int(gain[found].sum())
            rows.append((n, len(found), weight, weight + noise("" if i is None else i, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    return docs.select("id", score(F.col("text").cast("binary"), F.col("id").cast("string")).alias("s")).select("id", "s.*")


def _key() -> Column:
    """Orders rows from the highest score down, and equal scores by id; a null id comes first."""
    return F.struct((-F.col("score")).alias("score"), F.col("id").alias("id"))


def kth_key(rows: DataFrame, k: int, pivots: int = PIVOTS) -> Column:
    """The key of the ``k``-th of ``rows`` (id, score), counted from 1; there must be that many."""
    kind = rows.schema["id"].dataType

    def value(key) -> Column:
        return F.struct(F.lit(key["score"]).cast("long").alias("score"), F.lit(key["id"]).cast(kind).alias("id"))

    left, turn = rows.select(_key().alias("key")), 0
    while True:
        turn += 1
        drawn = left.distinct().orderBy(F.xxhash64(F.lit(turn), "key"), "key").limit(pivots)
        split = [value(r["key"]) for r in drawn.orderBy("key").collect()]
        # Even parts lie between pivots, odd ones are equal to one.
        part = sum(((F.col("key") >= p).cast("int") + (F.col("key") > p).cast("int") for p in split), F.lit(0))
        for at, n in sorted(tuple(r) for r in left.groupBy(part.alias("part")).count().collect()):
            if k <= n:
                break
            k -= n
        if at % 2:
            return split[at // 2]
        if at:
            left = left.where(F.col("key") > split[at // 2 - 1])
        if at // 2 < len(split):
            left = left.where(F.col("key") < split[at // 2])


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 1, to ``rows`` (id, score): ranges of keys are sorted side by side."""
    rows = materialize(rows.repartitionByRange(F.desc("score"), F.asc("id")).withColumn("part", F.spark_partition_id()))
    before, offsets = 0, []
    for part, n in sorted(tuple(r) for r in rows.groupBy("part").count().collect()):  # a row for each partition
        offsets.append((part, before))
        before += n
    first = rows.sparkSession.createDataFrame(offsets, "part int, before long")
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc("id")))
    return rows.withColumn("rank", place.cast("long")).join(F.broadcast(first), "part").withColumn(
        "rank", F.col("rank") + F.col("before")).drop("part", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the rows of ``docs`` (id, text) that have ``min_words``, most likely those like ``target`` (text).

    Returns all rows with ``id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is null for those not drawn.  Equal scores go
    by id, null ids first; of rows that agree in both, any is drawn.  A null
    text has no words.  An empty table gives an empty result; with an empty
    target, weights depend on the corpus alone.
    """
    scored = materialize(weigh(docs, gains(bucket_counts(docs), bucket_counts(target)), seed))
    fit = F.col("n_words") >= min_words
    k = scored.where(fit).count() * percent // 100
    undrawn = F.lit(None).cast("long").alias("rank")
    if not k:
        return scored.select("*", undrawn)
    drawn = fit & (_key() <= kth_key(scored.where(fit), k))
    winners = ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return winners.unionByName(scored.where(~drawn).select("*", undrawn))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark items, and the rank of those drawn."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return resample(docs, table(spark, data_dir, "benchmark")).select(
        F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
