"""Importance resampling against a plain version, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from blockwatch.llm import resampling

SCHEMA = "id long, text string"


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(rows, target):
    docs = [(i, *buckets(text)) for i, text in rows]
    s, t = [0] * 10000, [0] * 10000
    for count, found in ((s, [f for _, _, f in docs]), (t, [buckets(x)[1] for x in target])):
        for b in (b for f in found for b in f):
            count[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in range(10000)]
    out = []
    for i, n, found in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[: 5 * len(fit) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


def made_up_rows():
    rng = random.Random(11)
    words = ["River", "stone", "l'été", "2024", "中文", "a-b", "Light", "ß", "the"]
    return [(i, " ".join(rng.choices(words, k=rng.randint(0, 70)))) for i in range(500)] + [(500, None), (501, "")]


def test_equal_to_a_plain_version(spark):
    rows, target = made_up_rows(), ["the river stone " * 20, None, "light"]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")).repartition(5)
    got = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_resample(rows, target)


@pytest.mark.parametrize("pivots", [1, 4])
def test_quickselect_finds_every_place_among_ties(spark, pivots):
    rows = [(None, 3), (None, 3), (1, 3), (2, 3), (2, 3), (0, 5), (7, -1), (8, -1)]
    order = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or 0))
    df = spark.createDataFrame(rows, "id long, score long").coalesce(1).cache()
    for k in (1, 3, 5, 8):
        found = df.select(resampling.kth_key(df, k, pivots).alias("key")).first().key
        assert (found["id"], -found["score"]) == order[k - 1]


def test_repeated_rows_are_drawn_as_often_as_they_fit(spark):
    rows = [(1, "word " * 30)] * 60
    got = resampling.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([("word",)], "text string")).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3] and len(got) == 60


def test_no_rows_no_target_and_a_very_long_text(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []
    rows = [(1, "some words " * 200_000), (2, "few")]
    assert sorted(tuple(r) for r in resampling.resample(spark.createDataFrame(rows, SCHEMA), none).collect()) == plain_resample(rows, [])


def test_documents_of_a_folder(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("stone light",)], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(r) for r in resampling.resampled_documents(spark, str(tmp_path)).collect()]
    assert sorted(got) == [(i, *rest) for i, _, *rest in plain_resample(rows, ["stone light"])]
