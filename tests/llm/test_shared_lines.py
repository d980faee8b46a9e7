"""Removal of shared lines against a plain version, on rows made up for the tests."""

import hashlib
import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blockwatch.llm import lines

WHITE = " \t\n\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def without_repeated_lines(rows, min_documents=5, min_chars=40):
    keys = [[k if len(k := line.strip(WHITE).translate(LOWER)) >= min_chars else None for line in (text or "").split("\n")]
            for _, text in rows]
    holders = defaultdict(list)
    for (i, _), found in zip(rows, keys):
        for key in set(found) - {None}:
            holders[key].append(-1 if i is None else i)
    out = []
    for (i, text), found in zip(rows, keys):
        all_lines = (text or "").split("\n")
        kept = [line for line, k in zip(all_lines, found)
                if k is None or len(holders[k]) < min_documents or max(holders[k]) == (-1 if i is None else i)]
        out.append((i, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = ["Subscribe to our newsletter for weekly news and offers", "\tALL RIGHTS RESERVED by the owners of this fine site \r",
              "all rights reserved by the owners of this fine site", "À la une : ÉVÉNEMENTS de la semaine et autres nouvelles",
              "à la une : événements de la semaine et autres nouvelles", "short line", "", "x" * 39, "y" * 40]
    found = [(i, "\n".join(rng.choice(common + [f"a line that only document {i} has, with some more words"]) for _ in range(rng.randint(1, 9))))
             for i in range(60)]
    return found + [(60, None), (61, ""), (62, "\n\n"), (None, found[0][1]), (None, found[1][1]), (5, found[5][1]), (5, "another text\n" + "y" * 40)]


def key(row):
    return repr(tuple(row))


def test_equal_to_a_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("key", F.lit("clash")).withColumn("places", F.lit(1))
    got = [tuple(r) for r in lines.without_repeated_lines(docs).collect()]
    assert sorted(got, key=key) == sorted(without_repeated_lines(rows), key=key)


def test_a_text_of_very_many_lines(spark):
    shared = [f"line number {i} is held by all of the documents here" for i in range(60_000)]
    rows = [(i, "\n".join([f"own {i}", *shared])) for i in range(5)]
    got = {r.id: (r.n_dropped, r.kept) for r in lines.without_repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got == {**{i: (60_000, f"own {i}") for i in range(4)}, 4: (0, rows[4][1])}


def test_no_rows(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], "id long, text string")).collect() == []


def test_new_batches_lose_lines_of_earlier_ones(spark):
    a, b, c = (f"a line of more than forty characters, the {x} of three" for x in ("first", "second", "last"))
    runs = lines.LineRuns(merged_runs=2)
    batches = [[(1, f"{a}\n{b}"), (2, a)], [(1, f"{b}\n{c}")], [(4, f"{a}\n{c}\nnew"), (5, None)]]
    got = [{r.id: r.kept for r in lines.without_known_lines(spark.createDataFrame(batch, "id long, text string"), runs).collect()}
           for batch in batches]
    assert got == [{1: f"{a}\n{b}", 2: a}, {1: c}, {4: "new", 5: ""}]
    assert [len(level) for level in runs.levels] == [1, 1]
    assert sorted(r.n for r in runs.merged().collect()) == [2, 2, 3]


def test_documents_of_a_folder(spark, rows, tmp_path):
    kept = [(i, text) for i, text in rows[:63]]
    spark.createDataFrame(kept, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in lines.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {(i, n, m, hashlib.sha256(text.encode()).hexdigest()) for i, n, m, text in without_repeated_lines(kept)}
