"""Source divergence against a plain version, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from blockwatch.llm import divergence

SCHEMA = "lang string, source string, text string"


def plain_divergence(rows, min_documents, top=50):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", re.sub("[A-Z]", lambda m: m[0].lower(), c or "")) for a, b, c in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang, source].update(found)
        docs[lang].update(set(found))
    out = []
    for lang in {k[0] for k in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        counts = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, whole = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s, p in share.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, p[t] - whole[t]) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found[:most], 1)]
    return out


def made_up_rows():
    rng = random.Random(7)
    words = [a + b for a in ("ri", "Ho", "sto", "été", "ß", "x'") for b in ("ver", "USE", "ne", "", "-9", "ÉA", "中")]
    rows = [(rng.choice(["en", "en", "de", None]), f"s{min(rng.randint(0, 6), rng.randint(0, 6))}",
             " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 60)))) for _ in range(400)]
    return rows + [("en", "empty", None), ("en", None, ""), ("fr", "one", "rare"), ("fr", "two", None), *rows[:3]]


def test_equal_to_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("term", F.lit("clash")).withColumn("n", F.lit(1))
    got = [tuple(r) for r in divergence.source_divergence(docs, min_documents=30, top_terms=5).collect()]
    assert sorted(got) == sorted(plain_divergence(rows, 30, 5))


def test_a_very_long_text_and_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [("en", "a", "many words " * 300_000), ("en", "b", "words")]
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=1).collect()]
    assert sorted(got) == sorted(plain_divergence(rows, 1))


def test_documents_of_a_folder(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in divergence.document_source_divergence(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(plain_divergence(rows, 30))
