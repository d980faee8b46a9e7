"""How the sources of a corpus differ in their words, language by language.

A translate table lowers A-Z and blanks all that separates words in one pass
over a text's bytes; a counter for each document gives the terms it holds and
how often.  Tasks add these up by language and source before they travel, so
the exchange carries a row for each term of a group and task, not for each word.

Shares are whole billionths, computed exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 30
#: Occurrences that every term is given in addition, so that none has a share of zero.
SMOOTHING = 5
#: Terms that set a source apart which are listed for each.
TOP_TERMS = 50
#: Terms of a language that one task compares between all its sources.
BLOCK_TERMS = 4096
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 500_000

#: ASCII letters, lowered, and the bytes of all other characters; the rest becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def _counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term by group, and a row without a term for each group."""
    groups: dict[tuple[str, str], tuple[defaultdict, Counter]] = {}
    held = 0

    def rows() -> pd.DataFrame:
        return pd.concat(
            pd.DataFrame({"lang": lang, "source": source, "term": [None, *(t.decode() for t in total)],
                          "n": [0, *total.values()], "docs": [0, *(docs[t] for t in total)]})
            for (lang, source), (total, docs) in groups.items())

    for part in parts:
        for lang, source, text in zip(part["lang"], part["source"], part["text"]):
            total, docs = groups.setdefault((lang, source), (defaultdict(int), Counter()))
            before = len(total)
            found = Counter(terms(text))
            for term, n in found.items():
                total[term] += n
            docs.update(found.keys())
            held += len(total) - before
            if held > HELD_COUNTS:
                yield rows()
                groups, held = {}, 0
    if groups:
        yield rows()


def _distances(key: tuple, shares: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums of share differences between all sources of a language, over the terms of one block."""
    sources = groups.sort_values("source")
    column = {s: i for i, s in enumerate(sources["source"])}
    row, _ = pd.factorize(shares["term"])
    table = np.tile(sources["rest"].to_numpy(np.int64), (row.max() + 1 if len(row) else 0, 1))
    table[row, shares["source"].map(column).to_numpy(np.int64)] = shares["share"].to_numpy(np.int64)
    names = sources["source"].to_numpy(object)
    out = []
    for name, i in column.items():
        apart = np.abs(table - table[:, i : i + 1]).sum(0)
        other = np.arange(len(names)) != i
        out.append(pd.DataFrame({"lang": key[0], "source": name, "item": names[other], "value": apart[other]}))
    return pd.concat(out)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for ``docs`` (lang, source, text).

    Part ``pair`` compares each source of a language with every other one: the
    value is the sum over the language's terms of how far their shares are
    apart.  Part ``term`` lists the terms whose share in a source most exceeds
    that in its language.  Null values count as empty strings.  A source
    without terms is compared like any other; in a language without terms all
    distances are 0.  An empty table gives an empty result.
    """
    clean = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    counts = materialize(clean.mapInPandas(_counted, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = materialize(counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_documents).drop("docs"))
    used = materialize(counts.drop("docs").join(kept, ["lang", "term"]))

    def share(n: str, total: str) -> F.Column:
        """One more than the whole billionths of a smoothed share; counts of any size stay exact as decimals."""
        over = f"cast({total} + {smoothing} * terms as decimal(27, 0))"
        return F.expr(f"if(terms = 0, 0, 1 + (1000000000 * cast({n} + {smoothing} as decimal(27, 0))) div nullif({over}, 0))")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]).withColumn("rest", share("0", "total"))
        .withColumn("blocks", F.floor(F.col("terms") / BLOCK_TERMS).cast("int") + 1))
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share("n", "total").alias("share"), share("lang_n", "lang_total").alias("lang_share"),
        F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))

    blocks = groups.select("lang", "source", "rest", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    apart = shares.select("lang", "block", "source", "term", "share").groupBy("lang", "block").cogroup(
        blocks.groupBy("lang", "block")).applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return source_divergence(table(spark, data_dir, "documents").select("lang", "source", "text"))
