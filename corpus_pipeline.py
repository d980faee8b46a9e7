"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and works on what the one before it
kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm import contamination, language, packing, pii, simhash
from blockwatch.llm.inputs import table
from blockwatch.session import materialize

#: Letters that must be in spans of a text's language. Only texts in scripts that no known language uses have fewer.
MIN_LANGUAGE_SHARE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents without letters and those in no language that the labelled documents show."""
    found = language.identify(F.col("text"), language.fit(language.training_rows(docs)))
    return docs.where(found["score"] >= MIN_LANGUAGE_SHARE)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the first in the table."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered.select(F.col(row).alias("id"), "text"))
    first = groups.where(F.col("id") == F.col("group")).select(F.col("id").alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    return docs.where(contamination.find_items(F.col("text"), contamination.benchmark_items(spark, data_dir))["n_hit"] == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts a mark in place of personal data; ``n_chars`` follows the new text."""
    found = pii.find_personal_data(docs.select(F.struct(*docs.columns).alias("document"), "text")).withColumn(
        "text", pii.redact(F.col("text"), F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.col("document.n_chars"))}
    return found.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(packing.tokenized_pieces(docs))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("redaction of personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``; each result is stored before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
