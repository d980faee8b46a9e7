"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three bits agree, but for one bit, in
their lower or their upper half.  Every half is indexed 32 times, each time
with another bit left out, so such fingerprints share a key.  Equal keys are
brought together and compared in full; the links are closed to groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.operators.graph import connected_components
from blockwatch.session import materialize

SHINGLE_WORDS = 3
#: Two halves can't both differ in two bits, so at most three differing bits can be found.
MAX_BITS = 3
SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of each text's word shingles, as a long.

    A-Z is lowered and words are split at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words, or null, is 0.
    """
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)

    def one(data: bytes | None) -> int:
        words = data.lower().split() if data else []
        if not words:
            return 0
        n = max(1, len(words) - shingle_words + 1)
        shingles = zip(*(words[i:] for i in range(shingle_words))) if n > 1 else [words]
        hashes = np.fromiter(map(digest, map(b" ".join, shingles)), np.uint64, n)
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])

    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([one(data) for data in part], dtype="int64")

    return simhash(text.cast("binary"))


def group_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key as all links within ``max_bits`` would.

    Each fingerprint that is reached is compared only with those not reached
    yet, so a group of near copies takes far fewer steps than it has pairs.
    """
    links = []
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [(at, x) for x in found]
                queue += list(found)
    return links


def _linked(parts: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal keys; the rows come sorted by key."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(key: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        begin = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
        size = np.diff(begin, append=len(key))
        two = begin[size == 2]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        found = list(zip(prints[near], prints[near + 1]))
        for b, n in zip(begin[size > 2], size[size > 2]):
            found += group_links(prints[b : b + n], max_bits)
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    for part in parts:
        key = np.concatenate([key, part["key"].to_numpy()])
        prints = np.concatenate([prints, part["print"].to_numpy()])
        if len(key):
            last = np.searchsorted(key, key[-1])  # its run may go on in the next batch
            yield links(key[:last], prints[:last])
            key, prints = key[last:], prints[last:]
    yield links(key, prints)


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``print`` and ``group`` for each row of ``docs`` (id, text).

    ``group`` is the smallest id that can be reached by links between
    fingerprints of at most ``max_bits`` differing bits.  Null ids take part
    but never name a group, unless it has no other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    printed = materialize(docs.select("id", fingerprint(F.col("text"), shingle_words).alias("print")))
    nodes = materialize(printed.groupBy("print").agg(F.min("id").alias("label")))
    keys = nodes.select("print", F.explode(F.expr("""
        flatten(transform(sequence(0, 31), i -> array(
            shiftleft(cast(i as bigint), 32) | (print & 4294967295L & ~shiftleft(1L, i)),
            shiftleft(cast(i + 32 as bigint), 32) | (shiftrightunsigned(print, 32) & ~shiftleft(1L, i)))))
        """)).alias("key"))
    links = keys.repartition("key").sortWithinPartitions("key").select("key", "print").mapInPandas(
        partial(_linked, max_bits=max_bits), "src long, dst long")
    groups = connected_components(docs.sparkSession, links, nodes.select(F.col("print").alias("node"), "label"))
    return printed.join(groups.select(F.col("node").alias("print"), F.col("label").alias("group")), "print").select(
        "id", "print", "group")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"))
