"""Language identification of whole texts, mixed ones included.

A word is a run of letters.  Its script narrows the candidate languages, a
naive Bayes model over letter trigrams scores it for each of them, and a
Viterbi pass with a fixed penalty for switching languages labels the words of
a text as spans.  The language that covers most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table

UNKNOWN = "und"
#: Documents of each language that a model is fitted on, at most.
TRAINING_DOCUMENTS = 1500
#: Parts in which a language's documents are ranked first, and the rows kept of each: Spark cuts rankings early up to this many.
RANKED_PARTS = 32
RANKED_ROWS = 1000
#: What a change of language costs, in natural-log units of likelihood.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds this share of its training letters.
SCRIPT_SHARE = 0.001
BUCKETS = 1 << 16
#: Letters that are scored at a time; this bounds memory, not the length of a text.
BLOCK_LETTERS = 3_000_000

#: First and last code point of each script with its number; other letters are script 0.
SCRIPTS = (
    (0x0041, 0x024F, 1), (0x1E00, 0x1EFF, 1),  # Latin
    (0x0370, 0x03FF, 2), (0x1F00, 0x1FFF, 2),  # Greek
    (0x0400, 0x052F, 3),  # Cyrillic
    (0x0590, 0x05FF, 4),  # Hebrew
    (0x0600, 0x077F, 5),  # Arabic
    (0x0900, 0x097F, 6),  # Devanagari
    (0x0E00, 0x0E7F, 7),  # Thai
    (0x3040, 0x30FF, 8),  # Kana
    (0x4E00, 0x9FFF, 9),  # Han
    (0xAC00, 0xD7AF, 10),  # Hangul
)

RESULT = "lang string, score double, spans string"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: 0 if it isn't a letter, else one more than its script."""
    kind = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.uint8, 0x110000)
    for first, last, script in SCRIPTS:
        kind[first : last + 1] *= script + 1
    return kind


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all letters in the joined texts, their trigrams' buckets and scripts, and where each text ends."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _letters()[points]
    at = np.flatnonzero(kind)
    char = np.where(kind > 0, points, np.uint32(32))
    bucket = (char[at - 1] * np.uint32(0x9E3779B1)) ^ (char[at] * np.uint32(0x85EBCA77)) ^ (char[at + 1] * np.uint32(0xC2B2AE3D))
    bucket ^= bucket >> np.uint32(15)
    bucket *= np.uint32(0x27D4EB2F)
    ends = np.cumsum([len(t) + 1 for t in lowered]) if lowered else np.zeros(0, int)
    return at, bucket >> np.uint32(16), kind[at] - 1, ends


def _counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for lang, texts in part.groupby("lang")["text"]:
            _, bucket, script, _ = _trigrams(texts.tolist())
            value, n = np.unique(np.concatenate([bucket, BUCKETS + script.astype(np.uint32)]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "feature": value.astype(np.int64), "n": n.astype(np.int64)})


class LanguageModel:
    """Log-likelihoods of letter trigrams and allowed scripts for each language."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        """``counts``: trigram buckets, then scripts, for each language."""
        self.langs = langs
        if not langs:
            return
        grams, scripts = counts[:, :BUCKETS] + 0.05, counts[:, BUCKETS:]
        scores = np.log(grams / grams.sum(1, keepdims=True)).T
        self.scores = (scores - scores.mean(1, keepdims=True)).astype(np.float32)
        allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
        self.used = allowed.any(0)
        allowed |= ~self.used  # nothing is known of a script that no language uses
        self.barred = np.where(allowed, 0, -1e3).T.astype(np.float32)

    def label(self, texts: list[str]) -> list[tuple[str, float, str]]:
        """Language, share of letters in spans of it, and ``language:start:end`` of every span in code points.

        Letters of a script that no language uses count for none.
        """
        if not self.langs:
            return [(UNKNOWN, 0.0, "")] * len(texts)
        at, bucket, script, ends = _trigrams(texts)
        if not len(at):
            return [(UNKNOWN, 0.0, "")] * len(texts)
        first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
        score = np.add.reduceat(self.scores[bucket], first, axis=0) + self.barred[script[first]]
        size = np.diff(first, append=len(at))
        begins = np.searchsorted(at[first], np.concatenate([[0], ends[:-1]]), side="right")
        begins[0] = 0
        counts = np.diff(begins, append=len(first))
        state = viterbi(score, begins, counts, SWITCH_PENALTY)
        doc = np.repeat(np.arange(len(texts)), counts)
        k = len(self.langs)
        share = np.bincount(doc * k + state, weights=size * self.used[script[first]], minlength=len(texts) * k).reshape(-1, k)
        total = np.bincount(doc, weights=size, minlength=len(texts))
        best = share.argmax(1)
        opens = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(state.astype(np.int16), prepend=-1) != 0))
        closes = np.append(opens[1:], len(state)) - 1
        offset = np.concatenate([[0], ends[:-1]]) + 1
        spans: list[list[str]] = [[] for _ in texts]
        start, end = at[first[opens]] - offset[doc[opens]], at[first[closes] + size[closes] - 1] + 1 - offset[doc[closes]]
        for d, s, a, b in zip(doc[opens].tolist(), state[opens].tolist(), start.tolist(), end.tolist()):
            spans[d].append(f"{self.langs[s]}:{a}:{b}")
        return [(self.langs[b], float(x[b] / n), ",".join(s)) if n else (UNKNOWN, 0.0, "")
                for b, x, n, s in zip(best, share, total, spans)]


def viterbi(score: np.ndarray, begins: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best state of every row of ``score`` in each sequence, where a change of state costs ``penalty``.

    Sequence i holds ``counts[i]`` rows from ``begins[i]``.  All sequences
    advance together, so the number of steps is that of the longest one.
    """
    order = np.argsort(-counts, kind="stable")
    begin, count = begins[order], counts[order]
    longest = int(count[0]) if len(count) else 0
    active = len(count) - np.searchsorted(count[::-1], np.arange(longest), side="right")
    back = np.zeros(score.shape, np.uint8)
    own = np.arange(score.shape[1], dtype=np.uint8)
    value = np.zeros((len(count), score.shape[1]), np.float32)
    for t, m in enumerate(active.tolist()):
        row, now = begin[:m] + t, value[:m]
        lead = now.argmax(1)
        switch = now[np.arange(m), lead][:, None] - np.float32(penalty)
        back[row] = np.where(switch > now, lead[:, None].astype(np.uint8), own)
        value[:m] = np.maximum(now, switch) + score[row]
    state = np.zeros(len(score), np.uint8)
    current = value.argmax(1).astype(np.uint8)
    for t in range(longest - 1, -1, -1):
        m = active[t]
        row = begin[:m] + t
        state[row] = current[:m]
        current[:m] = back[row, current[:m]]
    return state


def first_documents(labelled: DataFrame, per_language: int) -> DataFrame:
    """``id`` and ``lang`` of the documents of each language with the smallest hashes of their ids."""
    # The first ones of each part are found before any exchange, and few rows are left to rank by language.
    # With more documents come more parts, so that no part holds more of the first ones than are kept of it.
    n_parts = max(RANKED_PARTS, 2 * per_language // RANKED_ROWS + 1)
    parts = labelled.select("id", "lang", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_parts)).alias("part"))
    order = F.xxhash64("id"), F.col("id")
    first = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("rank") <= min(per_language, RANKED_ROWS))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= per_language).select("id", "lang").distinct()


def fit(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fits a model on (id, text, lang) rows; rows without a text or language are left out.

    At most ``per_language`` documents of each language are used, those with
    the smallest hash of their id.  Trigrams are counted on the executors; the
    driver receives one count for each language and trigram bucket.
    """
    known = labelled.where("text is not null and lang is not null")
    chosen = first_documents(known, per_language)
    sample = known.join(F.broadcast(chosen), ["id", "lang"], "left_semi").select("lang", "text")
    counted = sample.mapInPandas(_counts, "lang string, feature long, n long")
    rows = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS + 11))
    counts[np.searchsorted(langs, rows["lang"]) if langs else [], rows["feature"]] = rows["n"]
    return LanguageModel(langs, counts)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` for each text.

    ``und`` with score 0 stands for a null text, a text without a letter, and
    any text if nothing was learned.  Equal shares go to the language that
    sorts first.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def label(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t or "" for t in part]
            out: list[tuple[str, float, str]] = []
            size = begin = 0
            for i, t in enumerate(texts):
                size += len(t)
                if size >= BLOCK_LETTERS or i + 1 == len(texts):
                    out += shared.value.label(texts[begin : i + 1])
                    size, begin = 0, i + 1
            yield pd.DataFrame(out, columns=["lang", "score", "spans"])

    return label(text)


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of all documents that no model learns from; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame) -> DataFrame:
    """The labelled documents that a model may learn from."""
    return documents.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = table(spark, data_dir, "documents")
    found = identify(F.col("text"), fit(training_rows(documents)))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.spans").alias("spans"))
