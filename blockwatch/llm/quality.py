"""Text quality by weak supervision.

Simple rules on a text's shape vote good, vote bad or abstain.  No rule is
trusted by itself: expectation maximisation over the votes of all documents
estimates how often each rule is right about good and about bad texts, and a
text is kept by the probability that these rates give it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_long", "n_unspaced")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
#: No rule is taken to vote bad on more than this share of good texts.
MAX_FALSE_ALARMS = 0.01
#: The share of bad votes on bad texts before any are seen: such a text breaks a rule or two, not all.
BAD_VOTES = 0.2

_SPACE = b" \t\n\x0b\x0c\r"
_INNER = bytes(range(0x80, 0xC0))  # all bytes of a character but its first
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))
#: Characters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Characters of such a script that make about one word.
UNSPACED_WORD_CHARS = 2
#: From this share of such characters on, the length of words between spaces says nothing.
UNSPACED_SHARE = 0.1


def _measure(data: bytes | None) -> tuple[int, ...]:
    if not data:
        return (0,) * len(MEASURES)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(seen := set(windows)) < len(windows):
        once, twice = set(), set()
        for w in windows:
            (twice if w in once else once).add(w)
        end = 0
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, end)
                end = i + 3
    del seen
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return (len(words), len(data.translate(None, _SPACE + _INNER)), count(_SYMBOLS), len(lines) - len(set(lines)), repeated,
            len(lines), count(_UPPER), count(_LETTERS), sum(len(w) > 30 and len(w.translate(None, _INNER)) > 30 for w in words),
            0 if data.isascii() else sum(map(len, _UNSPACED.findall(data.decode(errors="replace")))))


def measures(text: Column) -> Column:
    """Counts over each whole text; all are 0 for a null or empty one.

    Words are split at ASCII white space.  ``n_dup_lines`` are lines with a word
    that equal an earlier line, ``n_repeat_words`` the words in windows of
    three words that occur twice or more, the first time included.  ``n_long``
    are words of more than 30 characters, ``n_unspaced`` the characters of
    scripts that don't separate words.
    """

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([_measure(data) for data in part], columns=MEASURES, dtype="int64")

    return measure(text.cast("binary"))


def word_count() -> Column:
    """Words by ``measures``, where text in a script without spaces counts by its characters."""
    return F.col("n_words") + F.floor(F.col("n_unspaced") / UNSPACED_WORD_CHARS)


def rules() -> dict[str, Column]:
    """Votes on the columns of ``measures``: 1 is good, 2 is bad, 0 abstains."""
    c = F.col

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), 0).when(good, 1).when(bad, 2).otherwise(0)

    def low(value: Column, good: float, bad: float) -> Column:
        return vote(value, value <= good, value >= bad)

    words, lines, letters = (F.nullif(c(x), F.lit(0)) for x in ("n_words", "n_lines", "n_letters"))
    spaced = c("n_unspaced") < UNSPACED_SHARE * c("word_chars")
    length = F.when(spaced, c("word_chars") / words)
    return {
        "symbols": low(c("n_symbols") / F.nullif(word_count(), F.lit(0)), 0.02, 0.1),
        "repeated_lines": low(c("n_dup_lines") / lines, 0.1, 0.5),
        "repeated_words": low(c("n_repeat_words") / words, 0.1, 0.6),
        "capitals": low(c("n_upper") / letters, 0.15, 0.4),
        "word_length": vote(length, length.between(3, 8), ~length.between(2.5, 12)),
        "long_words": low(F.when(spaced, c("n_long") / words), 0.002, 0.02),
    }


class VoteModel:
    """How often each rule that votes is right about good and about bad texts, and the share of good texts."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 200):
        """``votes``: one row for each pattern of votes; ``counts``: its documents."""
        n_rules = votes.shape[1]
        self.good = 0.8
        #: By rule: the share of bad votes among its votes on good and on bad texts.
        self.bad_votes = np.tile([MAX_FALSE_ALARMS, BAD_VOTES], (n_rules, 1))
        for _ in range(rounds if counts.sum() else 0):
            p = self.probability(votes)
            before = self.good
            self.good = float(((p * counts).sum() + 8) / (counts.sum() + 10))
            for k, weight in enumerate((p * counts, (1 - p) * counts)):
                bad, voted = weight @ (votes == 2), weight @ (votes > 0)
                self.bad_votes[:, k] = (bad + 10 * (0.001, BAD_VOTES)[k]) / (voted + 10)
            self.bad_votes[:, 0] = np.minimum(self.bad_votes[:, 0], MAX_FALSE_ALARMS)
            if abs(before - self.good) < 1e-9:
                break

    def log_odds(self) -> np.ndarray:
        """By rule and vote, what a vote adds to the log odds of a good text; a rule that abstains says nothing."""
        good, bad = self.bad_votes.T
        return np.stack([np.zeros(len(good)), np.log((1 - good) / (1 - bad)), np.log(good / bad)], axis=1)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.good / (1 - self.good)) + sum(w[votes[:, r]] for r, w in enumerate(self.log_odds()))
        return 1 / (1 + np.exp(-odds))


def score_quality(measured: DataFrame, votes: dict[str, Column] | None = None, judged: Column | None = None) -> DataFrame:
    """Adds ``quality``, the probability that a text is good, to a table of ``measures``.

    Rates are estimated on the rows where ``judged`` holds (by default all):
    texts that are decided otherwise would only blur them.  The driver receives a count for each pattern of votes, of which there are
    three to the power of the number of rules at most.
    """
    votes = votes or rules()
    rows = measured if judged is None else measured.where(judged)
    patterns = rows.select(*(v.alias(name) for name, v in votes.items())).groupBy(*votes).count().toPandas()
    model = VoteModel(patterns[list(votes)].to_numpy(np.int64), patterns["count"].to_numpy(np.int64))
    odds = F.lit(float(np.log(model.good / (1 - model.good))))
    for vote, (abstain, good, bad) in zip(votes.values(), model.log_odds().tolist()):
        odds = odds + F.when(vote == 1, good).when(vote == 2, bad).otherwise(abstain)
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base limits, and whether it is kept."""
    documents = table(spark, data_dir, "documents")
    measured = materialize(documents.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return score_quality(measured, judged=~failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("quality") >= KEEP_FROM)).alias("kept"), "quality")
