"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Every node that can't be extended by the next
character has a failure link to the node that holds what is left after the
longest tokens have been taken, and the number of tokens taken on that way.
Counting a word's tokens is then one pass over its characters.  A character
that no token covers counts as the bytes of its UTF-8 form, each a token.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table

#: What a vocabulary puts before the tokens that begin a word.
WORD_START = "▁"
#: Words whose counts a Python worker remembers at a time.
REMEMBERED_WORDS = 400_000


class TokenCounter:
    """Counts the longest-match tokens of words over a vocabulary."""

    def __init__(self, vocabulary: Iterable[str], word_start: str = WORD_START):
        self.word_start = word_start
        self.next: list[dict[str, int]] = [{}]
        cost = [0]  # tokens that a node stands for, if it ends one
        pieces = list(vocabulary)
        for char in sorted(set("".join(pieces))):
            self.next[0][char] = len(self.next)
            self.next.append({})
            cost.append(len(char.encode()))
        for piece in filter(None, pieces):
            node = 0
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    cost.append(0)
            cost[node] = 1
        #: Where matching goes on when a node has no next character, and the tokens taken by then.
        self.fail, self.taken = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if cost[node]:
                    self.fail[node], self.taken[node] = 0, cost[node]
                    continue
                back, taken = self.fail[parent], self.taken[parent]
                while char not in self.next[back]:
                    taken += self.taken[back]
                    back = self.fail[back]
                self.fail[node], self.taken[node] = self.next[back][char], taken

    def count(self, word: str) -> int:
        """Tokens of ``word``, with those for the bytes of characters that no token covers."""
        node = total = 0
        for char in self.word_start + word:
            while node and char not in self.next[node]:
                total += self.taken[node]
                node = self.fail[node]
            if char in self.next[node]:
                node = self.next[node][char]
            else:
                total += len(char.encode())
        while node:
            total += self.taken[node]
            node = self.fail[node]
        return total


class _Remembered(dict):
    def __init__(self, counter: TokenCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = self.counter.count(word)
        return n


def token_counts(text: Column, vocabulary: Iterable[str], word_start: str = WORD_START) -> Column:
    """A struct of ``n_words`` (split at white space) and ``n_tokens`` for each text; zeros for null and empty ones."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(TokenCounter(vocabulary, word_start))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Remembered(shared.value)
        for part in parts:
            words = [t.split() if t else () for t in part]
            yield pd.DataFrame({"n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(known.__getitem__, w)) for w in words]}, dtype="int64")

    return count(text)


def piece_vocabulary(path: str) -> list[str]:
    """The ordinary tokens of a sentencepiece model, without those for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Words and longest-match tokens of every document.

    ``model_path`` is a sentencepiece model; by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_counts(F.col("text"), piece_vocabulary(path)).alias("found")
    return table(spark, data_dir, "documents").select("doc_id", found).select("doc_id", "found.n_words", "found.n_tokens")
