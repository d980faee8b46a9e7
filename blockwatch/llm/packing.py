"""Packing of tokenized documents into training sequences of a fixed length.

Only lengths matter for a packing, and there are no more of them than a
sequence has tokens.  So the executors count the pieces of each length, the
driver plans patterns of lengths with the number of times each is used, and
the executors look up each piece's place by its rank among pieces of its
length.  The plan's size doesn't depend on the number of documents.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockwatch.llm.inputs import columns_except, free_prefix, table
from blockwatch.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words whose token ids a Python worker remembers at a time.
REMEMBERED_WORDS = 600_000
#: Texts that are split into words at a time.
ENCODED_TOGETHER = 128
#: Pieces of one length that are ranked together, about.
RANKED_TOGETHER = 200_000


class WordEncoder:
    """Token ids of texts, for a tokenizer that lowers letters, splits off punctuation and marks the ends of words.

    Each distinct word is encoded once and then remembered.  Words of letters
    that end in plain punctuation, nearly all, go to the tokenizer's merges
    together and without its patterns; it sees the others as they are.
    """

    #: These are white space to Python's ``split`` but not to the tokenizer.
    _odd = "\x1c\x1d\x1e\x1f"
    _punctuation = ".,;:!?#*$%&|\"()[]{}<>-+=/"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.ends = np.zeros(max(parts["model"]["vocab"].values()) + 1, bool)
        self.ends[[i for piece, i in parts["model"]["vocab"].items() if piece.endswith("</w>")]] = True
        split = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        plain = parts | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": split}, "added_tokens": []}
        self.merges = Tokenizer.from_str(json.dumps(plain))
        self.known: dict[str, bytes] = {}
        self.cores: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        words = [() if any(map(t.__contains__, self._odd)) else t.split() for t in texts]
        found = [list(map(self.known.get, w)) for w in words]
        gaps = [[i for i, ids in enumerate(f) if ids is None] for f in found]
        new = {w[i] for w, gap in zip(words, gaps) for i in gap}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {}
        if len(self.cores) > REMEMBERED_WORDS:
            self.cores = {"": b""}
        self._learn(new)
        for w, f, gap in zip(words, found, gaps):
            for i in gap:
                f[i] = self.known[w[i]]
        return [b"".join(f) if f else self._ids(self.tokenizer.encode(t, add_special_tokens=False))
                for f, t in zip(found, texts)]

    def _learn(self, words: set[str]) -> None:
        plain, cores, rests, others = [], [], [], []
        for word in words:
            low = word.lower()
            core = low.rstrip(self._punctuation)
            if core.isalpha() and (core.isascii() or "Σ" not in word and unicodedata.is_normalized("NFC", word)):
                plain.append(word)
                cores.append(core)
                rests.append(low[len(core) :])
            else:
                others.append(word)
        if new := list(set(cores).union(rests).difference(self.cores)):
            found = np.array(self.merges.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ids, begin = found.tobytes(), 0
            for core, end in zip(new, (4 * np.flatnonzero(self.ends[found]) + 4).tolist(), strict=True):
                self.cores[core] = ids[begin:end]
                begin = end
        ids_of = self.cores.__getitem__
        self.known.update(zip(plain, map(add, map(ids_of, cores), map(ids_of, rests))))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = self._ids(found)

    @staticmethod
    def _ids(found) -> bytes:
        return np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words it remembers."""
    return WordEncoder(definition)


def token_pieces(text: Column, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """A struct of the number of tokens of each text and the CRC-32 of each piece of ``size`` tokens.

    ``tokenizer`` is a tokenizer's JSON definition.  ``end_id`` closes every
    text, so a null or empty one has one token.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("n_tokens long, crcs array<long>")
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for part in parts:
            texts, rows = [t or "" for t in part], []
            for i in range(0, len(texts), ENCODED_TOGETHER):
                for ids in encoder.encode(texts[i : i + ENCODED_TOGETHER]):
                    ids += end
                    rows.append((len(ids) // 4, [zlib.crc32(ids[i : i + 4 * size]) for i in range(0, len(ids), 4 * size)]))
            yield pd.DataFrame(rows, columns=["n_tokens", "crcs"])

    return cut(text)


class Available:
    """Counts of the lengths that are left, with an index of the sums that two of them make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.pairs = np.zeros(2 * len(counts), np.int64)
        self.have = np.zeros(len(counts), bool)
        for length in np.flatnonzero(counts):
            self.have[length] = True
            self.pairs[length + np.flatnonzero(self.have[:length])] += 1
            self.pairs[2 * length] += counts[length] > 1

    def take(self, lengths: dict[int, int], copies: int) -> None:
        for length, n in lengths.items():
            before = self.counts[length]
            self.counts[length] = after = before - n * copies
            if before > 1 >= after:
                self.pairs[2 * length] -= 1
            if not after:
                self.have[length] = False
                self.pairs[length + np.flatnonzero(self.have)] -= 1

    def _pair(self, total: int) -> tuple[int, int] | None:
        """The most uneven two lengths with this sum."""
        if total < 2 or not self.pairs[total]:
            return None
        low = np.arange(max(1, total - len(self.have) + 1), total // 2 + 1)
        for a in low[self.have[low] & self.have[total - low]]:
            if 2 * a != total or self.counts[a] > 1:
                return total - int(a), int(a)
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that make up ``gap`` exactly."""
        if self.have[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        third = np.flatnonzero(self.have[:gap])
        for a in third[self.pairs[gap - third] > 0][::-1]:
            self.counts[a] -= 1  # this one is spoken for
            self.have[a] = self.counts[a] > 0
            pair = self._pair(gap - int(a))
            self.counts[a] += 1
            self.have[a] = True
            if pair:
                return (int(a), *pair)
        return None


def plan_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths, as length and number, with the number of sequences that follow each.

    ``counts[n]`` pieces have length n; the last index is a sequence's length.
    From the longest length on, pieces are put together with one, two or three
    others that fill their gap exactly, as long as such are available.  What is
    left goes, longest first, to the fullest sequence that has room for it.
    """
    size = len(counts) - 1
    plan: list[tuple[dict[int, int], int]] = [({size: 1}, int(counts[size]))] if counts[size] else []
    left, rest = Available(np.append(counts[:size], 0)), np.zeros(size, np.int64)
    for length in range(size - 1, 0, -1):
        while left.counts[length]:
            one = {length: 1}
            left.take(one, 1)
            filling = left.filling(size - length)
            left.counts[length] += 1
            if left.counts[length] == 1:
                left.have[length] = True
                left.pairs[length + np.flatnonzero(left.have)] += 1
                left.pairs[2 * length] -= 1
            elif left.counts[length] == 2:
                left.pairs[2 * length] += 1
            if not filling:
                rest[length] = left.counts[length]
                left.take(one, int(rest[length]))
                break
            for other in filling:
                one[other] = one.get(other, 0) + 1
            copies = min(int(left.counts[x]) // n for x, n in one.items())
            left.take(one, copies)
            plan.append((one, copies))
    return plan + best_fit(rest, size)


def best_fit(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of best-fit decreasing, made for all pieces of a length at once."""
    by_room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(size + 1)]
    open_rooms = np.zeros(size + 1, bool)

    def put(pattern: dict[int, int], copies: int, room: int) -> None:
        by_room[room].append((pattern, copies))
        open_rooms[room] = True

    for length in range(len(counts) - 1, 0, -1):
        n = int(counts[length])
        while n:
            rooms = np.flatnonzero(open_rooms[length:])
            room = length + int(rooms[0]) if len(rooms) else size
            pattern, copies = by_room[room].pop() if len(rooms) else ({}, n)
            open_rooms[room] = bool(by_room[room])
            each = min(n, room // length)  # a sequence stays the fullest with room until it has none
            used = min(copies, n // each)
            put(pattern | {length: each}, used, room - each * length)
            if len(rooms) and copies > used:
                put(pattern, copies - used, room)
            n -= used * each
    return [group for groups in by_room for group in groups]


def plan_places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows of (length, first rank, number in each sequence, first sequence, offset), sorted."""
    rows, used, sequence = [], {}, 0
    for pattern, copies in plan:
        offset = 0
        for length, n in pattern.items():
            rank = used.get(length, 0)
            rows.append((length, rank, n, sequence, offset))
            used[length] = rank + n * copies
            offset += n * length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    ``pieces`` is read several times, so it should be a stored table.  Its other
    columns are kept, and equal rows get places of their own.
    """
    spark, own = pieces.sparkSession, free_prefix(pieces)
    part, before, rank, at = (own + name for name in ("part", "before", "rank", "at"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = spark.sparkContext.broadcast(plan_places(plan_patterns(counts)))

    # Pieces of a length are ranked in parts, each from where the parts before it end.
    parts = int(counts.max() // RANKED_TOGETHER) + 1
    parted = pieces.withColumn(part, F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = parted.groupBy("length", part).count().select("length", part, F.coalesce(earlier, F.lit(0)).alias(before))
    ranked = parted.withColumn(rank, F.row_number().over(
        Window.partitionBy("length", part).orderBy(*pieces.columns)) - 1).join(starts, ["length", part])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = lambda lengths, ranks: (lengths << 44) | ranks
        rows = places.value
        row = rows[np.searchsorted(key(rows[:, 0], rows[:, 1]), key(length.to_numpy(), rank.to_numpy()), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]})

    return ranked.withColumn(at, place("length", F.col(rank) + F.col(before))).select(
        *columns_except(pieces, "sequence_id", "offset"), f"{at}.*")


def tokenized_pieces(documents: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of the documents, as a stored table.

    ``tokenizer_path`` is a tokenizer's JSON file on the driver; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        found = token_pieces(F.col("text"), file.read(), size).alias("t")
    cut = documents.select("doc_id", found).select("doc_id", "t.n_tokens", F.posexplode("t.crcs").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("long") * size
    return materialize(cut.select("doc_id", "piece", start.alias("start"),
                                  F.least(F.lit(size), F.col("n_tokens") - start).cast("long").alias("length"), "ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in as few sequences as can be found."""
    return pack(tokenized_pieces(table(spark, data_dir, "documents")))
