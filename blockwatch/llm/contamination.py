"""Benchmark passages in a training corpus, by a positional inverted index.

Documents are indexed where they lie: for every term, a segment of a partition
stores the sorted positions at which it occurs.  The index is a table that is
written once and searched for any benchmark.  A phrase is looked up from its
rarest terms: their position lists, each shifted by the term's place in the
phrase, are intersected.  Only the benchmark travels to the executors, in
blocks of a fixed size.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

#: Words of a benchmark item that must follow each other in a document.
WINDOW_WORDS = 10
#: Further words among which a window's terms may be scattered for a proximity match.
SLOP_WORDS = 5
#: Bytes of benchmark text that are looked up, and broadcast, at a time.
BLOCK_BYTES = 32 << 20
#: Bytes of documents that are indexed at a time; this bounds memory, not the length of a text.
SEGMENT_BYTES = 4 << 20
#: Positions left free between the documents of a segment, so that no match reaches from one into the next.
GAP_WORDS = 64

#: Digits, lower-cased ASCII letters and all bytes of other characters; the rest becomes a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

RESULT = "n_words long, n_hit long, hits binary, items array<string>, near_items array<string>"


def split_words(data: bytes) -> list[bytes]:
    return data.translate(_WORD_BYTES).split()


class Phrases:
    """The windows of benchmark items as term numbers, grouped by length."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.terms: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], list[str | None]]] = {}
        for name, text in items:
            words = [self.terms.setdefault(w, len(self.terms)) for w in split_words((text or "").encode())]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(words[i : i + size]), []).append(name)
        self.windows = [(np.array(list(w)), list(w.values())) for w in found.values()]


def posting_lists(docs: list[bytes], number: Callable[..., Iterator[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each document, and by term number how often it occurs and where.

    ``number`` turns words into term numbers; negative ones have no list.
    """
    words = [split_words(d) for d in docs]
    n_words = np.array([len(w) for w in words], np.int64)
    term = np.fromiter(number(chain.from_iterable(words)), np.int32, int(n_words.sum()))
    listed = np.flatnonzero(term >= 0)
    listed = listed[np.argsort(term[listed], kind="stable")]
    at = listed + GAP_WORDS * np.repeat(np.arange(len(docs)), n_words)[listed]
    return n_words, np.bincount(term[listed]), at


class Segment:
    """The positions in some documents of the terms of ``phrases``."""

    def __init__(self, n_words: np.ndarray, occurs: np.ndarray, first: np.ndarray, at: np.ndarray):
        """``occurs`` and ``first``: the length of each term's list and where in ``at`` it begins."""
        self.n_words, self.count, self.first, self.at = n_words, occurs, first, at
        self.begin = np.cumsum(n_words + GAP_WORDS) - n_words - GAP_WORDS

    def positions(self, term: int) -> np.ndarray:
        return self.at[self.first[term] : self.first[term] + self.count[term]]

    def exact(self, window: np.ndarray, rarest: np.ndarray) -> np.ndarray:
        """Where ``window`` begins; ``rarest`` are its places from the rarest term on."""
        start = self.positions(window[rarest[0]]) - rarest[0]
        for place in rarest[1:]:
            if not len(start):
                break
            start = start[among(start + place, self.positions(window[place]))]
        return start

    def near(self, window: np.ndarray, rarest: np.ndarray, slop: int) -> np.ndarray:
        """Positions of the rarest term that have all other terms within the window's length and ``slop`` words."""
        at, reach = self.positions(window[rarest[0]]), len(window) - 1 + slop
        for place in rarest[1:]:
            if not len(at):
                break
            other = self.positions(window[place])
            after = np.searchsorted(other, at)
            at = at[np.minimum(np.abs(other[np.minimum(after, len(other) - 1)] - at), np.abs(other[np.maximum(after - 1, 0)] - at)) <= reach]
        return at


def among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``values`` also occur in the sorted list ``others``."""
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def search(index: Segment, phrases: Phrases, slop: int) -> tuple[np.ndarray, list[set], list[set]]:
    """Which positions lie in an exact match, and the items matched exactly and nearly by each document."""
    edge = np.zeros(int((index.n_words + GAP_WORDS).sum()) + 1, np.int32)
    exact: list[set] = [set() for _ in index.n_words]
    near: list[set] = [set() for _ in index.n_words]

    def note(to: list[set], positions: np.ndarray, names: list) -> None:
        for d in np.unique(np.searchsorted(index.begin, positions, side="right") - 1).tolist():
            to[d].update(n for n in names if n is not None)

    for windows, names in phrases.windows:
        occurs = index.count[windows]
        for w in np.flatnonzero(occurs.min(1) > 0):
            rarest = np.argsort(occurs[w], kind="stable")
            start = index.exact(windows[w], rarest)
            if len(start):
                edge[start] += 1
                edge[start + windows.shape[1]] -= 1
                note(exact, start, names[w])
            close = index.near(windows[w], rarest, slop)
            if len(close):
                note(near, close, names[w])
    return np.cumsum(edge) > 0, exact, near


def segments(sizes: list[int]) -> Iterator[slice]:
    """Cuts documents of these sizes into runs of SEGMENT_BYTES or just over."""
    size = begin = 0
    for i, n in enumerate(sizes, 1):
        size += n
        if size >= SEGMENT_BYTES or i == len(sizes):
            yield slice(begin, i)
            size, begin = 0, i


def index_documents(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (id, text), one row per segment; store it before searching.

    A row has its documents in order with their number of words, its terms, and
    for these the lengths and the positions of their lists.
    """
    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = [t or b"" for t in part["text"]]
            for run in segments([*map(len, texts)]):
                terms: defaultdict[bytes, int] = defaultdict(count().__next__)
                n_words, occurs, at = posting_lists(texts[run], lambda words: map(terms.__getitem__, words))
                yield pd.DataFrame({
                    "segment": [uuid.uuid4().hex], "ids": [part["id"].iloc[run].tolist()], "n_words": [n_words], "terms": [b" ".join(terms)],
                    "counts": [occurs.astype(np.int32).tobytes()], "steps": [np.diff(at, prepend=0).astype(np.int32).tobytes()]})

    # Ids travel as text, so that those of any type, null ones included, come back as they were.
    kind = docs.schema["id"].dataType
    built = docs.select(F.col("id").cast("string"), F.col("text").cast("binary")).mapInPandas(
        build, "segment string, ids array<string>, n_words array<long>, terms binary, counts binary, steps binary")
    return built.withColumn("ids", F.transform("ids", lambda i: i.cast(kind)))


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP_WORDS) -> DataFrame:
    """``id``, ``n_words``, ``n_hit``, ``hits``, ``items`` and ``near_items`` of every document in a stored index.

    Words, matches and items are those of ``find_items``; ``hits`` are the runs
    of hit words as ``start`` and ``end`` (exclusive).  An empty index gives no
    rows, empty ``items`` no hits.  Each block of items is searched for and
    stored before the next one is read.
    """
    if window + slop > GAP_WORDS:
        raise ValueError(f"window and slop may have {GAP_WORDS} words together")
    found = []
    for phrases in _blocks(items, window):
        shared = index.sparkSession.sparkContext.broadcast(phrases)
        found.append(materialize(index.select("segment", "n_words", "terms", "counts", "steps").mapInPandas(
            _searcher(shared, slop), "segment string, place int, hits array<struct<start:long,end:long>>, items array<string>, near_items array<string>")))
        shared.unpersist()
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    matched = reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(*map(union, ("hits", "items", "near_items")))
    listed = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("place", "doc"))
    new_words = lambda done, h: F.struct(F.greatest(done["end"], h["end"]).alias("end"), (
        done["n"] + F.greatest(h["end"] - F.greatest(h["start"], done["end"]), F.lit(0))).alias("n"))
    n_hit = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), new_words, lambda done: done["n"])
    none = F.array().cast("array<string>")
    return listed.join(matched, ["segment", "place"], "left").select(
        F.col("doc.ids").alias("id"), F.col("doc.n_words").alias("n_words"), F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("hits", F.array().cast("array<struct<start:long,end:long>>")).alias("hits"), F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"))


def _searcher(shared, slop: int):
    """Reads segments of a stored index and yields their documents with a match."""

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        for row in chain.from_iterable(part.itertuples() for part in parts):
            number = {term: i for i, term in enumerate(row.terms.split())}
            lengths = np.append(np.frombuffer(row.counts, np.int32), 0).astype(np.int64)  # the last one is for terms not in the segment
            own = np.fromiter(map(number.get, phrases.terms, repeat(len(lengths) - 1)), np.int64, len(phrases.terms))
            at = np.cumsum(np.frombuffer(row.steps, np.int32), dtype=np.int64)
            index = Segment(np.asarray(row.n_words, np.int64), lengths[own], (np.cumsum(lengths) - lengths)[own], at)
            hit, exact, near = search(index, phrases, slop)
            out = []
            for place in (i for i, names in enumerate(zip(exact, near)) if any(names) or hit[index.begin[i] : index.begin[i] + index.n_words[i]].any()):
                begin = index.begin[place]
                turns = np.flatnonzero(np.diff(hit[begin : begin + index.n_words[place]].astype(np.int8), prepend=0, append=0))
                out.append((row.segment, place, [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()], sorted(exact[place]), sorted(near[place])))
            yield pd.DataFrame(out, columns=["segment", "place", "hits", "items", "near_items"])

    return find


def _blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    """The phrases of ``items`` (id, text), BLOCK_BYTES of text at a time."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select(F.col("id").cast("string"), "text")
        yield Phrases([tuple(r) for r in rows.collect()], window)


def find_items(text: Column, items: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP_WORDS) -> Column:
    """A struct of ``n_words``, ``n_hit``, ``hits``, ``items`` and ``near_items`` for each text.

    This is for texts that are looked at once: their index is dropped after the
    search.  ``hits`` has a bit for each word.

    ``items`` has (id, text).  A-Z is lowered; words are runs of digits, ASCII
    letters and characters beyond ASCII.  A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item, or of a whole item
    that is shorter.  ``near_items`` lists further items with a window whose
    words all lie close together in the text, in any order.  A null or empty
    text has no words; an item without words matches nothing, one without an
    id isn't listed.
    """
    context = SparkSession.getActiveSession().sparkContext
    found = F.lit(None).cast(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")
    for phrases in _blocks(items, window):
        found = _matcher(context.broadcast(phrases), slop)(text.cast("binary"), found)
    return found


def _matcher(shared, slop: int):
    """A function of a text and what an earlier block of items has found in it."""

    @F.pandas_udf(RESULT)
    def match(parts: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in parts:
            docs, terms = [t or b"" for t in texts], shared.value.terms
            out: list[tuple] = []
            for run in segments([*map(len, docs)]):
                n_words, occurs, at = posting_lists(docs[run], lambda words: map(terms.get, words, repeat(-1)))
                occurs = np.pad(occurs, (0, len(terms) - len(occurs)))
                index = Segment(n_words, occurs, np.cumsum(occurs) - occurs, at)
                hit, exact, near = search(index, shared.value, slop)
                out += [(n, np.packbits(hit[b : b + n]).tobytes(), sorted(e), sorted(m - e))
                        for b, n, e, m in zip(index.begin.tolist(), n_words.tolist(), exact, near)]
            rows = []
            for (n, bits, exact, near), old, old_exact, old_near in zip(out, earlier["hits"], earlier["items"], earlier["near_items"]):
                if old is not None:
                    bits = (np.frombuffer(bits, np.uint8) | np.frombuffer(old, np.uint8)).tobytes()
                    exact = sorted({*exact, *old_exact})
                    near = sorted({*near, *old_near}.difference(exact))
                rows.append((n, int(np.bitwise_count(np.frombuffer(bits, np.uint8)).sum()), bits, exact, near))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items", "near_items"])

    return match


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words lie in one."""
    index = materialize(index_documents(table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")))
    return search_index(index, benchmark_items(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.array_join("near_items", ",").alias("near_items"))
