"""Long byte strings that occur more than once in a corpus, and texts without them.

Whether a string of ``length`` bytes occurs twice is decided by sorting
suffixes.  Not all of them are needed: in every string of that length the
position whose next bytes have the smallest hash is its anchor, and equal
strings have equal anchors.  So only suffixes at anchors are sorted, and those
whose first bytes occur once are left out beforehand.

Tasks sort their suffixes and exchange the runs front-coded: each suffix
without what it shares with the one before.  Runs are merged by a tree of
losers that knows how long a prefix each suffix shares with the last one that
came out, so no shared prefix is compared again.  Suffixes that share an
anchor come out together, where the strings around it are compared.

A passage or text with very many copies would fill one merge.  The strings
around such common anchors are counted by their hashes instead, first within
each task, so that no task receives more than a few rows from each other one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

REPEAT_BYTES = 200
#: Bytes that are hashed to choose anchors.
ANCHOR_BYTES = 48
#: Bytes that are hashed at a time; longer texts are cut into parts that overlap by a string's length.
BLOCK_BYTES = 1 << 20
#: Suffixes that a task sorts into one run, and those that one merge handles, about.
RUN_SUFFIXES = 120_000
MERGED_SUFFIXES = 100_000
#: An anchor in more places than this is not merged, as one task would hold all that surrounds it.
COMMON_PLACES = 20_000
#: Bits of the filter for anchors that occur twice. Its size is fixed; beyond its capacity it lets more anchors pass.
FILTER_BITS = 27
#: Compression level of what tasks exchange: time is cheaper here than disks and network.
PACKED_LEVEL = 9

_POSITION = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of all strings of one length in a block, by differences of a running sum."""

    def __init__(self) -> None:
        self.power, self.inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.power[: len(data)], out=total[1:])
        return (total[length:] - total[:-length]) * self.inverse[: len(data) - length + 1]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def blocks(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined parts of the texts, and for each part its text's number, its place there and its size."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES - length + 1):
            part = text[at : at + BLOCK_BYTES]
            if size + len(part) > BLOCK_BYTES:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((i, at, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    text, at, data = zip(*parts)
    return b"".join(data), np.array(text), np.array(at), np.array([len(d) for d in data])


def _starts(sizes: np.ndarray, length: int) -> np.ndarray:
    """Places in the joined parts where a string of ``length`` bytes lies within one part."""
    begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
    return np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)


def anchors(data: bytes, sizes: np.ndarray, length: int, anchor: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Anchor, its hash, and the first and last start of the strings that have it, for all strings within the parts."""
    found, start = hasher.hashes(np.frombuffer(data, np.uint8), anchor), _starts(sizes, length)
    ranked = (found & ~_POSITION) | np.arange(len(found), dtype=np.uint64)  # of equal hashes, the leftmost
    at = (_sliding_min(ranked, length - anchor + 1)[start] & _POSITION).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    at = at[new]
    return at, found[at].view(np.int64), start[new], start[np.append(new[1:], len(start)) - 1]


def shared_prefixes(strings: list[bytes]) -> np.ndarray:
    """For each string, how many first bytes it shares with the one before."""
    out = np.zeros(len(strings), np.int64)
    for k in range(1, len(strings), 4096):
        part = strings[k - 1 : k + 4096]
        width = max(map(len, part)) + 1
        table = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in part), np.uint8).reshape(-1, width)
        same = (table[1:] != table[:-1])
        same[:, -1] = True
        sizes = np.array([len(s) for s in part])
        out[k : k + len(part) - 1] = np.minimum(same.argmax(1), np.minimum(sizes[1:], sizes[:-1]))
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs, each with its strings' shared prefixes; yields run, place in it and the prefix shared with the string before."""
    k = 1
    while k < len(runs):
        k *= 2
    place = [0] * k
    head = [run[0][0] if run[0] else None for run in runs] + [None] * (k - len(runs))
    shared = [0] * k  # with the string that came out last
    loser = [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes that with the winner."""
        x, y = head[a], head[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        begin, end = shared[a], min(len(x), len(y))
        apart = int.from_bytes(x[begin:end]) ^ int.from_bytes(y[begin:end])
        same = end - (apart.bit_length() + 7) // 8
        first = len(x) <= len(y) if same == end else x[same] < y[same]
        if first:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    winner = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winner[node], loser[node] = play(winner[2 * node], winner[2 * node + 1])
    best = winner[1]
    while head[best] is not None:
        yield best, place[best], shared[best]
        place[best] = at = place[best] + 1
        strings, prefixes = runs[best]
        head[best], shared[best] = (strings[at], prefixes[at]) if at < len(strings) else (None, 0)
        node = (best + k) // 2
        while node:
            best, loser[node] = play(best, loser[node])
            node //= 2


RUN = "bucket long, prefix binary, size binary, rest binary, left binary, key binary, start binary"
RUN_COLUMNS = [column.split()[0] for column in RUN.split(", ")]


def _front_coded(bucket: int, rows: list[tuple]) -> tuple:
    rows.sort(key=lambda r: r[0])
    strings = [r[0] for r in rows]
    prefix = shared_prefixes(strings)
    _, left, key, start = zip(*rows)
    return (bucket, prefix.astype("<u4").tobytes(), np.array([len(s) for s in strings], "<u4").tobytes(),
            b"".join(s[p:] for s, p in zip(strings, prefix.tolist())), np.array(left, "<u4").tobytes(), b"".join(key), np.array(start, "<i8").tobytes())


def _packed_runs(rows: dict[int, list[tuple]]) -> pd.DataFrame:
    """A front-coded run of each bucket's rows, compressed for the exchange."""
    pack = zstandard.ZstdCompressor(level=PACKED_LEVEL).compress
    runs = (_front_coded(bucket, r) for bucket, r in rows.items())
    return pd.DataFrame([(bucket, *map(pack, columns)) for bucket, *columns in runs], columns=RUN_COLUMNS)


def _unpacked_runs(runs: pd.DataFrame) -> pd.DataFrame:
    unpack = zstandard.ZstdDecompressor().decompress
    return runs.assign(**{c: runs[c].map(unpack) for c in RUN_COLUMNS[1:]})


def _decoded(prefix: bytes, size: bytes, rest: bytes) -> tuple[list[bytes], list[int]]:
    strings, at, last = [], 0, b""
    prefixes = np.frombuffer(prefix, "<u4").tolist()
    for shared, n in zip(prefixes, np.frombuffer(size, "<u4").tolist()):
        last = last[:shared] + rest[at : at + n - shared]
        at += n - shared
        strings.append(last)
    return strings, prefixes


def string_hashes(texts: list[bytes], length: int, hasher: Hasher) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in each text, one text after the other."""
    return np.concatenate([hasher.hashes(np.frombuffer(data, np.uint8), length)[_starts(sizes, length)]
                           for data, _, _, sizes in blocks(texts, length)])


def compared(groups: list[tuple[bytes, int, list]], length: int, hasher: Hasher) -> Iterator[tuple[bytes, int, int]]:
    """Key, first and last start of the strings that occur twice around the anchors of ``groups``.

    A group is a suffix with the bytes left of its anchor put behind it, their
    number, and the key and place of each text part that reads so.
    """
    around = [s[len(s) - n :] + s[: len(s) - n] for s, n, _ in groups]
    count = np.array([len(a) - length + 1 for a in around])
    found = string_hashes(around, length, hasher)
    order = np.argsort(found)
    new = np.flatnonzero(np.diff(found[order], prepend=~found[order[0]]) != 0)
    total = np.add.reduceat(np.repeat([len(who) for _, _, who in groups], count)[order], new)
    often = np.zeros(len(found), bool)
    often[order] = np.repeat(total > 1, np.diff(new, append=len(order)))
    group = np.repeat(np.arange(len(groups)), count)
    opens = np.flatnonzero(often & ((np.diff(group, prepend=-1) != 0) | ~np.append(False, often[:-1])))
    closes = np.flatnonzero(often & ((np.diff(group, append=-1) != 0) | ~np.append(often[1:], False)))
    begin = np.cumsum(count) - count
    for g, first, last in zip(group[opens].tolist(), (opens - begin[group[opens]]).tolist(), (closes - begin[group[closes]]).tolist()):
        for key, start in set(groups[g][2]):
            yield key, start + first, start + last


def repeated_starts(runs: pd.DataFrame, length: int, anchor: int, hasher: Hasher) -> Iterator[tuple[bytes, int, int]]:
    """Merges the runs of a bucket and compares the strings around each anchor that several suffixes have."""
    decoded = [_decoded(*r) for r in zip(runs["prefix"], runs["size"], runs["rest"])]
    left = [np.frombuffer(x, "<u4").tolist() for x in runs["left"]]
    start = [np.frombuffer(x, "<i8").tolist() for x in runs["start"]]
    keys = list(runs["key"])
    waiting: list[tuple[bytes, int, list]] = []
    anchored: list[tuple[bytes, int, list]] = []
    equal: dict[int, list] = {}  # of the last string, by bytes left of the anchor
    size, last = 0, 0
    for run, place, shared in merge_runs(decoded):
        s, n = decoded[run][0][place], left[run][place]
        if shared < anchor:
            if len(anchored) > 1 or anchored and len(anchored[0][2]) > 1:
                waiting += anchored
                size += sum(len(g[0]) for g in anchored)
                if size > BLOCK_BYTES:
                    yield from compared(waiting, length, hasher)
                    waiting, size = [], 0
            anchored = []
        if not shared == len(s) == last:
            equal = {}
        last = len(s)
        if n not in equal:
            equal[n] = []
            anchored.append((s, n, equal[n]))
        equal[n].append((keys[run][16 * place : 16 * place + 16], start[run][place]))
    if len(anchored) > 1 or anchored and len(anchored[0][2]) > 1:
        waiting += anchored
    if waiting:
        yield from compared(waiting, length, hasher)


def _anchor_counts(text: DataFrame, length: int, anchor: int) -> DataFrame:
    """``hash`` and number of the anchors that occur twice or more."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for part in parts:
            for data, _, _, sizes in blocks(list(part["data"]), length):
                value, n = np.unique(anchors(data, sizes, length, anchor, hasher)[1], return_counts=True)
                yield pd.DataFrame({"hash": value, "n": n})

    return text.select("data").mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")


def _filter(counts: DataFrame) -> np.ndarray:
    """A bit for each value of the first ``FILTER_BITS`` bits of the counted hashes."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1  # Spark's bitmaps count from 1
    maps = counts.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in maps.toLocalIterator():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _passes(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` may hold each hash."""
    slot = hashed.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _common_strings(text: DataFrame, common: np.ndarray, length: int, anchor: int) -> DataFrame:
    """``key`` and ``range`` of repeated strings around the anchors whose hashes are in ``common``.

    Strings that a block holds twice are settled there, and only one of them is
    counted with those of other blocks.
    """
    shared = text.sparkSession.sparkContext.broadcast(common)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for part in parts:
            keys = np.array([*part["key"], None], object)
            for data, text_no, offset, sizes in blocks(list(part["data"]), length):
                _, hashed, first, last = anchors(data, sizes, length, anchor, hasher)
                use = np.flatnonzero(np.isin(hashed, shared.value))
                if not len(use):
                    continue
                n = last[use] - first[use] + 1
                start = np.arange(n.sum()) + np.repeat(first[use] - (np.cumsum(n) - n), n)
                found = hasher.hashes(np.frombuffer(data, np.uint8), length)[start].view(np.int64)
                begin = np.cumsum(sizes) - sizes
                no = np.searchsorted(begin, start, side="right") - 1
                place = start - begin[no] + offset[no]
                _, one, which, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                often = times[which] > 1
                apart = (np.diff(start, prepend=-2) != 1) | (np.diff(no, prepend=-1) != 0)
                opens = np.flatnonzero(often & (apart | ~np.append(False, often[:-1])))
                closes = np.flatnonzero(often & (np.append(apart[1:], True) | ~np.append(often[1:], False)))
                yield pd.DataFrame({"anchor": 0, "string": 0, "n": 0, "key": keys[text_no[no[opens]]], "range": place[opens] << 32 | place[closes]}).drop_duplicates()
                yield pd.DataFrame({"anchor": np.repeat(hashed[use], n)[one], "string": found[one], "n": times,
                                    "key": keys[np.where(times > 1, -1, text_no[no[one]])], "range": place[one] << 32 | place[one]})

    rows = materialize(text.mapInPandas(count, "anchor long, string long, n long, key binary, range long"))
    places = F.collect_set(F.when(F.col("key").isNotNull(), F.struct("key", "range")))
    counted = rows.where("n > 0").groupBy("anchor", "string").agg(F.sum("n").alias("n"), places.alias("places")).where("n > 1")
    return rows.where("n = 0").select("key", "range").unionByName(counted.select(F.explode("places").alias("p")).select("p.*"))


def sorted_runs(text: DataFrame, buckets: int, bits: np.ndarray, common: np.ndarray, length: int, anchor: int) -> DataFrame:
    """Front-coded runs of the suffixes at anchors that pass the filter ``bits`` and aren't in ``common``."""
    passing = text.sparkSession.sparkContext.broadcast(bits)
    left_out = text.sparkSession.sparkContext.broadcast(common)

    def sort(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, rows, n = Hasher(), {}, 0
        for part in parts:
            keys = list(part["key"])
            for data, text_no, offset, sizes in blocks(list(part["data"]), length):
                at, hashed, first, last = anchors(data, sizes, length, anchor, hasher)
                use = np.flatnonzero(_passes(passing.value, hashed))
                use = use[~np.isin(hashed[use], left_out.value)]
                begin = np.cumsum(sizes) - sizes
                no = np.searchsorted(begin, first[use], side="right") - 1
                start = first[use] - begin[no] + offset[no]
                bucket = (hashed[use].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                for b, t, a, f, z, s in zip(*(x.tolist() for x in (bucket, text_no[no], at[use], first[use], last[use] + length, start))):
                    rows.setdefault(b, []).append((data[a:z] + data[f:a], a - f, keys[t], s))
                n += len(use)
                if n > RUN_SUFFIXES:
                    yield _packed_runs(rows)
                    rows, n = {}, 0
        yield _packed_runs(rows)

    return text.mapInPandas(sort, RUN)


def common_anchors(counts: DataFrame) -> np.ndarray:
    """Hashes of the anchors in more than ``COMMON_PLACES`` places."""
    return np.array([r[0] for r in counts.where(F.col("n") > COMMON_PLACES).select("hash").toLocalIterator()], np.int64)


def repeated_ranges(text: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``key`` and ``ranges`` (first start << 32 | last start) of repeated strings, for ``text`` (key, data)."""
    counts = materialize(_anchor_counts(text, length, anchor))
    buckets = int((counts.agg(F.sum("n")).first()[0] or 0) // MERGED_SUFFIXES) + text.sparkSession.sparkContext.defaultParallelism
    common = common_anchors(counts)

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        found = list(repeated_starts(_unpacked_runs(runs), length, anchor, Hasher()))
        return pd.DataFrame({"key": [k for k, _, _ in found], "range": [a << 32 | b for _, a, b in found]})

    runs = sorted_runs(text, buckets, _filter(counts), common, length, anchor)
    found = runs.groupBy("bucket").applyInPandas(merge, "key binary, range long")
    if len(common):
        found = found.unionByName(_common_strings(text, common, length, anchor))
    return found.groupBy("key").agg(F.collect_set("range").alias("ranges"))


def _cut(data: bytes, ranges, length: int) -> tuple[int, int, int, bytes]:
    """Size of a text, bytes and runs removed, and what is left."""
    spans: list[list[int]] = []
    for r in [] if ranges is None else sorted(ranges):
        begin, end = int(r) >> 32, (int(r) & 0xFFFFFFFF) + length
        if spans and begin <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([begin, end])
    kept = b"".join(data[a:b] for a, b in zip([0] + [e for _, e in spans], [b for b, _ in spans] + [len(data)]))
    return len(data), len(data) - len(kept), len(spans), kept


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) for each row of ``docs`` (id, text).

    Every byte is removed that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same text or another; equal rows count as
    different texts.  A null text is empty.
    """
    text = docs.select("id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    keyed = text.withColumn("key", F.unhex(F.md5("data")))
    ranges = materialize(repeated_ranges(keyed.where(F.octet_length("data") >= length).select("key", "data"), length, anchor))
    listed = text.sparkSession.sparkContext.broadcast(_filter(ranges.select(F.xxhash64("key").alias("hash"))))

    @F.pandas_udf("boolean")
    def may_repeat(hashed: pd.Series) -> pd.Series:
        return pd.Series(_passes(listed.value, hashed.to_numpy(np.int64)))

    @F.pandas_udf("binary")
    def packed(data: pd.Series, hashed: pd.Series) -> pd.Series:
        """Compressed texts that may have ranges; the others are null."""
        pack = zstandard.ZstdCompressor(level=PACKED_LEVEL).compress
        return pd.Series([pack(d) if m else None for d, m in zip(data, _passes(listed.value, hashed.to_numpy(np.int64)))], dtype=object)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        return pd.DataFrame([_cut(unpack(d), r, length) for d, r in zip(data, ranges)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    # Whole texts meet their ranges in an exchange, so only those that may have some travel, and compressed.
    # A nondeterministic function runs once, in one worker, although its result is also filtered.
    travelling = keyed.select("id", "key", packed.asNondeterministic()("data", F.xxhash64("key")).alias("data")).where("data is not null")
    whole = keyed.where(~may_repeat(F.xxhash64("key"))).select("id", F.octet_length("data").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                       F.lit(0).cast("long").alias("n_spans"), F.col("data").alias("kept"))
    return travelling.join(ranges, "key", "left").select("id", cut("data", "ranges").alias("c")).select("id", "c.*").unionByName(whole)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once its long repeated passages are removed, as a hash."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return without_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
