"""Lines that many documents share, by levelled sorted runs of line hashes.

Every batch of documents adds one run: a table of its lines' hashes, sorted,
with the number of documents that hold each line and the last of them.  When a
level has several runs they are merged into one of the next level, so a corpus
that grows by batches rewrites a hash only a logarithmic number of times.
Batches are merge-joined with the runs to tell which of their lines others
hold; the lines to leave out travel, as they are far fewer than those that stay.

Only built-in functions are used.  Texts meet their lines' places once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.llm.inputs import table
from blockwatch.session import materialize

#: Shorter lines, in characters without the white space around them, always stay.
MIN_CHARS = 40
#: A line goes if at least so many documents hold it.
MIN_DOCUMENTS = 5
#: Batches into which a whole table is dealt, and runs of a level that are merged into one.
BATCHES = 4
MERGED_RUNS = 3

_WHITE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """For each line a hash of what counts when lines are compared, or null if it is too short.

    White space at both ends and the case of A-Z don't count.
    """
    def key(line: Column) -> Column:
        ascii_only = F.octet_length(line) == F.length(line)  # lower() is faster, but lowers other letters too
        lowered = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
        return F.when(F.length(line) >= min_chars, F.unhex(F.md5(lowered)))

    return F.transform(F.transform(split_lines(text), lambda line: F.trim(line, F.lit(_WHITE))), key)


def _row_keys(docs: DataFrame) -> list[Column]:
    """Two hashes that tell rows apart; rows that agree in them are equal and lose the same lines."""
    return [F.xxhash64("id", "text").alias("row_a"), F.xxhash64("text", "id").alias("row_b")]


def hashed_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``row_a``, ``row_b``, ``id`` and ``keys`` of the rows of ``docs`` (id, text) that have a line long enough to count."""
    return docs.select(*_row_keys(docs), "id", line_keys(F.col("text"), min_chars).alias("keys")).where(
        F.exists("keys", lambda key: key.isNotNull()))


class LineRuns:
    """What is known of the lines of earlier batches: ``key``, ``n`` documents and the ``last`` id that holds it."""

    def __init__(self, known: DataFrame | None = None, merged_runs: int = MERGED_RUNS):
        """``known`` is what ``merged`` returned for earlier batches, read from where it was kept."""
        self.levels: list[list[DataFrame]] = [[], [known]] if known is not None else [[]]
        self.merged_runs = merged_runs

    def add(self, lines: DataFrame) -> None:
        """Adds the run of a batch of ``hashed_lines`` and merges levels that are full."""
        distinct = F.array_distinct(F.transform(F.filter("keys", lambda key: key.isNotNull()), F.hex))
        held = lines.select("id", F.explode(distinct).alias("key")).groupBy("key").agg(
            F.count("*").alias("n"), F.max("id").alias("last"))
        self.levels[0].append(_stored_run(held.withColumn("key", F.unhex("key"))))
        level = 0
        while len(self.levels[level]) >= self.merged_runs:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(_stored_run(_merged(self.levels[level])))
            self.levels[level] = []
            level += 1

    def merged(self) -> DataFrame | None:
        """All runs as one table, or None if there are none."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs) if runs else None


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def _stored_run(run: DataFrame) -> DataFrame:
    return materialize(run.sortWithinPartitions("key"))


def without_lines(docs: DataFrame, lines: DataFrame, known: DataFrame) -> DataFrame:
    """``id``, ``n_lines``, ``n_dropped`` and ``kept`` for each row of ``docs``, without the lines in ``known``.

    ``known`` has (key, last); the document ``last`` keeps its line.
    """
    held = lines.select("row_a", "row_b", "id", F.posexplode("keys").alias("place", "key")).where("key is not null")
    drop = held.join(known, (held["key"] == known["key"]) & ~held["id"].eqNullSafe(known["last"]), "left_semi")
    places = drop.groupBy("row_a", "row_b").agg(F.collect_set("place").alias("places"))

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
        return F.array_join(F.transform(stay, lambda i: lines[i]), "\n")

    # The lines are the one element of an array, so that they are split once and not for each of them.
    kept = F.transform(F.array(split_lines(F.col("text"))), rest)[0]
    return docs.select(*_row_keys(docs), "id", "text").join(places, ["row_a", "row_b"], "left").select(
        "id", F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"))


def without_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                           batches: int = BATCHES) -> DataFrame:
    """Leaves out lines that at least ``min_documents`` rows of ``docs`` (id, text) hold, but for the largest id.

    Returns ``id``, ``n_lines``, ``n_dropped`` and ``kept``.  Rows that share
    the largest id all keep the line; a null id is smaller than any other.  A
    null text is empty, and an empty text is one empty line.  An empty table
    gives an empty result.
    """
    docs = docs.select("id", "text")
    lines = materialize(hashed_lines(docs, min_chars).withColumn("batch", F.pmod("row_a", F.lit(batches)).cast("int")), "batch")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    common = materialize(runs.merged().where(F.col("n") >= min_documents).select("key", "last"))
    return without_lines(docs, lines, common)


def without_known_lines(docs: DataFrame, runs: LineRuns, min_chars: int = MIN_CHARS) -> DataFrame:
    """Leaves out the lines of a new batch that an earlier one holds, then adds the batch to ``runs``.

    Returns what ``without_repeated_lines`` does.  Lines that only the batch itself repeats stay.
    """
    docs = docs.select("id", "text")
    lines = materialize(hashed_lines(docs, min_chars))
    known = runs.merged()
    known = known.select("key", F.lit(None).alias("last")) if known is not None else lines.limit(0).select(
        F.lit(b"").alias("key"), F.lit(None).alias("last"))
    out = without_lines(docs, lines.withColumn("id", F.lit(0)), known)
    runs.add(lines)
    return out


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that many documents share are dropped, as a hash."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return without_repeated_lines(docs).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
