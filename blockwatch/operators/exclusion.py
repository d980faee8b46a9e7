"""Two-layer domestic-violence exclusion.

Layer one matches the standardized record number against the district's
exclusion list; layer two matches type labels against fixed patterns and a
vocabulary drawn from the type tables.  A row caught by layer one is never
counted under layer two.  Excluded rows are split off before any scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch.functions.rules import DV_KEYWORD_REGEX, dv_label
from blockwatch.functions.text import clean_lower, standard_case_number, strip_ws

CASE_MATCH = "dv_case_match"
TYPE_FALLBACK = "type_fallback"
KEPT = "kept"
REPORT_TYPE_COLUMNS = ("incident_type_1", "incident_type_2", "incident_type_3")


def _col_ci(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def dv_vocabulary(type_map: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct lowercase labels that mark a record as domestic violence.

    ``raw``/``canonical`` cells matching a keyword, plus ``incident``/``incident_norm``
    cells containing "domestic".  Cells are tested one by one.
    """
    parts = []
    for name in ("raw", "canonical"):
        c = _col_ci(type_map, name)
        if c:
            v = clean_lower(F.col(c))
            parts.append(type_map.select(v.alias("label")).where(F.col("label").rlike(DV_KEYWORD_REGEX)))
    for name in ("incident", "incident_norm"):
        c = _col_ci(categories, name)
        if c:
            parts.append(
                categories.where(F.lower(F.col(c)).contains("domestic")).select(clean_lower(F.col(c)).alias("label"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("label").isNotNull()).distinct()


def flag_by_type(df: DataFrame, vocabulary: DataFrame, columns, flag: str = "_dv_type") -> DataFrame:
    """Adds boolean ``flag``: any present type column matches a pattern or equals a vocabulary label."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.withColumn(flag, F.lit(False))
    vocab = vocabulary.select(F.col("label"), F.lit(True).alias("_hit"))
    out = df
    hits = []
    for i, c in enumerate(present):
        lab, hit = f"_lab{i}", f"_hit{i}"
        out = out.withColumn(lab, clean_lower(F.col(c)))
        v = vocab.select(F.col("label").alias(lab), F.col("_hit").alias(hit))
        out = out.join(v, on=lab, how="left")
        hits.append(F.coalesce(F.col(hit), F.lit(False)) & (F.col(lab) != F.lit("")) | dv_label(F.col(c)))
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    drop = [f"_lab{i}" for i in range(len(present))] + [f"_hit{i}" for i in range(len(present))]
    return out.withColumn(flag, F.coalesce(cond, F.lit(False))).drop(*drop)


def blocklist_entries(blocklist: DataFrame) -> DataFrame:
    """Distinct non-empty (district, entry): trimmed, uppercased case numbers."""
    e = F.upper(strip_ws(F.col("case_number")))
    return blocklist.select("district", e.alias("_entry")).where(F.col("_entry") != F.lit("")).distinct()


def classify_exclusion(df: DataFrame, blocklist: DataFrame, vocabulary: DataFrame, id_col: str,
                       type_columns) -> DataFrame:
    """Adds ``standard_case_number`` and ``exclusion_reason`` (dv_case_match, type_fallback or kept)."""
    entries = blocklist_entries(blocklist).withColumn("_listed", F.lit(True))
    std = standard_case_number(F.col(id_col))
    out = df.withColumn("standard_case_number", std)
    out = out.join(
        entries,
        (out["district"] == entries["district"]) & (out["standard_case_number"] == entries["_entry"]),
        "left",
    ).drop(entries["district"]).drop("_entry")
    out = flag_by_type(out, vocabulary, type_columns)
    listed = F.coalesce(F.col("_listed"), F.lit(False)) & (F.col("standard_case_number") != F.lit(""))
    reason = F.when(listed, F.lit(CASE_MATCH)).when(F.col("_dv_type"), F.lit(TYPE_FALLBACK)).otherwise(F.lit(KEPT))
    return out.withColumn("exclusion_reason", reason).drop("_listed", "_dv_type")


def kept(df: DataFrame) -> DataFrame:
    return df.where(F.col("exclusion_reason") == F.lit(KEPT))


def excluded(df: DataFrame) -> DataFrame:
    return df.where(F.col("exclusion_reason") != F.lit(KEPT))


def reason_counts(df: DataFrame) -> dict[str, Column]:
    """Aggregate expressions counting each exclusion reason."""
    r = F.col("exclusion_reason")
    return {
        "excluded_dv_case_match": F.count_if(r == F.lit(CASE_MATCH)),
        "excluded_type_fallback": F.count_if(r == F.lit(TYPE_FALLBACK)),
        "scoring_ready_rows": F.count_if(r == F.lit(KEPT)),
    }
