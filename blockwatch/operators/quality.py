"""Pre-flight data-quality findings for raw exports and the exclusion list.

Each feed is profiled by one global aggregate of conditional counts; the
findings are unpacked from that single row with ``inline``, so the whole report
is a lazy plan of a few scans.  A check is left out when its column is absent.
Findings carry ``check, severity, n, pct, detail``; ``pct`` is 100·n/rows of the
feed, or null when ``n`` is not a share of feed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockwatch import config
from blockwatch.functions.dates import parse_timestamp
from blockwatch.functions.text import clean_lower, is_blank, parse_double, standard_case_number

ERROR, WARNING, INFO = "ERROR", "WARNING", "INFO"
FINDING_SCHEMA = "check string, severity string, n bigint, pct double, detail string"


def _finding(check: str, severity: Column | str, n: Column, detail: Column, emit: Column | bool = True,
             share: bool = True) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    pct = F.round(F.lit(100.0) * n / F.col("_rows"), 2) if share else F.lit(None).cast("double")
    return F.struct(
        F.lit(check).alias("check"), sev.alias("severity"), n.cast("long").alias("n"), pct.alias("pct"),
        detail.alias("detail"), (F.lit(emit) if isinstance(emit, bool) else emit).alias("_emit"),
    )


def _unpack(agg_row: DataFrame, findings: list[Column], empty_check: str) -> DataFrame:
    empty = _finding(empty_check, ERROR, F.lit(0), F.lit("no rows loaded"), F.col("_rows") == 0, share=False)
    guarded = [F.struct(*[f[k].alias(k) for k in ("check", "severity", "n", "pct", "detail")],
                        ((F.col("_rows") > 0) & f["_emit"]).alias("_emit")) for f in findings]
    return (agg_row.select(F.inline(F.array(empty, *guarded))).where("_emit").drop("_emit"))


def _missing_share_finding(check: str, n: Column, warn_above_pct: float, what: str) -> Column:
    pct = F.lit(100.0) * n / F.col("_rows")
    sev = F.when(pct > warn_above_pct, F.lit(WARNING)).otherwise(F.lit(INFO))
    return _finding(check, sev, n, F.format_string(f"%d rows (%.1f%%) {what}", n, pct))


def call_findings(calls: DataFrame, box: config.BoundingBox = config.BoundingBox()) -> DataFrame:
    cols = set(calls.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    findings = [_finding("CAD_ROW_COUNT", INFO, F.col("_rows"), F.format_string("%d rows", F.col("_rows")))]
    if "full_address_2" in cols:
        aggs.append(F.count_if(is_blank(F.col("full_address_2"))).alias("_addr_missing"))
        a = F.col("full_address_2")
        aggs.append(F.count_if(a.startswith("&") | a.startswith(",")).alias("_lead_punct"))
        findings.append(_missing_share_finding("CAD_MISSING_LOCATION", F.col("_addr_missing"), 10, "missing address"))
        findings.append(_finding("CAD_ADDRESS_LEADING_PUNCT", WARNING, F.col("_lead_punct"),
                                 F.format_string("%d rows start with & or ,", F.col("_lead_punct")),
                                 F.col("_lead_punct") > 0))
    for coord, lo, hi in (("latitude", box.lat_min, box.lat_max), ("longitude", box.lon_min, box.lon_max)):
        if coord in cols:
            v = parse_double(F.col(coord))
            aggs.append(F.count_if(v.isNull()).alias(f"_{coord}_null"))
            aggs.append(F.count_if((v < lo) | (v > hi)).alias(f"_{coord}_out"))
            n = F.col(f"_{coord}_null") + F.col(f"_{coord}_out")
            findings.append(_finding(f"CAD_{coord.upper()}_QUALITY", WARNING, n,
                                     F.format_string("%d null or unparseable, %d outside the city box",
                                                     F.col(f"_{coord}_null"), F.col(f"_{coord}_out")), n > 0))
    if "how_reported" in cols:
        hr = F.col("how_reported")
        unmapped = hr.isNotNull() & ~clean_lower(hr).isin(*config.ORIGIN_DOMAIN)
        aggs.append(F.count_if(unmapped).alias("_unmapped"))
        aggs.append(F.count_if(F.lower(hr) == "radio").alias("_radio"))
        aggs.append(F.count_if(F.lower(hr) == "self-initiated").alias("_self"))
        findings.append(_finding("CAD_HOW_REPORTED_UNMAPPED", WARNING, F.col("_unmapped"),
                                 F.format_string("%d distinct unmapped values: %s", F.col("_n_unmapped_values"),
                                                 F.array_join(F.col("_unmapped_sample"), ", ")),
                                 F.col("_unmapped") > 0))
        findings.append(_finding("CAD_HOW_REPORTED_DISTRIBUTION", INFO, F.col("_radio") + F.col("_self"),
                                 F.format_string("Radio=%d, Self-Initiated=%d", F.col("_radio"), F.col("_self"))))
    if "disposition" in cols:
        d = clean_lower(F.col("disposition"))
        for name, values in (("UNFOUNDED", ["unfounded"]), ("CANCELED", ["canceled"]),
                             ("CHECKED OK", ["checked ok"]), ("GOA", ["goa", "g.o.a."])):
            alias = "_disp_" + name.replace(" ", "_")
            aggs.append(F.count_if(d.isin(*values)).alias(alias))
            pct = F.lit(100.0) * F.col(alias) / F.col("_rows")
            findings.append(_finding(f"CAD_DISPOSITION_{name}", INFO, F.col(alias),
                                     F.format_string("%d (%.1f%%)", F.col(alias), pct), F.col(alias) > 0))
    if "time_response" in cols:
        aggs.append(F.count_if(parse_double(F.col("time_response")) == 0).alias("_zero_resp"))
        findings.append(_finding("CAD_ZERO_RESPONSE_TIME", WARNING, F.col("_zero_resp"),
                                 F.format_string("%d rows with time_response = 0", F.col("_zero_resp")),
                                 F.col("_zero_resp") > 0))
    if "report_number_new" in cols:
        dups = (calls.groupBy("district", "report_number_new").agg(F.count(F.lit(1)).alias("c"))
                .where("c > 1").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("_dups")))
        findings.append(_finding("CAD_DUPLICATE_REPORT_NUMBER", WARNING, F.col("_dups"),
                                 F.format_string("%d rows share a report number", F.col("_dups")), F.col("_dups") > 0))
    row = calls.agg(*aggs)
    if "report_number_new" in cols:
        row = row.crossJoin(F.broadcast(dups))
    if "how_reported" in cols:
        vals = calls.select(clean_lower(F.col("how_reported")).alias("v")).where(
            F.col("v").isNotNull() & ~F.col("v").isin(*config.ORIGIN_DOMAIN)).distinct()
        sample = vals.orderBy("v").limit(10).agg(F.sort_array(F.collect_list("v")).alias("_unmapped_sample"))
        row = row.crossJoin(F.broadcast(vals.agg(F.count(F.lit(1)).alias("_n_unmapped_values")))).crossJoin(
            F.broadcast(sample))
    return _unpack(row, findings, "CAD_EMPTY")


def report_findings(reports: DataFrame) -> DataFrame:
    cols = set(reports.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    findings = [_finding("RMS_ROW_COUNT", INFO, F.col("_rows"), F.format_string("%d rows", F.col("_rows")))]
    if "case_number" in cols:
        aggs.append(F.count_if(standard_case_number(F.col("case_number")) == "").alias("_bad_cn"))
        findings.append(_finding("RMS_INVALID_CASE_NUMBER", WARNING, F.col("_bad_cn"),
                                 F.format_string("%d rows with an invalid or missing case number", F.col("_bad_cn")),
                                 F.col("_bad_cn") > 0))
    if "incident_type_1" in cols:
        aggs.append(F.count_if(is_blank(F.col("incident_type_1"))).alias("_no_type"))
        findings.append(_finding("RMS_NULL_INCIDENT_TYPE_1", WARNING, F.col("_no_type"),
                                 F.format_string("%d rows with null or blank incident_type_1", F.col("_no_type")),
                                 F.col("_no_type") > 0))
    if "nibrs_classification" in cols:
        aggs.append(F.count_if(is_blank(F.col("nibrs_classification"))).alias("_no_nibrs"))
        findings.append(_missing_share_finding("RMS_NIBRS_COVERAGE", F.col("_no_nibrs"), 20,
                                               "missing offense classification"))
    if "full_address" in cols:
        aggs.append(F.count_if(is_blank(F.col("full_address"))).alias("_no_addr"))
        findings.append(_missing_share_finding("RMS_MISSING_ADDRESS", F.col("_no_addr"), 10, "missing address"))
    if "incident_date" in cols:
        ts = parse_timestamp(F.col("incident_date"))
        aggs += [F.count_if(ts.isNull()).alias("_bad_date"), F.count(ts).alias("_good_date"),
                 F.min(ts).alias("_first"), F.max(ts).alias("_last")]
        findings.append(_finding("RMS_NULL_INCIDENT_DATE", WARNING, F.col("_bad_date"),
                                 F.format_string("%d rows with a null or unparseable incident_date", F.col("_bad_date")),
                                 F.col("_bad_date") > 0))
        findings.append(_finding("RMS_DATE_RANGE", INFO, F.col("_good_date"),
                                 F.concat_ws(" to ", F.to_date("_first").cast("string"), F.to_date("_last").cast("string")),
                                 F.col("_good_date") > 0))
    if "total_value_stolen" in cols:
        aggs.append(F.count_if(~is_blank(F.col("total_value_stolen"))).alias("_value"))
        findings.append(_finding("RMS_VALUE_STOLEN_COVERAGE", INFO, F.col("_value"),
                                 F.format_string("%d rows with total_value_stolen populated", F.col("_value"))))
    return _unpack(reports.agg(*aggs), findings, "RMS_EMPTY")


def blocklist_findings(blocklist: DataFrame, report_start: dt.date) -> DataFrame:
    """Coverage of the exclusion list against the start of the report window."""
    row = blocklist.agg(F.count(F.lit(1)).alias("_n"), F.max("source_date_end").alias("_end"))
    start = F.lit(report_start)
    check = (F.when(F.col("_n") == 0, F.lit("DV_BLOCKLIST_MISSING"))
             .when(F.col("_end").isNull() | (F.col("_end") < start), F.lit("DV_ROSTER_LAG"))
             .otherwise(F.lit("DV_BLOCKLIST_CURRENT")))
    sev = F.when(check == "DV_BLOCKLIST_CURRENT", F.lit(INFO)).otherwise(F.lit(ERROR))
    detail = F.format_string("%d case numbers, coverage through %s; report window starts %s", F.col("_n"),
                             F.coalesce(F.col("_end").cast("string"), F.lit("unknown")), F.lit(str(report_start)))
    return row.select(check.alias("check"), sev.alias("severity"), F.col("_n").cast("long").alias("n"),
                      F.lit(None).cast("double").alias("pct"), detail.alias("detail"))


def with_verdict(findings: DataFrame) -> DataFrame:
    """Appends a VERDICT row: ERROR (halt) on any error, WARNING (caution) on any warning, else INFO (clear)."""
    v = findings.agg(F.count_if(F.col("severity") == ERROR).alias("e"), F.count_if(F.col("severity") == WARNING).alias("w"))
    verdict = v.select(
        F.lit("VERDICT").alias("check"),
        F.when(F.col("e") > 0, F.lit(ERROR)).when(F.col("w") > 0, F.lit(WARNING)).otherwise(F.lit(INFO)).alias("severity"),
        F.when(F.col("e") > 0, F.col("e")).when(F.col("w") > 0, F.col("w")).otherwise(F.lit(0)).cast("long").alias("n"),
        F.lit(None).cast("double").alias("pct"),
        F.when(F.col("e") > 0, F.lit("halt")).when(F.col("w") > 0, F.lit("caution")).otherwise(F.lit("clear")).alias("detail"),
    )
    return findings.unionByName(verdict)


def preflight(calls: DataFrame, reports: DataFrame, blocklist: DataFrame, report_start: dt.date) -> DataFrame:
    """All findings on raw (undeduplicated) exports plus the verdict."""
    return with_verdict(call_findings(calls).unionByName(report_findings(reports)).unionByName(
        blocklist_findings(blocklist, report_start)))
