"""Reading the input tables.

A data folder holds one Parquet dataset per table (``cad_calls.parquet``,
``rms_reports.parquet``, ...).  Readers check required columns while the plan
is built, so a malformed export fails before any work starts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwatch.functions.text import to_snake_case
from blockwatch.config import COLUMN_ALIASES

CALL_REQUIRED = ("report_number_new", "district", "incident", "time_of_call", "full_address_2")
REPORT_REQUIRED = ("case_number", "district", "incident_date", "full_address", "nibrs_classification")


class MissingColumnError(ValueError):
    """An input lacks a column the job needs."""


def require(df: DataFrame, columns, what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{what} is missing required column(s): {', '.join(missing)}")
    return df


def normalize_columns(df: DataFrame, aliases: dict[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Renames headers to snake_case through the alias table.

    When two headers map to one name, the columns are coalesced left to right.
    """
    targets: dict[str, list[str]] = {}
    for c in df.columns:
        low = c.strip().lower()
        name = aliases.get(low, to_snake_case(c))
        targets.setdefault(name, []).append(c)
    cols = []
    for name, sources in targets.items():
        expr = F.col(f"`{sources[0]}`") if len(sources) == 1 else F.coalesce(*[F.col(f"`{s}`") for s in sources])
        cols.append(expr.alias(name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Inputs:
    """The project tables of one data folder, read lazily.

    Calls, reports and an exclusion list that were read elsewhere, such as from
    export files, take the place of the folder's own.  ``first_calls`` and
    ``first_reports`` hold the deduplicated records of a job that needs them
    more than once (see ``operators.events.with_first_records``).
    """

    spark: SparkSession
    data_dir: str
    exported_calls: DataFrame | None = None
    exported_reports: DataFrame | None = None
    exported_blocklist: DataFrame | None = None
    first_calls: DataFrame | None = None
    first_reports: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def calls(self) -> DataFrame:
        raw = self.table("cad_calls") if self.exported_calls is None else self.exported_calls
        return require(normalize_columns(raw), CALL_REQUIRED, "cad_calls")

    @property
    def reports(self) -> DataFrame:
        raw = self.table("rms_reports") if self.exported_reports is None else self.exported_reports
        return require(normalize_columns(raw), REPORT_REQUIRED, "rms_reports")

    @property
    def blocklist(self) -> DataFrame:
        listed = self.table("dv_blocklist") if self.exported_blocklist is None else self.exported_blocklist
        return require(listed, ("case_number", "district"), "dv_blocklist")

    @property
    def type_map(self) -> DataFrame:
        return self.table("incident_type_map")

    @property
    def call_categories(self) -> DataFrame:
        return self.table("call_type_categories")

    @property
    def call_values(self) -> DataFrame:
        return self.table("call_value_map")

    @property
    def calendar(self) -> DataFrame:
        return require(self.table("cycle_calendar"), ("cycle_id", "start_date", "end_date"), "cycle_calendar")

    @property
    def zones(self) -> DataFrame:
        return self.table("patrol_zones")

    @property
    def segments(self) -> DataFrame:
        return self.table("street_segments")

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    @property
    def validations(self) -> DataFrame:
        return self.table("roster_validations")
