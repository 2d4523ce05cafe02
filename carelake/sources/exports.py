"""Monthly exports as raw text with lineage (the bronze form).

An export row is one CSV line of one monthly file, every field text, with the
file's name in ``source_file`` (``{source}_{YYYY}_{MM}.csv``). Exports arrive
either as tables that already carry ``source_file`` (``read_export_table``) or as
CSV files (``carelake.sources.csv_exports``); both end in ``to_bronze``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import null_missing

# The operator's export sources, in load order.
EXPORT_SOURCES = [
    "resident_census",
    "unit_inventory",
    "incident_reports",
    "care_level_changes",
    "lease_register",
    "payroll_shifts",
    "online_reviews",
    "crm_leads",
]

# Columns that later layers need of each source. A file may lack one, for instance while no lease has ended.
NEEDED_COLUMNS = {
    "resident_census": ["resident_id", "community_id", "first_name", "last_name", "dob", "gender", "admit_date", "discharge_date", "care_level", "acuity_score"],
    "unit_inventory": ["unit_id", "community_id", "unit_type", "monthly_rent", "snapshot_date"],
    "incident_reports": ["incident_id", "resident_id", "community_id", "incident_date", "incident_type", "severity", "reported_by"],
    "care_level_changes": ["resident_id", "change_date", "previous_level", "new_level", "reason"],
    "lease_register": ["lease_id", "resident_id", "unit_id", "community_id", "move_in_date", "move_out_date", "move_out_reason", "monthly_rate"],
    "payroll_shifts": ["shift_id", "community_id", "employee_id", "role", "shift_date", "hours_worked", "hourly_rate"],
    "online_reviews": ["review_id", "community_id", "review_date", "rating", "review_text", "response_text", "responded_at"],
    "crm_leads": ["lead_id", "community_id", "lead_source", "created_date", "tour_date", "deposit_date", "move_in_date", "status", "lost_reason"],
}

# User-to-scope mappings used for row security.
ACCESS_TABLES = ["region_access", "community_access"]

LINEAGE_COLUMNS = ["source_file", "ingestion_timestamp"]


def source_name(source_file: Column | str) -> Column:
    """Source of an export file: its name without extension and trailing ``_YYYY_MM``.

    A name without the month suffix is a source of its own.
    """
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    stem = F.regexp_replace(c, r"\.[^./]*$", "")
    return F.regexp_replace(stem, r"_\d{4}_\d{2}$", "")


def source_of(file_name: str) -> str:
    """``source_name`` of one file name."""
    return re.sub(r"_\d{4}_\d{2}$", "", re.sub(r"\.[^./]*$", "", file_name))


def read_export_table(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The raw export rows of one source stored as ``{folder}/{source}.parquet``."""
    return spark.read.parquet(f"{folder}/{source}.parquet")


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def to_bronze(raw: DataFrame, run_ts: str | None = None) -> DataFrame:
    """All fields as text with missing tokens NULL, plus lineage.

    ``run_ts`` is the run's ISO-8601 text stamp; it is added as
    ``ingestion_timestamp`` when given (the stored bronze tables carry it).
    """
    cols = data_columns(raw)
    out = raw.select(*[null_missing(F.col(c).cast("string")).alias(c) for c in cols], "source_file")
    if run_ts is not None:
        out = out.withColumn("ingestion_timestamp", F.lit(run_ts))
    return out
