"""Month-by-month merges of cleaned exports into keyed current-state tables.

Each month's cleaned rows are merged into the stored table that the previous
month left. Only the parts of it that change are written again, and readers see
them in one step, so a failed merge leaves the table as it was. The merge
functions are idempotent: replaying a month writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.calendar import export_month
from carelake.operators import latest
from carelake.operators.star import fact_resident_month
from carelake.plans.folder import ExportFolder
from carelake.plans.rebuild import job_root
from carelake.sources.keyed import KeyedTable, Merge
from carelake.sources.warehouse import Warehouse


NO_MONTH = "none"


def monthly_batches(raw: DataFrame, cleaned: DataFrame) -> list[tuple[str, DataFrame]]:
    """The cleaned rows split by export month, in order; files whose name has no month come first.

    File names are listed from the raw rows, one column wide, and each batch filters on
    exact names, which the scan can use to skip data.
    """
    files = raw.select("source_file").distinct().select("source_file", export_month("source_file").alias("month")).collect()
    months: dict[str, list[str | None]] = {}
    for name, month in files:
        months.setdefault(month or NO_MONTH, []).append(name)
    order = sorted(months, key=lambda month: (month != NO_MONTH, month))

    def named(names: list[str | None]) -> DataFrame:
        chosen = F.col("source_file").isin([n for n in names if n is not None])
        return cleaned.filter(chosen | F.col("source_file").isNull() if None in names else chosen)

    return [(month, named(months[month])) for month in order]


def _batches(spark: SparkSession, folder: str, source: str) -> list[tuple[str, DataFrame]]:
    exports = ExportFolder(spark, folder)
    return monthly_batches(exports.raw(source), exports.silver(source))


def merge_in_order(spark: SparkSession, batches: list[tuple[str, DataFrame]], merge: Merge, key: str, state_dir: str) -> DataFrame:
    """Merges the batches one after another into the table stored in ``state_dir``, and returns it."""
    table = KeyedTable(Warehouse(spark, state_dir), "merge", "current", key, merge)
    for label, batch in batches:
        changed = table.merged(batch, f"{label}-{uuid.uuid4().hex}")
        if changed:
            table.warehouse.publish(table.replace(changed))
    if not table.parts():
        raise ValueError("no export months to merge")
    return table.warehouse.read("merge", "current")


def upsert_leases_latest(spark: SparkSession, folder: str) -> DataFrame:
    return merge_in_order(spark, _batches(spark, folder, "lease_register"), latest.merge_latest_leases, "lease_id", job_root(spark, "leases"))


def upsert_leads_latest(spark: SparkSession, folder: str) -> DataFrame:
    return merge_in_order(spark, _batches(spark, folder, "crm_leads"), latest.merge_latest_leads, "lead_id", job_root(spark, "leads"))


def upsert_dim_resident(spark: SparkSession, folder: str) -> DataFrame:
    batches = [(m, latest.resident_merge_state(b)) for m, b in _batches(spark, folder, "resident_census")]
    state = merge_in_order(spark, batches, latest.merge_resident_state, "resident_id", job_root(spark, "residents"))
    return latest.resident_dimension_from_state(state)


def dim_resident_history(spark: SparkSession, folder: str) -> DataFrame:
    batches = [(m, fact_resident_month(b)) for m, b in _batches(spark, folder, "resident_census")]
    months = merge_in_order(spark, batches, latest.merge_resident_months, "resident_id", job_root(spark, "history"))
    return latest.resident_history(months)
