"""Current state from repeated exports.

A lease is exported when created and again when it ends; a lead is exported
again when its status changes. These operators keep the latest export of each
and merge monthly batches into a table keyed by id. Every merge is a
commutative, idempotent aggregation (the maximum file name wins, the earliest
known value wins), so batches may arrive in any order and replay changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LEASE_COLUMNS = [
    "lease_id", "resident_id", "unit_id", "community_id", "move_in_date", "move_out_date",
    "move_out_reason", "monthly_rate", "source_file",
]

LEAD_KEY = ["lead_id", "community_id", "created_date"]

RESIDENT_ATTRIBUTES = ["community_id", "first_name", "last_name", "dob", "gender"]


def latest_leases(silver_leases: DataFrame) -> DataFrame:
    """One row per lease: its row from the export file whose name sorts last.

    A hash aggregation keyed by ``lease_id`` with map-side combine: no sort and
    no window over the whole table. Rows of a lease within one file are equal,
    so the struct maximum (file name first) selects a unique row.
    """
    rest = [c for c in LEASE_COLUMNS if c not in ("lease_id", "source_file")]
    best = F.max(F.struct(F.col("source_file"), *[F.col(c) for c in rest])).alias("_best")
    return silver_leases.groupBy("lease_id").agg(best).select(
        "lease_id", *[F.col("_best")[c].alias(c) for c in rest], F.col("_best")["source_file"].alias("source_file")
    )


def merge_latest_leases(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges one batch of cleaned lease exports into the current table."""
    rows = batch.select(*LEASE_COLUMNS)
    if current is not None:
        rows = current.select(*LEASE_COLUMNS).unionByName(rows)
    return latest_leases(rows)


def latest_leads(silver_leads: DataFrame) -> DataFrame:
    """Current rows of every lead, a lead being ``(lead_id, community_id, created_date)``
    with NULL equal to NULL.

    Keeps the distinct rows from the lead's last export file; different leads
    sharing an id are never merged. The last file per lead is found with a keyed
    aggregation and joined back null-safely on the lead key.
    """
    rows = silver_leads.distinct()
    last = rows.groupBy(*LEAD_KEY).agg(F.max("source_file").alias("_last"))
    cond = [rows[k].eqNullSafe(last[k]) for k in LEAD_KEY] + [rows["source_file"] == last["_last"]]
    return rows.join(last, cond, "left_semi")


def merge_latest_leads(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch
    if current is not None:
        rows = current.select(*batch.columns).unionByName(batch)
    return latest_leads(rows)


def resident_merge_state(silver_residents: DataFrame) -> DataFrame:
    """Per resident, each attribute as ``(source_file, value)`` of its earliest known
    value, plus the earliest admission and latest discharge. Merging two states is
    the same aggregation again, so the state is order-free and replay-safe."""
    return silver_residents.groupBy("resident_id").agg(
        *[F.min(F.when(F.col(a).isNotNull(), F.struct(F.col("source_file"), F.col(a).alias("v")))).alias(a)
          for a in RESIDENT_ATTRIBUTES],
        F.min("admit_date").alias("admit_date"),
        F.max("discharge_date").alias("discharge_date"),
    )


def merge_resident_state(current: DataFrame | None, batch_state: DataFrame) -> DataFrame:
    rows = batch_state if current is None else current.unionByName(batch_state)
    return rows.groupBy("resident_id").agg(
        *[F.min(a).alias(a) for a in RESIDENT_ATTRIBUTES],
        F.min("admit_date").alias("admit_date"),
        F.max("discharge_date").alias("discharge_date"),
    )


def resident_dimension_from_state(state: DataFrame) -> DataFrame:
    """The resident dimension as reports see it."""
    return state.select(
        "resident_id", *[F.col(a)["v"].alias(a) for a in RESIDENT_ATTRIBUTES], "admit_date", "discharge_date"
    )


UNIT_ATTRIBUTES = ["community_id", "unit_type"]


def unit_merge_state(silver_units: DataFrame) -> DataFrame:
    """Per unit, ``(source_file, value)`` of its earliest known community and type."""
    return silver_units.groupBy("unit_id").agg(
        *[F.min(F.when(F.col(a).isNotNull(), F.struct(F.col("source_file"), F.col(a).alias("v")))).alias(a)
          for a in UNIT_ATTRIBUTES]
    )


def merge_unit_state(current: DataFrame | None, batch_state: DataFrame) -> DataFrame:
    rows = batch_state if current is None else current.unionByName(batch_state)
    return rows.groupBy("unit_id").agg(*[F.min(a).alias(a) for a in UNIT_ATTRIBUTES])


def unit_dimension_from_state(state: DataFrame) -> DataFrame:
    return state.select("unit_id", *[F.col(a)["v"].alias(a) for a in UNIT_ATTRIBUTES])


HISTORY_ATTRIBUTES = ["community_id", "care_level"]


def merge_resident_months(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Where each resident lived and at which care level, by month; the smallest known value of each.

    ``batch`` holds rows of ``fact_resident_month`` or months merged before.
    """
    rows = batch.select("resident_id", "snapshot_date", *HISTORY_ATTRIBUTES)
    rows = rows if current is None else current.unionByName(rows)
    return rows.groupBy("resident_id", "snapshot_date").agg(*[F.min(a).alias(a) for a in HISTORY_ATTRIBUTES])


def resident_history(months: DataFrame) -> DataFrame:
    """The resident dimension with history: a row for each unbroken run of months in one state.

    ``months`` comes from ``merge_resident_months``. A value that a month lacks is taken from
    the resident's nearest earlier month that has it. A month without the resident ends a run.
    ``is_current`` tells whether the run reaches the latest month of all residents.
    """
    by_month = Window.partitionBy("resident_id").orderBy("snapshot_date")
    known = months.select("resident_id", "snapshot_date", *[F.last(a, ignorenulls=True).over(by_month).alias(a) for a in HISTORY_ATTRIBUTES])
    goes_on = F.lag("snapshot_date").over(by_month) == F.add_months("snapshot_date", -1)
    for a in HISTORY_ATTRIBUTES:
        goes_on = goes_on & F.lag(a).over(by_month).eqNullSafe(F.col(a))
    begins = known.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
    runs = begins.withColumn("_run", F.sum("_begins").over(by_month)).groupBy("resident_id", "_run", *HISTORY_ATTRIBUTES)
    spans = runs.agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("_last"))
    latest = months.agg(F.max("snapshot_date").alias("_latest"))  # one row
    return spans.join(F.broadcast(latest)).select(
        "resident_id", "valid_from", F.last_day("_last").alias("valid_to"), *HISTORY_ATTRIBUTES,
        (F.col("_last") == F.col("_latest")).alias("is_current"),
    )
