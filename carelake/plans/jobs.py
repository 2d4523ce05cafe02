"""Entry points taking ``(spark, folder)`` for the jobs that write layers.

Each runs the job on the export tables in ``folder`` into a fresh output folder
below the session's shared checkpoint folder and returns what the job reports,
read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import attributes, checks
from carelake.operators.cleanse import community_quarantine_records
from carelake.operators.star import COMMUNITY_SOURCES, STAR_TABLES, Star
from carelake.plans import queries
from carelake.plans import rebuild as rb
from carelake.plans.folder import ExportFolder, WarehouseFolder, open_folder
from carelake.sources import schema_versions as sv
from carelake.sources import storage
from carelake.sources.exports import EXPORT_SOURCES, read_export_table, source_of, to_bronze


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {s: read_export_table(spark, folder, s) for s in EXPORT_SOURCES}


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the bronze tables and returns ``source_name, source_file, rows`` per file."""
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "bronze"), star_tables=[],
                        clean=False)
    rows = [(source_of(f or ""), f, n) for _, f, n in report.bronze_files]
    return spark.createDataFrame(rows, "source_name string, source_file string, rows bigint")


def clean_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Writes bronze, silver and quarantine sets; returns per-source rule counts."""
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "silver"), star_tables=[])
    return spark.createDataFrame(report.clean_stats, rb.CLEAN_STATS_SCHEMA)


def build_gold_star(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every layer and makes each star table readable by its name; returns ``table_name, rows``."""
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "gold"))
    rows = [(t, n) for layer, t, n in report.tables if layer == "Gold"]
    storage.register_layer(spark, report.output_dir, "gold", [t for t, _ in rows])
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def rebuild_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "rebuild"))
    return spark.createDataFrame(report.tables, rb.TABLE_COUNTS_SCHEMA)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "runlog"))
    return rb.read_run_log(spark, report.output_dir)


def quarantine_log(spark: SparkSession, folder: str) -> DataFrame:
    report = rb.rebuild(spark, read_exports(spark, folder), rb.job_root(spark, "quarantinelog"), star_tables=[])
    return rb.read_quarantine_log(spark, report.output_dir)


def quarantined_acuity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the census rows with an invalid acuity score as a CSV set and returns what it holds."""
    rows = ExportFolder(spark, folder).clean("resident_census").acuity_quarantine
    path = storage.write_quarantine(rows, rb.job_root(spark, "quarantine"), "resident_census", "acuity")
    return storage.read_quarantine(spark, path, rows.schema)


def quarantined_community_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each source's rows of unknown communities, whole, as a CSV set; returns where each comes from."""
    f, root = ExportFolder(spark, folder), rb.job_root(spark, "quarantine")
    out = None
    for source in EXPORT_SOURCES:
        result = f.clean(source)
        if not result.has_community_rule:
            continue
        rows = result.community_quarantine
        stored = storage.read_quarantine(spark, storage.write_quarantine(rows, root, source, "community"), rows.schema)
        part = community_quarantine_records(source, stored)
        out = part if out is None else out.unionByName(part)
    return out


def schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    return sv.schema_versions([read_export_table(spark, folder, s) for s in EXPORT_SOURCES])


def incremental_monthly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the exports one month at a time into a fresh folder; returns every table's row count."""
    from carelake.plans.incremental import IncrementalLoad

    load = IncrementalLoad(spark, rb.job_root(spark, "incremental"))
    load.run(read_exports(spark, folder))
    return load.table_counts(EXPORT_SOURCES)


def _stored(spark: SparkSession, folder: str, sources: list[str], tables: list[str]) -> Star:
    """The star of a warehouse, or one built and stored from export tables. Only ``tables`` are built."""
    if isinstance(open_folder(spark, folder), WarehouseFolder):
        return storage.read_star(spark, folder)
    root = rb.job_root(spark, "star")
    rb.rebuild(spark, {s: read_export_table(spark, folder, s) for s in sources}, root, star_tables=tables)
    return Star.from_tables(spark, storage.register_layer(spark, root, "gold", tables))


def validate_star(spark: SparkSession, folder: str) -> DataFrame:
    """Checks keys and relationships of the stored star."""
    return checks.validate_star(_stored(spark, folder, EXPORT_SOURCES, STAR_TABLES))


def values_lost_in_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and numbers of all sources that cleaning cannot read."""
    found = [checks.values_lost_in_typing(to_bronze(read_export_table(spark, folder, s))) for s in EXPORT_SOURCES]
    out = found[0]
    for part in found[1:]:
        out = out.unionAll(part)
    return out


MEASURED_TABLES = ["dim_community", "dim_date", "dim_resident", "fact_resident_month", "fact_unit_snapshot", "fact_incident", "fact_lease"]


def measures_by_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """All ten measures by any mix of region or community, month and care level."""
    return attributes.measures(_stored(spark, folder, COMMUNITY_SOURCES, MEASURED_TABLES))


def executive_dashboard(spark: SparkSession, folder: str, period_start: str = "2025-01-01", period_end: str = "2025-06-30") -> DataFrame:
    """Writes every visual of the dashboard as one table and returns it."""
    shown = attributes.executive_dashboard(_stored(spark, folder, COMMUNITY_SOURCES, MEASURED_TABLES), (period_start, period_end))
    path = f"{rb.job_root(spark, 'dashboard')}/executive_dashboard"
    shown.write.parquet(path)
    return spark.read.parquet(path)


# Report, the columns of its label and value, for comparing two ways of computing it.
COMPARED_REPORTS = {
    "monthly_occupancy": (None, "occupancy_rate_pct"),
    "top_move_out_reasons": ("move_out_reason", "move_out_count"),
    "incident_rate_by_care_level": ("care_level", "incidents_per_100_resident_days"),
}


def stored_star_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The business reports from a stored star and again from the exports, side by side.

    Every row that either way finds is returned; ``agrees`` is true if both have it with the same value.
    """
    root = rb.job_root(spark, "reports")
    rb.rebuild(spark, {s: read_export_table(spark, folder, s) for s in COMMUNITY_SOURCES}, root)

    def found(report: str, place: str) -> DataFrame:
        label, value = COMPARED_REPORTS[report]
        rows = getattr(queries, report)(spark, place)
        month = F.col("month_start") if "month_start" in rows.columns else F.lit(None).cast("date")
        text = F.col(label) if label else F.lit(None).cast("string")
        return rows.select("community_id", month.alias("month_start"), text.alias("label"), F.col(value).cast("double").alias("value"))

    out, keys = None, ["community_id", "month_start", "label"]
    for report in COMPARED_REPORTS:
        stored, direct = found(report, root).alias("s"), found(report, folder).alias("d")
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
        # Both sides carry a mark, since a value may be NULL in a row that is there.
        both = stored.withColumn("here", F.lit(True)).alias("s").join(direct.withColumn("here", F.lit(True)).alias("d"), same, "full")
        agrees = F.coalesce(F.col("s.here") & F.col("d.here") & F.col("s.value").eqNullSafe(F.col("d.value")), F.lit(False))
        part = both.select(
            F.lit(report).alias("report"), *[F.coalesce(f"s.{k}", f"d.{k}").alias(k) for k in keys],
            F.col("s.value").alias("from_star"), F.col("d.value").alias("from_exports"), agrees.alias("agrees"),
        )
        out = part if out is None else out.unionAll(part)
    return out
