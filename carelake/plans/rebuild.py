"""The full rebuild: raw exports -> bronze -> silver (+ quarantine) -> gold star,
with a run log and a quarantine log.

Each run writes to a new folder below the warehouse, which readers see once all its tables
are complete, and each layer reads the previous one back from storage. The rows of a source
that a rule sets aside are kept in the shared checkpoint folder until both quarantine sets and
the rule counts are written from them.
Sources are processed concurrently (``carelake.plans.layers``). A source whose
cleaning fails is logged REJECTED and the others go on; the
star then fails with a clear message if it needs that source. Logs are written
even when a later layer fails; the tables that readers saw before then stay current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.parsing import DATE_FORMAT
from carelake.operators.star import CALENDAR_SOURCES, FACT_SOURCES, STAR_TABLES, Star
from carelake.plans.layers import LayerStore, SourceOutcome, process_sources, run_in_parallel
from carelake.session import checkpoint_dir
from carelake.sources import storage
from carelake.sources.warehouse import Part, Warehouse

RUN_LOG_SCHEMA = "run_timestamp string, source_file string, layer string, status string, rows bigint, message string"
QUARANTINE_LOG_SCHEMA = "run_timestamp string, source_file string, reason string, rows bigint"
TABLE_COUNTS_SCHEMA = "layer string, table_name string, rows bigint"
# Exports that a warehouse has loaded or rejected; length and time of change of a rejected CSV file.
LEDGER_SCHEMA = "source_name string, source_file string, status string, rows bigint, length bigint, modified bigint"
CLEAN_STATS_SCHEMA = (
    "source_name string, bronze_rows bigint, duplicate_rows bigint, acuity_quarantined bigint, "
    "community_dropped bigint, silver_rows bigint"
)

# Star tables and the sources they need.
STAR_NEEDS = {
    "dim_community": ["resident_census", "incident_reports", "unit_inventory", "lease_register",
                      "payroll_shifts", "online_reviews", "crm_leads"],
    "dim_resident": ["resident_census"],
    "dim_unit": ["unit_inventory"],
    "dim_date": CALENDAR_SOURCES,
    **{fact: [src] for fact, src in FACT_SOURCES.items()},
}


def run_timestamp() -> str:
    return dt.datetime.now().isoformat(timespec="milliseconds")


def job_root(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one job run below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/carelake-{name}-{uuid.uuid4().hex[:12]}"


@dataclass
class RunReport:
    """What one run wrote: row counts per table, log rows and rule statistics."""

    run_ts: str
    output_dir: str
    tables: list[tuple[str, str, int]] = field(default_factory=list)
    run_log: list[tuple] = field(default_factory=list)
    quarantine_log: list[tuple] = field(default_factory=list)
    clean_stats: list[tuple] = field(default_factory=list)
    bronze_files: list[tuple[str, str, int]] = field(default_factory=list)
    failures: dict[str, str] = field(default_factory=dict)


def overwrite_store(spark: SparkSession, root: str) -> LayerStore:
    def bronze(df: DataFrame, source: str) -> DataFrame:
        storage.write_table(df, root, "bronze", f"bronze_{source}")
        return storage.read_table(spark, root, "bronze", f"bronze_{source}")

    def silver(df: DataFrame, source: str) -> DataFrame:
        storage.write_table(df, root, "silver", f"silver_{source}")
        return storage.read_table(spark, root, "silver", f"silver_{source}")

    def quarantine(df: DataFrame, source: str, rule: str) -> None:
        storage.write_quarantine(df, root, source, rule)

    return LayerStore(bronze, silver, quarantine)


def record(report: RunReport, outcomes: list[SourceOutcome], message: str = "loaded") -> None:
    """Adds the sources' outcomes to the run's logs and table counts, in source order."""
    for o in outcomes:
        if o.bronze_failed:
            report.run_log.append((report.run_ts, o.source, "Bronze", "REJECTED", 0, o.failure))
            continue
        for f, n in o.bronze_files:
            report.run_log.append((report.run_ts, f, "Bronze", "PROCESSED", n, message))
            report.bronze_files.append((o.source, f, n))
        report.tables.append(("Bronze", f"bronze_{o.source}", o.bronze_rows))
    for o in outcomes:
        if o.stats is None and o.failure is None:
            continue
        if o.failure is not None:
            report.failures[o.source] = o.failure
            report.run_log.append((report.run_ts, o.source, "Silver", "REJECTED", 0, o.failure))
            continue
        report.clean_stats.append(o.stats)
        report.tables.append(("Silver", f"silver_{o.source}", o.stats[-1]))
        report.run_log.append((report.run_ts, o.source, "Silver", "PROCESSED", o.stats[-1], "cleaned"))
        for reason, n in o.quarantine_hits:
            report.quarantine_log.append((report.run_ts, o.source, reason, n))


def load_and_clean(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                   report: RunReport, clean: bool = True,
                   date_formats: Sequence[str] = (DATE_FORMAT,)) -> list[SourceOutcome]:
    outcomes = process_sources(spark, raw, report.run_ts, overwrite_store(spark, root), clean=clean, date_formats=date_formats)
    record(report, outcomes)
    return outcomes


def build_star_layer(spark: SparkSession, silver: dict[str, DataFrame], bronze: dict[str, DataFrame],
                     root: str, report: RunReport, tables: list[str] = STAR_TABLES) -> dict[str, DataFrame]:
    """Writes the star tables from this run's silver tables only."""
    for table in tables:
        available = bronze if table == "dim_date" else silver
        missing = [s for s in STAR_NEEDS.get(table, []) if s not in available]
        if missing:
            raise RuntimeError(f"cannot build {table}: source(s) {', '.join(missing)} missing from this run")

    def silver_of(source: str) -> DataFrame:
        return silver[source]

    def raw_of(source: str) -> DataFrame:
        return bronze[source]

    star = Star(spark, silver=silver_of, raw=raw_of)

    def write(table: str) -> tuple[str, DataFrame, int]:
        storage.write_table(star.table(table), root, "gold", table)
        stored = storage.read_table(spark, root, "gold", table)
        return table, stored, stored.count()

    out = {}
    for table, stored, n in run_in_parallel([lambda t=t: write(t) for t in tables]):
        report.tables.append(("Gold", table, n))
        out[table] = stored
    return out


def write_logs(spark: SparkSession, report: RunReport) -> str:
    """Writes both logs and returns the label of the folders that hold them."""
    label = report.run_ts.replace(":", "").replace("-", "").replace(".", "")
    storage.write_log(spark.createDataFrame(report.run_log, RUN_LOG_SCHEMA), report.output_dir, "run_log", label)
    storage.write_log(
        spark.createDataFrame(report.quarantine_log, QUARANTINE_LOG_SCHEMA), report.output_dir, "quarantine_log", label
    )
    return label


def rebuild(spark: SparkSession, raw: dict[str, DataFrame], output_dir: str, run_ts: str | None = None,
            rejected_files: list[tuple[str, str, str]] = (), star_tables: list[str] = STAR_TABLES,
            clean: bool = True, date_formats: Sequence[str] = (DATE_FORMAT,)) -> RunReport:
    """Full rebuild of every layer below ``output_dir``; returns the run's report.

    ``report.output_dir`` is the run's own folder. If all goes well its tables replace those
    that readers of ``output_dir`` see. If the star fails, they stay and the run's log rows
    are added to theirs. Folders of earlier runs are left for you to remove.
    ``date_formats`` are tried in turn on every date.
    ``clean=False`` stops after bronze; ``star_tables`` chooses the gold tables.
    """
    run = f"run-{uuid.uuid4().hex}"
    root = f"{output_dir}/{run}"
    report = RunReport(run_ts or run_timestamp(), root)
    for f, s, reason in rejected_files:
        report.run_log.append((report.run_ts, f, "Bronze", "REJECTED", 0, reason))
    parts: list[Part] = []
    complete = False

    def add(layer: str, name: str, df: DataFrame, files: Sequence[str] = (), kind: str = "parquet", path: str | None = None) -> None:
        parts.append(Part(layer, name, f"{run}/{path or f'{layer}/{name}'}", kind, df.schema.json(), tuple(files)))

    try:
        outcomes = load_and_clean(spark, raw, root, report, clean, date_formats)
        bronze = {o.source: o.bronze for o in outcomes if not o.bronze_failed}
        silver = {o.source: o.silver for o in outcomes if o.failure is None and clean}
        gold = build_star_layer(spark, silver, bronze, root, report, star_tables) if star_tables and clean else {}
        files = {o.source: [f for f, _ in o.bronze_files if f is not None] for o in outcomes}
        for source, df in bronze.items():
            add("bronze", f"bronze_{source}", df, files[source])
        for source, df in silver.items():
            add("silver", f"silver_{source}", df, files[source])
        for o in outcomes:
            for rule, df in o.quarantined.items():
                add("quarantine", f"{o.source}_invalid_{rule}", df, files[o.source], "csv")
        for table, df in gold.items():
            add("gold", table, df, files.get(FACT_SOURCES.get(table), ()))
        ledger = [(o.source, f, "PROCESSED", n, None, None) for o in outcomes if clean and o.failure is None for f, n in o.bronze_files]
        ledger += [(s, f, "REJECTED", 0, None, None) for f, s, _ in rejected_files]
        loaded = spark.createDataFrame(ledger, LEDGER_SCHEMA)
        storage.write_table(loaded, root, "ledger", "files")
        add("ledger", "files", loaded)
        complete = True
    finally:
        label = write_logs(spark, report)
        for name, schema in (("run_log", RUN_LOG_SCHEMA), ("quarantine_log", QUARANTINE_LOG_SCHEMA)):
            add("logs", name, spark.createDataFrame([], schema), kind="csv", path=f"logs/{name}/run={label}")
        warehouse = Warehouse(spark, output_dir)
        warehouse.publish(parts if complete else warehouse.parts + [part for part in parts if part.layer == "logs"])
    return report


def _read_log(spark: SparkSession, output_dir: str, name: str, schema: str) -> DataFrame:
    """A log of the warehouse, or of one run's own folder."""
    warehouse = Warehouse(spark, output_dir)
    if warehouse.number:
        return warehouse.read("logs", name)
    return storage.read_quarantine(spark, f"{output_dir}/logs/{name}", f"{schema}, run string").drop("run")


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_log(spark, output_dir, "run_log", RUN_LOG_SCHEMA)


def read_quarantine_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return _read_log(spark, output_dir, "quarantine_log", QUARANTINE_LOG_SCHEMA)
