"""Incremental monthly load: exports arrive one month at a time and every layer
is brought up to date, ending equal to a full rebuild over the same months.

* Rows of bronze, silver, quarantine and fact tables depend only on their own
  export file (duplicates are removed within a file), so each batch adds a part
  with its own rows and touches no earlier one.
* Dimensions that depend on earlier months are kept as merge states (earliest
  known value per attribute with the file it came from; earliest admission,
  latest discharge). The merge is commutative and idempotent, so files may arrive
  in any order. Both are split by key, and only the parts that change are rewritten.
* A batch becomes visible in one step (``carelake.sources.warehouse``), together
  with its log rows and the ledger of its files. After a stop the warehouse is as
  the last complete batch left it, and the next run goes on from there.
* The load goes on from whatever the warehouse shows, a full rebuild included.
* A CSV file that was rejected is logged once. It is read again when its length or
  time of change differs, that is, when another copy has arrived.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.calendar import EXPORT_MONTH_PATTERN
from carelake.functions.parsing import DATE_FORMAT
from carelake.operators import latest
from carelake.operators.star import (
    CALENDAR_SOURCES,
    COMMUNITY_SOURCES,
    FACT_SOURCES,
    STAR_TABLES,
    calendar,
    dim_care_level,
    dim_community,
    fact_incident,
    fact_lead,
    fact_lease,
    fact_resident_month,
    fact_review,
    fact_shift,
    fact_unit_snapshot,
)
from carelake.plans.layers import LayerStore, process_sources, run_in_parallel
from carelake.plans.rebuild import LEDGER_SCHEMA, QUARANTINE_LOG_SCHEMA, RUN_LOG_SCHEMA, RunReport, record, run_timestamp
from carelake.sources.csv_exports import list_export_files, read_csv_exports
from carelake.sources.keyed import KeyedTable
from carelake.sources.warehouse import Part, Warehouse

FACT_BUILDERS = {
    "fact_resident_month": fact_resident_month,
    "fact_unit_snapshot": fact_unit_snapshot,
    "fact_incident": fact_incident,
    "fact_lease": fact_lease,
    "fact_shift": fact_shift,
    "fact_review": fact_review,
    "fact_lead": fact_lead,
}


def export_month_of(file_name: str | None) -> str:
    """'YYYY_MM' of a file name, empty if it has none."""
    found = re.search(EXPORT_MONTH_PATTERN, file_name or "")
    return found.group(1) if found else ""


class IncrementalLoad:
    def __init__(self, spark: SparkSession, output_dir: str, run_ts: str | None = None,
                 date_formats: Sequence[str] = (DATE_FORMAT,)):
        self.spark = spark
        self.warehouse = Warehouse(spark, output_dir)
        self.date_formats = date_formats
        self.run_ts = run_ts or run_timestamp()
        self._folder = ""
        self._written: list[tuple[str, Part]] = []

    # Ledger --------------------------------------------------------------------
    def ledger(self) -> list:
        """Every export that was loaded or rejected (names and counts only)."""
        return self.warehouse.read("ledger", "files").collect() if self.warehouse.has("ledger", "files") else []

    def loaded_files(self) -> set[str]:
        return {r.source_file for r in self.ledger() if r.status == "PROCESSED"}

    # Batches -------------------------------------------------------------------
    def pending(self, files: list[tuple[str, str]]) -> dict[str, list[tuple[str, str]]]:
        """Export month -> [(source, file)] for files not loaded yet."""
        done = self.loaded_files()
        out: dict[str, list[tuple[str, str]]] = {}
        for source, name in files:
            if name not in done:
                out.setdefault(export_month_of(name), []).append((source, name))
        return dict(sorted(out.items()))

    def run(self, raw: dict[str, DataFrame], max_batches: int | None = None, files: list[tuple[str, str]] | None = None) -> int:
        """Loads pending months in order; returns how many batches were loaded.

        ``files`` lists (source, file name) of the rows in ``raw`` where that is known already.
        """
        if files is None:  # only names reach the driver
            files = [(source, r.source_file) for source, df in raw.items() for r in df.select("source_file").distinct().collect()]
        batches = list(self.pending(files).items())[:max_batches]
        for month, names in batches:
            self.load_batch(raw, month, names)
        return len(batches)

    def run_csv(self, folder: str, max_batches: int | None = None) -> tuple[int, list[tuple[str, str]]]:
        """Loads the CSV exports that are new in ``folder``; returns the number of batches, and the files
        rejected now with the reason.

        Files that were loaded before are not opened again, and rejected ones only if they have changed.
        """
        known = self.ledger()
        done = {r.source_file for r in known if r.status == "PROCESSED"}
        rejected_before = {(r.source_file, r.length, r.modified) for r in known if r.status == "REJECTED"}
        found = {f.name: f for f in list_export_files(self.spark, folder)}
        new = {name for name, f in found.items() if name not in done and (name, f.length, f.modified) not in rejected_before}
        if not new:
            return 0, []
        raw, rejected, _ = read_csv_exports(self.spark, folder, new)
        if rejected:
            self._log_rejected([(source, name, reason, found[name].length, found[name].modified) for name, source, reason in rejected])
        bad = {name for name, _, _ in rejected}
        files = [(found[name].source, name) for name in sorted(new - bad)]
        return self.run(raw, max_batches, files), [(name, reason) for name, _, reason in rejected]

    def _log_rejected(self, files: list[tuple[str, str, str, int, int]]) -> None:
        self._begin()
        logs = self._logs([(self.run_ts, name, "Bronze", "REJECTED", 0, reason) for _, name, reason, _, _ in files], [])
        ledger = self._ledger([(source, name, "REJECTED", 0, length, modified) for source, name, _, length, modified in files])
        self.warehouse.publish([*self.warehouse.parts, *logs, ledger])

    def _begin(self) -> None:
        self._folder, self._written = f"load-{uuid.uuid4().hex}", []

    def _store(self, names: dict[str, list[str]]) -> LayerStore:
        def keep(df: DataFrame, source: str, layer: str, name: str, kind: str = "parquet") -> Part:
            part = self.warehouse.write(df, self._folder, layer, name, [f for f in names[source] if f is not None], kind)
            self._written.append((source, part))
            return part

        return LayerStore(
            bronze=lambda df, source: self.warehouse.read_parts([keep(df, source, "bronze", f"bronze_{source}")]),
            silver=lambda df, source: self.warehouse.read_parts([keep(df, source, "silver", f"silver_{source}")]),
            quarantine=lambda df, source, rule: keep(df, source, "quarantine", f"{source}_invalid_{rule}", "csv"),
            empty_sets=False,
        )

    def load_batch(self, raw: dict[str, DataFrame], month: str, files: list[tuple[str, str]]) -> None:
        """Loads the given files. Those of a source that fails are logged, add nothing else, and stay pending."""
        self._begin()
        names: dict[str, list[str]] = {}
        for source, f in files:
            names.setdefault(source, []).append(f)

        def chosen(source: str) -> DataFrame:
            known = F.col("source_file").isin([f for f in names[source] if f is not None])
            return raw[source].filter(known | F.col("source_file").isNull() if None in names[source] else known)

        report = RunReport(self.run_ts, self.warehouse.root)
        outcomes = process_sources(self.spark, {s: chosen(s) for s in names}, self.run_ts, self._store(names), date_formats=self.date_formats)
        record(report, outcomes, message=f"batch {month}")
        silver = {o.source: o.silver for o in outcomes if o.failure is None}
        added = [part for source, part in self._written if source in silver]

        def fact(name: str, source: str) -> Part:
            return self.warehouse.write(FACT_BUILDERS[name](silver[source]), self._folder, "gold", name, [f for f in names[source] if f is not None])

        added += run_in_parallel([lambda f=f, s=s: fact(f, s) for f, s in FACT_SOURCES.items() if s in silver])
        merged = self._merged_dimensions(silver, names)
        replaced = {(part.layer, part.table_name) for part in merged}
        kept = [part for part in self.warehouse.parts if (part.layer, part.table_name) not in replaced]
        rows = {f: n for o in outcomes for f, n in o.bronze_files}
        ledger = [(s, f, "PROCESSED", rows.get(f, 0), None, None) for s, f in files if s in silver]
        logs = self._logs(report.run_log, report.quarantine_log)
        self.warehouse.publish([*kept, *added, *merged, *logs, *([self._ledger(ledger)] if ledger else [])])

    def _merged_dimensions(self, silver: dict[str, DataFrame], names: dict[str, list[str]]) -> list[Part]:
        """New versions of the dimensions that this batch can change."""
        warehouse = self.warehouse

        def keyed(name: str, source: str, key: str, state_of: Callable, merge: Callable, dimension_of: Callable) -> list[Part]:
            """The merge state and the dimension, split alike; only what changes is written."""
            if source not in silver:
                return []
            state, dimension = (KeyedTable(warehouse, layer, name, key, merge) for layer in ("merge", "gold"))
            if warehouse.has("merge", name):
                changed = state.merged(state_of(silver[source]), self._folder)
                if not changed:
                    return [*state.parts().values(), *dimension.parts().values()]
                rows = dimension_of(warehouse.read_parts(changed.values()))
                return [*state.replace(changed), *dimension.replace(dimension.write(rows, self._folder))]
            before = None
            if warehouse.has("silver", f"silver_{source}"):  # written by a full rebuild
                before = state_of(warehouse.read("silver", f"silver_{source}"))
            first = state.write(merge(before, state_of(silver[source])), self._folder).values()
            return [*first, *dimension.write(dimension_of(warehouse.read_parts(first)), self._folder).values()]

        def communities() -> list[Part]:
            ids = [silver[s].select("community_id") for s in COMMUNITY_SOURCES if s in silver]
            if not ids:
                return []
            if warehouse.has("gold", "dim_community"):
                ids.append(warehouse.read("gold", "dim_community").select("community_id"))
            return [warehouse.write(dim_community(ids), self._folder, "gold", "dim_community")]

        def dates() -> list[Part]:
            new = {export_month_of(f) for s in CALENDAR_SOURCES if s in silver for f in names[s]} - {""}
            if not new:
                return []
            known = {export_month_of(r.source_file) for r in self.ledger() if r.status == "PROCESSED" and r.source_name in CALENDAR_SOURCES} - {""}
            years = [int(month[:4]) for month in new | known]
            first, last = F.make_date(F.lit(min(years)), F.lit(1), F.lit(1)), F.make_date(F.lit(max(years)), F.lit(12), F.lit(31))
            return [warehouse.write(calendar(first, last, self.spark.range(1)), self._folder, "gold", "dim_date")]

        def care_levels() -> list[Part]:
            known = warehouse.has("gold", "dim_care_level")
            return [] if known else [warehouse.write(dim_care_level(self.spark), self._folder, "gold", "dim_care_level")]

        residents = lambda: keyed("dim_resident", "resident_census", "resident_id", latest.resident_merge_state, latest.merge_resident_state, latest.resident_dimension_from_state)
        units = lambda: keyed("dim_unit", "unit_inventory", "unit_id", latest.unit_merge_state, latest.merge_unit_state, latest.unit_dimension_from_state)
        return [part for parts in run_in_parallel([residents, units, communities, dates, care_levels]) for part in parts]

    def _logs(self, run_log: list, quarantine_log: list) -> list[Part]:
        """The batch's log rows, added to those of earlier batches."""
        return [
            self.warehouse.write(self.spark.createDataFrame(rows, schema).coalesce(1), self._folder, "logs", name, format="csv")
            for name, rows, schema in (("run_log", run_log, RUN_LOG_SCHEMA), ("quarantine_log", quarantine_log, QUARANTINE_LOG_SCHEMA))
            if rows
        ]

    def _ledger(self, rows: list[tuple]) -> Part:
        return self.warehouse.write(self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1), self._folder, "ledger", "files")

    # Results -------------------------------------------------------------------
    def table_counts(self, sources: list[str]) -> DataFrame:
        """Rows of every bronze, silver and star table; 0 for those without any export yet."""
        wanted = [("Bronze", "bronze", f"bronze_{s}") for s in sources] + [("Silver", "silver", f"silver_{s}") for s in sources]
        wanted += [("Gold", "gold", name) for name in STAR_TABLES]
        count = lambda layer, name: self.warehouse.read(layer, name).count() if self.warehouse.has(layer, name) else 0
        rows = run_in_parallel([lambda w=w: (w[0], w[2], count(w[1], w[2])) for w in wanted])
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
