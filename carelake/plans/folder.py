"""One folder of monthly export tables, seen through every layer.

``ExportFolder`` reads each source once per session object and hands out its
raw, bronze, cleaned and star forms lazily, so a query only scans the sources
and columns it needs. ``WarehouseFolder`` hands out the same tables as a rebuild
or an incremental load stored them; ``open_folder`` tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.cleanse import CleanResult, clean_source, valid_community_ids
from carelake.operators.star import Star
from carelake.sources.exports import read_export_table, to_bronze
from carelake.sources.storage import find_files, read_star, stored_tables


class ExportFolder:
    def __init__(self, spark: SparkSession, folder: str, run_ts: str | None = None,
                 calendar_span: tuple[str | None, str | None] = (None, None)):
        self.spark = spark
        self.folder = folder
        self.run_ts = run_ts
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, CleanResult] = {}
        self._star: Star | None = None
        self._span = calendar_span

    def raw(self, source: str) -> DataFrame:
        if source not in self._raw:
            self._raw[source] = read_export_table(self.spark, self.folder, source)
        return self._raw[source]

    def bronze(self, source: str) -> DataFrame:
        return to_bronze(self.raw(source), self.run_ts)

    def clean(self, source: str) -> CleanResult:
        if source not in self._clean:
            self._clean[source] = clean_source(source, to_bronze(self.raw(source)))
        return self._clean[source]

    def silver(self, source: str) -> DataFrame:
        return self.clean(source).silver

    def access(self, table: str) -> DataFrame:
        return read_export_table(self.spark, self.folder, table)

    @property
    def star(self) -> Star:
        if self._star is None:
            self._star = Star(
                self.spark, silver=self.silver, raw=self.raw, calendar_span=self._span,
                community_ids=lambda s: valid_community_ids(to_bronze(self.raw(s))),
            )
        return self._star


class WarehouseFolder:
    """The stored layers of a warehouse. Access mappings (``region_access``,
    ``community_access``) are no exports; put them at the top of its folder as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.star: Star = read_star(spark, folder)

    def silver(self, source: str) -> DataFrame:
        return stored_tables(self.spark, self.folder)("silver", f"silver_{source}")

    def access(self, table: str) -> DataFrame:
        return read_export_table(self.spark, self.folder, table)


def open_folder(spark: SparkSession, folder: str) -> ExportFolder | WarehouseFolder:
    """The stored tables where ``folder`` is a warehouse, else the export tables in it."""
    stored = find_files(spark, f"{folder}/_states") or find_files(spark, f"{folder}/gold")
    return WarehouseFolder(spark, folder) if stored else ExportFolder(spark, folder)
