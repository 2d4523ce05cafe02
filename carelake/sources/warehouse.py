"""A warehouse of stored tables that shows readers its latest complete state.

A job writes its tables to new folders. When all of them are complete it adds a state below
``_states``: a small table that lists, for every table of the warehouse, the folders that
make it up. Readers open the latest state, so they never see half of a load, tables of
different loads side by side, or anything of a load that failed.

Folders that no state names any more are left for you to remove once no reader needs them;
a job only removes those that it wrote itself.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.storage import CSV_WRITE_OPTIONS, delete_folder, find_files

STATE_SCHEMA = "layer string, table_name string, path string, format string, schema string, files array<string>"


@dataclass(frozen=True)
class Part:
    """One folder of a table, below the warehouse; ``files`` names the exports whose rows it holds."""

    layer: str
    table_name: str
    path: str
    format: str
    schema: str
    files: tuple[str, ...] = ()


class Warehouse:
    """The state of a warehouse when it was opened, or after the last ``publish`` of this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        found = find_files(spark, f"{root}/_states/*/_SUCCESS")
        self.number = max((int(path.split("/")[-2]) for path in found), default=0)
        rows = spark.read.schema(STATE_SCHEMA).parquet(self._state(self.number)).collect() if found else []
        self.parts = [Part(*row[:5], tuple(row.files)) for row in rows]
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def _state(self, number: int) -> str:
        return f"{self.root}/_states/{number:08d}"

    def has(self, layer: str, name: str) -> bool:
        return any((part.layer, part.table_name) == (layer, name) for part in self.parts)

    def tables(self) -> list[tuple[str, str]]:
        return sorted({(part.layer, part.table_name) for part in self.parts})

    def read(self, layer: str, name: str) -> DataFrame:
        """A table by its name. Columns that only some of its parts have are NULL in the others."""
        parts = [part for part in self.parts if (part.layer, part.table_name) == (layer, name)]
        if not parts:
            raise ValueError(f"the warehouse {self.root} has no {layer} table {name}")
        return self.read_parts(parts)

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        columns: dict[str, T.StructField] = {}
        for part in parts:
            for column in T.StructType.fromJson(json.loads(part.schema)):
                columns.setdefault(column.name, column)
        whole = T.StructType(list(columns.values()))
        parquet = [f"{self.root}/{part.path}" for part in parts if part.format == "parquet"]
        out = self.spark.read.schema(whole).parquet(*parquet) if parquet else None
        # A CSV file is read by position, so each header has its own scan.
        headers: dict[str, list[str]] = {}
        for part in parts:
            if part.format == "csv":
                headers.setdefault(part.schema, []).append(f"{self.root}/{part.path}")
        for schema, paths in headers.items():
            own = T.StructType.fromJson(json.loads(schema))
            rows = self.spark.read.schema(own).options(**CSV_WRITE_OPTIONS, multiLine=True).csv(paths)
            out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
        return out.select(*[f"`{name}`" for name in columns])

    def write(self, df: DataFrame, folder: str, layer: str, name: str, files: Iterable[str] = (), format: str = "parquet") -> Part:
        """Writes a new part below the job's own ``folder``; readers see it once a state names it."""
        path = f"{folder}/{layer}/{name}"
        options = CSV_WRITE_OPTIONS if format == "csv" else {}
        df.write.format(format).options(**options).save(f"{self.root}/{path}")
        self._made.add(path)
        return Part(layer, name, path, format, df.schema.json(), tuple(files))

    def write_split(self, df: DataFrame, folder: str, layer: str, name: str, by: str) -> dict[int, Part]:
        """Writes a part for each value of the whole-number column ``by``, which the parts do not hold."""
        path = f"{folder}/{layer}/{name}"
        df.write.partitionBy(by).parquet(f"{self.root}/{path}")
        schema = df.drop(by).schema.json()
        numbers = sorted(int(found.rsplit("=", 1)[1]) for found in find_files(self.spark, f"{self.root}/{path}/{by}=*"))
        parts = {number: Part(layer, name, f"{path}/{by}={number}", "parquet", schema) for number in numbers}
        self._made |= {part.path for part in parts.values()}
        return parts

    def discard(self, part: Part) -> None:
        """Removes a part that this object wrote and no state names."""
        if part.path in self._made:
            delete_folder(self.spark, f"{self.root}/{part.path}")
            self._made.remove(part.path)

    def publish(self, parts: list[Part]) -> None:
        """Makes ``parts`` the whole content of the warehouse, in one step.

        Of two jobs that publish at once, the second fails and changes nothing.
        """
        state = self.spark.createDataFrame([(*astuple(part)[:5], list(part.files)) for part in parts], STATE_SCHEMA)
        state.coalesce(1).write.mode("error").parquet(self._state(self.number + 1))
        self.number += 1
        for path in self._replaced:  # replaced a state ago, and written by this object
            delete_folder(self.spark, f"{self.root}/{path}")
        kept = {part.path for part in parts}
        self._made -= self._replaced
        self._replaced = {part.path for part in self.parts if part.path not in kept} & self._made
        self.parts = list(parts)
