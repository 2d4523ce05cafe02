"""Layer storage: Parquet tables, CSV quarantine sets and CSV logs.

Each job writes to a folder of its own; ``carelake.sources.warehouse`` says which of these
folders readers see. Every table is read back from storage by the next layer, which also
cuts lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# CSV writer options that keep every character of a text field: Spark's writer
# trims leading and trailing blanks unless told otherwise.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root}/{layer}/{name}"


def write_table(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Overwrites one Parquet table and returns its path."""
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` in whatever store it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(status.getPath().toString() for status in found)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder. Only for folders that the calling job has written itself."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark._jsc.hadoopConfiguration()).delete(found, True)


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, name))


def stored_tables(spark: SparkSession, root: str) -> Callable[[str, str], DataFrame]:
    """Reads tables by layer and name: from the latest state of a warehouse, or from one job's own folder."""
    from carelake.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, root)
    return warehouse.read if warehouse.number else lambda layer, name: read_table(spark, root, layer, name)


def register_layer(spark: SparkSession, root: str, layer: str, names: list[str]) -> dict[str, DataFrame]:
    """Reads stored tables and makes each queryable by its name as a temporary view."""
    read, tables = stored_tables(spark, root), {}
    for name in names:
        tables[name] = read(layer, name)
        tables[name].createOrReplaceTempView(name)
    return tables


def quarantine_path(root: str, source: str, rule: str) -> str:
    return f"{root}/quarantine/{source}_invalid_{rule}"


def write_quarantine(df: DataFrame, root: str, source: str, rule: str) -> str:
    """Overwrites the CSV set ``{source}_invalid_{rule}`` (with header, even when empty)."""
    path = quarantine_path(root, source, rule)
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_quarantine(spark: SparkSession, path: str, schema) -> DataFrame:
    """A quarantine set as it was written: blank fields are NULL, quoted empty ones empty text."""
    options = CSV_WRITE_OPTIONS | {"multiLine": True}
    return spark.read.schema(schema).options(**options).csv(path)


def write_log(df: DataFrame, root: str, name: str, run_label: str) -> str:
    """Overwrites the log ``name``; its CSV lies in a folder named by the run time
    (``run=<label>``), and logs of earlier runs are replaced."""
    from pyspark.sql import functions as F

    path = f"{root}/logs/{name}"
    (
        df.withColumn("run", F.lit(run_label))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("run")
        .csv(path)
    )
    return path


def read_star(spark: SparkSession, root: str):
    """The star stored below ``root``, ready for the reports and measures."""
    from carelake.operators.star import STAR_TABLES, Star

    read = stored_tables(spark, root)
    return Star.from_tables(spark, {name: read("gold", name) for name in STAR_TABLES})
