"""Streaming reads of raw export files and the row-level cleaning rules.

Exports land in a folder; a stream picks up every file whose name matches the
source (``{source}*.parquet`` by default), and every file of a table of that name
that is stored as a folder. Only row-level rules can
run on a stream (missing tokens, typing, community check); rules that need
whole files, such as exact-duplicate removal, are replaced by keyed state in
the jobs that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.cleanse import BAD_COMMUNITY, flag_rules, type_columns
from carelake.sources.exports import to_bronze


def read_export_stream(spark: SparkSession, folder: str, source: str, files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Raw export rows of ``source`` as a stream over the files in ``folder``.

    The schema is read once from the files already there; export files of one
    source share it (all fields are text).
    """
    paths = f"{folder}/{pattern or f'{source}*.parquet'}"
    reader = spark.readStream.schema(spark.read.parquet(paths).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(paths)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Row-level silver rules: missing tokens NULL, typed columns, bad communities dropped."""
    typed = flag_rules(type_columns(to_bronze(raw)))
    return typed.filter(~F.col(BAD_COMMUNITY)).drop(BAD_COMMUNITY, "_bad_acuity")
