"""Header layouts of export files, to expose schema drift.

For exports held as tables, a file's header is taken to be the table's columns
(in table order, lineage excluded) that hold a value in at least one of that
file's rows; a column that is empty throughout a file was not in its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.csv_exports import schema_versions_from_headers
from carelake.sources.exports import data_columns, source_name


def table_file_headers(raw: DataFrame) -> DataFrame:
    """``source_name, source_file, columns`` for each file of an export table."""
    cols = data_columns(raw)
    present = raw.groupBy("source_file").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in cols])
    header = F.concat_ws(",", *[F.when(F.col(c), F.lit(c)) for c in cols])
    return present.select(source_name("source_file").alias("source_name"), "source_file", header.alias("columns"))


def schema_versions(raw_tables: list[DataFrame]) -> DataFrame:
    headers = None
    for raw in raw_tables:
        h = table_file_headers(raw)
        headers = h if headers is None else headers.unionByName(h)
    return schema_versions_from_headers(headers)
