"""Checks of the data itself: keys and relationships of the star, and values that typing loses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import parse_date, parse_number
from carelake.operators.cleanse import DATE_COLUMNS, NUMBER_COLUMNS, dedup_exact
from carelake.operators.star import FACT_DATE_KEYS, Star
from carelake.sources.exports import source_name

# Columns that identify a row of each table.
KEYS = {
    "dim_community": ["community_id"],
    "dim_date": ["date"],
    "dim_resident": ["resident_id"],
    "dim_unit": ["unit_id"],
    "dim_care_level": ["care_level"],
    "fact_incident": ["incident_id"],
    "fact_lease": ["lease_id"],
    "fact_shift": ["shift_id"],
    "fact_review": ["review_id"],
    "fact_lead": ["lead_id"],
    "fact_resident_month": ["resident_id", "snapshot_date"],
    "fact_unit_snapshot": ["unit_id", "snapshot_date"],
}

# Table, column and the dimension whose key it refers to.
RELATIONSHIPS = [
    *[(fact, "community_id", "dim_community") for fact in FACT_DATE_KEYS],
    ("fact_resident_month", "resident_id", "dim_resident"),
    ("fact_incident", "resident_id", "dim_resident"),
    ("fact_lease", "resident_id", "dim_resident"),
    ("fact_unit_snapshot", "unit_id", "dim_unit"),
    ("fact_lease", "unit_id", "dim_unit"),
    ("fact_resident_month", "care_level", "dim_care_level"),
    *[(fact, column, "dim_date") for fact, column in FACT_DATE_KEYS.items()],
]


def validate_star(star: Star) -> DataFrame:
    """Repeated keys, missing keys and orphans, one row per declared key and relationship.

    table_name, column_name, refers_to (NULL for a key), rows, null_rows (a checked column is
    NULL) and bad_rows: rows whose key occurs again, or whose value the dimension lacks. Every
    check first counts rows per value, so a frequent value costs no more than a rare one.
    """
    found = []
    for table, columns, dimension in [*[(t, k, None) for t, k in KEYS.items()], *[(t, [c], d) for t, c, d in RELATIONSHIPS]]:
        values = star.table(table).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        missing = F.lit(False)
        for column in columns:
            missing = missing | F.col(column).isNull()
        if dimension:
            known = star.table(dimension).select(F.col(KEYS[dimension][0]).alias("known")).distinct()
            values = values.join(known, F.col(columns[0]) == F.col("known"), "left")
            bad = ~missing & F.col("known").isNull()
        else:
            bad = ~missing & (F.col("n") > 1)
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        found.append(values.agg(total(F.lit(True)).alias("rows"), total(missing).alias("null_rows"), total(bad).alias("bad_rows")).select(
            F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("column_name"), F.lit(dimension).cast("string").alias("refers_to"), "rows", "null_rows", "bad_rows",
        ))
    out = found[0]
    for check in found[1:]:
        out = out.unionAll(check)
    return out


def values_lost_in_typing(bronze: DataFrame) -> DataFrame:
    """Dates and numbers of one source that cleaning cannot read and turns into NULL, per file and column.

    source_name, source_file, column_name, filled (rows with text, exact duplicates counted once), lost, and
    other_format: lost dates written MM/dd/yyyy. Columns without text in a file give no row.
    """
    rows = dedup_exact(bronze)
    counts = []
    for column in bronze.columns:
        text = F.col(column)
        if column in DATE_COLUMNS:
            lost = text.isNotNull() & parse_date(column).isNull()
            other = lost & text.rlike(r"^\d{2}/\d{2}/\d{4}\z") & F.try_to_date(text, "MM/dd/yyyy").isNotNull()
        elif column in NUMBER_COLUMNS:
            lost, other = text.isNotNull() & parse_number(column).isNull(), F.lit(False)
        else:
            continue
        counts.append(F.struct(F.lit(column).alias("column_name"), F.count(text).alias("filled"), F.count_if(lost).alias("lost"), F.count_if(other).alias("other_format")))
    found = rows.groupBy("source_file").agg(F.array(*counts).alias("columns"))
    return found.select(source_name("source_file").alias("source_name"), "source_file", F.inline("columns")).where("filled > 0")
