"""Slicers: filters flow one way, from a dimension to the facts that carry its key.

Region and community filters restrict ``dim_community`` and, through it, every
table with ``community_id``; a period restricts each fact by its own date key
(``FACT_DATE_KEYS``) and the calendar; care levels restrict the resident
snapshots (the only fact with a care level); resident and unit filters restrict
the tables that carry those ids. Facts never filter each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.security import keep_visible
from carelake.operators.star import FACT_DATE_KEYS, STAR_TABLES, Star


def slice_star(
    star: Star,
    regions: list[str] | None = None,
    communities: list[str] | None = None,
    period: tuple[str | None, str | None] | None = None,
    care_levels: list[str] | None = None,
    residents: list[str] | None = None,
    units: list[str] | None = None,
) -> Star:
    """The star with the given slicers applied (``None`` means no filter).

    Measures that replace the period with a window of their own (the trailing
    move-out rate) must be given a star sliced without ``period``.
    """
    tables = {n: star.table(n) for n in STAR_TABLES}
    if regions is not None or communities is not None:
        visible = tables["dim_community"]
        if regions is not None:
            visible = visible.filter(F.col("region").isin(list(regions)))
        if communities is not None:
            visible = visible.filter(F.col("community_id").isin(list(communities)))
        keep = keep_visible(visible)
        tables = {n: keep(t) for n, t in tables.items()}
    if period is not None:
        start, end = period
        tables["dim_date"] = _between(tables["dim_date"], "date", start, end)
        for fact, key in FACT_DATE_KEYS.items():
            tables[fact] = _between(tables[fact], key, start, end)
    if care_levels is not None:
        tables["dim_care_level"] = tables["dim_care_level"].filter(F.col("care_level").isin(list(care_levels)))
        tables["fact_resident_month"] = tables["fact_resident_month"].filter(
            F.col("care_level").isin(list(care_levels)))
    for column, values in (("resident_id", residents), ("unit_id", units)):
        if values is not None:
            tables = {n: t.filter(F.col(column).isin(list(values))) if column in t.columns else t
                      for n, t in tables.items()}
    sliced = Star.from_tables(star.spark, tables)
    sliced.unsliced_leases = star.table("fact_lease") if star.unsliced_leases is None else star.unsliced_leases
    return sliced


def _between(df: DataFrame, column: str, start: str | None, end: str | None) -> DataFrame:
    c = F.col(column)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (c <= F.to_date(F.lit(end)))
    return df.filter(cond)
