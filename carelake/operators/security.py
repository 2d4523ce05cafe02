"""Row security: which communities a user may see, and a star restricted to them.

The mapping tables give a user (email, compared ignoring case and never
trimmed) a region or a community. No mapping means no rows; two different
mappings for one user fail the job rather than guess. Every star table with a
``community_id``, personal data in ``dim_resident`` included, is restricted
before any measure runs. The visible set is a subset of ``dim_community``,
which has at most one row per valid community id, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.star import STAR_TABLES, Star


def _single_scope(mapping: DataFrame, column: str, email: str) -> DataFrame:
    """At most one row holding the user's single ``column`` value.

    Evaluating it raises an error when the user maps to several values.
    """
    mine = mapping.filter(F.lower(F.col("email")) == F.lower(F.lit(email))).filter(F.col(column).isNotNull())
    agg = mine.agg(F.count_distinct(column).alias("_n"), F.min(column).alias("_v"))
    message = f"ambiguous access mapping: {email} maps to more than one {column}"
    checked = F.when(F.col("_n") > 1, F.raise_error(F.lit(message))).otherwise(F.col("_v"))
    return agg.filter(F.col("_n") > 0).select(checked.cast("string").alias(column))


def visible_by_region(dim_community: DataFrame, region_access: DataFrame, email: str) -> DataFrame:
    """Communities of the user's one region (columns of ``dim_community``)."""
    scope = _single_scope(region_access, "region", email)
    return dim_community.join(F.broadcast(scope), "region", "left_semi").select(*dim_community.columns)


def visible_by_community(dim_community: DataFrame, community_access: DataFrame, email: str) -> DataFrame:
    """The user's one community, if it is in ``dim_community``."""
    scope = _single_scope(community_access, "community_id", email)
    return dim_community.join(F.broadcast(scope), "community_id", "left_semi").select(*dim_community.columns)


def restrict(df: DataFrame, visible: DataFrame) -> DataFrame:
    """Rows whose ``community_id`` is visible; NULL communities are never visible.
    Columns keep their order."""
    return df.join(F.broadcast(visible.select("community_id")), "community_id", "left_semi").select(*df.columns)


def keep_visible(visible: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A filter for any star table: rows of visible communities, if it has ``community_id``.

    The ids are looked up once. They are part of ``dim_community``, so there are no more than
    valid community ids, and as constants they reach every table's scan.
    """
    ids = [row.community_id for row in visible.select("community_id").collect()]
    return lambda table: table.filter(F.col("community_id").isin(ids)) if "community_id" in table.columns else table


def secure_star(star: Star, visible: DataFrame) -> Star:
    """The star with every table that has ``community_id`` restricted to ``visible``.

    The leases that anchor a sliced star's trailing window are restricted too.
    """
    keep = keep_visible(visible)
    secured = Star.from_tables(star.spark, {name: keep(star.table(name)) for name in STAR_TABLES})
    secured.unsliced_leases = None if star.unsliced_leases is None else keep(star.unsliced_leases)
    return secured
