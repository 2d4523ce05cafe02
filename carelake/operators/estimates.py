"""Approximate aggregates for very large tables.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, lg K = 14, about
0.8 % standard error). The sketch keeps exact coupon lists while a group is
small, so small groups come out exact.
Quantiles use ``percentile_approx`` with a rank error of at most 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.calendar import month_start

HLL_LG_K = 14
QUANTILE_ACCURACY = 1000


def approx_distinct(df: DataFrame, keys: list, counted: str, alias: str) -> DataFrame:
    """Estimated distinct ``counted`` values per group of ``keys`` (as double)."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(counted), HLL_LG_K)).cast("double").alias(alias)
    )


def approx_distinct_residents_by_month(fact_resident_month: DataFrame) -> DataFrame:
    return approx_distinct(fact_resident_month, ["community_id", "snapshot_date"], "resident_id", "residents_estimate")


def approx_distinct_employees_by_community_month(fact_shift: DataFrame) -> DataFrame:
    return approx_distinct(
        fact_shift, ["community_id", month_start("shift_date").alias("month_start")], "employee_id",
        "employees_estimate",
    )


def approx_rent_quantiles(fact_unit_snapshot: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile rent per unit type and snapshot date."""
    rents = fact_unit_snapshot.filter(F.col("monthly_rent").isNotNull())
    q = F.percentile_approx("monthly_rent", [0.5, 0.9], accuracy)
    return rents.groupBy("unit_type", "snapshot_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "unit_type", "snapshot_date", "n", F.col("_q")[0].alias("median_rent"), F.col("_q")[1].alias("p90_rent")
    )
