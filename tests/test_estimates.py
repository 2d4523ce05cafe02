"""Approximate reports against exact counts and exact ranks."""

import math

from pyspark.sql import functions as F

from carelake.operators import estimates
from carelake.plans.folder import ExportFolder


def test_distinct_estimates_are_close_and_exact_when_small(spark, medium):
    star = ExportFolder(spark, medium).star
    shifts = star.fact_shift
    est = estimates.approx_distinct_employees_by_community_month(shifts)
    exact = shifts.groupBy("community_id", F.trunc("shift_date", "month").alias("month_start")).agg(
        F.count_distinct("employee_id").alias("exact"))
    rows = est.join(exact, ["community_id", "month_start"], "full").collect()
    assert all(r.exact is not None and r.employees_estimate is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.employees_estimate == r.exact
        assert abs(r.employees_estimate - r.exact) <= 0.05 * r.exact


def test_distinct_estimate_on_a_large_group(spark):
    df = spark.range(0, 200_000).select(F.lit("C001").alias("community_id"), F.lit(None).cast("date").alias("d"),
                                        (F.col("id") % 150_000).cast("string").alias("resident_id"))
    row = estimates.approx_distinct(df, ["community_id", "d"], "resident_id", "est").collect()[0]
    assert abs(row.est - 150_000) <= 0.05 * 150_000


def test_rent_quantiles_are_within_one_percent_of_rank(spark, medium):
    units = ExportFolder(spark, medium).star.fact_unit_snapshot.filter(F.col("monthly_rent").isNotNull())
    est = {(r.unit_type, r.snapshot_date): r for r in estimates.approx_rent_quantiles(units).collect()}
    groups = units.groupBy("unit_type", "snapshot_date").agg(F.sort_array(F.collect_list("monthly_rent")).alias("v"))
    for g in groups.collect():
        values, n = g.v, len(g.v)
        r = est[(g.unit_type, g.snapshot_date)]
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.median_rent), (0.9, r.p90_rent)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
