"""Plan shape: no Python in the hot path, no fact cartesian products, pruned scans."""

import pytest

from carelake.plans import queries

LAZY_QUERIES = [
    "monthly_occupancy", "top_move_out_reasons", "resident_days_by_month", "incident_rate_by_care_level",
    "occupancy_by_community", "occupancy_month_over_month", "trailing_move_out_rate", "executive_kpis",
    "kpis_by_region_for_period", "labor_cost_by_community_month", "employee_hours_by_month",
    "labor_hours_per_resident_day", "lead_funnel_by_community_month", "silver_payroll_shifts",
    "incident_count_by_care_level", "late_arrivals_by_source", "approx_distinct_residents_by_month",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_and_no_cartesian_product(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_dim_community_reads_one_column(spark, small):
    plan = _plan(queries.dim_community(spark, small))
    assert "ReadSchema: struct<community_id:string>" in plan


def test_month_filter_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F

    silver = queries.silver_lease_register(spark, small).filter(F.col("source_file") == "lease_register_2025_01.csv")
    plan = _plan(silver)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,lease_register_2025_01.csv)]" in plan


def test_duplicates_are_counted_after_the_shuffle(spark):
    """Counted before it, all rows that a task reads would be held in memory."""
    from carelake.operators.cleanse import dedup_exact

    rows = spark.createDataFrame([("a", "C001", "f1.csv")] * 2 + [("a", "C001", "f2.csv")], "shift_id string, community_id string, source_file string")
    counted = dedup_exact(rows)
    shuffled = _plan(counted).split("Exchange", 1)[1]
    assert "Aggregate" not in shuffled and "Exchange" not in shuffled
    assert sorted(counted.collect()) == [("a", "C001", "f1.csv", 2), ("a", "C001", "f2.csv", 1)]


def test_larger_tables_get_more_tasks_to_remove_duplicates(spark, monkeypatch):
    """A task's rows are bounded by their number, however well they are compressed."""
    from pyspark.sql import functions as F

    from carelake.operators import cleanse

    monkeypatch.setattr(cleanse, "ROWS_PER_TASK", 50)
    number = F.col("id") % 1900
    rows = spark.range(2000).select(number.cast("string").alias("shift_id"), F.concat(F.lit("f"), number % 2).alias("source_file"))
    counted = cleanse.dedup_exact(rows)
    in_task = counted.groupBy(F.spark_partition_id()).agg(F.sum(cleanse.COPIES).alias("n")).collect()
    assert sum(r.n for r in in_task) == 2000 and counted.count() == 1900
    assert len(in_task) == 40 and max(r.n for r in in_task) < 100
