"""Reports give the same rows from a stored warehouse as from the exports it was built from."""

import pytest

from carelake.__main__ import find_report
from carelake.plans import queries
from carelake.plans.jobs import read_exports
from carelake.plans.rebuild import rebuild

REPORTS = [
    "silver_online_reviews", "dim_unit", "monthly_occupancy", "top_move_out_reasons", "incident_rate_by_care_level",
    "occupancy_by_community", "census_by_care_level_month", "trailing_move_out_rate", "kpis_by_region_for_period",
    "labor_cost_per_resident_day", "lead_funnel_by_community_month", "care_level_transitions", "late_arrivals_by_source",
]


@pytest.fixture(scope="module")
def warehouse(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    assert not rebuild(spark, read_exports(spark, small), path).failures
    return path


@pytest.mark.parametrize("name", REPORTS)
def test_same_rows_both_ways(spark, small, warehouse, name):
    exported, stored = (getattr(queries, name)(spark, folder) for folder in (small, warehouse))
    columns = [c for c in exported.columns if c != "ingestion_timestamp"]  # the time of each load
    assert stored.columns == exported.columns
    assert sorted(map(str, stored.select(columns).collect())) == sorted(map(str, exported.select(columns).collect()))


def test_only_reports_are_found_by_name():
    assert find_report("monthly_occupancy") is queries.monthly_occupancy
    assert find_report("rebuild") is None and find_report("_star") is None and find_report("no_such_report") is None
