"""Slicers and single measures agree with the regional KPI report."""

from pyspark.sql import functions as F

from carelake.operators import measures
from carelake.operators.slicing import slice_star
from carelake.plans.folder import ExportFolder


def test_region_and_period_slicers_match_the_regional_report(spark, small):
    star = ExportFolder(spark, small).star
    period = ("2025-01-01", "2025-03-31")
    report = {r.region: r for r in measures.as_group_column(
        measures.headline_kpis(star, "region", *period), "region").collect()}
    for region, row in report.items():
        sliced = slice_star(star, regions=[region], period=period)
        occupied = measures.occupied_residents(sliced).collect()[0].occupied_residents
        occupancy = measures.current_occupancy(sliced).collect()[0].current_occupancy
        assert occupied == row.occupied_residents
        assert (occupancy is None and row.occupancy is None) or abs(occupancy - row.occupancy) < 1e-12


def test_slicers_only_narrow_the_facts(spark, small):
    star = ExportFolder(spark, small).star
    sliced = slice_star(star, communities=["C001", "C002"], care_levels=["Memory Care"])
    levels = {r.care_level for r in sliced.fact_resident_month.select("care_level").distinct().collect()}
    assert levels <= {"Memory Care"}
    assert sliced.fact_unit_snapshot.filter(~F.col("community_id").isin("C001", "C002")).count() == 0
    assert sliced.fact_unit_snapshot.count() == star.fact_unit_snapshot.filter(
        F.col("community_id").isin("C001", "C002")).count()
    moves = {r._g: r.move_outs for r in measures.move_outs(sliced, "community_id").collect()}
    assert set(moves) == {"C001", "C002"}
