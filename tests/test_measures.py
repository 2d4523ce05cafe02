"""Reports and measures on hand-built stars with known answers."""

from pyspark.sql import functions as F

from carelake.operators import measures, reports
from tests.stars import d, make_star, snapshot


def _dim(rid, admit, discharge=None, community="C001"):
    return (rid, community, "A", "B", None, "F", d(admit) if admit else None, d(discharge) if discharge else None)


def test_resident_days_are_half_open(spark):
    residents = [snapshot(r, "C001", "Assisted Living", "2025-02") for r in ["R1", "R2", "R3", "R4", "R5"]]
    dims = [
        _dim("R1", "2024-01-01"),                 # whole month
        _dim("R2", "2025-02-10"),                 # admitted on the 10th
        _dim("R3", "2024-01-01", "2025-02-15"),   # discharged on the 15th
        _dim("R4", "2024-01-01", "2025-02-01"),   # discharged on the 1st
        _dim("R5", None),                         # admission unknown
    ]
    star = make_star(spark, residents, dim_residents=dims)
    per = {
        r: reports.resident_days_by_month(star.fact_resident_month.filter(F.col("resident_id") == r), star.dim_resident)
        .collect()
        for r in ["R1", "R2", "R3", "R4", "R5"]
    }
    assert [per[r][0].resident_days if per[r] else None for r in ["R1", "R2", "R3", "R4", "R5"]] == [28, 19, 14, 0, None]
    measure = measures.snapshot_days(star.fact_resident_month, star.dim_resident)
    got = {r.resident_id: r.days for r in measure.collect()}
    assert got == {"R1": 28, "R2": 19, "R3": 14, "R4": 0, "R5": 28}


def test_occupancy_keeps_values_above_one_hundred(spark):
    units = [(f"U{i}", "C001", "AL", 5000.0, d("2025-01-01")) for i in range(65)]
    units += [(f"U{i}", "C002", "AL", 5000.0, d("2025-01-01")) for i in range(100, 165)]
    residents = [snapshot(f"R{i}", "C001", "Assisted Living", "2025-01") for i in range(66)]
    star = make_star(spark, residents, units)
    rows = {r.community_id: r for r in reports.monthly_occupancy(star.fact_resident_month,
                                                                 star.fact_unit_snapshot).collect()}
    assert rows["C001"].occupancy_rate_pct == 101.54
    assert rows["C002"].occupancy_rate_pct == 0.0 and rows["C002"].occupied_residents == 0
    by_comm = {r.community_id: r.occupancy for r in reports.occupancy_by_community(
        star.dim_community, star.fact_resident_month, star.fact_unit_snapshot).collect()}
    assert abs(by_comm["C001"] - 66 / 65) < 1e-12
    assert by_comm["C002"] is None


def _trailing_star(spark, last_move: str):
    residents = []
    for month, n in (("2025-03", 3), ("2025-04", 4), ("2025-05", 5), ("2025-06", 6)):
        residents += [snapshot(f"R{i}", "C001", "Assisted Living", month) for i in range(n)]
    leases = [
        ("L1", "R1", "U1", "C001", d("2024-01-01"), d("2025-04-01"), "Financial", 1.0),
        ("L1", "R1", "U1", "C001", d("2024-01-01"), d("2025-04-01"), "Financial", 1.0),  # exported twice
        ("L2", "R2", "U2", "C001", d("2024-01-01"), d(last_move), "Other", 1.0),
        ("L3", "R3", "U3", "C001", d("2024-01-01"), d("2025-03-15"), "Other", 1.0),      # before the window
    ]
    return make_star(spark, residents, leases=leases, end="2025-12-31")


def test_trailing_move_out_rate_window(spark):
    star = _trailing_star(spark, "2025-06-29")
    row = measures.trailing_move_out_rate(star, None).collect()[0]
    assert str(row.window_start) == "2025-04-01" and str(row.window_end) == "2025-06-29"
    assert row.move_outs == 2 and row.avg_occupied_residents == 5.0 and row.move_out_rate == 0.4
    star = _trailing_star(spark, "2025-06-30")
    row = measures.trailing_move_out_rate(star, None).collect()[0]
    assert str(row.window_start) == "2025-04-02"
    assert row.move_outs == 1 and row.avg_occupied_residents == 5.5


def test_incident_counts_by_level_differ_on_purpose(spark):
    residents = [snapshot("R1", "C001", "Assisted Living", "2025-01"), snapshot("R1", "C001", "Memory Care", "2025-02")]
    incidents = [
        ("I1", "R1", "C001", d("2025-01-10"), "Fall", 2.0, "E1"),
        ("I2", "R1", "C001", d("2025-02-10"), "Fall", 2.0, "E1"),
    ]
    star = make_star(spark, residents, incidents=incidents)
    monthly = reports.incidents_by_care_level(star.fact_incident, star.fact_resident_month).collect()
    assert sorted((r.care_level, r.incident_count) for r in monthly) == [("Assisted Living", 1), ("Memory Care", 1)]
    whole = measures.incident_count_by_care_level(star.fact_resident_month, star.fact_incident).collect()
    assert sorted((r.care_level or "", r.total, r.incident_count) for r in whole) == [
        ("", True, 2), ("Assisted Living", False, 2), ("Memory Care", False, 2)]


def test_month_over_month_is_a_calendar_difference(spark):
    units = [(f"U{i}", "C001", "AL", 1.0, d(m + "-01")) for m in ("2025-01", "2025-02", "2025-03", "2025-04")
             for i in range(20)]
    residents = []
    for month, n in (("2025-01", 10), ("2025-02", 15), ("2025-04", 16)):
        residents += [snapshot(f"R{i}", "C001", "Assisted Living", month) for i in range(n)]
    star = make_star(spark, residents, units)
    rows = {str(r.month_start): r for r in measures.occupancy_month_over_month(star).collect()}
    # January has no earlier month and April follows an empty March: no rows. The
    # calendar runs through 2025, so May (no data) compares with April.
    assert set(rows) == {"2025-02-01", "2025-03-01", "2025-05-01"}
    assert abs(rows["2025-02-01"].occupancy_mom - 0.25) < 1e-12
    assert rows["2025-03-01"].occupancy is None and abs(rows["2025-03-01"].occupancy_mom + 0.75) < 1e-12
    assert abs(rows["2025-05-01"].occupancy_mom + 0.8) < 1e-12


def test_top_reasons_rank_null_last_and_count_rows(spark):
    leases = [(f"L{i}", f"R{i}", "U", "C001", d("2024-01-01"), d("2025-01-05"), reason, 1.0)
              for i, reason in enumerate(["A", "B", "C", None])]
    star = make_star(spark, leases=leases, communities=["C001"])
    rows = reports.top_move_out_reasons(star.fact_lease).orderBy("reason_rank").collect()
    assert [(r.move_out_reason, r.reason_rank, r.pct_of_moveouts) for r in rows] == [
        ("A", 1, 25.0), ("B", 2, 25.0), ("C", 3, 25.0)]
