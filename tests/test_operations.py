"""Operational reports on a few rows, with results worked out by hand. All rows are made up."""

from carelake.operators import operations
from tests.stars import FI, FR, FS, FUS, d

JAN, FEB = d("2025-01-01"), d("2025-02-01")
LEADS = ("lead_id string, community_id string, created_date date, tour_date date, deposit_date date, "
         "move_in_date date, status string, source_file string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _shifts(spark):
    return spark.createDataFrame([
        ("s1", "C001", "e1", "RN", d("2025-01-03"), 8.0, 40.0, 320.0),
        ("s2", "C001", "e1", "RN", d("2025-01-31"), 4.0, None, None),
        ("s3", "C002", "e1", "RN", d("2025-01-31"), 2.0, 50.0, 100.0),
        ("s4", "C001", "e2", "Cook", d("2025-02-01"), 6.0, 20.0, 120.0),
    ], FS)


def test_labor_by_community_and_by_employee(spark):
    assert _rows(operations.labor_cost_by_community_month(_shifts(spark))) == [
        ("C001", JAN, "RN", 2, 12.0, 320.0, 1), ("C001", FEB, "Cook", 1, 6.0, 120.0, 0), ("C002", JAN, "RN", 1, 2.0, 100.0, 0)]
    assert _rows(operations.employee_hours_by_month(_shifts(spark))) == [
        ("e1", JAN, 3, 14.0, 420.0, 2), ("e2", FEB, 1, 6.0, 120.0, 1)]


def test_labor_per_resident_day_keeps_months_without_shifts_or_days(spark):
    days = spark.createDataFrame(
        [("C001", "a", JAN, 10), ("C001", None, JAN, 14), ("C001", "a", FEB, 0), ("C003", "a", JAN, 5), (None, "a", JAN, 9)],
        "community_id string, care_level string, month_start date, resident_days long")
    assert _rows(operations.labor_hours_per_resident_day(_shifts(spark), days)) == [
        ("C001", JAN, 12.0, 24, 0.5), ("C001", FEB, 6.0, 0, None), ("C003", JAN, 0.0, 5, 0.0)]
    assert _rows(operations.labor_cost_per_resident_day(_shifts(spark), days)) == [
        ("C001", JAN, 320.0, 1, 24, 320.0 / 24), ("C001", FEB, 120.0, 0, 0, None), ("C003", JAN, 0.0, 0, 5, 0.0)]


def test_review_scores_count_only_answered_reviews_in_the_delay(spark):
    reviews = spark.createDataFrame([
        ("r1", "C001", d("2025-01-02"), 5.0, "good", "thanks", d("2025-01-06")),
        ("r2", "C001", d("2025-01-20"), 2.0, "bad", None, None),
    ], FR)
    assert _rows(operations.review_scores_by_community_month(reviews)) == [("C001", JAN, 2, 3.5, 1, 0.5, 4.0)]


def _leads(spark):
    return spark.createDataFrame([
        ("l1", "C001", d("2025-01-02"), d("2025-01-01"), d("2025-01-09"), None, "Won", "crm_leads_2025_01.csv"),
        ("l2", "C001", d("2025-01-05"), None, d("2025-01-07"), None, "won", "crm_leads_2025_01.csv"),
        ("l2", "C002", d("2025-02-05"), None, None, None, "Open", "crm_leads_2025_01.csv"),
        ("l3", "C001", None, None, None, None, None, "crm_leads_2025_02.csv"),
    ], LEADS)


def test_lead_funnel_and_its_anomalies(spark):
    assert _rows(operations.lead_funnel_by_community_month(_leads(spark))) == [
        ("C001", None, 1, 0, 0, 0, 0, 0, 0, 1), ("C001", JAN, 2, 1, 2, 0, 1, 0, 0, 1), ("C002", FEB, 1, 0, 0, 0, 0, 0, 1, 0)]
    found = operations.lead_funnel_date_anomalies(_leads(spark)).select("lead_id", "problem", "first_date", "second_date")
    assert _rows(found) == [
        ("l1", "tour_before_created", d("2025-01-01"), d("2025-01-02")), ("l2", "deposit_without_tour", d("2025-01-07"), None)]


def test_lead_id_collisions_and_late_rows(spark):
    assert _rows(operations.lead_id_collisions(_leads(spark))) == [("l2", 2, 2)]
    assert _rows(operations.late_arrivals(_leads(spark), "created_date")) == [
        ("crm_leads", "2025_01", 3, 0, 1, 0), ("crm_leads", "2025_02", 1, 0, 0, 1)]


def test_repeated_leases_tell_changed_from_equal_exports(spark):
    leases = spark.createDataFrame([
        ("a", None, "1.csv"), ("a", None, "2.csv"), ("b", None, "1.csv"), ("b", d("2025-01-05"), "1.csv"), ("c", None, "1.csv"),
    ], "lease_id string, move_out_date date, source_file string")
    assert _rows(operations.lease_repeat_exports(leases)) == [("a", 2, 2, 0, False), ("b", 2, 1, 1, True)]


def test_transitions_rents_and_incident_mix(spark):
    changes = spark.createDataFrame(
        [("r1", d("2025-01-05"), "AL", "MC", "fall"), ("r1", d("2025-01-09"), "AL", "MC", "fall"), ("r2", d("2025-02-09"), None, "MC", None)],
        "resident_id string, change_date date, previous_level string, new_level string, reason string")
    assert _rows(operations.care_level_transitions(changes)) == [(JAN, "AL", "MC", "fall", 2, 1), (FEB, None, "MC", None, 1, 1)]
    units = spark.createDataFrame([("u1", "C001", "Studio", 1000.0, JAN), ("u1", "C001", "Studio", 2000.0, JAN), ("u2", "C001", "Studio", None, JAN)], FUS)
    assert _rows(operations.rent_by_unit_type_month(units)) == [("C001", "Studio", JAN, 2, 1500.0, 1000.0, 2000.0)]
    incidents = spark.createDataFrame([("i1", "r1", "C001", JAN, "Fall", 2.0, "x"), ("i1", "r1", "C001", FEB, "Fall", 2.0, "x")], FI)
    assert _rows(operations.incident_mix_by_type_severity(incidents)) == [("C001", "Fall", 2.0, 2, 1)]
