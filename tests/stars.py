"""Small hand-built stars for measure tests."""

from __future__ import annotations

import datetime as dt

from carelake.operators.star import STAR_TABLES, Star, calendar, community_region, community_state
from pyspark.sql import functions as F

FRM = "resident_id string, community_id string, care_level string, acuity_score double, snapshot_month string, snapshot_date date"
FUS = "unit_id string, community_id string, unit_type string, monthly_rent double, snapshot_date date"
FI = ("incident_id string, resident_id string, community_id string, incident_date date, incident_type string, "
      "severity double, reported_by string")
FL = ("lease_id string, resident_id string, unit_id string, community_id string, move_in_date date, "
      "move_out_date date, move_out_reason string, monthly_rate double")
DR = ("resident_id string, community_id string, first_name string, last_name string, dob date, gender string, "
      "admit_date date, discharge_date date")
DU = "unit_id string, community_id string, unit_type string"
FS = ("shift_id string, community_id string, employee_id string, role string, shift_date date, hours_worked double, "
      "hourly_rate double, labor_cost double")
FR = ("review_id string, community_id string, review_date date, rating double, review_text string, "
      "response_text string, responded_at date")
FLD = ("lead_id string, community_id string, lead_source string, created_date date, tour_date date, "
       "deposit_date date, move_in_date date, status string, lost_reason string")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def snapshot(resident: str, community: str, level: str | None, month: str):
    return (resident, community, level, None, month.replace("-", "_")[:7], d(month + "-01"))


def make_star(spark, residents=(), units=(), incidents=(), leases=(), dim_residents=(), communities=None,
              start="2024-01-01", end="2025-12-31") -> Star:
    frm = spark.createDataFrame(list(residents), FRM)
    fus = spark.createDataFrame(list(units), FUS)
    ids = communities or sorted({r[1] for r in residents} | {u[1] for u in units})
    dc = spark.createDataFrame([(c,) for c in ids], "community_id string")
    dc = dc.select("community_id", community_state(F.col("community_id")).alias("state"),
                   community_region(F.col("community_id")).alias("region"))
    tables = {
        "dim_community": dc,
        "dim_date": calendar(F.to_date(F.lit(start)), F.to_date(F.lit(end)), spark.range(1)),
        "dim_resident": spark.createDataFrame(list(dim_residents), DR),
        "dim_unit": spark.createDataFrame([], DU),
        "dim_care_level": spark.createDataFrame([("Independent Living",), ("Assisted Living",), ("Memory Care",)],
                                                "care_level string"),
        "fact_resident_month": frm,
        "fact_unit_snapshot": fus,
        "fact_incident": spark.createDataFrame(list(incidents), FI),
        "fact_lease": spark.createDataFrame(list(leases), FL),
        "fact_shift": spark.createDataFrame([], FS),
        "fact_review": spark.createDataFrame([], FR),
        "fact_lead": spark.createDataFrame([], FLD),
    }
    assert set(tables) == set(STAR_TABLES)
    return Star.from_tables(spark, tables)
