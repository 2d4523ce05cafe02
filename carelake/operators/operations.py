"""Operational analytics: labor, reviews, sales funnel, care transitions, rents,
incident mix, and data-quality finders (repeat exports, id collisions, late rows).

All are keyed aggregations with map-side combine. Keys such as the shared
agency-staff employee id can hold a large share of rows; sums and counts are
combined per partition before the shuffle, so a hot key costs one small record
per partition, and distinct counts are planned with the counted id in the first
shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.calendar import export_month, month_start
from carelake.sources.exports import source_name


def labor_cost_by_community_month(fact_shift: DataFrame) -> DataFrame:
    """Shifts, hours and labor cost per community, month and role (repeats counted)."""
    return fact_shift.groupBy("community_id", month_start("shift_date").alias("month_start"), "role").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("hours_worked").alias("hours"),
        F.sum("labor_cost").alias("labor_cost"),
        F.count_if(F.col("labor_cost").isNull()).cast("long").alias("unpriced_shifts"),
    )


def employee_hours_by_month(fact_shift: DataFrame) -> DataFrame:
    """Hours, shifts, cost and communities worked per employee and month."""
    return fact_shift.groupBy("employee_id", month_start("shift_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("hours_worked").alias("hours"),
        F.sum("labor_cost").alias("labor_cost"),
        F.count_distinct("community_id").alias("communities"),
    )


def labor_hours_per_resident_day(fact_shift: DataFrame, resident_days: DataFrame) -> DataFrame:
    """Worked hours per resident-day per community and month.

    ``resident_days`` is the resident-days measure per community, care level and
    month; it is summed over care levels, and shifts are summed per community and
    month before the two meet.
    """
    days = (
        resident_days.filter(F.col("community_id").isNotNull())
        .groupBy("community_id", "month_start")
        .agg(F.sum("resident_days").cast("long").alias("resident_days"))
    )
    hours = fact_shift.groupBy("community_id", month_start("shift_date").alias("month_start")).agg(
        F.sum("hours_worked").alias("_hours")
    )
    joined = days.join(hours, ["community_id", "month_start"], "left")
    h = F.coalesce(F.col("_hours"), F.lit(0.0))
    d = F.col("resident_days")
    return joined.select(
        "community_id", "month_start", h.alias("hours"), d,
        F.when(d != 0, h / d).alias("hours_per_resident_day"),
    )


def review_scores_by_community_month(fact_review: DataFrame) -> DataFrame:
    """Review volume, mean rating, response rate and mean response delay."""
    delay = F.datediff("responded_at", "review_date")
    g = fact_review.groupBy("community_id", month_start("review_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count("response_text").alias("responded"),
        F.avg(delay).alias("avg_response_days"),
    )
    return g.select(
        "community_id", "month_start", "reviews", "avg_rating", "responded",
        (F.col("responded") / F.col("reviews")).alias("response_rate"),
        "avg_response_days",
    )


def lead_funnel_by_community_month(current_leads: DataFrame) -> DataFrame:
    """Leads, tours, deposits, move-ins and outcomes per community and creation month,
    over the current state of each lead. Status must match exactly to count as an
    outcome; anything else (mis-cased, padded, NULL) is ``other_status``."""
    s = F.col("status")
    won, lost, opened = s == "Won", s == "Lost", s == "Open"
    return current_leads.groupBy("community_id", month_start("created_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("tour_date").alias("tours"),
        F.count("deposit_date").alias("deposits"),
        F.count("move_in_date").alias("move_ins"),
        F.count_if(won).cast("long").alias("won"),
        F.count_if(lost).cast("long").alias("lost"),
        F.count_if(opened).cast("long").alias("open"),
        F.count_if(~F.coalesce(won | lost | opened, F.lit(False))).cast("long").alias("other_status"),
    )


# Funnel checks: problem name, the step's date, the date of the step before it,
# and the check: "before" (the step is dated earlier than the step before it)
# or "without" (the step is dated while the step before it is missing).
FUNNEL_CHECKS = [
    ("tour_before_created", "tour_date", "created_date", "before"),
    ("deposit_before_tour", "deposit_date", "tour_date", "before"),
    ("move_in_before_deposit", "move_in_date", "deposit_date", "before"),
    ("deposit_without_tour", "deposit_date", "tour_date", "without"),
    ("move_in_without_deposit", "move_in_date", "deposit_date", "without"),
]


def lead_funnel_date_anomalies(silver_leads: DataFrame) -> DataFrame:
    """One row per lead row and funnel problem: a step dated before the step it
    follows, or a step present while the step before it is missing."""
    checks = []
    for problem, first, second, kind in FUNNEL_CHECKS:
        a, b = F.col(first), F.col(second)
        hit = (a < b) if kind == "before" else (a.isNotNull() & b.isNull())
        checks.append(
            F.when(F.coalesce(hit, F.lit(False)),
                   F.struct(F.lit(problem).alias("problem"), a.alias("first_date"), b.alias("second_date")))
        )
    found = silver_leads.select(
        "lead_id", "source_file", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p")
    )
    return found.select("lead_id", "source_file", "p.problem", "p.first_date", "p.second_date")


def care_level_transitions(silver_changes: DataFrame) -> DataFrame:
    """Care-level changes by month, previous and new level and reason."""
    return silver_changes.groupBy(
        month_start("change_date").alias("month_start"), "previous_level", "new_level", "reason"
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("resident_id").alias("residents"))


def rent_by_unit_type_month(fact_unit_snapshot: DataFrame) -> DataFrame:
    """Distinct units and asking rents per community, unit type and snapshot date."""
    return fact_unit_snapshot.groupBy("community_id", "unit_type", "snapshot_date").agg(
        F.count_distinct("unit_id").alias("units"),
        F.avg("monthly_rent").alias("avg_rent"),
        F.min("monthly_rent").alias("min_rent"),
        F.max("monthly_rent").alias("max_rent"),
    )


def incident_mix_by_type_severity(fact_incident: DataFrame) -> DataFrame:
    """Incident rows and distinct incidents per community, type and severity."""
    return fact_incident.groupBy("community_id", "incident_type", "severity").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("incident_id").alias("incidents")
    )


def lease_repeat_exports(silver_leases: DataFrame) -> DataFrame:
    """Leases exported more than once, with how often, in how many files, how many
    rows carry a move-out, and whether the exports differ beyond the file name.

    Differences are found by counting distinct row contents (NULL equal to NULL)
    per lease, via a hash of a struct, not by comparing rows pairwise.
    """
    content = [c for c in silver_leases.columns if c not in ("lease_id", "source_file")]
    versions = (
        silver_leases.select("lease_id", F.struct(*content).alias("_content"))
        .groupBy("lease_id", "_content")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    changed = versions.groupBy("lease_id").agg((F.count(F.lit(1)) > 1).alias("changed"))
    stats = silver_leases.groupBy("lease_id").agg(
        F.count(F.lit(1)).alias("exports"),
        F.count_distinct("source_file").alias("files"),
        F.count("move_out_date").alias("moveout_rows"),
    ).filter(F.col("exports") > 1)
    return stats.join(changed, "lease_id").select("lease_id", "exports", "files", "moveout_rows", "changed")


def lead_id_collisions(silver_leads: DataFrame) -> DataFrame:
    """Lead ids carried by more than one lead ``(lead_id, community_id, created_date)``."""
    leads = silver_leads.groupBy("lead_id", "community_id", "created_date").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        leads.groupBy("lead_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum("_rows").cast("long").alias("rows"))
        .filter(F.col("leads") > 1)
    )


# Event date of each source, used to spot rows describing another month than
# the export they arrived in.
EVENT_DATE_COLUMNS = {
    "unit_inventory": "snapshot_date",
    "incident_reports": "incident_date",
    "care_level_changes": "change_date",
    "payroll_shifts": "shift_date",
    "online_reviews": "review_date",
    "crm_leads": "created_date",
}


def late_arrivals(silver: DataFrame, event_date: str) -> DataFrame:
    """Per export file month: rows, rows about an earlier month (late), a later month
    (future) and undated rows."""
    em = export_month("source_file")
    ev = F.date_format(F.col(event_date), "yyyy_MM")
    return silver.groupBy(source_name("source_file").alias("source_name"), em.alias("export_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ev < em).cast("long").alias("late_rows"),
        F.count_if(ev > em).cast("long").alias("future_rows"),
        F.count_if(F.col(event_date).isNull()).cast("long").alias("undated_rows"),
    )


def labor_cost_per_resident_day(fact_shift: DataFrame, resident_days: DataFrame) -> DataFrame:
    """Labor cost per resident-day per community and month (the cost side of staffing).

    One row per community and month of the resident-days measure; cost is the sum
    of known shift costs (0 when none); NULL per resident-day when there are no
    resident-days. Shifts are summed per community and month before the join.
    """
    days = (
        resident_days.filter(F.col("community_id").isNotNull())
        .groupBy("community_id", "month_start")
        .agg(F.sum("resident_days").cast("long").alias("resident_days"))
    )
    cost = fact_shift.groupBy("community_id", month_start("shift_date").alias("month_start")).agg(
        F.sum("labor_cost").alias("_cost"), F.count_if(F.col("labor_cost").isNull()).cast("long").alias("_unpriced")
    )
    joined = days.join(cost, ["community_id", "month_start"], "left")
    c = F.coalesce(F.col("_cost"), F.lit(0.0))
    d = F.col("resident_days")
    return joined.select(
        "community_id", "month_start", c.alias("labor_cost"),
        F.coalesce(F.col("_unpriced"), F.lit(0)).cast("long").alias("unpriced_shifts"), d,
        F.when(d != 0, c / d).alias("cost_per_resident_day"),
    )
