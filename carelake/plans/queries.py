"""Entry points taking ``(spark, folder)``: each reads the export tables in
``folder``, or the tables stored there if it is a warehouse, and returns one report
or table as a DataFrame.

They are thin compositions of the operators; the operators themselves take and
return DataFrames and can be used on any source of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import estimates, latest, measures, operations, reports, security, stays
from carelake.operators.cleanse import clean_source
from carelake.operators.star import CALENDAR_SOURCES
from carelake.operators.star import dim_date as calendar_between
from carelake.plans.folder import WarehouseFolder, open_folder
from carelake.plans.rebuild import job_root, rebuild
from carelake.sources.exports import read_export_table
from carelake.sources.storage import read_table


def _star(spark: SparkSession, folder: str):
    return open_folder(spark, folder).star


# Cleaned sources -------------------------------------------------------------

def _stored_silver(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Loads and cleans one source, writes its tables and quarantine sets, and returns the cleaned table.

    A warehouse has that table already.
    """
    found = open_folder(spark, folder)
    if isinstance(found, WarehouseFolder):
        return found.silver(source)
    report = rebuild(spark, {source: read_export_table(spark, folder, source)}, job_root(spark, source), star_tables=[])
    if report.failures:
        raise RuntimeError(f"{source} was rejected: {report.failures[source]}")
    return read_table(spark, report.output_dir, "silver", f"silver_{source}")


def silver_resident_census(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "resident_census")


def silver_unit_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "unit_inventory")


def silver_incident_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "incident_reports")


def silver_care_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "care_level_changes")


def silver_lease_register(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "lease_register")


def silver_payroll_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "payroll_shifts")


def silver_online_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "online_reviews")


def silver_crm_leads(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_silver(spark, folder, "crm_leads")


# Star tables -----------------------------------------------------------------

def dim_community(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_community


def dim_date(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The calendar of the export years, or from ``start`` to ``end`` (yyyy-MM-dd)."""
    if start is None and end is None:
        return _star(spark, folder).dim_date
    found = open_folder(spark, folder)
    raw = found.silver if isinstance(found, WarehouseFolder) else found.raw
    return calendar_between([raw(s) for s in CALENDAR_SOURCES], start, end)


def dim_resident(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_resident


def dim_unit(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_unit


def fact_resident_month(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_resident_month


def fact_unit_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_unit_snapshot


def fact_incident(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_incident


def fact_lease(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_lease


def fact_shift(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_shift


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_review


def fact_lead(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_lead


# Business reports ------------------------------------------------------------

def monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.monthly_occupancy(s.fact_resident_month, s.fact_unit_snapshot)


def top_move_out_reasons(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return reports.top_move_out_reasons(_star(spark, folder).fact_lease, k=k)


def top_move_out_reasons_distinct_leases(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_move_out_reasons(_star(spark, folder).fact_lease, k=3, distinct_leases=True)


def resident_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.resident_days_by_month(s.fact_resident_month, s.dim_resident)


def incidents_by_care_level(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.incidents_by_care_level(s.fact_incident, s.fact_resident_month)


def incident_rate_by_care_level(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    days = reports.resident_days_by_month(s.fact_resident_month, s.dim_resident)
    counts = reports.incidents_by_care_level(s.fact_incident, s.fact_resident_month)
    return reports.incident_rate_by_care_level(days, counts)


def occupancy_by_community(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.occupancy_by_community(s.dim_community, s.fact_resident_month, s.fact_unit_snapshot)


def occupancy_by_month(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return reports.occupancy_by_month(s.fact_resident_month, s.fact_unit_snapshot)


def move_outs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.move_outs_by_month(_star(spark, folder).fact_lease)


def census_by_care_level_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.census_by_care_level_month(_star(spark, folder).fact_resident_month)


# Measures ----------------------------------------------------------------------

def avg_occupied_residents_by_community(spark: SparkSession, folder: str) -> DataFrame:
    return measures.avg_occupied_residents(_star(spark, folder).fact_resident_month)


def trailing_move_out_rate(spark: SparkSession, folder: str, days: int = 90, period_end: str | None = None) -> DataFrame:
    """Per community of dim_community plus an all-communities row (NULL id)."""
    s = _star(spark, folder)
    rows = measures.as_group_column(
        measures.trailing_move_out_rate(s, "community_id", days, period_end, with_total=True), "community_id"
    )
    return rows.select("community_id", "window_start", "window_end", "move_outs", "avg_occupied_residents",
                       "move_out_rate")


def resident_days_measure(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return measures.resident_days_measure(s.fact_resident_month, s.dim_resident)


def incident_count_by_care_level(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return measures.incident_count_by_care_level(s.fact_resident_month, s.fact_incident)


def incident_rate_by_care_level_period(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return measures.incident_rate_by_care_level_period(s.fact_resident_month, s.fact_incident, s.dim_resident)


def occupancy_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.occupancy_month_over_month(_star(spark, folder))


def occupancy_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.occupancy_by_region_month(_star(spark, folder))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.headline_kpis(_star(spark, folder), None).drop("_g")


def kpis_by_region_for_period(spark: SparkSession, folder: str, period_start: str | None = None,
                              period_end: str | None = None) -> DataFrame:
    """Headline KPIs per region; the default period is the whole calendar."""
    s = _star(spark, folder)
    rows = measures.headline_kpis(s, "region", period_start, period_end, within_calendar=True)
    return measures.as_group_column(rows, "region").select(
        "region", "occupancy", "trailing_move_out_rate", "incident_rate", "occupied_residents"
    )


# Row security --------------------------------------------------------------------

# Users the security reports are shown for when no user is named: a regional
# director (region role) and a community director (community role).
EXAMPLE_REGION_USER = "ops.sw@example.com"
EXAMPLE_COMMUNITY_USER = "ed.c007@example.com"


def _visible(spark: SparkSession, folder: str, role: str, email: str):
    f = open_folder(spark, folder)
    star = f.star
    if role == "region":
        visible = security.visible_by_region(star.dim_community, f.access("region_access"), email)
    elif role == "community":
        visible = security.visible_by_community(star.dim_community, f.access("community_access"), email)
    else:
        raise ValueError(f"role must be 'region' or 'community', not {role!r}")
    return star, visible


def secure_by_region(spark: SparkSession, folder: str, email: str = EXAMPLE_REGION_USER) -> DataFrame:
    return _visible(spark, folder, "region", email)[1]


def secure_by_community(spark: SparkSession, folder: str, email: str = EXAMPLE_COMMUNITY_USER) -> DataFrame:
    return _visible(spark, folder, "community", email)[1]


def secure_resident_roster(spark: SparkSession, folder: str, email: str = EXAMPLE_REGION_USER,
                           role: str = "region") -> DataFrame:
    star, visible = _visible(spark, folder, role, email)
    return security.restrict(star.dim_resident, visible)


def executive_kpis_for_user(spark: SparkSession, folder: str, email: str = EXAMPLE_REGION_USER,
                            role: str = "region") -> DataFrame:
    star, visible = _visible(spark, folder, role, email)
    return measures.headline_kpis(security.secure_star(star, visible), None).drop("_g")


# Operations ------------------------------------------------------------------------

def labor_cost_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.labor_cost_by_community_month(_star(spark, folder).fact_shift)


def employee_hours_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.employee_hours_by_month(_star(spark, folder).fact_shift)


def labor_hours_per_resident_day(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    days = measures.resident_days_measure(s.fact_resident_month, s.dim_resident)
    return operations.labor_hours_per_resident_day(s.fact_shift, days)


def review_scores_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.review_scores_by_community_month(_star(spark, folder).fact_review)


def lead_funnel_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    current = latest.latest_leads(open_folder(spark, folder).silver("crm_leads"))
    return operations.lead_funnel_by_community_month(current)


def lead_funnel_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return operations.lead_funnel_date_anomalies(open_folder(spark, folder).silver("crm_leads"))


def care_level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.care_level_transitions(open_folder(spark, folder).silver("care_level_changes"))


def rent_by_unit_type_month(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rent_by_unit_type_month(_star(spark, folder).fact_unit_snapshot)


def incident_mix_by_type_severity(spark: SparkSession, folder: str) -> DataFrame:
    return operations.incident_mix_by_type_severity(_star(spark, folder).fact_incident)


def lease_repeat_exports(spark: SparkSession, folder: str) -> DataFrame:
    return operations.lease_repeat_exports(open_folder(spark, folder).silver("lease_register"))


def lead_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return operations.lead_id_collisions(open_folder(spark, folder).silver("crm_leads"))


def late_arrivals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    f = open_folder(spark, folder)
    out = None
    for source, column in operations.EVENT_DATE_COLUMNS.items():
        part = operations.late_arrivals(f.silver(source), column)
        out = part if out is None else out.unionByName(part)
    return out


# Estimates -----------------------------------------------------------------------

def approx_distinct_residents_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_residents_by_month(_star(spark, folder).fact_resident_month)


def approx_distinct_employees_by_community_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_employees_by_community_month(_star(spark, folder).fact_shift)


def approx_rent_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_rent_quantiles(_star(spark, folder).fact_unit_snapshot)


# Added reports ---------------------------------------------------------------------

def incident_rate_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.incident_rate_by_region_month(_star(spark, folder))


def labor_cost_per_resident_day(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    days = measures.resident_days_measure(s.fact_resident_month, s.dim_resident)
    return operations.labor_cost_per_resident_day(s.fact_shift, days)


# Stays, leases, leads and reviews --------------------------------------------------------

def length_of_stay(spark: SparkSession, folder: str, date_formats: Sequence[str] = ("yyyy-MM-dd", "MM/dd/yyyy")) -> DataFrame:
    """Reads the census with all its date formats; a warehouse has dates already, in the formats it was loaded with."""
    found = open_folder(spark, folder)
    if isinstance(found, WarehouseFolder):
        return stays.length_of_stay(found.silver("resident_census"))
    return stays.length_of_stay(clean_source("resident_census", found.bronze("resident_census"), date_formats).silver)


def _leases(spark: SparkSession, folder: str):
    found = open_folder(spark, folder)
    return found.star, latest.latest_leases(found.silver("lease_register"))


def census_lease_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    star, leases = _leases(spark, folder)
    return stays.census_lease_conflicts(star.dim_resident, leases, star.fact_resident_month)


def move_out_reasons_by_care_level(spark: SparkSession, folder: str) -> DataFrame:
    star, leases = _leases(spark, folder)
    return stays.move_out_reasons_by_care_level(leases, star.fact_resident_month)


def lease_rate_vs_asking_rent(spark: SparkSession, folder: str) -> DataFrame:
    star, leases = _leases(spark, folder)
    return stays.lease_rate_vs_asking_rent(leases, star.fact_unit_snapshot, star.dim_unit)


def lead_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return stays.lead_conversion_by_source(latest.latest_leads(open_folder(spark, folder).silver("crm_leads")))


def review_response_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return stays.review_response_backlog(_star(spark, folder).fact_review)


def unit_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    found = open_folder(spark, folder)
    files = found.silver("lease_register") if isinstance(found, WarehouseFolder) else found.raw("lease_register")
    star, leases = found.star, latest.latest_leases(found.silver("lease_register"))
    return stays.unit_vacancies(leases, star.dim_unit, files.select("source_file"))
