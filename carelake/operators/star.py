"""Silver -> gold: five dimensions and seven facts.

Relationships run one way, from a dimension to the facts that carry its key:
every fact has ``community_id``; ``fact_resident_month`` and ``fact_unit_snapshot``
are dated by ``snapshot_date``, incidents by ``incident_date``, leases by
``move_out_date``, shifts by ``shift_date``, reviews by ``review_date`` and leads
by ``created_date``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.calendar import export_month, export_month_date, export_month_strict

# State and region of each community (ids outside this table have neither).
COMMUNITY_GEOGRAPHY = [
    ("Oregon", "Pacific Northwest", ["C001", "C002", "C003", "C004", "C005"]),
    ("Arizona", "Southwest", ["C006", "C007", "C008", "C009"]),
    ("Texas", "South", ["C010", "C011", "C012", "C013", "C014"]),
]

# Sources whose community ids make up dim_community.
COMMUNITY_SOURCES = [
    "resident_census", "incident_reports", "unit_inventory", "lease_register",
    "payroll_shifts", "online_reviews", "crm_leads",
]

# Sources whose export months set the default calendar span.
CALENDAR_SOURCES = ["resident_census", "unit_inventory"]

STAR_TABLES = [
    "dim_community", "dim_date", "dim_resident", "dim_unit", "dim_care_level",
    "fact_resident_month", "fact_incident", "fact_lease", "fact_shift",
    "fact_review", "fact_lead", "fact_unit_snapshot",
]

# Which source feeds each fact.
FACT_SOURCES = {
    "fact_resident_month": "resident_census",
    "fact_unit_snapshot": "unit_inventory",
    "fact_incident": "incident_reports",
    "fact_lease": "lease_register",
    "fact_shift": "payroll_shifts",
    "fact_review": "online_reviews",
    "fact_lead": "crm_leads",
}

# Date key of each fact for period filters.
FACT_DATE_KEYS = {
    "fact_resident_month": "snapshot_date",
    "fact_unit_snapshot": "snapshot_date",
    "fact_incident": "incident_date",
    "fact_lease": "move_out_date",
    "fact_shift": "shift_date",
    "fact_review": "review_date",
    "fact_lead": "created_date",
}


def _geo(c: Column, pick: int) -> Column:
    expr = None
    for state, region, ids in COMMUNITY_GEOGRAPHY:
        value = state if pick == 0 else region
        expr = F.when(c.isin(ids), F.lit(value)) if expr is None else expr.when(c.isin(ids), F.lit(value))
    return expr.otherwise(F.lit(None).cast("string"))


def community_state(c: Column) -> Column:
    return _geo(c, 0)


def community_region(c: Column) -> Column:
    return _geo(c, 1)


def dim_community(silver_sources: list[DataFrame]) -> DataFrame:
    """Distinct non-null community ids across the sources, with state and region.

    One distinct aggregation over the union: each input is pre-aggregated
    map-side, so only a handful of ids per partition are shuffled.
    """
    ids = None
    for df in silver_sources:
        part = df.select("community_id").filter(F.col("community_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.distinct()
    c = F.col("community_id")
    return ids.select(c, community_state(c).alias("state"), community_region(c).alias("region"))


def calendar(start: Column, end: Column, anchor: DataFrame) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``anchor`` is a one-row frame the bounds are evaluated on.
    """
    days = anchor.select(F.explode(F.sequence(start, end)).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start"),
    )


def dim_date(raw_sources: list[DataFrame], start: str | None = None, end: str | None = None) -> DataFrame:
    """Calendar over the export years: 1 January of the earliest year named in the
    sources' file names to 31 December of the latest, unless ``start``/``end``
    (``yyyy-MM-dd``) are given."""
    months = None
    for df in raw_sources:
        part = df.select(export_month("source_file").alias("m"))
        months = part if months is None else months.unionByName(part)
    span = months.agg(
        F.min(F.substring("m", 1, 4).cast("int")).alias("y0"),
        F.max(F.substring("m", 1, 4).cast("int")).alias("y1"),
    )
    lo = F.to_date(F.lit(start)) if start else F.make_date(F.col("y0"), F.lit(1), F.lit(1))
    hi = F.to_date(F.lit(end)) if end else F.make_date(F.col("y1"), F.lit(12), F.lit(31))
    return calendar(lo, hi, span)


def earliest_known(attr: str) -> Column:
    """Per group: the non-null value of the row whose file name sorts first; the
    smallest if that file holds several; NULL when all are NULL."""
    return F.min(F.when(F.col(attr).isNotNull(), F.struct(F.col("source_file"), F.col(attr))))[attr]


def dim_resident(silver_residents: DataFrame) -> DataFrame:
    """One row per resident: earliest known attributes, earliest admission, latest discharge."""
    return silver_residents.groupBy("resident_id").agg(
        *[earliest_known(a).alias(a) for a in ["community_id", "first_name", "last_name", "dob", "gender"]],
        F.min("admit_date").alias("admit_date"),
        F.max("discharge_date").alias("discharge_date"),
    )


def dim_unit(silver_units: DataFrame) -> DataFrame:
    """One row per unit with its earliest known community and unit type."""
    return silver_units.groupBy("unit_id").agg(
        earliest_known("community_id").alias("community_id"),
        earliest_known("unit_type").alias("unit_type"),
    )


def dim_care_level(spark: SparkSession) -> DataFrame:
    from carelake.functions.parsing import CARE_LEVELS

    return spark.createDataFrame([(lvl,) for lvl in CARE_LEVELS], "care_level string")


def fact_resident_month(silver_residents: DataFrame, *extra: str) -> DataFrame:
    """Each snapshot row dated by the month in its export file name.

    ``extra`` names further columns to carry along (as every fact builder allows).
    """
    month = export_month_strict("source_file")
    return silver_residents.select(
        "resident_id", "community_id", "care_level", "acuity_score",
        month.alias("snapshot_month"), export_month_date(month).alias("snapshot_date"), *extra,
    )


def fact_unit_snapshot(silver_units: DataFrame, *extra: str) -> DataFrame:
    return silver_units.select("unit_id", "community_id", "unit_type", "monthly_rent", "snapshot_date", *extra)


def fact_incident(silver_incidents: DataFrame, *extra: str) -> DataFrame:
    return silver_incidents.select(
        "incident_id", "resident_id", "community_id", "incident_date", "incident_type", "severity", "reported_by",
        *extra,
    )


def fact_lease(silver_leases: DataFrame, *extra: str) -> DataFrame:
    return silver_leases.select(
        "lease_id", "resident_id", "unit_id", "community_id", "move_in_date", "move_out_date",
        "move_out_reason", "monthly_rate", *extra,
    )


def fact_shift(silver_shifts: DataFrame, *extra: str) -> DataFrame:
    """Shifts with ``labor_cost = hours_worked * hourly_rate``, unrounded, NULL-propagating."""
    return silver_shifts.select(
        "shift_id", "community_id", "employee_id", "role", "shift_date", "hours_worked", "hourly_rate",
        (F.col("hours_worked") * F.col("hourly_rate")).alias("labor_cost"), *extra,
    )


def fact_review(silver_reviews: DataFrame, *extra: str) -> DataFrame:
    return silver_reviews.select(
        "review_id", "community_id", "review_date", "rating", "review_text", "response_text", "responded_at",
        *extra,
    )


def fact_lead(silver_leads: DataFrame, *extra: str) -> DataFrame:
    return silver_leads.select(
        "lead_id", "community_id", "lead_source", "created_date", "tour_date", "deposit_date",
        "move_in_date", "status", "lost_reason", *extra,
    )


class Star:
    """The gold star, each table built on first use from per-source silver frames.

    ``silver(source)`` and ``raw(source)`` return a source's cleaned and raw rows.
    ``community_ids(source)`` may give a cheaper projection with the same distinct
    community ids as the cleaned rows. Tables can also be supplied directly (``Star.from_tables``), for instance when
    they were read back from storage or restricted by row security.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver: Callable[[str], DataFrame] | None = None,
        raw: Callable[[str], DataFrame] | None = None,
        calendar_span: tuple[str | None, str | None] = (None, None),
        community_ids: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self._silver = silver
        self._raw = raw
        self._community_ids = community_ids or (lambda s: self._silver(s).select("community_id"))
        self._span = calendar_span
        self._given: dict[str, DataFrame] = {}
        # Set by slicers: the leases whose latest move-out anchors the trailing window.
        self.unsliced_leases: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> Star:
        star = cls(spark)
        star._given = dict(tables)
        return star

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in STAR_TABLES}

    def replace(self, **tables: DataFrame) -> Star:
        """A star sharing this one's tables except those given."""
        merged = {n: self.table(n) for n in STAR_TABLES if n not in tables}
        merged.update(tables)
        return Star.from_tables(self.spark, merged)

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._given:
            self._given[name] = build()
        return self._given[name]

    @property
    def dim_community(self) -> DataFrame:
        return self._get("dim_community", lambda: dim_community([self._community_ids(s) for s in COMMUNITY_SOURCES]))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date([self._raw(s) for s in CALENDAR_SOURCES], *self._span))

    @property
    def dim_resident(self) -> DataFrame:
        return self._get("dim_resident", lambda: dim_resident(self._silver("resident_census")))

    @property
    def dim_unit(self) -> DataFrame:
        return self._get("dim_unit", lambda: dim_unit(self._silver("unit_inventory")))

    @property
    def dim_care_level(self) -> DataFrame:
        return self._get("dim_care_level", lambda: dim_care_level(self.spark))

    @property
    def fact_resident_month(self) -> DataFrame:
        return self._get("fact_resident_month", lambda: fact_resident_month(self._silver("resident_census")))

    @property
    def fact_unit_snapshot(self) -> DataFrame:
        return self._get("fact_unit_snapshot", lambda: fact_unit_snapshot(self._silver("unit_inventory")))

    @property
    def fact_incident(self) -> DataFrame:
        return self._get("fact_incident", lambda: fact_incident(self._silver("incident_reports")))

    @property
    def fact_lease(self) -> DataFrame:
        return self._get("fact_lease", lambda: fact_lease(self._silver("lease_register")))

    @property
    def fact_shift(self) -> DataFrame:
        return self._get("fact_shift", lambda: fact_shift(self._silver("payroll_shifts")))

    @property
    def fact_review(self) -> DataFrame:
        return self._get("fact_review", lambda: fact_review(self._silver("online_reviews")))

    @property
    def fact_lead(self) -> DataFrame:
        return self._get("fact_lead", lambda: fact_lead(self._silver("crm_leads")))
