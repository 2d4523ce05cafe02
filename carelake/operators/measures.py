"""Dashboard measures as DataFrame functions.

A measure is evaluated per group of a dimension attribute (``community_id``,
``state`` or ``region``; ``None`` for all data) under optional filters. Facts
reach dimension attributes through ``dim_community``, which holds at most one
row per valid community id, so attaching attributes is a broadcast join with a
proven size bound. Every fact is reduced to its group grain before facts meet.

Measures that are fractions are unrounded; "per 100" rates are multiplied by
100 but not rounded. An empty count is blank: fractions over it are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.calendar import month_start
from carelake.functions.rates import fraction
from carelake.operators.reports import stay_days
from carelake.operators.star import Star

ALL = "_all"


def _grouped(fact: DataFrame, dim_community: DataFrame, by: str | None) -> DataFrame:
    """The fact with a ``_g`` group column: the community's attribute ``by``, or one
    constant group. With an attribute, facts of unknown or NULL communities drop out."""
    if by is None:
        return fact.withColumn("_g", F.lit(ALL))
    if by == "community_id":
        keys = dim_community.select(F.col("community_id"), F.col("community_id").alias("_g"))
    else:
        keys = dim_community.select("community_id", F.col(by).alias("_g"))
    return fact.join(F.broadcast(keys), "community_id").filter(F.col("_g").isNotNull())


def _groups(dim_community: DataFrame, by: str | None) -> DataFrame:
    """Every group the result should have a row for."""
    if by is None:
        return dim_community.sparkSession.range(1).select(F.lit(ALL).alias("_g"))
    return dim_community.select(F.col(by).alias("_g")).filter(F.col("_g").isNotNull()).distinct()


def _in_period(df: DataFrame, date_col: str, start: str | None, end: str | None,
               calendar: DataFrame | None = None) -> DataFrame:
    """Rows whose date key lies in ``[start, end]``.

    With ``calendar`` (a one-row frame of ``_lo, _hi``) the open ends default to the
    calendar's span, so undated rows and rows outside the calendar drop out.
    Without it an open end does not filter.
    """
    if calendar is not None:
        lo = F.to_date(F.lit(start)) if start else F.col("_lo")
        hi = F.to_date(F.lit(end)) if end else F.col("_hi")
        cols = df.columns
        return df.join(F.broadcast(calendar), F.col(date_col).between(lo, hi)).select(*cols)
    if start is not None:
        df = df.filter(F.col(date_col) >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.filter(F.col(date_col) <= F.to_date(F.lit(end)))
    return df


def calendar_span(star: Star) -> DataFrame:
    """One row ``_lo, _hi``: the first and last day of the star's calendar."""
    return star.dim_date.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))


def single_row(*frames: DataFrame) -> DataFrame:
    """Puts global aggregates side by side; every input is exactly one row (a global
    aggregate without grouping), so the result is one row too."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


# Resident-days ----------------------------------------------------------------

def snapshot_days(fact_resident_month: DataFrame, dim_resident: DataFrame) -> DataFrame:
    """Every snapshot row with its days in the month: admission and discharge from
    the resident dimension, a missing admission counted from the month start."""
    stays = dim_resident.select("resident_id", "admit_date", "discharge_date")
    rows = fact_resident_month.join(stays, "resident_id", "left")
    ms = F.col("snapshot_date")
    nx = F.add_months(ms, 1)
    days = stay_days(F.coalesce(F.col("admit_date"), ms), F.col("discharge_date"), ms, nx)
    return rows.withColumn("days", days.cast("long"))


def resident_days_measure(fact_resident_month: DataFrame, dim_resident: DataFrame) -> DataFrame:
    """Resident-days per community, care level and month, over every snapshot row."""
    rows = snapshot_days(fact_resident_month, dim_resident)
    return rows.groupBy("community_id", "care_level", F.col("snapshot_date").alias("month_start")).agg(
        F.sum("days").cast("long").alias("resident_days")
    )


# Occupancy ----------------------------------------------------------------------

def avg_occupied_residents(fact_resident_month: DataFrame) -> DataFrame:
    """Mean of monthly distinct residents per community, skipping empty months,
    plus an all-communities row (NULL id) that recounts residents per month.

    One scan: a rollup over (snapshot_date, community_id) yields both the
    per-community and the all-community monthly counts.
    """
    rows = fact_resident_month.filter(F.col("community_id").isNotNull())
    monthly = (
        rows.rollup("snapshot_date", "community_id")
        .agg(F.count_distinct("resident_id").alias("monthly"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
    )
    return monthly.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("monthly").alias("avg_occupied_residents"),
    )


def occupancy_month_over_month(star: Star) -> DataFrame:
    """Per community and month: occupancy minus the previous calendar month's.

    occ(c, m) = distinct residents / distinct units of community c in month m,
    NULL when either is 0. A row exists only where the previous month has an
    occupancy, so rows are generated from the monthly occupancies themselves
    (shifted one month ahead) rather than from a community-by-month grid. An
    empty current month reads as 0.
    """
    res = (
        star.fact_resident_month.filter(F.col("snapshot_date").isNotNull())
        .groupBy("community_id", month_start("snapshot_date").alias("month_start"))
        .agg(F.count_distinct("resident_id").alias("_r"))
    )
    uni = (
        star.fact_unit_snapshot.filter(F.col("snapshot_date").isNotNull())
        .groupBy("community_id", month_start("snapshot_date").alias("month_start"))
        .agg(F.count_distinct("unit_id").alias("_u"))
    )
    occ = (
        res.join(uni, ["community_id", "month_start"], "full")
        .select("community_id", "month_start", fraction("_r", "_u").alias("occ"))
        .filter(F.col("community_id").isNotNull())
    )
    previous = occ.filter(F.col("occ").isNotNull()).select(
        "community_id",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("occ").alias("previous_occupancy"),
    )
    months = star.dim_date.select("date").filter(F.dayofmonth("date") == 1).withColumnRenamed("date", "month_start")
    communities = star.dim_community.select("community_id")
    rows = (
        previous.join(F.broadcast(communities), "community_id", "left_semi")
        .join(F.broadcast(months), "month_start", "left_semi")
        .join(occ, ["community_id", "month_start"], "left")
    )
    return rows.select(
        "community_id",
        "month_start",
        F.col("occ").alias("occupancy"),
        "previous_occupancy",
        (F.coalesce(F.col("occ"), F.lit(0.0)) - F.col("previous_occupancy")).alias("occupancy_mom"),
    )


def occupancy_by_region_month(star: Star) -> DataFrame:
    """Monthly occupancy per region; the region filter flows from communities to both
    resident and unit snapshots. Rows where at least one count is above 0."""
    geo = star.dim_community.select("community_id", "region").filter(F.col("region").isNotNull())
    res = (
        star.fact_resident_month.filter(F.col("snapshot_date").isNotNull())
        .join(F.broadcast(geo), "community_id")
        .groupBy("region", month_start("snapshot_date").alias("month_start"))
        .agg(F.count_distinct("resident_id").alias("occupied_residents"))
    )
    uni = (
        star.fact_unit_snapshot.filter(F.col("snapshot_date").isNotNull())
        .join(F.broadcast(geo), "community_id")
        .groupBy("region", month_start("snapshot_date").alias("month_start"))
        .agg(F.count_distinct("unit_id").alias("total_units"))
    )
    joined = res.join(uni, ["region", "month_start"], "full")
    occ = F.coalesce(F.col("occupied_residents"), F.lit(0)).cast("long")
    tot = F.coalesce(F.col("total_units"), F.lit(0)).cast("long")
    return joined.select(
        "region", "month_start", occ.alias("occupied_residents"), tot.alias("total_units"),
        fraction(occ, tot).alias("occupancy"),
    ).filter((F.col("occupied_residents") > 0) | (F.col("total_units") > 0))


# Move-outs ------------------------------------------------------------------------

def trailing_window(star: Star, days: int = 90, period_end: str | None = None) -> DataFrame:
    """One row ``window_start, window_end``: the window ends at the earlier of
    ``period_end`` (default the calendar's last day) and the latest move-out of
    the star's leases before any slicer; it spans ``days`` days."""
    leases = star.fact_lease if star.unsliced_leases is None else star.unsliced_leases
    last_move = leases.agg(F.max("move_out_date").alias("_last_move"))
    if period_end is None:
        end = star.dim_date.agg(F.max("date").alias("_end"))
    else:
        end = last_move.sparkSession.range(1).select(F.to_date(F.lit(period_end)).alias("_end"))
    bounds = single_row(last_move, end).select(F.least("_end", "_last_move").alias("window_end"))
    return bounds.select(F.date_sub("window_end", days - 1).alias("window_start"), "window_end")


def trailing_move_out_rate(
    star: Star, by: str | None, days: int = 90, period_end: str | None = None,
    window: DataFrame | None = None, with_total: bool = False,
) -> DataFrame:
    """Per group ``_g``: distinct residents moving out in the trailing window over
    the mean monthly occupied residents of the months whose first day lies in it.

    The window replaces any period filter. ``window`` may be supplied when the
    latest move-out must come from a wider star than the one measured. With
    ``with_total`` an all-groups row (``_g`` = ``ALL``) is added; both levels come
    from one pass over each fact, through rollups.
    """
    bounds = window if window is not None else trailing_window(star, days, period_end)
    b = F.broadcast(bounds)
    total = with_total and by is not None
    leases = _grouped(star.fact_lease.filter(F.col("move_out_date").isNotNull()), star.dim_community, by)
    leaving = leases.join(b, F.col("move_out_date").between(F.col("window_start"), F.col("window_end")))
    if total:
        moves = leaving.rollup("_g").agg(
            F.count_distinct("resident_id").alias("move_outs"), F.grouping_id().alias("_gid")
        ).select(F.when(F.col("_gid") == 1, F.lit(ALL)).otherwise(F.col("_g")).alias("_g"), "move_outs")
    else:
        moves = leaving.groupBy("_g").agg(F.count_distinct("resident_id").alias("move_outs"))
    snaps = _grouped(star.fact_resident_month, star.dim_community, by)
    present = snaps.join(b, F.col("snapshot_date").between(F.col("window_start"), F.col("window_end")))
    if total:
        monthly = (
            present.rollup("snapshot_date", "_g")
            .agg(F.count_distinct("resident_id").alias("_monthly"), F.grouping_id().alias("_gid"))
            .filter(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 1, F.lit(ALL)).otherwise(F.col("_g")).alias("_g"), "_monthly")
        )
    else:
        monthly = present.groupBy("_g", "snapshot_date").agg(F.count_distinct("resident_id").alias("_monthly"))
    average = monthly.groupBy("_g").agg(F.avg("_monthly").alias("avg_occupied_residents"))
    groups = _groups(star.dim_community, by)
    if total:
        groups = groups.unionByName(star.spark.range(1).select(F.lit(ALL).alias("_g")))
    # ``b`` is the one-row window, so attaching it adds two columns and no rows.
    rows = groups.join(moves, "_g", "left").join(average, "_g", "left").crossJoin(b)
    mo = F.coalesce(F.col("move_outs"), F.lit(0)).cast("long")
    avg = F.col("avg_occupied_residents")
    return rows.select(
        "_g", "window_start", "window_end", mo.alias("move_outs"), avg,
        F.when((mo != 0) & avg.isNotNull() & (avg != 0), mo / avg).alias("move_out_rate"),
    )


# Incidents ----------------------------------------------------------------------

def incident_count_by_care_level(fact_resident_month: DataFrame, fact_incident: DataFrame) -> DataFrame:
    """Incidents per care level over the whole period, matching on resident only.

    A resident reported at several levels has all their incidents counted under
    each, so levels do not add up to the total row (``total`` true, level NULL),
    which counts incidents of residents reported at any level. Incidents are
    counted per resident before the join.
    """
    per_resident = fact_incident.filter(F.col("resident_id").isNotNull()).groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    levels = fact_resident_month.select("care_level", "resident_id").distinct()
    by_level = (
        levels.join(per_resident, "resident_id")
        .groupBy("care_level")
        .agg(F.sum("_n").cast("long").alias("incident_count"))
        .filter(F.col("incident_count") > 0)
        .select("care_level", F.lit(False).alias("total"), "incident_count")
    )
    residents = fact_resident_month.select("resident_id").distinct()
    total = (
        per_resident.join(residents, "resident_id", "left_semi")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("incident_count"))
        .select(F.lit(None).cast("string").alias("care_level"), F.lit(True).alias("total"), "incident_count")
    )
    return by_level.unionByName(total)


def incident_rate_by_care_level_period(
    fact_resident_month: DataFrame, fact_incident: DataFrame, dim_resident: DataFrame
) -> DataFrame:
    """Per care level over the whole period: incidents (as ``incident_count_by_care_level``)
    per 100 resident-days (as ``resident_days_measure``); NULL when either is 0."""
    counts = incident_count_by_care_level(fact_resident_month, fact_incident).filter(~F.col("total"))
    days = snapshot_days(fact_resident_month, dim_resident).groupBy("care_level").agg(
        F.sum("days").cast("long").alias("resident_days")
    )
    joined = days.join(counts, days["care_level"].eqNullSafe(counts["care_level"]), "left").select(
        days["care_level"], counts["incident_count"], days["resident_days"]
    )
    n = F.coalesce(F.col("incident_count"), F.lit(0)).cast("long")
    d = F.col("resident_days")
    return joined.select(
        "care_level", n.alias("incident_count"), d.alias("resident_days"),
        F.when((n != 0) & (d != 0), n * F.lit(100.0) / d).alias("incident_rate"),
    )


# Headline KPIs -------------------------------------------------------------------

def headline_kpis(
    star: Star,
    by: str | None = None,
    period_start: str | None = None,
    period_end: str | None = None,
    days: int = 90,
    window: DataFrame | None = None,
    within_calendar: bool = False,
) -> DataFrame:
    """The dashboard's headline row per group ``_g``: occupancy, trailing move-out
    rate, incident rate per 100 resident-days and occupied residents.

    Residents and units are filtered by ``snapshot_date`` and incidents by
    ``incident_date`` to the period; with ``within_calendar`` an open period end
    means the calendar's end (otherwise no filter). The trailing move-out window
    replaces the period and ends at ``period_end``.
    """
    dc = star.dim_community
    cal = calendar_span(star) if within_calendar else None
    snaps = _grouped(_in_period(star.fact_resident_month, "snapshot_date", period_start, period_end, cal), dc, by)
    units = _grouped(_in_period(star.fact_unit_snapshot, "snapshot_date", period_start, period_end, cal), dc, by)
    incidents = _grouped(_in_period(star.fact_incident, "incident_date", period_start, period_end, cal), dc, by)

    # The distinct (group, resident) pairs give the occupied count and the residents
    # incidents must belong to, from one shuffle.
    seen = snaps.select("_g", "resident_id").distinct()
    occupied = seen.groupBy("_g").agg(F.count("resident_id").alias("occupied_residents"))
    total_units = units.groupBy("_g").agg(F.count_distinct("unit_id").alias("_units"))
    resident_days = (
        snapshot_days(snaps, star.dim_resident).groupBy("_g").agg(F.sum("days").cast("long").alias("_days"))
    )
    per_resident = incidents.groupBy("_g", "resident_id").agg(F.count(F.lit(1)).alias("_n"))
    matched = per_resident.join(seen, ["_g", "resident_id"]).groupBy("_g").agg(
        F.sum("_n").cast("long").alias("_incidents")
    )
    trailing = trailing_move_out_rate(star, by, days, period_end, window=window).select(
        "_g", F.col("move_out_rate").alias("trailing_move_out_rate")
    )
    rows = (
        _groups(dc, by)
        .join(occupied, "_g", "left")
        .join(total_units, "_g", "left")
        .join(resident_days, "_g", "left")
        .join(matched, "_g", "left")
        .join(trailing, "_g", "left")
    )
    occ = F.coalesce(F.col("occupied_residents"), F.lit(0)).cast("long")
    inc = F.coalesce(F.col("_incidents"), F.lit(0))
    dd = F.coalesce(F.col("_days"), F.lit(0))
    return rows.select(
        "_g",
        fraction(occ, F.coalesce(F.col("_units"), F.lit(0))).alias("occupancy"),
        "trailing_move_out_rate",
        F.when((inc != 0) & (dd != 0), inc * F.lit(100.0) / dd).alias("incident_rate"),
        occ.alias("occupied_residents"),
    )


def as_group_column(df: DataFrame, name: str) -> DataFrame:
    """Renames the group column ``_g`` to ``name`` (the all-data group becomes NULL)."""
    g: Column = F.when(F.col("_g") != ALL, F.col("_g"))
    return df.withColumn(name, g.cast("string")).drop("_g")


def incident_rate_by_region_month(star: Star) -> DataFrame:
    """Incidents per 100 resident-days per region and month.

    Incidents take the snapshot of their resident in the same community and month
    (as the monthly care-level report does) and resident-days follow the
    dashboard measure; both are summed per community and month before they are
    attached to regions through the (bounded) community dimension.
    """
    from carelake.functions.rates import pct_half_up
    from carelake.operators.reports import incidents_by_care_level

    geo = F.broadcast(star.dim_community.select("community_id", "region").filter(F.col("region").isNotNull()))
    days = (
        snapshot_days(star.fact_resident_month, star.dim_resident)
        .groupBy("community_id", F.col("snapshot_date").alias("month_start"))
        .agg(F.sum("days").alias("_days"))
        .join(geo, "community_id")
        .groupBy("region", "month_start")
        .agg(F.sum("_days").cast("long").alias("resident_days"))
    )
    counts = (
        incidents_by_care_level(star.fact_incident, star.fact_resident_month)
        .join(geo, "community_id")
        .groupBy("region", "month_start")
        .agg(F.sum("incident_count").cast("long").alias("_n"))
    )
    joined = days.join(counts, ["region", "month_start"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "region", "month_start", n.alias("incident_count"), "resident_days",
        pct_half_up(n, F.col("resident_days")).alias("incidents_per_100_resident_days"),
    )


# Single measures per group --------------------------------------------------------

def occupied_residents(star: Star, by: str | None = None) -> DataFrame:
    """Distinct residents in the resident snapshots per group (not additive over months)."""
    snaps = _grouped(star.fact_resident_month, star.dim_community, by)
    counts = snaps.groupBy("_g").agg(F.count_distinct("resident_id").alias("occupied_residents"))
    return _groups(star.dim_community, by).join(counts, "_g", "left").fillna(0, ["occupied_residents"])


def total_units(star: Star, by: str | None = None) -> DataFrame:
    """Distinct units in the unit snapshots per group; care-level and resident slicers do not touch it."""
    units = _grouped(star.fact_unit_snapshot, star.dim_community, by)
    counts = units.groupBy("_g").agg(F.count_distinct("unit_id").alias("total_units"))
    return _groups(star.dim_community, by).join(counts, "_g", "left").fillna(0, ["total_units"])


def current_occupancy(star: Star, by: str | None = None) -> DataFrame:
    """Occupied residents over total units of the whole selected period (NULL on an empty count)."""
    rows = occupied_residents(star, by).join(total_units(star, by), "_g")
    return rows.select("_g", fraction("occupied_residents", "total_units").alias("current_occupancy"))


def move_outs(star: Star, by: str | None = None) -> DataFrame:
    """Distinct residents with a move-out per group (leases are dated by their move-out)."""
    leases = _grouped(star.fact_lease.filter(F.col("move_out_date").isNotNull()), star.dim_community, by)
    counts = leases.groupBy("_g").agg(F.count_distinct("resident_id").alias("move_outs"))
    return _groups(star.dim_community, by).join(counts, "_g", "left").fillna(0, ["move_outs"])
