"""Business reports over the star.

Each report aggregates every fact to the report grain *before* joining facts, so
joins are between small per-group tables and never fan out fact rows against
each other. Distinct counts are exact (``count_distinct``); Spark plans them as
a two-level aggregation whose first shuffle is keyed by the counted id as well,
so a large community or month does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.calendar import month_start
from carelake.functions.rates import fraction, pct_half_up


def monthly_occupancy(fact_resident_month: DataFrame, fact_unit_snapshot: DataFrame) -> DataFrame:
    """Occupancy per community and month: distinct residents over distinct units.

    Unit snapshots drive the result: a month with units but no residents gives 0,
    residents without units give no row, and a NULL month never matches. Values
    above 100 percent are kept.
    """
    units = fact_unit_snapshot.groupBy("community_id", "snapshot_date").agg(
        F.count_distinct("unit_id").alias("total_units")
    )
    residents = fact_resident_month.groupBy("community_id", "snapshot_date").agg(
        F.count_distinct("resident_id").alias("occupied_residents")
    )
    joined = units.join(residents, ["community_id", "snapshot_date"], "left")
    occupied = F.coalesce(F.col("occupied_residents"), F.lit(0)).cast("long")
    return joined.select(
        "community_id",
        F.col("snapshot_date").alias("month_start"),
        occupied.alias("occupied_residents"),
        F.col("total_units").cast("long").alias("total_units"),
        pct_half_up(occupied, F.col("total_units")).alias("occupancy_rate_pct"),
    )


def top_move_out_reasons(fact_lease: DataFrame, k: int = 3, distinct_leases: bool = False) -> DataFrame:
    """Top ``k`` move-out reasons per community with counts and share.

    By default every lease export row with a move-out counts, so a lease exported
    twice counts twice. With ``distinct_leases`` each lease counts once per reason
    and once in the community total. A NULL reason is a group of its own. Ranks
    are by count descending, then reason ascending with NULL last, never shared.
    """
    moves = fact_lease.filter(F.col("move_out_date").isNotNull())
    if distinct_leases:
        counts = moves.groupBy("community_id", "move_out_reason").agg(
            F.count_distinct("lease_id").alias("move_out_count")
        )
        totals = moves.groupBy(F.col("community_id").alias("_c")).agg(F.count_distinct("lease_id").alias("total_moveouts"))
        counts = counts.join(totals, F.col("community_id").eqNullSafe(F.col("_c"))).drop("_c")  # NULL is a group too
    else:
        counts = moves.groupBy("community_id", "move_out_reason").agg(F.count(F.lit(1)).alias("move_out_count"))
        counts = counts.withColumn(
            "total_moveouts", F.sum("move_out_count").over(Window.partitionBy("community_id"))
        )
    order = Window.partitionBy("community_id").orderBy(
        F.col("move_out_count").desc(), F.col("move_out_reason").asc_nulls_last()
    )
    ranked = counts.withColumn("reason_rank", F.row_number().over(order)).filter(F.col("reason_rank") <= k)
    return ranked.select(
        "community_id",
        F.col("reason_rank").cast("int").alias("reason_rank"),
        "move_out_reason",
        F.col("move_out_count").cast("long").alias("move_out_count"),
        F.col("total_moveouts").cast("long").alias("total_moveouts"),
        pct_half_up("move_out_count", "total_moveouts").alias("pct_of_moveouts"),
    )


def stay_days(admit, discharge, month_first, month_next):
    """Days of a stay inside ``[month_first, month_next)``: the admit day counts,
    the discharge day does not; never negative."""
    end = F.least(F.coalesce(discharge, month_next), month_next)
    start = F.greatest(admit, month_first)
    return F.greatest(F.lit(0), F.datediff(end, start))


def resident_days_by_month(fact_resident_month: DataFrame, dim_resident: DataFrame) -> DataFrame:
    """Resident-days per community, care level and month.

    Each distinct (resident, community, level, month) snapshot is clipped to its
    month using the resident's admission and discharge; snapshots without an
    admission date, or whose stay does not reach the month, are left out.
    """
    snaps = fact_resident_month.select("resident_id", "community_id", "care_level", "snapshot_date").distinct()
    stays = dim_resident.select("resident_id", "admit_date", "discharge_date")
    ms = F.col("snapshot_date")
    nx = F.add_months(ms, 1)
    kept = snaps.join(stays, "resident_id").filter(
        F.col("admit_date").isNotNull()
        & (F.col("admit_date") < nx)
        & (F.col("discharge_date").isNull() | (F.col("discharge_date") >= ms))
    )
    days = stay_days(F.col("admit_date"), F.col("discharge_date"), ms, nx)
    return kept.groupBy("community_id", "care_level", ms.alias("month_start")).agg(
        F.sum(days).cast("long").alias("resident_days")
    )


def incidents_by_care_level(fact_incident: DataFrame, fact_resident_month: DataFrame) -> DataFrame:
    """Incidents per community, care level and month, each incident taking the care
    level of its resident's snapshot in the same community and month.

    Snapshot rows are not deduplicated (a resident listed twice counts each
    incident twice) and unmatched incidents are left out. Both sides are first
    counted per join key, so the join handles one row per key and month.
    """
    incidents = (
        fact_incident.select("resident_id", "community_id", month_start("incident_date").alias("snapshot_date"))
        .groupBy("resident_id", "community_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("_incidents"))
    )
    snaps = fact_resident_month.groupBy("resident_id", "community_id", "snapshot_date", "care_level").agg(
        F.count(F.lit(1)).alias("_snapshots")
    )
    matched = incidents.join(snaps, ["resident_id", "community_id", "snapshot_date"])
    return matched.groupBy("community_id", "care_level", F.col("snapshot_date").alias("month_start")).agg(
        F.sum(F.col("_incidents") * F.col("_snapshots")).cast("long").alias("incident_count")
    )


def incident_rate_by_care_level(resident_days: DataFrame, incident_counts: DataFrame) -> DataFrame:
    """Monthly incidents per 100 resident-days, one row per resident-days group.

    A group without incidents (or with a NULL key, which never matches) has 0;
    the rate is NULL when the group has 0 resident-days.
    """
    joined = resident_days.join(incident_counts, ["community_id", "care_level", "month_start"], "left")
    count = F.coalesce(F.col("incident_count"), F.lit(0)).cast("long")
    return joined.select(
        "community_id",
        "care_level",
        "month_start",
        count.alias("incident_count"),
        F.col("resident_days").cast("long").alias("resident_days"),
        pct_half_up(count, F.col("resident_days")).alias("incidents_per_100_resident_days"),
    )


def occupancy_by_community(
    dim_community: DataFrame, fact_resident_month: DataFrame, fact_unit_snapshot: DataFrame
) -> DataFrame:
    """Whole-period occupancy per community plus an all-communities row (NULL id).

    Everyone reported in any month over every unit reported on any date. The
    total row recounts distinct ids rather than summing communities.
    """
    communities = dim_community.select("community_id")
    residents = fact_resident_month.join(F.broadcast(communities), "community_id", "left_semi")
    units = fact_unit_snapshot.join(F.broadcast(communities), "community_id", "left_semi")
    res = residents.rollup("community_id").agg(F.count_distinct("resident_id").alias("occupied_residents"))
    uni = units.rollup("community_id").agg(F.count_distinct("unit_id").alias("total_units"))
    total_key = dim_community.sparkSession.range(1).select(F.lit(None).cast("string").alias("community_id"))
    keys = communities.unionByName(total_key)
    joined = keys.join(res, keys["community_id"].eqNullSafe(res["community_id"]), "left").select(
        keys["community_id"], res["occupied_residents"]
    )
    joined = joined.join(uni, joined["community_id"].eqNullSafe(uni["community_id"]), "left").select(
        joined["community_id"], joined["occupied_residents"], uni["total_units"]
    )
    occ = F.coalesce(F.col("occupied_residents"), F.lit(0)).cast("long")
    tot = F.coalesce(F.col("total_units"), F.lit(0)).cast("long")
    return joined.select("community_id", occ.alias("occupied_residents"), tot.alias("total_units"),
                         fraction(occ, tot).alias("occupancy"))


def occupancy_by_month(fact_resident_month: DataFrame, fact_unit_snapshot: DataFrame) -> DataFrame:
    """Monthly occupancy across all communities, one row per snapshot date seen in
    either fact (NULL dates ignored); a missing side counts 0."""
    res = (
        fact_resident_month.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.count_distinct("resident_id").alias("occupied_residents"))
    )
    uni = (
        fact_unit_snapshot.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(F.count_distinct("unit_id").alias("total_units"))
    )
    joined = res.join(uni, "snapshot_date", "full")
    occ = F.coalesce(F.col("occupied_residents"), F.lit(0)).cast("long")
    tot = F.coalesce(F.col("total_units"), F.lit(0)).cast("long")
    return joined.select(
        F.col("snapshot_date").alias("month_start"),
        occ.alias("occupied_residents"),
        tot.alias("total_units"),
        fraction(occ, tot).alias("occupancy"),
    )


def move_outs_by_month(fact_lease: DataFrame) -> DataFrame:
    """Distinct residents moving out per community and month of move-out."""
    moves = fact_lease.filter(F.col("move_out_date").isNotNull())
    return moves.groupBy("community_id", month_start("move_out_date").alias("month_start")).agg(
        F.count_distinct("resident_id").alias("move_outs")
    )


def census_by_care_level_month(fact_resident_month: DataFrame) -> DataFrame:
    """Distinct residents and mean acuity per community, care level and snapshot month."""
    return fact_resident_month.groupBy("community_id", "care_level", "snapshot_date").agg(
        F.count_distinct("resident_id").alias("residents"),
        F.avg("acuity_score").alias("avg_acuity"),
    )
