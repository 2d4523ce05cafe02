"""Reports on stays, leases, leads and reviews that follow one resident, lease or review over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.calendar import export_month, export_month_date
from carelake.functions.rates import pct_half_up
from carelake.operators.latest import LEAD_KEY


def length_of_stay(census: DataFrame) -> DataFrame:
    """Length of completed stays per community and care level, from cleaned census rows.

    A resident counts where the latest export places them. residents, completed (with a discharge on or
    after the admission), and the mean and exact median of their days. The median is put together from
    the number of stays per length, so no group is gathered in one place.
    """
    monthly = census.groupBy("resident_id", "source_file").agg(
        F.min("community_id").alias("community_id"), F.min("care_level").alias("care_level"),
        F.min("admit_date").alias("admit"), F.max("discharge_date").alias("discharge"),
    )
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("source_file", c)))[c].alias(c)
    residents = monthly.groupBy("resident_id").agg(latest("community_id"), latest("care_level"), F.min("admit").alias("admit"), F.max("discharge").alias("discharge"))
    days = F.when(F.col("discharge") >= F.col("admit"), F.datediff("discharge", "admit"))
    return residents.withColumn("days", days).groupBy("community_id", "care_level").agg(
        F.count(F.lit(1)).alias("residents"), F.count("days").alias("completed"), F.avg("days").alias("avg_days"), F.median("days").alias("median_days")
    )


def census_lease_conflicts(dim_resident: DataFrame, leases: DataFrame, fact_resident_month: DataFrame) -> DataFrame:
    """Residents whose census and leases disagree about when they left; ``leases`` has each lease once.

    problem is the first that applies: not_in_census, no_discharge, no_move_out, dates_differ, or
    listed_after_leaving (in the census of months_after later months).
    """
    moved = leases.groupBy("resident_id").agg(F.max("move_out_date").alias("move_out_date")).withColumnRenamed("resident_id", "lessee")
    known = dim_resident.select("resident_id", "discharge_date")
    both = known.join(moved, F.col("resident_id") == F.col("lessee"), "full").where("discharge_date is not null or move_out_date is not null")
    both = both.select(F.coalesce("resident_id", "lessee").alias("resident_id"), F.col("resident_id").isNotNull().alias("listed"), "discharge_date", "move_out_date")
    months = fact_resident_month.select("resident_id", "snapshot_date").distinct()
    last = F.greatest("discharge_date", "move_out_date")
    seen = both.join(months, "resident_id", "left").groupBy("resident_id", "listed", "discharge_date", "move_out_date").agg(F.count_if(F.col("snapshot_date") > last).alias("months_after"))
    discharge, move_out = F.col("discharge_date"), F.col("move_out_date")
    problem = (
        F.when(~F.col("listed"), "not_in_census").when(discharge.isNull(), "no_discharge").when(move_out.isNull(), "no_move_out")
        .when(discharge != move_out, "dates_differ").when(F.col("months_after") > 0, "listed_after_leaving")
    )
    return seen.select("resident_id", problem.alias("problem"), "discharge_date", "move_out_date", "months_after").where("problem is not null")


def review_response_backlog(fact_review: DataFrame) -> DataFrame:
    """Reviews without a response at each month end per community, with their age in days.

    Reviews are first counted by the month ends at which they open and close. Only these counts, at most
    one per community and pair of months, are spread over the months between.
    """
    span = fact_review.agg(F.last_day(F.min("review_date")).alias("first"), F.last_day(F.max("review_date")).alias("last"))
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    ends = span.where("first is not null").select(month.alias("m")).select(F.last_day("m").alias("month_end"))
    grid = fact_review.select("community_id").distinct().crossJoin(F.broadcast(ends))  # communities by months
    closed = F.when(F.col("response_text").isNotNull(), F.coalesce(F.last_day("responded_at"), F.last_day("review_date")))
    groups = fact_review.where("review_date is not null").groupBy("community_id", F.last_day("review_date").alias("opened"), closed.alias("closed")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.unix_date("review_date")).alias("days"), F.min("review_date").alias("oldest")
    )
    inside = (F.col("month_end") >= F.col("opened")) & (F.col("closed").isNull() | (F.col("month_end") < F.col("closed")))
    waiting = groups.join(F.broadcast(ends), inside).groupBy("community_id", "month_end").agg(F.sum("n").alias("n"), F.sum("days").alias("days"), F.min("oldest").alias("oldest"))
    waiting = waiting.withColumnsRenamed({"community_id": "c", "month_end": "e"})
    rows = grid.join(waiting, F.col("community_id").eqNullSafe(F.col("c")) & (F.col("month_end") == F.col("e")), "left")
    return rows.select(
        "community_id", "month_end", F.coalesce("n", F.lit(0)).cast("long").alias("open_reviews"),
        ((F.unix_date("month_end") * F.col("n") - F.col("days")) / F.col("n")).alias("avg_age_days"), F.datediff("month_end", "oldest").alias("max_age_days"),
    )


def lead_conversion_by_source(leads: DataFrame) -> DataFrame:
    """Share of leads that reached tour, deposit and move-in per source and quarter; ``leads`` in their latest state.

    A lead of several rows counts once, and has reached a step if any of them has its date.
    """
    steps = {"tours": "tour_date", "deposits": "deposit_date", "move_ins": "move_in_date"}
    quarter = F.trunc("created_date", "quarter").alias("quarter_start")
    once = leads.groupBy("lead_source", quarter, *LEAD_KEY).agg(*[F.max(date).alias(name) for name, date in steps.items()])
    counts = once.groupBy("lead_source", "quarter_start").agg(F.count(F.lit(1)).alias("leads"), *[F.count(name).alias(name) for name in steps])
    return counts.select("*", *[(F.col(name) / F.col("leads")).alias(f"{name[:-1]}_rate") for name in steps])


def move_out_reasons_by_care_level(leases: DataFrame, fact_resident_month: DataFrame) -> DataFrame:
    """Move-out reasons by the care level in the month of moving out; ``leases`` has each lease once.

    A lease counts under every level that its resident had in that month, or under NULL if there was none.
    """
    levels = fact_resident_month.where("care_level is not null").select("resident_id", F.col("snapshot_date").alias("month"), "care_level").distinct()
    left = leases.where("move_out_date is not null").select("lease_id", "resident_id", F.trunc("move_out_date", "month").alias("month"), "move_out_reason")
    counts = left.join(levels, ["resident_id", "month"], "left").groupBy("care_level", "move_out_reason").agg(F.count(F.lit(1)).alias("move_outs"))
    total = F.sum("move_outs").over(Window.partitionBy("care_level")).alias("total_moveouts")
    return counts.select("*", total).withColumn("pct_of_moveouts", pct_half_up("move_outs", "total_moveouts"))


def lease_rate_vs_asking_rent(leases: DataFrame, fact_unit_snapshot: DataFrame, dim_unit: DataFrame) -> DataFrame:
    """What new residents pay against the asking rent of their unit in the month of moving in; each lease counts once."""
    asked = fact_unit_snapshot.where("monthly_rent is not null").groupBy("unit_id", F.col("snapshot_date").alias("month_start")).agg(F.avg("monthly_rent").alias("asking"))
    signed = leases.where("move_in_date is not null and monthly_rate is not null").withColumn("month_start", F.trunc("move_in_date", "month"))
    rows = signed.select("unit_id", "community_id", "month_start", "monthly_rate").join(asked, ["unit_id", "month_start"]).join(dim_unit.select("unit_id", "unit_type"), "unit_id", "left")
    return rows.groupBy("community_id", "unit_type", "month_start").agg(
        F.count(F.lit(1)).alias("leases"), F.avg("monthly_rate").alias("avg_rate"), F.avg("asking").alias("avg_asking_rent"),
        F.avg(F.col("monthly_rate") - F.col("asking")).alias("avg_difference"), F.count_if(F.col("monthly_rate") < F.col("asking")).alias("below_asking"),
    )


def unit_vacancies(leases: DataFrame, dim_unit: DataFrame, files: DataFrame) -> DataFrame:
    """How long each unit stands empty after a lease; ``leases`` has each lease once.

    A unit is vacant from the day on which no lease holds it any more to its next move-in, or to the end
    of the latest month named in the export ``files`` (column source_file). Leases that end on or before
    their first day are ignored.
    """
    never = F.lit("9999-12-31").cast("date")
    held = leases.where("unit_id is not null and move_in_date is not null").select("unit_id", "move_in_date", F.coalesce("move_out_date", never).alias("until"))
    by_unit = Window.partitionBy("unit_id").orderBy("move_in_date", "until")
    rows = held.where("until > move_in_date").select(
        "unit_id", F.max("until").over(by_unit.rowsBetween(Window.unboundedPreceding, 0)).alias("vacant_from"), F.lead("move_in_date").over(by_unit).alias("next_move_in")
    ).where((F.col("vacant_from") < never) & (F.col("next_move_in").isNull() | (F.col("next_move_in") > F.col("vacant_from"))))
    end = files.agg(F.add_months(export_month_date(F.max(export_month("source_file"))), 1).alias("end"))  # one row
    days = F.greatest(F.datediff(F.coalesce("next_move_in", "end"), "vacant_from"), F.lit(0))
    return rows.crossJoin(F.broadcast(end)).join(dim_unit, "unit_id", "left").select("unit_id", "vacant_from", "community_id", "unit_type", "next_move_in", days.alias("days_vacant"))
