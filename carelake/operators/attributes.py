"""All dashboard measures by any mix of attributes, as filters flow through the star.

``REACHES`` says which attributes reach which fact. A fact is grouped only by those: units,
incidents and move-outs have no care level, so a care level changes the resident snapshots
alone. Every fact is reduced once to its attributes and ids; all groupings are then counted
from that in one aggregation, whatever the number of communities or months. Distinct
counts are taken anew for each group and never added up.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.rates import fraction
from carelake.operators.reports import stay_days
from carelake.operators.star import FACT_DATE_KEYS, Star
from carelake.session import checkpoint_dir

ATTRIBUTES = ("region", "community_id", "month_start", "care_level")
REACHES = {
    "fact_resident_month": ATTRIBUTES,
    "fact_unit_snapshot": ATTRIBUTES[:3],
    "fact_incident": ATTRIBUTES[:3],
    "fact_lease": ATTRIBUTES[:3],
}
SCOPES = ((), ("region",), ("community_id",))
GROUPINGS = tuple(
    (*scope, *month, *level) for scope, month, level in itertools.product(SCOPES, ((), ("month_start",)), ((), ("care_level",)))
)
Period = tuple[str | None, str | None]


def _attached(star: Star, fact: str, period: Period = (None, None)) -> DataFrame:
    """The fact with its region and month. A period keeps the rows dated in it."""
    date = F.col(FACT_DATE_KEYS[fact])
    rows = star.table(fact)
    for bound, inside in ((period[0], date.__ge__), (period[1], date.__le__)):
        rows = rows.where(inside(F.to_date(F.lit(bound)))) if bound else rows
    regions = F.broadcast(star.dim_community.select("community_id", "region"))  # one row per valid community id
    return rows.join(regions, "community_id", "left").withColumn("month_start", F.trunc(date, "month"))


def _grouped(rows: DataFrame, attributes: Sequence[str], groupings: Sequence[Sequence[str]], ids: Sequence[str], *sums: Column) -> DataFrame:
    """One row per grouping, group and ids. ``grouping`` joins the names of the attributes used.

    Rows without a region, community or month are left out where that is used; a missing care level is a group.
    """
    sets = {tuple(a for a in grouping if a in attributes): None for grouping in groupings}
    used = [F.grouping(a).alias(f"_{a}") for a in attributes]
    out = rows.groupingSets([[*chosen, *ids] for chosen in sets], *attributes, *ids).agg(*used, *sums, F.count(F.lit(1)).alias("rows"))
    for a in attributes:
        out = out.where((F.col(f"_{a}") == 1) | F.col(a).isNotNull()) if a != "care_level" else out
    name = F.concat_ws(",", *[F.when(F.col(f"_{a}") == 0, F.lit(a)) for a in attributes])
    return out.withColumn("grouping", name).drop(*[f"_{a}" for a in attributes])


def _with(rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """A join in which unused attributes (NULL) match; columns of ``other`` other than ``on`` are added."""
    renamed = other.select(*[F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in other.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]
    return rows.join(renamed, same, how).drop(*[f"_{c}" for c in on])


def _once(df: DataFrame) -> DataFrame:
    """A small table that several measures read, computed once and kept in the shared checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/carelake-measures-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _census(star: Star, period: Period = (None, None)) -> DataFrame:
    """Resident-days of each resident by all attributes; a missing admission counts from the month start."""
    keys = [*ATTRIBUTES, "resident_id", "snapshot_date"]
    seen = _attached(star, "fact_resident_month", period).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    stays = star.dim_resident.select("resident_id", "admit_date", "discharge_date")
    first = F.col("snapshot_date")
    days = stay_days(F.coalesce("admit_date", first), F.col("discharge_date"), first, F.add_months(first, 1))
    return seen.join(stays, "resident_id", "left").select(*ATTRIBUTES, "resident_id", (days * F.col("copies")).alias("days"))


def _trailing_rate(star: Star, groupings: Sequence[Sequence[str]], period_end: str | None, days: int) -> DataFrame:
    """Residents who moved out in the window over the mean monthly residents of the months that begin in it.

    The window ends with the group's month, or with the period (by default the calendar), but no
    later than the last move-out of all. It replaces any period filter.
    """
    every = star.fact_lease if star.unsliced_leases is None else star.unsliced_leases
    last = every.agg(F.max("move_out_date").alias("last"))
    whole = star.dim_date.agg(F.coalesce(F.to_date(F.lit(period_end)), F.max("date")).alias("end"))
    ends = whole.select(F.lit(None).cast("date").alias("window"), "end")
    if any("month_start" in g for g in groupings):
        ends = ends.unionByName(star.dim_date.select(F.col("month_start").alias("window"), F.last_day("month_start").alias("end")).distinct())
    windows = ends.crossJoin(last).select("window", F.least("end", "last").alias("hi"))  # a row per month, and one last move-out
    windows = F.broadcast(windows.withColumn("lo", F.date_sub("hi", days - 1)))
    scopes = {tuple(a for a in g if a in ATTRIBUTES[:2]): None for g in groupings}
    names = ["grouping", "region", "community_id", "window"]
    left = _attached(star, "fact_lease").select("region", "community_id", "resident_id", "move_out_date").distinct()
    left = left.join(windows, F.col("move_out_date").between(F.col("lo"), F.col("hi"))).select("region", "community_id", "window", "resident_id")
    moves = _grouped(left, ATTRIBUTES[:2], list(scopes), ["window", "resident_id"]).groupBy(*names).agg(F.count("resident_id").alias("n"))
    seen = _attached(star, "fact_resident_month").select("region", "community_id", "snapshot_date", "resident_id").distinct()
    monthly = _grouped(seen, ATTRIBUTES[:2], list(scopes), ["snapshot_date", "resident_id"])
    monthly = monthly.groupBy("grouping", "region", "community_id", "snapshot_date").agg(F.count("resident_id").alias("n"))
    average = monthly.join(windows, F.col("snapshot_date").between(F.col("lo"), F.col("hi"))).groupBy(*names).agg(F.avg("n").alias("average"))
    grouping = F.concat_ws(",", F.nullif("grouping", F.lit("")), F.when(F.col("window").isNotNull(), F.lit("month_start")))
    rates = _with(moves, average, names, "inner").withColumn("value", fraction("n", "average"))
    return rates.select(grouping.alias("grouping"), "region", "community_id", F.col("window").alias("month_start"), "value")


def measures(star: Star, groupings: Sequence[Sequence[str]] = GROUPINGS, period: Period = (None, None), days: int = 90) -> DataFrame:
    """Measures of every group: grouping, the four attributes, measure and value; none for NULL or 0.

    ``groupings`` lists the attributes to combine, in the order of ``ATTRIBUTES``. A ``period`` (first and last
    day, either may be None) filters each fact by its own date. Use ``slice_star`` for other filters.

    ``occupied_residents``, ``total_units`` and ``move_outs`` are distinct counts; ``occupancy`` divides the
    first two, whatever the care level; ``avg_occupied_residents`` is the mean of the months that have
    residents; ``incident_count`` counts incidents of the group's residents and ``incident_rate`` puts them
    over 100 ``resident_days``; ``trailing_move_out_rate`` has a window of its own; ``occupancy_mom``
    is the change since the calendar month before, 0 included. Units and move-outs have no care level,
    so their measures appear only without it.
    """
    wanted = [",".join(g) for g in groupings]
    with_months = [*groupings, *[tuple(a for a in ATTRIBUTES if a in (*g, "month_start")) for g in groupings]]
    keys = ["grouping", *ATTRIBUTES]
    place = ["wide", *ATTRIBUTES[:3]]  # a group without its care level
    wide = F.regexp_replace("grouping", ",?care_level$", "")
    per_resident = _grouped(_census(star, period), ATTRIBUTES, with_months, ["resident_id"], F.sum("days").alias("days")).withColumn("wide", wide)
    census = per_resident.groupBy(*keys, "wide").agg(F.count("resident_id").alias("occupied"), F.sum("days").alias("days"))

    def counted(fact: str, key: str, having: Column | None = None) -> DataFrame:
        rows = _attached(star, fact, period)
        rows = rows if having is None else rows.where(having)
        once = rows.select(*ATTRIBUTES[:3], key).distinct()
        return _grouped(once, REACHES[fact], with_months, [key]).withColumnRenamed("grouping", "wide").groupBy(*place).agg(F.count(key).alias(f"{key}s"))

    units = _once(counted("fact_unit_snapshot", "unit_id"))
    moves = counted("fact_lease", "resident_id", F.col("move_out_date").isNotNull())
    incidents = _grouped(_attached(star, "fact_incident", period), REACHES["fact_incident"], with_months, ["resident_id"])
    incidents = incidents.where("resident_id is not null").withColumnRenamed("grouping", "wide").withColumnRenamed("rows", "n")
    matched = _with(per_resident.drop("rows"), incidents, [*place, "resident_id"], "inner").groupBy(*keys).agg(F.sum("n").alias("incidents"))

    groups = _once(_with(_with(census, units, place), matched, keys)).withColumn("occupancy", fraction("occupied", "unit_ids"))
    rate = fraction(F.col("incidents") * 100, "days")
    values = {"occupied_residents": "occupied", "occupancy": "occupancy", "resident_days": "days", "incident_count": "incidents"}
    named = [F.struct(F.lit(name).alias("measure"), F.col(column).cast("double").alias("value")) for name, column in values.items()]
    listed = groups.select(*keys, F.inline(F.array(*named, F.struct(F.lit("incident_rate").alias("measure"), rate.alias("value")))))

    monthly = groups.where(F.col("month_start").isNotNull())
    without = F.concat_ws(",", F.array_remove(F.split("grouping", ","), "month_start"))
    overall = monthly.select(without.alias("grouping"), "region", "community_id", F.lit(None).cast("date").alias("month_start"), "care_level", "occupied")
    average = monthly.select(*keys, "occupied").unionByName(overall).groupBy(*keys).agg(F.avg("occupied").alias("value"))
    before = monthly.where("occupancy is not null").withColumn("month_start", F.add_months("month_start", 1)).select(*keys, F.col("occupancy").alias("before"))
    before = before.join(F.broadcast(star.dim_date.select("month_start").distinct()), "month_start", "left_semi").select(*keys, "before")
    change = _with(before, monthly.select(*keys, "occupancy"), keys).withColumn("value", F.coalesce("occupancy", F.lit(0.0)) - F.col("before"))

    def plain(df: DataFrame, measure: str, value: str = "value") -> DataFrame:
        level = F.col("care_level") if "care_level" in df.columns else F.lit(None).cast("string")
        grouping = F.col("grouping" if "grouping" in df.columns else "wide")
        return df.select(grouping.alias("grouping"), *ATTRIBUTES[:3], level.alias("care_level"), F.lit(measure).alias("measure"), F.col(value).cast("double").alias("value"))

    out = listed.unionByName(plain(average, "avg_occupied_residents"))
    for rows, measure, value in ((units, "total_units", "unit_ids"), (moves, "move_outs", "resident_ids"), (_trailing_rate(star, groupings, period[1], days), "trailing_move_out_rate", "value")):
        out = out.unionByName(plain(rows, measure, value))
    return out.where("value != 0").unionByName(plain(change, "occupancy_mom")).where(F.col("grouping").isin(wanted))


def executive_dashboard(star: Star, period: Period, top: int = 3) -> DataFrame:
    """Every visual of the executive dashboard for a period, for each choice of its filters.

    scope is 'all' (member NULL), 'region' or 'community' (member its name). The four headline figures have
    no label; 'occupancy_trend' is labelled by month, 'incident_rate_by_care_level' by level (NULL where it is unknown) and
    'top_move_out_reasons' (the residents who left for each of the most frequent reasons) by reason.
    Every fact is read a fixed number of times, whatever the number of regions and communities.
    """
    from pyspark.sql import Window

    groupings = [(*scope, *by) for scope in SCOPES for by in ((), ("month_start",), ("care_level",))]
    found = measures(star, groupings, period)
    month, level = F.col("grouping").contains("month_start"), F.col("grouping").contains("care_level")
    headline = F.col("measure").isin("occupancy", "trailing_move_out_rate", "incident_rate", "occupied_residents")
    visual = (
        F.when(month, F.when(F.col("measure") == "occupancy", F.lit("occupancy_trend")))
        .when(level, F.when(F.col("measure") == "incident_rate", F.lit("incident_rate_by_care_level")))
        .when(headline, F.col("measure"))
    )
    label = F.coalesce(F.date_format("month_start", "yyyy-MM-dd"), F.col("care_level"))
    scope = F.when(F.col("grouping").startswith("region"), "region").when(F.col("grouping").startswith("community_id"), "community").otherwise("all")
    shown = [scope.alias("scope"), F.coalesce("region", "community_id").alias("member")]
    rows = found.select(*shown, visual.alias("visual"), label.alias("label"), "value").where("visual is not null")

    gone = _attached(star, "fact_lease", period).where("move_out_date is not null").select("region", "community_id", "move_out_reason", "resident_id").distinct()
    reasons = _grouped(gone, ATTRIBUTES[:2], SCOPES, ["move_out_reason", "resident_id"])
    reasons = reasons.groupBy("grouping", "region", "community_id", "move_out_reason").agg(F.count("resident_id").alias("n"))
    order = Window.partitionBy("grouping", "region", "community_id").orderBy(F.desc("n"), F.asc_nulls_last("move_out_reason"))
    best = reasons.withColumn("place", F.row_number().over(order)).where((F.col("place") <= top) & (F.col("n") > 0))
    return rows.unionByName(best.select(*shown, F.lit("top_move_out_reasons").alias("visual"), F.col("move_out_reason").alias("label"), F.col("n").cast("double").alias("value")))
