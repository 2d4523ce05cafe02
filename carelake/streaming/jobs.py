"""Streaming counts that tolerate late and repeated exports.

Both jobs keep their progress in a checkpoint folder (below the session's
shared checkpoint folder unless one is given), so a restart neither loses nor
double counts rows. Incident counts are few (community by month) and are rewritten
whole by each trigger; the labor job writes what each trigger changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.calendar import month_start
from carelake.session import checkpoint_dir
from carelake.streaming.sources import clean_rows, read_export_stream


def _locations(spark: SparkSession, name: str, output_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = f"{checkpoint_dir(spark)}/carelake-stream-{name}-{uuid.uuid4().hex[:12]}"
    return output_dir or f"{base}/output", checkpoint or f"{base}/checkpoint"


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB, so that it need not fit into the executors' memory.

    A stream that goes on from a checkpoint keeps the store it began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def incident_counts_stream(raw_stream: DataFrame) -> DataFrame:
    """Distinct incidents per community and incident month, as a streaming aggregate.

    Each (community, month, incident) key is kept once in the state store, with
    no watermark, so a report arriving months late still counts and a re-export
    never counts twice.
    """
    rows = clean_rows(raw_stream).filter(F.col("community_id").isNotNull() & F.col("incident_date").isNotNull())
    keys = rows.select("community_id", month_start("incident_date").alias("month_start"), "incident_id")
    first_seen = keys.dropDuplicates(["community_id", "month_start", "incident_id"])
    return first_seen.groupBy("community_id", "month_start").agg(F.count(F.lit(1)).alias("incidents"))


def run_incident_counts(spark: SparkSession, folder: str, output_dir: str | None = None,
                        checkpoint: str | None = None, files_per_trigger: int | None = None) -> str:
    """Runs the incident stream over every file available now; returns the result folder."""
    out, chk = _locations(spark, "incidents", output_dir, checkpoint)
    counts = incident_counts_stream(read_export_stream(spark, folder, "incident_reports", files_per_trigger))
    with _state_on_disk(spark):
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(_overwrite(out))
            .option("checkpointLocation", chk)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return out


SHIFT_VALUES = ["source_file", "community_id", "shift_date", "hours_worked", "labor_cost"]
#: Sums of doubles leave a rest when a value is taken back; sums of these do not.
EXACT = "decimal(38,10)"


def changed_shifts_stream(raw_stream: DataFrame) -> DataFrame:
    """Each shift that a trigger brings rows of, with its values ``before`` and ``after`` that trigger.

    A shift has the values of its row from the export file whose name sorts last, whatever
    order files arrive in; before its first export it has none. The state store keeps the
    different rows of a shift, which are as many as its exports. Rows of one trigger share its
    time, which tells them from earlier ones.
    """
    rows = clean_rows(raw_stream).withColumn("labor_cost", F.col("hours_worked") * F.col("hourly_rate"))
    rows = rows.withColumn("at", F.current_timestamp())
    seen = F.collect_set(F.struct("at", F.struct(*SHIFT_VALUES).alias("row")))
    values = lambda seen: F.array_max(F.transform(seen, lambda x: x["row"]))
    return rows.groupBy("shift_id").agg(seen.alias("seen")).select(
        "shift_id",
        values(F.filter("seen", lambda x: x["at"] != F.current_timestamp())).alias("before"),
        values(F.col("seen")).alias("after"),
    )


def labor_changes(shifts: DataFrame) -> DataFrame:
    """What changed shifts add to each community and day, and take from where they counted before."""
    moved = shifts.filter(~F.col("before").eqNullSafe(F.col("after")))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")))
    rows = moved.select(F.inline(signed)).filter("row is not null").select("sign", "row.*")
    sums = [F.sum("sign").alias("shifts")]
    for value, name in (("hours_worked", "hours"), ("labor_cost", "labor_cost")):
        sums.append(F.sum(F.col("sign") * F.col(value).try_cast(EXACT)).try_cast(EXACT).alias(name))
        sums.append(F.sum(F.when(F.col(value).isNotNull(), F.col("sign"))).alias(f"{name}_known"))
    return rows.groupBy("community_id", "shift_date").agg(*sums)


def daily_labor(changes: DataFrame) -> DataFrame:
    """Shifts, hours and labor cost per community and day: the sum of all changes."""
    total = changes.groupBy("community_id", "shift_date").agg(*[F.sum(c).alias(c) for c in changes.columns[2:]])
    known = lambda name: F.when(F.col(f"{name}_known") > 0, F.col(name).cast("double")).alias(name)
    return total.filter("shifts > 0").select("community_id", "shift_date", "shifts", known("hours"), known("labor_cost"))


def run_labor_by_day(spark: SparkSession, folder: str, output_dir: str | None = None,
                     checkpoint: str | None = None, files_per_trigger: int | None = None) -> str:
    """Runs the labor stream over every file available now; returns the folder of its changes.

    Each trigger writes only what its rows change, to a folder of its own, so a repeated
    trigger replaces what it wrote before. ``read_labor_by_day`` adds the changes up.
    """
    out, chk = _locations(spark, "labor", output_dir, checkpoint)
    shifts = changed_shifts_stream(read_export_stream(spark, folder, "payroll_shifts", files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        labor_changes(batch).write.mode("overwrite").parquet(f"{out}/trigger={epoch_id}")

    with _state_on_disk(spark):
        query = (
            shifts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", chk)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return out


def read_labor_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Labor per community and day as of the last trigger that wrote to ``folder``."""
    return daily_labor(spark.read.parquet(folder).drop("trigger"))


def stream_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(run_incident_counts(spark, folder))


def stream_labor_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return read_labor_by_day(spark, run_labor_by_day(spark, folder))
