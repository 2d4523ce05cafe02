"""Streaming jobs over export files landing a few at a time, with a restart in between."""

import os
import tempfile

from pyspark.sql import functions as F

from carelake.plans.queries_sql import STREAM_INCIDENT_COUNTS_SQL, STREAM_LABOR_BY_DAY_SQL
from carelake.streaming import jobs as streams
from tests.frames import differences, duckdb_over


def _land(spark, small, source, landing, files):
    """Copies the chosen monthly files of one export table into ``landing``, one Parquet file each."""
    raw = spark.read.parquet(f"{small}/{source}.parquet")
    for f in files:
        staged = tempfile.mkdtemp(prefix="carelake-stage-")
        raw.filter(F.col("source_file") == f).coalesce(1).write.mode("overwrite").parquet(staged + "/t")
        part = [p for p in os.listdir(staged + "/t") if p.endswith(".parquet")][0]
        os.rename(os.path.join(staged, "t", part), os.path.join(landing, f.replace(".csv", ".parquet")))


def _files(spark, small, source):
    raw = spark.read.parquet(f"{small}/{source}.parquet")
    return sorted(r.source_file for r in raw.select("source_file").distinct().collect())


def _two_runs(spark, small, scratch, source, run, read=None):
    landing, out, chk = (os.path.join(scratch, x) for x in ("landing", "out", "chk"))
    os.makedirs(landing)
    files = _files(spark, small, source)
    _land(spark, small, source, landing, files[:5])
    run(spark, landing, output_dir=out, checkpoint=chk, files_per_trigger=2)
    _land(spark, small, source, landing, files[5:])
    run(spark, landing, output_dir=out, checkpoint=chk, files_per_trigger=2)
    run(spark, landing, output_dir=out, checkpoint=chk, files_per_trigger=2)
    return read(spark, out) if read else spark.read.parquet(out)


def test_incident_stream_counts_late_and_repeated_reports_once(spark, small, scratch):
    result = _two_runs(spark, small, scratch, "incident_reports", streams.run_incident_counts)
    diff = differences(result, duckdb_over(small), STREAM_INCIDENT_COUNTS_SQL)
    assert not diff, diff


def test_labor_stream_keeps_the_latest_export_of_each_shift(spark, small, scratch):
    result = _two_runs(spark, small, scratch, "payroll_shifts", streams.run_labor_by_day, streams.read_labor_by_day)
    diff = differences(result, duckdb_over(small), STREAM_LABOR_BY_DAY_SQL)
    assert not diff, diff


def test_a_trigger_writes_only_what_its_rows_change(spark, scratch):
    """A shift exported again moves to another day; an older export that comes late changes nothing."""
    landing, out, chk = (os.path.join(scratch, x) for x in ("landing", "out", "chk"))
    columns = "shift_id string, employee_id string, community_id string, role string, shift_date string, hours_worked string, hourly_rate string, source_file string"
    # Made-up shifts for the test.
    exports = [
        [("a", "e1", "C001", "RN", "2025-02-01", "8.1", "10", "f2.csv"), ("b", "e2", "C001", "RN", "2025-02-01", "0.2", "10", "f2.csv"), ("c", "e3", "C002", "RN", None, None, "10", "f2.csv")],
        [("a", "e1", "C001", "RN", "2025-02-02", "7", "10", "f3.csv"), ("a", "e1", "C001", "RN", "2025-02-02", "7", "10", "f3.csv")],
        [("b", "e2", "C009", "RN", "2025-01-01", "5", "10", "f1.csv")],
    ]
    written = []
    for number, rows in enumerate(exports):
        staged = os.path.join(scratch, f"staged{number}")
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(staged)
        os.makedirs(landing, exist_ok=True)
        part = next(p for p in os.listdir(staged) if p.endswith(".parquet"))
        os.rename(os.path.join(staged, part), os.path.join(landing, f"payroll_shifts_{number}.parquet"))
        streams.run_labor_by_day(spark, landing, output_dir=out, checkpoint=chk)
        written.append(spark.read.parquet(f"{out}/trigger={number}").count())
    assert written == [2, 2, 0]
    found = [(r.community_id, str(r.shift_date), r.shifts, r.hours, r.labor_cost) for r in streams.read_labor_by_day(spark, out).collect()]
    assert sorted(found) == [("C001", "2025-02-01", 1, 0.2, 2.0), ("C001", "2025-02-02", 1, 7.0, 70.0), ("C002", "None", 1, None, None)]


def test_streams_keep_their_state_on_disk(spark, small, scratch):
    before = spark.conf.get(streams.STATE_STORE)
    for source, run in (("incident_reports", streams.run_incident_counts), ("payroll_shifts", streams.run_labor_by_day)):
        chk = os.path.join(scratch, source)
        run(spark, small, output_dir=f"{chk}-out", checkpoint=chk)
        assert "RocksDBStateStoreProvider" in spark.read.text(f"{chk}/offsets/0", wholetext=True).first()[0]
    assert spark.conf.get(streams.STATE_STORE) == before


def test_streams_read_tables_stored_as_folders(spark, small, scratch):
    for source, stream, sql in (
        ("incident_reports", streams.stream_incident_counts, STREAM_INCIDENT_COUNTS_SQL),
        ("payroll_shifts", streams.stream_labor_by_day, STREAM_LABOR_BY_DAY_SQL),
    ):
        spark.read.parquet(f"{small}/{source}.parquet").repartition(3).write.parquet(f"{scratch}/{source}.parquet")
        diff = differences(stream(spark, scratch), duckdb_over(small), sql)
        assert not diff, diff
