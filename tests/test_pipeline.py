"""The writing jobs: CSV exports with drift and broken files, reruns, incremental loads."""

import os

import pytest
from pyspark.sql import functions as F

from carelake.operators.star import STAR_TABLES
from carelake.plans import jobs, rebuild as rb
from carelake.plans.incremental import IncrementalLoad
from carelake.plans.layers import LayerStore, process_sources
from carelake.sources.exports import EXPORT_SOURCES
from carelake.sources.warehouse import Warehouse


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _tables(spark, root):
    out = {}
    for layer, names in (("bronze", [f"bronze_{s}" for s in EXPORT_SOURCES]),
                         ("silver", [f"silver_{s}" for s in EXPORT_SOURCES]), ("gold", STAR_TABLES)):
        for n in names:
            out[n] = spark.read.parquet(f"{root}/{layer}/{n}")
    return out


def test_rebuild_is_repeatable_and_follows_the_row_law(spark, small, scratch):
    raw = jobs.read_exports(spark, small)
    first = rb.rebuild(spark, raw, f"{scratch}/a", run_ts="2025-07-01T00:00:00")
    second = rb.rebuild(spark, raw, f"{scratch}/b", run_ts="2025-07-01T00:00:00")
    a, b = _tables(spark, first.output_dir), _tables(spark, second.output_dir)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name
    for source, bronze, dups, _, dropped, silver in first.clean_stats:
        assert bronze == dups + dropped + silver, source
    gold = {t: n for layer, t, n in first.tables if layer == "Gold"}
    silver = {t: n for layer, t, n in first.tables if layer == "Silver"}
    assert gold["fact_shift"] == silver["silver_payroll_shifts"]
    for dim, key in (("dim_community", "community_id"), ("dim_date", "date"), ("dim_resident", "resident_id"),
                     ("dim_unit", "unit_id"), ("dim_care_level", "care_level")):
        t = a[dim]
        assert t.count() == t.select(key).distinct().count(), dim
    communities = a["dim_community"].select("community_id")
    for fact in [t for t in STAR_TABLES if t.startswith("fact_")]:
        orphans = a[fact].filter(F.col("community_id").isNotNull()).join(communities, "community_id", "left_anti")
        assert orphans.count() == 0, fact


def test_clean_run_replaces_a_dirty_one(spark, small, scratch):
    raw = jobs.read_exports(spark, small)
    out = f"{scratch}/run"
    rb.rebuild(spark, raw, out, run_ts="2025-07-01T00:00:00")
    clean = {s: jobs.read_exports(spark, small)[s] for s in ["resident_census", "unit_inventory"]}
    clean = {s: df.filter(F.col("community_id").rlike("^C(00[1-9]|01[0-4])$")).dropDuplicates() for s, df in clean.items()}
    clean["resident_census"] = clean["resident_census"].withColumn("acuity_score", F.lit("5"))
    report = rb.rebuild(spark, clean, out, run_ts="2025-08-01T00:00:00", star_tables=[])
    assert report.quarantine_log == []
    for source in clean:
        q = spark.read.option("header", True).csv(f"{report.output_dir}/quarantine/{source}_invalid_community")
        assert q.count() == 0
    log = rb.read_run_log(spark, out)
    assert {r.run_timestamp for r in log.select("run_timestamp").distinct().collect()} == {"2025-08-01T00:00:00"}
    assert sorted(os.listdir(f"{report.output_dir}/silver")) == ["silver_resident_census", "silver_unit_inventory"]
    assert sorted(os.listdir(report.output_dir)) == ["bronze", "ledger", "logs", "quarantine", "silver"]
    assert spark.read.parquet(f"{report.output_dir}/bronze/bronze_resident_census").count() == clean["resident_census"].count()


def test_failed_source_is_rejected_and_star_fails_clearly(spark, small, scratch):
    raw = {s: df for s, df in jobs.read_exports(spark, small).items() if s in ("resident_census", "unit_inventory")}
    out = f"{scratch}/failing"
    store = rb.overwrite_store(spark, out)

    def failing_silver(df, source):
        if source == "unit_inventory":
            raise OSError("disk full while writing silver_unit_inventory")
        return store.silver(df, source)

    outcomes = process_sources(spark, raw, "2025-07-01T00:00:00", LayerStore(store.bronze, failing_silver,
                                                                              store.quarantine))
    report = rb.RunReport("2025-07-01T00:00:00", out)
    rb.record(report, outcomes)
    status = {(layer, f): st for _, f, layer, st, _, _ in report.run_log}
    assert status[("Silver", "resident_census")] == "PROCESSED"
    assert status[("Silver", "unit_inventory")] == "REJECTED"
    assert all(st == "PROCESSED" for (layer, _), st in status.items() if layer == "Bronze")
    silver = {o.source: o.silver for o in outcomes if o.failure is None}
    bronze = {o.source: o.bronze for o in outcomes}
    try:
        rb.build_star_layer(spark, silver, bronze, out, report, ["fact_unit_snapshot"])
        raise AssertionError("the star should fail without its source")
    except RuntimeError as exc:
        assert "unit_inventory" in str(exc)


def test_incremental_load_restarts_and_ends_equal_to_a_rebuild(spark, small, scratch):
    raw = {s: df for s, df in jobs.read_exports(spark, small).items()
           if s in ("resident_census", "unit_inventory", "lease_register")}
    inc = f"{scratch}/inc"
    assert IncrementalLoad(spark, inc).run(raw, max_batches=3) == 3
    assert IncrementalLoad(spark, inc).run(raw) == 9
    assert IncrementalLoad(spark, inc).run(raw) == 0
    # dim_community needs all seven sources with communities, so it is left out here.
    full = rb.rebuild(spark, raw, f"{scratch}/full", star_tables=[
        "dim_date", "dim_resident", "dim_unit", "fact_resident_month", "fact_unit_snapshot", "fact_lease"])
    for layer, name in [("silver", "silver_resident_census"), ("silver", "silver_lease_register"),
                        ("gold", "dim_resident"), ("gold", "dim_unit"), ("gold", "dim_date"),
                        ("gold", "fact_resident_month"), ("gold", "fact_lease")]:
        a = Warehouse(spark, inc).read(layer, name)
        b = spark.read.parquet(f"{full.output_dir}/{layer}/{name}")
        a = a.select(*b.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_reports_on_the_stored_star_equal_reports_on_the_exports(spark, small, scratch):
    from carelake.operators import reports
    from carelake.plans import queries
    from carelake.sources.storage import read_star

    out = f"{scratch}/warehouse"
    rb.rebuild(spark, jobs.read_exports(spark, small), out)
    star = read_star(spark, out)
    stored = reports.monthly_occupancy(star.fact_resident_month, star.fact_unit_snapshot)
    direct = queries.monthly_occupancy(spark, small)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    from carelake.sources.storage import register_layer

    register_layer(spark, out, "gold", ["fact_lease", "dim_community"])
    by_sql = spark.sql("SELECT count(*) AS n FROM fact_lease JOIN dim_community USING (community_id)").collect()[0].n
    assert by_sql == star.fact_lease.filter("community_id IS NOT NULL").count()


def test_quarantine_sets_and_log_agree_on_odd_rows(spark, odd, scratch):
    from carelake.plans import jobs as j

    raw = j.read_exports(spark, odd)
    report = rb.rebuild(spark, raw, f"{scratch}/odd", star_tables=[])
    logged = {(s, reason): n for _, s, reason, n in report.quarantine_log}
    acuity = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        f"{report.output_dir}/quarantine/resident_census_invalid_acuity")
    assert acuity.count() == logged.get(("resident_census", "Acuity score outside documented 1-10 range"), 0)
    assert acuity.count() == j.quarantined_acuity_rows(spark, odd).count()
    records = j.quarantined_community_rows(spark, odd)
    per_source = {r.source_name: r["count"] for r in records.groupBy("source_name").count().collect()}
    for source, n in per_source.items():
        assert logged[(source, "Community ID outside C001-C014")] == n
        stored = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
            f"{report.output_dir}/quarantine/{source}_invalid_community")
        assert stored.count() == n
        ids = sorted(r.community_id for r in records.filter(F.col("source_name") == source).collect())
        assert sorted(r.community_id for r in stored.select("community_id").collect()) == ids
    log = rb.read_run_log(spark, f"{scratch}/odd")
    bronze = {r.source_file: r.rows for r in log.filter("layer = 'Bronze'").collect()}
    assert sum(bronze.values()) == sum(df.count() for df in raw.values())


def test_incremental_load_retries_files_of_a_source_that_failed(spark, small, scratch, monkeypatch):
    raw = {s: df for s, df in jobs.read_exports(spark, small).items() if s in ("resident_census", "unit_inventory")}
    inc = f"{scratch}/inc"
    load = IncrementalLoad(spark, inc)
    store = load._store

    def failing(names):
        own = store(names)

        def silver(df, source):
            if source == "resident_census":
                raise OSError("disk full")
            return own.silver(df, source)

        return LayerStore(own.bronze, silver, own.quarantine)

    monkeypatch.setattr(load, "_store", failing)
    load.run(raw, max_batches=1)
    assert not any("census" in f for f in load.loaded_files())
    assert IncrementalLoad(spark, inc).run(raw) == 12  # the first month again, for the census alone
    full = rb.rebuild(spark, raw, f"{scratch}/full", star_tables=["dim_resident", "fact_resident_month", "fact_unit_snapshot"])
    for name in ("dim_resident", "fact_resident_month", "fact_unit_snapshot"):
        b = spark.read.parquet(f"{full.output_dir}/gold/{name}")
        a = Warehouse(spark, inc).read("gold", name).select(*b.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    log = rb.read_run_log(spark, inc)
    assert log.filter("status = 'REJECTED'").count() == 1
    assert log.filter("layer = 'Silver' and status = 'PROCESSED'").count() == 24


def test_merges_keep_rows_of_files_without_a_month(spark):
    from carelake.plans.merges import NO_MONTH, monthly_batches

    rows = spark.createDataFrame([("a", "x_2025_01.csv"), ("b", "walk_ins.csv"), ("c", None)], "id string, source_file string")
    batches = {month: sorted(r.id for r in df.collect()) for month, df in monthly_batches(rows, rows)}
    assert batches == {NO_MONTH: ["b", "c"], "2025_01": ["a"]}


def _seen(spark, root, layer="gold", leave=()):
    """Rows of every table that readers see, as text."""
    warehouse = Warehouse(spark, root)
    return {n: sorted(str(r) for r in warehouse.read(x, n).collect()) for x, n in warehouse.tables() if x == layer and n not in leave}


def test_a_warehouse_shows_its_latest_complete_state(spark, small, scratch):
    """Rebuild, monthly load on top, a rebuild that fails, and the last months."""
    raw = jobs.read_exports(spark, small)
    until = lambda month: {s: df.filter(F.regexp_extract("source_file", r"_(\d{4}_\d{2})", 1) <= month) for s, df in raw.items()}
    rb.rebuild(spark, until("2025_03"), scratch)
    assert IncrementalLoad(spark, scratch).run(until("2025_05")) == 2
    before = _seen(spark, scratch)
    assert before == _seen(spark, _rebuilt(spark, until("2025_05"), f"{scratch}-full"))
    with pytest.raises(RuntimeError, match="lease_register"):
        rb.rebuild(spark, {s: df for s, df in raw.items() if s != "lease_register"}, scratch, run_ts="failed run")
    assert _seen(spark, scratch) == before
    assert rb.read_run_log(spark, scratch).filter("run_timestamp = 'failed run'").count() > 0
    assert IncrementalLoad(spark, scratch).run(raw) == 1
    whole = _rebuilt(spark, raw, f"{scratch}-whole")
    assert _seen(spark, scratch) == _seen(spark, whole)
    columns = lambda root: set(Warehouse(spark, root).read("silver", "silver_unit_inventory").columns)
    assert columns(scratch) == columns(whole)


def _rebuilt(spark, raw, path):
    rb.rebuild(spark, raw, path)
    return path


LEADS = "lead_id,community_id,lead_source,created_date,tour_date,deposit_date,move_in_date,status,lost_reason\n"


def test_damaged_csv_files_are_logged_once_and_loaded_when_they_come_intact(spark, scratch):
    # Made-up export files for the test; the second has a surplus field.
    _write(scratch, "crm_leads_2025_01.csv", f"{LEADS}l1,C001,web,2025-01-02,,,,Open,\n")
    _write(scratch, "crm_leads_2025_02.csv", f"{LEADS}l2,C001,web,2025-02-02,,,,Open,,\n")
    run = lambda: IncrementalLoad(spark, f"{scratch}/out").run_csv(scratch)
    assert run() == (1, [("crm_leads_2025_02.csv", "row longer than header")])
    assert run() == (0, [])
    _write(scratch, "crm_leads_2025_03.csv", f"{LEADS}l3,C002,web,2025-03-02,,,,Open,\nl3,C002,web,2025-03-02,,,,Open,\n")
    assert run() == (1, [])
    leads = lambda: sorted(r.lead_id for r in Warehouse(spark, f"{scratch}/out").read("gold", "fact_lead").collect())
    assert leads() == ["l1", "l3"]
    _write(scratch, "crm_leads_2025_02.csv", f"{LEADS}l2,C001,web,2025-02-02,,,,Open,\n")
    assert run() == (1, []) and run() == (0, [])
    assert leads() == ["l1", "l2", "l3"]
    log = rb.read_run_log(spark, f"{scratch}/out").filter("layer = 'Bronze'")
    assert sorted((r.source_file[10:17], r.status, r.rows) for r in log.collect()) == [
        ("2025_01", "PROCESSED", 1), ("2025_02", "PROCESSED", 1), ("2025_02", "REJECTED", 0), ("2025_03", "PROCESSED", 2)]
