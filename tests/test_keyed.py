"""Merging rows into stored tables that are split by key."""

from carelake.operators import latest


def _leases(spark, rows):
    """Made-up lease exports: (lease_id, reason for leaving, export file)."""
    full = [(lease, "r", "u", "C001", None, None, reason, 1.0, file) for lease, reason, file in rows]
    return spark.createDataFrame(full, "lease_id string, resident_id string, unit_id string, community_id string, "
                                 "move_in_date date, move_out_date date, move_out_reason string, monthly_rate double, source_file string")


def _found(df):
    return {r.lease_id: r.move_out_reason for r in df.collect()}


def test_resident_history_by_hand(spark):
    """Made-up months: a move, a missing month, an unknown level and two rows in one month."""
    months = [
        ("r1", "2025-01-01", "C001", "AL"), ("r1", "2025-02-01", "C001", None), ("r1", "2025-03-01", "C002", "AL"),
        ("r1", "2025-05-01", "C002", "AL"), ("r1", "2025-05-01", "C003", "MC"), ("r2", "2025-02-01", None, None),
    ]
    rows = spark.createDataFrame(months, "resident_id string, snapshot_date string, community_id string, care_level string")
    rows = rows.withColumn("snapshot_date", rows["snapshot_date"].cast("date"))
    once = latest.merge_resident_months(None, rows)
    found = latest.resident_history(latest.merge_resident_months(once, rows)).collect()
    assert sorted((r.resident_id, str(r.valid_from), str(r.valid_to), r.community_id, r.care_level, r.is_current) for r in found) == [
        ("r1", "2025-01-01", "2025-02-28", "C001", "AL", False), ("r1", "2025-03-01", "2025-03-31", "C002", "AL", False),
        ("r1", "2025-05-01", "2025-05-31", "C002", "AL", True), ("r2", "2025-02-01", "2025-02-28", None, None, False)]
