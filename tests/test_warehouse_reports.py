"""Reports that store a star first."""

from carelake.plans import jobs


def test_stored_and_direct_reports_agree(spark, small):
    rows = jobs.stored_star_reports(spark, small).collect()
    assert {r.report for r in rows} == set(jobs.COMPARED_REPORTS)
    assert all(r.agrees for r in rows) and len(rows) > 100
