"""Row security: mapped, unmapped and ambiguous users."""

import pytest

from carelake.operators import measures, security
from carelake.plans.folder import ExportFolder

# Made-up users for the test.
REGIONS = [("Boss@Example.com", "South"), ("two@example.com", "South"), ("two@example.com", "Southwest"),
           ("none@example.com", None), ("nowhere@example.com", "Midwest"), (" pad@example.com", "South")]
COMMUNITIES = [("ed@example.com", "C003"), ("ED@EXAMPLE.COM", "C003"), ("float@example.com", "C003"),
               ("float@example.com", "C011"), ("ghost@example.com", "C099")]


@pytest.fixture(scope="module")
def star(spark, small):
    return ExportFolder(spark, small).star


def _ids(df):
    return sorted(r.community_id for r in df.collect())


def test_region_mapping(spark, star):
    mapping = spark.createDataFrame(REGIONS, "email string, region string")
    assert _ids(security.visible_by_region(star.dim_community, mapping, "boss@example.COM")) == [
        "C010", "C011", "C012", "C013", "C014"]
    assert _ids(security.visible_by_region(star.dim_community, mapping, "unknown@example.com")) == []
    assert _ids(security.visible_by_region(star.dim_community, mapping, "none@example.com")) == []
    assert _ids(security.visible_by_region(star.dim_community, mapping, "nowhere@example.com")) == []
    assert _ids(security.visible_by_region(star.dim_community, mapping, "pad@example.com")) == []
    with pytest.raises(Exception, match="ambiguous"):
        security.visible_by_region(star.dim_community, mapping, "two@example.com").collect()


def test_community_mapping(spark, star):
    mapping = spark.createDataFrame(COMMUNITIES, "email string, community_id string")
    assert _ids(security.visible_by_community(star.dim_community, mapping, "Ed@Example.com")) == ["C003"]
    assert _ids(security.visible_by_community(star.dim_community, mapping, "ghost@example.com")) == []
    with pytest.raises(Exception, match="ambiguous"):
        security.visible_by_community(star.dim_community, mapping, "float@example.com").collect()


def test_secured_star_is_a_subset_and_roster_is_a_union(spark, star):
    regions = spark.createDataFrame(REGIONS, "email string, region string")
    visible = security.visible_by_region(star.dim_community, regions, "boss@example.com")
    secured = security.secure_star(star, visible)
    allowed = set(_ids(visible))
    for name, table in secured.tables().items():
        if "community_id" in table.columns:
            seen = {r.community_id for r in table.select("community_id").distinct().collect()}
            assert seen <= allowed, name
            assert table.exceptAll(star.table(name)).count() == 0, name
    roster = {r.resident_id for r in secured.dim_resident.collect()}
    union = set()
    for c in allowed:
        one = spark.createDataFrame([("d@example.com", c)], "email string, community_id string")
        vis = security.visible_by_community(star.dim_community, one, "d@example.com")
        union |= {r.resident_id for r in security.restrict(star.dim_resident, vis).collect()}
    assert roster == union
    kpis = measures.headline_kpis(secured, None).collect()[0]
    total = measures.headline_kpis(star, None).collect()[0]
    assert kpis.occupied_residents <= total.occupied_residents


def test_ambiguous_user_gets_no_star(spark, star):
    regions = spark.createDataFrame(REGIONS, "email string, region string")
    with pytest.raises(Exception, match="ambiguous"):
        security.secure_star(star, security.visible_by_region(star.dim_community, regions, "two@example.com"))


def test_secured_kpis_scan_no_more_than_open_ones(spark, star):
    regions = spark.createDataFrame(REGIONS, "email string, region string")
    visible = security.visible_by_region(star.dim_community, regions, "boss@example.com")
    scans = lambda s: measures.headline_kpis(s, None)._jdf.queryExecution().executedPlan().toString().count("FileScan")
    assert 0 < scans(security.secure_star(star, visible)) <= scans(star)


def test_user_without_communities_sees_zero(spark, star):
    regions = spark.createDataFrame(REGIONS, "email string, region string")
    visible = security.visible_by_region(star.dim_community, regions, "nobody@example.com")
    row = measures.headline_kpis(security.secure_star(star, visible), None).collect()[0]
    assert row.occupied_residents == 0
    assert row.occupancy is None and row.incident_rate is None and row.trailing_move_out_rate is None
