"""Measures by any attributes, and the dashboard, against a plain count of a small made-up star."""

import datetime as dt
import random

import pytest

from carelake.operators import attributes
from tests.stars import d, make_star, snapshot

REGION = {**{f"C00{k}": "Pacific Northwest" for k in range(1, 6)}, **{f"C00{k}": "Southwest" for k in range(6, 10)}}
MONTHS = [f"2025-{m:02d}" for m in range(1, 7)]


@pytest.fixture(scope="module")
def rows():
    """Made-up residents of three communities; some rows lack a community, a level or a date."""
    rng = random.Random(7)
    one = lambda values: rng.choice(values)
    places, levels = ["C001", "C002", "C006", None], ["Assisted Living", "Memory Care", None]
    people = [f"R{k}" for k in range(25)]
    residents = [snapshot(r, one(places), one(levels), m) for m in MONTHS for r in people if rng.random() < 0.6 and not (m == "2025-03" and r < "R2")]
    units = [(f"U{k}", one(places), "AL", None, d(f"{m}-01") if rng.random() < 0.95 else None) for m in MONTHS for k in range(20) if rng.random() < 0.8]
    day = lambda: d(f"{one(MONTHS)}-{rng.randint(1, 28):02d}")
    incidents = [(f"I{k}", one([*people, None, "R99"]), one(places), day(), "Fall", None, None) for k in range(60)]
    leases = [(f"L{k}", one(people), "U1", one(places), None, one([day(), day(), None]), one(["Other", "Financial", "Deceased", "Family Decision", None]), None) for k in range(40)]
    stays = [(r, "C001", None, None, None, None, one([None, d("2025-01-10"), d("2024-05-01")]), one([None, d("2025-05-20")])) for r in people]
    return residents, units, incidents, leases, stays


def _inside(row, place, date, group):
    region, community, month, _ = group
    own = row[place]
    return (region is None or REGION.get(own) == region) and (community is None or own == community) and (month is None or (row[date] and row[date].replace(day=1) == month))


def _next(month):
    return (month + dt.timedelta(days=32)).replace(day=1)


ANY = object()


def _plain(rows, grouping, group, period=None):
    """Measures of one group; a care level of ANY is not used."""
    residents, units, incidents, leases, stays = rows
    region, community, month, level = group
    within = lambda date: period is None or (date is not None and period[0] <= date <= period[1])
    place = (region, community, month, None)
    snaps = [r for r in residents if within(r[5]) and _inside(r, 1, 5, place) and (level is ANY or r[2] == level)]
    owned = {u[0] for u in units if within(u[4]) and _inside(u, 1, 4, place)}
    who = {r[0] for r in snaps}
    count = sum(1 for i in incidents if within(i[3]) and _inside(i, 2, 3, place) and i[1] in who)
    admitted = {s[0]: s[6:8] for s in stays}
    days = 0
    for r in snaps:
        a, z = admitted[r[0]]
        days += max(0, (min(z or _next(r[5]), _next(r[5])) - max(a or r[5], r[5])).days)
    monthly = {m: len({r[0] for r in snaps if r[5] == m}) for m in {r[5] for r in snaps}}
    out = {"occupied_residents": len(who), "resident_days": days, "incident_count": count, "avg_occupied_residents": sum(monthly.values()) / len(monthly) if monthly else None}
    out["occupancy"] = len(who) / len(owned) if owned else None
    out["incident_rate"] = count * 100 / days if days else None
    if level is ANY:
        out["total_units"] = len(owned)
        out["move_outs"] = len({x[1] for x in leases if x[5] and within(x[5]) and _inside(x, 3, 5, place)})
        last = max(x[5] for x in leases if x[5])
        end = min(last, _next(month) - dt.timedelta(days=1) if month else period[1] if period else d("2025-12-31"))
        start, scope = end - dt.timedelta(days=89), (region, community, None, None)
        gone = {x[1] for x in leases if x[5] and start <= x[5] <= end and _inside(x, 3, 5, scope)}
        seen = [len({r[0] for r in residents if r[5] == m and _inside(r, 1, 5, scope)}) for m in {r[5] for r in residents} if start <= m <= end]
        seen = [n for n in seen if n]
        out["trailing_move_out_rate"] = len(gone) / (sum(seen) / len(seen)) if seen else None
    return {k: v for k, v in out.items() if v}


def _groups(grouping, months):
    regions = sorted(set(REGION.values())) if "region" in grouping else [None]
    communities = ["C001", "C002", "C006"] if "community_id" in grouping else [None]
    levels = ["Assisted Living", "Memory Care", None] if "care_level" in grouping else [ANY]
    return [(r, c, m, v) for r in regions for c in communities for m in (months if "month_start" in grouping else [None]) for v in levels]


def test_measures_of_every_grouping(spark, rows):
    star = make_star(spark, *rows, communities=["C001", "C002", "C006"])
    found = {tuple(r)[:6]: r.value for r in attributes.measures(star).collect()}
    months, expected = [dt.date(y, m, 1) for y in (2024, 2025) for m in range(1, 13)], {}
    for grouping in attributes.GROUPINGS:
        occupancy = {}
        for group in _groups(grouping, months):
            values = _plain(rows, grouping, group)
            occupancy[group] = values.get("occupancy")
            key = (",".join(grouping), *group[:3], None if group[3] is ANY else group[3])
            expected |= {(*key, name): value for name, value in values.items()}
        if "month_start" in grouping:
            for (r, c, m, v), before in occupancy.items():
                if before and (r, c, _next(m), v) in occupancy:
                    key = (",".join(grouping), r, c, _next(m), None if v is ANY else v)
                    expected[(*key, "occupancy_mom")] = (occupancy[r, c, _next(m), v] or 0) - before
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_dashboard_of_a_period(spark, rows):
    star = make_star(spark, *rows, communities=["C001", "C002", "C006"])
    period = (d("2025-02-01"), d("2025-05-31"))
    shown = attributes.executive_dashboard(star, tuple(map(str, period)))
    found = {(r.scope, r.member, r.visual, r.label): r.value for r in shown.collect()}
    members = [("all", None, None), *[("region", r, None) for r in sorted(set(REGION.values()))], *[("community", None, c) for c in ("C001", "C002", "C006")]]
    expected = {}
    for scope, region, community in members:
        name = (scope, region or community)
        whole = _plain(rows, (), (region, community, None, ANY), period)
        expected |= {(*name, k, None): whole[k] for k in ("occupancy", "trailing_move_out_rate", "incident_rate", "occupied_residents") if k in whole}
        for month in (dt.date(2025, m, 1) for m in range(2, 6)):
            value = _plain(rows, (), (region, community, month, ANY), period).get("occupancy")
            expected |= {(*name, "occupancy_trend", str(month)): value} if value else {}
        for level in ("Assisted Living", "Memory Care", None):
            value = _plain(rows, (), (region, community, None, level), period).get("incident_rate")
            expected |= {(*name, "incident_rate_by_care_level", level): value} if value else {}
        left = {}
        for x in rows[3]:
            if x[5] and period[0] <= x[5] <= period[1] and _inside(x, 3, 5, (region, community, None, None)):
                left.setdefault(x[6], set()).add(x[1])
        for reason in sorted(left, key=lambda r: (-len(left[r]), r is None, r or ""))[:3]:
            expected[(*name, "top_move_out_reasons", reason)] = len(left[reason])
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_scans_do_not_grow_with_the_communities(spark, rows):
    """The dashboard's plan reads each fact a fixed number of times."""
    plans = []
    for communities in (["C001"], [f"C{k:03d}" for k in range(1, 15)]):
        shown = attributes.executive_dashboard(make_star(spark, *rows, communities=communities), ("2025-02-01", "2025-05-31"))
        plans.append(shown._jdf.queryExecution().optimizedPlan().toString())
    assert plans[0].count("Scan ExistingRDD") + plans[0].count("LogicalRDD") == plans[1].count("Scan ExistingRDD") + plans[1].count("LogicalRDD") > 0


def test_groups_that_measures_share_are_computed_once(spark, rows):
    """The result reads them from storage: its plan has no stays and no unit snapshots."""
    found = attributes.measures(make_star(spark, *rows, communities=["C001", "C002", "C006"]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "move_out_date" in plan
    assert "admit_date" not in plan and "unit_type" not in plan
