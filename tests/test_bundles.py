"""Groups of linked members and of close places against brute force."""

import random

import pytest

from spanlens.operators.bundles import linked_groups
from spanlens.plans.maintenance import bundles
from tests.test_maintenance import km


def groups_of(members, links):
    """Smallest reachable member of every member."""
    low = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_linked_groups(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, 501 + i) for i in range(40)]
    others = [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    links = chain + star + others + chain[:5] + [(7, 7)]
    found = {r["member"]: r["leader"] for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    members = {x for a, b in links if a != b for x in (a, b)}
    assert set(found) == members
    expected = groups_of(members, [x for x in links if x[0] != x[1]])
    assert len({(found[m], expected[m]) for m in members}) == len(set(found.values())) == len(set(expected.values()))
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


SCHEMA = "State_Code int, Structure_Number string, Bridge_Condition string, Total_Project_Cost double, " \
         "Latitude double, Longitude double"


def test_bundles_equal_brute_force(spark):
    rng = random.Random(8)
    nan, inf = float("nan"), float("inf")
    degree = 5 / (6371 * 3.141592653589793 / 180)
    at = [(40 + rng.random() / 3, -75 + rng.random() / 3) for _ in range(150)]  # a scattered county
    at += [(41 + rng.random() / 30, -75 + rng.random() / 30) for _ in range(150)]  # a crowded town
    at += [(42 + i * degree * 0.999, -80.0) for i in range(12)]  # a long chain
    at += [(45 + i * degree * 1.001, -80.0) for i in range(4)]  # just too far apart
    at += [(89.99, -10.0), (89.99, -170.0), (10.0, -179.999), at[0], at[0]]
    at += [(0.0, -80.0), (42.0, 80.0), (nan, -80.0), (42.0, None), (None, None), (91.0, -80.0)]
    costs = [None, nan, inf, 1.5, 20.0]
    rows = [(i % 2 if i < 300 else 1, f"S{i:04d}", "Poor", costs[i % 5], *p) for i, p in enumerate(at)]
    rows += [(1, "A", "poor", 1.0, *at[0]), (1, "B", "Fair", 1.0, *at[0]), (1, "C", None, 1.0, *at[0])]
    found = bundles(spark.createDataFrame(rows, SCHEMA)).collect()

    poor = {r[1]: r for r in rows if r[2] == "Poor"}

    def valid(r):
        return None not in r[4:] and -90 <= r[4] <= 90 and r[4] != 0 and -180 <= r[5] < 0

    placed = [r for r in poor.values() if valid(r)]
    links = [
        (a[1], b[1]) for i, a in enumerate(placed) for b in placed[:i] if a[0] == b[0] and km(a[4:], b[4:]) <= 5
    ]
    low = groups_of(poor, links)
    assert len(found) == len(poor)
    for r in found:
        group = [poor[s] for s in poor if low[s] == low[r["Structure_Number"]]]
        finite = [g[3] for g in group if g[3] in (1.5, 20.0)]
        assert (r["State_Code"], r["bundle_id"]) == (group[0][0], min(g[1] for g in group))
        assert r["n_structures"] == len(group)
        assert r["total_cost"] == (pytest.approx(sum(finite)) if finite else None)
    assert {low[f"S{i:04d}"] for i in range(300, 312)} == {"S0300"}
    assert bundles(spark.createDataFrame([], SCHEMA)).count() == 0
