"""Nearest places and the maintenance work list against brute force."""

import math
import random

import pytest

from spanlens.operators.places import nearest_place
from spanlens.plans.maintenance import HIGH_RISK, worklist


def km(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    part = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(part))


@pytest.mark.parametrize("count", [1, 3, 400])
def test_nearest_places_equal_brute_force(spark, count):
    rng = random.Random(count)
    # A dense cluster, scattered places, a pole, both sides of the date line, and repeated positions.
    near = [(40 + rng.random() / 50, -75 + rng.random() / 50) for _ in range(count // 2)]
    far = [(rng.uniform(-90, 90), rng.uniform(-180, -1e-6)) for _ in range(count - len(near))]
    places = [(i % 7, f"S{i:04d}", *p) for i, p in enumerate(near + far)]
    places += [(9, "A", *places[0][2:]), (0, "Z", *places[-1][2:])]
    asking = [(40.01, -75.01), (89.9, -10.0), (-90.0, -20.0), (10.0, -179.99), (10.0, -1e-6), *near[:20], far[0], far[0]]
    schema = "State_Code int, Structure_Number string, Latitude double, Longitude double"
    found = nearest_place(
        spark.createDataFrame(asking, "Latitude double, Longitude double"), spark.createDataFrame(places, schema),
        ["State_Code", "Structure_Number"],
    ).collect()
    assert len(found) == len(set(asking))
    for r in found:
        best = min((km((r["lat"], r["lon"]), p[2:]), p[:2]) for p in places)
        assert r["km"] == pytest.approx(best[0], abs=1e-9)
        assert (r["State_Code"], r["Structure_Number"]) == best[1]


def test_worklist_of_hand_written_structures(spark):
    nan = float("nan")
    rows = [
        (1, "a", "Poor", HIGH_RISK, 5000, 40.0, -80.0),
        (1, "b", "Poor", HIGH_RISK, 9999999, 40.0, -81.0),  # incredible traffic comes last
        (1, "c", "Poor", HIGH_RISK, 5000, nan, -80.0),
        (1, "d", "Poor", "Unknown Risk", 9000, 40.0, -80.0),
        (2, "e", "Poor", HIGH_RISK, 10, 40.5, -80.0),
        (2, "f", "Good", HIGH_RISK, 10, 41.0, -80.0),
        (2, "g", "Fair", "Unknown Risk", 10, 39.0, -80.0),
        (1, "h", "Fair", "Unknown Risk", 10, 39.0, -80.0),  # as near as g, with a smaller key
        (1, "i", "Good", "Unknown Risk", 10, 0.0, -80.0),
        (1, "j", "Good", "Unknown Risk", 10, 40.0, None),
    ]
    schema = "State_Code int, Structure_Number string, Bridge_Condition string, Risk_Label string, " \
             "Average_Daily_Traffic int, Latitude double, Longitude double"
    structures = spark.createDataFrame(rows, schema)
    out = worklist(structures)
    assert out.columns == ["State_Code", "Structure_Number", "priority", "Average_Daily_Traffic",
                           "detour_State_Code", "detour_Structure_Number", "detour_km"]
    found = {r["Structure_Number"]: tuple(r)[2:] for r in out.collect()}
    degree = 6371 * math.pi / 180
    assert found == {
        "a": (1, 5000, 1, "h", pytest.approx(degree)),
        "b": (3, 9999999, 2, "f", pytest.approx(km((40, -81), (41, -80)))),
        "c": (2, 5000, None, None, None),
        "e": (1, 10, 2, "f", pytest.approx(degree / 2)),
    }
    alone = worklist(structures.where("Structure_Number IN ('a', 'i')")).collect()
    assert [tuple(r)[4:] for r in alone] == [(None, None, None)]
