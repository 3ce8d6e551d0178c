"""Chi-square tests, standardized shares and permutation importance against direct computation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from spanlens.functions.labels import band
from spanlens.operators import association
from spanlens.operators.odds import fit_odds
from spanlens.plans.condition_drivers import odds_of


def test_chi_square_equals_direct_sums(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), rng.choice(["x", None]), rng.choice(["Good", "Fair", "Poor", None])) for _ in range(400)]
    rows += [("rare", None, "Good")] * 2
    out = association.chi_square_tests(spark.createDataFrame(rows, "f string, g string, y string"), ["f", "g"], "y").collect()
    pairs = [(f, y) for f, _, y in rows if y]
    n, o = len(pairs), Counter(pairs)
    in_f, in_y = Counter(f for f, _ in pairs), Counter(y for _, y in pairs)
    chi = sum((o[f, y] - in_f[f] * in_y[y] / n) ** 2 / (in_f[f] * in_y[y] / n) for f in in_f for y in in_y)
    f, g = out
    assert (f["n"], f["dof"]) == (n, 6)
    assert f["chi_square"] == pytest.approx(chi, rel=1e-12) and f["cramers_v"] == pytest.approx((chi / n / 2) ** 0.5)
    assert tuple(g)[2:] == (None, 0, None, None)


@pytest.mark.parametrize("cells", [2, 256])
def test_smaller_values_are_counted_across_cells(spark, cells):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), float(rng.randint(0, 40)), rng.randint(1, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double, n long")
    for r in association.with_smaller(df, "g", "v", "n", "s", cells).collect():
        assert r["s"] == sum(n for g, v, n in rows if g == r["g"] and v < r["v"])


def test_standardized_shares_of_a_small_example(spark):
    # Five structures in order of their measure; ages 10 and 30 fall into different bands.
    rows = [(1.0, True, 10), (1.0, False, 30), (2.0, True, 30), (3.0, False, 10), (4.0, True, 30), (float("inf"), True, 10)]
    df = spark.createDataFrame(rows, "m double, hit boolean, age int")
    out = {r["part"]: tuple(r)[2:] for r in association.standardized_shares(df, ["m"], F.col("hit"), band("age", (25,))).collect()}
    assert out == {1: (2, 50.0, pytest.approx(40.0)), 3: (1, 100.0, 100.0), 4: (1, 0.0, 0.0), 5: (1, 100.0, 100.0)}


def test_odds_are_those_of_greatest_likelihood(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=(800, 2)), np.ones(800)])
    hit = rng.random(800) < 1 / (1 + np.exp(-(x @ [1.2, -0.5, -1.0])))
    df = spark.createDataFrame([(*map(float, r), bool(h)) for r, h in zip(x, hit)], "a double, b double, one double, hit boolean")
    b, errors = fit_odds(df, ["a", "b", "one"], "hit")
    p = 1 / (1 + np.exp(-(x @ b)))
    assert np.abs(x.T @ (hit - p)).max() < 1e-6
    assert errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv((x.T * (p * (1 - p))) @ x))), rel=1e-6)
    # A term that parts hits from misses, or repeats another one, leaves no unique maximum.
    assert fit_odds(df.withColumn("b", F.col("hit").cast("double")), ["a", "b", "one"], "hit") is None
    assert fit_odds(df.withColumn("b", F.col("a") * 2), ["a", "b", "one"], "hit") is None
    assert fit_odds(df.where("hit"), ["a", "b", "one"], "hit") is None
    assert fit_odds(df.where("false"), ["a"], "hit") is None


def test_odds_leave_out_constant_terms(spark):
    rng = random.Random(9)
    rows = [(float(rng.randint(1, 90)), 5.0, None, rng.random(), "Inland", rng.choice(["Poor", "Good"])) for _ in range(300)]
    names = ["Bridge_Age_yr", "Average_Daily_Traffic", "Average_Temperature", "Total_Precipitation", "Location_Type", "Bridge_Condition"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if i < 4 else 'string'}" for i, c in enumerate(names)))
    out = {r["term"]: r for r in odds_of(df).collect()}
    assert len(out) == 6
    assert {t for t, r in out.items() if r["odds_ratio"] is None} == {"Average_Daily_Traffic", "Average_Temperature", "Coastal"}
    assert all(r["ci_low"] < r["odds_ratio"] < r["ci_high"] for r in out.values() if r["odds_ratio"])


def test_drift_equals_the_largest_gap_between_shares(spark):
    rng = random.Random(4)
    rows = [(m, float(rng.randint(0, 9 + 3 * m)) if rng.random() < 0.9 else float("nan"), None) for m in (1, 2, 4) for _ in range(60)]
    rows += [(5, None, 1.0), (6, 3.0, 1.0)]
    out = association.drift_by_period(spark.createDataFrame(rows, "m int, a double, b double"), "m", ["a", "b"]).collect()
    found = {(r["period"], r["feature"]): r for r in out}
    assert len(found) == 10
    for (month, feature), r in found.items():
        at = 1 if feature == "a" else 2
        own = [x[at] for x in rows if x[0] == month and x[at] is not None and x[at] == x[at]]
        old = [x[at] for x in rows if x[0] < month and x[at] is not None and x[at] == x[at]]
        assert (r["n"], r["n_before"]) == (len(own), len(old))
        gaps = [abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in old) / len(old)) for x in own + old] if own and old else None
        assert r["drift"] == (pytest.approx(max(gaps), abs=1e-12) if gaps else None)
    assert found[6, "b"]["drift"] == 0 and found[5, "a"]["pct_missing"] == 100
