import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from spanlens.operators.sampling import smote, stratified_folds, train_test_split


def _rows(n_per_class, seed=7):
    rnd = random.Random(seed)
    rows = []
    for label, n in n_per_class.items():
        for i in range(n):
            # Made-up skewed features; repeated points test the tie rule.
            x = rnd.choice([rnd.expovariate(1 / 5000.0), 1000.0])
            rows.append((1, f"{label}{i:05d}", float(x), float(rnd.randint(0, 90)), rnd.uniform(0, 30), rnd.uniform(200, 2000), label))
    return rows


SCHEMA = "State_Code int, Structure_Number string, a double, b double, c double, d double, cls string"
COLS = ["a", "b", "c", "d"]
KEY = ["State_Code", "Structure_Number"]


def _brute(rows, k):
    out = {}
    for r in rows:
        same = [q for q in rows if q[6] == r[6] and q[1] != r[1]]
        dist = sorted(
            (sum((r[2 + j] - q[2 + j]) ** 2 for j in range(4)), q[0], q[1]) for q in same
        )
        out[r[1]] = [(q[1], q[2]) for q in dist[:k]]
    return out


def test_smote_balances_classes_between_neighbours(spark):
    rows = _rows({"Fair": 20, "Good": 10, "Poor": 6})
    df = spark.createDataFrame(rows, SCHEMA)
    out = smote(df, KEY, COLS, "cls", k=5, seed=42).collect()
    counts = {}
    for r in out:
        counts[r["cls"]] = counts.get(r["cls"], 0) + 1
    assert counts == {"Fair": 20, "Good": 20, "Poor": 20}
    synthetic = [r for r in out if r["is_synthetic"]]
    assert len(synthetic) == 24
    originals = {(r["Structure_Number"]): r for r in out if not r["is_synthetic"]}
    assert len(originals) == 36 and all(r["synthetic_no"] == 0 for r in originals.values())
    nbrs = _brute(rows, 5)
    by_key = {r[1]: r for r in rows}
    per_parent = {}
    for s in synthetic:
        per_parent[s["Structure_Number"]] = per_parent.get(s["Structure_Number"], 0) + 1
        p = by_key[s["Structure_Number"]]
        # The synthetic row lies on a segment from its parent to one of its 5 neighbours.
        ok = False
        for _, q_key in nbrs[p[1]]:
            q = by_key[q_key]
            diffs = [q[2 + j] - p[2 + j] for j in range(4)]
            us = [(s[c] - p[2 + j]) / diffs[j] for j, c in enumerate(COLS) if abs(diffs[j]) > 1e-9]
            if us and all(abs(u - us[0]) < 1e-6 for u in us) and -1e-9 <= us[0] <= 1 + 1e-9:
                ok = True
        assert ok, s
    for cls, n in {"Good": 10, "Poor": 6}.items():
        parents = [v for key, v in per_parent.items() if key.startswith(cls)]
        assert max(parents) - min(parents) <= 1 and (len(parents) == n or min(parents) == 1)


def test_smote_rejects_tiny_classes(spark):
    df = spark.createDataFrame(_rows({"Fair": 20, "Poor": 5}), SCHEMA)
    with pytest.raises(ValueError):
        smote(df, KEY, COLS, "cls", k=5).collect()


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows({"Fair": 200, "Good": 90, "Poor": 30}), SCHEMA)
    a = train_test_split(df.repartition(1), KEY).where("is_test").select(*KEY).collect()
    b = train_test_split(df.repartition(7), KEY).where("is_test").select(*KEY).collect()
    assert sorted(a) == sorted(b)
    f1 = stratified_folds(df.repartition(1), KEY, "cls", k=3, buckets=4).select(*KEY, "fold").collect()
    f2 = stratified_folds(df.repartition(5), KEY, "cls", k=3, buckets=64).select(*KEY, "fold").collect()
    assert sorted(f1) == sorted(f2)
    sizes = stratified_folds(df, KEY, "cls").groupBy("cls", "fold").count().collect()
    for cls in ("Fair", "Good", "Poor"):
        n = [r["count"] for r in sizes if r["cls"] == cls]
        assert max(n) - min(n) <= 1
