import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.functions.labels import location_type, risk_label
from spanlens.operators import cleaning, profiling
from spanlens.sources.feed import cast_columns, read_csv, rename_columns

NAN = float("nan")
INF = float("inf")


def _one(spark, values, t="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {t}")


def test_missing_counts_and_percent_count_nan(spark):
    df = _one(spark, [1.0, None, NAN, 3.0])
    assert profiling.missing_counts(df).collect()[0]["n_missing"] == 2
    row = profiling.missing_percent(df).collect()[0]
    assert (row["n_rows"], row["n_missing"], row["pct_missing"]) == (4, 2, 50.0)
    assert profiling.incomplete_columns(_one(spark, [1.0, 2.0])).count() == 0


def test_profiles_of_empty_and_all_null_tables(spark):
    empty = spark.createDataFrame([], "x double, `a.b` string")
    assert {r["column_name"]: r["n_missing"] for r in profiling.missing_counts(empty).collect()} == {"x": 0, "a.b": 0}
    assert profiling.missing_percent(empty).collect()[0]["pct_missing"] is None
    nulls = spark.createDataFrame([(None, None)] * 3, "x double, `a.b` string")
    assert {r["column_name"]: r["n_missing"] for r in profiling.missing_counts(nulls).collect()} == {"x": 3, "a.b": 3}
    shape = profiling.table_shape(nulls).collect()
    assert {(r["column_name"], r["data_type"], r["n_rows"], r["n_columns"]) for r in shape} == {
        ("x", "double", 3, 2), ("a.b", "string", 3, 2)}


def test_cast_reads_decimal_text_through_double(spark):
    df = cast_columns(_one(spark, ["12", "12.7", "abc"], "string"), {"x": "double"})
    out = cast_columns(df, {"x": "int"})
    assert [r["x"] for r in out.collect()] == [12, 12, None]


def test_drop_sparse_columns_is_strict(spark):
    rows = [(None if i < 3 else 1.0, None if i < 4 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double")
    out, dropped = cleaning.drop_sparse_columns(df, 30.0)
    assert out.columns == ["a"] and dropped == ["b"]


def test_fills(spark):
    assert cleaning.median_values(_one(spark, [1.0, 2.0, 3.0, 4.0, None]), ["x"], rel_error=0)["x"] == 2.0
    approx = cleaning.median_values(_one(spark, [float(i) for i in range(1, 101)]), ["x"], rel_error=0.1)["x"]
    assert 40 <= approx <= 60
    filled = cleaning.impute_mean(_one(spark, [1.0, None, NAN, 3.0]), ["x"]).collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 2.0, 3.0]
    assert cleaning.mode_values(_one(spark, ["b", "a", None, None], "string"), ["x"])["x"] == "a"


def test_restrict_domain_is_case_sensitive(spark):
    out = cleaning.restrict_domain(_one(spark, ["Good", "good", "N", None], "string"), "x", ["Good", "Fair", "Poor"])
    assert [r["x"] for r in out.collect()] == ["Good", None, None, None]


def test_replace_extremes_fill_may_exceed_the_limit(spark):
    out = cleaning.replace_extremes(_one(spark, [0.0, 1e6, 5e6, INF, None]), ["x"]).collect()
    assert [r["x"] for r in out] == [0.0, 1e6, 2e6, 2e6, 2e6]
    out = cleaning.repair_non_finite(_one(spark, [0.0, 1e6, 5e6, INF, None]), ["x"]).collect()
    assert [r["x"] for r in out] == [0.0, 1e6, 5e6, 2e6, 2e6]


def test_clean_strings_trims_then_removes_quotes(spark):
    out = cleaning.clean_strings(_one(spark, ["  ' I-95 ' ", "O'Neil"], "string")).collect()
    assert [r["x"] for r in out] == [" I-95 ", "ONeil"]


def test_round_floats_skips_excluded_columns(spark):
    df = spark.createDataFrame([(1.005, -77.123456)], "a double, Longitude double")
    row = cleaning.round_floats(df, 2, exclude=["Longitude"]).first()
    assert row["a"] == 1.01 and row["Longitude"] == -77.123456


def test_location_type_boundary(spark):
    df = spark.createDataFrame([(-77.99,), (-78.0,), (None,)], "Longitude double")
    assert [r[0] for r in df.select(location_type()).collect()] == ["Coastal", "Inland", "Inland"]


def test_risk_rules_keep_their_gaps(spark):
    rows = [(51, 1001, 1001.0, 0.0), (50, 1000, 1000.0, 0.0), (19, 499, 499.0, 0.0), (19, 499, 1001.0, 26.0), (19, 499, 1001.0, 25.0)]
    df = spark.createDataFrame(rows, "Bridge_Age_yr int, Average_Daily_Traffic int, Total_Precipitation double, Average_Temperature double")
    assert [r[0] for r in df.select(risk_label()).collect()] == [
        presets.RISK_HIGH, presets.RISK_MODERATE, presets.RISK_LOW, presets.RISK_HIGH, presets.RISK_UNKNOWN]


def test_csv_export_round_trips_with_awkward_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    headers = list(presets.CSV_HEADERS)
    # Made-up rows in the layout of the national export, with padding and quotes.
    values = [["'04'", "  Wesis ", "000000000000123"] + ["1"] * (len(headers) - 3)]
    with open(path, "w") as fh:
        fh.write(",".join(f'"{h}"' for h in headers) + "\n")
        for v in values:
            fh.write(",".join(v) + "\n")
    raw = read_csv(spark, path)
    assert raw.columns == headers and all(t == "string" for _, t in raw.dtypes)
    named = rename_columns(raw, presets.CSV_RENAMES)
    assert named.columns == list(presets.INVENTORY_COLUMNS)
    cleaned = cleaning.clean_strings(named)
    typed = cast_columns(cleaned, {"State_Code": "int"}).first()
    assert typed["State_Code"] == 4 and typed["State_Name"] == "Wesis"
    assert raw.select(F.col("`49 - Structure Length (ft.)`")).first()[0] == "1"
