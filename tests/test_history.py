"""Structure histories, monthly counts and transitions on hand-written events, and against other jobs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spanlens.plans import history, inventory

DAY = datetime(2024, 1, 1)
FIELDS = list(inventory.FIX_FIELDS)
NAN = float("nan")


def day(n):
    return DAY + timedelta(days=n)


def submission(number, at, record_id, **values):
    return (1, number, at, record_id, *[values.get(f) for f in FIELDS])


@pytest.fixture(scope="module")
def replayed(spark):
    # Made-up events: A is corrected, retired and comes back; B only has corrections before its start.
    types = "Bridge_Condition string, Average_Daily_Traffic int, Year_Built int, Latitude double, " \
            "Longitude double, Main_Span_Material string, Total_Project_Cost double, Owner_Agency string"
    submissions = [
        submission("A", day(10), 1, Bridge_Condition="Good", Latitude=NAN),
        submission("A", day(10), 1, Bridge_Condition="Good", Latitude=NAN),  # loaded twice
        submission("A", day(20), 2, Bridge_Condition="Good", Latitude=NAN),  # nothing new
        submission("A", day(50), 3, Bridge_Condition="Poor"),
        submission("B", day(5), 4, Bridge_Condition="Fair"),
        submission("B", day(5), 5, Bridge_Condition="good"),
    ]
    fixes = [
        (1, 1, "A ", "Bridge_Condition", "'Fair' ", "set", day(30)),
        (2, 1, "A", "Bridge_Condition", "Poor", "set", day(30)),
        (3, 1, "A", "Deck_Area", "7", "set", day(31)),  # not a field of the history
        (4, 1, "A", "*", None, "retire", day(40)),
        (5, 1, "A", "Year_Built", "1950", "set", day(45)),
        (6, 1, "A", "Year_Built", "1960", "set", day(50)),  # the submission of that instant comes later
        (7, 1, "A", "*", None, "merge", day(55)),
        (8, 1, "B", "*", None, "retire", day(5)),
        (9, 1, "B", "Owner_Agency", "County", "set", day(1)),
        (10, 1, "C", "Owner_Agency", "County", "set", day(1)),  # never submitted
    ]
    submissions = spark.createDataFrame(
        submissions, f"State_Code int, Structure_Number string, received_at timestamp, record_id long, {types}"
    )
    fixes = spark.createDataFrame(
        fixes, "fix_id long, state_code int, structure_number string, field_name string, new_value string, "
        "action string, fixed_at timestamp"
    )
    return history.versions(history.structure_events(submissions, fixes)).cache()


def test_versions_of_hand_written_events(replayed):
    rows = replayed.orderBy("Structure_Number", "version").collect()
    columns = ["Structure_Number", "version", "valid_from", "valid_to", "Bridge_Condition", "Year_Built"]
    assert [tuple(r[c] for c in columns) for r in rows] == [
        ("A", 1, day(10), day(30), "Good", None),
        ("A", 2, day(30), day(40), "Poor", None),
        ("A", 3, day(45), day(50), "Poor", 1950),
        ("A", 4, day(50), None, "Poor", None),
        ("B", 1, day(5), None, "good", None),
    ]


def test_monthly_counts_of_hand_written_versions(replayed):
    rows = history.counts_by_month(replayed, day(5), day(95)).orderBy("month").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (2, 0, 0, 1, 100.0),  # end of January: A Poor since day 30, B in other spelling
        (2, 0, 0, 1, 100.0),
        (2, 0, 0, 1, 100.0),
        (2, 0, 0, 1, 100.0),
    ]


def test_open_versions_are_the_corrected_current_table(spark, sf):
    found = history.build_structure_history(spark, sf).cache()
    current = inventory.apply_record_fixes(spark, sf)
    columns = [*history.KEY, *FIELDS]
    open_versions = found.where("valid_to IS NULL").select(*columns)
    assert open_versions.count() == current.count() > 0
    assert open_versions.exceptAll(current.select(*columns)).count() == 0
    assert found.where("valid_to <= valid_from").count() == 0
    assert found.groupBy(*history.KEY).agg((F.max("version") == F.count("*")).alias("ok")).where("NOT ok").count() == 0


def test_monthly_panel_equals_a_direct_count(spark, sf):
    panel = {(r["month"], r["State_Code"]): tuple(r)[2:6] for r in history.monthly_condition_panel(spark, sf).collect()}
    versions = history.build_structure_history(spark, sf).toPandas()
    months = sorted({m for m, _ in panel})
    assert len(months) == 24
    for month in (months[0], months[7], months[-1]):
        end = (month + timedelta(days=32)).replace(day=1)
        held = versions[(versions.valid_from < end) & ~(versions.valid_to < end)]
        for state, rows in held.groupby("State_Code"):
            counts = [int((rows.Bridge_Condition == c).sum()) for c in ("Good", "Fair", "Poor")]
            assert panel[month, state] == (len(rows), *counts)
        assert len(held.State_Code.unique()) == sum(m == month for m, _ in panel)


def test_transitions_of_hand_written_inspections(spark):
    rows = [
        (1, "A", 1, day(0), "Good"), (1, "A", 2, day(10), "Fair"), (1, "A", 3, day(4), "Good"),
        (1, "A", 4, day(10), "Poor"), (1, "A", 4, day(10), "Poor"), (1, "A", 5, None, "Good"),
        (1, "A", 6, day(6), "fair"), (2, "A", 7, day(1), "Good"), (1, "B", 8, day(3), "Poor"), (1, "B", 9, day(3.5), "Poor"),
    ]
    schema = "State_Code int, Structure_Number string, record_id long, inspected_at timestamp, Bridge_Condition string"
    found = {tuple(r)[:2]: tuple(r)[2:] for r in history.transitions(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 9
    assert found["Good", "Good"] == (1, 50.0, 4.0)
    assert found["Good", "Poor"] == (1, 50.0, 6.0)
    assert found["Poor", "Poor"] == (1, 100.0, 0.5)
    assert found["Fair", "Good"] == (0, None, None) and found["Poor", "Good"] == (0, 0.0, None)


def test_changed_values_of_hand_written_records(spark):
    types = {"Average_Daily_Traffic": "int", "Latitude": "double", "Owner_Agency": "string"}
    rows = [
        (1, 7, day(1), 1, "A", "1000000", "NaN", "County"),
        (1, 7, day(1), 1, "A", "1000000", "NaN", "County"),  # loaded twice
        (2, 8, day(2), 1, "A", "1e6", "nan", "county"),
        (3, 8, day(2), 1, "A", "unknown", "40.50", None),
        (4, 9, day(3), 1, "A", "12x", "40.5", None),
        (5, 9, day(3), 2, "A", "1", None, None),
    ]
    schema = "record_id long, batch_id long, received_at timestamp, State_Code int, Structure_Number string, " + ", ".join(
        f"{c} string" for c in types
    )
    found = history.changed_values(spark.createDataFrame(rows, schema), types).collect()
    assert sorted(tuple(r)[:3] + tuple(r)[5:] for r in found) == [
        (2, "Owner_Agency", 8, 1, "County", "county"),
        (3, "Average_Daily_Traffic", 8, 2, "1e6", "unknown"),
        (3, "Latitude", 8, 2, "nan", "40.50"),
        (3, "Owner_Agency", 8, 2, "county", None),
    ]


def test_forecasts_beat_the_most_frequent_condition(spark, sf):
    found = history.forecast_next_condition(spark, sf).cache()
    records = history._submissions(spark, sf, ["record_id", "inspected_at", history.COND])
    assert found.count() == history.inspections_in_order(records).count()
    sums = found.select(F.abs(F.col("prob_Good") + F.col("prob_Fair") + F.col("prob_Poor") - 1).alias("off"))
    assert sums.where("off > 1e-9").count() == 0
    judged = found.where("next_condition IS NOT NULL")
    share = judged.groupBy("next_condition").count().agg(F.max("count")).first()[0] / judged.count()
    assert judged.where("forecast = next_condition").count() / judged.count() > share
    unknown = history.forecasts(found.select(*history.KEY, "inspected_at", history.COND, "next_condition", "is_test",
                                             *[F.lit(1.0).alias(f) for f in history.FEATURES]).where("is_test"))
    assert unknown.where("forecast IS NOT NULL OR prob_Good IS NOT NULL").count() == 0
