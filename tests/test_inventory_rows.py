"""Inventory jobs on a few made-up submissions with the rows they must give, written by hand."""

from datetime import datetime, timedelta

import pytest

from spanlens.plans import inventory
from spanlens.sources.feed import BATCH_SCHEMA, FEED_SCHEMA, FIX_SCHEMA


def day(n):
    return datetime(2020, 12, 20) + timedelta(days=n)


def record(record_id, batch_id, received, **values):
    values = {k.lower(): v for k, v in values.items()}
    return (record_id, batch_id, day(received), None, *[values.get(f.name) for f in FEED_SCHEMA.fields[4:]])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("inventory"))
    second = record(2, 1, 1, State_Code="1", Structure_Number="A", Bridge_Condition="Fair", Average_Daily_Traffic="250")
    feed = [
        record(1, 1, 1, State_Code="01", Structure_Number=" A ", Bridge_Condition="Good", Average_Daily_Traffic="100"),
        second,
        second,
        record(3, 2, 3, State_Code="1", Structure_Number="B", Bridge_Condition="poor", Latitude="0", Longitude="-80.5"),
        record(4, 2, 5, State_Code="0", Average_Daily_Traffic="abc"),
        record(5, 2, 0, State_Code="1", Structure_Number="'A'", Bridge_Condition="Poor"),
        record(6, 2, 2, State_Code="2", Structure_Number="C", Average_Daily_Traffic="2000000", Longitude="80"),
    ]
    batches = [
        (1, "one", 1, day(6), 2, None),
        (2, "two", 1, day(40), 5, None),
        (3, "empty", 2, day(41), 0, None),
        (4, "undeclared", 2, day(42), None, None),
    ]
    fixes = [
        (1, 1, "A", "Bridge_Condition", "Poor", "set", day(0)),  # before the submission that counts
        (2, 1, " A ", "Average_Daily_Traffic", "300", "set", day(4)),
        (3, 1, "A", "Average_Daily_Traffic", " 400 ", "set", day(4)),  # equally late, larger id
        (4, 1, "A", "Owner_Agency", "State's", "set", day(3)),
        (5, 1, "A", None, None, "retire", day(2)),  # overtaken by later corrections
        (6, 2, "C", "Year_Built", "1990", "set", day(5)),
        (7, 2, "C", None, None, "retire", day(5)),
        (8, 1, "B", None, None, "retire", day(1)),  # before the submission that counts
        (9, 1, "B", "Longitude", "west", "set", day(9)),  # cannot be read as a number
    ]
    for name, rows, schema in (
        ("bridge_records", feed, FEED_SCHEMA), ("ingest_batches", batches, BATCH_SCHEMA), ("record_fixes", fixes, FIX_SCHEMA)
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_validate_batches(spark, tables):
    found = {r["batch_id"]: tuple(r)[3:] for r in inventory.validate_batches(spark, tables).collect()}
    assert found == {1: (2, 2, 1, True), 2: (5, 4, 0, False), 3: (0, 0, 0, True), 4: (None, 0, 0, None)}


def test_quarantine_invalid_records(spark, tables):
    found = sorted(map(tuple, inventory.quarantine_invalid_records(spark, tables).collect()))
    assert found == [
        (3, "bad_condition"), (3, "bad_coordinate"),
        (4, "bad_number"), (4, "missing_key"),
        (6, "bad_coordinate"), (6, "over_limit"),
    ]


def test_apply_record_fixes(spark, tables):
    found = {r["Structure_Number"]: r.asDict() for r in inventory.apply_record_fixes(spark, tables).collect()}
    empty = dict.fromkeys(inventory.FIX_FIELDS)
    assert found == {
        "A": empty | {
            "State_Code": 1, "Structure_Number": "A", "Bridge_Condition": "Fair", "Average_Daily_Traffic": 400,
            "Owner_Agency": "States", "last_change_at": day(4),
        },
        "B": empty | {
            "State_Code": 1, "Structure_Number": "B", "Bridge_Condition": "poor", "Latitude": 0.0, "last_change_at": day(9),
        },
    }


def test_upsert_current_assets(spark, tables, tmp_path):
    for _ in range(2):  # merging again changes nothing
        rows = inventory.upsert_current_assets(spark, tables, str(tmp_path / "current")).collect()
        found = {
            (r["State_Code"], r["Structure_Number"]): (r["record_id"], r["first_received_at"], r["n_submissions"])
            for r in rows
        }
        assert len(rows) == 3
        assert found == {(1, "A"): (2, day(0), 3), (1, "B"): (3, day(3), 1), (2, "C"): (6, day(2), 1)}
