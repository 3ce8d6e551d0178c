import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spanlens import presets
from spanlens.operators.cleaning import impute_mean, impute_median
from spanlens.plans.assets import latest_per_key, prepared_from_feed
from spanlens.streaming.feed_streams import stream_condition_counts


def test_pruned_table_agrees_with_the_full_one(spark, sf):
    columns = [*presets.STRUCTURE_KEY, "Bridge_Age_yr", "Total_Precipitation", presets.CONDITION, presets.LOCATION_TYPE]
    full = prepared_from_feed(spark, sf).table.select(columns)
    pruned = prepared_from_feed(spark, sf, columns[2:]).table.select(columns)
    assert full.count() == pruned.count()
    assert full.exceptAll(pruned).isEmpty()


def test_fills_survive_text_that_is_no_number(spark):
    rows = spark.createDataFrame([("2O19",), ("1,250",), ("abc",), ("4",), ("4",), (None,)], "v string")
    for filled in (impute_median(rows, ["v"]), impute_mean(rows, ["v"])):
        assert [r["v"] for r in filled.collect()] == [4.0] * 6


def test_streams_read_a_folder_of_part_files(spark, sf, tmp_path):
    table = pq.read_table(os.path.join(sf, "bridge_records.parquet"))
    folder = tmp_path / "bridge_records.parquet"
    folder.mkdir()
    half = table.num_rows // 2
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(pa.table(part), folder / f"part-{i}.parquet")
    counts = [df.agg(F.sum("n")).first()[0] for df in (stream_condition_counts(spark, d) for d in (sf, str(tmp_path)))]
    assert counts[0] == counts[1] > 0


def test_latest_rows_are_picked_without_an_aggregate_over_whole_rows(spark):
    rows = [(1, "A", 5, 1, "old"), (1, "A", 7, 2, "tie"), (1, "A", 7, 3, "new"), (2, "A", None, 4, "undated"), (None, "A", 9, 5, "no key")]
    columns = "State_Code int, Structure_Number string, received_at int, record_id int, value string"
    latest = latest_per_key(spark.createDataFrame(rows, columns))
    assert sorted(r.value for r in latest.collect()) == ["new", "undated"]
    assert "Aggregate" not in latest._jdf.queryExecution().executedPlan().toString()
    counted = latest_per_key(spark.createDataFrame(rows, columns), count_distinct="record_id", first_of="received_at")
    assert sorted(tuple(r)[-3:] for r in counted.collect()) == [("new", 5, 3), ("undated", None, 1)]
