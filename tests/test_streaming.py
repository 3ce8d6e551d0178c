import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from spanlens.plans.condition_models import model_rows
from spanlens.plans.current_table import CurrentTable
from spanlens.plans.assets import value_types
from spanlens.streaming import feed_streams as fs
from spanlens.streaming import feed_streams_sql as sql
from spanlens.streaming import scoring
from tests.conftest import assert_same_rows

CASES = [
    (fs.stream_ingest_records, sql.STREAM_INGEST_RECORDS_SQL, ["record_id"]),
    (fs.stream_condition_counts, sql.STREAM_CONDITION_COUNTS_SQL, ["Location_Type", "Bridge_Condition"]),
    (fs.stream_monthly_inspections, sql.STREAM_MONTHLY_INSPECTIONS_SQL, ["month"]),
    (fs.stream_upsert_current_assets, sql.STREAM_UPSERT_CURRENT_ASSETS_SQL, ["State_Code", "Structure_Number"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, data_root, job, statement, key):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), statement, odd, key)


def _split_feed(data_root, parts=4):
    """Cut the odd feed into several files, so a stream sees several micro-batches."""
    table = pq.read_table(os.path.join(data_root, "odd", "bridge_records.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"bridge_records_{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def _release(path):
    os.rename(path, path[: -len(".pending")])


def test_ingest_restarts_from_checkpoint_without_loss_or_repeats(spark, data_root):
    folder, files = _split_feed(data_root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files[:2]:
        _release(f)
    fs.run_until_caught_up(fs.start_ingest(spark, folder, f"{work}/t", f"{work}/cp", max_files_per_trigger=1))
    for f in files[2:]:
        _release(f)
    fs.run_until_caught_up(fs.start_ingest(spark, folder, f"{work}/t", f"{work}/cp", max_files_per_trigger=1))
    odd = os.path.join(data_root, "odd")
    assert_same_rows(spark.read.parquet(f"{work}/t"), sql.STREAM_INGEST_RECORDS_SQL, odd, ["record_id"])


def test_upsert_stream_restarts_and_ignores_replayed_epochs(spark, data_root):
    folder, files = _split_feed(data_root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = CurrentTable(spark, f"{work}/table", types=value_types())
    _release(files[0])
    fs.run_until_caught_up(fs.start_upsert(spark, folder, table, f"{work}/cp", max_files_per_trigger=1))
    version = table.head()[0]
    # A replayed micro-batch (same epoch) must not change the table.
    fs.merge_micro_batch(table, spark.read.parquet(files[1]).limit(0), table.last_epoch())
    assert table.head()[0] == version
    for f in files[1:]:
        _release(f)
    fs.run_until_caught_up(fs.start_upsert(spark, folder, table, f"{work}/cp", max_files_per_trigger=1))
    odd = os.path.join(data_root, "odd")
    out = table.read().drop("first_received_at")
    assert_same_rows(out, sql.STREAM_UPSERT_CURRENT_ASSETS_SQL, odd, ["State_Code", "Structure_Number"])


def test_micro_batches_are_merged_without_a_copy_in_memory(spark):
    class Table:
        cached = None

        def last_epoch(self):
            return -1

        def merge(self, rows, batch_ids, epoch):
            self.cached = rows.is_cached

    table = Table()
    fs.merge_micro_batch(table, spark.createDataFrame([(1,)], "batch_id long"), 0)
    assert table.cached is False


def test_a_later_merge_keeps_the_newest_row_and_all_record_ids(spark):
    columns = "State_Code int, Structure_Number string, received_at long, record_id long, value string"
    table = CurrentTable(spark, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table")
    first = [(1, "A", 7, 3, "new"), (1, "B", 5, 4, None), (1, "C", 5, 5, "kept")]
    second = [(1, "A", 6, 9, "late"), (1, "B", 5, 6, "tie"), (1, "D", 1, 7, "added"), (1, "A", 7, 3, "new")]
    for rows in (first, second):
        table.merge(spark.createDataFrame(rows, columns), spark.range(1).withColumnRenamed("id", "batch_id"))
    found = {r.Structure_Number: (r.value, r.first_received_at, r.n_submissions) for r in table.read().collect()}
    assert found == {"A": ("new", 6, 2), "B": ("tie", 5, 2), "C": ("kept", 5, 1), "D": ("added", 1, 1)}


def test_scoring_restarts_with_the_saved_model(spark, data_root):
    folder, files = _split_feed(data_root)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd = os.path.join(data_root, "odd")
    scoring.save_condition_model(model_rows(spark, odd).where("NOT is_test"), f"{work}/model")
    for part in (files[:2], files[2:]):
        for f in part:
            _release(f)
        fs.run_until_caught_up(scoring.start_scoring(spark, folder, f"{work}/model", f"{work}/t", f"{work}/cp"))
    scored = spark.read.parquet(f"{work}/t")
    once = scoring.stream_score_arrivals(spark, odd)
    ids = spark.read.parquet(os.path.join(odd, "bridge_records.parquet")).select("record_id").distinct()
    assert scored.count() == ids.count() == scored.join(ids, "record_id").count()
    assert scored.where("predicted_condition NOT IN ('Good', 'Fair', 'Poor')").count() == 0
    assert scored.exceptAll(once).count() == 0


def test_scores_treat_missing_and_incredible_values_alike(spark):
    # Made-up structures: the old ones are Poor.
    rows = [(float(i % 100), 100.0, 10.0, 900.0, "Poor" if i % 100 > 60 else "Good") for i in range(500)]
    names = [*scoring.FEATURES, scoring.COND]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/model"
    scoring.save_condition_model(spark.createDataFrame(rows, names), path)
    ages = [90.0, 5.0, None, float("nan"), float("inf"), float("-inf"), 2e6]
    asked = spark.createDataFrame([(a, 100.0, 10.0, 900.0) for a in ages], ", ".join(f"{c} double" for c in names[:4]))
    found = [r["predicted_condition"] for r in PipelineModel.load(path).transform(asked).collect()]
    assert found == ["Poor", "Good", "Good", "Good", "Good", "Good", "Good"]
