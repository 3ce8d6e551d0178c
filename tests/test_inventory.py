import pytest

from spanlens.plans import inventory as inv
from spanlens.plans import inventory_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (inv.ingest_raw_records, sql.INGEST_RAW_RECORDS_SQL, ["record_id"]),
    (inv.validate_batches, sql.VALIDATE_BATCHES_SQL, ["batch_id"]),
    (inv.quarantine_invalid_records, sql.QUARANTINE_INVALID_RECORDS_SQL, ["record_id", "reason"]),
    (inv.orphan_fixes, sql.ORPHAN_FIXES_SQL, ["fix_id"]),
    (inv.apply_record_fixes, sql.APPLY_RECORD_FIXES_SQL, ["State_Code", "Structure_Number"]),
    (inv.upsert_current_assets, sql.UPSERT_CURRENT_ASSETS_SQL, ["State_Code", "Structure_Number"]),
    (inv.table_shape, sql.TABLE_SHAPE_SQL, ["column_name"]),
    (inv.missing_counts, sql.MISSING_COUNTS_SQL, ["column_name"]),
    (inv.missing_percent, sql.MISSING_PERCENT_SQL, ["column_name"]),
    (inv.incomplete_columns, sql.INCOMPLETE_COLUMNS_SQL, ["column_name"]),
    (inv.missing_percent_by_state, sql.MISSING_PERCENT_BY_STATE_SQL, ["State_Code", "column_name"]),
    (inv.distinct_condition_values, sql.DISTINCT_CONDITION_VALUES_SQL, ["Bridge_Condition"]),
    (inv.submission_lateness_by_state, sql.SUBMISSION_LATENESS_BY_STATE_SQL, ["State_Code"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_inventory_matches_sql(spark, sf, job, statement, key):
    assert_same_rows(job(spark, sf), statement, sf, key)


@pytest.mark.parametrize("job,statement,key", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_inventory_matches_sql_on_odd_rows(spark, data_root, job, statement, key):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), statement, odd, key)
