import pytest

from spanlens.plans import condition_study as cs
from spanlens.plans import condition_study_sql as sql
from tests.conftest import assert_same_rows

K = ["State_Code", "Structure_Number"]
CASES = [
    (cs.drop_missing_feature_rows, sql.DROP_MISSING_FEATURE_ROWS_SQL, K),
    (cs.replace_extremes, sql.REPLACE_EXTREMES_SQL, K),
    (cs.repair_non_finite, sql.REPAIR_NON_FINITE_SQL, K),
    (cs.ordinal_condition_code, sql.ORDINAL_CONDITION_CODE_SQL, K),
    (cs.risk_label, sql.RISK_LABEL_SQL, K),
    (cs.first_row_per_risk_label, sql.FIRST_ROW_PER_RISK_LABEL_SQL, ["Risk_Label"]),
    (cs.risk_label_counts_by_location, sql.RISK_LABEL_COUNTS_BY_LOCATION_SQL, ["Location_Type", "Risk_Label"]),
    (cs.correlation_matrix, sql.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (cs.age_box_stats, sql.AGE_BOX_STATS_SQL, ["Location_Type"]),
    (cs.standardize_features, sql.STANDARDIZE_FEATURES_SQL, K),
    (cs.describe_features_by_traffic_band, sql.DESCRIBE_FEATURES_BY_TRAFFIC_BAND_SQL, ["band", "feature"]),
    (cs.state_condition_profile, sql.STATE_CONDITION_PROFILE_SQL, ["State_Code"]),
    (cs.region_climate_means, sql.REGION_CLIMATE_MEANS_SQL, ["region"]),
    (cs.label_encode, sql.LABEL_ENCODE_SQL, ["Bridge_Condition"]),
    (cs.train_test_split, sql.TRAIN_TEST_SPLIT_SQL, K),
    (cs.stratified_folds, sql.STRATIFIED_FOLDS_SQL, K),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_statistics_match_sql(spark, sf, job, statement, key):
    assert_same_rows(job(spark, sf), statement, sf, key, rel=1e-7)
