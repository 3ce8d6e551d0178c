import pytest

from spanlens.plans import condition_study as cs
from spanlens.plans import condition_study_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (cs.coastal_inland_condition_shares, sql.COASTAL_INLAND_CONDITION_SHARES_SQL, ["Location_Type", "Bridge_Condition"]),
    (cs.condition_counts, sql.CONDITION_COUNTS_SQL, ["Bridge_Condition"]),
    (cs.age_by_condition_means, sql.AGE_BY_CONDITION_MEANS_SQL, ["Bridge_Condition"]),
    (cs.climate_means_by_location, sql.CLIMATE_MEANS_BY_LOCATION_SQL, ["Location_Type"]),
    (cs.location_condition_pivot, sql.LOCATION_CONDITION_PIVOT_SQL, ["Location_Type"]),
    (cs.location_condition_score, sql.LOCATION_CONDITION_SCORE_SQL, ["Location_Type"]),
    (cs.material_condition_shares, sql.MATERIAL_CONDITION_SHARES_SQL, ["Main_Span_Material", "Bridge_Condition"]),
    (cs.material_frequency_rank, sql.MATERIAL_FREQUENCY_RANK_SQL, ["Main_Span_Material"]),
    (cs.condition_shares_by_age_band, sql.CONDITION_SHARES_BY_AGE_BAND_SQL, ["age_band", "Bridge_Condition"]),
]


@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_condition_study_matches_sql(spark, sf, job, statement, key):
    assert_same_rows(job(spark, sf), statement, sf, key)
