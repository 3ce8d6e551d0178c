"""DuckDB statements of the condition-study results, used to check the Spark jobs."""

from spanlens import presets
from spanlens.plans.assets_sql import ASSETS_PRELUDE, CURRENT_PRELUDE

COASTAL_INLAND_CONDITION_SHARES_SQL = ASSETS_PRELUDE + """
SELECT Location_Type, Bridge_Condition, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY Location_Type) AS Percentage
FROM assets WHERE Location_Type IS NOT NULL GROUP BY 1, 2
"""

CONDITION_COUNTS_SQL = ASSETS_PRELUDE + """
SELECT Bridge_Condition, CAST(count(*) AS BIGINT) AS n FROM assets GROUP BY 1
"""

AGE_BY_CONDITION_MEANS_SQL = ASSETS_PRELUDE + """
SELECT Bridge_Condition, CAST(count(*) AS BIGINT) AS n, avg(CAST(Bridge_Age_yr AS DOUBLE)) AS avg_age
FROM assets GROUP BY 1
"""

CLIMATE_MEANS_BY_LOCATION_SQL = ASSETS_PRELUDE + """
SELECT Location_Type, CAST(count(*) AS BIGINT) AS n,
  avg(CASE WHEN NOT isnan(CAST(Bridge_Age_yr AS DOUBLE)) THEN CAST(Bridge_Age_yr AS DOUBLE) END) AS avg_age,
  avg(CASE WHEN NOT isnan(Average_Temperature) THEN Average_Temperature END) AS avg_temperature,
  avg(CASE WHEN NOT isnan(Total_Precipitation) THEN Total_Precipitation END) AS avg_precipitation,
  avg(CASE WHEN NOT isnan(Number_of_Days_with_Temperature_Below_0C) THEN Number_of_Days_with_Temperature_Below_0C END) AS avg_days_below_0c,
  avg(CASE WHEN NOT isnan(Mean_Wind_Speed) THEN Mean_Wind_Speed END) AS avg_wind_speed
FROM assets GROUP BY 1
"""

LOCATION_CONDITION_PIVOT_SQL = ASSETS_PRELUDE + """,
shares AS (
  SELECT Location_Type, Bridge_Condition,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY Location_Type) AS pct
  FROM assets WHERE Location_Type IS NOT NULL GROUP BY 1, 2
)
SELECT Location_Type,
  max(CASE WHEN Bridge_Condition = 'Good' THEN pct END) AS Good_Percentage,
  max(CASE WHEN Bridge_Condition = 'Fair' THEN pct END) AS Fair_Percentage,
  max(CASE WHEN Bridge_Condition = 'Poor' THEN pct END) AS Poor_Percentage
FROM shares GROUP BY 1
"""

LOCATION_CONDITION_SCORE_SQL = ASSETS_PRELUDE + """
SELECT Location_Type,
  avg(CASE Bridge_Condition WHEN 'Poor' THEN 0.0 WHEN 'Fair' THEN 1.0 WHEN 'Good' THEN 2.0 END) AS Average_Condition
FROM assets GROUP BY 1
"""

MATERIAL_CONDITION_SHARES_SQL = ASSETS_PRELUDE + """
SELECT Main_Span_Material, Bridge_Condition, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY Main_Span_Material) AS Percentage
FROM assets WHERE Main_Span_Material IS NOT NULL GROUP BY 1, 2
"""

MATERIAL_FREQUENCY_RANK_SQL = ASSETS_PRELUDE + """
SELECT Main_Span_Material, CAST(count(*) AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, Main_Span_Material ASC NULLS LAST) AS INTEGER) AS rank
FROM assets GROUP BY 1
"""

_FEATURES = list(presets.MODEL_FEATURES)
_FEATURE_SELECT = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _FEATURES)


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END"


DROP_MISSING_FEATURE_ROWS_SQL = ASSETS_PRELUDE + f"""
SELECT State_Code, Structure_Number, {_FEATURE_SELECT}, Bridge_Condition, Location_Type
FROM assets
WHERE {' AND '.join(f'CAST({c} AS DOUBLE) IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))' for c in _FEATURES)}
"""


def _replace_sql(upper: float | None) -> str:
    means = ", ".join(f"avg({_finite(f'CAST({c} AS DOUBLE)')}) AS m_{c}" for c in _FEATURES)
    cols = []
    for c in _FEATURES:
        v = f"CAST({c} AS DOUBLE)"
        bad = f"NOT coalesce(isfinite({v}), false)"
        if upper is not None:
            bad += f" OR {v} > {upper}"
        cols.append(f"CASE WHEN {bad} THEN m_{c} ELSE {v} END AS {c}")
    return ASSETS_PRELUDE + f""", m AS (SELECT {means} FROM assets)
SELECT State_Code, Structure_Number, {', '.join(cols)} FROM assets CROSS JOIN m
"""


REPLACE_EXTREMES_SQL = _replace_sql(presets.EXTREME_LIMIT)
REPAIR_NON_FINITE_SQL = _replace_sql(None)

ORDINAL_CONDITION_CODE_SQL = ASSETS_PRELUDE + """
SELECT State_Code, Structure_Number, Bridge_Condition,
  CAST(CASE Bridge_Condition WHEN 'Poor' THEN 0 WHEN 'Fair' THEN 1 WHEN 'Good' THEN 2 END AS INTEGER) AS Condition_Code
FROM assets
"""


def _bound_sql(v: str, low, high, inclusive: bool) -> str:
    parts = [f"NOT isnan({v})"]
    if low is not None:
        parts.append(f"{v} {'>=' if inclusive else '>'} {low}")
    if high is not None:
        parts.append(f"{v} {'<=' if inclusive else '<'} {high}")
    return "coalesce(" + " AND ".join(parts) + ", false)"


def _risk_sql() -> str:
    whens = []
    for bounds, label in presets.RISK_RULES:
        conds = [
            _bound_sql(f"CAST({presets.RISK_INPUTS[k]} AS DOUBLE)", *b) for k, b in bounds.items()
        ]
        whens.append(f"WHEN {' AND '.join(conds)} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{presets.RISK_UNKNOWN}' END"


RISK_SQL = _risk_sql()

RISK_LABEL_SQL = ASSETS_PRELUDE + f"""
SELECT State_Code, Structure_Number, {RISK_SQL} AS Risk_Label FROM assets
"""

FIRST_ROW_PER_RISK_LABEL_SQL = ASSETS_PRELUDE + f"""
SELECT Risk_Label, State_Code, Structure_Number, {', '.join(_FEATURES)} FROM (
  SELECT {RISK_SQL} AS Risk_Label, State_Code, Structure_Number, {_FEATURE_SELECT} FROM assets
) QUALIFY row_number() OVER (PARTITION BY Risk_Label ORDER BY State_Code, Structure_Number) = 1
"""

RISK_LABEL_COUNTS_BY_LOCATION_SQL = ASSETS_PRELUDE + f"""
SELECT Location_Type, {RISK_SQL} AS Risk_Label, CAST(count(*) AS BIGINT) AS n FROM assets GROUP BY 1, 2
"""

_CORR_COLUMNS = (
    "Average_Relative_Humidity",
    "Average_Temperature",
    "Number_of_Days_with_Measurable_Precipitation",
    "Number_of_Days_with_Temperature_Below_0C",
    "Total_Precipitation",
    "Average_Daily_Traffic",
    "Bridge_Age_yr",
)


def _corr_pair(a: str, b: str) -> str:
    x, y = _finite(f"CAST({a} AS DOUBLE)"), _finite(f"CAST({b} AS DOUBLE)")
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    sxx = f"regr_sxx(CASE WHEN {both} THEN {y} END, CASE WHEN {both} THEN {x} END)"
    syy = f"regr_syy(CASE WHEN {both} THEN {y} END, CASE WHEN {both} THEN {x} END)"
    sxy = f"regr_sxy(CASE WHEN {both} THEN {y} END, CASE WHEN {both} THEN {x} END)"
    valid = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
    r = "1.0" if a == b else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({n} AS BIGINT) AS n, "
        f"CASE WHEN {valid} THEN {r} END AS r FROM assets"
    )


CORRELATION_MATRIX_SQL = ASSETS_PRELUDE + "\nUNION ALL ".join(
    _corr_pair(a, b) for a in _CORR_COLUMNS for b in _CORR_COLUMNS
)

AGE_BOX_STATS_SQL = ASSETS_PRELUDE + """,
v AS (SELECT Location_Type, CAST(Bridge_Age_yr AS DOUBLE) AS x FROM assets WHERE Bridge_Age_yr IS NOT NULL),
q AS (
  SELECT Location_Type, CAST(count(*) AS BIGINT) AS n, quantile_cont(x, 0.25) AS q1,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY 1
)
SELECT q.Location_Type, q.n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS low,
  max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS high,
  CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM v JOIN q USING (Location_Type)
GROUP BY q.Location_Type, q.n, q.q1, q.median, q.q3
"""

_COMPLETE = ASSETS_PRELUDE + f""",
complete AS (
  SELECT State_Code, Structure_Number, {_FEATURE_SELECT} FROM assets
  WHERE {' AND '.join(f'coalesce(isfinite(CAST({c} AS DOUBLE)), false)' for c in _FEATURES)}
), stats AS (
  SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in _FEATURES)} FROM complete
), z AS (
  SELECT State_Code, Structure_Number, Average_Daily_Traffic AS raw_traffic,
    {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}' for c in _FEATURES)}
  FROM complete CROSS JOIN stats
)"""

STANDARDIZE_FEATURES_SQL = _COMPLETE + """
SELECT State_Code, Structure_Number, z_Bridge_Age_yr AS z_age, z_Average_Daily_Traffic AS z_traffic,
       z_Average_Temperature AS z_temperature, z_Total_Precipitation AS z_precipitation
FROM z
"""

_BAND = " ".join(f"WHEN raw_traffic < {cut} THEN {i}" for i, cut in enumerate(presets.TRAFFIC_BAND_CUTS))

DESCRIBE_FEATURES_BY_TRAFFIC_BAND_SQL = _COMPLETE + f""",
long AS (
  SELECT CAST(CASE {_BAND} ELSE {len(presets.TRAFFIC_BAND_CUTS)} END AS INTEGER) AS band, feature, value
  FROM z UNPIVOT (value FOR feature IN ({', '.join(f'z_{c} AS "{c}"' for c in _FEATURES)}))
)
SELECT band, feature, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY 1, 2
"""

STATE_CONDITION_PROFILE_SQL = ASSETS_PRELUDE + """
SELECT a.State_Code, j.state_name, j.region, CAST(count(*) AS BIGINT) AS n_structures,
  100.0 * count(*) FILTER (WHERE Bridge_Condition = 'Poor') / count(*) AS pct_poor,
  avg(CAST(Bridge_Age_yr AS DOUBLE)) AS avg_age, avg(CAST(Average_Daily_Traffic AS DOUBLE)) AS avg_daily_traffic
FROM assets a LEFT JOIN jurisdictions j ON j.state_code = a.State_Code
GROUP BY a.State_Code, j.state_name, j.region
"""

REGION_CLIMATE_MEANS_SQL = ASSETS_PRELUDE + f"""
SELECT j.region, CAST(count(*) AS BIGINT) AS n,
  avg({_finite('Average_Temperature')}) AS avg_temperature,
  avg({_finite('Total_Precipitation')}) AS avg_precipitation,
  avg({_finite('CAST(Number_of_Freeze_Thaw_Cycles AS DOUBLE)')}) AS avg_freeze_thaw,
  avg({_finite('CAST(Number_of_Snowfall_Days AS DOUBLE)')}) AS avg_snowfall_days
FROM assets a LEFT JOIN jurisdictions j ON j.state_code = a.State_Code
GROUP BY j.region
"""

LABEL_ENCODE_SQL = ASSETS_PRELUDE + """
SELECT Bridge_Condition, CAST(row_number() OVER (ORDER BY Bridge_Condition) - 1 AS INTEGER) AS label_index,
       CAST(count(*) AS BIGINT) AS n
FROM assets WHERE Bridge_Condition IS NOT NULL GROUP BY 1
"""

SPLIT_HASH_SQL = (
    "CAST('0x' || substr(md5('42:' || CAST(State_Code AS VARCHAR) || ':' || Structure_Number), 1, 8) AS BIGINT)"
    " / 4294967296.0"
)

TRAIN_TEST_SPLIT_SQL = ASSETS_PRELUDE + f"""
SELECT State_Code, Structure_Number, {SPLIT_HASH_SQL} < 0.2 AS is_test FROM assets
"""

STRATIFIED_FOLDS_SQL = ASSETS_PRELUDE + f""",
train AS (
  SELECT State_Code, Structure_Number, Bridge_Condition, {SPLIT_HASH_SQL} AS h FROM assets
)
SELECT State_Code, Structure_Number, Bridge_Condition,
  CAST((row_number() OVER (PARTITION BY Bridge_Condition ORDER BY h, State_Code, Structure_Number) - 1) % 3 AS INTEGER) AS fold
FROM train WHERE h >= 0.2
"""

CONDITION_SHARES_BY_AGE_BAND_SQL = ASSETS_PRELUDE + """
SELECT CAST(floor(Bridge_Age_yr / 10) * 10 AS INTEGER) AS age_band, Bridge_Condition, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY CAST(floor(Bridge_Age_yr / 10) * 10 AS INTEGER)) AS Percentage
FROM assets WHERE Bridge_Age_yr IS NOT NULL GROUP BY 1, 2
"""
