"""DuckDB statements of the inventory results, used to check the Spark jobs."""

from spanlens import presets
from spanlens.plans.assets_sql import (
    CURRENT_CTE,
    CURRENT_PRELUDE,
    DECIMAL_RE,
    TYPED_ALL_CTE,
    TYPED_CTE,
    TYPED_PRELUDE,
    clean_sql,
    parse_double_sql,
    parse_int_sql,
    typed_column_sql,
)
from spanlens.sources.feed import FEED_SCHEMA

INGEST_RAW_RECORDS_SQL = TYPED_PRELUDE + "SELECT * FROM typed"

VALIDATE_BATCHES_SQL = """
WITH per_batch AS (
  SELECT batch_id, count(*) AS n_rows, count(DISTINCT record_id) AS arrived FROM bridge_records GROUP BY 1
)
SELECT b.batch_id, b.file_name, b.state_code, b.declared_rows,
  CAST(coalesce(p.arrived, 0) AS BIGINT) AS arrived_rows,
  CAST(coalesce(p.n_rows, 0) - coalesce(p.arrived, 0) AS BIGINT) AS repeated_rows,
  b.declared_rows = coalesce(p.arrived, 0) AS count_matches
FROM ingest_batches b LEFT JOIN per_batch p USING (batch_id)
"""

_NUMERIC = [c for c, t in presets.INVENTORY_TYPES.items() if t in ("int", "double")]
_BAD_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND NOT regexp_matches({c}, '{DECIMAL_RE}'))" for c in _NUMERIC
)
_OVER = " OR ".join(
    f"coalesce(isfinite({parse_double_sql(c)}) AND {parse_double_sql(c)} > {presets.EXTREME_LIMIT}, false)"
    for c in presets.MODEL_FEATURES
)
_LAT = parse_double_sql("Latitude")
_LON = parse_double_sql("Longitude")
_CLASSES = ", ".join(f"'{c}'" for c in presets.CONDITION_CLASSES)
_CLEANED = ",\n    ".join(f"{clean_sql(c.lower())} AS {c}" for c in presets.INVENTORY_COLUMNS)

QUARANTINE_INVALID_RECORDS_SQL = f"""
WITH cleaned AS (
  SELECT record_id,
    {_CLEANED}
  FROM (SELECT DISTINCT * FROM bridge_records)
), flags AS (
  SELECT record_id,
    NOT coalesce(regexp_matches(State_Code, '^[0-9]+$') AND TRY_CAST(State_Code AS INTEGER) BETWEEN 1 AND 99, false)
      OR Structure_Number IS NULL AS missing_key,
    Bridge_Condition IS NOT NULL AND Bridge_Condition NOT IN ({_CLASSES}) AS bad_condition,
    {_BAD_NUMBER} AS bad_number,
    {_OVER} AS over_limit,
    coalesce(NOT isnan({_LAT}) AND ({_LAT} < -90 OR {_LAT} > 90 OR {_LAT} = 0), false)
      OR coalesce(NOT isnan({_LON}) AND ({_LON} < -180 OR {_LON} > 180 OR {_LON} >= 0), false) AS bad_coordinate
  FROM cleaned
)
SELECT record_id, 'missing_key' AS reason FROM flags WHERE missing_key
UNION ALL SELECT record_id, 'bad_condition' FROM flags WHERE bad_condition
UNION ALL SELECT record_id, 'bad_number' FROM flags WHERE bad_number
UNION ALL SELECT record_id, 'over_limit' FROM flags WHERE over_limit
UNION ALL SELECT record_id, 'bad_coordinate' FROM flags WHERE bad_coordinate
"""

ORPHAN_FIXES_SQL = f"""
WITH known AS (
  SELECT DISTINCT {parse_int_sql(clean_sql('state_code'))} AS state_code,
         {clean_sql('structure_number')} AS structure_number
  FROM bridge_records
)
SELECT f.fix_id, f.state_code, f.structure_number, f.field_name, f.action, f.fixed_at
FROM record_fixes f
WHERE NOT EXISTS (
  SELECT 1 FROM known k
  WHERE k.state_code = f.state_code AND k.structure_number = trim(f.structure_number)
)
"""

_FIX_FIELDS = (
    "Bridge_Condition",
    "Average_Daily_Traffic",
    "Year_Built",
    "Latitude",
    "Longitude",
    "Main_Span_Material",
    "Total_Project_Cost",
    "Owner_Agency",
)


def _fixed_value(field: str) -> str:
    kind = presets.INVENTORY_TYPES[field]
    v = clean_sql(f"w_{field}.new_value")
    if kind == "int":
        v = parse_int_sql(v)
    elif kind == "double":
        v = parse_double_sql(v)
    return f"CASE WHEN w_{field}.fix_id IS NOT NULL THEN {v} ELSE c.{field} END AS {field}"


_FIX_JOINS = "\n".join(
    f"LEFT JOIN winners w_{f} ON w_{f}.State_Code = c.State_Code AND w_{f}.Structure_Number = c.Structure_Number AND w_{f}.field_name = '{f}'"
    for f in _FIX_FIELDS
)
_FIX_COLUMNS = ",\n  ".join(_fixed_value(f) for f in _FIX_FIELDS)

APPLY_RECORD_FIXES_SQL = CURRENT_PRELUDE + f""",
counting AS (
  SELECT f.state_code AS State_Code, trim(f.structure_number) AS Structure_Number,
         f.fix_id, f.field_name, f.new_value, f.action, f.fixed_at
  FROM record_fixes f JOIN current_rows c
    ON c.State_Code = f.state_code AND c.Structure_Number = trim(f.structure_number)
  WHERE f.fixed_at > c.received_at
), winners AS (
  SELECT * FROM counting WHERE action = 'set'
  QUALIFY row_number() OVER (PARTITION BY State_Code, Structure_Number, field_name
                             ORDER BY fixed_at DESC, fix_id DESC) = 1
), summary AS (
  SELECT State_Code, Structure_Number,
    max(CASE WHEN action = 'set' THEN fixed_at END) AS last_set_at,
    max(CASE WHEN action = 'retire' THEN fixed_at END) AS retired_at
  FROM counting GROUP BY 1, 2
)
SELECT c.State_Code, c.Structure_Number,
  {_FIX_COLUMNS},
  coalesce(s.last_set_at, c.received_at) AS last_change_at
FROM current_rows c
LEFT JOIN summary s ON s.State_Code = c.State_Code AND s.Structure_Number = c.Structure_Number
{_FIX_JOINS}
WHERE NOT (s.retired_at IS NOT NULL AND (s.last_set_at IS NULL OR s.retired_at >= s.last_set_at))
"""

_TYPED_COLUMNS = ", ".join(["record_id", "batch_id", "received_at", "inspected_at", *presets.INVENTORY_COLUMNS])

UPSERT_CURRENT_ASSETS_SQL = f"""WITH {TYPED_ALL_CTE},
merged AS (
  SELECT * FROM typed_all
  WHERE State_Code IS NOT NULL AND Structure_Number IS NOT NULL
    AND batch_id IN (SELECT batch_id FROM ingest_batches)
), stats AS (
  SELECT State_Code, Structure_Number, min(received_at) AS first_received_at,
         CAST(count(DISTINCT record_id) AS BIGINT) AS n_submissions
  FROM merged GROUP BY 1, 2
), winner AS (
  SELECT * FROM merged
  QUALIFY row_number() OVER (PARTITION BY State_Code, Structure_Number
                             ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT {', '.join('w.' + c for c in _TYPED_COLUMNS.split(', '))}, s.first_received_at, s.n_submissions
FROM winner w JOIN stats s USING (State_Code, Structure_Number)
"""

_SHAPE_VALUES = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in FEED_SCHEMA.fields)

TABLE_SHAPE_SQL = f"""
SELECT v.column_name, v.data_type, (SELECT CAST(count(*) AS BIGINT) FROM bridge_records) AS n_rows,
       CAST({len(FEED_SCHEMA.fields)} AS INTEGER) AS n_columns
FROM (VALUES {_SHAPE_VALUES}) AS v(column_name, data_type)
"""

_ALL_TYPED = ["record_id", "batch_id", "received_at", "inspected_at", *presets.INVENTORY_COLUMNS]


def _missing_sql(c: str) -> str:
    if presets.INVENTORY_TYPES.get(c) == "double":
        return f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
    return f"count(*) FILTER (WHERE {c} IS NULL)"


_MISSING_ROWS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({_missing_sql(c)} AS BIGINT) AS n_missing, CAST(count(*) AS BIGINT) AS n_rows FROM typed"
    for c in _ALL_TYPED
)

MISSING_COUNTS_SQL = TYPED_PRELUDE + f"""
SELECT column_name, n_missing FROM ({_MISSING_ROWS})
"""

MISSING_PERCENT_SQL = TYPED_PRELUDE + f"""
SELECT column_name, n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing FROM ({_MISSING_ROWS})
"""

INCOMPLETE_COLUMNS_SQL = TYPED_PRELUDE + f"""
SELECT column_name, n_missing FROM ({_MISSING_ROWS}) WHERE n_missing > 0
"""

_MISSING_BY_STATE = "\nUNION ALL ".join(
    f"SELECT State_Code, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST({_missing_sql(c)} AS BIGINT) AS n_missing FROM typed GROUP BY State_Code"
    for c in _ALL_TYPED
    if c != "State_Code"
)

MISSING_PERCENT_BY_STATE_SQL = TYPED_PRELUDE + f"""
SELECT State_Code, column_name, n_rows, n_missing, 100.0 * n_missing / n_rows AS pct_missing
FROM ({_MISSING_BY_STATE})
"""

DISTINCT_CONDITION_VALUES_SQL = TYPED_PRELUDE + f"""
SELECT Bridge_Condition, CAST(count(*) AS BIGINT) AS n,
       coalesce(Bridge_Condition IN ({_CLASSES}), false) AS in_domain
FROM typed GROUP BY 1
"""

SUBMISSION_LATENESS_BY_STATE_SQL = TYPED_PRELUDE + """
SELECT State_Code, CAST(count(*) AS BIGINT) AS n_records,
  CAST(count(*) FILTER (WHERE inspected_at IS NULL) AS BIGINT) AS n_without_inspection,
  CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(inspected_at) > 90 * 86400000000) AS BIGINT) AS n_late,
  CASE WHEN count(inspected_at) > 0
       THEN 100.0 * count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(inspected_at) > 90 * 86400000000) / count(inspected_at)
  END AS pct_late
FROM typed GROUP BY 1
"""
