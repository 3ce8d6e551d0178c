"""DuckDB SQL that restates the typed, current and cleaned tables, for result checks.

The statements run over views named like the source tables (bridge_records,
ingest_batches, record_fixes, jurisdictions). They are built from the same presets as
the Spark jobs, so a column list is never written twice. The median fills are left
out: their result may be any value within the rank error, so no SQL can pin them.
"""

from __future__ import annotations

from spanlens import presets

DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def clean_sql(expr: str) -> str:
    """Trim outer white space, drop single quotes, empty text to NULL."""
    return f"NULLIF(replace(trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '''', ''), '')"


def parse_double_sql(v: str) -> str:
    return (
        f"CASE WHEN regexp_matches({v}, '{DECIMAL_RE}') THEN TRY_CAST({v} AS DOUBLE) "
        f"WHEN regexp_matches({v}, '^(?i:nan)$') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_matches({v}, '^[+]?(?i:inf|infinity)$') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_matches({v}, '^-(?i:inf|infinity)$') THEN CAST('-Infinity' AS DOUBLE) END"
    )


def parse_int_sql(v: str) -> str:
    d = f"TRY_CAST({v} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({v}, '{DECIMAL_RE}') AND {d} > -2147483649 AND {d} < 2147483648 "
        f"THEN CAST(trunc({d}) AS INTEGER) END"
    )


def typed_column_sql(name: str) -> str:
    raw = clean_sql(name.lower())
    kind = presets.INVENTORY_TYPES[name]
    if kind == "int":
        return f"{parse_int_sql(raw)} AS {name}"
    if kind == "double":
        return f"{parse_double_sql(raw)} AS {name}"
    return f"{raw} AS {name}"


TYPED_COLUMNS_SQL = ",\n  ".join(typed_column_sql(c) for c in presets.INVENTORY_COLUMNS)

# One typed row per record_id (copies are whole-row duplicates).
TYPED_CTE = f"""typed AS (
  SELECT record_id, batch_id, received_at, inspected_at,
  {TYPED_COLUMNS_SQL}
  FROM (SELECT DISTINCT * FROM bridge_records)
)"""

# Typed rows of every feed row, copies included.
TYPED_ALL_CTE = f"""typed_all AS (
  SELECT record_id, batch_id, received_at, inspected_at,
  {TYPED_COLUMNS_SQL}
  FROM bridge_records
)"""

# Latest row per structure, ties to the larger record_id; NULL keys dropped.
CURRENT_CTE = """current_rows AS (
  SELECT * FROM typed
  WHERE State_Code IS NOT NULL AND Structure_Number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY State_Code, Structure_Number ORDER BY received_at DESC, record_id DESC) = 1
)"""


def _finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def round_half_up_sql(expr: str, scale: int = presets.ROUND_SCALE) -> str:
    """Half-up rounding of the shortest decimal form, as Spark rounds doubles."""
    return (
        f"CASE WHEN isfinite({expr}) THEN CAST(round(CAST({expr} AS DECIMAL(38, 10)), {scale}) AS DOUBLE) "
        f"ELSE {expr} END"
    )


_MEANS = ",\n    ".join(
    f"avg({_finite(f'CAST({c} AS DOUBLE)')}) AS mean_{c}" for c in presets.MEAN_FILL_COLUMNS
)
_CLASSES = ", ".join(f"'{c}'" for c in presets.CONDITION_CLASSES)


def _mode_sql(c: str, domain: bool = False) -> str:
    where = f"{c} IN ({_CLASSES})" if domain else f"{c} IS NOT NULL"
    return (
        f"(SELECT {c} FROM current_rows WHERE {where} GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1) AS mode_{c}"
    )


# Fill values: finite means and modes (condition restricted to its domain first).
FILLS_CTE = f"""fills AS (
  SELECT
    {_MEANS},
    {_mode_sql('Bridge_Condition', True)},
    {_mode_sql('Prevailing_Wind_Direction')},
    {_mode_sql('Time_of_Wetness')}
  FROM current_rows
)"""


def _asset_column(c: str) -> str:
    kind = presets.INVENTORY_TYPES[c]
    if c == "Bridge_Condition":
        return f"COALESCE(CASE WHEN {c} IN ({_CLASSES}) THEN {c} END, fills.mode_{c}) AS {c}"
    if c in presets.MODE_FILL_COLUMNS:
        return f"COALESCE({c}, fills.mode_{c}) AS {c}"
    if c in presets.MEAN_FILL_COLUMNS:
        d = f"CAST({c} AS DOUBLE)"
        if kind == "string":
            d = parse_double_sql(c)
        filled = f"(CASE WHEN {d} IS NULL OR isnan({d}) THEN fills.mean_{c} ELSE {d} END)"
        return f"{round_half_up_sql(filled)} AS {c}"
    if kind == "double" and c not in presets.UNROUNDED_COLUMNS:
        return f"{round_half_up_sql(c)} AS {c}"
    return c


_ASSET_COLUMNS = ",\n    ".join(
    _asset_column(c)
    for c in presets.INVENTORY_COLUMNS
    if c not in presets.MEDIAN_FILL_COLUMNS and c != "Roadway_Improvement_Cost"
)

# The cleaned analysis table without the median-filled and sparse cost columns.
ASSETS_CTE = f"""assets AS (
  SELECT record_id, batch_id, received_at, inspected_at,
    {_ASSET_COLUMNS},
    CASE WHEN Longitude > {presets.COAST_LONGITUDE} THEN 'Coastal' ELSE 'Inland' END AS Location_Type
  FROM current_rows CROSS JOIN fills
)"""

ASSETS_PRELUDE = f"WITH {TYPED_CTE},\n{CURRENT_CTE},\n{FILLS_CTE},\n{ASSETS_CTE}\n"
TYPED_PRELUDE = f"WITH {TYPED_CTE}\n"
CURRENT_PRELUDE = f"WITH {TYPED_CTE},\n{CURRENT_CTE}\n"
