"""DuckDB statements of the final results of the streaming jobs, used to check them."""

from spanlens.plans.assets_sql import clean_sql, parse_double_sql
from spanlens.plans.inventory_sql import INGEST_RAW_RECORDS_SQL, UPSERT_CURRENT_ASSETS_SQL

STREAM_INGEST_RECORDS_SQL = INGEST_RAW_RECORDS_SQL

_LON = parse_double_sql(clean_sql("longitude"))

STREAM_CONDITION_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bridge_records), v AS (
  SELECT CASE WHEN (CASE WHEN isfinite({_LON}) THEN {_LON} END) > -78 THEN 'Coastal' ELSE 'Inland' END AS Location_Type,
         coalesce(CASE WHEN {clean_sql('bridge_condition')} IN ('Good', 'Fair', 'Poor')
                       THEN {clean_sql('bridge_condition')} END, 'Invalid') AS Bridge_Condition
  FROM r
)
SELECT Location_Type, Bridge_Condition, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY 1, 2
"""

STREAM_MONTHLY_INSPECTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bridge_records WHERE inspected_at IS NOT NULL), v AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', inspected_at) AS TIMESTAMP)) AS TIMESTAMP) AS month,
         (epoch_us(received_at) - epoch_us(inspected_at)) > 90 * 86400000000 AS late,
         coalesce({clean_sql('bridge_condition')} = 'Poor', false) AS poor
  FROM r
)
SELECT month, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS n_on_time,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE poor) AS BIGINT) AS n_poor
FROM v GROUP BY 1
"""

# The stream merges every row of the feed, whatever its file.
STREAM_UPSERT_CURRENT_ASSETS_SQL = (
    UPSERT_CURRENT_ASSETS_SQL.replace("    AND batch_id IN (SELECT batch_id FROM ingest_batches)\n", "")
    .replace(", s.first_received_at, s.n_submissions", ", s.n_submissions")
)
