"""SQL fragments (DuckDB dialect) that decode the raw tables the way the operators do.

They back the cross-check statements of the named queries: each statement is
an independent restatement of what a query returns, used by the tests.
"""

# Decoded app logs: one row per table row, JSON fields as text, UTC day and hour.
APP_LOGS_CTE = """
logs_raw AS (
  SELECT recv_id, received_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              THEN body::JSON END AS j
  FROM app_logs
),
logs AS (
  SELECT recv_id, received_at, body, j IS NOT NULL AS is_object,
         json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.mid') AS mid,
         json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid,
         json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.vs') AS vs,
         json_extract_string(j, '$.evid') AS evid,
         json_extract_string(j, '$.pgid') AS pgid,
         json_extract_string(j, '$.npgid') AS npgid,
         json_extract_string(j, '$.itemid') AS itemid,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS client_ts,
         (epoch_us(received_at) // 1000) AS ts,
         CAST(timezone('UTC', received_at) AS DATE) AS log_date,
         strftime(timezone('UTC', received_at), '%H') AS log_hour
  FROM logs_raw
),
launches AS (
  SELECT * FROM logs WHERE is_object AND type = 'startup' AND mid IS NOT NULL AND mid <> ''
),
device_logs AS (
  SELECT * FROM logs WHERE is_object AND mid IS NOT NULL AND mid <> ''
),
actions AS (
  SELECT * FROM device_logs WHERE type IS DISTINCT FROM 'startup'
)
"""

# Messages of a feed decoded as JSON objects with their text fields.
def feed_cte(name: str, table: str, fields: tuple[str, ...]) -> str:
    cols = ",\n         ".join(f"json_extract_string(j, '$.{f}') AS {f}" for f in fields)
    return f"""
{name}_raw AS (
  SELECT msg_offset, arrived_at, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
              THEN value::JSON END AS j
  FROM {table}
),
{name} AS (
  SELECT msg_offset, arrived_at, value, j IS NOT NULL AS is_object,
         {cols}
  FROM {name}_raw
)
"""
