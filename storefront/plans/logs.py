"""Named queries over the received app logs: typed tables, quarantine, routing, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import logs as L
from storefront.plans.decoding_sql import APP_LOGS_CTE
from storefront.session import use_utc
from storefront.sources.tables import read_table


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_logs")


def startup_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.startup_log_table(app_logs(spark, data_dir))


def event_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.event_log_table(app_logs(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_rejects(app_logs(spark, data_dir))


def log_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_route_counts(app_logs(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_arrival_profile(app_logs(spark, data_dir))


STARTUP_LOG_TABLE_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT DISTINCT recv_id, mid, uid, appid, area, os, ch, vs, ts, client_ts, log_date, log_hour
FROM logs WHERE is_object AND type = 'startup'
"""

EVENT_LOG_TABLE_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT DISTINCT recv_id, mid, uid, appid, area, os, evid, pgid, npgid, itemid, ts, client_ts,
       log_date, log_hour
FROM logs WHERE is_object AND type IS DISTINCT FROM 'startup'
"""

LOG_REJECTS_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT DISTINCT recv_id, received_at,
       CASE WHEN NOT is_object THEN 'bad_json' ELSE 'no_mid' END AS reason, body
FROM logs WHERE NOT is_object OR mid IS NULL OR mid = ''
"""

LOG_ROUTE_COUNTS_SQL = f"""
WITH {APP_LOGS_CTE},
routed AS (
  SELECT DISTINCT recv_id, log_date AS day,
         CASE WHEN NOT is_object THEN 'quarantine'
              WHEN type = 'startup' THEN 'startup' ELSE 'event' END AS route,
         CASE WHEN is_object AND mid <> '' THEN mid END AS mid
  FROM logs
)
SELECT day, route, COUNT(*)::BIGINT AS logs, COUNT(DISTINCT mid)::BIGINT AS devices
FROM routed GROUP BY day, route
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH receipts AS (SELECT DISTINCT recv_id, received_at FROM app_logs),
late AS (
  SELECT recv_id, received_at,
         GREATEST(COALESCE((epoch_us(MAX(received_at) OVER (ORDER BY recv_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(received_at)) // 1000, 0), 0)
           AS lateness_ms
  FROM receipts
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
       COUNT(*)::BIGINT AS logs,
       COUNT(*) FILTER (WHERE lateness_ms > 0)::BIGINT AS late_logs,
       COUNT(*) FILTER (WHERE lateness_ms > 600000)::BIGINT AS over_10_min,
       MAX(lateness_ms)::BIGINT AS max_lateness_ms
FROM late GROUP BY 1
"""
