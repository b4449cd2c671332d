"""Named queries on daily active devices and account activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.time import parse_instant
from storefront.operators import activity as A
from storefront.operators import logs as L
from storefront.plans import defaults
from storefront.plans.decoding_sql import APP_LOGS_CTE
from storefront.plans.logs import app_logs


def launch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.launches(L.decode_logs(app_logs(spark, data_dir)))


def device_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.device_logs(L.decode_logs(app_logs(spark, data_dir)))


def first_launch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily-active-device table computed in one batch over all logs."""
    return A.first_launches(launch_rows(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str, day: str = defaults.DAY) -> DataFrame:
    return A.dau_total(launch_rows(spark, data_dir), day)


def dau_hourly(spark: SparkSession, data_dir: str, day: str = defaults.DAY) -> DataFrame:
    return A.dau_hourly(launch_rows(spark, data_dir), day)


def cumulative_dau(spark: SparkSession, data_dir: str, day: str = defaults.DAY) -> DataFrame:
    return A.cumulative_dau(spark, launch_rows(spark, data_dir), day)


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_devices(launch_rows(spark, data_dir))


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedup_counts(launch_rows(spark, data_dir))


def hourly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_active_accounts(device_log_rows(spark, data_dir))


def new_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_accounts_daily(device_log_rows(spark, data_dir))


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_daily_devices(launch_rows(spark, data_dir))


def approx_hourly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_hourly_active_accounts(device_log_rows(spark, data_dir))


def new_device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_device_list(launch_rows(spark, data_dir))


def unseen_launches(spark: SparkSession, data_dir: str, cutoff: str = defaults.CUTOFF) -> DataFrame:
    return A.unseen_launches(launch_rows(spark, data_dir), parse_instant(cutoff))


def daily_trends(spark: SparkSession, data_dir: str, day: str = defaults.DAY) -> DataFrame:
    return A.daily_trends(device_log_rows(spark, data_dir), day)


_DAY = f"DATE '{defaults.DAY}'"

FIRST_LAUNCH_TABLE_SQL = f"""
WITH {APP_LOGS_CTE},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY log_date, mid ORDER BY ts, recv_id) AS rn
  FROM launches
)
SELECT log_date, mid, uid, appid, area, os, ch, vs, ts, log_hour, recv_id
FROM ranked WHERE rn = 1
"""

DAU_TOTAL_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT {_DAY} AS log_date, COUNT(DISTINCT mid)::BIGINT AS dau
FROM launches WHERE log_date = {_DAY}
"""

DAU_HOURLY_SQL = f"""
WITH {APP_LOGS_CTE},
firsts AS (
  SELECT mid, arg_min(log_hour, (ts, recv_id)) AS log_hour
  FROM launches WHERE log_date = {_DAY} GROUP BY mid
)
SELECT log_hour, COUNT(*)::BIGINT AS devices FROM firsts GROUP BY log_hour
"""

CUMULATIVE_DAU_SQL = f"""
WITH {APP_LOGS_CTE},
firsts AS (
  SELECT mid, arg_min(log_hour, (ts, recv_id)) AS log_hour
  FROM launches WHERE log_date = {_DAY} GROUP BY mid
),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS log_hour FROM range(24) t(h)),
counts AS (
  SELECT h.log_hour, COUNT(f.mid)::BIGINT AS devices
  FROM hours h LEFT JOIN firsts f USING (log_hour) GROUP BY h.log_hour
)
SELECT log_hour, devices,
       SUM(devices) OVER (ORDER BY log_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS cumulative
FROM counts
"""

NEW_DEVICES_SQL = f"""
WITH {APP_LOGS_CTE},
firsts AS (SELECT mid, MIN(log_date) AS d FROM launches GROUP BY mid)
SELECT l.log_date,
       (SELECT COUNT(*) FROM firsts f WHERE f.d = l.log_date)::BIGINT AS new_devices,
       COUNT(DISTINCT l.mid)::BIGINT AS active_devices
FROM launches l GROUP BY l.log_date
"""

DEDUP_COUNTS_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT log_date, COUNT(*)::BIGINT AS received_rows, COUNT(DISTINCT recv_id)::BIGINT AS launches,
       COUNT(DISTINCT mid)::BIGINT AS kept
FROM launches GROUP BY log_date
"""

HOURLY_ACTIVE_ACCOUNTS_SQL = f"""
WITH {APP_LOGS_CTE}
SELECT log_date, log_hour, COUNT(DISTINCT uid)::BIGINT AS accounts
FROM device_logs WHERE uid IS NOT NULL GROUP BY log_date, log_hour
"""

NEW_ACCOUNTS_DAILY_SQL = f"""
WITH {APP_LOGS_CTE},
acc AS (SELECT * FROM device_logs WHERE uid IS NOT NULL),
firsts AS (SELECT uid, MIN(log_date) AS d FROM acc GROUP BY uid)
SELECT days.log_date, (SELECT COUNT(*) FROM firsts f WHERE f.d = days.log_date)::BIGINT AS new_accounts
FROM (SELECT DISTINCT log_date FROM acc) days
"""

NEW_DEVICE_LIST_SQL = f"""
WITH {APP_LOGS_CTE},
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY mid ORDER BY ts, recv_id) AS rn FROM launches)
SELECT mid, log_date AS first_date, ts, recv_id, uid, os, ch, vs, area FROM ranked WHERE rn = 1
"""

UNSEEN_LAUNCHES_SQL = f"""
WITH {APP_LOGS_CTE},
seen AS (
  SELECT DISTINCT log_date, mid FROM launches
  WHERE received_at < TIMESTAMPTZ '{defaults.CUTOFF}+00'
)
SELECT DISTINCT l.recv_id, l.log_date, l.mid, l.ts
FROM launches l
WHERE l.received_at >= TIMESTAMPTZ '{defaults.CUTOFF}+00'
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)
"""

_PREV = f"(DATE '{defaults.DAY}' - INTERVAL 1 DAY)::DATE"

DAILY_TRENDS_SQL = f"""
WITH {APP_LOGS_CTE},
acc AS (SELECT * FROM device_logs WHERE uid IS NOT NULL),
firsts AS (SELECT uid, MIN(log_date) AS d FROM acc GROUP BY uid),
vals AS (
  SELECT 'new_accounts' AS metric,
         (SELECT COUNT(*) FROM firsts WHERE d = {_DAY}) AS today,
         (SELECT COUNT(*) FROM firsts WHERE d = {_PREV}) AS yesterday
  UNION ALL
  SELECT 'launches',
         (SELECT COUNT(DISTINCT recv_id) FROM device_logs WHERE type = 'startup' AND log_date = {_DAY}),
         (SELECT COUNT(DISTINCT recv_id) FROM device_logs WHERE type = 'startup' AND log_date = {_PREV})
  UNION ALL
  SELECT 'active_accounts',
         (SELECT COUNT(DISTINCT uid) FROM acc WHERE log_date = {_DAY}),
         (SELECT COUNT(DISTINCT uid) FROM acc WHERE log_date = {_PREV})
)
SELECT metric, today::BIGINT AS today, yesterday::BIGINT AS yesterday,
       CASE WHEN yesterday = 0 THEN NULL ELSE (today - yesterday) / yesterday::DOUBLE END AS change
FROM vals
"""
