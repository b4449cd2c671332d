"""Named queries on visits, returning devices and activity over ranges of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import activity as A
from storefront.operators import returns as R
from storefront.operators import sessions as V
from storefront.plans import defaults
from storefront.plans.activity import device_log_rows, launch_rows
from storefront.plans.decoding_sql import APP_LOGS_CTE
from storefront.session import new_run_dir
from storefront.sources import sinks

SKETCH_SCHEMA = "log_date date, devices binary"


def app_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = V.GAP_SECONDS) -> DataFrame:
    """Visits of every account on every device."""
    return V.app_sessions(device_log_rows(spark, data_dir), gap_seconds)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by their first day, and how many launch the app on each later day."""
    return A.device_retention(launch_rows(spark, data_dir))


def active_device_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices of the last day, week and fortnight, from daily summaries stored on the way."""
    table = f"{new_run_dir(spark, 'active_device_ranges')}/sketches"
    sinks.write_batch(A.daily_device_sketches(launch_rows(spark, data_dir)), table, 0)
    return A.active_device_ranges(sinks.read_upserted(spark, table, ["log_date"], schema=SKETCH_SCHEMA))


def device_return_scores(spark: SparkSession, data_dir: str, cutoff: str = defaults.RETURN_CUTOFF) -> DataFrame:
    """How likely each device is to launch the app within three days of the cutoff."""
    return R.return_scores(launch_rows(spark, data_dir), cutoff)


APP_SESSIONS_SQL = f"""
WITH {APP_LOGS_CTE},
once AS (SELECT DISTINCT recv_id, mid, uid, received_at, coalesce(type = 'startup', false) AS launch FROM device_logs),
marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS first FROM once
  WINDOW w AS (PARTITION BY mid, uid ORDER BY received_at, recv_id)
),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY mid, uid ORDER BY received_at, recv_id) AS visit FROM marked)
SELECT mid, uid, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) FILTER (WHERE launch)::BIGINT AS launches, count(*) FILTER (WHERE NOT launch)::BIGINT AS actions
FROM numbered GROUP BY mid, uid, visit
"""

DEVICE_RETENTION_SQL = f"""
WITH {APP_LOGS_CTE},
days AS (SELECT DISTINCT mid, log_date FROM launches),
firsts AS (SELECT mid, min(log_date) AS first_date FROM days GROUP BY mid),
cohorts AS (SELECT first_date, count(*)::BIGINT AS devices FROM firsts GROUP BY first_date),
back AS (SELECT first_date, log_date - first_date AS day_number, count(*)::BIGINT AS n FROM days JOIN firsts USING (mid) GROUP BY ALL),
grid AS (
  SELECT first_date, devices, unnest(range(0, (SELECT max(log_date) FROM days) - first_date + 1)) AS day_number FROM cohorts
)
SELECT first_date, day_number::INTEGER AS day_number, devices, coalesce(n, 0)::BIGINT AS retained, coalesce(n, 0) / devices AS retention
FROM grid LEFT JOIN back USING (first_date, day_number)
"""

# Exact counts, which the estimates must come close to.
ACTIVE_DEVICES_IN_RANGES_SQL = f"""
WITH {APP_LOGS_CTE},
days AS (SELECT DISTINCT mid, log_date FROM launches),
ends AS (SELECT DISTINCT log_date AS last_day, unnest([1, 7, 14]) AS days FROM days)
SELECT last_day, e.days, count(DISTINCT mid)::DOUBLE AS devices
FROM ends e JOIN days d ON d.log_date BETWEEN last_day - e.days + 1 AND last_day GROUP BY ALL
"""
