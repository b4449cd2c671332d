"""Named queries on coupon-abuse windows, alerts and account clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import alerts as AL
from storefront.operators import logs as L
from storefront.plans.decoding_sql import APP_LOGS_CTE
from storefront.plans.logs import app_logs


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = L.decode_logs(app_logs(spark, data_dir))
    return AL.window_activity(AL.action_rows(L.actions(decoded)))


def device_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_activity(spark, data_dir)


def judged_windows(spark: SparkSession, data_dir: str, events: bool = False) -> DataFrame:
    """Windows with enough coupon accounts to be judged by the alert rule."""
    decoded = L.decode_logs(app_logs(spark, data_dir))
    return AL.judged_windows(AL.action_rows(L.actions(decoded)), events=events)


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.coupon_alert_windows(judged_windows(spark, data_dir))


def suppressed_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.suppressed_alert_windows(judged_windows(spark, data_dir))


def alert_minute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = L.decode_logs(app_logs(spark, data_dir))
    return AL.alert_minute_history(AL.action_rows(L.actions(decoded)))


def coupon_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents computed in one batch over all logs."""
    actions = AL.action_rows(L.actions(L.decode_logs(app_logs(spark, data_dir))))
    return AL.alerts_of(actions, AL.latest_firing(AL.judged_starts(actions)))


def account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = L.decode_logs(app_logs(spark, data_dir))
    return AL.account_device_clusters(L.device_logs(decoded))


WINDOWS_CTE = APP_LOGS_CTE + """,
acts AS (SELECT DISTINCT recv_id, received_at, mid, uid, evid, itemid FROM actions),
win AS (
  SELECT a.*, (epoch_us(received_at) // 3000000 - k) * 3000000 AS start_us
  FROM acts a CROSS JOIN range(10) t(k)
),
activity AS (
  SELECT mid, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
         coalesce(list(evid ORDER BY received_at, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
         COUNT(*) FILTER (WHERE evid = 'clickItem')::BIGINT AS clicks,
         COUNT(*)::BIGINT AS actions
  FROM win GROUP BY mid, start_us
)
"""

DEVICE_WINDOW_ACTIVITY_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM activity"

COUPON_ALERT_WINDOWS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT mid, window_start, window_end, uids, item_ids, len(uids)::BIGINT AS accounts
FROM activity WHERE len(uids) >= 3 AND clicks = 0
"""

SUPPRESSED_ALERT_WINDOWS_SQL = f"""
WITH {WINDOWS_CTE}
SELECT mid, window_start, window_end, len(uids)::BIGINT AS accounts, clicks
FROM activity WHERE len(uids) >= 3 AND clicks > 0
"""

COUPON_ALERT_TABLE_SQL = f"""
WITH {WINDOWS_CTE},
fired AS (
  SELECT *, (epoch_us(window_end) // 1000) // 60000 AS minute
  FROM activity WHERE len(uids) >= 3 AND clicks = 0
),
best AS (SELECT mid, minute, max(window_end) AS window_end FROM fired GROUP BY mid, minute)
SELECT f.mid || '_' || CAST(f.minute AS VARCHAR) AS _id, f.mid, f.uids, f.item_ids, f.events,
       epoch_us(f.window_end) // 1000 AS ts
FROM fired f JOIN best b USING (mid, minute, window_end)
"""

ACCOUNT_DEVICE_CLUSTERS_SQL = "WITH RECURSIVE " + APP_LOGS_CTE + """,
edges AS (SELECT DISTINCT uid, mid FROM device_logs WHERE uid IS NOT NULL),
reach(uid, label) AS (
  SELECT DISTINCT uid, uid FROM edges
  UNION
  SELECT e2.uid, r.label
  FROM reach r JOIN edges e1 ON e1.uid = r.uid JOIN edges e2 ON e2.mid = e1.mid
),
labels AS (SELECT uid, min(label) AS cluster_id FROM reach GROUP BY uid),
sizes AS (SELECT cluster_id, COUNT(*)::BIGINT AS cluster_size FROM labels GROUP BY cluster_id),
devs AS (
  SELECT l.cluster_id, COUNT(DISTINCT e.mid)::BIGINT AS devices
  FROM labels l JOIN edges e USING (uid) GROUP BY l.cluster_id
)
SELECT l.uid, l.cluster_id, s.cluster_size, d.devices
FROM labels l JOIN sizes s USING (cluster_id) JOIN devs d USING (cluster_id)
"""
