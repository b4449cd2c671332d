"""The coupon-alert job on the app-log stream.

The job holds no streaming state. Each batch stores its actions by day, then
judges again the (device, minute) keys that its actions can change, from all
stored actions of those devices around those minutes. A late action therefore
counts in its windows however late it lands, and a late click cancels an alert:
a key that no longer fires is written with ``fired = false`` and readers drop it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.time import utc_date
from storefront.operators import alerts as AL
from storefront.operators import logs as L
from storefront.sources import sinks
from storefront.streaming.runner import start

ACTION_SCHEMA = (
    "recv_id bigint, received_at timestamp, mid string, uid string, evid string, itemid string, day date"
)
ALERT_COLUMNS = ("_id", "mid", "uids", "item_ids", "events", "ts")
ALERT_SCHEMA = (
    "_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, "
    "ts bigint, fired boolean"
)
# All windows that end in the minutes an action can change hold only actions this near to it.
REACH = dt.timedelta(seconds=90)


def alert_paths(out_dir: str) -> dict[str, str]:
    return {"actions": f"{out_dir}/actions", "alerts": f"{out_dir}/alerts"}


def touched_minutes(actions: DataFrame) -> DataFrame:
    """The (mid, minute) alert keys whose windows hold one of the actions."""
    first, last = AL.window_ends(F.col("received_at"))
    ends = F.array(AL.minute_of(first), AL.minute_of(last))
    return actions.select("mid", F.explode(F.array_distinct(ends)).alias("minute")).distinct()


def start_coupon_alerts(
    spark: SparkSession,
    app_log_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_accounts: int = AL.MIN_ACCOUNTS,
    trigger: dict | None = None,
) -> StreamingQuery:
    paths = alert_paths(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        actions = AL.action_rows(L.actions(L.decode_logs(batch))).withColumn("day", utc_date(F.col("received_at")))
        sinks.write_partitioned_batch(actions, paths["actions"], batch_id, ["day"])

        stored = sinks.read_batches(spark, paths["actions"], ACTION_SCHEMA)
        new = stored.where(F.col(sinks.BATCH_COLUMN) == batch_id)
        touched = touched_minutes(new)
        # The windows that end in a minute hold actions of that minute and the one before.
        around = touched.select("mid", F.explode(F.array(F.col("minute") - 1, F.col("minute"))).alias("minute")).distinct()
        near = (
            stored.where(sinks.near_in_time(new, "received_at", REACH))
            .withColumn("minute", AL.minute_of(F.col("received_at")))
            .join(around, ["mid", "minute"], "left_semi")
            .drop("minute")
        )
        # Accounts in a window only grow, so a key that fired before still has a judged window.
        latest = AL.latest_firing(AL.judged_starts(near, min_accounts)).join(touched, ["mid", "minute"], "left_semi").persist()
        fired = AL.alerts_of(near, latest, min_accounts).withColumn("fired", F.lit(True))
        cleared = latest.where(F.col("start").isNull()).select(
            AL.alert_id(F.col("mid"), F.col("minute")).alias("_id"), "mid", F.lit(False).alias("fired")
        )
        sinks.write_batch(fired.unionByName(cleared, allowMissingColumns=True), paths["alerts"], batch_id)
        latest.unpersist()

    return start(app_log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current alert documents, one per _id."""
    docs = sinks.read_upserted(spark, alert_paths(out_dir)["alerts"], ["_id"], schema=ALERT_SCHEMA)
    return docs.where(F.col("fired")).select(*ALERT_COLUMNS)
