"""Log collection and the daily-active-device jobs on the app-log stream."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.time import parse_day
from storefront.operators import activity as A
from storefront.operators import logs as L
from storefront.schemas import DAU_COLUMNS
from storefront.sources import sinks
from storefront.streaming.runner import start

DAU_KEYS = ("log_date", "mid")
DAU_SCHEMA = (
    "mid string, uid string, appid string, area string, os string, ch string, vs string, "
    "ts bigint, log_hour string, recv_id bigint, log_date date"
)
BACKFILL_BATCH = -1  # never the id of a stream batch
LOG = logging.getLogger(__name__)
ARCHIVE_SCHEMA = "recv_id bigint, received_at timestamp, topic string, ts bigint, value string"


# ---- log collection -------------------------------------------------------

def collection_paths(out_dir: str) -> dict[str, str]:
    return {
        "archive": f"{out_dir}/archive",
        "topics": f"{out_dir}/topics",
        "quarantine": f"{out_dir}/quarantine",
    }


def start_log_collection(
    app_log_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stamp, archive, route and quarantine received logs.

    Exact copies of a receipt are dropped within each micro-batch; a copy that
    lands in a later batch is dropped by the readers, which keep one row per
    recv_id, so no dedup state is needed. Every micro-batch writes its own
    ``batch_id`` folders, so a restart from the checkpoint rewrites an
    unfinished batch instead of repeating it.
    """
    paths = collection_paths(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = L.decode_logs(batch.distinct(), keep_body=True).persist()
        stamped = L.stamp_and_route(decoded)
        sinks.archive_json_lines(
            stamped.select("recv_id", "received_at", "topic", "ts", "value", "dt"),
            paths["archive"],
            batch_id,
        )
        sinks.publish(stamped.select("recv_id", "topic", "dt", "ts", "value"), paths["topics"], batch_id)
        # A log without a device is still an object and goes to its topic.
        rejects = decoded.where(~F.col("is_object")).withColumn("reason", L.reject_reason())
        sinks.write_batch(
            rejects.select("recv_id", "received_at", "reason", "body"), paths["quarantine"], batch_id
        )
        decoded.unpersist()

    return start(app_log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_collected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published messages, one per receipt."""
    topics = sinks.read_upserted(
        spark, collection_paths(out_dir)["topics"], ["recv_id"],
        schema="recv_id bigint, dt date, ts bigint, value string, topic string",
    )
    return topics.select("recv_id", "topic", "dt", "ts", "value")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    q = sinks.read_upserted(
        spark, collection_paths(out_dir)["quarantine"], ["recv_id"],
        schema="recv_id bigint, received_at timestamp, reason string, body string",
    )
    return q.select("recv_id", "received_at", "reason", "body")


def read_archive(spark: SparkSession, archive: str, first: dt.date, last: dt.date) -> DataFrame:
    """Archived logs of UTC days ``first``..``last``, read from their day folders only.

    A receipt archived twice (a copy in a later batch) is read once.
    """
    df = spark.read.schema(f"{ARCHIVE_SCHEMA}, dt date, batch_id bigint").json(archive)
    return df.where(F.col("dt").between(F.lit(first), F.lit(last))).drop("batch_id").distinct()


# ---- daily active devices -------------------------------------------------

def store_first_launches(batch: DataFrame, table: str, batch_id: int) -> dict[str, int]:
    """Store the earliest launch per day and device of one batch; return its launch and kept counts."""
    received, kept = Observation(), Observation()
    launches = L.launches(L.decode_logs(batch)).observe(received, F.count(F.lit(1)).alias("launches"))
    firsts = A.first_launches(launches).observe(kept, F.count(F.lit(1)).alias("kept"))
    sinks.write_partitioned_batch(firsts, table, batch_id, ["log_date"])
    return {"batch_id": batch_id, **received.get, **kept.get}


def start_daily_active_devices(
    app_log_stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    report: Callable[[dict[str, int]], None] = LOG.info,
) -> StreamingQuery:
    """Keep the daily-active-device table (folders ``log_date=D/batch_id=N``) up to date.

    The job holds no state: every batch stores its own earliest launches and
    readers take the earliest of all batches, so a launch counts for its day
    however late it lands. ``report`` gets each batch's launch rows and the
    rows kept of them.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        report(store_first_launches(batch, table, batch_id))

    return start(app_log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def earliest_stored(rows: DataFrame) -> DataFrame:
    """Per day and device, the earliest launch that any batch stored."""
    return sinks.latest_rows(rows, list(DAU_KEYS), [F.col("ts"), F.col("recv_id")], earliest=True)


def read_daily_active_devices(spark: SparkSession, table: str, first_day=None, last_day=None) -> DataFrame:
    """The daily-active table, optionally for UTC days ``first_day``..``last_day`` only.

    The day range prunes the ``log_date`` folders before any file is read.
    """
    stored = sinks.read_batches(spark, table, DAU_SCHEMA)
    if first_day is not None:
        first = parse_day(first_day)
        last = parse_day(last_day) if last_day is not None else first
        stored = stored.where(F.col("log_date").between(F.lit(first), F.lit(last)))
    return earliest_stored(stored).select(*DAU_COLUMNS)


NEW_DEVICE_SCHEMA = (
    "mid string, first_date date, ts bigint, recv_id bigint, uid string, os string, ch string, "
    "vs string, area string"
)


def upsert_new_devices(devices: DataFrame, collection: str, batch_id: int) -> None:
    """Store first launches in the new-device collection keyed by mid."""
    sinks.write_batch(devices, collection, batch_id)


def read_new_devices(spark: SparkSession, collection: str) -> DataFrame:
    """One document per device: the earliest first launch any batch stored."""
    stored = sinks.read_upserted(
        spark, collection, ["mid"], order=["ts", "recv_id"], earliest=True, schema=NEW_DEVICE_SCHEMA
    )
    return stored.select("mid", "first_date", "ts", "recv_id", "uid", "os", "ch", "vs", "area")


def start_hourly_dau_live(
    spark: SparkSession,
    app_log_stream: DataFrame,
    dau_table: str,
    hourly_table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-(day, hour) counts of first launches; a device moving to an earlier hour moves its count.

    Each batch adds to the daily-active table, then recounts the days it touched
    from that table and replaces those days' partitions of the hourly table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        store_first_launches(batch, dau_table, batch_id)
        rows = sinks.read_batches(spark, dau_table, DAU_SCHEMA)
        days = sinks.touched(rows.where(F.col(sinks.BATCH_COLUMN) == batch_id), "log_date")
        hourly = earliest_stored(rows.where(days)).groupBy("log_date", "log_hour").agg(
            F.count("*").alias("devices")
        )
        sinks.replace_partitions(hourly, hourly_table, ["log_date"])

    return start(app_log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_hourly_dau(spark: SparkSession, hourly_table: str) -> DataFrame:
    stored = sinks.read_batches(spark, hourly_table, "log_hour string, devices bigint, log_date date")
    return stored.select("log_date", "log_hour", "devices")


# ---- backfill -------------------------------------------------------------

def backfill_days(spark: SparkSession, archive: str, dau_table: str, first_day, last_day) -> None:
    """Rebuild the daily-active rows of ``first_day``..``last_day`` from the archive.

    Only those day folders of the table are replaced; other days stay as they
    were, and running the backfill twice gives the same table.
    """
    first, last = parse_day(first_day), parse_day(last_day)
    logs = read_archive(spark, archive, first, last).select(
        "recv_id", "received_at", F.col("value").alias("body")
    )
    rebuilt = A.first_launches(L.launches(L.decode_logs(logs))).where(
        F.col("log_date").between(F.lit(first), F.lit(last))
    )
    rebuilt = rebuilt.withColumn(sinks.BATCH_COLUMN, F.lit(BACKFILL_BATCH).cast("bigint")).persist()
    day = first
    while day <= last:
        # One day folder at a time: the folder is replaced whole, so rows the
        # stream stored for that day do not survive next to the rebuilt ones.
        (
            rebuilt.where(F.col("log_date") == F.lit(day))
            .drop("log_date")
            .write.mode("overwrite")
            .partitionBy(sinks.BATCH_COLUMN)
            .parquet(f"{dau_table}/log_date={day.isoformat()}")
        )
        day += dt.timedelta(days=1)
    rebuilt.unpersist()
