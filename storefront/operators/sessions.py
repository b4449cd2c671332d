"""Visits to the app: logs of one account on one device, split where it pauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
BLOCK_SECONDS = 6 * 3600
KEYS = ("mid", "uid")


def _paused(time: Column, before: Column, gap_seconds: float) -> Column:
    """Whether something is the first of its visit: nothing came before it, or too long ago."""
    return before.isNull() | (F.unix_micros(time) - F.unix_micros(before) > F.lit(int(gap_seconds * 1_000_000)))


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap_seconds: float) -> DataFrame:
    """Adds `visit`, counted up along `start` wherever more than the gap has passed since the `end` before."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    marked = rows.withColumn("first", _paused(F.col(start), F.lag(end).over(in_order), gap_seconds).cast("int"))
    return marked.withColumn("visit", F.sum("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("first")


def _joined(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys, "visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("launches").alias("launches"),
        F.sum("actions").alias("actions"),
    )


def app_sessions(device_logs: DataFrame, gap_seconds: float = GAP_SECONDS, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """One row per visit: mid, uid, its first and last log, and how many launches and actions it has.

    A log more than the gap after the one before it starts a visit. Receipts count once, and logs without an
    account form one group per device.

    A device's history isn't sorted as a whole: visits are found in blocks of time first. One with another
    on either side in its block is complete. Only the first and last of each block, two rows at most, may go on
    across a border and are put in order over all blocks.
    """
    logs = device_logs.select(
        "recv_id", *KEYS, "received_at", F.col("type").eqNullSafe(F.lit("startup")).cast("long").alias("launches")
    ).distinct()
    block = F.floor(F.unix_micros("received_at") / F.lit(block_seconds * 1_000_000)).alias("block")
    rows = logs.select(
        *KEYS, block, F.col("received_at").alias("session_start"), F.col("received_at").alias("session_end"),
        "launches", (1 - F.col("launches")).alias("actions"),
    )
    in_block = [*KEYS, "block"]
    parts = _joined(_numbered(rows, in_block, "session_start", "session_end", gap_seconds), in_block)
    last = F.max("visit").over(Window.partitionBy(*in_block))
    parts = parts.withColumn("inside", (F.col("visit") > 1) & (F.col("visit") < last))
    columns = [*KEYS, "session_start", "session_end", "launches", "actions"]
    borders = _numbered(parts.where(~F.col("inside")).select(*columns), list(KEYS), "session_start", "session_end", gap_seconds)
    return parts.where("inside").select(*columns).unionByName(_joined(borders, list(KEYS)).select(*columns))
