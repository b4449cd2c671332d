"""Idempotent sinks on plain Parquet folders.

A keyed table is a folder of ``batch_id=N`` sub-folders. Each write replaces
its own sub-folder, so a retried micro-batch rewrites the same files instead of
adding copies. Readers take the row of the highest batch per key, which turns
the folder into an upsert table without a table format. ``compact`` folds the
history into a new folder when it grows.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"
MAX_RECORDS_PER_FILE = 5_000_000  # splits the file of a very large partition value


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Replace the rows of one batch in a keyed table folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{BATCH_COLUMN}={int(batch_id)}")


def latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (), earliest: bool = False
) -> DataFrame:
    """One row per key.

    By default the row of the highest batch wins (cumulative aggregates, newest
    versions). With ``earliest`` the row with the smallest ``order`` values wins,
    whatever batch stored it (first messages).
    """
    cols = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    rank = [*order, F.col(BATCH_COLUMN)] if earliest else [F.col(BATCH_COLUMN), *order]
    packed = F.struct(*[r.alias(f"_o{i}") for i, r in enumerate(rank)], *[F.col(c) for c in cols])
    best = F.min(packed) if earliest else F.max(packed)
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def with_batch_column(schema: StructType | str) -> StructType:
    """A stored table's schema: the row schema plus the batch id."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if BATCH_COLUMN in schema.fieldNames():
        return schema
    return StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])


def read_batches(spark: SparkSession, table: str, schema: StructType | str | None = None) -> DataFrame:
    """Every stored row of a keyed table folder, with its batch id.

    With ``schema`` (row columns, partition columns included) a table that holds
    no rows, or that no batch has written yet, reads as empty.
    """
    if schema is None:
        return spark.read.parquet(table)
    schema = with_batch_column(schema)
    if not stored(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def stored(spark: SparkSession, path: str) -> bool:
    """True once something has been written under ``path``, in whatever store it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder)


def touched(rows: DataFrame, column: str) -> Column:
    """Condition that limits a stored table to the partition values of ``column`` in ``rows``.

    The values become literals, so folders are pruned before any file is read. Use it
    for days and hours, whose number is bounded by the time span of the input.
    """
    values = [r[0] for r in rows.select(column).distinct().collect()]
    return F.col(column).isin(values)


def near_in_time(rows: DataFrame, at: str, reach: dt.timedelta, day: str = "day") -> Column:
    """Condition that limits a table stored by ``day`` to the hours within ``reach`` of one of ``rows``.

    Days prune folders. Hours become bounds on ``at``: every batch has files of its own, so those of other
    hours are skipped by their statistics. Hours in a row are one span, however long the batch.
    """
    first, last = (F.floor(F.unix_seconds(t) / 3600) for t in (F.col(at) - reach, F.col(at) + reach))
    spans: list[list[int]] = []
    for (hour,) in sorted(rows.select(F.explode(F.sequence(first, last))).distinct().collect()):
        if spans and spans[-1][1] == hour:
            spans[-1][1] += 1
        else:
            spans.append([hour, hour + 1])

    def instant(hour: int) -> dt.datetime:
        return dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc)

    days = {instant(hour).date() for span in spans for hour in range(*span)}
    within = [(F.col(at) >= instant(a)) & (F.col(at) < instant(b)) for a, b in spans]
    return F.col(day).isin([*days]) & functools.reduce(Column.__or__, within, F.lit(False))


def read_upserted(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
    earliest: bool = False,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a keyed table folder as its current rows (see ``latest_rows``)."""
    df = read_batches(spark, table, schema)
    return latest_rows(df, keys, [F.col(c) for c in order], earliest)


def compact(spark: SparkSession, table: str, keys: Sequence[str], target: str) -> None:
    """Fold a keyed table folder into a new folder holding one batch of current rows."""
    write_batch(read_upserted(spark, table, keys), target, 0)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table)
    )


def write_partitioned_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str], fmt: str = "parquet"
) -> None:
    """Write one batch under ``<partition>=<value>/batch_id=N`` folders.

    Only the folders of this batch are replaced, so a retried batch rewrites its
    own files and every other batch stays as it is.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        # Small partition values are gathered into one file each; adaptive execution
        # deals a large one to several write tasks.
        .hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .format(fmt)
        .save(path)
    )


def archive_json_lines(df: DataFrame, path: str, batch_id: int, day_column: str = "dt") -> None:
    """Archive rows as JSON lines in one folder per day (``dt=<day>/batch_id=N``)."""
    write_partitioned_batch(df, path, batch_id, [day_column], fmt="json")


def publish(df: DataFrame, path: str, batch_id: int, topic_column: str = "topic") -> None:
    """Send each row to the topic named in its row; offline, one folder per topic."""
    write_partitioned_batch(df, path, batch_id, [topic_column])


def publish_to_broker(df: DataFrame, bootstrap_servers: str, topic_column: str = "topic") -> None:
    """Send (topic, value) rows to a broker; needs the Kafka connector on the classpath."""
    (
        df.selectExpr(f"{topic_column} AS topic", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )

