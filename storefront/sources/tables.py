"""Reading the raw tables in batch and as streams.

Tables live as ``<data_dir>/<name>.parquet``. Batch reads go through the
Parquet source so column pruning and filter pushdown reach the scan. Streams
read the same files with the file source; a broker source with the same
columns (``read_topics``) replaces it in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront import schemas

TABLE_SCHEMAS = {
    "app_logs": schemas.APP_LOGS,
    "order_feed": schemas.FEED,
    "line_feed": schemas.FEED,
    "user_feed": schemas.FEED,
    "change_records": schemas.CHANGE_RECORDS,
    "search_docs": schemas.SEARCH_DOCS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one table.

    ``data_dir`` may hold the table as files (``<name>*.parquet``) or as a folder
    ``<name>.parquet`` of part files that keep arriving.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    if path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).isDirectory(path):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Subscribe to broker topics; yields (topic, value, timestamp) rows.

    Needs the Kafka connector on the classpath; not exercised by the tests.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .load()
        .selectExpr("topic", "CAST(value AS STRING) AS value", "timestamp")
    )
