"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Dates and hours are UTC, shop wall-clock text is
# read as written, and adaptive execution re-plans joins and skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def builder(master: str | None = None, app_name: str = "storefront") -> SparkSession.Builder:
    """A session builder with the settings above; the caller adds cluster options."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in SESSION_DEFAULTS.items():
        b = b.config(key, value)
    b = b.config("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    b = b.config("spark.ui.showConsoleProgress", "false")
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so timestamps render as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs keep tables and stream "
            "checkpoints in that shared folder"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/storefront/{job}/{uuid.uuid4().hex}"
