"""Open carts kept current from the streams of logs, orders and order lines.

The job holds no streaming state. Each batch stores its adds, orders and lines, and counts the carts that
these can change anew from all stored rows. So the order in which rows arrive doesn't matter, and a repeated
batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.operators import carts as C
from storefront.operators import lines as LN
from storefront.operators import logs as L
from storefront.sources import sinks
from storefront.streaming.runner import start

SCHEMAS = {
    "adds": "recv_id bigint, user_id string, sku_id string, added_at timestamp",
    "orders": "msg_offset bigint, arrived_at timestamp, id string, user_id string",
    "lines": "msg_offset bigint, arrived_at timestamp, id string, order_id string, sku_id string",
}
CART_SCHEMA = "user_id string, sku_id string, adds bigint, first_added timestamp, last_added timestamp"


def start_open_carts(
    spark: SparkSession, logs: DataFrame, order_stream: DataFrame, line_stream: DataFrame, out_dir: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store the three feeds' messages and the carts that each batch touches."""
    names = {"adds": ("recv_id", "received_at", "body"), "orders": ("msg_offset", "arrived_at", "value"), "lines": ("msg_offset", "arrived_at", "value")}
    streams = {"adds": logs, "orders": order_stream, "lines": line_stream}
    parts = [rows.select(*names[feed]).toDF("number", "at", "text").withColumn("feed", F.lit(feed)) for feed, rows in streams.items()]
    feeds = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        raw = {feed: batch.where(F.col("feed") == feed).select("number", "at", "text").toDF(*names[feed]) for feed in names}
        typed = {
            "adds": C.cart_adds(L.actions(L.decode_logs(raw["adds"]))),
            "orders": LN.order_messages(raw["orders"], ("user_id",)),
            "lines": LN.line_messages(raw["lines"], need_order=True).select("msg_offset", "arrived_at", "id", "order_id", "sku_id"),
        }
        for feed, rows in typed.items():
            sinks.write_batch(rows, f"{out_dir}/{feed}", batch_id)
        batch.unpersist()
        tables = {feed: sinks.read_batches(spark, f"{out_dir}/{feed}", schema) for feed, schema in SCHEMAS.items()}
        new = {feed: rows.where(F.col(sinks.BATCH_COLUMN) == batch_id) for feed, rows in tables.items()}
        stored = {feed: rows.drop(sinks.BATCH_COLUMN) for feed, rows in tables.items()}
        touched = C.touched_carts(stored["orders"], stored["lines"], new)
        adds = stored["adds"].join(touched, C.CART, "left_semi").select("recv_id", *C.CART, "added_at")
        sinks.write_batch(C.carts(adds, stored["orders"], stored["lines"]), f"{out_dir}/carts", batch_id)

    return start(feeds.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_open_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The carts that are open now."""
    return sinks.read_upserted(spark, f"{out_dir}/carts", C.CART, schema=CART_SCHEMA).where("adds > 0")
