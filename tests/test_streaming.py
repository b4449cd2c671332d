import os
import shutil

import pytest
from pyspark.sql import functions as F
from storefront.sources import sinks
from storefront.sources.tables import stream_table
from tests.compare import data_dir


def split_table(spark, src_dir, name, dest, parts):
    """Write a table as ``parts`` files in landing order, so a stream reads it in several batches."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    key = next(c for c in ("recv_id", "msg_offset", "seq") if c in df.columns)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        tmp = os.path.join(dest, f"_tmp_{name}_{i}")
        part.coalesce(1).write.parquet(tmp)
        f = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, f), os.path.join(dest, f"{name}-{i:03d}.parquet")))
    return paths


def land(pairs):
    """Move split files into the landing folder in order, with increasing modification times.

    The file source reads files oldest first.
    """
    base = 1_700_000_000
    for i, (tmp, final) in enumerate(pairs):
        shutil.copy(tmp, final)
        os.utime(final, (base + i, base + i))


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.001")


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    one = spark.createDataFrame([("k", 1)], "key string, v int")
    two = spark.createDataFrame([("k", 2)], "key string, v int")
    sinks.write_batch(one, table, 0)
    sinks.write_batch(two, table, 1)
    sinks.write_batch(two, table, 1)
    rows = sinks.read_upserted(spark, table, ["key"]).collect()
    assert [(r.key, r.v) for r in rows] == [("k", 2)]


def test_tables_stored_as_folders_stream_like_files(spark, sf001, scratch):
    from storefront.sources.tables import read_table, stream_table

    read_table(spark, sf001, "order_feed").repartition(3).write.parquet(f"{scratch}/order_feed.parquet")
    counts = []
    for folder in (sf001, scratch):
        rows = []
        query = (
            stream_table(spark, folder, "order_feed")
            .writeStream.trigger(availableNow=True)
            .option("checkpointLocation", f"{scratch}/checkpoint-{len(counts)}")
            .foreachBatch(lambda batch, _: rows.append(batch.count()))
            .start()
        )
        query.awaitTermination()
        counts.append(sum(rows))
    assert counts[0] == counts[1] > 0
