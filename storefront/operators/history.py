"""Looking up what was known of a key at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def greatest_so_far(
    rows: DataFrame, history: DataFrame, key: str, time: str, value: Column, name: str, block_seconds: int = DAY_SECONDS
) -> DataFrame:
    """`rows` with one more column: the greatest `value` of the same key in `history` at or before the row's time.

    Both frames have the columns `key` and `time`; times aren't null. Rows and history are put in one order, so
    a row never meets all entries of its key. Each task orders one block of time of one key. What earlier blocks
    hold is summed up in a single entry each, so a key with very many rows is shared by several tasks. Rows
    without a key, or without an earlier entry, get null.
    """
    seconds = F.floor(F.unix_seconds(time) / block_seconds)
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(4096))).otherwise(seconds)
    entries = history.where(F.col(key).isNotNull()).select(key, time, seconds.alias("_block"), value.alias(name))
    asked = rows.select(key, time, spread.alias("_block"), F.struct(*rows.columns).alias("_row"))
    events = entries.unionByName(asked, allowMissingColumns=True)

    block = Window.partitionBy(key, "_block").orderBy(time, F.col("_row").isNotNull())
    in_block = F.max(name).over(block.rowsBetween(Window.unboundedPreceding, 0))
    found = events.withColumn(name, in_block).where(F.col("_row").isNotNull())

    blocks = entries.groupBy(key, "_block").agg(F.max(name).alias("_value"))
    wanted = asked.where(F.col(key).isNotNull()).select(key, "_block").distinct()
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = wanted.join(blocks, [key, "_block"], "full").select(key, "_block", F.max("_value").over(before).alias("_earlier"))
    joined = found.join(earlier.where(F.col("_earlier").isNotNull()), [key, "_block"], "left")
    return joined.select("_row.*", F.greatest(name, "_earlier").alias(name))
