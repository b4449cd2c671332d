"""Order lines and their matching to orders by message arrival.

Orders and lines arrive on separate feeds; a line carries no time of its own,
so matching uses arrival times. Both sides count once per id (earliest
message). Arrival gaps are computed in microseconds, so the 300-second bound
is exact and inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.json import decimal_text, int_text
from storefront.operators.orders import decode_feed, earliest_per_id
from storefront.schemas import LINE_FIELDS, ORDER_FIELDS

MATCH_SECONDS = 300
ORDER_PAYLOAD = ("user_id", "province_id", "order_status", "create_time")
LINE_PAYLOAD = ("order_id", "sku_id", "sku_name", "order_price", "sku_num")


def gap_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds, truncated toward zero."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def within(line_arrival: Column, order_arrival: Column, seconds: int = MATCH_SECONDS) -> Column:
    """Both bounds included, exact to the microsecond."""
    return F.abs(F.unix_micros(line_arrival) - F.unix_micros(order_arrival)) <= F.lit(seconds * 1_000_000)


def order_messages(order_feed: DataFrame, payload=ORDER_PAYLOAD) -> DataFrame:
    """Every order message for matching: object values with an id, re-sent copies included."""
    d = decode_feed(order_feed, ORDER_FIELDS).where(F.col("is_object") & F.col("id").isNotNull())
    return d.select("msg_offset", "arrived_at", "id", *payload)


def order_heads(order_feed: DataFrame, payload=ORDER_PAYLOAD) -> DataFrame:
    """Orders for matching, one per id (earliest message).

    Columns: order_id, order_arrival, order_offset and the ``payload`` text fields.
    """
    e = earliest_per_id(order_messages(order_feed, payload), list(payload))
    return e.select(
        F.col("id").alias("order_id"),
        F.col("arrived_at").alias("order_arrival"),
        F.col("msg_offset").alias("order_offset"),
        *payload,
    )


def line_messages(line_feed: DataFrame, need_order: bool = False) -> DataFrame:
    """Every typed line message, re-sent copies included; price and quantity from trimmed text."""
    d = decode_feed(line_feed, LINE_FIELDS).where(F.col("is_object") & F.col("id").isNotNull())
    if need_order:
        d = d.where(F.col("order_id").isNotNull())
    return d.select(
        "msg_offset",
        "arrived_at",
        "id",
        "order_id",
        "sku_id",
        "sku_name",
        decimal_text(F.col("order_price")).alias("order_price"),
        int_text(F.col("sku_num")).alias("sku_num"),
    )


def order_lines(line_feed: DataFrame, need_order: bool = False) -> DataFrame:
    """Typed order lines, one per id (earliest message)."""
    e = earliest_per_id(line_messages(line_feed, need_order), list(LINE_PAYLOAD))
    return e.select("id", *LINE_PAYLOAD, F.col("arrived_at").alias("arrival_time"))


def line_side(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        "sku_id",
        "sku_name",
        "order_price",
        "sku_num",
        F.col("arrival_time").alias("line_arrival"),
    )


def matched_lines(orders: DataFrame, lines: DataFrame, seconds: int | None = MATCH_SECONDS) -> DataFrame:
    """Lines joined to their order; with ``seconds`` only arrivals that close, either first."""
    j = line_side(lines).join(orders, "order_id")
    if seconds is not None:
        j = j.where(within(F.col("line_arrival"), F.col("order_arrival"), seconds))
    return j.withColumn("gap_ms", gap_ms(F.col("line_arrival"), F.col("order_arrival")))


def order_line_pairs(orders: DataFrame, lines: DataFrame, seconds: int = MATCH_SECONDS) -> DataFrame:
    return matched_lines(orders, lines, seconds).select(
        "order_detail_id", "order_id", "order_arrival", "line_arrival", "gap_ms"
    )


def unmatched_order_lines(orders: DataFrame, lines: DataFrame, seconds: int = MATCH_SECONDS) -> DataFrame:
    """Lines the timed match loses: 'no_order' without an order, else 'too_far' with the gap."""
    j = line_side(lines).join(orders.select("order_id", "order_arrival"), "order_id", "left")
    gap = gap_ms(F.col("line_arrival"), F.col("order_arrival"))
    return j.where(
        F.col("order_arrival").isNull() | ~within(F.col("line_arrival"), F.col("order_arrival"), seconds)
    ).select(
        "order_detail_id",
        "order_id",
        F.when(F.col("order_arrival").isNull(), F.lit("no_order")).otherwise(F.lit("too_far")).alias("reason"),
        gap.alias("gap_ms"),
    )


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with its order status, plus orders that have no line; no time limit."""
    l = line_side(lines).select("order_detail_id", "order_id", "line_arrival", F.lit(True).alias("_l"))
    o = orders.select("order_id", "order_arrival", F.lit(True).alias("_o"))
    j = l.join(o, "order_id", "full_outer")
    status = (
        F.when(F.col("_l").isNull(), F.lit("order_only"))
        .when(F.col("_o").isNull(), F.lit("line_only"))
        .otherwise(F.lit("matched"))
    )
    return j.select("order_id", "order_detail_id", status.alias("status"), "order_arrival", "line_arrival")


def timed_reconciliation(pairs: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The matched ``pairs``, plus the lines and orders that are in none of them."""
    matched = pairs.select(
        "order_id", "order_detail_id", F.lit("matched").alias("status"), "order_arrival", "line_arrival"
    )
    lonely_lines = line_side(lines).join(pairs.select("order_detail_id"), "order_detail_id", "left_anti").select(
        "order_id", "order_detail_id", F.lit("line_only").alias("status"),
        F.lit(None).cast("timestamp").alias("order_arrival"), "line_arrival",
    )
    lonely_orders = orders.join(pairs.select("order_id"), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("string").alias("order_detail_id"), F.lit("order_only").alias("status"),
        "order_arrival", F.lit(None).cast("timestamp").alias("line_arrival"),
    )
    return matched.unionByName(lonely_lines).unionByName(lonely_orders)
