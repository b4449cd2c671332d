"""New-order feed: validation, typing, de-identification and revenue aggregates.

An order message is accepted when its value is a JSON object with an id, a
valid 'yyyy-MM-dd HH:mm:ss' create_time and a decimal total_amount. A re-sent
id counts once, with its earliest message. Creation day and hour are read
from create_time as written; revenue is gross order value at creation, so
every status counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.json import decimal_text, is_object, parsed_once
from storefront.functions.masking import mask_phone
from storefront.functions.time import parse_day, shop_date, shop_hour, shop_time
from storefront.schemas import ORDER_FIELDS

REVENUE_COLUMNS = (
    "id", "user_id", "province_id", "order_status", "payment_way", "total_amount",
    "create_time", "create_date", "create_hour", "consignee_tel_masked", "arrived_at",
)


def decode_feed(feed: DataFrame, fields) -> DataFrame:
    """Parse a feed's message values into text fields; adds ``is_object``."""
    parsed = feed.select(
        "msg_offset", "arrived_at", "value", parsed_once(F.col("value"), fields).alias("_j")
    )
    return parsed.select(
        "msg_offset",
        "arrived_at",
        "value",
        is_object(F.col("value"), F.col("_j")).alias("is_object"),
        *[F.col(f"_j.{f}").alias(f) for f in fields],
    )


def earliest_per_id(rows: DataFrame, payload: list[str], key: str = "id") -> DataFrame:
    """One row per id: the message with the earliest arrived_at, then the lowest msg_offset."""
    best = F.min(F.struct("arrived_at", "msg_offset", *payload))
    return rows.groupBy(key).agg(best.alias("_m")).select(
        key, "_m.arrived_at", "_m.msg_offset", *[f"_m.{c}" for c in payload]
    )


def reject_reason() -> Column:
    """First failing check of an order message, or null when it is accepted."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .when(shop_time(F.col("create_time")).isNull(), F.lit("bad_create_time"))
        .when(decimal_text(F.col("total_amount")).isNull(), F.lit("bad_amount"))
    )


def order_rejects(order_feed: DataFrame) -> DataFrame:
    """Messages that cannot be stored, each under its own offset, with the first failing reason."""
    d = decode_feed(order_feed, ORDER_FIELDS).withColumn("reason", reject_reason())
    return d.where(F.col("reason").isNotNull()).select("msg_offset", "arrived_at", "reason", "value")


def typed_orders(decoded: DataFrame) -> DataFrame:
    """Accepted messages with typed amount, creation time, day and hour, and a masked phone."""
    ok = decoded.where(reject_reason().isNull())
    return ok.select(
        "msg_offset",
        "arrived_at",
        "id",
        "user_id",
        "province_id",
        "order_status",
        "payment_way",
        decimal_text(F.col("total_amount")).alias("total_amount"),
        shop_time(F.col("create_time")).alias("create_time"),
        shop_date(F.col("create_time")).alias("create_date"),
        shop_hour(F.col("create_time")).alias("create_hour"),
        mask_phone(F.col("consignee_tel")).alias("consignee_tel_masked"),
    )


def accepted_orders(order_feed: DataFrame, columns: Sequence[str] = REVENUE_COLUMNS) -> DataFrame:
    """The orders table: one typed, de-identified row per accepted id (earliest message).

    Only ``columns`` go through the shuffle that finds the earliest messages.
    """
    typed = typed_orders(decode_feed(order_feed, ORDER_FIELDS))
    payload = [c for c in columns if c not in ("id", "arrived_at")]
    return earliest_per_id(typed, payload).select(*columns)


def gmv_total(orders: DataFrame, day) -> DataFrame:
    """Gross order value and order count created on one day; null value when there are none."""
    d = parse_day(day)
    return orders.where(F.col("create_date") == F.lit(d)).agg(
        F.lit(d).alias("create_date"),
        F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"),
        F.count("*").alias("orders"),
    )


def gmv_hourly(orders: DataFrame, day) -> DataFrame:
    """Order value per creation hour of one day; hours without orders are absent."""
    d = parse_day(day)
    return (
        orders.where(F.col("create_date") == F.lit(d))
        .groupBy("create_hour")
        .agg(F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"))
    )


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Order count and value per creation day and hour."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"),
    )


def province_revenue_daily(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Order count and value per creation day and province, with the province name."""
    per = orders.groupBy("create_date", "province_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("order_amount"),
    )
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return per.join(names, "province_id", "left").select(
        "create_date", "province_id", "province_name", "orders", "order_amount"
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of value per creation day.

    ``accuracy`` bounds the rank error at 1/accuracy of the day's orders.
    """
    amount = F.col("total_amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9], accuracy)
    return orders.groupBy("create_date").agg(F.count("*").alias("orders"), q.alias("_q")).select(
        "create_date",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )
