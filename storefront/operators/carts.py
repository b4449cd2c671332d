"""Open carts: products that an account added and hasn't ordered since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.orders import earliest_per_id

CART = ["user_id", "sku_id"]


def cart_adds(actions: DataFrame) -> DataFrame:
    """Products put into carts: recv_id, user_id, sku_id, added_at. A receipt may come more than once."""
    adds = actions.where((F.col("evid") == F.lit("addCart")) & F.col("uid").isNotNull() & F.col("itemid").isNotNull())
    return adds.select("recv_id", F.col("uid").alias("user_id"), F.col("itemid").alias("sku_id"), F.col("received_at").alias("added_at"))


def touched_carts(orders: DataFrame, lines: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """Carts that new messages can change: those they name, and those that other copies of their ids name.

    `new` has the new rows of adds, orders and lines, which the stored orders and lines include.
    """
    heads = orders.select(F.col("id").alias("order_id"), "user_id")
    of_orders = heads.join(new["orders"].select(F.col("id").alias("order_id")), "order_id", "left_semi").join(lines, "order_id")
    of_lines = lines.join(new["lines"].select("id"), "id", "left_semi").join(heads, "order_id")
    return new["adds"].select(CART).unionByName(of_orders.select(CART)).unionByName(of_lines.select(CART)).dropna().distinct()


def carts(adds: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account and product: adds later than every order of it, with the first and last of them.

    Carts without such adds have a count of 0. A product is ordered when its order arrives, however late the line.
    """
    heads = earliest_per_id(orders, ["user_id"]).select(F.col("id").alias("order_id"), "user_id", F.col("arrived_at").alias("ordered_at"))
    ordered = earliest_per_id(lines, ["order_id", "sku_id"]).select("order_id", "sku_id").join(heads, "order_id")
    last = ordered.groupBy(CART).agg(F.max("ordered_at").alias("ordered_at"))
    time = F.when(F.col("ordered_at").isNull() | (F.col("added_at") > F.col("ordered_at")), F.col("added_at"))
    return adds.distinct().join(last, CART, "left").groupBy(CART).agg(
        F.count(time).alias("adds"), F.min(time).alias("first_added"), F.max(time).alias("last_added")
    )
