"""What customers buy: products ordered together, and orders that follow a coupon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of a large basket that one task pairs with the rest of it.
PRODUCTS_PER_PART = 200


def basket_products(lines: DataFrame) -> DataFrame:
    """The distinct products of every order: order_id, sku_id."""
    return lines.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()


def shared_baskets(baskets: DataFrame, basket: str, part_size: int = PRODUCTS_PER_PART) -> DataFrame:
    """Per pair of products, sku_a before sku_b as text: how many baskets hold both (`orders`).

    `baskets` has distinct pairs of the column `basket` and sku_id. A basket of more than `part_size` products is
    cut into parts. Each part is a join key of its own, so that several tasks share the pairs of one basket.
    """
    sizes = baskets.groupBy(basket).agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    sized = baskets.join(sizes, basket)
    own = sized.select(basket, F.col("sku_id").alias("sku_a"), F.pmod(F.xxhash64("sku_id"), "parts").alias("part"))
    others = sized.select(
        basket, F.col("sku_id").alias("sku_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    together = own.join(others, [basket, "part"]).where("sku_a < sku_b")
    return together.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))


def products_bought_together(lines: DataFrame, part_size: int = PRODUCTS_PER_PART) -> DataFrame:
    """Per pair of products in a basket: baskets holding both, and lift, how much more than by chance."""
    baskets = basket_products(lines)
    pairs = shared_baskets(baskets, "order_id", part_size)
    single = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("baskets"))
    a = single.select(F.col("sku_id").alias("sku_a"), F.col("baskets").alias("with_a"))
    b = single.select(F.col("sku_id").alias("sku_b"), F.col("baskets").alias("with_b"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders") * total / (F.col("with_a") * F.col("with_b"))
    return pairs.join(a, "sku_a").join(b, "sku_b").select("sku_a", "sku_b", "orders", lift.cast("double").alias("lift"))


def coupon_conversion(actions: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product with coupons: accounts that took one, those that then ordered it, and their orders.

    An order counts when it arrived at or after its buyer's first coupon for the product. First coupons and
    orders meet by product and account, so a product with very many takers is spread over all tasks.
    """
    coupons = actions.where((F.col("evid") == F.lit("coupon")) & F.col("uid").isNotNull() & F.col("itemid").isNotNull())
    takers = coupons.groupBy(F.col("itemid").alias("sku_id"), F.col("uid").alias("user_id")).agg(
        F.min("received_at").alias("first_coupon")
    )
    bought = basket_products(lines).join(orders.select("order_id", "user_id", "order_arrival"), "order_id")
    follows = F.col("order_arrival") >= F.col("first_coupon")
    by_taker = takers.join(bought, ["sku_id", "user_id"], "left").groupBy("sku_id", "user_id").agg(F.count_if(follows).alias("orders"))
    per_product = by_taker.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("takers"), F.count_if(F.col("orders") > 0).alias("buyers"), F.sum("orders").alias("orders")
    )
    return per_product.select("*", (F.col("buyers") / F.col("takers")).alias("conversion"))
