"""Named queries on baskets, coupons and the buyers behind orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.time import shop_time
from storefront.operators import baskets as B
from storefront.operators import lines as LN
from storefront.operators import logs as L
from storefront.operators import orders as O
from storefront.operators import users as U
from storefront.plans.decoding_sql import APP_LOGS_CTE
from storefront.plans.logs import app_logs
from storefront.plans.sales import SALES_CTE
from storefront.session import new_run_dir, use_utc
from storefront.sources.tables import read_table, stream_table
from storefront.streaming.carts import read_open_carts, start_open_carts
from storefront.streaming.runner import finish


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, with their count and lift."""
    messages = LN.line_messages(_feed(spark, data_dir, "line_feed"), need_order=True).where(F.col("sku_id").isNotNull())
    return B.products_bought_together(O.earliest_per_id(messages, ["order_id", "sku_id"]))


def coupon_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takers of each product's coupons and those of them that ordered it afterwards."""
    actions = L.actions(L.decode_logs(app_logs(spark, data_dir)))
    orders = LN.order_heads(_feed(spark, data_dir, "order_feed"), ("user_id",))
    lines = O.earliest_per_id(LN.line_messages(_feed(spark, data_dir, "line_feed"), need_order=True), ["order_id", "sku_id"])
    return B.coupon_conversion(actions, orders, lines)


def order_buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its buyer's gender, level and age at that time."""
    messages = LN.order_messages(_feed(spark, data_dir, "order_feed"), ("user_id", "create_time"))
    timed = messages.withColumn("create_time", shop_time(F.col("create_time"))).where(F.col("create_time").isNotNull())
    orders = O.earliest_per_id(timed, ["user_id", "create_time"])
    return U.profiles_at(orders, U.user_versions(_feed(spark, data_dir, "user_feed")))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's products in the cart that it hasn't ordered since, kept by a stream of three feeds."""
    use_utc(spark)
    run = new_run_dir(spark, "open_carts")
    feeds = [stream_table(spark, data_dir, name) for name in ("app_logs", "order_feed", "line_feed")]
    finish(start_open_carts(spark, *feeds, run, f"{run}/_checkpoint"))
    return read_open_carts(spark, run)


_LINES = """
basket_lines AS (
  SELECT order_id, sku_id FROM l_msgs WHERE is_object AND id IS NOT NULL AND order_id IS NOT NULL {more}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, msg_offset) = 1
),
items AS (SELECT DISTINCT order_id, sku_id FROM basket_lines WHERE sku_id IS NOT NULL)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {SALES_CTE}, {_LINES.format(more="AND sku_id IS NOT NULL")},
single AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*)::BIGINT AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, orders, orders * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.sku_id = sku_a JOIN single b ON b.sku_id = sku_b
"""

COUPON_CONVERSION_SQL = f"""
WITH {APP_LOGS_CTE}, {SALES_CTE}, {_LINES.format(more="")},
takers AS (
  SELECT itemid AS sku_id, uid, min(received_at) AS first_coupon FROM actions
  WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
),
bought AS (
  SELECT t.sku_id, uid, h.order_id FROM takers t JOIN items i ON i.sku_id = t.sku_id
  JOIN heads h ON h.order_id = i.order_id AND h.user_id = t.uid AND h.order_arrival >= t.first_coupon
)
SELECT sku_id, count(DISTINCT t.uid)::BIGINT AS takers, count(DISTINCT b.uid)::BIGINT AS buyers,
       count(DISTINCT b.order_id)::BIGINT AS orders, count(DISTINCT b.uid) / count(DISTINCT t.uid) AS conversion
FROM takers t LEFT JOIN bought b USING (sku_id) GROUP BY sku_id
"""

ORDER_BUYER_PROFILES_SQL = f"""
WITH {SALES_CTE},
placed AS (
  SELECT id, user_id, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS at FROM o_msgs
  WHERE is_object AND id IS NOT NULL AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, msg_offset) = 1
),
profile AS (
  SELECT id, gender, user_level, msg_offset, try_strptime(operate_time, '%Y-%m-%d %H:%M:%S') AS since,
         CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(birthday AS DATE) END AS birthday
  FROM u_msgs WHERE is_object AND id IS NOT NULL
)
SELECT o.id AS order_id, o.user_id, o.at AS create_time, gender AS user_gender,
       floor((o.at::DATE - birthday) / 365)::INTEGER AS user_age, user_level, msg_offset AS profile_offset
FROM placed o LEFT JOIN profile p ON p.id = o.user_id AND (since IS NULL OR since <= o.at)
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY since DESC NULLS LAST, msg_offset DESC) = 1
"""

OPEN_CARTS_SQL = f"""
WITH {APP_LOGS_CTE}, {SALES_CTE}, {_LINES.format(more="")},
adds AS (
  SELECT DISTINCT recv_id, uid AS user_id, itemid AS sku_id, received_at FROM actions
  WHERE evid = 'addCart' AND uid IS NOT NULL AND itemid IS NOT NULL
),
ordered AS (SELECT user_id, sku_id, max(order_arrival) AS at FROM items JOIN heads USING (order_id) GROUP BY ALL)
SELECT a.user_id, a.sku_id, count(*)::BIGINT AS adds, min(received_at) AS first_added, max(received_at) AS last_added
FROM adds a LEFT JOIN ordered o ON o.user_id = a.user_id AND o.sku_id = a.sku_id
WHERE o.at IS NULL OR received_at > o.at GROUP BY ALL
"""
