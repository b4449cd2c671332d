"""Schemas of the raw tables and of the JSON messages they carry.

Every JSON field is read as text: a JSON number becomes its digits, a nested
value its JSON text, and absent or null gives null. Typed values are derived
afterwards with strict checks, so one bad field never hides a whole message.
"""

APP_LOGS = "recv_id bigint, received_at timestamp, body string"
FEED = "msg_offset bigint, arrived_at timestamp, value string"
CHANGE_RECORDS = (
    "seq bigint, database string, table_name string, entry_type string, op string, "
    "executed_at timestamp, rows array<array<struct<name:string,value:string>>>"
)
SEARCH_DOCS = (
    "_id string, _index string, name string, age int, class_id string, sex string, favo string"
)

# Fields of an app log body: launches and actions share the first six.
LOG_FIELDS = (
    "type", "mid", "uid", "appid", "area", "os", "ch", "vs",
    "evid", "pgid", "npgid", "itemid", "ts",
)
ORDER_FIELDS = (
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
)
LINE_FIELDS = ("id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num")
USER_FIELDS = (
    "id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
    "birthday", "gender", "create_time", "operate_time",
)

# Column order of the stored tables.
DAU_COLUMNS = (
    "log_date", "mid", "uid", "appid", "area", "os", "ch", "vs", "ts", "log_hour", "recv_id",
)
SALE_COLUMNS = (
    "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
    "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt",
)
