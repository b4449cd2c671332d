"""Named queries on database change-capture entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import changes as C
from storefront.plans import defaults
from storefront.session import use_utc
from storefront.sources.tables import read_table


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "change_records")


def change_messages(spark: SparkSession, data_dir: str, database: str = defaults.DATABASE) -> DataFrame:
    """The routed messages computed in one batch."""
    return C.change_feed_routing(change_records(spark, data_dir), database)


def change_routing_counts(spark: SparkSession, data_dir: str, database: str = defaults.DATABASE) -> DataFrame:
    return C.change_routing_counts(change_records(spark, data_dir), database)


_KEPT = """
  database = '""" + defaults.DATABASE + """' AND entry_type = 'ROWDATA' AND (
    (table_name = 'order_info' AND op = 'INSERT') OR (table_name = 'order_detail' AND op = 'INSERT')
    OR (table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')))
"""

CHANGE_ROUTING_COUNTS_SQL = f"""
SELECT database, table_name, entry_type, op, coalesce({_KEPT}, false) AS kept,
       COUNT(*)::BIGINT AS entries, SUM(len(rows))::BIGINT AS changed_rows
FROM change_records GROUP BY database, table_name, entry_type, op
"""

# Row ids only: the JSON text of each message is compared field by field in the tests.
CHANGE_MESSAGE_IDS_SQL = f"""
WITH kept AS (
  SELECT seq, CASE WHEN table_name = 'order_info' THEN 'order'
                   WHEN table_name = 'order_detail' THEN 'order_detail' ELSE 'user' END AS topic, rows
  FROM change_records WHERE {_KEPT}
),
r AS (SELECT seq, topic, unnest(rows) AS row, generate_subscripts(rows, 1) - 1 AS row_pos FROM kept)
SELECT seq, row_pos::INTEGER AS row_pos, topic,
       list_filter(row, lambda x: x.name = 'id')[-1].value AS row_id
FROM r
"""
