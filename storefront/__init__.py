"""storefront: retail app-log and order-feed analytics on Spark DataFrames.

Raw inputs are the app logs a collector receives, the new-order, order-line and
user feeds, database change-capture entries and a search collection. The
library turns them into daily-active-device tables, revenue series, coupon-abuse
alerts, enriched sale rows, dashboard reports and search results, in batch and
on Structured Streaming.

Layout:
    functions/  column-expression helpers (JSON decoding, time, text, masking)
    sources/    table readers, stream sources and idempotent sinks
    operators/  DataFrame -> DataFrame operators, grouped by domain
    streaming/  Structured Streaming jobs built from the operators
    plans/      named queries of (spark, data_dir) with their default parameters
"""

__version__ = "0.1.0"
