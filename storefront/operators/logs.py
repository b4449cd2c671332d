"""App-log decoding, stamping, routing and ingestion monitoring.

Every operator takes the raw ``app_logs`` table (recv_id, received_at, body).
Rows that share a recv_id are exact copies of one receipt, and every derived
column is a function of the row, so operators that emit one row per receipt
drop copies with a keys-only ``distinct`` (a hash aggregation with map-side
combine) after projecting the few columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.json import integer_text, is_object, non_empty, parsed_once
from storefront.functions.time import epoch_millis, utc_date, utc_hour
from storefront.schemas import LOG_FIELDS

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
QUARANTINE = "quarantine"

STARTUP_COLUMNS = ("mid", "uid", "appid", "area", "os", "ch", "vs")
EVENT_COLUMNS = ("mid", "uid", "appid", "area", "os", "evid", "pgid", "npgid", "itemid")


def decode_logs(app_logs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse every body once into text fields plus receipt-time columns.

    Adds ``is_object``, the body fields as text, ``ts`` (received_at in epoch
    ms; the client's value is replaced), ``client_ts`` (the body's integer ts),
    ``log_date`` and ``log_hour`` (UTC, from received_at).
    """
    body = F.col("body")
    parsed = app_logs.select("recv_id", "received_at", "body", parsed_once(body, LOG_FIELDS).alias("_j"))
    fields = [F.col(f"_j.{f}").alias(f) for f in LOG_FIELDS if f != "ts"]
    out = parsed.select(
        "recv_id",
        "received_at",
        *(["body"] if keep_body else []),
        is_object(body, F.col("_j")).alias("is_object"),
        *fields,
        integer_text(F.col("_j.ts")).alias("client_ts"),
        epoch_millis(F.col("received_at")).alias("ts"),
        utc_date(F.col("received_at")).alias("log_date"),
        utc_hour(F.col("received_at")).alias("log_hour"),
    )
    return out


def is_launch() -> Column:
    return F.col("is_object") & (F.col("type") == F.lit(STARTUP_TOPIC))


def is_action() -> Column:
    return F.col("is_object") & ~F.col("type").eqNullSafe(F.lit(STARTUP_TOPIC))


def launches(decoded: DataFrame) -> DataFrame:
    """Launch rows with a device: object body, type exactly 'startup', non-empty mid."""
    return decoded.where(is_launch() & non_empty(F.col("mid")))


def actions(decoded: DataFrame) -> DataFrame:
    """Action rows with a device: object body, type not exactly 'startup', non-empty mid."""
    return decoded.where(is_action() & non_empty(F.col("mid")))


def device_logs(decoded: DataFrame) -> DataFrame:
    """Every decodable log with a device, launches and actions alike."""
    return decoded.where(F.col("is_object") & non_empty(F.col("mid")))


def startup_log_table(app_logs: DataFrame) -> DataFrame:
    """Typed launch records, one per receipt with an object body and type exactly 'startup'."""
    d = decode_logs(app_logs).where(is_launch())
    cols = ["recv_id", *STARTUP_COLUMNS, "ts", "client_ts", "log_date", "log_hour"]
    return d.select(*cols).distinct()


def event_log_table(app_logs: DataFrame) -> DataFrame:
    """Typed action records, one per receipt with an object body and any other type."""
    d = decode_logs(app_logs).where(is_action())
    cols = ["recv_id", *EVENT_COLUMNS, "ts", "client_ts", "log_date", "log_hour"]
    return d.select(*cols).distinct()


def reject_reason() -> Column:
    """First failing check of a log: 'bad_json', then 'no_mid'; null when it decodes."""
    return F.when(~F.col("is_object"), F.lit("bad_json")).when(
        ~non_empty(F.col("mid")), F.lit("no_mid")
    )


def log_rejects(app_logs: DataFrame) -> DataFrame:
    """Quarantine: receipts whose body is not a JSON object or has no device id."""
    d = decode_logs(app_logs, keep_body=True).withColumn("reason", reject_reason())
    return (
        d.where(F.col("reason").isNotNull())
        .select("recv_id", "received_at", "reason", "body")
        .distinct()
    )


def route(type_col: Column) -> Column:
    """Topic of a decodable log: 'startup' for type exactly 'startup', else 'event' (null too)."""
    return F.when(type_col.eqNullSafe(F.lit(STARTUP_TOPIC)), F.lit(STARTUP_TOPIC)).otherwise(
        F.lit(EVENT_TOPIC)
    )


def stamp(body: Column, ts_millis: Column) -> Column:
    """The JSON object with ``ts`` set to the receive time; every other field is kept as is.

    Of a field that the object repeats, the last value counts. Whole numbers too long for a
    variant are taken from a second parse that reads values as text.
    """
    texts = F.map_entries(F.from_json(body, "map<string,string>"))
    has_long_number = body.rlike("[0-9]{39}")

    def entry(field: Column) -> Column:
        key, value = field["key"], field["value"]
        name = F.to_json(F.array(key))
        long_text = F.element_at(F.filter(texts, lambda x: x["key"] == key), -1)["value"]
        text = F.when(has_long_number & (F.schema_of_variant(value) != "STRING"), long_text).otherwise(F.to_json(value))
        return F.concat(F.substring(name, F.lit(2), F.length(name) - 2), F.lit(":"), F.coalesce(text, F.lit("null")))

    def stamped(fields: Column) -> Column:
        kept = F.filter(
            fields,
            lambda x, i: (x["key"] != F.lit("ts"))
            & ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda y: y["key"] == x["key"]),
        )
        entries = F.concat(F.transform(kept, entry), F.array(F.concat(F.lit('"ts":'), ts_millis.cast("string"))))
        return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))

    # A lambda's argument is computed once, however often the lambda uses it.
    return F.transform(F.array(F.map_entries(F.from_json(body, "map<string,variant>"))), stamped)[0]


def stamp_and_route(decoded: DataFrame) -> DataFrame:
    """Stamped, routed logs of decoded rows whose body is a JSON object (copies kept).

    ``decoded`` must come from ``decode_logs(..., keep_body=True)``.
    """
    return decoded.where(F.col("is_object")).select(
        "recv_id",
        "received_at",
        route(F.col("type")).alias("topic"),
        F.col("log_date").alias("dt"),
        "ts",
        stamp(F.col("body"), F.col("ts")).alias("value"),
    )


def collect_logs(app_logs: DataFrame) -> DataFrame:
    """Stamped, routed logs: one per receipt whose body is a JSON object.

    Columns: recv_id, topic, dt (UTC day of receipt), ts (receipt epoch ms) and
    value (the stamped JSON object). Bodies that are not objects go to
    ``log_rejects`` instead.
    """
    stamped = stamp_and_route(decode_logs(app_logs, keep_body=True))
    return stamped.select("recv_id", "topic", "dt", "ts", "value").distinct()


def log_route_counts(app_logs: DataFrame) -> DataFrame:
    """Per UTC day and route: distinct receipts and distinct non-empty devices."""
    d = decode_logs(app_logs)
    routed = d.select(
        "recv_id",
        F.col("log_date").alias("day"),
        F.when(~F.col("is_object"), F.lit(QUARANTINE)).otherwise(route(F.col("type"))).alias("route"),
        F.when(F.col("is_object") & non_empty(F.col("mid")), F.col("mid")).alias("mid"),
    ).distinct()
    return routed.groupBy("day", "route").agg(
        F.count("*").alias("logs"), F.count_distinct("mid").alias("devices")
    )


def lateness(app_logs: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per receipt: how far it landed behind the latest earlier-landed receipt, in ms.

    Landing order is ascending recv_id. The running maximum of received_at is
    computed per block of ``block_size`` consecutive recv_ids, so no window ever
    holds more than one block, and the maxima of earlier blocks are added from
    a per-block summary (one row per block).
    """
    rows = (
        app_logs.select("recv_id", "received_at")
        .withColumn("block", F.floor(F.col("recv_id") / F.lit(block_size)))
        .repartition("block")
        .groupBy("block", "recv_id")
        .agg(F.max("received_at").alias("received_at"))
    )
    in_block = Window.partitionBy("block").orderBy("recv_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = rows.withColumn("prev_max", F.max("received_at").over(in_block))
    blocks = rows.groupBy("block").agg(F.max("received_at").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("block", F.max("block_max").over(before).alias("prior_max"))
    joined = local.join(prefix, "block", "left")
    latest = F.greatest(F.col("prev_max"), F.col("prior_max"))
    gap = F.floor((F.unix_micros(latest) - F.unix_micros(F.col("received_at"))) / F.lit(1000))
    return joined.select(
        "recv_id",
        "received_at",
        F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)).cast("bigint").alias("lateness_ms"),
    )


def late_arrival_profile(app_logs: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per UTC day: receipts, how many landed late, how many over 10 minutes, and the worst."""
    late = lateness(app_logs, block_size)
    return late.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("logs"),
        F.count_if(F.col("lateness_ms") > 0).alias("late_logs"),
        F.count_if(F.col("lateness_ms") > 600_000).alias("over_10_min"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )
