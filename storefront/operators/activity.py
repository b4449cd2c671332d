"""Daily active devices and account activity from decoded app logs.

Inputs are the outputs of ``logs.launches`` / ``logs.device_logs``. Counts of
distinct devices or accounts and earliest-row picks do not change when a
receipt is repeated, so these operators skip the per-receipt dedup shuffle
and let partial aggregation collapse hot devices before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.time import day_start, on_utc_days, parse_day, until_utc_day
from storefront.schemas import DAU_COLUMNS

FIRST_LAUNCH_FIELDS = ("uid", "appid", "area", "os", "ch", "vs", "log_hour")
HOURS = [f"{h:02d}" for h in range(24)]


def earliest(order: list[str], payload: list[str]) -> Column:
    """Aggregate picking the row with the smallest ``order`` values, carrying ``payload``."""
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))


def first_launches(launches: DataFrame) -> DataFrame:
    """The daily-active table: per (log_date, mid) the launch with the lowest ts, then recv_id."""
    agg = launches.groupBy("log_date", "mid").agg(
        earliest(["ts", "recv_id"], list(FIRST_LAUNCH_FIELDS)).alias("f")
    )
    return agg.select(
        *[F.col(c) if c in ("log_date", "mid") else F.col(f"f.{c}").alias(c) for c in DAU_COLUMNS]
    )


def launches_on(launches: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Launches received on UTC days ``first``..``last``; the range also prunes the scan."""
    last = last or first
    return launches.where(
        on_utc_days(F.col("received_at"), first, last)
        & F.col("log_date").between(F.lit(first), F.lit(last))
    )


def dau_total(launches: DataFrame, day) -> DataFrame:
    """Distinct devices launching on one UTC day; 0 when there are none."""
    d = parse_day(day)
    return launches_on(launches, d).agg(
        F.lit(d).alias("log_date"), F.count_distinct("mid").alias("dau")
    )


def first_launch_hours(launches: DataFrame, day) -> DataFrame:
    """Per device launching on the day, the UTC hour of its first launch that day."""
    d = parse_day(day)
    firsts = launches_on(launches, d).groupBy("mid").agg(
        F.min(F.struct("ts", "recv_id", "log_hour")).alias("f")
    )
    return firsts.select("mid", F.col("f.log_hour").alias("log_hour"))


def dau_hourly(launches: DataFrame, day) -> DataFrame:
    """Devices of one day counted by the hour of their first launch; empty hours absent."""
    return first_launch_hours(launches, day).groupBy("log_hour").agg(F.count("*").alias("devices"))


def hours_frame(spark: SparkSession) -> DataFrame:
    """The 24 two-digit hours '00'..'23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("log_hour"))


def fill_hours(spark: SparkSession, series: DataFrame, hour_col: str, value_cols: list[str]) -> DataFrame:
    """Expand a sparse hourly series to 24 rows; missing values become 0."""
    hours = hours_frame(spark).withColumnRenamed("log_hour", hour_col)
    joined = hours.join(series, hour_col, "left")
    return joined.select(hour_col, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols])


def cumulative_dau(spark: SparkSession, launches: DataFrame, day) -> DataFrame:
    """24 rows: devices first launching in each hour and the running total through it."""
    hourly = fill_hours(spark, dau_hourly(launches, day), "log_hour", ["devices"])
    # 24 rows in one window partition.
    running = Window.orderBy("log_hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        "log_hour",
        F.col("devices").cast("bigint").alias("devices"),
        F.sum("devices").over(running).cast("bigint").alias("cumulative"),
    )


def first_days(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the first UTC day it appears."""
    return rows.groupBy(key).agg(F.min("log_date").alias("first_date"))


def new_devices(launches: DataFrame) -> DataFrame:
    """Per day with launches: devices first seen that day and distinct devices launching."""
    new = first_days(launches, "mid").groupBy(F.col("first_date").alias("log_date")).agg(
        F.count("*").alias("new_devices")
    )
    active = launches.groupBy("log_date").agg(F.count_distinct("mid").alias("active_devices"))
    return active.join(new, "log_date", "left").select(
        "log_date", F.coalesce("new_devices", F.lit(0)).alias("new_devices"), "active_devices"
    )


def dedup_counts(launches: DataFrame) -> DataFrame:
    """Per day: launch rows received, distinct receipts, and devices kept by the DAU table."""
    return launches.groupBy("log_date").agg(
        F.count("*").alias("received_rows"),
        F.count_distinct("recv_id").alias("launches"),
        F.count_distinct("mid").alias("kept"),
    )


def with_account(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("uid").isNotNull())


def hourly_active_accounts(logs: DataFrame) -> DataFrame:
    """Distinct accounts per UTC day and hour, over logs with a device."""
    return with_account(logs).groupBy("log_date", "log_hour").agg(
        F.count_distinct("uid").alias("accounts")
    )


def new_accounts_daily(logs: DataFrame) -> DataFrame:
    """Per day with account logs: accounts whose earliest log falls on that day."""
    acc = with_account(logs)
    new = first_days(acc, "uid").groupBy(F.col("first_date").alias("log_date")).agg(
        F.count("*").alias("new_accounts")
    )
    days = acc.select("log_date").distinct()
    return days.join(new, "log_date", "left").select(
        "log_date", F.coalesce("new_accounts", F.lit(0)).alias("new_accounts")
    )


# log2 of the sketch's register count: relative standard error about 1.04 / 2^(14/2) = 0.8%.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable HLL sketch estimate of distinct values.

    Small sets are held as lists of hashed coupons, so counts of a few dozen
    are exact barring a full-hash collision; large sets switch to registers.
    Sketches of parts merge (``hll_union_agg``), so daily figures can roll up
    from stored hourly sketches.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_devices(launches: DataFrame) -> DataFrame:
    """Estimated distinct devices per day, from a mergeable HLL sketch."""
    return launches.groupBy("log_date").agg(distinct_estimate("mid").alias("approx_devices"))


def approx_hourly_active_accounts(logs: DataFrame) -> DataFrame:
    """Estimated distinct accounts per UTC day and hour, from a mergeable HLL sketch."""
    return with_account(logs).groupBy("log_date", "log_hour").agg(
        distinct_estimate("uid").alias("approx_accounts")
    )


def new_device_list(launches: DataFrame) -> DataFrame:
    """Each device's first launch ever: lowest ts, then recv_id."""
    payload = ["uid", "os", "ch", "vs", "area", "log_date"]
    agg = launches.groupBy("mid").agg(earliest(["ts", "recv_id"], payload).alias("f"))
    return agg.select(
        "mid",
        F.col("f.log_date").alias("first_date"),
        F.col("f.ts").alias("ts"),
        F.col("f.recv_id").alias("recv_id"),
        *[F.col(f"f.{c}").alias(c) for c in ("uid", "os", "ch", "vs", "area")],
    )


def unseen_launches(launches: DataFrame, cutoff) -> DataFrame:
    """Launches at or after ``cutoff`` whose (day, device) had no launch before it.

    Days are compared with themselves, so only the cutoff's own day can hold
    earlier launches that matter.
    """
    launches = launches.where(F.col("received_at") >= F.lit(day_start(cutoff.date())))
    c = F.lit(cutoff)
    seen = launches.where(F.col("received_at") < c).select("log_date", "mid").distinct()
    fresh = launches.where(F.col("received_at") >= c).select("recv_id", "log_date", "mid", "ts")
    return fresh.join(seen, ["log_date", "mid"], "left_anti").select("recv_id", "log_date", "mid", "ts").distinct()


def daily_trends(logs: DataFrame, day) -> DataFrame:
    """New accounts, launches and active accounts for a day and the day before, with change."""
    d = parse_day(day)
    prev = d - dt.timedelta(days=1)
    acc = with_account(logs).where(until_utc_day(F.col("received_at"), d))
    firsts = first_days(acc, "uid").where(F.col("first_date").between(F.lit(prev), F.lit(d)))
    new = firsts.groupBy(F.col("first_date").alias("log_date")).agg(F.count("*").alias("v"))
    recent = logs.where(
        on_utc_days(F.col("received_at"), prev, d) & F.col("log_date").between(F.lit(prev), F.lit(d))
    )
    started = recent.where(F.col("type") == F.lit("startup")).groupBy("log_date").agg(
        F.count_distinct("recv_id").alias("v")
    )
    active = recent.where(F.col("uid").isNotNull()).groupBy("log_date").agg(
        F.count_distinct("uid").alias("v")
    )
    parts = [("new_accounts", new), ("launches", started), ("active_accounts", active)]
    rows = None
    for i, (name, frame) in enumerate(parts):
        wide = frame.agg(
            F.lit(i).alias("seq"),
            F.lit(name).alias("metric"),
            F.coalesce(F.sum(F.when(F.col("log_date") == F.lit(d), F.col("v"))), F.lit(0)).alias("today"),
            F.coalesce(F.sum(F.when(F.col("log_date") == F.lit(prev), F.col("v"))), F.lit(0)).alias("yesterday"),
        )
        rows = wide if rows is None else rows.unionByName(wide)
    return rows.select(
        "metric",
        F.col("today").cast("bigint").alias("today"),
        F.col("yesterday").cast("bigint").alias("yesterday"),
        F.try_divide(F.col("today") - F.col("yesterday"), F.nullif(F.col("yesterday"), F.lit(0)))
        .cast("double")
        .alias("change"),
    )


def device_retention(launches: DataFrame) -> DataFrame:
    """Per first day of devices and day since then: how many of them launch the app again.

    Every device is reduced to the set of its active days, from which all distances are counted in one pass.
    """
    active = launches.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    each = active.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    counts = each.groupBy("first_date", "day").agg(F.count(F.lit(1)).alias("retained"))
    latest = counts.agg(F.max("day")).scalar()
    devices = counts.where(F.col("day") == F.col("first_date")).select("first_date", F.col("retained").alias("devices"))
    grid = devices.select("*", F.explode(F.sequence(F.col("first_date"), latest)).alias("day"))
    retained = F.coalesce("retained", F.lit(0).cast("long"))
    return grid.join(counts, ["first_date", "day"], "left").select(
        "first_date",
        F.datediff("day", "first_date").alias("day_number"),
        "devices",
        retained.alias("retained"),
        (retained / F.col("devices")).alias("retention"),
    )


def daily_device_sketches(launches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One small summary per day from which distinct devices of any set of days can be estimated."""
    return launches.groupBy("log_date").agg(F.hll_sketch_agg("mid", lg_k).alias("devices"))


def active_device_ranges(sketches: DataFrame, lengths: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Per day with launches and number of days that end with it: estimated distinct devices."""
    ends = sketches.select(
        "devices",
        F.explode(F.array(*[F.lit(n) for n in lengths])).alias("days"),
        "log_date",
    ).select("devices", "days", F.explode(F.sequence("log_date", F.date_add("log_date", F.col("days") - 1))).alias("last_day"))
    active = ends.join(sketches.select(F.col("log_date").alias("last_day")), "last_day", "left_semi")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double")
    return active.groupBy("last_day", "days").agg(estimate.alias("approx_devices"))
