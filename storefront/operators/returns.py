"""How likely devices are to come back, learnt from their own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import DAY_MICROS, parse_instant

OLDEST_DAY = 62  # days before the cutoff that fit a long; earlier ones count as this one


def active_days(launches: DataFrame, cutoff) -> DataFrame:
    """Per device launched before ``cutoff``: its active days as bits, bit 0 for the 24 hours up to the cutoff."""
    end = F.lit(parse_instant(cutoff))
    before = F.unix_micros(end) - F.unix_micros("received_at") - 1
    day = F.least(F.floor(before / DAY_MICROS), F.lit(OLDEST_DAY)).cast("int")
    seen = launches.where(F.col("received_at") < end)
    return seen.groupBy("mid").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), day)).alias("days"))


def return_scores(
    launches: DataFrame, cutoff, ahead: int = 3, history: int = 7, past_cutoffs: int = 3, prior: float = 20.0
) -> DataFrame:
    """Per device launched before ``cutoff``: the chance that it launches within ``ahead`` days from then.

    Devices are told apart by the number of active days among the last ``history``. How often each number was
    followed by a return is counted at ``past_cutoffs`` earlier days, the latest of them ``ahead`` days before
    the cutoff, so later launches play no part. Rare numbers lean towards the overall rate, which weighs as
    much as ``prior`` devices; without any past the score is one half.
    """
    devices = active_days(launches, cutoff)

    def earlier(days_back: Column) -> Column:
        return F.call_function("shiftright", F.col("days"), days_back)

    def active(days: Column, length: int) -> Column:
        return F.bit_count(days.bitwiseAND(F.lit((1 << length) - 1)))

    back = F.col("days_back")
    past = devices.select("days", F.explode(F.sequence(F.lit(ahead), F.lit(ahead + past_cutoffs - 1))).alias("days_back"))
    counted = (
        past.where(earlier(back) != 0)
        .groupBy(active(earlier(back), history).alias("active"))
        .agg(F.count(F.lit(1)).alias("devices"), F.count_if(active(earlier(back - ahead), ahead) > 0).alias("returned"))
    )
    returned, seen = (F.coalesce(F.sum(c), F.lit(0)) for c in ("returned", "devices"))
    overall = counted.agg((returned + 1) / (seen + 2)).scalar()
    # At most history + 1 rows are sent to the devices.
    known = devices.withColumn("active", active(F.col("days"), history)).join(F.broadcast(counted), "active", "left")
    score = (F.coalesce("returned", F.lit(0)) + prior * overall) / (F.coalesce("devices", F.lit(0)) + prior)
    return known.select("mid", score.alias("return_probability"))
