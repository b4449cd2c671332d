"""Return scores: against a plain count, on unseen days, and without any look ahead."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storefront.operators import returns as R
from storefront.plans import defaults
from storefront.plans.activity import launch_rows
from tests.compare import data_dir
from tests.rows import T0, at

DAY = 86_400


def brute_scores(launches, cutoff):
    """Scores from (mid, seconds) by going through every device at every earlier day."""
    days = defaultdict(set)
    for mid, seconds in launches:
        if seconds < cutoff:
            days[mid].add(min(-((seconds - cutoff) // DAY) - 1, R.OLDEST_DAY))
    seen, returned = Counter(), Counter()
    for own in days.values():
        for back in (3, 4, 5):
            if max(own) >= back:
                active = sum(back <= d < back + 7 for d in own)
                seen[active] += 1
                returned[active] += any(back - 3 <= d < back for d in own)
    overall = (returned.total() + 1) / (seen.total() + 2)
    return {
        mid: (returned[n] + 20 * overall) / (seen[n] + 20)
        for mid, own in days.items()
        for n in [sum(d < 7 for d in own)]
    }


def scores(spark, launches, cutoff):
    frame = spark.createDataFrame([(m, at(s)) for m, s in launches], "mid string, received_at timestamp")
    found = R.return_scores(frame, T0 + dt.timedelta(seconds=cutoff)).collect()
    assert len({r["mid"] for r in found}) == len(found)
    return {r["mid"]: r["return_probability"] for r in found}


def test_scores_equal_a_plain_count(spark):
    rng = random.Random(4)
    launches = [(f"mid_{rng.randrange(60)}", rng.randrange(14 * DAY)) for _ in range(400)]
    # Launches exactly at the cutoff and at day borders, one long ago, and repeats.
    cutoff = 11 * DAY + 3600
    launches += [("edge", cutoff - DAY), ("edge", cutoff - 4 * DAY), ("later", cutoff), ("old", -90 * DAY)] + launches[:20]
    expected = brute_scores(launches, cutoff)
    assert "later" not in expected
    assert scores(spark, launches, cutoff) == pytest.approx(expected)
    assert scores(spark, [x for x in launches if x[1] < cutoff], cutoff) == pytest.approx(expected)


def test_scores_without_a_past(spark):
    assert scores(spark, [("a", 10)], 20) == {"a": 0.5}
    assert scores(spark, [("a", 10)], 5) == {}


def test_scores_beat_one_score_for_all(spark):
    launches = launch_rows(spark, data_dir("sf0.1")).select("mid", "received_at").persist()
    cutoff = F.lit(defaults.RETURN_CUTOFF).cast("timestamp")
    at_or_after = (F.col("received_at") >= cutoff) & (F.col("received_at") < cutoff + F.expr("INTERVAL 3 DAYS"))
    came = launches.where(at_or_after).select("mid", F.lit(1.0).alias("came")).distinct()
    judged = R.return_scores(launches, defaults.RETURN_CUTOFF).join(came, "mid", "left").fillna(0.0, ["came"])
    error = F.avg((F.col("came") - F.col("return_probability")) ** 2)
    row = judged.agg(F.count(F.lit(1)).alias("n"), error.alias("error"), F.var_pop("came").alias("plain")).first()
    launches.unpersist()
    assert row["n"] >= 1000
    assert row["error"] < 0.97 * row["plain"]
