"""Queries without an exact SQL statement: accuracy bounds and round trips."""

import json
import math

from pyspark.sql import functions as F

from storefront.operators import activity as A
from storefront.operators import logs as L
from storefront.plans import activity
from tests.compare import data_dir


def test_approx_counts_within_five_percent(spark):
    d = data_dir("sf0.01")
    launches = activity.launch_rows(spark, d)
    exact = {r.log_date: r.n for r in launches.groupBy("log_date").agg(F.count_distinct("mid").alias("n")).collect()}
    for r in A.approx_daily_devices(launches).collect():
        assert abs(r.approx_devices - exact[r.log_date]) <= 0.05 * exact[r.log_date]
    logs = activity.device_log_rows(spark, d)
    exact_h = {(r.log_date, r.log_hour): r.accounts for r in A.hourly_active_accounts(logs).collect()}
    got = {(r.log_date, r.log_hour): r.approx_accounts for r in A.approx_hourly_active_accounts(logs).collect()}
    assert set(got) == set(exact_h)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact_h.items())
