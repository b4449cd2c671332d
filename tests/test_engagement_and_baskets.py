"""Visits, retention, baskets, coupons, buyer profiles and stored reports: against SQL and with hot keys."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storefront.operators import activity as A
from storefront.operators import baskets as B
from storefront.operators import logs as L
from storefront.operators import sessions as V
from storefront.plans import baskets, engagement
from tests.compare import data_dir, duck
from tests.rows import T0, app_logs, at, body


def test_active_devices_of_ranges_are_close(spark):
    data = data_dir("sf0.01")
    exact = {tuple(r[:2]): r[2] for r in duck(data).execute(engagement.ACTIVE_DEVICES_IN_RANGES_SQL).fetchall()}
    found = {(r["last_day"], r["days"]): r["approx_devices"] for r in engagement.active_device_ranges(spark, data).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def brute_visits(logs, gap):
    """Visits of (recv_id, seconds, mid, uid, type) by going through each account's logs in order."""
    own = defaultdict(set)
    for recv_id, seconds, mid, uid, kind in logs:
        own[mid, uid].add((seconds, recv_id, kind))
    visits = []
    for (mid, uid), times in own.items():
        last = -math.inf
        for seconds, _, kind in sorted(times, key=lambda x: x[:2]):
            if seconds - last > gap:
                visits.append([mid, uid, seconds, seconds, 0, 0])
            visits[-1][3] = last = seconds
            visits[-1][4 if kind == "startup" else 5] += 1
    return sorted(map(tuple, visits), key=str)


@pytest.mark.parametrize("gap", [60, 1800, 9000])
def test_visits_across_blocks_equal_brute_force(spark, gap):
    """One device has half of all logs; pauses of exactly the gap, ties and repeated receipts are among them."""
    rng = random.Random(gap)
    logs, now = [], 0
    for i in range(600):
        now += rng.choice([0, 1, 20, gap, gap + 1, 3 * gap])
        mid = "mid_0" if i % 2 else f"mid_{rng.randint(1, 20)}"
        logs.append((i, now, mid, rng.choice(["1", None]), rng.choice(["startup", "event"])))
    rows = app_logs(spark, [(i, s, body(mid=m, uid=u, type=t)) for i, s, m, u, t in logs + logs[:50]])
    found = V.app_sessions(L.device_logs(L.decode_logs(rows)), gap, block_seconds=3600).collect()
    start = T0.timestamp()
    got = [(r[0], r[1], *[round(x.replace(tzinfo=x.tzinfo or dt.timezone.utc).timestamp() - start) for x in r[2:4]], *r[4:]) for r in found]
    assert sorted(got, key=str) == brute_visits(logs, gap)


def test_a_very_large_basket_is_shared_out(spark):
    """All pairs of an order with 500 products, next to small ones; many join keys share them."""
    rng = random.Random(1)
    orders = {"big": {str(i) for i in range(500)}} | {f"o{i}": {str(rng.randint(0, 30)) for _ in range(3)} for i in range(60)}
    lines = [(order, sku) for order, own in orders.items() for sku in own] + [("big", "7"), ("big", None)]
    frame = spark.createDataFrame(lines, "order_id string, sku_id string")
    single = Counter(sku for own in orders.values() for sku in own)
    pairs = Counter(pair for own in orders.values() for pair in itertools.combinations(sorted(own), 2))
    found = {(r[0], r[1]): (r[2], round(r[3], 9)) for r in B.products_bought_together(frame, part_size=20).collect()}
    assert found == {(a, b): (n, round(n * len(orders) / single[a] / single[b], 9)) for (a, b), n in pairs.items()}


def test_orders_before_the_first_coupon_do_not_count(spark):
    """One product has many takers; only every third orders it afterwards."""
    takers = [(1, at(100 + i % 7), body(mid="m", type="event", evid="coupon", uid=str(i), itemid=5)) for i in range(300)]
    actions = L.actions(L.decode_logs(spark.createDataFrame(takers, "recv_id long, received_at timestamp, body string")))
    orders = [(f"o{i}", str(i), at(200 if i % 3 == 0 else 50)) for i in range(300)] + [("again", "0", at(300)), ("same", "1", at(101))]
    lines = [(order, "5") for order, _, _ in orders] + [("o0", "5"), ("o0", "6")]
    found = B.coupon_conversion(
        actions,
        spark.createDataFrame(orders, "order_id string, user_id string, order_arrival timestamp"),
        spark.createDataFrame(lines, "order_id string, sku_id string"),
    ).collect()
    assert [(r["sku_id"], r["takers"], r["buyers"], r["orders"]) for r in found] == [("5", 300, 101, 102)]


def test_retained_devices_add_up_to_active_ones(spark):
    launches = L.launches(L.decode_logs(spark.read.parquet(f"{data_dir('sf0.01')}/app_logs.parquet"))).persist()
    by_day = A.device_retention(launches).groupBy(F.expr("date_add(first_date, day_number)").alias("d")).agg(F.sum("retained"))
    active = launches.groupBy("log_date").agg(F.count_distinct("mid"))
    assert sorted(map(tuple, by_day.where("`sum(retained)` > 0").collect())) == sorted(map(tuple, active.collect()))
    launches.unpersist()
