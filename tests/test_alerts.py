import random

import pytest
from pyspark.sql import functions as F
from tests.compare import spark_rows
from storefront.operators import alerts as AL
from storefront.operators import logs as L
from tests.rows import app_logs, body


def actions(spark, rows):
    return AL.action_rows(L.actions(L.decode_logs(app_logs(spark, rows))))


def coupon(recv, sec, uid, mid="m", evid="coupon", item=1):
    return (recv, sec, body(type="event", mid=mid, uid=uid, evid=evid, itemid=item))


def test_three_accounts_fire_ten_windows_one_alert(spark):
    acts = actions(spark, [coupon(1, 0, "a"), coupon(2, 1, "b"), coupon(3, 2, "c")])
    activity = AL.window_activity(acts)
    fired = AL.coupon_alert_windows(activity).collect()
    assert sorted(int(r.window_end.timestamp()) % 86400 for r in fired) == list(range(3, 31, 3))
    alerts = AL.coupon_alerts(activity).collect()
    assert len(alerts) == 1 and alerts[0].ts % 86_400_000 == 30_000 and alerts[0].uids == ["a", "b", "c"]


def test_burst_across_minute_boundary_gives_two_alerts(spark):
    acts = actions(spark, [coupon(1, 45, "a"), coupon(2, 46, "b"), coupon(3, 47, "c")])
    alerts = sorted(r.ts % 86_400_000 for r in AL.coupon_alerts(AL.window_activity(acts)).collect())
    assert alerts == [57_000, 75_000]


def test_click_suppresses_and_bounds_are_exclusive(spark):
    clicked = actions(spark, [coupon(1, 0, "a"), coupon(2, 1, "b"), coupon(3, 2, "c"), coupon(4, 2, "d", evid="clickItem")])
    act = AL.window_activity(clicked)
    assert AL.coupon_alert_windows(act).count() == 0
    assert AL.suppressed_alert_windows(act).count() == 10
    spread = actions(spark, [coupon(1, 0, "a"), coupon(2, 15, "b"), coupon(3, 30, "c")])
    assert AL.coupon_alert_windows(AL.window_activity(spread)).count() == 0
    cart = actions(spark, [coupon(1, 0, "a"), coupon(2, 1, "b"), coupon(3, 2, "c", evid="addCart")])
    assert AL.coupon_alert_windows(AL.window_activity(cart)).count() == 0


def test_clusters_match_union_find(spark):
    rnd = random.Random(7)
    pairs = [(f"u{rnd.randrange(40)}", f"d{rnd.randrange(25)}") for _ in range(60)]
    rows = [(i, i, body(type="event", mid=m, uid=u)) for i, (u, m) in enumerate(pairs)]
    logs = L.device_logs(L.decode_logs(app_logs(spark, rows)))
    got = {r.uid: (r.cluster_id, r.cluster_size, r.devices) for r in AL.account_device_clusters(logs).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, m in pairs:
        parent[find(("u", u))] = find(("m", m))
    groups = {}
    for u, m in pairs:
        groups.setdefault(find(("u", u)), (set(), set()))
        groups[find(("u", u))][0].add(u)
        groups[find(("u", u))][1].add(m)
    want = {}
    for members, devices in groups.values():
        for u in members:
            want[u] = (min(members), len(members), len(devices))
    assert got == want


def test_judged_windows_equal_filtered_full_activity(spark):
    # Made-up bursts: a few devices, accounts and actions around pane boundaries, with copies.
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        mid = f"m{rnd.randrange(4)}"
        sec = rnd.choice([0, 2.999, 3, 29.999, 30, 33]) + rnd.randrange(0, 120)
        evid = rnd.choice(["coupon", "coupon", "coupon", "clickItem", "addCart", None])
        rows.append((i, sec, body(type="event", mid=mid, uid=str(rnd.randrange(8)), evid=evid, itemid=rnd.randrange(5))))
    rows += rows[:20]
    acts = actions(spark, rows)
    full = AL.window_activity(acts).where("size(uids) >= 3")
    got = sorted(tuple(r) for r in AL.judged_windows(acts).collect())
    want = sorted(tuple(r) for r in full.collect())
    assert got == want and len(want) > 0


def test_a_long_chain_of_accounts_is_one_cluster(spark):
    # Made up: account i shares a device with account i + 1.
    links = spark.range(3000).select(
        F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("uid"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("mid"),
    )
    rows = AL.account_device_clusters(links)
    assert [tuple(r) for r in rows.select("cluster_id", "cluster_size", "devices").distinct().collect()] == [("0", 3001, 3000)]


def test_judging_windows_without_events_gives_the_same_verdicts(spark, sf001):
    actions = AL.action_rows(L.actions(L.decode_logs(spark.read.parquet(f"{sf001}/app_logs.parquet"))))
    full, light = AL.judged_windows(actions), AL.judged_windows(actions, events=False)
    assert spark_rows(full.select(light.columns)) == spark_rows(light)
    assert "received_at" not in light.columns and "events" not in light.columns


def test_alert_history_counts_later_clicks_as_cancelled(spark, sf001):
    # Coupons at 0, 1 and 2 s: ten windows fire; the click at 10 s lies in those that end after it.
    rows = [coupon(1, 0, "a"), coupon(2, 1, "b"), coupon(3, 2, "c"), coupon(4, 10, "d", evid="clickItem")]
    [row] = AL.alert_minute_history(actions(spark, rows)).collect()
    assert (row.mid, row.fired, row.cancelled) == ("m", 10, 7)
    early = [*rows, coupon(5, 2, "e", evid="clickItem")]
    assert AL.alert_minute_history(actions(spark, early)).count() == 0
    # Fired alerts that stay are exactly the kept alerts.
    acts = AL.action_rows(L.actions(L.decode_logs(spark.read.parquet(f"{sf001}/app_logs.parquet"))))
    kept = AL.alert_minute_history(acts).where("fired > cancelled").select(AL.alert_id(F.col("mid"), F.col("minute")))
    assert spark_rows(kept) == spark_rows(AL.coupon_alerts(AL.judged_windows(acts)).select("_id"))


@pytest.mark.parametrize("min_accounts", [1, 3])
def test_alerts_from_judged_starts_equal_those_of_all_windows(spark, min_accounts):
    # Made-up bursts of few accounts, so that windows with and without clicks lie in the same minutes; some before 1970.
    rnd = random.Random(13)
    rows = []
    for i in range(500):
        evid = rnd.choice(["coupon"] * 8 + ["addCart", "clickItem", None])
        uid = rnd.choice([None, *"abcdef"])
        rows.append((i, rnd.choice([0, 2.999, 3, 29.999]) + rnd.randrange(0, 900), body(type="event", mid=f"m{rnd.randrange(3)}", uid=uid, evid=evid, itemid=i % 5)))
    recent = actions(spark, rows + rows[:20])
    for acts in (recent, recent.withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 60 YEARS"))):
        full = AL.window_activity(acts)
        judged = AL.judged_starts(acts, min_accounts)
        windows = full.where(F.size("uids") >= min_accounts).select("mid", F.unix_seconds("window_start") / 3, F.col("clicks") > 0)
        assert spark_rows(judged) == spark_rows(windows)
        want = spark_rows(AL.coupon_alerts(full, min_accounts))
        assert spark_rows(AL.alerts_of(acts, AL.latest_firing(judged), min_accounts)) == want and want
