import datetime as dt

from storefront.operators import activity as A
from storefront.operators import logs as L
from tests.rows import app_logs, body


def launches(spark, rows):
    return L.launches(L.decode_logs(app_logs(spark, rows)))


def test_first_launch_per_day_and_ties(spark):
    # One device at 10 s, 86399 s and 86400 s: the first launch of each UTC day is kept.
    rows = [
        (3, 10, body(type="startup", mid="m", uid="a")),
        (1, 86399, body(type="startup", mid="m", uid="b")),
        (2, 86400, body(type="startup", mid="m", uid="c")),
        (9, 86400, body(type="startup", mid="m", uid="d")),
    ]
    got = sorted((r.log_date.isoformat(), r.uid, r.recv_id) for r in A.first_launches(launches(spark, rows)).collect())
    assert got == [("2024-03-01", "a", 3), ("2024-03-02", "c", 2)]


def test_hourly_counts_first_hour_only(spark):
    rows = [
        (1, 9 * 3600, body(type="startup", mid="m")),
        (2, 15 * 3600, body(type="startup", mid="m")),
        (3, 15 * 3600, body(type="startup", mid="n")),
    ]
    got = {r.log_hour: r.devices for r in A.dau_hourly(launches(spark, rows), "2024-03-01").collect()}
    assert got == {"09": 1, "15": 1}
    cum = A.cumulative_dau(spark, launches(spark, rows), "2024-03-01").collect()
    assert len(cum) == 24 and cum[-1].cumulative == 2 and cum[9].devices == 1


def test_empty_day_counts_zero(spark):
    rows = [(1, 0, body(type="startup", mid="m"))]
    row = A.dau_total(launches(spark, rows), dt.date(2024, 3, 9)).collect()[0]
    assert row.dau == 0 and row.log_date == dt.date(2024, 3, 9)


def test_new_devices_and_unseen(spark):
    rows = [
        (1, 100, body(type="startup", mid="a")),
        (2, 86400 + 5, body(type="startup", mid="a")),
        (3, 86400 + 6, body(type="startup", mid="b")),
    ]
    got = sorted((r.log_date.isoformat(), r.new_devices, r.active_devices) for r in A.new_devices(launches(spark, rows)).collect())
    assert got == [("2024-03-01", 1, 1), ("2024-03-02", 1, 2)]
    cutoff = dt.datetime(2024, 3, 2, 0, 0, 5, 500000, tzinfo=dt.timezone.utc)
    unseen = [r.recv_id for r in A.unseen_launches(launches(spark, rows), cutoff).collect()]
    assert unseen == [3]
