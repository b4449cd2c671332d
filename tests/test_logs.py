import json

from pyspark.sql import functions as F

from storefront.operators import logs as L
from tests.rows import app_logs, body


def test_routing_of_types_and_quarantine(spark):
    logs = app_logs(spark, [
        (1, 0, body(type="startup", mid="m1", uid=44, ts=5)),
        (2, 1, body(type="event", mid="m1", evid="coupon")),
        (3, 2, body(type="Startup", mid="m1")),
        (4, 3, body(mid="m1")),
        (5, 4, '{"type":"ev'),       # truncated JSON, made up for the test
        (6, 5, None),
        (7, 6, "[1, 2]"),
        (8, 7, body(type="startup", mid="")),
        (8, 7, body(type="startup", mid="")),  # exact copy of a receipt
    ])
    collected = {r.recv_id: r.topic for r in L.collect_logs(logs).collect()}
    assert collected == {1: "startup", 2: "event", 3: "event", 4: "event", 8: "startup"}
    rejects = {r.recv_id: r.reason for r in L.log_rejects(logs).collect()}
    assert rejects == {5: "bad_json", 6: "bad_json", 7: "bad_json", 8: "no_mid"}


def test_stamp_replaces_ts_and_keeps_other_fields(spark):
    raw = '{"type":"startup","mid":"m1","ts":123,"ext":{"net":"wifi","n":[1,2]},"x":1.5,"uid":null}'
    logs = app_logs(spark, [(1, 10, raw)])
    row = L.collect_logs(logs).collect()[0]
    value = json.loads(row.value)
    assert value["ts"] == row.ts == 1709251210000
    assert value["ext"] == {"net": "wifi", "n": [1, 2]}
    assert value["x"] == 1.5 and value["mid"] == "m1" and "uid" in value and value["uid"] is None


def test_text_fields_and_client_ts(spark):
    logs = app_logs(spark, [
        (1, 0, body(type="startup", mid="m1", uid=44, area="7", ts=1709251200123)),
        (2, 1, body(type="startup", mid="m2", ts=1.5)),
    ])
    rows = {r.recv_id: r for r in L.startup_log_table(logs).collect()}
    assert rows[1].uid == "44" and rows[1].client_ts == 1709251200123
    assert rows[1].log_date.isoformat() == "2024-03-01" and rows[1].log_hour == "00"
    assert rows[2].uid is None and rows[2].client_ts is None


def test_lateness_matches_brute_force(spark):
    # Receipts land out of order; lateness is measured against every earlier receipt.
    order = [(1, 100), (2, 50), (3, 200), (4, 150), (5, 150), (6, 1000), (7, 10)]
    logs = app_logs(spark, [(r, s, body(mid="m")) for r, s in order])
    got = {r.recv_id: r.lateness_ms for r in L.lateness(logs, block_size=2).collect()}
    want, latest = {}, None
    for r, s in order:
        want[r] = 0 if latest is None else max(0, (latest - s) * 1000)
        latest = s if latest is None else max(latest, s)
    assert got == want


def test_route_counts_sum_to_receipts(spark):
    logs = app_logs(spark, [
        (1, 0, body(type="startup", mid="a")),
        (2, 1, body(type="event", mid="a")),
        (3, 2, body(type="event", mid="b")),
        (3, 2, body(type="event", mid="b")),
        (4, 3, "oops"),
    ])
    rows = {r.route: (r.logs, r.devices) for r in L.log_route_counts(logs).collect()}
    assert rows == {"startup": (1, 1), "event": (2, 2), "quarantine": (1, 0)}


def test_stamp_keeps_the_last_value_of_a_repeated_field(spark):
    from storefront.operators.logs import stamp

    # Made-up log body that repeats two fields.
    rows = spark.createDataFrame([('{"mid":"a","ts":1,"os":"x","mid":"b","ts":2}', 7)], "body string, at long")
    value = rows.select(stamp(F.col("body"), F.col("at")).alias("v")).first()["v"]
    assert json.loads(value) == {"mid": "b", "os": "x", "ts": 7}


def test_numbers_of_any_length_come_back_as_they_came(spark):
    """Made-up bodies with whole numbers beyond any numeric type, quotes in names, and repeated fields."""
    long = "1234567890" * 5
    raw = f'{{"mid":"m","a \\"b\\"":{long},"t":"{long}","o":{{"n":[-{long},null]}},"r":1,"r":{long}9,"z":null,"é":"\\n"}}'
    value = L.collect_logs(app_logs(spark, [(1, 0, raw)])).first()["value"]
    assert json.loads(value) == json.loads(raw) | {"ts": 1709251200000}


def test_text_after_the_object_is_rejected(spark):
    bodies = ['{"mid":"a"} x', '{"mid":"a"}{"mid":"b"}', '{"mid":"a"},{"mid":"b"}', '{"mid":"a"}}', '{"mid":"a"}]',
              '{"mid":"}"}', ' {"mid":"a","o":{"x":{}}} \n', '{"mid":"a"}']
    rows = L.decode_logs(app_logs(spark, [(i, 0, text) for i, text in enumerate(bodies)]))
    assert {r["recv_id"] for r in rows.where("is_object").collect()} == {5, 6, 7}
