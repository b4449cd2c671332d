from decimal import Decimal

from storefront.operators import orders as O
from tests.rows import body, feed


def order(id, amount="10.00", tel="55501234567", create="2024-03-01 08:00:00", **kw):
    return body(id=id, total_amount=amount, consignee_tel=tel, create_time=create, **kw)


def test_validation_reasons_and_typing(spark):
    msgs = feed(spark, [
        (1, 0, order("1", "12.50")),
        (2, 1, order("2", " 7.005 ")),
        (3, 2, order("3", "n/a")),
        (4, 3, '{"id":"4","total'),   # truncated, made up for the test
        (5, 4, body(total_amount="1", create_time="2024-03-01 08:00:00")),
        (6, 5, order("6", create="2024/03/01 08:00:00")),
        (7, 6, order("7", "")),
    ])
    reasons = {r.msg_offset: r.reason for r in O.order_rejects(msgs).collect()}
    assert reasons == {3: "bad_amount", 4: "bad_json", 5: "no_id", 6: "bad_create_time", 7: "bad_amount"}
    rows = {r.id: r for r in O.accepted_orders(msgs).collect()}
    assert rows["1"].total_amount == Decimal("12.50")
    assert rows["2"].total_amount == Decimal("7.01")
    assert rows["1"].create_hour == "08" and rows["1"].create_date.isoformat() == "2024-03-01"


def test_masking(spark):
    msgs = feed(spark, [(1, 0, order("1", tel="55501234567")), (2, 1, order("2", tel="55")), (3, 2, order("3", tel=None))])
    got = {r.id: r.consignee_tel_masked for r in O.accepted_orders(msgs).collect()}
    assert got == {"1": "555********", "2": "55********", "3": None}


def test_resent_order_counts_once_and_empty_day_is_null(spark):
    msgs = feed(spark, [(5, 10, order("1", "3.00")), (2, 10, order("1", "3.00")), (9, 50, order("2", "4.00"))])
    orders = O.accepted_orders(msgs)
    assert {r.id: r.arrived_at.second for r in orders.collect()} == {"1": 10, "2": 50}
    total = O.gmv_total(orders, "2024-03-01").collect()[0]
    assert total.order_amount == Decimal("7.00") and total.orders == 2
    empty = O.gmv_total(orders, "2024-03-02").collect()[0]
    assert empty.order_amount is None and empty.orders == 0
