import datetime as dt

import pytest

from storefront.operators import lines as LN
from tests.rows import body, feed


def test_300_second_bound_is_inclusive(spark):
    orders = feed(spark, [(1, 1000, body(id="o1", user_id="u1", create_time="2024-03-01 08:00:00"))])
    lines = feed(spark, [
        (1, 699, body(id="a", order_id="o1")),
        (2, 700, body(id="b", order_id="o1")),
        (3, 1300, body(id="c", order_id="o1")),
        (4, 1300.001, body(id="d", order_id="o1")),
        (5, 5, body(id="e", order_id="missing")),
    ])
    heads, ls = LN.order_heads(orders), LN.order_lines(lines, need_order=True)
    pairs = {r.order_detail_id: r.gap_ms for r in LN.order_line_pairs(heads, ls).collect()}
    assert pairs == {"b": -300000, "c": 300000}
    lost = {r.order_detail_id: r.reason for r in LN.unmatched_order_lines(heads, ls).collect()}
    assert lost == {"a": "too_far", "d": "too_far", "e": "no_order"}
