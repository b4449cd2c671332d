"""Buyer segments, channels and recommendations: against SQL, brute force and hot keys."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from storefront.operators.history import greatest_so_far
from tests.rows import at


def test_greatest_so_far_equals_brute_force(spark):
    """Half of all rows have one key; times repeat, lie in several blocks, and some rows have no key."""
    rng = random.Random(3)
    key = lambda: rng.choice(["hot", "hot", "hot", "a", "b", None])
    history = [(key(), rng.randint(0, 5000), rng.choice([None, rng.randint(0, 50)]), i) for i in range(300)]
    rows = [(key(), rng.randint(0, 5000), i) for i in range(300)] + [("new", 9, 300)]
    frame = lambda data, schema: spark.createDataFrame([(k, at(s), *rest) for k, s, *rest in data], schema)
    found = greatest_so_far(
        frame(rows, "k string, t timestamp, i int"), frame(history, "k string, t timestamp, x int, y int"),
        "k", "t", F.struct("x", "y"), "best", block_seconds=600,
    ).collect()
    order = lambda v: (v[0] is not None, v[0] or 0, v[1])
    want = {i: max(((x, y) for h, s, x, y in history if k is not None and h == k and s <= t), key=order, default=None) for k, t, i in rows}
    assert {r["i"]: r["best"] and tuple(r["best"]) for r in found} == want and len(found) == len(rows)
