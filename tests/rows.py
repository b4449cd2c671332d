"""Small hand-built inputs for the operator tests.

All values here are made up for the tests: device ids, accounts, phone
numbers and message texts are invented.
"""

from __future__ import annotations

import datetime as dt
import json

from storefront import schemas

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def body(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False)


def app_logs(spark, rows):
    """rows: (recv_id, seconds after T0, body text)."""
    return spark.createDataFrame([(r, at(s), b) for r, s, b in rows], schemas.APP_LOGS)


def feed(spark, rows):
    """rows: (msg_offset, seconds after T0, value text)."""
    return spark.createDataFrame([(o, at(s), v) for o, s, v in rows], schemas.FEED)
