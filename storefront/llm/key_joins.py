"""Joins of wide text rows with narrow key tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Up to this size, a table of numbers goes to every executor.
BROADCAST_BYTES = 32 << 20


def join_keys(rows: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Joins `rows` with a stored (checkpointed) table of numbers and lists of numbers.

    The table's size is added up first. Up to BROADCAST_BYTES it is sent to the rows, whose texts then stay
    where they are; beyond that both sides are shuffled.
    """
    size = F.lit(0)
    for field in keys.schema:
        size = size + (F.greatest(F.size(field.name), F.lit(0)) * 8 + 24 if isinstance(field.dataType, ArrayType) else 8)
    held = keys.agg(F.sum((size + 16).cast("long"))).first()[0] or 0
    return rows.join(F.broadcast(keys) if held <= BROADCAST_BYTES else keys, on, how)
