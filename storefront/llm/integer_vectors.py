"""Vectors scaled to integers, whose sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this size of a component, 64-bit sums over 64 of them can't overflow in distances and inner products.
LARGEST = 2**27


def integer_vectors(rows: DataFrame, scale: int, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows as vec_id, vector (each component x as floor(scale * x)) and the columns `others`.

    Rows with a null vector, or with a component that is null, not finite or scaled beyond LARGEST, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * scale) < F.lit(float(LARGEST))))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("int"))
    return rows.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"), *others)
