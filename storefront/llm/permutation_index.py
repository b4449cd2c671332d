"""Nearest vectors by a permutation index.

Every vector is described by its nearest pivots in order. The pivots' inverted files hold
the vectors that have them and at which place. A query adds up, file by file, how well the
places agree with its own (the footrule distance), and only the best candidates are
compared with the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 2048


@dataclass(frozen=True)
class PermutationIndex:
    """Inverted files of one block of vectors: by pivot, each vector's place or `depth` for none."""

    pivots: np.ndarray
    depth: int
    files: np.ndarray

    @staticmethod
    def places(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
        """The `depth` nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :depth]

    @classmethod
    def build(cls, vectors: np.ndarray, pivots: np.ndarray, depth: int) -> PermutationIndex:
        near = cls.places(vectors, pivots, depth)
        files = np.full((len(pivots), len(vectors)), near.shape[1], np.int16)
        files[near, np.arange(len(vectors))[:, None]] = np.arange(near.shape[1])
        return cls(pivots, near.shape[1], files)

    def candidates(self, query: np.ndarray, count: int) -> np.ndarray:
        """The `count` vectors with the least footrule distance to the query.

        Places sum to the same for every vector, so a file that the query doesn't have needs no
        look: what counts is the distance less the room left below each place, in its own files.
        """
        near = self.places(query[None, :], self.pivots, self.depth)[0]
        files = self.files[near]
        distance = (np.abs(files - np.arange(self.depth, dtype=np.int16)[:, None]) + files).sum(axis=0, dtype=np.int32)
        if count >= len(distance):
            return np.arange(len(distance))
        return np.argpartition(distance, count - 1)[:count]


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as vec_id and vector, without null and zero vectors and any with null, infinite or NaN parts."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    k: int = 20,
    pivots: int = 128,
    depth: int = 64,
    share: float = 0.35,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The `k` nearest other vectors of each query by inner product, in double precision.

    `is_query` is a condition on vec_id. Returns query_id, rank (from 1, ties to the smaller
    vec_id), vec_id and score; all other vectors where there are no more than `k`. Null and zero
    vectors and those with null or non-finite parts take no part; rows with one id are separate
    candidates and share one result as queries.
    All vectors must have one length. Other columns are ignored.

    `pivots` vectors are picked by a hash of their id and `depth` of them describe a vector. In
    each block of vectors, the best `share` by footrule distance is compared exactly. Queries meet
    the vectors block by block, so no task holds more than one block of each.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    found = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    centres = np.array([row["vector"] for row in found]).reshape(len(found), len(found[0]["vector"]) if found else 0)
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    total = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    parts = max(1, math.ceil(total["all"] / VECTORS_PER_BLOCK))
    sides = max(1, math.ceil(total["queries"] / QUERIES_PER_BLOCK))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        result: list[tuple[int, int, float]] = []
        if queries.num_rows and block.num_rows:
            ids = block.column("vec_id").to_numpy()
            own = np.stack(block.column("vector").to_numpy())
            index = PermutationIndex.build(own, centres, depth)
            count = max(4 * k, math.ceil(share * len(own)))
            for query_id, vector in zip(queries.column("vec_id").to_pylist(), queries.column("vector").to_numpy()):
                near = index.candidates(vector, count)
                near = near[ids[near] != query_id]
                # A plain sum gives equal vectors equal scores, wherever they stand.
                scores = (own[near] * vector).sum(axis=1)
                best = np.lexsort([ids[near], -scores])[:k]
                result += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist())
        columns = zip(*result) if result else ([], [], [])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], names=[*kinds])

    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))
    side = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(sides))
    queries = vectors.where(is_query).select(
        "vec_id", "vector", side.alias("side"), F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part")
    )
    blocks = vectors.select(
        "vec_id", "vector", part.alias("part"), F.explode(F.expr(f"sequence(0L, {sides - 1}L)")).alias("side")
    )
    pairs = queries.groupBy("part", "side").cogroup(blocks.groupBy("part", "side"))
    near = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
