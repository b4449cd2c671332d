"""Clusters around centroids, assigned by a tournament of bisectors.

The points that are as near to one centroid as to another form a plane, the bisector of the two.
Its normal and threshold are integers made once a round for every pair of centroids. A vector goes
through the centroids in order; the side of one plane tells which of two is nearer, so that k - 1
signs find the nearest of k. Only its distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.integer_vectors import integer_vectors

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Tournament:
    """Bisectors of all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector; a vector on a bisector stays with the smaller number."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The column `vector` as a matrix; all vectors have one length."""
    column = batch.column(batch.schema.get_field_index("vector"))
    return column.flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    shared = Tournament(centroids)
    length = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((len(shared.centroids), length + 1), np.int64)
        for batch in filter(lambda b: b.num_rows, batches):
            own = _vectors(batch)
            np.add.at(sums, shared.nearest(own), np.column_stack([own, np.ones(len(own), np.int64)]))
        cluster, place = np.indices(sums.shape)
        columns = [pa.array(x.ravel()) for x in (cluster, place, sums)]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "place", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, place long, total long")
    sums = np.zeros((len(centroids), length + 1), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        sums[cluster, place] = total
    filled = sums[:, -1] > 0
    moved = centroids.copy()
    moved[filled] = sums[filled, :-1] // sums[filled, -1:]
    return moved


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    length: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Clusters of vectors by squared distance, computed exactly on components floor(scale * x).

    The first centroids are the vectors whose hash of `seed` and id is least; each round assigns all
    vectors and moves the centroids. Returns per vector: id, cluster (ties to the smaller number), distance
    (squared), cluster_inertia and inertia (distances summed over its cluster and over all) and
    centroid_sha256 (digest of the centroid's components, joined by commas).

    Only vectors of `length` components take part, none of them null, not finite or beyond 2**27 when
    scaled. Repeated rows are separate vectors. With fewer vectors than `clusters`, each starts one; an
    empty table has an empty result. Other columns are ignored. What is sent to the tasks and comes back
    is a few numbers per cluster and component, however many vectors there are.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, scale, id_col, vector_col).where(F.size("vector") == length).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], RESULT).withColumnRenamed("vec_id", id_col)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    shared = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _vectors(batch) if batch.num_rows else np.zeros((0, length), np.int64)
            best = shared.nearest(own)
            distance = ((own - shared.centroids[best]) ** 2).sum(axis=1)
            columns = [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = vectors.select("vec_id", "vector").mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    by_cluster = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = assigned.join(F.broadcast(by_cluster), "cluster")
    return found.select(F.col("vec_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
