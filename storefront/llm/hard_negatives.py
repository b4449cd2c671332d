"""Hard negatives of anchor vectors by coordinate pruning.

An anchor's positives are the nearest vectors with its label. Its hard negatives have other labels and
come close to a positive's score, but not too close. Vectors are searched in blocks. In a block, those of
similar length share a bucket that keeps sorted lists of their directions' coordinates. A score that must be
reached leaves each coordinate a feasible range. The ranges of the anchor's largest coordinates, its focus,
are cut out of the lists, and only vectors inside all of them are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.integer_vectors import integer_vectors

VECTORS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 2048
FOCUS = 4
# Vectors down to this share of the longest one's length are in its bucket.
SIMILAR_LENGTH = 0.9
SLACK = 1e-9
NO_LIMIT = 2**62


@dataclass
class LengthBucket:
    """Vectors of similar length: their places in the block, directions and sorted coordinate lists."""

    places: np.ndarray
    longest: float
    directions: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def candidates(self, direction: np.ndarray, length: float, least: int) -> np.ndarray:
        """Places of the vectors that may have an inner product of `least` or more with the anchor."""
        if least <= 0:
            return self.places
        if least > length * self.longest * (1 + SLACK):
            return self.places[:0]
        cosine = min(1.0, least / (length * self.longest))
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        hits = np.zeros(len(self.places), np.uint8)
        for at in focus.tolist():
            if at not in self.lists:
                order = np.argsort(self.directions[:, at])
                self.lists[at] = order, self.directions[order, at]
            order, values = self.lists[at]
            own = direction[at]
            spread = math.sqrt(max(0.0, (1 - own * own) * (1 - cosine * cosine)))
            low = -1 if -own >= cosine else own * cosine - spread
            high = 1 if own >= cosine else own * cosine + spread
            first, last = np.searchsorted(values, [low - SLACK, high + SLACK])
            hits[order[first:last]] += 1
        return self.places[hits == len(focus)]


class Block:
    """Vectors by rising id, in buckets by length."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels, self.vectors, _ = one_per_id(table)
        lengths = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))
        directions = self.vectors / np.maximum(lengths, 1)[:, None]
        order = np.argsort(-lengths, kind="stable")
        self.buckets: list[LengthBucket] = []
        start = 0
        while start < len(order):
            longest = lengths[order[start]]
            end = max(start + 1, int(np.searchsorted(-lengths[order], -SIMILAR_LENGTH * longest, "right")))
            places = order[start:end]
            self.buckets.append(LengthBucket(places, longest, directions[places]))
            start = end

    def best(
        self, vector: np.ndarray, allowed: np.ndarray, ranges: list[tuple[int, int]], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the ids and scores of the first `count` allowed vectors in it."""
        # The scores of a few vectors give a first bound for what must be reached.
        few = np.flatnonzero(allowed)
        few = self.vectors[few[:: len(few) // 256 + 1]] @ vector
        least = []
        for low, high in ranges:
            inside = np.sort(few[(few >= low) & (few <= high)])
            least.append(int(inside[-count]) if len(inside) >= count else low)
        length = math.sqrt(float(vector @ vector))
        direction = vector / max(length, 1)
        found = np.sort(np.concatenate([b.candidates(direction, length, min(least)) for b in self.buckets]))
        found = found[allowed[found]]
        scores = self.vectors[found] @ vector
        order = np.argsort(-scores, kind="stable")
        found, falling = found[order], -scores[order]
        result = []
        for low, high in ranges:
            first, last = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
            own = slice(first, min(last, first + count))
            result.append((self.ids[found[own]], -falling[own]))
        return result


def one_per_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors by rising id, and their rows; of rows with one id, the least counts."""
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = np.stack(table.column("vector").to_numpy()).astype(np.int64)
    rows = np.argsort(ids, kind="stable")
    if (np.diff(ids[rows]) == 0).any():
        rows = np.lexsort([*vectors.T[::-1], labels, ids])
        rows = rows[np.diff(ids[rows], prepend=ids[rows[0]] - 1) > 0]
    return ids[rows], labels[rows], vectors[rows], rows


def _first_in_ranges(anchors: DataFrame, vectors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The first `count` vectors in each range of an anchor: anchor_id, goal, rank, vec_id and score.

    `anchors` has vec_id, label, vector and ranges (goal, low, high). Blocks of anchors meet blocks of
    vectors with as many components, so no task holds more than one block of each.
    """
    parts = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))
    sides = max(1, math.ceil(anchors.count() / ANCHORS_PER_BLOCK))

    def search(wanted: pa.Table, given: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int, int]] = []
        if wanted.num_rows and given.num_rows:
            block = Block(given)
            ids, labels, own, places = one_per_id(wanted)
            ranges = wanted.column("ranges").take(pa.array(places)).to_pylist()
            for anchor, label, vector, goals in zip(ids.tolist(), labels, own, ranges):
                allowed = (block.labels == label) == same_label
                allowed[block.ids == anchor] = False
                found = block.best(vector, allowed, [(g["low"], g["high"]) for g in goals], count)
                for goal, (near, scores) in zip(goals, found):
                    rows += zip([anchor] * len(near), [goal["goal"]] * len(near), near.tolist(), scores.tolist())
        columns = zip(*rows) if rows else ([], [], [], [])
        names = ["anchor_id", "goal", "vec_id", "score"]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    def keys(name: str, parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).alias(name)

    size = F.size("vector").alias("size")
    # Named anew, the anchors' columns can be told from those of the vectors they come from.
    left = anchors.toDF(*anchors.columns).select("*", size, keys("side", sides, 1), F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    right = vectors.select("*", size, keys("part", parts, 2), F.explode(F.expr(f"sequence(0L, {sides - 1}L)")).alias("side"))
    pairs = left.groupBy("size", "part", "side").cogroup(right.groupBy("size", "part", "side"))
    near = pairs.applyInArrow(search, "anchor_id long, goal long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id"))
    return near.select("anchor_id", "goal", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives for each anchor and positive, by inner products of components floor(scale * x).

    `is_anchor` is a condition on vec_id. An anchor's positives are its first `positives` other rows of its
    label; higher scores come first, and ties go to the smaller id. Its negatives for a positive are the first
    `negatives` rows of other labels whose score is `least_percent` to `most_percent` of the positive's.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Labels are whole numbers. Rows without id or label take no part, nor do vectors that are null or have a
    component that is null, not finite or beyond 2**27 when scaled. Vectors are compared with those of as many
    components. Of rows with one id, the one with the least label and vector counts. A positive with a negative
    score has no negatives. Other columns are ignored.
    """
    label = F.col(label_col).cast("long").alias("label")
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    vectors = integer_vectors(usable, scale, id_col, vector_col, label).checkpoint()

    def goal(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("long").alias("goal"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = vectors.where(is_anchor)
    anything = F.array(goal(F.lit(0), F.lit(-NO_LIMIT), F.lit(NO_LIMIT)))
    near = _first_in_ranges(anchors.withColumn("ranges", anything), vectors, True, positives).checkpoint()
    # Decimals divide exactly.
    score = F.col("score").cast("decimal(20,0)")
    limits = goal(F.col("vec_id"), F.ceil(score * least_percent / 100), F.floor(score * most_percent / 100))
    wanted = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(limits).alias("ranges"))
    again = anchors.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select("vec_id", "label", "vector", "ranges")
    found = _first_in_ranges(again, vectors, False, negatives).withColumnsRenamed(
        {"goal": "positive_id", "vec_id": "negative_id", "score": "negative_score"}
    )
    scores = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
