"""Groups of near copies by MinHash signatures.

Every distinct set of word shingles gets the minima of many universal hash functions. The minima are
cut into bands; sets that agree on a whole band share a bucket. In each bucket, all sets are first held
against two of them. That joins most near copies to one group. Where a bucket still has several groups, their
signatures are compared in blocks. Pairs whose signatures agree are confirmed on the full sets.
Groups are the connected components of confirmed pairs, found by alternating large and small stars.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices
from storefront.llm.jaccard_join import compare, full_sets, similar
from storefront.llm.key_joins import join_keys
from storefront.llm.shingles import shingle_sets
from storefront.operators.graph import connected_components

# Two sets with a similarity of 85% miss each other in every band once in four million times.
BANDS, BAND_ROWS = 26, 5
# More hash functions than the bands need tell similar sets from almost similar ones.
HASHES = 512
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**63, (HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, (HASHES, 1), np.uint64)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
# Shingles hashed at a time, sets of a bucket compared with one another in one task, and rows in a task.
STEP, SETS_PER_PART, ROWS_PER_TASK = 1024, 1024, 50_000


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    parts = [
        (_FACTORS * shingles[None, at : at + STEP] + _OFFSETS).min(axis=1) for at in range(0, len(shingles), STEP)
    ]
    return np.minimum.reduce(parts)


def signatures(texts: DataFrame, width: int) -> DataFrame:
    """Per row of key, id and text: key, id, n (set size), mark (equal for equal sets), bands and sketch.

    `bands` has one number per band and `sketch` one byte per hash function. Both are null for an empty set and
    for sets that the same slice of rows has already given.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column(2).to_pylist(), width)
            marks = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            bands, sketches = [None] * len(sets), [None] * len(sets)
            for i in np.unique(marks, return_index=True)[1].tolist():
                if len(sets[i]):
                    least = minima(sets[i])
                    # The upper bits of a product depend on all bits of its factors.
                    mixed = (least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) >> np.uint64(7)) * _BAND_FACTORS
                    bands[i] = mixed.sum(axis=1, dtype=np.uint64).view(np.int64)
                    sketches[i] = (least >> np.uint64(20)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks.view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                ],
                names=["key", "id", "n", "mark", "bands", "sketch"],
            )

    return texts.mapInArrow(sign, "key long, id long, n long, mark long, bands array<long>, sketch binary")


def least_agreement(percent: int) -> int:
    """Hash functions on which similar sets agree: six standard deviations fewer than expected, so that none is lost by chance."""
    share = percent / 100
    return math.floor(HASHES * share - 6 * math.sqrt(HASHES * share * (1 - share)))


def look_alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sizes and signatures allow the similarity, with their sizes a_n and b_n."""
    least = least_agreement(percent)
    sides = [sketches.select(F.col("mark").alias(x), F.col("n").alias(f"{x}_n"), F.col("sketch").alias(f"{x}_sketch")) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").where(similar(F.least("a_n", "b_n"), F.col("a_n"), F.col("b_n"), percent))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2000):
            x, y = (np.frombuffer(b"".join(part.column(i).to_pylist()), np.uint8).reshape(-1, HASHES) for i in (4, 5))
            yield part.select(["a", "b", "a_n", "b_n"]).filter(pa.array((x == y).sum(axis=1) >= least))

    rows = both.select("a", "b", "a_n", "b_n", "a_sketch", "b_sketch")
    return rows.mapInArrow(agree, "a long, b long, a_n long, b_n long")


def _meetings(entries: DataFrame) -> DataFrame:
    """Deals the sets of each bucket to meetings, and meetings to tasks.

    A large bucket is cut into parts, and every two parts have a meeting of their own, so that no task holds more
    than two parts of it at once.
    """
    parts = F.ceil(F.col("sets") / SETS_PER_PART)
    own = F.pmod(F.xxhash64("mark"), parts).alias("own")
    dealt = entries.select("*", own, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    meeting = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    tasks = max(1, math.ceil(entries.count() / ROWS_PER_TASK))
    return dealt.withColumn("meeting", meeting).withColumn("task", F.pmod("meeting", F.lit(tasks))).drop("other")


class Meeting:
    """Sets of one bucket: those outside the group of its first set are held against all of other groups."""

    def __init__(self, table: pa.Table, percent: int):
        columns = ("mark", "n", "component", "own", "apart")
        self.marks, self.sizes, self.groups, self.own, self.apart = (table.column(c).to_numpy() for c in columns)
        self.groups = self.groups.copy()
        self.percent = percent
        self.two_parts = self.own.min() != self.own.max()

    def able(self, at: int) -> np.ndarray:
        """Sets of other groups whose size allows the similarity; a part meets itself in a meeting of its own."""
        small, large = np.minimum(self.sizes, self.sizes[at]), np.maximum(self.sizes, self.sizes[at])
        able = (self.groups != self.groups[at]) & (100 * small >= self.percent * large)
        return np.flatnonzero(able & (self.own != self.own[at]) if self.two_parts else able)

    @staticmethod
    def all(table: pa.Table, percent: int) -> Iterator[tuple[pa.Table, Meeting]]:
        table = table.sort_by("meeting")
        borders = np.flatnonzero(np.diff(table.column("meeting").to_numpy())) + 1
        for first, last in zip([0, *borders.tolist()], [*borders.tolist(), table.num_rows]):
            part = table.slice(first, last - first)
            yield part, Meeting(part, percent)


def with_look_alikes(entries: DataFrame, percent: int) -> DataFrame:
    """The bucket and mark of every set whose signature agrees with one of another group in its bucket."""
    least = least_agreement(percent)

    def meet(table: pa.Table) -> pa.Table:
        found = []
        for part, meeting in Meeting.all(table, percent):
            sketches = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
            alike = np.zeros(len(sketches), bool)
            for at in np.flatnonzero(meeting.apart).tolist():
                near = meeting.able(at)
                near = near[np.count_nonzero(sketches[near] == sketches[at], axis=1) >= least]
                alike[near] = True
                alike[at] |= len(near) > 0
            found.append(part.filter(pa.array(alike)).select(["bucket", "mark"]))
        return pa.concat_tables(found)

    return _meetings(entries).groupBy("task").applyInArrow(meet, "bucket long, mark long").distinct()


def links_between_groups(entries: DataFrame, percent: int) -> DataFrame:
    """Similar sets a, b of different groups, by their full sets (`shingles`); one link joins two groups of a bucket."""

    def meet(table: pa.Table) -> pa.Table:
        found = []
        for part, meeting in Meeting.all(table, percent):
            sets = [np.sort(s) for s in part.column("shingles").to_numpy()]
            for at in np.flatnonzero(meeting.apart).tolist():
                near = meeting.able(at)
                if not len(near):
                    continue
                others = np.concatenate([sets[i] for i in near])
                place = np.minimum(np.searchsorted(sets[at], others), len(sets[at]) - 1)
                starts = np.cumsum([0, *(len(sets[i]) for i in near[:-1])])
                common = np.add.reduceat((sets[at][place] == others).astype(np.int64), starts)
                sizes = meeting.sizes[near] + meeting.sizes[at]
                for i in near[100 * common >= percent * (sizes - common)].tolist():
                    if meeting.groups[i] != meeting.groups[at]:
                        found.append((meeting.marks[at], meeting.marks[i]))
                        meeting.groups[meeting.groups == meeting.groups[i]] = meeting.groups[at]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return _meetings(entries).groupBy("task").applyInArrow(meet, "a long, b long")


def group_near_copies(
    documents: DataFrame, percent: int = 85, width: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by shingle sets with a Jaccard similarity of `percent` or more.

    Returns id, n_shingles, component_id (the smallest id that links lead to, the document's own included) and
    kept (whether that is the document itself), one row per input row. Words are lower-cased (A-Z) and split at
    ASCII white space; a text of fewer than `width` words is one shingle. A null or empty text has no shingles
    and no links. Equal sets are one set throughout, so copies cost no more than one. Other columns are ignored.
    """
    texts = documents.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    figures = signatures(texts, width).checkpoint()
    # Rows without id come last.
    choice = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("choice")
    by_set = figures.where("n > 0").groupBy("mark").agg(choice)
    signed = figures.where("sketch IS NOT NULL").select("mark", "n", "bands", "sketch").dropDuplicates(["mark"]).checkpoint()
    entries = signed.select("mark", "n", F.posexplode("bands").alias("band", "value"))
    buckets = entries.groupBy("band", "value").agg(
        F.min("mark").alias("low"), F.max("mark").alias("high"), F.count(F.lit(1)).alias("sets")
    )
    shared = entries.join(buckets.where("low < high"), ["band", "value"]).checkpoint()

    def sets_of(marks: DataFrame) -> DataFrame:
        keys = by_set.join(marks.distinct(), "mark").select(F.col("choice.key").alias("key")).checkpoint()
        return full_sets(join_keys(texts, keys, "key"), width).dropDuplicates(["mark"]).checkpoint()

    stars = shared.select("mark", F.explode(F.array("low", "high")).alias("lead")).where("mark <> lead")
    near = look_alike(stars.select(F.col("mark").alias("a"), F.col("lead").alias("b")).distinct(), signed, percent).checkpoint()
    compared = compare(near, sets_of(near.select(F.explode(F.array("a", "b")).alias("mark"))))
    links = compared.where(similar(F.col("common"), F.col("a_n"), F.col("b_n"), percent)).select("a", "b").checkpoint()
    groups = connected_components(links)

    # Buckets of up to three sets have no other pairs than those tried.
    named = shared.where("sets > 3").join(groups.withColumnRenamed("node", "mark"), "mark", "left")
    main = groups.select(F.col("node").alias("low"), F.col("component").alias("main"))
    named = named.join(main, "low", "left").select(
        F.xxhash64("band", "value").alias("bucket"), "sets", "mark", "n", F.coalesce("component", "mark").alias("component"),
        (F.coalesce("component", "mark") != F.coalesce("main", "low")).alias("apart"),
    ).checkpoint()
    mixed = named.where("apart").select("bucket").distinct()
    entries = named.join(mixed, "bucket", "left_semi").join(signed.select("mark", "sketch"), "mark")
    alike = with_look_alikes(entries, percent).checkpoint()
    if not alike.isEmpty():
        sets = sets_of(alike.select("mark")).select("mark", "shingles")
        more = links_between_groups(named.join(alike, ["bucket", "mark"]).join(sets, "mark"), percent)
        groups = connected_components(links.unionByName(more))

    member = by_set.join(groups.withColumnRenamed("node", "mark"), "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    best = member.groupBy("component").agg(F.min("choice.id").alias("least_id"))
    least = member.join(best, "component").select("mark", "least_id")
    found = figures.select("id", "n", F.when(F.col("n") > 0, F.col("mark")).alias("mark")).join(least, "mark", "left")
    component = F.when(F.col("n") > 0, F.col("least_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
