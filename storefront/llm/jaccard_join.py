"""Exact joins of documents by the Jaccard similarity of their word shingles.

Sets that can't have a partner leave early: at 75% similarity, at most a quarter of a set's
shingles are foreign to its partner, so a set with more lone shingles than that is done. The
others are indexed by their rarest shared shingles. Index lists are read in blocks: sizes too
far apart and places too late in the order are skipped. Within a list, every set is compared with
one leader first. What two sets have in common with the leader bounds what they have in common
with each other, so most other pairs need no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices
from storefront.llm.key_joins import join_keys
from storefront.llm.shingles import shingle_sets
from storefront.operators.graph import connected_components

SHINGLES_PER_BUCKET = 2_000_000
HALF = np.uint64(1 << 63)
# Stands for the number of shingles shared with a leader that a set wasn't compared with.
UNKNOWN = -1


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def set_figures(texts: DataFrame, width: int) -> DataFrame:
    """Per row of key, id and text: key, id, n (set size), low (shingles in the lower half of the hash range), mark."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column(2).to_pylist(), width)
            figures = [(len(s), int(np.searchsorted(s, HALF)), s.sum(dtype=np.uint64)) for s in sets]
            n, low, marks = zip(*figures)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(low, pa.int64()), _signed(np.array(marks))],
                names=["key", "id", "n", "low", "mark"],
            )

    return texts.mapInArrow(measure, "key long, id long, n long, low long, mark long")


def shared_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """How many shingles in the lower half of the hash range each set shares with any other: mark, shared.

    Shingles travel packed, 32 bits each, in `buckets` ranges. Two that coincide there by chance only
    make a set look less alone.
    """
    step = int(HALF) // buckets + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2000):
            sets = {s.sum(dtype=np.uint64): s[: np.searchsorted(s, HALF)] for s in shingle_sets(part.column(2).to_pylist(), width)}
            marks = np.array([*sets], np.uint64)
            chunk = _signed(marks.sum(keepdims=True, dtype=np.uint64))
            values = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
            owners = np.repeat(np.arange(len(marks)), [len(s) for s in sets.values()])
            order = np.argsort(values // np.uint64(step), kind="stable")
            bounds = np.searchsorted(values[order] // np.uint64(step), np.arange(buckets + 1))
            for bucket in range(buckets):
                own = order[bounds[bucket] : bounds[bucket + 1]]
                if len(own):
                    here, counts = np.unique(owners[own], return_counts=True)
                    packed = (marks[here], counts.astype(np.uint32), (values[own] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
                    columns = [pa.array([bucket]), chunk, *[pa.array([a.tobytes()], pa.binary()) for a in packed]]
                    yield pa.RecordBatch.from_arrays(columns, names=["bucket", "chunk", "marks", "counts", "shingles"])

    def meet(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        marks, counts, shingles = joined("marks", np.uint64), joined("counts", np.uint32), joined("shingles", np.uint32)
        # Copies of a set are one set.
        first = np.zeros(len(marks), bool)
        first[np.unique(marks, return_index=True)[1]] = True
        shingles, marks, counts = shingles[np.repeat(first, counts)], marks[first], counts[first]
        order = np.argsort(shingles, kind="stable")
        equal = shingles[order][1:] == shingles[order][:-1]
        shared = np.zeros(len(shingles), np.int64)
        shared[order[1:][equal]] = 1
        shared[order[:-1][equal]] = 1
        total = np.add.reduceat(shared, np.concatenate([[0], np.cumsum(counts[:-1], dtype=np.int64)]))
        # One row goes back to each chunk of documents, however many sets it has.
        chunks = np.repeat(np.arange(table.num_rows), [len(m) // 8 for m in table.column("marks").to_pylist()])[first]
        starts = np.searchsorted(chunks, np.arange(table.num_rows + 1))
        parts = [slice(a, b) for a, b in zip(starts, starts[1:])]
        packed = [pa.array([a[part].tobytes() for part in parts], pa.binary()) for a in (marks, total.astype(np.uint32))]
        return pa.table([table.column("chunk"), *packed], names=["chunk", "marks", "shared"])

    def total(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint64)
        shared = np.frombuffer(b"".join(table.column("shared").to_pylist()), np.uint32)
        own, place = np.unique(marks, return_inverse=True)
        return pa.table([_signed(own), pa.array(np.bincount(place, shared, len(own)).astype(np.int64))], names=["mark", "shared"])

    dealt = texts.mapInArrow(deal, "bucket long, chunk long, marks binary, counts binary, shingles binary")
    met = dealt.groupBy("bucket").applyInArrow(meet, "chunk long, marks binary, shared binary")
    counted = met.groupBy("chunk").applyInArrow(total, "mark long, shared long")
    return counted.groupBy("mark").agg(F.sum("shared").alias("shared"))


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """Sets of the given rows: mark, n and shingles."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column(2).to_pylist(), width)
            marks = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _signed(np.concatenate(sets)))
            yield pa.RecordBatch.from_arrays(
                [_signed(marks), pa.array(np.diff(ends), pa.int64()), lists], names=["mark", "n", "shingles"]
            )

    return texts.mapInArrow(build, "mark long, n long, shingles array<long>")


def similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether `common` shingles reach the similarity for sets of the sizes `a` and `b`."""
    return 100 * common >= percent * (a + b - common)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds `common`, the number of shingles that the sets `a` and `b` share."""
    left = sets.select(F.col("mark").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("mark").alias("b"), F.col("shingles").alias("_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.withColumn("common", F.size(F.array_intersect("_a", "_b")).cast("long")).drop("_a", "_b")


def index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """The index: shingle, mark, n, held (shared shingles of the set) and at (the shingle's place in it).

    Shingles are ordered by the number of sets that have them. Two similar sets share one of the first
    n - percent * n + 1, so only those are listed; lone ones among them need no entry.
    """
    entries = sets.select("mark", "n", F.explode("shingles").alias("shingle"))
    spread = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = entries.join(spread, "shingle").groupBy("mark", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("order")
    )
    held = F.size("order").cast("long")
    room = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - held)
    listed = ordered.withColumn("held", held).withColumn("room", room.cast("int")).where("room > 0")
    return listed.select(
        "mark", "n", "held", F.posexplode(F.slice("order", F.lit(1), F.col("room"))).alias("place", "entry")
    ).select("mark", "n", "held", (F.col("n") - F.col("held") + F.col("place")).alias("at"), F.col("entry.shingle").alias("shingle"))


def kinds_within_reach(entries: DataFrame, percent: int) -> DataFrame:
    """Which kinds of entries in a list may hold similar sets: shingle, x and y.

    Entries with equal figures are one kind. What two sets can have in common follows from their figures
    alone, so thousands of sets around one passage are ruled out by comparing a few kinds.
    """
    kinds = entries.groupBy("shingle", "kind").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    x = kinds.where("kind.apart").withColumn("band", F.explode(F.expr("sequence(kind.band - 1, kind.band + 1)"))).alias("x")
    y = kinds.withColumn("band", F.col("kind.band")).alias("y")
    a, b = F.col("x.kind"), F.col("y.kind")
    most = F.least(a["n"] - a["at"], b["n"] - b["at"], a["held"], b["held"])
    outside = F.least(a["held"] - a["common"], b["held"] - b["common"])
    by_leader = F.least(most, F.least(a["common"], b["common"]) + outside)
    known = (a["common"] != UNKNOWN) & (b["common"] != UNKNOWN)
    one_group = (F.col("x.low") == F.col("y.high")) & (F.col("x.high") == F.col("y.low"))
    return x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.band") == F.col("y.band"))
        & ~one_group
        & similar(F.when(known, by_leader).otherwise(most), a["n"], b["n"], percent),
    ).select("x.shingle", a.alias("x"), b.alias("y"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Groups of sets connected by similar pairs: node (mark) and component, for sets with a partner."""
    lists = index_lists(sets, percent).checkpoint()
    # The set with the largest shared part leads a list: it is closest to what the others have in common.
    lead = lists.groupBy("shingle").agg(
        F.max(F.struct(F.col("held") / F.col("n"), "mark", "n", "held", "at")).alias("lead")
    )
    led = lists.join(lead, "shingle").select(
        "*", F.col("lead.mark").alias("leader"), F.col("lead.n").alias("m"), F.col("lead.held").alias("lead_held")
    )
    possible = similar(F.least("held", "lead_held"), F.col("n"), F.col("m"), percent)
    stars = led.where((F.col("mark") != F.col("leader")) & possible).select(
        F.col("leader").alias("a"), F.col("mark").alias("b"), F.col("m").alias("a_n"), F.col("n").alias("b_n")
    )
    answers = compare(stars.distinct(), sets).checkpoint()
    close = similar(F.col("common"), F.col("a_n"), F.col("b_n"), percent)
    links = answers.where(close).select("a", "b")
    groups = connected_components(links)

    # Pairs in a list that the leader didn't connect. Sizes up to a factor of 100 / percent apart are at
    # most one band apart, so other blocks of the list are never read.
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    known = answers.select(F.col("a").alias("leader"), F.col("b").alias("mark"), "common")
    main = groups.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    common = F.when(F.col("mark") == F.col("leader"), F.col("n")).otherwise(F.coalesce("common", F.lit(UNKNOWN)))
    entries = (
        led.drop("lead", "m", "lead_held")
        .join(groups.withColumnRenamed("node", "mark"), "mark", "left")
        .join(known, ["leader", "mark"], "left")
        .join(main, "leader", "left")
        .withColumn("component", F.coalesce("component", "mark"))
        .select(
            "shingle", "mark", "component",
            F.struct(
                "n", "held", "at", band.alias("band"), common.alias("common"),
                (F.col("component") != F.coalesce("main", "leader")).alias("apart"),
            ).alias("kind"),
        )
        .checkpoint()
    )
    open_kinds = kinds_within_reach(entries, percent).checkpoint()
    x = entries.select("shingle", F.col("kind").alias("x"), F.col("mark").alias("a"), F.col("component").alias("a_in"))
    y = entries.select("shingle", F.col("kind").alias("y"), F.col("mark").alias("b"), F.col("component").alias("b_in"))
    left = open_kinds.join(x, ["shingle", "x"]).join(y, ["shingle", "y"]).where("a_in <> b_in").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("x.n") + F.col("y.n")).alias("sizes")
    )
    more = compare(left.distinct(), sets).where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))
    stars_again = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(stars_again.unionByName(more.select("a", "b")))


def _group(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Per row of key, id and text: key, id, n, and the least id and the chosen key of its group."""
    figures = set_figures(texts, width).checkpoint()
    # Among equal sets, the row with the least id stands for all; rows without id come last.
    choice = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    by_set = figures.where("n > 0").groupBy("mark", "n", "low").agg(choice.alias("choice"))
    buckets = max(1, math.ceil((by_set.agg(F.sum("low")).first()[0] or 0) / SHINGLES_PER_BUCKET))
    shared = shared_shingles(texts, width, buckets)
    lone = F.col("low") - F.coalesce("shared", F.lit(0))
    able = by_set.join(shared, "mark", "left").where(100 * lone <= (100 - percent) * F.col("n"))
    chosen = join_keys(texts, able.select(F.col("choice.key").alias("key")).checkpoint(), "key")
    sets = full_sets(chosen, width).dropDuplicates(["mark"]).checkpoint()
    groups = similar_sets(sets, percent).withColumnRenamed("node", "mark")
    named = by_set.join(groups, "mark", "left").select(
        "mark", "choice", F.coalesce("component", "mark").alias("component")
    )
    best = named.groupBy("component").agg(F.min("choice").alias("best"))
    member = named.join(best, "component").select("mark", "best")
    return figures.join(member, "mark", "left").select(
        "key",
        "id",
        "n",
        F.when(F.col("n") > 0, F.col("best.id")).otherwise(F.col("id")).alias("least_id"),
        F.when(F.col("n") > 0, F.col("best.key")).otherwise(F.col("key")).alias("chosen"),
    )


def join_similar(
    documents: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by shingle sets with a Jaccard similarity of `percent` or more.

    Returns id, n_shingles and component_id (the smallest id that links lead to, the document's own
    included), one row per input row. Equal sets are one set throughout, so thousands of copies cost no
    more than one; no link between different sets is lost. A null or empty text has no shingles and no
    links. Other columns are ignored.
    """
    texts = documents.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    return _group(texts, percent, width).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("least_id").alias("component_id")
    )


def one_of_each(
    documents: DataFrame, percent: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group that `join_similar` finds, the one with the least id, with all its columns.

    Repeated rows are one document. Documents without words stay.
    """
    key = F.xxhash64(id_col, text_col)
    texts = documents.select(key.alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chosen = _group(texts, percent, width).where("key = chosen")
    kept = chosen.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    # The rows travel as one value, so that their names can't clash.
    found = join_keys(documents.select(key.alias("key"), F.struct("*").alias("row")), kept, "key", "inner")
    result = found.where("copies = 1")
    if not kept.where("copies > 1").isEmpty():
        result = result.unionByName(found.where("copies > 1").dropDuplicates(["key"]))
    return result.select("row.*")
