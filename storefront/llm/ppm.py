"""Scores of texts under prediction by partial matching, next to a word-frequency baseline.

The model is a trie of byte contexts with the symbols that followed each in the training
texts. A symbol unseen after a context escapes to the next shorter one, where the symbols
already ruled out no longer take part. The frequent contexts are sent to every task, all others
stay in a table that meets the texts' contexts, so the model grows with its training texts. Texts are lower-cased (A-Z) words, each closed by a
space, and one end symbol, so both scores speak about the same events.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices

# The text's end. White space other than the space never occurs inside a normalized text.
END = b"\n"
SYMBOLS = 256


def words(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A-Z alone), split at ASCII white space."""
    return (text or "").encode().lower().split()


def streams(texts: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row of bytes, each behind `order` end symbols, and where each begins."""
    parts = [END * order + b"".join(w + b" " for w in text) + END for text in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.frombuffer(b"".join(parts), np.uint8), starts


def positions(data: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Mask of the bytes to predict: all but the end symbols in front of each text."""
    mask = np.ones(len(data), bool)
    mask[(starts[:, None] + np.arange(order)).ravel()] = False
    return mask


def context_keys(data: np.ndarray, mask: np.ndarray, order: int) -> np.ndarray:
    """Each byte to predict with the `order` bytes before it, as one number."""
    key = np.zeros(len(data), np.int64)
    for back in range(order, -1, -1):
        key[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    return key[mask]


def node_names(keys: np.ndarray, order: np.ndarray | int) -> np.ndarray:
    """The last `order` context bytes of each key as one number, behind a bit that tells the order."""
    top = np.int64(1) << np.asarray(8 * order, np.int64)
    return (keys >> 8) & (top - 1) | top


@dataclass
class ContextTrie:
    """Log10 probabilities by context node and symbol, and the node that one older byte leads to.

    The nodes' counts, parents and orders serve to work out the contexts below them.
    """

    order: int
    codes: np.ndarray
    children: np.ndarray
    costs: np.ndarray
    counts: np.ndarray
    parents: np.ndarray
    orders: np.ndarray

    def find(self, n: int, older: Callable[[np.ndarray, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The longest context in the trie for each of n places, and whether it has the full order.

        `older` gives the bytes so many steps before some of the places.
        """
        node = np.zeros(n, np.int32)
        open_ = np.arange(n)
        for back in range(1, self.order + 1):
            below = self.children[node[open_], self.codes[older(open_, back)]]
            found = below >= 0
            open_ = open_[found]
            node[open_] = below[found]
        full = np.zeros(n, bool)
        full[open_] = True
        return node, full

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of each text without the places whose context isn't in the trie in full.

        Those come as the number of their text, their key and the longest context in the trie.
        """
        data, starts = streams(texts, self.order)
        at = np.flatnonzero(positions(data, starts, self.order))
        node, full = self.find(len(at), lambda open_, back: data[at[open_] - back])
        costs = np.zeros(len(data))
        costs[at[full]] = self.costs[node[full], self.codes[data[at[full]]]]
        rare = at[~full]
        keys = np.zeros(len(rare), np.int64)
        for back in range(self.order + 1):
            keys |= data[rare - back].astype(np.int64) << (8 * back)
        return np.add.reduceat(costs, starts), np.searchsorted(starts, rare, "right") - 1, keys, node[~full]

    def buckets(self, keys: np.ndarray, node: np.ndarray, count: int) -> np.ndarray:
        """Deals keys out by the shortest context on their way that the trie lacks.

        All that was counted below it comes together, and as it is rare, that is little.
        """
        names = node_names(keys, self.orders[node] + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((names >> np.uint64(32)) % np.uint64(count)).astype(np.int64)

    def find_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.find(len(keys), lambda open_, back: (keys[open_] >> (8 * back)) & 255)

    def rare_costs(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's symbol after its context.

        The keys hold all that was counted below each context that is missing in the trie.
        """
        above, _ = self.find_keys(keys)
        learnt = counts > 0
        names, parents, symbols, weights = [], [], [], []
        for order in range(1, self.order + 1):
            own = learnt & (self.orders[above] < order)
            names.append(node_names(keys[own], order))
            # A parent in the trie is given by its negative number.
            known = self.orders[above[own]] == order - 1
            parents.append(np.where(known, -1 - above[own].astype(np.int64), node_names(keys[own], order - 1)))
            symbols.append(self.codes[keys[own] & 255])
            weights.append(counts[own])
        nodes, first, row = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
        upper = np.unique(above)
        while len(more := np.setdiff1d(self.parents[upper], [*upper, -1])):
            upper = np.union1d(upper, more)
        table = np.zeros((len(upper) + len(nodes), self.counts.shape[1]), np.float32)
        table[: len(upper)] = self.counts[upper]
        np.add.at(table, (len(upper) + row.ravel(), np.concatenate(symbols)), np.concatenate(weights))
        over = np.concatenate(parents)[first]
        parent = np.concatenate([
            np.where(self.parents[upper] < 0, -1, np.searchsorted(upper, self.parents[upper])),
            np.where(over < 0, np.searchsorted(upper, -1 - over), len(upper) + np.searchsorted(nodes, over)),
        ])
        node = np.searchsorted(upper, above)
        for order in range(1, self.order + 1):
            name = node_names(keys, order)
            place = np.searchsorted(nodes, name)
            found = (place < len(nodes)) & (nodes[np.minimum(place, len(nodes) - 1)] == name) if len(nodes) else place < 0
            node[found] = len(upper) + place[found]
        result = np.zeros(len(keys))
        by_node = np.argsort(node, kind="stable")
        used, starts = np.unique(node[by_node], return_index=True)
        ends = np.append(starts[1:], len(keys))
        for start in range(0, len(used), 4096):
            part = slice(start, start + 4096)
            own = by_node[starts[part][0] : ends[part][-1]]
            found = _probabilities(table, parent, used[part], SYMBOLS + 1 - table.shape[1])
            result[own] = np.log10(found[np.searchsorted(used[part], node[own]), self.codes[keys[own] & 255]])
        return result


def build_trie(orders: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray, order: int) -> ContextTrie:
    """The trie of the given (order, context, symbol, count) rows, which hold every shorter context too.

    Every symbol seen after a context gives half a count to the escape. Below the empty context
    all byte values are equally likely.
    """
    seen = np.unique(np.concatenate([symbols, (contexts[orders > 0] >> (8 * (orders[orders > 0] - 1))) & 255]))
    codes = np.full(SYMBOLS, len(seen), np.int32)  # the last code stands for every unseen byte
    codes[seen] = np.arange(len(seen))
    width = len(seen) + 1
    nodes, row = np.unique(np.stack([orders, contexts], axis=1), axis=0, return_inverse=True)
    row = row.ravel()
    if not len(nodes):
        nodes = np.zeros((1, 2), np.int64)
    table = np.zeros((len(nodes), width), np.float32)
    np.add.at(table, (row, codes[symbols]), counts)
    children = np.full((len(nodes), width), -1, np.int32)
    number = {(int(k), int(c)): i for i, (k, c) in enumerate(nodes)}
    parent = np.array([number[k - 1, c & ((1 << 8 * (k - 1)) - 1)] if k else -1 for k, c in nodes.tolist()])
    inner = nodes[:, 0] > 0
    oldest = codes[(nodes[inner, 1] >> (8 * (nodes[inner, 0] - 1))) & 255]
    children[parent[inner], oldest] = np.flatnonzero(inner)
    costs = np.zeros_like(table)
    for start in range(0, len(nodes), 4096):
        own = np.arange(start, min(start + 4096, len(nodes)))
        costs[own] = np.log10(_probabilities(table, parent, own, SYMBOLS - len(seen)))
    return ContextTrie(order, codes, children, costs, table, parent, nodes[:, 0])


def _probabilities(table: np.ndarray, parent: np.ndarray, nodes: np.ndarray, unseen: int) -> np.ndarray:
    """Distribution over symbols at each node; the last column is one of the `unseen` byte values."""
    result = np.zeros((len(nodes), table.shape[1]))
    left = np.ones(len(nodes))
    open_ = np.ones(result.shape, bool)
    at = nodes.copy()
    while (at >= 0).any():
        counts = np.where(open_ & (at >= 0)[:, None], table[at], 0.0)
        distinct, total = (counts > 0).sum(axis=1), counts.sum(axis=1)
        use = distinct > 0
        result[use] += (left[use] / total[use])[:, None] * np.maximum(counts[use] - 0.5, 0)
        left[use] *= 0.5 * distinct[use] / total[use]
        open_ &= counts == 0
        at = np.where(at >= 0, parent[at], -1)
    many = open_.sum(axis=1) - 1 + unseen
    return np.where(open_, (left / np.maximum(many, 1))[:, None], result)


CONTEXT_ORDER = 5
MAX_NODES = 65536
CONTEXTS_PER_BUCKET, PLACES_PER_BUCKET = 20_000, 20_000_000
FREQUENT_WORDS = 100_000


class Tally:
    """Counts of words and of byte contexts with their next byte, gathered over many texts."""

    def __init__(self, order: int, limit: int = 400_000):
        self.order, self.limit = order, limit
        self.words: Counter[bytes] = Counter()
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.held = 0

    def add(self, texts: list[list[bytes]], training: bool) -> None:
        """Counts training texts. Of other texts, the contexts are noted with a count of 0."""
        if not texts:
            return
        if training:
            for text in texts:
                self.words.update(text)
            self.words[END] += len(texts)
        data, starts = streams(texts, self.order)
        keys, counts = np.unique(context_keys(data, positions(data, starts, self.order), self.order), return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts * training)
        self.held += len(keys)
        if self.held > 4 * self.limit:
            self.merge()

    def merge(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate(self.counts)).astype(np.int64)
        self.keys, self.counts, self.held = [keys], [counts], len(keys)

    @property
    def full(self) -> bool:
        return len(self.words) > self.limit or self.held > 2 * self.limit

    def rows(self) -> pa.RecordBatch:
        self.merge()
        n, m = len(self.words), self.held
        columns = [
            pa.array([*self.words, *[None] * m], pa.binary()),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(self.keys[0])]),
            pa.concat_arrays([pa.array(self.words.values(), pa.int64()), pa.array(self.counts[0])]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["word", "context", "n"])


def tally_texts(texts: DataFrame, training: Column, order: int = CONTEXT_ORDER, text_col: str = "text") -> DataFrame:
    """Counts over the texts where `training` holds: rows of word and n, and rows of context and n.

    The end of a text is counted as the word `END`. A context holds `order` bytes and the one after them;
    those that only other texts have are listed with n = 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(order)
        for part in slices(batches):
            for learn in (True, False):
                chosen = part.filter(pc.equal(part.column(1), learn))
                tally.add([words(text) for text in chosen.column(0).to_pylist()], learn)
            if tally.full:
                yield tally.rows()
                tally = Tally(order)
        if tally.keys:
            yield tally.rows()

    rows = texts.select(F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = rows.mapInArrow(count, "word binary, context long, n long")
    return counted.groupBy("word", "context").agg(F.sum("n").alias("n"))


def most_frequent(rows: DataFrame, count: str, limit: int) -> DataFrame:
    """The rows with the highest counts, at most `limit` of them, equal counts together.

    A histogram over ranges of counts finds the lowest range that fits, so nothing is sorted.
    """
    scale = F.floor(F.log2(count) * 16)
    found = rows.groupBy(scale.alias("range")).count().orderBy(F.desc("range")).collect()
    lowest, held = 1 << 20, 0
    for row in found:
        held += row["count"]
        if held > limit:
            break
        lowest = row["range"]
    return rows.where(scale >= lowest)


def fit_trie(tallies: DataFrame, order: int = CONTEXT_ORDER, max_nodes: int = MAX_NODES) -> ContextTrie:
    """The trie of at most `max_nodes` most frequent contexts of up to `order` bytes.

    The empty context is always among them. Only these nodes reach the driver, with at most 256
    symbols each; `context_scores` works out all others.
    """
    mask = F.expr("shiftleft(1L, 8 * order) - 1")
    grams = (
        tallies.where("context is not null AND n > 0")
        .select("context", "n", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("order"))
        .select(
            "order",
            F.shiftright("context", 8).bitwiseAND(mask).alias("node"),
            F.col("context").bitwiseAND(F.lit(255)).alias("symbol"),
            "n",
        )
        .groupBy("order", "node", "symbol")
        .agg(F.sum("n").alias("n"))
    )
    nodes = grams.groupBy("order", "node").agg(F.sum("n").alias("total"))
    frequent = most_frequent(nodes, "total", max_nodes).unionByName(nodes.where("order = 0"))
    kept = frequent.select("order", "node").distinct()
    rows = grams.join(kept, ["order", "node"]).select("order", "node", "symbol", "n").toArrow()
    columns = [rows.column(c).to_numpy().astype(np.int64) for c in ("order", "node", "symbol", "n")]
    return build_trie(*columns, order)


def pack_places(texts: np.ndarray, scores: np.ndarray, owners: np.ndarray, keys: np.ndarray, dealt: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket: the texts with places there, how many each has, and the keys of the places.

    One more row holds all texts with their `scores` so far and no keys.
    """
    part = int(texts.sum())
    rows = [(part % buckets, part, texts.tobytes(), scores.tobytes(), None, None)]
    order = np.argsort(dealt, kind="stable")
    used, starts = np.unique(dealt[order], return_index=True)
    for bucket, own in zip(used.tolist(), np.split(order, starts[1:])):
        here, counts = np.unique(owners[own], return_counts=True)
        rows.append((bucket, part, texts[here].tobytes(), None, counts.astype(np.uint32).tobytes(), keys[own].tobytes()))
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 4)]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "part", "texts", "sums", "counts", "keys"])


def context_scores(texts: DataFrame, tallies: DataFrame, trie: Broadcast[ContextTrie]) -> DataFrame:
    """Log10 probability of each text under all counted contexts, per row of key and text: key, score.

    Equal keys are added up. Places whose context isn't in the trie in full meet the counted contexts
    of their bucket.
    """
    contexts = tallies.where("context is not null").select("context", "n")
    size = contexts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    buckets = max(1, math.ceil(size[0] / CONTEXTS_PER_BUCKET), math.ceil(size[1] / PLACES_PER_BUCKET))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores, owners, keys, node = trie.value.score([words(text) for text in part.column(1).to_pylist()])
            dealt = trie.value.buckets(keys, node, buckets)
            yield pack_places(part.column(0).to_numpy(), scores, owners, keys, dealt, buckets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, counts = part.column(0).to_numpy(), part.column(1).to_numpy()
            node, full = trie.value.find_keys(keys)
            keys, counts, node = keys[~full], counts[~full], node[~full]
            columns = [pa.array(trie.value.buckets(keys, node, buckets)), pa.array(keys), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "context", "n"])

    def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    def meet(contexts: pa.Table, places: pa.Table) -> pa.Table:
        names = ["part", "texts", "sums"]
        ready = places.filter(pc.is_null(places.column("keys"))).select(names)
        places = places.filter(pc.is_valid(places.column("keys")))
        if not places.num_rows:
            return ready
        contexts = contexts.sort_by("context")
        keys = contexts.column("context").to_numpy()
        costs = trie.value.rare_costs(keys, contexts.column("n").to_numpy())
        found = costs[np.searchsorted(keys, joined(places, "keys", np.int64))]
        counts = joined(places, "counts", np.uint32)
        sums = np.add.reduceat(found, np.concatenate([[0], np.cumsum(counts[:-1], dtype=np.int64)]))
        ends = np.cumsum([len(texts) // 8 for texts in places.column("texts").to_pylist()])
        packed = pa.array([own.tobytes() for own in np.split(sums, ends[:-1])], pa.binary())
        found = pa.table([places.column("part"), places.column("texts"), packed], names=names)
        return pa.concat_tables([ready, found.cast(ready.schema)])

    def total(table: pa.Table) -> pa.Table:
        texts, place = np.unique(joined(table, "texts", np.int64), return_inverse=True)
        sums = np.bincount(place, joined(table, "sums", np.float64), len(texts))
        return pa.table([pa.array(texts), pa.array(sums)], names=["key", "score"])

    dealt = contexts.mapInArrow(deal, "bucket long, context long, n long")
    places = texts.mapInArrow(place, "bucket long, part long, texts binary, sums binary, counts binary, keys binary")
    met = dealt.groupBy("bucket").cogroup(places.groupBy("bucket")).applyInArrow(meet, "part long, texts binary, sums binary")
    by_part = met.groupBy("part").applyInArrow(total, "key long, score double")
    return by_part.groupBy("key").agg(F.sum("score").alias("score"))


def score_texts(
    texts: DataFrame,
    training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = CONTEXT_ORDER,
    max_nodes: int = MAX_NODES,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Log10 probabilities of every text, learnt from the rows where `training` holds.

    Returns id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (word frequencies with one added to each count) and score (the context trie),
    one row per input row. A null or empty text is its end alone; with no training rows
    nothing is known. Other columns are ignored.

    The `frequent_words` most frequent words and the `max_nodes` most frequent contexts are sent to
    every task; texts meet all others in joins, so neither number changes a score.
    """
    spark = texts.sparkSession
    tallies = tally_texts(texts, training, order, text_col).checkpoint()
    counts = tallies.where("word is not null").select("word", F.col("n").alias("count"))
    totals = counts.agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens = totals["tokens"] or 0
    scale = float(np.log10(tokens + totals["distinct"] + 1))
    head = most_frequent(counts, "count", frequent_words).toArrow()
    frequent = dict(zip(head.column("word").to_pylist(), np.log10(head.column("count").to_numpy() + 1.0) - scale))
    ends = counts.where(F.col("word") == F.lit(END)).first()
    frequent[END] = float(np.log10((ends["count"] if ends else 0) + 1) - scale)
    trie = spark.sparkContext.broadcast(fit_trie(tallies, order, max_nodes))
    shared = spark.sparkContext.broadcast(frequent)
    end_known = int(ends is not None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        known = frequent.get
        for part in slices(batches):
            split = [words(text) for text in part.column(2).to_pylist()]
            keys, ids = part.column(0).to_pylist(), part.column(1).to_pylist()
            rows = []
            for key, row_id, text in zip(keys, ids, split):
                found = [*map(known, text)]
                rare = Counter(word for word, p in zip(text, found) if p is None) if None in found else {}
                base = sum(filter(None, found)) + frequent[END]
                n_known = len(text) - sum(rare.values()) + end_known
                # No word starts with the end symbol, so this row meets no count below.
                rows.append((key, row_id, len(text) + 1, n_known, base, END + str(key).encode(), 1))
                rows += [(key, None, None, None, None, word, n) for word, n in rare.items()]
            kinds = [pa.int64()] * 4 + [pa.float64(), pa.binary(), pa.int64()]
            names = ["key", "id", "n_tokens", "n_known", "base", "word", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    rows = texts.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    schema = "key long, id long, n_tokens long, n_known long, base double, word binary, n long"
    scored = rows.mapInArrow(score, schema).join(counts, "word", "left")
    rare = F.col("n_tokens").isNull()
    seen = rare & F.col("count").isNotNull()
    logarithm = F.log10(F.coalesce("count", F.lit(0)) + 1) - scale
    copies = F.count("n_tokens")
    by_text = scored.groupBy("key").agg(
        F.max("id").alias("id"),
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(seen, F.col("n")).otherwise(0)) / copies).cast("long").alias("n_known"),
        (F.max("base") + F.sum(F.when(rare, F.col("n") * logarithm).otherwise(0.0)) / copies).alias("base_score"),
        copies.alias("copies"),
    )
    whole = by_text.join(context_scores(rows.select("key", "text"), tallies, trie), "key").withColumn(
        "score", F.col("score") / F.col("copies")
    )
    # Rows with the same id and text were scored together; each comes back.
    return whole.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
