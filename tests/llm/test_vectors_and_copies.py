"""Clusters, hard negatives and near copies against brute-force versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm.bisector_clusters import Tournament, cluster_vectors
from storefront.llm.hard_negatives import mine_negatives
from storefront.llm.minhash_groups import group_near_copies

NAN, INFINITE = float("nan"), float("inf")


def vectors_around(centres, count, size, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(centres, size))[rng.integers(0, centres, count)] + rng.normal(size=(count, size)) * 0.7


def brute_clusters(rows, k, rounds):
    ids = [i for i, _ in rows]
    vectors = [[int(np.floor(1024 * x)) for x in v] for _, v in rows]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((distance(v, c), n) for n, c in enumerate(centroids)) for v in vectors]

    for _ in range(rounds):
        own = defaultdict(list)
        for (_, n), v in zip(assign(), vectors):
            own[n].append(v)
        centroids = [[sum(x) // len(own[n]) for x in zip(*own[n])] if n in own else c for n, c in enumerate(centroids)]
    found = assign()
    inertia = defaultdict(int)
    for d, n in found:
        inertia[n] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digests[n]) for i, (d, n) in zip(ids, found))


def test_clusters_equal_brute_force(spark):
    vectors = vectors_around(5, 150, 6, 1).tolist()
    rows = list(enumerate(vectors)) + [(500 + i, vectors[3]) for i in range(60)]
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [NAN] * 6), (904, [INFINITE] * 6), (905, [1e30] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS vector", "2 AS cluster")
    found = cluster_vectors(frame, length=6, rounds=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_clusters(rows, 8, 4)
    few = cluster_vectors(frame.where("vec_id < 3"), length=6).collect()
    assert sorted(r["cluster"] for r in few) == [0, 1, 2] and all(r["distance"] == 0 for r in few)
    assert cluster_vectors(frame.limit(0), length=6).count() == 0


def test_ties_stay_with_the_smaller_centroid():
    centroids = np.array([[0, 4], [4, 0], [0, 0], [0, 4]])
    assert Tournament(centroids).nearest(np.array([[2, 2], [0, 2], [0, 4], [5, 1], [0, 1]])).tolist() == [0, 0, 0, 1, 2]


def brute_negatives(rows, anchors):
    scaled = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    found = []
    for anchor in anchors:
        label, own = scaled[anchor]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in scaled.items() if i != anchor)
        near = [(i, -s) for s, i in scores if scaled[i][0] == label][:5]
        for positive, score in near:
            other = [(i, -s) for s, i in scores if scaled[i][0] != label and 30 * score <= -100 * s <= 90 * score][:10]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(other, 1)]
    return sorted(found)


def test_negatives_equal_brute_force(spark, monkeypatch):
    """Vectors of very different lengths, ties, a rare label and repeated rows, in one block and in many."""
    rng = np.random.default_rng(4)
    vectors = vectors_around(6, 400, 8, 2)
    vectors[::9] *= rng.uniform(0.01, 30, (len(vectors[::9]), 1))
    vectors[200:260] = vectors[20]
    vectors[7] = 0
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(rng.integers(0, 4, 400), vectors))]
    rows[20] = (20, 77, rows[20][2])
    odd = [(1000, None, [1.0] * 8), (1020, 1, None), (1040, 1, [NAN] * 8), (1060, 1, [None] * 8), (1080, 1, []), (None, 1, [1.0] * 8)]
    frame = spark.createDataFrame(rows + rows[:30] + odd, "vec_id long, label int, embedding array<double>")
    frame = frame.selectExpr("*", "1 AS vector", "2 AS part", "3 AS ranges")
    expected = brute_negatives(rows, range(0, 400, 20))
    for size in (4096, 100):
        monkeypatch.setattr("storefront.llm.hard_negatives.VECTORS_PER_BLOCK", size)
        monkeypatch.setattr("storefront.llm.hard_negatives.ANCHORS_PER_BLOCK", size // 10)
        assert sorted(tuple(r) for r in mine_negatives(frame, F.col("vec_id") % 20 == 0).collect()) == expected
    assert mine_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def brute_groups(rows):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return sorted((i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("part", [1024, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, part):
    """Groups with edits around the limit, also chains of them, a shared passage, copies and short texts."""
    monkeypatch.setattr("storefront.llm.minhash_groups.SETS_PER_PART", part)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(5):
        original = rng.choices(vocabulary, k=90)
        for _ in range(20):
            copy = list(original)
            for at in rng.sample(range(90), rng.randint(0, 4)):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=15)) for _ in range(25)]
    texts += [texts[0].upper(), texts[0], "a b", "A  b", "a", None, "", " \n"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS key", "3 AS n", "4 AS mark")
    assert sorted(tuple(r) for r in group_near_copies(frame).collect()) == brute_groups(rows)


def test_near_copies_of_odd_documents(odd_documents, no_documents):
    found = group_near_copies(odd_documents).collect()
    assert len(found) == 11 and {r["component_id"] for r in found if r["doc_id"] in (1, 2)} == {1}
    assert group_near_copies(no_documents).count() == 0
