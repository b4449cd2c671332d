import random

import numpy as np
from pyspark.sql import functions as F

from storefront.llm.jaccard_join import join_similar, one_of_each
from storefront.llm.permutation_index import nearest_vectors
from storefront.operators.graph import connected_components


def brute_components(rows):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def test_components_equal_brute_force(spark):
    """Groups of near copies with edits around the threshold, a shared passage, copies and short texts."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(6):
        original = rng.choices(vocabulary, k=80)
        for _ in range(12):
            copy = list(original)
            for at in rng.sample(range(80), rng.randint(0, 4)):
                copy[at] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=20)) for _ in range(20)]
    texts += [texts[0].upper(), texts[0], "a b", "A  b", "a", None, "", " \n"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS key", "3 AS n", "4 AS mark")
    found = sorted(tuple(r) for r in join_similar(frame).collect())
    expected = brute_components(rows)
    assert found == expected
    kept = one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in expected})


def test_links_beside_a_shared_passage(spark):
    """Most texts only share a passage; some are also similar to each other, though not to the longest ones."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    endings = [[f"e{i}_{j}" for j in range(14)] for i in range(8)]
    texts = [passage + [f"u{i}_{j}" for j in range(rng.randint(9, 30))] for i in range(120)]
    texts += [passage + rng.choice(endings)[: rng.randint(6, 14)] + [f"v{i}_{j}" for j in range(rng.randint(0, 6))] for i in range(80)]
    texts += [passage[5:] + passage[: rng.randint(0, 9)] for _ in range(10)]
    rng.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = sorted(tuple(r) for r in join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    expected = brute_components(rows)
    assert found == expected
    assert 100 < len({c for _, _, c in expected}) < len(rows) - 20


def test_odd_documents_join(odd_documents, no_documents):
    found = join_similar(odd_documents).collect()
    assert len(found) == 11
    assert {r["component_id"] for r in found if r["doc_id"] in (1, 2)} == {1}
    assert join_similar(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.count() == 3001
    assert found.select("component").distinct().collect()[0][0] == 0


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16)).round(3)
    vectors[100:130] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS vector", "2 AS part")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 600, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort([np.arange(600), -scores])[:20]) & set(own.vec_id))
        assert list(own.sort_values("rank").vec_id) == list(own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id)
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits / found.query_id.nunique() / 20 >= 0.9
    few = nearest_vectors(frame.where("vec_id < 5"), F.col("vec_id") % 20 == 0).collect()
    assert [r["rank"] for r in few] == [1, 2, 3, 4]
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
