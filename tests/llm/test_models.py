import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm import queries
from storefront.llm.language_id import LanguageModel, fit, identify_languages, with_known_language
from storefront.llm.ppm import score_texts, words
from tests.llm.conftest import ROWS


def test_base_score_and_trie(odd_documents, no_documents):
    training = F.coalesce(F.col("doc_id") != 3, F.lit(True))
    counts = Counter()
    for doc_id, text, *_ in ROWS:
        if doc_id != 3:
            counts.update([*words(text), b"\n"])
    total = sum(counts.values())
    # Few frequent words, so that most counts are joined.
    found = score_texts(odd_documents, training, frequent_words=5, max_nodes=200).collect()
    expected = []
    for doc_id, text, *_ in ROWS:
        tokens = [*words(text), b"\n"]
        base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        expected.append((doc_id, len(tokens), sum(t in counts for t in tokens), round(base, 6)))
    got = [(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in found)
    assert score_texts(no_documents, training).count() == 0


def test_contexts_beyond_the_shared_ones_count(odd_documents):
    """Scores are the same whether few or all contexts are sent to the tasks, for texts seen in training and others."""
    training = F.coalesce(F.col("doc_id") != 3, F.lit(True))

    def scores(max_nodes):
        found = score_texts(odd_documents, training, max_nodes=max_nodes).collect()
        return sorted((str(r["doc_id"]), r["score"]) for r in found)

    whole = scores(1_000_000)
    for few in (1, 60):
        for (doc, score), (same, expected) in zip(scores(few), whole, strict=True):
            assert doc == same and score == pytest.approx(expected, rel=1e-5)


def test_languages_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, data).join(truth, "doc_id").where("held_out AND lang_pred <> 'und'")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_rare_languages_are_learnt(spark, tokenizer_dir):
    rows = [(f"the cat sat on mat {i}", "en") for i in range(2000)] + [("le chat était là", "fr")]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), f"{tokenizer_dir}/piece_bpe_32k.model", sample_rows=2)
    assert model.languages == ["en", "fr"]


def test_words_sum_over_all_segmentations():
    """Against every way to cut the words; long words and mixed lengths score as they do alone."""
    pieces = {"▁": 1, "a": 2, "b": 3, "ab": 4, "▁a": 5, "aba": 6}
    table = np.random.default_rng(1).uniform(0.001, 0.2, (len(pieces) + 2, 2))
    table[-1] = 0
    model = LanguageModel(["x", "y"], np.zeros(2), pieces, table, np.full(2, -1.0), 3)

    def listed(word):
        if not word:
            return np.ones(2)
        cuts = [(word[:n], word[n:]) for n in range(1, len(word) + 1)]
        return sum(table[pieces.get(head, 0)] * listed(rest) for head, rest in cuts if head in pieces or len(head) == 1)

    words = ["▁abab", "▁", "▁aba", "▁azba", "▁ababababab", "▁b"]
    assert np.allclose(model.forward(words), [np.log(listed(w)) for w in words])
    # One character repeated has the same ratio at each step in the end.
    long = model.forward(["c" * 20000, "c" * 80, "ab"])
    assert np.allclose(long[0], 250 * long[1]) and np.allclose(long[2], np.log(listed("ab")))


def test_untaught_languages_go(spark, tokenizer_dir):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("n_chars > 500")
    model = fit(rows.where("lang <> 'de'"), f"{tokenizer_dir}/piece_bpe_32k.model")
    kept = with_known_language(rows, model)
    shares = kept.groupBy("lang").count().join(rows.groupBy("lang").agg(F.count("*").alias("n")), "lang", "right").collect()
    share = {r["lang"]: (r["count"] or 0) / r["n"] for r in shares}
    assert share["de"] < 0.05 and min(share[x] for x in ("en", "fr", "es")) > 0.97


@pytest.mark.parametrize("labelled", [True, False])
def test_texts_without_a_language(odd_documents, no_documents, tokenizer_dir, labelled):
    model = fit(odd_documents if labelled else no_documents, f"{tokenizer_dir}/piece_bpe_32k.model")
    found = identify_languages(odd_documents, model).collect()
    assert len(found) == len(ROWS)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[i] for i in (4, 5, 6, 7)] == ["und"] * 4
    assert by_id[3] == ("fr" if labelled else "und")
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_languages(no_documents, model).count() == 0
