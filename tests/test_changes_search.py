import json

from storefront import schemas
from storefront.operators import search as SE


def entry(seq, table, op, rows, database="shop", entry_type="ROWDATA"):
    return (seq, database, table, entry_type, op, None, rows)


def test_search_on_three_documents(spark):
    docs = spark.createDataFrame([
        ("1010", "students", "a", 1, "1", "female", "游泳"),
        ("1012", "students", "b", 2, "1", "male", "下棋"),
        ("1013", "students", "c", 3, "1", "male", "编程"),
    ], schemas.SEARCH_DOCS)
    m = SE.filtered_matches(docs, "sex", "male", "编程")
    assert [r._id for r in SE.top_hits(m).collect()] == ["1013"]
    assert [(r.value, r.doc_count) for r in SE.terms_facet(m, "age").collect()] == [("3", 1)]
    assert SE.max_metric(m, "age").collect()[0].max_value == 3


def test_scores_rise_with_frequency_and_fall_with_length(spark):
    docs = spark.createDataFrame([
        ("1", "a", None, None, None, "x", "chess"),
        ("2", "a", None, None, None, "x", "chess chess"),
        ("3", "a", None, None, None, "x", "chess piano dance"),
        ("4", "a", None, None, None, "x", "Dance, CHESS!"),
        ("5", "a", None, None, None, "x", None),
    ], schemas.SEARCH_DOCS)
    s = {r._id: r.score for r in SE.relevance_scores(docs, "Chess").collect()}
    assert set(s) == {"1", "2", "3", "4"}
    assert s["2"] > s["1"] > s["4"] > s["3"]
