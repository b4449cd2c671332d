"""Named queries on the search collection (all indexes at once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import search as SE
from storefront.plans import defaults
from storefront.session import use_utc
from storefront.sources.tables import read_table


def search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "search_docs")


def _matches(spark, data_dir, field=defaults.SEARCH_FIELD, value=defaults.SEARCH_VALUE, q=defaults.SEARCH_QUERY):
    return SE.filtered_matches(search_docs(spark, data_dir), field, value, q)


def document_text_match(spark: SparkSession, data_dir: str, field: str = defaults.SEARCH_FIELD,
                        value: str = defaults.SEARCH_VALUE, q: str = defaults.SEARCH_QUERY) -> DataFrame:
    m = _matches(spark, data_dir, field, value, q)
    return m.select("_index", "_id", F.col("matched_terms").cast("int"))


def relevance_scores(spark: SparkSession, data_dir: str, q: str = defaults.SEARCH_QUERY) -> DataFrame:
    return SE.relevance_scores(search_docs(spark, data_dir), q).select("_index", "_id", "score")


def document_search(spark: SparkSession, data_dir: str, field: str = defaults.SEARCH_FIELD,
                    value: str = defaults.SEARCH_VALUE, q: str = defaults.SEARCH_QUERY,
                    offset: int = defaults.PAGE_OFFSET, size: int = defaults.PAGE_SIZE) -> DataFrame:
    page = SE.top_hits(_matches(spark, data_dir, field, value, q), offset, size)
    return page.select("_index", "_id", "score", *SE.DOC_COLUMNS[2:])


def terms_facet(spark: SparkSession, data_dir: str, field: str = defaults.SEARCH_FIELD,
                value: str = defaults.SEARCH_VALUE, q: str = defaults.SEARCH_QUERY,
                facet: str = defaults.FACET_FIELD, size: int = defaults.FACET_SIZE) -> DataFrame:
    return SE.terms_facet(_matches(spark, data_dir, field, value, q), facet, size)


def max_metric(spark: SparkSession, data_dir: str, field: str = defaults.SEARCH_FIELD,
               value: str = defaults.SEARCH_VALUE, q: str = defaults.SEARCH_QUERY,
               metric: str = defaults.METRIC_FIELD) -> DataFrame:
    return SE.max_metric(_matches(spark, data_dir, field, value, q), metric)


def hit_summary(spark: SparkSession, data_dir: str, field: str = defaults.SEARCH_FIELD,
                value: str = defaults.SEARCH_VALUE, q: str = defaults.SEARCH_QUERY) -> DataFrame:
    return SE.hit_summary(_matches(spark, data_dir, field, value, q))


def _sql_escape(s: str) -> str:
    return s.replace("'", "''")


# Tokens: lower-case, put spaces around each Han character, then take runs of letters and digits.
SEARCH_CTE = f"""
docs AS (
  SELECT *, regexp_extract_all(regexp_replace(lower(favo), '(\\p{{Han}})', ' \\1 ', 'g'),
                               '[\\p{{L}}\\p{{N}}]+') AS toks
  FROM search_docs
),
q AS (
  SELECT DISTINCT unnest(regexp_extract_all(regexp_replace(lower('{_sql_escape(defaults.SEARCH_QUERY)}'),
                         '(\\p{{Han}})', ' \\1 ', 'g'), '[\\p{{L}}\\p{{N}}]+')) AS term
),
stats AS (SELECT COUNT(*) AS n, AVG(len(toks)) AS avgdl FROM docs WHERE favo IS NOT NULL),
tf AS (
  SELECT d._index, d._id, q.term, len(list_filter(d.toks, lambda x: x = q.term)) AS tf, len(d.toks) AS dl
  FROM docs d CROSS JOIN q WHERE d.favo IS NOT NULL
),
dfs AS (SELECT term, COUNT(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term),
scored AS (
  SELECT t._index, t._id,
         SUM(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * t.tf * 2.2
             / (t.tf + 1.2 * (0.25 + 0.75 * t.dl / s.avgdl))) AS score,
         COUNT(*)::INTEGER AS matched_terms
  FROM tf t JOIN dfs f USING (term) CROSS JOIN stats s
  WHERE t.tf > 0 GROUP BY t._index, t._id
),
hits AS (
  SELECT d.*, s.score, s.matched_terms FROM scored s JOIN docs d USING (_index, _id)
  WHERE d.{defaults.SEARCH_FIELD} = '{_sql_escape(defaults.SEARCH_VALUE)}'
)
"""

RELEVANCE_SCORES_SQL = f"WITH {SEARCH_CTE} SELECT _index, _id, score FROM scored"

DOCUMENT_TEXT_MATCH_SQL = f"WITH {SEARCH_CTE} SELECT _index, _id, matched_terms FROM hits"

DOCUMENT_SEARCH_SQL = f"""
WITH {SEARCH_CTE}
SELECT _index, _id, score, name, age, class_id, sex, favo FROM hits
ORDER BY score DESC, _index, _id LIMIT {defaults.PAGE_SIZE} OFFSET {defaults.PAGE_OFFSET}
"""

TERMS_FACET_SQL = f"""
WITH {SEARCH_CTE}
SELECT CAST({defaults.FACET_FIELD} AS VARCHAR) AS value, COUNT(*)::BIGINT AS doc_count FROM hits
WHERE {defaults.FACET_FIELD} IS NOT NULL GROUP BY {defaults.FACET_FIELD}
ORDER BY doc_count DESC, {defaults.FACET_FIELD} LIMIT {defaults.FACET_SIZE}
"""

MAX_METRIC_SQL = f"WITH {SEARCH_CTE} SELECT MAX({defaults.METRIC_FIELD})::BIGINT AS max_value FROM hits"

HIT_SUMMARY_SQL = f"WITH {SEARCH_CTE} SELECT COUNT(*)::BIGINT AS total, MAX(score) AS max_score FROM hits"
