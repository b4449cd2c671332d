"""Full-text search over a document collection of people and their hobbies.

A document matches when an exact field filter holds and its ``favo`` text
shares a token with the query. Scores are BM25 (k1 = 1.2, b = 0.75) with
statistics from the whole collection before filtering: N documents with text,
the document frequency of each query token and the mean token count.

The query has a handful of tokens, so per-document term frequencies are
computed with array functions against the constant token array instead of
exploding every document; collection statistics are scalar subqueries that
run once. Scoring is therefore one pass over the documents with no shuffle
beyond the small statistics aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.text import query_tokens, tokens

K1 = 1.2
B = 0.75
DOC_COLUMNS = ("_index", "_id", "name", "age", "class_id", "sex", "favo")


def union_indexes(collections: list[DataFrame], names: list[str] | None = None) -> DataFrame:
    """Search every collection at once, tagging each document with its index name when given."""
    out = None
    for i, c in enumerate(collections):
        if names is not None:
            c = c.withColumn("_index", F.lit(names[i]))
        out = c if out is None else out.unionByName(c, allowMissingColumns=True)
    return out


def with_terms(docs: DataFrame, query: str) -> DataFrame:
    """Adds ``dl`` (token count) and ``hits``: per distinct query token present, its count."""
    q = query_tokens(query)
    toks = tokens(F.col("favo"))
    per_token = F.transform(q, lambda t: F.struct(t.alias("term"), F.size(F.filter(toks, lambda x: x == t)).alias("tf")))
    return docs.withColumn("dl", F.size(toks)).withColumn(
        "hits", F.filter(per_token, lambda h: h["tf"] > 0)
    ).withColumn("dl", F.when(F.col("favo").isNotNull(), F.col("dl")))


def exact_filter(field: str, value) -> Column:
    """Exact, case-sensitive equality; null is never equal."""
    return F.coalesce(F.col(field) == F.lit(value), F.lit(False))


def text_matches(docs: DataFrame, query: str) -> Column:
    return F.coalesce(F.size("hits") > 0, F.lit(False))


def relevance_scores(docs: DataFrame, query: str) -> DataFrame:
    """Every document sharing a token with the query, with its BM25 score.

    Returns the document columns plus ``score`` and ``matched_terms``.
    """
    d = with_terms(docs, query)
    with_text = d.where(F.col("favo").isNotNull())
    n_docs = with_text.select(F.count("*")).scalar()
    avgdl = with_text.select(F.avg("dl")).scalar()
    df_map = (
        with_text.select(F.explode("hits").alias("h"))
        .groupBy(F.col("h.term").alias("term"))
        .agg(F.count("*").alias("df"))
        .select(F.map_from_entries(F.collect_list(F.struct("term", "df"))))
        .scalar()
    )

    def term_score(h: Column) -> Column:
        df = F.element_at(F.col("_df"), h["term"])
        idf = F.log(F.lit(1.0) + (F.col("_n") - df + F.lit(0.5)) / (df + F.lit(0.5)))
        tf = h["tf"]
        norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("_avgdl"))
        return idf * tf * F.lit(K1 + 1) / (tf + norm)

    # Collection statistics are scalar subqueries, evaluated once and projected as
    # constant columns so the per-term lambda can read them.
    matched = (
        d.where(F.size("hits") > 0)
        .withColumn("_n", n_docs)
        .withColumn("_avgdl", avgdl)
        .withColumn("_df", df_map)
    )
    score = F.aggregate("hits", F.lit(0.0).cast("double"), lambda acc, h: acc + term_score(h))
    return matched.withColumn("score", score).withColumn("matched_terms", F.size("hits")).drop(
        "_n", "_avgdl", "_df"
    )


def filtered_matches(docs: DataFrame, field: str, value, query: str) -> DataFrame:
    """Scored documents that pass the exact filter and share a token with the query."""
    return relevance_scores(docs, query).where(exact_filter(field, value))


def top_hits(matches: DataFrame, offset: int = 0, size: int = 2) -> DataFrame:
    """One page of hits: best score first, then _index and _id."""
    return matches.orderBy(F.desc("score"), "_index", "_id").offset(offset).limit(size)


def terms_facet(matches: DataFrame, field: str, size: int = 10) -> DataFrame:
    """Top ``size`` non-null values of a field among all matches, by count then value."""
    counts = matches.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("doc_count"))
    top = counts.orderBy(F.desc("doc_count"), F.col(field)).limit(size)
    return top.select(F.col(field).cast("string").alias("value"), "doc_count")


def max_metric(matches: DataFrame, field: str) -> DataFrame:
    """Largest non-null value of a numeric field among matches."""
    return matches.agg(F.max(field).cast("bigint").alias("max_value"))


def hit_summary(matches: DataFrame) -> DataFrame:
    """Number of matches and the best score (null without matches)."""
    return matches.agg(F.count("*").alias("total"), F.max("score").alias("max_score"))


WRITE_CHECKS = (
    # reason, failing condition
    ("blank_id", "_id IS NOT NULL AND trim(_id) = ''"),
    ("id_too_long", "octet_length(_id) > 512"),
    ("bad_index", "_index IS NULL OR NOT _index RLIKE '^[a-z0-9][a-z0-9_.-]*$'"),
    ("bad_age", "age < 0"),
)


def write_failure() -> Column:
    """First failing write check of a document, or null when it can be stored."""
    expr = None
    for reason, cond in WRITE_CHECKS:
        c = F.coalesce(F.expr(cond), F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr


def document_ids(docs: DataFrame) -> DataFrame:
    """A document without an id gets one derived from its content, so a replay reuses it."""
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != "_id"])), 256)
    return docs.withColumn("_id", F.coalesce(F.col("_id"), content))


def bulk_write(docs: DataFrame, collection: str, batch_id: int) -> DataFrame:
    """Store valid documents keyed by (_index, _id) and return the write report.

    Report rows: per index, 'submitted' and 'written' counts (``_id`` null), then
    one row per failed document with its reason. Documents repeated under one
    key are stored once.
    """
    from storefront.sources import sinks

    checked = document_ids(docs).withColumn("reason", write_failure()).persist()
    ok = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["_index", "_id"])
    sinks.write_partitioned_batch(ok, collection, batch_id, ["_index"])
    per_index = checked.groupBy("_index").agg(
        F.count("*").alias("submitted"),
        F.count_if(F.col("reason").isNull()).alias("written"),
    )
    summary = per_index.select(
        "_index", F.lit(None).cast("string").alias("_id"),
        F.explode(F.array(
            F.struct(F.lit("submitted").alias("reason"), F.col("submitted").alias("documents")),
            F.struct(F.lit("written").alias("reason"), F.col("written").alias("documents")),
        )).alias("s"),
    ).select("_index", "_id", "s.reason", "s.documents")
    failed = checked.where(F.col("reason").isNotNull()).select(
        "_index", "_id", "reason", F.lit(1).cast("bigint").alias("documents")
    )
    return summary.unionByName(failed)


def read_collection(spark, collection: str) -> DataFrame:
    """Stored documents, one per (_index, _id)."""
    from storefront.sources import sinks

    return sinks.read_upserted(spark, collection, ["_index", "_id"])
