"""The operators applied to a folder of tables, as functions of (spark, data_dir).

Tables are Parquet files or folders named `<table>.parquet`. Tokenizer files are looked up
in `tokenizer_dir`, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.bisector_clusters import cluster_vectors
from storefront.llm.byte_bpe import round_trip
from storefront.llm.html_text import extract_main_text
from storefront.llm.jaccard_join import join_similar
from storefront.llm.language_id import fit, identify_languages
from storefront.llm.line_frequency import judge_documents
from storefront.llm.minhash_groups import group_near_copies
from storefront.llm.packing import pack_documents
from storefront.llm.permutation_index import nearest_vectors
from storefront.llm.ppm import score_texts
from storefront.llm.token_counts import token_counts


def tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(folds: int, id_col: str = "doc_id") -> Column:
    """Whether a row is kept out of training: the same rows at every size. A null id trains."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 2, F.lit(False))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json", tokenizer_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model", tokenizer_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_dir))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under word frequencies and under a byte-context trie."""
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out(7))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    model = fit(documents.where(~held_out(4)), tokenizer("piece_bpe_32k.model", tokenizer_dir))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line figures of every document and whether it passes the quality rules."""
    return judge_documents(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 75% or more."""
    return join_similar(table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and its distance to the centroid."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85% or more, and which one is kept."""
    return group_near_copies(table(spark, data_dir, "documents"))
