"""Jobs over a corpus folder: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import (
    html_text,
    language_id,
    licenses,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality_rank,
    repeated_text,
    token_align,
    token_store,
    vector_search,
)
from waybill.llm.holdout import held_out
from waybill.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

#: Remainders of the id's checksum that are held out, as (divisor, remainder).
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (5, 0)


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model's bytes, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def token_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document into a token table and read counts and checksums back."""
    path = new_run_dir(spark, "token-table")
    token_store.write_token_table(read_corpus(spark, source_dir, "documents"), path, tokenizer_json())
    return token_store.with_checksum(token_store.read_token_table(spark, path))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document's tokens into as few training sequences as possible."""
    return packing.pack_documents(read_corpus(spark, source_dir, "documents"), tokenizer_json())


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    return mixing.mix_sources(read_corpus(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a ranking learnt from two thirds of the labels."""
    documents, labels = (read_corpus(spark, source_dir, name) for name in ("documents", "labels"))
    apart = held_out(F.col("doc_id"), *QUALITY_HOLDOUT)
    ranking = quality_rank.learn_quality(documents, labels, ~apart)
    return quality_rank.score_quality(documents.select("doc_id", "text"), ranking).select(
        "doc_id",
        apart.alias("held_out"),
        F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name every document's language with models learnt from four fifths of the documents."""
    documents = read_corpus(spark, source_dir, "documents")
    apart = held_out(F.col("doc_id"), *LANGUAGE_HOLDOUT)
    models = language_id.learn_languages(documents, ~apart)
    return language_id.identify_language(documents.select("doc_id", "text"), models).select(
        "doc_id", apart.alias("held_out"), "language.lang_pred", "language.score"
    )


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    pages = read_corpus(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find every licence text or notice in the documents."""
    return licenses.find_licenses(read_corpus(spark, source_dir, "documents"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the exact and near copies among all documents."""
    return near_text.near_duplicates(read_corpus(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    embeddings = read_corpus(spark, source_dir, "embeddings")
    return vector_search.nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))


def embedding_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link and group the near-duplicate embeddings."""
    return near_vectors.near_vectors(read_corpus(spark, source_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align the tokens of two vocabularies over every document."""
    return token_align.score_links(read_corpus(spark, source_dir, "documents"), tokenizer_json(), piece_model())


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of every document."""
    return repeated_text.without_repeats(read_corpus(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
