"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import language_id, mixing, near_text, packing, quality_rank
from waybill.llm.holdout import held_out
from waybill.llm.queries import LANGUAGE_HOLDOUT, QUALITY_HOLDOUT, read_corpus, tokenizer_json
from waybill.session import stage


def beside_text(docs: DataFrame) -> DataFrame:
    """The texts beside whole documents, so that no column of an operator replaces one of theirs."""
    return docs.select("text", F.struct(*docs.columns).alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking puts below its cut."""
    labels = read_corpus(spark, source_dir, "labels")
    ranking = quality_rank.learn_quality(docs, labels, ~held_out(F.col("doc_id"), *QUALITY_HOLDOUT))
    return quality_rank.score_quality(beside_text(docs), ranking).where("quality_score >= 0.5").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents without a letter or in none of the learnt languages."""
    models = language_id.learn_languages(docs, ~held_out(F.col("doc_id"), *LANGUAGE_HOLDOUT))
    return language_id.identify_language(beside_text(docs), models).where("language.known").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of exact and near copies.

    Rows are told apart by a key of their own, since a doc_id can be null or repeated.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*docs.columns).alias("document"))
    keyed = stage(keyed, "keyed")
    copies = near_text.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "document.text"))
    kept = copies.where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in training sequences."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", keep_one_copy),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the documents of ``source_dir``."""
    docs = read_corpus(spark, source_dir, "documents")
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, source_dir), "corpus")
    return STAGES[-1][1](spark, docs, source_dir)
