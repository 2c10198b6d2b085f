"""Runnable jobs over the text tables of a dataset folder.

Each function takes (spark, folder); the folder holds documents.parquet and
the other tables named in the function.  Jobs with trained models learn from
``labels`` or from the documents themselves and leave out a held-out part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_pairs, chat, decontamination, hash_forest, language_model, lexical_search, near_duplicates, pseudonyms, quality,
    secret_scan, spelling, toxicity, vector_search)
from quarry.llm.features import fold
from quarry.llm.tables import small_enough, stored
from quarry.sources.tables import read_table

# The key of the pseudonyms; set it to a secret to publish the results.
KEY_VARIABLE = "PSEUDONYM_KEY"
# Labels of every fifth document are never learnt from.
HELD_OUT = 5


def pseudonym_key() -> str:
    return os.environ.get(KEY_VARIABLE, "development key")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced, and the number replaced in each."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(),
                                   count="n_replaced")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, as training text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar texts."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, judged by how many sources and documents show them."""
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"))


def _labelled(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Documents with a label, but for the held-out fifth."""
    labels = (read_table(spark, folder, "labels").select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (fold(F.col("doc_id"), HELD_OUT) != 0)))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(small_enough(labels), "doc_id")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fit on four of five labelled documents; one of these four calibrates."""
    described = quality.describe(_labelled(spark, folder, "quality"))
    return quality.train(stored(described.select(
        "described", "label", (fold(F.col("doc_id"), HELD_OUT) == 1).alias("for_calibration")), "described"))


def _scored(docs: DataFrame, threshold: float) -> DataFrame:
    return docs.select("doc_id", (fold(F.col("doc_id"), HELD_OUT) == 0).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model learnt on labels.quality."""
    docs = read_table(spark, folder, "documents")
    return _scored(quality.score(docs, quality_model(spark, folder)), 0.3)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train(_labelled(spark, folder, "toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, from a model learnt on labels.toxic."""
    docs = read_table(spark, folder, "documents")
    return _scored(toxicity.score(docs, toxicity_model(spark, folder)), 0.5)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token counts and digests of ids and decoded bytes."""
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), byte_pairs.read_ranks())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, from a model learnt on six of seven."""
    held_out = fold(F.col("doc_id"), 7) == 2
    docs = read_table(spark, folder, "documents")
    return language_model.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by whole-number inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings nearest to every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return hash_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the more frequent word it is a variant of."""
    return spelling.group_variants(spelling.letter_runs(read_table(spark, folder, "documents")))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share the weightiest terms with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
