"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns a table
that is written as Parquet; all but the last return the columns of documents.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.parquet("/path/to/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, decontamination, jobs, near_duplicates, pseudonyms, toxicity
from quarry.llm.tables import stored, without
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of one half or more."""
    model = jobs.toxicity_model(spark, sf_dir)
    return toxicity.score(docs, model, "probability of stage 1").where("`probability of stage 1` < 0.5").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal or similar texts keep the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return without(docs, classes.where("doc_id != class_id")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks).select(*docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format."""
    replaced = pseudonyms.pseudonymise(docs, jobs.pseudonym_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: doc_id, ids, n_tokens, is_exact."""
    return byte_pairs.encode(docs, byte_pairs.read_ranks(), with_decoded=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_values", replace_personal_values),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents; each one's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
