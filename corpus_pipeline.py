"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before it kept and returns the columns of the
documents table; the last returns encoded documents. Stages are written as
Parquet in between, so a lost executor or a restart costs one stage at most.
Rows that share a ``doc_id`` stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm import bpe, decontamination, exact_dedup, jobs, language_id, simhash
from salesboard.llm.tables import stored
from salesboard.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, in their own columns."""
    ids = stored(dropped.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told: those without text or letters go.
    Without any labelled document, no others do."""
    model = language_id.fit_language_model(docs)
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language(F.col("text"), model)["lang"] != language_id.UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.equal_texts(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-equal texts, that with the smallest id."""
    groups = simhash.near_equal_texts(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_DISTANCE)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return _without(docs, decontamination.leaked_questions(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed for training, and what they spell."""
    return bpe.encode_documents(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
