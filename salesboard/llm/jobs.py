"""Corpus preparation jobs over a folder of input tables.

Every job takes a Spark session and a folder with ``documents``, ``pages``,
``conversations``, ``embeddings`` and ``benchmark`` tables (``<name>.parquet``), reads whole
tables and whole texts, and returns its result as a DataFrame. Vocabulary files
are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.llm import (
    attention_lm, bpe, chat_format, decontamination, exact_dedup, language_id, private_data, sentence_pieces, simhash,
    token_alignment, token_counts, url_rules, whitening)
from salesboard.llm.tables import stored
from salesboard.sources.tables import read_table

CONTEXT_TOKENS = 512
SHINGLE_WORDS = 3
FINGERPRINT_DISTANCE = 2
COMPONENTS = 32

# Hosts (with all subdomains) and path beginnings that are let in or kept out.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    return read_table(spark, folder, "documents")


def fold(key: Column, folds: int) -> Column:
    """A fixed fold of a document, from the checksum of its id as text."""
    return F.crc32(key.cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training
    context of 512 tokens."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"), CONTEXT_TOKENS)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal up to white space, and the one of
    each group that stays."""
    return exact_dedup.equal_texts(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document over runs of three words, and the
    group of documents linked by fingerprints at most two bits apart."""
    return simhash.near_equal_texts(documents(spark, folder), SHINGLE_WORDS, FINGERPRINT_DISTANCE)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's BPE token ids and of the text they decode to,
    for comparing encodings between runs and systems."""
    encoded = bpe.encode_documents(documents(spark, folder), vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document. A quarter of the documents
    (``held_out``) is kept from training, to measure accuracy on."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other
    numbers, units and names."""
    return decontamination.leaked_questions(documents(spark, folder), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by the rules on its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its
    formatted text, for comparison with the source."""
    return chat_format.read_back(chat_format.format_conversations(turns))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found = private_data.find_private_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"] != private_data.TERM)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, private_data.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is, to word counts and to a trained
    language model. A fifth of the documents (``held_out``) is not learned from."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = attention_lm.score_texts(documents(spark, folder), ~held_out, vocabulary("byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode
    to, for comparing encodings between runs and systems."""
    encoded = sentence_pieces.encode_pieces(documents(spark, folder), vocabulary("piece_bpe_32k.model"))
    ids = F.array_join(F.col("tokens.id").cast("array<string>"), ",")
    return encoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two vocabularies divide each document: groups of tokens that cover the
    same bytes, and how usual the links between their tokens are in the corpus."""
    aligned = token_alignment.align_tokens(
        documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    scores = token_alignment.link_scores(aligned, token_alignment.pair_counts(aligned))
    return aligned.withColumn("n_links", F.size("link_a").cast("long")).join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the 32 strongest components of the table, scaled to
    unit variance, with figures that show how exact the whitening is.

    Entries are first rounded down to 64ths, so that sums over them are exact.
    Embeddings that are null, or hold nulls or entries that aren't finite (or of
    2**40 and more, whose squares would be lost), are left out.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>"))
    usable = vectors.where(F.forall("embedding", lambda e: e.isNotNull() & (F.abs(e) < 2.0 ** 40)))
    steps = usable.select("vec_id", F.transform("embedding", lambda e: F.floor(e * 64) + 1_000_000).alias("steps"))
    return whitening.whiten(steps, whitening.fit_whitening(steps, "steps", COMPONENTS), "vec_id", "steps")
