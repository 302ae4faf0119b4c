"""Equal texts: which documents say the same, and which copy to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FILTER_BITS = 1 << 26


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: its key, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when they differ only in ASCII white space; null counts as
    empty, and all empty texts are equal. The document with the most
    characters stays, of those the one with the smallest key; ``keep_id`` is
    its key. Repeated rows of one key share their fate and count separately in
    ``group_size``. Other columns of ``docs`` are not read.

    Texts are hashed in one scan and never shuffled. A first pass over the
    hashes sets a bit of a filter wherever two of them meet; the second tests
    each hash against it. Only hashes that hit a set bit are grouped, the rest
    are unique for certain and pass straight through. The filter has at most
    ``filter_bits`` / 64 rows (a power of two), whatever the size of ``docs``;
    with many more documents than bits, more unique hashes are grouped in vain
    but the result is the same.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    slot = F.xxhash64("sha").bitwiseAND(F.lit(filter_bits - 1))
    hashes = stored(docs.select(
        F.col(key).alias("id"),
        F.unhex(F.sha2(F.regexp_replace(content, WHITE_SPACE, ""), 256)).alias("sha"),
        F.char_length(content).alias("n_chars")), "text-hashes")
    hashes = hashes.withColumns({
        "word": F.shiftright(slot, 6), "bit": slot.bitwiseAND(F.lit(63)).cast("int")})

    met = hashes.groupBy("word", "bit").count().where("count > 1")
    words = met.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    tested = hashes.join(F.broadcast(words), "word", "left").withColumn(
        "maybe_repeated", F.coalesce(F.bit_get("bits", F.col("bit")) == 1, F.lit(False)))

    groups = stored(
        tested.where("maybe_repeated").groupBy("sha").agg(
            F.count(F.lit(1)).alias("size"),
            F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")).getField("id").alias("first_id"),
        ).where("size > 1"), "equal-texts")
    repeated = tested.where("maybe_repeated").join(groups, "sha", "left").select(
        "id", "sha", F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("size"))
    unique = tested.where(~F.col("maybe_repeated")).select(
        "id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("size"))
    return repeated.union(unique).select(
        F.col("id").alias(key), "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
