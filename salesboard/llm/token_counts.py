"""Token counts of documents, for length limits and token budgets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import by_bytes, pieces


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text, without begin, end or other added tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file; the driver reads it and
    sends its contents to the tasks. Texts are encoded in batches of about
    equal bytes, long ones in pieces cut where no token can span, and only the
    counts leave the Python worker. Null counts as empty, which has no tokens.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for column in columns:
            counts: list[int] = []
            for batch in by_bytes(column):
                cut = [list(pieces(text)) for text in batch.to_pylist()]
                lengths = iter([len(e) for e in tokenizer.encode_batch_fast(
                    [piece for own in cut for piece in own], add_special_tokens=False)])
                counts.extend(sum(next(lengths) for _ in own) for own in cut)
            yield pa.array(counts, pa.int64())

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Every row of ``docs`` gives a row, repeated ones too; other columns of
    ``docs`` are not read. A null text has 0 bytes and 0 tokens.
    """
    counted = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
