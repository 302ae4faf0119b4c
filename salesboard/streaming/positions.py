"""Which log positions a stream has taken, kept as ranges.

Offsets of a partition are handed out one after another, so what was taken is
mostly one range, with a gap where a capture is late. The table holds, per block
of 65,536 offsets, the ranges taken so far: it grows with blocks and gaps, not
with records, and no group is larger than a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.operators import upsert
from salesboard.plans.storage import read_if_any
from salesboard.sources.event_log import RECORD_KEYS, distinct_records

BLOCK_BITS = 16
BLOCK_KEYS = ["log_partition", "block"]


def _block() -> F.Column:
    return F.shiftright("log_offset", BLOCK_BITS).alias("block")


def taken(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Ranges (``log_partition, block, first, last``) taken before a batch."""
    if read_if_any(spark, table) is None:
        return None
    stored = upsert.current(spark, table, BLOCK_KEYS, before=batch_id)
    return stored.select(*BLOCK_KEYS, F.inline("ranges"))


def new_records(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """One row per record of the batch that no earlier batch had."""
    distinct = distinct_records(batch)
    if before is None:
        return distinct
    inside = (F.col("n.log_partition") == F.col("t.log_partition")) & (F.col("n.block") == F.col("t.block")) & (
        F.col("n.log_offset").between(F.col("t.first"), F.col("t.last")))
    return distinct.select("*", _block()).alias("n").join(before.alias("t"), inside, "left_anti").drop("block")


def merged(records: DataFrame, before: DataFrame | None) -> DataFrame:
    """The ranges of all blocks that ``records`` touch, with these added."""
    own = records.select(*RECORD_KEYS).select(
        "log_partition", _block(), F.col("log_offset").alias("first"), F.col("log_offset").alias("last"))
    if before is not None:
        own = own.unionByName(before.join(own.select(*BLOCK_KEYS).distinct(), BLOCK_KEYS, "left_semi"))
    ordered = Window.partitionBy(*BLOCK_KEYS).orderBy("first")
    gaps = own.withColumn("gap", (F.col("first") > F.lag("last").over(ordered) + 1).cast("int"))
    numbered = gaps.withColumn("part", F.sum(F.coalesce("gap", F.lit(0))).over(ordered))
    ranges = numbered.groupBy(*BLOCK_KEYS, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy(*BLOCK_KEYS).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
