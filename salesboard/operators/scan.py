"""Skew-safe ordered scans: running sums and positions within a key.

A window partitioned by a key sends every row of that key to one task; a
key holding a third of the rows would make that task a third of the job.
These scans split each key's timeline into buckets (a column that never
decreases along the order, such as the minute of a timestamp):

1. sum per ``(key, bucket)`` - a partial aggregation;
2. prefix over the buckets of each key - one row per active bucket, so its
   size is bounded by the time span, not by the data volume;
3. a window within ``(key, bucket)`` plus the carried prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.session import state_root

MINUTE_MICROS = 60_000_000


def minute_bucket(ts: Column) -> Column:
    """Minutes since the epoch: a bucket that follows time order."""
    return F.floor(F.unix_micros(ts) / MINUTE_MICROS).cast("bigint")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column,
                out: str, bucket: Column) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to this one.

    ``order`` must be a total order within each key, and ``bucket`` must not
    decrease along it.
    """
    b = df.withColumn("_bucket", bucket).withColumn("_v", value)
    sums = b.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_bsum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = sums.select(*keys, "_bucket", F.sum("_bsum").over(before).alias("_carry"))
    joined = b.join(carry, keys + ["_bucket"])
    upto = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_v").over(upto) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(out, total).drop("_bucket", "_v", "_carry")


def position_in_key(df: DataFrame, keys: list[str], order: list[str], out: str,
                    bucket: Column) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key, in ``order``."""
    return running_sum(df, keys, order, F.lit(1).cast("bigint"), out, bucket)


def next_in_key(df: DataFrame, keys: list[str], order: list[str], point: str, out: str,
                bucket: Column) -> DataFrame:
    """Add ``out`` = ``point`` of the next row of the same key (null for the last)."""
    b = df.withColumn("_bucket", bucket)
    firsts = b.groupBy(*keys, "_bucket").agg(F.min_by(point, F.struct(*order)).alias("_first"))
    nxt = Window.partitionBy(*keys).orderBy("_bucket")
    follow = firsts.select(*keys, "_bucket", F.lead("_first").over(nxt).alias("_next_bucket_first"))
    joined = b.join(follow, keys + ["_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return joined.withColumn(
        out, F.coalesce(F.lead(point).over(within), F.col("_next_bucket_first"))
    ).drop("_bucket", "_next_bucket_first")


def global_row_number(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out`` = 1-based rank of each row in a total ``order``, without
    gathering rows into one task. Without an ``order``, rows keep the one in
    which they are stored and aren't shuffled.

    The rows are range-partitioned and sorted, numbered within each
    partition, and offset by the row counts of the earlier partitions (one
    small row per partition). The sorted, numbered rows are checkpointed to
    the shared checkpoint folder first, so counts and numbers come from the
    same materialized copy even if tasks are retried.
    """
    state_root(df.sparkSession)
    s = ((df.orderBy(*order) if order else df)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint())
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_m0", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    ranked = s.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(out, F.col("_mid") - F.col("_m0") + F.col("_off") + 1).drop(
        "_pid", "_mid", "_m0", "_off")
