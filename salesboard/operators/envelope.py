"""Leader after each update: the best of many step functions over time.

Each key's value is a step function along integer points ``0..n-1`` of its
group (a city, or everything). The leader at a point is the best key whose
value interval covers it. Intervals are split into dyadic blocks (at most
two per level), the best interval per block is a partial aggregation, and a
point's leader is the best of its ``levels + 1`` enclosing blocks. Work is
``O(rows * levels)`` with equi-joins only; no group is ever gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _levels(max_points: int) -> int:
    return max(1, int(max_points).bit_length())


def dyadic_blocks(lo: Column, hi: Column, levels: int) -> Column:
    """Array of ``(level, block)`` structs that exactly tile ``[lo, hi]``."""
    def at_level(l: Column) -> Column:
        size = F.pow(F.lit(2), l).cast("bigint")
        first = F.ceil(lo / size).cast("bigint")
        last = (F.floor((hi + 1) / size) - 1).cast("bigint")
        cands = F.array_distinct(F.array(first, last))

        def canonical(n: Column) -> Column:
            parent = F.floor(n / 2).cast("bigint")
            psize = size * 2
            parent_inside = (parent * psize >= lo) & ((parent + 1) * psize - 1 <= hi)
            return (n >= first) & (n <= last) & ~((l < levels) & parent_inside)

        return F.transform(F.filter(cands, canonical),
                           lambda n: F.struct(l.cast("int").alias("level"), n.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level))


def leader_at_points(intervals: DataFrame, points: DataFrame, group: list[str],
                     rank: str, max_points: int) -> DataFrame:
    """Best interval covering each point.

    ``intervals``: ``group..., lo, hi, rank`` where ``rank`` is a struct
    whose minimum is the best (ties resolved inside the struct).
    ``points``: ``group..., point``. Returns ``group..., point, best``.
    """
    levels = _levels(max_points)
    blocks = intervals.select(*group, rank, F.explode(
        dyadic_blocks(F.col("lo"), F.col("hi"), levels)).alias("blk")).select(
        *group, F.col("blk.level").alias("level"), F.col("blk.block").alias("block"), rank)
    best_block = blocks.groupBy(*group, "level", "block").agg(F.min(rank).alias("_best"))
    probes = points.select(*group, "point", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    probes = probes.withColumn(
        "block", F.floor(F.col("point") / F.pow(F.lit(2), F.col("level"))).cast("bigint"))
    joined = probes.join(best_block, group + ["level", "block"])
    return joined.groupBy(*group, "point").agg(F.min("_best").alias("best"))
