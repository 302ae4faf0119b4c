"""Connected groups of linked ids, found without gathering any group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.plans.storage import save_and_reload
from salesboard.session import new_run_dir

HUB_SHARE = 1000


def _smallest_neighbour(links: DataFrame, large: int) -> DataFrame:
    """``links`` (a, b) with ``least``: the smallest b of each a. Nodes with more
    than ``large`` links are few, so they are broadcast: none fills a task of the join."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > large).select("a", F.col("least").alias("of_hub")))
    marked = links.join(hubs, "a", "left")
    others = marked.where("of_hub is null").join(least.where(F.col("n") <= large), "a")
    return marked.where("of_hub is not null").select("a", "b", F.col("of_hub").alias("least")).union(
        others.select("a", "b", "least"))


def _stored(links: DataFrame) -> DataFrame:
    spark = links.sparkSession
    return save_and_reload(spark, links, new_run_dir(spark, "links"))


def _state(links: DataFrame) -> tuple:
    digest: Column = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id it reaches, for every node that
    reaches a smaller one than itself.

    ``links`` has two columns of ids; direction, repeats and links of an id to
    itself don't matter. Every round ties the larger neighbours of each node,
    then the smaller ones, to its smallest neighbour, until nothing changes: a
    number of rounds that grows with the logarithm of the longest chain. Each
    round is written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = _stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        larger = _smallest_neighbour(both, state[0] // HUB_SHARE).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _smallest_neighbour(larger, state[0] // HUB_SHARE).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a != b").distinct()
        edges, before = _stored(smaller), state
        state = _state(edges)
        if state == before:
            return edges.toDF("node", "root")
