"""Every change of a city's leader, as records are applied in order."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, localcontext
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.operators.envelope import leader_at_points
from salesboard.operators.scan import minute_bucket
from salesboard.plans.storage import save_and_reload
from salesboard.schema import CITY_KEYS
from salesboard.sources.event_log import LOG_ORDER, RECORD_KEYS

# The workers need no copy of this package to run ``_follow``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_RECORDS = 50_000
CENT = Decimal("0.01")

def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leader changes of parts of cities, whose rows come one after another in
    log order. Rows without a time are totals from before the part."""
    at = leader = None  # of the row before
    exact: dict[tuple, Decimal] = {}
    shown: dict[tuple, Decimal] = {}
    ranked: list[tuple] = []  # what each seller had or has, the best first
    with localcontext(prec=60):
        for batch in batches:
            changes, leaders = [], []
            columns = [batch[name].to_pylist() for name in ("city", "part", "salesman", "source", "amount")]
            for i, (*part, salesman, source, amount) in enumerate(zip(*columns, strict=True)):
                if part != at:
                    at, leader, exact, shown, ranked = part, None, {}, {}, []
                seller = salesman, source
                exact[seller] = total = exact.get(seller, 0) + amount
                shown[seller] = down = -total.quantize(CENT, ROUND_HALF_UP)
                heappush(ranked, (down, *seller))
                while shown[ranked[0][1:]] != ranked[0][0]:
                    heappop(ranked)
                if ranked[0][1:] != leader:
                    leader = ranked[0][1:]
                    changes.append(i)
                    leaders.append((*leader, -ranked[0][0]))
            records = batch.select([*RECORD_KEYS, "log_time", "city"]).take(pa.array(changes, pa.int64()))
            names = zip(*leaders) if leaders else ((), (), ())
            kinds = pa.string(), pa.string(), pa.decimal128(38, 2)
            found = pa.record_batch([*records.columns, *map(pa.array, names, kinds)],
                                    names=[*records.schema.names, "salesman", "source", "total_amount"])
            yield found.filter(found["log_time"].is_valid())


def _divided(records: DataFrame) -> DataFrame:
    """Records with the ``part`` of their city's timeline: whole minutes, with
    about ``PART_RECORDS`` records."""
    timed = records.withColumn("minute", minute_bucket(F.col("log_time")))
    before = Window.partitionBy("city").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.sum("n").over(before) / PART_RECORDS).cast("int").alias("part")
    later = timed.groupBy("city", "minute").agg(F.count(F.lit(1)).alias("n")).select("city", "minute", part).where("part > 0")
    return timed.join(later, ["city", "minute"], "left").drop("minute").withColumn("part", F.coalesce("part", F.lit(0)))


def _openings(records: DataFrame) -> DataFrame:
    """The totals with which each part but a city's first begins: those of its own
    sellers, and the best of all others, whose totals stand still meanwhile."""
    sums = records.groupBy(*CITY_KEYS, "part").agg(F.sum("amount").alias("own"))
    parts = records.groupBy("city", "part").agg(F.count(F.lit(1)).alias("n")).where("part > 0")
    ends = parts.groupBy("city").agg(F.max("part").alias("end"))
    own = Window.partitionBy(*CITY_KEYS).orderBy("part")
    upto = sums.join(ends, "city").select(
        *CITY_KEYS, "part", "end", F.lead("part").over(own).alias("next"),
        F.sum("own").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"))
    moving = upto.where("next is not null").select(*CITY_KEYS, F.col("next").alias("part"), F.col("total").alias("amount"))
    still = upto.select("city", (F.col("part") + 1).alias("lo"), (F.coalesce("next", F.col("end") + 1) - 1).alias("hi"),
                        F.struct((-round_cents(F.col("total"))).alias("neg"), "salesman", "source").alias("rank"))
    most = ends.agg(F.max("end")).first()[0] + 1
    best = leader_at_points(still.where("lo <= hi"), parts.select("city", F.col("part").alias("point")), ["city"], "rank", most)
    return moving.unionByName(best.select("city", "best.salesman", "best.source", F.col("point").alias("part"),
                                          (-F.col("best.neg")).alias("amount")))


def leader_changes(sales: DataFrame, folder: str) -> DataFrame:
    """One row per record after which its city has another leader than before.

    ``sales`` has the city keys, ``amount`` and the columns of the log order. The
    records of a city are followed one by one, in log order, with the rounded total
    of each seller at hand. A city with many records is divided into parts of its
    timeline, each of which starts from the totals of its first moment, so no task
    has to follow a whole hot city. The records are written once under ``folder``.
    """
    spark, exact = sales.sparkSession, F.col("amount").cast("decimal(38,6)").alias("amount")
    records = save_and_reload(spark, sales.select(*CITY_KEYS, exact, *LOG_ORDER), f"{folder}/records")
    sizes = records.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    rows = records.withColumn("part", F.lit(0))
    if (sizes.agg(F.max("n")).first()[0] or 0) > PART_RECORDS:
        large = sizes.where(F.col("n") > PART_RECORDS).select("city")
        divided = save_and_reload(spark, _divided(records.join(large, "city", "left_semi")), f"{folder}/parts")
        rows = rows.join(large, "city", "left_anti").unionByName(divided).unionByName(
            _openings(divided), allowMissingColumns=True)
    ordered = rows.repartition("city", "part").sortWithinPartitions("city", "part", *LOG_ORDER)
    found = ordered.mapInArrow(_follow, "log_partition int, log_offset long, log_time timestamp, city string, "
                                        "salesman string, source string, total_amount decimal(38,2)")
    return found.withColumn("total_amount", F.col("total_amount").cast("decimal(14,2)"))
