"""Leaderboards: the best seller per city and overall.

The winner is the highest rounded total; ties go to the smaller salesman,
then the smaller source, comparing code points (Spark compares strings as
UTF-8 bytes, which orders like code points). Winners are chosen with a
``min`` over ``(-total, salesman, source)`` structs: an aggregate with a
partial step, so a city with many sellers is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.operators.scan import running_sum
from salesboard.schema import SALESMAN_KEYS

COUNTRY_ROW_ID = 1
RANK_BUCKET = 1000


def _rank_key() -> F.Column:
    return F.struct((-F.col("total_amount")).alias("neg"), "salesman", "source")


def top_sales_per_city(totals: DataFrame) -> DataFrame:
    """One winner per city from ``(city, salesman, source, total_amount)``."""
    best = totals.groupBy("city").agg(F.min(_rank_key()).alias("w"))
    return best.select("city", "w.salesman", "w.source",
                       (-F.col("w.neg")).cast("decimal(14,2)").alias("total_amount"))


def top_salesman_country(totals: DataFrame) -> DataFrame:
    """The single best ``(salesman, source)`` over all totals, as row id 1.

    No row when there are no totals.
    """
    best = totals.agg(F.min(_rank_key()).alias("w")).where(F.col("w").isNotNull())
    return best.select(F.lit(COUNTRY_ROW_ID).alias("id"), "w.salesman", "w.source",
                       (-F.col("w.neg")).cast("decimal(14,2)").alias("total_amount"))


def monthly_ranks(sales: DataFrame) -> DataFrame:
    """Total and rank of each ``(salesman, source)`` per month of sale, and
    their rank of the month before (null without sales then)."""
    months = sales.where(F.col("event_time").isNotNull()).groupBy(
        F.trunc("event_time", "month").alias("month"), *SALESMAN_KEYS).agg(
        round_cents(F.sum("amount")).alias("total_amount"))
    own = Window.partitionBy(*SALESMAN_KEYS).orderBy("month")
    previous = F.when(F.lag("month").over(own) == F.add_months("month", -1), F.lag("rank").over(own))
    return ranked_months(months).select("month", *SALESMAN_KEYS, "total_amount", "rank", previous.alias("previous_rank"))


def ranked_months(months: DataFrame) -> DataFrame:
    """Monthly totals with their ``rank`` in the month.

    Equal totals share a rank. A rank is one more than the number of larger
    totals in the month. Those are counted over distinct totals in buckets of
    1,000, so no task sorts a whole month.
    """
    values = months.groupBy("month", "total_amount").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "down", -F.col("total_amount"))
    upto = running_sum(values, ["month"], ["down"], F.col("n"), "upto", F.floor(F.col("down") / RANK_BUCKET))
    ranks = upto.select("month", "total_amount", (F.col("upto") - F.col("n") + 1).cast("int").alias("rank"))
    return months.join(ranks, ["month", "total_amount"]).select("month", *SALESMAN_KEYS, "total_amount", "rank")


def serve_top_sales_per_city(stored: DataFrame) -> DataFrame:
    """The city winners as the rankings endpoint returns them, by city."""
    return stored.select("city", "salesman", "source",
                         F.col("total_amount").cast("double").alias("totalAmount")).orderBy("city")


def serve_top_salesman_country(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """The overall winner as the endpoint returns it: always exactly one row.

    ``("", "", 0.0)`` when the stored table holds no row with id 1. The
    stored row and the empty answer are ranked in one aggregate, so no join
    is needed.
    """
    found = stored.where(F.col("id") == COUNTRY_ROW_ID).select(
        F.struct(F.lit(1).alias("prio"), "salesman", "source",
                 F.col("total_amount").cast("double").alias("totalAmount")).alias("r"))
    empty = spark.range(1).select(
        F.struct(F.lit(0).alias("prio"), F.lit("").alias("salesman"), F.lit("").alias("source"),
                 F.lit(0.0).alias("totalAmount")).alias("r"))
    best = found.unionByName(empty).agg(F.max("r").alias("r"))
    return best.select("r.salesman", "r.source", "r.totalAmount")
