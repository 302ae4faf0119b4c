"""Keyed ranking tables maintained batch by batch.

The event log is cut into batches by UTC calendar day of ``log_time``. Each
batch carries, for every key it touched, the key's new absolute total over
all records up to that day; the totals tables are the batch logs of
``salesboard.operators.upsert`` (one partition per day, replay-safe). All
days are computed in one pass: per ``(key, day)`` sums are a partial
aggregation and the running sum walks one row per day of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.operators import rankings, upsert
from salesboard.operators.envelope import leader_at_points
from salesboard.plans.sales import (
    CITY_SALES_TOTALS_SQL, DECODED_SALES_SQL, SALESMAN_TOTALS_SQL, TOP_SALES_PER_CITY_SQL, decoded,
)
from salesboard.plans.storage import save_and_reload
from salesboard.schema import CITY_KEYS, SALESMAN_KEYS
from salesboard.session import new_run_dir

BATCH = upsert.BATCH


def day_batches(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch (UTC day of ``log_time``), each changed key's new total,
    rounded to cents: ``keys..., batch, total_amount``."""
    deltas = sales.groupBy(*keys, F.to_date("log_time").alias(BATCH)).agg(F.sum("amount").alias("total"))
    running = upsert.absolute_after_batches(deltas, keys, BATCH, "total")
    return running.select(*keys, BATCH, round_cents(F.col("total")).alias("total_amount"))


def apply_day_batches(spark: SparkSession, folder: str, keys: list[str], name: str) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, name)
    table = f"{run}/{name}"
    batches = day_batches(decoded(spark, folder), keys)
    upsert.write_batches(batches, table)
    return table, batches


def upsert_city_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The city totals table after applying every day's batch of changes."""
    table, _ = apply_day_batches(spark, folder, CITY_KEYS, "city_sales_totals")
    return upsert.current(spark, table, CITY_KEYS)


def upsert_salesman_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The salesman totals table after applying every day's batch of changes."""
    table, _ = apply_day_batches(spark, folder, SALESMAN_KEYS, "salesman_totals")
    return upsert.current(spark, table, SALESMAN_KEYS)


def _day_index(batches: DataFrame) -> tuple[DataFrame, int]:
    """Dense 0-based index of the batch days (one row per day, a small table)."""
    days = batches.select(BATCH).distinct()
    n = days.count()
    indexed = days.select(BATCH, (F.dense_rank().over(Window.orderBy(BATCH)) - 1).alias("point"))
    return indexed, n


def winners_after_batches(batches: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """Winner of each group after every batch that touched it.

    Each key's total holds from its batch until its next batch; the winner
    at a day is the best total covering it (see ``operators.envelope``).
    Returns ``group..., batch, salesman, source, total_amount``.
    """
    days, n = _day_index(batches)
    b = batches.join(days, BATCH)
    nxt = Window.partitionBy(*keys).orderBy("point")
    intervals = b.select(*group, *keys, "total_amount", F.col("point").alias("lo"),
                         (F.coalesce(F.lead("point").over(nxt), F.lit(n)) - 1).alias("hi"))
    intervals = intervals.withColumn("rank", F.struct(
        (-F.col("total_amount")).alias("neg"), "salesman", "source"))
    touched = b.select(*group, "point").distinct()
    best = leader_at_points(intervals, touched, group, "rank", n)
    out = best.join(days, "point")
    return out.select(*group, BATCH, "best.salesman", "best.source",
                      (-F.col("best.neg")).cast("decimal(14,2)").alias("total_amount"))


def refresh_top_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The per-city winners table after every day's batch has been applied.

    After each day, every city the day touched is re-ranked among all of its
    current totals and its stored winner replaced; other cities keep theirs.
    The winners table is stored as a batch log, one partition per day.
    """
    run = new_run_dir(spark, "refresh_top_per_city")
    batches = save_and_reload(spark, day_batches(decoded(spark, folder), CITY_KEYS), f"{run}/city_batches")
    winners = winners_after_batches(batches, ["city"], CITY_KEYS)
    upsert.write_batches(winners, f"{run}/top_sales_per_city")
    return upsert.current(spark, f"{run}/top_sales_per_city", ["city"])


def refresh_top_country(spark: SparkSession, folder: str) -> DataFrame:
    """The overall winner after each day's batch.

    The leaderboard has one row, of id 1, which every batch replaces
    (``upsert.current`` by id gives the stored row).
    """
    run = new_run_dir(spark, "refresh_top_country")
    batches = save_and_reload(spark, day_batches(decoded(spark, folder), SALESMAN_KEYS),
                              f"{run}/salesman_batches")
    winners = winners_after_batches(batches.withColumn("_all", F.lit(1)), ["_all"], SALESMAN_KEYS)
    board = f"{run}/top_salesman_country"
    upsert.write_batches(winners.drop("_all").withColumn("id", F.lit(rankings.COUNTRY_ROW_ID)), board)
    return upsert.read_batches(spark, board).select(
        F.col(BATCH).alias("day"), "id", "salesman", "source", "total_amount")


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

UPSERT_CITY_TOTALS_SQL = CITY_SALES_TOTALS_SQL
UPSERT_SALESMAN_TOTALS_SQL = SALESMAN_TOTALS_SQL
REFRESH_TOP_PER_CITY_SQL = TOP_SALES_PER_CITY_SQL

REFRESH_TOP_COUNTRY_SQL = f"""
WITH {DECODED_SALES_SQL},
key_days AS (
  SELECT salesman, source, CAST(log_time AS DATE) AS day, sum(amount) AS delta
  FROM decoded GROUP BY ALL),
running AS (
  SELECT *, round(sum(delta) OVER (PARTITION BY salesman, source ORDER BY day ROWS UNBOUNDED PRECEDING), 2)
         AS total FROM key_days),
days AS (SELECT DISTINCT day FROM key_days),
as_of AS (
  SELECT d.day, r.salesman, r.source, arg_max(r.total, r.day) AS total
  FROM days d JOIN running r ON r.day <= d.day GROUP BY d.day, r.salesman, r.source)
SELECT day, 1 AS id, salesman, source, total::DECIMAL(14,2) AS total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total DESC, salesman, source) AS rn FROM as_of)
WHERE rn = 1
"""
