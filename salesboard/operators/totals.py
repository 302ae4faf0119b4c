"""All-time sales totals at the two key grains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.schema import CITY_KEYS, SALESMAN_KEYS


def exact_totals(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Exact (unrounded) sum of ``amount`` per key, as ``total``.

    A hash aggregate with a partial step: each task sums its own rows before
    the shuffle, so a key holding a large share of the rows costs one row
    per task on the wire.
    """
    return sales.groupBy(*keys).agg(F.sum("amount").alias("total"))


def rounded(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Exact totals rounded half up to cents, once, as ``total_amount``."""
    return totals.select(*keys, round_cents(F.col("total")).alias("total_amount"))


def city_sales_totals(sales: DataFrame) -> DataFrame:
    """Total per ``(city, salesman, source)``, rounded to cents."""
    return rounded(exact_totals(sales, CITY_KEYS), CITY_KEYS)


def salesman_totals(sales: DataFrame) -> DataFrame:
    """Total per ``(salesman, source)``, rounded from the exact sum."""
    return rounded(exact_totals(sales, SALESMAN_KEYS), SALESMAN_KEYS)


def roll_up(city_exact: DataFrame) -> DataFrame:
    """Exact salesman totals from exact city totals (sums of sums are exact)."""
    return city_exact.groupBy(*SALESMAN_KEYS).agg(F.sum("total").alias("total"))
