"""The canonical sale record and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical sale: every reader produces these columns, in this order.
SALE_COLUMNS = ["sale_id", "city", "salesman", "amount", "event_time", "source"]
SALES_DDL = ("sale_id string, city string, salesman string, amount decimal(18,6), "
             "event_time timestamp, source string")

# Keys of the two running totals. `source` is part of both, so the same
# person selling through two channels competes as two entries.
CITY_KEYS = ["city", "salesman", "source"]
SALESMAN_KEYS = ["salesman", "source"]

# Field names of a sale on the wire (event log, files and feeds), in order.
WIRE_FIELDS = ["saleId", "city", "salesman", "amount", "eventTime", "source"]
WIRE_TEXT_DDL = ", ".join(f"{name} string" for name in WIRE_FIELDS)


def sales(df: DataFrame, *extra: str | Column) -> DataFrame:
    """Project a frame onto the canonical sale columns (plus ``extra``)."""
    return df.select(
        F.col("sale_id").cast("string").alias("sale_id"),
        F.col("city").cast("string").alias("city"),
        F.col("salesman").cast("string").alias("salesman"),
        F.col("amount").cast("decimal(18,6)").alias("amount"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("source").cast("string").alias("source"),
        *extra,
    )
