"""The relational outbox: scanning, polling and flagging published rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.functions.text import is_blank
from salesboard.schema import SALE_COLUMNS

BATCH_SIZE = 500
OUTBOX_COLUMNS = SALE_COLUMNS + ["published"]


def scan_source_sales(outbox: DataFrame) -> DataFrame:
    """Every outbox row as a canonical sale; a blank source becomes ``DB``.

    Names are copied exactly; the stored decimal(12,2) amount widens to
    decimal(18,6) and the zone-less time is read as UTC.
    """
    return outbox.select(
        "sale_id", "city", "salesman",
        F.col("amount").cast("decimal(18,6)").alias("amount"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.when(is_blank(F.col("source")), F.lit("DB")).otherwise(F.col("source")).alias("source"),
    )


def pending(outbox: DataFrame) -> DataFrame:
    """Outbox rows not yet published."""
    return outbox.where(~F.col("published"))


def poll_pending_batch(outbox: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """The ``n`` oldest unpublished rows, by event time then sale id.

    Planned as a top-N (each partition keeps its best ``n`` before the final
    merge), so the sort never shuffles the backlog.
    """
    return scan_source_sales(pending(outbox)).orderBy("event_time", "sale_id").limit(n)


def mark_published(outbox: DataFrame, published_ids: DataFrame) -> DataFrame:
    """The outbox with ``published`` set for every id in ``published_ids``.

    ``published_ids`` is the durable ledger of ids whose events were written
    to the log. All other columns and rows are unchanged, and applying the
    same ledger twice gives the same table.
    """
    ids = published_ids.select(F.col("sale_id").alias("_sent_id")).distinct()
    joined = outbox.join(ids, outbox["sale_id"] == ids["_sent_id"], "left")
    return joined.select(
        *[c for c in outbox.columns if c != "published"],
        (F.col("published") | F.col("_sent_id").isNotNull()).alias("published"),
    ).select(*outbox.columns)


def scan_jdbc_sales(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    predicates: list[str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read the outbox table over JDBC, in parallel.

    Either ``predicates`` (one WHERE clause per partition, for example
    ranges of ``event_time`` or hash buckets of ``sale_id``) or a numeric
    ``partition_column`` with bounds split the scan into parallel queries.
    Filters and the column list applied afterwards are pushed into the
    generated SQL by Spark.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props).select(*OUTBOX_COLUMNS)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in props.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load().select(*OUTBOX_COLUMNS)
