"""Streams whose per-key answer is an associative aggregate.

Order stages, courier positions, run states and the queue backlog are all
``min``/``max``/``max_by`` over structs ordered by event time (then id), so
they do not depend on arrival order and a repeated row changes nothing.
Spark keeps the aggregates in state (update mode, no expiry); each
micro-batch upserts the keys it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.functions.text import parse_iso_timestamp
from salesboard.operators import delivery, lineage, traffic, upsert
from salesboard.streaming.runtime import StreamJob

DELETED = "_deleted"


def start_keyed(spark: SparkSession, stream: DataFrame, keys: list[str], aggs: list[Column],
                finish: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> StreamJob:
    """Aggregate ``stream`` per key and upsert each batch's changed keys.

    ``finish`` turns the aggregated columns into the table's columns; a
    ``_deleted`` boolean in its output marks keys to remove.
    """
    agg = stream.groupBy(*keys).agg(*aggs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert.write_batch(finish(batch), table, batch_id)

    q = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(handle).start())
    return StreamJob([q], {"table": table})


def keyed_table(spark: SparkSession, job: StreamJob, keys: list[str], deletes: bool = False) -> DataFrame:
    """The upserted table as of the latest micro-batch."""
    return upsert.current(spark, job.tables["table"], keys, drop_deleted=DELETED if deletes else None)


def start_order_lifecycle(spark: SparkSession, events: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """Each order's current stage, decided by event time, not arrival."""
    ev = delivery.order_events(events, deduplicate=False)
    assigned = F.col("event_type") == "courier_assigned"
    aggs = [F.max(F.struct("ts", "event_id", "stage")).alias("last"),
            F.min(F.when(F.col("event_type") == delivery.ORDER_CREATED, F.col("ts"))).alias("created_at"),
            F.max(F.when(assigned, F.struct("ts", "event_id", "courier_id"))).alias("assign")]
    return start_keyed(spark, ev, ["order_id"], aggs, delivery.finish_orders, table, checkpoint)


def start_courier_positions(spark: SparkSession, events: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """Each courier's newest valid ping; older late pings change nothing."""
    p = delivery.pings(events)
    aggs = [F.max_by(F.struct("ts", "lat", "lon"), F.struct("ts", "event_id")).alias("p")]

    def finish(b: DataFrame) -> DataFrame:
        return b.select("courier_id", "p.ts", "p.lat", "p.lon")

    return start_keyed(spark, p, ["courier_id"], aggs, finish, table, checkpoint)


def start_lineage_runs(spark: SparkSession, events: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """Every run's state, start and end, by event time."""
    facts = events.select(
        F.col("job.namespace").alias("namespace"), F.col("job.name").alias("job"),
        F.col("run.run_id").alias("run_id"), "event_type",
        parse_iso_timestamp(F.col("event_time")).alias("ts"))
    terminal = F.col("event_type").isin(lineage.COMPLETE, lineage.FAIL)
    aggs = [F.min(F.when(F.col("event_type") == lineage.START, F.col("ts"))).alias("started"),
            F.max(F.when(terminal, F.struct(F.col("ts").alias("ts"),
                                            (F.col("event_type") == lineage.FAIL).alias("is_fail"),
                                            F.col("event_type").alias("type")))).alias("last")]
    return start_keyed(spark, facts, lineage.RUN_KEYS, aggs, lineage.finish_runs, table, checkpoint)


def start_message_backlog(spark: SparkSession, log: DataFrame, table: str, checkpoint: str) -> StreamJob:
    """The queue backlog; acknowledged messages are deleted from the table.

    Takes are counted as the set of their ``seq`` values, so a repeated
    entry counts once without a de-duplication state over the whole log.
    """
    aggs = [F.max_by(F.struct("action", "queue"), "seq").alias("last"),
            F.collect_set(F.when(F.col("action") == "take", F.col("seq"))).alias("_takes")]

    def finish(b: DataFrame) -> DataFrame:
        state = b.withColumn("attempts", F.size("_takes").cast("bigint"))
        status = (F.when(F.col("last.action").isin("create", "retry"), F.lit(traffic.QUEUED))
                  .when(F.col("last.action") == "take", F.lit(traffic.PROCESSING)))
        return state.select("id", F.col("last.queue").alias("queue"), status.alias("status"),
                            "attempts", (F.col("last.action") == "ack").alias(DELETED))

    return start_keyed(spark, log, ["id"], aggs, finish, table, checkpoint)
