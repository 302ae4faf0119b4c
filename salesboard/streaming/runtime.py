"""Streaming sources and query handles."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesboard.operators import upsert
from salesboard.operators.lineage_log import RunRecorder
from salesboard.plans.storage import read_if_any
from salesboard.sources.tables import use_utc, zoned

COMPACT_EVERY = 16


def stream_folder(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, files taken in arrival order.

    Zone-less timestamps are read as UTC, as in the batch readers.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return zoned(reader.parquet(folder))


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  every: str | None = None, mode: str = "append") -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle``.

    ``every`` is the time from the start of one batch to that of the next, such as
    "30 seconds"; without it, a batch starts when the one before has ended.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(processingTime=every) if every else writer).start()


def write_keyed(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """Store the rows that a micro-batch changed, and now and then the whole
    table as a snapshot, so that reading it doesn't take longer with every batch."""
    upsert.write_batch(changed, table, batch_id)
    if batch_id > 0 and batch_id % COMPACT_EVERY == 0 and read_if_any(spark, table) is not None:
        upsert.compact(spark, table, keys, batch_id)


def run_together(spark: SparkSession, steps: list[Callable[[], None]]) -> None:
    """Run steps that write different tables at the same time; the first error
    is raised once all have ended."""
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in started:
        step.result()


@dataclass
class StreamJob:
    """The running queries of one streaming job and where it writes."""

    queries: list[StreamingQuery]
    tables: dict[str, str]
    recorder: RunRecorder | None = None
    on_stop: list = field(default_factory=list)

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        for hook in self.on_stop:
            hook()
        if self.recorder is not None:
            self.recorder.complete()

    def exceptions(self) -> list:
        return [q.exception() for q in self.queries if q.exception() is not None]
