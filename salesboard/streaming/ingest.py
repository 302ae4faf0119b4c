"""The ingestion service as three streams: outbox rows, inbox files, feed polls.

Each source is its own query writing its own slice of the event log,
``event_log/origin=<DB|FILE|HTTP>/batch=<id>``, so appends never share a
commit folder. A micro-batch is one ingestion cycle:

* arrived outbox rows join a mirror of the outbox, and those pending are
  published in cycles of at most 500, oldest first, so none is left for later;
* inbox files are parsed once per name;
* feed polls give each sale id once.

What was published or seen before is read from the log and ledgers of the
*earlier* batches only, and every write overwrites the batch's own
partition, so a micro-batch replayed after a failure reproduces itself
exactly. Every cycle records ``START`` and ``COMPLETE``/``FAIL`` lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators.lineage_log import RunRecorder
from salesboard.operators.scan import global_row_number
from salesboard.operators.upsert import BATCH, write_batch
from salesboard.plans.ingestion import DB, FILE, HTTP, INGEST_INPUTS, INGEST_OUTPUTS
from salesboard.plans.storage import read_if_any
from salesboard.schema import SALE_COLUMNS
from salesboard.sources import event_log, feeds, inbox, outbox
from salesboard.streaming.runtime import StreamJob, start_batches


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of a batch-partitioned table written by batches before ``batch_id``."""
    table = read_if_any(spark, path)
    return None if table is None else table.where(F.col(BATCH) < batch_id)


def _cycle(spark: SparkSession, lineage: str, work) -> None:
    recorder = RunRecorder(spark, lineage, "ingestion-cycle", INGEST_INPUTS, INGEST_OUTPUTS)
    recorder.start()
    try:
        work()
    except Exception:
        recorder.fail()
        raise
    recorder.complete()


def start_ingest(spark: SparkSession, outbox_rows: DataFrame, inbox_rows: DataFrame,
                 polls: DataFrame, out: str, checkpoint: str,
                 batch_size: int = outbox.BATCH_SIZE, every: str | None = None) -> StreamJob:
    """Start the three ingestion streams writing under ``out``.

    ``every`` is the time between cycles, such as "30 seconds"; without it, each
    follows the one before at once.
    """
    log = f"{out}/event_log"
    lineage = f"{out}/lineage"
    tables = {"event_log": log, "lineage": lineage, "seen_files": f"{out}/seen_files",
              "outbox": f"{out}/outbox_mirror"}
    part = {o: f"{log}/origin={o}" for o in (DB, FILE, HTTP)}

    def outbox_batch(batch: DataFrame, batch_id: int) -> None:
        def work():
            write_batch(batch, tables["outbox"], batch_id)
            arrived = spark.read.parquet(tables["outbox"]).where(F.col(BATCH) == batch_id)
            pending = outbox.scan_source_sales(outbox.pending(arrived.dropDuplicates(["sale_id"])))
            before = _earlier(spark, part[DB], batch_id)
            start = 0
            if before is not None:
                pending = pending.join(before.select(F.col("key").alias("sale_id")), "sale_id", "left_anti")
                start = before.agg(F.max("cycle")).first()[0] or 0
            ranked = global_row_number(pending, ["event_time", "sale_id"], "_rank")
            cycles = ranked.withColumn(
                "cycle", (F.ceil(F.col("_rank") / batch_size) + start).cast("int")).drop("_rank")
            write_batch(event_log.encode_events(cycles), part[DB], batch_id)
        _cycle(spark, f"{lineage}/source=outbox", work)

    def inbox_batch(batch: DataFrame, batch_id: int) -> None:
        def work():
            seen = _earlier(spark, tables["seen_files"], batch_id)
            files = inbox.first_landing(batch.where(
                F.col("file_name").endswith(inbox.CSV_SUFFIX) | F.col("file_name").endswith(inbox.JSON_SUFFIX)))
            if seen is not None:
                files = files.join(seen.select("file_name"), "file_name", "left_anti")
            rows = inbox.scan_inbox(files).select(*SALE_COLUMNS)
            write_batch(event_log.encode_events(rows).withColumn("cycle", F.lit(None).cast("int")),
                        part[FILE], batch_id)
            write_batch(files.select("file_name"), tables["seen_files"], batch_id)
        _cycle(spark, f"{lineage}/source=inbox", work)

    def feed_batch(batch: DataFrame, batch_id: int) -> None:
        def work():
            before = _earlier(spark, part[HTTP], batch_id)
            seen = None if before is None else before.select(F.col("key").alias("sale_id"))
            fresh = feeds.dedup_api_sales(feeds.scan_api_sales(batch), seen).select(*SALE_COLUMNS)
            write_batch(event_log.encode_events(fresh).withColumn("cycle", F.lit(None).cast("int")),
                        part[HTTP], batch_id)
        _cycle(spark, f"{lineage}/source=feeds", work)

    queries = [start_batches(stream, handle, f"{checkpoint}/{name}", every) for stream, handle, name in (
        (outbox_rows, outbox_batch, "outbox"), (inbox_rows, inbox_batch, "inbox"), (polls, feed_batch, "feeds"))]
    return StreamJob(queries, tables)


def published_events(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Every published event with its origin, decoded from the log."""
    stored = read_if_any(spark, job.tables["event_log"])
    if stored is None:
        return spark.createDataFrame([], "sale_id string, city string, salesman string, "
                                         "amount decimal(18,6), event_time timestamp, source string, origin string")
    return event_log.decode_values(stored, "origin")


def outbox_flags(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The outbox mirror with rows flagged once their event is in the log."""
    mirror = spark.read.parquet(job.tables["outbox"]).dropDuplicates(["sale_id"]).drop(BATCH)
    sent = spark.read.parquet(f"{job.tables['event_log']}/origin={DB}").select(F.col("key").alias("sale_id"))
    return outbox.mark_published(mirror, sent)
