"""Rate-limit breaches over a streamed request log.

Requests are grouped per client address, UTC clock minute and second with a
10-minute watermark on request time. All seconds of a minute are emitted
together, once, when the minute is final (10 minutes after it ends), each
carrying its own requests, so a state row holds one client's requests of one
second rather than of a whole minute. Each emitted minute over the limit is
then ranked by ``(ts, request_id)`` with the same per-second two-level scan
as the batch job, and the requests beyond the limit are appended to the
breaches table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import traffic, upsert
from salesboard.streaming.runtime import StreamJob

LATENESS = "10 minutes"


def start_rate_limit_breaches(spark: SparkSession, log: DataFrame, table: str, checkpoint: str,
                              limit: int = 200, key: str = "remote_addr") -> StreamJob:
    """Append requests beyond ``limit`` per key and minute once their window is final."""
    rows = log.select("request_id", key, F.col("ts").cast("timestamp").alias("ts"))
    rows = rows.withWatermark("ts", LATENESS).where(F.col(key).isNotNull())
    second = F.floor(F.unix_micros("ts") / 1_000_000).cast("bigint").alias("second")
    seconds = rows.groupBy(key, F.window("ts", "1 minute").alias("w"), second).agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_list(F.struct("ts", "request_id")).alias("reqs"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        over = batch.groupBy(key, "w").agg(F.sum("n").alias("total")).where(F.col("total") > limit)
        reqs = batch.join(over, [key, "w"], "left_semi").select(key, F.explode("reqs").alias("r"))
        requests = reqs.select(F.col("r.request_id").alias("request_id"), key, F.col("r.ts").alias("ts"))
        upsert.write_batch(traffic.rate_limit_breaches(requests, limit, key), table, batch_id)
        batch.unpersist()

    q = (seconds.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(handle).start())
    return StreamJob([q], {"table": table})


def breaches_table(spark: SparkSession, job: StreamJob, key: str = "remote_addr") -> DataFrame:
    return spark.read.parquet(job.tables["table"]).select("request_id", key, "window_start", "n")
