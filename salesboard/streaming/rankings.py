"""The processing service: the event log streamed into totals and leaderboards.

One query reads the log. Each micro-batch drops the records that were taken
before (``positions``), decodes the others and adds them up per city, salesman and
source. From these few sums it brings all tables up to date: both totals, the
winner of each city it touched, the overall winner and the quarantine. A batch is
marked complete once all its tables are written, and readers see complete batches
only, so the tables always agree.

No watermark applies: late captures and old sales always count, and repeated
captures never do. A replayed batch reads what was stored before it and overwrites
its own part of every table, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.operators import rankings, totals, upsert
from salesboard.operators.lineage_log import RunRecorder
from salesboard.plans.storage import read_if_any
from salesboard.schema import CITY_KEYS, SALESMAN_KEYS
from salesboard.sources import event_log
from salesboard.streaming import positions
from salesboard.streaming.runtime import StreamJob, run_together, start_batches, write_keyed

CITY, SALESMAN = "city_sales_totals", "salesman_totals"
TOP_CITY, TOP_COUNTRY = "top_sales_per_city", "top_salesman_country"
QUARANTINE, POSITIONS, COMPLETE = "quarantine", "positions", "complete_batches"
KEYS = {CITY: CITY_KEYS, SALESMAN: SALESMAN_KEYS, TOP_CITY: ["city"], TOP_COUNTRY: ["id"],
        POSITIONS: positions.BLOCK_KEYS}


def _before(spark: SparkSession, tables: dict[str, str], name: str, batch_id: int) -> DataFrame | None:
    """A table as it was before a batch; None if nothing was written yet."""
    if read_if_any(spark, tables[name]) is None:
        return None
    return upsert.current(spark, tables[name], KEYS[name], before=batch_id)


def _write(spark: SparkSession, tables: dict[str, str], name: str, changed: DataFrame, batch_id: int) -> None:
    write_keyed(spark, changed, tables[name], KEYS[name], batch_id)


def _update_totals(spark: SparkSession, tables: dict[str, str], name: str, board: str, sums: DataFrame,
                   batch_id: int) -> None:
    """Add a batch's ``sums`` to the stored totals. If a ``board`` is kept, re-rank
    the cities that the batch touched, or everyone, among all of their totals."""
    keys, stored = KEYS[name], _before(spark, tables, name, batch_id)
    found = sums.select(*keys, "total", F.lit(True).alias("is_new"))
    if stored is not None:
        known = stored.select(*keys, "total", F.lit(False).alias("is_new"))
        touched = keys if board not in tables else ["city"] if board == TOP_CITY else []
        found = found.unionByName(known.join(sums.select(*touched).distinct(), touched, "left_semi") if touched else known)
    exact = F.sum("total").cast("decimal(38,6)")
    ranked = found.groupBy(*keys).agg(exact.alias("total"), F.max("is_new").alias("is_new"),
                                      round_cents(exact).alias("total_amount")).persist()
    if board == TOP_CITY and board in tables:
        _write(spark, tables, board, rankings.top_sales_per_city(ranked), batch_id)
    elif board in tables:
        _write(spark, tables, board, rankings.top_salesman_country(ranked), batch_id)
    # Last, as Spark drops cached rows once a table that they were read from is written.
    _write(spark, tables, name, ranked.where("is_new").drop("is_new"), batch_id)
    ranked.unpersist()


def _start(spark: SparkSession, log: DataFrame, out: str, checkpoint: str, names: list[str], every: str | None,
           recorder: RunRecorder | None = None) -> StreamJob:
    """One query that keeps the tables ``names`` under ``out`` current."""
    tables = {name: f"{out}/{name}" for name in [*names, POSITIONS, COMPLETE]}

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = positions.taken(spark, tables[POSITIONS], batch_id)
        fresh = positions.new_records(batch, seen).withColumn(
            "_reason", event_log.reject_reason(F.col("value"))).persist()
        sales = event_log.decode_values(fresh.where(F.col("_reason").isNull()))
        sums = totals.exact_totals(sales, CITY_KEYS).persist()
        sums.count()

        def reject() -> None:
            bad = fresh.where(F.col("_reason").isNotNull())
            upsert.write_batch(bad.select("log_partition", "log_offset", "key", "value",
                                          F.col("_reason").alias("reason")), tables[QUARANTINE], batch_id)

        steps = []
        if QUARANTINE in tables:
            steps.append(reject)
        if CITY in tables:
            steps.append(lambda: _update_totals(spark, tables, CITY, TOP_CITY, sums, batch_id))
        if SALESMAN in tables:
            steps.append(lambda: _update_totals(spark, tables, SALESMAN, TOP_COUNTRY, totals.roll_up(sums), batch_id))
        run_together(spark, steps)
        # Not before the others: Spark would drop the cached records, which were read with it.
        _write(spark, tables, POSITIONS, positions.merged(fresh, seen), batch_id)
        upsert.write_batch(spark.range(1).coalesce(1), tables[COMPLETE], batch_id)
        sums.unpersist()
        fresh.unpersist()

    return StreamJob([start_batches(log, handle, checkpoint, every)], tables, recorder)


def start_city_totals(spark: SparkSession, log: DataFrame, out: str, checkpoint: str,
                      every: str | None = None) -> StreamJob:
    """Keep the ``(city, salesman, source)`` totals and the quarantine current."""
    return _start(spark, log, out, checkpoint, [CITY, QUARANTINE], every)


def start_salesman_totals(spark: SparkSession, log: DataFrame, out: str, checkpoint: str,
                          every: str | None = None) -> StreamJob:
    """Keep the ``(salesman, source)`` totals current."""
    return _start(spark, log, out, checkpoint, [SALESMAN], every)


def start_rankings(spark: SparkSession, log: DataFrame, out: str, checkpoint: str,
                   lineage_table: str | None = None, every: str | None = None) -> StreamJob:
    """Keep both totals, both leaderboards and the quarantine current.

    ``every`` is the time between micro-batches, such as "2 seconds"; without
    it, each follows the one before at once.
    """
    recorder = RunRecorder(spark, lineage_table, "sales-aggregation", ["sales.raw"], [TOP_CITY, TOP_COUNTRY])
    recorder.start()
    return _start(spark, log, out, checkpoint, [CITY, SALESMAN, TOP_CITY, TOP_COUNTRY, QUARANTINE], every, recorder)


def _table(spark: SparkSession, job: StreamJob, name: str) -> DataFrame:
    """A table as of the last batch that is complete in all tables."""
    last = spark.read.parquet(job.tables[COMPLETE]).agg(F.max(upsert.BATCH)).first()[0]
    return upsert.current(spark, job.tables[name], KEYS[name], before=last + 1).drop("total")


def city_totals_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The stored city totals."""
    return _table(spark, job, CITY)


def salesman_totals_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The stored salesman totals."""
    return _table(spark, job, SALESMAN)


def city_winners_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The stored winner of each city."""
    return _table(spark, job, TOP_CITY)


def country_winner_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The stored overall winner, row id 1."""
    return _table(spark, job, TOP_COUNTRY)
