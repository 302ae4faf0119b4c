"""The history of each city's leader changes, kept current as the log streams in.

A record counts at its own place in the log order, however late it comes. So each
micro-batch takes every city up again from the first place where the batch adds a
record: from the totals of that moment, it applies the stored records that follow
together with the new ones, and replaces the city's changes from there on. Records
that arrive in order have no followers, so a batch costs what it holds; a late one
costs what came after it in its city.

The totals of that moment are today's less the records that follow. Only sellers
with records to apply need them. Of the others, whose totals stand still, the best
one of each city is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.functions.text import round_cents
from salesboard.operators import rankings, upsert
from salesboard.operators.leaders import leader_changes
from salesboard.plans.storage import read_if_any
from salesboard.schema import CITY_KEYS
from salesboard.session import new_run_dir
from salesboard.sources import event_log
from salesboard.sources.event_log import LOG_ORDER, RECORD_KEYS
from salesboard.streaming import positions
from salesboard.streaming.runtime import StreamJob, run_together, start_batches, write_keyed

CHANGE_COLUMNS = [*RECORD_KEYS, "log_time", *CITY_KEYS, "total_amount"]
APPLIED = [*CITY_KEYS, "amount", *LOG_ORDER]
OPENING_MINUTES = 4096


def _from_place(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows at or after the place from which their city is taken up again."""
    return rows.join(places, "city").where(F.struct(*LOG_ORDER) >= F.col("place")).drop("place")


def _opening(totals: DataFrame, later: DataFrame, fresh: DataFrame, places: DataFrame) -> DataFrame:
    """Totals at each city's place, as records just before it.

    Their times are spread over many minutes, so that a city with many sellers is
    not one group of the minute-wise scans.
    """
    undone = later.groupBy(*CITY_KEYS).agg((-F.sum("amount")).alias("total"), (-F.count(F.lit(1))).alias("n"))
    active = fresh.select(*CITY_KEYS).unionByName(later.select(*CITY_KEYS)).distinct()
    known = totals.join(places.select("city"), "city", "left_semi")
    moving = (known.join(active, CITY_KEYS, "left_semi").select(*CITY_KEYS, "total", "n").unionByName(undone)
              .groupBy(*CITY_KEYS).agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0"))
    still = rankings.top_sales_per_city(known.join(active, CITY_KEYS, "left_anti").withColumn(
        "total_amount", round_cents(F.col("total"))))
    opening = moving.select(*CITY_KEYS, F.col("total").alias("amount")).unionByName(
        still.select(*CITY_KEYS, F.col("total_amount").alias("amount")))
    seller = F.xxhash64("salesman", "source")
    minutes = F.make_dt_interval(mins=(F.pmod(seller, F.lit(OPENING_MINUTES)) + 1).cast("int"))
    return opening.join(places, "city").select(
        *CITY_KEYS, "amount", (F.col("place.log_time") - minutes).alias("log_time"),
        F.lit(-1).alias("log_partition"), seller.alias("log_offset"))


def start_leader_changes(spark: SparkSession, log: DataFrame, out: str, checkpoint: str,
                         every: str | None = None) -> StreamJob:
    """Keep the leader changes of all cities current under ``out``.

    ``every`` is the time between micro-batches, such as "2 seconds"; without it,
    each follows the one before at once. A replayed batch reads what was stored
    before it and overwrites its own part of each table, so it changes nothing.
    """
    tables = {name: f"{out}/{name}" for name in ("positions", "records", "totals", "leader_changes")}

    def before(name: str, keys: list[str], batch_id: int, deleted: str | None = None) -> DataFrame | None:
        if read_if_any(spark, tables[name]) is None:
            return None
        return upsert.current(spark, tables[name], keys, deleted, before=batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = positions.taken(spark, tables["positions"], batch_id)
        records = positions.new_records(batch, seen).persist()
        decodes = event_log.reject_reason(F.col("value")).isNull()
        fresh = event_log.decode_values(records.where(decodes), *LOG_ORDER).select(*APPLIED).persist()
        places = fresh.groupBy("city").agg(F.min(F.struct(*LOG_ORDER)).alias("place")).persist()

        totals = before("totals", CITY_KEYS, batch_id)

        def write_changes() -> None:
            applied = fresh
            if totals is not None:
                first = places.agg(F.min("place.log_time")).first()[0]
                stored = spark.read.parquet(tables["records"]).where(F.col(upsert.BATCH) < batch_id)
                later = _from_place(stored.where(F.col("log_time") >= first).select(*APPLIED), places)
                applied = fresh.unionByName(later).unionByName(_opening(totals, later, fresh, places))
            found = leader_changes(applied, new_run_dir(spark, "leader_changes"))
            changes = found.where("log_partition >= 0").select(*CHANGE_COLUMNS, F.lit(False).alias("deleted"))
            previous = before("leader_changes", RECORD_KEYS, batch_id, "deleted")
            if previous is not None:
                outdated = _from_place(previous, places).select(*CHANGE_COLUMNS, F.lit(True).alias("deleted"))
                newest = F.min_by(F.struct(*CHANGE_COLUMNS[2:], "deleted"), "deleted").alias("c")
                changes = changes.unionByName(outdated).groupBy(*RECORD_KEYS).agg(newest).select(*RECORD_KEYS, "c.*")
            write_keyed(spark, changes, tables["leader_changes"], RECORD_KEYS, batch_id)

        def write_totals() -> None:
            sums = fresh.select(*CITY_KEYS, F.col("amount").alias("total"), F.lit(1).cast("long").alias("n"))
            if totals is not None:
                sums = sums.unionByName(totals.join(fresh, CITY_KEYS, "left_semi"))
            exact = F.sum("total").cast("decimal(38,6)").alias("total")
            changed = sums.groupBy(*CITY_KEYS).agg(exact, F.sum("n").alias("n"))
            write_keyed(spark, changed, tables["totals"], CITY_KEYS, batch_id)

        run_together(spark, [
            write_changes, write_totals,
            lambda: upsert.write_batch(fresh.repartitionByRange("log_time"), tables["records"], batch_id)])
        # Not before the others: Spark would drop the cached records, which were read with it.
        write_keyed(spark, positions.merged(records, seen), tables["positions"], positions.BLOCK_KEYS, batch_id)
        for frame in (places, fresh, records):
            frame.unpersist()

    return StreamJob([start_batches(log, handle, checkpoint, every)], tables)


def leader_changes_table(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The leader changes as of the latest micro-batch."""
    table = upsert.current(spark, job.tables["leader_changes"], RECORD_KEYS, drop_deleted="deleted")
    return table.select(*RECORD_KEYS, *CITY_KEYS, "total_amount")
