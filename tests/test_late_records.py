"""The totals streams count records that are captured late, and once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesboard.streaming import rankings
from salesboard.streaming.runtime import stream_folder

DDL = "log_partition int, log_offset long, log_time timestamp, key string, value string"
NOON = dt.datetime(2026, 3, 1, 12)


def test_late_captures_count_and_repeats_do_not(spark, scratch):
    # Made-up sales of 10 each; the third batch holds a record appended hours
    # before the others and a repeat of the first.
    def record(offset, hours):
        return (0, offset, NOON + dt.timedelta(hours=hours), "k",
                '{"saleId":"s","city":"Rome","salesman":"Ana","amount":10,"source":"DB"}')

    batches = [[record(1, 0)], [record(2, 9)], [record(3, 2), record(1, 0)]]
    schema = spark.createDataFrame([], DDL).schema

    def land(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    land(batches[0])
    job = rankings.start_city_totals(spark, stream_folder(spark, f"{scratch}/log", schema),
                                     f"{scratch}/out", f"{scratch}/checkpoint")
    job.process_all_available()
    for rows in batches[1:]:
        land(rows)
        job.process_all_available()
    job.stop()
    assert [r.total_amount for r in rankings.city_totals_table(spark, job).collect()] == [Decimal("30.00")]
