"""Micro-batches write the tables that their cached rows were read with last.

Spark drops cached rows once a table that they were read from is written, and
then reads and decodes the whole batch again for the next table.
"""

from __future__ import annotations

import datetime as dt

import pytest

from salesboard.operators import upsert
from salesboard.streaming import leaders, rankings
from salesboard.streaming.runtime import stream_folder


@pytest.mark.parametrize(("start", "last"), [
    (rankings.start_rankings, {"city_sales_totals": "top_sales_per_city", "salesman_totals": "top_salesman_country",
                               "positions": "city_sales_totals"}),
    (leaders.start_leader_changes, {"positions": "leader_changes"})])
def test_cached_rows_are_kept_until_all_tables_are_written(spark, scratch, monkeypatch, start, last):
    value = '{"saleId":"made-up","city":"Ix","salesman":"Ann","amount":2,"eventTime":"2026-03-01T10:00:00Z","source":"DB"}'
    log = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 1, 10), "made-up", value)],
                                "log_partition int, log_offset long, log_time timestamp, key string, value string")
    log.write.parquet(f"{scratch}/log")
    written, write = [], upsert.write_batch

    def noted(changed, table, batch_id):
        write(changed, table, batch_id)
        written.append(table.rsplit("/", 1)[1])

    monkeypatch.setattr(upsert, "write_batch", noted)
    job = start(spark, stream_folder(spark, f"{scratch}/log", log.schema), f"{scratch}/out", f"{scratch}/checkpoint")
    job.process_all_available()
    job.stop()
    assert all(written.index(table) > written.index(before) for table, before in last.items())
    assert [t for t in written if t != "complete_batches"][-1] == "positions"
