"""The streamed history of leader changes equals the batch job's, late records included."""

from __future__ import annotations

import datetime as dt
import json
import random

from salesboard.operators.leaders import leader_changes
from salesboard.sources import event_log
from salesboard.streaming import leaders, rankings, runtime
from salesboard.streaming.runtime import stream_folder

DDL = "log_partition int, log_offset long, log_time timestamp, key string, value string"
NOON = dt.datetime(2026, 3, 1, 12)


def _record(i: int, pick: random.Random):
    """A made-up sale or refund; every tenth record doesn't decode."""
    sale = {"saleId": f"s{i}", "city": pick.choice("AB"), "salesman": pick.choice("xyz"), "source": pick.choice("pq"),
            "amount": pick.choice([-40, -8.5, 5, 9.25, 30])}
    return i % 3, i // 3, NOON + dt.timedelta(minutes=i // 2), f"s{i}", json.dumps(sale) if i % 10 else "{bad"


def test_history_is_corrected_by_late_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 1)
    pick = random.Random(7)
    records = [_record(i, pick) for i in range(60)]
    late = records[10:16] + records[33:35]
    early = [r for r in records if r not in late]
    batches = [early[:25], early[25:], late + early[20:30]]
    schema = spark.createDataFrame([], DDL).schema

    for rows in batches:  # a restart before each batch
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        log = stream_folder(spark, f"{scratch}/log", schema)
        job = leaders.start_leader_changes(spark, log, f"{scratch}/out", f"{scratch}/checkpoint")
        job.process_all_available()
        job.stop()

    whole = event_log.decode_events(spark.createDataFrame(records, schema))
    expected = leader_changes(whole, f"{scratch}/batch").drop("log_time").collect()
    assert sorted(leaders.leader_changes_table(spark, job).collect()) == sorted(expected)


def test_tables_agree_after_every_batch_and_keep_ranges_of_positions(spark, scratch, monkeypatch):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 1)
    pick = random.Random(3)
    records = [_record(i, pick) for i in range(40)]
    schema = spark.createDataFrame([], DDL).schema
    job = None
    for rows in (records[:12] + records[:3], records[20:], records[12:20] + records[30:]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        job = job or rankings.start_rankings(spark, stream_folder(spark, f"{scratch}/log", schema),
                                             f"{scratch}/out", f"{scratch}/checkpoint")
        job.process_all_available()
        cities = rankings.city_totals_table(spark, job).collect()
        people = {(r.salesman, r.source): r.total_amount for r in rankings.salesman_totals_table(spark, job).collect()}
        assert people == {key: sum(r.total_amount for r in cities if (r.salesman, r.source) == key) for key in people}
        best = {city: min((-r.total_amount, r.salesman, r.source) for r in cities if r.city == city)
                for city in {r.city for r in cities}}
        assert {r.city: (-r.total_amount, r.salesman, r.source)
                for r in rankings.city_winners_table(spark, job).collect()} == best
        top = rankings.country_winner_table(spark, job).first()
        assert (-top.total_amount, top.salesman, top.source) == min((-v, *key) for key, v in people.items())
    job.stop()
    ranges = spark.read.parquet(job.tables[rankings.POSITIONS]).where("batch = 2").collect()
    assert {r.log_partition: [tuple(x) for x in r.ranges] for r in ranges} == {0: [(0, 13)], 1: [(0, 12)], 2: [(0, 12)]}
