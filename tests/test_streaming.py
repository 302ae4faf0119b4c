"""Stream jobs equal their batch counterparts for any split into micro-batches,
across a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from salesboard.operators import rankings as batch_rankings
from salesboard.operators import totals, traffic
from salesboard.sources import event_log
from salesboard.streaming import ingest, limits, rankings, tracking
from salesboard.streaming.runtime import stream_folder

LOG_DDL = "log_partition int, log_offset long, log_time timestamp, key string, value string"
T0 = dt.datetime(2026, 1, 1)


def _log_rows(n: int):
    """A made-up event log with refunds, repeats, rejects and a hot seller."""
    rows = []
    for i in range(n):
        sale = {"saleId": f"s{i}", "city": ["A", "B", "C"][i % 3], "salesman": "Hot" if i % 2 else f"P{i % 5}",
                "amount": (-7.5 if i % 11 == 0 else 10 + i % 7), "eventTime": "2019-05-01T00:00:00Z",
                "source": ["DB", "FS"][i % 2]}
        value = json.dumps(sale) if i % 13 else "{bad"
        rows.append((i % 4, i, T0 + dt.timedelta(minutes=i), sale["saleId"], value))
    return rows + rows[5:8]


def _run(spark, scratch, rows, start, pieces):
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(rows, LOG_DDL)
    schema = df.schema
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    size = -(-len(ordered) // pieces)
    cuts = [ordered[i * size:(i + 1) * size] for i in range(pieces)]
    spark.createDataFrame(cuts[0], LOG_DDL).write.mode("append").parquet(landing)
    job = start(stream_folder(spark, landing, schema))
    job.process_all_available()
    for i, part in enumerate(cuts[1:], start=1):
        spark.createDataFrame(part, LOG_DDL).write.mode("append").parquet(landing)
        job.process_all_available()
        if i == 1:
            job.stop()
            job = start(stream_folder(spark, landing, schema))
            job.process_all_available()
    job.stop()
    return job, df


def test_stream_rankings_equal_batch(spark, scratch):
    def start(src):
        return rankings.start_rankings(spark, src, f"{scratch}/out", f"{scratch}/ck", f"{scratch}/lineage")

    job, df = _run(spark, scratch, _log_rows(120), start, 4)
    decoded = event_log.decode_events(df)
    expected_city = sorted(totals.city_sales_totals(decoded).collect())
    assert sorted(rankings.city_totals_table(spark, job).collect()) == expected_city
    expected_winners = sorted(batch_rankings.top_sales_per_city(totals.city_sales_totals(decoded)).collect())
    assert sorted(rankings.city_winners_table(spark, job).collect()) == expected_winners
    best = batch_rankings.top_salesman_country(totals.salesman_totals(decoded)).first()
    stored = rankings.country_winner_table(spark, job).first()
    assert (stored.salesman, stored.source, stored.total_amount) == (best.salesman, best.source, best.total_amount)
    assert spark.read.parquet(job.tables["quarantine"]).count() == event_log.decode_rejects(df).count()
    states = [r.event_type for r in spark.read.parquet(f"{scratch}/lineage").collect()]
    assert "START" in states and "COMPLETE" in states


def test_stream_split_does_not_matter(spark, scratch):
    rows = _log_rows(60)
    results = []
    for pieces in (2, 5):
        folder = f"{scratch}/p{pieces}"

        def start(src, folder=folder):
            return rankings.start_salesman_totals(spark, src, f"{folder}/out", f"{folder}/ck")

        job, _ = _run(spark, folder, rows, start, pieces)
        results.append(sorted(rankings.salesman_totals_table(spark, job).collect()))
    assert results[0] == results[1]
    assert all(isinstance(r.total_amount, Decimal) for r in results[0])


def test_stream_backlog_deletes_acked(spark, scratch):
    ddl = "seq long, id long, ts timestamp, action string, queue string, consumer string"
    rows = [(1, 1, T0, "create", "q", None), (2, 1, T0, "take", "q", "c"), (3, 2, T0, "create", "q", None),
            (4, 1, T0, "ack", "q", None), (5, 2, T0, "take", "q", "c"), (5, 2, T0, "take", "q", "c"),
            (6, 2, T0, "retry", "q", None)]
    landing = f"{scratch}/landing"
    schema = spark.createDataFrame(rows, ddl).schema
    spark.createDataFrame(rows[:3], ddl).write.parquet(landing)
    job = tracking.start_message_backlog(spark, stream_folder(spark, landing, schema), f"{scratch}/t", f"{scratch}/ck")
    job.process_all_available()
    spark.createDataFrame(rows[3:], ddl).write.mode("append").parquet(landing)
    job.process_all_available()
    job.stop()
    out = [(r.id, r.status, r.attempts) for r in tracking.keyed_table(spark, job, ["id"], deletes=True).collect()]
    assert out == [(2, "queued", 1)]


def test_stream_rate_limit_breaches_equal_batch(spark, scratch):
    """Made-up requests: one busy client over the limit across many seconds,
    with tied timestamps, a second client just over it and rows without an
    address; a later request moves event time on so the minutes become final."""
    ddl = "request_id long, remote_addr string, ts timestamp"
    rows, rid = [], 0
    minute = dt.datetime(2026, 1, 1, 10, 0)
    for i in range(40):
        rid += 1
        rows.append((rid, "10.0.0.1", minute + dt.timedelta(seconds=i // 3)))
    for i in range(7):
        rid += 1
        rows.append((rid, "10.0.0.2", minute + dt.timedelta(seconds=50 - i)))
    for i in range(3):
        rid += 1
        rows.append((rid, "10.0.0.1", minute + dt.timedelta(minutes=1, seconds=i)))
        rid += 1
        rows.append((rid, None, minute + dt.timedelta(seconds=i)))
    rows.append((rid + 1, "10.0.0.9", minute + dt.timedelta(hours=1)))

    landing = f"{scratch}/landing"
    schema = spark.createDataFrame(rows, ddl).schema
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    cuts = [ordered[:20], ordered[20:45], ordered[45:]]

    def start():
        return limits.start_rate_limit_breaches(spark, stream_folder(spark, landing, schema),
                                                f"{scratch}/breaches", f"{scratch}/ck", limit=5)

    spark.createDataFrame(cuts[0], ddl).write.parquet(landing)
    job = start()
    job.process_all_available()
    spark.createDataFrame(cuts[1], ddl).write.mode("append").parquet(landing)
    job.process_all_available()
    job.stop()
    job = start()
    spark.createDataFrame(cuts[2], ddl).write.mode("append").parquet(landing)
    job.process_all_available()
    job.stop()

    got = sorted(limits.breaches_table(spark, job).collect())
    expected = sorted(traffic.rate_limit_breaches(spark.createDataFrame(rows, ddl), limit=5).collect())
    assert len(expected) == 35 + 2
    assert got == expected


def test_outbox_rows_are_published_only_when_they_arrive(spark, scratch):
    """Earlier rows are not taken again, not even those without an id."""
    empty = {
        "files": spark.createDataFrame([], "file_name string, modified_at timestamp, size_bytes long, content string"),
        "polls": spark.createDataFrame([], "poll_id long, url string, polled_at timestamp, status int, body string")}
    for name, df in empty.items():
        df.write.parquet(f"{scratch}/{name}")
    rows = [(None, "A", "Made up", Decimal("1.50"), T0, "DB", False), ("s1", "A", "Made up", Decimal("2.50"), T0, "DB", False),
            ("s2", "A", "Made up", Decimal("3.50"), T0, "DB", False)]
    ddl = "sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp, source string, published boolean"
    job = None
    for part in (rows[:2], rows[1:]):
        landed = spark.createDataFrame(part, ddl)
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/outbox")
        if job is None:
            job = ingest.start_ingest(
                spark, stream_folder(spark, f"{scratch}/outbox", landed.schema),
                *[stream_folder(spark, f"{scratch}/{name}", df.schema) for name, df in empty.items()],
                f"{scratch}/out", f"{scratch}/checkpoint")
        job.process_all_available()
    job.stop()
    published = ingest.published_events(spark, job).select("amount").orderBy("amount").collect()
    assert [r.amount for r in published] == [Decimal("1.50"), Decimal("2.50"), Decimal("3.50")]
