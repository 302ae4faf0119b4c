"""Ingestion over several runs, and input that is almost valid.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from salesboard.functions.json import is_json_array, is_json_object
from salesboard.operators.delivery import couriers_within_radius
from salesboard.plans import ingestion
from salesboard.sources import event_log, inbox

AT = dt.datetime(2026, 3, 1, 10)
FILES_DDL = "file_name string, modified_at timestamp, size_bytes long, content string"
OUTBOX_DDL = ("sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp, "
              "source string, published boolean")


@pytest.fixture()
def sources(spark):
    rows = [(f"db-{i}", "Rome", "Ana", Decimal("5.00"), AT, "DB", i == 9) for i in range(10)]
    files = [("a.csv", AT, 1, "h\nf-1,Rome,Ana,2.5,2026-03-01T10:00:00Z\n")]
    polls = [(1, "u", AT, 200, '[{"saleId":"w-1","amount":3}]')]
    return (spark.createDataFrame(rows, OUTBOX_DDL), spark.createDataFrame(files, FILES_DDL),
            spark.createDataFrame(polls, "poll_id long, url string, polled_at timestamp, status int, body string"))


def test_a_second_run_publishes_only_what_is_new(spark, sources, scratch):
    src, files, polls = sources
    assert ingestion.ingest(spark, src, files, polls, scratch).count() == 11
    assert ingestion.ingest(spark, src, files, polls, scratch).count() == 11
    more = src.union(spark.createDataFrame([("db-99", "Rome", "Ana", Decimal(1), AT, "DB", False)], OUTBOX_DDL))
    assert ingestion.ingest(spark, more, files, polls, scratch).count() == 12
    flags = {r.sale_id: r.published for r in spark.read.parquet(f"{scratch}/sales_source").collect()}
    assert len(flags) == 11 and all(flags.values())


def test_a_file_without_events_is_seen_too(spark, sources, scratch):
    src, files, polls = sources
    empty = spark.createDataFrame([("b.csv", AT, 1, "h\n")], FILES_DDL)
    later = spark.createDataFrame([("b.csv", AT + dt.timedelta(days=1), 1, "h\nf-2,Rome,Ana,1,x\n")], FILES_DDL)
    landed = iter([empty, later, later.union(files)])
    ingestion.keep_ingesting(spark, lambda: (src.limit(0), next(landed), polls.limit(0)), scratch, delay=0, cycles=3)
    assert [r.key for r in spark.read.parquet(f"{scratch}/event_log").collect()] == ["f-1"]


@pytest.mark.parametrize("stopped_at", ["check_constraints", "mark_published"])
def test_a_stop_after_the_log_write_repeats_nothing(spark, sources, scratch, monkeypatch, stopped_at):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        owner = ingestion.checks if stopped_at == "check_constraints" else ingestion.outbox
        patch.setattr(owner, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            ingestion.ingest(spark, *sources, scratch)
    assert ingestion.ingest(spark, *sources, scratch).count() == 11


def test_a_failing_source_raises_after_the_others(spark, sources, scratch):
    src, files, polls = sources
    with pytest.raises(Exception, match="content"):
        ingestion.ingest(spark, src, files.drop("content"), polls, scratch)
    assert {r.origin for r in spark.read.parquet(f"{scratch}/event_log").collect()} == {"DB", "HTTP"}
    assert "FAIL" in {r.event_type for r in spark.read.parquet(f"{scratch}/lineage").collect()}
    assert ingestion.ingest(spark, src, files, polls, scratch).count() == 11


@pytest.mark.parametrize("value, reason", [
    ('{"saleId":"a","amount":1}', None), (' {"saleId":"a","saleId":"b"}\n', None),
    ('{"saleId":"a"} x', "not_json"), ('{"saleId":"a"}{"saleId":"b"}', "not_json"),
    ('{"saleId":"a"},{"saleId":"b"}', "not_json"), ('{"saleId":"a"}][{"saleId":"b"}', "not_json"),
    ('{"saleId":"a"}, "x":1', "not_json"), ("{'saleId':'a'}", "not_json"), ("{bad", "not_json"), ("", "not_json"),
    (None, "null_value"), ("null", "null_value"), ("null\n", "null_value"),
    ("[1]", "not_object"), ("12", "not_object"), ('"a"', "not_object"), ('{"channel":1}', "unknown_field"),
])
def test_reject_reasons(spark, value, reason):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(event_log.reject_reason(df.value).alias("r")).first().r == reason


def test_json_roots(spark):
    df = spark.createDataFrame([("[1] 2",), ("[]",), ("{}",), ("[{'a':1}]",)], "v string")
    got = [tuple(r) for r in df.select(is_json_array(df.v), is_json_object(df.v)).collect()]
    assert got == [(False, False), (True, False), (False, True), (False, False)]


def test_amounts_keep_every_digit(spark):
    amounts = ["123456789012.345678", '"123456789012.345678"', '"12,50"', '" 7.5 "', "1e3", "null"]
    content = "[" + ",".join(f'{{"saleId":"s","amount":{a}}}' for a in amounts) + ", 5]"
    files = spark.createDataFrame([("a.json", AT, 1, content)], FILES_DDL)
    got = [r.amount for r in inbox.scan_json_sales(files).orderBy("elem_no").collect()]
    big = Decimal("123456789012.345678")
    assert got == [big, big, 0, Decimal("7.5"), 1000, 0, 0]
    log = spark.createDataFrame([('{"saleId":"a","amount":123456789012.345678}',)], "value string")
    assert event_log.decode_values(log).first().amount == big


def test_blank_lines_at_the_end_of_a_file_count(spark):
    files = spark.createDataFrame([("a.csv", AT, 1, "h\na,b,c,1,\n\n\n")], FILES_DDL)
    got = [(r.line_no, r.status) for r in inbox.csv_line_status(files).orderBy("line_no").collect()]
    assert got == [(1, "header"), (2, "short"), (3, "short"), (4, "short")]


def test_couriers_on_both_sides_of_180_degrees(spark):
    events, expected = [], set()
    for n, lat in enumerate([-70.0, -45.3, 0.0, 12.7, 60.1, 85.0]):
        apart = 4.0 / 111.2 / math.cos(math.radians(lat))
        for side, (order, courier) in enumerate([(180 - apart / 4, -180 + apart * 3 / 4), (-180 + apart / 4, 180 - apart * 3 / 4)]):
            name = f"{n}-{side}"
            events += [(len(events), "order_created", AT, name, None, lat, order),
                       (len(events) + 1, "courier_location", AT, None, name, lat, courier)]
            expected.add((name, name))
    df = spark.createDataFrame(events, "event_id long, event_type string, ts timestamp, order_id string, "
                                       "courier_id string, lat double, lon double")
    assert expected <= {(r.order_id, r.courier_id) for r in couriers_within_radius(df).collect()}
