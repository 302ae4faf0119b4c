"""Sources beyond the input tables: JDBC, executor-side fetches, a landing folder.

Every row and response below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import functions as F

from salesboard.sources import feeds, inbox, landing, outbox

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = dt.datetime(2026, 2, 1, 8, 0, 0)
OUTBOX_DDL = ("sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp, "
              "source string, published boolean")


def test_jdbc_outbox_scan_pushes_the_pending_filter(spark, scratch):
    url = f"jdbc:derby:memory:outbox{os.getpid()};create=true"
    rows = [(f"db-{i}", "C", "S", Decimal(f"{i}.50"), T0 + dt.timedelta(minutes=i), "DB", i % 3 == 0)
            for i in range(30)]
    spark.createDataFrame(rows, OUTBOX_DDL).write.jdbc(url, "sales_source", mode="overwrite",
                                                       properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    parts = ['MOD(LENGTH("sale_id"), 2) = 0', 'MOD(LENGTH("sale_id"), 2) = 1']
    src = outbox.scan_jdbc_sales(spark, url, "sales_source", props, predicates=parts)
    assert src.rdd.getNumPartitions() == 2
    batch = outbox.poll_pending_batch(src, 5)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "PUBLISHED" in plan.upper()
    assert [r.sale_id for r in batch.collect()] == ["db-1", "db-2", "db-4", "db-5", "db-7"]


def _fake_fetch(url: str) -> tuple[int, str]:
    if url.endswith("/down"):
        raise OSError("connection refused")
    return 200, '[{"saleId":"w-%s","city":"C","salesman":"S","amount":1.25}]' % url.rsplit("/", 1)[1]


def test_fetch_polls_runs_on_executors(spark):
    reqs = spark.createDataFrame([(1, "http://feed/a", T0), (2, "http://feed/down", T0)],
                                 "poll_id long, url string, polled_at timestamp")
    polls = feeds.fetch_polls(reqs, _fake_fetch)
    got = {r.poll_id: (r.status, r.body) for r in polls.collect()}
    assert got[2] == (0, "")
    sales = feeds.scan_api_sales(polls).collect()
    assert [(r.sale_id, r.amount, r.event_time) for r in sales] == [("w-a", Decimal("1.25"), T0)]


def test_landing_folder_reads_like_the_inbox_table(spark, scratch):
    folder = f"{scratch}/inbox"
    os.makedirs(folder)
    files = {"a.csv": "saleId,city,salesman,amount,eventTime\nx1,C,S,2.5,2026-01-01T00:00:00Z\n",
             "b.json": '[{"saleId":"j1","amount":3}]', "c.CSV": "ignored", "d.txt": "ignored"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = landing.read_inbox_folder(spark, folder)
    assert sorted(r.file_name for r in rows.collect()) == ["a.csv", "b.json"]
    sales = inbox.scan_inbox_once(rows).collect()
    assert sorted((r.sale_id, r.amount) for r in sales) == [("j1", Decimal("3")), ("x1", Decimal("2.5"))]
    stream = landing.stream_inbox_folder(spark, folder)
    q = stream.writeStream.format("memory").queryName("landed_files").start()
    q.processAllAvailable()
    q.stop()
    assert spark.table("landed_files").select(F.count("*")).first()[0] == 2


def test_split_csv_folder_equals_whole_file_parse(spark, scratch):
    folder = f"{scratch}/big"
    os.makedirs(folder)
    lines = ["saleId,city,salesman,amount,eventTime,source"]
    for i in range(3000):
        amount = "oops" if i == 2500 else ("NaN" if i % 97 == 0 else f"{i}.25")
        lines.append(f"b{i},City {i % 7},Seller {i % 13},{amount},2026-01-01T00:00:00Z" + (",WS" if i % 2 else ""))
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    with open(os.path.join(folder, "small.csv"), "w", encoding="utf-8") as fh:
        fh.write("h\n,X,Y,1,t\nq,X,Y,2,t,\n")
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "8192")
    try:
        assert landing.csv_folder_lines(spark, folder).rdd.getNumPartitions() > 4
        for mode in ("stop", "skip"):
            split = sorted(landing.scan_csv_folder(spark, folder, mode).collect())
            whole = sorted(inbox.scan_csv_sales(landing.read_inbox_folder(spark, folder), mode).collect())
            assert split == whole
        assert len(split) > 2500
    finally:
        spark.conf.set(key, previous)
