"""Audits on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesboard.operators import audits, metrics, rankings
from salesboard.operators.delivery import reconcile_payments

AT = dt.datetime(2026, 3, 1, 10)
SALES_DDL = ("sale_id string, city string, salesman string, source string, amount decimal(18,6), "
             "event_time timestamp, log_time timestamp, log_partition int, log_offset long")


def _sales(spark, rows):
    return spark.createDataFrame([(i, c, s, "DB", Decimal(a), at, AT, 0, n) for n, (i, c, s, a, at) in enumerate(rows)],
                                 SALES_DDL)


def test_repeated_sales_inflate_the_key_they_carry(spark):
    sales = _sales(spark, [("a", "Rome", "Ana", "5", AT), ("a", "Oslo", "Ana", "7", AT), ("a", "Rome", "Ana", "5", AT),
                           (" ", "Oslo", "Ana", "1", AT), (" ", "Oslo", "Ana", "1", AT), ("b", "Bonn", "Ana", "2", AT)])
    got = {tuple(r) for r in audits.overcounted_totals(sales).collect()}
    assert got == {("Rome", "Ana", "DB", 1, 10, 5), ("Oslo", "Ana", "DB", 1, 9, 2)}


def test_ranks_follow_the_calendar(spark):
    def month(n):
        return dt.datetime(2026, n, 15)

    sales = _sales(spark, [("1", "", "Ana", "9000", month(1)), ("2", "", "Bo", "9000", month(1)),
                           ("3", "", "Cy", "-5", month(1)), ("4", "", "Cy", "8", month(2)), ("5", "", "Ana", "3", month(3)),
                           ("6", "", "Cy", "1", month(3)), ("7", "", "Bo", "1", None)])
    got = {(r.month.month, r.salesman): (r.rank, r.previous_rank) for r in rankings.monthly_ranks(sales).collect()}
    assert got == {(1, "Ana"): (1, None), (1, "Bo"): (1, None), (1, "Cy"): (3, None), (2, "Cy"): (1, 3),
                   (3, "Ana"): (1, None), (3, "Cy"): (2, 1)}


@pytest.mark.parametrize("name, plain", [
    ("São  Paulo ", "sao paulo"), ("SÃO PAULO", "sao paulo"), ("İzmir", "izmir"), ("\t　", ""),
    ("ΣΑΣ", "σασ"), ("", "")])
def test_plain_names(name, plain):
    assert audits.plain_name(name) == plain


def test_the_usual_spelling_has_the_most_records(spark):
    totals = spark.createDataFrame(
        [("Rome", "ana", "DB", Decimal(1), 2), ("rome", "Ana", "DB", Decimal(2), 1), ("ROME ", "Ana", "DB", Decimal(4), 1)],
        "city string, salesman string, source string, total decimal(28,6), records long")
    names = audits.spellings(totals)
    got = {(r.kind, r.name): (r.canonical, r.records) for r in names.collect()}
    assert got == {("city", "Rome"): ("Rome", 2), ("city", "rome"): ("Rome", 1), ("city", "ROME "): ("Rome", 1),
                   ("salesman", "ana"): ("Ana", 2), ("salesman", "Ana"): ("Ana", 2)}
    assert [tuple(r) for r in audits.respelled(totals, names).collect()] == [("Rome", "Ana", "DB", 7)]


def test_outages_end_with_the_next_successful_scrape(spark):
    labels = '{instance="i:1",job="api"}'
    values = [0.0, 0.0, 1.0, 1.0, 0.0, float("nan"), 0.0, 1.0, 0.0]
    rows = [(AT + dt.timedelta(hours=9 * n), "up", labels, v) for n, v in enumerate(values)]
    got = metrics.service_outages(spark.createDataFrame(rows + rows[:1], "ts timestamp, name string, labels string, value double"))
    times = [r[0] for r in rows]
    assert sorted((r.job, r.instance, r.started, r.ended, r.failed_scrapes) for r in got.collect()) == [
        ("api", "i:1", times[0], times[2], 2), ("api", "i:1", times[4], times[7], 2), ("api", "i:1", times[8], None, 1)]


def test_payments_that_do_not_fit_their_order(spark):
    paid, created = "payment_completed", "order_created"
    events = [("fine", created, 5.0), ("fine", paid, 5.0), ("unpaid", created, 5.0), ("unpaid", "payment_failed", 5.0),
              ("sent", created, 5.0), ("sent", "order_confirmed", None), ("lost", paid, 5.0), ("twice", created, 5.0),
              ("twice", paid, 2.5), ("twice", paid, 2.5), ("wrong", created, float("nan")), ("wrong", paid, 1.0)]
    rows = [(n, AT, order, kind, amount) for n, (order, kind, amount) in enumerate(events)]
    got = reconcile_payments(spark.createDataFrame(
        rows + rows[:2], "event_id long, ts timestamp, order_id string, event_type string, amount double"))
    assert {tuple(r) for r in got.collect()} == {
        ("unpaid", "unpaid", 5.0, 0.0, 0), ("sent", "confirmed_unpaid", 5.0, 0.0, 0), ("lost", "no_order", None, 5.0, 1),
        ("twice", "paid_twice", 5.0, 5.0, 2), ("wrong", "amount_differs", 0.0, 1.0, 1)}


def test_late_sales_restate_closed_months(spark):
    rows = [("Ana", "10", 3, 3), ("Bo", "8", 3, 3), ("Cy", "1", 3, 3), ("Bo", "5", 3, 4), ("Di", "2", 3, 4),
            ("Cy", "4", 3, 4), ("Cy", "-4", 3, 5), ("Ana", "7", 4, 4)]
    sales = spark.createDataFrame([(s, "DB", Decimal(a), dt.datetime(2026, made, 31 if made == 3 else 30), dt.datetime(2026, logged, 1))
                                   for s, a, made, logged in rows],
                                  "salesman string, source string, amount decimal(18,6), event_time timestamp, log_time timestamp")
    got = {r.salesman: tuple(r)[3:] for r in audits.restated_months(audits.months_at_close(sales)).collect()}
    assert got == {"Ana": (10, 1, 10, 2), "Bo": (8, 2, 13, 1), "Di": (None, None, 2, 3), "Cy": (1, 3, 1, 4)}


def test_feed_polls_without_a_common_sale(spark):
    def body(*ids):
        return "[" + ",".join(f'{{"saleId": "{i}", "amount": 1}}' for i in ids) + "]"

    polls = [(1, "a", 0, 200, body("x", "y", "y")), (2, "a", 5, 200, body("y", "z")), (3, "a", 90, 500, body("q")),
             (4, "a", 95, 200, "[]"), (5, "a", 200, 200, body("v", "w")), (6, "b", 1, 200, body("x")), (7, "a", 200, 200, body("w"))]
    polls = spark.createDataFrame([(i, u, AT + dt.timedelta(minutes=m), s, b) for i, u, m, s, b in polls],
                                  "poll_id long, url string, polled_at timestamp, status int, body string")
    got = {r.poll_id: (r.sales, r.new_sales, r.gap) for r in audits.feed_coverage(polls).collect()}
    assert got == {1: (2, 2, False), 2: (2, 1, False), 5: (2, 2, True), 7: (1, 0, False), 6: (1, 1, False)}
