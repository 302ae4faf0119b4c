"""Cities with many records are followed in parts, with the same leader changes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesboard.operators import leaders

NOON = dt.datetime(2026, 3, 1, 12)
DDL = "city string, salesman string, source string, amount decimal(18,6), log_time timestamp, log_partition int, log_offset long"


def _made_up_sales():
    pick = random.Random(5)
    return [(pick.choice("AAAB"), pick.choice("uvwxyz"), pick.choice("pq"), Decimal(pick.choice(["-40", "-8.505", "5", "9.255", "30"])),
             NOON + dt.timedelta(minutes=i // 3), i % 2, i) for i in range(300)]


def _changes(rows):
    """Applied one by one, ranking all sellers of the city after each record."""
    totals, best, found = {}, {}, []
    for city, salesman, source, amount, time, partition, offset in sorted(rows, key=lambda r: r[4:]):
        own = totals.setdefault(city, {})
        own[salesman, source] = own.get((salesman, source), 0) + amount
        total, *leader = min((-v.quantize(Decimal("0.01"), "ROUND_HALF_UP"), *k) for k, v in own.items())
        if best.get(city) != leader:
            found.append((partition, offset, city, *leader, -total))
        best[city] = leader
    return sorted(found)


@pytest.mark.parametrize("size", [7, 100, 50_000])
def test_parts_give_the_changes_of_the_whole(spark, scratch, monkeypatch, size):
    monkeypatch.setattr(leaders, "PART_RECORDS", size)
    rows = _made_up_sales()
    found = leaders.leader_changes(spark.createDataFrame(rows, DDL), scratch).drop("log_time")
    assert sorted(tuple(r) for r in found.collect()) == _changes(rows)


def test_no_task_follows_a_whole_hot_city(spark, scratch, monkeypatch):
    monkeypatch.setattr(leaders, "PART_RECORDS", 50)
    sales = spark.createDataFrame([r for r in _made_up_sales() if r[0] == "A"], DDL)
    parts = leaders._divided(sales).groupBy("part").count()
    assert parts.agg(F.max("count")).first()[0] < 60 and parts.count() >= 4
