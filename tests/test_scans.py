"""Skew-safe scans and the leader envelope against direct computations."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesboard.operators.envelope import leader_at_points
from salesboard.operators.scan import global_row_number, next_in_key, position_in_key, running_sum

DDL = "k string, t long, seq long, v long"


def _frame(spark, rows):
    return spark.createDataFrame(rows, DDL)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 50),
                          st.integers(-5, 9)), min_size=1, max_size=60))
def test_running_sum_matches_window(spark, data):
    rows = [(k, t, i, v) for i, (k, t, v) in enumerate(data)]
    df = _frame(spark, rows)
    order = ["t", "seq"]
    got = running_sum(df, ["k"], order, F.col("v"), "run", F.floor(F.col("t") / 7))
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("seq", "run").collect()) == sorted(expected.select("seq", "run").collect())
    pos = position_in_key(df, ["k"], order, "n", F.floor(F.col("t") / 7))
    expected_pos = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(pos.select("seq", "n").collect()) == sorted(expected_pos.select("seq", "n").collect())
    nxt = next_in_key(df, ["k"], order, "seq", "nx", F.floor(F.col("t") / 7))
    expected_nxt = df.withColumn("nx", F.lead("seq").over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(nxt.select("seq", "nx").collect()) == sorted(expected_nxt.select("seq", "nx").collect())


def test_global_row_number(spark):
    rows = [(random.choice(["x", "y"]), random.randint(0, 30), i, 0) for i in range(200)]
    df = _frame(spark, rows).repartition(7)
    got = global_row_number(df, ["t", "seq"], "r")
    expected = sorted(rows, key=lambda r: (r[1], r[2]))
    assert [r.seq for r in got.orderBy("r").collect()] == [r[2] for r in expected]
    assert [r.r for r in got.orderBy("r").collect()] == list(range(1, 201))


def test_leader_envelope_matches_brute_force(spark):
    rnd = random.Random(7)
    n = 40
    intervals = []
    for key in ["a", "b", "c", "d"]:
        starts = sorted(rnd.sample(range(n), 6))
        for lo, hi in zip(starts, starts[1:] + [n]):
            intervals.append(("g", lo, hi - 1, rnd.randint(-3, 20), key))
    iv = spark.createDataFrame(intervals, "g string, lo long, hi long, value long, key string")
    iv = iv.withColumn("rank", F.struct((-F.col("value")).alias("neg"), "key"))
    pts = spark.createDataFrame([("g", p) for p in range(n)], "g string, point long")
    got = {r.point: (r.best.neg, r.best.key) for r in leader_at_points(iv, pts, ["g"], "rank", n).collect()}
    for p in range(n):
        cover = [(-v, k) for _, lo, hi, v, k in intervals if lo <= p <= hi]
        assert got.get(p) == (min(cover) if cover else None)


def test_stored_rows_are_numbered_in_place(spark):
    df = spark.range(100, 0, -1, numPartitions=7).where("id % 9 > 1")
    got = [(r.id, r.n) for r in global_row_number(df, [], "n").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(r.id, i) for i, r in enumerate(df.collect(), 1)]
