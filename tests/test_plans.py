"""Physical plans: aggregation before the shuffle, pruning, no Python in batch jobs."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from salesboard.operators import checks
from salesboard.plans import delivery, ingestion, observability, sales, traffic, votes
from salesboard.sources import event_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_winners_are_partial_aggregates_not_windows(spark, sf001):
    plan = _plan(sales.top_sales_per_city(spark, sf001))
    assert "partial_min" in plan and "partial_sum" in plan
    assert "Window" not in plan


def test_poll_is_a_top_n_with_pushed_filter(spark, sf001):
    df = ingestion.poll_pending_batch(spark, sf001)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(published)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(traffic.cache_hit_stats(spark, sf001))
    assert "cookie" not in plan and "user_header" not in plan


def test_batch_jobs_run_no_python(spark, sf001):
    for job in (sales.running_totals, sales.city_sales_totals, ingestion.scan_inbox_once,
                ingestion.scan_api_sales, observability.request_rate_by_status,
                traffic.rollout_assign, votes.vote_integrity):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan, job.__name__


def test_couriers_are_measured_before_pairs_are_shuffled(spark, sf001):
    """Orders and couriers that are only neighbours may be many times those within the radius."""
    for job in (delivery.couriers_within_radius, delivery.dispatch_nearest_courier):
        assert re.search(r"Join \[row#.*ASIN", _plan(job(spark, sf001))), job.__name__


def test_only_repeated_log_records_are_shuffled(spark, monkeypatch):
    rows = [(0, i % 90, f"k{i % 90}", f"v{i % 90}") for i in range(100)]
    log = spark.createDataFrame(rows, "log_partition int, log_offset long, key string, value string")
    plans = {}
    for most in (100, 5):
        monkeypatch.setattr(event_log, "SENT_POSITIONS", most)
        distinct = event_log.distinct_records(log)
        plans[most] = _plan(distinct)
        assert sorted(distinct.collect()) == sorted(spark.createDataFrame(rows[:90], log.schema).collect())
    passing = plans[100].split("LeftAnti")[1].split("SortAggregate")[0]
    assert "hashpartitioning" not in passing and "Sort " not in passing
    assert "LeftSemi" in plans[100] and "hashpartitioning" in plans[5]
    assert "hashpartitioning" not in _plan(event_log.distinct_records(log.where("log_offset > 9")))


def test_constraint_rules_do_not_decode_again(spark):
    log = spark.range(3).selectExpr("cast(id as string) as value", "'DB' as origin")
    decoded = event_log.decode_values(log, "origin")
    for part in checks.check_constraints(decoded):
        assert _plan(part).count("from_json") == _plan(decoded).count("from_json") > 0


def test_rankings_read_the_sales_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    rows = [("A", "x", "DB", Decimal("1.004")), ("B", "x", "DB", Decimal("1.004")), ("A", "y", "DB", Decimal("1.5"))]
    sales_rows = spark.createDataFrame(rows, "city string, salesman string, source string, amount decimal(18,6)")
    sales.store_rankings(spark, sales_rows.withColumn("salesman", counted("salesman")), str(tmp_path))
    assert read.value == len(rows)
    stored = spark.read.parquet(f"{tmp_path}/salesman_totals").orderBy("salesman").collect()
    assert [r.total_amount for r in stored] == [Decimal("2.01"), Decimal("1.50")]
