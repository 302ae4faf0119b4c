"""Every batch job against its DuckDB statement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

import frames
from salesboard.plans import audits, batches, delivery, ingestion, observability, sales, traffic, votes

CASES = [
    (sales.decode_events, sales.DECODE_EVENTS_SQL),
    (sales.decode_rejects, sales.DECODE_REJECTS_SQL),
    (sales.city_sales_totals, sales.CITY_SALES_TOTALS_SQL),
    (sales.salesman_totals, sales.SALESMAN_TOTALS_SQL),
    (sales.top_sales_per_city, sales.TOP_SALES_PER_CITY_SQL),
    (sales.top_salesman_country, sales.TOP_SALESMAN_COUNTRY_SQL),
    (sales.serve_top_sales_per_city, sales.SERVE_TOP_SALES_PER_CITY_SQL),
    (sales.serve_top_salesman_country, sales.SERVE_TOP_SALESMAN_COUNTRY_SQL),
    (sales.running_totals, sales.RUNNING_TOTALS_SQL),
    (sales.leader_changes, sales.LEADER_CHANGES_SQL),
    (ingestion.scan_source_sales, ingestion.SCAN_SOURCE_SALES_SQL),
    (ingestion.poll_pending_batch, ingestion.POLL_PENDING_BATCH_SQL),
    (ingestion.mark_published, ingestion.MARK_PUBLISHED_SQL),
    (ingestion.drain_outbox, ingestion.DRAIN_OUTBOX_SQL),
    (ingestion.scan_csv_sales, ingestion.SCAN_CSV_SALES_SQL),
    (ingestion.scan_csv_sales_skip, ingestion.SCAN_CSV_SALES_SKIP_SQL),
    (ingestion.csv_line_status, ingestion.CSV_LINE_STATUS_SQL),
    (ingestion.scan_json_sales, ingestion.SCAN_JSON_SALES_SQL),
    (ingestion.scan_inbox_once, ingestion.SCAN_INBOX_ONCE_SQL),
    (ingestion.scan_api_sales, ingestion.SCAN_API_SALES_SQL),
    (ingestion.dedup_api_sales, ingestion.DEDUP_API_SALES_SQL),
    (ingestion.union_sources, ingestion.UNION_SOURCES_SQL),
    (ingestion.check_constraints, ingestion.CHECK_CONSTRAINTS_SQL),
    (ingestion.insert_if_absent, ingestion.INSERT_IF_ABSENT_SQL),
    (ingestion.reconcile_outbox_log, ingestion.RECONCILE_OUTBOX_LOG_SQL),
    (ingestion.rejects_by_reason, ingestion.REJECTS_BY_REASON_SQL),
    (ingestion.ingest_all_sources, ingestion.INGEST_ALL_SOURCES_SQL),
    (ingestion.reprocess_all, ingestion.REPROCESS_ALL_SQL),
    (batches.upsert_city_totals, batches.UPSERT_CITY_TOTALS_SQL),
    (batches.upsert_salesman_totals, batches.UPSERT_SALESMAN_TOTALS_SQL),
    (batches.refresh_top_per_city, batches.REFRESH_TOP_PER_CITY_SQL),
    (batches.refresh_top_country, batches.REFRESH_TOP_COUNTRY_SQL),
    (observability.lineage_runs, observability.LINEAGE_RUNS_SQL),
    (observability.lineage_edges, observability.LINEAGE_EDGES_SQL),
    (audits.missed_feed_edits, audits.MISSED_FEED_EDITS_SQL),
    (audits.overcounted_totals, audits.OVERCOUNTED_TOTALS_SQL),
    (audits.monthly_rank_moves, audits.MONTHLY_RANK_MOVES_SQL),
    (audits.restated_months, audits.RESTATED_MONTHS_SQL),
    (audits.feed_coverage, audits.FEED_COVERAGE_SQL),
    (audits.corrected_rankings, audits.CORRECTED_RANKINGS_SQL),
    (observability.service_outages, observability.SERVICE_OUTAGES_SQL),
    (delivery.reconcile_payments, delivery.RECONCILE_PAYMENTS_SQL),
    (observability.service_up, observability.SERVICE_UP_SQL),
    (observability.api_requests_per_min, observability.API_REQUESTS_PER_MIN_SQL),
    (observability.heap_mb_by_job, observability.HEAP_MB_BY_JOB_SQL),
    (observability.cpu_by_job, observability.CPU_BY_JOB_SQL),
    (observability.request_rate_by_status, observability.REQUEST_RATE_BY_STATUS_SQL),
    (traffic.rollout_assign, traffic.ROLLOUT_ASSIGN_SQL),
    (traffic.weighted_assign, traffic.WEIGHTED_ASSIGN_SQL),
    (traffic.patch_upsert, traffic.PATCH_UPSERT_SQL),
    (traffic.cache_hit_stats, traffic.CACHE_HIT_STATS_SQL),
    (traffic.request_outcomes, traffic.REQUEST_OUTCOMES_SQL),
    (traffic.rollout_outcomes, traffic.ROLLOUT_OUTCOMES_SQL),
    (traffic.rate_limit_breaches, traffic.RATE_LIMIT_BREACHES_SQL),
    (traffic.message_backlog, traffic.MESSAGE_BACKLOG_SQL),
    (votes.resolve_voter_identity, votes.RESOLVE_VOTER_IDENTITY_SQL),
    (votes.one_vote_per_election, votes.ONE_VOTE_PER_ELECTION_SQL),
    (votes.vote_integrity, votes.VOTE_INTEGRITY_SQL),
    (votes.election_tally, votes.ELECTION_TALLY_SQL),
    (votes.election_results, votes.ELECTION_RESULTS_SQL),
    (votes.partition_votes, votes.PARTITION_VOTES_SQL),
    (delivery.latest_courier_position, delivery.LATEST_COURIER_POSITION_SQL),
    (delivery.couriers_within_radius, delivery.COURIERS_WITHIN_RADIUS_SQL),
    (delivery.dispatch_nearest_courier, delivery.DISPATCH_NEAREST_COURIER_SQL),
    (delivery.order_lifecycle, delivery.ORDER_LIFECYCLE_SQL),
]

IDS = [job.__name__ for job, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_sf001(spark, sf001, job, sql):
    got = job(spark, sf001).toPandas()
    expected = frames.query(frames.duck(sf001), sql)
    assert frames.diff(got, expected) == ""


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_tables(spark, odd, job, sql):
    got = job(spark, odd).toPandas()
    expected = frames.query(frames.duck(odd), sql)
    assert frames.diff(got, expected) == ""


def test_serve_is_sorted_by_city(spark, sf001):
    got = sales.serve_top_sales_per_city(spark, sf001).toPandas()
    cities = list(got["city"])
    assert cities == sorted(cities, key=lambda c: c.encode("utf-8"))
