"""Lineage and service-metric jobs over the lineage and metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesboard.operators import lineage, metrics
from salesboard.operators.lineage_log import PRODUCER
from salesboard.plans.storage import save_and_reload
from salesboard.session import new_run_dir
from salesboard.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineage_events")


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def lineage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's runs with their latest state, start and end."""
    return lineage.lineage_runs(_events(spark, folder))


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset dependency graph of the jobs."""
    return lineage.lineage_edges(_events(spark, folder))


def lineage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run events re-emitted for every known run into a lineage table.

    Runs and their states come from the posted events; each run gets a
    ``START`` with its job's datasets, then ``COMPLETE`` or ``FAIL``.
    """
    events = _events(spark, folder)
    runs = lineage.lineage_runs(events).join(lineage.job_datasets(events), ["namespace", "job"], "left")
    emitted = lineage.emit_run_events(runs, PRODUCER)
    return save_and_reload(spark, emitted, new_run_dir(spark, "lineage_events") + "/events")


def service_up(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sales service is up at the latest scrape."""
    return metrics.service_up(_samples(spark, folder))


def api_requests_per_min(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per minute to the rankings API."""
    return metrics.api_requests_per_min(_samples(spark, folder))


def heap_mb_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Heap in use per service, in MiB, per minute."""
    return metrics.heap_mb_by_job(_samples(spark, folder))


def cpu_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """CPU usage of each sales-service instance, per minute."""
    return metrics.cpu_by_job(_samples(spark, folder))


def request_rate_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per second by service, method and status."""
    return metrics.request_rate_by_status(_samples(spark, folder))


def service_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every outage of each service instance, from first failed scrape to recovery."""
    return metrics.service_outages(_samples(spark, folder))


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

def _label_sql(key: str) -> str:
    raw = f"""regexp_extract(labels, '(?:^\\{{|,){key}="((?:[^"\\\\]|\\\\.)*)"', 1)"""
    present = f"""regexp_matches(labels, '(?:^\\{{|,){key}="')"""
    value = f"replace(replace(replace({raw}, '\\\\\\\\', chr(0)), '\\\\\"', '\"'), chr(0), '\\\\')"
    return f"CASE WHEN {present} THEN {value} END"


_ISO_EVENT_TIME = "CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}(:?\\d{2})?)?)?') THEN TRY_CAST(TRY_CAST(event_time AS TIMESTAMPTZ) AS TIMESTAMP) END"

LINEAGE_RUNS_SQL = f"""
WITH ev AS (SELECT DISTINCT * FROM lineage_events),
facts AS (SELECT job.namespace AS namespace, job.name AS job, run.run_id AS run_id, event_type,
                 {_ISO_EVENT_TIME} AS ts FROM ev),
agg AS (
  SELECT namespace, job, run_id,
         min(ts) FILTER (WHERE event_type = 'START') AS started,
         max({{'ts': ts, 'is_fail': event_type = 'FAIL', 'type': event_type}})
           FILTER (WHERE event_type IN ('COMPLETE', 'FAIL')) AS last
  FROM facts GROUP BY ALL)
SELECT namespace, job, run_id, coalesce(last.type, 'RUNNING') AS state, started, last.ts AS ended FROM agg
"""

LINEAGE_EDGES_SQL = """
WITH ds AS (
  SELECT job.namespace AS job_namespace, job.name AS job_name,
         from_json(inputs, '[{"namespace":"VARCHAR","name":"VARCHAR"}]') AS ins,
         from_json(outputs, '[{"namespace":"VARCHAR","name":"VARCHAR"}]') AS outs
  FROM lineage_events),
i AS (SELECT job_namespace, job_name, unnest(ins) AS i, outs FROM ds),
io AS (SELECT job_namespace, job_name, i, unnest(outs) AS o FROM i)
SELECT DISTINCT i.namespace AS in_namespace, i.name AS in_name, job_namespace, job_name,
       o.namespace AS out_namespace, o.name AS out_name FROM io
"""

_CLEAN_SAMPLES = """
clean AS (SELECT DISTINCT ON (ts, name, labels) ts, name, labels, value FROM metric_samples
          WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan'))
"""

SERVICE_UP_SQL = f"""
WITH {_CLEAN_SAMPLES},
latest_scrape AS (SELECT max(ts) AS t_max FROM metric_samples),
up AS (SELECT c.*, {_label_sql("job")} AS job FROM clean c, latest_scrape l
       WHERE name = 'up' AND ts > l.t_max - INTERVAL 300 SECOND AND ts <= l.t_max),
latest AS (SELECT job, labels, arg_max(value, ts) AS value FROM up
           WHERE job IN ('ingestion-service', 'processing-service', 'api-service') GROUP BY ALL)
SELECT job, max(value) AS up FROM latest GROUP BY job
"""


def _steps_sql(filtered: str) -> str:
    return f"""
steps AS (SELECT unnest(generate_series(
    (SELECT to_timestamp(ceil(epoch_us(min(ts)) / 60000000.0) * 60) FROM {filtered}),
    (SELECT to_timestamp(floor(epoch_us(max(ts)) / 60000000.0) * 60) FROM {filtered}),
    INTERVAL 1 MINUTE))::TIMESTAMP AS t)
"""


def _rates_sql(filtered: str, width_s: int) -> str:
    return f"""
{_steps_sql(filtered)},
win AS (SELECT s.t, f.name, f.labels, f.ts, f.value FROM steps s JOIN {filtered} f
        ON f.ts > s.t - INTERVAL {width_s} SECOND AND f.ts <= s.t),
diffs AS (SELECT *, lag(value) OVER (PARTITION BY t, name, labels ORDER BY ts) AS prev FROM win),
rates AS (SELECT t, name, labels,
                 sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END)
                   / (epoch_us(max(ts)) - epoch_us(min(ts))) * 1000000 AS rate
          FROM diffs GROUP BY ALL HAVING count(*) >= 2)
"""


API_REQUESTS_PER_MIN_SQL = f"""
WITH {_CLEAN_SAMPLES},
f AS (SELECT * FROM clean WHERE name = 'http_server_requests_seconds_count'
      AND {_label_sql("job")} = 'api-service' AND regexp_full_match({_label_sql("uri")}, '/api/.*')),
{_rates_sql("f", 60)}
SELECT t, 60 * sum(rate) AS requests_per_min FROM rates GROUP BY t
"""

REQUEST_RATE_BY_STATUS_SQL = f"""
WITH {_CLEAN_SAMPLES},
f AS (SELECT * FROM clean WHERE name = 'http_server_requests_seconds_count'
      AND {_label_sql("job")} IN ('ingestion-service', 'processing-service', 'api-service')),
{_rates_sql("f", 120)}
SELECT t, {_label_sql("job")} AS job, {_label_sql("method")} AS method, {_label_sql("status")} AS status,
       sum(rate) AS rps
FROM rates GROUP BY ALL
"""


def _latest_sql(filtered: str) -> str:
    return f"""
{_steps_sql(filtered)},
latest AS (SELECT s.t, f.name, f.labels, arg_max(f.value, f.ts) AS value FROM steps s JOIN {filtered} f
           ON f.ts > s.t - INTERVAL 300 SECOND AND f.ts <= s.t GROUP BY ALL)
"""


HEAP_MB_BY_JOB_SQL = f"""
WITH {_CLEAN_SAMPLES},
f AS (SELECT * FROM clean WHERE name = 'jvm_memory_used_bytes' AND {_label_sql("area")} = 'heap'),
{_latest_sql("f")}
SELECT t, {_label_sql("job")} AS job, sum(value) / 1048576 AS mb FROM latest GROUP BY ALL
"""

CPU_BY_JOB_SQL = f"""
WITH {_CLEAN_SAMPLES},
f AS (SELECT * FROM clean WHERE name = 'process_cpu_usage'
      AND {_label_sql("job")} IN ('ingestion-service', 'processing-service', 'api-service')),
{_latest_sql("f")}
SELECT t, {_label_sql("job")} AS job, {_label_sql("instance")} AS instance, value FROM latest
"""

SERVICE_OUTAGES_SQL = f"""
WITH {_CLEAN_SAMPLES},
s AS (SELECT labels, ts, value, lead(ts) OVER (PARTITION BY labels ORDER BY ts) AS following,
             count(*) FILTER (value <> 0) OVER (PARTITION BY labels ORDER BY ts) AS ups
      FROM clean WHERE name = 'up')
SELECT labels, {_label_sql("job")} AS job, {_label_sql("instance")} AS instance, min(ts) AS started,
       CASE WHEN count(following) = count(*) THEN max(following) END AS ended, count(*) AS failed_scrapes
FROM s WHERE value = 0 GROUP BY labels, ups
"""
