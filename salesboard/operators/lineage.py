"""Run lineage: OpenLineage-shaped run events and the questions asked of them.

An event is ``event_type`` (``START``, ``COMPLETE``, ``FAIL``), ``event_time``
(ISO-8601 text), ``run.run_id``, ``job.namespace``, ``job.name``,
``producer``, and ``inputs`` / ``outputs`` as JSON arrays of
``{"namespace", "name"}``. ``FAIL`` carries no datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.functions.text import parse_iso_timestamp

DATASETS_DDL = "array<struct<namespace:string,name:string>>"
START, COMPLETE, FAIL, RUNNING = "START", "COMPLETE", "FAIL", "RUNNING"
RUN_KEYS = ["namespace", "job", "run_id"]


def run_facts(events: DataFrame) -> DataFrame:
    """Per event: run key, type and parsed time (repeated posts once)."""
    return events.dropDuplicates().select(
        F.col("job.namespace").alias("namespace"), F.col("job.name").alias("job"),
        F.col("run.run_id").alias("run_id"), "event_type",
        parse_iso_timestamp(F.col("event_time")).alias("ts"))


def summarize_runs(facts: DataFrame) -> DataFrame:
    """Partial aggregates of a run: first start and last terminal event.

    The terminal event is the latest ``COMPLETE`` or ``FAIL`` by time; on a
    tie ``FAIL`` wins. Both aggregates merge associatively, so streaming
    state and batch give the same answer.
    """
    terminal = F.col("event_type").isin(COMPLETE, FAIL)
    last = F.when(terminal, F.struct(F.col("ts").alias("ts"),
                                     (F.col("event_type") == FAIL).alias("is_fail"),
                                     F.col("event_type").alias("type")))
    return facts.groupBy(*RUN_KEYS).agg(
        F.min(F.when(F.col("event_type") == START, F.col("ts"))).alias("started"),
        F.max(last).alias("last"))


def finish_runs(summary: DataFrame) -> DataFrame:
    """``namespace, job, run_id, state, started, ended`` from the aggregates."""
    return summary.select(
        *RUN_KEYS,
        F.coalesce(F.col("last.type"), F.lit(RUNNING)).alias("state"),
        "started", F.col("last.ts").alias("ended"))


def lineage_runs(events: DataFrame) -> DataFrame:
    """Each job's runs with their latest state, start and end."""
    return finish_runs(summarize_runs(run_facts(events)))


def lineage_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(input, job, output)`` dataset edges.

    Each event pairs each of its inputs with each of its outputs; events
    with an empty list on either side give no edge.
    """
    ds = events.select(
        F.col("job.namespace").alias("job_namespace"), F.col("job.name").alias("job_name"),
        F.from_json("inputs", DATASETS_DDL).alias("ins"),
        F.from_json("outputs", DATASETS_DDL).alias("outs"))
    pairs = (ds.select("job_namespace", "job_name", F.explode("ins").alias("i"), "outs")
             .select("job_namespace", "job_name", "i", F.explode("outs").alias("o")))
    return pairs.select(
        F.col("i.namespace").alias("in_namespace"), F.col("i.name").alias("in_name"),
        "job_namespace", "job_name",
        F.col("o.namespace").alias("out_namespace"), F.col("o.name").alias("out_name"),
    ).distinct()


def job_datasets(events: DataFrame) -> DataFrame:
    """The datasets each job declares, from its events with datasets."""
    ds = events.select(
        F.col("job.namespace").alias("namespace"), F.col("job.name").alias("job"),
        F.from_json("inputs", DATASETS_DDL).alias("ins"),
        F.from_json("outputs", DATASETS_DDL).alias("outs"))
    return ds.groupBy("namespace", "job").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ins")))).alias("inputs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("outs")))).alias("outputs"))


def emit_run_events(runs: DataFrame, producer: str) -> DataFrame:
    """Run events for runs ``namespace, job, run_id, state, started, ended,
    inputs, outputs``: a ``START`` with datasets, then ``COMPLETE`` (with
    datasets) or ``FAIL`` (without) once the run has ended.

    The result has the event table's columns, datasets as JSON text.
    """
    empty = F.array().cast(DATASETS_DDL)
    start = runs.where(F.col("started").isNotNull()).select(
        F.lit(START).alias("event_type"), F.col("started").alias("ts"),
        *RUN_KEYS, "inputs", "outputs")
    end = runs.where(F.col("state").isin(COMPLETE, FAIL)).select(
        F.col("state").alias("event_type"), F.col("ended").alias("ts"), *RUN_KEYS,
        F.when(F.col("state") == FAIL, empty).otherwise(F.col("inputs")).alias("inputs"),
        F.when(F.col("state") == FAIL, empty).otherwise(F.col("outputs")).alias("outputs"))
    both = start.unionByName(end)
    return both.select(
        "event_type",
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("event_time"),
        F.struct("run_id").alias("run"),
        F.struct("namespace", F.col("job").alias("name")).alias("job"),
        F.lit(producer).alias("producer"),
        F.to_json(F.coalesce("inputs", empty)).alias("inputs"),
        F.to_json(F.coalesce("outputs", empty)).alias("outputs"),
    )
