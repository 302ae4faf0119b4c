"""Dashboard queries over scraped metric samples.

Samples are ``ts, name, labels, value`` with ``labels`` as ``{k="v",...}``
text. A series is a ``(name, labels)`` pair; repeated ``(ts, name,
labels)`` rows count once and NaN samples are ignored.

Every query is evaluated at UTC minute steps ``t``. A sample at ``ts``
belongs to the steps ``t`` in ``[ts, ts + width)``, so each sample is copied
to a fixed, small number of steps and every ``(series, t)`` group holds
only the few samples of one window: no window function walks a whole
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.labels import label
from salesboard.operators.scan import running_sum

SALES_JOBS = ["ingestion-service", "processing-service", "api-service"]
MINUTE = 60
DAY_MICROS = 86_400_000_000
GAUGE_LOOKBACK = 300


def clean_samples(samples: DataFrame) -> DataFrame:
    """Distinct ``(ts, name, labels)`` samples with a non-NaN value."""
    return samples.where(~F.isnan("value") & F.col("value").isNotNull()).dropDuplicates(
        ["ts", "name", "labels"]).withColumn("ts", F.col("ts").cast("timestamp"))


def minute_steps(samples: DataFrame) -> tuple[Column, Column]:
    """First and last step: minute boundaries inside the samples' time range.

    Evaluated as scalar subqueries, so the bounds are computed once and
    never gathered by hand.
    """
    bounds = samples.select(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    first = bounds.select(F.timestamp_seconds(F.ceil(F.unix_micros("lo") / 60_000_000) * MINUTE)).scalar()
    last = bounds.select(F.timestamp_seconds(F.floor(F.unix_micros("hi") / 60_000_000) * MINUTE)).scalar()
    return first, last


def assign_steps(samples: DataFrame, width_s: int) -> DataFrame:
    """Copy each sample to every step ``t`` whose window ``(t - width, t]``
    holds it, keeping steps inside the samples' time range."""
    first, last = minute_steps(samples)
    n = width_s // MINUTE
    first_step = F.ceil(F.unix_micros("ts") / 60_000_000) * MINUTE
    out = samples.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    out = out.withColumn("t", F.timestamp_seconds(first_step + F.col("_k") * MINUTE)).drop("_k")
    return out.where((F.col("t") >= first) & (F.col("t") <= last))


def latest_per_step(samples: DataFrame, width_s: int = GAUGE_LOOKBACK) -> DataFrame:
    """Each series' latest sample in ``(t - width, t]`` for every step ``t``.

    Returns ``name, labels, t, value``.
    """
    stepped = assign_steps(samples, width_s)
    return stepped.groupBy("name", "labels", "t").agg(F.max_by("value", "ts").alias("value"))


def counter_rates(samples: DataFrame, width_s: int) -> DataFrame:
    """Per-second rate of each counter series over ``(t - width, t]``.

    The increase sums consecutive differences, and a drop (a counter reset)
    adds the new value instead; it is divided by the seconds between the
    window's first and last sample. Windows with fewer than two samples give
    no row. Returns ``name, labels, t, rate``.
    """
    stepped = assign_steps(samples, width_s)
    win = stepped.groupBy("name", "labels", "t").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("us"), "value"))).alias("pts"))
    win = win.where(F.size("pts") >= 2)
    pts = F.col("pts")
    increase = F.aggregate(
        F.sequence(F.lit(1), F.size(pts) - 1), F.lit(0.0).cast("double"),
        lambda acc, i: acc + F.when(
            F.get(pts, i)["value"] >= F.get(pts, i - 1)["value"],
            F.get(pts, i)["value"] - F.get(pts, i - 1)["value"]).otherwise(F.get(pts, i)["value"]))
    span = (F.element_at(pts, -1)["us"] - F.element_at(pts, 1)["us"]) / 1_000_000
    return win.select("name", "labels", "t", (increase / span).alias("rate"))


def service_up(samples: DataFrame, jobs: list[str] = SALES_JOBS, lookback_s: int = GAUGE_LOOKBACK) -> DataFrame:
    """Per job, the maximum of each ``up`` series' latest sample before ``at``.

    ``at`` is the latest time of any row of the table; a series counts
    when its latest sample lies in ``(at - lookback, at]``.
    """
    clean = clean_samples(samples)
    at = samples.select(F.max(F.col("ts").cast("timestamp"))).scalar()
    up = clean.where((F.col("name") == "up") & label(F.col("labels"), "job").isin(*jobs))
    recent = up.where((F.col("ts") > at - F.expr(f"INTERVAL {lookback_s} SECONDS")) & (F.col("ts") <= at))
    latest = recent.groupBy("labels").agg(F.max_by("value", "ts").alias("value"))
    return latest.groupBy(label(F.col("labels"), "job").alias("job")).agg(F.max("value").alias("up"))


def api_requests_per_min(samples: DataFrame, job: str = "api-service",
                         uri_pattern: str = "/api/.*") -> DataFrame:
    """Requests per minute to the API: 60 x the summed one-minute rates."""
    s = clean_samples(samples)
    s = s.where((F.col("name") == "http_server_requests_seconds_count")
                & (label(F.col("labels"), "job") == job)
                & label(F.col("labels"), "uri").rlike(f"^(?:{uri_pattern})$"))
    rates = counter_rates(s, MINUTE)
    return rates.groupBy("t").agg((F.sum("rate") * 60).alias("requests_per_min"))


def request_rate_by_status(samples: DataFrame, jobs: list[str] = SALES_JOBS,
                           width_s: int = 2 * MINUTE) -> DataFrame:
    """Requests per second by job, method and status over two-minute windows."""
    s = clean_samples(samples)
    s = s.where((F.col("name") == "http_server_requests_seconds_count")
                & label(F.col("labels"), "job").isin(*jobs))
    rates = counter_rates(s, width_s)
    lab = F.col("labels")
    return rates.groupBy("t", label(lab, "job").alias("job"), label(lab, "method").alias("method"),
                         label(lab, "status").alias("status")).agg(F.sum("rate").alias("rps"))


def heap_mb_by_job(samples: DataFrame) -> DataFrame:
    """Heap memory in use per job, in MiB, at each step."""
    s = clean_samples(samples)
    s = s.where((F.col("name") == "jvm_memory_used_bytes") & (label(F.col("labels"), "area") == "heap"))
    latest = latest_per_step(s)
    return latest.groupBy("t", label(F.col("labels"), "job").alias("job")).agg(
        (F.sum("value") / 1048576).alias("mb"))


def cpu_by_job(samples: DataFrame, jobs: list[str] = SALES_JOBS) -> DataFrame:
    """CPU usage of each instance of the sales services at each step."""
    s = clean_samples(samples)
    s = s.where((F.col("name") == "process_cpu_usage") & label(F.col("labels"), "job").isin(*jobs))
    latest = latest_per_step(s)
    lab = F.col("labels")
    return latest.select("t", label(lab, "job").alias("job"), label(lab, "instance").alias("instance"),
                         "value")


def service_outages(samples: DataFrame) -> DataFrame:
    """Each unbroken run of failed scrapes of an ``up`` series.

    Samples are grouped by how many successful ones came before, counted in
    daily buckets. Such a group is one outage and the sample that ends it.
    """
    s = clean_samples(samples).where(F.col("name") == "up").select("labels", "ts", (F.col("value") != 0).alias("up"))
    counted = running_sum(s, ["labels"], ["ts"], F.col("up").cast("bigint"), "ups",
                          F.floor(F.unix_micros("ts") / DAY_MICROS))
    runs = counted.groupBy("labels", (F.col("ups") - F.col("up").cast("bigint")).alias("before")).agg(
        F.min(F.when(~F.col("up"), F.col("ts"))).alias("started"), F.min(F.when(F.col("up"), F.col("ts"))).alias("ended"),
        F.count_if(~F.col("up")).alias("failed_scrapes"))
    lab = F.col("labels")
    return runs.where("failed_scrapes > 0").select(
        "labels", label(lab, "job").alias("job"), label(lab, "instance").alias("instance"), "started", "ended",
        "failed_scrapes")
