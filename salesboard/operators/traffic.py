"""Request-log rules: cohort assignment, weighted splits, cache and queue logs.

These apply the data rules of the edge services (a migration router, a DNS
weight split, a product cache, a rate-limited backend, a work queue) to
their logs, as plain column expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.hashing import md5_bucket, string_hash32
from salesboard.functions.json import is_json_object
from salesboard.operators.scan import position_in_key

LEGACY, NEW = "legacy", "new"
REASON_OVERRIDE = "explicit override"
REASON_FLAG = "feature flag"
REASON_DEFAULT = "default legacy route"


def url_path(url: Column) -> Column:
    """The part of a request URL before the first ``?``."""
    return F.substring_index(url, "?", 1)


def percent_decode(text: Column) -> Column:
    """Percent-decoding only (``+`` stays ``+``); malformed text is kept as is."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(text, r"\+", "%2B")), text)


def form_decode(text: Column) -> Column:
    """Form decoding (``+`` is a space); malformed text is kept as is."""
    return F.coalesce(F.try_url_decode(text), text)


def _after_first_eq(item: Column) -> Column:
    """Text after the first ``=``."""
    return F.regexp_replace(item, "^[^=]*=", "")


def cookie_value(cookie: Column, name: str) -> Column:
    """Value of a cookie: items split at ``;`` and trimmed, name before the
    first ``=``, the last duplicate winning, the value percent-decoded."""
    items = F.transform(F.split(F.coalesce(cookie, F.lit("")), ";"), lambda s: F.trim(s))
    named = F.filter(items, lambda s: (F.instr(s, "=") > 0) & (F.substring_index(s, "=", 1) == name))
    last = F.element_at(named, -1)
    value = F.when(F.size(named) > 0, _after_first_eq(last))
    return percent_decode(value)


def query_param(url: Column, name: str) -> Column:
    """First occurrence of a query parameter, form-decoded."""
    query = F.when(F.instr(url, "?") > 0, F.regexp_replace(url, r"^[^?]*\?", ""))
    items = F.split(F.coalesce(query, F.lit("")), "&")
    named = F.filter(items, lambda s: (F.instr(s, "=") > 0) & (F.substring_index(s, "=", 1) == name))
    return form_decode(F.when(F.size(named) > 0, _after_first_eq(F.get(named, 0))))


def _non_empty(col: Column) -> Column:
    return F.when(col.isNotNull() & (col != ""), col)


def rollout_subject(df: DataFrame) -> Column:
    """Who a request is for: header, cookie, query parameter, address or anonymous."""
    return F.coalesce(
        _non_empty(F.col("user_header")),
        _non_empty(cookie_value(F.col("cookie"), "userId")),
        _non_empty(query_param(F.col("url"), "userId")),
        _non_empty(F.col("remote_addr")),
        F.lit("anonymous"))


def rollout_assign(requests: DataFrame, pct: int = 25, flag: bool = False,
                   allow_override: bool = True) -> DataFrame:
    """Sticky assignment of each request to the legacy or the new backend.

    Precedence: an explicit ``new``/``legacy`` request (the target header if
    non-empty, else the ``backend`` cookie), then the feature flag, then
    ``hash(subject) mod 100 < pct``, else legacy. The hash is the unsigned
    32-bit ``31 * h + unit`` string hash, so a subject always lands in the
    same bucket.
    """
    subject = rollout_subject(requests)
    requested = F.coalesce(_non_empty(F.col("target_header")), cookie_value(F.col("cookie"), "backend"))
    bucket = F.pmod(string_hash32(F.col("subject")), F.lit(100))
    explicit = requested.isin(NEW, LEGACY) if allow_override else F.lit(False)
    with_subject = requests.withColumn("subject", subject).withColumn("_requested", requested)
    target = (F.when(explicit, F.col("_requested"))
              .when(F.lit(flag), F.lit(NEW))
              .when(bucket < pct, F.lit(NEW))
              .otherwise(F.lit(LEGACY)))
    reason = (F.when(explicit, F.lit(REASON_OVERRIDE))
              .when(F.lit(flag), F.lit(REASON_FLAG))
              .when(bucket < pct, F.lit(f"percentage rollout {pct}%"))
              .otherwise(F.lit(REASON_DEFAULT)))
    return with_subject.withColumn("target", target).withColumn("reason", reason).drop("_requested")


def weighted_assign(df: DataFrame, key: Column, weights: list[tuple[str, int]]) -> DataFrame:
    """Split rows among targets in proportion to integer weights, repeatably.

    ``bucket = md5_prefix32(key) mod sum(weights)``; targets take
    consecutive bucket ranges in the given order. The weights are a short
    literal list, so the lookup is a ``CASE`` expression, not a join.
    """
    total = sum(w for _, w in weights)
    bucket = md5_bucket(key, total)
    out = df.withColumn("bucket", bucket)
    expr = None
    upper = 0
    for target, weight in weights:
        upper += weight
        cond = F.col("bucket") < upper
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return out.withColumn("target", expr)


def outcome_counts(df: DataFrame, by: list[str | Column]) -> DataFrame:
    """``sent, ok, limited, other, errors`` per group of requests."""
    status = F.col("status")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sent"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status == 429).alias("limited"),
        F.count_if(status.isNotNull() & (status != 200) & (status != 429)).alias("other"),
        F.count_if(status.isNull()).alias("errors"),
    )


def request_outcomes(log: DataFrame) -> DataFrame:
    """Outcome counts per URL path."""
    return outcome_counts(log.withColumn("path", url_path(F.col("url"))), ["path"])


PRODUCT_PATH_RE = r"^/products/([^/]+)$"
CACHE_KEY_PATH_RE = r"^/cache/([^/]+)$"


def cache_hit_stats(log: DataFrame) -> DataFrame:
    """Daily product-cache statistics from the edge log."""
    path = url_path(F.col("url"))
    product = path.rlike(PRODUCT_PATH_RE)
    read = product & (F.col("method") == "GET")
    ok = F.col("status").between(200, 299)
    invalidate = ((product & F.col("method").isin("PUT", "PATCH") & ok)
                  | (path.rlike(CACHE_KEY_PATH_RE) & (F.col("method") == "DELETE") & ok))
    daily = log.groupBy(F.to_date(F.col("ts").cast("timestamp")).alias("day")).agg(
        F.count_if(read & (F.col("cache_status") == "HIT")).alias("hits"),
        F.count_if(read & (F.col("cache_status") == "MISS")).alias("misses"),
        F.count_if(read & (F.col("cache_status") == "MISS") & (F.col("status") == 200)).alias("writes"),
        F.count_if(invalidate).alias("invalidations"))
    reads = F.col("hits") + F.col("misses")
    ratio = F.when(reads > 0, F.round(F.col("hits").cast("decimal(20,0)") / reads, 3).cast("double")
                   ).otherwise(F.lit(0.0))
    return daily.withColumn("hit_ratio", ratio)


PATCH_FIELDS = [("name", "string"), ("price", "double"), ("stock", "bigint")]


def product_writes(log: DataFrame) -> DataFrame:
    """Successful PUT/PATCH requests on ``/products/{id}`` with an object body."""
    path = url_path(F.col("url"))
    keys = F.when(is_json_object(F.col("body")), F.json_object_keys("body"))
    return log.where(F.col("method").isin("PUT", "PATCH") & F.col("status").between(200, 299)
                     & path.rlike(PRODUCT_PATH_RE) & keys.isNotNull()).select(
        percent_decode(F.regexp_extract(path, PRODUCT_PATH_RE, 1)).alias("product_id"),
        F.col("ts").cast("timestamp").alias("ts"), "request_id", "body", keys.alias("_keys"))


def patch_upsert(log: DataFrame) -> DataFrame:
    """Each product's record after applying its writes in order.

    A supplied field overwrites (null included), others stay; the id in a
    body is ignored and ``updated_at`` is the request time. Each field's
    last supplied value is a ``max_by`` over ``(ts, request_id)``, an
    aggregate with a partial step, so a hot product is reduced per task.
    """
    writes = product_writes(log)
    order = F.struct("ts", "request_id")
    aggs = [F.count(F.lit(1)).alias("writes"), F.max_by("ts", order).alias("updated_at")]
    for field, kind in PATCH_FIELDS:
        supplied = F.array_contains("_keys", field)
        value = F.get_json_object("body", f"$.{field}").try_cast(kind)
        aggs.append(F.max_by(F.when(supplied, F.struct(value.alias("v"))),
                             F.when(supplied, order)).alias(f"_{field}"))
    out = writes.groupBy("product_id").agg(*aggs)
    return out.select("product_id", *[F.col(f"_{f}.v").alias(f) for f, _ in PATCH_FIELDS],
                      "updated_at", "writes")


def rate_limit_breaches(log: DataFrame, limit: int = 200, key: str = "remote_addr") -> DataFrame:
    """Requests beyond ``limit`` per key and UTC clock minute.

    Positions within a ``(key, minute)`` window come from a two-level scan
    (per second, then within the second), so one very busy client never
    lands in a single task.
    """
    rows = log.where(F.col(key).isNotNull()).select(
        "request_id", key, F.col("ts").cast("timestamp").alias("ts"))
    rows = rows.withColumn("window_start", F.date_trunc("minute", "ts"))
    ranked = position_in_key(rows, [key, "window_start"], ["ts", "request_id"], "n",
                             F.floor(F.unix_micros("ts") / 1_000_000).cast("bigint"))
    return ranked.where(F.col("n") > limit).select("request_id", key, "window_start", "n")


QUEUED, PROCESSING = "queued", "processing"


def backlog_state(log: DataFrame) -> DataFrame:
    """Per message: its latest entry and number of takes (partial aggregates)."""
    entries = log.dropDuplicates(["seq"])
    return entries.groupBy("id").agg(
        F.max_by(F.struct("action", "queue"), "seq").alias("last"),
        F.max("seq").alias("last_seq"),
        F.count_if(F.col("action") == "take").alias("attempts"))


def finish_backlog(state: DataFrame) -> DataFrame:
    """Outstanding messages: latest entry not an ack."""
    status = (F.when(F.col("last.action").isin("create", "retry"), F.lit(QUEUED))
              .when(F.col("last.action") == "take", F.lit(PROCESSING)))
    return state.where(F.col("last.action") != "ack").select(
        "id", F.col("last.queue").alias("queue"), status.alias("status"),
        F.col("attempts").cast("bigint").alias("attempts"))


def message_backlog(log: DataFrame) -> DataFrame:
    """Outstanding messages of the work queues, from their lifecycle log."""
    return finish_backlog(backlog_state(log))
