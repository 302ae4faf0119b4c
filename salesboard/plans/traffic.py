"""Jobs over the edge request log and the work-queue log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import traffic
from salesboard.sources.tables import read_table

ROLLOUT_PCT = 25
WEIGHTS = [("primary", 80), ("secondary", 20)]
RATE_LIMIT = 200


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_log")


def rollout_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's backend under the 25% rollout, with the reason."""
    out = traffic.rollout_assign(_log(spark, folder), ROLLOUT_PCT, flag=False, allow_override=True)
    return out.select("request_id", "subject", "target", "reason")


def weighted_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's backend under an 80/20 weighted split."""
    log = _log(spark, folder)
    out = traffic.weighted_assign(log, F.col("request_id").cast("string"), WEIGHTS)
    return out.select("request_id", "bucket", "target")


def patch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's current record from its write requests."""
    return traffic.patch_upsert(_log(spark, folder))


def cache_hit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product-cache statistics."""
    return traffic.cache_hit_stats(_log(spark, folder))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Request outcomes per path."""
    return traffic.request_outcomes(_log(spark, folder))


def rollout_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Request outcomes per rollout target and reason."""
    assigned = traffic.rollout_assign(_log(spark, folder), ROLLOUT_PCT, flag=False, allow_override=True)
    return traffic.outcome_counts(assigned, ["target", "reason"])


def rate_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests beyond 200 per minute from one client address."""
    return traffic.rate_limit_breaches(_log(spark, folder), RATE_LIMIT)


def message_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding messages of the work queues."""
    return traffic.message_backlog(read_table(spark, folder, "queue_log"))


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

def _cookie_sql(name: str) -> str:
    items = "list_transform(string_split(coalesce(cookie, ''), ';'), lambda s: trim(s))"
    named = f"list_filter({items}, lambda s: position('=' IN s) > 0 AND split_part(s, '=', 1) = '{name}')"
    value = f"CASE WHEN len({named}) > 0 THEN regexp_replace(({named})[-1], '^[^=]*=', '') END"
    return f"coalesce(url_decode({value}), {value})"


_QUERY_USER_SQL = """
  coalesce(url_decode(replace(q_user, '+', ' ')), q_user)
"""

_ASSIGN_CTE_SQL = f"""
parsed AS (
  SELECT *, {_cookie_sql("userId")} AS c_user, {_cookie_sql("backend")} AS c_backend,
         CASE WHEN len(q_items) > 0 THEN regexp_replace(q_items[1], '^[^=]*=', '') END AS q_user
  FROM (SELECT *, list_filter(string_split(coalesce(
                    CASE WHEN position('?' IN url) > 0 THEN substr(url, position('?' IN url) + 1) END, ''), '&'),
                    lambda s: position('=' IN s) > 0 AND split_part(s, '=', 1) = 'userId') AS q_items
        FROM access_log)),
subjects AS (
  SELECT *, coalesce(nullif(user_header, ''), nullif(c_user, ''), nullif({_QUERY_USER_SQL}, ''),
                     nullif(remote_addr, ''), 'anonymous') AS subject,
         coalesce(nullif(target_header, ''), c_backend) AS requested
  FROM parsed),
hashed AS (
  SELECT *, list_reduce(flatten(list_transform(string_split(subject, ''), lambda c:
              CASE WHEN unicode(c) > 65535
                   THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                   ELSE [unicode(c)] END)), lambda a, u: (a * 31 + u) % 4294967296, 0::BIGINT) % 100 AS bucket
  FROM subjects),
assigned AS (
  SELECT request_id, subject, status,
         CASE WHEN requested IN ('new', 'legacy') THEN requested WHEN bucket < 25 THEN 'new' ELSE 'legacy' END AS target,
         CASE WHEN requested IN ('new', 'legacy') THEN 'explicit override'
              WHEN bucket < 25 THEN 'percentage rollout 25%' ELSE 'default legacy route' END AS reason
  FROM hashed)
"""

ROLLOUT_ASSIGN_SQL = f"""
WITH {_ASSIGN_CTE_SQL}
SELECT request_id, subject, target, reason FROM assigned
"""

_OUTCOMES = """
count(*) AS sent, count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 429) AS limited,
count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 429)) AS other,
count(*) FILTER (WHERE status IS NULL) AS errors
"""

ROLLOUT_OUTCOMES_SQL = f"""
WITH {_ASSIGN_CTE_SQL}
SELECT target, reason, {_OUTCOMES} FROM assigned GROUP BY ALL
"""

REQUEST_OUTCOMES_SQL = f"""
SELECT split_part(url, '?', 1) AS path, {_OUTCOMES} FROM access_log GROUP BY ALL
"""

WEIGHTED_ASSIGN_SQL = """
SELECT request_id, bucket, CASE WHEN bucket < 80 THEN 'primary' ELSE 'secondary' END AS target
FROM (SELECT request_id, CAST(('0x' || substr(md5(CAST(request_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)
             AS bucket FROM access_log)
"""

CACHE_HIT_STATS_SQL = """
WITH r AS (SELECT *, split_part(url, '?', 1) AS path FROM access_log),
f AS (SELECT CAST(ts AS DATE) AS day,
             regexp_full_match(path, '/products/[^/]+') AND method = 'GET' AS is_read,
             ((regexp_full_match(path, '/products/[^/]+') AND method IN ('PUT', 'PATCH'))
              OR (regexp_full_match(path, '/cache/[^/]+') AND method = 'DELETE'))
             AND status BETWEEN 200 AND 299 AS inval,
             cache_status, status FROM r),
d AS (SELECT day, count(*) FILTER (WHERE is_read AND cache_status = 'HIT') AS hits,
             count(*) FILTER (WHERE is_read AND cache_status = 'MISS') AS misses,
             count(*) FILTER (WHERE is_read AND cache_status = 'MISS' AND status = 200) AS writes,
             count(*) FILTER (WHERE inval) AS invalidations FROM f GROUP BY day)
SELECT *, CASE WHEN hits + misses > 0 THEN round(hits::DECIMAL(20,6) / (hits + misses), 3)::DOUBLE ELSE 0.0 END
          AS hit_ratio FROM d
"""

PATCH_UPSERT_SQL = """
WITH w AS (
  SELECT url_decode(regexp_extract(split_part(url, '?', 1), '^/products/([^/]+)$', 1)) AS product_id,
         ts, request_id, body, json_keys(body) AS k
  FROM access_log
  WHERE method IN ('PUT', 'PATCH') AND status BETWEEN 200 AND 299
    AND regexp_full_match(split_part(url, '?', 1), '/products/[^/]+')
    AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT product_id,
       arg_max({'v': body->>'name'}, (ts, request_id)) FILTER (WHERE list_contains(k, 'name')).v AS name,
       arg_max({'v': TRY_CAST(body->>'price' AS DOUBLE)}, (ts, request_id))
         FILTER (WHERE list_contains(k, 'price')).v AS price,
       arg_max({'v': TRY_CAST(body->>'stock' AS BIGINT)}, (ts, request_id))
         FILTER (WHERE list_contains(k, 'stock')).v AS stock,
       max(ts) AS updated_at, count(*) AS writes
FROM w GROUP BY product_id
"""

RATE_LIMIT_BREACHES_SQL = """
SELECT request_id, remote_addr, window_start, n FROM (
  SELECT request_id, remote_addr, date_trunc('minute', ts) AS window_start,
         row_number() OVER (PARTITION BY remote_addr, date_trunc('minute', ts) ORDER BY ts, request_id) AS n
  FROM access_log WHERE remote_addr IS NOT NULL) WHERE n > 200
"""

MESSAGE_BACKLOG_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM queue_log),
s AS (SELECT id, arg_max(action, seq) AS action, arg_max(queue, seq) AS queue,
             count(*) FILTER (WHERE action = 'take') AS attempts FROM e GROUP BY id)
SELECT id, queue, CASE WHEN action IN ('create', 'retry') THEN 'queued' ELSE 'processing' END AS status, attempts
FROM s WHERE action <> 'ack'
"""
