"""Processing jobs over the sales event log: decode, total, rank, serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import leaders, rankings, totals
from salesboard.operators.scan import minute_bucket, running_sum
from salesboard.plans.storage import save, save_and_reload
from salesboard.schema import CITY_KEYS, SALE_COLUMNS, SALESMAN_KEYS
from salesboard.session import new_run_dir
from salesboard.sources import event_log
from salesboard.sources.tables import read_table
from salesboard.functions.text import round_cents


LOG_ORDER_COLUMNS = ["log_time", "log_partition", "log_offset"]


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded sales of the event log, with their log position and time."""
    return event_log.decode_events(read_table(spark, folder, "sales_log"))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log records decoded strictly into sales."""
    return decoded(spark, folder).select(*SALE_COLUMNS, "log_partition", "log_offset")


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records, appended to a quarantine table with a reason."""
    quarantine = new_run_dir(spark, "decode_rejects") + "/quarantine"
    rejects = event_log.decode_rejects(read_table(spark, folder, "sales_log"))
    return save_and_reload(spark, rejects, quarantine, mode="append")


def city_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per city, salesman and source."""
    return totals.city_sales_totals(decoded(spark, folder))


def salesman_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per salesman and source."""
    return totals.salesman_totals(decoded(spark, folder))


def top_sales_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The best seller and source of each city."""
    return rankings.top_sales_per_city(city_sales_totals(spark, folder))


def top_salesman_country(spark: SparkSession, folder: str) -> DataFrame:
    """The best seller and source over all cities, as row id 1."""
    return rankings.top_salesman_country(salesman_totals(spark, folder))


def serve_top_sales_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """The city winners as clients read them from the stored leaderboard."""
    stored = new_run_dir(spark, "leaderboards") + "/top_sales_per_city"
    board = save_and_reload(spark, top_sales_per_city(spark, folder), stored)
    return rankings.serve_top_sales_per_city(board)


def serve_top_salesman_country(spark: SparkSession, folder: str) -> DataFrame:
    """The overall winner as clients read it from the stored row id 1."""
    stored = new_run_dir(spark, "leaderboards") + "/top_salesman_country"
    board = save_and_reload(spark, top_salesman_country(spark, folder), stored)
    return rankings.serve_top_salesman_country(spark, board)


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded sale with its keys' running totals, in log order."""
    sales = decoded(spark, folder)
    order = ["log_time", "log_partition", "log_offset"]
    bucket = minute_bucket(F.col("log_time"))
    with_city = running_sum(sales, CITY_KEYS, order, F.col("amount"), "_city", bucket)
    both = running_sum(with_city, SALESMAN_KEYS, order, F.col("amount"), "_salesman", bucket)
    return both.select("log_partition", "log_offset", "city", "salesman", "source", "amount",
                       round_cents(F.col("_city")).alias("city_total"),
                       round_cents(F.col("_salesman")).alias("salesman_total"))


def leader_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a city's leader as the log is applied in order."""
    found = leaders.leader_changes(decoded(spark, folder), new_run_dir(spark, "leader_changes"))
    return found.drop("log_time")


def store_rankings(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    """Write the four ranking tables for ``sales`` under ``out``; return the
    city winners as stored. The sales are read once: both totals come from the
    exact sums per city."""
    exact = save_and_reload(spark, totals.exact_totals(sales, CITY_KEYS), f"{out}/exact_city_totals")
    city = save_and_reload(spark, totals.rounded(exact, CITY_KEYS), f"{out}/city_sales_totals")
    salesman = save_and_reload(spark, totals.rounded(totals.roll_up(exact), SALESMAN_KEYS), f"{out}/salesman_totals")
    save(rankings.top_salesman_country(salesman), f"{out}/top_salesman_country")
    return save_and_reload(spark, rankings.top_sales_per_city(city), f"{out}/top_sales_per_city")


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables (used by the
# tests as an independent statement of each job).

ISO_TIMESTAMP_SQL_RE = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?"


def iso_timestamp_sql(text: str) -> str:
    """DuckDB expression: ISO-8601 text to a UTC timestamp, else null."""
    return (f"CASE WHEN regexp_full_match({text}, '{ISO_TIMESTAMP_SQL_RE}') "
            f"THEN TRY_CAST(TRY_CAST({text} AS TIMESTAMPTZ) AS TIMESTAMP) END")


# Strictly decoded sales of the event log (a CTE named ``decoded``).
DECODED_SALES_SQL = f"""
recs AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM sales_log),
classified AS (
  SELECT *, CASE
      WHEN value IS NULL OR trim(value) = 'null' THEN 'null_value'
      WHEN NOT json_valid(value) THEN 'not_json'
      WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
      WHEN len(list_filter(json_keys(value), lambda k: k NOT IN
           ('saleId', 'city', 'salesman', 'amount', 'eventTime', 'source'))) > 0 THEN 'unknown_field'
    END AS reason
  FROM recs),
decoded AS (
  SELECT coalesce(value->>'saleId', '') AS sale_id,
         coalesce(value->>'city', '') AS city,
         coalesce(value->>'salesman', '') AS salesman,
         coalesce(TRY_CAST(value->>'amount' AS DECIMAL(18,6)), 0)::DECIMAL(18,6) AS amount,
         {iso_timestamp_sql("(value->>'eventTime')")} AS event_time,
         coalesce(value->>'source', '') AS source,
         log_partition, log_offset, log_time
  FROM classified WHERE reason IS NULL)
"""

DECODE_EVENTS_SQL = f"""
WITH {DECODED_SALES_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, log_partition, log_offset FROM decoded
"""

DECODE_REJECTS_SQL = f"""
WITH {DECODED_SALES_SQL}
SELECT log_partition, log_offset, key, value, reason FROM classified WHERE reason IS NOT NULL
"""

CITY_TOTALS_CTE_SQL = """
city_totals AS (
  SELECT city, salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS total_amount
  FROM decoded GROUP BY city, salesman, source)
"""

SALESMAN_TOTALS_CTE_SQL = """
salesman_totals AS (
  SELECT salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS total_amount
  FROM decoded GROUP BY salesman, source)
"""

CITY_SALES_TOTALS_SQL = f"""
WITH {DECODED_SALES_SQL}, {CITY_TOTALS_CTE_SQL}
SELECT * FROM city_totals
"""

SALESMAN_TOTALS_SQL = f"""
WITH {DECODED_SALES_SQL}, {SALESMAN_TOTALS_CTE_SQL}
SELECT * FROM salesman_totals
"""

TOP_PER_CITY_CTE_SQL = """
top_city AS (
  SELECT city, salesman, source, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_amount DESC, salesman, source) AS rn
    FROM city_totals) WHERE rn = 1)
"""

TOP_COUNTRY_CTE_SQL = """
top_country AS (
  SELECT 1 AS id, salesman, source, total_amount FROM salesman_totals
  ORDER BY total_amount DESC, salesman, source LIMIT 1)
"""

TOP_SALES_PER_CITY_SQL = f"""
WITH {DECODED_SALES_SQL}, {CITY_TOTALS_CTE_SQL}, {TOP_PER_CITY_CTE_SQL}
SELECT * FROM top_city
"""

TOP_SALESMAN_COUNTRY_SQL = f"""
WITH {DECODED_SALES_SQL}, {SALESMAN_TOTALS_CTE_SQL}, {TOP_COUNTRY_CTE_SQL}
SELECT * FROM top_country
"""

SERVE_TOP_SALES_PER_CITY_SQL = f"""
WITH {DECODED_SALES_SQL}, {CITY_TOTALS_CTE_SQL}, {TOP_PER_CITY_CTE_SQL}
SELECT city, salesman, source, total_amount::DOUBLE AS totalAmount FROM top_city ORDER BY city
"""

SERVE_TOP_SALESMAN_COUNTRY_SQL = f"""
WITH {DECODED_SALES_SQL}, {SALESMAN_TOTALS_CTE_SQL}, {TOP_COUNTRY_CTE_SQL}
SELECT coalesce(t.salesman, '') AS salesman, coalesce(t.source, '') AS source,
       coalesce(t.total_amount::DOUBLE, 0.0) AS totalAmount
FROM (SELECT 1 AS id) a LEFT JOIN top_country t ON t.id = a.id
"""

RUNNING_TOTALS_SQL = f"""
WITH {DECODED_SALES_SQL}
SELECT log_partition, log_offset, city, salesman, source, amount,
       round(sum(amount) OVER (PARTITION BY city, salesman, source
             ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING), 2)::DECIMAL(14,2) AS city_total,
       round(sum(amount) OVER (PARTITION BY salesman, source
             ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING), 2)::DECIMAL(14,2) AS salesman_total
FROM decoded
"""

LEADER_CHANGES_SQL = f"""
WITH {DECODED_SALES_SQL},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY log_time, log_partition, log_offset) AS pos,
         round(sum(amount) OVER (PARTITION BY city, salesman, source
               ORDER BY log_time, log_partition, log_offset ROWS UNBOUNDED PRECEDING), 2) AS tot
  FROM decoded),
as_of AS (
  SELECT q.city, q.pos, k.salesman, k.source, arg_max(k.tot, k.pos) AS tot
  FROM ordered q JOIN ordered k ON k.city = q.city AND k.pos <= q.pos
  GROUP BY q.city, q.pos, k.salesman, k.source),
leader AS (
  SELECT city, pos, salesman, source, tot FROM (
    SELECT *, row_number() OVER (PARTITION BY city, pos ORDER BY tot DESC, salesman, source) AS rn
    FROM as_of) WHERE rn = 1),
changes AS (
  SELECT l.*, lag(salesman) OVER w AS prev_salesman, lag(source) OVER w AS prev_source
  FROM leader l WINDOW w AS (PARTITION BY city ORDER BY pos))
SELECT o.log_partition, o.log_offset, c.city, c.salesman, c.source, c.tot::DECIMAL(14,2) AS total_amount
FROM changes c JOIN ordered o ON o.city = c.city AND o.pos = c.pos
WHERE c.prev_salesman IS NULL OR c.prev_salesman <> c.salesman OR c.prev_source <> c.source
"""
