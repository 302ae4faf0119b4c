"""Jobs that check the rankings and follow them over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import audits, rankings, totals
from salesboard.plans.ingestion import (
    CSV_LINES_CTE_SQL, FEED_SALES_CTE_SQL, JSON_SALES_CTE_SQL, REPROCESS_ALL_SQL,
)
from salesboard.plans.sales import DECODED_SALES_SQL, decoded
from salesboard.plans.storage import save, save_and_reload
from salesboard.schema import CITY_KEYS, SALESMAN_KEYS
from salesboard.session import new_run_dir
from salesboard.sources import feeds, inbox, outbox
from salesboard.sources.tables import read_table


def missed_feed_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Feed sales that a partner changed after they were counted."""
    return audits.missed_edits(feeds.scan_api_sales(read_table(spark, folder, "api_polls")))


def overcounted_totals(spark: SparkSession, folder: str) -> DataFrame:
    """City totals inflated by sales that reached the log more than once."""
    return audits.overcounted_totals(decoded(spark, folder))


def monthly_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Salesmen ranked month by month, with their rank of the month before."""
    return rankings.monthly_ranks(decoded(spark, folder))


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """How late sales changed the salesman ranking of months already closed."""
    months = save_and_reload(spark, audits.months_at_close(decoded(spark, folder)), new_run_dir(spark, "restated_months"))
    return audits.restated_months(months)


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed was polled often enough to see every sale."""
    return audits.feed_coverage(read_table(spark, folder, "api_polls"))


def corrected_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The best seller of each city if every correction had counted.

    Ingestion keeps the first version of files and feed sales, and stops a file
    at a bad amount. Here the last version of each counts, a bad amount drops its
    line only, and a sale id counts once for each origin. ``changed`` says
    whether the city's winner differs from the one that ingestion finds.
    """
    files, polls = read_table(spark, folder, "inbox_files"), read_table(spark, folder, "api_polls")
    own = outbox.scan_source_sales(read_table(spark, folder, "sales_source")).withColumn("source", F.lit("DB"))
    feed_sales = feeds.scan_api_sales(polls)

    def winners(*origins: DataFrame) -> DataFrame:
        exact = [totals.exact_totals(sales, CITY_KEYS) for sales in (own, *origins)]
        summed = reduce(DataFrame.unionByName, exact).groupBy(*CITY_KEYS).agg(F.sum("total").alias("total"))
        return rankings.top_sales_per_city(totals.rounded(summed, CITY_KEYS))

    corrected = winners(
        audits.latest_records(inbox.scan_inbox(inbox.latest_landing(files), "skip"), ["modified_at", "file_name", "pos"]),
        audits.latest_records(feed_sales, ["polled_at", "poll_id", "elem_no"]))
    counted = winners(inbox.scan_inbox_once(files), feeds.dedup_api_sales(feed_sales)).select(
        *CITY_KEYS, F.lit(False).alias("differs"))
    return corrected.join(counted, CITY_KEYS, "left").select(
        *CITY_KEYS, "total_amount", F.coalesce("differs", F.lit(True)).alias("changed"))


def unify_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of each city and salesman, with the usual one.

    Both leaderboards are recomputed under the usual spellings and written to
    tables of their own, ``top_sales_per_city`` and ``top_salesman_country``.
    """
    run = new_run_dir(spark, "unify_names")
    found = decoded(spark, folder).groupBy(*CITY_KEYS).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("records"))
    found = save_and_reload(spark, found, f"{run}/city_totals")
    names = save_and_reload(spark, audits.spellings(found), f"{run}/names")
    exact = save_and_reload(spark, audits.respelled(found, names), f"{run}/unified_totals")
    save(rankings.top_sales_per_city(totals.rounded(exact, CITY_KEYS)), f"{run}/top_sales_per_city")
    save(rankings.top_salesman_country(totals.rounded(totals.roll_up(exact), SALESMAN_KEYS)), f"{run}/top_salesman_country")
    return names


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

MISSED_FEED_EDITS_SQL = f"""
WITH {FEED_SALES_CTE_SQL},
ends AS (
  SELECT sale_id, arg_min({{'city': city, 'salesman': salesman, 'amount': amount, 'source': source}},
                          (polled_at, poll_id, elem_no)) AS a,
         arg_max({{'city': city, 'salesman': salesman, 'amount': amount, 'source': source}},
                 (polled_at, poll_id, elem_no)) AS b
  FROM feed_sales GROUP BY sale_id),
compared AS (
  SELECT sale_id, a.amount AS counted_amount, b.amount AS latest_amount,
         list_filter([CASE WHEN a.city <> b.city THEN 'city' END, CASE WHEN a.salesman <> b.salesman THEN 'salesman' END,
                      CASE WHEN a.amount <> b.amount THEN 'amount' END, CASE WHEN a.source <> b.source THEN 'source' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM ends)
SELECT * FROM compared WHERE len(changed) > 0
"""

OVERCOUNTED_TOTALS_SQL = f"""
WITH {DECODED_SALES_SQL},
marked AS (
  SELECT *, NOT regexp_full_match(sale_id, '\\s*') AND row_number() OVER (
           PARTITION BY sale_id ORDER BY log_time, log_partition, log_offset) > 1 AS again
  FROM decoded)
SELECT city, salesman, source, count(*) FILTER (again) AS repeats,
       round(sum(amount), 2)::DECIMAL(14,2) AS total_amount,
       round(coalesce(sum(amount) FILTER (NOT again), 0), 2)::DECIMAL(14,2) AS true_total
FROM marked GROUP BY city, salesman, source HAVING count(*) FILTER (again) > 0
"""

MONTHLY_RANK_MOVES_SQL = f"""
WITH {DECODED_SALES_SQL},
months AS (
  SELECT date_trunc('month', event_time)::DATE AS month, salesman, source,
         round(sum(amount), 2)::DECIMAL(14,2) AS total_amount
  FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_amount DESC) AS INTEGER) AS rank FROM months)
SELECT r.*, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p
  ON p.salesman = r.salesman AND p.source = r.source AND p.month = (r.month - INTERVAL 1 MONTH)::DATE
"""

RESTATED_MONTHS_SQL = f"""
WITH {DECODED_SALES_SQL},
months AS (SELECT *, date_trunc('month', event_time)::DATE AS month FROM decoded WHERE event_time IS NOT NULL),
final AS (
  SELECT month, salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS final_total,
         CAST(rank() OVER (PARTITION BY month ORDER BY round(sum(amount), 2) DESC) AS INTEGER) AS final_rank
  FROM months GROUP BY month, salesman, source),
closed AS (
  SELECT month, salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS closed_total,
         CAST(rank() OVER (PARTITION BY month ORDER BY round(sum(amount), 2) DESC) AS INTEGER) AS closed_rank
  FROM months WHERE log_time < month + INTERVAL 1 MONTH GROUP BY month, salesman, source)
SELECT month, salesman, source, closed_total, closed_rank, final_total, final_rank
FROM final LEFT JOIN closed USING (month, salesman, source)
WHERE closed_total IS DISTINCT FROM final_total OR closed_rank IS DISTINCT FROM final_rank
"""

FEED_COVERAGE_SQL = f"""
WITH {FEED_SALES_CTE_SQL},
bodies AS (
  SELECT p.url, f.poll_id, f.polled_at, list(DISTINCT f.sale_id) AS ids
  FROM feed_sales f JOIN api_polls p USING (poll_id) GROUP BY ALL),
pairs AS (SELECT *, lag(ids) OVER (PARTITION BY url ORDER BY polled_at, poll_id) AS earlier FROM bodies)
SELECT url, poll_id, polled_at, len(ids)::BIGINT AS sales,
       (len(ids) - coalesce(len(list_intersect(ids, earlier)), 0))::BIGINT AS new_sales,
       earlier IS NOT NULL AND NOT list_has_any(ids, earlier) AS gap
FROM pairs
"""

CORRECTED_RANKINGS_SQL = f"""
WITH latest_files AS (
  SELECT * FROM inbox_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC) = 1),
csv_input AS (SELECT * FROM latest_files), json_input AS (SELECT * FROM latest_files),
{CSV_LINES_CTE_SQL}, {JSON_SALES_CTE_SQL}, {FEED_SALES_CTE_SQL},
file_sales AS (
  SELECT sale_id, city, salesman, source, amount, modified_at, file_name, line_no AS pos
  FROM csv_sales WHERE skip_status = 'kept'
  UNION ALL SELECT sale_id, city, salesman, source, amount, modified_at, file_name, elem_no FROM json_sales),
everything AS (
  SELECT city, salesman, 'DB' AS source, amount::DECIMAL(18,6) AS amount FROM sales_source
  UNION ALL (SELECT city, salesman, source, amount FROM file_sales
             QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY modified_at DESC, file_name DESC, pos DESC) = 1)
  UNION ALL (SELECT city, salesman, source, amount FROM feed_sales
             QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY polled_at DESC, poll_id DESC, elem_no DESC) = 1)),
totals AS (SELECT city, salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS total_amount
           FROM everything GROUP BY ALL),
best AS (SELECT * FROM totals
         QUALIFY row_number() OVER (PARTITION BY city ORDER BY total_amount DESC, salesman, source) = 1)
SELECT b.*, c.city IS NULL AS changed
FROM best b LEFT JOIN ({REPROCESS_ALL_SQL}) c
  ON c.city = b.city AND c.salesman = b.salesman AND c.source = b.source
"""
