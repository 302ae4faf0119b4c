"""Delivery jobs over the order, payment and tracking events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesboard.operators import delivery
from salesboard.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_events")


def latest_courier_position(spark: SparkSession, folder: str) -> DataFrame:
    """The newest unexpired position of each courier."""
    return delivery.latest_courier_position(_events(spark, folder))


def couriers_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers within 5 km of each new order, nearest first."""
    return delivery.couriers_within_radius(_events(spark, folder))


def dispatch_nearest_courier(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest available courier for each new order."""
    return delivery.dispatch_nearest_courier(delivery.couriers_within_radius(_events(spark, folder)))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current stage."""
    return delivery.order_lifecycle(_events(spark, folder))


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that are unpaid, paid twice, or paid wrongly."""
    return delivery.reconcile_payments(_events(spark, folder))


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables (a direct
# search over every order and ping, for checking the grid join).

_VALID = "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"

_PINGS_CTE_SQL = f"""
pings AS (SELECT event_id, courier_id, ts, lat, lon FROM delivery_events
          WHERE event_type = 'courier_location' AND courier_id IS NOT NULL AND {_VALID})
"""

LATEST_COURIER_POSITION_SQL = f"""
WITH {_PINGS_CTE_SQL},
latest AS (SELECT courier_id, arg_max({{'ts': ts, 'lat': lat, 'lon': lon}}, (ts, event_id)) AS p
           FROM pings GROUP BY courier_id)
SELECT courier_id, p.ts AS ts, p.lat AS lat, p.lon AS lon FROM latest
WHERE p.ts > (SELECT max(ts) FROM delivery_events) - INTERVAL 15 MINUTE
"""

COURIER_POSITIONS_SQL = f"""
WITH {_PINGS_CTE_SQL}
SELECT courier_id, p.ts AS ts, p.lat AS lat, p.lon AS lon FROM (
  SELECT courier_id, arg_max({{'ts': ts, 'lat': lat, 'lon': lon}}, (ts, event_id)) AS p FROM pings GROUP BY courier_id)
"""

_WITHIN_CTE_SQL = f"""
{_PINGS_CTE_SQL},
orders AS (
  SELECT order_id, arg_min({{'ts': ts, 'lat': lat, 'lon': lon}}, (ts, event_id)) AS o FROM delivery_events
  WHERE event_type = 'order_created' AND order_id IS NOT NULL AND {_VALID} GROUP BY order_id),
pos AS (
  SELECT o.order_id, p.courier_id, o.o.lat AS olat, o.o.lon AS olon,
         arg_max({{'lat': p.lat, 'lon': p.lon}}, (p.ts, p.event_id)) AS p
  FROM orders o JOIN pings p ON p.ts <= o.o.ts AND p.ts >= o.o.ts - INTERVAL 15 MINUTE
  GROUP BY ALL),
dist AS (
  SELECT order_id, courier_id,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - olat) / 2), 2)
             + cos(radians(olat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - olon) / 2), 2)))) AS distance_km
  FROM pos),
within AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY distance_km, courier_id) AS INTEGER) AS rank
  FROM dist WHERE distance_km <= 5.0)
"""

COURIERS_WITHIN_RADIUS_SQL = f"""
WITH {_WITHIN_CTE_SQL}
SELECT order_id, courier_id, distance_km, rank FROM within
"""

DISPATCH_NEAREST_COURIER_SQL = f"""
WITH {_WITHIN_CTE_SQL}
SELECT order_id, courier_id, distance_km FROM within WHERE rank = 1
"""

ORDER_LIFECYCLE_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) *, CASE event_type WHEN 'order_created' THEN 'created'
      WHEN 'payment_completed' THEN 'paid' WHEN 'payment_failed' THEN 'payment_failed'
      WHEN 'order_confirmed' THEN 'confirmed' WHEN 'courier_assigned' THEN 'courier_assigned' END AS stage
  FROM delivery_events WHERE topic IN ('orders', 'payments') AND order_id IS NOT NULL)
SELECT order_id, arg_max(stage, (ts, event_id)) AS stage,
       min(ts) FILTER (WHERE event_type = 'order_created') AS created_at,
       max(ts) AS updated_at,
       arg_max(courier_id, (ts, event_id)) FILTER (WHERE event_type = 'courier_assigned') AS courier_id
FROM ev GROUP BY order_id
"""

RECONCILE_PAYMENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) *, CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS v
            FROM delivery_events WHERE order_id IS NOT NULL),
orders AS (
  SELECT order_id, arg_min(v, (ts, event_id)) FILTER (event_type = 'order_created') AS ordered,
         coalesce(sum(v) FILTER (event_type = 'payment_completed'), 0)::DOUBLE AS paid,
         count(*) FILTER (event_type = 'payment_completed') AS payments,
         bool_or(event_type = 'order_confirmed') AS confirmed
  FROM ev GROUP BY order_id),
judged AS (
  SELECT order_id, CASE
      WHEN payments = 0 AND confirmed THEN 'confirmed_unpaid' WHEN payments = 0 AND ordered IS NOT NULL THEN 'unpaid'
      WHEN payments > 0 AND ordered IS NULL THEN 'no_order' WHEN payments > 1 THEN 'paid_twice'
      WHEN abs(ordered - paid) >= 0.005 THEN 'amount_differs' END AS status, ordered, paid, payments
  FROM orders)
SELECT * FROM judged WHERE status IS NOT NULL
"""
