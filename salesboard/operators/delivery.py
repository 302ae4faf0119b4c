"""Delivery tracking: courier positions, nearby couriers and order stages.

The radius search is an equi-join on a grid: latitude rows of the search
radius and, per row, longitude cells wide enough for that latitude band,
crossed with time buckets of the position lifetime. An order probes the
3 x 3 neighbouring cells of the two time buckets that can hold a fresh
ping, so no pair of far-apart or stale rows is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesboard.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_position
from salesboard.operators.scan import next_in_key

LOCATION = "courier_location"
ORDER_CREATED = "order_created"
HALF_A_CENT = 0.005
POSITION_TTL_S = 15 * 60
RADIUS_KM = 5.0

STAGES = {
    "order_created": "created",
    "payment_completed": "paid",
    "payment_failed": "payment_failed",
    "order_confirmed": "confirmed",
    "courier_assigned": "courier_assigned",
}


def pings(events: DataFrame) -> DataFrame:
    """Valid courier positions: ``event_id, courier_id, ts, lat, lon``."""
    return events.where((F.col("event_type") == LOCATION) & valid_position(F.col("lat"), F.col("lon"))
                        & F.col("courier_id").isNotNull()).select(
        "event_id", "courier_id", F.col("ts").cast("timestamp").alias("ts"), "lat", "lon")


def latest_positions(p: DataFrame) -> DataFrame:
    """Each courier's newest ping (greatest ts, then event id)."""
    best = p.groupBy("courier_id").agg(
        F.max_by(F.struct("ts", "lat", "lon", "event_id"), F.struct("ts", "event_id")).alias("p"))
    return best.select("courier_id", "p.ts", "p.lat", "p.lon", "p.event_id")


def latest_courier_position(events: DataFrame, ttl_s: int = POSITION_TTL_S) -> DataFrame:
    """The newest valid position of each courier, if newer than ``at - ttl``.

    ``at`` is the latest time among all events.
    """
    at = events.select(F.max(F.col("ts").cast("timestamp"))).scalar()
    latest = latest_positions(pings(events))
    return latest.where(F.col("ts") > at - F.expr(f"INTERVAL {ttl_s} SECONDS")).select(
        "courier_id", "ts", "lat", "lon")


def new_orders(events: DataFrame) -> DataFrame:
    """One row per created order with a valid pickup point (earliest creation)."""
    created = events.where((F.col("event_type") == ORDER_CREATED) & F.col("order_id").isNotNull()
                           & valid_position(F.col("lat"), F.col("lon")))
    first = created.groupBy("order_id").agg(
        F.min_by(F.struct(F.col("ts").cast("timestamp").alias("ts"), "lat", "lon"),
                 F.struct("ts", "event_id")).alias("o"))
    return first.select("order_id", "o.ts", "o.lat", "o.lon")


def _lat_step(radius_km: float) -> float:
    return math.degrees(radius_km / EARTH_RADIUS_KM)


def _lat_row(lat: Column, step: float) -> Column:
    return F.floor((lat + 90.0) / step).cast("int")


def _lon_cells(row: Column, step: float) -> Column:
    """How many equal longitude cells a latitude row has: each is wide enough
    for the radius anywhere in that row and its neighbours (one near the poles)."""
    edge = F.greatest(F.abs(row * step - 90.0), F.abs((row + 2) * step - 90.0)) + step
    cos_edge = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.when(cos_edge < 0.02, F.lit(1)).otherwise(F.floor(360.0 * cos_edge / step).cast("int"))


def _lon_cell(lon: Column, cells: Column) -> Column:
    """The cell of a longitude; 180 degrees lies in the cell of -180."""
    return F.pmod(F.floor((lon + 180.0) / 360.0 * cells).cast("int"), cells)


def couriers_within_radius(events: DataFrame, radius_km: float = RADIUS_KM,
                           ttl_s: int = POSITION_TTL_S) -> DataFrame:
    """For each new order, couriers within ``radius_km`` of its pickup point,
    by each courier's latest ping in ``[order ts - ttl, order ts]``; ranked by
    distance, ties by courier id."""
    step = _lat_step(radius_km)
    bucket = F.floor(F.unix_seconds("ts") / ttl_s).cast("bigint")
    # A ping is its courier's position until the next one, so each order meets
    # at most one ping of a courier, and those too far away are dropped in the join.
    p = next_in_key(pings(events), ["courier_id"], ["ts", "event_id"], "ts", "until", bucket)
    p = p.withColumn("row", _lat_row(F.col("lat"), step)).select(
        "courier_id", "row", _lon_cell(F.col("lon"), _lon_cells(F.col("row"), step)).alias("cell"), bucket.alias("tb"),
        F.col("ts").alias("p_ts"), "until", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))

    o = new_orders(events)
    o = o.withColumn("orow", _lat_row(F.col("lat"), step))
    probes = (o.withColumn("row", F.explode(F.array(F.col("orow") - 1, F.col("orow"), F.col("orow") + 1)))
              .withColumn("_n", _lon_cells(F.col("row"), step))
              .withColumn("_c", _lon_cell(F.col("lon"), F.col("_n")))
              .withColumn("cell", F.explode(F.array_distinct(F.array(*[
                  F.pmod(F.col("_c") + beside, F.col("_n")) for beside in (-1, 0, 1)]))))
              .withColumn("_tb0", F.floor(F.unix_seconds("ts") / ttl_s).cast("bigint"))
              .withColumn("tb", F.explode(F.array(F.col("_tb0") - 1, F.col("_tb0"))))
              .select("order_id", F.col("ts").alias("o_ts"), F.col("lat").alias("o_lat"),
                      F.col("lon").alias("o_lon"), "row", "cell", "tb"))

    near = probes.join(p, ["row", "cell", "tb"]).where(
        (F.col("p_ts") <= F.col("o_ts")) & (F.col("p_ts") >= F.col("o_ts") - F.expr(f"INTERVAL {ttl_s} SECONDS"))
        & (F.col("until").isNull() | (F.col("until") > F.col("o_ts"))))
    dist = near.select("order_id", "courier_id",
                       haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("p_lat"), F.col("p_lon")).alias("distance_km"))
    within = dist.where(F.col("distance_km") <= radius_km)
    w = Window.partitionBy("order_id").orderBy("distance_km", "courier_id")
    return within.withColumn("rank", F.row_number().over(w).cast("int"))


def dispatch_nearest_courier(within: DataFrame) -> DataFrame:
    """The nearest courier per order (rank 1 of ``couriers_within_radius``)."""
    best = within.groupBy("order_id").agg(F.min(F.struct("distance_km", "courier_id")).alias("b"))
    return best.select("order_id", "b.courier_id", "b.distance_km")


def order_events(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Order and payment events with an order id, each event id once.

    The order aggregates are idempotent, so a stream may skip the
    de-duplication (``deduplicate=False``) and still count a repeat once.
    """
    stage = F.lit(None).cast("string")
    for event_type, name in STAGES.items():
        stage = F.when(F.col("event_type") == event_type, F.lit(name)).otherwise(stage)
    rows = events.where(F.col("topic").isin("orders", "payments") & F.col("order_id").isNotNull())
    if deduplicate:
        rows = rows.dropDuplicates(["event_id"])
    return (rows
            .select("event_id", "order_id", F.col("ts").cast("timestamp").alias("ts"),
                    "event_type", "courier_id", stage.alias("stage")))


def summarize_orders(ev: DataFrame) -> DataFrame:
    """Partial aggregates of an order: latest event, first creation, last
    assignment. They merge associatively, for batch and streaming alike."""
    assigned = F.col("event_type") == "courier_assigned"
    return ev.groupBy("order_id").agg(
        F.max(F.struct("ts", "event_id", "stage")).alias("last"),
        F.min(F.when(F.col("event_type") == ORDER_CREATED, F.col("ts"))).alias("created_at"),
        F.max(F.when(assigned, F.struct("ts", "event_id", "courier_id"))).alias("assign"))


def finish_orders(summary: DataFrame) -> DataFrame:
    return summary.select("order_id", F.col("last.stage").alias("stage"), "created_at",
                          F.col("last.ts").alias("updated_at"),
                          F.col("assign.courier_id").alias("courier_id"))


def order_lifecycle(events: DataFrame) -> DataFrame:
    """Each order's current stage from the order and payment topics."""
    return finish_orders(summarize_orders(order_events(events)))


def reconcile_payments(events: DataFrame) -> DataFrame:
    """Orders that are unpaid, paid without an order, twice or wrongly.

    Returns ``order_id, status, ordered, paid, payments``; orders that are
    paid once and rightly give no row. Missing amounts count as 0.
    """
    def of(event_type: str) -> Column:
        return F.col("event_type") == event_type

    once = events.where(F.col("order_id").isNotNull()).dropDuplicates(["event_id"]).withColumn(
        "value", F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)))
    orders = once.groupBy("order_id").agg(
        F.min(F.when(of(ORDER_CREATED), F.struct("ts", "event_id", "value")))["value"].alias("ordered"),
        F.coalesce(F.sum(F.when(of("payment_completed"), F.col("value"))), F.lit(0.0)).alias("paid"),
        F.count_if(of("payment_completed")).alias("payments"), F.bool_or(of("order_confirmed")).alias("confirmed"))
    created, unpaid = F.col("ordered").isNotNull(), F.col("payments") == 0
    status = (F.when(unpaid & F.col("confirmed"), "confirmed_unpaid").when(unpaid & created, "unpaid")
              .when(~unpaid & ~created, "no_order").when(F.col("payments") > 1, "paid_twice")
              .when(F.abs(F.col("ordered") - F.col("paid")) >= HALF_A_CENT, "amount_differs"))
    return orders.select("order_id", status.alias("status"), "ordered", "paid", "payments").where("status is not null")
