"""Partner HTTP feeds: fetched pages of JSON sales.

A poll is ``(poll_id, url, polled_at, status, body)``. Fetching runs on the
executors (``fetch_polls``); everything after it is plain column work on the
stored responses, so a retried task never polls a partner twice for the
same stored page.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.functions.text import is_blank, parse_iso_timestamp
from salesboard.functions.json import is_json_array
from salesboard.sources.inbox import json_amount, json_array_elements, parse_wire_sale, wire_amount

# Python functions of this module run on the executors; ship them by value
# so the workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_DEFAULT_SOURCE = "WS"
POLL_DDL = "poll_id bigint, url string, polled_at timestamp, status int, body string"


def ok_polls(polls: DataFrame) -> DataFrame:
    """Polls with a 2xx status."""
    return polls.where(F.col("status").between(200, 299))


def feed_elements(polls: DataFrame) -> DataFrame:
    """Array elements of successful polls whose body is a JSON array."""
    return ok_polls(polls).select(
        "poll_id", "url", "polled_at",
        F.posexplode(json_array_elements(F.col("body"))).alias("elem_no", "element"),
    ).select("poll_id", "url", "polled_at", F.col("elem_no").cast("int").alias("elem_no"),
             parse_wire_sale(F.col("element.0")).alias("r"), wire_amount(F.col("element")).alias("exact"))


def scan_api_sales(polls: DataFrame) -> DataFrame:
    """Every sale record of every successful poll, repeats included.

    Elements without a non-blank ``saleId`` are skipped. Missing or null
    city and salesman become ``""``; a junk amount is 0; a missing time is
    the poll time; a missing source is ``WS`` (a blank one is kept).
    """
    rec = feed_elements(polls).where(~is_blank(F.col("r.saleId")))
    return rec.select(
        F.col("r.saleId").alias("sale_id"),
        F.coalesce(F.col("r.city"), F.lit("")).alias("city"),
        F.coalesce(F.col("r.salesman"), F.lit("")).alias("salesman"),
        json_amount(F.col("r.amount"), F.col("exact")).alias("amount"),
        F.when(F.col("r.eventTime").isNull(), F.col("polled_at").cast("timestamp"))
         .otherwise(parse_iso_timestamp(F.col("r.eventTime"))).alias("event_time"),
        F.coalesce(F.col("r.source"), F.lit(FEED_DEFAULT_SOURCE)).alias("source"),
        "poll_id", "elem_no", F.col("polled_at").cast("timestamp").alias("polled_at"),
    )


def dedup_api_sales(records: DataFrame, seen_ids: DataFrame | None = None) -> DataFrame:
    """The first record of each feed sale id, by poll time, poll id, position.

    Later copies, even with edited values, are ignored. ``seen_ids`` (a
    ``sale_id`` column) is the ledger of ids taken by earlier runs; they are
    skipped. Planned as a partial aggregation per id, so a sale id repeated
    in many polls is reduced before the shuffle.
    """
    order = F.struct("polled_at", "poll_id", "elem_no")
    first = records.groupBy("sale_id").agg(
        F.min_by(F.struct("city", "salesman", "amount", "event_time", "source",
                          "polled_at", "poll_id", "elem_no"), order).alias("f"))
    out = first.select("sale_id", "f.city", "f.salesman", "f.amount", "f.event_time",
                       "f.source", "f.polled_at", "f.poll_id", "f.elem_no")
    if seen_ids is not None:
        out = out.join(seen_ids.select("sale_id").distinct(), "sale_id", "left_anti")
    return out


def feed_rejects(polls: DataFrame) -> DataFrame:
    """Counts of rejected feed input: bad status, non-array body, blank id.

    Returns ``reason, n``.
    """
    status = polls.where(~F.col("status").between(200, 299)).select(F.lit("status").alias("reason"))
    body = ok_polls(polls).where(~is_json_array(F.col("body"))).select(
        F.lit("body").alias("reason"))
    blank = feed_elements(polls).where(is_blank(F.col("r.saleId"))).select(
        F.lit("blank_id").alias("reason"))
    return status.unionByName(body).unionByName(blank).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))


def fetch_polls(requests: DataFrame, fetch: Callable[[str], tuple[int, str]]) -> DataFrame:
    """Fetch each ``(poll_id, url, polled_at)`` request on the executors.

    ``fetch(url) -> (status, body)`` does the HTTP call; a raised error
    becomes status 0 with an empty body. Persist the result before parsing,
    so a later action reads the stored pages instead of polling again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            statuses, bodies = [], []
            for url in cols["url"]:
                try:
                    status, body = fetch(url)
                except Exception:  # a failed call is a failed poll, not a failed job
                    status, body = 0, ""
                statuses.append(status)
                bodies.append(body)
            yield pa.RecordBatch.from_pydict({
                "poll_id": cols["poll_id"], "url": cols["url"], "polled_at": cols["polled_at"],
                "status": pa.array(statuses, pa.int32()), "body": pa.array(bodies, pa.string()),
            })

    return requests.select("poll_id", "url", "polled_at").mapInArrow(run, POLL_DDL)
