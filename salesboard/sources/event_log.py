"""The sales event log: records keyed by sale id with a JSON value.

A record is identified by ``(log_partition, log_offset)``; rows repeating a
record (an at-least-once capture) are one record, while the same key and
value at another offset (a producer retry) is a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.json import AMOUNT_DDL, exact_number, is_json, is_json_null
from salesboard.functions.text import parse_iso_timestamp
from salesboard.schema import WIRE_FIELDS, WIRE_TEXT_DDL

RECORD_KEYS = ["log_partition", "log_offset"]
LOG_ORDER = ["log_time", "log_partition", "log_offset"]
# The most repeated positions that are sent to all tasks (12 bytes each).
SENT_POSITIONS = 1 << 20

# Reasons a record does not decode, in the order they are tested.
NULL_VALUE, NOT_JSON, NOT_OBJECT, UNKNOWN_FIELD = (
    "null_value", "not_json", "not_object", "unknown_field")


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(log_partition, log_offset)``.

    Copies of a record are identical, so any one of them stays. Repeated positions
    are found from the two numbers alone, in a job of its own. As long as they are
    few, they go to all tasks: only their records are shuffled, to keep one of
    each, and all others pass straight through.
    """
    repeated = log.groupBy(*RECORD_KEYS).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*RECORD_KEYS)
    found = repeated.limit(SENT_POSITIONS + 1).toArrow()
    if found.num_rows > SENT_POSITIONS:
        return log.dropDuplicates(RECORD_KEYS)
    if not found.num_rows:
        return log
    sent = F.broadcast(log.sparkSession.createDataFrame(found))
    copies = log.join(sent, RECORD_KEYS, "left_semi").dropDuplicates(RECORD_KEYS)
    return log.join(sent, RECORD_KEYS, "left_anti").unionByName(copies)


def reject_reason(value: Column) -> Column:
    """Why a value does not decode strictly, or null when it decodes."""
    keys = F.json_object_keys(value)
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(f) for f in WIRE_FIELDS])))
    return (F.when(value.isNull() | is_json_null(value), F.lit(NULL_VALUE))
            .when(~is_json(value), F.lit(NOT_JSON))
            .when(keys.isNull(), F.lit(NOT_OBJECT))
            .when(unknown > 0, F.lit(UNKNOWN_FIELD)))


def _classified(log: DataFrame) -> DataFrame:
    return distinct_records(log).withColumn("_reason", reject_reason(F.col("value")))


def decode_events(log: DataFrame) -> DataFrame:
    """Records decoded strictly into sales, with their log position.

    A missing or null amount is 0 and a missing key field is ``""``; an
    unparseable time is null and the row is kept; text is not trimmed.
    Returns the canonical sale columns plus ``log_partition, log_offset,
    log_time``.
    """
    ok = _classified(log).where(F.col("_reason").isNull())
    return decode_values(ok, "log_partition", "log_offset", "log_time")


def decode_values(df: DataFrame, *extra: str) -> DataFrame:
    """Decode a ``value`` column already known to be a strict sale object."""
    rec = df.select(*extra, F.from_json(F.col("value"), WIRE_TEXT_DDL).alias("r"),
                    F.from_json(F.col("value"), AMOUNT_DDL)["amount"].alias("_amount"))
    return rec.select(
        F.coalesce(F.col("r.saleId"), F.lit("")).alias("sale_id"),
        F.coalesce(F.col("r.city"), F.lit("")).alias("city"),
        F.coalesce(F.col("r.salesman"), F.lit("")).alias("salesman"),
        F.coalesce(exact_number(F.col("r.amount"), F.col("_amount")),
                   F.lit(0).cast("decimal(18,6)")).alias("amount"),
        parse_iso_timestamp(F.col("r.eventTime")).alias("event_time"),
        F.coalesce(F.col("r.source"), F.lit("")).alias("source"),
        *extra,
    )


def decode_rejects(log: DataFrame) -> DataFrame:
    """Records that ``decode_events`` drops, with the raw key, value and reason."""
    bad = _classified(log).where(F.col("_reason").isNotNull())
    return bad.select("log_partition", "log_offset", "key", "value",
                      F.col("_reason").alias("reason"))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text ending in ``Z``.

    Whole seconds print no fraction; otherwise milliseconds or microseconds,
    whichever is exact.
    """
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return (F.when(ts.isNull(), None)
            .when(micros == 0, F.concat(base, F.lit("Z")))
            .when(micros % 1000 == 0, F.concat(base, F.date_format(ts, ".SSS"), F.lit("Z")))
            .otherwise(F.concat(base, F.date_format(ts, ".SSSSSS"), F.lit("Z"))))


def encode_events(sales: DataFrame, amount_type: str = "decimal(18,6)") -> DataFrame:
    """Canonical sales as log records: ``key`` = sale id, ``value`` = JSON.

    The value holds exactly ``saleId, city, salesman, amount, eventTime,
    source`` in that order, the amount as a JSON number and non-ASCII text
    unescaped. Any other columns of ``sales`` are carried along.
    """
    value = F.to_json(F.struct(
        F.col("sale_id").alias("saleId"), F.col("city"), F.col("salesman"),
        F.col("amount").cast(amount_type).alias("amount"),
        iso_utc_text(F.col("event_time")).alias("eventTime"), F.col("source"),
    ), {"ignoreNullFields": "false"})
    # Print the amount without trailing fractional zeros ("221.51", "100").
    value = F.regexp_replace(value, r'("amount":-?\d+(?:\.\d*[1-9])?)\.?0*(?=[,}])', "$1")
    extra = [c for c in sales.columns if c not in ("sale_id", "city", "salesman", "amount",
                                                   "event_time", "source")]
    return sales.select(F.col("sale_id").alias("key"), value.alias("value"), *extra)


def scan_event_log(spark, folder: str, stream: bool = False, schema=None):
    """The stored event log (``key``, ``value`` plus position columns), as a
    batch table or, with ``stream=True``, as a stream of newly landed files.

    A stream needs the log's ``schema`` (take it from a batch read).
    """
    if stream:
        if schema is None:
            schema = spark.read.parquet(folder).schema
        return spark.readStream.schema(schema).parquet(folder)
    return spark.read.parquet(folder)
