"""What the rankings count wrongly: edited, repeated and misspelled sales."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesboard.functions.text import is_blank, round_cents
from salesboard.operators.rankings import ranked_months
from salesboard.operators.scan import next_in_key
from salesboard.schema import CITY_KEYS, SALESMAN_KEYS
from salesboard.sources.event_log import LOG_ORDER
from salesboard.sources.feeds import feed_elements

# The characters that Unicode calls white space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NAME_KINDS = ["city", "salesman"]
HOUR_MICROS = 3_600_000_000


def missed_edits(records: DataFrame) -> DataFrame:
    """Feed sales whose last record differs from the first, which was counted.

    ``records`` are those of ``feeds.scan_api_sales``. Returns ``sale_id``,
    ``counted_amount``, ``latest_amount`` and ``changed``, the names of the
    columns that differ. Both records come from one partial aggregation.
    """
    compared = ["city", "salesman", "amount", "source"]
    order, values = F.struct("polled_at", "poll_id", "elem_no"), F.struct(*compared)
    ends = records.groupBy("sale_id").agg(F.min_by(values, order).alias("first"), F.max_by(values, order).alias("last"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"first.{c}") != F.col(f"last.{c}"), F.lit(c)) for c in compared]))
    return ends.select("sale_id", F.col("first.amount").alias("counted_amount"),
                       F.col("last.amount").alias("latest_amount"), changed.alias("changed")).where(F.size("changed") > 0)


def overcounted_totals(sales: DataFrame) -> DataFrame:
    """Totals that hold a sale id more than once, and what they were without.

    A record repeats if an earlier one in the log has its sale id; blank ids
    never do. Records are first reduced to one row per id and key. Only these
    rows are compared within an id; those of blank ids are spread by key.
    """
    blank = is_blank(F.col("sale_id"))
    per_key = sales.groupBy("sale_id", *CITY_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), F.min(F.struct(*LOG_ORDER, "amount")).alias("first"))
    same_id = Window.partitionBy("sale_id", F.when(blank, F.xxhash64(*CITY_KEYS)))
    counted = per_key.withColumn("holds_first", F.col("first") == F.min("first").over(same_id))
    original = F.when(F.col("holds_first"), F.col("first.amount")).otherwise(F.lit(0))
    totals = counted.groupBy(*CITY_KEYS).agg(
        F.sum(F.when(blank, 0).otherwise(F.col("n") - F.col("holds_first").cast("int"))).alias("repeats"),
        F.sum("total").alias("total"), F.sum(F.when(blank, F.col("total")).otherwise(original)).alias("true"))
    return totals.where("repeats > 0").select(*CITY_KEYS, "repeats", round_cents(F.col("total")).alias("total_amount"),
                                              round_cents(F.col("true")).alias("true_total"))


def latest_records(records: DataFrame, order: list[str]) -> DataFrame:
    """The last record of each ``sale_id`` in ``order``, with all its values."""
    last = records.groupBy("sale_id").agg(F.max_by(F.struct(*CITY_KEYS, "amount"), F.struct(*order)).alias("last"))
    return last.select("sale_id", "last.*")


def months_at_close(sales: DataFrame) -> DataFrame:
    """Exact totals of each ``(month, salesman, source)``: ``final``, and
    ``closed`` of the records logged before the month ended, null without any."""
    month = F.trunc("event_time", "month")
    in_time = F.col("log_time") < F.add_months(month, 1).cast("timestamp")
    return sales.where(F.col("event_time").isNotNull()).groupBy(month.alias("month"), *SALESMAN_KEYS).agg(
        F.sum("amount").alias("final"), F.sum(F.when(in_time, F.col("amount"))).alias("closed"))


def restated_months(months: DataFrame) -> DataFrame:
    """Monthly totals and ranks that changed after the month was closed.

    ``months`` are those of ``months_at_close``. Someone without late sales is
    listed if late sales of others moved their rank.
    """
    keys = ["month", *SALESMAN_KEYS]

    def ranks(kind: str) -> DataFrame:
        known = months.where(F.col(kind).isNotNull()).select(*keys, round_cents(F.col(kind)).alias("total_amount"))
        return ranked_months(known).select(*keys, F.col("total_amount").alias(f"{kind}_total"),
                                           F.col("rank").alias(f"{kind}_rank"))

    same = F.col("closed_total").eqNullSafe(F.col("final_total")) & F.col("closed_rank").eqNullSafe(F.col("final_rank"))
    return ranks("final").join(ranks("closed"), keys, "left").where(~same).select(
        *keys, "closed_total", "closed_rank", "final_total", "final_rank")


def feed_coverage(polls: DataFrame) -> DataFrame:
    """How far each feed poll overlaps the one before it.

    A feed shows only its latest sales, so two polls in a row without a common
    sale may have missed some in between (``gap``). Polls without any sale
    don't count. Returns ``url``, ``poll_id``, ``polled_at``, ``sales``,
    ``new_sales`` and ``gap``. The polls of a feed are put in order hour by
    hour, so no task sorts all of them.
    """
    found = feed_elements(polls).where(~is_blank(F.col("r.saleId")))
    bodies = found.groupBy("url", "poll_id", "polled_at").agg(F.collect_set("r.saleId").alias("ids")).select(
        "*", (-F.unix_micros(F.col("polled_at").cast("timestamp"))).alias("age"), (-F.col("poll_id")).alias("age_id"))
    # From the latest to the earliest, the next poll is the one before.
    pairs = next_in_key(bodies, ["url"], ["age", "age_id"], "ids", "before", F.floor(F.col("age") / HOUR_MICROS))
    before = F.coalesce("before", F.array().cast("array<string>"))
    return pairs.select("url", "poll_id", F.col("polled_at").cast("timestamp").alias("polled_at"),
                        F.size("ids").cast("long").alias("sales"),
                        F.size(F.array_except("ids", before)).cast("long").alias("new_sales"),
                        (F.col("before").isNotNull() & ~F.arrays_overlap("ids", before)).alias("gap"))


def plain_name(name: str) -> str:
    """A name without accents, case and surplus white space."""
    letters = (c.lower() for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", "".join(letters)).strip(" ")


@F.arrow_udf(StringType())
def _plain(names: pa.Array) -> pa.Array:
    return pa.array([plain_name(name) for name in names.to_pylist()], pa.string())


def spellings(totals: DataFrame) -> DataFrame:
    """Each spelling of a city or salesman and the usual spelling of that name.

    ``totals`` has ``city``, ``salesman`` and their number of ``records``.
    Returns ``kind``, ``name``, ``canonical`` and ``records``. The usual
    spelling has the most records, then the smallest code points. Names are
    compared only after each spelling is down to one row.
    """
    names = totals.select("records", F.explode(F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in NAME_KINDS])).alias("of"))
    counted = names.groupBy("of.kind", "of.name").agg(F.sum("records").alias("records"))
    same = Window.partitionBy("kind", "plain")
    usual = F.min(F.struct(-F.col("records"), "name")).over(same)["name"]
    return counted.withColumn("plain", _plain("name")).select("kind", "name", usual.alias("canonical"), "records")


def respelled(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Exact city totals (``total``) added up under the usual spellings."""
    for kind in NAME_KINDS:
        usual = names.where(F.col("kind") == kind).select(F.col("name").alias(kind), F.col("canonical").alias("usual"))
        totals = totals.join(usual, kind).drop(kind).withColumnRenamed("usual", kind)
    return totals.groupBy(*CITY_KEYS).agg(F.sum("total").alias("total"))
