"""Row rules of the outbox table, and reconciliation of two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outbox column limits: text lengths in characters, amount digits.
MAX_SALE_ID = 64
MAX_NAME = 120
MAX_SOURCE = 32
AMOUNT_INT_DIGITS = 10
AMOUNT_SCALE = 2


def _too_long(col: Column, limit: int) -> Column:
    return F.length(col) > limit


def constraint_reason(df: DataFrame) -> Column:
    """The first outbox rule a sale breaks, or null.

    Rules in order: ``sale_id`` (not null, not blank, at most 64), ``city``
    and ``salesman`` (not null, at most 120), ``source`` (at most 32),
    ``amount`` (not null, at most 10 digits before the point and 2 after),
    ``event_time`` (not null).
    """
    amount = F.col("amount")
    bad_amount = (amount.isNull()
                  | (F.abs(amount) >= F.lit(10 ** AMOUNT_INT_DIGITS))
                  | (amount != F.round(amount, AMOUNT_SCALE)))
    sale_id = F.col("sale_id")
    return (F.when(sale_id.isNull() | (F.trim(sale_id) == "") | sale_id.rlike(r"^\s*$")
                   | _too_long(sale_id, MAX_SALE_ID), F.lit("sale_id"))
            .when(F.col("city").isNull() | _too_long(F.col("city"), MAX_NAME), F.lit("city"))
            .when(F.col("salesman").isNull() | _too_long(F.col("salesman"), MAX_NAME),
                  F.lit("salesman"))
            .when(_too_long(F.col("source"), MAX_SOURCE), F.lit("source"))
            .when(bad_amount, F.lit("amount"))
            .when(F.col("event_time").isNull(), F.lit("event_time")))


def check_constraints(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejects)``; rejects carry a ``reason``.

    Each row is first made whole, by ``inline``. Otherwise the filters below would
    parse it again for every rule that names one of its columns.
    """
    whole = df.select(F.inline(F.array(F.struct(*df.columns))))
    tagged = whole.withColumn("reason", constraint_reason(whole))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull())
    return valid, rejects


def reconcile(left: DataFrame, right: DataFrame, keys: list[str],
              compare: list[str]) -> DataFrame:
    """Keys missing on the right, extra on the right, or with differing values.

    Values are compared null-safely and exactly. Returns ``keys..., status,
    diff_columns`` (names in ``compare`` order; empty unless different).
    Matching keys are not returned.
    """
    l = left.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in compare], F.lit(True).alias("_in_l"))
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in compare], F.lit(True).alias("_in_r"))
    joined = l.join(r, keys, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in compare]),
        lambda x: x.isNotNull())
    status = (F.when(F.col("_in_r").isNull(), F.lit("missing"))
              .when(F.col("_in_l").isNull(), F.lit("extra"))
              .when(F.size(diffs) > 0, F.lit("different")))
    out = joined.select(*keys, status.alias("status"),
                        F.when(status == "different", diffs)
                        .otherwise(F.array().cast("array<string>")).alias("diff_columns"))
    return out.where(F.col("status").isNotNull())
