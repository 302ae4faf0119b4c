"""Hash expressions for sticky, repeatable assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def string_hash32(col: Column) -> Column:
    """Unsigned 32-bit ``h = 31 * h + unit`` over the UTF-16 code units of a text.

    This is the classic string hash of Java and JavaScript, kept in
    ``[0, 2^32)``. The text is encoded as UTF-16BE and read four hex digits
    (one code unit) at a time, so characters outside the basic plane count
    as their two surrogate units.
    """
    hex_units = F.hex(F.encode(col, "UTF-16BE"))
    n_units = F.length(hex_units) / 4
    step = F.aggregate(
        F.sequence(F.lit(0), (n_units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hex_units, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(_TWO_32)),
    )
    return F.when(col.isNull(), None).when(n_units == 0, F.lit(0).cast("bigint")).otherwise(step)


def md5_prefix32(col: Column) -> Column:
    """The first 8 hex digits of the MD5 of a text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint")


def md5_bucket(col: Column, buckets: int) -> Column:
    """``md5_prefix32(col) mod buckets``: a stable bucket for a key."""
    return F.pmod(md5_prefix32(col), F.lit(buckets)).cast("int")
