"""Strict JSON tests and exact JSON numbers.

Spark's JSON functions read the first value of a text and ignore what follows,
accept single quotes, and pass fractions through a double. These expressions
close the gaps with built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
AMOUNT_DDL = "amount decimal(38,18)"


def is_json_null(value: Column) -> Column:
    """True for the JSON literal null, white space around it allowed."""
    return value.rlike(r"^\s*null\s*\z")


def is_json(value: Column) -> Column:
    """True when the text is exactly one valid JSON value.

    The value must be the only element of an array and the only field of an
    object around it: text after it breaks one or the other.
    """
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", STRICT)
    field = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v string", STRICT)
    return F.coalesce((F.size(element) == 1) & (field["v"].isNotNull() | is_json_null(value)), F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when the text is one valid JSON object."""
    return F.json_object_keys(value).isNotNull() & is_json(value)


def is_json_array(value: Column) -> Column:
    """True when the text is one valid JSON array."""
    return F.json_array_length(value).isNotNull() & is_json(value)


def exact_number(text: Column, exact: Column) -> Column:
    """``decimal(18,6)`` of a number read twice: as ``text``, which may have
    lost digits, and as an ``exact`` decimal, which misreads some strings (such
    as ``"12,50"``). The exact one counts where both mean the same double."""
    same = exact.cast("double") == text.try_cast("double")
    return F.coalesce(F.when(same, exact.try_cast("decimal(18,6)")), text.try_cast("decimal(18,6)"))
