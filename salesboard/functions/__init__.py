"""Column expressions used by the readers and operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from salesboard.functions.text import (
    ctl_trim, is_blank, is_non_finite_text, is_number_text,
    parse_decimal_amount, parse_iso_timestamp, round_cents,
)

__all__ = [
    "ctl_trim", "is_blank", "is_non_finite_text", "is_number_text",
    "parse_decimal_amount", "parse_iso_timestamp", "round_cents",
]
