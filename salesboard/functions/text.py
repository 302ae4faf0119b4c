"""Text parsing: trimming, blank tests, timestamps and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as the feeds write it: a calendar date, optionally a
# time after 'T' or a space, optional fraction, optional 'Z' or offset.
ISO_TIMESTAMP_RE = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)

# A decimal number with an optional exponent ("10.50", "-3", ".5", "1e3").
NUMBER_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Not-a-number and infinities, as number parsers spell them.
NON_FINITE_RE = r"^(?i)[+-]?(nan|inf|infinity)\z"

# Leading or trailing characters U+0000..U+0020 (spaces and control codes).
_CTL_EDGES_RE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def ctl_trim(col: Column) -> Column:
    """Strip U+0000-U+0020 from both ends (``trim`` alone leaves tabs)."""
    return F.regexp_replace(col, _CTL_EDGES_RE, "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | col.rlike(r"^\s*$")


def parse_iso_timestamp(col: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null when the text is not ISO-8601."""
    return F.when(col.rlike(ISO_TIMESTAMP_RE), col.try_cast("timestamp"))


def is_number_text(col: Column) -> Column:
    """True when the text is a plain decimal number, exponent allowed."""
    return col.rlike(NUMBER_RE)


def is_non_finite_text(col: Column) -> Column:
    """True for NaN and infinity spellings."""
    return col.rlike(NON_FINITE_RE)


def parse_decimal_amount(col: Column) -> Column:
    """Number text to ``decimal(18,6)``; null when it is not a finite number."""
    return F.when(is_number_text(col), col.try_cast("decimal(18,6)"))


def round_cents(col: Column) -> Column:
    """Round an exact decimal half up to cents, as ``decimal(14,2)``."""
    return F.round(col, 2).cast("decimal(14,2)")
