"""Access to Prometheus-style label sets stored as text.

A label set is written ``{k="v",...}`` with keys sorted and values escaped
with a backslash. Lookups are regular expressions over the text, so no map
is materialised per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(labels: Column, key: str) -> Column:
    """The unescaped value of ``key`` in a label-set text; null when absent."""
    pattern = r'(?:^\{|,)' + re.escape(key) + r'="((?:[^"\\]|\\.)*)"'
    raw = F.regexp_extract(labels, pattern, 1)
    present = labels.rlike(pattern)
    # Unescape \\, \" and \n in one left-to-right pass is not available as a
    # built-in, so protect escaped backslashes first.
    value = F.regexp_replace(raw, r"\\\\", "\u0000")
    value = F.regexp_replace(value, r'\\"', '"')
    value = F.regexp_replace(value, r"\\n", "\n")
    value = F.regexp_replace(value, "\u0000", "\\\\")
    return F.when(present, value)
