"""The file inbox: CSV and JSON files landed in one flat directory.

The inbox is given as a table with one row per file seen
(``file_name, modified_at, size_bytes, content``). Each file is parsed
inside its own row with array functions, so parsing never shuffles: the
lines or elements of a file are exploded only after the per-file decision
(for example where a bad amount stops a CSV file) has been made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesboard.functions.json import exact_number, is_json_array
from salesboard.functions.text import (
    ctl_trim, is_non_finite_text, is_number_text, parse_iso_timestamp,
)
from salesboard.schema import WIRE_TEXT_DDL

CSV_SUFFIX = ".csv"
JSON_SUFFIX = ".json"
CSV_DEFAULT_SOURCE = "FS"
JSON_DEFAULT_SOURCE = "FS"

# Status of a CSV line, in the order the rules are tried.
HEADER, AFTER_STOP, SHORT, BAD_AMOUNT, NOT_FINITE, KEPT = (
    "header", "after_stop", "short", "bad_amount", "not_finite", "kept")

INBOX_SALE_COLUMNS = ["sale_id", "city", "salesman", "amount", "event_time", "source"]


def generated_id(prefix: str, *parts: Column) -> Column:
    """A repeatable id for a record that has none: a hash of where it lies."""
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32))


# ---------------------------------------------------------------- CSV files

def _csv_lines(content: Column) -> Column:
    """Lines of a file split at LF, a CR before the LF dropped.

    A final empty piece after the last newline is not a line.
    """
    body = F.regexp_replace(content, r"\r?\n\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n"))


def _csv_fields(line: Column) -> Column:
    """Fields of a line split at every comma, trailing empty fields dropped."""
    return F.split(F.regexp_replace(line, ",+$", ""), ",")


def line_status(line: Column, index: Column) -> Column:
    """Status of one line before the stop rule (``index`` is 0-based)."""
    fields = _csv_fields(line)
    amount = ctl_trim(F.get(fields, 3))
    return (F.when(index == 0, F.lit(HEADER))
            .when(F.size(fields) < 5, F.lit(SHORT))
            .when(is_non_finite_text(amount), F.lit(NOT_FINITE))
            .when(~is_number_text(amount), F.lit(BAD_AMOUNT))
            .otherwise(F.lit(KEPT)))


def csv_line_status(inbox: DataFrame, stop_on_bad: bool = True) -> DataFrame:
    """Every line of every ``.csv`` file with its status.

    ``header`` (line 1), ``short`` (under five fields), ``bad_amount`` (an
    amount that is not a number), ``not_finite`` (NaN or infinite),
    ``after_stop`` (any line after the first bad amount, in stop mode) or
    ``kept``. Returns ``file_name, modified_at, line_no, line, status``.
    """
    files = inbox.where(F.col("file_name").endswith(CSV_SUFFIX))
    with_lines = files.select("file_name", "modified_at", _csv_lines(F.col("content")).alias("lines"))
    statuses = F.transform("lines", lambda line, i: line_status(line, i))
    with_status = with_lines.select(
        "file_name", "modified_at", "lines", statuses.alias("statuses"),
        F.array_position(statuses, F.lit(BAD_AMOUNT)).alias("stop_at"))
    exploded = with_status.select(
        "file_name", "modified_at", "stop_at", "statuses",
        F.posexplode("lines").alias("pos", "line"))
    line_no = (F.col("pos") + 1).cast("int")
    raw_status = F.get(F.col("statuses"), F.col("pos"))
    if stop_on_bad:
        status = (F.when((F.col("stop_at") > 0) & (line_no > F.col("stop_at")), F.lit(AFTER_STOP))
                  .otherwise(raw_status))
    else:
        status = raw_status
    return exploded.select("file_name", "modified_at", line_no.alias("line_no"), "line",
                           status.alias("status"))


def csv_sales(lines: DataFrame) -> DataFrame:
    """Canonical sales from CSV lines already known to be kept."""
    fields = _csv_fields(F.col("line"))

    def field(i: int) -> Column:
        return ctl_trim(F.get(fields, i))

    sale_id = field(0)
    source = field(5)
    return lines.select(
        F.when(sale_id == "", generated_id(
            "csv-gen-", F.col("file_name"), F.unix_micros("modified_at").cast("string"),
            F.col("line_no").cast("string"))).otherwise(sale_id).alias("sale_id"),
        field(1).alias("city"),
        field(2).alias("salesman"),
        field(3).try_cast("decimal(18,6)").alias("amount"),
        parse_iso_timestamp(field(4)).alias("event_time"),
        F.when(source.isNull() | (source == ""), F.lit(CSV_DEFAULT_SOURCE)).otherwise(source).alias("source"),
        "file_name", "modified_at", "line_no",
    )


def scan_csv_sales(inbox: DataFrame, on_bad_amount: str = "stop") -> DataFrame:
    """Sales from the ``.csv`` files of the inbox.

    Line 1 is skipped whatever it holds; lines with fewer than five fields
    are skipped; fields are trimmed of U+0000-U+0020; a blank id gets a
    repeatable generated id; a missing or blank sixth field means ``FS``.
    A NaN or infinite amount drops only its line. Any other unparseable
    amount stops the file (``on_bad_amount="stop"``) or drops just that line
    (``"skip"``).
    """
    if on_bad_amount not in ("stop", "skip"):
        raise ValueError("on_bad_amount must be 'stop' or 'skip'")
    lines = csv_line_status(inbox, stop_on_bad=on_bad_amount == "stop")
    return csv_sales(lines.where(F.col("status") == KEPT))


# --------------------------------------------------------------- JSON files

def json_array_elements(text: Column) -> Column:
    """Elements of a JSON array root, as structs of the raw JSON text (``0``)
    and of the value itself (``1``, null where an object repeats a name); null
    for any other root."""
    values = F.coalesce(F.try_variant_get(F.try_parse_json(text), "$", "array<variant>"),
                        F.array().cast("array<variant>"))
    return F.when(is_json_array(text), F.arrays_zip(F.from_json(text, "array<string>"), values))


def wire_amount(element: Column) -> Column:
    """The exact amount of a sale object from ``json_array_elements``."""
    return F.try_variant_get(element["1"], "$.amount", "decimal(38,18)")


def json_amount(text: Column, exact: Column) -> Column:
    """A number, or a string holding a number, as decimal(18,6); else 0."""
    trimmed = F.trim(text)
    return F.coalesce(F.when(is_number_text(trimmed), exact_number(trimmed, exact)),
                      F.lit(0).cast("decimal(18,6)"))


def parse_wire_sale(element: Column) -> Column:
    """One JSON sale object as a struct of its six fields, each as text."""
    return F.from_json(element, WIRE_TEXT_DDL)


def scan_json_sales(inbox: DataFrame) -> DataFrame:
    """Sales from the ``.json`` files of the inbox, one per array element.

    A file that is not valid JSON or whose root is not an array gives no
    rows. Missing or null text fields become ``""``; a missing id gets a
    repeatable generated id; a junk amount is 0; a missing time is the
    file's ``modified_at``; a missing source is ``FS``. Values are not
    trimmed.
    """
    files = inbox.where(F.col("file_name").endswith(JSON_SUFFIX))
    elements = files.select(
        "file_name", "modified_at",
        F.posexplode(json_array_elements(F.col("content"))).alias("elem_no", "element"))
    rec = elements.select("file_name", "modified_at", "elem_no",
                          parse_wire_sale(F.col("element.0")).alias("r"),
                          wire_amount(F.col("element")).alias("exact"))
    return rec.select(
        F.coalesce(F.col("r.saleId"), generated_id(
            "json-gen-", F.col("file_name"), F.unix_micros("modified_at").cast("string"),
            F.col("elem_no").cast("string"))).alias("sale_id"),
        F.coalesce(F.col("r.city"), F.lit("")).alias("city"),
        F.coalesce(F.col("r.salesman"), F.lit("")).alias("salesman"),
        json_amount(F.col("r.amount"), F.col("exact")).alias("amount"),
        F.when(F.col("r.eventTime").isNull(), F.col("modified_at").cast("timestamp"))
         .otherwise(parse_iso_timestamp(F.col("r.eventTime"))).alias("event_time"),
        F.coalesce(F.col("r.source"), F.lit(JSON_DEFAULT_SOURCE)).alias("source"),
        "file_name", "modified_at", F.col("elem_no").cast("int").alias("elem_no"),
    )


def json_root_rejects(inbox: DataFrame) -> DataFrame:
    """``.json`` files whose content is not valid JSON or not an array."""
    return inbox.where(F.col("file_name").endswith(JSON_SUFFIX)
                       & ~is_json_array(F.col("content")))


# ---------------------------------------------------------- the whole inbox

def first_landing(inbox: DataFrame) -> DataFrame:
    """Each file name once: its earliest landed version.

    A later drop of the same name, edited or not, is ignored. Planned as a
    partial aggregation over names and times alone; contents are joined after.
    """
    first = inbox.groupBy("file_name").agg(F.min("modified_at").alias("modified_at"))
    return inbox.join(first, ["file_name", "modified_at"], "left_semi").select(
        "file_name", "modified_at", "size_bytes", "content")


def latest_landing(inbox: DataFrame) -> DataFrame:
    """Each file name once, in the version that landed last."""
    last = inbox.groupBy("file_name").agg(F.max("modified_at").alias("modified_at"))
    return inbox.join(last, ["file_name", "modified_at"], "left_semi")


def scan_inbox(inbox: DataFrame, on_bad_amount: str = "stop") -> DataFrame:
    """CSV and JSON sales of the given files, with ``pos``."""
    csv = scan_csv_sales(inbox, on_bad_amount).withColumnRenamed("line_no", "pos")
    js = scan_json_sales(inbox).withColumnRenamed("elem_no", "pos")
    return csv.unionByName(js)


def scan_inbox_once(inbox: DataFrame, seen_names: DataFrame | None = None) -> DataFrame:
    """Ingest each file name once, choosing the parser by its suffix.

    ``seen_names`` (a ``file_name`` column) holds names ingested by earlier
    runs; they are skipped. Suffix tests are case-sensitive, so ``.CSV`` or
    ``.json.bak`` give nothing.
    """
    files = first_landing(inbox.where(F.col("file_name").endswith(CSV_SUFFIX)
                                      | F.col("file_name").endswith(JSON_SUFFIX)))
    if seen_names is not None:
        files = files.join(seen_names.select("file_name").distinct(), "file_name", "left_anti")
    return scan_inbox(files)
