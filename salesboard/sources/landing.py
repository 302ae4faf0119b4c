"""An inbox folder on a file system, read as the inbox table.

Each file becomes one ``(file_name, modified_at, size_bytes, content)`` row,
the shape the CSV and JSON parsers take, so a landing folder and the inbox
table go through the same code. The folder is flat (not recursive) and file
names keep their case; ``pathGlobFilter`` limits the read to the two
suffixes. Spark's file index skips names starting with ``_`` or ``.``; give
such files through the inbox table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesboard.sources import inbox

INBOX_GLOB = "*.{csv,json}"


def _rows(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"))


def read_inbox_folder(spark: SparkSession, folder: str, glob: str = INBOX_GLOB) -> DataFrame:
    """Every matching file of ``folder`` as one inbox row (batch)."""
    files = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "false").text(
        folder, wholetext=True)
    return _rows(files)


def stream_inbox_folder(spark: SparkSession, folder: str, glob: str = INBOX_GLOB,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``folder`` as a stream of inbox rows.

    The file source remembers processed file names in the query checkpoint,
    so each name is taken once even across restarts.
    """
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _rows(reader.text(folder, wholetext=True))


def csv_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the ``.csv`` files of a folder, read in parallel splits, with
    their 1-based line numbers.

    A large file is split across many tasks. Within a split, rows keep file
    order, so a line's number is its position in the split plus the line
    count of the file's earlier splits; those counts are one row per split.
    """
    raw = (spark.read.option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("modified_at"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"),
                   F.regexp_replace("value", "\r$", "").alias("line")))
    splits = raw.groupBy("file_name", "modified_at", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file_name", "modified_at").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "modified_at", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(offsets, ["file_name", "modified_at", "_block"])
    return numbered.select("file_name", "modified_at",
                           (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
                           "line")


def scan_csv_folder(spark: SparkSession, folder: str, on_bad_amount: str = "stop") -> DataFrame:
    """CSV sales of a landing folder, for files too large to read whole.

    The same rules as ``inbox.scan_csv_sales``; the first bad amount of each
    file is found with a per-file aggregate and joined back, so the stop rule
    needs no whole-file row.
    """
    if on_bad_amount not in ("stop", "skip"):
        raise ValueError("on_bad_amount must be 'stop' or 'skip'")
    lines = csv_folder_lines(spark, folder)
    lines = lines.withColumn("status", inbox.line_status(F.col("line"), F.col("line_no") - 1))
    if on_bad_amount == "stop":
        stops = lines.where(F.col("status") == inbox.BAD_AMOUNT).groupBy("file_name", "modified_at").agg(
            F.min("line_no").alias("_stop"))
        lines = lines.join(stops, ["file_name", "modified_at"], "left").where(
            F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop"))).drop("_stop")
    return inbox.csv_sales(lines.where(F.col("status") == inbox.KEPT))
