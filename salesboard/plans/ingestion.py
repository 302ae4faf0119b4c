"""The ingestion service as batch jobs: sources to the event log.

Sources are the relational outbox (``sales_source``), the file inbox
(``inbox_files``) and the partner feed polls (``api_polls``). Published
events go to an append-only log folder; a source row is flagged or
remembered only after the log write that carries it has committed.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesboard.operators import checks
from salesboard.operators.lineage_log import RunRecorder
from salesboard.operators.scan import global_row_number
from salesboard.operators.upsert import insert_if_absent as insert_rows
from salesboard.plans.sales import DECODED_SALES_SQL, iso_timestamp_sql
from salesboard.plans.sales import decoded as decoded_log, store_rankings
from salesboard.plans.storage import exists, read_if_any, save, save_and_reload
from salesboard.schema import SALE_COLUMNS
from salesboard.session import new_run_dir
from salesboard.sources import event_log, feeds, inbox, outbox
from salesboard.sources.tables import read_table

DB, FILE, HTTP = "DB", "FILE", "HTTP"
INGEST_OUTPUTS = ["sales.raw"]
INGEST_INPUTS = ["sales_source", "inbox", "sales-feed"]


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_source")


def _inbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inbox_files")


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_polls")


# ------------------------------------------------------------------ outbox

def scan_source_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every outbox row as a canonical sale."""
    return outbox.scan_source_sales(_outbox(spark, folder))


def poll_pending_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 oldest unpublished outbox rows."""
    return outbox.poll_pending_batch(_outbox(spark, folder), outbox.BATCH_SIZE)


def publish(spark: SparkSession, sales: DataFrame, log: str, ledger: str) -> DataFrame:
    """Append ``sales`` to the event log, then record their ids in the ledger.

    The ledger is derived from the committed log copy, so an id is recorded
    only once its event is durably in the log. Returns the stored records.
    """
    save(event_log.encode_events(sales, "decimal(18,6)"), log, mode="append")
    records = spark.read.parquet(log)
    save(records.select(F.col("key").alias("sale_id")).distinct(), ledger, mode="overwrite")
    return records


def mark_published(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox after one cycle: the polled batch published, then flagged."""
    run = new_run_dir(spark, "mark_published")
    src = _outbox(spark, folder)
    batch = outbox.poll_pending_batch(src, outbox.BATCH_SIZE)
    publish(spark, batch, f"{run}/event_log", f"{run}/published_ids")
    return outbox.mark_published(src, spark.read.parquet(f"{run}/published_ids"))


def committed(spark: SparkSession, log: str, origin: str) -> DataFrame | None:
    """Event-log records of one origin, or None when there is no log yet.

    What a run has still to publish is decided by these records alone. They
    are written in one commit, so a stop at any point loses and repeats nothing.
    """
    stored = read_if_any(spark, log)
    return None if stored is None else stored.where(F.col("origin") == origin)


def append_events(sales: DataFrame, log: str, origin: str, run: int = 1) -> None:
    """Append sales to the log with their run, origin, cycle and file, if any."""
    for name, kind in (("cycle", "int"), ("file_name", "string")):
        if name not in sales.columns:
            sales = sales.withColumn(name, F.lit(None).cast(kind))
    records = event_log.encode_events(sales.select(*SALE_COLUMNS, "cycle", "file_name"))
    save(records.withColumns({"origin": F.lit(origin), "run": F.lit(run)}), log, mode="append")


def drain(spark: SparkSession, src: DataFrame, log: str, batch_size: int = outbox.BATCH_SIZE,
          run: int = 1) -> DataFrame:
    """Publish every pending outbox row in cycles of ``batch_size``.

    Cycle ``k`` holds the rows ranked ``(k-1)*n+1 .. k*n`` by event time and
    sale id. All cycles are numbered and appended to the log in one pass. Rows
    already in the log are skipped and numbering resumes after its last cycle,
    so a stopped drain restarts at the next pending row. Returns ``sale_id`` and
    ``cycle`` of all published rows.
    """
    pending = outbox.scan_source_sales(outbox.pending(src))
    start, done = 0, committed(spark, log, DB)
    if done is not None:
        pending = pending.join(done.select(F.col("key").alias("sale_id")), "sale_id", "left_anti")
        start = done.agg(F.max("cycle")).first()[0] or 0
    ranked = global_row_number(pending, ["event_time", "sale_id"], "_rank")
    append_events(ranked.withColumn("cycle", (F.ceil(F.col("_rank") / batch_size) + start).cast("int")), log, DB, run)
    return committed(spark, log, DB).select(F.col("key").alias("sale_id"), "cycle")


def drain_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Each initially unpublished outbox row with the cycle that published it."""
    return drain(spark, _outbox(spark, folder), new_run_dir(spark, "drain_outbox") + "/event_log")


def publish_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """All unpublished outbox sales as event-log records ``(key, value)``."""
    run = new_run_dir(spark, "publish_event_log")
    src = _outbox(spark, folder)
    records = publish(spark, outbox.scan_source_sales(outbox.pending(src)),
                      f"{run}/event_log", f"{run}/published_ids")
    save(outbox.mark_published(src, spark.read.parquet(f"{run}/published_ids")), f"{run}/sales_source")
    return records.select("key", "value")


# ------------------------------------------------------------------- inbox

def scan_csv_sales(spark: SparkSession, folder: str) -> DataFrame:
    """CSV inbox sales; a bad amount ends the rest of its file."""
    return inbox.scan_csv_sales(_inbox(spark, folder), "stop")


def scan_csv_sales_skip(spark: SparkSession, folder: str) -> DataFrame:
    """CSV inbox sales; a bad amount drops only its line."""
    return inbox.scan_csv_sales(_inbox(spark, folder), "skip")


def csv_line_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every CSV inbox file, kept or dropped and why."""
    return inbox.csv_line_status(_inbox(spark, folder)).select("file_name", "modified_at", "line_no", "status")


def scan_json_sales(spark: SparkSession, folder: str) -> DataFrame:
    """JSON inbox sales, one per element of a top-level array."""
    return inbox.scan_json_sales(_inbox(spark, folder))


def ingest_inbox(spark: SparkSession, files: DataFrame, seen: str) -> tuple[DataFrame, DataFrame]:
    """Sales of inbox files not in the ``seen`` ledger, and their names.

    The caller appends the names to the ledger after the sales are stored.
    """
    seen_names = spark.read.parquet(seen) if exists(spark, seen) else None
    rows = inbox.scan_inbox_once(files, seen_names)
    names = inbox.first_landing(files.where(
        F.col("file_name").endswith(inbox.CSV_SUFFIX) | F.col("file_name").endswith(inbox.JSON_SUFFIX)))
    if seen_names is not None:
        names = names.join(seen_names, "file_name", "left_anti")
    return rows, names.select("file_name")


def scan_inbox_once(spark: SparkSession, folder: str) -> DataFrame:
    """Each inbox file name ingested once; names remembered in a ledger."""
    run = new_run_dir(spark, "scan_inbox_once")
    rows, names = ingest_inbox(spark, _inbox(spark, folder), f"{run}/seen_files")
    out = save_and_reload(spark, rows, f"{run}/inbox_sales")
    save(names, f"{run}/seen_files", mode="append")
    return out


# ------------------------------------------------------------------- feeds

def scan_api_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale record of every successful feed poll."""
    return feeds.scan_api_sales(_polls(spark, folder)).drop("polled_at")


def new_feed_sales(spark: SparkSession, polls: DataFrame, seen: str) -> DataFrame:
    """First records of feed sale ids not in the ``seen`` ledger."""
    seen_ids = spark.read.parquet(seen) if exists(spark, seen) else None
    return feeds.dedup_api_sales(feeds.scan_api_sales(polls), seen_ids)


def dedup_api_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of each feed sale id; ids kept in a durable ledger."""
    run = new_run_dir(spark, "dedup_api_sales")
    out = save_and_reload(spark, new_feed_sales(spark, _polls(spark, folder), f"{run}/seen_ids"),
                          f"{run}/feed_sales")
    save(out.select("sale_id"), f"{run}/seen_ids", mode="append")
    return out.select(*SALE_COLUMNS)


# ------------------------------------------------------------- all sources

def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All sales of the three sources with their origin; nothing deduplicated."""
    db = outbox.scan_source_sales(_outbox(spark, folder)).withColumn("origin", F.lit(DB))
    files = inbox.scan_inbox_once(_inbox(spark, folder)).select(*SALE_COLUMNS).withColumn("origin", F.lit(FILE))
    http = feeds.dedup_api_sales(feeds.scan_api_sales(_polls(spark, folder))).select(
        *SALE_COLUMNS).withColumn("origin", F.lit(HTTP))
    return db.unionByName(files).unionByName(http)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all sources that break an outbox rule, with the first reason.

    Valid rows and rejects are written to separate tables.
    """
    run = new_run_dir(spark, "check_constraints")
    valid, rejects = checks.check_constraints(union_sources(spark, folder))
    save(valid, f"{run}/valid")
    stored = save_and_reload(spark, rejects, f"{run}/rejects")
    return stored.select("origin", "sale_id", "reason")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox after loading feed sales whose ids it does not hold."""
    run = new_run_dir(spark, "insert_if_absent")
    target = _outbox(spark, folder)
    feed = feeds.dedup_api_sales(feeds.scan_api_sales(_polls(spark, folder)))
    rows = feed.select(
        "sale_id", "city", "salesman",
        F.round(F.col("amount"), 2).cast("decimal(12,2)").alias("amount"),
        F.coalesce(F.col("event_time"), F.col("polled_at")).alias("event_time"),
        F.when(F.col("source").isNull() | (F.col("source") == ""), F.lit(DB))
         .otherwise(F.col("source")).alias("source"),
        F.lit(False).alias("published"), "polled_at", "poll_id", "elem_no")
    merged = insert_rows(target.select(*outbox.OUTBOX_COLUMNS),
                         rows.select(*outbox.OUTBOX_COLUMNS, "polled_at", "poll_id", "elem_no"),
                         ["sale_id"], ["polled_at", "poll_id", "elem_no"])
    return save_and_reload(spark, merged, f"{run}/sales_source")


def reconcile_outbox_log(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox ids missing from, extra in, or different in the decoded log."""
    left = outbox.scan_source_sales(_outbox(spark, folder)).where(F.col("sale_id").startswith("db-"))
    log = decoded_log(spark, folder).where(F.col("sale_id").startswith("db-"))
    first = log.groupBy("sale_id").agg(F.min_by(
        F.struct(*SALE_COLUMNS[1:]), F.struct("log_time", "log_partition", "log_offset")).alias("r"))
    right = first.select("sale_id", *[F.col(f"r.{c}").alias(c) for c in SALE_COLUMNS[1:]])
    return checks.reconcile(left, right, ["sale_id"], SALE_COLUMNS[1:])


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected input counted per origin and reason, repeats included."""
    files = _inbox(spark, folder)
    lines = inbox.csv_line_status(files).where(~F.col("status").isin(inbox.KEPT, inbox.HEADER))
    file_counts = lines.groupBy(F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    json_roots = inbox.json_root_rejects(files).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("json_root").alias("reason"), "n")
    file_part = file_counts.unionByName(json_roots).withColumn("origin", F.lit(FILE))
    http_part = feeds.feed_rejects(_polls(spark, folder)).withColumn("origin", F.lit(HTTP))
    log_part = event_log.decode_rejects(read_table(spark, folder, "sales_log")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")).withColumn("origin", F.lit("LOG"))
    out = file_part.unionByName(http_part).unionByName(log_part)
    return out.where(F.col("n") > 0).select("origin", "reason", "n")


def ingest(spark: SparkSession, src: DataFrame, files: DataFrame, polls: DataFrame, state: str,
           record_lineage: bool = True) -> DataFrame:
    """One ingestion run over the three sources, continuing from ``state``.

    Pending outbox rows are drained in cycles of 500; inbox files and feed sale
    ids are taken once. Every event is appended to ``state/event_log`` as
    ``key`` (sale id), ``value`` (JSON), ``cycle``, ``file_name``, ``origin`` and ``run``;
    a later run with the same folder publishes only what the log doesn't hold.
    Names of files without any event are kept in ``state/seen_files``.
    Rows breaking an outbox rule are also written to ``state/quarantine`` with a
    reason, and the flagged outbox to ``state/sales_source``.

    A failing source does not stop the others. The run then ends with a ``FAIL``
    lineage event and raises the first error, so that nobody takes the log for
    complete; the next run publishes the rest.
    """
    log, seen_files = f"{state}/event_log", f"{state}/seen_files"
    before = read_if_any(spark, log)
    run = 1 if before is None else 1 + (before.agg(F.max("run")).first()[0] or 0)
    recorder = RunRecorder(spark, f"{state}/lineage" if record_lineage else None,
                           "ingestion-cycle", INGEST_INPUTS, INGEST_OUTPUTS)
    recorder.start()
    errors: list[Exception] = []

    def file_step() -> None:
        known = [df.select("file_name") for df in (committed(spark, log, FILE), read_if_any(spark, seen_files))
                 if df is not None]
        seen = reduce(DataFrame.unionByName, known) if known else None
        append_events(inbox.scan_inbox_once(files, seen), log, FILE, run)
        save(files.select("file_name").distinct(), seen_files, mode="append")

    def http_step() -> None:
        done = committed(spark, log, HTTP)
        seen = None if done is None else done.select(F.col("key").alias("sale_id"))
        append_events(feeds.dedup_api_sales(feeds.scan_api_sales(polls), seen), log, HTTP, run)

    for step in (lambda: drain(spark, src, log, run=run), file_step, http_step):
        try:
            step()
        except Exception as error:  # one bad source must not stop the others
            errors.append(error)
    stored = read_if_any(spark, log)
    if stored is not None:
        _, rejects = checks.check_constraints(event_log.decode_values(stored, "origin"))
        save(rejects, f"{state}/quarantine")
        sent = committed(spark, log, DB).select(F.col("key").alias("sale_id"))
        save(outbox.mark_published(src, sent), f"{state}/sales_source")
    if errors:
        recorder.fail()
        raise errors[0]
    recorder.complete()
    return stored


def keep_ingesting(spark: SparkSession, read_sources: Callable[[], tuple[DataFrame, DataFrame, DataFrame]], state: str,
                   delay: float = 30, cycles: int | None = None) -> None:
    """Run ``ingest`` again and again, each time ``delay`` seconds after the last
    run has ended; without end, or for a number of ``cycles``.

    ``read_sources`` returns the outbox, inbox and polls as they are at that time.
    """
    for cycle in count() if cycles is None else range(cycles):
        if cycle:
            time.sleep(delay)
        ingest(spark, *read_sources(), state)


def ingest_all_sources(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The ingestion service end to end; one row per published event.

    With ``state``, the folder of earlier runs, only new input is published.
    """
    state = state or new_run_dir(spark, "ingest_all_sources")
    stored = ingest(spark, _outbox(spark, folder), _inbox(spark, folder), _polls(spark, folder), state)
    return event_log.decode_values(stored, "origin")


def reprocess_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the log and the four ranking tables from scratch.

    Every outbox row is reset to unpublished with source ``DB``; all three
    sources are ingested into a new log in a new folder; the totals and
    leaderboards are recomputed from the decoded log.
    """
    run = new_run_dir(spark, "reprocess_all")
    reset = _outbox(spark, folder).withColumn("published", F.lit(False)).withColumn("source", F.lit(DB))
    reset = save_and_reload(spark, reset, f"{run}/sales_source_reset")
    stored = ingest(spark, reset, _inbox(spark, folder), _polls(spark, folder), run)
    sales = event_log.decode_values(stored.select("value"))
    return store_rankings(spark, sales, f"{run}/rankings")


# ----------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the input tables.

_NUMBER_SQL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NON_FINITE_SQL_RE = r"(?i)[+-]?(nan|inf|infinity)"


def _ctl_trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[\\x01-\\x20]+|[\\x01-\\x20]+$', '', 'g')"


def _gen_id_sql(prefix: str, *parts: str) -> str:
    joined = " || '|' || ".join(parts)
    return f"('{prefix}' || substr(sha256({joined}), 1, 32))"


SCAN_SOURCE_SALES_CTE_SQL = r"""
source_sales AS (
  SELECT sale_id, city, salesman, amount::DECIMAL(18,6) AS amount, event_time,
         CASE WHEN source IS NULL OR regexp_full_match(source, '\s*') THEN 'DB' ELSE source END AS source,
         published
  FROM sales_source)
"""

SCAN_SOURCE_SALES_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source FROM source_sales
"""

POLL_PENDING_BATCH_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source FROM source_sales
WHERE NOT published ORDER BY event_time, sale_id LIMIT 500
"""

MARK_PUBLISHED_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL},
batch AS (SELECT sale_id FROM source_sales WHERE NOT published ORDER BY event_time, sale_id LIMIT 500)
SELECT s.sale_id, s.city, s.salesman, s.amount, s.event_time, s.source,
       s.published OR s.sale_id IN (SELECT sale_id FROM batch) AS published
FROM sales_source s
"""

DRAIN_OUTBOX_SQL = """
SELECT sale_id, CAST(ceil(row_number() OVER (ORDER BY event_time, sale_id) / 500.0) AS INTEGER) AS cycle
FROM sales_source WHERE NOT published
"""

CSV_LINES_CTE_SQL = f"""
csv_files AS (
  SELECT file_name, modified_at,
         CASE WHEN content = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(content, '\\r?\\n\\z', ''), '\\r?\\n') END AS lines
  FROM csv_input WHERE suffix(file_name, '.csv')),
csv_lines AS (
  SELECT file_name, modified_at, unnest(generate_series(1, len(lines))) AS line_no, unnest(lines) AS line
  FROM csv_files),
csv_fields AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM csv_lines),
csv_parsed AS (
  SELECT *, len(f) AS n, {_ctl_trim_sql("f[4]")} AS amount_text FROM csv_fields),
csv_flags AS (
  SELECT *,
    line_no > 1 AND n >= 5 AND regexp_full_match(amount_text, '{_NON_FINITE_SQL_RE}') AS non_finite,
    line_no > 1 AND n >= 5 AND NOT regexp_full_match(amount_text, '{_NON_FINITE_SQL_RE}')
      AND NOT regexp_full_match(amount_text, '{_NUMBER_SQL_RE}') AS bad
  FROM csv_parsed),
csv_status AS (
  SELECT *, CASE
      WHEN line_no = 1 THEN 'header'
      WHEN stop_at IS NOT NULL AND line_no > stop_at THEN 'after_stop'
      WHEN n < 5 THEN 'short'
      WHEN non_finite THEN 'not_finite'
      WHEN bad THEN 'bad_amount'
      ELSE 'kept' END AS status,
    CASE WHEN line_no = 1 THEN 'header' WHEN n < 5 THEN 'short' WHEN non_finite THEN 'not_finite'
         WHEN bad THEN 'bad_amount' ELSE 'kept' END AS skip_status
  FROM (SELECT *, min(CASE WHEN bad THEN line_no END) OVER (PARTITION BY file_name, modified_at) AS stop_at
        FROM csv_flags)),
csv_sales AS (
  SELECT CASE WHEN {_ctl_trim_sql("f[1]")} = ''
              THEN {_gen_id_sql("csv-gen-", "file_name", "CAST(epoch_us(modified_at) AS VARCHAR)", "CAST(line_no AS VARCHAR)")}
              ELSE {_ctl_trim_sql("f[1]")} END AS sale_id,
         {_ctl_trim_sql("f[2]")} AS city, {_ctl_trim_sql("f[3]")} AS salesman,
         TRY_CAST(amount_text AS DECIMAL(18,6)) AS amount,
         {iso_timestamp_sql(_ctl_trim_sql("f[5]"))} AS event_time,
         CASE WHEN n >= 6 AND {_ctl_trim_sql("f[6]")} <> '' THEN {_ctl_trim_sql("f[6]")} ELSE 'FS' END AS source,
         file_name, modified_at, CAST(line_no AS INTEGER) AS line_no, status, skip_status
  FROM csv_status)
"""

SCAN_CSV_SALES_SQL = f"""
WITH csv_input AS (SELECT * FROM inbox_files), {CSV_LINES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, file_name, modified_at, line_no
FROM csv_sales WHERE status = 'kept'
"""

SCAN_CSV_SALES_SKIP_SQL = f"""
WITH csv_input AS (SELECT * FROM inbox_files), {CSV_LINES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, file_name, modified_at, line_no
FROM csv_sales WHERE skip_status = 'kept'
"""

CSV_LINE_STATUS_SQL = f"""
WITH csv_input AS (SELECT * FROM inbox_files), {CSV_LINES_CTE_SQL}
SELECT file_name, modified_at, line_no, status FROM csv_sales
"""

JSON_SALES_CTE_SQL = f"""
json_files AS (
  SELECT file_name, modified_at, content FROM json_input
  WHERE suffix(file_name, '.json') AND json_valid(content) AND json_type(content) = 'ARRAY'),
json_elems AS (
  SELECT file_name, modified_at, unnest(generate_series(0, len(els) - 1)) AS elem_no, unnest(els) AS e
  FROM (SELECT *, json_extract(content, '$[*]') AS els FROM json_files)),
json_sales AS (
  SELECT coalesce(e->>'saleId', {_gen_id_sql("json-gen-", "file_name", "CAST(epoch_us(modified_at) AS VARCHAR)", "CAST(elem_no AS VARCHAR)")}) AS sale_id,
         coalesce(e->>'city', '') AS city, coalesce(e->>'salesman', '') AS salesman,
         coalesce(CASE WHEN regexp_full_match(trim(e->>'amount'), '{_NUMBER_SQL_RE}')
                       THEN TRY_CAST(trim(e->>'amount') AS DECIMAL(18,6)) END, 0)::DECIMAL(18,6) AS amount,
         CASE WHEN e->>'eventTime' IS NULL THEN modified_at ELSE {iso_timestamp_sql("(e->>'eventTime')")} END AS event_time,
         coalesce(e->>'source', 'FS') AS source,
         file_name, modified_at, CAST(elem_no AS INTEGER) AS elem_no
  FROM json_elems)
"""

SCAN_JSON_SALES_SQL = f"""
WITH json_input AS (SELECT * FROM inbox_files), {JSON_SALES_CTE_SQL}
SELECT * FROM json_sales
"""

INBOX_ONCE_CTE_SQL = f"""
first_files AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at) AS rn
                 FROM inbox_files WHERE suffix(file_name, '.csv') OR suffix(file_name, '.json')) WHERE rn = 1),
csv_input AS (SELECT * FROM first_files), json_input AS (SELECT * FROM first_files),
{CSV_LINES_CTE_SQL}, {JSON_SALES_CTE_SQL},
inbox_once AS (
  SELECT sale_id, city, salesman, amount, event_time, source, file_name, line_no AS pos
  FROM csv_sales WHERE status = 'kept'
  UNION ALL
  SELECT sale_id, city, salesman, amount, event_time, source, file_name, elem_no AS pos FROM json_sales)
"""

SCAN_INBOX_ONCE_SQL = f"""
WITH {INBOX_ONCE_CTE_SQL}
SELECT * FROM inbox_once
"""

FEED_SALES_CTE_SQL = f"""
ok_polls AS (
  SELECT * FROM api_polls WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'ARRAY'),
feed_elems AS (
  SELECT poll_id, polled_at, unnest(generate_series(0, len(els) - 1)) AS elem_no, unnest(els) AS e
  FROM (SELECT *, json_extract(body, '$[*]') AS els FROM ok_polls)),
feed_sales AS (
  SELECT e->>'saleId' AS sale_id,
         coalesce(e->>'city', '') AS city, coalesce(e->>'salesman', '') AS salesman,
         coalesce(CASE WHEN regexp_full_match(trim(e->>'amount'), '{_NUMBER_SQL_RE}')
                       THEN TRY_CAST(trim(e->>'amount') AS DECIMAL(18,6)) END, 0)::DECIMAL(18,6) AS amount,
         CASE WHEN e->>'eventTime' IS NULL THEN polled_at ELSE {iso_timestamp_sql("(e->>'eventTime')")} END AS event_time,
         coalesce(e->>'source', 'WS') AS source,
         poll_id, CAST(elem_no AS INTEGER) AS elem_no, polled_at
  FROM feed_elems
  WHERE e->>'saleId' IS NOT NULL AND NOT regexp_full_match(e->>'saleId', '\\s*')),
feed_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY polled_at, poll_id, elem_no) AS rn
                 FROM feed_sales) WHERE rn = 1)
"""

SCAN_API_SALES_SQL = f"""
WITH {FEED_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, poll_id, elem_no FROM feed_sales
"""

DEDUP_API_SALES_SQL = f"""
WITH {FEED_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source FROM feed_first
"""

UNION_SOURCES_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL}, {INBOX_ONCE_CTE_SQL}, {FEED_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, 'DB' AS origin FROM source_sales
UNION ALL SELECT sale_id, city, salesman, amount, event_time, source, 'FILE' FROM inbox_once
UNION ALL SELECT sale_id, city, salesman, amount, event_time, source, 'HTTP' FROM feed_first
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH u AS ({UNION_SOURCES_SQL})
SELECT origin, sale_id, reason FROM (
  SELECT origin, sale_id, CASE
      WHEN sale_id IS NULL OR regexp_full_match(sale_id, '\\s*') OR length(sale_id) > 64 THEN 'sale_id'
      WHEN city IS NULL OR length(city) > 120 THEN 'city'
      WHEN salesman IS NULL OR length(salesman) > 120 THEN 'salesman'
      WHEN length(source) > 32 THEN 'source'
      WHEN amount IS NULL OR abs(amount) >= 10000000000 OR amount <> round(amount, 2) THEN 'amount'
      WHEN event_time IS NULL THEN 'event_time' END AS reason
  FROM u) WHERE reason IS NOT NULL
"""

INSERT_IF_ABSENT_SQL = f"""
WITH {FEED_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, published FROM sales_source
UNION ALL
SELECT sale_id, city, salesman, round(amount, 2)::DECIMAL(12,2), coalesce(event_time, polled_at),
       CASE WHEN source IS NULL OR source = '' THEN 'DB' ELSE source END, false
FROM feed_first WHERE sale_id NOT IN (SELECT sale_id FROM sales_source)
"""

RECONCILE_OUTBOX_LOG_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL}, {DECODED_SALES_SQL},
l AS (SELECT * FROM source_sales WHERE starts_with(sale_id, 'db-')),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY log_time, log_partition, log_offset) AS rn
                     FROM decoded WHERE starts_with(sale_id, 'db-')) WHERE rn = 1),
j AS (SELECT coalesce(l.sale_id, r.sale_id) AS sale_id, l.sale_id IS NOT NULL AS in_l, r.sale_id IS NOT NULL AS in_r,
             list_filter([CASE WHEN l.city IS DISTINCT FROM r.city THEN 'city' END,
                          CASE WHEN l.salesman IS DISTINCT FROM r.salesman THEN 'salesman' END,
                          CASE WHEN l.amount IS DISTINCT FROM r.amount THEN 'amount' END,
                          CASE WHEN l.event_time IS DISTINCT FROM r.event_time THEN 'event_time' END,
                          CASE WHEN l.source IS DISTINCT FROM r.source THEN 'source' END], lambda x: x IS NOT NULL) AS d
      FROM l FULL OUTER JOIN r ON l.sale_id = r.sale_id)
SELECT sale_id, CASE WHEN NOT in_r THEN 'missing' WHEN NOT in_l THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN in_l AND in_r THEN d ELSE []::VARCHAR[] END AS diff_columns
FROM j WHERE NOT in_l OR NOT in_r OR len(d) > 0
"""

REJECTS_BY_REASON_SQL = f"""
WITH csv_input AS (SELECT * FROM inbox_files), {CSV_LINES_CTE_SQL}, {DECODED_SALES_SQL},
http_elems AS (
  SELECT unnest(json_extract(body, '$[*]')) AS e FROM api_polls
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'ARRAY'),
counts AS (
  SELECT 'FILE' AS origin, status AS reason, count(*) AS n FROM csv_sales
  WHERE status NOT IN ('kept', 'header') GROUP BY status
  UNION ALL
  SELECT 'FILE', 'json_root', count(*) FROM inbox_files
  WHERE suffix(file_name, '.json') AND (NOT json_valid(content) OR json_type(content) <> 'ARRAY')
  UNION ALL
  SELECT 'HTTP', 'status', count(*) FROM api_polls WHERE status NOT BETWEEN 200 AND 299
  UNION ALL
  SELECT 'HTTP', 'body', count(*) FROM api_polls
  WHERE status BETWEEN 200 AND 299 AND (NOT json_valid(body) OR json_type(body) <> 'ARRAY')
  UNION ALL
  SELECT 'HTTP', 'blank_id', count(*) FROM http_elems
  WHERE e->>'saleId' IS NULL OR regexp_full_match(e->>'saleId', '\\s*')
  UNION ALL
  SELECT 'LOG', reason, count(*) FROM classified WHERE reason IS NOT NULL GROUP BY reason)
SELECT origin, reason, n FROM counts WHERE n > 0
"""

INGEST_ALL_SOURCES_SQL = f"""
WITH {SCAN_SOURCE_SALES_CTE_SQL}, {INBOX_ONCE_CTE_SQL}, {FEED_SALES_CTE_SQL}
SELECT sale_id, city, salesman, amount, event_time, source, 'DB' AS origin FROM source_sales WHERE NOT published
UNION ALL SELECT sale_id, city, salesman, amount, event_time, source, 'FILE' FROM inbox_once
UNION ALL SELECT sale_id, city, salesman, amount, event_time, source, 'HTTP' FROM feed_first
"""

REPROCESS_ALL_SQL = f"""
WITH {INBOX_ONCE_CTE_SQL}, {FEED_SALES_CTE_SQL},
everything AS (
  SELECT city, salesman, 'DB' AS source, amount::DECIMAL(18,6) AS amount FROM sales_source
  UNION ALL SELECT city, salesman, source, amount FROM inbox_once
  UNION ALL SELECT city, salesman, source, amount FROM feed_first),
totals AS (SELECT city, salesman, source, round(sum(amount), 2)::DECIMAL(14,2) AS total_amount
           FROM everything GROUP BY ALL)
SELECT city, salesman, source, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_amount DESC, salesman, source) AS rn
  FROM totals) WHERE rn = 1
"""
