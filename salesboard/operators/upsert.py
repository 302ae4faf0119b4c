"""Keyed tables kept current by upserts, stored as a log of batches.

Parquet has no ``MERGE``, so a keyed table is a folder of batches,
``<table>/batch=<id>/``. A batch holds the new absolute value of every key
it changed. Writing a batch overwrites only its own partition, so replaying
a batch is a no-op, and the current table is the value of each key in its
latest batch. ``compact`` writes the table as of a batch into
``<table>_snapshots/batch=<id>/``; reads start from the newest snapshot and
add only the batches after it, so their cost does not grow with history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def replace_by_key(target: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` plus the rows of ``target`` whose key it lacks."""
    kept = target.join(changed.select(*keys), keys, "left_anti")
    return kept.unionByName(changed.select(*target.columns))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str],
                     order: list[str] | None = None) -> DataFrame:
    """``target`` plus the rows whose key it does not hold yet.

    Among new rows the first per key (by ``order``) wins; existing rows are
    never changed, so loading the same rows twice changes nothing.
    """
    value_cols = [c for c in target.columns if c not in keys]
    if order:
        first = rows.groupBy(*keys).agg(
            F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_r"))
    else:
        first = rows.groupBy(*keys).agg(F.first(F.struct(*value_cols)).alias("_r"))
    first = first.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in value_cols])
    new = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def write_batch(changed: DataFrame, table: str, batch_id) -> None:
    """Store one batch of changed rows, replacing an earlier copy of it."""
    (changed.withColumn(BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(table))


def write_batches(changed: DataFrame, table: str) -> None:
    """Store many batches at once; ``changed`` carries its ``batch`` column.

    Rows are first grouped by batch, so each batch folder gets few files; a batch
    too large for one task is split.
    """
    (changed.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(table))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def snapshots_of(table: str) -> str:
    """Folder holding the compacted snapshots of a batch-log table."""
    return f"{table.rstrip('/')}_snapshots"


def _snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(snapshots_of(table))
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _newest(log: DataFrame, keys: list[str], drop_deleted: str | None) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_r"))
    out = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
    if drop_deleted:
        out = out.where(~F.col(drop_deleted)).drop(drop_deleted)
    return out


def current(spark: SparkSession, table: str, keys: list[str],
            drop_deleted: str | None = None, before: int | None = None) -> DataFrame:
    """The table as of its latest batch: each key's row from its newest batch.

    Reads the newest compacted snapshot (if any) and only the batches after
    it, so the cost is bounded by the table size plus the batches since the
    last compaction, not by the whole history. ``before`` ignores batches
    (and snapshots) at or after that id. With ``drop_deleted``, keys whose
    newest row has that boolean column set are removed.
    """
    log = read_batches(spark, table)
    snaps = [i for i in _snapshot_ids(spark, table) if before is None or i < before]
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    if snaps:
        last = snaps[-1]
        snap = spark.read.parquet(f"{snapshots_of(table)}/{BATCH}={last}").withColumn(BATCH, F.lit(last))
        log = snap.unionByName(log.where(F.col(BATCH) > last), allowMissingColumns=True)
    return _newest(log, keys, drop_deleted)


def compact(spark: SparkSession, table: str, keys: list[str], batch_id: int) -> None:
    """Write the table as of ``batch_id`` as a snapshot for later reads.

    The snapshot is built from the previous snapshot and the log only, never
    from the folder it writes, so a replayed batch rewrites it identically.
    Deletion markers are kept, so later reads still drop those keys.
    """
    log = read_batches(spark, table).where(F.col(BATCH) <= batch_id)
    older = [i for i in _snapshot_ids(spark, table) if i < batch_id]
    if older:
        base = spark.read.parquet(f"{snapshots_of(table)}/{BATCH}={older[-1]}").withColumn(BATCH, F.lit(older[-1]))
        log = base.unionByName(log.where(F.col(BATCH) > older[-1]), allowMissingColumns=True)
    snapshot = _newest(log, keys, None)
    snapshot.write.mode("overwrite").parquet(f"{snapshots_of(table)}/{BATCH}={batch_id}")


def absolute_after_batches(deltas: DataFrame, keys: list[str], batch: str,
                           value: str) -> DataFrame:
    """New absolute value of every key changed in each batch.

    ``deltas`` has one row per ``(key, batch)`` with the batch's change. The
    running sum runs over a key's batches, so its window holds one row per
    batch of that key, however many records the batch had.
    """
    upto = Window.partitionBy(*keys).orderBy(batch).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return deltas.withColumn(value, F.sum(value).over(upto))
