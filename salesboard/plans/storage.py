"""Writing and re-reading the tables a job keeps."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def save(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the stored table (lineage cut at the write)."""
    save(df, path, mode, partition_by)
    return spark.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
