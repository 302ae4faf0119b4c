"""Access to the Parquet tables of one input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Timestamps in the input carry no zone and are read as UTC.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so zone-less times mean UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def zoned(df: DataFrame) -> DataFrame:
    """Zone-less timestamp columns as UTC timestamps (a projection only)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                       for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame, timestamps read as UTC."""
    use_utc(spark)
    return zoned(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
