"""Intermediate tables that cut a plan and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesboard.plans.storage import save_and_reload
from salesboard.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder.

    What follows reads the written rows, so that several branches don't
    compute them again and a lost executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    return save_and_reload(spark, df, new_run_dir(spark, name))
