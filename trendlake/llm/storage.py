"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlake.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, and return it as read back.

    It lies in the folder that spark.checkpoint.dir names, so losing an
    executor costs no recomputation of what went before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
