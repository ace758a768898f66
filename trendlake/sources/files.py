"""Text files as rows of physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the files: file_name, line_no from 1, and line without its `\\n`.

    Headers, blank lines and parts of quoted fields are lines like any other, and a
    carriage return stays.  Only a byte-order mark at the start of a file is lost, as
    Spark's text reader skips it.

    Large files are read in splits.  A line's number is its place in the split after
    the lines of the file's earlier splits, which are counted in a first pass.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "_split").agg(F.count("*").alias("_lines"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return lines.join(splits, ["file_name", "_split"]).select("file_name", number.alias("line_no"), "line")
