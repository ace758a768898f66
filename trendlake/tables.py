"""Reading the landed tables of the feed from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG = "video_log"
CHART_PAGES = "chart_pages"
SEARCH_PAGES = "search_pages"
DETAIL_PAGES = "detail_pages"
CATEGORY_PAGES = "category_pages"
EXPORT_LINES = "export_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
