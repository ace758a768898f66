"""From landed charts to the stored category report in one restartable run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from trendlake.operators import chains, reports
from trendlake.plans.landed_jobs import chart_message_headers
from trendlake.schemas import DEFAULT_TOPIC, LOG_SCHEMA
from trendlake.sinks import tables as sink
from trendlake.sinks.log import LOG_WRITE_COLUMNS, log_ends, to_log_rows
from trendlake.sources.landed import quarantined_responses
from trendlake.tables import CHART_PAGES, LOG, read_table
from trendlake.workspace import run_folder

RUN_PARTS = ("log", "quarantine", "result")


def published_charts(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that complete runs have published, with their poll_id and chart_pos."""
    runs = sink.complete_versions(spark, root, RUN_PARTS)
    places = [StructField("poll_id", LongType()), StructField("chart_pos", IntegerType())]
    schema = StructType([*(LOG_SCHEMA[c] for c in LOG_WRITE_COLUMNS), *places])
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{sink.version_path(root, v)}/log" for v in runs))


def refresh_report(
    log: DataFrame, chart_pages: DataFrame, root: str, regions: Sequence[str] = ("FR",), topic: str = DEFAULT_TOPIC
) -> None:
    """Publish newly landed chart items, recount the whole topic and replace the report.

    `log` is the log without what earlier runs under `root` published.  A run
    writes its messages, the chart pages without items, and the report side by
    side in one folder.  All three count from the moment the last is complete, so
    a run that broke off left nothing, and repeating it loses and doubles nothing.
    """
    spark = log.sparkSession
    runs = sink.complete_versions(spark, root, RUN_PARTS)
    path = sink.version_path(root, (runs[-1] if runs else 0) + 1)
    earlier = published_charts(spark, root)
    items, failed = chains.chart_ingest_items(chart_pages, regions)
    fresh = items.join(earlier.select("poll_id", "chart_pos"), ["poll_id", "chart_pos"], "left_anti")
    before = log.select(*LOG_WRITE_COLUMNS).unionByName(earlier.select(*LOG_WRITE_COLUMNS))
    rows = to_log_rows(fresh, topic, headers=chart_message_headers(), ends=log_ends(before, topic))
    rows = rows.select(*LOG_WRITE_COLUMNS, F.col("poll_id").cast("bigint"), F.col("chart_pos").cast("int"))
    rows.write.mode("overwrite").parquet(path + "/log")
    quarantined_responses(failed).write.mode("overwrite").parquet(path + "/quarantine")

    new = spark.read.schema(rows.schema).parquet(path + "/log").select(*LOG_WRITE_COLUMNS)
    counts = reports.category_counts(before.unionByName(new), topic)
    added = reports.category_counts(new, topic).withColumnRenamed("count", "added")
    report = reports.null_safe_join(counts, added, "categoryId").select("categoryId", "count", F.coalesce("added", F.lit(0)).alias("added"))
    report.write.mode("overwrite").parquet(path + "/result")


def read_report(spark: SparkSession, root: str) -> DataFrame | None:
    """The report of the last complete run: messages per category, and how many of them that run added."""
    current = sink.current_version(spark, root, RUN_PARTS)
    return None if current is None else spark.read.parquet(current[1] + "/result")


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "report_refresh")
    refresh_report(read_table(spark, tables_dir, LOG), read_table(spark, tables_dir, CHART_PAGES), root)
    return read_report(spark, root)
