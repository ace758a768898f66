"""Jobs over landed API responses and export files.

Chart polls are reassembled from their pages, detail and category responses
are merged into current tables, and CSV exports are rebuilt into records.
Merging jobs write a new version of their table per run (see
`trendlake.sinks.tables`); the (spark, tables_dir) forms run against a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import catalog, chains, csv_records, reports
from trendlake.sinks import tables as sink
from trendlake.sinks.buckets import merge_buckets, read_buckets
from trendlake.sinks.log import append_to_log, to_log_rows
from trendlake.sources.landed import quarantined_responses
from trendlake.sources.landed import response_items as split_items
from trendlake.tables import (
    CATEGORY_PAGES,
    CHART_PAGES,
    DETAIL_PAGES,
    EXPORT_LINES,
    LOG,
    SEARCH_PAGES,
    read_table,
)
from trendlake.workspace import run_folder

# --- chart pages ----------------------------------------------------------


def response_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_items(read_table(spark, tables_dir, CHART_PAGES))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_responses(read_table(spark, tables_dir, CHART_PAGES))


def region_chart(spark: SparkSession, tables_dir: str, regions=("FR",)) -> DataFrame:
    return chains.region_chart(read_table(spark, tables_dir, CHART_PAGES), regions)


def chart_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.chart_collect(read_table(spark, tables_dir, CHART_PAGES))


def chart_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.chart_completeness(read_table(spark, tables_dir, CHART_PAGES))


def duplicate_chart_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.duplicate_chart_pages(read_table(spark, tables_dir, CHART_PAGES))


def chart_message_headers() -> Column:
    """Headers that place a published chart item: its region, poll, chart position and poll time."""
    polled_at = F.date_format("polled_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    named = {"region": F.col("region_code"), "poll_id": F.col("poll_id"), "chart_pos": F.col("chart_pos"), "polled_at": polled_at}
    return F.array(*(F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value")) for k, v in named.items()))


def ingest_charts(chart_pages: DataFrame, log_path: str, prior_log: DataFrame | None, regions=("FR",)) -> DataFrame:
    """Publish every reachable item of the chosen regions' polls to the log; returns the items.

    Each message carries the poll, its time, region and chart position as headers
    beside the item's JSON text, and no key.  Reached pages without a list of
    items go to a quarantine table beside the log, with the reason.
    """
    items, failed = chains.chart_ingest_items(chart_pages, regions)
    quarantined_responses(failed).write.mode("append").parquet(f"{log_path}_quarantine")
    rows = to_log_rows(items.withColumn("text", F.col("value")), prior_log=prior_log, headers=chart_message_headers())
    append_to_log(rows, log_path)
    return rows.select("poll_id", "region_code", "chart_pos", "video_id", F.col("text").alias("value"))


def chart_ingest(spark: SparkSession, tables_dir: str, regions=("FR",)) -> DataFrame:
    log_path = run_folder(spark, "chart_ingest") + "/log"
    return ingest_charts(read_table(spark, tables_dir, CHART_PAGES), log_path, read_table(spark, tables_dir, LOG), regions)


# --- search and details ---------------------------------------------------


def category_search(spark: SparkSession, tables_dir: str, cap: int | None = None) -> DataFrame:
    return catalog.category_search(read_table(spark, tables_dir, SEARCH_PAGES), cap)


def upsert_video_catalog(detail_pages: DataFrame, root: str) -> DataFrame:
    """Merge landed detail responses into the catalogue stored in buckets at `root`; returns it."""
    fetches = catalog.detail_fetches(detail_pages)
    merge_buckets(fetches, root, "video_id", catalog.reduce_catalog)
    merged = read_buckets(detail_pages.sparkSession, root)
    return catalog.reduce_catalog(fetches) if merged is None else merged


def video_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "video_catalog")
    return upsert_video_catalog(read_table(spark, tables_dir, DETAIL_PAGES), root)


def part_projection(spark: SparkSession, tables_dir: str, parts=("snippet", "statistics")) -> DataFrame:
    """Landed video records with the chosen parts only."""
    return catalog.part_projection(read_table(spark, tables_dir, DETAIL_PAGES), parts)


def category_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = catalog.video_catalog(read_table(spark, tables_dir, DETAIL_PAGES))
    return catalog.category_details(read_table(spark, tables_dir, SEARCH_PAGES), cat)


def category_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_mismatch(category_details(spark, tables_dir))


def search_hit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.search_hit_coverage(
        read_table(spark, tables_dir, SEARCH_PAGES), read_table(spark, tables_dir, DETAIL_PAGES)
    )


HISTORY_PARTS = ("received", "fetches", "history")


def merge_snapshot_history(detail_pages: DataFrame, root: str) -> None:
    """Merge detail fetches not merged before into the title history at `root`.

    A run stores what it read and the whole history of the videos it touched,
    worked out from all their fetches, so a late fetch corrects earlier
    versions.  Histories of other videos are neither read nor written.  A run
    counts once its last part is complete.
    """
    spark = detail_pages.sparkSession
    runs = sink.complete_versions(spark, root, HISTORY_PARTS)
    stored = lambda part: spark.read.parquet(*(f"{sink.version_path(root, v)}/{part}" for v in runs))
    fresh = detail_pages.join(stored("received"), "fetch_id", "left_anti") if runs else detail_pages
    if fresh.isEmpty():
        return
    run = runs[-1] + 1 if runs else 1
    path = sink.version_path(root, run)
    fresh.select("fetch_id").distinct().write.mode("overwrite").parquet(path + "/received")
    catalog.title_fetches(fresh).write.mode("overwrite").parquet(path + "/fetches")
    fetches = touched = spark.read.parquet(path + "/fetches")
    if runs:
        videos = touched.select("video_id").distinct()
        fetches = touched.unionByName(stored("fetches").join(videos, "video_id", "left_semi"))
    history = catalog.snapshot_versions(fetches).withColumn("run", F.lit(run))
    history.write.mode("overwrite").parquet(path + "/history")


def read_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The current history: for each video, what the last run that touched it stored."""
    runs = sink.complete_versions(spark, root, HISTORY_PARTS)
    rows = spark.read.parquet(*(f"{sink.version_path(root, v)}/history" for v in runs))
    last = rows.groupBy("video_id").agg(F.max("run").alias("run"))
    return rows.join(last, ["video_id", "run"], "left_semi").drop("run")


def video_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of titles and categories after one run over all landed details."""
    root = run_folder(spark, "video_snapshot_history")
    merge_snapshot_history(read_table(spark, tables_dir, DETAIL_PAGES), root)
    return read_snapshot_history(spark, root)


# --- categories -----------------------------------------------------------


def category_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_titles(read_table(spark, tables_dir, CATEGORY_PAGES))


def upsert_category_dimension(category_pages: DataFrame, root: str) -> DataFrame:
    """Merge landed category lists into the versioned dimension at `root`; returns it."""
    spark = category_pages.sparkSession
    current = sink.current_version(spark, root)
    previous = spark.read.parquet(current[1]) if current else None
    merged = catalog.category_dimension(category_pages, previous)
    path = sink.write_next_version(merged, root, current[0] if current else None)
    return spark.read.parquet(path)


def category_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "category_dim")
    dim = upsert_category_dimension(read_table(spark, tables_dir, CATEGORY_PAGES), root)
    return dim.select("region_code", "category_id", "title", "assignable", "fetched_at")


def category_counts_titled(spark: SparkSession, tables_dir: str, region: str = "FR") -> DataFrame:
    counts = reports.category_counts(read_table(spark, tables_dir, LOG))
    dim = catalog.category_dimension(read_table(spark, tables_dir, CATEGORY_PAGES))
    return catalog.counts_with_titles(counts, dim, region)


# --- export files ---------------------------------------------------------


def csv_export_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.csv_export_parse(read_table(spark, tables_dir, EXPORT_LINES))


def csv_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.csv_export_quarantine(read_table(spark, tables_dir, EXPORT_LINES))
