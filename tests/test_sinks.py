"""Stored results: overwrite, incremental merges, history and log appends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from trendlake.operators import catalog
from trendlake.plans import landed_jobs
from trendlake.sinks import tables as sink
from trendlake.sinks.buckets import merge_buckets, read_buckets
from trendlake.tables import read_table


def as_dict(df):
    return {r["categoryId"]: r["count"] for r in df.collect()}


def test_failed_version_is_not_current(spark, scratch):
    root = scratch + "/versions"
    sink.write_next_version(spark.range(3), root, None)
    # A folder without a commit marker, as a failed run would leave it.
    spark.range(5).write.parquet(sink.version_path(root, 2) + "/tmp")
    assert sink.current_version(spark, root)[0] == 1
    assert sink.read_current(spark, root).count() == 3


def same_rows(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_catalog_merges_in_any_order_into_touched_buckets(spark, scratch, odd):
    pages, root = read_table(spark, odd, "detail_pages"), scratch + "/catalog"
    landed_jobs.upsert_video_catalog(pages.where("fetch_id % 2 = 1"), root)
    landed_jobs.upsert_video_catalog(pages.where("fetch_id % 2 = 0"), root)
    merged = landed_jobs.upsert_video_catalog(pages.where("fetch_id % 5 = 0"), root)  # merged before
    assert same_rows(merged, catalog.video_catalog(pages))
    # A merge of few videos rewrites their buckets; one without a video writes nothing.
    few = catalog.detail_fetches(pages).orderBy("video_id").limit(3)
    touched = merge_buckets(few, root, "video_id", catalog.reduce_catalog)
    assert 1 <= len(touched) <= 3
    assert len(os.listdir(sink.version_path(root, 4) + "/rows")) <= 3 * 2 + 2  # with checksums and marker
    assert merge_buckets(few.limit(0), root, "video_id", catalog.reduce_catalog) == []
    assert same_rows(read_buckets(spark, root), catalog.video_catalog(pages))


def test_an_unfinished_merge_is_not_read(spark, scratch):
    root, rows = scratch + "/table", spark.range(20).withColumn("v", F.lit(1))
    newest = lambda df: df.groupBy("id").agg(F.max("v").alias("v"))
    merge_buckets(rows, root, "id", newest, buckets=4)
    rows.withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(sink.version_path(root, 2) + "/rows")
    assert read_buckets(spark, root).count() == 20
    merge_buckets(rows.where("id < 5").withColumn("v", F.lit(7)), root, "id", newest)
    assert {r.id: r.v for r in read_buckets(spark, root).collect()} == {i: 7 if i < 5 else 1 for i in range(20)}
