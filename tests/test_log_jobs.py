"""Replays, purges and backfills change the log as they say and nothing else."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

import brute
from helpers import T0, video
from trendlake.operators import catalog, reports
from trendlake.plans import landed_jobs, refresh
from trendlake.schemas import DETAIL_PAGE_ROW
from trendlake.tables import read_table


def counts(log):
    return collections.Counter({r["categoryId"]: r["count"] for r in reports.category_counts(log).collect()})


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_is_the_same_in_any_split_and_order(spark, odd, scratch):
    pages = read_table(spark, odd, "detail_pages")
    whole = catalog.snapshot_versions(catalog.title_fetches(pages))
    for batch in ("fetch_id % 3 = 2", "fetch_id % 3 = 0", "fetch_id % 3 = 0", "true", "true"):
        landed_jobs.merge_snapshot_history(pages.where(batch), scratch + "/history")
    assert same_rows(landed_jobs.read_snapshot_history(spark, scratch + "/history"), whole)


def test_late_fetch_splits_a_version(spark, scratch):
    def fetch(i, minute, title):
        body = '{"items": [{"kind": "vid#video", "id": "v", "snippet": {"title": "%s", "categoryId": "1"}}]}' % title
        return (i, "v", T0.replace(minute=minute), 200, body)

    for batch in ([fetch(1, 0, "x"), fetch(3, 20, "x")], [fetch(2, 10, "y")]):
        landed_jobs.merge_snapshot_history(spark.createDataFrame(batch, DETAIL_PAGE_ROW), scratch + "/history")
    rows = landed_jobs.read_snapshot_history(spark, scratch + "/history").orderBy("valid_from")
    got = rows.selectExpr("title", "minute(valid_from)", "minute(valid_to)", "is_current").collect()
    assert [tuple(r) for r in got] == [("x", 0, 10, False), ("y", 10, 20, False), ("x", 20, None, True)]


def test_refresh_publishes_each_chart_item_once(spark, odd, scratch):
    log, pages, root = read_table(spark, odd, "video_log"), read_table(spark, odd, "chart_pages"), scratch + "/refresh"
    regions = ["AU", "IN", "CA", "BR"]
    polls = [r.poll_id for r in landed_jobs.chart_ingest(spark, odd, regions).collect()]
    items = len(polls)
    before = counts(log)

    def run(pages):
        refresh.refresh_report(log, pages, root, regions)
        rows = refresh.read_report(spark, root).collect()
        assert len({r.categoryId for r in rows}) == len(rows)
        return collections.Counter({r.categoryId: r["count"] for r in rows}), sum(r.added for r in rows)

    _, first = run(pages.where(F.col("poll_id") != max(polls)))
    # A run that broke off after writing its messages is repeated whole.
    refresh.published_charts(spark, root).write.parquet(refresh.sink.version_path(root, 2) + "/log")
    total, second = run(pages)
    assert 0 < first < items and first + second == items and sum(total.values()) == sum(before.values()) + items
    assert run(pages) == (total, 0)
    published = refresh.published_charts(spark, root)
    assert published.select("offset").distinct().count() == items == published.select("poll_id", "chart_pos").distinct().count()
