"""View counts of a video from every place that records them, as one timeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long, header_text, iso_instant, parse_record, utf8_text
from trendlake.schemas import DEFAULT_TOPIC, HEADER_POLLED_AT
from trendlake.sources.landed import parsed_pages
from trendlake.sources.log import topic_messages

OBSERVED = ["id", "statistics.viewCount"]


def _observations(rows: DataFrame, source: str, observed_at: str | Column, text: Column) -> DataFrame:
    at = F.col(observed_at) if isinstance(observed_at, str) else observed_at
    parsed = rows.select(at.alias("observed_at"), parse_record(text, OBSERVED).alias("r"))
    return parsed.select(
        F.col("r.id").alias("video_id"),
        "observed_at",
        F.lit(source).alias("source"),
        digits_to_long(F.col("r.statistics.viewCount")).alias("view_count"),
    ).where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull())


def landed_observations(pages: DataFrame, source: str) -> DataFrame:
    """View counts in the items of usable landed responses, seen when they were fetched."""
    items = parsed_pages(pages).where("usable").select("fetched_at", F.explode("page.items").alias("item"))
    return _observations(items, source, "fetched_at", F.col("item"))


def video_stats_timeline(
    log: DataFrame, chart_pages: DataFrame, detail_pages: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Each video's view counts in order of time, with the gain since the one before.

    Of several counts with the same video, instant and source the greatest
    stands, so repeated rows change nothing.  The window orders one video's
    distinct observations; polls hold a video about once, which keeps any one
    video's share of them small.
    """
    polled_at = F.coalesce(iso_instant(header_text("headers", HEADER_POLLED_AT)), F.col("timestamp"))
    seen = (
        _observations(topic_messages(log, topic), "log", polled_at, utf8_text(F.col("value")))
        .unionByName(landed_observations(chart_pages, "chart"))
        .unionByName(landed_observations(detail_pages, "detail"))
    )
    distinct = seen.groupBy("video_id", "observed_at", "source").agg(F.max("view_count").alias("view_count"))
    order = Window.partitionBy("video_id").orderBy("observed_at", "source")
    return distinct.withColumn("gained", F.col("view_count") - F.lag("view_count").over(order))
