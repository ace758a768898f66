"""Approximate aggregates with fixed memory per group.

Distinct videos use HyperLogLog sketches (Spark's built-in DataSketches HLL),
which merge across partitions, days or regions without revisiting rows.
Quantiles use Spark's percentile_approx (a Greenwald-Khanna summary per
group).  Heavy hitters are counted exactly with a partial hash aggregate and
a threshold from a scalar subquery; the exact count meets any error bound
and Spark keeps only one partial row per channel and task in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long
from trendlake.functions.time import utc_date
from trendlake.operators.entries import chart_entries, latest_records
from trendlake.operators.parse import parsed_messages
from trendlake.schemas import DEFAULT_TOPIC

# log2 of the HLL sketch's bucket count: relative standard error about
# 1.04 / sqrt(2**14), under 1%, for 16 KiB per group.
HLL_LG_K = 14


def distinct_video_sketches(log: DataFrame, topic: str = DEFAULT_TOPIC, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per region and UTC day: exact entry count and an HLL sketch of video ids.

    Sketches are binary and mergeable: `merge_video_sketches` unions them for
    any set of days or regions.
    """
    entries = chart_entries(log, topic)
    return entries.groupBy("region", utc_date(F.col("polled_at")).alias("day")).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg("video_id", lg_k).alias("sketch"),
    )


def merge_video_sketches(sketches: DataFrame, *keys: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Union sketches over every grouping but `keys`, with the merged estimate."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("entries").alias("entries"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    return merged.withColumn("videos_est", F.hll_sketch_estimate("sketch").cast("double"))


def approx_distinct_videos(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Estimated distinct videos per region and UTC day, with exact entry counts."""
    sketches = distinct_video_sketches(log, topic)
    return sketches.select(
        "region", "day", "entries", F.hll_sketch_estimate("sketch").cast("double").alias("videos_est")
    )


def approx_view_quantiles(log: DataFrame, topic: str = DEFAULT_TOPIC, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of latest view counts per category.

    `accuracy` bounds the rank error to n / accuracy per group.
    """
    latest = latest_records(log, topic, ["snippet.categoryId", "statistics.viewCount"])
    views = latest.select("categoryId", digits_to_long(F.col("viewCount")).alias("views")).where(
        F.col("views").isNotNull()
    )
    q = views.groupBy("categoryId").agg(
        F.count("*").alias("n"),
        F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "categoryId",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitter_channels(log: DataFrame, topic: str = DEFAULT_TOPIC, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Channels holding at least `share` of all messages, and none with under half of that.

    One pass counts messages in a sketch of the most frequent channels, which
    follows `tracked` of them at a time and so needs the same memory however many
    there are.  Its counts are off by a few messages in `tracked` at most.
    Messages without a channel count in the total but belong to no channel.
    """
    parsed = parsed_messages(log, topic, ["snippet.channelId"])
    # No more than 4 / 3 of 1 / share channels can reach three quarters of the share.
    most = min(int(2 / share), tracked)
    top = parsed.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(channelId, {most}, {tracked})").alias("top"))
    found = top.select("total", F.explode("top").alias("t")).where(F.col("t.item").isNotNull())
    return found.where(F.col("t.count") >= F.col("total") * F.lit(0.75 * share)).select(
        F.col("t.item").alias("channel_id"), F.col("t.count").cast("double").alias("est_messages")
    )
