"""How charts differ between regions: what trends now, who follows whom, how long videos stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long, trimmed_upper
from trendlake.operators.entries import chart_entries
from trendlake.schemas import DEFAULT_TOPIC

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def current_charts(log: DataFrame, dimension: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The entries of each region's latest poll, with the region's title of their category.

    A first pass over the poll headers finds the latest polls, one row per
    region.  The second keeps only messages of those polls before it shuffles.
    """
    polls = chart_entries(log, topic).groupBy("region").agg(F.max(F.struct("polled_at", "poll_id")).alias("p"))
    latest = polls.select("region", "p.poll_id")
    fields = ["snippet.title", "snippet.channelTitle", "snippet.categoryId", "statistics.viewCount"]
    entries = chart_entries(log, topic, fields, polls=latest.select(F.collect_set("poll_id")).scalar())
    entries = entries.join(latest, ["region", "poll_id"], "left_semi")
    titles = dimension.select(
        F.col("region_code").alias("_region"), F.col("category_id").alias("_category"), F.col("title").alias("category_title")
    )
    known = (trimmed_upper(F.col("region")) == F.col("_region")) & (F.col("categoryId") == F.col("_category"))
    return entries.join(titles, known, "left").select(
        "region",
        F.col("chart_pos").alias("rank"),
        "poll_id",
        "polled_at",
        "video_id",
        "title",
        F.col("channelTitle").alias("channel_title"),
        "category_title",
        digits_to_long(F.col("viewCount")).alias("view_count"),
    )


def region_trend_spread(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """For each pair of regions, how many videos charted in the first before the second, and by how long.

    A video's arrivals, at most one per region, are paired within its own row.
    Pairs are then counted by delay, so the exact median comes from a running
    count over distinct delays.
    """
    arrivals = chart_entries(log, topic).groupBy("video_id", "region").agg(F.min("polled_at").alias("at"))
    spread = arrivals.groupBy("video_id").agg(
        F.collect_list(F.struct("region", F.unix_micros("at").alias("at"))).alias("regions")
    )
    pairs = (
        spread.where(F.size("regions") > 1)
        .select("regions", F.explode("regions").alias("a"))
        .select("a", F.explode("regions").alias("b"))
        .where(F.col("a.region") != F.col("b.region"))
    )
    delays = pairs.groupBy(
        F.col("a.region").alias("leader"), F.col("b.region").alias("follower"), (F.col("b.at") - F.col("a.at")).alias("delay")
    ).agg(F.count("*").alias("n"))
    later = F.when(F.col("delay") > 0, F.col("n")).otherwise(0)
    pair = Window.partitionBy("leader", "follower")
    running = pair.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    counted = delays.select(
        "*", later.alias("later"), F.sum(later).over(running).alias("upto"), F.sum(later).over(pair).alias("total")
    )
    middle = lambda reached: F.min(F.when((F.col("delay") > 0) & reached, F.col("delay")))
    return (
        counted.groupBy("leader", "follower")
        .agg(
            F.sum("later").alias("videos"),
            F.sum("n").alias("shared"),
            middle(2 * F.col("upto") >= F.col("total")).alias("low"),
            middle(2 * F.col("upto") > F.col("total")).alias("high"),
        )
        .where(F.col("videos") > 0)
        .select("leader", "follower", "videos", "shared", ((F.col("low") + F.col("high")) / (2.0 * HOUR_MICROS)).alias("median_hours"))
    )


def chart_survival(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Kaplan-Meier estimate, per region, of the share of videos still charting after so many days.

    A stay is open while its latest poll is the region's latest.  Stays are
    counted by length and latest poll first, so what follows grows with the
    number of polls, not of videos.
    """
    stays = chart_entries(log, topic).groupBy("region", "video_id").agg(
        F.min("polled_at").alias("first"), F.max(F.struct("polled_at", "poll_id")).alias("last")
    )
    length = F.floor((F.unix_micros("last.polled_at") - F.unix_micros("first")) / F.lit(DAY_MICROS)).cast("int")
    lengths = stays.groupBy("region", length.alias("day"), "last").agg(F.count("*").alias("n"))
    newest = lengths.groupBy("region").agg(F.max("last").alias("newest"), F.max("day").alias("longest"))
    ended = F.when(F.col("last") != F.col("newest"), F.col("n")).otherwise(0)
    daily = lengths.join(newest, "region").groupBy("region", "day").agg(F.sum("n").alias("stays"), F.sum(ended).alias("ended"))
    days = newest.select("region", F.explode(F.sequence(F.lit(0), "longest")).alias("day"))
    dense = days.join(daily, ["region", "day"], "left").select(
        "region", "day", F.coalesce("stays", F.lit(0)).alias("stays"), F.coalesce("ended", F.lit(0)).alias("ended")
    )
    onward = Window.partitionBy("region").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = dense.select("region", "day", F.sum("stays").over(onward).alias("at_risk"), "ended")
    return at_risk.select(
        "region", "day", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival")
    )
