"""Aggregate reports over the parsed log.

Each function takes DataFrames and returns a DataFrame; none performs I/O.
Groupings are hash aggregates with map-side partial aggregation, so a hot
category, channel or region costs one partial row per task before the
shuffle.  Windows run only over already-aggregated, small-per-key tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long
from trendlake.functions.text import hashtags, iso_duration_seconds, language_tag, normalized_tag_set
from trendlake.functions.time import (
    seconds_between,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_midnight,
    utc_weekday,
)
from trendlake.operators.entries import chart_entries, latest_records, poll_table
from trendlake.operators.parse import parsed_messages
from trendlake.schemas import DEFAULT_TOPIC


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on one key where NULL matches NULL (the NULL category is a real group)."""
    r = right.withColumnRenamed(key, "_rkey")
    joined = left.join(r, left[key].eqNullSafe(r["_rkey"]), how)
    return joined.withColumn(key, F.coalesce(key, "_rkey")).drop("_rkey")


# --- sighting counts ------------------------------------------------------

# Reference SQL (DuckDB) for category_counts over a `video_log` view: one row
# per distinct message of the topic, the category read from UTF-8 text that
# is one JSON object, NULL otherwise.
CATEGORY_COUNTS_SQL = """
WITH messages AS (
    SELECT DISTINCT ON (topic, "partition", "offset") value
    FROM video_log
    WHERE topic = 'trending_videos'
),
texts AS (
    SELECT TRY(decode(value)) AS s FROM messages
)
SELECT CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT'
            THEN json_extract_string(s, '$.snippet.categoryId') END AS categoryId,
       count(*) AS count
FROM texts
GROUP BY 1
"""


def category_counts(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Trending sightings per categoryId over the whole log; NULL is a group.

    Only the category is parsed.  Plan: scan, parse one leaf, drop landing
    copies on (partition, offset), then a partial and a final count.
    """
    parsed = parsed_messages(log, topic, ["snippet.categoryId"])
    return parsed.groupBy("categoryId").agg(F.count("*").alias("count"))


def count_by_category(flat: DataFrame) -> DataFrame:
    """Rows per categoryId of already flattened messages."""
    return flat.groupBy("categoryId").agg(F.count("*").alias("count"))


def category_counts_by_poll(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Chart entries per poll and category: one result snapshot per poll."""
    entries = chart_entries(log, topic, ["snippet.categoryId"])
    polls = poll_table(entries).select("poll_id", "region", "polled_at")
    counts = entries.groupBy("poll_id", "categoryId").agg(F.count("*").alias("entries"))
    return counts.join(polls, "poll_id").select("poll_id", "region", "polled_at", "categoryId", "entries")


def category_avg(snapshots: DataFrame) -> DataFrame:
    """Mean of per-snapshot counts per category over the snapshots it occurs in."""
    return snapshots.groupBy("categoryId").agg(
        F.avg("entries").alias("avg_count"),
        F.count("*").alias("n_polls"),
    )


def result_page(counts: DataFrame, page: int | None = None, size: int = 10) -> DataFrame:
    """Result rows numbered into pages in a repeatable order.

    Order: count descending, then categoryId as text, NULL last among equal
    counts.  The result table has one row per category, so numbering it in a
    single ordered window is cheap.  With `page`, only that page is returned.
    """
    order = Window.orderBy(F.desc("count"), F.asc_nulls_last("categoryId"))
    numbered = counts.select("categoryId", "count", (F.row_number().over(order) - 1).alias("_i"))
    paged = numbered.select(
        "categoryId",
        "count",
        F.floor(F.col("_i") / size).cast("int").alias("page_no"),
        F.pmod(F.col("_i"), F.lit(size)).cast("int").alias("row_no"),
    )
    if page is not None:
        paged = paged.where(F.col("page_no") == page)
    return paged


def distinct_videos_per_category(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct videos (by their latest category) and sightings per category."""
    parsed = parsed_messages(log, topic, ["id", "snippet.categoryId"]).where(F.col("id").isNotNull())
    sightings = parsed.groupBy("categoryId").agg(F.count("*").alias("sightings"))
    latest = parsed.groupBy("id").agg(F.max_by("categoryId", F.struct("offset", "partition")).alias("categoryId"))
    videos = latest.groupBy("categoryId").agg(F.count("*").alias("videos"))
    joined = null_safe_join(sightings, videos, "categoryId", "full")
    return joined.select(
        "categoryId",
        F.coalesce("videos", F.lit(0)).alias("videos"),
        F.coalesce("sightings", F.lit(0)).alias("sightings"),
    )


def category_share_by_region(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each category's share of chart entries per region and UTC day."""
    entries = chart_entries(log, topic, ["snippet.categoryId"])
    counts = entries.groupBy("region", utc_date(F.col("polled_at")).alias("day"), "categoryId").agg(
        F.count("*").alias("entries")
    )
    per_day = Window.partitionBy("region", "day")
    return counts.select(
        "region", "day", "categoryId", "entries", (F.col("entries") / F.sum("entries").over(per_day)).alias("share")
    )


def engagement_by_category(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Like and comment rates per category from each video's latest statistics."""
    latest = latest_records(
        log, topic, ["snippet.categoryId", "statistics.viewCount", "statistics.likeCount", "statistics.commentCount"]
    )
    views = digits_to_long(F.col("viewCount"))
    likes = digits_to_long(F.col("likeCount"))
    comments = digits_to_long(F.col("commentCount"))
    like_ok = likes.isNotNull() & views.isNotNull() & (views > 0)
    comment_ok = comments.isNotNull() & views.isNotNull() & (views > 0)
    return latest.groupBy("categoryId").agg(
        F.count("*").alias("videos"),
        (F.sum(F.when(like_ok, likes)) / F.sum(F.when(like_ok, views))).alias("like_rate"),
        (F.sum(F.when(comment_ok, comments)) / F.sum(F.when(comment_ok, views))).alias("comment_rate"),
    )


def duration_bucket(seconds):
    return (
        F.when(seconds.isNull(), "unknown")
        .when(seconds < 60, "under_1m")
        .when(seconds < 240, "1_4m")
        .when(seconds < 1200, "4_20m")
        .when(seconds < 3600, "20_60m")
        .otherwise("over_1h")
    )


def duration_buckets(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct videos per category and length bucket, from their latest record."""
    latest = latest_records(log, topic, ["snippet.categoryId", "contentDetails.duration"])
    seconds = iso_duration_seconds(F.col("duration"))
    bucketed = latest.select("categoryId", seconds.alias("seconds")).select(
        "categoryId", "seconds", duration_bucket(F.col("seconds")).alias("bucket")
    )
    return bucketed.groupBy("categoryId", "bucket").agg(
        F.count("*").alias("videos"),
        F.avg("seconds").alias("avg_seconds"),
    )


def publish_hour_profile(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Videos per category by UTC weekday (1 = Monday) and hour of publication."""
    latest = latest_records(log, topic, ["snippet.categoryId", "snippet.publishedAt"])
    dated = latest.where(F.col("publishedAt").isNotNull())
    return dated.groupBy(
        "categoryId",
        utc_weekday(F.col("publishedAt")).alias("weekday"),
        utc_hour(F.col("publishedAt")).alias("hour"),
    ).agg(F.count("*").alias("videos"))


# --- per-region chart reports ---------------------------------------------


def language_mix(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Chart entries per region by primary audio language, with shares."""
    entries = chart_entries(log, topic, ["snippet.defaultAudioLanguage"])
    counts = entries.groupBy("region", language_tag(F.col("defaultAudioLanguage")).alias("language")).agg(
        F.count("*").alias("entries")
    )
    return counts.select(
        "region",
        "language",
        "entries",
        (F.col("entries") / F.sum("entries").over(Window.partitionBy("region"))).alias("share"),
    )


def live_broadcast_share(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Live, upcoming and other chart entries per region and UTC day."""
    entries = chart_entries(log, topic, ["snippet.liveBroadcastContent"])
    kind = F.col("liveBroadcastContent")
    live = F.coalesce(kind == "live", F.lit(False))
    upcoming = F.coalesce(kind == "upcoming", F.lit(False))
    return entries.groupBy("region", utc_date(F.col("polled_at")).alias("day")).agg(
        F.count("*").alias("entries"),
        F.count_if(live).alias("live"),
        F.count_if(upcoming).alias("upcoming"),
        F.count_if(~live & ~upcoming).alias("other_or_null"),
    )


def top_channels(log: DataFrame, topic: str = DEFAULT_TOPIC, k: int = 10) -> DataFrame:
    """The k channels with most chart entries per region.

    The rank filter sits right on the window, which Spark plans as a group
    limit applied before the window's shuffle.
    """
    entries = chart_entries(log, topic, ["snippet.channelId", "snippet.channelTitle"])
    entries = entries.where(F.col("channelId").isNotNull())
    per_channel = entries.groupBy("region", F.col("channelId").alias("channel_id")).agg(
        F.count("*").alias("entries"),
        F.count_distinct("video_id").alias("videos"),
        F.max_by("channelTitle", F.struct("polled_at", "poll_id")).alias("channel_title"),
    )
    order = Window.partitionBy("region").orderBy(F.desc("entries"), F.asc("channel_id"))
    ranked = per_channel.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("region", "rank", "channel_id", "channel_title", "entries", "videos")


def channel_concentration(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Channel count, top channel share and Herfindahl index of chart entries per region."""
    entries = chart_entries(log, topic, ["snippet.channelId"])
    per_channel = entries.groupBy("region", "channelId").agg(F.count("*").alias("n"))
    named = F.col("channelId").isNotNull()
    totals = per_channel.groupBy("region").agg(
        F.sum("n").alias("entries"),
        F.count("channelId").alias("channels"),
        F.max(F.when(named, F.col("n"))).alias("top"),
        F.sum(F.when(named, F.pow(F.col("n").cast("double"), 2))).alias("sumsq"),
    )
    return totals.select(
        "region",
        "entries",
        "channels",
        F.coalesce(F.col("top") / F.col("entries"), F.lit(0.0)).alias("top_share"),
        F.coalesce(F.col("sumsq") / F.pow(F.col("entries").cast("double"), 2), F.lit(0.0)).alias("hhi"),
    )


def late_messages(log: DataFrame, topic: str = DEFAULT_TOPIC, late_after_s: float = 600.0) -> DataFrame:
    """Delivery delay of chart messages after their poll, per region and UTC day."""
    entries = chart_entries(log, topic)
    delay = seconds_between(F.col("timestamp"), F.col("polled_at"))
    return (
        entries.select("region", utc_date(F.col("polled_at")).alias("day"), delay.alias("delay"))
        .groupBy("region", "day")
        .agg(
            F.count("*").alias("entries"),
            F.max("delay").alias("max_delay_s"),
            F.count_if(F.col("delay") > late_after_s).alias("late"),
        )
    )


def hourly_category_series(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Chart entries per UTC hour of poll time, region and category."""
    entries = chart_entries(log, topic, ["snippet.categoryId"])
    return entries.groupBy(utc_hour_start(F.col("polled_at")).alias("window_start"), "region", "categoryId").agg(
        F.count("*").alias("entries")
    )


SLIDE = "5 minutes"


def sliding_counts(rows: DataFrame, total: Column) -> DataFrame:
    """The total of rows per category in one-hour windows of their timestamp, one every `SLIDE` from the epoch."""
    return (
        rows.groupBy(F.window("timestamp", "1 hour", SLIDE).alias("w"), "categoryId")
        .agg(total.alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "categoryId", "messages")
    )


def sliding_category_counts(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages per category in one-hour windows sliding every five minutes.

    Messages are counted by five-minute slot first, so only slots are copied into their twelve windows.
    """
    parsed = parsed_messages(log, topic, ["snippet.categoryId"], keep=("partition", "offset", "timestamp"))
    slots = parsed.groupBy(F.window("timestamp", SLIDE)["start"].alias("timestamp"), "categoryId").agg(F.count("*").alias("messages"))
    return sliding_counts(slots, F.sum("messages"))


# --- tags and hashtags ----------------------------------------------------


def video_tag_sets(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each video's normalised tag set and category, from its latest record."""
    latest = latest_records(log, topic, ["snippet.categoryId", "snippet.tags"])
    return latest.select("video_id", "categoryId", normalized_tag_set(F.col("tags")).alias("tags"))


def tag_counts(log: DataFrame, topic: str = DEFAULT_TOPIC, k: int = 20) -> DataFrame:
    """The k most used tags per category by number of videos carrying them."""
    tagged = video_tag_sets(log, topic).select("categoryId", F.explode("tags").alias("tag"))
    counts = tagged.groupBy("categoryId", "tag").agg(F.count("*").alias("videos"))
    order = Window.partitionBy("categoryId").orderBy(F.desc("videos"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("categoryId", "rank", "tag", "videos")


def _pairs(sorted_tags):
    """All pairs (a, b), a before b, of an array holding at least two elements."""
    n = F.size(sorted_tags)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(sorted_tags, i + 1, n - i),
                lambda b: F.struct(F.element_at(sorted_tags, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_pairs(log: DataFrame, topic: str = DEFAULT_TOPIC, min_videos: int = 2) -> DataFrame:
    """Pairs of tags carried together by at least `min_videos` videos, with lift.

    A pair can reach the threshold only if both its tags do, so tags below
    it are dropped before any pair is formed.  Pairs are then formed per
    video from its frequent tags only; the API caps tags per video, so this
    stays linear in the number of videos.
    """
    sets = video_tag_sets(log, topic).where(F.size("tags") > 0).select("video_id", "tags")
    n_videos = sets.select(F.count("*").alias("n"))
    exploded = sets.select("video_id", F.explode("tags").alias("tag"))
    freq = exploded.groupBy("tag").agg(F.count("*").alias("tag_videos"))
    frequent = freq.where(F.col("tag_videos") >= min_videos)
    kept = (
        exploded.join(frequent.select("tag"), "tag", "left_semi")
        .groupBy("video_id")
        .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
        .where(F.size("tags") >= 2)
    )
    pairs = kept.select(F.explode(_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("videos")).where(F.col("videos") >= min_videos)
    fa = frequent.select(F.col("tag").alias("tag_a"), F.col("tag_videos").alias("na"))
    fb = frequent.select(F.col("tag").alias("tag_b"), F.col("tag_videos").alias("nb"))
    joined = counts.join(fa, "tag_a").join(fb, "tag_b")
    return joined.select(
        "tag_a",
        "tag_b",
        "videos",
        (F.col("videos") * n_videos.scalar() / (F.col("na") * F.col("nb"))).alias("lift"),
    )


def description_hashtags(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Hashtags of video descriptions with the videos and chart entries carrying them."""
    latest = latest_records(log, topic, ["snippet.description"])
    tagged = latest.select("video_id", F.explode(hashtags(F.col("description"))).alias("hashtag"))
    entries_per_video = chart_entries(log, topic).groupBy("video_id").agg(F.count("*").alias("n"))
    joined = tagged.join(entries_per_video, "video_id", "left")
    return joined.groupBy("hashtag").agg(
        F.count("*").alias("videos"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries"),
    )


# --- time series ----------------------------------------------------------


def category_count_anomalies(
    log: DataFrame, topic: str = DEFAULT_TOPIC, days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Days on which a category's message count departs from its previous week.

    Daily counts are made dense between the log's first and last UTC day
    (missing days count 0) by exploding each category's day range, then a
    seven-row window gives the previous week's mean and population SD.
    """
    parsed = parsed_messages(log, topic, ["snippet.categoryId"], keep=("partition", "offset", "timestamp"))
    daily = parsed.groupBy("categoryId", utc_date(F.col("timestamp")).alias("day")).agg(F.count("*").alias("n"))
    bounds = daily.select(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = daily.select("categoryId").distinct().select(
        "categoryId",
        F.explode(F.sequence(bounds.select("first").scalar(), bounds.select("last").scalar())).alias("day"),
    )
    dense = grid.join(
        daily.withColumnRenamed("categoryId", "_c").withColumnRenamed("day", "_d"),
        grid["categoryId"].eqNullSafe(F.col("_c")) & (grid["day"] == F.col("_d")),
        "left",
    ).select("categoryId", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("daily"))
    prev = Window.partitionBy("categoryId").orderBy("day").rowsBetween(-days, -1)
    stats = dense.select(
        "categoryId",
        "day",
        "daily",
        F.count("*").over(prev).alias("_k"),
        F.avg("daily").over(prev).alias("mean"),
        F.stddev_pop("daily").over(prev).alias("sd"),
    ).where(F.col("_k") == days)
    z = F.when(F.col("sd") != 0, (F.col("daily") - F.col("mean")) / F.col("sd"))
    return stats.select(
        "categoryId",
        "day",
        "daily",
        "mean",
        "sd",
        z.alias("z"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("flagged"),
    )


def snapshot_history(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Cumulative category counts as of every UTC midnight the log spans.

    Runs are the midnights after the earliest message up to the first one
    after the latest.  A category appears from the first run after its
    first message; its count is the running sum of its daily counts.
    """
    parsed = parsed_messages(log, topic, ["snippet.categoryId"], keep=("partition", "offset", "timestamp"))
    daily = parsed.groupBy("categoryId", utc_date(F.col("timestamp")).alias("day")).agg(F.count("*").alias("n"))
    last_run = daily.select(F.date_add(F.max("day"), 1)).scalar()
    firsts = daily.groupBy("categoryId").agg(F.min("day").alias("first"))
    grid = firsts.select("categoryId", F.explode(F.sequence(F.date_add("first", 1), last_run)).alias("run_day"))
    joined = grid.join(
        daily.withColumnRenamed("categoryId", "_c"),
        grid["categoryId"].eqNullSafe(F.col("_c")) & (F.col("day") == F.date_sub(grid["run_day"], 1)),
        "left",
    )
    running = Window.partitionBy("categoryId").orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        utc_midnight(F.col("run_day")).alias("run_at"),
        "categoryId",
        F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("count"),
    )
