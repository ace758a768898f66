"""What titles tell: the words that fill a day's charts, and what renaming a video does to its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long, parse_json_object
from trendlake.functions.text import folded_text
from trendlake.functions.time import utc_date
from trendlake.operators.catalog import DETAIL_SCHEMA, NEWEST, VIDEO_KIND
from trendlake.operators.entries import chart_entries
from trendlake.schemas import DEFAULT_TOPIC

HOUR_MICROS = 3_600_000_000
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def trending_terms(
    log: DataFrame, topic: str = DEFAULT_TOPIC, least_videos: int = 3, times_usual: int = 3, days_before: int = 7
) -> DataFrame:
    """Words in the titles of a region's charts that are far more common on a day than on the days before.

    A word counts once per video and day, in its normalised lower-case form.  It is
    listed with at least `least_videos` videos and `times_usual` times its average
    over the region's last `days_before` days with charts.  A region's first day
    has nothing to compare with.  Each window holds one word's or region's days.
    """
    charted = chart_entries(log, topic, ["snippet.title"]).select("region", utc_date(F.col("polled_at")).alias("day"), "video_id", "title")
    by_day = Window.partitionBy("region").orderBy("day")
    days = charted.select("region", "day").distinct().withColumn("number", F.row_number().over(by_day))
    # A title that stays on the chart all day is split once.
    words = F.array_distinct(F.regexp_extract_all(folded_text(F.col("title")), F.lit(WORD_PATTERN), F.lit(0)))
    told = charted.distinct().select("region", "day", "video_id", F.explode(words).alias("word")).distinct()
    daily = told.groupBy("region", "day", "word").agg(F.count("*").alias("videos")).join(days, ["region", "day"])
    earlier = Window.partitionBy("region", "word").orderBy("number").rangeBetween(-days_before, -1)
    compared = daily.select(
        "region",
        "day",
        "word",
        "videos",
        F.coalesce(F.sum("videos").over(earlier), F.lit(0)).alias("before"),
        F.least(F.col("number") - 1, F.lit(days_before)).alias("days"),
    )
    usual = F.col("videos") * F.col("days") >= times_usual * F.col("before")
    return compared.where((F.col("days") > 0) & (F.col("videos") >= least_videos) & usual)


def title_change_effect(detail_pages: DataFrame) -> DataFrame:
    """For every change of a video's title, its views per hour under the old title and under the new one.

    A title's span runs from the fetch that brought it to the next change, or to
    the video's last fetch.  A speed is NULL where no time passed or a view count
    is missing.  The windows order one video's fetches.
    """
    pages = detail_pages.where(F.col("http_status") == 200).select(
        "fetch_id", "fetched_at", parse_json_object(F.col("body"), DETAIL_SCHEMA).alias("page")
    )
    items = pages.select("fetch_id", "fetched_at", F.posexplode("page.items").alias("pos", "v"))
    seen = F.struct(F.col("v.snippet.title").alias("title"), digits_to_long(F.col("v.statistics.viewCount")).alias("views"))
    fetches = (
        items.where((F.col("v.kind") == VIDEO_KIND) & F.col("v.id").isNotNull())
        .groupBy(F.col("v.id").alias("video_id"), "fetch_id", "fetched_at")
        .agg(F.min_by(seen, "pos").alias("seen"))
        .select("video_id", "fetch_id", "fetched_at", "seen.title", "seen.views")
    )
    order = Window.partitionBy("video_id").orderBy(*NEWEST)
    point = F.struct(F.unix_micros("fetched_at").alias("at"), "views")
    starts = fetches.select(
        "*",
        point.alias("start"),
        F.last(point).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("final"),
        F.lag(F.struct("title")).over(order).alias("before"),
    ).where(F.col("before").isNull() | ~F.col("title").eqNullSafe(F.col("before.title")))
    end = F.coalesce(F.lead("start").over(order), F.col("final"))
    spans = starts.withColumn("end", end)
    hours = (F.col("end.at") - F.col("start.at")) / F.lit(HOUR_MICROS)
    spans = spans.withColumn("speed", F.when(hours > 0, (F.col("end.views") - F.col("start.views")) / hours))
    return spans.withColumn("old_per_hour", F.lag("speed").over(order)).where("before is not null").select(
        "video_id",
        "fetch_id",
        F.col("fetched_at").alias("changed_at"),
        F.col("before.title").alias("old_title"),
        F.col("title").alias("new_title"),
        "old_per_hour",
        F.col("speed").alias("new_per_hour"),
    )
