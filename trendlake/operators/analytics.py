"""Chart analytics: how videos move on, through and across the charts.

All start from chart entries (one per poll and position).  Poll order within
a region comes from a small per-poll table (one row per poll, about 1/200 of
the entries), so the ordered windows run over polls, never over entries.
Comparisons between consecutive polls are equi-joins on (poll, video).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long
from trendlake.functions.time import hours_between, utc_date
from trendlake.operators.entries import chart_entries, poll_table
from trendlake.schemas import DEFAULT_TOPIC

PAGE_SIZE = 50


def poll_sequence(entries: DataFrame) -> DataFrame:
    """Per poll: region, polled_at, its place in the region's poll order and its neighbours.

    Polls of a region are ordered by polled_at, then poll_id.  They are
    numbered within each day, and days within the region, so no task orders all
    polls of a region.
    """
    polls = poll_table(entries).withColumn("day", utc_date(F.col("polled_at")))
    place = F.struct("polled_at", "poll_id")
    across = Window.partitionBy("region").orderBy("day")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    days = polls.groupBy("region", "day").agg(
        F.count("*").alias("n"), F.min(place)["poll_id"].alias("first"), F.max(place)["poll_id"].alias("last")
    )
    days = days.select(
        "region",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.lag("last").over(across).alias("day_before"),
        F.lead("first").over(across).alias("day_after"),
    )
    within = Window.partitionBy("region", "day").orderBy("polled_at", "poll_id")
    numbered = polls.select(
        "*",
        F.row_number().over(within).alias("place"),
        F.lag("poll_id").over(within).alias("lag"),
        F.lead("poll_id").over(within).alias("lead"),
    )
    return numbered.join(days, ["region", "day"]).select(
        "poll_id",
        "region",
        "polled_at",
        (F.col("before") + F.col("place")).alias("seq"),
        F.coalesce("lag", "day_before").alias("prev_poll_id"),
        F.coalesce("lead", "day_after").alias("next_poll_id"),
    )


def chart_page(log: DataFrame, topic: str = DEFAULT_TOPIC, size: int = PAGE_SIZE) -> DataFrame:
    """Every logged chart cut into pages of `size`, with a flag for more pages.

    Rank is the entry's place within its poll by chart_pos; has_next says the
    poll holds an entry beyond the page.  Both come from one window over a poll's
    chart, a few hundred rows.
    """
    chart = Window.partitionBy("poll_id").orderBy("chart_pos")
    ranked = chart_entries(log, topic).select(
        "poll_id",
        "region",
        "video_id",
        F.row_number().over(chart).alias("rank"),
        F.count("*").over(chart.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    page_no = F.floor((F.col("rank") - 1) / size).cast("int")
    return ranked.select(
        "poll_id",
        "region",
        page_no.alias("page_no"),
        F.pmod(F.col("rank") - 1, F.lit(size)).cast("int").alias("item_pos"),
        "video_id",
        (F.col("n") > (page_no + 1) * size).alias("has_next"),
    )


def video_trending_spans(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """First and last sighting, distinct polls and best rank per region and video."""
    entries = chart_entries(log, topic)
    return entries.groupBy("region", "video_id").agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("chart_pos").alias("best_rank"),
    )


def trending_streaks(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Runs of consecutive region polls holding a video, as gaps-and-islands.

    A video's polls in a region, numbered by their place in the region's
    poll order, form a streak while the numbers step by one; the difference
    between that place and the video's own running count is constant within
    a streak and names it.
    """
    entries = chart_entries(log, topic)
    seq = poll_sequence(entries).select("poll_id", "seq", "polled_at")
    seen = entries.select("poll_id", "region", "video_id").distinct()
    seen = seen.join(seq, "poll_id").select("region", "video_id", "seq", "polled_at")
    own = Window.partitionBy("region", "video_id").orderBy("seq")
    islands = seen.withColumn("island", F.col("seq") - F.row_number().over(own))
    return islands.groupBy("region", "video_id", "island").agg(
        F.min("polled_at").alias("start_at"),
        F.max("polled_at").alias("end_at"),
        F.count("*").alias("polls"),
    ).drop("island")


def rank_movements(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each entry's rank change since the region's previous poll (positive means up)."""
    entries = chart_entries(log, topic)
    links = poll_sequence(entries).select("poll_id", "prev_poll_id")
    best = entries.groupBy(F.col("poll_id").alias("prev_poll_id"), "video_id").agg(
        F.min("chart_pos").alias("prev_rank")
    )
    with_prev = entries.select("poll_id", "chart_pos", "region", "video_id").join(links, "poll_id", "left")
    moved = with_prev.join(best, ["prev_poll_id", "video_id"], "left")
    return moved.select(
        "poll_id",
        "chart_pos",
        "region",
        "video_id",
        F.col("prev_rank").cast("int").alias("prev_rank"),
        (F.col("prev_rank") - F.col("chart_pos")).cast("int").alias("change"),
    )


def chart_entries_exits(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Videos entering and leaving each poll's chart relative to the region's previous poll."""
    entries = chart_entries(log, topic)
    seq = poll_sequence(entries)
    sets = entries.select("poll_id", "video_id").distinct()
    links = seq.select("poll_id", "prev_poll_id", "next_poll_id")
    with_links = sets.join(links, "poll_id")
    prev_sets = sets.select(F.col("poll_id").alias("prev_poll_id"), "video_id", F.lit(True).alias("in_prev"))
    next_sets = sets.select(F.col("poll_id").alias("next_poll_id"), "video_id", F.lit(True).alias("in_next"))
    marked = with_links.join(prev_sets, ["prev_poll_id", "video_id"], "left").join(
        next_sets, ["next_poll_id", "video_id"], "left"
    )
    per_poll = marked.groupBy("poll_id").agg(
        F.count("*").alias("videos"),
        F.count_if(F.col("in_prev").isNull()).alias("entered"),
    )
    # A video of poll P missing from P's next poll counts as exited at that next poll.
    exits = (
        marked.where(F.col("next_poll_id").isNotNull() & F.col("in_next").isNull())
        .groupBy(F.col("next_poll_id").alias("poll_id"))
        .agg(F.count("*").alias("exited"))
    )
    return (
        seq.select("poll_id", "region", "polled_at")
        .join(per_poll, "poll_id")
        .join(exits, "poll_id", "left")
        .select(
            "poll_id",
            "region",
            "polled_at",
            "videos",
            "entered",
            F.coalesce("exited", F.lit(0)).cast("bigint").alias("exited"),
        )
    )


def peak_rank_per_video(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Best rank per video, and when, where and in which poll it first reached it."""
    entries = chart_entries(log, topic)
    agg = entries.groupBy("video_id").agg(
        F.min_by(
            F.struct("chart_pos", "polled_at", "region", "poll_id"),
            F.struct("chart_pos", "polled_at", "poll_id"),
        ).alias("p"),
        F.count_distinct("region").alias("regions"),
    )
    return agg.select(
        "video_id",
        F.col("p.chart_pos").alias("peak_rank"),
        F.col("p.polled_at").alias("peak_at"),
        F.col("p.region").alias("peak_region"),
        F.col("p.poll_id").alias("peak_poll_id"),
        "regions",
    )


def time_to_trend(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Hours from publication to a video's first chart sighting."""
    entries = chart_entries(log, topic, ["snippet.publishedAt"])
    first = entries.groupBy("video_id").agg(
        F.min_by(F.struct("polled_at", "publishedAt"), F.struct("polled_at", "poll_id", "chart_pos")).alias("f")
    )
    return first.select(
        "video_id",
        F.col("f.publishedAt").alias("published_at"),
        F.col("f.polled_at").alias("first_polled_at"),
        hours_between(F.col("f.polled_at"), F.col("f.publishedAt")).alias("hours"),
    )


def view_growth(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Views gained per hour between a video's first and last chart sightings."""
    entries = chart_entries(log, topic, ["statistics.viewCount"])
    counted = entries.select(
        "video_id", "polled_at", "poll_id", "chart_pos", digits_to_long(F.col("viewCount")).alias("views")
    ).where(F.col("views").isNotNull())
    order = F.struct("polled_at", "poll_id", "chart_pos")
    span = counted.groupBy("video_id").agg(
        F.min_by(F.struct("views", "polled_at"), order).alias("first"),
        F.max_by(F.struct("views", "polled_at"), order).alias("last"),
    )
    hours = hours_between(F.col("last.polled_at"), F.col("first.polled_at"))
    return span.select(
        "video_id",
        F.col("first.views").alias("first_views"),
        F.col("last.views").alias("last_views"),
        hours.alias("hours"),
        F.when(hours != 0, (F.col("last.views") - F.col("first.views")) / hours).alias("views_per_hour"),
    )


def cross_region_videos(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each charted video with the sorted regions it charted in."""
    entries = chart_entries(log, topic)
    agg = entries.groupBy("video_id").agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.count("*").alias("entries"),
    )
    return agg.select("video_id", "regions", F.size("regions").alias("n_regions"), "entries")


def _region_pairs(regions):
    n = F.size(regions)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(regions, i + 1, F.greatest(n - i, F.lit(1))),
                lambda b: F.struct(F.element_at(regions, i).alias("region_a"), b.alias("region_b")),
            ),
        )
    )


def region_chart_similarity(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Overlap of regions' daily trending sets: shared videos and Jaccard index.

    Videos are first reduced to their set of regions per day, and identical
    sets are counted together.  Pairs are then formed once per distinct
    region set, not per video, so the work grows with the number of
    distinct region combinations rather than with the data.
    """
    entries = chart_entries(log, topic)
    daily = entries.select(utc_date(F.col("polled_at")).alias("day"), "region", "video_id").distinct()
    per_video = daily.groupBy("day", "video_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    combos = per_video.where(F.size("regions") >= 2).groupBy("day", "regions").agg(F.count("*").alias("n"))
    shared = (
        combos.select("day", "n", F.explode(_region_pairs(F.col("regions"))).alias("p"))
        .groupBy("day", "p.region_a", "p.region_b")
        .agg(F.sum("n").alias("shared"))
    )
    sizes = daily.groupBy("day", "region").agg(F.count("*").alias("videos"))
    active = sizes.groupBy("day").agg(F.array_sort(F.collect_list("region")).alias("regions")).where(
        F.size("regions") >= 2
    )
    grid = active.select("day", F.explode(_region_pairs(F.col("regions"))).alias("p")).select(
        "day", "p.region_a", "p.region_b"
    )
    sa = sizes.select("day", F.col("region").alias("region_a"), F.col("videos").alias("na"))
    sb = sizes.select("day", F.col("region").alias("region_b"), F.col("videos").alias("nb"))
    joined = (
        grid.join(shared, ["day", "region_a", "region_b"], "left")
        .join(sa, ["day", "region_a"])
        .join(sb, ["day", "region_b"])
    )
    inter = F.coalesce(F.col("shared"), F.lit(0)).cast("bigint")
    return joined.select(
        "day",
        "region_a",
        "region_b",
        inter.alias("shared"),
        (inter / (F.col("na") + F.col("nb") - inter)).alias("jaccard"),
    )
