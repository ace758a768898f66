"""Video catalogue, search hits and category dimension from landed responses.

The newest fetch wins everywhere: per key the row with the greatest
(fetched_at, fetch_id), a total order, so merging inputs in any split or
order gives the same table.  Reductions are `max_by` aggregates, combined
in each task before the shuffle; joins between hits and the catalogue are
equi-joins on the video id that Spark plans by size at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from trendlake.functions.payload import (
    digits_to_long,
    iso_instant,
    parse_json_object,
    trimmed_upper,
)
from trendlake.schemas import REGION_CODES, VIDEO_RECORD, record_schema

# Kind of a video resource, as the API labels it in search hits and details.
VIDEO_KIND = "vid#video"

SEARCH_SCHEMA = "items ARRAY<STRUCT<id: STRUCT<kind: STRING, videoId: STRING>>>"

DETAIL_SCHEMA = (
    "items ARRAY<STRUCT<kind: STRING, id: STRING, "
    "snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, categoryId: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>"
)

CATEGORY_SCHEMA = "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, assignable: BOOLEAN>>>"

CATALOG_COLUMNS = (
    "video_id",
    "fetch_id",
    "fetched_at",
    "title",
    "channel_id",
    "category_id",
    "published_at",
    "view_count",
    "like_count",
    "comment_count",
)

NEWEST = ("fetched_at", "fetch_id")


# --- search hits ----------------------------------------------------------


def search_hits(search_pages: DataFrame) -> DataFrame:
    """Video hits of usable search responses: category, fetch, 1-based position and id."""
    parsed = search_pages.where(F.col("http_status") == 200).select(
        "fetch_id", "category_id", parse_json_object(F.col("body"), SEARCH_SCHEMA).alias("page")
    )
    hits = parsed.select(
        "fetch_id",
        F.trim("category_id").alias("category_id"),
        F.posexplode("page.items").alias("pos", "item"),
    )
    return hits.where(
        (F.col("item.id.kind") == VIDEO_KIND) & F.col("item.id.videoId").isNotNull()
    ).select(
        "category_id",
        "fetch_id",
        (F.col("pos") + 1).cast("int").alias("hit_pos"),
        F.col("item.id.videoId").alias("video_id"),
    )


def category_search(search_pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Video hits per category, optionally the `cap` smallest by video id, fetch and position.

    The cap is a rank filter directly on the window, which Spark runs as a
    per-group limit before the window's shuffle.
    """
    hits = search_hits(search_pages)
    if cap is None:
        return hits
    order = Window.partitionBy("category_id").orderBy("video_id", "fetch_id", "hit_pos")
    return hits.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= cap).drop("_r")


# --- video details --------------------------------------------------------


def detail_fetches(detail_pages: DataFrame) -> DataFrame:
    """One row per video item of each usable detail response, with typed fields.

    The video is the item's id, not the id that was requested.  Responses
    without an item give no rows, so they never delete anything.
    """
    parsed = detail_pages.where(F.col("http_status") == 200).select(
        "fetch_id", "fetched_at", parse_json_object(F.col("body"), DETAIL_SCHEMA).alias("page")
    )
    items = parsed.select("fetch_id", "fetched_at", F.explode("page.items").alias("v")).where(
        (F.col("v.kind") == VIDEO_KIND) & F.col("v.id").isNotNull()
    )
    return items.select(
        F.col("v.id").alias("video_id"),
        "fetch_id",
        "fetched_at",
        F.col("v.snippet.title").alias("title"),
        F.col("v.snippet.channelId").alias("channel_id"),
        F.col("v.snippet.categoryId").alias("category_id"),
        iso_instant(F.col("v.snippet.publishedAt")).alias("published_at"),
        digits_to_long(F.col("v.statistics.viewCount")).alias("view_count"),
        digits_to_long(F.col("v.statistics.likeCount")).alias("like_count"),
        digits_to_long(F.col("v.statistics.commentCount")).alias("comment_count"),
    )


def reduce_catalog(rows: DataFrame) -> DataFrame:
    """One row per video: the newest of the given catalogue rows."""
    carried = [c for c in CATALOG_COLUMNS if c != "video_id"]
    newest = rows.groupBy("video_id").agg(F.max_by(F.struct(*carried), F.struct(*NEWEST)).alias("r"))
    return newest.select("video_id", *(F.col("r." + c).alias(c) for c in carried))


def video_catalog(detail_pages: DataFrame) -> DataFrame:
    """The current catalogue: per video, its newest usable detail fetch."""
    return reduce_catalog(detail_fetches(detail_pages))


def part_projection(detail_pages: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Video records of usable detail responses with only the chosen parts.

    One row per item: fetch_id, item_pos, kind, etag, id, and a struct for each
    part, in the order given.  Other parts are not parsed.  A part that a record
    lacks is NULL, one that records do not have at all is an error.
    """
    offered = [f.name for f in VIDEO_RECORD if isinstance(f.dataType, StructType)]
    unknown = [p for p in parts if p not in offered]
    if unknown or not parts or len(set(parts)) < len(parts):
        raise ValueError(f"parts must be different ones of {offered}, not {list(parts)}")
    columns = ["kind", "etag", "id", *parts]
    page = StructType([StructField("items", ArrayType(record_schema(columns)))])
    parsed = detail_pages.where(F.col("http_status") == 200).select("fetch_id", parse_json_object(F.col("body"), page).alias("page"))
    items = parsed.select("fetch_id", F.posexplode("page.items").alias("pos", "item"))
    return items.select("fetch_id", (F.col("pos") + 1).cast("int").alias("item_pos"), *(F.col("item." + c).alias(c) for c in columns))


def category_details(search_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every search hit with its video's current details, NULL when none landed."""
    hits = search_hits(search_pages)
    details = catalog.select(
        "video_id", "title", F.col("category_id").alias("detail_category_id"), "view_count"
    )
    joined = hits.join(details, "video_id", "left")
    return joined.select(
        "fetch_id", "hit_pos", "category_id", "video_id", "title", "detail_category_id", "view_count"
    )


def category_mismatch(details: DataFrame) -> DataFrame:
    """Hits whose video's current category differs from the searched one (trimmed text)."""
    differs = F.col("detail_category_id").isNotNull() & (
        F.trim("detail_category_id") != F.trim("category_id")
    )
    return details.where(differs).select("fetch_id", "hit_pos", "video_id", "category_id", "detail_category_id")


def search_hit_coverage(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per category: hits with details, hits whose fetches were all empty or failed, hits never fetched."""
    hits = search_hits(search_pages)
    parsed = detail_pages.select(
        "video_id",
        "http_status",
        parse_json_object(F.col("body"), "items ARRAY<STRING>").alias("page"),
    )
    per_video = parsed.groupBy("video_id").agg(
        F.count("*").alias("fetches"),
        F.count_if((F.col("http_status") == 200) & (F.size("page.items") > 0)).alias("with_item"),
    )
    joined = hits.join(per_video, "video_id", "left")
    with_details = F.coalesce(F.col("with_item") > 0, F.lit(False))
    never = F.col("fetches").isNull()
    return joined.groupBy("category_id").agg(
        F.count("*").alias("hits"),
        F.count_if(with_details).alias("with_details"),
        F.count_if(~with_details & ~never).alias("empty_only"),
        F.count_if(never).alias("never_fetched"),
    )


def video_lookup(log: DataFrame, requested: DataFrame, topic: str | None = None) -> DataFrame:
    """Latest logged record of each requested id (exact match); unlogged ids give no row.

    The requested ids are reduced to distinct values and semi-joined first,
    so the per-video reduction only runs over messages of requested videos.
    """
    from trendlake.operators.entries import latest_records
    from trendlake.schemas import DEFAULT_TOPIC

    ids = requested.select("video_id").distinct()
    fields = ["snippet.title", "snippet.channelId", "snippet.categoryId", "statistics.viewCount"]
    found = latest_records(log, topic or DEFAULT_TOPIC, fields, videos=ids)
    return found.select("video_id", "offset", "title", "channelId", "categoryId", "viewCount")


def title_fetches(detail_pages: DataFrame) -> DataFrame:
    """What each usable detail fetch says of a video's title and category."""
    return detail_fetches(detail_pages).select("video_id", "fetch_id", "fetched_at", "title", "category_id").distinct()


def snapshot_versions(fetches: DataFrame) -> DataFrame:
    """Validity intervals of each video's (title, category) from its `title_fetches`.

    Consecutive fetches with equal values (NULL equal to NULL) form one
    version; valid_to is the next version's start.
    """
    order = Window.partitionBy("video_id").orderBy(*NEWEST)
    prev_title = F.lag("title").over(order)
    prev_cat = F.lag("category_id").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(F.col("title").eqNullSafe(prev_title) & F.col("category_id").eqNullSafe(prev_cat))
    flagged = fetches.withColumn("_new", changed.cast("int"))
    numbered = flagged.withColumn(
        "_v", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("video_id", "_v").agg(
        F.min_by(F.struct("fetched_at", "title", "category_id"), F.struct(*NEWEST)).alias("f")
    )
    by_start = Window.partitionBy("video_id").orderBy("_v")
    out = versions.select(
        "video_id",
        F.col("f.fetched_at").alias("valid_from"),
        F.lead("f.fetched_at").over(by_start).alias("valid_to"),
        F.col("f.title").alias("title"),
        F.col("f.category_id").alias("category_id"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


# --- category dimension ---------------------------------------------------


def category_responses(category_pages: DataFrame) -> DataFrame:
    """Usable category-list responses of known regions, with their items."""
    parsed = category_pages.where(F.col("http_status") == 200).select(
        "fetch_id",
        "fetched_at",
        trimmed_upper(F.col("region_code")).alias("region_code"),
        parse_json_object(F.col("body"), CATEGORY_SCHEMA)["items"].alias("items"),
    )
    return parsed.where(F.col("region_code").isin(*REGION_CODES) & F.col("items").isNotNull())


def category_items(responses: DataFrame) -> DataFrame:
    """Items of category-list responses, the last item of a repeated id kept."""
    items = responses.select("fetch_id", "fetched_at", "region_code", F.posexplode("items").alias("pos", "it"))
    items = items.where(F.col("it.id").isNotNull())
    last = items.groupBy("fetch_id", "fetched_at", "region_code", F.col("it.id").alias("category_id")).agg(
        F.max_by(F.struct(F.col("it.snippet.title").alias("title"), F.col("it.snippet.assignable").alias("assignable")), "pos").alias("x")
    )
    return last.select("fetch_id", "fetched_at", "region_code", "category_id", "x.title", "x.assignable")


def category_titles(category_pages: DataFrame) -> DataFrame:
    """Id-to-title mapping of each region's newest category list, as rows and as a map.

    A region whose newest list is empty has no rows.
    """
    newest = category_responses(category_pages).groupBy("region_code").agg(
        F.max(F.struct(*NEWEST, "items")).alias("r")
    )
    chosen = category_items(newest.select("region_code", "r.fetched_at", "r.fetch_id", "r.items"))
    maps = chosen.groupBy("region_code").agg(
        F.map_from_entries(F.collect_list(F.struct("category_id", "title"))).alias("titles")
    )
    return chosen.join(maps, "region_code").select("region_code", "category_id", "title", "titles")


def category_dimension(category_pages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current title and assignable flag per region and category; newer fetches win."""
    items = category_items(category_responses(category_pages)).select(
        "region_code", "category_id", "title", "assignable", "fetched_at", "fetch_id"
    )
    if current is not None:
        items = current.select("region_code", "category_id", "title", "assignable", "fetched_at", "fetch_id").unionByName(items)
    newest = items.groupBy("region_code", "category_id").agg(
        F.max_by(F.struct("title", "assignable", "fetched_at", "fetch_id"), F.struct(*NEWEST)).alias("r")
    )
    return newest.select("region_code", "category_id", "r.title", "r.assignable", "r.fetched_at", "r.fetch_id")


def counts_with_titles(counts: DataFrame, dimension: DataFrame, region: str = "FR") -> DataFrame:
    """Category counts with the region's current title; counts are never dropped or repeated."""
    if region not in REGION_CODES:
        raise ValueError(f"unknown region code: {region!r}")
    titles = dimension.where(F.col("region_code") == region).select(
        F.col("category_id").alias("categoryId"), "title"
    )
    return counts.join(titles, "categoryId", "left").select("categoryId", "title", "count")

