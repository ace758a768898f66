"""Declared shapes of the trending-video feed.

The video record schema is applied on read: undeclared fields in a payload are
dropped, missing ones are NULL.  Counters stay text because the API sends them
as decimal strings; the jobs that need numbers convert them explicitly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Region codes the chart endpoint accepts.
REGION_CODES = ("US", "GB", "IN", "FR", "CA", "DE", "AU", "BR", "JP", "KR", "BE")

# Topic the chart poller appends to.
DEFAULT_TOPIC = "trending_videos"

# Header keys the newer producer attaches to each chart message.
HEADER_REGION = "region"
HEADER_POLL_ID = "poll_id"
HEADER_CHART_POS = "chart_pos"
HEADER_POLLED_AT = "polled_at"


def _s(name: str, dtype: DataType) -> StructField:
    return StructField(name, dtype, True)


THUMBNAIL = StructType([_s("url", StringType()), _s("width", IntegerType()), _s("height", IntegerType())])

VIDEO_RECORD = StructType(
    [
        _s("kind", StringType()),
        _s("etag", StringType()),
        _s("id", StringType()),
        _s(
            "snippet",
            StructType(
                [
                    _s("publishedAt", TimestampType()),
                    _s("channelId", StringType()),
                    _s("title", StringType()),
                    _s("description", StringType()),
                    _s("thumbnails", StructType([_s("default", THUMBNAIL)])),
                    _s("channelTitle", StringType()),
                    _s("tags", ArrayType(StringType())),
                    _s("categoryId", StringType()),
                    _s("liveBroadcastContent", StringType()),
                    _s("localized", StructType([_s("title", StringType()), _s("description", StringType())])),
                    _s("defaultAudioLanguage", StringType()),
                ]
            ),
        ),
        _s(
            "contentDetails",
            StructType(
                [
                    _s("duration", StringType()),
                    _s("dimension", StringType()),
                    _s("definition", StringType()),
                    _s("caption", StringType()),
                    _s("licensedContent", BooleanType()),
                    _s("contentRating", StringType()),
                    _s("projection", StringType()),
                ]
            ),
        ),
        _s(
            "statistics",
            StructType(
                [
                    _s("viewCount", StringType()),
                    _s("likeCount", StringType()),
                    _s("favoriteCount", StringType()),
                    _s("commentCount", StringType()),
                ]
            ),
        ),
    ]
)

# The 24 reported columns of a flattened record, in order: identity, then the
# three parts lifted one level.  `kind` is dropped.
FLAT_COLUMNS = (
    ("etag", "etag"),
    ("id", "id"),
    *((f.name, f"snippet.{f.name}") for f in VIDEO_RECORD["snippet"].dataType.fields),
    *((f.name, f"contentDetails.{f.name}") for f in VIDEO_RECORD["contentDetails"].dataType.fields),
    *((f.name, f"statistics.{f.name}") for f in VIDEO_RECORD["statistics"].dataType.fields),
)

# Row shape of a message log, as a Kafka source delivers it.
LOG_SCHEMA = StructType(
    [
        _s("key", BinaryType()),
        _s("value", BinaryType()),
        _s("topic", StringType()),
        _s("partition", IntegerType()),
        _s("offset", LongType()),
        _s("timestamp", TimestampType()),
        _s("timestampType", IntegerType()),
        _s(
            "headers",
            ArrayType(StructType([_s("key", StringType()), _s("value", BinaryType())])),
        ),
    ]
)

LOG_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def record_schema(paths: list[str] | tuple[str, ...] | None = None) -> StructType:
    """The declared record schema, pruned to the given dotted leaf or struct paths.

    Passing only the fields a job reads keeps the JSON parser from building
    values nobody uses.  With no paths the whole schema is returned.
    """
    if not paths:
        return VIDEO_RECORD
    return _prune(VIDEO_RECORD, [p.split(".") for p in paths])


def _prune(struct: StructType, paths: list[list[str]]) -> StructType:
    fields = []
    for field in struct.fields:
        wanted = [p[1:] for p in paths if p[0] == field.name]
        if not wanted:
            continue
        if any(len(p) == 0 for p in wanted) or not isinstance(field.dataType, StructType):
            fields.append(field)
        else:
            fields.append(StructField(field.name, _prune(field.dataType, wanted), True))
    unknown = {p[0] for p in paths} - {f.name for f in struct.fields}
    if unknown:
        raise ValueError(f"not a declared record field: {sorted(unknown)}")
    return StructType(fields)


def declared_paths(struct: StructType = VIDEO_RECORD, prefix: str = "") -> list[str]:
    """Every dotted path of the declared schema, parents included."""
    out = []
    for field in struct.fields:
        path = prefix + field.name
        out.append(path)
        if isinstance(field.dataType, StructType):
            out.extend(declared_paths(field.dataType, path + "."))
    return out


# Landed chart-page and detail-response rows, for streaming reads.
CHART_PAGE_ROW = StructType(
    [
        _s("fetch_id", LongType()),
        _s("poll_id", LongType()),
        _s("region_code", StringType()),
        _s("page_token", StringType()),
        _s("fetched_at", TimestampType()),
        _s("http_status", IntegerType()),
        _s("body", StringType()),
    ]
)

DETAIL_PAGE_ROW = StructType(
    [
        _s("fetch_id", LongType()),
        _s("video_id", StringType()),
        _s("fetched_at", TimestampType()),
        _s("http_status", IntegerType()),
        _s("body", StringType()),
    ]
)
