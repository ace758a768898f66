"""Chart entries and latest video records: the two shapes most reports start from.

A chart entry is a log message of a chart poll: its headers name the region,
the poll, the 1-based chart position and the poll time, and its value parses
to a record with an id.  Landing copies and producer retries of the same
position collapse to one entry, the one with the lowest offset.

Both rollups are `min_by` / `max_by` aggregates.  Spark sorts each task's rows
for them and combines them before the shuffle: a video or poll that holds a large share of
the log costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.payload import header_text, iso_instant, parse_record, utf8_text
from trendlake.operators.parse import field_alias
from trendlake.schemas import (
    DEFAULT_TOPIC,
    HEADER_CHART_POS,
    HEADER_POLL_ID,
    HEADER_POLLED_AT,
    HEADER_REGION,
)
from trendlake.sources.log import topic_messages


def _fields(paths) -> dict[str, str]:
    if isinstance(paths, dict):
        return dict(paths)
    return {field_alias(p): p for p in paths}


def charted_messages(log: DataFrame, topic: str = DEFAULT_TOPIC, paths=()) -> DataFrame:
    """Messages that place a video on a chart, landing copies and retries included.

    Columns: poll_id, chart_pos, region, polled_at, offset, partition,
    timestamp, video_id and one column per requested record path (named by
    its last segment, or by the key when `paths` is a mapping).
    """
    fields = _fields(paths)
    headed = topic_messages(log, topic).select(
        "partition",
        "offset",
        "timestamp",
        "value",
        header_text("headers", HEADER_REGION).alias("region"),
        header_text("headers", HEADER_POLL_ID).try_cast("bigint").alias("poll_id"),
        header_text("headers", HEADER_CHART_POS).try_cast("int").alias("chart_pos"),
        iso_instant(header_text("headers", HEADER_POLLED_AT)).alias("polled_at"),
    )
    headed = headed.where(
        F.col("region").isNotNull()
        & F.col("poll_id").isNotNull()
        & F.col("chart_pos").isNotNull()
        & F.col("polled_at").isNotNull()
    )
    record = parse_record(utf8_text(F.col("value")), ["id", *fields.values()])
    parsed = headed.select(
        "poll_id", "chart_pos", "region", "polled_at", "offset", "partition", "timestamp", record.alias("data")
    )
    return parsed.select(
        "poll_id",
        "chart_pos",
        "region",
        "polled_at",
        "offset",
        "partition",
        "timestamp",
        F.col("data.id").alias("video_id"),
        *(F.col("data." + p).alias(a) for a, p in fields.items()),
    ).where(F.col("video_id").isNotNull())


def chart_entries(log: DataFrame, topic: str = DEFAULT_TOPIC, paths=(), polls: Column | None = None) -> DataFrame:
    """One row per (poll_id, chart_pos): the charted message with the lowest offset.

    With `polls`, a short array of poll ids, other polls are left out before the shuffle.
    """
    fields = _fields(paths)
    flat = charted_messages(log, topic, paths)
    if polls is not None:
        flat = flat.where(F.array_contains(polls, F.col("poll_id")))
    carried = ["region", "polled_at", "offset", "partition", "timestamp", "video_id", *fields]
    first = flat.groupBy("poll_id", "chart_pos").agg(
        F.min_by(F.struct(*carried), F.struct("offset", "partition")).alias("e")
    )
    return first.select("poll_id", "chart_pos", *(F.col("e." + c).alias(c) for c in carried))


def latest_records(log: DataFrame, topic: str = DEFAULT_TOPIC, paths=(), videos: DataFrame | None = None) -> DataFrame:
    """One row per video id: fields of its message with the highest offset, then partition.

    Messages with a NULL id are dropped.  Ids compare exactly.  Columns:
    video_id, offset, partition and one column per requested path.  With
    `videos`, only messages of those ids are reduced.
    """
    fields = _fields(paths)
    record = parse_record(utf8_text(F.col("value")), ["id", *fields.values()])
    parsed = topic_messages(log, topic).select("partition", "offset", record.alias("data"))
    flat = parsed.select(
        F.col("data.id").alias("video_id"),
        "offset",
        "partition",
        *(F.col("data." + p).alias(a) for a, p in fields.items()),
    ).where(F.col("video_id").isNotNull())
    if videos is not None:
        flat = flat.join(videos, "video_id", "left_semi")
    carried = ["offset", "partition", *fields]
    latest = flat.groupBy("video_id").agg(F.max_by(F.struct(*carried), F.struct("offset", "partition")).alias("r"))
    return latest.select("video_id", *(F.col("r." + c).alias(c) for c in carried))


def poll_table(entries: DataFrame) -> DataFrame:
    """One row per poll: region and polled_at of its lowest-offset entry, and its entry count."""
    return entries.groupBy("poll_id").agg(
        F.min_by(F.struct("region", "polled_at"), F.struct("offset", "partition")).alias("p"),
        F.count("*").alias("entries"),
    ).select("poll_id", "p.region", "p.polled_at", "entries")
