"""Keeping a landed log tidy: copies, compaction and offset coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.payload import parse_record, utf8_text
from trendlake.operators.running import running
from trendlake.schemas import DEFAULT_TOPIC
from trendlake.sources.landed import parsed_pages
from trendlake.sources.log import MESSAGE_KEY, distinct_messages, possible_copies, topic_messages


# Reference SQL (DuckDB) for offset_gaps over a `video_log` view.
OFFSET_GAPS_SQL = """
WITH per_offset AS (
    SELECT topic, "partition", "offset", count(*) AS n, min("timestamp") AS t0, max("timestamp") AS t1
    FROM video_log GROUP BY ALL
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS missing,
       sum(n - 1) AS duplicate_rows, min(t0) AS first_ts, max(t1) AS last_ts
FROM per_offset GROUP BY ALL
"""

# Reference SQL (DuckDB) for log_dedup's copy counts over a `video_log` view.
LOG_DEDUP_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM video_log GROUP BY ALL
"""


def log_dedup(log: DataFrame) -> DataFrame:
    """One row per distinct (topic, partition, offset) with how many landed copies it had.

    Copies are identical, so whole rows are counted.  Only messages that may be
    copies are shuffled with their payload.
    """
    columns = [*MESSAGE_KEY, "timestamp", "key", "value"]
    single, possible = possible_copies(log.select(*columns))
    counted = possible.groupBy(*columns).agg(F.count("*").alias("copies"))
    return single.withColumn("copies", F.lit(1).cast("long")).unionByName(counted)


def log_compaction(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The latest message of each video id, as a compacted topic keyed by video would keep."""
    rows = topic_messages(log, topic).select(
        "partition", "offset", "timestamp", "value", parse_record(utf8_text(F.col("value")), ["id"])["id"].alias("video_id")
    ).where(F.col("video_id").isNotNull())
    latest = rows.groupBy("video_id").agg(
        F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.struct("offset", "partition")).alias("m")
    )
    return latest.select("video_id", "m.partition", "m.offset", "m.timestamp", "m.value")


def removed_videos(detail_pages: DataFrame) -> DataFrame:
    """Videos whose newest answered details request returned no item; failed requests prove nothing."""
    answered = parsed_pages(detail_pages).where("usable").select(
        "video_id", "fetched_at", "fetch_id", (F.size("page.items") == 0).alias("gone")
    )
    newest = answered.groupBy("video_id").agg(F.max(F.struct("fetched_at", "fetch_id", "gone")).alias("r"))
    return newest.where("r.gone").select("video_id", F.col("r.fetched_at").alias("checked_at"))


def messages_of_videos(log: DataFrame, videos: DataFrame) -> DataFrame:
    """Identities of the messages whose record or key names one of the videos, once per video."""
    named = F.array(parse_record(utf8_text(F.col("value")), ["id"])["id"], utf8_text(F.col("key")))
    owners = log.select(*MESSAGE_KEY, F.explode(F.array_distinct(F.array_compact(named))).alias("video_id"))
    return owners.join(videos.select("video_id"), "video_id", "left_semi").distinct()


def offset_gaps(log: DataFrame) -> DataFrame:
    """Offset range, message count, missing offsets and landing copies per topic and partition.

    Two aggregation levels: per offset (folding copies), then per partition,
    both with map-side partial aggregation.
    """
    per_offset = log.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("ts_min"),
        F.max("timestamp").alias("ts_max"),
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count("*").alias("messages"),
        F.sum(F.col("rows") - 1).alias("duplicate_rows"),
        F.min("ts_min").alias("first_ts"),
        F.max("ts_max").alias("last_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        "first_ts",
        "last_ts",
    )


def keyless_chart_recovery(log: DataFrame, topic: str = DEFAULT_TOPIC, gap_seconds: int = 60) -> DataFrame:
    """The chart and rank of each message that an older producer sent without headers.

    That producer appended one chart at a time, in rank order.  A chart ends
    where more than `gap_seconds` pass between two messages or one with headers
    comes between.  A value that repeats the one just before it is a retry and has
    no rank; bad values keep theirs.  Values are compared by digest, and all
    running values are worked out in blocks of offsets.
    """
    messages = topic_messages(log, topic).select(
        "partition",
        "offset",
        "timestamp",
        (F.coalesce(F.size("headers"), F.lit(0)) <= 0).alias("keyless"),
        F.when(F.length("value") > 0, F.sha2("value", 256)).alias("digest"),
        parse_record(utf8_text(F.col("value")), ["id"])["id"].alias("video_id"),
    )
    last = F.struct("offset", F.unix_micros("timestamp").alias("at"), "keyless", "digest")
    rows = distinct_messages(messages).withColumn("_this", last)
    rows = running(rows, "partition", "offset", "_this", "_last", F.max, include_current=False)
    near = F.abs(F.col("_this.at") - F.col("_last.at")) <= gap_seconds * 1_000_000
    follows = F.coalesce(F.col("_last.keyless") & near, F.lit(False))
    retry = follows & F.coalesce(F.col("digest") == F.col("_last.digest"), F.lit(False))
    rows = rows.select("*", (F.col("keyless") & ~follows).alias("_first"), (F.col("keyless") & ~retry).alias("_ranked"))
    rows = running(rows.withColumn("_one", F.col("_ranked").cast("int")), "partition", "offset", "_one", "_count", F.sum)
    start = F.when(F.col("_first"), F.struct("offset", "timestamp", "_count"))
    rows = running(rows.withColumn("_begins", start), "partition", "offset", "_begins", "chart", F.max)
    return rows.where("_ranked").select(
        "partition",
        "offset",
        F.col("chart.offset").alias("chart_offset"),
        F.col("chart.timestamp").alias("chart_at"),
        (F.col("_count") - F.col("chart._count") + 1).cast("int").alias("rank"),
        "video_id",
    )
