"""The message log: a Kafka topic, or the same rows landed as Parquet.

A landed log may hold identical copies of a message (a batch landed twice),
so a message is identified by (topic, partition, offset).  A producer retry
repeats a value under a new offset and is a separate message.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import DEFAULT_TOPIC, LOG_COLUMNS
from trendlake.workspace import stored

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A log landed as Parquet with the Kafka source's columns."""
    return spark.read.parquet(path)


def read_kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str | dict[int, int] = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of a Kafka topic from the starting offsets to its current end.

    Needs the Kafka connector on the classpath.  Offsets given per partition
    use the connector's JSON form.
    """
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({topic: {str(p): o for p, o in starting_offsets.items()}})
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def offset_filter(starting_offsets: str | dict[int, int] = "earliest") -> Column:
    """Predicate keeping offsets at or above each partition's start.

    `earliest` keeps everything.  With a per-partition mapping, partitions not
    named start at their earliest offset.  The predicate uses plain columns so
    Parquet min/max statistics can skip row groups below the start.
    """
    if starting_offsets == "earliest" or starting_offsets is None:
        return F.lit(True)
    if not isinstance(starting_offsets, dict):
        raise ValueError("starting_offsets must be 'earliest' or a mapping of partition to offset")
    cond = F.lit(True)
    named = []
    for partition, start in starting_offsets.items():
        named.append(int(partition))
        cond = cond & ((F.col("partition") != int(partition)) | (F.col("offset") >= int(start)))
    return cond


def topic_messages(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rows of one topic.  Copies are not removed here; callers narrow first."""
    return log.where(F.col("topic") == topic)


def log_scan(
    log: DataFrame,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str | dict[int, int] = "earliest",
) -> DataFrame:
    """One row per distinct message of the topic from the starting offsets on.

    Identical re-landed rows appear once; retried values under new offsets
    each appear.  Columns are the log's own, unchanged.
    """
    rows = topic_messages(log, topic).where(offset_filter(starting_offsets))
    return landed_once(rows.select(*LOG_COLUMNS))


#: Offsets that are looked at together when copies are told from other messages.
BLOCK_OFFSETS = 256


def possible_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a log into messages that landed once and those that may have landed again.

    Batches land again as a whole, so copies lie close together.  Blocks of
    neighbouring offsets that hold a copy are found from the identities alone and
    stored.  While that table is small, Spark sends it to every task, and no
    payload is moved to split the log; beyond that size it joins by shuffling.
    """
    block = F.floor(F.col("offset") / BLOCK_OFFSETS).alias("_block")
    repeated = rows.groupBy(*MESSAGE_KEY).count().where("count > 1")
    blocks = stored(repeated.select("topic", "partition", block).distinct(), "repeated_blocks")
    blocked, key = rows.select("*", block), ["topic", "partition", "_block"]
    split = lambda how: blocked.join(blocks, key, how).select(rows.columns)
    return split("left_anti"), split("left_semi")


def landed_once(rows: DataFrame) -> DataFrame:
    """Remove landing copies, shuffling only messages that may be copies with their payload."""
    single, possible = possible_copies(rows)
    return single.unionByName(possible.distinct())


def distinct_messages(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Drop landing copies from rows already narrowed to the needed columns.

    The narrowed rows must include the message identity (`key`, by default
    partition and offset).  Copies of a message are identical in every
    column, so removing whole-row duplicates is exact, and it plans as a
    hash aggregate on the row with no sort and no per-column buffers.
    Narrowing first keeps the shuffle to the few columns a job reads.
    """
    missing = [k for k in (key or ["partition", "offset"]) if k not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the message identity columns {missing}")
    return rows.distinct()
