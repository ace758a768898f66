"""Parsing log messages into video records, and judging them.

A message's value is decoded as UTF-8 and parsed as one JSON object under the
declared record schema.  Anything that is not one complete JSON object gives
a record whose fields are all NULL, so bad messages stay in the counts as the
NULL group instead of disappearing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from trendlake.functions.payload import (
    DIGITS_PATTERN,
    is_json_object,
    parse_json_object,
    parse_record,
    utf8_text,
)
from trendlake.schemas import DEFAULT_TOPIC, FLAT_COLUMNS, VIDEO_RECORD, declared_paths
from trendlake.sources.log import distinct_messages, landed_once, topic_messages

IDENTITY = ("partition", "offset")


def field_alias(path: str) -> str:
    return path.rsplit(".", 1)[-1]


def parsed_messages(
    log: DataFrame,
    topic: str = DEFAULT_TOPIC,
    paths: list[str] | tuple[str, ...] | None = None,
    keep: tuple[str, ...] = IDENTITY,
    flatten: bool = True,
) -> DataFrame:
    """One row per distinct message of the topic with its parsed fields.

    With `paths` only those declared fields are parsed and, when `flatten` is
    set, each becomes a column named after its last path segment, and landing
    copies are removed after narrowing, so the shuffle carries only what the
    caller asked for.  Without `paths` the whole record is kept as the struct
    column `data`.
    """
    record = parse_record(utf8_text(F.col("value")), paths)
    rows = topic_messages(log, topic)
    if not paths:
        # A whole record is as large as its message, so copies go before parsing.
        return landed_once(rows.select("topic", *dict.fromkeys((*IDENTITY, *keep)), "value")).select(*keep, record.alias("data"))
    rows = rows.select(*keep, record.alias("data"))
    if flatten:
        rows = rows.select(*keep, *(F.col("data." + p).alias(field_alias(p)) for p in paths))
    return distinct_messages(rows, [k for k in IDENTITY if k in keep])


def payload_parse(log: DataFrame, topic: str = DEFAULT_TOPIC, schema: StructType = VIDEO_RECORD) -> DataFrame:
    """Every message as one row: partition, offset, and its record under the schema as `data`.

    A message that is not one complete JSON object keeps its row, with a NULL record.
    """
    rows = landed_once(topic_messages(log, topic).select("topic", *IDENTITY, "value"))
    return rows.select(*IDENTITY, parse_json_object(utf8_text(F.col("value")), schema).alias("data"))


def flatten_record(data: str = "data") -> list[Column]:
    """The 24 reported columns of a parsed record, in order; `kind` is dropped."""
    return [F.col(f"{data}.{path}").alias(name) for name, path in FLAT_COLUMNS]


def video_flatten(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message as one row of the 24 flattened columns, keyed by partition and offset."""
    parsed = parsed_messages(log, topic)
    return parsed.select(*IDENTITY, *flatten_record("data"))


# JSON writer options: keep NULL fields and write instants with microseconds.
ENCODE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def encode_record(data: Column) -> Column:
    """One JSON object per record, every declared field present and NULLs written."""
    return F.to_json(data, ENCODE_OPTIONS)


def payload_encode(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Serialise each parsed record back to JSON text; bad messages give no row."""
    parsed = parsed_messages(log, topic)
    return parsed.where(F.col("data").isNotNull()).select(*IDENTITY, encode_record(F.col("data")).alias("json"))


# Rejection reasons, in the order they are checked.
REASONS = (
    "null_value",
    "not_utf8",
    "not_json",
    "no_id",
    "no_category",
    "bad_published",
    "bad_counter",
)


def _judged_schema() -> StructType:
    """The record schema with viewCount as it was sent, text or not."""
    parts = {f.name: f.dataType for f in VIDEO_RECORD}
    counters = [StructField(f.name, VariantType() if f.name == "viewCount" else f.dataType) for f in parts["statistics"]]
    return StructType([StructField(n, StructType(counters) if n == "statistics" else kind) for n, kind in parts.items()])


def judge_messages(log: DataFrame, topic: str = DEFAULT_TOPIC, copies: bool = True) -> DataFrame:
    """Every distinct message with its parsed record and the first reason it is unusable.

    Columns: partition, offset, timestamp, value (raw bytes), data (the parsed
    record), reason (NULL when usable) and ok.  A counter that arrives as a
    JSON number is a bad counter even though the record keeps its digits.
    Each message is parsed once.  `copies` says whether the log may hold landing
    copies, which then are removed first.
    """
    rows = topic_messages(log, topic).select("topic", *IDENTITY, "timestamp", "value")
    if copies:
        rows = landed_once(rows)
    rows = rows.select(*IDENTITY, "timestamp", "value", utf8_text(F.col("value")).alias("_text"))
    d, views = F.col("data"), F.col("data.statistics.viewCount")
    rows = rows.select("*", parse_json_object(F.col("_text"), _judged_schema()).alias("data"))
    view_text = F.try_variant_get(views, "$", "string")
    view_kind = F.schema_of_variant(views)
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "null_value")
        .when(F.col("_text").isNull(), "not_utf8")
        .when(d.isNull(), "not_json")
        .when(d["id"].isNull() | (d["id"] == ""), "no_id")
        .when(d["snippet"]["categoryId"].isNull(), "no_category")
        .when(d["snippet"]["publishedAt"].isNull(), "bad_published")
        .when((view_kind != "VOID") & ((view_kind != "STRING") | ~view_text.rlike(DIGITS_PATTERN)), "bad_counter")
    )
    record = d.withField("statistics.viewCount", view_text)
    return rows.select(*IDENTITY, "timestamp", "value", record.alias("data"), reason.alias("reason")).withColumn(
        "ok", F.col("reason").isNull()
    )


def payload_quarantine(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Verdict per message: ok, or the first reason it was rejected."""
    return judge_messages(log, topic).select(*IDENTITY, "ok", "reason")


def write_validated(judged: DataFrame, path: str, mode: str = "overwrite") -> tuple[str, str]:
    """Write good records and quarantined messages in one pass.

    The output is one table partitioned by `verdict`: `good` rows carry the
    parsed record, `quarantine` rows carry the reason and the raw bytes.  The
    two partition folders are the parsed table and the quarantine table.
    """
    out = judged.select(
        *IDENTITY,
        "timestamp",
        "reason",
        F.when(~F.col("ok"), F.col("value")).alias("value"),
        F.when(F.col("ok"), F.col("data")).alias("data"),
        F.when(F.col("ok"), F.lit("good")).otherwise(F.lit("quarantine")).alias("verdict"),
    )
    out.write.mode(mode).partitionBy("verdict").parquet(path)
    return f"{path}/verdict=good", f"{path}/verdict=quarantine"


DECLARED = frozenset(declared_paths(VIDEO_RECORD))


def _key_paths(text: str) -> set[str]:
    """Dotted names from the top of a JSON object through nested objects, at any depth."""
    found, todo = set(), [("", json.loads(text, strict=False))]
    while todo:
        prefix, value = todo.pop()
        for name, child in value.items():
            found.add(prefix + name)
            if isinstance(child, dict):
                todo.append((f"{prefix}{name}.", child))
    return found


def _undeclared_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (offset, path)
            for offset, text in zip(batch.column(0).to_pylist(), batch.column(1))
            for path in _key_paths(text.as_py()) - DECLARED
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([o for o, _ in rows], pa.int64()), pa.array([p for _, p in rows], pa.string())], names=["offset", "path"]
        )


def schema_drift_fields(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Field paths found in records that the declared schema does not hold.

    Nested objects are walked at any depth; arrays are not entered.  Only values
    that are one complete UTF-8 JSON object are walked, and only undeclared
    paths leave the walk.
    """
    text = utf8_text(F.col("value"))
    rows = distinct_messages(topic_messages(log, topic).select(*IDENTITY, text.alias("text")))
    undeclared = rows.where(is_json_object(F.col("text"))).select("offset", "text").mapInArrow(
        _undeclared_paths, "offset long, path string"
    )
    return undeclared.groupBy("path").agg(
        F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
    )
