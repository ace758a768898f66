"""Keyed tables stored in buckets, of which a merge rewrites only those it touches.

A table is a series of versions.  Each holds the buckets that its merge wrote and
a list that names, for every bucket, the version where its current rows lie.  So a
small merge into a large table reads and writes little, and readers skip all
replaced buckets.  A version counts once its list is complete; replaced buckets
stay for readers that began before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.sinks import tables as sink
from trendlake.workspace import stored

PARTS = ("rows", "current")
CURRENT = "bucket INT, version INT, buckets INT"


def _current(spark: SparkSession, root: str) -> tuple[int, dict[int, int], int | None]:
    """The newest version, the version of each bucket, and how many buckets the table has."""
    found = sink.current_version(spark, root, PARTS)
    if not found:
        return 0, {}, None
    rows = spark.read.schema(CURRENT).parquet(found[1] + "/current").collect()
    return found[0], {r["bucket"]: r["version"] for r in rows}, rows[0]["buckets"] if rows else None


def _read(spark: SparkSession, root: str, versions: dict[int, int], only: Iterable[int] | None = None) -> DataFrame | None:
    wanted = versions if only is None else [b for b in only if b in versions]
    paths = [f"{sink.version_path(root, versions[b])}/rows/bucket={b}" for b in wanted]
    return spark.read.parquet(*paths) if paths else None


def read_buckets(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's current rows, or None before its first merge brought any."""
    return _read(spark, root, _current(spark, root)[1])


def merge_buckets(
    fresh: DataFrame, root: str, key: str, reduce: Callable[[DataFrame], DataFrame], buckets: int = 16
) -> list[int]:
    """Merge rows into the table at `root` and return the buckets that were rewritten.

    `reduce` turns old and new rows of some keys into their current ones; it must
    give the same rows when it meets a merged row again.  `buckets` holds for a new
    table; choose it so that one bucket is a fair share for a task.
    """
    spark = fresh.sparkSession
    last, versions, chosen = _current(spark, root)
    bucket = F.pmod(F.xxhash64(key), F.lit(chosen or buckets)).cast("int").alias("bucket")
    fresh = stored(reduce(fresh), "fresh_rows")
    touched = sorted(r["bucket"] for r in fresh.select(bucket).distinct().collect())
    if not touched:
        return []
    before = _read(spark, root, versions, touched)
    merged = reduce(before.unionByName(fresh)) if before else fresh
    path = sink.version_path(root, last + 1)
    merged.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path + "/rows")
    current = versions | dict.fromkeys(touched, last + 1)
    listed = spark.createDataFrame([(b, v, chosen or buckets) for b, v in current.items()], CURRENT)
    listed.coalesce(1).write.mode("overwrite").parquet(path + "/current")
    return touched
