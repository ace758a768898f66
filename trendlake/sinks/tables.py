"""Result tables: overwrite, scan, append history, and versioned merges.

A result table is a Parquet folder or a JDBC table.  Overwrite replaces rows
and schema; any write failure raises.  Tables that merge new data into old
(catalogues, running counts) are written as numbered versions under one
root: a run reads the newest complete version and writes the next one, so a
failed run leaves the previous version current and readers never see a
half-written table.  A version is complete once Spark's job commit has
written its `_SUCCESS` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace a table's rows and schema with `df`; raises if the write fails.

    For `fmt="jdbc"`, `target` is the table name and `options` must hold the
    connection (`url`, `driver`, credentials).  Spark drops and recreates
    the table, so its schema follows `df`.
    """
    writer = df.write.mode("overwrite")
    if fmt == "jdbc":
        opts = dict(options or {})
        writer.format("jdbc").options(**opts).option("dbtable", target).option("truncate", "false").save()
    else:
        writer.options(**(options or {})).format(fmt).save(target)


def scan_table(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Every row and column of a stored table, unordered."""
    reader = spark.read.options(**(options or {}))
    if fmt == "jdbc":
        return reader.format("jdbc").option("dbtable", target).load()
    return reader.format(fmt).load(target)


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table, never rewriting existing files."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete_versions(spark: SparkSession, root: str, parts: tuple[str, ...] = ("",)) -> list[int]:
    """Numbers of the versions under `root` whose every part has a `_SUCCESS` marker."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        base = f"{root.rstrip('/')}/{name}"
        if all(path_exists(spark, f"{base}/{part}/_SUCCESS".replace("//", "/")) for part in parts):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def current_version(spark: SparkSession, root: str, parts: tuple[str, ...] = ("",)) -> tuple[int, str] | None:
    """(number, path) of the newest complete version, or None for a new table."""
    versions = complete_versions(spark, root, parts)
    if not versions:
        return None
    return versions[-1], version_path(root, versions[-1])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None."""
    found = current_version(spark, root)
    return None if found is None else spark.read.parquet(found[1])


def write_next_version(df: DataFrame, root: str, previous: int | None) -> str:
    """Write `df` as the version after `previous`; it becomes current once committed.

    A folder left at that number by a failed attempt was never committed,
    so it is not current and is replaced.
    """
    path = version_path(root, (previous or 0) + 1)
    df.write.mode("overwrite").parquet(path)
    return path
