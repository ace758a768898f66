"""Where jobs put the tables and checkpoints they make.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, so any executor can read what another wrote and a
lost executor's work is recomputed from durable data.  Only a local session
with no such folder gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared root for job outputs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{shared_root(spark)}/trendlake/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to the shared checkpoint folder and forget its plan.

    Used between iterations of loops, so a lost executor recomputes one step
    from durable data rather than the whole chain.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that later steps read to the shared folder, and return it as read back.

    Its size is then known when Spark plans the joins that use it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
