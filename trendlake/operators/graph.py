"""Channels that trend together, as connected components.

Two channels are linked when both hold a top-ten entry of the same poll.
Rather than forming every channel pair of a poll, the graph is kept
bipartite (poll to channel) and labels propagate across it: each poll takes
the least label of its channels, each channel the least label of its polls,
until nothing changes.  Every round is two aggregations over the edge list
and is checkpointed, so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.entries import chart_entries
from trendlake.schemas import DEFAULT_TOPIC
from trendlake.workspace import cut_lineage


def cotrend_edges(log: DataFrame, topic: str = DEFAULT_TOPIC, top: int = 10) -> DataFrame:
    """Distinct (poll_id, channel_id) of entries ranked `top` or better."""
    entries = chart_entries(log, topic, ["snippet.channelId"])
    return (
        entries.where((F.col("chart_pos") <= top) & F.col("channelId").isNotNull())
        .select("poll_id", F.col("channelId").alias("channel_id"))
        .distinct()
    )


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Least channel id of each channel's component over a poll-channel edge list."""
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select("channel_id").distinct().withColumn("component", F.col("channel_id")))
    while True:
        poll_labels = edges.join(labels, "channel_id").groupBy("poll_id").agg(F.min("component").alias("poll_label"))
        offered = edges.join(poll_labels, "poll_id").groupBy("channel_id").agg(F.min("poll_label").alias("offer"))
        updated = labels.join(offered, "channel_id", "left").select(
            "channel_id",
            F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.coalesce(F.col("offer") < F.col("component"), F.lit(False))).alias("_changed"),
        )
        # A channel also takes its label's own label, so long chains halve each round.
        onward = updated.select(F.col("channel_id").alias("component"), F.col("component").alias("onward"))
        updated = updated.join(onward, "component").select(
            "channel_id", F.col("onward").alias("component"), (F.col("_changed") | (F.col("onward") < F.col("component"))).alias("_changed")
        )
        updated = cut_lineage(updated)
        changed = updated.where("_changed").limit(1).count() > 0
        labels = updated.drop("_changed")
        if not changed:
            return labels


def channel_cotrend_components(log: DataFrame, topic: str = DEFAULT_TOPIC, top: int = 10) -> DataFrame:
    """Each top-ten channel with its component's least channel id and the component's size."""
    labels = bipartite_components(cotrend_edges(log, topic, top))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("channel_id", "component", "size")
