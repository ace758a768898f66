"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from trendlake.schemas import LOG_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 6, 0, tzinfo=UTC)


def log_rows(spark, values, topic="trending_videos", headers=None, start=0):
    """A log DataFrame with one message per value (bytes, str or dict), offsets from `start`."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v, indent=4).encode()
        elif isinstance(v, str):
            v = v.encode()
        h = headers[i] if headers else None
        rows.append((None, v, topic, 0, start + i, T0 + dt.timedelta(minutes=i), 0, h))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def chart_headers(region, poll_id, chart_pos, polled_at):
    return [
        ("region", region.encode()),
        ("poll_id", str(poll_id).encode()),
        ("chart_pos", str(chart_pos).encode()),
        ("polled_at", polled_at.encode()),
    ]


def video(vid, category="10", channel="ch1", title="a title", **extra):
    snippet = {"categoryId": category, "channelId": channel, "title": title, "publishedAt": "2026-02-01T00:00:00Z"}
    snippet.update(extra.pop("snippet", {}))
    rec = {"kind": "vid#video", "etag": "e", "id": vid, "snippet": snippet, "statistics": {"viewCount": "100"}}
    rec.update(extra)
    return rec
