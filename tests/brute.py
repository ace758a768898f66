"""Plain-Python versions of the chart-entry and latest-record rules, for checking."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def parse(value):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def messages(tables_dir, topic="trending_videos"):
    """Distinct messages of the topic: {(partition, offset): row}."""
    out = {}
    for r in pq.read_table(f"{tables_dir}/video_log.parquet").to_pylist():
        if r["topic"] == topic:
            out[(r["partition"], r["offset"])] = r
    return out


def header(r, key):
    for h in r["headers"] or []:
        if h["key"] == key:
            try:
                return h["value"].decode("utf-8")
            except UnicodeDecodeError:
                return None
    return None


def as_int(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def entries(tables_dir):
    """Chart entries: {(poll_id, chart_pos): dict} keeping the lowest offset."""
    best = {}
    for (p, o), r in messages(tables_dir).items():
        region = header(r, "region")
        poll = as_int(header(r, "poll_id"))
        pos = as_int(header(r, "chart_pos"))
        at = header(r, "polled_at")
        if region is None or poll is None or pos is None or at is None or not ISO.match(at):
            continue
        rec = parse(r["value"])
        if rec is None or rec.get("id") is None:
            continue
        key = (poll, pos)
        if key not in best or (o, p) < (best[key]["offset"], best[key]["partition"]):
            best[key] = {
                "poll_id": poll,
                "chart_pos": pos,
                "region": region,
                "polled_at": dt.datetime.fromisoformat(at.replace("Z", "+00:00")),
                "offset": o,
                "partition": p,
                "video_id": rec["id"],
                "rec": rec,
            }
    return best


def latest(tables_dir):
    """Latest record per video id: {id: rec}."""
    best = {}
    for (p, o), r in messages(tables_dir).items():
        rec = parse(r["value"])
        if rec is None or rec.get("id") is None:
            continue
        k = rec["id"]
        if k not in best or (o, p) > best[k][0]:
            best[k] = ((o, p), rec)
    return {k: v[1] for k, v in best.items()}
