"""Token-chain walking over hand-made landed pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "fetch_id BIGINT, poll_id BIGINT, region_code STRING, page_token STRING, fetched_at TIMESTAMP, http_status INT, body STRING"


def page(fid, poll, token, ids, nxt=None, status=200, minute=0, region="FR", total=None):
    body = {"items": [{"id": i, "kind": "vid#video"} for i in ids]}
    if nxt is not None:
        body["nextPageToken"] = nxt
    if total is not None:
        body["pageInfo"] = {"totalResults": total}
    return (fid, poll, region, token, T + dt.timedelta(minutes=minute), status, json.dumps(body))


def test_chart_pages_of_fifty_and_fifty_one(spark):
    from helpers import chart_headers, log_rows, video
    from trendlake.operators import analytics

    values, headers = [], []
    for poll, n in ((1, 50), (2, 51)):
        for pos in range(1, n + 1):
            values.append(video(f"v{poll}_{pos}"))
            headers.append(chart_headers("FR", poll, pos, "2026-03-01T00:00:00Z"))
    pages = analytics.chart_page(log_rows(spark, values, headers=headers)).collect()
    by_poll = {}
    for r in pages:
        by_poll.setdefault(r.poll_id, set()).add((r.page_no, r.has_next))
    assert by_poll[1] == {(0, False)}
    assert by_poll[2] == {(0, True), (1, False)}
