"""Regional chart reports and view timelines against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import statistics

import pyarrow.parquet as pq
import pytest

import brute
from helpers import chart_headers, log_rows, video
from trendlake.operators import regions
from trendlake.plans import log_reports
from trendlake.schemas import REGION_CODES

SCALES = ["sf0.01", "odd"]


def latest_polls(entries):
    latest = {}
    for e in entries:
        at = (e["polled_at"], e["poll_id"])
        latest[e["region"]] = max(latest.get(e["region"], at), at)
    return latest


def digits(text):
    text = None if text is None else str(text)
    number = int(text) if text and text.isascii() and text.isdigit() else None
    return number if number is not None and number < 2**63 else None


def category_dimension(tables_dir):
    newest = {}
    for r in pq.read_table(f"{tables_dir}/category_pages.parquet").to_pylist():
        body = json.loads(r["body"]) if r["http_status"] == 200 else {}
        region = (r["region_code"] or "").strip(" ").upper()
        for item in body.get("items") or []:
            key, at = (region, item["id"]), (r["fetched_at"], r["fetch_id"])
            if region in REGION_CODES and (key not in newest or newest[key][0] <= at):
                newest[key] = (at, item["snippet"]["title"])
    return {key: title for key, (_, title) in newest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_current_charts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    entries = list(brute.entries(d).values())
    latest, titles = latest_polls(entries), category_dimension(d)
    want = set()
    for e in entries:
        if latest[e["region"]][1] == e["poll_id"]:
            snippet = e["rec"].get("snippet") or {}
            category = titles.get((e["region"].strip(" ").upper(), snippet.get("categoryId")))
            views = digits((e["rec"].get("statistics") or {}).get("viewCount"))
            want.add((e["region"], e["chart_pos"], e["poll_id"], e["video_id"], snippet.get("title"), snippet.get("channelTitle"), category, views))
    got = [(*r[:3], *r[4:]) for r in log_reports.current_charts(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale", SCALES)
def test_region_trend_spread(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    first = collections.defaultdict(dict)
    for e in brute.entries(d).values():
        seen = first[e["video_id"]]
        seen[e["region"]] = min(seen.get(e["region"], e["polled_at"]), e["polled_at"])
    delays = collections.defaultdict(list)
    for seen in first.values():
        for a in seen:
            for b in seen:
                if a != b:
                    delays[a, b].append((seen[b] - seen[a]).total_seconds() / 3600)
    want = {}
    for pair, hours in delays.items():
        later = [h for h in hours if h > 0]
        if later:
            want[pair] = (len(later), len(hours), pytest.approx(statistics.median(later)))
    assert {tuple(r[:2]): tuple(r[2:]) for r in log_reports.region_trend_spread(spark, d).collect()} == want


def survival_by_hand(entries):
    latest, stays = latest_polls(entries), collections.defaultdict(list)
    for e in entries:
        stays[e["region"], e["video_id"]].append((e["polled_at"], e["poll_id"]))
    lengths = collections.defaultdict(list)
    for (region, _), polls in stays.items():
        lengths[region].append(((max(polls)[0] - min(polls)[0]).days, max(polls) != latest[region]))
    rows = {}
    for region, found in lengths.items():
        survival = 1.0
        for day in range(max(found)[0] + 1):
            at_risk = sum(days >= day for days, _ in found)
            ended = sum(days == day and over for days, over in found)
            survival *= 1 - ended / at_risk
            rows[region, day] = (at_risk, ended, pytest.approx(survival))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_chart_survival(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {tuple(r[:2]): tuple(r[2:]) for r in log_reports.chart_survival(spark, d).collect()}
    assert got == survival_by_hand(list(brute.entries(d).values()))


def test_survival_and_spread_over_days(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    charts = [("FR", 0, "abcd"), ("FR", 1, "abc"), ("BE", 1, "ad"), ("FR", 4, "bcz"), ("BE", 6, "dcb"), ("FR", 6, "c")]
    values, headers, entries = [], [], []
    for poll, (region, day, videos) in enumerate(charts):
        at = start + dt.timedelta(days=day)
        for pos, v in enumerate(videos, 1):
            values.append(video(v))
            headers.append(chart_headers(region, poll, pos, at.isoformat()))
            entries.append({"region": region, "poll_id": poll, "polled_at": at, "video_id": v})
    log = log_rows(spark, values, headers=headers)
    got = {tuple(r[:2]): tuple(r[2:]) for r in regions.chart_survival(log).collect()}
    assert got == survival_by_hand(entries)
    assert got["FR", 6] == (1, 0, pytest.approx(3 / 5 * 2 / 3 * 1 / 2))
    # a and d follow after one day, b and c after six.
    assert [tuple(r) for r in regions.region_trend_spread(log).collect()] == [("FR", "BE", 4, 4, 84.0)]


@pytest.mark.parametrize("scale", SCALES)
def test_video_stats_timeline(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    best = {}

    def see(rec, at, source):
        views = digits((rec.get("statistics") or {}).get("viewCount")) if isinstance(rec, dict) else None
        if views is not None and rec.get("id") is not None:
            key = (rec["id"], at, source)
            best[key] = max(best.get(key, views), views)

    for r in brute.messages(d).values():
        at = brute.header(r, "polled_at")
        at = dt.datetime.fromisoformat(at) if at and brute.ISO.match(at) else r["timestamp"]
        see(brute.parse(r["value"]), at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp(), "log")
    for table, source in (("chart_pages", "chart"), ("detail_pages", "detail")):
        for r in pq.read_table(f"{d}/{table}.parquet").to_pylist():
            body = brute.parse(r["body"].encode()) if r["http_status"] == 200 else None
            at = r["fetched_at"]
            for item in (body or {}).get("items") or []:
                see(item, at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp(), source)
    want, before = {}, {}
    for key in sorted(best):
        want[key] = (best[key], best[key] - before[key[0]] if key[0] in before else None)
        before[key[0]] = best[key]
    rows = log_reports.video_stats_timeline(spark, d).selectExpr(
        "video_id", "unix_micros(observed_at) / 1e6", "source", "view_count", "gained"
    )
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows.collect()} == want
