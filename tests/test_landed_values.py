"""Reports on landed search, detail and category responses against plain-Python versions."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
import pytest

import brute
from trendlake.operators import catalog
from trendlake.plans import landed_jobs, log_reports

SCALES = ["sf0.01", "odd"]


def responses(tables_dir, table):
    """Landed rows with their body parsed, None unless it is one JSON object."""
    for r in pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist():
        yield {**r, "page": brute.parse(r["body"].encode())}


def items(r):
    found = (r["page"] or {}).get("items") if r["http_status"] == 200 else None
    return found if isinstance(found, list) else None


def search_hits(tables_dir):
    for r in responses(tables_dir, "search_pages"):
        for pos, item in enumerate(items(r) or [], 1):
            if item["id"].get("kind") == "vid#video" and item["id"].get("videoId") is not None:
                yield r["category_id"].strip(" "), r["fetch_id"], pos, item["id"]["videoId"]


def newest_details(tables_dir):
    newest = {}
    for r in responses(tables_dir, "detail_pages"):
        for item in items(r) or []:
            at = (r["fetched_at"], r["fetch_id"])
            if item.get("kind") == "vid#video" and (item["id"] not in newest or newest[item["id"]][0] < at):
                newest[item["id"]] = (at, item)
    return {vid: item for vid, (_, item) in newest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_search_reports(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    hits, details = list(search_hits(d)), newest_details(d)
    assert sorted(map(tuple, landed_jobs.category_search(spark, d).collect())) == sorted(hits)
    capped = landed_jobs.category_search(spark, d, cap=3).collect()
    by_category = collections.defaultdict(list)
    for category, fetch, pos, vid in hits:
        by_category[category].append((vid, fetch, pos))
    assert {(r.category_id, r.video_id, r.fetch_id, r.hit_pos) for r in capped} == {
        (c, *hit) for c, found in by_category.items() for hit in sorted(found)[:3]
    }
    want = {}
    for category, fetch, pos, vid in hits:
        snippet = details[vid]["snippet"] if vid in details else {}
        want[fetch, pos] = (category, vid, snippet.get("title"), snippet.get("categoryId"))
    assert {tuple(r[:2]): tuple(r[2:6]) for r in landed_jobs.category_details(spark, d).collect()} == want

    fetched = collections.defaultdict(list)
    for r in responses(d, "detail_pages"):
        fetched[r["video_id"]].append(bool(items(r)))
    coverage = collections.defaultdict(lambda: [0, 0, 0, 0])
    for category, _, _, vid in hits:
        kind = 3 if vid not in fetched else 1 if any(fetched[vid]) else 2
        coverage[category][0] += 1
        coverage[category][kind] += 1
    assert {r[0]: list(r[1:]) for r in landed_jobs.search_hit_coverage(spark, d).collect()} == coverage


def test_category_mismatch_compares_trimmed_text(spark):
    rows = [(1, 1, " 10", "a", "10"), (1, 2, "10", "b", "20"), (1, 3, "10", "c", None)]
    details = spark.createDataFrame(rows, "fetch_id long, hit_pos int, category_id string, video_id string, detail_category_id string")
    assert [r.video_id for r in catalog.category_mismatch(details).collect()] == ["b"]


@pytest.mark.parametrize("scale", SCALES)
def test_landed_items_and_lookups(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pages = list(responses(d, "chart_pages"))
    want = {(r["fetch_id"], pos): item["id"] for r in pages for pos, item in enumerate(items(r) or [], 1)}
    assert {(r.fetch_id, r.item_pos): json.loads(r.item)["id"] for r in landed_jobs.response_items(spark, d).collect()} == want
    assert {r.fetch_id for r in landed_jobs.response_quarantine(spark, d).collect()} == {r["fetch_id"] for r in pages if items(r) is None}
    logged, asked = brute.latest(d), {r["video_id"] for r in responses(d, "detail_pages")}
    found = {r.video_id: r.title for r in log_reports.video_lookup(spark, d).collect()}
    assert found == {v: (rec.get("snippet") or {}).get("title") for v, rec in logged.items() if v in asked}


@pytest.mark.parametrize("scale", SCALES)
def test_title_change_effect(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    fetches = collections.defaultdict(dict)
    for r in responses(d, "detail_pages"):
        for item in items(r) or []:
            if item.get("kind") == "vid#video":
                views = (item.get("statistics") or {}).get("viewCount")
                seen = ((item.get("snippet") or {}).get("title"), int(views) if views is not None and str(views).isdigit() else None)
                fetches[item["id"]].setdefault((r["fetched_at"], r["fetch_id"]), seen)

    def speed(a, b):
        hours = (b[0][0] - a[0][0]).total_seconds() / 3600
        return None if not hours or None in (a[1][1], b[1][1]) else pytest.approx((b[1][1] - a[1][1]) / hours)

    want = {}
    for vid, seen in fetches.items():
        seen = sorted(seen.items(), key=lambda f: f[0])
        starts = [f for k, f in enumerate(seen) if not k or f[1][0] != seen[k - 1][1][0]]
        speeds = [speed(a, b) for a, b in zip(starts, [*starts[1:], seen[-1]])]
        for k in range(1, len(starts)):
            want[vid, starts[k][0][1]] = (starts[k - 1][1][0], starts[k][1][0], speeds[k - 1], speeds[k])
    got = {(r.video_id, r.fetch_id): tuple(r)[3:] for r in log_reports.title_change_effect(spark, d).collect()}
    assert want and got == want
