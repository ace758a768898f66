"""Reports checked against DuckDB reference SQL and plain-Python versions."""

from __future__ import annotations

import collections

import duckdb
import pytest

import brute
from trendlake.operators import analytics, log_maintenance, reports
from trendlake.tables import read_table

SCALES = ["sf0.01", "odd"]


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW video_log AS SELECT * FROM '{tables_dir}/video_log.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_category_counts_match_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {r["categoryId"]: r["count"] for r in reports.category_counts(read_table(spark, d, "video_log")).collect()}
    want = dict(duck(d, reports.CATEGORY_COUNTS_SQL))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_offset_gaps_match_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = sorted(
        (r.topic, r.partition, r.min_offset, r.max_offset, r.messages, r.missing, r.duplicate_rows)
        for r in log_maintenance.offset_gaps(read_table(spark, d, "video_log")).collect()
    )
    want = sorted(tuple(r[:7]) for r in duck(d, log_maintenance.OFFSET_GAPS_SQL))
    assert got == want


def test_log_dedup_match_sql(spark, odd):
    got = sorted((r.topic, r.partition, r.offset, r.copies) for r in log_maintenance.log_dedup(read_table(spark, odd, "video_log")).collect())
    assert got == sorted(duck(odd, log_maintenance.LOG_DEDUP_SQL))


@pytest.mark.parametrize("scale", SCALES)
def test_chart_page_and_polls(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ent = brute.entries(d)
    polls = collections.defaultdict(list)
    for (poll, pos), e in ent.items():
        polls[poll].append(e)
    want = set()
    for poll, es in polls.items():
        es.sort(key=lambda e: e["chart_pos"])
        for rank, e in enumerate(es, 1):
            page = (rank - 1) // 50
            want.add((poll, e["region"], page, (rank - 1) % 50, e["video_id"], len(es) > (page + 1) * 50))
    got = {tuple(r) for r in analytics.chart_page(read_table(spark, d, "video_log")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_rank_movements(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ent = brute.entries(d)
    first = {}
    for e in sorted(ent.values(), key=lambda e: e["offset"]):
        first.setdefault(e["poll_id"], e)
    by_region = collections.defaultdict(list)
    for poll, e in first.items():
        by_region[e["region"]].append((e["polled_at"], poll))
    prev = {}
    for region, ps in by_region.items():
        ps.sort()
        for i, (_, poll) in enumerate(ps):
            prev[poll] = ps[i - 1][1] if i else None
    best = {}
    for e in ent.values():
        k = (e["poll_id"], e["video_id"])
        best[k] = min(best.get(k, 10**9), e["chart_pos"])
    want = set()
    for e in ent.values():
        p = prev[e["poll_id"]]
        pr = best.get((p, e["video_id"])) if p is not None else None
        want.add((e["poll_id"], e["chart_pos"], e["region"], e["video_id"], pr, None if pr is None else pr - e["chart_pos"]))
    got = {tuple(r) for r in analytics.rank_movements(read_table(spark, d, "video_log")).collect()}
    assert got == want


def test_distinct_videos_and_engagement(spark, odd):
    log = read_table(spark, odd, "video_log")
    lat = brute.latest(odd)
    videos = collections.Counter((r.get("snippet") or {}).get("categoryId") for r in lat.values())
    got = {r["categoryId"]: r["videos"] for r in reports.distinct_videos_per_category(log).collect()}
    assert {k: v for k, v in got.items() if v} == dict(videos)
    got_e = {r["categoryId"]: r for r in reports.engagement_by_category(log).collect()}
    for cat, n in videos.items():
        assert got_e[cat]["videos"] == n


def test_anomalies_window(spark):
    from helpers import log_rows, video
    import datetime as dt

    log = log_rows(spark, [video(f"v{i}") for i in range(20)])
    day = dt.timedelta(days=1)
    rows = []
    for i, r in enumerate(log.collect()):
        d = r.asDict()
        d["timestamp"] = d["timestamp"] + day * (0 if i < 1 else 8 if i >= 10 else i // 2)
        rows.append(d)
    shifted = spark.createDataFrame(rows, log.schema)
    # Two messages a day for five days, none for three, then ten.
    out = reports.category_count_anomalies(shifted).orderBy("day").collect()
    assert [(r.daily, round(r.z, 2), r.flagged) for r in out] == [(0, -1.58, False), (10, 8.95, True)]
