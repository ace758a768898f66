"""Every row of the log and chart reports against plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import re
import unicodedata

import pytest

import brute
from helpers import chart_headers, log_rows, video
from trendlake.operators import titles
from trendlake.plans import log_reports
from trendlake.schemas import DEFAULT_TOPIC
from trendlake.tables import read_table

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


def text(rec, path):
    for name in path.split("."):
        rec = rec.get(name) if isinstance(rec, dict) else None
    return str(rec) if isinstance(rec, int) else rec


def number(rec, path):
    value = text(rec, path)
    return int(value) if value and re.fullmatch("[0-9]+", value) else None


def instant(value):
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value) if brute.ISO.match(value) else None
    return value and value.replace(tzinfo=value.tzinfo or UTC)


class Log:
    """The parsed log: messages, chart entries and each video's latest record."""

    def __init__(self, tables_dir):
        self.messages = brute.messages(tables_dir)
        self.entries = list(brute.entries(tables_dir).values())
        self.latest = brute.latest(tables_dir)
        for e in self.entries:
            e["category"] = text(e["rec"], "snippet.categoryId")
            e["day"] = e["polled_at"].date()
            e["when"] = (e["polled_at"], e["poll_id"])
            e["delay"] = (instant(self.messages[e["partition"], e["offset"]]["timestamp"]) - e["polled_at"]).total_seconds()
        self.polls = {}
        for e in sorted(self.entries, key=lambda e: (e["offset"], e["partition"])):
            self.polls.setdefault(e["poll_id"], (e["region"], e["polled_at"]))
        self.charts = self.group(lambda e: e["poll_id"], lambda e: e["video_id"])
        self.order = collections.defaultdict(list)
        for poll, (region, at) in sorted(self.polls.items(), key=lambda p: (p[1][1], p[0])):
            self.order[region].append(poll)

    def count(self, *keys):
        return collections.Counter(tuple(e[k] for k in keys) for e in self.entries)

    def group(self, key, value=lambda e: e):
        out = collections.defaultdict(list)
        for e in self.entries:
            out[key(e)].append(value(e))
        return out

    def tags(self):
        for vid, rec in self.latest.items():
            tags = text(rec, "snippet.tags")
            found = {unicodedata.normalize("NFC", t.strip()).lower() for t in tags if t is not None} if isinstance(tags, list) else set()
            yield text(rec, "snippet.categoryId"), found - {""}


def log_scan(log):
    return [(r["key"], r["value"], r["topic"], r["partition"], r["offset"], r["timestamp"], r["timestampType"]) for r in log.messages.values()]


def log_compaction(log):
    newest = {}
    for (p, o), r in log.messages.items():
        vid = (brute.parse(r["value"]) or {}).get("id")
        if vid is not None:
            newest[vid] = max(newest.get(vid, (-1, -1)), (o, p))
    return [(vid, p, o, log.messages[p, o]["timestamp"], log.messages[p, o]["value"]) for vid, (o, p) in newest.items()]


def category_counts_by_poll(log):
    return [(poll, *log.polls[poll], cat, n) for (poll, cat), n in log.count("poll_id", "category").items()]


def category_avg(log):
    found = collections.defaultdict(list)
    for (_, cat), n in log.count("poll_id", "category").items():
        found[cat].append(n)
    return [(cat, sum(ns) / len(ns), len(ns)) for cat, ns in found.items()]


def category_share_by_region(log):
    days = log.count("region", "day")
    return [(r, d, c, n, n / days[r, d]) for (r, d, c), n in log.count("region", "day", "category").items()]


def hourly_category_series(log):
    counts = collections.Counter((e["polled_at"].replace(minute=0, second=0, microsecond=0), e["region"], e["category"]) for e in log.entries)
    return [(*k, n) for k, n in counts.items()]


def sliding_category_counts(log):
    counts = collections.Counter()
    for r in log.messages.values():
        at, step = instant(r["timestamp"]), dt.timedelta(minutes=5)
        start = at - (at - dt.datetime(1970, 1, 1, tzinfo=UTC)) % step
        counts.update((start - k * step, text(brute.parse(r["value"]), "snippet.categoryId")) for k in range(12))
    return [(start, start + HOUR, cat, n) for (start, cat), n in counts.items()]


def language_mix(log):
    tag = lambda e: ((text(e["rec"], "snippet.defaultAudioLanguage") or "").split("-")[0].lower() or None)
    counts, regions = collections.Counter((e["region"], tag(e)) for e in log.entries), log.count("region")
    return [(r, t, n, n / regions[r,]) for (r, t), n in counts.items()]


def live_broadcast_share(log):
    kinds = log.group(lambda e: (e["region"], e["day"]), lambda e: text(e["rec"], "snippet.liveBroadcastContent"))
    return [(*k, len(v), v.count("live"), v.count("upcoming"), len(v) - v.count("live") - v.count("upcoming")) for k, v in kinds.items()]


def late_messages(log):
    delays = log.group(lambda e: (e["region"], e["day"]), lambda e: e["delay"])
    return [(*k, len(v), max(v), sum(x > 600 for x in v)) for k, v in delays.items()]


def channel_concentration(log):
    rows = []
    for region, found in log.group(lambda e: e["region"], lambda e: text(e["rec"], "snippet.channelId")).items():
        shares = [n / len(found) for c, n in collections.Counter(found).items() if c is not None]
        rows.append((region, len(found), len(shares), max(shares, default=0.0), sum(s * s for s in shares) + 0.0))
    return rows


def publish_hour_profile(log):
    counts = collections.Counter()
    for rec in log.latest.values():
        at = instant(text(rec, "snippet.publishedAt"))
        if at:
            at = at.astimezone(UTC)
            counts[text(rec, "snippet.categoryId"), at.isoweekday(), at.hour] += 1
    return [(*k, n) for k, n in counts.items()]


def tag_counts(log):
    counts = collections.Counter((cat, tag) for cat, tags in log.tags() for tag in tags)
    rows = []
    for cat in {c for c, _ in counts}:
        ranked = sorted((-n, tag) for (c, tag), n in counts.items() if c == cat)[:20]
        rows += [(cat, i, tag, -n) for i, (n, tag) in enumerate(ranked, 1)]
    return rows


def tag_pairs(log):
    sets = [tags for _, tags in log.tags() if tags]
    single = collections.Counter(t for tags in sets for t in tags)
    pairs = collections.Counter(p for tags in sets for p in itertools.combinations(sorted(tags), 2))
    return [(a, b, n, n * len(sets) / (single[a] * single[b])) for (a, b), n in pairs.items() if n > 1]


def video_trending_spans(log):
    seen = log.group(lambda e: (e["region"], e["video_id"]))
    at = lambda es: [e["polled_at"] for e in es]
    return [(*k, min(at(es)), max(at(es)), len({e["poll_id"] for e in es}), min(e["chart_pos"] for e in es)) for k, es in seen.items()]


def trending_streaks(log):
    rows = []
    for region, polls in log.order.items():
        for video in {v for p in polls for v in log.charts[p]}:
            for charting, run in itertools.groupby(polls, lambda p: video in log.charts[p]):
                times = [log.polls[p][1] for p in run]
                if charting:
                    rows.append((region, video, times[0], times[-1], len(times)))
    return rows


def chart_entries_exits(log):
    rows = []
    for region, polls in log.order.items():
        for before, poll in zip([None, *polls], polls):
            now, then = set(log.charts[poll]), set(log.charts[before]) if before is not None else set()
            rows.append((poll, region, log.polls[poll][1], len(now), len(now - then), len(then - now)))
    return rows


def peak_rank_per_video(log):
    rows = []
    for video, es in log.group(lambda e: e["video_id"]).items():
        best = min(es, key=lambda e: (e["chart_pos"], *e["when"]))
        rows.append((video, best["chart_pos"], best["polled_at"], best["region"], best["poll_id"], len({e["region"] for e in es})))
    return rows


def time_to_trend(log):
    rows = []
    for video, es in log.group(lambda e: e["video_id"]).items():
        first = min(es, key=lambda e: (*e["when"], e["chart_pos"]))
        at = instant(text(first["rec"], "snippet.publishedAt"))
        rows.append((video, at, first["polled_at"], (first["polled_at"] - at) / HOUR if at else None))
    return rows


def view_growth(log):
    rows = []
    for video, es in log.group(lambda e: e["video_id"]).items():
        seen = sorted((*e["when"], e["chart_pos"], v) for e in es if (v := number(e["rec"], "statistics.viewCount")) is not None)
        if seen:
            hours, first, last = (seen[-1][0] - seen[0][0]) / HOUR, seen[0][-1], seen[-1][-1]
            rows.append((video, first, last, hours, (last - first) / hours if hours else None))
    return rows


def cross_region_videos(log):
    regions = log.group(lambda e: e["video_id"], lambda e: e["region"])
    return [(v, tuple(sorted(set(rs))), len(set(rs)), len(rs)) for v, rs in regions.items()]


def region_chart_similarity(log):
    daily, rows = collections.defaultdict(lambda: collections.defaultdict(set)), []
    for e in log.entries:
        daily[e["day"]][e["region"]].add(e["video_id"])
    for day, sets in daily.items():
        for a, b in itertools.combinations(sorted(sets), 2):
            rows.append((day, a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])))
    return rows


def top_channels(log):
    rows = []
    for region, es in log.group(lambda e: e["region"]).items():
        channels = collections.defaultdict(list)
        for e in es:
            if (channel := text(e["rec"], "snippet.channelId")) is not None:
                channels[channel].append(e)
        for rank, (channel, seen) in enumerate(sorted(channels.items(), key=lambda c: (-len(c[1]), c[0]))[:10], 1):
            newest = max(seen, key=lambda e: (*e["when"], e["offset"]))["when"]
            titles = {text(e["rec"], "snippet.channelTitle") for e in seen if e["when"] == newest}
            rows.append((region, rank, channel, titles, len(seen), len({e["video_id"] for e in seen})))
    return rows


def trending_terms(log, least_videos=3, times_usual=3, days_before=7):
    words, rows = collections.defaultdict(lambda: collections.defaultdict(lambda: collections.defaultdict(set))), []
    for e in log.entries:
        title = unicodedata.normalize("NFKC", text(e["rec"], "snippet.title") or "").lower()
        kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in title)
        of_day = words[e["region"]][e["day"]]
        for word in kept.split(" "):
            if word:
                of_day[word].add(e["video_id"])
    for region, days in words.items():
        for k, day in enumerate(sorted(days)):
            earlier = sorted(days)[max(0, k - days_before) : k]
            for word, videos in days[day].items():
                before = sum(len(days[d].get(word, ())) for d in earlier)
                if earlier and len(videos) >= least_videos and len(videos) * len(earlier) >= times_usual * before:
                    rows.append((region, day, word, len(videos), before, len(earlier)))
    return rows


def keyless_chart_recovery(log):
    rows, last, chart = [], None, None
    for (partition, offset), r in sorted(log.messages.items(), key=lambda m: m[0]):
        near = last and last[0] == partition and not last[1]["headers"] and abs(r["timestamp"] - last[1]["timestamp"]) <= dt.timedelta(minutes=1)
        if not r["headers"]:
            if not near:
                chart = [offset, instant(r["timestamp"]), 0]
            if not (near and r["value"] and r["value"] == last[1]["value"]):
                chart[2] += 1
                rows.append((partition, offset, *chart, text(brute.parse(r["value"]) or {}, "id")))
        last = (partition, r)
    return rows


def plain(value):
    """Values that compare the same whichever side they come from."""
    if isinstance(value, dt.datetime):
        return round(value.timestamp(), 6)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else bytes(value) if isinstance(value, bytearray) else value


REPORTS = [
    log_scan, log_compaction, category_counts_by_poll, category_avg, category_share_by_region, hourly_category_series,
    sliding_category_counts, language_mix, live_broadcast_share, late_messages, channel_concentration,
    publish_hour_profile, tag_counts, tag_pairs, video_trending_spans, trending_streaks, chart_entries_exits,
    peak_rank_per_video, time_to_trend, view_growth, cross_region_videos, region_chart_similarity,
    keyless_chart_recovery,
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, Log(path)


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report(spark, tables, report):
    path, log = tables
    got = collections.Counter(tuple(map(plain, r)) for r in getattr(log_reports, report.__name__)(spark, path).collect())
    want = collections.Counter(tuple(map(plain, r)) for r in report(log))
    assert want or report is region_chart_similarity
    assert got == want


def test_top_channels(spark, tables):
    path, log = tables
    want = top_channels(log)
    got = {(r.region, r["rank"]): r for r in log_reports.top_channels(spark, path).collect()}
    assert len(got) == len(want)
    for region, rank, channel, titles, entries, videos in want:
        r = got[region, rank]
        assert (r.channel_id, r.entries, r.videos) == (channel, entries, videos) and r.channel_title in titles


def test_trending_terms(spark, scratch):
    """Ten days of made-up charts in which some words come in bursts."""
    pick, rows, headers = random.Random(5), [], []
    for day, region, pos in itertools.product(range(1, 11), ("FR", "US"), range(1, 9)):
        if (day, region) == (4, "US"):
            continue  # a day without a chart
        common = ["Match", "ÉTÉ", "ｌｉｖｅ!", "été, été", "#2026", "नमस्ते", "_final_"][: 2 + day % 6]
        title = None if pos == 8 else " ".join(pick.choices(common, k=2))
        rows.append(video(f"v{pick.randrange(12)}", title=title))
        headers.append(chart_headers(region, day * 10 + (region == "US"), pos, f"2026-03-{day:02}T23:30:00Z"))
    path = f"{scratch}/tables"
    log_rows(spark, rows, headers=headers).write.parquet(f"{path}/video_log.parquet")
    stored, log = read_table(spark, path, "video_log"), Log(path)
    for limits in [(3, 3, 7), (2, 2, 3), (1, 1, 1)]:
        got = sorted(map(tuple, titles.trending_terms(stored, DEFAULT_TOPIC, *limits).collect()))
        assert got and got == sorted(trending_terms(log, *limits))
