"""Sketches, similarity, components and models against exact or held-out answers."""

from __future__ import annotations

import collections
import itertools
import math
import random
import unicodedata

from helpers import chart_headers, log_rows, video

import brute
from trendlake.operators import graph, models, similarity, sketches
from trendlake.tables import read_table


def test_distinct_estimates_within_bound(spark, sf01):
    log = read_table(spark, sf01, "video_log")
    ent = brute.entries(sf01)
    exact = collections.defaultdict(set)
    for e in ent.values():
        exact[(e["region"], e["polled_at"].date())].add(e["video_id"])
    got = {(r.region, r.day): r.videos_est for r in sketches.approx_distinct_videos(log).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)
    merged = sketches.merge_video_sketches(sketches.distinct_video_sketches(log), "region").collect()
    per_region = collections.defaultdict(set)
    for (region, _), ids in exact.items():
        per_region[region] |= ids
    for r in merged:
        assert abs(r.videos_est - len(per_region[r.region])) <= 0.05 * len(per_region[r.region])


def test_quantile_rank_bound(spark, odd):
    log = read_table(spark, odd, "video_log")
    groups = collections.defaultdict(list)
    for rec in brute.latest(odd).values():
        v = (rec.get("statistics") or {}).get("viewCount")
        if isinstance(v, str) and v.isdigit():
            groups[(rec.get("snippet") or {}).get("categoryId")].append(int(v))
    for r in sketches.approx_view_quantiles(log).collect():
        values = sorted(groups[r.categoryId])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_heavy_hitters_bounds(spark, odd):
    log = read_table(spark, odd, "video_log")
    msgs = brute.messages(odd)
    n = len(msgs)
    counts = collections.Counter()
    for r in msgs.values():
        rec = brute.parse(r["value"])
        ch = (rec or {}).get("snippet", {}) if isinstance((rec or {}).get("snippet"), dict) else {}
        if ch.get("channelId") is not None:
            counts[ch["channelId"]] += 1
    got = {r.channel_id: r.est_messages for r in sketches.heavy_hitter_channels(log).collect()}
    for ch, c in counts.items():
        if c >= 0.01 * n:
            assert ch in got
        if c < 0.005 * n:
            assert ch not in got
    for ch, est in got.items():
        assert abs(est - counts[ch]) <= 0.005 * n


def words(title):
    return set(unicodedata.normalize("NFKC", title).lower().split())


def test_near_duplicates_match_all_pairs(spark):
    # Made-up titles for the test, with re-uploads and near copies.
    titles = {
        "a": "Best Goals 2026 part one two three four five six",
        "b": "best goals 2026 part one two three four five six",
        "c": "BEST goals 2026 part one two three four five seven",
        "d": "Ｂｅｓｔ goals 2026 part one two three four five six",
        "e": "something else entirely",
        "f": "",
        "g": "something else entirely",
    }
    log = log_rows(spark, [video(k, title=t) for k, t in titles.items()])
    got = {(r.video_a, r.video_b): r.similarity for r in similarity.near_duplicate_titles(log).collect()}
    want = {}
    for x, y in itertools.combinations(sorted(titles), 2):
        wx, wy = words(titles[x]), words(titles[y])
        if wx and wy and len(wx & wy) / len(wx | wy) >= 0.9:
            want[(x, y)] = len(wx & wy) / len(wx | wy)
    assert got == want


def test_components_match_union_find(spark):
    values, headers = [], []
    polls = {1: ["c1", "c2"], 2: ["c2", "c3"], 3: ["c4"], 4: ["c5", "c6"]}
    for poll, chans in polls.items():
        for pos, ch in enumerate(chans, 1):
            values.append(video(f"v{poll}{pos}", channel=ch))
            headers.append(chart_headers("FR", poll, pos, "2026-03-01T00:00:00Z"))
    values.append(video("late", channel="c9"))
    headers.append(chart_headers("FR", 4, 11, "2026-03-01T00:00:00Z"))  # below the top ten
    got = {(r.channel_id, r.component, r.size) for r in graph.channel_cotrend_components(log_rows(spark, values, headers=headers)).collect()}
    assert got == {
        ("c1", "c1", 3), ("c2", "c1", 3), ("c3", "c1", 3),
        ("c4", "c4", 1),
        ("c5", "c5", 2), ("c6", "c5", 2),
    }


def test_classifier_holdout_accuracy(spark, sf01):
    preds = models.category_classifier(read_table(spark, sf01, "video_log"))
    assert preds.where("predicted is null").count() == 0
    acc = models.holdout_accuracy(preds).first()
    train = preds.where("not is_holdout and actual is not null").groupBy("actual").count().orderBy("count", ascending=False).first()
    hold = preds.where("is_holdout and actual is not null")
    baseline = hold.where(hold.actual == train["actual"]).count() / hold.count()
    assert acc.accuracy >= 0.6 and acc.accuracy >= baseline + 0.2


def test_view_forecast_line(spark):
    values, headers = [], []
    for i, (hour, views) in enumerate([(0, 100), (10, 200), (20, 300)]):
        values.append(video("v", statistics={"viewCount": str(views)}))
        headers.append(chart_headers("FR", i, 1, f"2026-03-01T{hour:02d}:00:00Z"))
    r = models.view_forecast(log_rows(spark, values, headers=headers)).first()
    assert r.last_views == 300 and abs(r.views_per_hour - 10.0) < 1e-9 and r.forecast_views == 540


def test_similar_pairs_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    sets = [set(rng.sample(words, rng.choice([1, 8, 9, 10, 18, 19, 20, 21, 28]))) for _ in range(40)]
    for base in sets[:40]:
        changed = set(base)
        for _ in range(rng.randint(0, 3)):
            changed ^= {rng.choice(words)}
        sets.append(changed or {"w0"})
    rows = spark.createDataFrame([(f"v{i:03}", sorted(s)) for i, s in enumerate(sets)], "video_id string, words array<string>")
    want = {}
    for i, a in enumerate(sets):
        for j in range(i + 1, len(sets)):
            if 10 * len(a & sets[j]) >= 9 * len(a | sets[j]):
                want[f"v{i:03}", f"v{j:03}"] = len(a & sets[j]) / len(a | sets[j])
    found = similarity.similar_pairs(rows).collect()
    assert len(found) == len(want) and {tuple(r[:2]): r[2] for r in found} == want
    assert any(0.9 < x < 1 for x in want.values())
