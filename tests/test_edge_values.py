"""Unusual but valid input, and input that only looks valid.  All values are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import T0, log_rows, video
from trendlake.functions.payload import digits_to_long, is_json_object, iso_instant
from trendlake.operators import catalog, graph, parse, reports
from trendlake.plans import landed_jobs
from trendlake.schemas import CHART_PAGE_ROW


def test_only_one_whole_object_is_an_object(spark):
    texts = {
        '{"a": 1}': True,
        ' {"a": [{"b": 1}], "c": 2}\n': True,
        '{"a": 1}{"b": 2}': False,
        '{"a": 1}, {"b": 2}': False,
        '{"a": 1} junk}': False,
        '{"a": 1}],[{"b": 1}': False,
        '{"a": NaN}': False,
        '{"a": 1': False,
        "[]": False,
        "": False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(rows.select("t", is_json_object(F.col("t"))).collect()) == texts


def test_patterns_reject_a_final_line_break(spark):
    rows = spark.createDataFrame([("12\n", "2026-01-01T00:00:00Z\n"), ("12", "2026-01-01T00:00:00Z")], "n string, t string")
    found = rows.select(digits_to_long(F.col("n")), iso_instant(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(None, False), (12, True)]


def test_counter_beyond_bigint_as_number_is_bad(spark):
    bad = video("v", statistics={"viewCount": 10**30})
    assert parse.payload_quarantine(log_rows(spark, [bad])).first().reason == "bad_counter"


def test_drift_is_found_at_any_depth(spark):
    deep = {"h": 1}
    for name in "gfedcba":
        deep = {name: deep}
    record = video("v", extra=deep, text='{"not": "walked"}', **{"it's": {"x": 1}})
    paths = {r.path for r in parse.schema_drift_fields(log_rows(spark, [record])).collect()}
    assert {"extra.a.b.c.d.e.f.g.h", "text", "it's", "it's.x"} <= paths
    assert "text.not" not in paths


def _category_page(fetch, at, items):
    return fetch, "FR", T0 + dt.timedelta(days=at), 200, json.dumps({"items": items})


def test_an_empty_newest_category_list_wins(spark):
    old = [{"id": "1", "snippet": {"title": "Film"}}]
    pages = spark.createDataFrame(
        [_category_page(1, 0, old), _category_page(2, 1, [])],
        "fetch_id long, region_code string, fetched_at timestamp, http_status int, body string",
    )
    assert catalog.category_titles(pages).count() == 0
    assert [r.title for r in catalog.category_titles(pages.where("fetch_id = 1")).collect()] == ["Film"]


def _chart_page(fetch, poll, token, body):
    return fetch, poll, "fr ", token, T0, 200, json.dumps(body)


def test_ingested_charts_are_messages_that_chart_reports_count(spark, scratch):
    pages = spark.createDataFrame(
        [
            _chart_page(1, 7, None, {"items": [video("a", "1"), video("b", "2")], "nextPageToken": "t"}),
            _chart_page(2, 7, "t", {"kind": "no list of items"}),
        ],
        CHART_PAGE_ROW,
    )
    landed_jobs.ingest_charts(pages, f"{scratch}/log", None)
    counts = reports.category_counts_by_poll(spark.read.parquet(f"{scratch}/log")).collect()
    assert {(r.poll_id, r.region, r.categoryId, r.entries) for r in counts} == {(7, "FR", "1", 1), (7, "FR", "2", 1)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/log_quarantine").collect()] == [(2, "no_items")]


def test_long_chains_of_channels_are_one_component(spark):
    edges = [(poll, f"c{poll + k:03d}") for poll in range(60) for k in (0, 1)]
    labels = graph.bipartite_components(spark.createDataFrame(edges, "poll_id long, channel_id string"))
    assert {r.component for r in labels.collect()} == {"c000"}
