"""Page operators on small hand-made pages, odd ones included."""

from __future__ import annotations

import fnmatch
import hashlib
import re

from pyspark.sql import functions as F

from trendlake.llm import warc
from trendlake.llm.html_text import extract_text, render
from trendlake.llm.url_filter import UNWANTED_SITES, GlobAutomaton, domain_rule, filter_urls

SCHEMA = "page_id long, url string, html string, id string, payload string, verdict int"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA)


def test_rendering_follows_the_layout():
    page = """<html><head><title>T</title><style>.x{display:none}</style><body><ul><li>A<li>B<ol><li>one<li>two</ol></ul>
    <p>Hello <b>bold</b>,<br>world &amp; co<p>Second<div class=x>gone</div><p hidden>gone</p>
    <table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table><script>"</p>"</script>end"""
    assert render(page) == (
        "- A\n- B\n  1. one\n  2. two\n\nHello bold,\nworld & co\n\nSecond\n\nName       Qty\nApple pie  3\n\nend"
    )


def test_odd_pages_render(spark):
    texts = {1: None, 2: "", 3: "plain", 4: "<td>loose</td></table></p>", 5: "<b>" * 20_000 + "deep", 6: "<a href='x>open", 7: "<!-- open"}
    found = extract_text(pages(spark, [(k, None, v) for k, v in texts.items()] * 2)).collect()
    assert len(found) == 14
    assert {r.page_id: r.text for r in found} == {1: "", 2: "", 3: "plain", 4: "loose", 5: "deep", 6: "<a href='x>open", 7: ""}
    assert extract_text(pages(spark, [])).count() == 0


def test_archive_gives_back_every_record(spark, scratch):
    long, other = "é" * 60, "z" * 100
    rows = [(3, "http://a/ b\r\nX: 1", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", other), (None, "u", long), (1, None, long)]
    warc.write_archive(pages(spark, rows), f"{scratch}/a")
    found = warc.read_archive(spark, f"{scratch}/a").collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    texts = {i: (t or "").encode() for i, _, t in rows}
    for r in found:
        assert bytes(r.payload) == texts[r.record_id] and r.digest == hashlib.sha256(r.payload).hexdigest()
        again = r.record_id in (3, None)
        assert (r.record_type, r.refers_to) == (("revisit", 1) if again else ("response", None))
        assert bytes(r.header).endswith(b"\r\n\r\n") and bytes(r.header).count(b"%0D%0AX:%201\r\n") == (r.record_id == 3)
        fields = dict(line.split(": ", 1) for line in bytes(r.header).decode().split("\r\n")[1:-2])
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert ("WARC-Profile" in fields) == again
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 4
    dated = pages(spark, [(1, "u", "x"), (2, "u", "y")]).withColumn("seen", F.when(F.col("page_id") == 1, F.timestamp_seconds(F.lit(86400))))
    warc.write_archive(dated, f"{scratch}/c", date_col="seen")
    headers = {r.record_id: bytes(r.header) for r in warc.read_archive(spark, f"{scratch}/c").collect()}
    assert b"WARC-Date: 1970-01-02T00:00:00Z\r\n" in headers[1] and b"WARC-Date: 20" in headers[2]
    warc.write_archive(pages(spark, []), f"{scratch}/b")
    assert warc.read_archive(spark, f"{scratch}/b").count() == 0


def test_automaton_agrees_with_plain_globs():
    globs = ["*", "a*", "*a", "a?c*", "*ab*ba*", "abc", "", "x" * 70 + "*"]
    texts = ["", "a", "abc", "abba", "aabxba", "cab", "x" * 70, "x" * 99, "axc/"]
    table = GlobAutomaton([(g, "*") for g in globs]).matches([t.encode() + b"\0/p" for t in texts])
    assert table.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert GlobAutomaton([("a", "*")]).matches([]).shape == (0, 1)


def test_longest_rule_decides(spark):
    rules = [*domain_rule("allow", "org"), *domain_rule("block", "example.org", "/es/")]
    want = {
        "https://WWW.Example.org/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/x.example.org/es/": ("a.com", "/x.example.org/es/", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://best-casino.net#x": ("best-casino.net", "", None, "block"),
        "http://alphabets.net/": ("alphabets.net", "/", None, "allow"),
        "http://oilspills.net/casino": ("oilspills.net", "/casino", None, "allow"),
        "http://ads.a.net/": ("ads.a.net", "/", None, "block"),
        "http://a.poker": ("a.poker", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(want)
    found = filter_urls(pages(spark, [(k, u, None) for k, u in enumerate(urls)]), rules, UNWANTED_SITES).collect()
    assert {urls[r.page_id]: tuple(r)[1:] for r in found} == want
    assert filter_urls(pages(spark, []), rules).count() == 0


def test_head_ends_where_the_page_begins():
    assert render("<html><head><title>T</title><p>Hello<p>more") == "Hello\n\nmore"
    assert render("<head>\n<meta charset=utf-8><noscript><img alt=x></noscript>\nplain <b>text</b><title>T</title>") == "plain text"
    assert render("<head><html><head><link rel=x></head><div>shown") == "shown"


def test_rules_for_print_and_small_screens_hide_nothing():
    page = """<style>@media print { .a { color:red; display:none } } @media (max-width: 600px) {.b{display:none}}
    @media only screen and (min-width:50em) {.c{display:none}} /* } */ @media not print {.d{display:none}}
    @media print, (400px <= width < 700px) {.e{display:none}} .f{color:red;display:none}</style><style media=print>.g{display:none}</style>
    """ + "".join(f"<p class={c}>{c}" for c in "abcdefg")
    assert render(page).split() == ["a", "b", "e", "g"]


def test_later_and_inline_style_rules_win():
    page = """<style>.a{display:none} .b{display:none !important} #c{display:none} .c{display:block} p{visibility:hidden}
    .a{display:block} .a,.b,.c,.d,.f{visibility:visible} .e{display:none}</style>
    <p class=a>a<p class=b style="display:block">b<p class=c id=c>c<p class=d hidden>d<p class=e style="display:block;visibility:visible">e
    <p>gone <span class=f>f</span> gone<p class=a style="visibility: hidden">g"""
    assert render(page).split() == ["a", "e", "f"]


def test_only_form_values_that_show_are_text():
    kinds = ["checkbox", "radio", "password", "hidden", "file", "range", "text", "SUBMIT"]
    assert render("<input value=plain>" + "".join(f"<p><input type={k} value={k}>" for k in kinds)).split() == ["plain", "text", "SUBMIT"]


def test_cells_over_columns_and_rows_keep_the_others_aligned():
    page = """<table><tr><th colspan=2>A long heading<th>Total<tr><td rowspan=2>x<td>one<td>1<tr><td>two<td>2<tr><td colspan=0>y<td colspan=a>z</table>"""
    assert render(page) == "A long heading  Total\nx  one          1\n   two          2\ny  z"
