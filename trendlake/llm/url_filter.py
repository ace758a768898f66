"""Filtering URLs by glob rules with a bit-parallel wildcard automaton.

All rules are packed into one row of 64-bit words, a bit for each character of
each rule.  One shift, one mask and one self-loop per input character advance
every rule at once (Shift-And), for a whole batch of URLs side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "\x00"


class Rule(NamedTuple):
    """A decision for URLs whose host and path both fit a glob.

    `*` stands for any run of characters within its part, `?` for one byte.
    The longest fitting rule wins; of equally long ones, the first.
    """

    name: str
    host: str
    path: str
    verdict: str


def domain_rule(verdict: str, domain: str, path: str = "/") -> tuple[Rule, Rule]:
    """Rules for a domain and its subdomains, where a URL's path starts with path."""
    return tuple(Rule(domain + path, host, f"{path}*", verdict) for host in (domain, f"*.{domain}"))


def name_part_rules(verdict: str, part: str) -> list[Rule]:
    """Rules for hosts of which a whole part between dots and hyphens is this one."""
    globs = [f"{before}{part}{after}" for before in ("", "*.", "*-") for after in (".*", "-*")]
    return [Rule(glob, glob, "*", verdict) for glob in (*globs, f"*.{part}")]


#: Parts of the names of advertising, tracking, gambling, adult, counterfeit and spam sites.
UNWANTED_PARTS = (
    "ads adserver adservice adtrack banners clicktrack doubleclick popads popunder telemetry tracker trackers tracking"
    " bet bets betting bingo casino casinos gambling jackpot poker roulette slots sportsbook"
    " adult camgirls escort escorts hentai nude nudes porn porno sex sexcams xxx"
    " cialis payday pills replica replicas spam viagra warez"
).split()

#: What is decided where no given rule fits: all other URLs are allowed.
UNWANTED_SITES = [*(rule for part in UNWANTED_PARTS for rule in name_part_rules("block", part)), Rule("*", "*", "*", "allow")]


class GlobAutomaton:
    """The packed masks of many globs over `host SEPARATOR path`."""

    def __init__(self, globs: list[tuple[str, str]]):
        # A byte, None for any, or -1 for a start state; then whether a star lets the state wait here.
        symbols: list[tuple[int | None, bool]] = []
        self.last = []
        starts = []
        for host, path in globs:
            starts.append(len(symbols))
            symbols.append((-1, False))
            for byte in (host + SEPARATOR + path).encode():
                if byte == ord("*"):
                    symbols[-1] = (symbols[-1][0], True)
                else:
                    symbols.append((None if byte == ord("?") else byte, False))
            self.last.append(len(symbols) - 1)
        self.words = -(-len(symbols) // 64)
        self.step = np.zeros((256, self.words), dtype=np.uint64)
        self.loop = np.zeros((256, self.words), dtype=np.uint64)
        for at, (byte, loops) in enumerate(symbols):
            word, bit = at // 64, np.uint64(1 << at % 64)
            if byte is None:
                self.step[1:, word] |= bit
            elif byte >= 0:
                self.step[byte, word] |= bit
            if loops:
                self.loop[1:, word] |= bit
        self.start = np.zeros(self.words, dtype=np.uint64)
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << at % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text, which globs fit it: a table of texts by globs."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))[order]
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        falling = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        alive = len(texts)
        for at in range(int(falling[0]) if len(texts) else 0):
            while falling[alive - 1] <= at:
                alive -= 1
            now = state[:alive]
            byte = data[begins[:alive] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = (moved & self.step[byte]) | (now & self.loop[byte])
        last = np.array(self.last)
        fits = np.empty((len(texts), len(last)), dtype=bool)
        fits[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return fits


def _judge(
    batches: Iterator[pa.RecordBatch], rules: list[Rule], otherwise: list[Rule], names: list[str]
) -> Iterator[pa.RecordBatch]:
    longest_first = lambda some: sorted(some, key=lambda r: -len(r.name))
    ranked = longest_first(rules) + longest_first(otherwise)
    automaton = GlobAutomaton([(r.host, r.path) for r in ranked])
    nothing = len(ranked)
    rule = pa.array([r.name for r in ranked[: len(rules)]] + [None] * (len(otherwise) + 1), pa.string())
    verdict = pa.array([r.verdict for r in ranked] + [None], pa.string())
    for batch in batches:
        subjects = [
            (host.replace(SEPARATOR, " ") + SEPARATOR + path.replace(SEPARATOR, " ")).encode("utf-8", "replace")
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
        ]
        fits = automaton.matches(subjects)
        best = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1), nothing)) if len(subjects) else pa.array([], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, rule.take(best), verdict.take(best)], names=names)


def filter_urls(
    pages: DataFrame,
    rules: list[Rule],
    otherwise: list[Rule] = UNWANTED_SITES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL by the longest rule that fits its host and path.

    Returns (id, host, path, rule, verdict).  Where no rule fits, rule is null
    and the verdict comes from the longest fitting one in `otherwise`, or is
    null too.  The host is what lies between `://` and the next `/`, `?` or
    `#`, with A-Z lower-cased; the path ends at `?` or `#`.  A null URL or one
    without `://` has an empty host and path.  Rows are judged one by one, so
    repeated rows and null ids stay as they are.
    """
    host = F.regexp_extract(url_col, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url_col, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    parts = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    )
    kind = parts.schema["id"].dataType.simpleString()
    names = ["id", "host", "path", "rule", "verdict"]
    judged = parts.mapInArrow(
        lambda batches: _judge(batches, rules, otherwise, names), f"id {kind}, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", id_col)
