"""Finding benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so that a question asked
with other values keeps its template.  Runs of template words are hashed and
joined with those of the benchmark.  A document holds an item if it has most of
the item's runs and fills its slots consistently: where the item repeats a
value, the document repeats one too.

A capital at the start of a sentence may or may not begin a name, so runs with
such a word are hashed both ways, and either may match.

Items too short or too full of numbers for a template are found as they stand,
by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.bitmap import key_bitmap, may_hold
from trendlake.llm.storage import stored
from trendlake.llm.words import chain, chain_on, hash_words, plain_tokens
from trendlake.llm.workers import in_slices

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s ms min h hr day days week weeks month months year years second"
    " seconds minute minutes hour hours meter meters metre metres mile miles gram grams litre litres liter liters"
    " percent dollar dollars euro euros cent cents usd eur degrees c f v w kw j n pa hz kmh mph"
).split()

WINDOW = 5
#: Items of more words than this are hashed whole only where so many of their first words match.
PREFIX = 8

_UNITS = np.unique(hash_words(UNITS))
_NUMBER, _NAME, _UNIT = hash_words(["numberslot", "nameslot", "unitslot"])

_WINDOWS = "id long, place long, plain long, window long, slots array<long>"


def template(text: str | None) -> tuple[np.ndarray, ...]:
    """A text's words with placeholders for its slots, its own words, which are slots, which may be names, which open sentences.

    A word with a digit is a number, a unit follows a number, and a name has a
    capital inside a sentence.  Capitalised words that open one may be names.
    """
    words = plain_tokens(text)
    out = words.hashes.copy()
    after_number = np.concatenate(([False], words.number[:-1])) if len(out) else words.number
    unit = after_number & ~words.number & np.isin(words.hashes, _UNITS)
    capital = words.capital & ~words.number & ~unit
    name = capital & ~words.opens
    out[words.number], out[unit], out[name] = _NUMBER, _UNIT, _NAME
    return out, words.hashes, words.number | unit | name, capital & words.opens, words.opens


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of whole items and of their first words."""
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = plain_tokens(text.as_py()).hashes
            if len(values):
                hashes = (chain(values[:n], n).view(np.int64)[0] for n in (len(values), min(PREFIX, len(values))))
                rows.append((item, len(values), *hashes))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "length", "window", "prefix"])


def _runs(values: np.ndarray, opens: np.ndarray, lengths: list[int], wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """Place and hash of the runs of these lengths that the filter lets through.

    A run shorter than a window may be any common phrase, so it must fill whole
    sentences or lines.
    """
    ends = np.append(opens, True)
    for length in lengths:
        hashes = chain(values, min(length, PREFIX))[: max(0, len(values) - length + 1)]
        places = np.flatnonzero(may_hold(wanted, hashes))
        hashes = hashes[places]
        for k in range(PREFIX, length):
            if not len(places):
                break
            hashes = chain_on(hashes, values[places + k])
        if length > PREFIX:
            told = may_hold(wanted, hashes)
            places, hashes = places[told], hashes[told]
        if length < WINDOW:
            whole = opens[places] & ends[places + length]
            places, hashes = places[whole], hashes[whole]
        # A text that repeats an item holds it once.
        found, first = np.unique(hashes, return_index=True)
        yield from zip(places[first].tolist(), found.view(np.int64).tolist())


def _windows(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None, lengths: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    """Template windows of each text; with a filter, only those that it lets through.

    plain is the window's hash with sentence openers as words, window the hash to match.
    Runs of the given lengths are added as they stand.
    """
    width = np.ones(WINDOW, dtype=np.int64)
    for batch in batches:
        rows: list[list] = [[], [], [], [], []]
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words, values, slot, opener, opens = template(text.as_py())
            for at, run in _runs(values, opens, lengths or [], wanted):
                for column, value in zip(rows, (doc, at, run, run, None)):
                    column.append(value)
            plain = chain(words, WINDOW)
            if not len(plain):
                continue
            # Slots alone, as in a table of figures, say nothing about a question.
            usable = np.convolve(~slot, width, "valid") >= 2
            variants = [(plain, slot, usable)]
            if opener.any():
                named = slot | opener
                told = usable & (np.convolve(opener, width, "valid") > 0) & (np.convolve(~named, width, "valid") >= 2)
                variants.append((chain(np.where(opener, _NAME, words), WINDOW), named, told))
            for windows, slots, told in variants:
                if wanted is not None:
                    told = told & may_hold(wanted, windows)
                for at in np.flatnonzero(told):
                    within = slots[at : at + WINDOW]
                    filled = np.where(within, values[at : at + WINDOW], 0).view(np.int64) if within.any() else None
                    hashes = (h[at : at + 1].view(np.int64)[0] for h in (plain, windows))
                    for column, value in zip(rows, (doc, at, *hashes, filled)):
                        column.append(value)
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        names = ["id", "place", "plain", "window", "slots"]
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)], names=names)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    coverage: float = 0.8,
    consistency: float = 0.8,
) -> DataFrame:
    """List the benchmark items that documents hold.

    Returns a row per document and item: (id, item id, coverage, consistency).
    coverage is the share of the item's different five-word template windows
    that the document has, consistency the share of the item's repeated slot
    values that the document repeats as well, 1 where none is repeated.

    Items without such a window are found word for word, numbers included, with a
    coverage of 1.  Those under five words are found only where they fill whole
    sentences or lines, so "Yes" is not in every document with that word.

    Null and empty texts hold nothing.  Rows without an id are left out.  Rows
    that share an id count as one document or item.
    """
    both = [("id", docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))]
    both.append(("item", benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))))
    texts, item_texts = (df.where("id is not null") for _, df in both)
    items = stored(item_texts.mapInArrow(lambda batches: _windows(batches, None), _WINDOWS), "benchmark")
    whole = stored(
        item_texts.join(items.select("id").distinct(), "id", "left_anti").mapInArrow(
            _whole_items, "id long, length long, window long, prefix long"
        ),
        "short_items",
    )
    lengths = sorted(r.length for r in whole.select("length").distinct().collect())
    wanted = key_bitmap(items.select("window").union(whole.select("window")).union(whole.select("prefix")))
    found = texts.mapInArrow(in_slices(lambda batches: _windows(batches, wanted, lengths)), _WINDOWS).drop("plain")
    items = items.unionByName(whole.select("id", "window", F.col("window").alias("plain")), allowMissingColumns=True)

    items = items.select(
        F.col("id").alias("item"), F.col("place").alias("item_place"), "plain", "window", F.col("slots").alias("item_slots")
    )
    sizes = items.groupBy("item").agg(F.count_distinct("plain").alias("size"))
    matches = stored(found.join(items, "window"), "matches")
    covered = (
        matches.groupBy("id", "item")
        .agg(F.count_distinct("plain").alias("shared"))
        .join(sizes, "item")
        .select("id", "item", (F.col("shared") / F.col("size")).alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )
    # Windows of one passage lie the same distance from the item's; each passage has its own values.
    slots = matches.where("slots is not null and item_slots is not null").select(
        "id",
        "item",
        (F.col("place") - F.col("item_place")).alias("shift"),
        F.posexplode(F.arrays_zip("item_slots", "slots")).alias("k", "slot"),
        "item_place",
    )
    slots = slots.where("slot.item_slots <> 0 and slot.slots <> 0")
    repeated = (
        slots.groupBy("id", "item", "shift", F.col("slot.item_slots").alias("value"))
        .agg(F.count_distinct(F.col("item_place") + F.col("k")).alias("times"), F.count_distinct("slot.slots").alias("fillings"))
        .where("times > 1")
        .groupBy("id", "item", "shift")
        .agg(F.avg((F.col("fillings") == 1).cast("double")).alias("consistency"))
        .groupBy("id", "item")
        .agg(F.max("consistency").alias("consistency"))
    )
    return (
        covered.join(repeated, ["id", "item"], "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= consistency)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "consistency")
    )
