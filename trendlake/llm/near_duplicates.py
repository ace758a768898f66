"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Each text becomes its set of word shingles.  Texts with equal sets are one
class from then on.  A class keeps a few band keys, which put likely partners
in the same bucket, and the two low bits of 128 minima, packed into four
longs: the bits that differ between two classes estimate their similarity,
corrected for minima that agree by chance.

A bucket is never expanded into pairs.  Its classes are compared with its
smallest one, the pivot.  Only where a pivot's classes do not all end up in
one component are the outsiders compared with the others, in blocks of bounded
size: first by size and packed minima, then those with a likely partner on
whole sets.  Classes unlike the pivot are outsiders too.  So copies cost one
comparison each, and no link between components that share a bucket is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.bitmap import key_bitmap, may_hold
from trendlake.llm.components import component_labels
from trendlake.llm.storage import stored
from trendlake.llm.words import mix, shingles, spaced_words
from trendlake.llm.workers import in_slices

PACKED_MINIMA = 128
BLOCK_SHINGLES = 1 << 20
BLOCK_CLASSES = 1 << 12

_SLICE = 1 << 14
_MULTIPLIERS = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
_LOW_BITS = 0x5555555555555555


def minima(found: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a shingle set under each of `count` hash functions."""
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint64)
    for at in range(0, len(found), _SLICE):
        hashed = (found[None, at : at + _SLICE] * _MULTIPLIERS[:count, None]) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The two low bits of the first 128 minima, as four 64-bit words."""
    low = mix(least[:PACKED_MINIMA]) & np.uint64(3)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    return np.bitwise_or.reduce(low.reshape(4, 32) << shifts, axis=1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], length: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, keys, packed = [], [], [], [], []
        for text in batch.column(1):
            found = shingles(spaced_words(text.as_py()), length)
            sizes.append(len(found))
            first.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
            if len(found):
                least = minima(found, max(PACKED_MINIMA, bands * rows))
                banded = np.zeros(bands, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    banded = mix(banded * np.uint64(31) + least[r : bands * rows : rows])
                keys.append(banded.view(np.int64))
                packed.append(pack_low_bits(least))
            else:
                keys.append(None)
                packed.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(first, pa.int64()),
                pa.array(second, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(packed, pa.list_(pa.int64())),
            ],
            names=["id", "n", "d1", "d2", "keys", "packed"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch], length: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets of the documents whose ids the bitmap lets through."""
    for batch in batches:
        batch = batch.filter(pa.array(may_hold(wanted, batch.column(0).to_numpy())))
        sets = [shingles(spaced_words(t.as_py()), length).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _similar(shared: np.ndarray, n: int, others: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (n + others - shared)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, shingles_a, shingles_b) that are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            left, right = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(bool(_similar(np.int64(shared), len(left), np.int64(len(right)), percent)))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _likely_ends(block: pa.Table, percent: int) -> pa.Table:
    """The classes of a block that may have a link between an outsider and another component."""
    outside = block["outsider"].to_numpy(zero_copy_only=False)
    sizes, labels = block["n"].to_numpy(), block["label"].to_numpy()
    packed = np.concatenate([c.flatten().to_numpy() for c in block["packed"].chunks]).view(np.uint64).reshape(-1, 4)
    inside = np.flatnonzero(~outside)
    ends = np.zeros(len(outside), dtype=bool)
    for i in np.flatnonzero(outside):
        near = inside[labels[inside] != labels[i]]
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        bits = packed[near] ^ packed[i]
        differing = np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(_LOW_BITS)).sum(axis=1, dtype=np.int64)
        near = near[differing <= _allowed_differences(percent / 100)]
        ends[near] = True
        ends[i] = len(near) > 0
    return block.select(["pivot", "id", "n", "label", "outsider"]).filter(pa.array(ends))


def _confirm_block(block: pa.Table, percent: int) -> pa.Table:
    """Links from a block's outsiders to its other classes, one for each component reached.

    Counts shared shingles through a sorted list of all shingles of the block.
    """
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    outside, inside = block["outsider"].to_numpy(zero_copy_only=False), None
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in block["shingles"]]
    inside = np.flatnonzero(~outside)
    sizes = np.array([len(sets[i]) for i in inside], dtype=np.int64)
    links = []
    if len(inside):
        tokens = np.concatenate([sets[i] for i in inside])
        owners = np.repeat(np.arange(len(inside)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        for i in np.flatnonzero(outside):
            low, high = np.searchsorted(tokens, sets[i], "left"), np.searchsorted(tokens, sets[i], "right")
            shared = np.zeros(len(inside), dtype=np.int64)
            for a, b in zip(low[high > low], high[high > low]):
                shared[owners[a:b]] += 1
            near = _similar(shared, len(sets[i]), sizes, percent) & (labels[inside] != labels[i])
            reached, at = np.unique(labels[inside][near], return_index=True)
            links += [(int(ids[i]), int(ids[inside][near][k])) for k in at]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _differing(left: str, right: str) -> Column:
    """How many of the packed minima differ between two classes."""
    total = F.lit(0)
    for k in range(4):
        bits = F.expr(f"{left}[{k}] ^ {right}[{k}]")
        total = total + F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    return total


def _allowed_differences(similarity: float) -> int:
    """Six standard deviations over the differences expected at the threshold."""
    chance = 0.75 * (1 - similarity)
    return math.ceil(PACKED_MINIMA * chance + 6 * math.sqrt(PACKED_MINIMA * chance * (1 - chance)))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 26,
    band_rows: int = 5,
) -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` of their union or more.

    Returns (id, n_shingles, component_id, kept) for every row of docs: the
    size of its set, the smallest id that links lead to, and whether that is
    its own.  Words lie between ASCII white space, with A-Z lower-cased.

    The bands miss a pair just at 80 percent about three times in 100,000, and
    more similar pairs less often; raise `bands` for lower thresholds.

    Null and empty texts have no shingles and are linked with nothing.  A text
    shorter than a shingle is one shingle.  Rows that share an id count as one
    document.  Rows without an id have a component only through texts with an
    equal set; without one their component is null and they are kept.  Other
    columns of docs are ignored.
    """
    work = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        work.mapInArrow(
            in_slices(lambda batches: _sign(batches, shingle_words, bands, band_rows)),
            "id long, n long, d1 long, d2 long, keys array<long>, packed array<long>",
        ),
        "signatures",
    )
    equal = ["n", "d1", "d2"]
    classes = signed.where("n > 0").groupBy(*equal).agg(F.min("id").alias("class"))
    members = signed.where("id is not null and n > 0")
    # The class's own row carries its signature; repeated rows of one id collapse here.
    heads = stored(
        members.join(classes, equal)
        .where("id = class")
        .groupBy("id")
        .agg(F.first(F.struct("n", "keys", "packed")).alias("s"))
        .select("id", "s.*"),
        "classes",
    )

    banded = heads.select("id", F.explode("keys").alias("key"))
    pivots = banded.groupBy("key").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    starred = banded.join(pivots, "key").where("id <> pivot").select("pivot", "id").distinct()
    head = lambda side: heads.select(F.col("id").alias(side), F.struct("n", "packed").alias(f"s_{side}"))
    n_low, n_high = F.least("s_id.n", "s_pivot.n"), F.greatest("s_id.n", "s_pivot.n")
    likely = stored(
        starred.join(head("id"), "id")
        .join(head("pivot"), "pivot")
        .where(100 * n_low >= percent * n_high)
        .where(_differing("s_id.packed", "s_pivot.packed") <= _allowed_differences(percent / 100))
        .select("pivot", "id"),
        "candidates",
    )

    def sets_of(wanted: DataFrame) -> DataFrame:
        # Texts stay where they are: only the sets of candidates are shuffled.
        bitmap = key_bitmap(wanted)
        return stored(
            work.where("id is not null")
            .mapInArrow(in_slices(lambda batches: _shingle_sets(batches, shingle_words, bitmap)), "id long, shingles binary")
            .join(wanted, "id", "left_semi")
            .groupBy("id")
            .agg(F.first("shingles").alias("shingles")),
            "shingles",
        )

    sets = sets_of(likely.select("id").union(likely.select("pivot")).distinct())
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    confirmed = (
        likely.join(side("id"), "id")
        .join(side("pivot"), "pivot")
        .select(F.col("pivot").alias("a"), F.col("id").alias("b"), "pivot_shingles", "id_shingles")
        .mapInArrow(in_slices(lambda batches: _confirm(batches, percent)), "a long, b long")
    )
    confirmed = stored(confirmed, "links")
    found = component_labels(confirmed)
    ends = stored(_crossing_ends(starred.join(heads.select("id", "n", "packed"), "id"), found, percent), "ends")
    sets = sets.union(sets_of(ends.select("id").distinct().join(sets, "id", "left_anti")))
    crossing = (
        _blocks(ends, F.col("n"), BLOCK_SHINGLES)
        .join(sets, "id")
        .groupBy("pivot", "i", "j")
        .applyInArrow(lambda block: _confirm_block(block, percent), "a long, b long")
    )
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(crossing))

    component = F.coalesce("component", "class", "id")
    return (
        signed.join(classes, equal, "left")
        .join(labels.withColumnRenamed("node", "class"), "class", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _crossing_ends(group: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Classes that share a pivot with a likely partner in another component."""
    home = found.select(F.col("node").alias("pivot"), F.col("component").alias("home"))
    group = (
        group.join(found.withColumnRenamed("node", "id"), "id", "left")
        .join(home, "pivot", "left")
        .select("pivot", "id", "n", "packed", F.coalesce("component", "id").alias("label"), F.coalesce("home", "pivot").alias("home"))
        .withColumn("outsider", F.col("label") != F.col("home"))
        .drop("home")
    )
    kinds = "pivot long, id long, n long, label long, outsider boolean"
    return (
        _blocks(group, F.lit(1), BLOCK_CLASSES)
        .groupBy("pivot", "i", "j")
        .applyInArrow(lambda block: _likely_ends(block, percent), kinds)
        # An outsider is one of the others to other outsiders.
        .groupBy("pivot", "id", "n", "label")
        .agg(F.max("outsider").alias("outsider"))
    )


def _blocks(group: DataFrame, weight: Column, most: int) -> DataFrame:
    """Every pivot's outsiders beside all its classes, in blocks (i, j) of about `most` weight a side."""
    blocks = (
        group.groupBy("pivot")
        .agg(F.sum(weight).alias("all"), F.sum(F.when(F.col("outsider"), weight)).alias("outside"), F.count("*").alias("size"))
        .where("outside is not null and size > 1")
        .select("pivot", F.ceil(F.col("all") / most).cast("int").alias("across"), F.ceil(F.col("outside") / most).cast("int").alias("down"))
    )
    columns = ["pivot", "i", "j", *(c for c in group.columns if c not in ("pivot", "outsider"))]
    group = group.join(blocks, "pivot")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    placed = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    rows = group.where("outsider").withColumn("i", placed("down")).withColumn("j", every("across"))
    others = group.withColumn("j", placed("across")).withColumn("i", every("down"))
    return rows.select(*columns, F.lit(True).alias("outsider")).union(others.select(*columns, F.lit(False).alias("outsider")))
