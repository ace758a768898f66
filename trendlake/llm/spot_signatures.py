"""Fingerprints of documents by spot signatures.

Common words are spread evenly through prose and rare in lists and menus.  Each
one anchors a chain of the content words that follow it, and the set of a text's
chains is its fingerprint.  Two fingerprints are compared by the Jaccard
coefficient, which their sizes bound from above, so sets of very different size
are told apart without looking into them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.words import chain, distinct, hash_words, mix, plain_tokens
from trendlake.llm.workers import in_slices

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he his i in is it not of on or that the this to was were with"
    " au aux avec ce dans des du elle en est et il la le les ne pas pour qui sur un une"
    " als auf das dem den der des die ein eine für ist mit nicht sich sie und von zu"
    " como con de del el es esa ese los las más no para por que se su una y"
).split()

CHAIN_WORDS = 2
MORE_ANCHORS = 64
PARTITION_BASE = 1.25
CHARACTERS_TOGETHER = 1 << 15
ROWS_TOGETHER = 200

_ANCHOR_HASHES = np.unique(hash_words(ANCHORS))


def signatures(text: str | None) -> np.ndarray:
    """The sorted set of a text's chains, each with the anchor that it follows.

    Lists and tables have few common words, so a share of all words, chosen by
    hash, are anchors as well: about 64 of them, and an eighth at least.  The share
    falls little by little as texts grow, so a word more or less never changes much.
    Only a text without words has no signatures.
    """
    return _signature_sets([text])[0]


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in order, and how many there are up to the end of each text."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    # A line break between two texts belongs to no word.
    tokens = plain_tokens(b"\n".join(encoded))
    return tokens.hashes, tokens.starts.searchsorted(np.cumsum([len(e) + 1 for e in encoded]))


def _signature_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The signatures of each text, found in one pass over all of them."""
    words, ends = _words(texts)
    counts = np.diff(ends, prepend=0)
    nearest = _ANCHOR_HASHES.searchsorted(words)
    common = _ANCHOR_HASHES.take(nearest, mode="clip") == words
    del nearest
    share = np.maximum(MORE_ANCHORS / np.maximum(counts, MORE_ANCHORS), 1 / 8)
    chosen = words >> np.uint64(32) < np.repeat((share * (1 << 32)).astype(np.uint64), counts)
    anchors = np.flatnonzero(common | chosen)
    content = np.flatnonzero(~common)
    # The place among the content words of the one that follows each anchor, and where its text ends there.
    following = content.searchsorted(anchors, "right")
    last = np.repeat(content.searchsorted(ends), np.diff(anchors.searchsorted(ends), prepend=0))
    whole = following + CHAIN_WORDS <= last
    anchors, following = anchors[whole], following[whole]
    chains = chain(words[content], CHAIN_WORDS)
    found = mix(words[anchors] + mix(chains[following]))
    sets, first, begin = [], 0, 0
    for end, to in zip(ends.tolist(), anchors.searchsorted(ends).tolist()):
        sets.append(distinct(found[first:to] if to > first else chain(words[begin:end], min(CHAIN_WORDS, end - begin))))
        first, begin = to, end
    return sets


def _together(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, short ones several at a time."""
    group, length = [], 0
    for text in texts:
        size = len(text or "")
        if group and length + size > CHARACTERS_TOGETHER:
            yield group
            group, length = [], 0
        group.append(text)
        length += size
    if group:
        yield group


def size_partition(size: int) -> int:
    """Sets whose partitions are k + 1 apart have sizes over 1.25 ** k apart."""
    return int(np.log(size) / np.log(PARTITION_BASE)) if size else -1


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard coefficient of two signature sets; 0 where it cannot reach `least`.

    Two empty sets are alike, an empty one and another are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    apart = abs(size_partition(len(a)) - size_partition(len(b)))
    if PARTITION_BASE ** -(apart - 1) < least or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def _compare(batches: Iterator[pa.RecordBatch], texts: int, least: float, names: list[str]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.list_(pa.int64())] * texts + [pa.float64()] * (texts - 1)
    for batch in batches:
        columns = [
            [s for group in _together(text.as_py() for text in column) for s in _signature_sets(group)]
            for column in batch.columns[:texts]
        ]
        alike = [[likeness(a, b, least) for a, b in zip(columns[0], other)] for other in columns[1:]]
        sets = [[s.view(np.int64) for s in column] for column in columns]
        arrays = [pa.array(c, k) for c, k in zip(sets + alike, kinds)]
        yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[texts:]], names=names)


def compare_texts(docs: DataFrame, text_col: str, others: list[str], keep: list[str], least: float = 0.0) -> DataFrame:
    """Fingerprint each row's text and the texts beside it, and say how alike they are.

    Returns, for every text column c, c_signatures, the sorted signature set;
    for every other column c also c_likeness to text_col's, from 0 to 1; and the
    columns in keep.  Null and empty texts have an empty set.  Rows are handled
    one by one, so repeated rows and null ids stay as they are.
    """
    columns = [text_col, *others]
    names = [f"{c}_signatures" for c in columns] + [f"{c}_likeness" for c in others]
    kinds = ["array<long>"] * len(columns) + ["double"] * len(others)
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds))
    schema += "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    work = docs.select(*(F.col(c).alias(f"__{k}") for k, c in enumerate(columns)), *keep)
    step = in_slices(lambda batches: _compare(batches, len(columns), least, names + keep), ROWS_TOGETHER)
    return work.mapInArrow(step, schema)
