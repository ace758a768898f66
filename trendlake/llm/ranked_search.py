"""Ranked lexical search of whole documents for a table of query items.

Documents are reduced to the terms that some item asks for.  Groups of them are
laid out as frequent-pattern trees: terms stand in order of how many documents
hold them, so documents with the same common terms share the beginning of their
paths.  Every node knows the highest count of each term and the smallest length
norm beneath it, which bounds the score of all documents below.  An item searches
a tree depth first, most promising branch first, and leaves out what can't reach
its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import stored

#: Documents and terms of one tree; its table of counts takes 4 bytes for each pair.
TREE_DOCS = 4096
TREE_TERMS = 2048
LEAF_DOCS = 48
_LOOK_AHEAD = 64

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UNIT = 1_000_000_000
_WORD_BYTES = bytes(
    32 if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F else b + 32 if 0x41 <= b <= 0x5A else b
    for b in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


# --- documents as restricted term vectors -----------------------------------


def _restrict(batches: Iterator[pa.RecordBatch], wanted: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, counts, ends = [], [], [], [0]
        for text in batch.column(1):
            words = terms_of(text.as_py())
            found = Counter(filter(wanted.__contains__, words))
            lengths.append(len(words))
            terms.extend(map(wanted.__getitem__, found))
            counts.extend(found.values())
            ends.append(len(terms))
        arrays = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *arrays], names=["doc", "n", "terms", "counts"])


# --- trees -----------------------------------------------------------------


@dataclass
class Tree:
    """Documents in path order, and nodes that each cover a range of them."""

    docs: np.ndarray
    norms: np.ndarray
    counts: np.ndarray  # documents by terms
    first: list[int]
    last: list[int]
    children: list[list[int]]
    most: np.ndarray  # nodes by terms: the highest count beneath
    least: np.ndarray  # the smallest norm beneath


def grow(docs: np.ndarray, norms: np.ndarray, counts: np.ndarray) -> Tree:
    """Build a tree; the columns of counts stand in falling document frequency.

    A node's documents share their path up to some term and part at the next
    one.  Branches of few documents are kept together.  A node of at most
    `LEAF_DOCS` documents, or one whose documents hold the same terms, is a leaf.
    """
    order = np.arange(len(docs))
    first, last, children = [0], [len(docs)], [[]]
    todo = [(0, 0)]  # a node, and the first column where its documents may differ
    while todo:
        node, column = todo.pop()
        start, rows = first[node], order[first[node] : last[node]]
        if len(rows) <= LEAF_DOCS:
            continue
        differ = np.zeros(0, bool)
        while column < counts.shape[1] and not differ.any():
            held = counts[rows, column : column + _LOOK_AHEAD] > 0
            differ = held.any(axis=0) & ~held.all(axis=0)
            column += _LOOK_AHEAD
        if not differ.any():
            continue
        column -= _LOOK_AHEAD
        held &= differ
        following = np.where(held.any(axis=1), held.argmax(axis=1), held.shape[1])
        sorting = np.argsort(following, kind="stable")
        order[first[node] : last[node]] = rows[sorting]
        sizes = np.bincount(following)
        begin = end = 0
        for term, size in enumerate(sizes):
            large = size > LEAF_DOCS
            if end > begin and (large or end - begin > LEAF_DOCS):
                begin = _branch(first, last, children, node, start + begin, start + end) - start
            end += size
            if large:
                begin = _branch(first, last, children, node, start + begin, start + end) - start
                todo.append((len(first) - 1, column + term + 1 if term < held.shape[1] else column + _LOOK_AHEAD))
        if end > begin:
            _branch(first, last, children, node, start + begin, start + end)
    counts, norms = counts[order], norms[order]
    most = np.zeros((len(first), counts.shape[1]), counts.dtype)
    least = np.zeros(len(first), np.int64)
    for node in range(len(first) - 1, -1, -1):  # children come after their parents
        if children[node]:
            most[node], least[node] = most[children[node]].max(axis=0), least[children[node]].min()
        else:
            most[node] = counts[first[node] : last[node]].max(axis=0)
            least[node] = norms[first[node] : last[node]].min()
    return Tree(docs[order], norms, counts, first, last, children, most, least)


def _branch(first: list[int], last: list[int], children: list[list[int]], parent: int, begin: int, end: int) -> int:
    children[parent].append(len(first))
    first.append(begin)
    last.append(end)
    children.append([])
    return end


def scores(counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of documents, or upper bounds of nodes; they rise with counts and fall with norms."""
    counts = counts.astype(np.int64)
    return (_UNIT * counts // (1000 * counts + 20 * norms[:, None])) @ weights


@dataclass
class Best:
    """The best documents found so far for one item."""

    docs: np.ndarray
    scores: np.ndarray

    def add(self, docs: np.ndarray, found: np.ndarray, limit: int) -> None:
        docs, found = np.append(self.docs, docs), np.append(self.scores, found)
        order = np.lexsort((docs, -found))[:limit]
        self.docs, self.scores = docs[order], found[order]


def search(tree: Tree, columns: np.ndarray, weights: np.ndarray, best: Best, limit: int) -> None:
    """Add the tree's best documents for one item, given by its terms' columns and weights."""
    bounds = scores(tree.most[:, columns], tree.least, weights)
    todo = [0]
    while todo:
        node = todo.pop()
        least = best.scores[-1] if len(best.scores) == limit else 1
        if bounds[node] < least:
            continue
        if tree.children[node]:
            todo.extend(sorted(tree.children[node], key=bounds.__getitem__))
            continue
        rows = slice(tree.first[node], tree.last[node])
        found = scores(tree.counts[rows][:, columns], tree.norms[rows], weights)
        good = found >= least
        if good.any():
            best.add(tree.docs[rows][good], found[good], limit)


# --- items -----------------------------------------------------------------


def item_blocks(items: list[np.ndarray]) -> list[tuple[np.ndarray, list[int]]]:
    """Group items so that each group asks for about `TREE_TERMS` terms: (sorted terms, items)."""
    blocks: list[tuple[set, list[int]]] = []
    for item, asked in enumerate(items):
        if not blocks or len(blocks[-1][0].union(asked.tolist())) > TREE_TERMS:
            blocks.append((set(), []))
        blocks[-1][0].update(asked.tolist())
        blocks[-1][1].append(item)
    return [(np.array(sorted(terms), np.int64), members) for terms, members in blocks]


@dataclass
class Queries:
    """Items as lists of term ranks, the most frequent term being 0."""

    ids: list
    items: list[np.ndarray]
    rank: np.ndarray  # of each term number
    weights: np.ndarray  # of each rank
    mean_length: tuple[int, int]  # all terms, and the documents that have them

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        terms, docs = self.mean_length
        return np.array([50 + 50 * n * docs // terms for n in lengths.tolist()], np.int64)


def _search_all(batches: Iterator[pa.RecordBatch], queries: Queries, limit: int) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.int64)
    best = [Best(none, none) for _ in queries.items]
    blocks = item_blocks(queries.items)
    for batch in batches:
        for at in range(0, len(batch), TREE_DOCS):
            docs, lengths, terms, counts = batch.slice(at, TREE_DOCS).columns
            rows = np.repeat(np.arange(len(docs)), np.diff(terms.offsets.to_numpy()))
            terms, counts = queries.rank[terms.flatten().to_numpy()], counts.flatten().to_numpy()
            norms = queries.norms(lengths)
            for block, members in blocks:
                place = np.minimum(np.searchsorted(block, terms), len(block) - 1)
                inside = block[place] == terms
                table = np.zeros((len(docs), len(block)), np.int32)
                table[rows[inside], place[inside]] = counts[inside]
                tree = grow(docs.to_numpy(), norms, table)
                for item in members:
                    asked = queries.items[item]
                    search(tree, np.searchsorted(block, asked), queries.weights[asked], best[item], limit)
    for item, found in zip(queries.ids, best):
        columns = [pa.array([item] * len(found.docs), pa.int64()), pa.array(found.docs), pa.array(found.scores)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc", "score"])


_NO_ID = (1 << 63) - 1


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    limit: int = 50,
    items_at_once: int = 4096,
) -> DataFrame:
    """The `limit` best documents for each item: (item_col, rank, id_col, score).

    Terms are runs of ASCII letters, digits and non-ASCII characters.  A term's
    weight falls with the documents that hold it; its share in a score rises with
    its count in the document and falls with the document's length.  Scores are
    whole numbers above 0; equal ones are ranked by ascending id, a null id last.

    Null and empty texts have no terms and are never found.  Repeated documents
    are ranked one by one, and repeated items each get their ranks.  Without
    documents or items the result is empty.

    All documents are read once for every `items_at_once` items, whose terms are
    held in every task, and reduced to those terms.  Each task keeps `limit`
    documents an item, so that no more than these are shuffled.
    """
    parts = 1 + items.count() // items_at_once
    found = [_rank_part(docs, items, part, parts, id_col, text_col, item_col, item_text, limit) for part in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _rank_part(docs, items, part, parts, id_col, text_col, item_col, item_text, limit) -> DataFrame:
    lowered = F.translate(item_text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))
    chosen = items.where(F.pmod(F.xxhash64(item_col, item_text), F.lit(parts)) == part)
    asked = chosen.select(F.col(item_col).cast("long").alias("item"), terms.alias("terms")).collect()
    number: dict[bytes, int] = {}
    numbered = [[number.setdefault(t.encode(), len(number)) for t in row.terms or []] for row in asked]

    vectors = stored(
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: _restrict(batches, number), "doc long, n long, terms array<int>, counts array<int>"
        ),
        "term_vectors",
    )
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    held = np.zeros(len(number), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    by_frequency = np.argsort(-held, kind="stable")
    rank = np.empty_like(by_frequency)
    rank[by_frequency] = np.arange(len(rank))
    weights = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(n) + 1))) for n in held[by_frequency]]
    present = [rank[[t for t in item if held[t]]] if any(held[t] for t in item) else np.empty(0, np.int64) for item in numbered]
    queries = Queries(
        [row.item for row, terms in zip(asked, present) if len(terms)],
        [terms for terms in present if len(terms)],
        rank,
        np.array(weights, np.int64),
        (total.terms, total.docs),
    )
    best = vectors.where(F.size("terms") > 0).mapInArrow(
        lambda batches: _search_all(batches, queries, limit), "item long, doc long, score long"
    )
    # Many tasks' candidates for one item are first reduced in shares.
    order = [F.desc("score"), F.asc("doc")]
    shares = Window.partitionBy("item", F.pmod("doc", F.lit(32))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= limit)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= limit)
    return best.select(F.col("item").alias(item_col), "rank", F.nullif("doc", F.lit(_NO_ID)).alias(id_col), "score")
