"""How the sources of each language differ in the words they use.

Word counts come from an index built in one pass.  Each task gathers postings in
memory and, whenever they fill it, lets them go as a run sorted by term.  The runs
are dealt to shards by a hash of the term, merged there in term order through
Spark's sort, and folded into one row of frequencies a term as they stream by.
The distance of two sources starts from what it would be if neither had any word,
and every term that one of them has then corrects it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.storage import stored

#: A run is written once a task holds this many postings.
RUN_POSTINGS = 1 << 19
#: Terms times sources that a task compares at once.
_CELLS = 1 << 20

_TERM_BYTES = bytes(
    32 if b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)
POSTINGS = "term string, lang string, source string, count long, docs long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and all non-ASCII characters, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


# --- the index ---------------------------------------------------------------


def _sorted_run(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    groups = list(counts)
    terms = pa.array([t for g in groups for t in counts[g]], pa.binary()).cast(pa.string())
    sizes = [len(counts[g]) for g in groups]
    number = np.repeat(np.arange(len(groups)), sizes)
    columns = {
        "term": terms,
        "lang": pa.array([lang for lang, _ in groups], pa.string()).take(number),
        "source": pa.array([source for _, source in groups], pa.string()).take(number),
        "count": pa.array([n for g in groups for n in counts[g].values()], pa.int64()),
        "docs": pa.array([docs[g][t] for g in groups for t in counts[g]], pa.int64()),
    }
    run = pa.table(columns)
    yield from run.take(pc.sort_indices(run["term"])).to_batches(max_chunksize=1 << 16)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of (term, language, source) with occurrences and documents, in runs sorted by term."""
    counts: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = terms_of(text.as_py())
            group = counts.setdefault((lang, source), Counter())
            held -= len(group)
            group.update(words)
            docs.setdefault((lang, source), Counter()).update(set(words))
            held += len(group)
            if held >= RUN_POSTINGS:
                yield from _sorted_run(counts, docs)
                counts, docs, held = {}, {}, 0
    if held:
        yield from _sorted_run(counts, docs)


def _fold(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Add up postings that arrive in the order of term and language: one row a term."""
    waiting = None  # postings of the last term, which may go on in the next batch

    def rows(postings: pa.Table) -> list[pa.RecordBatch]:
        whole = postings.group_by(["term", "lang"], use_threads=False).aggregate(
            [("source", "list"), ("count", "list"), ("count", "sum"), ("docs", "sum")]
        )
        kept = whole.filter(pc.greater_equal(whole["docs_sum"], least_docs))
        return kept.select(["term", "lang", "source_list", "count_list", "count_sum"]).rename_columns(
            ["term", "lang", "sources", "counts", "total"]
        ).to_batches()

    for batch in batches:
        part = pa.Table.from_batches([batch])
        part = pa.concat_tables([waiting, part]) if waiting is not None else part
        added = part.group_by(["term", "lang", "source"], use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
        added = added.select(["term", "lang", "source", "count_sum", "docs_sum"]).rename_columns(part.column_names)
        if not len(part):
            continue
        last = pc.and_(pc.equal(added["term"], part["term"][-1]), pc.equal(added["lang"], part["lang"][-1]))
        waiting = added.filter(last)
        yield from rows(added.filter(pc.invert(last)))
    if waiting is not None:
        yield from rows(waiting)


def term_frequencies(docs: DataFrame, lang_col: str, source_col: str, text_col: str, least_docs: int) -> DataFrame:
    """(term, lang, sources, counts, total) for each term in at least `least_docs` documents of a language."""
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    runs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text")).mapInArrow(
        _index, POSTINGS
    )
    shards = runs.repartition("term", "lang").sortWithinPartitions("term", "lang")
    return shards.mapInArrow(
        lambda batches: _fold(batches, least_docs), "term string, lang string, sources array<string>, counts array<long>, total long"
    )


# --- comparison --------------------------------------------------------------


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5)
    return F.call_function("div", scaled, F.nullif(total + 5 * terms, F.lit(0)).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays; totals include what smoothing adds.  Digits come three at a time, which keeps to 64 bits."""
    found, rest = np.zeros_like(counts), counts + 5
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // totals
        rest = rest % totals
    return found + 1


def _correct(batches: Iterator[pa.RecordBatch], langs: dict[str, tuple[list[str], list[int]]]) -> Iterator[pa.RecordBatch]:
    """For each pair of sources, how far the terms that one of them has move their distance."""
    place = {lang: {s: k for k, s in enumerate(sources)} for lang, (sources, _) in langs.items()}
    moved: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            sources, totals = langs[lang][0], np.array(langs[lang][1], np.int64)
            without = shares(np.zeros(len(sources), np.int64), totals)
            apart = np.abs(without[:, None] - without)
            sums = moved.setdefault(lang, np.zeros(apart.shape, np.int64))
            rows = batch.filter(pc.equal(batch.column(0), lang))
            step = max(1, _CELLS // len(sources))
            for at in range(0, len(rows), step):
                part = rows.slice(at, step)
                term = np.repeat(np.arange(len(part)), np.diff(part.column(1).offsets.to_numpy()))
                source = np.array([place[lang][s] for s in part.column(1).flatten().to_pylist()], np.int64)
                counts = np.zeros((len(part), len(sources)), np.int64)
                counts[term, source] = part.column(2).flatten().to_numpy()
                found, has = shares(counts, totals), counts > 0
                for s in np.unique(source):
                    mine = has[:, s]
                    change = np.abs(found[mine] - found[mine, s][:, None]) - apart[s]
                    sums[s] += change.sum(axis=0)
                    sums[:, s] += np.where(has[mine], 0, change).sum(axis=0)
    for lang, sums in moved.items():
        names = pa.array(langs[lang][0], pa.string())
        for s, row in enumerate(sums):
            columns = [pa.array([lang] * len(row), pa.string()), names.take(pa.array([s] * len(row))), names, pa.array(row)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "moved"])


def source_divergence(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    least_docs: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """Distances between a language's sources, and the terms each uses more than its language does.

    Returns (lang, source, part, item, value, rank).  In part `pair`, item is
    another source of the language and value the sum over all kept terms of how far
    the two sources' shares of the term are apart.  In part `term`, item is one of
    the `top_terms` terms whose share in the source is most above that in the
    language.  Shares are smoothed and in billionths; a term is kept if at least
    `least_docs` documents of the language have it.  Ranks run from the highest
    value, equal ones by item.

    A null language, source or text counts as an empty one.  Repeated rows count
    again.  A language without kept terms has its pairs, at distance 0.

    Documents are read once for their terms and once for their languages and
    sources.  Tasks hold one number for each pair of a language's sources, as many
    as the result has rows for it.
    """
    frequencies = stored(term_frequencies(docs, lang_col, source_col, text_col, least_docs), "term_frequencies")
    text = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    groups = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source")).distinct()
    postings = frequencies.select("term", "lang", "total", F.explode(F.arrays_zip("sources", "counts")).alias("p")).select(
        "term", "lang", "total", F.col("p.sources").alias("source"), F.col("p.counts").alias("count")
    )
    sizes = frequencies.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    groups = stored(
        groups.join(sizes, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "source_total"]),
        "source_totals",
    )

    above = share(F.col("count"), F.col("source_total"), F.col("terms")) - share(F.col("total"), F.col("lang_total"), F.col("terms"))
    terms = postings.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    langs: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("terms > 0").collect():
        sources, sums = langs.setdefault(row.lang, ([], []))
        sources.append(row.source)
        sums.append(row.source_total + 5 * row.terms)
    moved = frequencies.select("lang", "sources", "counts").mapInArrow(
        lambda batches: _correct(batches, langs), "lang string, source string, item string, moved long"
    )
    moved = moved.groupBy("lang", "source", "item").agg(F.sum("moved").alias("moved"))
    bare = groups.select("lang", "source", "terms", share(F.lit(0), F.col("source_total"), F.col("terms")).alias("bare"))
    other = bare.select("lang", F.col("source").alias("item"), F.col("bare").alias("other_bare"))
    start = F.col("terms") * F.abs(F.col("bare") - F.col("other_bare"))
    pairs = bare.join(other, "lang").where("source != item").join(moved, ["lang", "source", "item"], "left").select(
        "lang",
        "source",
        F.lit("pair").alias("part"),
        "item",
        (F.coalesce(start, F.lit(0)) + F.coalesce("moved", F.lit(0))).alias("value"),
    )
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
