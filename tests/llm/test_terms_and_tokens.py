"""Token ids, ranked search and source comparison against plain versions.  All texts are made up."""

from __future__ import annotations

import json
import math
import os
import random
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlake.llm import byte_pairs, ranked_search, source_divergence

ODD = [None, "", " \n", "word", "!?", "é" * 5000, "a b " * 20_000, " " * 200_000 + "x", "tab\tnbsp \x1c<|endoftext|> 12 it's", "word"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_the_tokenizer_s_for_any_mix_of_characters(vocabulary):
    pairs, tokenizer, rng = byte_pairs.load_pairs(vocabulary), Tokenizer.from_file(vocabulary), random.Random(5)
    alphabets = ["ab", "aeinst h", "  \n\t\x1c 　", "é中文日 á", "=-_#*", "0123 ²", "'sdrevlm t", "The quick, brown."]
    bytes_of = byte_pairs.token_bytes(json.load(open(vocabulary, encoding="utf-8")))
    for _ in range(6000):
        text = "".join(rng.choice(rng.choice(alphabets)) if rng.random() < 0.2 else rng.choice(alphabets[_ % 8]) for _ in range(rng.randrange(40)))
        ids = array("i")
        pairs.encode(text, ids)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
        assert byte_pairs.decode(ids.tolist(), bytes_of) == text


def test_whole_texts_are_encoded_and_decoded(spark, vocabulary):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)] + [(None, "no id", "x")], "doc_id long, text string, tokens string")
    encoded = byte_pairs.encode_texts(rows, vocabulary, keep=["doc_id", "tokens"])
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in [*enumerate(ODD), (None, "no id")]}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    texts = {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, vocabulary, keep=["doc_id"]).collect()}
    assert texts == {k: t or "" for k, t in [*enumerate(ODD), (None, "no id")]}
    assert byte_pairs.encode_texts(rows.limit(0), vocabulary).count() == 0


def ranking(docs, items, limit):
    """Every document scored for every item."""
    found = [(i, Counter(ranked_search.terms_of(t))) for i, t in docs]
    found = [(i, c, sum(c.values())) for i, c in found if c]
    terms, held, rows = sum(n for *_, n in found), Counter(w for _, c, _ in found for w in c), []
    for item, text in items:
        weights = {w: math.floor(1000 * math.log((2 * len(found) + 2) / (2 * held[w] + 1))) for w in set(ranked_search.terms_of(text))}
        scored = []
        for i, c, n in found:
            norm = 50 + 50 * n * len(found) // terms
            scored.append((-sum(x * (10**9 * c[w] // (1000 * c[w] + 20 * norm)) for w, x in weights.items() if c[w]), i is None, i or 0))
        rows += [(item, k + 1, None if missing else i, -s) for k, (s, missing, i) in enumerate(sorted(scored)[:limit]) if s]
    return sorted(rows, key=str)


def test_the_best_documents_are_found(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for k in range(700)]
    docs += [(1000 + k, docs[5][1]) for k in range(200)] + [(5, docs[5][1]), (None, "w1 w2 W3"), *((2000 + k, t) for k, t in enumerate(ODD))]
    items = [(k, " ".join(rng.choices(words, k=6))) for k in range(12)] + [(50, "W1 w1 nowhere"), (51, None), (52, "nowhere"), (53, "é")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        limit=9,
        items_at_once=7,
    )
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranking(docs, items, 9)
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    assert ranked_search.rank_documents(none, none).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_a_tree_bounds_its_documents_and_leaves_out_most(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(1.5 / np.arange(1, 201) ** 0.5, (3000, 200)).astype(np.int32)
    counts[1000:1400] = counts[0]
    docs, norms = rng.permutation(3000), rng.integers(50, 400, 3000)
    tree = ranked_search.grow(docs, norms, counts)
    assert sorted(tree.docs) == list(range(3000))
    for node, children in enumerate(tree.children):
        inside = slice(tree.first[node], tree.last[node])
        assert (tree.most[node] == tree.counts[inside].max(axis=0)).all() and tree.least[node] == tree.norms[inside].min()
        assert not children or sum(tree.last[c] - tree.first[c] for c in children) == tree.last[node] - tree.first[node]
    columns, weights = rng.choice(200, 8, replace=False), rng.integers(100, 5000, 8)
    best = ranked_search.Best(np.empty(0, np.int64), np.empty(0, np.int64))
    ranked_search.search(tree, columns, weights, best, 20)
    scored = ranked_search.scores(counts[:, columns], norms, weights)
    order = np.lexsort((docs, -scored))[:20]
    assert best.docs.tolist() == docs[order].tolist() and best.scores.tolist() == scored[order].tolist()


def differences(docs, least, top):
    """All shares of all terms, written out."""
    held, counts, rows = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in docs:
        words = source_divergence.terms_of(text)
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang in held:
        kept = [w for w, n in held[lang].items() if n >= least]
        sources = sorted(s for x, s in counts if x == lang)

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][w] - own[o][w]) for w in kept), o) for o in sources if o != s)
            terms = sorted((whole[w] - own[s][w], w.decode()) for w in kept if counts[lang, s][w] and own[s][w] > whole[w])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                rows += [(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(rows)


def test_sources_are_compared_as_if_written_out(spark):
    rng = random.Random(4)
    letters = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 4))) for _ in range(150)]
    docs = [(rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s2", "s2", "s3", None]), " ".join(rng.choices(letters, k=40))) for _ in range(400)]
    docs += [("en", "silent", None), ("xx", "a", "rare"), ("xx", "b", ""), *((None, "odd", t) for t in ODD), *docs[:50]]
    table = spark.createDataFrame([(*d, 0) for d in docs], "lang string, source string, text string, count int").repartition(5)
    found = source_divergence.source_divergence(table, least_docs=12, top_terms=7)
    assert sorted(tuple(r) for r in found.collect()) == differences(docs, 12, 7)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_postings_of_a_term_are_added_up_across_batches():
    import pyarrow as pa

    rows = [("a", "en", "s", 1, 1)] * 5 + [("b", "de", "s", 2, 1), ("b", "de", "t", 3, 1), ("b", "de", "s", 4, 1), ("b", "en", "s", 1, 1)]
    for size in range(1, 10):
        batches = [pa.RecordBatch.from_pylist([dict(zip(("term", "lang", "source", "count", "docs"), r)) for r in rows[k : k + size]]) for k in range(0, 9, size)]
        found = [r for b in source_divergence._fold(iter(batches), 3) for r in b.to_pylist()]
        assert [(r["term"], r["lang"], dict(zip(r["sources"], r["counts"])), r["total"]) for r in found] == [
            ("a", "en", {"s": 5}, 5),
            ("b", "de", {"s": 6, "t": 3}, 9),
        ]


def test_shares_stay_exact_for_large_counts():
    counts, total = [0, 1, 10**12, 8 * 10**14], 9 * 10**14
    assert source_divergence.shares(np.array(counts), np.array([total] * 4)).tolist() == [1 + 10**9 * (c + 5) // total for c in counts]
