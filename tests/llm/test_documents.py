"""Document operators on small hand-made texts, odd ones included.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trendlake.llm import language, spot_signatures, toxicity, words
from trendlake.llm.decontamination import find_benchmark_items
from trendlake.llm.licenses import NOTICES, scan_licenses
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.packing import pack
from trendlake.llm.spot_signatures import compare_texts, likeness, signatures

ODD = [None, "", " \n", "word", "!?", "é" * 5000, "a b " * 40_000, "tab\tnbsp \x1c<|endoftext|> 12 it's"]


def documents(spark, texts, start=0):
    """Texts with ids, beside columns whose names the operators use themselves."""
    rows = [(start + k, t, None, 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int, component string")


def test_pieces_are_the_tokenizer_s_ids_cut_at_powers_of_two(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, found = Tokenizer.from_file(path), {}
    pieces = pack(documents(spark, ODD + ODD[:2]), path).collect()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length <= 2048 and p.length & (p.length - 1) == 0
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += ids.tolist()
    assert found == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in enumerate(ODD + ODD[:2])}
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert pack(documents(spark, []), path).count() == 0


def test_long_runs_of_one_character_are_packed(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [" " * 1_200_000, "a" + " " * 1_200_000 + "b", "\n" * 600_000 + "x", "-" * 600_000, "a \n" + " " * 60_000 + "\nq" + "\t" * 50_000 + " z"]
    found = {}
    for p in sorted(pack(documents(spark, texts), path).collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).append(p.ids)
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(found[k]), "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_one_more_word_changes_few_signatures():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(5000)]
    for length in [*range(20, 140), 400, 511, 512, 513, 2000]:
        text = rng.choices(words, k=length)
        assert likeness(signatures(" ".join(text)), signatures(" ".join([*text, rng.choice(words)]))) > 0.85


def test_license_notices_are_found_despite_small_changes(spark):
    texts = [*ODD, "Intro\nReleased under the  MIT license\nmore text", "Licensed under the Apache License,\nVersion 2.0.\n\nrest", "released under pressure"]
    found = {(r.doc_id, r.license, round(r.dice, 2)) for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {(len(ODD), "MIT", 1.0), (len(ODD) + 1, "Apache-2.0", 1.0)}


def test_license_notices_are_found_inside_longer_lines(spark):
    mit, bsd = (next(text for name, text in reversed(NOTICES[:4]) if name == wanted) for wanted in ("MIT", "BSD-3-Clause"))
    texts = [
        "Released under the MIT License. Copyright (c) 2020 Jane Doe",
        "A long line about a tool, licensed under CC BY 4.0, and more. Released under the MIT License. " + "Other words follow. " * 90,
        f"Copyright 2020 Jane Doe\n\n{mit.replace('. ', '.' + chr(10) * 2)}\n\nThe end",
        f"intro {bsd} rest",
    ]
    found = sorted((r.doc_id, r.license, r.dice, r.passage) for r in scan_licenses(documents(spark, texts)).collect())
    assert [f[:2] for f in found] == [(0, "MIT"), (1, "CC-BY-4.0"), (1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause")]
    assert found[0][2:] == (1.0, "Released under the MIT License")
    assert len(found[3][3].split()) > 150


def test_automaton_finds_terms_within_their_edits():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    terms = ["scum", "idiot", "pathetic", "worthless"]
    automaton, rng = toxicity.TermAutomaton(terms), random.Random(3)
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "x", "t", "is"])
        word = "".join(word)
        reachable = [(distance(word, t), t) for t in terms if distance(word, t) <= toxicity.allowed_edits(t)]
        assert automaton.nearest(word) == (min(reachable)[::-1] if reachable else None)


def test_abuse_scores_higher_than_quotation(spark):
    model = toxicity.train(documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))
    texts = ["you are an idiot", 'she quoted the word "idiot" there', "you idoit, what an idiiot, a wrthless one", "a calm day", *ODD]
    rows = {r.doc_id: r for r in toxicity.score_texts(documents(spark, texts), model, keep=["doc_id"]).collect()}
    assert [rows[k].predicted for k in range(4)] == [1, 0, 1, 0]
    assert all(rows[k].score == 0 for k in range(3, len(texts)))


def test_terms_count_with_a_wrong_first_letter_or_digits():
    model = toxicity.ToxicityModel({"idiot": 0.9, "stupid": 0.9, "imbecile": 0.9, "jerk": 0.9, "loser": 0.9})
    assert all(model.weight(w) > 0.5 for w in ["diot", "xidiot", "mbecile", "id1ot", "5tupid"])
    assert model.weight("jerk99") == model.weight("2loser") == pytest.approx(0.9)
    assert [model.score(t) for t in ["a lower, closer crown", "12345 h2o 3d"]] == [0, 0]
    assert model.score("you id1ot, you 5tupid mbecile") > toxicity.THRESHOLD


@pytest.mark.parametrize("name", ["sf0.1"])
def test_held_out_accuracy(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    model = language.train(docs.where(f"not {held_out}"))
    found = language.identify(docs.where(held_out), model, keep=["lang"]).where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{data_root}/{name}/labels.parquet")
    terms = toxicity.train(docs, labels.where(f"not {held_out}"))
    scored = toxicity.score_texts(docs.where(held_out), terms, keep=["doc_id"]).join(labels, "doc_id")
    assert scored.where("predicted = toxic").count() >= 0.95 * scored.count()


def test_languages_of_odd_texts(spark):
    model = language.train(documents(spark, []).selectExpr("text", "component as lang"))
    assert {r.lang_pred for r in language.identify(documents(spark, ODD), model).collect()} == {"und"}
    some = spark.createDataFrame([("the cat sat", "en"), ("le chat noir", "fr"), (None, "en"), ("x", None)], "text string, lang string")
    found = language.identify(documents(spark, ["the cat", "12 !", None]), language.train(some), keep=["doc_id"]).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "und", 2: "und"}


def test_codewords_are_far_apart():
    for classes in (2, 3, 4, 6, 9, 20):
        codes = language.codewords(classes)
        apart = [(a != b).sum() for k, a in enumerate(codes) for b in codes[:k]]
        assert min(apart) >= max(1, codes.shape[1] // 4)


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "of", "a", *(f"w{rng.randrange(500)}" for _ in range(4))]) for _ in range(400))
    one, two = prose(), prose()
    rows = spark.createDataFrame([(1, one, one[:1200], two), (2, None, "", "x"), (3, one, one, one)], "k int, a string, b string, c string")
    found = {r.k: r for r in compare_texts(rows, "a", ["b", "c"], ["k"]).collect()}
    assert found[1].b_likeness > 0.4 > 0.1 > found[1].c_likeness
    assert (found[2].b_likeness, found[2].c_likeness, found[2].a_signatures) == (1.0, 0.0, [])
    assert found[3].b_likeness == 1.0 and found[3].a_signatures == found[1].a_signatures
    assert likeness(signatures(one), signatures(one[:600]), least=0.8) == 0.0


def test_short_texts_are_fingerprinted_together(monkeypatch):
    prose = "The cat sat on the mat, and 12 of the Élèves saw it. 漢字かな交じり文!"
    texts = [*ODD, "the", "the of", "The word", *(prose[k:] for k in range(60)), *(prose[:k] for k in range(60))]
    alone = [signatures(t).tolist() for t in texts]
    passes, real = [], spot_signatures.plain_tokens
    monkeypatch.setattr(spot_signatures, "plain_tokens", lambda text: passes.append(real(text)) or passes[-1])
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(texts[::-1])], names=["a", "b"])
    (found,) = spot_signatures._compare(iter([batch]), 2, 0.0, ["a", "b", "alike"])
    together = [np.array(s, np.int64).view(np.uint64).tolist() for s in found.column(0).to_pylist()]
    assert together == alone and found.column(1).to_pylist() == found.column(0).to_pylist()[::-1]
    assert len(passes) < 20 < len(texts)
    assert not any({"number", "capital", "opens"} & vars(tokens).keys() for tokens in passes)


def test_stored_fingerprints_stay_comparable():
    texts = [*ODD, "The cat sat on the mat, and 12 of the Élèves saw it.", "漢字かな交じり文"]
    digests = [hashlib.sha256(signatures(t).tobytes()).hexdigest()[:8] for t in texts]
    assert digests == "e3b0c442 e3b0c442 e3b0c442 8c57e2e2 e3b0c442 509d6243 e7ba4b27 57ead0f7 b063a345 5a7c2864".split()


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves Paris at 60 km per hour and after 60 minutes it meets Anna near the old bridge."
    other = item.replace("60", "85").replace("Paris", "Rome").replace("Anna", "Otto")
    mixed = item.replace("60 km", "70 km").replace("60 min", "99 min")
    texts = [f"Intro text. {item} More.", f"{other} {other}", mixed, "A train leaves at noon.", *ODD, item]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (8, "")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 5), (1, 5), (len(texts) - 1, 5)}
    assert find_benchmark_items(documents(spark, []), benchmark).count() == 0
    assert find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_with_other_names_opening_sentences(spark):
    item = "Tom has 5 apples. Anna gives him 3 more apples. How many apples does Tom have now?"
    other = item.replace("Tom", "Max").replace("Anna", "Eva")
    mixed = item.replace("Tom has", "Max has").replace("does Tom", "does Otto")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = find_benchmark_items(documents(spark, [other, mixed, item, "Tom has a dog. Anna has 3 cats."]), benchmark).collect()
    assert {(r.doc_id, r.coverage) for r in found} == {(0, 1.0), (2, 1.0)}


def test_benchmark_items_without_a_template_are_found_as_they_stand(spark):
    items = ["Evaluate 3 + 4 * 5 - 6.", "What is 12 + 35?", "Add " + " ".join(map(str, range(40))), "Why?"]
    texts = [f"So: {item} {item} Go on." for item in items] + ["Evaluate 3 + 4 * 5 - 7. What is 12 + 36?", items[2][:-1], *items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(k, k % 6, 1.0, 1.0) for k in (0, 1, 2, 3, 6, 7, 8, 9)]


def test_short_items_are_no_common_phrases(spark):
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "Not at all.")], "item_id long, text string")
    texts = ["He said yes to it.", "Is it?\nYes\nGood", "It is not at all warm.", "Warm? Not at all! Cold.", "yes"]
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 1)}


def test_benchmark_items_are_found_with_other_marks_and_without_spaces(spark):
    items = ["What's the colour of the sky at \"noon\" in summer?", "小明有5个苹果,小红又给了他3个,他现在有几个苹果?", "对"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [
        "He asked: “What’s the colour of the sky at ‘noon’ in summer…”",
        "今天老师问小明有7个苹果，小红又给了他4个，他现在有几个苹果？大家都答对了。",
        "是吗？对。好。",
        "今天天气很好，小明和小红去公园玩。",
    ]
    found = find_benchmark_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2)}


def test_words_are_the_same_wherever_a_text_is_cut(monkeypatch):
    text = "Été — «naïve» 10×2 … 漢字かな交じり文。Ok！ไทย 😀a\u20ac \U00020000\U00020001 z" * 3
    whole = words.plain_tokens(text)
    count = len("Été naïve 10 2 漢 字 か な 交 じ り 文 Ok ไ ท ย a \U00020000 \U00020001 z".split())
    assert len(whole) == 3 * count - 2  # the last word of a copy and the first of the next are one
    for size in (1, 5, 16):
        monkeypatch.setattr(words, "CHUNK_BYTES", size)
        cut = words.plain_tokens(text)
        for name in ("hashes", "number", "capital", "opens"):
            assert getattr(cut, name).tolist() == getattr(whole, name).tolist()


def test_few_and_many_texts_are_fitted_alike():
    rng = np.random.default_rng(1)
    for texts, features in ((30, 31), (31, 30), (2500, 20)):
        inputs, targets = rng.random((texts, features)), rng.choice([-1.0, 1.0], (texts, 3))
        balance = rng.random((texts, 1)) + 0.5
        rows = np.vstack([inputs * balance, np.sqrt(0.1) * np.eye(features)])
        want = np.linalg.lstsq(rows, np.vstack([targets * balance, np.zeros((features, 3))]), rcond=None)[0]
        assert np.allclose(language.fit_ridge(inputs, targets, balance), want)


def brute_components(texts, length, percent=80):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(length, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return [(len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(spark, length):
    rng = random.Random(length)
    texts = [*ODD, "WORD", "word"]
    for _ in range(3):
        base = [f"w{rng.randrange(900)}" for _ in range(150)]
        for _ in range(12):
            edited = list(base)
            for _ in range(rng.randrange(12)):
                edited[rng.randrange(150)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    found = near_duplicates(documents(spark, texts), shingle_words=length).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_components(texts, length)
    assert near_duplicates(documents(spark, []), shingle_words=length).count() == 0


def test_near_copies_are_linked_though_many_longer_texts_quote_them(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    one = words(200)
    two = [*one[:100], "other", *one[101:]]
    texts = [" ".join(one + words(90)) for _ in range(600)] + [" ".join(one), " ".join(two)]
    found = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [*range(601), 600]
