"""Scoring texts for toxicity by a lexicon that also catches misspelled terms.

The lexicon is a trie.  It is intersected with Levenshtein automata: a word is
read once, while the automaton keeps every trie node that the word read so far
could lead to within the edits allowed.  Each term found counts by how reliably
it marked toxic texts in training, less where the text around it quotes or
reports the term, more where it addresses someone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.workers import in_slices

#: Common insults, known before any training.
INSULTS = "clown disgusting dumbass garbage idiot imbecile jerk loser moron pathetic scum scumbag stupid trash worthless".split()
#: Words before a term that report it rather than use it, in English, French, German and Spanish.
REPORTING = frozenset(
    "called calls quote quoted quotes said says slur term wording word words wrote"
    " appelé citation cite citer disait dit écrit insulte mot mots terme traité"
    " ausdruck beleidigung nannte sagt sagte schimpfwort schrieb wort wörter zitat zitiert"
    " cita dice dijo escribió insulto llamó palabra palabras término".split()
)
#: Words near a term that address someone.
ADDRESSING = frozenset("you your youre du dich dein tu toi ton vous tú eres ustedes".split())

#: Ordinary words that are spelled almost like an insult.
ORDINARY = frozenset(
    "blown boron brash closer crash crown discussing flown hoser laser loner looser lose loses lower"
    " mirthless poser thrash wordless worthies".split()
)

THRESHOLD = 0.7
MISSPELLED, QUOTED, REPORTED, ADDRESSED = 0.65, 0.4, 0.7, 1.2
WINDOW = 80

#: Runs of letters and digits with at least one letter.
WORD = re.compile(r"(?<![^\W_])\d*+[^\W\d_][^\W_]*")
LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 400_000


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class TermAutomaton:
    """Finds the lexicon term nearest to a word."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.reach = [0]  # most edits that any term below a node allows
        for term in terms:
            node = 0
            self.reach[0] = max(self.reach[0], allowed_edits(term))
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], allowed_edits(term))
            self.term[node] = term
        # States are built as words need them, and shared by all later words.
        self.states: list[dict[int, int]] = [{}]
        self.steps: list[dict[str, int]] = [{}]
        self.known = {(): 0}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and edits, after letters left out."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            edits = nodes[node] + 1
            for child in self.children[node].values():
                if edits <= self.reach[child] and edits < nodes.get(child, 99):
                    nodes[child] = edits
                    todo.append(child)
        key = tuple(sorted(nodes.items()))
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
        return self.known[key]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state].items():
            moves = [(node, edits + 1)]
            moves += [(child, edits + (c != letter)) for c, child in self.children[node].items()]
            for to, cost in moves:
                if cost <= self.reach[to] and cost < nodes.get(to, 99):
                    nodes[to] = cost
        self.steps[state][letter] = found = self._state(nodes)
        return found

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The term within its allowed edits of the word, and the edits needed."""
        state = self.start
        for letter in word:
            if not state:
                return None
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
        ends = [
            (edits, self.term[node])
            for node, edits in self.states[state].items()
            if self.term[node] and edits <= allowed_edits(self.term[node])
        ]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    """Terms with the share of training texts holding them that were toxic."""

    terms: dict[str, float]
    harmless: frozenset[str] = ORDINARY  # words close to a term that clean texts use
    _automaton: TermAutomaton | None = field(default=None, repr=False)
    _seen: set[str] = field(default_factory=set, repr=False)
    _found: dict[str, float] = field(default_factory=dict, repr=False)

    def weight(self, word: str) -> float:
        """How strongly a word alone marks a text as toxic."""
        if word in self.terms:
            return self.terms[word]
        if word in self.harmless:
            return 0.0
        self._automaton = self._automaton or TermAutomaton(sorted(self.terms))
        near = self._automaton.nearest(word)
        weight = MISSPELLED * self.terms[near[0]] if near else 0.0
        # Digits may stand for letters, or beside a whole term.
        parts = LETTERS.findall(word)
        return weight if parts == [word] else max(weight, 1 - math.prod(1 - self.weight(part) for part in parts))

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic, taking its terms as independent evidence."""
        if not text:
            return 0.0
        lower = text.lower()
        words = set(WORD.findall(lower))
        if len(self._seen) > _REMEMBERED:
            self._seen.clear()
        for word in words - self._seen:
            if weight := self.weight(word):
                self._found[word] = weight
        self._seen |= words
        if self._found.keys().isdisjoint(words):
            return 0.0
        clean = 1.0
        for match in WORD.finditer(lower):
            if weight := self._found.get(match[0]):
                clean *= 1 - min(0.99, weight * context_factor(lower, match.start(), match.end()))
        return 1 - clean


def context_factor(text: str, start: int, end: int) -> float:
    """How much a term counts, given the text around it: quotation, report or address."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    factor = 1.0
    if (
        before.count('"') % 2
        and '"' in after
        or any(before.rfind(a) > before.rfind(b) and b in after for a, b in ("“”", "«»", "„“"))
    ):
        factor *= QUOTED
    near_before = WORD.findall(before)[-4:]
    if not REPORTING.isdisjoint(near_before):
        factor *= REPORTED
    if factor == 1.0 and not ADDRESSING.isdisjoint(near_before + WORD.findall(after)[:4]):
        factor *= ADDRESSED
    return factor


def _cover(candidates: list[tuple[str, set[int]]], least: int) -> list[str]:
    """Terms that together explain the toxic texts, each with `least` texts of its own.

    Taking the most frequent first leaves out words that only accompany terms.
    """
    chosen, left = [], dict(candidates)
    covered: set[int] = set()
    while left:
        term = max(left, key=lambda t: (len(left[t] - covered), t))
        if len(left[term] - covered) < least:
            break
        chosen.append(term)
        covered |= left.pop(term)
    return chosen


def _close_words(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    automaton = TermAutomaton(terms)
    for batch in batches:
        words = {w for text in batch.column(0) for w in WORD.findall(text.as_py().lower())}
        close = [w for w in words if (near := automaton.nearest(w)) and near[1]]
        yield pa.RecordBatch.from_arrays([pa.array(close, pa.string())], names=["word"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 20_000,
    insults: list[str] = INSULTS,
) -> ToxicityModel:
    """Learn a lexicon from labelled texts.

    Uses at most `max_labelled` labels, chosen by a hash of their id, and of
    equal texts one.  A word becomes a term if nine tenths of the texts with it
    are toxic, too many for chance given the number of words looked at, and if
    it explains toxic texts that stronger terms do not.  Known insults are terms
    from the start; training only corrects their weight.  Labels that are null
    or belong to no text are ignored, so a model without any still knows the
    insults.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "toxic")
        .limit(max_labelled)
    )
    # At most max_labelled ids and flags, a few hundred KB, so texts need not be shuffled to meet their labels.
    sample = (
        docs.where(F.length(text_col) > 0)
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .groupBy(F.xxhash64("text").alias("key"))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        .persist()
    )
    sizes = sample.groupBy("toxic").count().collect()
    toxic, total = sum(r["count"] for r in sizes if r.toxic), sum(r["count"] for r in sizes)
    words = sample.select("key", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counted = words.where("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("hits"),
        F.count("*").alias("texts"),
        F.collect_list(F.when(F.col("toxic") == 1, F.col("key"))).alias("keys"),
    )
    rarity = math.log(total / toxic) if toxic else 1.0
    # Tens of thousands of words are about as frequent as a term, so one in that many may agree by chance.
    least = max(3, math.ceil(math.log(3e4) / max(rarity, 0.1)))
    found = counted.where((F.col("hits") >= least) & (F.col("hits") >= 0.9 * F.col("texts")) | F.col("word").isin(insults)).collect()
    seen = {r.word: (r.hits, r.texts) for r in found}
    learned = _cover([(r.word, set(r["keys"])) for r in found if r.hits >= least and r.hits >= 0.9 * r.texts], 3)
    terms = {}
    for term in [*insults, *learned]:
        hits, texts = seen.get(term, (0, 0))
        terms[term] = (hits + 4) / (texts + 5)
    spelled = sorted(terms)
    close = sample.where("toxic = 0").select("text").mapInArrow(in_slices(lambda b: _close_words(b, spelled)), "word string").distinct().collect()
    sample.unpersist()
    return ToxicityModel(terms, ORDINARY.union(r.word for r in close))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.score(t.as_py()) for t in batch.column(0)], pa.float64())
        yield pa.RecordBatch.from_arrays([scores, *batch.columns[1:]], names=["score", *batch.schema.names[1:]])


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every whole text: (score from 0 to 1, predicted, and the columns in keep).

    predicted is 1 from a score of 0.7 on.  Null and empty texts score 0.
    """
    kept = docs.select(*(keep or []))
    kinds = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    scored = docs.select(F.col(text_col).alias("__text"), *(keep or [])).mapInArrow(
        in_slices(lambda batches: _score(batches, model)), "score double" + kinds
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
