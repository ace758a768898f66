"""Language identification with error-correcting output codes.

Each language gets a binary codeword.  One linear classifier per bit, over the
byte n-grams of the whole text, predicts which side of its split of the
languages a text is on.  The language whose codeword fits the predictions best,
each bit weighted by how reliable its classifier was in training, is the
answer, so a few wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.workers import in_slices

UNDETERMINED = "und"
#: A score under this means that no codeword fits clearly.
AMBIGUOUS = 0.4
BUCKETS = 1 << 12

_CHUNK = 1 << 20
_ROWS = 1 << 10
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    return bool(text) and next(filter(str.isalpha, text), None) is not None


def ngram_features(text: str) -> np.ndarray:
    """Damped, unit-length counts of the lower-cased text's byte n-grams, one to four long."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(data), _CHUNK):
        piece = data[at : at + _CHUNK + 3].astype(np.uint32)
        gram = np.zeros(len(piece), dtype=np.uint32)
        for n in range(4):
            gram = (gram[: len(piece) - n] * _PRIMES[n]) + piece[n:] + np.uint32(n + 1)
            if not len(gram):
                break
            counts += np.bincount((gram * _PRIMES[0]) >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    length = np.linalg.norm(counts)
    return counts / length if length else counts


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 per class, rows far apart.

    Up to six classes get every way to split them in two; more get the best of
    many random codes of ten bits for each doubling of the classes.
    """
    if classes <= 6:
        splits = np.arange(1, 1 << max(classes - 1, 0))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1, -1).astype(np.float64)
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(classes)))
    codes = (rng.choice([-1.0, 1.0], size=(classes, bits)) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(classes)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages by bits
    weights: np.ndarray  # features and a constant, by bits
    trust: np.ndarray  # of each bit; adds up to 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it beats the next one, from 0 to 1."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        margins = np.append(ngram_features(text), 1.0) @ self.weights
        losses = np.exp(-2 * self.codes * np.clip(margins, -2, 2)) @ self.trust
        likely = np.exp(-4 * (losses - losses.min()))
        best = int(losses.argmin())
        return self.languages[best], float(likely[best] / likely.sum())


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [ngram_features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], names=["lang", "features"])


def fit_ridge(inputs: np.ndarray, targets: np.ndarray, balance: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a ridge regression whose rows count by the square of `balance`.

    The same weights follow from a system as large as the texts or as the features.
    The smaller one is solved, so memory doesn't grow with the square of the texts.
    """
    if len(inputs) <= inputs.shape[1]:
        system = (inputs @ inputs.T).astype(np.float64)
        system *= balance
        system *= balance.T
        system[np.diag_indices(len(system))] += penalty
        return inputs.T @ (balance * np.linalg.solve(system, targets * balance))
    system, right = np.zeros((inputs.shape[1],) * 2), np.zeros((inputs.shape[1], targets.shape[1]))
    for at in range(0, len(inputs), _ROWS):
        part = inputs[at : at + _ROWS] * balance[at : at + _ROWS]
        system += part.T @ part
        right += part.T @ (targets[at : at + _ROWS] * balance[at : at + _ROWS])
    system[np.diag_indices(len(system))] += penalty
    return np.linalg.solve(system, right)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 600) -> LanguageModel:
    """Fit a model on up to about `per_language` different texts of each language.

    The sample is chosen by a hash of the text, so copies count once.  Rows
    without a language or text are left out.  The sample's features, 8 KB a
    text, are gathered on the driver, where all bits are fitted in one ridge
    regression.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    )
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0)), np.zeros(0))
    steps = 1 << 30
    share = {row.lang: min(steps, steps * per_language // max(row.texts, 1)) for row in sizes}
    limit = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    sample = usable.where(F.pmod("hash", F.lit(steps)) < limit).dropDuplicates(["lang", "hash"]).select("lang", "text")
    rows = sample.mapInArrow(in_slices(_featurise), "lang string, features binary").toArrow()

    languages = sorted(share)
    known = np.array([languages.index(x) for x in rows["lang"].to_pylist()], dtype=np.int64)
    inputs = np.ones((len(known), BUCKETS + 1), dtype=np.float32)
    for k, features in enumerate(rows["features"]):
        inputs[k, :-1] = np.frombuffer(features.as_py(), dtype=np.float16)
    del rows
    codes = codewords(len(languages))
    targets = codes[known]
    # Every language weighs the same, however many texts it has.
    balance = np.sqrt(len(known) / len(languages) / np.bincount(known, minlength=len(languages))[known])[:, None]
    weights = fit_ridge(inputs, targets, balance)
    right = ((inputs @ weights > 0) == (targets > 0)).mean(axis=0) if codes.shape[1] else np.zeros(0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, codes, weights, trust / trust.sum() if len(trust) else trust)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.predict(t.as_py()) for t in batch.column(0)]
        columns = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
        yield pa.RecordBatch.from_arrays([*columns, *batch.columns[1:]], names=["lang_pred", "score", *batch.schema.names[1:]])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Predict the language of every text: (lang_pred, score, and the columns in keep).

    score is near 1 where one codeword fits clearly best, and under
    `AMBIGUOUS` where another fits nearly as well.  Null texts and texts without
    a letter are `und` with score 0, as is every text where the model knows no
    language.
    """
    kept = docs.select(*(keep or []))
    kinds = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(F.col(text_col).alias("__text"), *(keep or [])).mapInArrow(
        in_slices(lambda batches: _predict(batches, model)), "lang_pred string, score double" + kinds
    )
