"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Encoding a word ends every prefix of it with one certain token.  That token is
the only one that matches the end of the prefix and is compatible with the last
token of what stands before it.  An automaton finds all tokens that end at each
place, the compatible one is stored, and following these tokens back from the
end of the word gives exactly the ids that merging pair by pair would give.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.workers import in_slices

#: How byte-level vocabularies cut a text into words before any merging.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: A worker remembers this many short words, and this many pairs, with what it found, then starts anew.
REMEMBERED = 1 << 19
_SHORT = 32
#: A result batch is closed at this many ids.
_BATCH_IDS = 1 << 21
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    others = iter(range(256, 512))
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(others)) for b in range(256)]


def token_bytes(spec: dict) -> dict[int, bytes]:
    """What each id stands for."""
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_symbols())}
    words = {i: bytes(byte_of[c] for c in word) for word, i in spec["model"]["vocab"].items() if word not in special}
    return words | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def decode(ids: list[int], bytes_of: dict[int, bytes]) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
    return b"".join([bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


def _remember(memory: dict, key, value) -> None:
    if len(memory) >= REMEMBERED:
        memory.clear()
    memory[key] = value


class BytePairs:
    """A vocabulary with its merges, ready to encode."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.split = regex.compile(WORD)

        self.bytes_of = token_bytes(spec)
        # The tokens at either edge of a token while it is being merged, each
        # with the rank of the merge that uses it up.
        self.left_edge = {vocabulary[c]: [(vocabulary[c], _NEVER)] for c in byte_symbols() if c in vocabulary}
        self.right_edge = dict(self.left_edge)
        self.merges: dict[tuple[int, int], int] = {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        for rank, (a, b) in enumerate(merges):
            self.merges.setdefault((vocabulary[a], vocabulary[b]), rank)
        for rank, (a, b) in enumerate(merges):
            a, b, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            # A token that merging never builds from its own bytes is no token of any encoding.
            if a in self.left_edge and b in self.left_edge and whole not in self.left_edge and self._stay_apart(a, b, rank):
                self.left_edge[whole] = [(whole, _NEVER), (a, rank), *self.left_edge[a][1:]]
                self.right_edge[whole] = [(whole, _NEVER), (b, rank), *self.right_edge[b][1:]]

        self.tokens = ahocorasick.Automaton()
        for i in self.left_edge:
            self.tokens.add_word(self.bytes_of[i].decode("latin-1"), i)
        self.tokens.make_automaton()

        self.lengths = {i: len(self.bytes_of[i]) for i in self.left_edge}
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # by what follows the space
        self.pairs: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, a: int, b: int, before: int = _NEVER) -> bool:
        """Whether no merge of a rank under `before` joins the end of a to the beginning of b.

        Of two merges of equal rank the left one comes first.
        """
        for x, x_used in self.right_edge[a]:
            for y, y_used in self.left_edge[b]:
                rank = self.merges.get((x, y), _NEVER)
                if rank < before and rank < x_used and rank <= y_used:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, 4 bytes each."""
        data = word if word.isascii() else word.encode("utf-8", "surrogatepass").decode("latin-1")
        pairs, lengths = self.pairs, self.lengths
        last = [0] * len(data)
        done = -1
        for end, token in self.tokens.iter(data):
            if end == done:
                continue
            before = end - lengths[token]
            if before >= 0:
                pair = last[before], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = self._stay_apart(*pair)
                    _remember(pairs, pair, fits)
                if not fits:
                    continue
            last[end] = token
            done = end
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end -= lengths[last[end]]
        ids.reverse()
        return ids.tobytes()

    def encode_part(self, part: str) -> bytes:
        """The ids of a part of a text that begins and ends where words do, 4 bytes each."""
        words = self.split.findall(part)
        if len(words) == 1:
            return self.encode_word(part)
        found = []
        for word in words:
            memory, key = (self.spaced, word[1:]) if word[0] == " " else (self.words, word)
            known = memory.get(key)
            if known is None:
                known = self.encode_word(word)
                if len(word) <= _SHORT:
                    _remember(memory, key, known)
            found.append(known)
        return b"".join(found)

    def encode(self, text: str, ids: array) -> None:
        """Append the ids of a text."""
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                self._encode_plain(part, ids)

    def _encode_plain(self, text: str, ids: array) -> None:
        """Append the ids of a text without special tokens.

        A space before anything but white space always begins a word.  The text is
        cut at these spaces, and a part without white space at its ends is
        remembered whole.
        """
        parts = iter(text.split(" "))
        waiting = next(parts)
        spaced = self.spaced
        for part in parts:
            known = spaced.get(part)
            if known is None:
                if not part or part[0].isspace():
                    waiting += " " + part
                    continue
                if part[-1].isspace() or len(part) > _SHORT:
                    ids.frombytes(self.encode_part(waiting))
                    waiting = " " + part
                    continue
                known = self.encode_part(" " + part)
                _remember(spaced, part, known)
            if waiting:
                ids.frombytes(self.encode_part(waiting))
                waiting = ""
            ids.frombytes(known)
        ids.frombytes(self.encode_part(waiting))


def _read(tokenizer_file: str) -> dict:
    with open(tokenizer_file, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=1)
def load_pairs(tokenizer_file: str) -> BytePairs:
    """The byte-level BPE of a tokenizer JSON file."""
    return BytePairs(_read(tokenizer_file))


def _lists(ids: array, ends: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    pairs = load_pairs(tokenizer_file)
    for batch in batches:
        ids, ends, first = array("i"), [0], 0
        for k, text in enumerate(batch.column(0)):
            pairs.encode(text.as_py() or "", ids)
            ends.append(len(ids))
            if len(ids) >= _BATCH_IDS or k + 1 == len(batch):
                kept = batch.slice(first, k + 1 - first).columns[1:]
                yield pa.RecordBatch.from_arrays([_lists(ids, ends), *kept], names=names)
                ids, ends, first = array("i"), [0], k + 1


def _decode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    bytes_of = token_bytes(_read(tokenizer_file))
    for batch in batches:
        ids, ends = batch.column(0).values.to_numpy(), batch.column(0).offsets.to_numpy()
        texts = pa.array((decode(ids[a:b].tolist(), bytes_of) for a, b in zip(ends[:-1], ends[1:])), pa.string())
        yield pa.RecordBatch.from_arrays([texts, *batch.columns[1:]], names=names)


def _mapped(rows: DataFrame, source: str, step, made: str, kind: str, tokenizer_file: str, keep: list[str]) -> DataFrame:
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    work = rows.select(F.col(source).alias("__source"), *keep)
    return work.mapInArrow(in_slices(lambda batches: step(batches, tokenizer_file, [made, *keep])), f"{made} {kind}{kept}")


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every whole text: (ids, and the columns in keep).

    The ids are those of a byte-level BPE tokenizer without added special
    tokens; the strings of special tokens in a text give their own ids.  Null and
    empty texts give an empty list.  Rows are handled one by one and never
    shuffled, so repeated rows and null ids stay as they are.  Columns of docs
    that are not in keep are ignored.
    """
    return _mapped(docs, text_col, _encode, "ids", "array<int>", tokenizer_file, keep or [])


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Turn lists of ids back into texts: (text, and the columns in keep).

    Special tokens are written out.  A null or empty list gives an empty text.
    """
    return _mapped(encoded, ids_col, _decode, "text", "string", tokenizer_file, keep or [])
