"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the
longest first.  Each piece is a whole sequence, so no sequence crosses
documents and none needs padding.  Batches are formed from one length at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.byte_pairs import byte_symbols, load_pairs
from trendlake.llm.workers import in_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@lru_cache(maxsize=1)
def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer JSON file, whose ids are in merge order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    symbols = {c: b for b, c in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoding: tiktoken.Encoding, tokenizer_file: str) -> np.ndarray:
    """The ids of a whole text.

    Very long white space overflows the encoding's splitter.  It is a word of its
    own, but for a last character before other text, and is encoded apart.
    """
    parts, at = [], 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() - (gap.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : gap.start()], allowed_special="all"))
        parts.append(np.frombuffer(load_pairs(tokenizer_file).encode_word(text[gap.start() : end]), np.int32))
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to tokens, none over longest, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, longest: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(tokenizer_file)
    names = ["id", "start", "length", "doc_tokens", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        rows: list[list] = [[] for _ in names]
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.append(token_ids(text.as_py() or "", encoding, tokenizer_file), end_id).astype("<u4")
            start = 0
            for length in piece_lengths(len(ids), longest):
                for column, value in zip(rows, (doc, start, length, len(ids), ids[start : start + length].tobytes())):
                    column.append(value)
                start += length
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)], names=names)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    longest: int = 2048,
) -> DataFrame:
    """Cut documents into sequences of 1, 2, 4 .. `longest` tokens (a power of two).

    Returns a row per piece: id, start and length in the document's tokens,
    doc_tokens, ids (little-endian unsigned 32-bit integers), sequence_id and
    offset.  end_id closes every document, so a null or empty text is one piece
    of one token.  Every piece is a sequence of its own, hence offset is 0.
    Rows with a null or repeated id are packed like any other.

    Documents are read once and never shuffled.  Sequence ids are unique within
    one evaluation of the result; store it before joining on them.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    pieces = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        in_slices(lambda batches: _cut(batches, tokenizer_file, end_id, longest)),
        "id long, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "doc_tokens",
        "ids",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, for batches of equal length."""
    pieces.write.partitionBy("length").parquet(path)
