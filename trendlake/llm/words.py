"""Word hashing over whole texts with numpy, shared by the fingerprinting operators.

Texts are handled as UTF-8 bytes, a few million at a time, so that a very long
document needs no more memory than an ordinary one.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

CHUNK_BYTES = 1 << 21

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, 0xD6E8FEB86659FD93, dtype=np.uint64))
_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHIFTS = np.uint64(30), np.uint64(27), np.uint64(31)

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[ord("0") : ord("9") + 1] = True
_ALNUM[ord("a") : ord("z") + 1] = True
_ALNUM[ord("A") : ord("Z") + 1] = True
_ALNUM[0x80:] = True

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[0x2E, 0x21, 0x3F, 0x0A]] = True
#: Full stops, question and exclamation marks beyond ASCII.
_FULL_STOPS = "\u2026\u203c\u2047\u2048\u2049\u0589\u061f\u06d4\u0964\u0965\u3002\uff01\uff0e\uff1f\uff61"
#: Thai, Lao, Burmese, Khmer, Kana and Chinese characters: written without spaces, so each is a word.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x20000))
_MARK, _LETTER, _WORD, _STOP = range(4)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> _SHIFTS[0])
    x *= _FACTORS[0]
    x ^= x >> _SHIFTS[1]
    x *= _FACTORS[1]
    x ^= x >> _SHIFTS[2]
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _hash_runs(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per run of bytes inside words; starts holds the runs' first positions."""
    lengths = np.empty_like(starts)
    np.subtract(starts[1:], starts[:-1], out=lengths[:-1])
    lengths[-1] = len(data) - starts[-1]
    place = np.arange(len(data))
    place -= np.repeat(starts, lengths)
    codes = _BYTE_CODES.take(data)
    if lengths.max() <= len(_POWERS):
        codes *= _POWERS.take(place)
    else:
        codes *= _POWERS.take(place & 0xFFF)
        codes += (place >> 12).astype(np.uint64)
    codes *= inside
    return mix(np.add.reduceat(codes, starts))


def _starts(inside: np.ndarray, begins: np.ndarray | None = None) -> np.ndarray:
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    return np.flatnonzero(inside & (~before if begins is None else ~before | begins))


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """What each character is: a mark between words, a letter, a word of its own or a full stop.

    The last entry stands for the rare ideographs beyond it.
    """
    kinds = np.array([_LETTER if unicodedata.category(chr(c))[0] in "LMN" else _MARK for c in range(0x20001)], dtype=np.uint8)
    for first, last in _UNSPACED:
        block = kinds[first : last + 1]
        block[block == _LETTER] = _WORD
    kinds[[ord(c) for c in _FULL_STOPS]] = _STOP
    return kinds


def _layout(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes of a UTF-8 text belong to words, begin a word whatever stands before them, and end a sentence."""
    inside, begins, ends = _ALNUM.take(data), np.zeros(len(data) + 1, dtype=bool), _ENDS_SENTENCE.take(data)
    for a in range(0, len(data), CHUNK_BYTES):
        leads = a + np.flatnonzero(data[a : a + CHUNK_BYTES] >= 0xC2)
        if not len(leads):
            continue
        first = data[leads].astype(np.int64)
        length = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> length)
        for k in range(1, 4):
            more = length > k
            if not more.any():
                break
            code[more] = code[more] << 6 | data[leads[more] + k] & 0x3F
        kind = _character_kinds()[np.minimum(code, 0x20000)]
        special = np.flatnonzero(kind != _LETTER)
        if not len(special):
            continue
        leads, length, kind = leads[special], length[special], kind[special]
        own = kind == _WORD
        for k in range(4):
            inside[leads[~own & (length > k)] + k] = False
        begins[leads[own]] = True
        begins[(leads + length)[own]] = True
        ends[leads[kind == _STOP]] = True
    return inside, begins[:-1], ends


def _chunks(data: np.ndarray, inside: np.ndarray):
    """(from, to) ranges of about CHUNK_BYTES that never cut a word."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and inside[end]:
            gap = np.flatnonzero(~inside[end : end + CHUNK_BYTES])
            end = end + int(gap[0]) if len(gap) else min(end + CHUNK_BYTES, len(data))
        yield at, end
        at = end


def spaced_words(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, A-Z lower-cased, in order."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = _LOWER.take(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8))
    inside = ~_WHITE.take(data)
    found = []
    for a, b in _chunks(data, inside):
        starts = _starts(inside[a:b])
        if len(starts):
            first = starts[0]
            found.append(_hash_runs(data[a + first : b], inside[a + first : b], starts - first))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


@dataclass
class Tokens:
    """Words of letters and digits.  What tells names and numbers is worked out when it is first asked for."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    _data: np.ndarray
    _inside: np.ndarray
    _ends: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def number(self) -> np.ndarray:
        """Which words have an ASCII digit."""
        digit = self._data >= 0x30
        digit &= self._data <= 0x39
        digit &= self._inside
        return self._any(digit)

    @cached_property
    def capital(self) -> np.ndarray:
        """Which words begin with a capital letter."""
        first, second = self._data[self.starts], self._data.take(self.starts + 1, mode="clip")
        return (first >= ord("A")) & (first <= ord("Z")) | (first == 0xC3) & _accented_capital(second)

    @cached_property
    def opens(self) -> np.ndarray:
        """Which words are the first of the text, a line or a sentence."""
        opens = np.ones(len(self), dtype=bool)
        opens[1:] = self._any(self._ends)[:-1]
        return opens

    def _any(self, marks: np.ndarray) -> np.ndarray:
        """Whether a byte is marked between the start of each word and the next."""
        return np.logical_or.reduceat(marks, self.starts) if len(self) else np.empty(0, dtype=bool)


def _accented_capital(second: np.ndarray) -> np.ndarray:
    """Which second bytes make a Latin-1 capital after 0xC3."""
    return (second >= 0x80) & (second <= 0x9E) & (second != 0x97)


def _lower_latin(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 letters in lower case."""
    lower = _LOWER.take(data)
    seconds = np.flatnonzero(data[:-1] == 0xC3) + 1
    if len(seconds):
        lower[seconds[_accented_capital(data[seconds])]] += 0x20
    return lower


def plain_tokens(text: str | bytes | None) -> Tokens:
    """Words between anything that is neither letter nor digit, case folded.

    In scripts without spaces between words, every character is a word.  Bytes are
    taken as UTF-8.
    """
    if isinstance(text, str):
        text = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(text or b"", dtype=np.uint8)
    inside, begins, ends = _layout(data)
    starts = _starts(inside, begins)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    for _, end in _chunks(data, inside & ~begins):
        upto = int(starts.searchsorted(end))
        if upto > done:
            first = starts[done]
            hashes[done:upto] = _hash_runs(_lower_latin(data[first:end]), inside[first:end], starts[done:upto] - first)
            done = upto
    return Tokens(hashes, starts, data, inside, ends)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that plain_tokens gives these single words."""
    return np.array([plain_tokens(w).hashes[0] for w in words], dtype=np.uint64)


def chain_on(runs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes of runs that are each one word longer."""
    return mix(runs * _GOLDEN + hashes)


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` neighbouring words, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:count]
    for k in range(1, length):
        out = chain_on(out, hashes[k : k + count])
    return out


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted set of these hashes; for the few thousand of a text, sorting beats np.unique's hash table."""
    ordered = np.sort(hashes)
    fresh = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    return ordered[fresh]


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted set of runs of `length` words; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    return np.unique(chain(hashes, min(length, len(hashes))))
