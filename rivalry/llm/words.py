"""Words of a text as 64-bit hashes, found with whole-array operations.

A word is a run of letters, digits or non-ASCII characters of the lower-cased
text; spaces and punctuation of any script separate words.  In scripts that put no
spaces between words (Chinese, Japanese, Thai and their like) each character is a
word.  Every operator that compares texts by
words (near duplicates, benchmark overlaps, licence notices) uses this one
definition, so "five words" means the same everywhere.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# Scripts without spaces: Thai and Lao, Tibetan, Burmese, Khmer, kana, Chinese characters and their compatibility forms.
_UNSPACED = ((0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))
_SEPARATES, _ALONE = 1, 2
_BYTES = np.arange(256)
_IS_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_CHUNK = 1 << 16
# _POWER[i] = _BASE ** i and _INVERSE[i] = _BASE ** -i, both modulo 2 ** 64
_POWER = np.multiply.accumulate(np.r_[np.uint64(1), np.full(_CHUNK, _BASE, np.uint64)])
_INVERSE = np.multiply.accumulate(np.r_[np.uint64(1), np.full(_CHUNK, pow(_BASE, -1, 2**64), np.uint64)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order; empty for null or wordless texts."""
    text = (text or "").lower()
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    alone = () if text.isascii() else _mark_characters(data, inside[1:-1])
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if len(alone):  # such characters were taken out of the runs around them
        starts, ends = np.r_[starts, alone], np.r_[ends, alone + np.where(data[alone] >= 0xF0, 4, 3)]
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
    return span_hashes(data, starts, ends)


@cache
def _character_kinds() -> np.ndarray:
    """For every character below 65,536 outside ASCII: whether it separates words or is one alone."""
    kinds = np.zeros(1 << 16, np.int8)
    for low, high in _UNSPACED:
        kinds[low:high + 1] = _ALONE
    kinds[[c for c in range(0x80, 1 << 16) if unicodedata.category(chr(c))[0] in "PZ"]] = _SEPARATES
    return kinds


def _mark_characters(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Take separators and characters that are words alone out of ``inside``; returns the places of the latter."""
    alone, first = [], np.flatnonzero(data >= 0xC2)
    leads = data[first]
    for length, least, most in ((2, 0xC2, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xF4)):
        at = first[(leads >= least) & (leads <= most)]
        if not len(at):
            continue
        code = (data[at] & (0x7F >> length)).astype(np.int64)
        for i in range(1, length):
            code = code << 6 | (data[at + i] & 0x3F)
        # beyond 65,536 only the planes of rare Chinese characters matter
        kinds = _character_kinds()[code] if length < 4 else np.where((code >= 0x20000) & (code < 0x40000), _ALONE, 0)
        out = at[kinds > 0]
        for i in range(length):
            inside[out + i] = 0
        alone.append(at[kinds == _ALONE])
    return np.concatenate(alone) if alone else np.empty(0, np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span of bytes; the spans are in order and don't overlap."""
    if len(data) <= _CHUNK:
        return _hash_spans(data, starts, ends)
    parts, first = [], 0
    while first < len(starts):  # long data go through in pieces that end between spans
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
        at, to = starts[first], ends[last - 1]
        if to - at > _CHUNK:  # one span longer than a piece
            parts.append(np.array([_hash_long(data[at:to])], np.uint64))
        else:
            parts.append(_hash_spans(data[at:to], starts[first:last] - at, ends[first:last] - at))
        first = last
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _POWER[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts])


def _hash_long(word: np.ndarray) -> int:
    total = np.uint64(len(word))
    for i in range(0, len(word), _CHUNK):
        piece = word[i:i + _CHUNK]
        total = mix(np.array([total + (_BYTE_CODE[piece] * _POWER[: len(piece)]).sum(dtype=np.uint64)], np.uint64))[0]
    return total


def combine(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash the words at ``offsets`` from every start position where all of them exist."""
    n = len(words) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, offset in enumerate(offsets):
        total += words[offset:offset + n] * _POWER[2 * i + 1]
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle of all its words."""
    if 0 < len(words) < size:
        size = len(words)
    return combine(words, tuple(range(size)))
