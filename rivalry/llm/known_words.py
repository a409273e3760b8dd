"""Token ids of words seen before, looked up for whole arrays of words at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from rivalry.llm.words import span_hashes

MOST_WORDS = 1_000_000
SLICE_BYTES = 1_000_000


class KnownWords:
    """Words by their 64-bit hashes, each with its ids; a worker keeps ``MOST_WORDS`` of them in some 30 MB."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kind: str):
        self.encode, self.kind = encode, np.dtype(kind)
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, self.kind)

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (spans of UTF-8 bytes in ``data``) in a row, and how many each word has."""
        distinct, first, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = distinct[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            spans = first[np.searchsorted(distinct, new)]
            raw = data.tobytes()
            self._add(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
        at = np.searchsorted(self.hashes, distinct)[place]
        lengths = self.lengths[at]
        before = np.cumsum(lengths) - lengths
        found = self.ids[np.repeat(self.starts[at] - before, lengths) + np.arange(lengths.sum())]
        if len(self.hashes) > MOST_WORDS:  # common words are met first, so the older half is the one worth keeping
            old = np.sort(np.argsort(self.starts)[:MOST_WORDS // 2])
            self.ids = self.ids[:(self.starts[old] + self.lengths[old]).max()].copy()
            self.hashes, self.starts, self.lengths = self.hashes[old], self.starts[old], self.lengths[old]
        return found, lengths

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self.encode(words)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.kind.itemsize
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.hashes, hashes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), self.kind)])
        self.hashes, self.starts, self.lengths = (
            np.insert(old, at, more) for old, more in ((self.hashes, hashes), (self.starts, starts), (self.lengths, lengths)))


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of some texts and the places where each begins and the last ends; null counts as empty.

    A slice holds about ``SLICE_BYTES``, or one longer text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data, first = np.frombuffer(data or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last
