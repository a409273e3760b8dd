"""Find licence notices in documents.

Overlapping windows of a text retrieve likely notices, and an exact comparison
decides.  For every notice length there are windows of that many words, started
every eighth of the length or closer, so a window always lies over at least seven
eighths of a notice in the text.  Windows and notices are compared by MinHash
over five-word shingles: six bands of two registers find a window at a
similarity of 0.78 with a probability above 0.99, and an exactly placed one
always.  A retrieved notice is reported if the text around the window holds at
least 0.8 of its shingles.

Defined cases: null and empty texts have no notices; a notice has five words or
more; a notice that a text repeats is reported once per place; rows that repeat an
id are scanned each; of overlapping notices the one that shares most shingles with
the text is reported; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table
from rivalry.llm.licence_texts import LICENCE_NOTICES
from rivalry.llm.words import combine, mix, word_hashes

BANDS, BAND_ROWS = 6, 2
SHINGLE_WORDS = 5
CONTAINED = 0.8
_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _reordered(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Another random order of the shingle hashes: the upper half of their products with an odd factor."""
    return (shingles * factor >> np.uint64(32)).astype(np.uint32)


def _window_minima(values: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, the minimum of every run of that many values; runs of doubled length share their work."""
    found, width, minima = {}, 1, values
    for length in sorted(lengths):
        if length > len(values):
            break
        while 2 * width <= length:
            minima = np.minimum(minima[:-width], minima[width:])
            width *= 2
        rest = length - width
        found[length] = np.minimum(minima[:len(minima) - rest], minima[rest:]) if rest else minima
    return found


class NoticeIndex:
    """Notices by the band keys of their MinHash signatures."""

    def __init__(self, notices: dict[str, list[str]]):
        self.shingles, self.names, self.by_length = [], [], {}
        for name, texts in notices.items():
            for text in texts:
                shingles = combine(word_hashes(text), tuple(range(SHINGLE_WORDS)))
                if not len(shingles):
                    raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words: {text!r}")
                number = len(self.names)
                self.names.append(name)
                self.shingles.append(np.unique(shingles))
                keys = self._keys({len(shingles): [_reordered(shingles, f).min(keepdims=True) for f in _FACTORS]})[len(shingles)]
                bands = self.by_length.setdefault(len(shingles), [{} for _ in range(BANDS)])
                for band, key in zip(bands, keys):
                    band.setdefault(int(key[0]), []).append(number)
        # a table over the low bits of the keys turns away nearly all windows before the exact lookup
        self.seen = {length: [np.zeros(1 << 16, bool) for _ in range(BANDS)] for length in self.by_length}
        for length, bands in self.by_length.items():
            for table, band in zip(self.seen[length], bands):
                table[[k & 0xFFFF for k in band]] = True

    @staticmethod
    def _keys(minima: dict[int, list[np.ndarray]]) -> dict[int, list[np.ndarray]]:
        return {length: [rows[2 * b] ^ (rows[2 * b + 1] * np.uint32(0x9E3779B1)) for b in range(BANDS)] for length, rows in minima.items()}

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Licence, first word, number of words and contained share of every notice found in a text."""
        values = combine(word_hashes(text), tuple(range(SHINGLE_WORDS)))
        if not len(values):
            return []
        minima: dict[int, list[np.ndarray]] = {}
        for factor in _FACTORS:
            for length, found in _window_minima(_reordered(values, factor), list(self.by_length)).items():
                minima.setdefault(length, []).append(found[::max(1, length // 8)])
        best: dict[tuple[str, int], tuple[int, float, int]] = {}
        for length, keys in self._keys(minima).items():
            step = max(1, length // 8)
            for key, table, band in zip(keys, self.seen[length], self.by_length[length]):
                for at in np.flatnonzero(table[key.astype(np.uint16)]).tolist():
                    for number in band.get(int(key[at]), ()):
                        first = max(0, at * step - step)
                        inside = np.flatnonzero(np.isin(values[first:at * step + length + step], self.shingles[number]))
                        common = len(np.unique(values[first + inside]))
                        share = common / len(self.shingles[number])
                        if share >= CONTAINED:
                            start, end = first + int(inside[0]), first + int(inside[-1]) + SHINGLE_WORDS
                            best[self.names[number], start] = max(best.get((self.names[number], start), (0, 0.0, 0)), (common, share, end - start))
        # where notices overlap, as those of two versions of a licence do, or a licence and what it quotes, the one with most of the text stands
        kept, ends = [], []
        for (name, start), (common, share, n) in sorted(best.items(), key=lambda x: (*(-v for v in x[1]), x[0])):
            if not any(s < start + n and start < e and (top > (common, share) or name == other) for s, e, top, other in ends):
                kept.append((name, start, n, share))
                ends.append((start, start + n, (common, share), name))
        return sorted(kept, key=lambda x: (x[1], x[0]))


def licence_notices(docs: DataFrame, notices: dict[str, list[str]] = LICENCE_NOTICES) -> DataFrame:
    """One row per notice found: doc_id, licence, start_word, n_words, contained."""

    def scan(batches):
        index = NoticeIndex(notices)
        for batch in batches:
            out = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                   for found in index.scan(text.as_py())]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 5, kinds)],
                                             names=["doc_id", "licence", "start_word", "n_words", "contained"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, licence string, start_word long, n_words long, contained double")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan the whole documents table for licence notices."""
    return licence_notices(read_table(spark, root, "documents"))
