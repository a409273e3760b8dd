"""Token ids of whole texts for a BPE vocabulary that marks word ends, found word by word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rivalry.llm.byte_tokens import byte_of_symbol
from rivalry.llm.known_words import KnownWords, text_slices

WORD_BPE = "word_bpe_49k.json"
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII marks without the apostrophe, which can begin a word
WORD_END = "</w>"
_LATIN = re.compile(r"[A-Za-zÀ-ɏ]+")
# what a byte can be: white space that splits texts, an ASCII letter, a mark, or anything else
_KIND = np.full(256, 4, np.uint8)
_KIND[[10, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[list(MARKS.encode())] = 2


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


class WordTokenizer:
    """Encodes texts with a BPE vocabulary that marks word ends and drops white space.

    With such a vocabulary the ids of a text are those of its blank-separated
    parts, one after the other, also if these are cut between letters and marks.
    New parts are encoded together; parts seen before are looked up.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = [token.encode() for token in special]
        to_byte = byte_of_symbol()
        # a zero byte stands for the end of a word; the ids of its pairs are low, so they are joined first
        ranks = {bytes(map(to_byte.__getitem__, t.removesuffix(WORD_END))) + b"\0" * t.endswith(WORD_END): i
                 for t, i in vocabulary.items() if t not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in ranks.items() if len(token) > 1 and token[-1] == 0]] = True
        if not self.ends_word.any():
            raise ValueError(f"{path} does not mark word ends")
        self.known = KnownWords(self._learn, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        for data, bounds in text_slices(texts):
            kind = np.append(_KIND[data], np.uint8(0))
            inside = kind > 0
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
            if not any(token in data.tobytes() for token in self.special):  # which hold letters and marks
                starts[1:] |= kind[1:] + kind[:-1] == 3
            starts[bounds[:-1]] = inside[bounds[:-1]]  # texts end parts too
            ends = np.flatnonzero(inside[:-1] & (starts[1:] | ~inside[1:])) + 1
            starts = np.flatnonzero(starts)
            ids, lengths = self.known.lookup(data, starts, ends)
            places = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, bounds)].tolist()
            for a, b in zip(places, places[1:]):
                yield ids[a:b].tobytes()

    def _learn(self, parts: list[str]) -> list[bytes]:
        """Encode new parts as one text and cut its ids at word ends.

        Letters are one word to the tokenizer, and so is a run of marks before or after them.
        Parts of any other form are encoded one by one.
        """
        words, count, rest = [], [], []
        for part in parts:
            core = part.strip(MARKS)
            if _LATIN.fullmatch(core) and core.isalpha() and core.lower().isalpha() and "<|" not in part:
                lead, _, trail = part.partition(core)
                now = [w for w in (lead, core.lower(), trail) if w]
                words += now
                count.append(len(now))
            else:
                rest.append(part)
                count.append(0)
        ids = self.fast.encode_to_numpy("".join(f"{w}\0" for w in words)).astype("<u4")
        ends = np.append(0, 4 * (np.flatnonzero(self.ends_word[ids]) + 1))
        data, bounds = ids.tobytes(), ends[np.append(0, np.cumsum(count))].tolist()
        others = (np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [data[a:b] if n else next(others) for a, b, n in zip(bounds, bounds[1:], count)]


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordTokenizer:
    """The worker's own tokenizer for ``path``, loaded once."""
    return WordTokenizer(path)

