"""Token ids of a byte-level BPE vocabulary, word by word.

In such a vocabulary a blank before a word belongs to the word's first token, so
the ids of a text are those of its parts, cut before every blank that a visible
character follows.  New parts are encoded together, known parts are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from rivalry.llm.known_words import KnownWords, text_slices

BYTE_BPE = "byte_bpe_50k.json"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # how the vocabulary splits texts
_LATIN = re.compile(r"[\x00-ɏ]*")
# bytes that white space can begin with; a part that isn't cut before them has the same ids
_MAYBE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves, and the others as the characters from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class ByteTokenizer:
    """Encodes whole texts to 16-bit ids, equal to those of the ``tokenizers`` library for the same file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path} has more than 65,536 ids")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = [token.encode() for token in special]
        to_byte = byte_of_symbol()
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.starts_part = np.zeros(1 << 16, bool)
        self.starts_part[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.known = KnownWords(self._learn, "<u2")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 16-bit integers; null counts as empty."""
        for data, bounds in text_slices(texts):
            cut = data == 32
            cut[:-1] &= ~_MAYBE_SPACE[data[1:]]
            filled = np.flatnonzero(np.diff(bounds))
            cut[bounds[filled + 1] - 1] = False  # a text's last character has none after it
            cut[bounds[filled]] = True
            starts = np.flatnonzero(cut)
            ids, lengths = self.known.lookup(data, starts, np.append(starts[1:], len(data)))
            ends = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, bounds)].tolist()
            raw = data.tobytes()
            special = any(token in raw for token in self.special)
            for a, b, start, end in zip(ends, ends[1:], bounds.tolist(), bounds[1:].tolist()):
                if special and any(token in raw[start:end] for token in self.special):
                    yield self._slow(raw[start:end].decode("utf-8", "replace"))
                else:
                    yield ids[a:b].tobytes()

    def _learn(self, parts: list[str]) -> list[bytes]:
        """Encode new parts as one text and cut its ids where a token begins with a blank."""
        together = [p[0] == " " and " " not in p[1:] and p != " " and _LATIN.fullmatch(p) is not None for p in parts]
        ids = self.fast.encode_to_numpy("".join(p for p, t in zip(parts, together) if t)).astype("<u2")
        bounds = [*(2 * np.flatnonzero(self.starts_part[ids])).tolist(), 2 * len(ids)]
        data = ids.tobytes()
        cut = (data[a:b] for a, b in zip(bounds, bounds[1:]))
        return [next(cut) if t else self._one(p) for p, t in zip(parts, together)]

    def _one(self, text: str) -> bytes:
        # the two libraries can know different versions of Unicode, so rarer letters go to the slower one
        return np.array(self.fast.encode_ordinary(text), "<u2").tobytes() if _LATIN.fullmatch(text) else self._slow(text)

    def _slow(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> ByteTokenizer:
    """The worker's own tokenizer for ``path``, loaded once."""
    return ByteTokenizer(path)
