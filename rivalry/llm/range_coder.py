"""A range coder for token ids that works on many independent blocks at once.

A sequence is cut into blocks of ``BLOCK`` ids.  Each block starts from a fresh
model, so it can be read alone, and all blocks of a chunk advance together: one
array operation codes the next id of every block.

The model predicts the next id from the last two ids (order 2) and from the last
one (order 1), as the id that followed the same context before.  How often each
prediction came true so far in the block, seen apart for agreeing and
disagreeing predictions, gives the probabilities of three events: order 2 is
right, order 1 is right, neither.  In the last case the id follows an adaptive
order-0 distribution over its magnitude and, within it, all ids alike.  The parts
of a step multiply to one interval of a 32-bit scale, which narrows the range.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
_SLOTS = 512  # remembered contexts per order and block
_CLASSES = 17  # bit lengths of ids, 0 to 16
_EVENT_BITS, _CLASS_BITS, _REST_BITS = 8, 9, 15
_RELEARN = 32  # ids between two updates of the order-0 distribution
_LOW32, _WORD = np.uint64(0xFFFFFFFF), np.uint64(16)
_TOP, _NARROWEST = np.uint64(1 << 48), np.uint64(1 << 32)
_EVENT = np.uint64(_CLASS_BITS + _REST_BITS)
_SIZE = np.array([0, 0, *range(1, 16)], np.uint64)  # free bits of an id after its highest one


class _Model:
    """Predictions for the next id of each block; coder and decoder keep it in the same state."""

    def __init__(self, blocks: int):
        row = np.arange(blocks)
        self.slots, self.classes, self.states = row * _SLOTS, row * (_CLASSES + 1), row * 2
        self.after_two, self.after_one = np.zeros((2, blocks * _SLOTS), np.uint16)
        self.one = self.two = np.zeros(blocks, np.int64)
        # how often each order was right so far, of 65,536; the two states are disagreeing and agreeing predictions
        self.second_right = np.full(blocks * 2, 1 << 14, np.int64)
        self.first_right = np.full(blocks * 2, 1 << 13, np.int64)
        self.counts = np.ones(blocks * (_CLASSES + 1), np.int64)
        self.steps = 0

    def predict(self) -> None:
        """Set both predictions, the inner limits of the three events of 256, and now and then the class limits."""
        if self.steps % _RELEARN == 0:
            sums = np.cumsum(self.counts.reshape(-1, _CLASSES + 1)[:, :_CLASSES], axis=1)
            limits = np.zeros((len(sums), _CLASSES + 1), np.uint64)
            limits[:, 1:] = sums * ((1 << _CLASS_BITS) - _CLASSES) // sums[:, -1:] + np.arange(1, _CLASSES + 1)
            self.limits, self.upper = limits.ravel(), np.ascontiguousarray(limits[:, 1:].T.astype(np.uint16))
        context = self.one * 40503
        self.at_one = self.slots + (context >> 4 & _SLOTS - 1)
        self.at_two = self.slots + (context + self.two * 30011 >> 4 & _SLOTS - 1)
        self.second, self.first = self.after_two.take(self.at_two), self.after_one.take(self.at_one)
        self.state = self.states + (self.second == self.first)
        self.chance_second, self.chance_first = self.second_right.take(self.state), self.first_right.take(self.state)
        self.to_second = 1 + (self.chance_second * 253 >> 16)
        self.to_first = self.to_second + 1 + (self.chance_first * (254 - self.to_second) >> 16)

    def learn(self, ids: np.ndarray, classes: np.ndarray, is_second: np.ndarray, is_first: np.ndarray, neither: np.ndarray) -> None:
        self.second_right[self.state] = self.chance_second + ((is_second * 65535 - self.chance_second) >> 4)
        self.first_right[self.state] = self.chance_first + ((is_first * 65535 - self.chance_first) >> 4)
        self.after_two[self.at_two] = ids
        self.after_one[self.at_one] = ids
        self.counts[self.classes + classes] += neither
        self.one, self.two = ids.astype(np.int64), self.one
        self.steps += 1

    def interval(self, classes, rest, is_second, is_first):
        """Start and size of an event on the 32-bit scale; ``rest`` is the id without its highest bit."""
        at = self.classes + classes
        free = _SIZE.take(classes)
        from_class = self.limits.take(at)
        class_width = self.limits.take(at + 1) - from_class
        to_second, to_first = self.to_second.astype(np.uint64), self.to_first.astype(np.uint64)
        share, unit = np.uint64(256) - to_first, class_width << (np.uint64(_REST_BITS) - free)
        start = (to_first << _EVENT) + share * ((from_class << np.uint64(_REST_BITS)) + unit * rest)
        size = share * unit
        np.copyto(start, to_second << _EVENT, where=is_first)
        np.copyto(size, (to_first - to_second) << _EVENT, where=is_first)
        np.copyto(start, np.uint64(0), where=is_second)
        np.copyto(size, to_second << _EVENT, where=is_second)
        return start, size


_BIT_LENGTH = np.array([i.bit_length() for i in range(1 << 16)])
_TOP_BIT = np.array([0, *(1 << i for i in range(16))], np.uint64)
_REST_MASK = np.array([0, *((1 << i) - 1 for i in range(16))], np.uint16)


def _narrow(low: np.ndarray, width: np.ndarray, shift) -> None:
    """Shift out settled words: where the top word cannot change any more, or the range became too narrow."""
    moving = np.flatnonzero(((low ^ (low + width)) < _TOP) | (width < _NARROWEST))
    while len(moving):
        at, range_ = low[moving], width[moving]
        cut = (at ^ (at + range_)) >= _TOP
        range_ = np.where(cut, (~at + np.uint64(1)) & _LOW32, range_)
        shift(moving)
        low[moving], width[moving] = at, range_ = at << _WORD, range_ << _WORD
        moving = moving[((at ^ (at + range_)) < _TOP) | (range_ < _NARROWEST)]


def encode(ids: np.ndarray) -> list[bytes]:
    """One byte string per block: CRC-32 of its ids, then the coded words.  Ids are below 65,536."""
    if len(ids) and int(ids.max()) >= 1 << 16:
        raise ValueError("ids must be below 65,536")
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint16)
    padded[:len(ids)] = ids
    by_step = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    steps = BLOCK if blocks > 1 else len(ids)
    model, low = _Model(blocks), np.zeros(blocks, np.uint64)
    width = np.full(blocks, np.uint64(0xFFFFFFFFFFFFFFFF))
    out, used = np.empty((blocks, 3 * steps + 8), ">u2"), np.zeros(blocks, np.int64)

    def shift(moving: np.ndarray) -> None:
        out[moving, used[moving]] = low[moving] >> np.uint64(48)
        used[moving] += 1

    for step in range(steps):
        now = by_step[step]
        model.predict()
        classes = _BIT_LENGTH.take(now)
        is_second = now == model.second
        is_first = (now == model.first) & ~is_second
        rest = now & _REST_MASK.take(classes)
        start, size = model.interval(classes, rest, is_second, is_first)
        unit = width >> np.uint64(32)
        low += unit * start
        np.multiply(unit, size, out=width)
        _narrow(low, width, shift)
        model.learn(now, classes, is_second, is_first, ~(is_second | is_first))
    for _ in range(4):
        shift(np.arange(blocks))
        low <<= _WORD
    sums = [zlib.crc32(padded[b * BLOCK:min(len(ids), (b + 1) * BLOCK)].tobytes()) for b in range(blocks)]
    return [s.to_bytes(4, "little") + out[b, :used[b]].tobytes() for b, s in enumerate(sums)]


def decode(coded: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``encode`` got; raises if a block does not match its checksum."""
    blocks, steps = len(coded), BLOCK if len(coded) > 1 else n_ids
    longest = max((len(c) for c in coded), default=4)
    words = np.zeros((blocks, (longest - 4) // 2 + 4), np.uint64)
    for b, data in enumerate(coded):
        found = np.frombuffer(data, ">u2", offset=4)
        words[b, :len(found)] = found
    model, low = _Model(blocks), np.zeros(blocks, np.uint64)
    width = np.full(blocks, np.uint64(0xFFFFFFFFFFFFFFFF))
    code, read = np.zeros(blocks, np.uint64), np.full(blocks, 4)
    for i in range(4):
        code = (code << _WORD) | words[:, i]
    result = np.zeros((max(steps, 1), blocks), np.uint16)

    def shift(moving: np.ndarray) -> None:
        code[moving] = (code[moving] << _WORD) | words[moving, np.minimum(read[moving], words.shape[1] - 1)]
        read[moving] += 1

    for step in range(steps):
        model.predict()
        unit = width >> np.uint64(32)
        value = np.minimum((code - low) // unit, _LOW32)
        event = (value >> _EVENT).astype(np.int64)
        is_second, neither = event < model.to_second, event >= model.to_first
        is_first = ~(is_second | neither)
        to_first = model.to_first.astype(np.uint64)
        inner = np.where(neither, value - (to_first << _EVENT), 0) // (np.uint64(256) - to_first)
        classes = (model.upper <= (inner >> np.uint64(_REST_BITS)).astype(np.uint16)).sum(axis=0, dtype=np.uint8).astype(np.int64)
        at = model.classes + classes
        from_class = model.limits.take(at)
        unit_size = (model.limits.take(at + 1) - from_class) << (np.uint64(_REST_BITS) - _SIZE.take(classes))
        rest = (inner - (from_class << np.uint64(_REST_BITS))) // unit_size
        now = (_TOP_BIT.take(classes) + rest).astype(np.uint16)
        np.copyto(now, model.first, where=is_first)
        np.copyto(now, model.second, where=is_second)
        start, size = model.interval(classes, rest, is_second, is_first)
        low += unit * start
        np.multiply(unit, size, out=width)
        _narrow(low, width, shift)
        result[step] = now
        model.learn(now, classes, is_second, is_first, neither)
    ids = result.T.reshape(-1)[:n_ids]
    for b, data in enumerate(coded):
        if zlib.crc32(np.ascontiguousarray(ids[b * BLOCK:(b + 1) * BLOCK]).tobytes()) != int.from_bytes(data[:4], "little"):
            raise ValueError(f"block {b} does not match its checksum")
    return ids
