"""Divide pieces over windows of nearly equal totals by multiway differencing, and fill the windows up.

The largest differencing method of Karmarkar and Karp keeps partial partitions,
at first one per piece.  The two whose totals differ most are merged, the largest
totals of one with the smallest of the other, so that their imbalances cancel.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

Piece = tuple[int, int, int]  # document, start in the document, length


def differencing(sizes: list[int], count: int) -> list[tuple[int, list[int]]]:
    """``count`` or fewer non-empty windows as (total, numbers of the sizes in it)."""
    parts: list[tuple] = [(i,) for i in range(len(sizes))]  # the numbers, or the two windows that were joined

    def entry(windows: list[tuple[int, int]]) -> tuple:
        smallest = windows[-1][0] if len(windows) == count else 0
        return smallest - windows[0][0], windows[0][1], windows  # the largest difference comes first

    heap = [entry([(size, i)]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        one, other = heappop(heap)[2], heappop(heap)[2]
        shared = max(0, len(one) + len(other) - count)
        merged = one[:len(one) - shared] + other[:len(other) - shared]
        for (a, i), (b, k) in zip(one[len(one) - shared:], reversed(other[len(other) - shared:])):
            merged.append((a + b, len(parts)))
            parts.append((i, k))
        merged.sort(reverse=True)
        heappush(heap, entry(merged))
    found = []
    for total, window in (heap[0][2] if heap else []):
        members, open_parts = [], [window]
        while open_parts:
            part = open_parts.pop()
            if part < len(sizes):
                members.append(part)
            else:
                open_parts.extend(parts[part])
        found.append((total, members))
    return found


def balanced(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Windows of nearly equal totals, as few as hold everything: their number rises while one exceeds ``capacity``."""
    count = -(-sum(sizes) // capacity)
    while True:
        windows = differencing(sizes, count)
        over = sum(total > capacity for total, _ in windows)
        if not over:
            return windows
        count += 1 + over // 4


def fill_up(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and pieces that are left over, less than ``capacity`` in all.

    The emptiest of the balanced windows are taken apart and their pieces, cut where
    needed, fill the small gaps of the others.
    """
    windows = balanced([length for _, _, length in pieces], capacity)
    windows.sort(key=lambda window: -window[0])
    n_full = sum(length for _, _, length in pieces) // capacity
    spare = [pieces[i] for _, members in windows[n_full:] for i in members]
    full = []
    for total, members in windows[:n_full]:
        window = [pieces[i] for i in members]
        while total < capacity:
            doc, start, length = spare.pop()
            taken = min(length, capacity - total)
            window.append((doc, start, taken))
            total += taken
            if taken < length:
                spare.append((doc, start + taken, length - taken))
        full.append(window)
    return full, spare


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows whose totals are the powers of two that add up to the total of ``pieces``."""
    left, spare, windows = sum(length for _, _, length in pieces), list(pieces), []
    while left:
        total = 1 << left.bit_length() - 1
        left -= total
        window = []
        while total:
            doc, start, length = spare.pop()
            taken = min(length, total)
            window.append((doc, start, taken))
            total -= taken
            if taken < length:
                spare.append((doc, start + taken, length - taken))
        windows.append(window)
    return windows


def pack(lengths: list[int], capacity: int, at_once: int = 256) -> list[list[Piece]]:
    """Windows of pieces that hold every document of the given lengths; all are full but for a few powers of two.

    Only full windows are cut from longer documents; ends of documents are balanced ``at_once`` at a time.
    """
    windows = [[(doc, start, capacity)] for doc, length in enumerate(lengths) for start in range(0, length - capacity + 1, capacity)]
    ends = [(doc, length - length % capacity, length % capacity) for doc, length in enumerate(lengths) if length % capacity]
    spare: list[Piece] = []
    for i in range(0, len(ends), at_once):
        full, spare = fill_up(spare + ends[i:i + at_once], capacity)
        windows += full
    return windows + powers_of_two(spare)
