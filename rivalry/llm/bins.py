"""Best-fit decreasing: the largest piece first, each into the fullest bin that still has room for it."""

from __future__ import annotations

from collections.abc import Sequence


class OpenBins:
    """Open bins by remaining room, under a balanced binary tree over the possible amounts of room.

    A leaf stands for one amount and lists the bins that have it left; an inner
    node counts the bins below it.  Finding the tightest bin with enough room
    and moving it to its new leaf both take one walk of the tree's height.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}
        self.opened = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, size: int) -> int | None:
        """The smallest room of at least ``size`` that an open bin has left."""
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:
            if not node & 1 and self.count[node + 1]:  # a left child whose right sibling holds bins
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into a bin; returns the bin's number and the place where the piece starts in it."""
        room = self._tightest(size)
        if room is None:
            room, bin_id = self.capacity, self.opened
            self.opened += 1
        else:
            bin_id = self.bins[room].pop()
            self._change(room, -1)
        if room > size:
            self.bins.setdefault(room - size, []).append(bin_id)
            self._change(room - size, 1)
        return bin_id, self.capacity - room


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Bin and start of every piece (each 1 to ``capacity`` large), and the number of bins."""
    bins = OpenBins(capacity)
    chosen, starts = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        chosen[i], starts[i] = bins.place(int(sizes[i]))
    return chosen, starts, bins.opened
