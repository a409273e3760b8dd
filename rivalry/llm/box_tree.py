"""A packed R-tree over vectors, searched for the best inner products of many queries at once."""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

import numpy as np

LEAF_ROWS = 512
FANOUT = 8


def tile_order(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Order in which every ``leaf_rows`` vectors are close: sort by one coordinate, cut into two tiles, go on with the next in each."""
    order = np.arange(len(vectors))
    open_tiles = [(0, len(vectors))]
    while open_tiles:
        start, end = open_tiles.pop()
        if end - start > leaf_rows and vectors.shape[1]:
            tile = vectors[order[start:end]]
            widest = int(np.argmax(tile.var(axis=0)))
            order[start:end] = order[start:end][np.argsort(tile[:, widest], kind="stable")]
            half = -(-(end - start) // (2 * leaf_rows)) * leaf_rows
            open_tiles += [(start, start + half), (start + half, end)]
    return order


class BoxTree:
    """Minimum bounding boxes over vectors of whole numbers in tile order; ``ids`` and ``rows`` break ties, the smallest first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = tile_order(vectors, leaf_rows)
        place = np.lexsort((rows, ids))
        self.rank = np.empty(len(ids), np.int64)
        self.rank[place] = np.arange(len(ids))
        # inside a leaf the rows follow each other by id, so that the first of equal scores is the one to take
        order = order[np.lexsort((self.rank[order], np.arange(len(order)) // leaf_rows))]
        self.ids, self.rows, self.labels, self.vectors, self.rank = ids[order], rows[order], labels[order], vectors[order], self.rank[order]
        self.leaf_rows = leaf_rows
        starts = np.arange(0, len(ids), leaf_rows)
        self.levels = [(np.minimum.reduceat(self.vectors, starts).astype(float), np.maximum.reduceat(self.vectors, starts).astype(float))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, vectors: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows for each query and score window, as scores and places in this tree (-inf where there are fewer).

        Query ``i`` has the windows ``low[i, j] <= score <= high[i, j]``.  Only rows of its label, or only rows of
        others, count, and never the row itself.  The box that promises the highest score is opened first.
        """
        # partial sums of whole numbers are exact as long as they stay below the mantissa
        largest = np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0) * (self.vectors.astype(float) ** 2).sum(1).max(initial=0))
        kind = np.float32 if largest < 2 ** 24 else np.float64
        queries, stored = vectors.astype(kind), self.vectors.astype(kind)
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        best = np.full((*low.shape, k), -np.inf)
        found = np.zeros((*low.shape, k), np.int64)
        tick = count()  # keeps boxes of equal promise apart

        queue: list = []

        def put(level: int, box: int, asking: np.ndarray) -> None:
            boxes_low, boxes_high = self.levels[level][0][box], self.levels[level][1][box]
            most = up[asking] @ boxes_high + down[asking] @ boxes_low
            least = up[asking] @ boxes_low + down[asking] @ boxes_high
            heappush(queue, (-most.max(initial=-np.inf), next(tick), level, box, asking, most[:, None], least[:, None]))

        put(len(self.levels) - 1, 0, np.arange(len(vectors)))
        while queue:
            *_, level, box, asking, most, least = heappop(queue)
            wanted = (most >= low[asking]) & (least <= high[asking]) & (most >= best[asking, :, -1])
            asking = asking[wanted.any(axis=1)]
            if not len(asking):
                continue
            if level:
                for child in range(box * FANOUT, min((box + 1) * FANOUT, len(self.levels[level - 1][0]))):
                    put(level - 1, child, asking)
                continue
            leaf = slice(box * self.leaf_rows, (box + 1) * self.leaf_rows)
            scores = queries[asking] @ stored[leaf].T
            equal = labels[asking, None] == self.labels[leaf]
            scores[(~equal if same_label else equal) | (rows[asking, None] == self.rows[leaf])] = -np.inf
            for j in range(low.shape[1]):
                inside = np.where((scores >= low[asking, j, None]) & (scores <= high[asking, j, None]), scores, -np.inf)
                top = inside.max(axis=1)
                better = np.flatnonzero((top >= best[asking, j, -1]) & (top > -np.inf))
                if len(better):
                    self._keep(best[:, j], found[:, j], asking[better], inside[better], leaf.start)
        return best, found

    def _keep(self, best: np.ndarray, found: np.ndarray, queries: np.ndarray, scores: np.ndarray, first: int) -> None:
        """Merge the best of one leaf's scores into what the queries have; of equal scores the smaller id is better."""
        k, each = best.shape[1], np.arange(len(queries))
        new_scores, new_found = [best[queries]], [found[queries]]
        for _ in range(k):
            at = scores.argmax(axis=1)
            new_scores.append(scores[each, at][:, None])
            new_found.append(first + at[:, None])
            scores[each, at] = -np.inf
        all_scores, all_found = np.hstack(new_scores).astype(float), np.hstack(new_found)
        order = np.lexsort((self.rank[all_found], -all_scores), axis=1)[:, :k]
        best[queries] = np.take_along_axis(all_scores, order, 1)
        found[queries] = np.take_along_axis(all_found, order, 1)
