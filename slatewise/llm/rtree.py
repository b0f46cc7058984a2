"""An R-tree bulk-loaded by Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997) for inner product search.

Within a bounding box, each coordinate's product with a query lies between the products at the box's lower and upper
bounds. Summing these intervals bounds the score of every row in the box. Results are exact both for floats that hold
small integers and for arrays of arbitrary-precision Python integers.
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
FAN_OUT = 16


def sort_tile_recursive(centres: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Group row indices into tiles of ``capacity``: sort on the widest axis, split into slabs, recurse on the next."""
    axes = np.argsort(centres.min(axis=0) - centres.max(axis=0), kind="stable")

    def split_into_tiles(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        n_tiles = math.ceil(len(rows) / capacity)
        if n_tiles == 1:
            return [rows]
        slab_size = capacity * math.ceil(
            n_tiles / math.ceil(n_tiles ** (1 / (len(axes) - depth)))
        )
        rows = rows[np.argsort(centres[rows, axes[depth]], kind="stable")]
        return [
            tile
            for start in range(0, len(rows), slab_size)
            for tile in split_into_tiles(rows[start : start + slab_size], depth + 1)
        ]

    return split_into_tiles(np.arange(len(centres)), 0)


class Points(NamedTuple):
    """A batch of points, each with an id, an integer label and a vector."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> "Points":
        return Points(*(column[rows] for column in self))


class ScoreWindows(NamedTuple):
    """Range queries, each matching rows whose score against its ``anchor`` is from ``low`` to ``high`` inclusive."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Level(NamedTuple):
    """One tree level: bounding boxes and the indices of their children on the level below."""

    members: list[np.ndarray]
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def over(cls, lows: np.ndarray, highs: np.ndarray, capacity: int) -> "_Level":
        tiles = sort_tile_recursive(lows + highs, capacity)
        bounds = [(lows[tile].min(axis=0), highs[tile].max(axis=0)) for tile in tiles]
        return cls(tiles, *map(np.stack, zip(*bounds)))


class _TopKBuffer:
    """The running top ``k`` rows per window. An empty slot scores the window's lower bound and loses every tie."""

    def __init__(self, low: np.ndarray, k: int, sentinel_row: int):
        self.scores = np.repeat(low[:, None], k, axis=1)
        self.rows = np.full((len(low), k), sentinel_row)

    def offer(self, windows: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge in candidates, which must score at least their window's k-th score. The smaller row index wins ties."""
        is_better = (scores > self.scores[windows, -1]) | (
            rows < self.rows[windows, -1]
        )
        updated = np.unique(windows[is_better])
        k = self.rows.shape[1]
        windows = np.append(windows[is_better], np.repeat(updated, k))
        rows = np.append(rows[is_better], self.rows[updated])
        scores = np.append(scores[is_better], self.scores[updated])
        order = np.lexsort((rows, -scores, windows))
        top_k = order[np.searchsorted(windows[order], updated)[:, None] + np.arange(k)]
        self.scores[updated], self.rows[updated] = scores[top_k], rows[top_k]


class RTree:
    """An R-tree over at least one point. ``n_scored`` counts the (anchor, row) pairs scored across all searches."""

    def __init__(
        self, points: Points, leaf_rows: int = LEAF_ROWS, fan_out: int = FAN_OUT
    ):
        self.points = points.take(np.argsort(points.ids))
        self.n_scored = 0
        self.levels = [_Level.over(self.points.vectors, self.points.vectors, leaf_rows)]
        while len(self.levels[-1].members) > 1:
            self.levels.append(
                _Level.over(self.levels[-1].lows, self.levels[-1].highs, fan_out)
            )

    def search(
        self, anchors: Points, windows: ScoreWindows, k: int, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (window, id, score) for each window's top ``k`` rows, excluding the anchor itself.

        Rows must have the anchor's label if ``same_label`` is set, and a different label otherwise. All windows share
        one priority queue, so scoring a leaf takes one matrix product. The box with the highest upper bound is visited
        first. A box is pruned for a window if its score interval does not overlap the window or is strictly below the
        k-th score; an equal score could still win the tie-break on id.
        """
        top_k = _TopKBuffer(windows.low, k, len(self.points.ids))
        queue = []
        tie_breaker = count()
        positive = np.maximum(anchors.vectors, 0)
        negative = np.minimum(anchors.vectors, 0)

        def enqueue(height: int, boxes: np.ndarray, active: np.ndarray) -> None:
            unique_anchors, inverse = np.unique(
                windows.anchor[active], return_inverse=True
            )
            lows = self.levels[height].lows[boxes]
            highs = self.levels[height].highs[boxes]
            upper_bounds = (
                highs @ positive[unique_anchors].T + lows @ negative[unique_anchors].T
            )[:, inverse]
            lower_bounds = (
                lows @ positive[unique_anchors].T + highs @ negative[unique_anchors].T
            )[:, inverse]
            reachable = (upper_bounds >= top_k.scores[active, -1]) & (
                lower_bounds <= windows.high[active]
            )
            for box, bounds, mask in zip(boxes, upper_bounds, reachable):
                if mask.any():
                    heapq.heappush(
                        queue,
                        (
                            -bounds[mask].max(),
                            next(tie_breaker),
                            height,
                            box,
                            active[mask],
                            bounds[mask],
                        ),
                    )

        enqueue(
            len(self.levels) - 1,
            np.arange(1),
            np.flatnonzero(windows.low <= windows.high),
        )
        while queue:
            _, _, height, box, active, bounds = heapq.heappop(queue)
            active, members = (
                active[bounds >= top_k.scores[active, -1]],
                self.levels[height].members[box],
            )
            if len(active) and height:
                enqueue(height - 1, members, active)
            elif len(active):
                unique_anchors, inverse = np.unique(
                    windows.anchor[active], return_inverse=True
                )
                self.n_scored += len(unique_anchors) * len(members)
                scores = (
                    anchors.vectors[unique_anchors] @ self.points.vectors[members].T
                )[inverse]
                hits = np.nonzero(
                    (scores >= top_k.scores[active, -1:])
                    & (scores <= windows.high[active, None])
                )
                hit_anchors = unique_anchors[inverse[hits[0]]]
                rows = members[hits[1]]
                eligible = (
                    self.points.labels[rows] == anchors.labels[hit_anchors]
                ) == same_label
                eligible &= self.points.ids[rows] != anchors.ids[hit_anchors]
                top_k.offer(
                    active[hits[0]][eligible], rows[eligible], scores[hits][eligible]
                )
        found = top_k.rows < len(self.points.ids)
        return (
            np.nonzero(found)[0],
            self.points.ids[top_k.rows[found]],
            top_k.scores[found],
        )
