"""Douglas-Peucker steps on arrays of points in a plane, for use inside tasks.

Coordinates are metres and distances whole millimetres. The point of a set that lies farthest from a
segment is a corner of the set's convex hull, so a few corners can speak for a long run of points.
"""

from __future__ import annotations

import heapq

import numpy as np

BLOCK_POINTS = 1024

# Added to a hull's distance before rounding, so that floating-point error cannot hide a point on its edge.
_SLACK_MM = 1e-4


def convex_hull_indices(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The ascending indexes of the corners of the convex hull, by Andrew's monotone chain."""
    _, distinct = np.unique(x + 1j * y, return_index=True)
    points = list(zip(x[distinct].tolist(), y[distinct].tolist(), distinct.tolist()))
    corners = set()
    for side in (points, points[::-1]):
        chain = []
        for point in side:
            while len(chain) > 1:
                (ax, ay, _), (bx, by, _) = chain[-2:]
                if (bx - ax) * (point[1] - ay) > (by - ay) * (point[0] - ax):
                    break
                chain.pop()
            chain.append(point)
        corners.update(index for _, _, index in chain)
    return np.array(sorted(corners), np.int64)


class Polyline:
    """Points in order, with the hulls of aligned blocks of them, each computed when it is first needed."""

    def __init__(
        self, x: np.ndarray, y: np.ndarray, block_points: int = BLOCK_POINTS
    ) -> None:
        self.x = x
        self.y = y
        self.block_points = block_points
        self._hulls: dict[tuple[int, int], np.ndarray] = {}

    def thin(self, lo: np.ndarray, hi: np.ndarray, tolerance_mm: float) -> np.ndarray:
        """Which points stay of the stretches from each `lo` to its `hi`, ends included."""
        is_kept = np.zeros(len(self.x), bool)
        pending = list(zip(lo.tolist(), hi.tolist()))
        short = []
        while pending:
            a, b = pending.pop()
            is_kept[a] = is_kept[b] = True
            if b - a <= 4 * self.block_points:
                short.append((a, b))
            elif (found := self.farthest(a, b))[0] > tolerance_mm:
                pending += [(a, found[1]), (found[1], b)]

        # The short stretches go together, one level of splits per turn of the loop.
        lo, hi = np.array(short, np.int64).reshape(-1, 2).T
        while (has_inner := hi - lo > 1).any():
            lo, hi = lo[has_inner], hi[has_inner]
            n_inner = hi - lo - 1
            firsts = np.cumsum(n_inner) - n_inner
            a = np.repeat(lo, n_inner)
            b = np.repeat(hi, n_inner)
            inner = a + 1 + np.arange(len(a)) - np.repeat(firsts, n_inner)
            off = np.rint(self._off(inner, a, b))
            farthest = np.maximum.reduceat(off, firsts)
            is_farthest = off == np.repeat(farthest, n_inner)
            splits = farthest > tolerance_mm
            cuts = np.minimum.reduceat(
                np.where(is_farthest, inner, len(self.x)), firsts
            )[splits]
            is_kept[cuts] = True
            lo = np.concatenate([lo[splits], cuts])
            hi = np.concatenate([cuts, hi[splits]])
        return is_kept

    def peel(self, middle: range, tolerance_mm: float) -> tuple[np.ndarray, int, int]:
        """Thin both ends of a line whose `middle` is known only by the corners of its hull.

        This stops at the first split that might fall into the middle. It returns which points stay of
        the finished parts, and the first and last point of what is left.
        """
        corners = middle.start + convex_hull_indices(self.x[middle], self.y[middle])
        a, b = 0, len(self.x) - 1
        finished = []
        while True:
            off, cut = self.farthest(a, b)
            is_before = cut < middle.start
            reach = self._reach(corners, a, b)
            if off <= tolerance_mm or off < reach or off == reach and not is_before:
                return (
                    self.thin(
                        *np.array(finished, np.int64).reshape(-1, 2).T, tolerance_mm
                    ),
                    a,
                    b,
                )
            finished.append((a, cut) if is_before else (cut, b))
            a, b = (cut, b) if is_before else (a, cut)

    def farthest(self, a: int, b: int) -> tuple[float, int]:
        """The distance and index of the earliest farthest point between `a` and `b`, which must not be neighbours.

        Blocks wait in a queue by the farthest that their hulls reach, and only the foremost is opened.
        """
        queue = []

        def enqueue(start: int, size: int) -> None:
            first = max(start, a + 1)
            stop = min(start + size, b)
            if first >= stop:
                return
            if stop - first <= self.block_points:
                off = np.rint(self._off(slice(first, stop), a, b))
                heapq.heappush(queue, (-off.max(), first + int(off.argmax()), 0))
            elif stop - first == size:
                heapq.heappush(
                    queue, (-self._reach(self._hull(start, size), a, b), start, size)
                )
            else:
                open_block(start, size)

        def open_block(start: int, size: int) -> None:
            enqueue(start, size // 2)
            enqueue(start + size // 2, size // 2)

        enqueue(0, self.block_points << (b // self.block_points).bit_length())
        while queue[0][2]:
            open_block(*heapq.heappop(queue)[1:])
        return -queue[0][0], queue[0][1]

    def _hull(self, start: int, size: int) -> np.ndarray:
        if (start, size) not in self._hulls:
            if size <= 2 * self.block_points:
                points = np.arange(start, start + size)
            else:
                points = np.concatenate(
                    [
                        self._hull(start, size // 2),
                        self._hull(start + size // 2, size // 2),
                    ]
                )
            self._hulls[start, size] = points[
                convex_hull_indices(self.x[points], self.y[points])
            ]
        return self._hulls[start, size]

    def _reach(self, corners: np.ndarray, a: int, b: int) -> float:
        """No point within the hull of `corners` is farther than this from the segment."""
        return np.rint(self._off(corners, a, b).max() + _SLACK_MM)

    def _off(
        self, points: np.ndarray | slice, a: np.ndarray | int, b: np.ndarray | int
    ) -> np.ndarray:
        x, y = self.x, self.y
        dx = x[b] - x[a]
        dy = y[b] - y[a]
        px = x[points] - x[a]
        py = y[points] - y[a]
        length2 = dx * dx + dy * dy
        along = np.minimum(
            np.maximum((px * dx + py * dy) / (length2 + (length2 == 0)), 0), 1
        )
        return np.sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2) * 1000
