"""Similar sets within a group, found by traversing a signature tree against itself."""

from __future__ import annotations

import numpy as np

from annuflow.llm.components import Forest

#: Sets per leaf and nodes per parent.
FANOUT = 8


class _Level:
    """Nodes of one height: the OR of their sets' bitmaps, their range of sizes, and the most elements that
    share a bit with another element of the same set."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, shared: np.ndarray):
        self.bits, self.low, self.high, self.shared = bits, low, high, shared

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.low), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.low, starts),
            np.maximum.reduceat(self.high, starts), np.maximum.reduceat(self.shared, starts),
        )


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that join all sets which links connect; a link is a Jaccard similarity of 0.75 or more.

    ``sets`` are sorted arrays without repeats. Of the links inside a connected part only as many are returned as
    connect it. Two nodes are not opened if even the largest overlap that their bitmaps and sizes allow
    is too small for a link, or if links found so far connect all their sets already.
    """
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (sets[i][0], len(sets[i])))
    if len(order) < 2:
        return []
    sizes = np.array([len(sets[i]) for i in order])
    width = 1 << int(np.clip(np.ceil(np.log2(4 * sizes.max())), 8, 16))
    bits = np.zeros((len(order), width // 64), np.uint64)
    for row, i in enumerate(order):
        flags = np.zeros(width, np.uint8)
        flags[(sets[i] & np.uint64(width - 1)).astype(np.int64)] = 1
        bits[row] = np.packbits(flags).view(np.uint64)
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].parents())

    forest, links = Forest(len(order)), []
    one_part = [np.zeros(len(level.low), bool) for level in levels]
    one_part[0][:] = True

    def connected(height: int, node: int) -> bool:
        """Whether links found so far connect all sets below a node."""
        if not one_part[height][node]:
            below = range(node * FANOUT, min((node + 1) * FANOUT, len(levels[height - 1].low)))
            roots = {forest.root(b * FANOUT ** (height - 1)) for b in below}
            one_part[height][node] = len(roots) == 1 and all(connected(height - 1, b) for b in below)
        return bool(one_part[height][node])

    top = len(levels) - 1
    todo = [(top, 0, 0)]
    while todo:
        height, a, b = todo.pop()
        span = FANOUT**height
        if forest.root(a * span) == forest.root(b * span) and connected(height, a) and connected(height, b):
            continue
        if height == 0:
            x, y = sets[order[a]], sets[order[b]]
            both = np.concatenate([x, y])
            both.sort()
            if 7 * np.count_nonzero(both[1:] == both[:-1]) >= 3 * len(both):  # 100 * overlap >= 75 * union
                forest.join(a, b)
                links.append((order[a], order[b]))
            continue
        below = levels[height - 1]
        left = np.arange(a * FANOUT, min((a + 1) * FANOUT, len(below.low)))
        right = np.arange(b * FANOUT, min((b + 1) * FANOUT, len(below.low)))
        overlap = np.bitwise_count(below.bits[left][:, None] & below.bits[right][None]).sum(2, dtype=np.int64)
        overlap += np.minimum(below.shared[left][:, None], below.shared[right][None])
        overlap = np.minimum(overlap, np.minimum(below.high[left][:, None], below.high[right][None]))
        possible = 7 * overlap >= 3 * (below.low[left][:, None] + below.low[right][None])
        if a == b:
            possible = np.triu(possible, 1 if height == 1 else 0)
        todo += [(height - 1, int(left[i]), int(right[j])) for i, j in zip(*np.nonzero(possible))]
    return links
