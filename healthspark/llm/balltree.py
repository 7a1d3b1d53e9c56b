"""Balls of points, nested into a tree that assigns points to their nearest codebook entries.

The tree is built middle-out.  First about the square root of all points become
anchors, each the farthest point of the anchor that reaches farthest, and take over the
points nearer to them.  Each anchor's points are split the same way, down to small
balls; then neighbouring anchors are joined pairwise, up to one ball for all.

Every ball caches the number and the sum of its points.  Entries that are farther than
another one from every point of a ball are left out below it.  Once a single
entry remains, the ball is owned by it as a whole, and no point of it is looked at.
"""

from __future__ import annotations

import numpy as np

#: Balls of so many points are not split.
LEAF_POINTS = 128
#: The least share of a distance that tells two entries apart; hides rounding of centres.
SLACK = 1e-9


def anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points of each of up to ``sqrt(n)`` anchors."""
    wanted = max(2, min(int(len(points) ** 0.5), len(points) // LEAF_POINTS))
    anchors = points[:1]
    owner = np.zeros(len(points), dtype=np.int64)
    reach = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < wanted:
        farthest = int(np.argmax(reach))
        if reach[farthest] == 0:
            break  # only copies are left
        new = points[farthest]
        between = np.sqrt(((anchors - new) ** 2).sum(axis=1))
        # A point nearer to its anchor than half the way to the new one stays.
        asked = np.flatnonzero(2 * reach >= between[owner])
        distance = np.sqrt(((points[asked] - new) ** 2).sum(axis=1))
        nearer = distance < reach[asked]
        owner[asked[nearer]] = len(anchors)
        reach[asked[nearer]] = distance[nearer]
        anchors = np.concatenate((anchors, new[None]))
    order = np.argsort(owner, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
    return groups


def _nested(points: np.ndarray, own: np.ndarray) -> tuple | np.ndarray:
    """Pairs of pairs down to arrays of positions."""
    if len(own) <= LEAF_POINTS:
        return own
    groups = anchor_groups(points[own])
    if len(groups) == 1:
        return own
    balls = [_nested(points, own[group]) for group in groups]
    sizes = np.array([len(group) for group in groups], dtype=float)
    centres = np.stack([points[own[group]].mean(axis=0) for group in groups])
    radii = np.array([np.sqrt(((points[own[g]] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    joint = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(np.argmin(joint)), len(joint))
        balls[a], balls[b] = (balls[a], balls[b]), None
        radii[a] = joint[a, b] / 2
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        joint[b] = joint[:, b] = np.inf
        alive = np.isfinite(joint[a])
        row = np.sqrt(((centres - centres[a]) ** 2).sum(axis=1)) + radii + radii[a]
        joint[a, alive] = joint[alive, a] = row[alive]
    return balls[0] if len(balls) == 1 or balls[0] is not None else next(ball for ball in balls if ball is not None)


class BallTree:
    """Integer points in ball order, with the balls over them."""

    def __init__(self, points: np.ndarray):
        floats = points.astype(float)
        leaves: list[np.ndarray] = []
        balls: list[list[int]] = []  # first point, last point, and second child (the first one follows)

        def lay_out(ball: tuple | np.ndarray, start: int) -> int:
            place = len(balls)
            balls.append([start, 0, 0])
            if isinstance(ball, tuple):
                end = lay_out(ball[0], start)
                balls[place][2] = len(balls)
                end = lay_out(ball[1], end)
            else:
                leaves.append(ball)
                end = start + len(ball)
            balls[place][1] = end
            return end

        lay_out(_nested(floats, np.arange(len(points))), 0)
        #: Where each point of the tree stood in ``points``.
        self.order = np.concatenate(leaves)
        self.points = points[self.order]
        self.balls = np.array(balls)
        running = np.concatenate((np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0)))
        self.sums = running[self.balls[:, 1]] - running[self.balls[:, 0]]
        self.centres = self.sums / (self.balls[:, 1] - self.balls[:, 0])[:, None]
        floats = self.points.astype(float)
        self.radii = np.array(
            [np.sqrt(((floats[a:b] - c) ** 2).sum(axis=1).max()) for (a, b, _), c in zip(self.balls, self.centres)]
        )

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point in ball order, ties to the first, and the owner of owned balls.

        The second array has one number per ball: the entry that owns it whole, or -1.
        Balls inside an owned one have -1.
        """
        codes = np.empty(len(self.points), dtype=np.int64)
        owners = np.full(len(self.balls), -1)
        exact = _exact_type(self.points, entries)
        points, exact_entries = self.points.astype(exact), entries.astype(exact)
        lengths = (exact_entries**2).sum(axis=1)
        floats = entries.astype(float)
        gaps = np.sqrt(((floats[:, None] - floats[None]) ** 2).sum(axis=2))
        todo = [(0, np.arange(len(entries)))]
        while todo:
            ball, left = todo.pop()
            start, end, second = self.balls[ball]
            distances = ((floats[left] - self.centres[ball]) ** 2).sum(axis=1)
            best = int(np.argmin(distances))
            # How much nearer the best entry can be to a point than to the centre, against each other one.
            margin = 2 * self.radii[ball] * gaps[left, left[best]] + SLACK * (distances + distances[best] + 1)
            margin[best] = np.inf
            left = left[distances - distances[best] <= margin]
            if len(left) == 1:
                codes[start:end] = owners[ball] = left[0]
            elif second:
                todo += [(ball + 1, left), (second, left)]
            else:
                codes[start:end] = left[np.argmin(lengths[left] - 2 * (points[start:end] @ exact_entries[left].T), axis=1)]
        return codes, owners

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry the number and the sum of the points nearest to it."""
        codes, owners = self.nearest(entries)
        sums = np.zeros(entries.shape, dtype=np.int64)
        owned = np.flatnonzero(owners >= 0)
        np.add.at(sums, owners[owned], self.sums[owned])
        loose = np.ones(len(codes), dtype=bool)
        for start, end, _ in self.balls[owned]:
            loose[start:end] = False
        np.add.at(sums, codes[loose], self.points[loose])
        return np.bincount(codes, minlength=len(entries)), sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance to it, in the order in which the points were given."""
        found, _ = self.nearest(entries)
        apart = self.points.astype(np.int64) - entries[found]
        codes, errors = np.empty_like(found), np.empty_like(found)
        codes[self.order], errors[self.order] = found, (apart**2).sum(axis=1)
        return codes, errors


def _exact_type(points: np.ndarray, entries: np.ndarray) -> type:
    """Floats where squared distances of these integers are exact in them, as products are faster."""
    largest = max(abs(int(x)) for side in (points, entries) for x in (side.min(), side.max()))
    return np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
