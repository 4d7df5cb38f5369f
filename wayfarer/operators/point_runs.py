"""How many points lie in areas, counted by whole groups of neighbouring points.

A tree halves the points of an index again and again, so that neighbours have
successive places. A group of them that lies inside an area as a whole is one run of
places, however many points it has; only at an area's edge are points looked at one
by one. Where areas hold many points, work grows far more slowly than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .point_index import PointIndex, _in_rings, _ranges, outlines

LEAF = 4  # points that are no longer halved
AREAS_AT_ONCE = 1000
MOST_SUMS = 2**26  # 256 MB
MARGIN = 1.04  # squared distances on a sphere and on the earth's ellipsoid differ by less
TINY = 1e-28  # and by rounding


class PointTree:
    """The placed points of an index in an order that keeps neighbours together; ``at`` has their numbers."""

    def __init__(self, index: PointIndex):
        x, y, n = index.x, index.y, len(index.at)
        order, self.levels, depth = np.arange(n), [], 0
        while n:
            bounds = (np.arange(2**depth + 1) * n) >> depth
            px, py = x[order], y[order]
            low, high = ([f.reduceat(v, bounds[:-1]) for v in (px, py)] for f in (np.minimum, np.maximum))
            self.levels.append((bounds, np.column_stack([*low, *high])))
            if n >> depth <= LEAF:
                break
            node = np.repeat(np.arange(2**depth), np.diff(bounds))
            order = order[np.lexsort((np.where((high[0] - low[0] > high[1] - low[1])[node], px, py), node))]
            depth += 1
        self.index, self.at, self.x, self.y = index, index.at[order], x[order], y[order]
        self.sums, self.space = {}, None
        self.place = np.zeros(len(index.rows), np.int64)
        self.place[self.at] = np.arange(n)

    def sums_by(self, column: str) -> np.ndarray | None:
        """How many of the points before each place have each value of ``column``; None if that would take too much memory."""
        if column not in self.sums:
            codes, values = self.index.codes(column)
            sums = None
            if (len(self.at) + 1) * len(values) <= MOST_SUMS:
                sums = np.zeros((len(self.at) + 1, len(values)), np.int32)
                sums[np.arange(1, len(sums)), codes[self.at]] = 1
                np.cumsum(sums, axis=0, out=sums)
            self.sums[column] = sums
        return self.sums[column]

    def runs(self, areas: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The points in the ``areas`` (WKT) or on their boundaries as runs of places: number of the area, ascending, start, end."""
        parts = [self._runs(areas[low : low + AREAS_AT_ONCE], low)[:3] for low in range(0, len(areas), AREAS_AT_ONCE)]
        return tuple(np.concatenate(part) for part in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3

    def near(self, areas: list[str | None], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For positions with an area each: how many points the area has, and which of them can be the nearest one.

        These are few. They are given by how many there are for each area and their
        numbers, ascending for each area. Without a position they are all of the area's points.
        """
        if self.space is None:
            self.space = _on_sphere(self.x, self.y)
            self.boxes = [[f.reduceat(self.space, bounds[:-1]) for f in (np.minimum, np.maximum)] for bounds, _ in self.levels]
        totals, counts, found = [], [], []
        for first in range(0, len(areas), AREAS_AT_ONCE):
            here = slice(first, first + AREAS_AT_ONCE)
            owner, start, end, depth = self._runs(areas[here], 0)
            spots, n = _on_sphere(x[here], y[here]), len(areas[here])
            least = np.full(n, np.inf)
            alone = depth < 0
            of, group = np.zeros((2, 0), np.int64)
            for level, ((bounds, _), (low, high)) in enumerate(zip(self.levels, self.boxes)):
                new = depth == level
                of = np.concatenate([np.repeat(of, 2), owner[new]])
                group = np.concatenate([np.column_stack([2 * group, 2 * group + 1]).ravel(), np.searchsorted(bounds, start[new])])
                before, after = low[group] - spots[of], spots[of] - high[group]
                np.minimum.at(least, of, (np.minimum(before, after) ** 2).sum(1))
                # not nearer than the box is, and a position that is unknown rules nothing out
                left = ~((np.maximum(0, np.maximum(before, after)) ** 2).sum(1) > least[of] * MARGIN + TINY)
                of, group = of[left], group[left]
            lengths = bounds[group + 1] - bounds[group] if self.levels else group
            place = np.concatenate([start[alone], _ranges(bounds[group], lengths) if self.levels else group])
            of = np.concatenate([owner[alone], np.repeat(of, lengths)])
            gaps = ((self.space[place] - spots[of]) ** 2).sum(1)
            np.minimum.at(least, of, gaps)
            left = ~(gaps > least[of] * MARGIN + TINY)
            of, at = of[left], self.at[place[left]]
            totals.append(np.bincount(owner, end - start, n).astype(np.int64))
            counts.append(np.bincount(of, minlength=n))
            found.append(at[np.lexsort((at, of))])
        return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in (totals, counts, found))

    def _runs(self, areas: list[str | None], first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The runs, and on which level of the tree each is a group; -1 for a single point."""
        shapes, of, boxes, start, end, edge_of, middle, free, far, whole = outlines(areas)
        found = [(np.zeros(0, np.int64),) * 4]
        polygon = np.array([shapes[i][0] in ("Polygon", "MultiPolygon") for i in of], bool)
        for other in of[~polygon]:
            _, _, at = next(self.index.covered_by([areas[other]], len(self.at)))
            found.append((np.full(len(at), other), self.place[at], self.place[at] + 1, np.full(len(at), -1)))
        area = np.nonzero(polygon)[0] if self.levels else np.zeros(0, np.int64)
        node = np.zeros(len(area), np.int64)
        for depth, (bounds, groups) in enumerate(self.levels):
            if depth:
                area, node = np.repeat(area, 2), np.column_stack([2 * node, 2 * node + 1]).ravel()
            (x0, y0, x1, y1), (ax0, ay0, ax1, ay1), (mx, my) = groups[node].T, boxes[area].T, middle[area].T
            nearest = np.maximum(0, np.maximum(x0 - mx, mx - x1)) ** 2 + np.maximum(0, np.maximum(y0 - my, my - y1)) ** 2
            farthest = np.maximum(mx - x0, x1 - mx) ** 2 + np.maximum(my - y0, y1 - my) ** 2
            meets = (x0 <= ax1) & (x1 >= ax0) & (y0 <= ay1) & (y1 >= ay0) & ~(nearest > far[area])
            # no edge enters the free disc, so what it holds is inside or outside as a whole
            decided = farthest < free[area]
            inside = meets & decided & whole[area]
            found.append((of[area[inside]], bounds[node[inside]], bounds[node[inside] + 1], np.full(inside.sum(), depth)))
            area, node = area[meets & ~decided], node[meets & ~decided]
        if len(area):
            lengths = bounds[node + 1] - bounds[node]
            place, owner = _ranges(bounds[node], lengths), np.repeat(area, lengths)
            px, py = self.x[place], self.y[place]
            gap = (px - middle[owner, 0]) ** 2 + (py - middle[owner, 1]) ** 2
            hit = (gap < free[owner]) & whole[owner]
            between = np.nonzero((gap >= free[owner]) & ~(gap > far[owner]))[0]
            hit[between] = _in_rings(start, end, edge_of, px[between], py[between], of[owner[between]])
            found.append((of[owner[hit]], place[hit], place[hit] + 1, np.full(hit.sum(), -1)))
        owner, low, high, level = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(owner, kind="stable")
        return owner[order] + first, low[order], high[order], level[order]


def _on_sphere(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Positions in degrees as points on a sphere of radius 1."""
    x, y = np.radians(x), np.radians(y)
    return np.column_stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)])


def united(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs without what they share."""
    order = np.argsort(low)
    low, reached = low[order], np.maximum.accumulate(high[order])
    begins = np.concatenate([np.ones(min(len(low), 1), bool), low[1:] > reached[:-1]])
    return low[begins], reached[np.concatenate([begins[1:], np.ones(min(len(low), 1), bool)])]


def _united_by_user(tree: PointTree, batches: Iterator[pa.RecordBatch], wkt: str) -> Iterator[tuple]:
    """For sorted rows (group, user, area), parts of (group, users, number of the user, start, end) and the runs of all areas.

    The runs of one user don't overlap. A user whose rows may go on is kept back.
    """
    width = len(tree.at) + 1
    none = np.zeros(0, np.int64)
    group, users, low, high = None, [], none, none
    for batch in batches:
        groups, names = (batch.column(i).to_pylist() for i in (0, 1))
        areas = batch.column(wkt).to_pylist()
        cuts = [0, *[i for i in range(1, len(groups)) if groups[i] != groups[i - 1]], len(groups)]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            if groups[first] != group:
                yield group, users, *np.divmod(low, width), high % width, none, none
                group, users, low, high = groups[first], [], none, none
            number = np.zeros(last - first, np.int64)
            for i, name in enumerate(names[first:last]):
                if not users or users[-1] != name:
                    users.append(name)
                number[i] = len(users) - 1
            owner, start, end = tree.runs(areas[first:last])
            low, high = united(np.concatenate([low, number[owner] * width + start]), np.concatenate([high, number[owner] * width + end]))
            done = np.searchsorted(low, (len(users) - 1) * width)
            yield group, users, *np.divmod(low[:done], width), high[:done] % width, start, end
            users, low, high = users[-1:], low[done:] % width, high[done:] - (len(users) - 1) * width
    yield group, users, *np.divmod(low, width), high % width, none, none


def visits_of_points(areas: DataFrame, group: str, user: str, wkt: str, index) -> DataFrame:
    """Per ``group`` and point: ``n_areas`` that it lies in and ``n_users``, the distinct users with such areas, null left out.

    The rows are sorted by group and user, and each task adds up what it has of a group.
    """
    rows = areas.select(group, user, wkt).repartitionByRange(group, user).sortWithinPartitions(group, user)

    def run(batches):
        tree = index.value.tree()

        def counted(group, steps):
            n_areas, n_users = np.cumsum(steps, axis=1)[:, :-1]
            seen = np.nonzero(n_areas)[0]
            values = [pa.array(v) for v in (tree.at[seen].astype(np.int32), n_areas[seen], n_users[seen])]
            return pa.RecordBatch.from_arrays([pa.array([group] * len(seen), pa.string()), *values], names=[group_name, "_at", "n_areas", "n_users"])

        # one up where a run starts and one down where it ends
        now, steps = None, np.zeros((2, len(tree.at) + 1), np.int64)
        for group, users, number, low, high, start, end in _united_by_user(tree, batches, wkt):
            if group != now:
                yield counted(now, steps)
                now, steps = group, np.zeros_like(steps)
            known = np.array([u is not None for u in users], bool)[number]
            for row, (a, b) in enumerate(((start, end), (low[known], high[known]))):
                np.add.at(steps[row], a, 1)
                np.subtract.at(steps[row], b, 1)
        yield counted(now, steps)

    group_name = group
    found = rows.mapInArrow(run, f"`{group}` string, _at int, n_areas long, n_users long")
    return found.groupBy(group, "_at").agg(F.sum("n_areas").alias("n_areas"), F.sum("n_users").alias("n_users"))


def points_of_users(areas: DataFrame, user: str, wkt: str, index) -> DataFrame:
    """Per user (a number): ``n_points``, the distinct points in the user's areas; users without any are left out."""
    rows = areas.select(F.lit("").alias("_all"), user, wkt).repartition(user).sortWithinPartitions(user)

    def run(batches):
        for _, users, number, low, high, _, _ in _united_by_user(index.value.tree(), batches, wkt):
            n = np.bincount(number, high - low, len(users)).astype(np.int64)
            some = np.nonzero(n)[0]
            yield pa.RecordBatch.from_arrays([pa.array([users[i] for i in some], pa.int64()), pa.array(n[some])], names=[user, "n_points"])

    return rows.mapInArrow(run, f"`{user}` long, n_points long")


def distances_by(tree: PointTree, areas: list[str | None], x: np.ndarray, y: np.ndarray, column: str, steps: int) -> Iterator[tuple]:
    """How far positions are from the points in their areas, summed up for each value of ``column``.

    Yields for successive areas together the codes of the values, how many points have
    each, and distances that stand for its points: how many for each value, position, point, and for
    how many points each stands. These are the ``steps`` or fewer that halve equal shares of the points in
    order of distance, so ranks are off by half a share at most. Unknown positions have no distances.
    """
    codes = tree.index.codes(column)[0][tree.at]
    if tree.space is None:
        tree.near([], x[:0], y[:0])
    for first in range(0, len(areas), AREAS_AT_ONCE):
        here = slice(first, first + AREAS_AT_ONCE)
        owner, start, end = tree.runs(areas[here])
        place, of = _ranges(start, end - start), np.repeat(owner, end - start)
        spots, code = _on_sphere(x[here], y[here]), codes[place]
        seen, total = np.unique(code, return_counts=True)
        gaps = np.zeros(len(place))
        for axis in range(3):
            gaps += (tree.space[place, axis] - spots[of, axis]) ** 2
        known = np.nonzero(~np.isnan(gaps))[0]
        # squared distances on the sphere are 4 at most
        order = known[np.argsort(code[known] * 5 + np.sqrt(gaps[known]))]
        size = np.bincount(code[order], minlength=seen[-1] + 1 if len(seen) else 0)[seen]
        share = np.maximum(-(-size // steps), 1)
        n = -(-size // share)
        low = _ranges(np.zeros(len(n), np.int64), n) * np.repeat(share, n)
        weight = np.minimum(np.repeat(share, n), np.repeat(size, n) - low)
        chosen = order[np.repeat(np.cumsum(size) - size, n) + low + (weight - 1) // 2]
        yield seen, total, n, of[chosen] + first, tree.at[place[chosen]], weight


def values_in_areas(tree: PointTree, areas: list[str | None], column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Which values of ``column`` the points in each area have: number of the area, value's code, its points, and the values by code."""
    codes, values = tree.index.codes(column)
    sums = tree.sums_by(column)
    parts = [(np.zeros(0, np.int64),) * 3]
    for first in range(0, len(areas), AREAS_AT_ONCE):
        here = areas[first : first + AREAS_AT_ONCE]
        if sums is None:
            for low, counts, at in tree.index.covered_by(here):
                found, n = np.unique(np.repeat(np.arange(len(counts)), counts) * len(values) + codes[at], return_counts=True)
                owner, code = np.divmod(found, max(len(values), 1))
                parts.append((owner + low + first, code, n))
            continue
        owner, start, end = tree.runs(here)
        if len(owner):
            owner, begins = np.unique(owner, return_index=True)
            n = np.add.reduceat(sums[end] - sums[start], begins)
            row, code = np.nonzero(n)
            parts.append((owner[row] + first, code, n[row, code].astype(np.int64)))
    return *(np.concatenate(part) for part in zip(*parts)), values
