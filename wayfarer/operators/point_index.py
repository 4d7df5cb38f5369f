"""Points that lie in areas, found in an index of the points that every task holds.

The points are sorted by the cells of a fine grid. An area reads the cells that its
box covers and tests each of its edges only against the points at the edge's own
height, so the work grows with the points found and hardly with the area's vertices.
What leaves a task is, per area, the numbers of its points: a geometry is
never copied for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codecs, topology
from .partitioning import spread

CELL = 0.002  # degrees; areas are a few cells wide
MAX_POINTS = 2_000_000  # points an index may hold
POINTS_A_BATCH = 50_000  # points that a task looks at together


class PointIndex:
    """The rows of ``table`` by the position in ``x`` and ``y``; a point's number is its row."""

    def __init__(self, table: pa.Table, x: str, y: str, cell: float = CELL):
        columns = [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns]
        self.rows = pa.RecordBatch.from_arrays(columns, names=table.column_names)
        px, py = (self.rows[c].to_numpy(zero_copy_only=False).astype(np.float64) for c in (x, y))
        placed = np.nonzero(np.isfinite(px) & np.isfinite(py))[0]
        column, row = (np.floor(v[placed] / cell).astype(np.int64) for v in (px, py))
        order = np.lexsort((row, column))
        self.cell, self.at = cell, placed[order]
        self.x, self.y = px[self.at], py[self.at]
        self.columns = np.unique(column)
        self.coded, self._tree = {}, None
        self.cells = np.searchsorted(self.columns, column[order]) * 2**32 + row[order]

    def codes(self, column: str) -> tuple[np.ndarray, pa.Array]:
        """A number for each point's value in ``column``, null having its own, and the values by number."""
        if column not in self.coded:
            found = self.rows.column(column).dictionary_encode(null_encoding="encode")
            self.coded[column] = found.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.dictionary
        return self.coded[column]

    def tree(self):
        """The points as a :class:`~.point_runs.PointTree`, made once in each process."""
        from .point_runs import PointTree

        if self._tree is None:
            self._tree = PointTree(self)
        return self._tree

    def _near(self, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each box (x0, y0, x1, y1) the stretches of sorted points that its cells hold: number of the box, start, length."""
        x0, y0, x1, y1 = np.floor(boxes / self.cell).T
        first = np.searchsorted(self.columns, x0)
        columns = np.searchsorted(self.columns, x1, "right") - first
        box = np.repeat(np.arange(len(boxes)), columns)
        # rows are far fewer than 2^31, so columns don't run into each other
        low, high = (np.clip(v, -(2**31), 2**31 - 1).astype(np.int64)[box] for v in (y0, y1))
        column = _ranges(first, columns) * 2**32
        start = np.searchsorted(self.cells, column + low)
        return box, start, np.searchsorted(self.cells, column + high, "right") - start

    def covered_by(self, areas: list[str | None], most: int = POINTS_A_BATCH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The points in each of the ``areas`` (WKT) or on its boundary; none if the text is null or malformed.

        Yields successive areas together until they read more than ``most`` points: the
        number of the first area, how many points each has, and all their numbers, ascending for each area.
        """
        shapes, filled, boxes, starts, ends, edge_owner, middle, free, far, whole = outlines(areas)
        if not len(filled):
            yield 0, np.zeros(len(areas), np.int64), np.zeros(0, np.int64)
            return
        box, start, length = self._near(boxes)
        read = np.cumsum(np.bincount(filled[box], length, len(areas)))
        low = 0
        while low < len(areas):
            high = max(low + 1, int(np.searchsorted(read, (read[low - 1] if low else 0) + most, "right")))
            here = (filled[box] >= low) & (filled[box] < high)
            found, of = _ranges(start[here], length[here]), np.repeat(box[here], length[here])
            px, py = self.x[found], self.y[found]
            inside = (px >= boxes[of, 0]) & (py >= boxes[of, 1]) & (px <= boxes[of, 2]) & (py <= boxes[of, 3])
            found, of, px, py = found[inside], of[inside], px[inside], py[inside]
            # only points between the two discs need a look at the edges
            gap = (px - middle[of, 0]) ** 2 + (py - middle[of, 1]) ** 2
            near = gap < free[of]
            hit, of, between = near & whole[of], filled[of], np.nonzero(~near & ~(gap > far[of]))[0]
            its = slice(*np.searchsorted(edge_owner, [low, high]))
            hit[between] = _in_rings(starts[its], ends[its], edge_owner[its], px[between], py[between], of[between])
            for other in range(low, high):
                kind, paths = shapes[other]
                if paths and kind not in ("Polygon", "MultiPolygon"):
                    xs, ys = np.array([v for path in paths for v in path]).T
                    own = np.nonzero(of == other)[0]
                    hit[own] = topology.Shape(kind, xs, ys, np.cumsum([len(p) for p in paths]).tolist()).locate(px[own], py[own]) != "E"
            at, of = self.at[found[hit]], of[hit]
            yield low, np.bincount(of - low, minlength=high - low), np.sort(of * len(self.rows) + at) % max(len(self.rows), 1)
            low = high


def outlines(areas: list[str | None]) -> tuple:
    """What finding points needs of the ``areas`` (WKT).

    Kind and paths of each; the numbers of those that have any, and their boxes; start,
    end and area of each edge; and the middle of each box with its discs (see :func:`_discs`).
    """
    shapes = [_decoded(area) for area in areas]
    rings = [ring for _, rings in shapes for ring in rings]
    owner = np.repeat(np.arange(len(areas)), [len(rings) for _, rings in shapes])
    lengths = np.array([len(ring) for ring in rings], dtype=np.int64)
    vertices = np.array([v for ring in rings for v in ring], dtype=np.float64).reshape(-1, 2)
    ends = np.cumsum(lengths)
    filled, first_ring = np.unique(owner, return_index=True)
    starts = (ends - lengths)[first_ring]
    boxes = np.hstack([f.reduceat(vertices, starts) if len(starts) else vertices for f in (np.minimum, np.maximum)])
    # an edge joins two successive vertices of a ring
    edges = np.setdiff1d(np.arange(len(vertices) - 1), ends - 1)
    edge_owner = np.repeat(owner, lengths)[edges]
    middle = (boxes[:, :2] + boxes[:, 2:]) / 2
    start, end = vertices[edges], vertices[edges + 1]
    return shapes, filled, boxes, start, end, edge_owner, middle, *_discs(start, end, np.searchsorted(filled, edge_owner), middle)


def _decoded(area: str | None) -> tuple[str | None, list]:
    """Kind and paths of a WKT text, no paths if it is null or malformed."""
    if area is None:
        return None, []
    try:
        kind, parts = codecs.decode_wkt(area)
    except (codecs.GeometryError, ValueError, OverflowError, TypeError, RecursionError, IndexError):
        return None, []
    return kind, [path for part in parts for path in part]


def _ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after another."""
    return np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


def _discs(start: np.ndarray, end: np.ndarray, edge_of: np.ndarray, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Around the ``middle`` of each area, the squared radius of a disc that no edge enters and of one that no edge
    leaves, and whether the first disc lies inside the area. Both leave a margin for rounding.
    """
    along, to = end - start, middle[edge_of] - start
    length = (along**2).sum(1)
    at = np.clip((to * along).sum(1) / np.where(length > 0, length, 1), 0, 1)[:, None]
    free, far = np.full(len(middle), np.inf), np.zeros(len(middle))
    np.minimum.at(free, edge_of, ((to - at * along) ** 2).sum(1))
    np.maximum.at(far, edge_of, np.maximum((to**2).sum(1), ((middle[edge_of] - end) ** 2).sum(1)))
    whole = _in_rings(start, end, edge_of, *middle.T, np.arange(len(middle)))
    return free * (1 - 1e-6), far * (1 + 1e-6), whole


def _in_rings(start: np.ndarray, end: np.ndarray, edge_of: np.ndarray, px: np.ndarray, py: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each point lies inside its area by the even-odd rule over the area's edges, or on one of them."""
    odd, on = _ring_sides(start, end, edge_of, px, py, of)
    return odd | on


def _ring_sides(start: np.ndarray, end: np.ndarray, edge_of: np.ndarray, px: np.ndarray, py: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an odd number of its area's edges lies beside each point, and whether the point is on one of them."""
    # complex numbers sort by area first and then by height
    heights = of + 1j * py
    order = np.argsort(heights)
    heights = heights[order]
    first = np.searchsorted(heights, edge_of + 1j * np.minimum(start[:, 1], end[:, 1]))
    level = np.searchsorted(heights, edge_of + 1j * np.maximum(start[:, 1], end[:, 1]), "right") - first
    point, edge = order[_ranges(first, level)], np.repeat(np.arange(len(start)), level)
    (x1, y1), (x2, y2), qx, qy = start[edge].T, end[edge].T, px[point], py[point]
    side = topology._side(x1, y1, x2, y2, qx, qy)
    on = (side == 0) & (qx >= np.minimum(x1, x2)) & (qx <= np.maximum(x1, x2))
    crossed = ((y1 <= qy) & (y2 > qy) & (side > 0)) | ((y2 <= qy) & (y1 > qy) & (side < 0))
    return np.bincount(point[crossed], minlength=len(px)) % 2 == 1, np.bincount(point[on], minlength=len(px)) > 0


def broadcast_index(points: DataFrame, x: str, y: str, order: str, max_points: int = MAX_POINTS):
    """Broadcast index of the points that have a position, numbered by ``order``; None when a count shows more than ``max_points``."""
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    # one row more than an index may hold is enough to know
    rows = placed.limit(max_points + 1).toArrow()
    if len(rows) > max_points:
        return None
    return points.sparkSession.sparkContext.broadcast(PointIndex(rows.sort_by(order), x, y))


def numbered_points(spark: SparkSession, index) -> DataFrame:
    """The rows of an index with their number as ``_at``."""
    rows = index.value.rows
    return spark.createDataFrame(pa.Table.from_batches([rows]).append_column("_at", pa.array(np.arange(len(rows), dtype=np.int32))))


def as_lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` as successive lists of ``counts`` elements."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def with_points(areas: DataFrame, wkt: str, index, fields: str, describe, keep: list[str] | None = None) -> DataFrame:
    """The rows of ``areas``, by default with all their columns, and ``fields`` that tell of the points in each row's area.

    ``describe`` gets the index, some rows, how many points each has and the
    numbers of all these points, and returns an array for each of the fields.
    """
    keep = areas.columns if keep is None else keep
    schema = T.StructType([*areas.select(*keep).schema.fields, *T.StructType.fromDDL(fields).fields])

    def run(batches):
        for batch in batches:
            for first, counts, at in index.value.covered_by(batch.column(wkt).to_pylist()):
                rows = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in keep] + describe(index.value, rows, counts, at), names=schema.names)

    return spread(areas).mapInArrow(run, schema)


def numbers(index: PointIndex, rows: pa.RecordBatch, counts: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """The numbers of each row's points."""
    return [as_lists(counts, pa.array(at.astype(np.int32)))]


def new_points(areas: DataFrame, by: list[str], wkt: str, index) -> DataFrame:
    """Which points lie in the areas of each group: ``by`` and ``_points`` (at, is_new).

    A group has several rows, and a point is new in one of them. Groups are dealt to the
    tasks, and each is read as one run of areas; a task remembers per point only the last group that had it.
    """
    sorted_areas = areas.select(*by, wkt).repartition(*by).sortWithinPartitions(*by)
    schema = T.StructType([*sorted_areas.select(*by).schema.fields, *T.StructType.fromDDL("_points array<struct<at int, is_new boolean>>").fields])

    def run(batches):
        last = np.full(len(index.value.rows), -1, np.int64)
        group, before = -1, None
        for batch in batches:
            # where a row differs from the one before it, a group begins
            keys = pa.Table.from_batches([batch.select(by)]).to_pylist()
            begins = np.array([key != earlier for key, earlier in zip(keys, [before, *keys[:-1]])])
            groups = group + np.cumsum(begins)
            group, before = groups[-1] if len(keys) else group, keys[-1] if keys else before
            for first, counts, at in index.value.covered_by(batch.column(wkt).to_pylist()):
                owner = np.repeat(groups[first : first + len(counts)], counts)
                once = np.unique(owner * len(last) + at, return_index=True)[1]
                is_new = np.zeros(len(at), bool)
                is_new[once] = last[at[once]] != owner[once]
                # groups come in order, so the last one of a point is the greatest
                np.maximum.at(last, at[once], owner[once])
                points = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(is_new)], names=["at", "is_new"])
                rows = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in by] + [as_lists(counts, points)], names=schema.names)

    return sorted_areas.mapInArrow(run, schema)
