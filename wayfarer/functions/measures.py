"""Planar measures of geometry columns: area, length, centroid, distance.

Each is a NumPy kernel per geometry inside an Arrow-batched UDF. Planar in the
coordinates' own units (degrees for WGS84 data).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import topology


def _rings(g):
    xs = np.asarray(g["xs"], dtype=np.float64)
    ys = np.asarray(g["ys"], dtype=np.float64)
    ends = list(g["ring_ends"])
    starts = [0] + ends[:-1]
    part_starts = {0} | set(g["part_ends"][:-1])
    for r, (s, e) in enumerate(zip(starts, ends)):
        yield r in part_starts, xs[s:e], ys[s:e]


def _shoelace(x, y):
    # from the first corner on, so that small rings far from the origin keep their digits
    x, y = x - x[:1], y - y[:1]
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def area(g) -> float:
    """Outer rings count positive, holes negative, whatever the ring direction."""
    if g["kind"] not in ("Polygon", "MultiPolygon"):
        return 0.0
    total = 0.0
    for outer, x, y in _rings(g):
        a = abs(_shoelace(x, y))
        total += a if outer else -a
    return total


def length(g) -> float:
    total = 0.0
    for _, x, y in _rings(g):
        if len(x) > 1:
            total += float(np.hypot(np.diff(x), np.diff(y)).sum())
    return total


def centroid(g):
    """Area-weighted for polygons, length-weighted for lines, mean for points."""
    if not g["xs"]:
        return None, None
    kind = g["kind"]
    if kind in ("Polygon", "MultiPolygon"):
        A = mx = my = 0.0
        for outer, x, y in _rings(g):
            x, y = x - g["xs"][0], y - g["ys"][0]
            cross = x[:-1] * y[1:] - x[1:] * y[:-1]
            a = 0.5 * cross.sum()
            if a == 0:
                continue
            s = (1.0 if outer else -1.0) * np.sign(a)
            A += s * a
            mx += s * float(((x[:-1] + x[1:]) * cross).sum()) / 6
            my += s * float(((y[:-1] + y[1:]) * cross).sum()) / 6
        if A != 0:
            return g["xs"][0] + mx / A, g["ys"][0] + my / A
    if kind in ("LineString", "MultiLineString", "Polygon", "MultiPolygon"):
        L = mx = my = 0.0
        for _, x, y in _rings(g):
            seg = np.hypot(np.diff(x), np.diff(y))
            L += seg.sum()
            mx += float((seg * (x[:-1] + x[1:]) / 2).sum())
            my += float((seg * (y[:-1] + y[1:]) / 2).sum())
        if L > 0:
            return mx / L, my / L
    return float(np.mean(g["xs"])), float(np.mean(g["ys"]))


def _point_segment_dist(px, py, seg):
    x1, y1, x2, y2 = seg[:, 0], seg[:, 1], seg[:, 2], seg[:, 3]
    dx, dy = x2 - x1, y2 - y1
    ll = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(ll > 0, ((px - x1) * dx + (py - y1) * dy) / ll, 0.0)
    t = np.clip(t, 0, 1)
    return np.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def distance(ga, gb) -> float | None:
    """Least Euclidean distance between two geometries; 0 when they intersect."""
    if not ga["xs"] or not gb["xs"]:
        return None
    a = topology.Shape.from_struct(ga)
    b = topology.Shape.from_struct(gb)
    if topology.predicate(topology.relate(a, b), "intersects", a.dim, b.dim):
        return 0.0
    best = np.inf
    for p, q in ((a, b), (b, a)):
        if len(q.seg):
            for x, y in zip(p.xs, p.ys):
                best = min(best, float(_point_segment_dist(x, y, q.seg).min()))
        else:
            best = min(best, float(np.hypot(p.xs[:, None] - q.xs[None, :], p.ys[:, None] - q.ys[None, :]).min()))
    return best


MEASURES = T.StructType(
    [
        T.StructField("area", T.DoubleType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("cx", T.DoubleType()),
        T.StructField("cy", T.DoubleType()),
    ]
)


@F.arrow_udf(MEASURES)
def _measures_udf(geoms: pa.Array) -> pa.Array:
    out = []
    for g in geoms.to_pylist():
        if g is None:
            out.append(None)
            continue
        cx, cy = centroid(g)
        out.append({"area": area(g), "length": length(g), "cx": cx, "cy": cy})
    return pa.array(out, type=pa.struct([("area", pa.float64()), ("length", pa.float64()), ("cx", pa.float64()), ("cy", pa.float64())]))


def measures(g: Column) -> Column:
    """struct<area, length, cx, cy> of a geometry column."""
    return _measures_udf(g)


@F.arrow_udf(T.DoubleType())
def _distance_udf(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([None if x is None or y is None else distance(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], type=pa.float64())


def planar_distance(a: Column, b: Column) -> Column:
    return _distance_udf(a, b)


def _validity(g) -> bool:
    """False when a ring crosses itself or another ring of the same polygon."""
    if g is None or g["kind"] not in ("Polygon", "MultiPolygon"):
        return True
    shape = topology.Shape.from_struct(g)
    seg = shape.seg
    n = len(seg)
    if n < 3:
        return False
    x1, y1, x2, y2 = (seg[:, i] for i in range(4))
    ax1, ay1, ax2, ay2 = x1[:, None], y1[:, None], x2[:, None], y2[:, None]
    bx1, by1, bx2, by2 = x1[None, :], y1[None, :], x2[None, :], y2[None, :]

    def orient(px, py, qx, qy, rx, ry):
        return np.sign((qx - px) * (ry - py) - (qy - py) * (rx - px))

    o1 = orient(ax1, ay1, ax2, ay2, bx1, by1)
    o2 = orient(ax1, ay1, ax2, ay2, bx2, by2)
    o3 = orient(bx1, by1, bx2, by2, ax1, ay1)
    o4 = orient(bx1, by1, bx2, by2, ax2, ay2)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    np.fill_diagonal(proper, False)
    return not proper.any()


@F.arrow_udf(T.BooleanType())
def _valid_udf(geoms: pa.Array) -> pa.Array:
    return pa.array([_validity(g) for g in geoms.to_pylist()], type=pa.bool_())


def is_valid(g: Column) -> Column:
    """Polygon validity: no two ring segments cross properly."""
    return _valid_udf(g)
