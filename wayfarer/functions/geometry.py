"""The geometry column and the functions that build and read it.

A geometry is a plain struct, so it survives Parquet, shuffles and Arrow
without a user-defined type::

    kind       string          Point | LineString | Polygon | MultiPolygon |
                               MultiLineString | MultiPoint
    xs, ys     array<double>   all vertices, path after path
    ring_ends  array<int>      exclusive end offset of each path in xs
    part_ends  array<int>      exclusive end index into ring_ends of each part
    xmin .. ymax double        bounding box, null when empty

Decoding runs as Arrow-batched UDFs (one Python call per batch, a small
per-value parser inside); everything that reads the struct afterwards is
either a native Spark expression or a NumPy kernel over whole Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import codecs

GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("xs", T.ArrayType(T.DoubleType())),
        T.StructField("ys", T.ArrayType(T.DoubleType())),
        T.StructField("ring_ends", T.ArrayType(T.IntegerType())),
        T.StructField("part_ends", T.ArrayType(T.IntegerType())),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

DECODED = T.StructType([T.StructField("geom", GEOMETRY), T.StructField("error", T.StringType())])

_ARROW_GEOMETRY = pa.struct(
    [
        ("kind", pa.string()),
        ("xs", pa.list_(pa.float64())),
        ("ys", pa.list_(pa.float64())),
        ("ring_ends", pa.list_(pa.int32())),
        ("part_ends", pa.list_(pa.int32())),
        ("xmin", pa.float64()),
        ("ymin", pa.float64()),
        ("xmax", pa.float64()),
        ("ymax", pa.float64()),
    ]
)
_ARROW_DECODED = pa.struct([("geom", _ARROW_GEOMETRY), ("error", pa.string())])


def _flatten(kind, parts):
    xs, ys, ring_ends, part_ends = [], [], [], []
    for part in parts:
        for path in part:
            for x, y in path:
                xs.append(float(x))
                ys.append(float(y))
            ring_ends.append(len(xs))
        part_ends.append(len(ring_ends))
    if xs:
        box = (min(xs), min(ys), max(xs), max(ys))
    else:
        box = (None, None, None, None)
    return {
        "kind": kind,
        "xs": xs,
        "ys": ys,
        "ring_ends": ring_ends,
        "part_ends": part_ends,
        "xmin": box[0],
        "ymin": box[1],
        "xmax": box[2],
        "ymax": box[3],
    }


def _decode_batch(values: pa.Array, decoder, as_bytes: bool = False) -> pa.Array:
    out = []
    for v in values.to_pylist():
        if v is None:
            out.append(None)
            continue
        try:
            kind, parts = decoder(v if as_bytes else str(v))
            out.append({"geom": _flatten(kind, parts), "error": None})
        except codecs.GeometryError as exc:
            out.append({"geom": None, "error": exc.reason})
        except (ValueError, OverflowError, TypeError, RecursionError, IndexError):
            out.append({"geom": None, "error": "malformed"})
    return pa.array(out, type=_ARROW_DECODED)


@F.arrow_udf(DECODED)
def _decode_wkt_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_wkt)


@F.arrow_udf(DECODED)
def _decode_wkb_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_wkb, as_bytes=True)


@F.arrow_udf(DECODED)
def _decode_geojson_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_geojson)


@F.arrow_udf(DECODED)
def _decode_point_text_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_point_text)


@F.arrow_udf(DECODED)
def _decode_line_text_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_line_text)


@F.arrow_udf(DECODED)
def _decode_polygon_text_udf(values: pa.Array) -> pa.Array:
    return _decode_batch(values, codecs.decode_polygon_text)


# Decoders are marked non-deterministic only to pin them in place: Catalyst
# would otherwise copy a decoder below a repartition to evaluate a pushed-down
# filter, parsing every value twice.
_decode_wkt_udf = _decode_wkt_udf.asNondeterministic()
_decode_wkb_udf = _decode_wkb_udf.asNondeterministic()
_decode_geojson_udf = _decode_geojson_udf.asNondeterministic()
_decode_point_text_udf = _decode_point_text_udf.asNondeterministic()
_decode_line_text_udf = _decode_line_text_udf.asNondeterministic()
_decode_polygon_text_udf = _decode_polygon_text_udf.asNondeterministic()


def decode_wkt(col) -> Column:
    """struct<geom, error> from WKT text; null input gives a null struct."""
    return _decode_wkt_udf(F.col(col) if isinstance(col, str) else col)


def decode_wkb(col) -> Column:
    return _decode_wkb_udf(F.col(col) if isinstance(col, str) else col)


def decode_geojson(col) -> Column:
    return _decode_geojson_udf(F.col(col) if isinstance(col, str) else col)


def decode_point_text(col) -> Column:
    return _decode_point_text_udf(F.col(col) if isinstance(col, str) else col)


def decode_line_text(col) -> Column:
    return _decode_line_text_udf(F.col(col) if isinstance(col, str) else col)


def decode_polygon_text(col) -> Column:
    return _decode_polygon_text_udf(F.col(col) if isinstance(col, str) else col)


def wkt_geometry(col) -> Column:
    """Geometry from WKT, null when the text is null or does not parse."""
    return decode_wkt(col)["geom"]


# ------------------------------------------------------------------ native builders


def point(x, y) -> Column:
    """Point geometry from two numeric columns; null if either is null."""
    x = (F.col(x) if isinstance(x, str) else x).cast("double")
    y = (F.col(y) if isinstance(y, str) else y).cast("double")
    g = F.struct(
        F.lit("Point").alias("kind"),
        F.array(x).alias("xs"),
        F.array(y).alias("ys"),
        F.array(F.lit(1)).alias("ring_ends"),
        F.array(F.lit(1)).alias("part_ends"),
        x.alias("xmin"),
        y.alias("ymin"),
        x.alias("xmax"),
        y.alias("ymax"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), g).cast(GEOMETRY)


def box(min_x, min_y, max_x, max_y) -> Column:
    """Rectangle polygon (closed, counter-clockwise) from four bound columns."""
    a, b, c, d = [(F.col(v) if isinstance(v, str) else v).cast("double") for v in (min_x, min_y, max_x, max_y)]
    g = F.struct(
        F.lit("Polygon").alias("kind"),
        F.array(a, c, c, a, a).alias("xs"),
        F.array(b, b, d, d, b).alias("ys"),
        F.array(F.lit(5)).alias("ring_ends"),
        F.array(F.lit(1)).alias("part_ends"),
        a.alias("xmin"),
        b.alias("ymin"),
        c.alias("xmax"),
        d.alias("ymax"),
    )
    return g.cast(GEOMETRY)


# ------------------------------------------------------------------ native readers


def n_points(g: Column) -> Column:
    return F.size(g["xs"])


def n_parts(g: Column) -> Column:
    """Polygons or lines of the geometry, 1 for single kinds."""
    return F.when(g["kind"].isin("Point", "LineString", "Polygon"), 1).otherwise(F.size(g["part_ends"]))


def n_rings(g: Column) -> Column:
    """Rings over all polygons, holes included; 0 for points and lines."""
    return F.when(g["kind"].isin("Polygon", "MultiPolygon"), F.size(g["ring_ends"])).otherwise(F.lit(0))


def is_empty(g: Column) -> Column:
    return F.size(g["xs"]) == 0


def is_areal(g: Column) -> Column:
    return g["kind"].isin("Polygon", "MultiPolygon")


def _num(c: Column) -> Column:
    # Spark prints doubles in scientific notation outside 1e-3..1e7; WKT readers accept both.
    return c.cast("string")


def to_wkt(g: Column) -> Column:
    """WKT text of a geometry column, built with native expressions."""
    rs = g["ring_ends"]
    ps = g["part_ends"]

    def ring_text(r):
        start = F.when(r == 0, F.lit(0)).otherwise(rs[r - 1])
        return F.concat(
            F.lit("("),
            F.array_join(
                F.transform(
                    F.sequence(start, rs[r] - 1),
                    lambda i: F.concat(_num(g["xs"][i]), F.lit(" "), _num(g["ys"][i])),
                ),
                ", ",
            ),
            F.lit(")"),
        )

    def part_text(p):
        start = F.when(p == 0, F.lit(0)).otherwise(ps[p - 1])
        return F.concat(
            F.lit("("),
            F.array_join(F.transform(F.sequence(start, ps[p] - 1), ring_text), ", "),
            F.lit(")"),
        )

    def parts_joined(fn):
        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(ps) - 1), fn), ", ")

    empty = F.concat(F.upper(g["kind"]), F.lit(" EMPTY"))
    k = g["kind"]
    body = (
        F.when(k == "Point", F.concat(F.lit("POINT ("), _num(g["xs"][0]), F.lit(" "), _num(g["ys"][0]), F.lit(")")))
        .when(k == "LineString", F.concat(F.lit("LINESTRING "), ring_text(F.lit(0))))
        .when(k == "Polygon", F.concat(F.lit("POLYGON "), part_text(F.lit(0))))
        .when(k == "MultiPolygon", F.concat(F.lit("MULTIPOLYGON ("), parts_joined(part_text), F.lit(")")))
        .when(
            k == "MultiLineString",
            F.concat(F.lit("MULTILINESTRING ("), parts_joined(lambda p: ring_text(p)), F.lit(")")),
        )
        .when(
            k == "MultiPoint",
            F.concat(
                F.lit("MULTIPOINT ("),
                F.array_join(
                    F.transform(
                        F.sequence(F.lit(0), F.size(g["xs"]) - 1),
                        lambda i: F.concat(F.lit("("), _num(g["xs"][i]), F.lit(" "), _num(g["ys"][i]), F.lit(")")),
                    ),
                    ", ",
                ),
                F.lit(")"),
            ),
        )
    )
    return F.when(g.isNull(), F.lit(None)).when(is_empty(g), empty).otherwise(body)


# ------------------------------------------------------------- NumPy batch kernels


def list_parts(arr: pa.Array):
    """(values, offsets) of a list array as NumPy, nulls read as empty lists."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    values = arr.flatten()
    np_values = values.to_numpy(zero_copy_only=False) if len(values) else np.zeros(0)
    return np_values, offsets


def geometry_arrays(geoms: pa.StructArray):
    """Unpack a geometry struct batch into flat NumPy arrays.

    Returns kinds (object array), xs, ys, vertex offsets per geometry, absolute
    ring ends, ring offsets per geometry, part ends (relative ring index) and
    part offsets per geometry.
    """
    if isinstance(geoms, pa.ChunkedArray):
        geoms = geoms.combine_chunks()
    kinds = np.array(geoms.field("kind").to_pylist(), dtype=object)
    valid = np.array(geoms.is_valid().to_pylist() if len(geoms) else [], dtype=bool)
    kinds[~valid] = None
    xs, voff = list_parts(geoms.field("xs"))
    ys, _ = list_parts(geoms.field("ys"))
    rel_ring_ends, roff = list_parts(geoms.field("ring_ends"))
    part_ends, poff = list_parts(geoms.field("part_ends"))
    # ring ends become absolute vertex offsets
    owner = np.repeat(np.arange(len(roff) - 1), np.diff(roff))
    abs_ring_ends = rel_ring_ends.astype(np.int64) + voff[:-1][owner] if len(owner) else np.zeros(0, np.int64)
    # rows whose struct is null keep kind None, so every kernel ignores them
    return kinds, xs.astype(np.float64), ys.astype(np.float64), voff, abs_ring_ends, roff, part_ends.astype(np.int64), poff


def locate_points(geoms, px: np.ndarray, py: np.ndarray):
    """Where each point lies relative to the geometry of the same row.

    Returns two boolean arrays ``(interior, boundary)``. For polygons interior
    uses the even-odd rule over all rings, so holes and multipolygon parts are
    handled together; boundary means the point is on a ring. For lines the
    interior is the line minus the end points of unclosed paths and boundary
    those end points. For points interior means equality.
    """
    kinds, xs, ys, voff, ring_ends, roff, _, _ = geometry_arrays(geoms)
    n = len(kinds)
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    interior = np.zeros(n, dtype=bool)
    boundary = np.zeros(n, dtype=bool)
    if n == 0 or len(xs) == 0:
        return interior, boundary
    nv = len(xs)
    owner = np.repeat(np.arange(n), np.diff(voff))
    # an edge joins vertex k and k+1 unless k is the last vertex of a path
    edge_ok = np.ones(nv, dtype=bool)
    edge_ok[ring_ends - 1] = False
    k = np.nonzero(edge_ok)[0]
    g = owner[k]
    x1, y1, x2, y2 = xs[k], ys[k], xs[k + 1], ys[k + 1]
    qx, qy = px[g], py[g]
    ok = ~(np.isnan(qx) | np.isnan(qy))
    cross = (x2 - x1) * (qy - y1) - (qx - x1) * (y2 - y1)
    on_seg = (
        ok
        & (cross == 0)
        & (qx >= np.minimum(x1, x2))
        & (qx <= np.maximum(x1, x2))
        & (qy >= np.minimum(y1, y2))
        & (qy <= np.maximum(y1, y2))
    )
    up = (y1 <= qy) & (y2 > qy) & (cross > 0)
    down = (y2 <= qy) & (y1 > qy) & (cross < 0)
    crossings = np.bincount(g[ok & (up | down)], minlength=n)
    on_any = np.bincount(g[on_seg], minlength=n) > 0

    areal = np.isin(kinds, ["Polygon", "MultiPolygon"])
    linear = np.isin(kinds, ["LineString", "MultiLineString"])
    pointy = np.isin(kinds, ["Point", "MultiPoint"])

    # polygons
    interior |= areal & ~on_any & (crossings % 2 == 1)
    boundary |= areal & on_any

    # lines: end points of unclosed paths form the boundary (mod-2 rule ignored)
    if linear.any():
        starts = np.concatenate([[0], ring_ends[:-1]])
        # path starts must restart at each geometry's first vertex
        starts[roff[:-1][np.diff(roff) > 0]] = voff[:-1][np.diff(roff) > 0]
        ends = ring_ends - 1
        path_owner = np.repeat(np.arange(n), np.diff(roff))
        closed = (xs[starts] == xs[ends]) & (ys[starts] == ys[ends])
        at_start = (xs[starts] == px[path_owner]) & (ys[starts] == py[path_owner]) & ~closed
        at_end = (xs[ends] == px[path_owner]) & (ys[ends] == py[path_owner]) & ~closed
        at_tip = np.bincount(path_owner[at_start | at_end], minlength=n) > 0
        boundary |= linear & at_tip
        interior |= linear & on_any & ~at_tip

    # points
    if pointy.any():
        same = (xs == px[owner]) & (ys == py[owner])
        hit = np.bincount(owner[same], minlength=n) > 0
        interior |= pointy & hit
    return interior, boundary


@F.arrow_udf(T.BooleanType())
def _covers_point_udf(geoms: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
    inside, edge = locate_points(geoms, px.to_numpy(zero_copy_only=False), py.to_numpy(zero_copy_only=False))
    return pa.array(inside | edge)


@F.arrow_udf(T.BooleanType())
def _contains_point_udf(geoms: pa.Array, px: pa.Array, py: pa.Array) -> pa.Array:
    inside, _ = locate_points(geoms, px.to_numpy(zero_copy_only=False), py.to_numpy(zero_copy_only=False))
    return pa.array(inside)


def covers_point(g: Column, x: Column, y: Column) -> Column:
    """True when the point lies in the geometry or on its boundary."""
    return _covers_point_udf(g, x.cast("double"), y.cast("double"))


def contains_point(g: Column, x: Column, y: Column) -> Column:
    """True when the point lies in the geometry's interior."""
    return _contains_point_udf(g, x.cast("double"), y.cast("double"))
