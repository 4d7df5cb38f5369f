"""Zone layer jobs: loading geometries from mixed encodings, measures, spatial
filters and joins, and per-layer aggregates.

A zone carries its geometry in one of several encodings: WKT, WKB, GeoJSON,
delimited coordinate text (read as a point, line or ring by the zone's layer)
or four bound columns. Loading yields one geometry column and routes rows that
fail to a rejects table with a reason.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import codecs, measures, topology
from ..functions import geometry as geo
from ..functions.geodesy import vincenty_direct
from ..operators import area_index as ai
from ..operators import spatial_join as sj
from ..operators.partitioning import spread
from ..sources import sinks

DEFAULT_AREA = "POLYGON ((12 47, 15 47, 15 48.3, 12 48.3, 12 47))"
TEXT_DECODERS = {
    "landmark": codecs.decode_point_text,
    "corridor": codecs.decode_line_text,
    "district": codecs.decode_polygon_text,
    "park": codecs.decode_polygon_text,
}
SUMMARY_COLUMNS = ["zone_id", "kind", "n_parts", "n_rings", "n_points", "xmin", "ymin", "xmax", "ymax"]


def summary(df: DataFrame, geom: str = "geom") -> DataFrame:
    """zone_id and the shape summary of a geometry column."""
    g = F.col(geom)
    return df.select(
        "zone_id",
        g["kind"].alias("kind"),
        geo.n_parts(g).cast("int").alias("n_parts"),
        geo.n_rings(g).cast("int").alias("n_rings"),
        geo.n_points(g).cast("int").alias("n_points"),
        g["xmin"].alias("xmin"),
        g["ymin"].alias("ymin"),
        g["xmax"].alias("xmax"),
        g["ymax"].alias("ymax"),
    )


def _split(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = decoded.filter(F.col("_d.error").isNull()).withColumn("geom", F.col("_d.geom")).drop("_d")
    bad = decoded.filter(F.col("_d.error").isNotNull()).select("zone_id", F.col("_d.error").alias("reason"))
    return ok, bad


def load_encoding(zones: DataFrame, encoding: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows with ``geom``, rejects with ``reason``) for one encoding.

    ``encoding``: wkt, wkb, geojson, point_text, line_text, polygon_text or
    boxes. Rows whose source is null give no row.
    """
    if encoding == "boxes":
        return load_boxes(zones)
    column, decoder, layers = {
        "wkt": ("wkt", geo.decode_wkt, None),
        "wkb": ("wkb", geo.decode_wkb, None),
        "geojson": ("geojson", geo.decode_geojson, None),
        "point_text": ("coord_text", geo.decode_point_text, ["landmark"]),
        "line_text": ("coord_text", geo.decode_line_text, ["corridor"]),
        "polygon_text": ("coord_text", geo.decode_polygon_text, ["district", "park"]),
    }[encoding]
    src = zones.filter(F.col(column).isNotNull())
    if layers:
        src = src.filter(F.col("layer").isin(layers))
    return _split(src.withColumn("_d", decoder(column)))


def load_boxes(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tiles from four bound columns; a partial or inverted box is 'bad_box'."""
    b = ["min_x", "min_y", "max_x", "max_y"]
    tiles = zones.filter(F.col("layer") == "tile").filter(~F.expr(" AND ".join(f"{c} IS NULL" for c in b)))
    good = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in b)) & (F.col("min_x") <= F.col("max_x")) & (
        F.col("min_y") <= F.col("max_y")
    )
    ok = tiles.filter(good).withColumn("geom", geo.box(*b))
    bad = tiles.filter(~good).select("zone_id", F.lit("bad_box").alias("reason"))
    return ok, bad


# One decoder for all encodings, so a zone crosses to Python once.
@F.arrow_udf(geo.DECODED)
def _decode_zone_udf(wkt: pa.Array, wkb: pa.Array, geojson: pa.Array, text: pa.Array, layer: pa.Array) -> pa.Array:
    out = []
    for w, b, j, t, lay in zip(wkt.to_pylist(), wkb.to_pylist(), geojson.to_pylist(), text.to_pylist(), layer.to_pylist()):
        try:
            if w is not None:
                kind, parts = codecs.decode_wkt(w)
            elif b is not None:
                kind, parts = codecs.decode_wkb(b)
            elif j is not None:
                kind, parts = codecs.decode_geojson(j)
            elif t is not None:
                decoder = TEXT_DECODERS.get(lay)
                if decoder is None:
                    raise codecs.GeometryError("malformed", "no text reading for this layer")
                kind, parts = decoder(t)
            else:
                out.append(None)
                continue
            out.append({"geom": geo._flatten(kind, parts), "error": None})
        except codecs.GeometryError as exc:
            out.append({"geom": None, "error": exc.reason})
        except (ValueError, OverflowError, TypeError, RecursionError, IndexError):
            out.append({"geom": None, "error": "malformed"})
    return pa.array(out, type=geo._ARROW_DECODED)


_decode_zone_udf = _decode_zone_udf.asNondeterministic()


def load_zones(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every zone's geometry from its first present encoding, and the rejects.

    Order: wkt, wkb, geojson, coord_text (by layer), bounds. Output columns
    zone_id, layer, name, geom; rejects zone_id, reason ('no_geometry',
    'malformed', 'open_ring' or 'bad_box').
    """
    d = spread(zones).withColumn("_d", _decode_zone_udf("wkt", "wkb", "geojson", "coord_text", "layer"))
    b = ["min_x", "min_y", "max_x", "max_y"]
    any_bound = F.expr(" OR ".join(f"{c} IS NOT NULL" for c in b))
    good_box = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in b)) & (F.col("min_x") <= F.col("max_x")) & (
        F.col("min_y") <= F.col("max_y")
    )
    geom = F.when(F.col("_d").isNotNull(), F.col("_d.geom")).when(any_bound & good_box, geo.box(*b))
    reason = (
        F.when(F.col("_d").isNotNull(), F.col("_d.error"))
        .when(any_bound & ~good_box, F.lit("bad_box"))
        .when(~any_bound, F.lit("no_geometry"))
    )
    staged = d.select("zone_id", "layer", "name", geom.alias("geom"), reason.alias("reason"))
    ok = staged.filter(F.col("reason").isNull()).drop("reason")
    bad = staged.filter(F.col("reason").isNotNull()).select("zone_id", "reason")
    return ok, bad


def zone_table(loaded: DataFrame) -> DataFrame:
    """Loaded zones as zone_id, layer, name, kind, n_points, wkt."""
    g = F.col("geom")
    return loaded.select(
        "zone_id", "layer", "name", g["kind"].alias("kind"), geo.n_points(g).cast("int").alias("n_points"), geo.to_wkt(g).alias("wkt")
    )


def run_load_zones(spark: SparkSession, zones_path: str, geometry_path: str, rejects_path: str) -> None:
    """Command: load a zone table into a geometry table and a rejects table."""
    ok, bad = load_zones(spark.read.parquet(zones_path))
    sinks.write_table(ok, geometry_path)
    sinks.write_table(bad, rejects_path)


def wkt_zones(zones: DataFrame) -> DataFrame:
    """Zones whose WKT parses, with ``geom``; other rows never match anything."""
    d = spread(zones.filter(F.col("wkt").isNotNull())).withColumn("geom", geo.wkt_geometry("wkt"))
    return d.filter(F.col("geom").isNotNull() & (F.size(F.col("geom.xs")) > 0))


def areal(loaded: DataFrame) -> DataFrame:
    return loaded.filter(geo.is_areal(F.col("geom")))


# ------------------------------------------------------------------- measures


def add_measure(loaded: DataFrame, what: str) -> DataFrame:
    """zone_id with area, length or centroid (cx, cy) of each loaded zone."""
    m = loaded.select("zone_id", measures.measures(F.col("geom")).alias("m"))
    if what == "area":
        return m.select("zone_id", F.col("m.area").alias("area"))
    if what == "length":
        return m.select("zone_id", F.col("m.length").alias("length"))
    return m.select("zone_id", F.col("m.cx").alias("cx"), F.col("m.cy").alias("cy"))


def add_envelope(loaded: DataFrame) -> DataFrame:
    """Bounding rectangle: bounds and WKT (a point or line when degenerate)."""
    g = F.col("geom")
    x0, y0, x1, y1 = g["xmin"], g["ymin"], g["xmax"], g["ymax"]

    def s(c):
        return c.cast("string")

    poly = F.concat(
        F.lit("POLYGON (("), s(x0), F.lit(" "), s(y0), F.lit(", "), s(x1), F.lit(" "), s(y0), F.lit(", "),
        s(x1), F.lit(" "), s(y1), F.lit(", "), s(x0), F.lit(" "), s(y1), F.lit(", "), s(x0), F.lit(" "), s(y0), F.lit("))"),
    )
    wkt = (
        F.when(x0.isNull(), F.lit(None))
        .when((x0 == x1) & (y0 == y1), F.concat(F.lit("POINT ("), s(x0), F.lit(" "), s(y0), F.lit(")")))
        .when(
            (x0 == x1) | (y0 == y1),
            F.concat(F.lit("LINESTRING ("), s(x0), F.lit(" "), s(y0), F.lit(", "), s(x1), F.lit(" "), s(y1), F.lit(")")),
        )
        .otherwise(poly)
    )
    return loaded.select("zone_id", x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax"), wkt.alias("wkt"))


def literal_geometry(wkt: str):
    """A geometry constant as a struct column, decoded on the driver."""
    kind, parts = codecs.decode_wkt(wkt)
    g = geo._flatten(kind, parts)

    def arr(vals, t):
        dt = T.DoubleType() if t == "double" else T.IntegerType()
        if not vals:
            return F.array().cast(T.ArrayType(dt))
        return F.array(*[F.lit(v).cast(dt) for v in vals])

    return F.struct(
        F.lit(g["kind"]).alias("kind"),
        arr(g["xs"], "double").alias("xs"),
        arr(g["ys"], "double").alias("ys"),
        arr(g["ring_ends"], "int").alias("ring_ends"),
        arr(g["part_ends"], "int").alias("part_ends"),
        F.lit(g["xmin"]).cast("double").alias("xmin"),
        F.lit(g["ymin"]).cast("double").alias("ymin"),
        F.lit(g["xmax"]).cast("double").alias("xmax"),
        F.lit(g["ymax"]).cast("double").alias("ymax"),
    ).cast(geo.GEOMETRY)


def planar_distance(loaded: DataFrame, other_wkt: str = "POINT (13.5 47.8)") -> DataFrame:
    """Least planar distance from each zone geometry to a reference geometry."""
    return loaded.select("zone_id", measures.planar_distance(F.col("geom"), literal_geometry(other_wkt)).alias("distance"))


def add_circle(loaded: DataFrame, radius: float = 0.01, vertices: int = 100) -> DataFrame:
    """Circle polygon (``vertices`` points, closed) around each point zone."""
    g = F.col("geom")
    pts = loaded.filter(g["kind"] == "Point")
    x, y = g["xs"][0], g["ys"][0]
    ring = F.transform(
        F.sequence(F.lit(0), F.lit(vertices)),
        lambda i: F.concat(
            (x + F.lit(radius) * F.cos(F.lit(2 * np.pi) * (i % vertices) / vertices)).cast("string"),
            F.lit(" "),
            (y + F.lit(radius) * F.sin(F.lit(2 * np.pi) * (i % vertices) / vertices)).cast("string"),
        ),
    )
    return pts.select("zone_id", F.concat(F.lit("POLYGON (("), F.array_join(ring, ", "), F.lit("))")).alias("wkt"))


# ------------------------------------------------------------------ buffers


def _fmt(v):
    return repr(float(v))


def _ring_text(xs, ys):
    return "(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in zip(xs, ys)) + ")"


def _clip_half(xs, ys, keep_left: bool, at: float = 180.0):
    """Sutherland-Hodgman clip of a closed ring against the line x = at."""
    out = []
    pts = list(zip(xs, ys))
    inside = (lambda p: p[0] <= at) if keep_left else (lambda p: p[0] >= at)
    for i in range(len(pts) - 1):
        p, q = pts[i], pts[i + 1]
        if inside(p):
            out.append(p)
        if inside(p) != inside(q):
            t = (at - p[0]) / (q[0] - p[0])
            out.append((at, p[1] + t * (q[1] - p[1])))
    if out and out[0] != out[-1]:
        out.append(out[0])
    return out


def buffer_wkt(lon: float, lat: float, radius_m: float, vertices: int = 100, degree_circle: bool = False):
    """WKT polygon of ``vertices`` points at ``radius_m`` around a position.

    Vertex i lies at bearing 360 i / vertices degrees clockwise from north. An
    area crossing longitude 180 is split there into a two-part multipolygon.
    """
    if lon is None or lat is None or np.isnan(lon) or np.isnan(lat):
        return None
    bearings = np.arange(vertices) * (360.0 / vertices)
    if degree_circle:
        r = radius_m / (111319.49 * np.cos(np.radians(lat)))
        xs = lon + r * np.sin(np.radians(bearings))
        ys = lat + r * np.cos(np.radians(bearings))
    else:
        xs, ys = vincenty_direct(np.full(vertices, lon), np.full(vertices, lat), bearings, np.full(vertices, radius_m))
    xs = np.append(xs, xs[0])
    ys = np.append(ys, ys[0])
    # unwrap longitudes around the centre so the ring is continuous
    xs = lon + (((xs - lon) + 180.0) % 360.0 - 180.0)
    if xs.max() <= 180.0 and xs.min() >= -180.0:
        return "POLYGON (" + _ring_text(xs, ys) + ")"
    at = 180.0 if xs.max() > 180.0 else -180.0
    left = _clip_half(xs, ys, True, at)
    right = _clip_half(xs, ys, False, at)
    if at == 180.0:
        right = [(x - 360.0, y) for x, y in right]
    else:
        left = [(x + 360.0, y) for x, y in left]
    parts = [p for p in (left, right) if len(p) >= 4]
    return "MULTIPOLYGON (" + ", ".join("(" + _ring_text([p[0] for p in q], [p[1] for p in q]) + ")" for q in parts) + ")"


def buffer_points(pois: DataFrame, radius_m: float = 500.0, degree_circle: bool = False) -> DataFrame:
    """Each POI's 100-vertex area of ``radius_m`` metres as WKT."""

    @F.arrow_udf(T.StringType())
    def _buffer(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(
            [buffer_wkt(a, b, radius_m, 100, degree_circle) for a, b in zip(x.to_pylist(), y.to_pylist())],
            type=pa.string(),
        )

    return pois.select("id", _buffer(F.col("x_long_wgs84"), F.col("y_lat_wgs84")).alias("area"))


def reproject(pois: DataFrame) -> DataFrame:
    """Geographic degrees to web-mercator metres (EPSG:4326 to EPSG:3857)."""
    R = 6378137.0
    lon, lat = F.col("x_long_wgs84"), F.col("y_lat_wgs84")
    ok = lon.isNotNull() & lat.isNotNull() & (F.abs(lat) <= F.lit(85.0511287798))
    x = F.lit(R) * F.radians(lon)
    y = F.lit(R) * F.log(F.tan(F.lit(np.pi / 4) + F.radians(lat) / 2))
    return pois.select("id", F.when(ok, x).alias("x"), F.when(ok, y).alias("y"))


# ------------------------------------------------------------------ filters


def filter_by_predicate(zones: DataFrame, predicate: str, area_wkt: str = DEFAULT_AREA) -> DataFrame:
    """Zones whose WKT geometry stands in ``predicate`` to the area of interest.

    A native box test discards rows that cannot pass before the exact test
    (for ``disjoint``, rows with separate boxes pass without it).
    """
    a = literal_geometry(area_wkt)
    parsed = wkt_zones(zones)
    g = F.col("geom")
    overlap = (g["xmin"] <= a["xmax"]) & (a["xmin"] <= g["xmax"]) & (g["ymin"] <= a["ymax"]) & (a["ymin"] <= g["ymax"])
    cols = ["zone_id", "layer", "name", "wkt"]
    if predicate == "disjoint":
        far = parsed.filter(~overlap)
        near = parsed.filter(overlap).filter(topology.relate_predicate(g, a, "disjoint"))
        return far.select(*cols).unionAll(near.select(*cols))
    return parsed.filter(overlap).filter(topology.relate_predicate(g, a, predicate)).select(*cols)


def filter_relate(zones: DataFrame, pattern: str = "2********", area_wkt: str = DEFAULT_AREA) -> DataFrame:
    """Zones whose DE-9IM matrix with the area matches ``pattern``."""
    if pattern is None or len(pattern) != 9 or any(ch not in "TF*012" for ch in pattern.upper()):
        raise ValueError(f"a DE-9IM pattern is nine characters of T, F, *, 0, 1, 2; got {pattern!r}")
    a = literal_geometry(area_wkt)
    parsed = wkt_zones(zones).withColumn("_m", topology.relate_matrix(F.col("geom"), a))
    cond = F.lit(True)
    for i, p in enumerate(pattern.upper()):
        ch = F.substring("_m", i + 1, 1)
        if p == "T":
            cond = cond & (ch != "F")
        elif p == "F":
            cond = cond & (ch == "F")
        elif p in "012":
            cond = cond & (ch == p)
    return parsed.filter(F.col("_m").isNotNull() & cond).select("zone_id", "layer", "name", "wkt")


# ------------------------------------------------------------------- joins


def join_intersects(zones: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """Every ordered pair of zones whose WKT geometries share a point."""
    z = wkt_zones(zones).select("zone_id", "layer", "geom")
    left = z.select(F.col("zone_id").alias("left_zone_id"), F.col("layer").alias("left_layer"), F.col("geom").alias("lg"))
    right = z.select(F.col("zone_id").alias("right_zone_id"), F.col("layer").alias("right_layer"), F.col("geom").alias("rg"))
    pairs = sj.join_geometries(left, "lg", right, "rg", "intersects", cell)
    return pairs.select("left_zone_id", "left_layer", "right_zone_id", "right_layer")


def join_contains(zones: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """Each zone with the POIs strictly inside it."""
    z = wkt_zones(zones).select("zone_id", "layer", "geom")
    p = pois.select(F.col("id").alias("poi_id"), "amenity", "x_long_wgs84", "y_lat_wgs84")
    pairs = sj.join_points(z, "geom", p, "x_long_wgs84", "y_lat_wgs84", "contains", cell, levels=sj.LEVELS)
    return pairs.select("zone_id", "layer", "poi_id", "amenity")


def join_within(events: DataFrame, zones: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """Each event position with the zones it lies strictly within."""
    z = wkt_zones(zones).select("zone_id", "geom")
    ev = events.select("ide", "periods", "event_time", "x_long", "y_lat")
    pairs = sj.join_points(z, "geom", ev, "x_long", "y_lat", "contains", cell, broadcast_points=False, levels=sj.LEVELS)
    return pairs.select("ide", "periods", "event_time", "x_long", "y_lat", "zone_id")


def poi_counts_by_zone(loaded: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """POIs in or on each areal zone (holes excluded), zones without any at 0."""
    z = areal(loaded).select("zone_id", "layer", "geom")
    p = pois.select("x_long_wgs84", "y_lat_wgs84", "healthcare")
    pairs = sj.join_points(z.select("zone_id", "geom"), "geom", p, "x_long_wgs84", "y_lat_wgs84", "covers", cell, levels=sj.LEVELS)
    counts = pairs.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_pois"), F.count("healthcare").alias("n_health")
    )
    return z.select("zone_id", "layer").join(counts, "zone_id", "left").select(
        "zone_id", "layer", F.coalesce("n_pois", F.lit(0)).alias("n_pois"), F.coalesce("n_health", F.lit(0)).alias("n_health")
    )


def zone_event_density(loaded: DataFrame, events: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """Per areal zone and day: event rows and distinct users located in it."""
    z = areal(loaded).select("zone_id", "geom")
    ev = events.select("ide", "periods", "x_long", "y_lat")
    z, index = ai.broadcast_areas(z, "geom", "zone_id")
    # areas that share an id count as one, and only the join brings them together
    if index is not None and len(index.value.rows["zone_id"].unique()) == len(index.value.rows):
        return ai.visitors_of_areas(ev, "periods", "ide", "x_long", "y_lat", index).withColumnRenamed("n_points", "n_events")
    pairs = sj.join_points(z, "geom", ev, "x_long", "y_lat", "covers", cell, broadcast_points=False, levels=sj.LEVELS)
    return pairs.groupBy("zone_id", "periods").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("ide").alias("n_users")
    )


# ---------------------------------------------------------------- aggregates


def extent_by_group(loaded: DataFrame, key: str = "layer") -> DataFrame:
    """Bounding box of all geometries per group (empty geometries skipped)."""
    g = F.col("geom")
    return (
        loaded.filter(F.size(g["xs"]) > 0)
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_zones"),
            F.min(g["xmin"]).alias("xmin"),
            F.min(g["ymin"]).alias("ymin"),
            F.max(g["xmax"]).alias("xmax"),
            F.max(g["ymax"]).alias("ymax"),
        )
    )


def _hull(points: np.ndarray) -> np.ndarray:
    """Andrew's monotone chain; returns hull vertices counter-clockwise."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(tuple(p))
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(tuple(p))
    return np.array(lower[:-1] + upper[:-1])


_HULL_POINTS = T.StructType(
    [T.StructField("layer", T.StringType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
)


def _partial_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hull vertices of one group of points."""
    h = _hull(pdf[["x", "y"]].to_numpy())
    return pd.DataFrame({"layer": pdf["layer"].iloc[0], "x": h[:, 0], "y": h[:, 1]})


_HULL_OUT = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("hull_area", T.DoubleType()),
        T.StructField("wkt", T.StringType()),
    ]
)


def _final_hull(pdf: pd.DataFrame) -> pd.DataFrame:
    h = _hull(pdf[["x", "y"]].to_numpy())
    layer = pdf["layer"].iloc[0]
    if len(h) == 1:
        return pd.DataFrame({"layer": [layer], "hull_area": [0.0], "wkt": [f"POINT ({_fmt(h[0, 0])} {_fmt(h[0, 1])})"]})
    if len(h) == 2:
        return pd.DataFrame({"layer": [layer], "hull_area": [0.0], "wkt": ["LINESTRING " + _ring_text(h[:, 0], h[:, 1])]})
    ring = np.vstack([h, h[:1]])
    a = 0.5 * abs(float(np.dot(ring[:-1, 0], ring[1:, 1]) - np.dot(ring[1:, 0], ring[:-1, 1])))
    return pd.DataFrame({"layer": [layer], "hull_area": [a], "wkt": ["POLYGON (" + _ring_text(ring[:, 0], ring[:, 1]) + ")"]})


HULL_CELLS = (0.1, 1.6, 25.6)  # degrees


def convex_hulls(loaded: DataFrame, cells: tuple[float, ...] = HULL_CELLS) -> DataFrame:
    """Convex hull of all vertices per layer.

    Vertices are reduced to partial hulls per grid cell, these to hulls per wider
    cell and so on, so the last group of a layer holds the hulls of a few dozen
    cells, however large the layer.
    """
    g = F.col("geom")
    used = loaded.filter(F.size(g["xs"]) > 0)
    counts = used.groupBy("layer").agg(F.count(F.lit(1)).alias("n_zones"))
    pts = used.select("layer", F.explode(F.arrays_zip(g["xs"].alias("x"), g["ys"].alias("y"))).alias("p")).select(
        "layer", F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )
    for width in cells:
        pts = pts.groupBy("layer", sj.point_cell("x", "y", width).alias("_cell")).applyInPandas(_partial_hull, _HULL_POINTS)
    final = pts.groupBy("layer").applyInPandas(_final_hull, _HULL_OUT)
    return counts.join(final, "layer").select("layer", "n_zones", "hull_area", "wkt")


_CLIP = T.StructType([T.StructField("wkt", T.StringType()), T.StructField("clip_length", T.DoubleType())])


@F.arrow_udf(_CLIP)
def _clip_udf(areas: pa.Array, lines: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(areas.to_pylist(), lines.to_pylist()):
        if a is None or b is None:
            out.append(None)
            continue
        paths, points = topology.clip_line_by_area(topology.Shape.from_struct(b), topology.Shape.from_struct(a))
        out.append({"wkt": topology.lines_points_wkt(paths, points), "clip_length": topology.path_length(paths)})
    return pa.array(out, type=pa.struct([("wkt", pa.string()), ("clip_length", pa.float64())]))


def clip_layer(loaded: DataFrame, area_layer: str = "district", line_layer: str = "corridor", cell: float = sj.DEFAULT_CELL):
    """For each area and line that meet, the part of the line inside the area."""
    g = F.col("geom")
    left = loaded.filter((F.col("layer") == area_layer) & geo.is_areal(g)).select(
        F.col("zone_id").alias("district_id"), F.col("geom").alias("ag")
    )
    right = loaded.filter((F.col("layer") == line_layer) & g["kind"].isin("LineString", "MultiLineString")).select(
        F.col("zone_id").alias("corridor_id"), F.col("geom").alias("lg")
    )
    pairs = sj.join_geometries(left, "ag", right, "lg", "intersects", cell)
    clipped = pairs.select("district_id", "corridor_id", _clip_udf(F.col("ag"), F.col("lg")).alias("c"))
    return clipped.select("district_id", "corridor_id", F.col("c.wkt").alias("wkt"), F.col("c.clip_length").alias("clip_length"))
