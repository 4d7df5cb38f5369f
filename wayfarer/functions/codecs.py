"""Per-value geometry decoders used inside Arrow-batched UDFs.

Each decoder turns one encoded value into ``(kind, parts)`` where ``parts`` is a
list of parts, a part a list of paths and a path a list of ``(x, y)`` pairs:

* Point            -> ``[[[(x, y)]]]``
* LineString       -> ``[[path]]``
* Polygon          -> ``[[outer, hole, ...]]``
* MultiPolygon     -> ``[[outer, ...], [outer, ...]]``
* MultiLineString  -> ``[[path], [path]]``
* MultiPoint       -> ``[[[(x, y)]], ...]``

An empty geometry has no parts. Decoders raise :class:`GeometryError` with a
short reason code on malformed input; callers route such rows to a rejects
table instead of failing the job.
"""

from __future__ import annotations

import json
import math
import re
import struct

__all__ = [
    "GeometryError",
    "decode_wkt",
    "decode_wkb",
    "decode_geojson",
    "decode_point_text",
    "decode_line_text",
    "decode_polygon_text",
]


class GeometryError(ValueError):
    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_TOKEN = re.compile(rf"\s*(?:([A-Za-z]+)|(\()|(\))|(,)|({_NUMBER})(?![\d.+-]))")
_NUMBER_ONLY = re.compile(rf"^\s*{_NUMBER}\s*$")


def _tokens(text: str) -> list:
    out = []
    pos = 0
    n = len(text)
    while pos < n:
        m = _TOKEN.match(text, pos)
        if m is None:
            if text[pos:].strip() == "":
                break
            raise GeometryError("malformed", f"unexpected text at {pos}")
        word, lp, rp, comma, num = m.groups()
        if word is not None:
            out.append(("W", word.upper()))
        elif lp:
            out.append(("(", None))
        elif rp:
            out.append((")", None))
        elif comma:
            out.append((",", None))
        else:
            out.append(("N", float(num)))
        pos = m.end()
    return out


class _WktReader:
    def __init__(self, text: str):
        self.toks = _tokens(text)
        self.i = 0

    def peek(self):
        return self.toks[self.i] if self.i < len(self.toks) else (None, None)

    def take(self, kind):
        tok = self.peek()
        if tok[0] != kind:
            raise GeometryError("malformed", f"expected {kind}")
        self.i += 1
        return tok[1]

    def empty_or_open(self) -> bool:
        tok = self.peek()
        if tok == ("W", "EMPTY"):
            self.i += 1
            return True
        self.take("(")
        return False

    def coord(self):
        x = self.take("N")
        y = self.take("N")
        if self.peek()[0] == "N":
            raise GeometryError("malformed", "a position has two numbers")
        return (x, y)

    def path(self):
        pts = [self.coord()]
        while self.peek()[0] == ",":
            self.i += 1
            pts.append(self.coord())
        self.take(")")
        return pts

    def polygon_body(self):
        rings = []
        while True:
            self.take("(")
            ring = self.path()
            _check_ring(ring)
            rings.append(ring)
            if self.peek()[0] == ",":
                self.i += 1
                continue
            self.take(")")
            return rings

    def geometry(self):
        kind = self.take("W")
        if kind == "POINT":
            if self.empty_or_open():
                return "Point", []
            p = self.coord()
            self.take(")")
            return "Point", [[[p]]]
        if kind == "LINESTRING":
            if self.empty_or_open():
                return "LineString", []
            path = self.path()
            if len(path) < 2:
                raise GeometryError("malformed", "line needs two points")
            return "LineString", [[path]]
        if kind == "POLYGON":
            if self.empty_or_open():
                return "Polygon", []
            return "Polygon", [self.polygon_body()]
        if kind == "MULTIPOLYGON":
            if self.empty_or_open():
                return "MultiPolygon", []
            parts = []
            while True:
                if self.peek() == ("W", "EMPTY"):
                    self.i += 1
                else:
                    self.take("(")
                    parts.append(self.polygon_body())
                if self.peek()[0] == ",":
                    self.i += 1
                    continue
                self.take(")")
                return "MultiPolygon", parts
        raise GeometryError("malformed", f"unsupported type {kind}")


def _check_ring(ring, reason: str = "malformed"):
    if len(ring) < 4:
        raise GeometryError("malformed", "ring needs four points")
    if ring[0] != ring[-1]:
        raise GeometryError(reason, "ring not closed")


# a polygon with one ring and plain numbers, which needs no parser
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_PLAIN_POLYGON = re.compile(rf"POLYGON ?\(\(({_NUMBER} {_NUMBER}(?:, ?{_NUMBER} {_NUMBER})*)\)\)")


def decode_wkt(text: str):
    plain = _PLAIN_POLYGON.fullmatch(text)
    if plain:
        numbers = list(map(float, plain[1].replace(",", " ").split()))
        ring = list(zip(numbers[::2], numbers[1::2]))
        _check_ring(ring)
        return "Polygon", [[ring]]
    reader = _WktReader(text)
    out = reader.geometry()
    if reader.i != len(reader.toks):
        raise GeometryError("malformed", "trailing text")
    return out


# --------------------------------------------------------------------------- WKB


def decode_wkb(data: bytes):
    data = bytes(data)
    kind, parts, end = _wkb_geometry(data, 0)
    if end != len(data):
        raise GeometryError("malformed", "trailing bytes")
    return kind, parts


def _wkb_geometry(buf: bytes, pos: int):
    if pos + 5 > len(buf):
        raise GeometryError("malformed", "missing bytes")
    order = buf[pos]
    if order not in (0, 1):
        raise GeometryError("malformed", "bad byte order")
    e = "<" if order == 1 else ">"
    (gtype,) = struct.unpack_from(e + "I", buf, pos + 1)
    pos += 5

    def u32():
        nonlocal pos
        if pos + 4 > len(buf):
            raise GeometryError("malformed", "missing bytes")
        (v,) = struct.unpack_from(e + "I", buf, pos)
        pos += 4
        return v

    def points(n):
        nonlocal pos
        if pos + 16 * n > len(buf):
            raise GeometryError("malformed", "missing bytes")
        vals = struct.unpack_from(e + "d" * (2 * n), buf, pos)
        pos += 16 * n
        return list(zip(vals[0::2], vals[1::2]))

    if gtype == 1:
        (p,) = points(1)
        if math.isnan(p[0]) and math.isnan(p[1]):
            return "Point", [], pos
        return "Point", [[[p]]], pos
    if gtype == 2:
        path = points(u32())
        if len(path) == 1:
            raise GeometryError("malformed", "line needs two points")
        return "LineString", ([[path]] if path else []), pos
    if gtype == 3:
        rings = []
        for _ in range(u32()):
            ring = points(u32())
            _check_ring(ring)
            rings.append(ring)
        return "Polygon", ([rings] if rings else []), pos
    if gtype == 6:
        parts = []
        for _ in range(u32()):
            if pos + 5 > len(buf):
                raise GeometryError("malformed", "missing bytes")
            sub_e = "<" if buf[pos] == 1 else ">"
            if struct.unpack_from(sub_e + "I", buf, pos + 1) != (3,):
                raise GeometryError("malformed", "mixed collection")
            _, sub_parts, pos = _wkb_geometry(buf, pos)
            parts.extend(sub_parts)
        return "MultiPolygon", parts, pos
    raise GeometryError("malformed", f"unsupported WKB type {gtype}")


# ----------------------------------------------------------------------- GeoJSON


def _pair(c):
    if not isinstance(c, (list, tuple)) or len(c) != 2:
        raise GeometryError("malformed", "bad position")
    x, y = c[0], c[1]
    if isinstance(x, bool) or isinstance(y, bool) or not isinstance(x, (int, float)) or not isinstance(y, (int, float)):
        raise GeometryError("malformed", "bad number")
    return (float(x), float(y))


def _path(cs, min_len=1):
    if not isinstance(cs, list):
        raise GeometryError("malformed", "bad coordinates")
    path = [_pair(c) for c in cs]
    if len(path) < min_len:
        raise GeometryError("malformed", "too few positions")
    return path


def _rings(cs):
    if not isinstance(cs, list):
        raise GeometryError("malformed", "bad coordinates")
    rings = []
    for r in cs:
        ring = _path(r)
        _check_ring(ring)
        rings.append(ring)
    return rings


def decode_geojson(text: str):
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError) as exc:
        raise GeometryError("malformed", "not JSON") from exc
    if not isinstance(obj, dict) or "type" not in obj:
        raise GeometryError("malformed", "not a geometry object")
    t = obj["type"]
    cs = obj.get("coordinates")
    if t == "Point":
        if cs == []:
            return "Point", []
        return "Point", [[[_pair(cs)]]]
    if t == "LineString":
        path = _path(cs, 0)
        if len(path) == 1:
            raise GeometryError("malformed", "line needs two points")
        return "LineString", ([[path]] if path else [])
    if t == "Polygon":
        rings = _rings(cs)
        return "Polygon", ([rings] if rings else [])
    if t == "MultiPolygon":
        if not isinstance(cs, list):
            raise GeometryError("malformed", "bad coordinates")
        return "MultiPolygon", [_rings(p) for p in cs if p != []]
    raise GeometryError("malformed", f"unsupported type {t}")


# ------------------------------------------------------------ delimited numbers


def _numbers(text: str):
    items = text.split(",")
    out = []
    for item in items:
        if not _NUMBER_ONLY.match(item):
            raise GeometryError("malformed", "not a number")
        out.append(float(item))
    return out


def decode_point_text(text: str):
    nums = _numbers(text)
    if len(nums) != 2:
        raise GeometryError("malformed", "a point needs two numbers")
    return "Point", [[[(nums[0], nums[1])]]]


def decode_line_text(text: str):
    nums = _numbers(text)
    if len(nums) % 2 or len(nums) < 4:
        raise GeometryError("malformed", "a line needs pairs of numbers, at least two")
    return "LineString", [[list(zip(nums[0::2], nums[1::2]))]]


def decode_polygon_text(text: str):
    nums = _numbers(text)
    if len(nums) % 2 or len(nums) < 8:
        raise GeometryError("malformed", "a ring needs pairs of numbers, at least four")
    ring = list(zip(nums[0::2], nums[1::2]))
    if ring[0] != ring[-1]:
        raise GeometryError("open_ring", "first and last pair differ")
    return "Polygon", [[ring]]
