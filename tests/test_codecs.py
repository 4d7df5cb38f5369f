"""Decoding geometries from text and bytes, good and malformed input."""

import json
import struct

import pytest

from wayfarer.functions import codecs


def test_wkt_case_space_exponent():
    kind, parts = codecs.decode_wkt("point(1.5e1 -4.7E+1)")
    assert kind == "Point" and parts == [[[(15.0, -47.0)]]]
    kind, parts = codecs.decode_wkt("POLYGON((0 0,1 0,1 1,0 0),(0.1 0.1,0.2 0.1,0.2 0.2,0.1 0.1))")
    assert kind == "Polygon" and len(parts[0]) == 2


def test_wkt_empty_and_multipolygon():
    assert codecs.decode_wkt("POLYGON EMPTY") == ("Polygon", [])
    kind, parts = codecs.decode_wkt("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))")
    assert kind == "MultiPolygon" and len(parts) == 2


@pytest.mark.parametrize(
    "text",
    ["POLYGON ((0 0, 1 0, 1 1, 0 0)", "POLYGON ((0 0, 1 0, 1 1, 0 0)))", "POINT (1)", "LINESTRING (0 0, 1 1", "CIRCLE (1 2)"],
)
def test_wkt_malformed(text):
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkt(text)


def test_wkt_open_ring_fails():
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkt("POLYGON ((0 0, 1 0, 1 1, 0 1))")


def _wkb_point(order, x, y):
    e = "<" if order == 1 else ">"
    return bytes([order]) + struct.pack(e + "I", 1) + struct.pack(e + "dd", x, y)


def test_wkb_both_byte_orders_and_trailing_bytes():
    assert codecs.decode_wkb(_wkb_point(1, 3.0, 4.0)) == ("Point", [[[(3.0, 4.0)]]])
    assert codecs.decode_wkb(_wkb_point(0, 3.0, 4.0)) == ("Point", [[[(3.0, 4.0)]]])
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkb(_wkb_point(1, 3.0, 4.0) + b"\x00")
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkb(_wkb_point(1, 3.0, 4.0)[:-3])


def test_wkb_polygon_and_multipolygon():
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    body = struct.pack("<I", 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)
    poly = bytes([1]) + struct.pack("<I", 3) + body
    assert codecs.decode_wkb(poly)[0] == "Polygon"
    multi = bytes([0]) + struct.pack(">I", 6) + struct.pack(">I", 2) + poly + poly
    kind, parts = codecs.decode_wkb(multi)
    assert kind == "MultiPolygon" and len(parts) == 2


def test_geojson():
    g = json.dumps({"coordinates": [[[0, 0], [2, 0], [2, 2], [0, 0]]], "type": "Polygon"})
    assert codecs.decode_geojson(g)[0] == "Polygon"
    with pytest.raises(codecs.GeometryError):
        codecs.decode_geojson(g[:-5])
    with pytest.raises(codecs.GeometryError):
        codecs.decode_geojson(json.dumps({"type": "Circle", "coordinates": [0, 0]}))


def test_coordinate_text():
    assert codecs.decode_point_text(" 13.5 , 47.2 ") == ("Point", [[[(13.5, 47.2)]]])
    with pytest.raises(codecs.GeometryError):
        codecs.decode_point_text("1,2,3")
    assert codecs.decode_line_text("0,0,1,1")[0] == "LineString"
    with pytest.raises(codecs.GeometryError):
        codecs.decode_line_text("0,0,1")
    assert codecs.decode_polygon_text("0,0,1,0,1,1,0,0")[0] == "Polygon"
    with pytest.raises(codecs.GeometryError) as err:
        codecs.decode_polygon_text("0,0,1,0,1,1,0,1")
    assert err.value.reason == "open_ring"


@pytest.mark.parametrize("wkt", ["POLYGON ((0 0 1 0, 1 0, 1 1, 0 0))", "POINT (1.5.3)", "POINT (1 2 3)", "LINESTRING (0 0, 1-2)"])
def test_wkt_positions_have_exactly_two_numbers(wkt):
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkt(wkt)


def test_only_the_four_kinds_are_decoded():
    point = struct.pack("<BIdd", 1, 1, 3.0, 4.0)
    assert codecs.decode_wkb(point) == ("Point", [[[(3.0, 4.0)]]])
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkb(struct.pack("<BII", 1, 4, 1) + point)
    for kind, at in (("MultiPoint", "[[3, 4]]"), ("MultiLineString", "[[[3, 4], [5, 6]]]"), ("Point", "[3, 4, 5]")):
        with pytest.raises(codecs.GeometryError):
            codecs.decode_geojson('{"type": "%s", "coordinates": %s}' % (kind, at))


@pytest.mark.parametrize("text", ["MULTIPOINT (1 2)", "MULTILINESTRING ((0 0, 1 1))", "POINT Z (1 2)", "POINT (1 2 3)", "POINT (1.5.3)", "POLYGON ((0 0 1 0, 1 0, 1 1, 0 0))"])
def test_wkt_of_other_kinds_or_dimensions_is_refused(text):
    with pytest.raises(codecs.GeometryError):
        codecs.decode_wkt(text)
