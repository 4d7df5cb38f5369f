"""Road segments, tag usage and mobility indicators on small hand-made tables."""

import datetime as dt

import pytest
from wayfarer.plans import osm

TAGS = "tags array<struct<key:binary,value:binary>>"


def _tags(*pairs):
    return [(k and k.encode(), v if v is None else v.encode()) for k, v in pairs]


def test_tag_usage_counts_elements_and_values(spark):
    table = lambda *rows: spark.createDataFrame(rows, f"id long, {TAGS}")
    bar = (1, _tags(("amenity", "cafe"), ("amenity", "bar"), (None, "x")))
    nodes = table(bar, bar, (2, _tags(("amenity", "cafe"), ("name", None))), (3, None), (4, []))
    ways = table((1, _tags(("amenity", "cafe"), ("Amenity", ""))))
    relations = table((9, _tags(("amenity", "bar"))))
    got = {r.tag_key: tuple(r)[1:] for r in osm.tag_usage(nodes, ways, relations).collect()}
    assert got == {"amenity": (2, 1, 1, 2, "bar", 2), "Amenity": (0, 1, 0, 1, "", 1), "name": (1, 0, 0, 0, None, 0)}
