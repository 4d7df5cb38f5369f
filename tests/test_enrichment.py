"""Enrichment against a brute-force comparison of every event with every POI."""

from collections import Counter

import pytest

from wayfarer.functions import codecs
from wayfarer.plans import enrichment, osm
from wayfarer.sources.tables import read_table, table_path


def _inside_or_on(parts, px, py):
    """Plain even-odd ray casting with an explicit on-edge test."""
    crossings = 0
    for part in parts:
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
                if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    return True
                if (y1 <= py < y2 and cross > 0) or (y2 <= py < y1 and cross < 0):
                    crossings += 1
    return crossings % 2 == 1


def brute_pairs(events, pois):
    out = Counter()
    for e in events:
        if e["area"] is None:
            continue
        try:
            kind, parts = codecs.decode_wkt(e["area"])
        except codecs.GeometryError:
            continue
        for p in pois:
            if p["x_long_wgs84"] is None or p["y_lat_wgs84"] is None:
                continue
            if _inside_or_on(parts, p["x_long_wgs84"], p["y_lat_wgs84"]):
                out[(e["ide"], e["event_time"], e["x_long"], e["y_lat"], e["area"], p["id"])] += 1
    return out


@pytest.fixture(scope="module")
def tables(spark, sf001):
    pois = osm.pois_of_latest(spark, table_path(sf001, "node_snapshot"))
    return read_table(spark, sf001, "flat_events"), pois


def test_flat_enrichment_equals_brute_force(spark, tables):
    events, pois = tables
    got = Counter(
        (r["ide"], r["event_time"], r["x_long"], r["y_lat"], r["area"], r["osm_id"])
        for r in enrichment.enrich_events_flat(events, pois).collect()
    )
    want = brute_pairs(events.collect(), pois.collect())
    assert got == want
    assert sum(got.values()) > 0


@pytest.mark.parametrize("cell", [0.002, 0.05])
def test_cell_size_does_not_change_pairs(spark, tables, cell):
    events, pois = tables
    base = enrichment.enrich_events_flat(events, pois).count()
    assert enrichment.enrich_events_flat(events, pois, cell=cell, broadcast=False).count() == base


def test_plans_have_no_nested_loops(spark, tables):
    events, pois = tables
    plan = enrichment.enrich_events_flat(events, pois)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_local_plan_adds_no_exchange(spark, sf001):
    # input already spread over the cores, as a large scan would be
    trajectories = read_table(spark, sf001, "trajectories").repartition(spark.sparkContext.defaultParallelism)
    pois = osm.pois_of_latest(spark, table_path(sf001, "node_snapshot"))
    local = enrichment.enrich_trajectories_local(spark, trajectories, pois)

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert exchanges(local) <= exchanges(trajectories)


def test_local_enrichment_is_the_same_beyond_the_broadcast_bound(spark, sf001):
    trajectories = read_table(spark, sf001, "trajectories")
    pois = osm.pois_of_latest(spark, table_path(sf001, "node_snapshot"))
    rows = lambda df: Counter(map(repr, df.collect()))
    assert rows(enrichment.enrich_trajectories_local(spark, trajectories, pois)) == rows(
        enrichment.enrich_trajectories_local(spark, trajectories, pois, max_pois=1)
    )
