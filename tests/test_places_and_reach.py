"""Places, meetings, trips, cells and road distances against plain loops over small made-up tables."""

import datetime as dt
import heapq
import math
import random
from collections import defaultdict

import numpy as np

from pyspark.sql import functions as F

from wayfarer.functions import geocentric
from wayfarer.functions.geodesy import vincenty_inverse
from wayfarer.plans import osm, places, reach_cells

START = dt.datetime(2018, 5, 1)
EVENTS = "array<struct<event_time:timestamp,x_long:double,y_lat:double,area:string>>"


def metres(a, b):
    return float(vincenty_inverse(a[0], a[1], b[0], b[1]))


def test_recurring_places(spark):
    rng = random.Random(4)
    spots = [(10.0, 47.0), (10.002, 47.0), (179.9999, -60.0), (-179.9995, -60.0), (3.0, 89.9995)]
    rows = []
    for user in range(4):
        for day in range(5):
            around = [rng.choice(spots[: user + 2]) for _ in range(12)]
            events = [(START + dt.timedelta(days=day, minutes=rng.randrange(900)), x + rng.gauss(0, 6e-4), min(y + rng.gauss(0, 4e-4), 90.0), None) for x, y in around]
            rows.append((user, START.date() + dt.timedelta(days=day), events))
    rows += [(0, START.date(), [rows[0][2][0]] * 3000), (5, START.date(), None), (5, START.date(), []), (6, START.date(), [(START, None, 1.0, None)])]
    found = places.recurring_places(spark.createDataFrame(rows, "ide long, periods date, events " + EVENTS)).collect()
    expected = []
    for user in range(4):
        events = [(day, *e[:3]) for u, day, es in rows if u == user for e in es]
        spot = sorted({e[2:] for e in events})
        group = {p: i for i, p in enumerate(spot)}
        for i, p in enumerate(spot):
            for q in spot[:i]:
                if group[p] != group[q] and metres(p, q) <= 100:
                    old, new = group[p], group[q]
                    group = {k: new if v == old else v for k, v in group.items()}
        by_place = defaultdict(list)
        for e in events:
            by_place[group[e[2:]]].append(e)
        ranked = sorted((-len({e[0] for e in es}), min(e[1:] for e in es), es) for es in by_place.values() if len({e[0] for e in es}) > 1)
        for no, (days, _, es) in enumerate(ranked, 1):
            expected.append((user, no, -days, len(es), min(e[0] for e in es), max(e[0] for e in es), round(float(np.mean([e[2] for e in es])), 7)))
    assert sorted((r.ide, r.place_no, r.n_days, r.n_events, r.first_day, r.last_day, round(r.x_mean, 7)) for r in found) == sorted(expected)


def test_encounters(spark):
    rng = random.Random(5)
    events = [(rng.randrange(6), START + dt.timedelta(seconds=rng.randrange(40_000)), rng.choice((179.99, -179.995, 10.0)) + rng.random() / 100, 60 + rng.random() / 100) for _ in range(150)]
    events = [(u, t, x if x <= 180 else x - 360, y) for u, t, x, y in events]
    df = spark.createDataFrame(events + events[:20] + [(1, START, 1.0, 95.0)], "ide long, event_time timestamp, x_long double, y_lat double")
    expected = defaultdict(list)
    for i, a in enumerate(events):
        for b in events[:i]:
            d = metres(a[2:], b[2:])
            if a[0] != b[0] and abs(a[1] - b[1]) <= dt.timedelta(hours=1) and d <= 1000:
                expected[min(a[0], b[0]), max(a[0], b[0])].append((min(a[1], b[1]), d))
    found = {(r.ide_a, r.ide_b): r for r in places.user_encounters(df).collect()}
    assert found.keys() == expected.keys() and len(found) > 3
    for pair, met in expected.items():
        r = found[pair]
        assert (r.n_meetings, r.n_days, r.first_time, r.last_time) == (len(met), len({t.date() for t, _ in met}), min(met)[0], max(met)[0])
        assert abs(r.closest_m - min(d for _, d in met)) < 1e-5


def test_events_are_copied_to_few_cells(spark):
    rng = random.Random(9)
    df = spark.createDataFrame([(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(500)], "x double, y double")
    copies = df.select(F.size(geocentric.cells_in_reach(geocentric.in_space("x", "y"), 1000.0, 2000.0)).alias("n"))
    assert copies.agg(F.max("n")).first()[0] <= 8


def test_density_grid(spark):
    rng = random.Random(6)
    events = [(rng.randrange(30), rng.gauss(0, 0.4) ** 3 * 20, rng.gauss(47, 0.2)) for _ in range(600)]
    grid, unpublished = places.density_grid(spark.createDataFrame(events, "ide long, x_long double, y_lat double"))
    left, expected = events, set()
    for level in range(7, -1, -1):
        cells = defaultdict(list)
        for e in left:
            cells[math.floor(e[1] * 2**level), math.floor(e[2] * 2**level)].append(e)
        big = {c: es for c, es in cells.items() if len({e[0] for e in es}) >= 5}
        expected |= {(level, *c, len({e[0] for e in es}), len(es)) for c, es in big.items()}
        left = [e for c, es in cells.items() if c not in big for e in es]
    assert {tuple(r) for r in grid.collect()} == expected and sum(r.n for r in unpublished.collect()) == len(left)


def test_cells_in_reach(spark):
    pois = [(1, 10.0, 47.0), (2, 10.004, 47.001), (3, 179.9999, 10.0), (4, -180.0, -89.9999), (5, None, 3.0), (6, 10.0, 99.0), (7, 180.0, 71.0)]
    lookup = reach_cells.cells_in_reach(spark.createDataFrame(pois, "id long, x_long_wgs84 double, y_lat_wgs84 double"))
    found = {(r.cell_x, r.cell_y): r for r in lookup.collect()}
    expected = defaultdict(list)
    for i, x, y in pois[:4] + pois[6:]:
        for cy in range(max(math.floor(y * 128) - 3, -90 * 128), math.floor(y * 128) + 4):
            cx = np.arange(-180 * 128, 180 * 128)
            d = vincenty_inverse((cx + 0.5) / 128, np.full(len(cx), (cy + 0.5) / 128), np.full(len(cx), x), np.full(len(cx), y))
            for k in np.flatnonzero(d <= 1000):
                expected[int(cx[k]), cy].append((float(d[k]), i))
    assert {c: (sorted(i for _, i in near), min(near)[1]) for c, near in expected.items()} == {c: (r.poi_ids, r.nearest_id) for c, r in found.items()}
    events = spark.createDataFrame([(1, 180.0, 71.0), (2, 190.0, 0.0), (3, 10.0, 47.0), (3, 10.0, 47.0), (4, 540.0, 71.0)], "ide long, x_long double, y_lat double")
    rows = reach_cells.enrich_from_cells(events, lookup).collect()
    assert sorted((r.ide, r.poi_ids) for r in rows) == [(1, [7]), (2, []), (3, [1, 2]), (3, [1, 2]), (4, [7])]


def test_points(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, None, 3.0), (3, 2.0, None)], "id long, x_long_wgs84 double, y_lat_wgs84 double")
    assert [r.point and tuple(r.point) for r in osm.load_points(df).collect()] == [(2.0, 3.0), None, None]
