"""A stored enrichment that follows the map snapshots, against enriching all events anew."""

from collections import Counter

from pyspark.sql import functions as F

from wayfarer.plans import enrichment, osm, refresh
from wayfarer.sources.tables import read_table, table_path


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refreshed_table_equals_a_new_enrichment(spark, sf001, tmp_path):
    events, table = read_table(spark, sf001, "flat_events"), str(tmp_path / "enriched")
    dts = [r.dt for r in read_table(spark, sf001, "node_snapshot").select("dt").distinct().orderBy("dt").collect()][-2:]
    pois = {dt: osm.pois_of_latest(spark, table_path(sf001, "node_snapshot"), dt) for dt in dts}
    whole = {dt: _rows(enrichment.enrich_events_flat(events, pois[dt])) for dt in dts}
    for dt in dts:
        assert refresh.refresh_enrichment(spark, events, pois[dt], table, dt)
        assert _rows(refresh.stored_enrichment(spark, table)) == whole[dt]
    stored = spark.read.parquet(f"{table}/matches").count()
    assert not refresh.refresh_enrichment(spark, events, pois[dts[-1]], table, dts[-1])
    assert spark.read.parquet(f"{table}/matches").count() == stored < sum(sum(w.values()) for w in whole.values())

    old, new = whole[dts[-2]], whole[dts[-1]]
    at = len(enrichment.EVENT_COLUMNS)
    count = lambda rows, poi: sum(n for r, n in rows.items() if r[at] == poi)
    want = {}
    for poi in {r[at] for r in (old - new) + (new - old)}:
        before, after = count(old, poi), count(new, poi)
        want[poi] = ("added" if not before else "removed" if not after else "updated", before, after)
    found = refresh.changed_pois(spark, table, dts[-2], dts[-1]).collect()
    assert {r.osm_id: (r.change, r.rows_before, r.rows_after) for r in found} == want and len(found) == len(want) > 0


def test_pois_that_come_back_and_snapshots_without_matches(spark, tmp_path):
    # made-up event and POIs
    area = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"
    event = "bigint ide, date periods, timestamp event_time, double x_long, double y_lat, string area"
    events = spark.range(1).select(*[F.lit(v).cast(c.split()[0]).alias(c.split()[1]) for v, c in zip((1, "2020-01-01", "2020-01-01 10:00:00", 1.0, 1.0, area), event.split(", "))])
    schema = "id bigint, x_long_wgs84 double, y_lat_wgs84 double, " + ", ".join(f"{c} string" for c in osm.POI_ATTRIBUTES)
    rest = [None] * len(osm.POI_ATTRIBUTES)
    at = lambda *ids: spark.createDataFrame([(i, 1.0 if i < 9 else None, 1.0, *rest) for i in ids], schema)
    table = str(tmp_path / "enriched")
    ids = lambda: sorted(r.osm_id for r in refresh.stored_enrichment(spark, table).collect())
    for day, pois, want in ((1, at(9), []), (2, at(7, 8, 9), [7, 8]), (3, at(8, 9), [8]), (4, at(7, 8), [7, 8])):
        refresh.refresh_enrichment(spark, events, pois, table, f"2020-01-0{day}")
        assert ids() == want
    assert [tuple(r) for r in refresh.changed_pois(spark, table, "2020-01-02", "2020-01-03").collect()] == [(7, "removed", 1, 0)]
    # POI 7 was away in between, so its rows are stored anew though they are the same
    assert [tuple(r) for r in refresh.changed_pois(spark, table, "2020-01-03", "2020-01-04").collect()] == [(7, "added", 0, 1)]


def test_an_event_is_stored_once_for_all_its_pois(spark, tmp_path):
    # made-up event with 50 POIs in its area
    events = spark.sql(
        "select 1L ide, date'2020-01-01' periods, timestamp'2020-01-01 10:00:00' event_time, 1d x_long, 1d y_lat, "
        "'POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))' area"
    )
    pois = spark.range(50).select("id", F.lit(1.0).alias("x_long_wgs84"), F.lit(1.0).alias("y_lat_wgs84"), *[F.lit("a").alias(c) for c in osm.POI_ATTRIBUTES])
    table = str(tmp_path / "enriched")
    refresh.refresh_enrichment(spark, events, pois, table, "2020-01-01")
    assert spark.read.parquet(f"{table}/matches").count() == 1
    assert _rows(refresh.stored_enrichment(spark, table)) == _rows(enrichment.enrich_events_flat(events, pois))
