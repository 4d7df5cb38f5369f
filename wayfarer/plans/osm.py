"""Map data jobs: raw dump ingest, node snapshots and the POI table.

The raw dumps hold strings as UTF-8 bytes, tags as key/value lists and times
as epoch milliseconds. Ingest turns them into dated snapshots partitioned by
load date ``dt``; POIs are the tagged nodes of one snapshot that pass a tag
filter, with chosen tags as columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import tags as tagfn
from ..operators import partitions
from ..sources import sinks, tables

# POI selection of the benchmark: amenities of interest or any healthcare tag.
POI_TAG_FILTER = {
    "amenity": ["fast_food", "hospital", "doctors", "bar", "nightclub"],
    "healthcare": [tagfn.ANY_VALUE],
}
# Extra POI columns and the tag each one is read from.
POI_EXTRA_COLUMNS = {
    "name": "name",
    "emergency": "emergency",
    "cuisine": "cuisine",
    "speciality": "healthcare:speciality",
}
POI_ATTRIBUTES = ["name", "amenity", "cuisine", "speciality", "emergency", "healthcare"]


def epoch_ms_to_text(c) -> "F.Column":
    """Epoch milliseconds to UTC text 'yyyy-MM-dd HH:mm:ss', fraction cut off."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.timestamp_seconds(F.floor(c / 1000)), "yyyy-MM-dd HH:mm:ss")


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def _decode_tags(c) -> "F.Column":
    return F.transform(c, lambda e: F.struct(e["key"].cast("string").alias("key"), e["value"].cast("string").alias("value")))


def ingest_nodes(raw: DataFrame, load_date) -> DataFrame:
    """Raw node dump to the node snapshot shape (one row per input row)."""
    return raw.select(
        "id",
        "version",
        epoch_ms_to_text("timestamp").alias("timestamp"),
        tagfn.tags_to_map(_decode_tags(F.col("tags"))).alias("tags"),
        F.col("latitude").alias("y_lat_wgs84"),
        F.col("longitude").alias("x_long_wgs84"),
        F.lit(_as_date(load_date)).alias("dt"),
    )


def ingest_ways(raw: DataFrame, load_date) -> DataFrame:
    """Raw way dump to the way snapshot shape; node references untouched."""
    return raw.select(
        "id",
        "version",
        epoch_ms_to_text("timestamp").alias("timestamp"),
        tagfn.tags_to_map(_decode_tags(F.col("tags"))).alias("tags"),
        "nodes",
        F.lit(_as_date(load_date)).alias("dt"),
    )


def ingest_relations(raw: DataFrame, load_date) -> DataFrame:
    """Raw relation dump to the relation snapshot shape; member role and type as text."""
    members = F.transform(
        F.col("members"),
        lambda m: F.struct(m["id"].alias("id"), m["role"].cast("string").alias("role"), m["type"].cast("string").alias("type")),
    )
    return raw.select(
        "id",
        "version",
        epoch_ms_to_text("timestamp").alias("timestamp"),
        tagfn.tags_to_map(_decode_tags(F.col("tags"))).alias("tags"),
        members.alias("members"),
        F.lit(_as_date(load_date)).alias("dt"),
    )


_INGESTERS = {"node": ingest_nodes, "way": ingest_ways, "relation": ingest_relations}


def run_ingest(spark: SparkSession, element: str, dump_path: str, output_path: str, load_date) -> None:
    """Command: ingest one raw dump into its dated snapshot table.

    Reads the dump with its declared schema (a different column type fails
    before any row is read), writes gzip Parquet partitioned by ``dt`` with rows
    ordered by id, and replaces only the partition of ``load_date`` on rerun.
    """
    raw = tables.read_osm_raw(spark, dump_path, element)
    snap = _INGESTERS[element](raw, load_date)
    # range-partition by id so each output file is ordered and files do not overlap
    snap = snap.repartitionByRange("id").sortWithinPartitions("id")
    sinks.lowercase_columns(snap).write.mode("overwrite").option("compression", "gzip").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("dt").parquet(output_path)


# ------------------------------------------------------------------------- POIs


def select_pois(
    snapshot: DataFrame,
    tag_filter: dict[str, list[str]] | None = None,
    extra_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Tagged nodes of one snapshot that pass the filter, chosen tags as columns.

    Filter keys become columns too (a filter key overrides an extra column of
    the same name). Identical rows loaded twice count once: one row per id.
    """
    tag_filter = POI_TAG_FILTER if tag_filter is None else tag_filter
    extra_columns = POI_EXTRA_COLUMNS if extra_columns is None else extra_columns
    if not tag_filter:
        raise ValueError("a tag filter needs at least one key")
    columns = dict(extra_columns)
    for key in tag_filter:
        columns[key] = key
    order = [c for c in POI_ATTRIBUTES if c in columns] + [c for c in columns if c not in POI_ATTRIBUTES]
    tags = F.col("tags")
    picked = snapshot.filter(tagfn.filter_tags(tags, tag_filter)).select(
        "id", "x_long_wgs84", "y_lat_wgs84", *[tags[columns[c]].alias(c) for c in order]
    )
    return picked.dropDuplicates(["id"])


def pois_of_latest(spark: SparkSession, snapshot_path: str, dt=None) -> DataFrame:
    """POIs of the snapshot ``dt``, by default the greatest one; only it is read."""
    snap = spark.read.parquet(snapshot_path)
    if dt is not None:
        snap = partitions.filter_partition(snap, "dt", dt, require_partitioned=False)
    else:
        snap = partitions.latest_partition(snap, "dt", require_partitioned=False)
    return select_pois(snap)


def write_pois(pois: DataFrame, path: str) -> None:
    sinks.write_table(pois, path)


def placeholder_columns(df: DataFrame, names: list[str], value: str = "1") -> DataFrame:
    """Adds attribute columns holding a constant so unfiltered nodes fit the POI shape."""
    return df.select("id", "x_long_wgs84", "y_lat_wgs84", *[F.lit(value).alias(n) for n in names])


# ------------------------------------------------------------ node versions etc.


def load_points(nodes: DataFrame, x_col: str = "x_long_wgs84", y_col: str = "y_lat_wgs84") -> DataFrame:
    """``nodes`` with both coordinates as one ``point`` (x, y), null as a whole if either is."""
    point = F.struct(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y"))
    return nodes.withColumn("point", F.when(F.col(x_col).isNotNull() & F.col(y_col).isNotNull(), point))


def latest_node_versions(raw: DataFrame) -> DataFrame:
    """One row per node id: greatest version, ties by greatest timestamp.

    Rows identical in all columns count once; ``n_copies`` counts all input
    rows of the id. A window over the id keeps the plan to one shuffle.
    """
    w = Window.partitionBy("id")
    ranked = raw.select(
        "id",
        "version",
        "timestamp",
        "uid",
        "latitude",
        "longitude",
        F.count(F.lit(1)).over(w).alias("n_copies"),
        F.row_number()
        .over(w.orderBy(F.col("version").desc(), F.col("timestamp").desc(), F.col("uid").desc_nulls_last()))
        .alias("_rn"),
    )
    return ranked.filter("_rn = 1").drop("_rn")


def snapshot_changes(snap: DataFrame, old_dt, new_dt) -> DataFrame:
    """Nodes added, removed or modified between two snapshots of a table."""
    cols = ["id", "version", "timestamp", "tags", "x_long_wgs84", "y_lat_wgs84"]

    def side(d, suffix):
        s = partitions.filter_partition(snap, "dt", d, require_partitioned=False).select(*cols).dropDuplicates(["id"])
        # maps cannot be compared; a sorted entry list is an order-free stand-in
        s = s.withColumn("tags", F.array_sort(F.map_entries("tags")))
        return s.select(*[F.col(c).alias(c + suffix) if c != "id" else F.col("id") for c in cols])

    old = side(old_dt, "_old")
    new = side(new_dt, "_new")
    j = old.withColumn("_in_old", F.lit(True)).join(new.withColumn("_in_new", F.lit(True)), "id", "full")
    same = F.lit(True)
    for c in cols[1:]:
        same = same & F.col(c + "_old").eqNullSafe(F.col(c + "_new"))
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~same, "modified")
    )
    return j.select(
        "id",
        change.alias("change"),
        F.col("version_old").alias("old_version"),
        F.col("version_new").alias("new_version"),
    ).filter(F.col("change").isNotNull())


def mapper_activity(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Per mapper account: distinct elements last edited per dump and the edit period.

    Identical copies change none of the results (counts are of distinct ids,
    the rest are extremes), so the dumps are not de-duplicated as a whole:
    element counts come from distinct (uid, kind, id) keys, the edit period and
    latest name from one aggregate that combines map-side, which keeps the
    bulk-import account with a tenth of all rows from landing in one task
    unreduced. The anonymous (null uid) row joins null-safely.
    """
    def shape(df, kind):
        return df.select("uid", "id", "timestamp", "user_sid", F.lit(kind).alias("kind"))

    allrows = shape(nodes, "node").unionByName(shape(ways, "way")).unionByName(shape(relations, "relation"))
    counts = (
        allrows.select("uid", "kind", "id")
        .distinct()
        .groupBy("uid")
        .agg(
            *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}s") for k in ("node", "way")],
            F.count(F.when(F.col("kind") == "relation", 1)).alias("n_relations"),
        )
    )
    # the name on the latest edit, even if that has none; of equal times the greater name
    latest_name = F.max_by(F.col("user_sid"), F.struct("timestamp", "user_sid"))
    period = allrows.groupBy("uid").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), latest_name.alias("_name")
    )
    agg = period.join(counts.withColumnRenamed("uid", "_uid"), period["uid"].eqNullSafe(F.col("_uid")))
    return agg.select(
        "uid",
        F.when(F.col("uid").isNotNull(), F.col("_name").cast("string")).alias("user_name"),
        "n_nodes",
        "n_ways",
        "n_relations",
        F.timestamp_millis("_first").alias("first_edit"),
        F.timestamp_millis("_last").alias("last_edit"),
    )


def tag_usage(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Per tag key: elements that carry it by kind, distinct values and the commonest value.

    Takes the raw dumps. Repeated node rows count once, null keys are ignored
    and a null value counts for its key only. Elements are counted per key and
    value first, so a key that nearly all elements carry is no hot group.
    """
    tags = tagfn.tags_to_map(_decode_tags(F.col("tags")))
    carried = lambda raw: raw.select("id", F.explode(tags).alias("tag_key", "value"))
    kinds = {"n_nodes": carried(nodes).distinct(), "n_ways": carried(ways), "n_relations": carried(relations)}
    counted = None
    for name, rows in kinds.items():
        counts = rows.groupBy("tag_key", "value").agg(F.count(F.lit(1)).alias("n"))
        part = counts.select("tag_key", "value", *[(F.col("n") if k == name else F.lit(0).cast("long")).alias(k) for k in kinds])
        counted = part if counted is None else counted.unionByName(part)
    by_value = counted.groupBy("tag_key", "value").agg(*[F.sum(k).alias(k) for k in kinds])
    n = F.col("n_nodes") + F.col("n_ways") + F.col("n_relations")
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-n).alias("order"), "value")))
    return (
        by_value.groupBy("tag_key")
        .agg(*[F.sum(k).alias(k) for k in kinds], F.count("value").alias("n_values"), top.alias("top"))
        .select("tag_key", *kinds, "n_values", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.order"), F.lit(0)).alias("top_count"))
    )
