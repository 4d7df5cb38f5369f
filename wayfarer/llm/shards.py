"""Shards of bounded size by extendible hashing.

Rows fall into buckets by the first bits of a hash. Only a bucket over the byte
limit is split on another bit, until every one fits. The directory lists every
value of the longest prefix in use; several values can lead to one shard, just as
in an extendible hash table. A shard keeps its rows when others are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

SHARD_BYTES = 32 << 20
KEY_BITS = 40
HASH_BITS = 62
STEP_BITS = 6


def _prefix(bits: Column, length) -> Column:
    return F.call_function("shiftright", bits, F.lit(HASH_BITS) - length)


def row_hash(keys: list[str]) -> Column:
    """62 bits: 40 from the keys, the rest from the row's place in its table.

    Rows stay together with others of their key until a single key is over the
    limit; only then do the later bits part them.
    """
    mask = lambda x, bits: F.shiftrightunsigned(x, 64 - bits)
    return F.shiftleft(mask(F.xxhash64(*keys), KEY_BITS), HASH_BITS - KEY_BITS) + mask(F.xxhash64(F.monotonically_increasing_id()), HASH_BITS - KEY_BITS)


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Shards of rows given as (bits, n_bytes): prefix, depth, shard_bytes, shard_rows.

    A bucket that holds a single row is a shard whatever its size.
    """
    spark = sizes.sparkSession
    shards, depth = None, 0
    while True:
        # sums by the longest prefix of this step, and from these those of all shorter ones
        deepest = min(depth + STEP_BITS, HASH_BITS)
        fine = sizes.groupBy(_prefix(F.col("bits"), F.lit(deepest)).alias("fine")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        nodes = (
            fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
            .groupBy("depth", F.call_function("shiftright", F.col("fine"), F.lit(deepest) - F.col("depth")).alias("prefix"))
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
        )
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == HASH_BITS)
        nodes = cut_lineage(spark, nodes.withColumn("fits", fits), "shard-buckets")
        # a bucket is a shard if it fits and the one it was split from didn't; the first bucket is all rows
        halves = F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1))
        open_buckets = nodes.where("not fits").select((F.col("depth") + 1).alias("depth"), halves.alias("prefix"))
        open_buckets = open_buckets.unionByName(spark.range(1).select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix")))
        found = nodes.where("fits").drop("fits").join(open_buckets, ["depth", "prefix"], "left_semi")
        shards = found if shards is None else shards.unionByName(found)
        left = nodes.where(~F.col("fits") & (F.col("depth") == deepest)).select(F.col("prefix").alias("left"))
        if left.isEmpty():
            return shards
        # the longest prefixes still hold too much: go on with their rows only
        sizes = sizes.join(left, _prefix(F.col("bits"), F.lit(deepest)) == F.col("left"), "left_semi")
        depth = deepest


def _dealt(rows: DataFrame, limit: int) -> DataFrame:
    """``rows``, which have ``n_bytes`` and ``bits``, with ``shard``, ``shard_bytes`` and ``shard_rows``."""
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c != "bits"]
    rows = cut_lineage(spark, rows, "shard-rows")
    shards = cut_lineage(spark, shard_directory(rows.select("bits", "n_bytes"), limit), "shards")
    # shards differ in depth by a few bits, so a row looks itself up once for each depth in use
    depths = [r.depth for r in shards.select("depth").distinct().collect()]
    entry = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("bits"), F.lit(d)).alias("prefix")) for d in depths] or [F.lit(None).cast("struct<depth:int,prefix:bigint>")]))
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return (
        rows.select(*kept, entry.alias("entry"))
        .select(*kept, "entry.depth", "entry.prefix")
        .join(shards, ["depth", "prefix"])
        .select(*kept, name.alias("shard"), "shard_bytes", "shard_rows")
    )


def _n_bytes(size: Column) -> Column:
    return F.coalesce(size.cast("long"), F.lit(0).cast("long")).alias("n_bytes")


def with_shards(df: DataFrame, keys: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Per row: ``keys``, ``n_bytes``, ``shard`` (its prefix as text of 0 and 1), ``shard_bytes`` and ``shard_rows``.

    ``size`` is a row's size in bytes; null counts as 0. Null keys are a value
    like any other. A single row over the limit has a shard of its own; no other
    shard is over it. An empty table has no shards.
    """
    return _dealt(df.select(*keys, _n_bytes(size), row_hash(keys).alias("bits")), limit)


def write_shards(df: DataFrame, path: str, keys: list[str], size: Column, limit: int = SHARD_BYTES) -> None:
    """Writes every row of ``df`` as Parquet below ``path``, one folder per shard (``shard=`` and its prefix).

    Keys may be null or repeat. A column of ``df`` named shard is replaced.
    """
    dealt = _dealt(df.select(F.struct(*[c for c in df.columns if c != "shard"]).alias("row"), _n_bytes(size), row_hash(keys).alias("bits")), limit)
    dealt.select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)
