"""Near-duplicate classes of documents by ProbMinHash, banding and verification.

Each text becomes a set of word shingles, weighted by how often they occur
(1 + ln count). In a ProbMinHash sketch every shingle is a Poisson process whose
rate is its weight; an arrival falls on a random register, each register keeps
the first shingle to reach it, and a shingle stops once its next arrival comes
after the last register was reached. Two sketches agree in a register with the
probability Jaccard similarity of the weighted sets. Documents that agree in a
whole band of registers are candidates, and exact set similarity decides.

Large groups of copies stay cheap. Equal texts are first reduced to one
representative. Within a band's bucket, members are first compared with two
leaders: the member that shares the most buckets with other documents (the original
that copies were edited from agrees with all of them, while two edited copies may
not agree with each other), and a random one that differs from band to band. Where
members of a bucket are still in different classes after that, all pairs of them are
compared, in blocks of bounded size, so that no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.sinks import cut_lineage
from .text_hash import mix, shingle_hashes, text_buffer, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 4
BLOCK_SHINGLES = 1 << 19  # shingles in one block of a bucket
ROW_SHINGLES = 1 << 10  # what a document counts besides its shingles, so that a block has 512 at most or so
COLUMNS = 4096  # shingles compared at once


def probability_minhash(ids: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash sketches of weighted sets, one row of ``registers`` 32-bit element ids per set.

    ``bounds`` gives each set's range in ``ids`` and ``weights``. An empty set
    has a sketch of maximal values.
    """
    n_sets = len(bounds) - 1
    row = np.repeat(np.arange(n_sets), np.diff(bounds))
    # each register holds (arrival time, element id) packed so that the smaller is the earlier
    held = np.full(n_sets * registers, np.iinfo(np.uint64).max, np.uint64)
    time = np.zeros(len(ids))
    active = np.arange(len(ids))
    arrival = 0
    while len(active):
        draw = mix(ids[active] + np.uint64((arrival * 0xD1B54A32D192ED03 + 1) % (1 << 64)))
        time[active] += -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[active]
        # positive floats sort like their bits
        packed = time[active].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        slot = (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(held, row[active] * registers + slot, packed | (ids[active] & np.uint64(0xFFFFFFFF)))
        sets = np.unique(row[active])
        last = np.zeros(n_sets, np.uint64)
        last[sets] = held.reshape(n_sets, registers)[sets].max(axis=1)
        active = active[packed < last[row[active]]]
        arrival += 1
    return (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(n_sets, registers)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band: equal keys mean equal registers throughout the band."""
    parts = sketches.reshape(len(sketches), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def _digests(words: np.ndarray, bounds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """128 bits per row that depend on its words and their order, or on the raw text if it has none."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    filled = np.diff(bounds) > 0
    for k, salt in enumerate((0x8CB92BA72F3D8DD7, 0xA0761D6478BD642F)):
        if filled.any():
            terms = mix(words ^ mix(place * np.uint64(2) + np.uint64(salt)))
            out[filled, k] = np.add.reduceat(terms, bounds[:-1][filled])
    for i in np.flatnonzero(~filled):
        raw = np.frombuffer((texts[int(i)].as_py() or "").encode(), np.uint8).astype(np.uint64)
        for k, salt in enumerate((3, 5)):
            place = np.arange(len(raw), dtype=np.uint64) * np.uint64(512)
            out[i, k] = mix(raw + place + np.uint64(salt << 56)).sum(dtype=np.uint64)
    return out.view(np.int64)


def _list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def sketch_texts(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, bands: int, band_registers: int) -> DataFrame:
    """Per row: id, digest of the words, band keys and the set of shingles as 32-bit hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, bounds = word_hashes(*text_buffer(part.column(1)))
                shingles, ranges = shingle_hashes(words, bounds, shingle_words)
                sets, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
                for low, high in zip(ranges[:-1], ranges[1:], strict=True):
                    ids, times = np.unique((shingles[low:high] >> np.uint64(32)).astype(np.uint32), return_counts=True)
                    sets.append(ids)
                    counts.append(times)
                ids = np.concatenate(sets)
                limits = np.cumsum([0, *map(len, sets[1:])])
                weights = 1 + np.log(np.concatenate(counts))
                keys = band_keys(probability_minhash(ids.astype(np.uint64), weights, limits, bands * band_registers), bands)
                digest = _digests(words, bounds, part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(digest[:, 0]),
                        pa.array(digest[:, 1]),
                        _list_column(keys.ravel(), np.arange(len(keys) + 1) * bands),
                        _list_column(ids.view(np.int32), limits),
                    ],
                    names=["id", "digest_a", "digest_b", "bands", "shingles"],
                )

    schema = "id long, digest_a long, digest_b long, bands array<long>, shingles array<int>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(sketch, schema)


def bucket_members(sketches: DataFrame) -> DataFrame:
    """key, id and size of every bucket that several documents share."""
    spark = sketches.sparkSession
    entries = sketches.where(F.size("shingles") > 0).select("id", F.explode("bands").alias("key"))
    # written tables on both sides of a join let Spark split a bucket that very many share
    shared = cut_lineage(spark, entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "near-duplicate-sizes")
    return cut_lineage(spark, entries.join(shared, "key"), "near-duplicate-buckets")


def bucket_leaders(members: DataFrame) -> DataFrame:
    """Per bucket the ids of its leaders, ``central`` and ``random``, which may be the same."""
    # how many documents a member meets over all its buckets
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    ranked = members.join(reach, "id")
    leaders = ranked.groupBy("key").agg(
        F.max(F.struct("reach", (-F.col("id")).alias("order"), "id"))["id"].alias("central"),
        F.min(F.struct(F.xxhash64("id", F.pmod("key", F.lit(4))).alias("order"), "id"))["id"].alias("random"),
    )
    return cut_lineage(members.sparkSession, leaders, "near-duplicate-leaders")


def leader_links(members: DataFrame, leaders: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between documents and the leaders of their buckets."""
    pairs = (
        members.join(leaders, "key")
        .select("id", F.explode(F.array_distinct(F.array("central", "random"))).alias("leader"))
        .where("id <> leader")
        .distinct()
    )
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    return (
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
        .where(common >= F.lit(similarity) * (F.size("shingles") + F.size("leader_shingles") - common))
        .select(F.col("id").alias("a"), F.col("leader").alias("b"))
    )


def similar_sets(shingles: np.ndarray, bounds: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets reach a Jaccard similarity, as a square matrix."""
    n_sets = len(bounds) - 1
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(n_sets), sizes)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    # shingles of a single set are in no intersection
    place = np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], place[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n_sets, n_sets), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, (first, first + COLUMNS))
        holds = np.zeros((n_sets, min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        holds[row[low:high], column[low:high] - first] = 1
        common += holds @ holds.T
    exact = common.astype(np.float64)
    return exact >= similarity * (sizes[:, None] + sizes[None, :] - exact)


def spanning_links(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links in a square matrix as connect all that it connects."""
    unseen = np.ones(len(alike), bool)
    ends: list[tuple[int, int]] = []
    for root in range(len(alike)):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(alike[at] & unseen).tolist()
            unseen[found] = False
            ends += [(at, other) for other in found]
            reached += found
    a, b = np.array(ends, np.int64).reshape(-1, 2).T
    return a, b


def remaining_links(members: DataFrame, leaders: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between classes (node, component) that share a bucket, by comparing all their members in it.

    A bucket is dealt into blocks, and each two blocks are compared in a task of
    their own. A class that fills a block has blocks for itself, which aren't
    compared with each other, so that a few others cost as much as the class is long.
    """
    spark = members.sparkSession
    # pairs with a leader were compared before
    rest = members.where("size > 2").join(leaders, "key").where("id <> central and id <> random").select("key", "id")
    rest = rest.join(classes.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("component", "id").alias("class"))
    rest = cut_lineage(spark, rest, "near-duplicate-rest")
    mixed = rest.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("key")
    weights = sets.select("id", (F.size("shingles") + ROW_SHINGLES).cast("long").alias("weight"))
    rest = cut_lineage(spark, rest.join(mixed, "key").join(weights, "id"), "near-duplicate-mixed")
    # own is null for the blocks that smaller classes share; they come first
    shares = rest.groupBy("key", "class").agg(F.sum("weight").alias("weight"))
    parts = shares.groupBy("key", F.when(F.col("weight") >= BLOCK_SHINGLES, F.col("class")).alias("own")).agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int").alias("parts"))
    groups = parts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(F.col("own").isNotNull().alias("single"), "own", "parts"))).alias("groups"))
    numbered = lambda g, i: F.transform(F.sequence(F.lit(0), g["parts"] - 1), lambda part: F.struct(i.alias("group"), part.alias("part")))
    layout = cut_lineage(spark, groups.withColumn("blocks", F.flatten(F.transform("groups", numbered))), "near-duplicate-blocks")
    place = F.greatest(F.array_position(F.transform("groups", lambda g: g["own"]), F.col("class")).cast("int") - 1, F.lit(0))
    dealt = rest.join(layout, "key").withColumn("group", place).withColumn("single", F.col("groups")[F.col("group")]["single"])
    dealt = dealt.withColumn("mine", F.struct("group", F.pmod(F.xxhash64("id"), F.col("groups")[F.col("group")]["parts"]).cast("int").alias("part")))
    others = F.filter("blocks", lambda b: (b != F.col("mine")) & ~(F.col("single") & (b["group"] == F.col("group"))))
    pairs = F.transform(others, lambda b: F.struct(F.least(b, "mine").alias("left"), F.greatest(b, "mine").alias("right")))
    pairs = F.when(F.size("blocks") == 1, F.array(F.struct(F.col("mine").alias("left"), F.col("mine").alias("right")))).otherwise(pairs)

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        a, b = spanning_links(similar_sets(lists.flatten().to_numpy(zero_copy_only=False), bounds, similarity))
        component = table.column("class").to_numpy()
        a, b = component[a], component[b]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return (
        dealt.select("key", "id", "class", F.explode(pairs).alias("pair"))
        .join(sets, "id")
        .select("key", "pair", "class", "shingles")
        .groupBy("key", "pair")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """One row per document: ``id_col`` and ``class_id``, the smallest id of its class.

    Two documents belong together if their words are the same or the Jaccard
    similarity of their shingle sets reaches ``similarity``, directly or through
    others. A null text counts as empty; texts without any word belong
    together if they are equal. Rows with a null id take no part; a repeated id
    gives one row. Other columns are ignored.
    """
    spark = docs.sparkSession
    sketches = cut_lineage(
        spark,
        sketch_texts(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, bands, band_registers),
        "near-duplicate-sketches",
    )
    digest = ["digest_a", "digest_b"]
    originals = cut_lineage(spark, sketches.groupBy(digest).agg(F.min("id").alias("original")), "near-duplicate-originals")
    copies = cut_lineage(spark, sketches.select("id", *digest).join(originals, digest).select("id", "original").distinct(),
                         "near-duplicate-copies")
    distinct_texts = sketches.join(copies.where("id = original").select("id"), "id", "left_semi")
    sets = sketches.select("id", "shingles")
    members = bucket_members(distinct_texts)
    leaders = bucket_leaders(members)
    classes = connected_components(leader_links(members, leaders, sets, similarity))
    merged = connected_components(remaining_links(members, leaders, classes, sets, similarity))
    # members of a text's group of copies point at its original, originals at their class, and that at what it was merged into
    return (
        copies.join(classes.withColumnRenamed("node", "original"), "original", "left")
        .select("id", F.coalesce("component", "original").alias("node"))
        .join(merged, "node", "left")
        .groupBy(F.col("id").alias(id_col))
        .agg(F.min(F.coalesce("component", "node")).alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id.

    Of rows that repeat an id and its text one stays. Where an id has several
    texts, each is a document of its own, and stays only if its class has none
    whose id is unique. Rows with a null id are all kept. Ids are whole numbers
    below 2**62.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    several = docs.groupBy(id_col).agg((F.min(text_hash) != F.max(text_hash)).alias("several")).where(F.col("several") & F.col(id_col).isNotNull())
    several = cut_lineage(docs.sparkSession, several.select(id_col, F.lit(True).alias("id_has_several_texts")), "near-duplicate-ids")
    own_id = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(id_col, text_hash), 2)
    key = "document_of_this_text"
    named = docs.where(F.col(id_col).isNotNull()).join(several, id_col, "left")
    named = named.withColumn(key, F.when(F.col("id_has_several_texts"), own_id).otherwise(F.col(id_col)))
    keep = near_duplicate_classes(named, key, text_col, **options).where(F.col("class_id") == F.col(key))
    kept = named.join(keep.select(key), key, "left_semi").dropDuplicates([key])
    return kept.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
