"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. The rows of a block are
posted in one inverted file per pivot, with the pivot's place in their order. A
query adds up its own pivots' files, which ranks the block's rows by the footrule
distance between the two orders; the best share of them is compared exactly.

Rows and queries are dealt into blocks by a hash of their id, so that no
task grows with the tables or with how often a vector is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

PIVOTS = 128
POSTED_PIVOTS = 32  # a vector is posted in the files of so many nearest pivots
COMPARED_SHARE = 0.35  # of a block's distinct vectors, the share that is compared exactly
PIVOT_SAMPLE = 2048  # rows that pivots are chosen from
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with vectors of doubles, without those that are null, empty, zero or hold a null or non-finite part."""
    infinity = F.lit(float("inf"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity)
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)) & F.exists("vector", lambda x: x != 0)
    )


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> np.ndarray:
    """``pivots`` distinct vectors, or all there are, out of the ``sample`` rows whose ids have the smallest hashes."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    if not rows:
        return np.zeros((0, 1))
    distinct = np.array(list(dict.fromkeys(tuple(r.vector) for r in rows))[:pivots])
    return distinct / np.linalg.norm(distinct, axis=1, keepdims=True)


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Each pivot's place in a vector's order of nearest pivots; ``posted`` for those beyond that place."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :posted]
    places = np.full((len(vectors), len(pivots)), posted, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return places


def footrule_closeness(query_places: np.ndarray, row_places: np.ndarray, posted: int) -> np.ndarray:
    """Closeness of every query to every row: a constant less half the footrule distance of their orders.

    Only pivots that both are posted under add to it, each by how far its later
    place lies before the end of the orders.
    """
    close = np.zeros((len(query_places), len(row_places)), np.int16)
    for pivot in range(query_places.shape[1]):
        queries = np.flatnonzero(query_places[:, pivot] < posted)
        rows = np.flatnonzero(row_places[:, pivot] < posted)  # the pivot's inverted file
        if len(queries) and len(rows):
            later = np.maximum(query_places[queries, pivot][:, None], row_places[rows, pivot][None, :])
            close[np.ix_(queries, rows)] += np.int16(posted) - later
    return close


def search_block(query_ids, queries, row_ids, rows, pivots, k: int, posted: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query of a block: its id, and ids and inner products of at most ``k`` nearest rows found.

    Equal rows are searched once; all their ids take part in the result.
    """
    distinct, inverse = np.unique(rows, axis=0, return_inverse=True)
    by_vector = np.lexsort((row_ids, inverse.ravel()))
    starts = np.searchsorted(inverse.ravel()[by_vector], np.arange(len(distinct) + 1))
    close = footrule_closeness(pivot_places(queries, pivots, posted), pivot_places(distinct, pivots, posted), posted)
    compared = min(len(distinct), max(20 * k, int(np.ceil(share * len(distinct)))))
    for i, query_id in enumerate(query_ids):
        chosen = np.argpartition(-close[i], compared - 1)[:compared]
        scores = distinct[chosen] @ queries[i]
        if len(chosen) > k + 1:
            # one more than k for the query itself, and more if the last places are tied
            near = scores >= np.partition(scores, -k - 1)[-k - 1]
            chosen, scores = chosen[near], scores[near]
        ids = [by_vector[starts[v] : starts[v + 1]][: k + 1] for v in chosen]
        scores = np.repeat(scores, list(map(len, ids)))
        ids = row_ids[np.concatenate(ids)]
        ids, scores = ids[ids != query_id], scores[ids != query_id]
        best = np.lexsort((ids, -scores))[:k]
        yield query_id, ids[best], scores[best]


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    pivots: int = PIVOTS,
    posted: int = POSTED_PIVOTS,
    share: float = COMPARED_SHARE,
) -> DataFrame:
    """Per row of ``queries`` its ``k`` nearest rows of ``df`` but itself: query_id, rank from 1, ``id_col``, score.

    The score is the inner product in double precision; ties go to the smaller
    id. Vectors that are null or zero or hold a null or non-finite part take no
    part. All vectors must have one length. Other columns are ignored.
    """
    rows, asked = usable_vectors(df, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    shared = df.sparkSession.sparkContext.broadcast(choose_pivots(rows, pivots))
    row_blocks, query_blocks = (max(1, -(-n.count() // size)) for n, size in ((rows, BLOCK_ROWS), (asked, BLOCK_QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            found = search_block(asked["id"].to_numpy(), np.stack(asked["vector"]), rows["id"].to_numpy(), np.stack(rows["vector"]), shared.value, k, posted, share)
            out = [pd.DataFrame({"query_id": query, "id": ids, "score": scores}) for query, ids, scores in found]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["query_block", "row_block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
