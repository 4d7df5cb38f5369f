"""The trie of conversations: which ones begin alike, and what a shared prefix cache would save.

Every conversation is a row of turn numbers, and rows in lexicographic order have
each node of the trie as a stretch of neighbours. Spark deals the rows to shards by
range. A shard pads its rows to matrices, sorts them with ``lexsort`` and compares
neighbours column by column: once a column differs all later ones count as changed,
so the changes mark where the nodes of each depth start. ``reduceat`` then sums up
the nodes from the deepest to the root. Only nodes on a shard's first or last row can
go on in another shard; these few are summed up again, all together, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

SHARD_TURNS = 500_000  # turns that one task holds, about 50 MB
BLOCK = 32  # columns that are padded together; only rows that reach them take part

TOTALS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
SHARD_SCHEMA = (
    "shard int, side int, depth long, turn_id long, n_bytes long, conv_id long, parent_conv_id long, parent_side int, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends string"
)
JOINT_SCHEMA = "shard int, side int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, is_first boolean"


def _padded(turns: np.ndarray, begin: np.ndarray, length: np.ndarray, first: int) -> np.ndarray:
    """Columns ``first`` to ``first + BLOCK`` of rows as a matrix, -1 where a row has ended."""
    column = first + np.arange(min(BLOCK, max(int(length.max(initial=0)) - first, 1)))
    at = np.minimum(begin[:, None] + column, len(turns) - 1)
    return np.where(column < length[:, None], turns[at], -1)


def sorted_rows(turns: np.ndarray, begin: np.ndarray, length: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The order of rows by their turns, a row before those that go on from it, equal ones by ``tie``."""
    later = np.zeros(len(begin), np.int64)  # the rank of what follows the block at hand, 0 for nothing
    order = np.argsort(tie, kind="stable")
    for first in range((int(length.max(initial=1)) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        rows = np.flatnonzero(length > first)
        matrix = _padded(turns, begin[rows], length[rows], first)
        order = rows[np.lexsort((tie[rows], later[rows], *matrix.T[::-1]))]
        later[order] = np.arange(1, len(order) + 1)
    return order


def shared_turns(turns: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many first turns each of the sorted rows has in common with the one before it."""
    shared = np.zeros(len(begin), np.int64)
    rows, first = np.arange(1, len(begin)), 0
    while len(rows):
        here = _padded(turns, begin[rows], length[rows], first)
        above = _padded(turns, begin[rows - 1], length[rows - 1], first)
        width = min(here.shape[1], above.shape[1])
        here, above = here[:, :width], above[:, :width]
        changed = np.logical_or.accumulate((here != above) | (here < 0), axis=1)
        same = width - changed.sum(axis=1)
        shared[rows] += same
        rows, first = rows[same == BLOCK], first + BLOCK
    return shared


def sum_up(begin: np.ndarray, length: np.ndarray, shared: np.ndarray, n_bytes: np.ndarray, least: np.ndarray, totals: dict[str, np.ndarray], open_ends: bool) -> dict[str, np.ndarray]:
    """All nodes of sorted rows, deepest first.

    ``least`` and ``totals`` hold, per row and depth, what the row brings to its
    node there. With ``open_ends`` nodes on the first row (side 0) and the last
    one (side 1) are left open: they hold only what lies below them and is complete,
    and add nothing to the nodes above them.
    Returns the first row and depth of each node, its values, and its parent's.
    """
    n = len(begin)
    below = {name: np.zeros(n, np.int64) for name in TOTALS[1:]}
    by_length = np.argsort(-length, kind="stable")
    reach = np.searchsorted(-length[by_length], -np.arange(int(length.max(initial=0))), side="left")
    found: dict[str, list[np.ndarray]] = {name: [] for name in ("row", "depth", "side", "conv_id", *TOTALS, "parent_conv_id", "parent_side")}
    children = np.zeros(0, np.int64)
    for depth in range(len(reach) - 1, -1, -1):
        rows = np.sort(by_length[: reach[depth]])
        starts = shared[rows] <= depth
        first, at = np.flatnonzero(starts), begin[rows] + depth
        node = np.cumsum(starts) - 1
        total = {name: np.add.reduceat(totals[name][at] + (below[name][rows] if name in below else 0), first) for name in TOTALS}
        conv_id = np.minimum.reduceat(least[at], first)
        side = np.full(len(first), -1)
        if open_ends:
            side[node[rows == n - 1]] = 1
            side[node[rows == 0]] = 0
        whole = side < 0
        total["n_leaves"] += whole & (total["n_children"] == 0)
        total["saved_bytes"] += whole * (total["n_convs"] - 1) * n_bytes[at[first]]
        for name, values in below.items():
            values[rows] = 0
            values[rows[first]] = whole * (1 if name == "n_children" else total[name])
        # the nodes one deeper lie on rows of this depth
        parent = node[np.searchsorted(rows, children)]
        children = rows[first]
        found["parent_conv_id"].append(conv_id[parent])
        found["parent_side"].append(side[parent])
        for name, values in {"row": children, "depth": np.full(len(first), depth), "side": side, "conv_id": conv_id, **total}.items():
            found[name].append(values)
    if n:
        found["parent_conv_id"].append(np.array([-1]))
        found["parent_side"].append(np.array([-1]))
    return {name: np.concatenate(values) if values else np.zeros(0, np.int64) for name, values in found.items()}


def _entries(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For every entry of the rows' flat arrays the row it belongs to."""
    return np.repeat(np.arange(len(begin)), length)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations (conv_id, turn_ids, sizes)."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    shard = TaskContext.get().partitionId()
    conv_id = table.column("conv_id").to_numpy()
    length = pa.compute.list_value_length(table.column("turn_ids")).to_numpy().astype(np.int64)
    begin = np.cumsum(length) - length
    turns, n_bytes = (pa.compute.list_flatten(table.column(c)).to_numpy() for c in ("turn_ids", "sizes"))
    order = sorted_rows(turns, begin, length, conv_id)
    least = conv_id[_entries(begin, length)]
    conv_id, begin, length = conv_id[order], begin[order], length[order]
    shared = shared_turns(turns, begin, length)
    totals = {name: np.full(len(turns), int(name == "n_convs")) for name in TOTALS}
    nodes = sum_up(begin, length, shared, n_bytes, least, totals, open_ends=True)
    # equal conversations are neighbours and end at the same node
    starts = np.flatnonzero(shared < length)
    names = conv_id.astype(str).tolist()
    ends = {a: ",".join(names[a:b]) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(names)], strict=True)}
    row, depth = nodes["row"], nodes["depth"]
    ended = length[row] == depth + 1
    yield pa.RecordBatch.from_pydict({
        "shard": pa.array(np.full(len(row), shard), pa.int32()),
        "side": pa.array(nodes["side"], pa.int32()),
        "depth": depth,
        "turn_id": turns[begin[row] + depth],
        "n_bytes": n_bytes[begin[row] + depth],
        "conv_id": nodes["conv_id"],
        "parent_conv_id": pa.array(nodes["parent_conv_id"], mask=depth == 0),
        "parent_side": pa.array(nodes["parent_side"], pa.int32()),
        **{name: nodes[name] for name in TOTALS},
        "ends": pa.array([ends[r] if e else None for r, e in zip(row.tolist(), ended.tolist(), strict=True)], pa.string()),
    })


def _joined_nodes(parts: pd.DataFrame) -> pd.DataFrame:
    """Sums up the open nodes of all shards; gives every part the node that it belongs to."""
    if parts.empty:
        return pd.DataFrame(columns=["shard", "side", "depth", "conv_id", "parent_conv_id", *TOTALS, "is_first"])
    parts = parts.sort_values(["shard", "side", "depth"], ignore_index=True)
    flat: dict[str, list[np.ndarray]] = {name: [] for name in ("turn_id", "n_bytes", "conv_id", *TOTALS, "part")}
    length, above = [], None
    for (_, side), chain in parts.groupby(["shard", "side"], sort=True):
        columns = {name: chain[name].to_numpy() for name in ("turn_id", "n_bytes", "conv_id", *TOTALS)} | {"part": chain.index.to_numpy()}
        known = int(chain["depth"].iloc[0])
        if side == 1 and known:
            # the nodes that a last row shares with the first one are counted there
            start = {name: np.zeros(known, np.int64) for name in TOTALS} | {"part": np.full(known, -1), "conv_id": np.full(known, np.iinfo(np.int64).max)}
            start |= {name: above[name][:known] for name in ("turn_id", "n_bytes")}
            columns = {name: np.concatenate([start[name], columns[name]]) for name in columns}
        above = columns
        length.append(len(columns["part"]))
        for name, values in columns.items():
            flat[name].append(values)
    whole = {name: np.concatenate(values) for name, values in flat.items()}
    length = np.array(length)
    begin = np.cumsum(length) - length
    shared = shared_turns(whole["turn_id"], begin, length)
    nodes = sum_up(begin, length, shared, whole["n_bytes"], whole["conv_id"], {name: whole[name] for name in TOTALS}, open_ends=False)
    # a node's parts lie on its first row and on those after it that share it; each takes the values of the row above
    number = np.full(len(whole["part"]), -1)
    number[begin[nodes["row"]] + nodes["depth"]] = np.arange(len(nodes["row"]))
    for i in range(1, len(length)):
        number[begin[i] : begin[i] + shared[i]] = number[begin[i - 1] : begin[i - 1] + shared[i]]
    real = whole["part"] >= 0
    number, part = number[real], whole["part"][real]
    out = parts.loc[part, ["shard", "side", "depth"]].reset_index(drop=True)
    for name in ("conv_id", *TOTALS):
        out[name] = nodes[name][number]
    out["parent_conv_id"] = pd.array(np.where(out["depth"] > 0, nodes["parent_conv_id"][number], 0), "Int64")
    out.loc[out["depth"] == 0, "parent_conv_id"] = pd.NA
    out["is_first"] = ~pd.Series(number).duplicated()
    return out[["shard", "side", "depth", "conv_id", "parent_conv_id", *TOTALS, "is_first"]]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of parts that come sorted by node and shard."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ends in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends")], strict=True):
            if (conv_id, depth) == node:
                digest.update(b"," + ends.encode())
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=["conv_id", "depth", "ends_sha256"])


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``turn_ids`` and ``sizes`` (bytes of text), both with the root's 0 first."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.shiftrightunsigned(F.xxhash64(role, text), 1)
    turn = F.struct("turn", role.alias("role"), turn_id.alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("of"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("of")).alias("of"))
    root = F.array(F.lit(0).cast("long"))
    return ordered.select("conv_id", F.concat(root, F.col("of.id")).alias("turn_ids"), F.concat(root, F.col("of.size")).alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of first turns with the same roles and texts; the root
    has none. ``conv_id`` is the smallest conversation that begins so and, with
    ``depth``, names the node; ``parent_conv_id`` is its parent's. ``n_convs``
    counts such conversations, ``n_children`` and ``n_leaves`` the next nodes and
    those below (or the node itself) where nothing follows. ``saved_bytes`` is
    what keeping the node and all below it in a prefix cache saves: the bytes of
    its last text, once for every conversation but one. ``ends_sha256`` is the
    digest of the ids of the conversations that end here, ascending, with commas.

    Turns are taken by ``turn``, null first; equal ones by role and then a digest
    of the text, repeated rows each. Null roles and texts count as empty. Rows
    without a conv_id take no part; ids must be whole numbers. ``conversations``
    lists further ids, for conversations without turns. Other columns are ignored
    and an empty table has no nodes. One conversation's turns must fit into a
    task, at 16 bytes each. Turns are told apart by 63 bits of a hash.
    """
    spark = turns.sparkSession
    rows = cut_lineage(spark, turn_rows(turns, conversations), "trie-rows")
    size = rows.agg(F.sum(F.size("turn_ids"))).first()[0] or 0
    ranges = rows.repartitionByRange(max(size // shard_turns + 1, spark.sparkContext.defaultParallelism), "turn_ids", "conv_id")
    nodes = cut_lineage(spark, ranges.mapInArrow(_shard_nodes, SHARD_SCHEMA), "trie-nodes")
    parts = nodes.where("side >= 0")
    # two rows a shard, whatever the table's size
    joints = parts.drop("ends").groupBy().applyInPandas(_joined_nodes, JOINT_SCHEMA)
    joints = cut_lineage(spark, joints, "trie-joints")
    place = ["shard", "side", "depth"]
    ends = parts.where("ends is not null").select(*place, "ends").join(joints.select(*place, "conv_id"), place)
    ends = ends.select("conv_id", "depth", "shard", "ends").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    digests = ends.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256"]
    nothing = F.sha2(F.lit(""), 256)
    joined = joints.where("is_first").join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
    parents = joints.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("joined_parent"))
    inner = (
        nodes.where("side < 0")
        .join(parents, ["shard", "parent_side", "depth"], "left")
        .withColumn("parent_conv_id", F.coalesce("joined_parent", "parent_conv_id"))
        .withColumn("ends_sha256", F.coalesce(F.sha2("ends", 256), nothing))
    )
    return inner.select(columns).unionByName(joined.select(columns))
