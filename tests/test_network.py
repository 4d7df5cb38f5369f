"""Iterative graph jobs against plain in-memory graph searches."""

import os
from collections import deque

import pyarrow.parquet as pq

from wayfarer.plans import jobs


def test_way_components_equal_union_find(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r["way_id"]: (r["component_id"], r["component_size"]) for r in jobs.way_components_job(spark, base).collect()}
    ways = pq.read_table(os.path.join(base, "osm_way.parquet")).to_pylist()
    parent = {w["id"]: w["id"] for w in ways}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_node = {}
    for w in ways:
        for n in w["nodes"] or []:
            by_node.setdefault(n["nodeId"], []).append(w["id"])
    for ids in by_node.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == want


def test_relation_closure_equals_breadth_first_search(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {(r["relation_id"], r["member_type"], r["member_id"]): r["depth"] for r in jobs.relation_closure_job(spark, base).collect()}
    rels = pq.read_table(os.path.join(base, "osm_relation.parquet")).to_pylist()
    members = {}
    for r in rels:
        members.setdefault(r["id"], []).extend(
            (m["type"].decode(), m["id"]) for m in (r["members"] or [])
        )
    want = {}
    for rid in members:
        seen = {}
        queue = deque((m, 1) for m in members[rid])
        while queue:
            (kind, mid), depth = queue.popleft()
            if (kind, mid) in seen:
                continue
            seen[(kind, mid)] = depth
            if kind == "relation" and mid in members:
                queue.extend((m, depth + 1) for m in members[mid])
        for (kind, mid), depth in seen.items():
            want[(rid, kind, mid)] = depth
    assert got == want
