"""Premise clusters equal connected components found by a plain union-find."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from faultlens.operators import clusters
from faultlens.plans import batch
from faultlens.schema import UNKNOWN_ADDRESS


def brute_force(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for fault_id, user_id, province, city, detail in rows:
        if fault_id is None:
            continue
        node = ("0", fault_id)
        find(node)
        if user_id is not None:
            union(node, ("1", user_id))
        if None not in (province, city, detail) and detail != UNKNOWN_ADDRESS:
            union(node, ("2", province, city, detail))
    members = {}
    for node in list(parent):
        if node[0] == "0":
            members.setdefault(find(node), []).append(node[1])
    result = {}
    for ids in members.values():
        smallest = min(ids, key=lambda s: s.encode("utf-8"))
        for i in ids:
            result[i] = (smallest, len(ids))
    return result


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_clusters_match_union_find(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(tables_dir, "source_data.parquet"),
                          columns=["fault_id", "user_id", "province", "city", "detail"])
    expected = brute_force(zip(*[table.column(c).to_pylist() for c in table.column_names]))
    got = {r.fault_id: (r.cluster_id, r.cluster_size) for r in batch.premise_clusters(spark, tables_dir).collect()}
    assert got == expected


def test_chains_join_and_unknown_address_does_not_link(spark):
    # Made-up tickets: T1-T2 share a customer, T2-T3 share premises, T4 only shares the unknown address.
    rows = [
        ("T3", "P", "C", "U3", "addr-x"),
        ("T2", "P", "C", "U1", "addr-x"),
        ("T1", "P", "C", "U1", "addr-y"),
        ("T4", "P", "C", "U4", UNKNOWN_ADDRESS),
        ("T5", "P", "C", "U5", UNKNOWN_ADDRESS),
        ("T5", "P", "C", "U5", UNKNOWN_ADDRESS),
    ]
    df = spark.createDataFrame(rows, "fault_id string, province string, city string, user_id string, detail string")
    got = {r.fault_id: (r.cluster_id, r.cluster_size) for r in clusters.premise_clusters(df).collect()}
    assert got == {"T1": ("T1", 3), "T2": ("T1", 3), "T3": ("T1", 3), "T4": ("T4", 1), "T5": ("T5", 1)}
