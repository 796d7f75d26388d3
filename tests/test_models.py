"""Household components against a brute-force union-find and reference SQL;
segments and anomaly scores on made-up data with a known answer."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cardlake.operators import graph


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    # A long path (many hops), a star and random links.
    pairs = [(i, i + 1) for i in range(100, 160)]
    pairs += [(1000, j) for j in range(1001, 1040)]
    pairs += [(rnd.randint(2000, 2300), rnd.randint(2000, 2300)) for _ in range(200)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component_id for r in graph.connected_components(edges).collect()}
    want = _union_find([(a, b) for a, b in pairs if a != b])
    assert got == want


def _made_up_spend(spark, n_per_group=30):
    """Made-up holders in two clear groups: grocery-only small spenders and
    fuel-only big spenders."""
    members, cards, txns = [], [], []
    tid = 1
    for i in range(2 * n_per_group):
        big = i >= n_per_group
        members.append((i, f"n{i}", f"s{i}"))
        cards.append((i, i))
        for k in range(5):
            amount = 1400 if big else 20
            txns.append((tid, amount + k, "Combustível" if big else "Supermercado", dt.datetime(2026, 1, 1 + k), i))
            tid += 1
    m = spark.createDataFrame(members, "id long, nome string, sobrenome string")
    c = spark.createDataFrame(cards, "id long, id_associado long")
    t = spark.createDataFrame(
        txns, "id long, vlr_transacao int, des_transacao string, data_movimento timestamp_ntz, id_cartao long"
    ).withColumn("vlr_transacao", F.col("vlr_transacao").cast("decimal(10,2)"))
    return t, c, m
