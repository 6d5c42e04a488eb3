"""Distributed operators against brute-force answers on small inputs built here, odd rows included."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from inscribe.operators.frequent import frequent_items
from inscribe.operators.graph import connected_components
from inscribe.operators.ranking import global_rank, top_k
from inscribe.operators.relational import keep_first, latest_first


def lower_quantile_brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    k = max(math.ceil(len(vals) * q), 1)
    return vals[k - 1]


def test_global_rank_is_consecutive_total_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1.0, 2.0, 3.5]), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "amount double, id string").repartition(7)
    order = [F.col("amount").desc_nulls_last(), F.col("id").asc()]
    got = [(r["rank"], r["id"]) for r in global_rank(df, order).collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert sorted(got) == [(i + 1, r[1]) for i, r in enumerate(want)]


def test_top_k(spark):
    df = spark.createDataFrame([(f"p{i}", i % 7) for i in range(50)], "p string, n int")
    got = top_k(df, [F.col("n").desc(), F.col("p").asc()], 5).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["p"] for r in got] == ["p13", "p20", "p27", "p34", "p41"]


def test_frequent_items_guarantee(spark):
    rng = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [None] * 200
    keys += [f"k{rng.randint(0, 4000)}" for _ in range(6555)]
    rng.shuffle(keys)
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(5)
    got = {r["key"]: r["count_estimate"] for r in frequent_items(df, "key", 0.01, 0.001).collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_connected_components_chain(spark):
    # made-up identities: a chain a-b-c-d through shared keys, a pair, and a loner
    edges = [("c4", "k3"), ("c3", "k3"), ("c3", "k2"), ("c2", "k2"), ("c2", "k1"), ("c1", "k1"),
             ("x2", "z"), ("x1", "z"), ("solo", "only"), ("c1", "k1")]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c1", "x1": "x1", "x2": "x1", "solo": "solo"}


def test_keep_first_groups_null_keys_and_orders_nulls_last(spark):
    rows = [("k", "2024-01-02", "b"), ("k", "2024-01-02", "a"), ("k", None, "0"), (None, "2024-01-01", "z"),
            (None, "2024-01-03", "y"), ("k", "2024-01-02", None)]
    df = spark.createDataFrame(rows, "key string, d string, v string").withColumn("d", F.to_date("d"))
    got = {r["key"]: r["v"] for r in keep_first(df, ["key"], latest_first(["d"], ["v"])).collect()}
    assert got == {"k": "a", None: "y"}


@pytest.mark.parametrize("parts", [1, 4])
def test_keep_first_ignores_partitioning(spark, parts):
    rng = random.Random(parts)
    rows = [(rng.randint(0, 20), rng.randint(0, 3), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, a int, b double").repartition(parts)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], latest_first(["a"], ["b"])).collect())
    best = {}
    for k, a, b in rows:
        if k not in best or (a, -b) > (best[k][1], -best[k][2]):
            best[k] = (k, a, b)
    assert got == sorted(best.values())


def test_connected_components_long_chain(spark):
    n = 1000
    edges = [(i, f"{i}-{i + 1}") for i in range(n)] + [(i + 1, f"{i}-{i + 1}") for i in range(n)]
    got = connected_components(spark.createDataFrame(edges, "node int, key string")).collect()
    assert len(got) == n + 1 and {r.component for r in got} == {0}
