"""Triangles, range cut keys and total-order sort laws."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.ordering import range_boundaries, range_bucket
from quarry.plans import sort_jobs


def test_complete_graph_with_reversed_edge_and_loop(spark):
    pairs = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (2, 1), (3, 3), (4, None)]
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint")
    assert graph.triangle_count(edges).first()["n"] == 4
    assert sorted(tuple(r) for r in graph.triangles(edges).collect()) == [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]


def test_triangles_match_brute_force(spark, sf):
    from itertools import combinations

    edges = spark.read.parquet(os.path.join(sf, "graph_edges.parquet"))
    pairs = {(r["u"], r["v"]) for r in graph.undirected_edges(edges).collect()}
    adj: dict[int, set[int]] = {}
    for u, v in pairs:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    brute = {t for u in adj for t in ((u,) + p for p in combinations(sorted(x for x in adj[u] if x > u), 2)) if t[2] in adj[t[1]]}
    got = {tuple(r) for r in graph.triangles(edges).collect()}
    assert got == brute


def test_range_bucket_upper_bounds_inclusive(spark):
    df = spark.createDataFrame([(k,) for k in ["Z", "a", "c", "d", "f", "g"]], "key string")
    got = [r[0] for r in df.select(range_bucket(F.col("key"), ["c", "f"])).collect()]
    assert got == [0, 0, 0, 1, 1, 2]


def test_boundaries_with_few_keys_repeat_the_first(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "key string")
    assert range_boundaries(df, "key", 10) == ["a"] * 9


def test_total_order_sort_laws(spark, sf, scratch_dir):
    out = sort_jobs.total_order_sort(spark, sf, 10, f"{scratch_dir}/sorted").toPandas()
    staged = spark.read.parquet(f"{scratch_dir}/sorted/staged").count()
    assert len(out) == staged
    assert out["file"].between(0, 9).all()
    assert out.groupby("file").size().max() <= 0.15 * len(out)
    bounds = out.groupby("file")["key"].agg(["min", "max"]).sort_index()
    assert all(bounds["max"].iloc[i] <= bounds["min"].iloc[i + 1] for i in range(len(bounds) - 1))
    files = sorted(f for f in os.listdir(f"{scratch_dir}/sorted/sorted") if f.startswith("part-"))
    keys = []
    for name in files:
        with open(f"{scratch_dir}/sorted/sorted/{name}", encoding="utf-8") as fh:
            keys += [line[:15] for line in fh.read().split("\n") if line]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_sort_keeps_payloads_and_quarantines_short_lines(spark, scratch_dir):
    data = f"{scratch_dir}/in"
    # Made-up sort records: a duplicate key, a payload with ';' and a short line.
    rows = [(1, "AAAAAAAAAAAAAAA\tx;y"), (2, "AAAAAAAAAAAAAAA\tz"), (3, "short"), (4, "BBBBBBBBBBBBBBB\t")]
    spark.createDataFrame(rows, "line_no bigint, line string").write.parquet(f"{data}/sort_records.parquet")
    got = sort_jobs.total_order_sort(spark, data, 10, f"{scratch_dir}/out").select("key", "value").collect()
    assert sorted(tuple(r) for r in got) == [("AAAAAAAAAAAAAAA", "x;y"), ("AAAAAAAAAAAAAAA", "z"), ("BBBBBBBBBBBBBBB", "")]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 1


def test_sequence_file_round_trip_is_lossless(spark, scratch_dir):
    data = f"{scratch_dir}/in"
    rows = [(1, "k1\tv\twith tab"), (2, "k2\t"), (3, "nokey"), (4, "k4\tcafé;é")]
    spark.createDataFrame(rows, "line_no bigint, line string").write.parquet(f"{data}/sort_records.parquet")
    got = sorted(tuple(r) for r in sort_jobs.sequence_file_roundtrip(spark, data, f"{scratch_dir}/out").collect())
    assert got == [("k1", "v\twith tab"), ("k2", ""), ("k4", "café;é"), ("nokey", "")]


def test_hot_key_is_spread_over_files(spark, scratch_dir):
    data = f"{scratch_dir}/in"
    # Made-up records: one key on 40% of the lines.
    rows = [(i, ("HOTKEYHOTKEY000" if i % 5 < 2 else f"K{i:014d}") + f"\tp{i}") for i in range(2000)]
    spark.createDataFrame(rows, "line_no bigint, line string").write.parquet(f"{data}/sort_records.parquet")
    out = sort_jobs.total_order_sort(spark, data, 10, f"{scratch_dir}/out").toPandas()
    assert len(out) == 2000
    assert out.groupby("file").size().max() <= 0.15 * len(out)
    bounds = out.groupby("file")["key"].agg(["min", "max"]).sort_index()
    assert all(bounds["max"].iloc[i] <= bounds["min"].iloc[i + 1] for i in range(len(bounds) - 1))


def test_triangles_in_many_colours(spark, monkeypatch):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(500)} | {(0, i) for i in range(1, 60)}
    edges = spark.createDataFrame(list(pairs), "src long, dst long")
    expected = {c for c in itertools.combinations(range(60), 3) if {c[:2], c[1:], (c[0], c[2])} <= pairs}
    for most in (10, 200, 10_000):
        monkeypatch.setattr(graph, "TRIPLE_EDGES", most)
        found = [tuple(r) for r in graph.triangles(edges).collect()]
        assert len(found) == len(expected) and set(found) == expected
        assert graph.triangle_count(edges).first().n == len(expected)


def test_sparse_graphs_are_joined_and_dense_ones_coloured(spark, monkeypatch):
    monkeypatch.setattr(graph, "TRIPLE_EDGES", 100)
    ring = [(i, (i + step) % 300) for i in range(300) for step in (1, 2)] + [(0, i) for i in range(5, 200)]
    dense = list(itertools.combinations(range(40), 2))
    for pairs, joined in ((ring, True), (dense, False)):
        odd = [(None, 1), (1, None), (7, 7), pairs[3], pairs[3][::-1]]
        found = graph.triangles(spark.createDataFrame(pairs + odd, "src long, dst long"))
        assert ("FlatMapGroupsInArrow" not in found._jdf.queryExecution().executedPlan().toString()) == joined
        known = {tuple(sorted(p)) for p in pairs}
        near = {v: {x for p in known if v in p for x in p} for p in known for v in p}
        expected = sorted((a, b, c) for a, b in known for c in near[a] & near[b] if c > b)
        assert found.dtypes == [("a", "bigint"), ("b", "bigint"), ("c", "bigint")]
        assert sorted(map(tuple, found.collect())) == expected
    assert graph.triangles(spark.createDataFrame([(None, 1), (2, 2)], "src long, dst long")).count() == 0


def test_clustering_of_a_sparse_graph_copies_no_edges(spark, monkeypatch):
    monkeypatch.setattr(graph, "TRIPLE_EDGES", 100)
    pairs = [(i, (i + step) % 300) for i in range(300) for step in (1, 2)] + [(400, 401), (0, 400)]
    odd = [(None, 1), (1, None), (7, 7), pairs[3], pairs[3][::-1]]
    found = graph.clustering(spark.createDataFrame(pairs + odd, "src long, dst long"))
    assert "FlatMapGroupsInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    # On the ring each vertex has four neighbours, three pairs of which are joined.
    expected = {i: (4, 3, 0.5) for i in range(300)} | {0: (5, 3, 0.3), 400: (2, 0, 0.0), 401: (1, 0, None)}
    assert {r.vertex: (r.degree, r.n_triangles, r.coefficient) for r in found.collect()} == expected
