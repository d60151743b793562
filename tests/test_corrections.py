"""Cases that need exact handling: constant columns, term order, small distinct counts, missing partitions."""

from __future__ import annotations

import pytest

from quarry.operators.classification import naive_bayes_fit
from quarry.operators.graph import clustering, triangle_count
from quarry.operators.moments import compute_moments, grouped_moments
from quarry.plans import network_jobs, store_models
from quarry.sources.tables import IP_TRACE


def test_a_column_that_is_constant_in_one_group_has_no_variance(spark):
    rows = [(0, 0.1, float(i)) for i in range(30)] + [(1, 0.3 + i / 7, float(i * i)) for i in range(30)]
    df = spark.createDataFrame(rows, "label int, x double, y double")
    parts = grouped_moments(df, ["x", "y"], ["label"])
    assert parts[(0,)].comoment[0].tolist() == [0.0, 0.0] and parts[(1,)].comoment[0, 0] > 0
    assert naive_bayes_fit(df, "label", ["x", "y"]).degenerate
    assert compute_moments(df, ["x"]).comoment[0, 0] > 0


def test_subsets_name_numeric_terms_before_dummies(spark, sf):
    for row in store_models.subset_validation(spark, sf).collect():
        numeric = [v in store_models.PREDICTORS for v in row.variables]
        assert numeric == sorted(numeric, reverse=True)


def test_every_source_has_a_close_destination_estimate(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = dict(network_jobs.tcp_host_pairs(spark, folder).distinct().where("destination is not null").groupBy("source").count().collect())
    for source, estimate in network_jobs.tcp_fanout_approx(spark, folder).collect():
        assert estimate == pytest.approx(exact.get(source, 0), rel=0.15)


def test_clean_trace_is_returned_whole_or_empty(spark, scratch_dir):
    good = ("00:00:01.0", 1, "1.2.3.4.5", ">", "5.6.7.8.9:", "tcp", "40", None)
    bad = ("00:00:02.0", None, *good[2:])
    for i, (rows, n) in enumerate([([good, good, bad], 2), ([bad], 0), ([], 0)]):
        folder = f"{scratch_dir}/{i}"
        spark.createDataFrame(rows, IP_TRACE).write.parquet(f"{folder}/ip_trace.parquet")
        found = network_jobs.load_ip_trace(spark, folder)
        assert found.columns == IP_TRACE.names and [tuple(r) for r in found.collect()] == [good] * n


def test_a_star_with_one_closing_edge_has_one_triangle(spark):
    edges = [(0, i) for i in range(1, 2000)] + [(7, 9), (9, 7)]
    assert triangle_count(spark.createDataFrame(edges, "src long, dst long")).first().n == 1


def test_clustering_of_a_triangle_with_a_tail(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (4, 3), (4, 4), (4, None)], "src long, dst long")
    found = {r.vertex: (r.degree, r.n_triangles, r.coefficient) for r in clustering(edges).collect()}
    assert found == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, pytest.approx(1 / 3)), 4: (1, 0, None)}


def test_coverage_adds_up(spark, odd):
    found = network_jobs.firewall_coverage(spark, odd).collect()
    trace = spark.read.parquet(f"{odd}/ip_trace.parquet").count()
    assert sum(r.n_packets for r in found) == trace
    assert sum(r.n_unjudged for r in found) == network_jobs.packets_without_verdict(spark, odd).count()
