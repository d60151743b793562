"""Physical-plan checks: no Python operators in the relational and statistics jobs, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.ranking import rank_rows
from quarry.plans import catalog_jobs, network_jobs, player_models, store_models, text_jobs

PYTHON_NODES = ("PythonUDF", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: text_jobs.word_counts(text_jobs.corpus_lines(s, d)),
    lambda s, d: text_jobs.bigram_counts(text_jobs.corpus_lines(s, d)),
    lambda s, d: network_jobs.blocked_trace(s, d),
    lambda s, d: network_jobs.tcp_host_pairs(s, d).groupBy("source").agg(F.count_distinct("destination")),
    lambda s, d: network_jobs.address_forms(s, d),
    lambda s, d: store_models.mean_by_level(s, d),
    lambda s, d: store_models.interaction_terms(s, d),
    lambda s, d: player_models.mean_standard_error(s, d),
])
def test_no_python_in_plan(spark, sf, build):
    plan = _plan(build(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_ranked_result_has_no_python_and_no_single_partition_window(spark, sf):
    counts = text_jobs.word_counts(text_jobs.corpus_lines(spark, sf))
    plan = _plan(rank_rows(counts, [("n", "desc"), ("word", "asc")]))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("build,unused", [
    (lambda s, d: network_jobs.blocked_trace(s, d), ["protocol", "captured_at", "data"]),
    (lambda s, d: catalog_jobs.language_groups(catalog_jobs.read_table(s, d, "repos")), ["description", "topics", "owner"]),
])
def test_scans_read_only_needed_columns(spark, sf, build, unused):
    plan = build(spark, sf)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("[", 1)[1].split("]", 1)[0] for line in plan.split("\n") if "FileScan parquet [" in line]
    assert scans
    read = {c.split("#")[0] for cols in scans for c in cols.split(",")}
    assert not read & set(unused), read


@pytest.mark.parametrize("build", [
    lambda s, d: graph.triangles(s.read.parquet(f"{d}/graph_edges.parquet")),
    lambda s, d: network_jobs.blocked_trace(s, d),
    lambda s, d: catalog_jobs.language_groups(catalog_jobs.read_table(s, d, "repos")),
    lambda s, d: store_models.histogram_bins(s, d),
])
def test_no_cross_products(spark, sf, build):
    plan = _plan(build(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
