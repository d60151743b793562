"""Jobs that start from text files, and scenario and ranking jobs, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.graph import page_rank
from quarry.plans import graph_jobs, network_jobs, store_models, text_jobs
from quarry.sources.readers import read_headed_fields
from quarry.sources.sinks import write_headed_fields
from quarry.sources.tables import CARSEAT_STORES, CORPUS_LINES, IP_TRACE
from quarry.streaming import jobs as streaming_jobs


def test_headed_fields_bring_every_text_back(spark, scratch_dir):
    texts = ["", None, " ", "a b", '"', '"x y"', "%20", "%", "%-", "\\", "a\tb\r\nc", "\0", "é z", "NULL", "#x", "  lead", "'"]
    rows = [(i, t, None if i % 3 else i / 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, x double").repartition(3)
    write_headed_fields(df.select("x", "text", "id"), f"{scratch_dir}/t")
    assert sorted(tuple(r) for r in read_headed_fields(spark, f"{scratch_dir}/t", df.schema).collect()) == rows


def test_an_empty_store_table_loads(spark, scratch_dir):
    spark.createDataFrame([], CARSEAT_STORES).write.parquet(f"{scratch_dir}/carseat_stores.parquet")
    assert store_models.load_store_table(spark, scratch_dir).collect() == []


def _packets(*rows):
    return [(None, None, source, ">", destination, protocol, data, None) for source, destination, protocol, data in rows]


def test_host_traffic_counts_both_sides(spark, scratch_dir):
    rows = _packets(("1.1.1.1.80", "2.2.2.2.9:", "tcp", "40 flags [P.]"), ("1.1.1.1.80", "1.1.1.1.81", None, "7"),
                    ("odd host", "2.2.2.2.9", "UDP", "5x"), ("2.2.2.2.1", "odd host", "udp", ""))
    spark.createDataFrame(rows, IP_TRACE).write.parquet(f"{scratch_dir}/ip_trace.parquet")
    found = {r[0]: tuple(r)[1:] for r in network_jobs.host_traffic(spark, scratch_dir).collect()}
    assert found == {"1.1.1.1": (2, 47, 1, 7), "2.2.2.2": (1, 0, 2, 40), "odd host": (1, 0, 1, 0)}


def test_hourly_traffic_keeps_one_row_for_packets_without_protocol(spark, scratch_dir):
    """Three runs over a folder that receives files, so the row is replaced and the table compacted."""
    for i in range(3):
        late = spark.createDataFrame(_packets(("a", "b", None, "3"), ("a", "b", "TCP", "1 x"), ("a", "b", "tcp", "x")), IP_TRACE)
        late.withColumn("captured_at", F.timestamp_seconds(F.lit(7200 + 60 * (3 - i)))).write.mode("append").parquet(f"{scratch_dir}/in/ip_trace.parquet")
        found = streaming_jobs.stream_hourly_traffic(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        rows = sorted((r.protocol or "", r.n_packets, r.n_bytes, r.hour.hour) for r in found.collect())
        assert [r[:3] for r in rows] == [("", i + 1, 3 * (i + 1)), ("tcp", 2 * (i + 1), i + 1)] and len({r[3] for r in rows}) == 1


def test_index_lists_each_line_once(spark, scratch_dir):
    lines = [(1, "A", 5, "Go go x", None), (1, "A", 5, "Go go x", None), (2, "A", 2, "go", None), (3, "a", 1, "GO!", None), (4, "a", 9, "", None)]
    spark.createDataFrame(lines, CORPUS_LINES).write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    found = sorted(tuple(r) for r in text_jobs.inverted_index(spark, scratch_dir).collect())
    assert found == [("go", "A", 3, [2, 5]), ("go", "a", 1, [1]), ("x", "A", 1, [5])]


def test_page_rank_of_a_star_and_of_nothing(spark):
    star = spark.createDataFrame([(1, 2), (3, 1), (1, 4), (4, 1), (1, 1), (9, None)], "src long, dst long")
    found = {r.vertex: r.score for r in page_rank(star).collect()}
    assert found == {1: pytest.approx(0.479730, abs=1e-6), **{v: pytest.approx(0.173423, abs=1e-6) for v in (2, 3, 4)}}
    assert page_rank(star.where("src = 9")).collect() == []


@pytest.mark.parametrize("slice_edges", [100_000, 3])
def test_page_rank_solves_its_equations(spark, sf, slice_edges):
    edges = spark.read.parquet(f"{sf}/graph_edges.parquet").where("src < 400 and dst < 400")
    found = page_rank(edges, slice_edges=slice_edges).toPandas().set_index("vertex").sort_index()
    place = {v: i for i, v in enumerate(found.index)}
    links = np.zeros((len(place), len(place)))
    for u, v in edges.dropna().where("src <> dst").collect():
        links[place[u], place[v]] = links[place[v], place[u]] = 1
    assert found.degree.tolist() == links.sum(axis=0).tolist()
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * links / links.sum(axis=0), np.full(len(place), 0.15 / len(place)))
    np.testing.assert_allclose(found.score, exact, rtol=1e-6)


def test_page_rank_steps_move_arrays_of_vertices(spark, sf):
    """Small blocks give the same scores, and a step reads a row for each slice of links, not for each link."""
    edges = spark.read.parquet(f"{sf}/graph_edges.parquet").where("src < 300 and dst < 300")
    whole, blocks = (page_rank(edges, block_vertices=size, slice_edges=500).toPandas().set_index("vertex").sort_index() for size in (1000, 70))
    np.testing.assert_allclose(blocks.score, whole.score, rtol=1e-9)
    read = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graph, "cut_lineage", lambda df: read.append(df.count()) or df.checkpoint())
        page_rank(edges)
    assert read == [2]


def test_ranks_from_text_sum_to_one(spark, odd):
    assert graph_jobs.page_rank(spark, odd).agg(F.sum("score")).first()[0] == pytest.approx(1)


def test_scenarios_differ_by_shelf_location_alone(spark, odd):
    rows = store_models.predict_scenarios_long(spark, odd).toPandas().pivot(index="scenario", columns="shelve_loc", values="prediction")
    assert len(rows) == store_models.stores(spark, odd).count() and not rows.isna().any().any()
    slopes = {r.term: r.estimate or 0 for r in store_models.ols_coefficients(spark, odd).collect()}
    np.testing.assert_allclose(rows["Good"] - rows["Bad"], slopes["shelve_locGood"], atol=1e-9)
    np.testing.assert_allclose(rows["Medium"] - rows["Bad"], slopes["shelve_locMedium"], atol=1e-9)


def test_negative_predictions_count_as_zero(spark, sf):
    found = {r.price_case: r for r in store_models.clamp_negative_predictions(spark, sf).collect()}
    test = store_models._scored(spark, sf).where("split = 'test'").toPandas()
    own = test.prediction.clip(lower=0)
    assert list(found) == list(store_models.PRICE_CASES) and {r.n for r in found.values()} == {len(test)}
    assert found["own"].n_clamped == (test.prediction < 0).sum() and found["own"].mean_prediction == pytest.approx(own.mean())
    assert found["own"].mse == pytest.approx(((test.sales - own) ** 2).mean())
    assert found["50"].n_clamped <= found["250"].n_clamped <= found["450"].n_clamped and found["450"].mse is None
