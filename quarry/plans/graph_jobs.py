"""Graph jobs over the edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.plans.common import output_folder, publish
from quarry.sources.readers import read_edge_list
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def clean_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undirected edge once in each direction; malformed lines, loops and repeats skipped."""
    return graph.clean_edges(_edges(spark, data_dir))


def vertex_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted neighbour set and degree of each vertex."""
    return graph.adjacency(_edges(spark, data_dir))


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of the undirected graph once, as a sorted triple."""
    return graph.triangles(_edges(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the neighbours of each vertex are joined to each other."""
    return graph.clustering(_edges(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: PageRank of every vertex, from an edge list in text files."""
    path = f"{output_folder(spark, 'page_rank', out_dir)}/edges"
    write_delimited(_edges(spark, data_dir).select("src", "dst"), path, " ")
    return graph.page_rank(read_edge_list(spark, path))


def triangle_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: the number of triangles, written as one text line."""
    folder = output_folder(spark, "triangle_count", out_dir)
    result = graph.triangle_count(_edges(spark, data_dir))
    return publish(spark, result, folder, lambda d: F.format_string("Triangles: %d", F.col("n")))


_UNDIRECTED_SQL = """
SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
"""

CLEAN_EDGES_SQL = f"""
WITH e AS ({_UNDIRECTED_SQL})
SELECT u AS src, v AS dst FROM e UNION ALL SELECT v AS src, u AS dst FROM e
"""

VERTEX_NEIGHBORS_SQL = f"""
WITH d AS ({CLEAN_EDGES_SQL})
SELECT src AS vertex, list_sort(list(dst)) AS neighbors, count(*) AS degree FROM d GROUP BY src
"""

TRIANGLES_SQL = f"""
WITH e AS ({_UNDIRECTED_SQL})
SELECT e1.u AS a, e1.v AS b, e2.v AS c
FROM e e1 JOIN e e2 ON e1.v = e2.u JOIN e e3 ON e3.u = e1.u AND e3.v = e2.v
"""

TRIANGLE_COUNT_SQL = f"SELECT count(*) AS n FROM ({TRIANGLES_SQL})"
