"""Undirected graph operators: cleaning, adjacency and triangle listing.

Edges are directed from the endpoint of smaller (degree, id) to the larger one,
which bounds the edges that leave a vertex by sqrt(2m). In sparse graphs, joins
find the triangles: every two edges that leave a vertex are a wedge, and an edge
between their other ends closes it. Dense graphs have too many wedges. There,
vertices get colours by a hash, and each triple of colours has a task with all
edges between them, so a triangle lies whole in the task of its corners' colours.
Only edges and wedges are moved, never lists of neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals
from quarry.sources.sinks import write_table
from quarry.sources.storage import cut_lineage, job_folder, ship_package

# Edges that a triple of colours should have at most.
TRIPLE_EDGES = 1_000_000


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each undirected edge once as (u, v) with u < v; NULL ends and self-loops dropped."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v"))
        .distinct()
    )


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Both directions of each (u, v) pair, as (src, dst)."""
    return pairs.select(
        F.inline(F.array(
            F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
            F.struct(F.col("v").alias("src"), F.col("u").alias("dst")),
        ))
    )


def clean_edges(edges: DataFrame) -> DataFrame:
    """Every distinct undirected edge once in each direction."""
    return symmetrize(undirected_edges(edges))


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted neighbour list and degree of every vertex with an edge."""
    return (
        clean_edges(edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
        .withColumn("degree", F.size("neighbors").cast("long"))
    )


def oriented_edges(pairs: DataFrame) -> DataFrame:
    """Direct each undirected edge from the smaller (degree, id) endpoint to the larger."""
    # Written out first: adaptive execution splits the edges of a hub only where no aggregate precedes the join.
    degrees = cut_lineage(symmetrize(pairs).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")))
    du = degrees.select(F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = degrees.select(F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    ranked = pairs.join(du, "u").join(dv, "v")
    u_first = F.struct("du", "u") < F.struct("dv", "v")
    return ranked.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("low"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("high"),
    )


def _few_wedges(oriented: DataFrame) -> bool:
    """Whether there are fewer pairs of edges that leave the same vertex than copies of edges that colours need."""
    fans = oriented.groupBy("low").agg(F.count("*").alias("fan"))
    edges, wedges = fans.agg(F.sum("fan"), F.sum(F.expr("fan * (fan - 1) div 2"))).first()
    return not edges or wedges <= edges * math.sqrt(6 * edges / TRIPLE_EDGES)


def _closed_wedges(oriented: DataFrame) -> DataFrame:
    """Triangles (a, b, c), from every two edges that leave the same vertex and whose other ends are joined."""
    pairs = oriented.select(F.least("low", "high").alias("u"), F.greatest("low", "high").alias("v"))
    wedges = oriented.select("low", F.col("high").alias("u")).join(oriented.select("low", F.col("high").alias("v")), "low").where("u < v")
    corners = {"a": F.least("low", "u"), "b": F.greatest("u", F.least("low", "v")), "c": F.greatest("low", "v")}
    return wedges.join(pairs, ["u", "v"], "left_semi").select(*[corner.cast("long").alias(name) for name, corner in corners.items()])


def _by_colours(oriented: DataFrame) -> DataFrame:
    """Directed edges (low, high, low_colour, high_colour) copied to every triple of colours that holds both of theirs.

    The number of colours doubles until no triple has much more than ``TRIPLE_EDGES`` edges. With q colours an edge is copied q
    times and a triple has about 6/q^2 of all edges.
    """
    q = 1
    while True:
        colour = lambda name: F.pmod(F.xxhash64(name), F.lit(q)).cast("int")
        coloured = oriented.select("low", "high", colour("low").alias("low_colour"), colour("high").alias("high_colour"))
        pair = F.array_sort(F.array("low_colour", "high_colour"))
        largest = coloured.groupBy(pair.alias("pair")).count().agg(F.max("count")).first()[0] or 0
        # More colours don't part the edges of a single vertex from each other for ever; the square root of all edges is enough.
        if 3 * largest <= TRIPLE_EDGES or q * q > 3 * largest:
            break
        q *= 2
    third = F.explode(F.sequence(F.lit(0), F.lit(q - 1)))
    return coloured.select("*", third.alias("third")).select(
        F.array_sort(F.array("low_colour", "high_colour", "third")).alias("triple"), "low", "high", "low_colour", "high_colour")


def _triangles_of_triple(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Triangles whose corners have exactly the triple's colours, as arrays of their vertices, some millions of candidates at a time."""
    low, high = (table[c].to_numpy() for c in ("low", "high"))
    vertices, codes = np.unique(np.concatenate([low, high]), return_inverse=True)
    n, m = len(vertices), len(low)
    colours = np.empty(n, np.int64)
    colours[codes] = np.concatenate([table[c].to_numpy() for c in ("low_colour", "high_colour")])
    keys = np.sort(codes[:m] * n + codes[m:])
    low, high = keys // n, keys % n
    begin = np.searchsorted(low, np.arange(n + 1))
    fan = np.diff(begin)[high]  # each edge goes on along every edge that starts where it ends
    ends, start = np.cumsum(fan), 0
    while start < m:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + 4_000_000)))
        edge = np.repeat(np.arange(start, stop), fan[start:stop])
        step = np.arange(len(edge)) - np.repeat(ends[start:stop] - fan[start:stop], fan[start:stop]) + (ends[start - 1] if start else 0)
        corner = high[begin[high[edge]] + step]
        wanted = low[edge] * n + corner
        found = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, wanted), m - 1)] == wanted)
        corners = np.stack([low[edge[found]], high[edge[found]], corner[found]])
        own = (np.sort(colours[corners], axis=0) == np.array(table["triple"][0].as_py())[:, None]).all(axis=0)
        yield tuple(np.sort(vertices[corners[:, own]], axis=0))
        start = stop


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as a sorted vertex triple (a < b < c)."""
    ship_package(edges.sparkSession)

    def listed(table: pa.Table) -> pa.Table:
        return pa.table([np.concatenate(corner) for corner in zip(*_triangles_of_triple(table))], ["a", "b", "c"])

    oriented = cut_lineage(oriented_edges(undirected_edges(edges)))
    if _few_wedges(oriented):
        return _closed_wedges(oriented)
    return _by_colours(oriented).groupBy("triple").applyInArrow(listed, "a long, b long, c long")


def triangle_count(edges: DataFrame) -> DataFrame:
    """The number of distinct triangles, without listing them."""
    ship_package(edges.sparkSession)

    def counted(table: pa.Table) -> pa.Table:
        return pa.table({"n": [sum(len(a) for a, _, _ in _triangles_of_triple(table))]})

    oriented = cut_lineage(oriented_edges(undirected_edges(edges)))
    return _by_colours(oriented).groupBy("triple").applyInArrow(counted, "n long").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def clustering(edges: DataFrame) -> DataFrame:
    """(vertex, degree, n_triangles, coefficient): the share of a vertex's pairs of neighbours that are joined."""
    degrees = clean_edges(edges).groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("degree"))
    corners = triangles(edges).select(F.explode(F.array("a", "b", "c")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("n_triangles"))
    joined = degrees.join(corners, "vertex", "left").select("vertex", "degree", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
    pairs = F.col("degree") * (F.col("degree") - 1)
    return joined.withColumn("coefficient", F.when(F.col("degree") > 1, 2 * F.col("n_triangles") / pairs))


def _packed_links(pairs: DataFrame, vertices: DataFrame, block_vertices: int) -> DataFrame:
    """Slices (block, part, sources, first, targets) of the links that leave a block's vertices.

    Links are ordered by where they lead. ``sources`` are places in the block; the links to the i-th of ``targets`` start at the
    i-th of ``first``. A block also has an empty slice, its part -1, by which its own state is passed on.
    """
    end = lambda name: vertices.select(F.col("vertex").alias(name), F.struct("number", "parts").alias(f"{name}_end"))
    ends = pairs.join(end("u"), "u").join(end("v"), "v")
    both = ends.select(F.inline(F.array(
        F.struct(F.col("u_end").alias("source"), F.col("v_end.number").alias("target")),
        F.struct(F.col("v_end").alias("source"), F.col("u_end.number").alias("target")))))
    links = both.select(
        F.floor(F.col("source.number") / block_vertices).alias("block"), F.pmod(F.xxhash64("target"), "source.parts").alias("part"),
        (F.col("source.number") % block_vertices).cast("int").alias("source"), "target")

    def packed(table: pa.Table) -> pa.Table:
        source, target = table["source"].to_numpy(), table["target"].to_numpy()
        order = np.argsort(target, kind="stable")
        targets, first = np.unique(target[order], return_index=True)
        arrays = source[order], first.astype(np.int32), targets
        return pa.table({"block": table["block"][:1], "part": table["part"][:1],
                         **{name: pa.array([a.tobytes()], pa.binary()) for name, a in zip(("sources", "first", "targets"), arrays)}})

    kind = "block long, part long, sources binary, first binary, targets binary"
    empty = F.lit(b"")
    own = vertices.select("block").distinct().select("block", F.lit(-1).cast("long"), empty, empty, empty)
    return links.groupBy("block", "part").applyInArrow(packed, kind).union(own)


def _send(batches: Iterator[pa.RecordBatch], block_vertices: int) -> Iterator[pa.RecordBatch]:
    """What each slice of links adds to the inflow of the vertices it leads to, as one row for each of their blocks."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, part, sources, first, targets, state = (c[row] for c in batch.columns)
            if part.as_py() < 0:
                rows = [(block.as_py(), None, state.as_py())]
            else:
                sources, first, targets = (np.frombuffer(c.as_buffer(), kind) for c, kind in ((sources, np.int32), (first, np.int32), (targets, np.int64)))
                score, _, degree = np.frombuffer(state.as_buffer()).reshape(3, -1)
                sums = np.add.reduceat((score / degree)[sources], first)
                blocks, places = np.divmod(targets, block_vertices)
                cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
                rows = [(int(blocks[a]), places[a:b].astype(np.int32).tobytes(), sums[a:b].tobytes()) for a, b in pairwise(cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                             ["block", "places", "amounts"])


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, slice_edges: int = 1_000_000,
              block_vertices: int = 100_000) -> DataFrame:
    """(vertex, degree, score) of the undirected graph, each score within ``tolerance`` of its exact value, relatively.

    Scores solve score = (1 - damping) / N + damping * inflow. On an undirected graph the steps can be weighted by Chebyshev
    polynomials, which needs about a quarter of the plain number of steps; their number follows from N and the tolerance.
    Vertices are numbered in blocks of ``block_vertices``, and a block's scores are one array. Its links are packed once, in slices of about
    ``slice_edges``, so that no task has to hold all links of a vertex. A step moves sums for whole arrays of vertices.
    """
    spark, folder = edges.sparkSession, job_folder(edges.sparkSession, "page-rank")
    ship_package(spark)
    pairs = write_table(undirected_edges(edges), f"{folder}/edges")
    degrees = write_table(symmetrize(pairs).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree")), f"{folder}/degrees")
    n = degrees.count()
    if n == 0:
        return degrees.withColumn("score", F.lit(0.0))
    numbered = running_totals(degrees, [("vertex", "asc")], {"rows": F.lit(1)}).select("vertex", "degree", (F.col("rows_through") - 1).alias("number"))
    blocked = numbered.withColumn("block", F.floor(F.col("number") / block_vertices))
    parts = F.ceil(F.sum("degree").over(Window.partitionBy("block")) / slice_edges)
    vertices = write_table(blocked.withColumn("parts", parts), f"{folder}/vertices")
    links = cut_lineage(_packed_links(pairs, vertices, block_vertices))
    slices = write_table(links.select("block", "part"), f"{folder}/slices")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _send(batches, block_vertices)

    def begin(table: pa.Table) -> pa.Table:
        degree = table.sort_by("number")["degree"].to_numpy().astype(float)
        state = np.stack([np.full(len(degree), 1 / n), np.zeros(len(degree)), degree])
        return pa.table({"block": table["block"][:1], "state": pa.array([state.tobytes()], pa.binary())})

    def step_by(weight: float) -> Callable[[pa.Table], pa.Table]:
        def step(table: pa.Table) -> pa.Table:
            own = table.filter(pc.is_null(table["places"]))["amounts"][0]
            score, before, degree = np.frombuffer(own.as_buffer()).reshape(3, -1)
            inflow = np.zeros(len(score))
            for places, amounts in zip(table["places"], table["amounts"]):
                if places.is_valid:
                    inflow[np.frombuffer(places.as_buffer(), np.int32)] += np.frombuffer(amounts.as_buffer())
            plain = (1 - damping) / n + damping * inflow
            state = np.stack([weight * (plain - before) + before, score, degree])
            return pa.table({"block": table["block"][:1], "state": pa.array([state.tobytes()], pa.binary())})
        return step

    rate = damping / (1 + math.sqrt(1 - damping**2))
    steps = math.ceil(math.log(tolerance * (1 - damping) / (4 * n)) / math.log(rate))
    kind, weight = "block long, state binary", 1.0
    state = vertices.select("block", "number", "degree").groupBy("block").applyInArrow(begin, kind)
    for step in range(1, steps + 1):
        met = links.join(slices.join(state, "block").hint("shuffle_hash"), ["block", "part"])
        sent = met.select(*links.columns, "state").mapInArrow(send, "block long, places binary, amounts binary")
        state = sent.groupBy("block").applyInArrow(step_by(weight), kind)
        weight = 1 / (1 - damping**2 * (weight / 4 if step > 1 else 0.5))
        if step % 5 == 0 or step == steps:
            state = write_table(state, f"{folder}/scores-{step}")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*batch.columns):
                score = np.frombuffer(packed.as_buffer()).reshape(3, -1)[0]
                yield pa.RecordBatch.from_arrays([pa.array(block.as_py() * block_vertices + np.arange(len(score))), pa.array(score)], ["number", "score"])

    return vertices.join(state.mapInArrow(scores, "number long, score double"), "number").select("vertex", "degree", "score")
