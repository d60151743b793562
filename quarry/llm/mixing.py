"""Mixing sources to target weights by systematic sampling, in DataFrame operations only.

Each source gets a target number of words, and each of its documents the same
expected number of copies: target over size. Expected copies are summed along
the source's documents, starting from one random offset, and a document is
emitted once for every whole number that the sum crosses with it. A source
thus gives its expected number of documents to within one. Documents stand in
order of size classes, so the words come near the target, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import row_digest, with_columns, word_total
from quarry.sources.tables import read_table

CYCLE = (5, 2, 1)
# Parts of each size class of a source. A hot source is numbered by this many tasks for every class.
PARTS = 64


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """One row for each source: weights 5, 2, 1 repeating over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in CYCLE]), (place % len(CYCLE)).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Targets for sources of (source, source_size, weight): shares of the total by weight, none above ``most`` sizes.

    What a capped source can't take is shared by the others by weight, until
    none is above its cap. That end state is one common level: each target is
    the smaller of cap and level times weight. With sources in order of cap
    over weight, the level follows from what stands before and behind a source.
    The table has one row for each source; documents play no part here.
    """
    cap, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    everything = Window.partitionBy()
    ordered = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onwards = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sizes.withColumn("fills_at", F.when(weight > 0, cap / weight).otherwise(F.lit(float("inf"))))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", F.try_divide(F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)),
                                          F.sum("weight").over(onwards)))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    )
    target = F.coalesce(F.least(cap, F.col("level") * weight), F.lit(0.0))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 23,
                columns: list[str] | None = None) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    ``weights`` has one row (source, weight) for each source; a null source is a
    source, and one without a weight gets weight 0. Null and empty texts have size 0 and may
    be copied, which adds no words. Repeated rows are drawn one by one. An
    empty table stays empty. Columns of the same names are replaced. Of ``docs``, only ``columns`` are returned (all by
    default), and texts that aren't among them aren't shuffled.
    """
    digest = row_digest(docs)
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("packed"), F.col("source").alias("source"),
                        word_total(F.col("text")).alias("size"), digest.alias("digest"))
    cells = ["source", "size_class", "part"]
    sized = sized.select("*", F.floor(F.log2(F.col("size") + 1) * 4).cast("int").alias("size_class"),
                         F.pmod("digest", F.lit(PARTS)).cast("int").alias("part"))
    counts = sized.groupBy(*cells).agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    sizes = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    joined = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    targets = source_targets(joined.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), most)
    earlier = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*cells, F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("start"))
    starts = starts.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        *[F.col(f"c.{c}").alias(f"cell_{c}") for c in cells], "start", "source_size", "target")
    same = F.lit(True)
    for c in cells:
        same &= F.col(c).eqNullSafe(F.col(f"cell_{c}"))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*cells).orderBy("size", "digest"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(65536)) / 65536
    drawn = sized.join(starts, same).withColumn("place", place).withColumn("rate", rate).withColumn("offset", offset)
    copies = F.floor(F.col("offset") + F.col("rate") * F.col("place")) - F.floor(F.col("offset") + F.col("rate") * (F.col("place") - 1))
    return with_columns(drawn, "packed", size=F.col("size"), source_size=F.col("source_size"),
                        target=F.col("target"), copies=copies.cast("long"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cyclic_weights(docs), columns=["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
