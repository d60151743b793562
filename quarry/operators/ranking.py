"""Global ranks and running sums without a single-partition window.

A window with an ORDER BY but no PARTITION BY runs on one task. Here the
rows are partitioned by ranges of their keys instead, a window over each range
computes local running sums, and the totals of the ranges (one row each) give
each range's offset. Spark finds the ranges from a sample of bounded size and
each row's range by binary search. The ranged rows are checkpointed once, so
that every pass sees the same ranges.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage

# An order is a list of (column name, direction) with direction "asc" (NULLs
# first), "asc_nulls_last" or "desc" (numeric columns only, NULLs last).
Order = list[tuple[str, str]]


def _order_key(order: Order) -> Column:
    """A struct whose ascending order is the requested order."""
    fields = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        if direction == "asc":
            fields += [c.isNotNull().alias(f"n{i}"), c.alias(f"v{i}")]
        elif direction == "asc_nulls_last":
            fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
        elif direction == "desc":
            fields += [c.isNull().alias(f"n{i}"), (-c).alias(f"v{i}")]
        else:
            raise ValueError(f"unknown direction {direction!r}")
    return F.struct(*fields)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame, order: Order, weights: dict[str, Column], num_partitions: int | None = None,
    grand_totals: dict | None = None,
) -> DataFrame:
    """Add ``<name>_through`` for each weight: its sum over all rows up to and including this one.

    ``order`` must be a total order on the rows (no two rows compare equal).
    Weights are summed as 64-bit integers. When ``grand_totals`` is given it
    receives the sum of each weight over all rows.
    """
    names = list(weights)
    keyed = df.select("*", _order_key(order).alias("_key"), *[weights[x].cast("long").alias(f"_w_{x}") for x in names])
    placed = cut_lineage(keyed.repartitionByRange(_partitions(df, num_partitions), "_key").withColumn("_bucket", F.spark_partition_id()))
    # One row for each range, so their offsets are added up here.
    totals = {r["_bucket"]: r for r in placed.groupBy("_bucket").agg(*[F.sum(f"_w_{x}").alias(x) for x in names]).collect()}
    offsets = {x: [0, *accumulate(totals[i][x] or 0 if i in totals else 0 for i in range(max(totals, default=-1) + 1))] for x in names}
    if grand_totals is not None:
        grand_totals.update({x: offsets[x][-1] for x in names})
    through = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = {x: F.get(F.array(*[F.lit(v).cast("long") for v in offsets[x]]), F.col("_bucket")) for x in names}
    return placed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[(F.sum(f"_w_{x}").over(through) + before[x]).alias(f"{x}_through") for x in names])


def rank_rows(df: DataFrame, order: Order, rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... in ``order`` (a total order), distributed over buckets."""
    ranked = running_totals(df, order, {"_rows": F.lit(1)}, num_partitions)
    return ranked.withColumn(rank_col, F.col("_rows_through").cast("int")).drop("_rows_through")


def last_through(df: DataFrame, keys: list[str], order: list[str], value: str, name: str = "last", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the newest non-null ``value`` among the rows of the same ``keys`` up to and including this one.

    Rows go by ascending ``order`` (NULLs first), which should be total among the rows that have a value. A key's rows
    may be spread over many tasks: each range passes its newest value on to the ranges behind it, as one row.
    """
    placed = cut_lineage(df.repartitionByRange(_partitions(df, num_partitions), *keys, *order).withColumn("_range", F.spark_partition_id()))
    key = F.struct(*keys)
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(key.alias("key"), F.struct(*order).alias("place"), F.col(value).alias("value"))))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    passed = placed.groupBy("_range").agg(newest.alias("_newest")).select("_range", F.max("_newest").over(earlier).alias("_passed"))
    here = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.last(value, ignorenulls=True).over(here), F.when(F.col("_passed.key").eqNullSafe(key), F.col("_passed.value")))
    # One row for each range, so this side is small whatever the input.
    return placed.join(F.broadcast(passed), "_range").select(*[F.col(f"`{c}`") for c in df.columns], found.alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k; fewer when the input is smaller.

    Each partition keeps its own best ``k`` rows before a single merge, so only
    k rows per partition move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
