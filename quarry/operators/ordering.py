"""Total-order sorting: equal-depth cut keys, range labels and range-partitioned writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals


def range_boundaries(df: DataFrame, key: str, n: int) -> list:
    """The ``n - 1`` equal-depth cut keys of ``key``: 0-based positions i*floor(m/n) of the m sorted keys.

    Keys are first counted per distinct value (a partial aggregate, so a key
    repeated on many rows costs one row), then global running counts over the
    distinct keys locate the positions. Only the ``n - 1`` cut keys reach the
    Spark driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    totals: dict = {}
    located = running_totals(counts, [(key, "asc")], {"_pos": F.col("_cnt")}, grand_totals=totals)
    m = totals.get("_pos", 0)
    step = m // n
    targets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(i * step).cast("long").alias("t")) for i in range(1, n)])
    first = F.col("_pos_through") - F.col("_cnt")
    hits = located.select(
        key, F.explode(F.filter(targets, lambda x: (x["t"] >= first) & (x["t"] < F.col("_pos_through")))).alias("hit")
    )
    rows = hits.select(F.col("hit.i").alias("i"), key).collect()
    by_i = {r["i"]: r[key] for r in rows}
    return [by_i[i] for i in range(1, n) if i in by_i]


def range_bucket(key: Column, boundaries: list) -> Column:
    """Index of the first boundary at or above ``key`` (upper bounds inclusive); past the last, the last bucket."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*[F.lit(b) for b in boundaries])
    return F.size(F.filter(bounds, lambda b: b < key)).cast("int")
