"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import cut_lineage


def frequent_items(df: DataFrame, item: str, support: float) -> DataFrame:
    """(item, n_est) for every item whose share of the rows with an item is at least ``support``.

    The counts are exact. They merge before rows move, so a frequent item costs one row for each task.
    """
    counts = cut_lineage(df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count("*").alias("n_est")))
    total = counts.agg(F.coalesce(F.sum("n_est"), F.lit(0))).first()[0]
    return counts.where(F.col("n_est") >= F.lit(support * total))


def approx_percentiles(values: Column, probs: list[float], accuracy: int = 10000) -> Column:
    """Percentile sketch (Greenwald-Khanna): each result is a data value with rank error <= n/accuracy."""
    return F.percentile_approx(values, probs, accuracy)
