"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def argmax_by(score: Column, item: Column) -> Column:
    """Aggregate: the item with the highest score, ties to the smaller item; NULL scores never win.

    Expressed as the minimum of ``(-score, item)`` so that it merges across
    partitions like any other partial aggregate.
    """
    return F.min(F.when(score.isNotNull(), F.struct((-score).alias("neg_score"), item.alias("item"))))


def replace_where(df: DataFrame, col: str, predicate: Column, value) -> DataFrame:
    """Overwrite ``col`` with ``value`` where ``predicate`` holds."""
    return df.withColumn(col, F.when(predicate, F.lit(value)).otherwise(F.col(col)))
