"""Descriptive statistics: summaries, exact and approximate quantiles, correlations, histograms.

Exact quantiles never gather a column on one task. Values are first counted
per distinct value (so a value repeated on many rows costs one row), global
running counts over the distinct values give each value's span of ranks,
and only the few values at the wanted ranks reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals


def _unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(entries)).where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles: the p-quantile sits at 1-based rank 1 + p(n - 1).

    All columns are handled in one pass; the result maps each column to its
    quantiles in the order of ``probs`` (None for a column with no values).
    """
    values = _unpivot_values(df, columns)
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = {r["column"]: r["n"] for r in counts.groupBy("column").agg(F.sum("_cnt").alias("n")).collect()}
    start, offset = {}, 0
    for c in sorted(sizes):
        start[c] = offset
        offset += sizes[c]
    wanted: dict[str, list[tuple[float, int, int]]] = {}
    targets = []
    for c in columns:
        n = sizes.get(c, 0)
        wanted[c] = []
        for p in probs:
            if n == 0:
                continue
            h = 1.0 + p * (n - 1)
            lo, hi = int(math.floor(h)), int(math.ceil(h))
            wanted[c].append((h, lo, hi))
            targets += [(c, start[c] + lo), (c, start[c] + hi)]
    if not targets:
        return {c: [None] * len(probs) for c in columns}
    located = running_totals(counts, [("column", "asc"), ("value", "asc")], {"_pos": F.col("_cnt")})
    target_arr = F.array(*[F.lit(t).cast("long") for _, t in sorted(set(targets), key=lambda x: x[1])])
    first = F.col("_pos_through") - F.col("_cnt") + 1
    hits = located.select(
        "value", F.explode(F.filter(target_arr, lambda t: (t >= first) & (t <= F.col("_pos_through")))).alias("t")
    ).collect()
    at = {r["t"]: r["value"] for r in hits}
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if not wanted[c]:
            out[c] = [None] * len(probs)
            continue
        qs = []
        for h, lo, hi in wanted[c]:
            v_lo, v_hi = at[start[c] + lo], at[start[c] + hi]
            qs.append(v_lo + (h - lo) * (v_hi - v_lo))
        out[c] = qs
    return out


def summarize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: Spark type, non-null count, null count, min, quartiles, mean and max."""
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.avg(v).alias(f"m{i}"),
        ]
    row = df.agg(*aggs).first()
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    types = dict(df.dtypes)
    rows = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        rows.append((c, types[c], row[f"n{i}"], row[f"z{i}"], row[f"lo{i}"], q1, med, row[f"m{i}"], q3, row[f"hi{i}"]))
    schema = (
        "column string, type string, n bigint, n_null bigint, min double, q1 double, median double, "
        "mean double, q3 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def pairwise_correlation(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) over rows where both are non-null; r is NULL for n < 2 or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    n = F.count_if(both)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    r = F.when((n >= 2) & (F.stddev_samp(xs) > 0) & (F.stddev_samp(ys) > 0), r)
    return n, r


def histogram_counts(values: Column, lower: int, n_bins: int) -> Column:
    """Bin index for unit-width bins from ``lower``: right-closed, the first closed on both sides."""
    return F.least(F.greatest(F.ceil(values) - F.lit(lower) - 1, F.lit(0)), F.lit(n_bins - 1)).cast("long")
