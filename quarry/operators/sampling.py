"""Seeded random splits, folds and bootstrap weights that do not depend on partitioning.

Every random draw is a hash of (seed, purpose, row id), so the same seed
gives the same result however the rows are split into partitions or ordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 16
_COLLECT_LIMIT = 1024


def row_hash(seed: int, purpose: str, *ids: Column) -> Column:
    """A 64-bit hash of (seed, purpose, ids)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *ids)


def hash_cut(n: int, size: int) -> int:
    """The 64-bit hash at or below which about ``size`` of ``n`` distinct hashes lie; with fewer, the largest hash.

    A sample drawn by this cut has the same rows and the same size however the input is partitioned.
    """
    return 2**63 - 1 if n <= size else 2**64 * size // n - 2**63


def assign_folds(df: DataFrame, id_col: str, k: int = 10, seed: int = 1, name: str = "fold") -> DataFrame:
    """An independent uniform fold in 1..k for each row."""
    return df.withColumn(name, (F.pmod(row_hash(seed, "fold", F.col(id_col)), F.lit(k)) + 1).cast("int"))


def _cutoff(df: DataFrame, key: str, id_col: str, k: int) -> tuple[int, int] | None:
    """The (key, id) of the k-th row in (key, id) order, k >= 1.

    Narrows the candidates 16 bits of the 64-bit key at a time: each round
    counts rows per bucket (a tiny aggregate), keeps the bucket holding the
    k-th row and continues inside it, until the few remaining rows are read.
    """
    lo_shift = 64
    cand = df.select(key, id_col)
    prefix_filter = None
    while True:
        n = cand.count() if prefix_filter is None else cand.where(prefix_filter).count()
        current = cand if prefix_filter is None else cand.where(prefix_filter)
        if n <= _COLLECT_LIMIT or lo_shift == 0:
            rows = sorted((r[key], r[id_col]) for r in current.collect())
            return rows[k - 1] if 0 < k <= len(rows) else None
        lo_shift -= _BUCKET_BITS
        bucket = F.shiftright(F.col(key), lo_shift)
        counts = sorted((r["b"], r["c"]) for r in current.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect())
        seen = 0
        for b, c in counts:
            if seen + c >= k:
                k -= seen
                chosen = b
                break
            seen += c
        cond = F.shiftright(F.col(key), lo_shift) == F.lit(chosen)
        prefix_filter = cond if prefix_filter is None else (prefix_filter & cond)


def exact_split(df: DataFrame, id_col: str, train_size: int, seed: int = 1, name: str = "split") -> DataFrame:
    """Label exactly ``train_size`` rows 'train' (the smallest hashes) and the rest 'test'."""
    keyed = df.withColumn("_h", row_hash(seed, "split", F.col(id_col)))
    if train_size <= 0:
        return keyed.withColumn(name, F.lit("test")).drop("_h")
    cut = _cutoff(keyed, "_h", id_col, train_size)
    if cut is None:
        return keyed.withColumn(name, F.lit("train")).drop("_h")
    h, i = cut
    in_train = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(id_col) <= F.lit(i)))
    return keyed.withColumn(name, F.when(in_train, "train").otherwise("test")).drop("_h")


def bootstrap_replicate_means(df: DataFrame, value: str, replicates: int, seed: int = 1) -> DataFrame:
    """Mean of ``value`` in each Poisson-bootstrap replicate.

    Rows with equal values need no weights of their own: the sum of n Poisson(1) weights is one Poisson(n) draw. So each
    distinct value gets one draw for each replicate, seeded by the value, and a task returns one row for each replicate.
    Values become integers of up to 40 bits, scaled to the largest magnitude, and their upper and lower halves are
    summed apart. The sums are exact for up to 2^38 rows, so the result does not depend on partitioning.
    """
    rows = df.where(F.col(value).isNotNull())
    top = float(rows.agg(F.max(F.abs(F.col(value).cast("double")))).first()[0] or 0.0)
    scale, half = 2.0**40 / top if top > 0 else 1.0, 1 << 20
    counts = rows.groupBy(F.rint(F.col(value).cast("double") * F.lit(scale)).cast("long").alias("x")).count()
    keyed = counts.select("x", "count", row_hash(seed, "boot", F.col("x")).alias("key"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, replicates), np.int64)
        for batch in batches:
            for x, n, key in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.random.Generator(np.random.Philox(key=key % 2**64)).poisson(n, replicates)
                sums += np.array([[x // half], [x % half], [1]]) * weights
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(1, replicates + 1), pa.int32()), *map(pa.array, sums)], ["replicate", "high", "low", "n"])

    sums = keyed.mapInArrow(draw, "replicate int, high long, low long, n long").groupBy("replicate").agg(
        (F.sum("high") * F.lit(float(half)) + F.sum("low")).alias("sx"), F.sum("n").alias("n"))
    return sums.select("replicate", F.try_divide(F.col("sx") / F.lit(scale), F.col("n").cast("double")).alias("mean"))
