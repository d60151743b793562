"""Reproducible shuffle of a whole table into shards of equal row counts.

Every row gets a global number. A Feistel network permutes the numbers: it is
a bijection on a power of four, and numbers that land outside the table walk
on through the network until they land inside, which keeps it a bijection on
the table. The new number modulo the shard count is the shard, the quotient is
the slot. Any row's place can therefore be computed from its number alone, and
no data is sorted by a random key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import row_digest, with_columns
from quarry.sources.storage import ship_package
from quarry.sources.tables import read_table

ROUNDS = 4


def permute(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where each of the numbers 0 to ``total`` - 1 goes in the seeded permutation."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64((seed * 0x9E3779B97F4A7C15 + (i + 1) * 0xD1B54A32D192ED03) % 2**64) for i in range(ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            mixed = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, buckets: int = 1024) -> tuple[DataFrame, int]:
    """Columns ``packed`` (the row) and ``number`` (0, 1, 2, ... over the whole table), and the row count.

    Rows fall into buckets by a hash of their content and are numbered inside
    their bucket, so the numbers depend on the content alone and not on files,
    partitions or the cluster. Rows that are equal in every column are
    interchangeable and get neighbouring numbers.
    """
    digest = row_digest(df)
    counts = {r["bucket"]: r["count"] for r in
              df.select(F.pmod(digest, F.lit(buckets)).alias("bucket")).groupBy("bucket").count().collect()}
    before, total = [], 0
    for bucket in range(buckets):
        before.append(total)
        total += counts.get(bucket, 0)
    starts = F.array(*[F.lit(x).cast("long") for x in before])
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("packed"), digest.alias("digest"))
    packed = packed.withColumn("bucket", F.pmod("digest", F.lit(buckets)).cast("int"))
    inside = F.row_number().over(Window.partitionBy("bucket").orderBy("digest"))
    return packed.select("packed", (F.get(starts, F.col("bucket")) + inside - 1).alias("number")), total


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... inside the shard) to every row.

    Row counts of shards differ by one at most. Nulls and empty texts are
    content like any other; repeated rows each get a place of their own; an
    empty table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ship_package(docs.sparkSession)
    numbered, total = number_rows(docs)

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, seed))

    placed = numbered.select("packed", place("number").alias("place"))
    return with_columns(placed, "packed", shard=(F.col("place") % shards).cast("int"),
                        slot=F.floor(F.col("place") / F.lit(shards)).cast("long"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
