"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; two documents are linked when few bits
differ. To find all such pairs without comparing all, each bit position gets a
random vector of ``radius`` + 1 bits, and every non-zero vector v gives one
table: its mask keeps the positions whose vector has an odd product with v.
Any ``radius`` positions span too little to meet every v, so for each pair
within the radius some mask keeps none of the differing bits, and the two
collide in its table. That is certain, not likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import pieces, row_digest, utf8
from quarry.llm.components import connected_components
from quarry.sources.storage import cut_lineage, ship_package
from quarry.sources.tables import read_table

SEED = 42
# Larger buckets are linked by shared midpoints, whose number grows with the bucket and not with its square.
LARGE_BUCKET = 20_000


def simhash(text: bytes, width: int = 4) -> int:
    """64-bit fingerprint: each bit is 1 if it is set in over half the hashes of the text's word runs."""
    words = text.lower().split()  # of bytes: lowers A to Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    first = ends[min(width, len(words)) - 1:].tolist()
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, first)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int, seed: int = 5) -> list[int]:
    """Masks of 64 bits such that for any ``radius`` positions one mask has none of them."""
    if radius == 0:
        return [2**64 - 1]
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (2 ** (radius + 1) - 1) + 1)
    return [sum(1 << i for i, x in enumerate(vectors.tolist()) if (x & v).bit_count() & 1) for v in range(1, 2 ** (radius + 1))]


def signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def forest(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all prints (unsigned) which chains of steps within the radius join, and no more than needed."""
    left, links = prints, []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                found = left[near]
                queue.extend(found)
                links.extend((at, x) for x in found)
                left = left[~near]
    return links


def link_buckets(batches: Iterator[pa.RecordBatch], radius: int, most: int = LARGE_BUCKET) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of (table, bucket, print), rows of a bucket following each other.

    A bucket of over ``most`` prints isn't held: its prints come out with a null partner.
    """

    def out(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        partner = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), partner], ["a", "b"])

    table, bucket, prints, large = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), None)
    for batch in _and_end(batches):
        if batch is not None:
            table = np.concatenate([table, batch.column(0).to_numpy()])
            bucket = np.concatenate([bucket, batch.column(1).to_numpy()])
            prints = np.concatenate([prints, batch.column(2).to_numpy().view(np.uint64)])
        if not len(prints):
            continue
        starts = np.concatenate([[0], np.flatnonzero((table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])) + 1])
        if large is not None and large != (table[0], bucket[0]):
            large = None
        sizes = np.diff(np.append(starts, len(prints)))
        whole = len(starts) if batch is None else len(starts) - 1  # the last bucket may go on
        begin = 0
        if large is not None and whole:
            yield out(prints[:sizes[0]])
            begin, large = 1, None
        ready, length = starts[begin:whole], sizes[begin:whole]
        two = ready[length == 2]
        near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius
        yield out(prints[two[near]], prints[two[near] + 1])
        for at, n in zip(ready[length > 2].tolist(), length[length > 2].tolist()):
            if n > most:
                yield out(prints[at:at + n])
            elif links := forest(prints[at:at + n], radius):
                a, b = np.array(links, np.uint64).T
                yield out(np.ascontiguousarray(a), np.ascontiguousarray(b))
        rest = starts[whole] if whole < len(starts) else len(prints)
        table, bucket, prints = table[rest:], bucket[rest:], prints[rest:]
        if len(prints) > most or large is not None and len(prints):
            yield out(prints)
            large = (table[0], bucket[0])
            table, bucket, prints = table[:0], bucket[:0], prints[:0]


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def midpoints(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """(middle, print) for every value at most ``reach`` bits from each print."""
    steps = {0}
    for _ in range(reach):
        steps |= {s ^ 1 << i for s in steps for i in range(64)}
    steps = np.array(sorted(steps), np.uint64)
    for batch in pieces(batches, 64):
        prints = batch.column(0).to_numpy().view(np.uint64)
        middle = (prints[:, None] ^ steps).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(middle.view(np.int64)), pa.array(np.repeat(prints, len(steps)).view(np.int64))],
                                         ["middle", "print"])


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all pairs of ``prints`` (distinct longs) at most ``radius`` bits apart.

    The radius must be even. Prints of a bucket are compared with each other
    where there are few. In a large bucket, two prints within the radius share
    a value that is half the radius from both, so each is linked to the
    smallest print around every such value: exact as well, and with work that
    grows with the number of prints, wherever they lie.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    ship_package(prints.sparkSession)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(signed(m)).alias("mask"))
                       for i, m in enumerate(covering_masks(radius))])
    filed = prints.select("print", F.explode(tables).alias("t")).select(
        F.col("t.table").cast("long").alias("table"), F.col("t.mask").bitwiseAND(F.col("print")).alias("bucket"), "print")
    found = cut_lineage(filed.repartition("table", "bucket").sortWithinPartitions("table", "bucket").mapInArrow(
        lambda batches: link_buckets(batches, radius), "a long, b long").distinct())
    around = found.where("b is null").select("a").mapInArrow(
        lambda batches: midpoints(batches, radius // 2), "middle long, print long")
    smallest = around.groupBy("middle").agg(F.min("print").alias("b"), F.max("print").alias("most")).where("b != most").select("middle", "b")
    return found.where("b is not null").unionByName(around.join(smallest, "middle").select(F.col("print").alias("a"), "b").where("a != b").distinct())


def add_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """The row as ``packed`` and the fingerprint of its text as the long ``print``; 0 for texts without words."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([signed(simhash(t, width)) for t in utf8(texts)], pa.int64())

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"), fingerprint("text").alias("print"))


def near_duplicate_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each document: the smallest doc_id among all that links lead to.

    Words are lower-cased in A to Z, and shingles have ``width`` words; a shorter text is one shingle.
    Null texts and texts without words have fingerprint 0 and are linked like any other.
    Repeated rows come out as often as they went in. A null doc_id counts for no group; if a group has no other, its component_id is null.
    """
    printed = cut_lineage(add_fingerprints(docs.select("doc_id", "text"), width).select(F.col("packed.doc_id").alias("doc_id"), "print"))
    classes = printed.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(classes.select("print"), radius))
    rooted = classes.join(roots, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return printed.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group: that with the smallest doc_id, a null coming last, then with the smallest row digest.

    Different texts under one doc_id, or under none, are different documents.
    """
    # The text has a hash of its own: the row's digest doesn't tell which of its columns is null.
    marks = {"doc_id": F.col("doc_id"), "digest": row_digest(docs), "text_hash": F.xxhash64("text")}
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), *marks)
    printed = add_fingerprints(docs.select("text", *[c.alias(name) for name, c in marks.items()]), width)
    classes = cut_lineage(printed.select("print", "packed.*").groupBy("print").agg(F.min(order).alias("first")))
    roots = connected_components(link_fingerprints(classes.select("print"), radius))
    rooted = classes.join(roots, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first"))
    first = rooted.select(*[F.col(f"first.{name}").alias(f"first_{name}") for name in marks])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"), *[c.alias(name) for name, c in marks.items()])
    same = [F.col(name).eqNullSafe(F.col(f"first_{name}")) for name in marks]
    return rows.join(first, same, "left_semi").dropDuplicates(list(marks)).select("packed.*")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
