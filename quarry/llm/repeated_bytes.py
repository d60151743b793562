"""Removes long strings of bytes that occur more than once, by sorting suffixes column by column.

A suffix array of the whole collection would need all texts in one place. Equal
strings have equal anchors, though, at equal offsets. So segments around each
repeated anchor are laid below each other with their anchors aligned, and the
order of their suffixes is built one column at a time, from the right: each
round puts one more byte in front of every suffix. A stable sort by that byte
updates the order (the transform of the collection), and common prefixes of
neighbours follow from those of the round before. Neighbours that share enough
bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.anchors import common_runs, is_in, run_hashes, runs, window_anchors
from quarry.llm.common import chunks, utf8
from quarry.sources.storage import cut_lineage, ship_package
from quarry.sources.tables import read_table

LENGTH = 200
# Anchors are runs of 32 bytes.
DOUBLINGS = 5
CHUNK_BYTES = 2 << 20
# Segments sorted together. A single anchor's segments stay together, however many differ.
TOGETHER = 4000
SYMBOLS = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
SEGMENT = "anchor long, doc_id long, text_hash long, first long, n long, before int, body binary"
KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())


def byte_runs(text: bytes) -> np.ndarray:
    return run_hashes(SYMBOLS[np.frombuffer(text, np.uint8)], DOUBLINGS)


def cut_segments(text: bytes, common: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, its place, first start and number of starts of each segment of the text."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = byte_runs(text)
    anchors = window_anchors(hashes, length - (1 << DOUBLINGS) + 1, common)
    first = np.flatnonzero(np.append(True, np.diff(anchors)))
    return hashes[anchors[first]].view(np.int64), anchors[first], first, np.diff(np.append(first, len(anchors)))


def repeated_starts(bodies: list[bytes], before: np.ndarray, copies: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which starts of each segment begin a string that occurs elsewhere: a row for each body, a column for each start.

    ``before`` is the number of bytes in front of the anchor. A body that has copies repeats from its first start on.
    """
    sizes = np.array([len(b) for b in bodies])
    left = int(before.max())
    wide = int((sizes - before).max()) + left
    columns = np.zeros((wide, len(bodies)), np.int16)  # 0 where a segment has no byte
    for i, body in enumerate(bodies):
        at = left - before[i]
        columns[at:at + len(body), i] = np.frombuffer(body, np.uint8).astype(np.int16) + 1
    order, common = np.arange(len(bodies)), np.zeros(len(bodies) + 1, np.int32)
    found = np.zeros((len(bodies), length), bool)
    for column in range(wide - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        shared = np.zeros(len(bodies) + 1, np.int32)
        if len(bodies) > 1:
            ranges = np.stack([moved[:-1] + 1, moved[1:] + 1], 1).ravel()
            least = np.minimum.reduceat(common, ranges)[::2]
            shared[1:-1] = np.where((symbols[1:] == symbols[:-1]) & (symbols[1:] > 0), least + 1, 0)
        order, common = order[moved], shared
        start = column - (left - before[order])
        inside = (start >= 0) & (start <= sizes[order] - length)
        repeat = inside & ((np.maximum(common[:-1], common[1:]) >= length) | (copies[order] > 1))
        found[order[repeat], start[repeat]] = True
    return found


def take_segments(rows: list[tuple], common: np.ndarray, length: int = LENGTH) -> list[tuple]:
    """Segments around repeated anchors, for the rows (doc_id, text_hash, anchors, text) of a chunk.

    Segments that are equal repeat from end to end. They come out as settled, joined to stretches without a body and
    with an anchor that spreads them, and one more segment stands for them all, without a text_hash.
    """
    places: dict[tuple[int, int, bytes], list[tuple[int, int, int]]] = {}
    for doc, text_hash, anchors, text in rows:
        keys, place, first, count = cut_segments(text, common, length)
        for i in np.flatnonzero(is_in(keys, np.sort(np.array(anchors, np.int64)))).tolist():
            a, n = int(first[i]), int(count[i])
            places.setdefault((int(keys[i]), int(place[i]) - a, text[a:a + n + length - 1]), []).append((doc, text_hash, a))
    out, settled = [], {}
    for (anchor, before, body), found in places.items():
        n = len(body) - length + 1
        if len(found) == 1:
            out.append((anchor, *found[0], n, before, body))
        else:
            out.append((anchor, None, None, 0, n, before, body))
            for doc, text_hash, first in found:
                settled.setdefault((doc, text_hash), []).append(np.arange(first, first + n))
    for spread, ((doc, text_hash), starts) in enumerate(settled.items()):
        out.extend((text_hash ^ spread, doc, text_hash, a, b - a, 0, None) for a, b in runs(np.concatenate(starts), 1))
    return out


def sort_segments(batches: Iterator[pa.RecordBatch], length: int = LENGTH) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_hash, first, n) of repeated strings among segments sorted by anchor."""
    distinct: dict[tuple[int, bytes], int] = {}
    copies: list[int] = []
    places: list[tuple[int, int, int, int]] = []

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_hash", "first", "n"])

    def solve() -> pa.RecordBatch:
        found = repeated_starts([b for _, b in distinct], np.array([b for b, _ in distinct]), np.array(copies), length)
        stretches = [runs(np.flatnonzero(f), 1) for f in found]
        rows = [(doc, text_hash, first + a, b - a) for doc, text_hash, first, i in places for a, b in stretches[i]]
        for held in (distinct, copies, places):
            held.clear()
        return out(rows)

    last = None
    for batch in batches:
        settled = []
        for anchor, doc, text_hash, first, n, before, body in zip(*(c.to_pylist() for c in batch.columns)):
            if body is None:
                settled.append((doc, text_hash, first, n))
                continue
            if anchor != last and len(distinct) >= TOGETHER:
                yield solve()
            last = anchor
            i = distinct.setdefault((before, body), len(distinct))
            if i == len(copies):
                copies.append(0)
            copies[i] += 1 if text_hash is not None else 2
            if text_hash is not None:
                places.append((doc, text_hash, first, i))
        yield out(settled)
    if distinct:
        yield solve()


def join_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with what was ``found`` for its doc_id (of) and the hash of its text (of_text), or nulls.

    Spark shuffles the texts once for all joins made here: they have the same left side, unfiltered, and the same keys.
    """
    return docs.select("doc_id", "text").join(
        found, (F.xxhash64("text") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of")), "left")


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_hash, first, n): from byte ``first`` on, ``n`` strings of ``length`` bytes each occur elsewhere, too."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= length)
    common = common_runs(texts.select("text"), lambda found: map(byte_runs, found), CHUNK_BYTES)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, CHUNK_BYTES):
            keys = [cut_segments(text, common, length)[0] for *_, text in rows]
            sizes = [len(k) for k in keys]
            owner = np.repeat(np.arange(len(rows)), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), *(pa.array([r[i] for r in rows], pa.int64()).take(pa.array(owner)) for i in range(2))],
                ["anchor", "doc_id", "text_hash"])

    listed = cut_lineage(texts.mapInArrow(list_anchors, "anchor long, doc_id long, text_hash long"))
    repeated = cut_lineage(listed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    wanted = listed.join(repeated, "anchor").groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.collect_set("anchor").alias("anchors"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, CHUNK_BYTES):
            if taken := take_segments([r for r in rows if r[2]], common, length):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*taken), KINDS)],
                                                 ["anchor", "doc_id", "text_hash", "first", "n", "before", "body"])

    taken = join_texts(docs, wanted).select(F.col("doc_id").cast("long"), "of_text", "anchors", "text").mapInArrow(take, SEGMENT)
    return taken.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: sort_segments(batches, length), "doc_id long, text_hash long, first long, n long")


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each document; ``kept`` is what no repeated string covers.

    Texts are UTF-8 bytes; what is kept may begin or end inside a character. Null and empty texts, and those shorter than
    ``length``, lose nothing. A repeated row is another document of the same text, so all its long strings go; so it is
    for rows without doc_id. doc_id is an integer; ``length`` is at least 32. Other columns are left out.
    """
    repeats = find_repeats(docs, length).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.collect_list(F.struct("first", "n")).alias("repeats"))

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(utf8(texts), repeats.to_pylist()):
            starts = [np.arange(f["first"], f["first"] + f["n"]) for f in found or []]
            spans, kept, at = runs(np.concatenate(starts), length) if starts else [], [], 0
            for begin, end in spans:
                kept.append(text[at:begin])
                at = end
            kept = b"".join([*kept, text[at:]])
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans), "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return join_texts(docs, repeats).select("doc_id", remove("text", "repeats").alias("r")).select("doc_id", "r.*")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return drop_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
