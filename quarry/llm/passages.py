"""Removes passages of words that an earlier document has, by relative Lempel-Ziv parsing.

The collection is its own reference, indexed in blocks. A chunk of neighbouring
documents is the first block that they are parsed against. What it doesn't
settle goes on to blocks that hold all passages with one anchor, in order of
doc_id; these are all blocks that can hold a match. A factor begins with the
first window found in an earlier document and runs on as far as windows are
found. Within a factor every window is looked up, also those across the border
of two matches, so what a factor covers doesn't depend on which earlier
document the match came from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.anchors import PLACE, common_runs, run_hashes, runs, window_anchors
from quarry.llm.common import chunks, utf8
from quarry.llm.decontamination import shingles
from quarry.sources.storage import ship_package
from quarry.sources.tables import read_table

WINDOW = 13
# Anchors are runs of 4 words.
DOUBLINGS = 2
CHUNK_BYTES = 4 << 20
# Bytes kept of a window's hash; its block adds the 64 bits of the anchor.
HASH_BYTES = 6
FACTOR = "doc_id long, text_hash int, first long, n long"
FACTOR_KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.int64())


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def parse_chunk(rows: list[tuple[int, int, bytes]], common: np.ndarray, window: int = WINDOW) -> pa.RecordBatch | None:
    """Segments (anchor, doc_id, text_hash, first, windows) of the rows (doc_id, text_hash, text).

    ``text_hash`` tells apart texts that share a doc_id.
    Windows of a segment share an anchor. ``windows`` has their hashes, or is empty where an earlier document of the
    chunk has them all: then the segment is a factor, and its anchor holds their number below 32 bits that spread such rows.
    """
    rows = sorted(rows, key=lambda r: r[0])
    lists = [word_hashes(text) for *_, text in rows]
    hashes = np.concatenate(lists)
    if len(hashes) < window:
        return None
    sizes = np.array([len(x) for x in lists])
    owner, begins = np.repeat(np.arange(len(rows)), sizes), np.cumsum(sizes) - sizes
    at = np.flatnonzero(owner[:len(owner) - window + 1] == owner[window - 1:])  # windows inside one document
    if not len(at):
        return None
    ids = np.array([r[0] for r in rows], np.int64)
    owner, windows = owner[at], shingles(hashes, window)[at]
    _, earliest, same = np.unique(windows, return_index=True, return_inverse=True)
    settled = ids[owner[earliest[same]]] < ids[owner]
    short = run_hashes(hashes, DOUBLINGS)
    anchors = window_anchors(short, window - (1 << DOUBLINGS) + 1, common)[at]
    apart = (np.diff(at) > 1) | (settled[1:] != settled[:-1]) | (np.diff(anchors) != 0) & ~settled[1:]
    first = np.flatnonzero(np.append(True, apart))
    n = np.diff(np.append(first, len(at)))
    ends = np.cumsum(np.where(settled[first], 0, n)) * HASH_BYTES
    data = windows[~settled].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])
    spread = (windows[first] ^ ids[owner[first]].astype(np.uint64)) & ~PLACE | n.astype(np.uint64)
    keys = np.where(settled[first], spread, short[anchors[first]])
    owner = owner[first]
    text_hashes = np.array([r[1] for r in rows], np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(ids[owner]), pa.array(text_hashes[owner]),
         pa.array((at[first] - begins[owner]).astype(np.int32)), packed], ["anchor", "doc_id", "text_hash", "first", "windows"])


def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors among segments sorted by anchor and doc_id.

    Of a block only the distinct windows are held, each with the smallest doc_id.
    """
    anchor, block = None, {}
    for batch in batches:
        found = []
        for key, doc, text_hash, first, windows in zip(*(c.to_pylist() for c in batch.columns)):
            if not windows:
                found.append((doc, text_hash, first, key & int(PLACE)))
                continue
            n = len(windows) // HASH_BYTES
            if key != anchor:
                anchor, block = key, {}
            begin = None
            for i in range(n):
                earliest = block.setdefault(windows[i * HASH_BYTES:(i + 1) * HASH_BYTES], doc)
                if earliest < doc:
                    begin = i if begin is None else begin
                elif begin is not None:
                    found.append((doc, text_hash, first + begin, i - begin))
                    begin = None
            if begin is not None:
                found.append((doc, text_hash, first + begin, n - begin))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), FACTOR_KINDS)], ["doc_id", "text_hash", "first", "n"])


def find_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, first, n): ``n`` windows from word ``first`` on also start in a document with a smaller doc_id."""
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text")
    common = common_runs(texts.select("text"), lambda found: (run_hashes(h, DOUBLINGS) for h in map(word_hashes, found) if len(h) >= window),
                         CHUNK_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, CHUNK_BYTES):
            if (parsed := parse_chunk(rows, common, window)) is not None:
                yield parsed

    cuts = texts.mapInArrow(cut, "anchor long, doc_id long, text_hash int, first int, windows binary")
    return cuts.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(parse_blocks, FACTOR)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, spans, kept_text) for each document.

    ``spans`` lists what goes as (first word, end); ``kept_text`` is the rest joined by spaces. A document of under
    ``window`` words, a null or an empty text loses nothing. Rows with one doc_id never remove each other's words, and a
    row without doc_id stays whole. doc_id is an integer; ``window`` is at least 4. Other columns are left out.
    """
    factors = find_factors(docs, window).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "n")).alias("factors"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, spans: array<struct<first: long, end: long>>, kept_text: binary>")
    def remove(texts: pa.Array, factors: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(utf8(texts), factors.to_pylist()):
            words, kept, at = text.split(), [], 0
            starts = [np.arange(f["first"], f["first"] + f["n"]) for f in found or []]
            spans = runs(np.concatenate(starts), window) if starts else []
            for begin, end in spans:
                kept += words[at:begin]
                at = end
            kept += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": b" ".join(kept),
                        "spans": [{"first": a, "end": b} for a, b in spans]})
        span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", span), ("kept_text", pa.binary())]))

    keyed = docs.select("doc_id", F.hash("text").alias("text_hash"), "text")
    return keyed.join(factors, ["doc_id", "text_hash"], "left").select("doc_id", remove("text", "factors").alias("r")).select("doc_id", "r.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages that earlier documents have."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
