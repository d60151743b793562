"""Byte-level byte-pair encoding and decoding, as SQL inside each task.

A word is a set of rows (position, token), one for each byte at first. A
recursive query joins neighbouring rows to the table of merges, lets every word
replace its leftmost pair of the lowest rank by one row, and goes on with the
words that still have a pair to merge. Decoding joins token rows to the
vocabulary and strings the pieces together in order.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from sys import byteorder
from tempfile import gettempdir

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import add_column, blocks, with_columns
from quarry.sources.storage import ship_package
from quarry.sources.tables import read_table

# Splits a text into the words that are encoded by themselves: English contractions; letters, digits or other
# signs with at most one space before them; white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK = 1 << 19  # characters of text, or tokens, that one query takes
KNOWN_WORDS = 400_000
LONG_WORD = 256

# Every round writes the remaining words anew, so a word's tokens are the rows of its last round.
MERGE_SQL = """
WITH RECURSIVE tokens(round, word, start, stop, id) AS (
    SELECT 0, word, start, start + 1, id FROM bytes
  UNION ALL
    SELECT round + 1, word, start,
           CASE WHEN start = merge_start THEN merge_stop ELSE stop END,
           CASE WHEN start = merge_start THEN merge_id ELSE id END
    FROM tokens JOIN (
        SELECT word, (least >> 48)::INT AS merge_id, ((least >> 24) & 16777215)::INT AS merge_start,
               (least & 16777215)::INT AS merge_stop
        FROM (SELECT l.word, min((m.id::UBIGINT << 48) + (l.start::UBIGINT << 24) + r.stop::UBIGINT) AS least
              FROM tokens l
              JOIN tokens r ON r.word = l.word AND r.start = l.stop
              JOIN merges m ON m.left_id = l.id AND m.right_id = r.id
              GROUP BY l.word)
    ) USING (word)
    WHERE start <= merge_start OR start >= merge_stop
)
SELECT word, id
FROM tokens JOIN (SELECT word, max(round) AS round FROM tokens GROUP BY word) USING (word, round)
ORDER BY word, start
"""

DECODE_SQL = """
SELECT row, unhex(string_agg(piece, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (id)
GROUP BY row
"""


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """(left_id, right_id, id) for every way to make a token out of two others."""
    rows = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.table([pa.array(column, pa.int32()) for column in columns], ["left_id", "right_id", "id"])


def open_database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """An in-memory database of one thread with these tables; what exceeds its memory goes to temporary files."""
    database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": gettempdir()})
    for name, table in tables.items():
        database.register("given", table).execute(f"CREATE TABLE {name} AS FROM given").unregister("given")
    return database


class WordEncoder(dict):
    """Token ids by word, as the bytes of 32-bit integers; ``learn`` adds words."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        super().__init__()
        self.ranks, self.database = ranks, open_database(merges=merges)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = {rank: len(token) for token, rank in ranks.items()}

    def learn(self, words: Iterable[str]) -> None:
        short = []
        for word in words:
            data = word.encode()
            if (rank := self.ranks.get(data)) is not None:
                self[word] = rank.to_bytes(4, byteorder)
            elif len(data) > LONG_WORD:
                self[word] = array("i", self.encode_long(data)).tobytes()
            else:
                short.append((word, data))
        self.update(zip((word for word, _ in short), self.encode([data for _, data in short])))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, by the recursive query."""
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        start = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self.database.register("bytes", pa.table({"word": word, "start": start.astype(np.int32), "id": ids}))
        found = self.database.execute(MERGE_SQL).fetchnumpy()
        ends = np.cumsum(np.bincount(found["word"], minlength=len(words))) * 4
        ids = found["id"].tobytes()
        return [ids[begin:end] for begin, end in pairwise([0, *ends.tolist()])]

    def encode_long(self, data: bytes) -> list[int]:
        """Encodes overlapping windows and joins them at tokens that both have in the same place.

        In a list joined this way all neighbours are also neighbours in the encoding of some window. A list of which
        that is true is the encoding of the whole. Windows grow until they meet.
        """
        width = LONG_WORD
        while True:
            windows = {start: data[start:start + width] for start in range(0, max(1, len(data) - width // 2), width // 2)}
            distinct, encoded = list(set(windows.values())), {}
            some = max(1, 64 * BLOCK // width**2)
            for i in range(0, len(distinct), some):
                encoded |= zip(distinct[i:i + some], self.encode(distinct[i:i + some]))
            joined = self.join((start, array("i", encoded[window])) for start, window in windows.items())
            if joined is not None:
                return joined
            width *= 4

    def join(self, windows: Iterable[tuple[int, array]]) -> list[int] | None:
        joined: list[tuple[int, int]] = []
        for start, ids in windows:
            tokens = list(zip(accumulate((self.size[i] for i in ids), initial=start), ids))
            if joined:
                overlap = joined[bisect_left(joined, (start, -1)):]
                common = min(set(overlap) & set(tokens), default=None)
                if common is None:
                    return None
                del joined[bisect_left(joined, common):]
                tokens = tokens[bisect_left(tokens, common):]
            joined += tokens
        return [i for _, i in joined]


@lru_cache(1)
def worker_encoder(shared: Broadcast) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that later tasks find most words known."""
    return WordEncoder(*shared.value)


def token_lists(texts: pa.Array, known: WordEncoder, split: Callable[[str], list[str]]) -> pa.ListArray:
    """The token ids of each text."""
    sizes, found = np.zeros(len(texts) + 1, np.int64), array("i")
    for parts in blocks(texts.to_pylist(), BLOCK):
        words = [split(part) for _, part in parts]
        known.learn({w for some in words for w in some if w not in known})
        for (row, _), some in zip(parts, words):
            before = len(found)
            found.frombytes(b"".join(map(known.__getitem__, some)))
            sizes[row + 1] += len(found) - before
        if len(known) > KNOWN_WORDS:
            known.clear()
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.frombuffer(found, np.int32)))


def open_vocabulary(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """A database that decodes: the bytes of each token, in hexadecimal digits."""
    return open_database(vocabulary=pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [p.hex() for p in ranks]}))


def token_bytes(lists: pa.ListArray, database: duckdb.DuckDBPyConnection) -> pa.Array:
    """What each list of token ids stands for."""
    row, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    found: list[list[bytes]] = [[] for _ in range(len(lists))]
    for at in range(0, len(flat), BLOCK):
        some = flat.slice(at, BLOCK)
        database.register("tokens", pa.table({"row": row.slice(at, BLOCK), "id": some, "place": np.arange(len(some), dtype=np.int32)}))
        for number, data in database.execute(DECODE_SQL).fetchall():
            found[number].append(data)
        database.unregister("tokens")
    return pa.array(map(b"".join, found), pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``, the token ids of the text column; null and empty texts have none.

    ``ranks`` must hold all single bytes. Special tokens are ordinary text. A column named ``ids`` is replaced. The
    vocabulary and its merges are broadcast; they are as large as the vocabulary's file.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        known, split = worker_encoder(shared), regex.compile(pattern).findall
        for texts in batches:
            yield token_lists(texts, known, split)

    return add_column(docs, "ids", ids.asNondeterministic(), text)


def decode(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``bytes``, what the token ids stand for; null and empty lists give no bytes. An unknown id is left out."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open_vocabulary(shared.value) as database:
            for lists in batches:
                yield token_bytes(lists, database)

    return add_column(rows, "bytes", bytes_of.asNondeterministic(), ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` and ``bytes``: the same as ``encode`` followed by ``decode``.

    Both happen in one Python process for each task, where the two operators in a row keep two of them in memory.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        known, split = worker_encoder(shared), regex.compile(pattern).findall
        with open_vocabulary(known.ranks) as database:
            for texts in batches:
                lists = token_lists(texts, known, split)
                yield pa.StructArray.from_arrays([lists, token_bytes(lists, database)], ["ids", "bytes"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"))
    found = packed.withColumn("found", both.asNondeterministic()(F.col("packed").getField(text)))
    return with_columns(found, "packed", ids=F.col("found.ids"), bytes=F.col("found.bytes"))


def document_byte_pairs(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of what they decode to.

    The vocabulary is a rank file of 50,256 tokens in the folder that TOKENIZER_DIR names, unless another is given.
    """
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
