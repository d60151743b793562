"""Word-piece counts of texts in one pass over each word, without building the pieces.

Greedy word-piece splitting takes the longest piece of the vocabulary at every
position. The usual way tries shorter and shorter pieces and starts again
behind each. Here the vocabulary is a trie with failure links: where the next
byte doesn't fit, a link leads to the node for what remains after the pieces
that are certain by then, and carries their number. Each byte moves down once.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import utf8
from quarry.sources.storage import ship_package
from quarry.sources.tables import read_table

WORD_START = "▁".encode()
CACHED_WORDS = 500_000


class PieceCounter(dict):
    """Pieces of a word, by word; a word not seen yet runs through the automaton."""

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.down: dict[int, int] = {}
        ends, depth_first = [False], [(0, 0, 0)]
        for piece in {bytes([b]) for b in range(256)} | set(pieces):
            node = 0
            for byte in piece:
                child = self.down.get(node << 8 | byte)
                if child is None:
                    child = self.down[node << 8 | byte] = len(ends)
                    ends.append(False)
                    depth_first.append((child, node, byte))
                node = child
            ends[node] = True
        below: dict[int, list[tuple[int, int]]] = {}
        for child, node, byte in depth_first[1:]:
            below.setdefault(node, []).append((child, byte))
        self.link, self.popped = [0] * len(ends), [0] * len(ends)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for child, byte in below.get(node, ()):
                queue.append(child)
                if ends[child]:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                count, at = self.popped[node], self.link[node]
                while (further := self.down.get(at << 8 | byte)) is None:
                    count, at = count + self.popped[at], self.link[at]
                self.link[child], self.popped[child] = further, count
        self.start = 0
        for byte in WORD_START:
            self.start = self.down[self.start << 8 | byte]

    def __missing__(self, word: bytes) -> int:
        down, link, popped, node, count = self.down, self.link, self.popped, self.start, 0
        for byte in word:
            while (child := down.get(node << 8 | byte)) is None:
                count += popped[node]
                node = link[node]
            node = child
        while node:
            count += popped[node]
            node = link[node]
        self[word] = count
        return count


def read_pieces(model_file: str) -> list[bytes]:
    """The ordinary pieces of a SentencePiece vocabulary file; a word's first piece starts with U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i).encode() for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_pieces(docs: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` to every row.

    Every byte counts as a piece, so each text can be split; pieces made of
    several bytes win over them. Pieces never cross words. Null and empty texts
    have 0 of both. The vocabulary is broadcast: it is as large as its file.
    Columns of the same names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("struct<n_words: long, n_pieces: long>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary.value)
        for texts in batches:
            words, found = [], []
            for t in utf8(texts):
                split = t.split()
                words.append(len(split))
                found.append(sum(map(counter.__getitem__, split)))
                if len(counter) > CACHED_WORDS:
                    counter.clear()
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(found, pa.int64())], ["n_words", "n_pieces"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"))
    measured = packed.withColumn("found", measure.asNondeterministic()(F.col("packed").getField(text)))
    return measured.select(
        *[F.col("packed").getField(c).alias(c) for c in docs.columns if c.lower() not in ("n_words", "n_pieces")],
        "found.n_words", "found.n_pieces")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by a public vocabulary of 32,000 pieces."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_pieces(docs, read_pieces(model_file)).select("doc_id", "n_words", "n_pieces")
