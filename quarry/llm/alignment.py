"""Aligns the tokens of two tokenizers, and counts which of them go together.

Both tokenizers cut the same bytes. Where both end a token, a group ends;
tokens that share a byte are linked. How often two tokens are linked in the
whole collection tells whether a link is one of the usual ones.

There are about as many links as tokens, so they are counted outside memory.
Each task sorts the links of its documents and writes them as compressed runs,
split by the second tokenizer's id. A merge of the runs, kept in order by a
heap, meets all entries of a pair together, and all pairs of one id of the
second tokenizer one after another, which yields each id's highest count. Then
the counts go back to the runs, and from there to the documents.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.common import blocks
from quarry.sources.storage import cut_lineage, job_folder, ship_package
from quarry.sources.tables import read_table

# Both tokenizers start a new token at a space behind a visible character.
CUT = re.compile(r"(?<=\S)(?= )")

BLOCK = 1 << 20  # characters of text handled at a time
KNOWN_WORDS = 400_000
SPLITS = 16  # parts of each run, by the second tokenizer's id
RUN_RECORDS = 1 << 21
RUN_DOCUMENTS = 1 << 17  # bounds the scores that a task holds, however short the texts
PLACE_BITS = 22  # a run has fewer documents than this many bits can number
FAN_IN = 256  # runs merged at a time

SPILLED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups string,"
           " split int, run long, rows binary, records binary, times binary, pairs binary, totals binary")


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; all first bytes come first, which suits small numbers."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def expand(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def squeeze_sorted(numbers: np.ndarray) -> bytes:
    return squeeze(np.diff(numbers, prepend=0))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data))


def byte_characters() -> dict[str, int]:
    """The bytes behind the characters of a byte-level vocabulary.

    Visible characters of Latin-1 stand for their own byte; the other bytes in turn have the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordAligner(dict):
    """What is known of a word: its groups as text, its links as numbers, and how many first tokens it has.

    A word is None if the tokens of either tokenizer don't spell it. A link is numbered so that the numbers are in order
    of the second tokenizer's ids within each split.
    """

    def __init__(self, tokenizer: str, model: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        self.space = self.second.piece_to_id("▁")
        code = byte_characters()
        self.first_bytes = {i: bytes(code[c] for c in token if c in code) for token, i in self.first.get_vocab().items()}
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else b"" if self.second.is_control(i) or self.second.is_unknown(i)
            else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.width = max(self.first_bytes) + 1
        self.share = -(-len(self.second_bytes) // SPLITS)

    def learn(self, words: Iterable[str]) -> None:
        words = list(words)
        encoded = self.first.encode_batch_fast(words, add_special_tokens=False)
        for word, a, b in zip(words, encoded, self.second.encode([w[1:] for w in words], num_threads=1)):
            self[word] = self.align(word.encode(), a.ids, b or [self.space])

    def align(self, word: bytes, a: list[int], b: list[int]) -> tuple[str, bytes, int] | None:
        spelled_a, spelled_b = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(spelled_a) != word or b"".join(spelled_b) != word:
            return None
        ends_a, ends_b = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b)))
        groups, links, i, j, group_i, group_j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append((b[j] % SPLITS * self.share + b[j] // SPLITS) * self.width + a[i])
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[group_i:i]))}|{','.join(map(str, b[group_j:j]))}")
                group_i, group_j = i, j
        return ";".join(groups), np.array(links, np.int64).tobytes(), len(a)


@lru_cache(1)
def worker_aligner(shared: Broadcast) -> WordAligner:
    """One aligner for all tasks of a worker process, so that later tasks find most words known."""
    return WordAligner(*shared.value)


class Run:
    """Links of some documents, sorted and compressed when there are many."""

    def __init__(self):
        self.pairs, self.times, self.rows, self.held = [], [], [], 0

    def add(self, row: int, pairs: np.ndarray, times: np.ndarray) -> None:
        self.pairs.append(pairs << PLACE_BITS | len(self.rows))
        self.times.append(times)
        self.rows.append(row)
        self.held += len(pairs)

    def write(self, run: int, links_in_split: int) -> Iterator[dict]:
        """One row for each split: (link, document) records with their times, and the run's total for each link."""
        records = np.concatenate(self.pairs)
        order = np.argsort(records)
        records, times = records[order], np.concatenate(self.times)[order]
        rows = squeeze_sorted(np.array(self.rows))
        cuts = np.searchsorted(records, (np.arange(SPLITS + 1) * links_in_split) << PLACE_BITS)
        for split, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
            if begin < end:
                some, n = records[begin:end], times[begin:end]
                pairs = some >> PLACE_BITS
                first = np.flatnonzero(np.diff(pairs, prepend=-1))
                yield {"split": split, "run": run, "rows": rows, "records": squeeze_sorted(some), "times": squeeze(n),
                       "pairs": squeeze_sorted(pairs[first]), "totals": squeeze(np.add.reduceat(n, first))}
        self.__init__()


def spill_links(docs: DataFrame, tokenizer_file: str, model_file: str) -> tuple[DataFrame, int]:
    """Rows of two kinds: a document with its alignment, its other columns packed, or a part of a run of links.

    The number beside them is the range of link numbers that each token of the second tokenizer has.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as tokenizer, open(model_file, "rb") as model:
        files = tokenizer.read(), model.read()
    shared, width = spark.sparkContext.broadcast(files), WordAligner(*files).width
    packed = F.struct(F.lit(0).alias("0"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    given = docs.select(packed.alias("packed"), "text")
    out = T.StructType([T.StructField("packed", given.schema["packed"].dataType), *T.StructType.fromDDL(SPILLED)])
    schema = to_arrow_schema(out)

    def batch(rows: list[dict], packed: pa.Array | None) -> pa.RecordBatch:
        columns = [pa.array([r.get(f.name) for r in rows], f.type) for f in list(schema)[1:]]
        packed = pa.nulls(len(rows), schema.field(0).type) if packed is None else packed.cast(schema.field(0).type)
        return pa.RecordBatch.from_arrays([packed, *columns], schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, run, runs, total = worker_aligner(shared), Run(), 0, 0
        base = TaskContext.get().partitionId() << 40
        for given in batches:
            packed, texts = given.column(0), given.column(1).to_pylist()
            rows, held, sent = [], 0, 0
            for number, words in documents(known, texts):
                row = {"row": base | total, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": ""}
                if words:
                    groups, pairs, times, n_a = words
                    n_groups, n_links = groups.count(";") + 1, int(times.sum())
                    row |= {"n_a": n_a, "n_b": n_links + n_groups - n_a, "n_groups": n_groups, "n_links": n_links, "groups": groups}
                    run.add(base | total, pairs, times)
                    held += len(groups)
                total += 1
                rows.append(row)
                if held > 8 << 20 or number == len(texts) - 1:
                    yield batch(rows, packed.slice(sent, len(rows)))
                    rows, held, sent = [], 0, sent + len(rows)
                if run.held >= RUN_RECORDS or len(run.rows) >= RUN_DOCUMENTS:
                    yield batch(list(run.write(base | runs, known.share * known.width)), None)
                    runs += 1
        if run.held:
            yield batch(list(run.write(base | runs, known.share * known.width)), None)

    return given.mapInArrow(align, out), width


def documents(known: WordAligner, texts: list[str | None]) -> Iterator[tuple[int, tuple | None]]:
    """For each text in turn its groups, distinct links, their times and the number of first tokens; None without tokens."""
    done, groups, links, n_a, whole = 0, [], [], 0, True

    def finish() -> tuple | None:
        if not (whole and groups):
            return None
        pairs, times = (np.concatenate(x) for x in zip(*links))
        return ";".join(groups), pairs, times, n_a

    for parts in blocks((" " + t if t else None for t in texts), BLOCK):
        words = [CUT.split(part) for _, part in parts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        known.learn({w for some in words for w in some if w not in known})
        for (number, _), some in zip(parts, words):
            while done < number:
                yield done, finish()
                done, groups, links, n_a, whole = done + 1, [], [], 0, True
            found = [known[w] for w in some]
            if None in found:
                whole = False
            if whole:
                spelled, numbers, sizes = zip(*found)
                groups.append(";".join(spelled))
                links.append(np.unique(np.frombuffer(b"".join(numbers), np.int64), return_counts=True))
                n_a += sum(sizes)
    while done < len(texts):
        yield done, finish()
        done, groups, links, n_a, whole = done + 1, [], [], 0, True


def merge_runs(table: pa.Table) -> pa.Table:
    """One run of links and totals from those of many runs of one split."""

    def entries(pairs: bytes, totals: bytes) -> Iterator[tuple[int, int]]:
        pairs, totals = expand_sorted(pairs), expand(totals)
        for at in range(0, len(pairs), 4096):
            yield from zip(pairs[at:at + 4096].tolist(), totals[at:at + 4096].tolist())

    runs = [entries(p, t) for p, t in zip(table["pairs"].to_pylist(), table["totals"].to_pylist())]
    pairs, totals = [], []
    for pair, same in groupby(heapq.merge(*runs), itemgetter(0)):
        pairs.append(pair)
        totals.append(sum(map(itemgetter(1), same)))
    return pa.table({"split": table["split"].slice(0, 1), "run": table["part"].slice(0, 1),
                     "pairs": [squeeze_sorted(np.array(pairs, np.int64))], "totals": [squeeze(np.array(totals, np.int64))]})


def count_links(runs: DataFrame) -> DataFrame:
    """For each split one row with all its pairs and their totals, merged from at most 256 runs at a time."""
    runs = runs.select("split", "run", "pairs", "totals")
    place = F.row_number().over(Window.partitionBy("split").orderBy("run")) - 1
    while True:
        parts = runs.withColumn("part", F.floor(place / FAN_IN).cast("long"))
        runs = cut_lineage(parts.groupBy("split", "part").applyInArrow(merge_runs, "split int, run long, pairs binary, totals binary"))
        if not runs.where("run > 0").head(1):
            return runs.drop("run")


def send_back(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """(row, n_best, count_sum) of the documents in some whole runs, given the totals of every split."""
    scores = {None: np.empty((3, 0), np.int64)}  # a task may have no run
    for split, width, pairs, counts in zip(*(totals[c].to_pylist() for c in ("split", "width", "pairs", "totals"))):
        pairs, counts = expand_sorted(pairs), expand(counts)
        first = np.flatnonzero(np.diff(pairs // width, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
        parts = runs.filter(pc.equal(runs["split"], split))
        for run, rows, records, times in zip(*(parts[c].to_pylist() for c in ("run", "rows", "records", "times"))):
            if run not in scores:
                rows = expand_sorted(rows)
                scores[run] = rows, *np.zeros((2, len(rows)), np.int64)
            _, n_best, count_sum = scores[run]
            records, times = expand_sorted(records), expand(times)
            at, places = np.searchsorted(pairs, records >> PLACE_BITS), records & (1 << PLACE_BITS) - 1
            np.add.at(n_best, places, times * (counts[at] == highest[at]))
            np.add.at(count_sum, places, times * counts[at])
    return pa.table([np.concatenate(column) for column in zip(*scores.values())], ["row", "n_best", "count_sum"])


def link_scores(runs: DataFrame, width: int) -> DataFrame:
    """(row, n_best, count_sum) for every document in the runs.

    All parts of a run go to one task, so each document has a single row of scores. A task takes about four runs and a
    copy of all totals, which are much smaller.
    """
    shares = max(1, runs.select("run").distinct().count() // 4)
    totals = count_links(runs).select("*", F.lit(width).alias("width"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    parts = runs.select("split", "run", "rows", "records", "times", F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int").alias("share"))
    return parts.groupBy("share").cogroup(totals.groupBy("share")).applyInArrow(send_back, "row long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str,
                     write_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align the tokens of each text by a byte-level BPE file and by a SentencePiece model; every other column is kept.

    ``groups`` lists the tokens between common ends as ``a1,a2|b1;a3|b2,b3``, or what ``write_groups`` makes of that
    string. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``n_best`` counts the links
    that no other link of the same second token outnumbers in the collection, and ``count_sum`` adds up how often
    the links occur there. Texts are encoded with a space in front. Nulls, empty texts and texts that the tokens don't
    spell have none: zeros and an empty string. Equal texts count as often as they occur. Columns of the new names are
    replaced.
    """
    spark = docs.sparkSession
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    others = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    spilled, width = spill_links(others, tokenizer_file, model_file)
    folder = job_folder(spark, "aligned-tokens")
    spilled.withColumn("groups", write_groups(F.col("groups"))).write.parquet(folder)
    written = spark.read.parquet(folder)
    scores = link_scores(written.where("run is not null"), width)
    rows = written.where("row is not null").join(scores, "row", "left")
    return rows.select(*[F.col("packed").getField(c).alias(c) for c in others.columns if c != "text"],
                       *[F.coalesce(name, F.lit(0)).alias(name) for name in names[:-1]], "groups")


def document_token_groups(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How two public vocabularies cut every document, with the groups as a hash."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                               lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")
