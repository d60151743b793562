"""Quality rules: counts of words and repeats, and a perplexity band for each language.

Perplexity comes from an n-gram model with modified Kneser-Ney smoothing over
characters. Case, digits and kinds of ASCII punctuation are levelled; every
other character stands for itself. Spark counts every run of four characters in
the whole collection and keeps the model as tables that grow with it. The most
frequent runs, which make up nearly all of a text, are broadcast; all others
are looked up by joins, so where the line between them lies changes no result.
Documents far below their language's usual cross-entropy repeat themselves;
those far above it aren't running text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import utf8, with_columns
from quarry.sources.storage import job_folder, ship_package
from quarry.sources.tables import read_table

# A symbol is a UTF-16 unit, so the code of a run of four fills a long.
ORDER, BITS = 4, 16
# Runs that are broadcast: 16 bytes for each.
COMMON_RUNS = 1 << 21
# Bytes of texts whose runs are held at once.
PORTION = 1 << 20
SYMBOLS = b"#*$%&|<>"
# Quartiles of fewer documents say little: such a language has no band, and its documents are judged by the base rules alone.
LEAST_DOCUMENTS = 20
# Width of the band on either side of the quartiles, in distances between the quartiles.
FENCE = 3.0


def _levelled() -> np.ndarray:
    """The symbol of each UTF-16 unit: 0 to 9 for kinds of ASCII characters, 10 to 35 for their letters, others as they are."""
    table = np.arange(1 << BITS, dtype=np.uint16)
    table[:128] = 9
    table[:33] = 1
    table[32] = 0
    for kind, characters in enumerate((b"0123456789", b".", b",", b"!?:;", b"\"'`", b"()[]{}", b"-_/"), start=2):
        table[list(characters)] = kind
    for case in (b"a", b"A"):
        table[case[0]:case[0] + 26] = np.arange(10, 36)
    return table


LEVELLED = _levelled()


def portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in lists that end where they reach ``PORTION`` bytes."""
    begin = held = 0
    for at, text in enumerate(texts, start=1):
        held += len(text)
        if held >= PORTION or at == len(texts):
            yield texts[begin:at]
            begin, held = at, 0


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of four symbols, text after text, and how many each text has."""
    units = [t.decode("utf-8", "replace").encode("utf-16-le") for t in texts]
    lengths = np.array([len(u) // 2 for u in units], np.int64)
    symbols = LEVELLED[np.frombuffer(b"".join(units), np.uint16)].astype(np.int64)
    counts = np.maximum(lengths - ORDER + 1, 0)
    if not counts.any():
        return np.zeros(0, np.int64), counts
    codes = symbols[:-3] << 3 * BITS | symbols[1:-2] << 2 * BITS | symbols[2:-1] << BITS | symbols[3:]
    # The place of a symbol in its text tells whether a run ends in the same text.
    left = np.repeat(np.cumsum(lengths), lengths)[:len(codes)] - np.arange(len(codes))
    return codes[left >= ORDER], counts


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of four symbols occurs in all texts: (gram, n)."""
    ship_package(docs.sparkSession)

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
        return codes[first], np.add.reduceat(n, first) if len(first) else n

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for texts in portions(utf8(batch.column(0))):
                parts.append(np.unique(gram_codes(texts)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > 2_000_000:
                    codes, n = merged(parts)
                    parts, held = [(codes, n)], len(codes)
                    if held > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["gram", "n"])
                        parts, held = [], 0
        if parts:
            codes, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["gram", "n"])

    return docs.select(text).mapInArrow(tally, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written out: Spark then knows their size when it chooses how to join them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _tail(gram: str, length: int) -> Column:
    """The last ``length`` symbols of a run."""
    return F.col(gram) if length == ORDER else F.col(gram).bitwiseAND(F.lit((1 << BITS * length) - 1))


def _head(gram: Column) -> Column:
    """A run without its last symbol."""
    return F.shiftrightunsigned(gram, BITS)


def _discounts(level: DataFrame) -> list[float]:
    """What is taken from counts of one, two, and three or more."""
    of = level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    share = of[0] / (of[0] + 2 * of[1]) if of[0] and of[1] else 0.5
    steps = [i + 1 - (i + 2) * share * of[i + 1] / of[i] if of[i] else 0.5 * (i + 1) for i in range(3)]
    return [min(max(step, 0.0), most) for step, most in zip(steps, (0.95, 1.9, 2.85))]


@dataclass
class GramModel:
    """Tables for runs of one to four symbols, shortest first.

    ``grams`` have (gram, n, chance, spare), ``contexts`` (head, total, left): the share that a context leaves to shorter
    runs. ``spare`` is the chance of a run had it occurred once less. Texts are scored by it, so that what occurs in one
    text alone doesn't pass for usual there.
    """

    grams: list[DataFrame]
    contexts: list[DataFrame]

    @classmethod
    def fit(cls, counted: DataFrame) -> GramModel:
        """From counts (gram, n) of the longest runs. Shorter runs count by how many different symbols stand before them."""
        folder = job_folder(counted.sparkSession, "quality-model")
        levels = [stored(counted, f"{folder}/counts")]
        for length in range(ORDER - 1, 0, -1):
            levels.append(levels[-1].groupBy(_tail("gram", length).alias("gram")).agg(F.count("*").alias("n")))
        grams, contexts = [], []
        for length, level in enumerate(reversed(levels), start=1):
            one, two, more = _discounts(level)
            n, head = F.col("n"), _head(F.col("gram"))
            taken = one * F.count_if(n == 1) + two * F.count_if(n == 2) + more * F.count_if(n > 2)
            heads = level.groupBy(head.alias("head")).agg(F.sum("n").alias("total"), (taken / F.sum("n")).alias("left"))
            contexts.append(stored(heads, f"{folder}/contexts-{length}"))
            rows = level.withColumn("head", head).join(contexts[-1], "head")
            if grams:
                below = grams[-1].select(F.col("gram").alias("tail"), F.col("chance").alias("shorter"), F.col("spare").alias("fewer"))
                rows = rows.withColumn("tail", _tail("gram", length - 1)).join(below, "tail")
            else:
                rows = rows.withColumns({"shorter": F.lit(1 / (1 << BITS)), "fewer": F.lit(1 / (1 << BITS))})
            total, left, shorter = F.col("total"), F.col("left"), F.col("shorter")
            cut = F.when(n == 1, one).when(n == 2, two).otherwise(more)
            cut_less = F.when(n == 1, 0.0).when(n == 2, one).when(n == 3, two).otherwise(more)
            backing = F.when(n == 1, F.col("fewer")).otherwise(shorter)
            spare = F.when(total == 1, backing).otherwise(
                (n - 1 - cut_less + (left * total - cut + cut_less) * backing) / F.greatest(total - 1, F.lit(1)))
            rows = rows.select("gram", "n", ((n - cut) / total + left * shorter).alias("chance"),
                               F.greatest(spare, F.lit(1e-12)).alias("spare"))
            grams.append(stored(rows, f"{folder}/grams-{length}"))
        return cls(grams, contexts)

    def common(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted codes of the most frequent of the longest runs, at most ``most``, and natural logs of their spare chances."""
        digits = F.length(F.bin("n"))
        least, held = None, 0
        for size, runs in self.grams[-1].groupBy(digits.alias("size")).count().orderBy(F.desc("size")).collect():
            held += runs
            if held > most:
                break
            least = size
        if least is None:
            return np.zeros(0, np.int64), np.zeros(0)
        found = self.grams[-1].where(digits >= least).select("gram", F.log("spare").alias("log")).toPandas().sort_values("gram")
        return found["gram"].to_numpy(), found["log"].to_numpy()

    def logs(self, wanted: DataFrame, seen: str = "chance") -> DataFrame:
        """(gram, log) with the natural log of the probability of each run of ``wanted`` (gram, no run twice).

        The column ``seen`` has the probability of a run that the model has seen. One that was never seen goes by shorter ones.
        """
        longest = self.grams[-1]
        unseen = wanted.join(longest, "gram", "left_anti").withColumn("log", F.lit(-BITS * float(np.log(2))))
        for length, (grams, contexts) in enumerate(zip(self.grams, self.contexts), start=1):
            own = grams.select(F.col("gram").alias("tail"), F.log("chance").alias("own"))
            heads = contexts.select("head", F.log(F.greatest("left", F.lit(1e-12))).alias("left"))
            unseen = unseen.withColumn("tail", _tail("gram", length)).withColumn("head", _head(F.col("tail")))
            unseen = unseen.join(own, "tail", "left").join(heads, "head", "left").select(
                "gram", F.coalesce("own", F.coalesce("left", F.lit(0.0)) + F.col("log")).alias("log"))
        return wanted.join(longest, "gram").select("gram", F.log(seen).alias("log")).unionByName(unseen)


def sum_common(common: tuple[np.ndarray, np.ndarray], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text the sum of logs over its common runs, the number of all its runs and of the others; then those others."""
    codes, counts = gram_codes(texts)
    keys, values = common
    owner = np.repeat(np.arange(len(texts)), counts)
    if not len(keys):
        return np.zeros(len(texts)), counts, counts, codes
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    known = keys[at] == codes
    sums = np.bincount(owner, np.where(known, values[at], 0.0), minlength=len(texts))
    return sums, counts, np.bincount(owner[~known], minlength=len(texts)), codes[~known]


def sum_texts(docs: DataFrame, common: Broadcast) -> DataFrame:
    """(lang, mark, part, runs, rare): a hash of each text, its sum over common runs, its number of runs and its other runs."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(utf8(batch.column(2))):
                part, runs, others, rare = sum_common(common.value, texts)
                ends = pa.array(np.append(0, np.cumsum(others)).astype(np.int32))
                known = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([known.column(0), known.column(1), pa.array(part), pa.array(runs),
                                                  pa.ListArray.from_arrays(ends, pa.array(rare))], ["lang", "mark", "part", "runs", "rare"])

    return docs.select("lang", F.xxhash64("text").alias("mark"), "text").mapInArrow(
        score, "lang string, mark long, part double, runs long, rare array<long>")


def sum_rare(texts: DataFrame, model: GramModel) -> DataFrame:
    """(mark, rest): the sum of logs over the runs that ``texts`` (mark, rare) leave open, for each different text that has any."""
    spark = texts.sparkSession
    texts = texts.where(F.size("rare") > 0)
    if texts.isEmpty():
        return spark.range(0).select(F.col("id").alias("mark"), F.lit(0.0).alias("rest"))
    runs = texts.select("mark", "rare").dropDuplicates(["mark"]).select("mark", F.explode("rare").alias("gram"))
    runs = runs.groupBy("mark", "gram").agg(F.count("*").alias("n"))
    logs = model.logs(runs.select("gram").distinct(), "spare")
    sums = runs.join(logs, "gram").groupBy("mark").agg(F.sum(F.col("n") * F.col("log")).alias("rest"))
    return stored(sums, job_folder(spark, "quality-rare"))


def cross_entropy(part: Column, rest: Column, runs: Column) -> Column:
    """Mean bits for each run of a text; null for texts of under four symbols. Perplexity is 2 to this power."""
    return F.when(runs > 0, -(part + F.coalesce(rest, F.lit(0.0))) / runs / float(np.log(2)))


def repeats(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, special symbols, repeated lines and repeated words of a text."""
    words = text.split()
    inside = b"".join(words)
    letters = len(inside.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), letters, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats(words)


@dataclass
class QualityRules:
    """The model, its common runs and the table (lang, low, high) of the lowest and highest cross-entropy of a document that stays."""

    model: GramModel
    common: Broadcast
    bands: DataFrame


def fit_quality_rules(docs: DataFrame, common_runs: int = COMMON_RUNS) -> QualityRules:
    """Count the model on all ``docs`` (text, lang) and place the bands around each language's quartiles.

    At most ``common_runs`` runs are broadcast. The number changes only the speed.
    """
    spark = docs.sparkSession
    model = GramModel.fit(count_grams(docs))
    common = spark.sparkContext.broadcast(model.common(common_runs))
    texts = stored(sum_texts(docs, common), job_folder(spark, "quality-texts"))
    bits = cross_entropy(F.col("part"), F.col("rest"), F.col("runs"))
    scored = texts.join(sum_rare(texts, model), "mark", "left").select("lang", bits.alias("bits")).where("bits is not null")
    return QualityRules(model, common, place_bands(scored))


def place_bands(scored: DataFrame) -> DataFrame:
    """(lang, low, high) from ``scored`` (lang, bits): FENCE quartile distances beyond the quartiles of every language."""
    quartiles = F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    placed = scored.groupBy("lang").agg(F.count("*").alias("n"), quartiles.alias("q")).where(F.col("n") >= LEAST_DOCUMENTS)
    reach = FENCE * (F.col("q")[1] - F.col("q")[0])
    bands = placed.select("lang", (F.col("q")[0] - reach).alias("low"), (F.col("q")[1] + reach).alias("high"))
    return stored(bands, job_folder(scored.sparkSession, "quality-bands"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the counts of the rules, ``base_failed``, ``bits`` (cross-entropy) and ``kept`` to every document.

    Texts of under 50 words, null and empty ones among them, and texts in which
    over half the words repeat fail the base rules. A text too short for the
    model has null bits and is judged by the base rules alone, as are texts of a
    language without a band. Documents without a language count as one language.
    Repeated rows get equal verdicts. Columns of the same names are replaced.
    """
    spark, common = docs.sparkSession, rules.common
    ship_package(spark)
    open_texts = stored(sum_texts(docs, common).where(F.size("rare") > 0), job_folder(spark, "quality-texts"))
    rest = sum_rare(open_texts, rules.model)
    kind = "struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ", part: double, runs: long>"

    @F.arrow_udf(kind)
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = utf8(texts)
            sums = [sum_common(common.value, some)[:2] for some in portions(texts)]
            part, runs = (np.concatenate(x) for x in zip(*sums)) if sums else (np.zeros(0), np.zeros(0, np.int64))
            counts = np.array([rule_counts(t) for t in texts], np.int64).reshape(-1, len(MEASURES))
            yield pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), pa.array(part), pa.array(runs)],
                                             [*MEASURES, "part", "runs"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"))
    judged = packed.withColumn("found", judge.asNondeterministic()(F.col("packed.text")))
    judged = judged.join(rest, F.xxhash64("packed.text") == rest["mark"], "left")
    judged = judged.join(rules.bands, F.col("packed.lang").eqNullSafe(rules.bands["lang"]), "left")
    failed = (F.col("found.n_words") < 50) | (100 * F.col("found.n_repeat_words") > 50 * F.col("found.n_words"))
    bits = cross_entropy(F.col("found.part"), F.col("rest"), F.col("found.runs"))
    fits = F.coalesce(bits.between(F.col("low"), F.col("high")), F.lit(True))
    return with_columns(judged, "packed", **{m: F.col(f"found.{m}") for m in MEASURES}, base_failed=failed,
                        bits=bits, kept=~failed & fits)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document, by a model of all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, fit_quality_rules(docs)).select("doc_id", *MEASURES, "base_failed", "kept", "bits")
