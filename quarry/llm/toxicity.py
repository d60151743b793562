"""Toxicity scores by a small convolutional network over hashed word embeddings.

Words hash to rows of an embedding table learned from labelled documents: how
much more often toxic documents have the word than others, and in how many
toxic ones it was seen. Filters one, two and three words wide run over a text,
the strongest response of each is kept, and a logistic layer weighs them. Filters and
weights are fitted in numpy. While fitting, a document's own words are taken
out of the counts behind its embeddings, or every rare word would look telling.
Thresholds by language then come from the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from quarry.llm.common import draw_texts, utf8, with_columns
from quarry.operators.sampling import hash_cut
from quarry.sources.storage import job_folder, ship_package
from quarry.sources.tables import read_table

BUCKETS = 1 << 20
WIDTHS, FILTERS = (1, 2, 3), 4
# Labelled documents that the network is fitted on at most, drawn evenly.
SAMPLE = 8000
# Scores are counted in so many equal steps to place a threshold.
BINS = 10_000
SPACES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def word_rows(text: bytes) -> np.ndarray:
    """The table row of each word; words are runs of letters and digits in lower case."""
    words = text.decode("utf-8", "replace").lower().encode().translate(SPACES).split()
    return np.fromiter(map(xxh32_intdigest, words), np.int64, len(words)) & (BUCKETS - 1)


def embed(toxic: np.ndarray, other: np.ndarray, rate: float) -> np.ndarray:
    """Two numbers for each word, 0 for one never seen: log odds against the usual rate, and evidence."""
    share = (toxic + rate) / (toxic + other + 1)
    return np.stack([np.log(share / (1 - share)) - np.log(rate / (1 - rate)), np.log1p(toxic)], -1).astype(np.float32)


@dataclass
class ToxicityModel:
    table: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    counts: np.ndarray
    rate: float

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter, not below 0, and where each came from. ``words`` has a row for each word."""
        best, places = [], []
        for width, f in zip(WIDTHS, self.filters):
            padded = np.concatenate([words, np.zeros((width, words.shape[1]), np.float32)])
            heard = sum(padded[i:len(padded) - width + i] @ f[i] for i in range(width)) if len(words) else np.zeros((1, FILTERS))
            places.append(heard.argmax(0))
            best.append(np.maximum(heard.max(0), 0))
        return np.concatenate([*best, [1.0]]), places

    def score(self, text: bytes, own: int | None = None) -> float:
        """The score of a text. If the fit has seen it, ``own`` is its label, and its words are taken out of the counts."""
        rows = word_rows(text)
        words = self.table[rows] if own is None else embed(
            np.maximum(self.counts[1, rows] - own, 0), np.maximum(self.counts[0, rows] - (1 - own), 0), self.rate)
        return float(1 / (1 + np.exp(-self.pooled(words)[0] @ self.weights)))


def fit_toxicity(texts: list[bytes], labels: np.ndarray, passes: int = 6, seed: int = 3) -> ToxicityModel:
    """Fit table, filters and weights."""
    rng = np.random.default_rng(seed)
    rows = [word_rows(t) for t in texts]
    counts = np.zeros((2, BUCKETS), np.float32)
    for r, y in zip(rows, labels):
        counts[int(y), np.unique(r)] += 1
    rate = float(np.clip(np.mean(labels) if len(labels) else 0.5, 0.01, 0.99))
    model = ToxicityModel(embed(counts[1], counts[0], rate), [np.zeros((w, 2, FILTERS), np.float32) for w in WIDTHS],
                          np.full(len(WIDTHS) * FILTERS + 1, 0.1), counts, rate)
    for f in model.filters:
        f[:] = rng.normal(0, 0.05, f.shape)
        f[0] += 0.3
    model.weights[-1] = np.log(rate / (1 - rate)) - 1
    own = [embed(counts[1, r] - y, counts[0, r] - (1 - y), rate) for r, y in zip(rows, labels.astype(int))]
    steps = [np.zeros_like(x) for x in (*model.filters, model.weights)]
    for epoch in range(passes):
        for i in rng.permutation(len(own)):
            features, places = model.pooled(own[i])
            error = 1 / (1 + np.exp(-features @ model.weights)) - labels[i]
            slopes = []
            for j, (width, at) in enumerate(zip(WIDTHS, places)):
                slope = np.zeros_like(model.filters[j])
                part = slice(j * FILTERS, (j + 1) * FILTERS)
                back = error * model.weights[part] * (features[part] > 0)
                for k in range(width):
                    inside = at + k < len(own[i])
                    slope[k][:, inside] = own[i][at[inside] + k].T * back[inside]
                slopes.append(slope)
            for x, slope, step in zip((*model.filters, model.weights), (*slopes, error * features), steps):
                step += slope**2
                x -= 0.1 * slope / np.sqrt(step + 1)
    return model


def place_thresholds(scored: DataFrame) -> DataFrame:
    """(lang, threshold) with the best F1 on ``scored`` (lang, toxic, score), for each language that has both labels.

    The table is written out: Spark then knows its size when it chooses how to join it.
    """
    bins = scored.groupBy("lang", F.floor(F.col("score") * BINS).alias("bin")).agg(
        F.min("score").alias("cut"), F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    whole = Window.partitionBy("lang")
    above = whole.orderBy(F.desc("bin"))
    sums = bins.select("lang", "cut", F.sum("n").over(above).alias("flagged"), F.sum("toxic").over(above).alias("found"),
                       F.sum("n").over(whole).alias("total"), F.sum("toxic").over(whole).alias("toxic"))
    f1 = 2 * F.col("found") / (F.col("toxic") + F.col("flagged"))
    best = sums.where("toxic > 0 and toxic < total").groupBy("lang").agg(F.max_by("cut", F.struct(f1, -F.col("cut"))).alias("threshold"))
    path = job_folder(scored.sparkSession, "toxicity-thresholds")
    best.write.parquet(path)
    return scored.sparkSession.read.schema("lang string, threshold double").parquet(path)


def fit_sample(drawn: DataFrame) -> Broadcast:
    """The network fitted on the few rows ``drawn`` (text, toxic), and their labels by a hash of the text."""
    ship_package(drawn.sparkSession)
    rows = drawn.select("text", "toxic", F.xxhash64("text").alias("mark")).toPandas().sort_values(["mark", "toxic"], ignore_index=True)
    texts = [(t or "").encode() for t in rows["text"]]
    seen = dict(zip(map(xxh64_intdigest, texts), rows["toxic"].astype(int)))
    return drawn.sparkSession.sparkContext.broadcast((fit_toxicity(texts, rows["toxic"].to_numpy(float)), seen))


def scores(shared: Broadcast, text: str, fair: bool = False) -> Column:
    """The score of each text. A ``fair`` one leaves out what the fit has learned from the text itself."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, seen = shared.value
        for texts in batches:
            yield pa.array([model.score(t, seen.get(xxh64_intdigest(t)) if fair else None) for t in utf8(texts)], pa.float64())

    return score.asNondeterministic()(text)


def judge(docs: DataFrame, shared: Broadcast, thresholds: DataFrame) -> DataFrame:
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"), scores(shared, "text").alias("score"))
    scored = scored.join(thresholds, F.col("packed.lang").eqNullSafe(thresholds["lang"]), "left")
    return with_columns(scored, "packed", toxicity=F.col("score"), toxic=F.col("score") >= F.coalesce("threshold", F.lit(0.5)))


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic`` (at or over the language's threshold) to every document.

    The network is fitted on at most ``sample`` rows of ``labelled`` (text, lang, toxic), drawn by a hash of the text; copies
    count once, and rows without a label don't count. Thresholds are placed on all labelled rows. Only the text is scored.
    Null and empty texts get the score of no words. A language without labels of both kinds has the threshold 0.5;
    documents without a language count as one language. Columns of the same names are replaced.
    """
    rows = labelled.where("toxic is not null").select("text", "lang", F.col("toxic").cast("int").alias("toxic"))
    shared = fit_sample(draw_texts(rows, sample))
    return judge(docs, shared, place_thresholds(rows.select("lang", "toxic", scores(shared, "text", fair=True).alias("score"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for all documents. A fifth of them, by a checksum of doc_id, is held out of the fit.

    Labels meet scores, not texts: only ids and scores are shuffled. A null doc_id has no label, and ``held_out`` is null.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = labels.where(F.xxhash64("doc_id") <= hash_cut(labels.count(), SAMPLE * 7 // 8)).limit(SAMPLE)
    shared = fit_sample(docs.join(F.broadcast(drawn), "doc_id").limit(SAMPLE))
    fair = docs.select("doc_id", "lang", scores(shared, "text", fair=True).alias("score"))
    scored = judge(docs, shared, place_thresholds(fair.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxic").alias("over_language_threshold"))
