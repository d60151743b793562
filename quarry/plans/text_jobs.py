"""Word and bigram counts over a corpus of text lines.

Each corpus line is counted once even when it is delivered twice: rows with
the same ``line_id`` are copies, so the lines are de-duplicated on that key
first (a partial aggregate drops local copies before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import REGEX_SPACE, adjacent_pairs, bigram_tokens, whitespace_tokens, word_tokens
from quarry.operators.ranking import rank_rows, top_k
from quarry.plans.common import output_folder, publish
from quarry.sources.readers import read_lines
from quarry.sources.tables import read_table


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with each line once.

    Copies of a line are identical, so a hash-based ``distinct`` on
    (line_id, text) removes them without sorting the text.
    """
    return read_table(spark, data_dir, "corpus_lines").select("line_id", "text").distinct()


def count_tokens(lines: DataFrame, tokens, name: str = "word", pairs: bool = False) -> DataFrame:
    """Occurrences per distinct token of the array expression ``tokens`` over ``lines``.

    The token array is projected once as a column, so an expression that
    refers to it twice (pairing) does not run the regular expressions twice.
    """
    arrays = lines.select(tokens.alias("_tokens"))
    items = adjacent_pairs(F.col("_tokens")) if pairs else F.col("_tokens")
    return arrays.select(F.explode(items).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive counts of whitespace-separated tokens (punctuation kept)."""
    return count_tokens(lines, whitespace_tokens(F.col("text")))


def ranked_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of tokens split on whitespace runs, keeping the empty token, ranked by count."""
    counts = count_tokens(lines, whitespace_tokens(F.col("text"), keep_empty=True, spaces=REGEX_SPACE))
    ranked = rank_rows(counts, [("n", "desc"), ("word", "asc")])
    return ranked.select("rank", "n", "word")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive adjacent-token pairs within a line, after deleting ASCII punctuation."""
    return count_tokens(lines, bigram_tokens(F.col("text")), "bigram", pairs=True)


def lower_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of lower-cased ASCII word tokens (runs of a-z, 0-9 and underscore)."""
    return count_tokens(lines, word_tokens(F.col("text")))


def top_words(counts: DataFrame, k: int = 11, key: str = "word") -> DataFrame:
    """The ``k`` most frequent keys, ties to the smaller key."""
    return top_k(counts, [F.col("n").desc(), F.col(key).asc()], k).select("rank", key, "n")


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: token counts over the corpus, written as ``word<TAB>count`` lines."""
    folder = output_folder(spark, "word_count", out_dir)
    result = word_counts(corpus_lines(spark, data_dir))
    return publish(spark, result, folder, lambda d: F.concat_ws("\t", "word", "n"))


def word_count_ranked(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: token counts (empty token kept) ranked by count, written as ``(count,word)`` lines."""
    folder = output_folder(spark, "word_count_ranked", out_dir)
    result = ranked_word_counts(corpus_lines(spark, data_dir))
    return publish(spark, result, folder, lambda d: F.format_string("(%d,%s)", F.col("n"), F.col("word")), order=[F.col("rank")])


def bigram_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: bigram counts within lines, written as ``bigram<TAB>count`` lines."""
    folder = output_folder(spark, "bigram_count", out_dir)
    result = bigram_counts(corpus_lines(spark, data_dir))
    return publish(spark, result, folder, lambda d: F.concat_ws("\t", "bigram", "n"))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Every lower-cased word with at least ``support`` of all tokens, with its count."""
    from quarry.operators.sketches import frequent_items

    words = corpus_lines(spark, data_dir).select(F.explode(word_tokens(F.col("text"))).alias("word"))
    return frequent_items(words, "word", support)


def top_bigrams_batch(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """The ``k`` most frequent normalized lower-case bigrams (batch form of the streaming top list)."""
    from quarry.functions.text import normalized_tokens

    tokens = corpus_lines(spark, data_dir).select(normalized_tokens(F.col("text")).alias("_tokens"))
    counts = tokens.select(F.explode(adjacent_pairs(F.col("_tokens"))).alias("bigram")).groupBy("bigram").agg(
        F.count(F.lit(1)).alias("n")
    )
    return top_words(counts, k, key="bigram")


def top_words_batch(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """The ``k`` most frequent lower-cased words of the corpus (batch form of the streaming top list)."""
    return top_words(lower_word_counts(corpus_lines(spark, data_dir)), k)


# Reference SQL (DuckDB dialect, tables registered as views) stating what each job returns.
WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text FROM corpus_lines)
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines)
GROUP BY word
"""


def inverted_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: for each lower-cased word and file, its occurrences and the lines that hold it, as a search index.

    Occurrences are first counted for each line, which spreads a word that fills a whole file over many tasks.
    """
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "doc", "line_no", "text").distinct()
    by_line = lines.select("doc", "line_no", F.explode(word_tokens(F.col("text"))).alias("word")).groupBy("word", "doc", "line_no").count()
    index = by_line.groupBy("word", "doc").agg(F.sum("count").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines"))
    return publish(spark, index, output_folder(spark, "inverted_index", out_dir))


def write_corpus_files(spark: SparkSession, data_dir: str, path: str) -> None:
    """The corpus as text files in a subfolder ``doc=...`` for each doc, unless ``path`` has them already."""
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "doc", "line_no", "text").distinct()
    files = lines.repartition("doc").sortWithinPartitions("doc", "line_no").select("doc", "text")
    files.write.partitionBy("doc").mode("ignore").text(path)


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Batch job: the ``k`` words that set each file of the corpus apart, by count and rarity, from text files.

    A word's score in a file is its count there times the logarithm of the files for each one that holds it.
    """
    path = f"{output_folder(spark, 'file_keywords', out_dir)}/files"
    write_corpus_files(spark, data_dir, path)
    lines = read_lines(spark, path, "doc string")
    n_files = lines.agg(F.count_distinct("doc")).first()[0]
    counts = lines.select("doc", F.explode(word_tokens(F.col("line"))).alias("word")).groupBy("doc", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") < n_files)
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_docs")), 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("doc", "rank", "word", "n", "n_docs", "score")


FILE_KEYWORDS_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) doc, text FROM corpus_lines),
w AS (SELECT doc, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM lines),
c AS (SELECT doc, word, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT word, count(*) AS n_docs FROM c GROUP BY word),
s AS (SELECT doc, word, n, n_docs, round(n * ln((SELECT count(DISTINCT doc) FROM lines) / n_docs), 6) AS score FROM c JOIN d USING (word))
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_docs, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

WORD_COUNT_RANKED_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text FROM corpus_lines),
toks AS (
  SELECT text, regexp_extract_all(text, '[^ \t\n\x0B\f\r]+') AS t FROM lines
),
words AS (
  SELECT unnest(CASE WHEN text = '' THEN [''::VARCHAR]
                     WHEN regexp_matches(text, '^[ \t\n\x0B\f\r]') AND len(t) > 0 THEN list_concat([''::VARCHAR], t)
                     ELSE t END) AS word
  FROM toks
),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, n, word FROM counts
"""

BIGRAM_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text FROM corpus_lines),
toks AS (
  SELECT regexp_extract_all(regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g'), '[^ \t\n\x0B\f\r]+') AS t FROM lines
)
SELECT bigram, count(*) AS n
FROM (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM toks WHERE len(t) > 1)
GROUP BY bigram
"""

INVERTED_INDEX_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) doc, line_no, text FROM corpus_lines),
w AS (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word, doc, line_no FROM lines)
SELECT word, doc, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM w GROUP BY word, doc
"""
