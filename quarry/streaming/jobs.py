"""Streaming jobs over the corpus and the verdict log.

Sources are file streams of Parquet tables read with their declared schema.
Stateful operators keep their state in the state store, checkpointed under
the job folder, so a stopped job resumes without losing or re-counting rows;
``dropDuplicates`` on the row key removes re-delivered rows across batches.
Each micro-batch's changed keys are upserted into a ``KeyedTable``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.network import payload_bytes
from quarry.functions.text import adjacent_pairs, normalized_tokens, word_tokens
from quarry.operators.ranking import top_k
from quarry.plans.common import output_folder
from quarry.plans.text_jobs import write_corpus_files
from quarry.sources.sinks import write_lines
from quarry.sources.storage import is_directory
from quarry.sources.tables import SCHEMAS, table_path
from quarry.streaming.keyed_table import KeyedTable

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, source_dir: str, name: str, bytes_per_trigger: int = 4 << 30) -> DataFrame:
    """Stream table ``name`` of ``source_dir``: a folder ``name.parquet/`` receiving new files, or one file.

    Each trigger takes new files in arrival order until they reach
    ``bytes_per_trigger``, so many small files make few batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def stream_lines(spark: SparkSession, folder: str, partitions: str = "") -> DataFrame:
    """Stream the lines of text files that arrive in ``folder``, as (value) and the ``partitions`` its subfolders name.

    A line ends at a line feed, a carriage return or both.
    """
    return spark.readStream.schema(", ".join(filter(None, ["value string", partitions]))).text(folder)


def run_to_table(stream: DataFrame, folder: str, keys: list[str]) -> KeyedTable:
    """Run an update-mode stream until the available input is consumed, upserting each batch."""
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    table = KeyedTable(f"{folder}/table", keys)
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(table.merge)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_table(spark, source_dir, "corpus_lines").dropDuplicates(["line_id"])


def word_count_stream(lines: DataFrame) -> DataFrame:
    """Running count per lower-cased ASCII word."""
    return lines.select(F.explode(word_tokens(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def bigram_count_stream(lines: DataFrame) -> DataFrame:
    """Running count per normalized lower-case bigram within a line."""
    tokens = lines.select(normalized_tokens(F.col("text")).alias("_tokens"))
    return tokens.select(F.explode(adjacent_pairs(F.col("_tokens"))).alias("bigram")).groupBy("bigram").agg(
        F.count(F.lit(1)).alias("n")
    )


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: final running count per lower-cased word once the stream has consumed the corpus."""
    folder = output_folder(spark, "stream_word_count", out_dir)
    table = run_to_table(word_count_stream(_lines(spark, data_dir)), folder, ["word"])
    return table.read(spark, "word string, n bigint")


def stream_bigram_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: final running count per normalized bigram."""
    folder = output_folder(spark, "stream_bigram_count", out_dir)
    table = run_to_table(bigram_count_stream(_lines(spark, data_dir)), folder, ["bigram"])
    return table.read(spark, "bigram string, n bigint")


def count_arriving_files(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Lines, words and characters for each ``doc``, from text files in the subfolders ``doc=...`` of ``files``.

    Only files that have arrived since the last run with the same ``folder`` are read. The counts cover all so far.
    """
    lines = stream_lines(spark, files, "doc string")
    counts = lines.groupBy("doc").agg(
        F.count("value").alias("n_lines"), F.sum(F.size(word_tokens(F.col("value")))).alias("n_words"), F.sum(F.length("value")).alias("n_chars"))
    return run_to_table(counts, folder, ["doc"]).read(spark, "doc string, n_lines bigint, n_words bigint, n_chars bigint")


def stream_file_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: write the corpus as text files, one for each doc, and count them as they arrive."""
    folder = output_folder(spark, "stream_file_counts", out_dir)
    write_corpus_files(spark, data_dir, f"{folder}/files")
    return count_arriving_files(spark, f"{folder}/files", folder)


def _top_list(spark: SparkSession, counts: DataFrame, key: str, folder: str, k: int) -> DataFrame:
    """Write the top list of this run (table and 'key count' lines) into a fresh folder of its own."""
    run = f"{folder}/top/run-{uuid.uuid4().hex}"
    best = top_k(counts, [F.col("n").desc(), F.col(key).asc()], k).select("rank", key, "n")
    best.write.parquet(f"{run}/table")
    top = spark.read.parquet(f"{run}/table")
    write_lines(top.orderBy("rank").coalesce(1), f"{run}/lines", F.concat_ws(" ", key, "n"))
    return top


def stream_top_words(spark: SparkSession, data_dir: str, k: int = 11, out_dir: str | None = None) -> DataFrame:
    """Streaming job: the ``k`` most frequent words after the stream, written as 'word count' lines."""
    folder = output_folder(spark, "stream_top_words", out_dir)
    table = run_to_table(word_count_stream(_lines(spark, data_dir)), folder, ["word"])
    return _top_list(spark, table.read(spark, "word string, n bigint"), "word", folder, k)


def stream_top_bigrams(spark: SparkSession, data_dir: str, k: int = 11, out_dir: str | None = None) -> DataFrame:
    """Streaming job: the ``k`` most frequent normalized bigrams, written as 'bigram count' lines."""
    folder = output_folder(spark, "stream_top_bigrams", out_dir)
    table = run_to_table(bigram_count_stream(_lines(spark, data_dir)), folder, ["bigram"])
    return _top_list(spark, table.read(spark, "bigram string, n bigint"), "bigram", folder, k)


def utc_hour(ts) -> F.Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def stream_word_count_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming upsert: each word's running total, latest hour and number of hours, one row per word.

    A word's state is its total and the hours that hold it, so a batch needs nothing but its own lines and that state.
    """
    folder = output_folder(spark, "stream_word_count_snapshots", out_dir)
    words = _lines(spark, data_dir).select(utc_hour(F.col("ingested_at")).alias("hour"), F.explode(word_tokens(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("hour").alias("last_hour"), F.size(F.collect_set("hour")).cast("long").alias("n_hours"))
    return run_to_table(counts, folder, ["word"]).read(spark, "word string, n bigint, last_hour timestamp, n_hours bigint")


def stream_hourly_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming job: packets and payload bytes of each UTC hour and protocol.

    Hours stay open, so a packet counts in the hour of its capture however late it arrives.
    """
    folder = output_folder(spark, "stream_hourly_traffic", out_dir)
    packets = stream_table(spark, data_dir, "ip_trace").groupBy(
        utc_hour(F.col("captured_at")).alias("hour"), F.lower("protocol").alias("protocol"))
    traffic = packets.agg(F.count(F.lit(1)).alias("n_packets"), F.sum(F.coalesce(payload_bytes(F.col("data")), F.lit(0))).alias("n_bytes"))
    table = run_to_table(traffic, folder, ["hour", "protocol"])
    return table.read(spark, "hour timestamp, protocol string, n_packets bigint, n_bytes bigint")


def current_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming upsert of the verdict log into each connection's latest verdict.

    The state per connection is the maximum of (logged_at, action) and a row
    count; a maximum never moves back, so an older verdict arriving late never
    replaces a newer one.
    """
    folder = output_folder(spark, "current_verdicts", out_dir)
    log = stream_table(spark, data_dir, "block_log")
    latest = log.groupBy("connection_id").agg(
        F.max(F.struct("logged_at", "action")).alias("last"), F.count(F.lit(1)).alias("n_verdicts")
    ).select("connection_id", F.col("last.action").alias("action"), F.col("last.logged_at").alias("logged_at"), "n_verdicts")
    table = run_to_table(latest, folder, ["connection_id"])
    return table.read(spark, "connection_id bigint, action string, logged_at timestamp, n_verdicts bigint")



_LOWER_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text FROM corpus_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM lines) GROUP BY word
"""

STREAM_WORD_COUNT_SQL = _LOWER_WORDS_SQL

STREAM_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({_LOWER_WORDS_SQL}) ORDER BY rank LIMIT 11
"""

_BIGRAMS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text FROM corpus_lines),
t AS (SELECT string_split(regexp_replace(lower(text), '[^a-z0-9]', ' ', 'g'), ' ') AS t FROM lines),
p AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: [t[i], t[i + 1]])) AS pr FROM t WHERE len(t) > 1)
SELECT pr[1] || ' ' || pr[2] AS bigram, count(*) AS n FROM p WHERE pr[1] <> '' AND pr[2] <> '' GROUP BY 1
"""

STREAM_BIGRAM_COUNT_SQL = _BIGRAMS_SQL

STREAM_TOP_BIGRAMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, bigram) AS INTEGER) AS rank, bigram, n
FROM ({_BIGRAMS_SQL}) ORDER BY rank LIMIT 11
"""

STREAM_FILE_COUNTS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, doc, text FROM corpus_lines),
split AS (SELECT doc, unnest(string_split_regex(text || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM lines)
SELECT doc, count(*) AS n_lines, CAST(sum(len(regexp_extract_all(lower(line), '[a-z0-9_]+'))) AS BIGINT) AS n_words,
       CAST(sum(length(line)) AS BIGINT) AS n_chars
FROM split GROUP BY doc
"""

STREAM_WORD_COUNT_SNAPSHOTS_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, text, ingested_at FROM corpus_lines),
w AS (SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS hour,
             unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM lines)
SELECT word, count(*) AS n, max(hour) AS last_hour, count(DISTINCT hour) AS n_hours FROM w GROUP BY word
"""

CURRENT_VERDICTS_SQL = """
SELECT connection_id, first(action ORDER BY logged_at DESC, action DESC NULLS LAST) AS action, max(logged_at) AS logged_at, count(*) AS n_verdicts
FROM block_log GROUP BY connection_id
"""

STREAM_HOURLY_TRAFFIC_SQL = """
SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS hour, lower(protocol) AS protocol, count(*) AS n_packets,
       CAST(sum(coalesce(TRY_CAST(regexp_extract(data, '^([0-9]+)( |$)', 1) AS BIGINT), 0)) AS BIGINT) AS n_bytes
FROM ip_trace GROUP BY 1, 2
"""
