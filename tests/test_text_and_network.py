"""Tokenizers, address forms and the firewall join on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.network import ipv4_host, strip_port
from quarry.functions.text import adjacent_pairs, bigram_tokens, normalized_bigrams, whitespace_tokens, word_tokens, REGEX_SPACE
from quarry.plans import text_jobs


def _col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def test_whitespace_tokens_drop_empties(spark):
    assert _col(spark, [" a b ", "", "  "], whitespace_tokens) == [["a", "b"], [], []]


def test_whitespace_tokens_keep_leading_empty(spark):
    got = _col(spark, [" a b ", "", "  ", "a\tb\x0bc"], lambda c: whitespace_tokens(c, keep_empty=True, spaces=REGEX_SPACE))
    assert got == [["", "a", "b"], [""], [], ["a", "b", "c"]]


def test_non_breaking_space_belongs_to_tokens(spark):
    assert _col(spark, ["a b c"], whitespace_tokens) == [["a b", "c"]]


def test_word_tokens_are_ascii(spark):
    assert _col(spark, ["Café x_y.", "I'll"], word_tokens) == [["caf", "x_y"], ["i", "ll"]]


def test_bigrams_after_deleting_punctuation(spark):
    got = _col(spark, ["We'll go, go now."], lambda c: adjacent_pairs(bigram_tokens(c)))
    assert got == [["Well go", "go go", "go now"]]


def test_normalized_bigrams_break_at_punctuation(spark):
    assert _col(spark, ["We'll go, go now.", "a, b"], normalized_bigrams) == [["we ll", "ll go", "go now"], []]


def test_pairs_of_short_arrays(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b"],)], "t array<string>")
    assert [r[0] for r in df.select(adjacent_pairs(F.col("t"))).collect()] == [[], [], ["a b"]]


def test_address_forms(spark):
    values = ["10.0.0.1.80", "10.0.0.1.443:", "10.0.0.1", "10.0.0.1.http"]
    assert _col(spark, values, strip_port) == ["10.0.0.1", "10.0.0.1", "10.0.0", "10.0.0.1.http"]
    assert _col(spark, values, ipv4_host) == ["10.0.0.1"] * 4


def test_word_counts_sum_to_token_total(spark, sf):
    counts = text_jobs.word_counts(text_jobs.corpus_lines(spark, sf))
    tokens = text_jobs.corpus_lines(spark, sf).select(F.size(whitespace_tokens(F.col("text"))).alias("k")).agg(F.sum("k")).first()[0]
    assert counts.agg(F.sum("n")).first()[0] == tokens
    assert counts.where(F.col("word").rlike("[ \t\n\r\f]") | (F.col("word") == "")).count() == 0


def test_firewall_counts_distinct_connections_and_rows(spark, scratch_dir):
    from quarry.plans import network_jobs

    # Made-up packet and verdict rows for the test.
    trace = spark.createDataFrame(
        [("t1", 7, "10.0.0.1.80", ">", "10.0.0.2.22:", "tcp", "0", None)],
        "time string, connection_id bigint, source string, s string, destination string, protocol string, data string, captured_at timestamp",
    )
    verdicts = spark.createDataFrame([(7, "Blocked", None), (7, "Blocked", None), (7, "blocked", None)],
                                     "connection_id bigint, action string, logged_at timestamp")
    trace.write.parquet(f"{scratch_dir}/ip_trace.parquet")
    verdicts.write.parquet(f"{scratch_dir}/block_log.parquet")
    by_source = network_jobs.blocked_connections_by_source(spark, scratch_dir, f"{scratch_dir}/out1").collect()
    by_host = network_jobs.blocked_rows_by_host(spark, scratch_dir, f"{scratch_dir}/out2").collect()
    assert [(r["source"], r["n"]) for r in by_source] == [("10.0.0.1.80", 1)]
    assert [(r["source"], r["n"]) for r in by_host] == [("10.0.0.1", 2)]


def test_top_k_ties_go_to_smaller_key(spark):
    counts = spark.createDataFrame([("c", 1), ("a", 1), ("b", 1)], "word string, n bigint")
    got = text_jobs.top_words(counts, 11).orderBy("rank").collect()
    assert [(r["rank"], r["word"]) for r in got] == [(1, "a"), (2, "b"), (3, "c")]
