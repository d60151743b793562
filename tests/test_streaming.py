"""Streaming jobs: batch equivalence, re-delivered rows, restarts and late verdicts."""

from __future__ import annotations

import datetime as dt
import os

from quarry.sources.tables import BLOCK_LOG, CORPUS_LINES
from quarry.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def _lines(spark, folder, rows):
    """Append one file of corpus lines to the landing folder."""
    data = [(i, "doc", i, text, T0 + dt.timedelta(hours=h)) for i, text, h in rows]
    spark.createDataFrame(data, CORPUS_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/corpus_lines.parquet")


def _counts(df, key="word"):
    return {r[key]: r["n"] for r in df.collect()}


def test_two_batches_then_restart(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _lines(spark, src, [(1, "a b", 0)])
    out = f"{scratch_dir}/out"
    assert _counts(jobs.stream_word_count(spark, src, out)) == {"a": 1, "b": 1}
    _lines(spark, src, [(2, "a c", 1), (1, "a b", 0)])
    assert _counts(jobs.stream_word_count(spark, src, out)) == {"a": 2, "b": 1, "c": 1}
    assert _counts(jobs.stream_word_count(spark, src, out)) == {"a": 2, "b": 1, "c": 1}


def test_text_files_are_counted_as_they_arrive(spark, scratch_dir):
    files, out = f"{scratch_dir}/files", f"{scratch_dir}/out"

    def arrive(name, doc, text):
        os.makedirs(f"{files}/doc={doc}", exist_ok=True)
        with open(f"{files}/doc={doc}/{name}", "w", newline="") as f:
            f.write(text)

    count = lambda: {tuple(r) for r in jobs.count_arriving_files(spark, files, out).collect()}
    arrive("1", "x", "One two\n\nthree\r\nfour\rfive")
    assert count() == {("x", 5, 5, 20)}
    arrive("2", "x", "six é\n")
    arrive("1", "y", " \n")
    assert count() == {("x", 6, 6, 25), ("y", 1, 0, 1)} == count()


def test_snapshots_track_hours(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _lines(spark, src, [(1, "a b", 0), (2, "a", 2)])
    _lines(spark, src, [(3, "A", 5)])
    got = {r["word"]: (r["n"], r["n_hours"], r["last_hour"]) for r in jobs.stream_word_count_snapshots(spark, src, f"{scratch_dir}/o").collect()}
    assert got["a"][0] == 3 and got["a"][1] == 3 and got["b"] == (1, 1, got["b"][2])
    assert got["a"][2].replace(tzinfo=None) == (T0 + dt.timedelta(hours=5)).replace(tzinfo=None)


def test_bigram_stream_matches_rule(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    _lines(spark, src, [(1, "We'll go, go now.", 0)])
    got = _counts(jobs.stream_bigram_count(spark, src, f"{scratch_dir}/o"), "bigram")
    assert got == {"we ll": 1, "ll go": 1, "go now": 1}


def test_late_older_verdict_never_wins(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    def t(m):
        return T0 + dt.timedelta(minutes=m)

    # Made-up verdicts for the test: connection 5 gets an older verdict late.
    spark.createDataFrame([(5, "Allowed", t(10)), (6, None, t(3))], BLOCK_LOG).coalesce(1).write.mode("append").parquet(f"{src}/block_log.parquet")
    spark.createDataFrame([(5, "Blocked", t(1)), (6, "Blocked", t(3))], BLOCK_LOG).coalesce(1).write.mode("append").parquet(f"{src}/block_log.parquet")
    got = {r["connection_id"]: (r["action"], r["n_verdicts"]) for r in jobs.current_verdicts(spark, src, f"{scratch_dir}/o").collect()}
    assert got == {5: ("Allowed", 2), 6: ("Blocked", 2)}


def test_keyed_table_deltas_compaction_and_replay(spark, scratch_dir):
    from quarry.streaming.keyed_table import KeyedTable

    table = KeyedTable(f"{scratch_dir}/t", ["k"], compact_every=3, compact_share=2.0)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3), ("d", 1)]]
    expected = {}
    for i, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, "k string, n long"), i)
        expected.update(dict(rows))
        assert {r["k"]: r["n"] for r in table.read(spark).collect()} == expected
    table.merge(spark.createDataFrame(batches[3], "k string, n long"), 3)
    assert {r["k"]: r["n"] for r in table.read(spark).collect()} == expected
    assert {r["k"]: r["n"] for r in table.read(spark, as_of=1).collect()} == {"a": 2, "b": 1}


def test_many_small_files_make_few_batches(spark, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/o"
    for i in range(20):
        _lines(spark, src, [(i, f"common word{i % 3}", 0)])
    expected = {"common": 20, "word0": 7, "word1": 7, "word2": 6}
    assert _counts(jobs.stream_word_count(spark, src, out), "word") == expected
    assert len([d for d in os.listdir(f"{out}/table/_commits") if d.isdigit()]) <= 2
    _lines(spark, src, [(99, "common", 0)])
    assert _counts(jobs.stream_word_count(spark, src, out), "word") == expected | {"common": 21}
