"""Readers and writers: each file is written to a fresh folder and read back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.sources import readers
from quarry.sources.sinks import read_sequence_file, write_delimited, write_named_rows, write_outputs, write_sequence_file


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_delimited_short_and_long_lines(spark, scratch_dir):
    path = _write(scratch_dir, "t.txt", "a b c d e\nx\n")
    got = readers.read_delimited(spark, path, "a string, b string, c int", sep=" ").collect()
    assert [tuple(r) for r in got] == [("a", "b", None), ("x", None, None)]


def test_key_value_and_fixed_width(spark, scratch_dir):
    path = _write(scratch_dir, "kv.txt", "k1\tv1\tmore\nnokey\nABCDEFGHIJKLMNO\tpayload;x\n")
    assert [tuple(r) for r in readers.read_key_value(spark, path).collect()] == [
        ("k1", "v1\tmore"), ("nokey", ""), ("ABCDEFGHIJKLMNO", "payload;x")]
    fixed = readers.read_fixed_width(spark, path).collect()
    assert [tuple(r) for r in fixed] == [("ABCDEFGHIJKLMNO", "payload;x")]


def test_fields_and_edge_list(spark, scratch_dir):
    # Made-up trace lines for the test.
    path = _write(scratch_dir, "f.txt", "t1 12 10.0.0.1.80 > 10.0.0.2.22: tcp\nt2 bad h > d udp\n")
    got = readers.read_fields(spark, path, {"time": (0, "string"), "id": (1, "int"), "proto": (5, "string")}).collect()
    assert [tuple(r) for r in got] == [("t1", 12, "tcp"), ("t2", None, "udp")]
    edges = _write(scratch_dir, "e.txt", "1 2\n\n3\t4\n5 x\n")
    assert [tuple(r) for r in readers.read_edge_list(spark, edges).collect()] == [(1, 2), (3, 4), (5, None)]


def test_table_with_row_names_and_csv_without_header(spark, scratch_dir):
    path = _write(scratch_dir, "tab.txt", "x y\nr1 1 2.5\nr2 3 4\n")
    got = readers.read_table(spark, path)
    assert got.columns == ["row_name", "x", "y"]
    assert dict(got.dtypes) == {"row_name": "string", "x": "bigint", "y": "double"}
    csv = _write(scratch_dir, "c.csv", "1,2\n3,4\n5,6\n")
    assert readers.read_csv(spark, csv, header=False).count() == 3


def test_types_follow_from_all_values(spark, scratch_dir):
    rows = [("1", 5, 1.5, "T", "a b", None, 7), ("2", None, 2.0, "F", "", None, 7), ("3", -3, 1e300, None, "x%", None, 7)]
    df = spark.createDataFrame(rows, "id string, whole int, number double, flag string, text string, none string, odd int").repartition(3)
    write_named_rows(df, f"{scratch_dir}/named", "id")
    got = readers.read_table(spark, f"{scratch_dir}/named")
    assert dict(got.dtypes) == {"row_name": "string", "whole": "bigint", "number": "double", "flag": "boolean", "text": "string",
                                "none": "boolean", "odd": "bigint"}
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", 5, 1.5, True, "a b", None, 7), ("2", None, 2.0, False, "", None, 7), ("3", -3, 1e300, None, "x%", None, 7)]


def test_delimited_and_sequence_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1, None), ("b", None, "z")], "k string, n int, s string")
    write_delimited(df, f"{scratch_dir}/out")
    back = readers.read_delimited(spark, f"{scratch_dir}/out", "k string, n int, s string")
    assert sorted((r["k"], r["n"], r["s"] or None) for r in back.collect()) == [("a", 1, None), ("b", None, "z")]
    pairs = spark.createDataFrame([("k", "v\tw"), ("é", "")], "key string, value string")
    write_sequence_file(pairs, f"{scratch_dir}/seq")
    assert sorted(tuple(r) for r in read_sequence_file(spark, f"{scratch_dir}/seq").collect()) == [("k", "v\tw"), ("é", "")]


def test_write_outputs_feeds_two_sinks(spark, scratch_dir):
    df = spark.range(10).withColumn("g", F.col("id") % 2)
    write_outputs(df, [
        lambda d: d.write.parquet(f"{scratch_dir}/detail"),
        lambda d: d.groupBy("g").count().write.parquet(f"{scratch_dir}/summary"),
    ])
    assert spark.read.parquet(f"{scratch_dir}/detail").count() == 10
    assert spark.read.parquet(f"{scratch_dir}/summary").count() == 2
