"""Sort-record jobs: parsing, total-order sorting into balanced files, and SequenceFile staging.

A record line holds a 15-character key, one separator character (normally a
tab) and a payload. Payloads are never altered, whatever they contain.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import range_boundaries, range_bucket
from quarry.plans.common import output_folder
from quarry.sources.sinks import read_sequence_file, write_sequence_file
from quarry.sources.tables import read_table

KEY_WIDTH = 15


def parse_key_value(lines: DataFrame) -> DataFrame:
    """Split each line at its first tab; a line with no tab is all key with an empty value."""
    parts = F.split(F.col("line"), "\t", 2)
    return lines.select("line_no", parts[0].alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def parse_sort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of each sort input line, split at the first tab."""
    return parse_key_value(read_table(spark, data_dir, "sort_records"))


def fixed_width_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): key is characters 1-15, value from character 17; shorter lines are rejected."""
    long_enough = F.length("line") >= KEY_WIDTH + 1
    records = lines.where(long_enough).select(
        "line_no", F.substring("line", 1, KEY_WIDTH).alias("key"), F.expr(f"substr(line, {KEY_WIDTH + 2})").alias("value")
    )
    rejects = lines.where(~long_enough).withColumn("reason", F.lit("shorter than 16 characters"))
    return records, rejects


@contextmanager
def _range_sample_size(spark: SparkSession, per_partition: int):
    """Sample more keys per input partition when choosing range bounds, for balanced files."""
    conf = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    old = spark.conf.get(conf, None)
    spark.conf.set(conf, str(per_partition))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, old)


def _stage(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Stage valid records as binary (Parquet) key-value files and quarantine short lines."""
    records, rejects = fixed_width_records(read_table(spark, data_dir, "sort_records"))
    rejects.write.parquet(f"{folder}/quarantine")
    records.write.parquet(f"{folder}/staged")
    return spark.read.parquet(f"{folder}/staged")


def _read_sorted_files(spark: SparkSession, path: str, file_col: str) -> DataFrame:
    lines = spark.read.text(path).withColumn(
        file_col, F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    )
    return lines.select(
        F.substring("value", 1, KEY_WIDTH).alias("key"), F.expr(f"substr(value, {KEY_WIDTH + 2})").alias("value"), file_col
    )


def total_order_sort(spark: SparkSession, data_dir: str, num_files: int = 10, out_dir: str | None = None) -> DataFrame:
    """Batch job: write ``num_files`` files whose concatenation in name order is sorted by key.

    Spark's range exchange samples the keys to choose the file bounds; a larger
    sample per partition keeps the files balanced. The range is taken on
    (key, line number), so a key repeated on a large share of the records is
    spread over consecutive files instead of filling one.
    """
    folder = output_folder(spark, "total_order_sort", out_dir)
    staged = _stage(spark, data_dir, folder)
    with _range_sample_size(spark, 2000):
        (
            staged.repartitionByRange(num_files, F.col("key"), F.col("line_no"))
            .sortWithinPartitions("key", "line_no")
            .select(F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("value"))
            .write.text(f"{folder}/sorted")
        )
    return _read_sorted_files(spark, f"{folder}/sorted", "file")


def sort_range_boundaries(spark: SparkSession, data_dir: str, num_ranges: int = 10) -> DataFrame:
    """The ``num_ranges - 1`` equal-depth cut keys of all record keys."""
    records, _ = fixed_width_records(read_table(spark, data_dir, "sort_records"))
    cuts = range_boundaries(records.select("key"), "key", num_ranges)
    return spark.createDataFrame([(i + 1, b) for i, b in enumerate(cuts)], "i int, boundary string")


def range_partitioned_sort(spark: SparkSession, data_dir: str, num_ranges: int = 10, out_dir: str | None = None) -> DataFrame:
    """Batch job: label each record with its range from exact cut keys, then write one sorted file per range.

    File ``bucket=i`` holds range i, sorted by key. Each range has a task of its
    own, so ``num_ranges`` bounds the parallelism of the write.
    """
    folder = output_folder(spark, "range_partitioned_sort", out_dir)
    staged = _stage(spark, data_dir, folder)
    cuts = range_boundaries(staged, "key", num_ranges)
    labelled = staged.withColumn("bucket", range_bucket(F.col("key"), cuts))
    (
        labelled.repartitionById(num_ranges, F.col("bucket"))
        .sortWithinPartitions("bucket", "key")
        .write.partitionBy("bucket").parquet(f"{folder}/ranges")
    )
    return spark.read.parquet(f"{folder}/ranges").select("key", "value", F.col("bucket").cast("int"))


def sequence_file_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write parsed records as a SequenceFile of Text pairs and read them back."""
    folder = output_folder(spark, "sequence_file_roundtrip", out_dir)
    write_sequence_file(parse_sort_records(spark, data_dir), f"{folder}/records.seq")
    return read_sequence_file(spark, f"{folder}/records.seq")


PARSE_SORT_RECORDS_SQL = """
SELECT line_no,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM sort_records
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT key, value FROM (" + PARSE_SORT_RECORDS_SQL + ")"

SORT_RANGE_BOUNDARIES_SQL = """
WITH k AS (SELECT substr(line, 1, 15) AS key FROM sort_records WHERE length(line) >= 16),
m AS (SELECT count(*) AS m FROM k),
r AS (SELECT key, row_number() OVER (ORDER BY key) - 1 AS pos FROM k)
SELECT CAST(i AS INTEGER) AS i, key AS boundary
FROM range(1, 10) t(i), m, r WHERE r.pos = i * (m.m // 10)
"""

RANGE_PARTITIONED_SORT_SQL = f"""
WITH b AS (SELECT list(boundary ORDER BY i) AS bounds FROM ({SORT_RANGE_BOUNDARIES_SQL})),
k AS (SELECT substr(line, 1, 15) AS key, substr(line, 17) AS value FROM sort_records WHERE length(line) >= 16)
SELECT key, value, CAST(len(list_filter(bounds, lambda x: x < key)) AS INTEGER) AS bucket FROM k, b
"""
