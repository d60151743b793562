"""Writers: delimited text, formatted lines, several sinks from one result, SequenceFiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import delimited_line, escape_field

# Fields hold no white space, so lines need no quotes and files can be split anywhere. No escaped text is a lone %.
HEADED_FIELDS = {"sep": " ", "header": "true", "quote": "", "escape": "", "nullValue": "%", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", num_files: int | None = None) -> None:
    """Unquoted ``sep``-separated part files; NULL is written as the empty string. ``path`` must not exist."""
    lines = df.select(delimited_line([F.col(c) for c in df.columns], sep).alias("value"))
    if num_files:
        lines = lines.coalesce(num_files) if num_files < lines.rdd.getNumPartitions() else lines
    lines.write.text(path)


def write_headed_fields(df: DataFrame, path: str) -> None:
    """Fields separated by spaces, under a header line with their names; white space inside a text is escaped."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    fields = [(escape_field(F.col(f"`{c}`")) if c in texts else F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns]
    df.select(*fields).write.options(**HEADED_FIELDS).csv(path)


def write_named_rows(df: DataFrame, path: str, row_name: str) -> None:
    """Fields separated by spaces, each line led by its row's name, under a header line for the other columns; null is NA."""
    others = [c for c in df.columns if c != row_name]
    texts = {name for name, kind in df.dtypes if kind == "string"}
    fields = [F.coalesce(escape_field(F.col(f"`{c}`")) if c in texts else F.col(f"`{c}`").cast("string"), F.lit("NA")) for c in [row_name, *others]]
    df.select(F.concat_ws(" ", *fields).alias(" ".join(others))).write.options(**HEADED_FIELDS | {"sep": "\0"}).csv(path)


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    """One formatted text line per row, keeping the row order of ``df``."""
    df.select(line.alias("value")).write.text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_outputs(df: DataFrame, sinks: list) -> None:
    """Feed several sinks from one intermediate result computed once.

    Each sink is a callable taking the DataFrame. The intermediate is
    persisted for the duration of the writes.
    """
    df.persist()
    try:
        for sink in sinks:
            sink(df)
    finally:
        df.unpersist()


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write two string columns as a Hadoop SequenceFile of Text pairs."""
    from quarry.sources.storage import ship_package

    ship_package(df.sparkSession)
    df.select(key, value).rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a SequenceFile of Text pairs back as a two-column DataFrame."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return pairs.toDF(f"{key} string, {value} string")
