"""Text readers: lines, delimited records, key-value pairs, fixed-width records, tables and edge lists.

All of them are ``spark.read`` scans followed by column expressions, so the
files are split across tasks and nothing is parsed on the driver. Malformed
numbers become NULL unless ``strict`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import parse_number, unescape_field
from quarry.sources.sinks import HEADED_FIELDS


def read_lines(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    """One row per line of a file or directory: ``(line string)`` and the ``partitions`` that subfolders name."""
    return spark.read.schema(", ".join(filter(None, ["value string", partitions]))).text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Typed ``sep``-separated records with no quoting.

    Missing or unparsable fields become NULL and extra fields are dropped.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep).option("quote", "").option("escape", "").option("mode", "PERMISSIVE")
        .option("header", "false").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """Each line split at its first tab into ``(key, value)``; with no tab the value is empty."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def read_fixed_width(spark: SparkSession, path: str, key_width: int = 15, skip: int = 1) -> DataFrame:
    """Key from the first ``key_width`` characters, then ``skip`` characters, then the value."""
    line = F.col("value")
    return spark.read.text(path).where(F.length(line) >= key_width + skip).select(
        F.substring(line, 1, key_width).alias("key"), F.expr(f"substr(value, {key_width + skip + 1})").alias("value")
    )


def read_fields(
    spark: SparkSession, path: str, fields: dict[str, tuple[int, str]], pattern: str = r"\s+", strict: bool = False,
    limit: int = -1,
) -> DataFrame:
    """Pick fields by 0-based position after splitting each line on ``pattern``.

    ``fields`` maps an output name to (position, Spark type name). A short
    line gives NULL for the missing positions. With ``limit`` fields, the last
    one takes the rest of the line.
    """
    parts = F.split(F.col("value"), pattern, limit)
    cols = []
    for name, (pos, type_name) in fields.items():
        raw = F.get(parts, pos)
        cols.append((raw if type_name == "string" else parse_number(raw, type_name, strict)).alias(name))
    return spark.read.text(path).select(*cols)


def read_edge_list(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Two integer vertex ids per non-empty line: ``(src bigint, dst bigint)``."""
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    parts = F.split(F.trim(F.col("value")), r"\s+")
    return lines.select(parse_number(F.get(parts, 0), "bigint", strict).alias("src"),
                        parse_number(F.get(parts, 1), "bigint", strict).alias("dst"))


def read_csv(spark: SparkSession, path: str, header: bool, schema: T.StructType | None = None) -> DataFrame:
    """CSV; whether the first line is a header must be stated. Without a schema, types are inferred by one more pass."""
    reader = spark.read.option("header", str(header).lower())
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", "true").csv(path)


def read_headed_fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``write_headed_fields`` wrote. Columns are found by their names in the header line."""
    lines = spark.read.options(**HEADED_FIELDS).csv(path)
    return lines.select(*[
        (unescape_field(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
        for f in schema.fields])


# What all values of a column look like, by its type; the first that fits is taken.
TYPE_PATTERNS = {
    "boolean": r"^(T|F|TRUE|FALSE|true|false)$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$",
}
MISSING = "NA"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A whitespace-separated table with a header line and inferred column types.

    Each file of ``path`` starts with the same header line. When that has one field fewer than the data lines, the first
    data column holds row names and is returned as ``row_name``. ``NA`` is null. A column's type is the narrowest of
    boolean, bigint, double and string that all of its values fit; one aggregate over all lines finds it. Texts are
    unescaped as ``write_headed_fields`` escapes them.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("line")).where("line != ''")
    first = lines.first()
    if first is None:
        return spark.createDataFrame([], "row_name string")
    header, parts = first["line"].split(), F.split("line", r"\s+")
    body = lines.where(F.col("line") != first["line"])
    width = body.agg(F.max(F.size(parts))).first()[0] or len(header)
    names = ["row_name", *header] if width == len(header) + 1 else header
    raw = body.select(*[F.nullif(F.get(parts, F.lit(i)), F.lit(MISSING)).alias(n) for i, n in enumerate(names)])
    misfits = raw.agg(*[F.count_if(~F.col(f"`{n}`").rlike(pattern)).alias(f"{i} {kind}")
                        for i, n in enumerate(names) for kind, pattern in TYPE_PATTERNS.items()]).first()
    kinds = [next((k for k in TYPE_PATTERNS if n != "row_name" and misfits[f"{i} {k}"] == 0), "string") for i, n in enumerate(names)]
    return raw.select(*[(unescape_field(F.col(f"`{n}`")) if kind == "string" else F.col(f"`{n}`").cast(kind)).alias(n) for n, kind in zip(names, kinds)])
