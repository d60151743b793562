"""Pieces that several operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sampling import hash_cut

# A word is a maximal run of characters other than space, tab and the line breaks 0A to 0D.
# For bytes this is also what bytes.split() returns.
WORD = r"[^\x20\x09-\x0D]+"


def word_total(text: Column) -> Column:
    """Number of words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; a null becomes the empty text."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash over every column that Spark can hash (all but maps and variants)."""
    plain = [f.name for f in df.schema.fields
             if "map<" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    return F.xxhash64(*[F.col(f"`{name}`") for name in plain]) if plain else F.lit(0).cast("long")


def with_columns(rows: DataFrame, packed: str, **new: Column) -> DataFrame:
    """The original row, packed as a struct, plus new columns; a new column replaces one of the same name."""
    taken = {name.lower() for name in new}
    fields = rows.schema[packed].dataType.names
    return rows.select(*[F.col(packed).getField(f).alias(f) for f in fields if f.lower() not in taken],
                       *[column.alias(name) for name, column in new.items()])


def draw_texts(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the distinct ``rows``, drawn by a hash of their column ``text``.

    The cut-off comes from a count of distinct texts, so only rows of the sample leave their partitions. An eighth of
    the sample is left free, since that count is an estimate.
    """
    mark = F.xxhash64("text")
    n = rows.agg(F.approx_count_distinct(mark, 0.02)).first()[0]
    return rows.where(mark <= hash_cut(n, most * 7 // 8)).distinct().limit(most)


def add_column(rows: DataFrame, name: str, udf: Callable[[Column], Column], of: str) -> DataFrame:
    """The rows plus ``udf`` of the column ``of``, in place of any column of the new name."""
    kept = [F.col("packed").getField(c).alias(c) for c in rows.columns if c.lower() != name.lower()]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("packed"))
    return packed.select("packed", udf(F.col("packed").getField(of)).alias("added")).select(*kept, F.col("added").alias(name))


def chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple]]:
    """Lists of rows whose last column, the text, comes as bytes; each list ends where its texts reach ``most`` bytes."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[:-1]), utf8(batch.columns[-1])):
            rows.append(row)
            held += len(row[-1])
            if held >= most:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` rows, which bounds the memory of what is derived from them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def blocks(texts: Iterable[str | None], most: int) -> Iterator[list[tuple[int, str]]]:
    """Lists of (number of the text, part of it) with about ``most`` characters each.

    A long text is cut only in front of a space behind a visible character, where every tokenizer here starts a new
    word; one without such a place stays whole. Nulls and empty texts have no part.
    """
    parts, held = [], 0
    for number, text in enumerate(texts):
        begin = 0
        while text and begin < len(text):
            end = begin + most
            while (end := text.find(" ", end)) > 0 and text[end - 1].isspace():
                end += 1
            end = len(text) if end < 0 else end
            parts.append((number, text[begin:end]))
            held += end - begin
            begin = end
            if held >= most:
                yield parts
                parts, held = [], 0
    if parts:
        yield parts
