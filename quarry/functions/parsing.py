"""Parsing and formatting of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_number(text: Column, type_name: str = "bigint", strict: bool = False) -> Column:
    """String to number; malformed text gives NULL, or fails the job when ``strict``."""
    return text.cast(type_name) if strict else text.try_cast(type_name)


# What stands for white space and the escape sign itself where a text field ends at white space.
ESCAPES = {"%": "%25", " ": "%20", "\t": "%09", "\n": "%0A", "\v": "%0B", "\f": "%0C", "\r": "%0D", "\0": "%00"}
EMPTY = "%-"


def escape_field(text: Column, keep: str = "") -> Column:
    """A text without white space, other than the characters in ``keep``; the empty text becomes a sign of its own."""
    out = text
    for character, code in ESCAPES.items():
        if character not in keep:
            out = F.replace(out, F.lit(character), F.lit(code))
    return F.when(text == "", F.lit(EMPTY)).otherwise(out)


def unescape_field(text: Column) -> Column:
    """The text that ``escape_field`` was given."""
    out = F.replace(text, F.lit(EMPTY), F.lit(""))
    for character, code in reversed(ESCAPES.items()):
        out = F.replace(out, F.lit(code), F.lit(character))
    return out


def delimited_line(cols: list[Column], sep: str = "\t") -> Column:
    """Fields joined by ``sep`` with NULL written as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
