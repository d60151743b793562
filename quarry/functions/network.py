"""Address forms of packet-trace hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_port(address: Column) -> Column:
    """Remove a final ``.`` plus digits plus an optional ``:``; other text is unchanged.

    ``10.0.0.1.80`` and ``10.0.0.1.443:`` give ``10.0.0.1``; a bare four-part
    address loses its last number; ``10.0.0.1.http`` is kept as it is.
    """
    return F.regexp_replace(address, r"\.[0-9]+:?$", "")


def ipv4_host(address: Column) -> Column:
    """Keep the first four dot-separated components; shorter addresses are unchanged."""
    return F.substring_index(address, ".", 4)


def payload_bytes(data: Column) -> Column:
    """The whole number that a packet's data starts with, up to the first space; NULL if data starts otherwise."""
    return F.regexp_extract(data, r"^([0-9]+)( |\z)", 1).try_cast("bigint")


def dot_components(address: Column) -> Column:
    """Number of dot-separated components of an address."""
    return F.size(F.split(address, r"\."))
