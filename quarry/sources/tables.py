"""Declared schemas of the input tables and a reader that applies them.

Reading with an explicit schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


IP_TRACE = _schema(
    ("time", _S), ("connection_id", _L), ("source", _S), ("s", _S),
    ("destination", _S), ("protocol", _S), ("data", _S), ("captured_at", _TS),
)
BLOCK_LOG = _schema(("connection_id", _L), ("action", _S), ("logged_at", _TS))
CORPUS_LINES = _schema(
    ("line_id", _L), ("doc", _S), ("line_no", _I), ("text", _S), ("ingested_at", _TS),
)
SORT_RECORDS = _schema(("line_no", _L), ("line", _S))
TRACTS = _schema(
    ("usps", _S), ("geoid", _S), ("pop10", _I), ("hu10", _I), ("aland", _L),
    ("awater", _L), ("aland_sqmi", _D), ("awater_sqmi", _D), ("intptlat", _D),
    ("intptlong", _D),
)
REPOS = _schema(
    ("name", _S), ("language", _S), ("owner", _S), ("description", _S),
    ("created_at", _TS), ("pushed_at", _TS), ("forks", _L), ("open_issues", _L),
    ("watchers", _L), ("size_kb", _L), ("license", _S), ("default_branch", _S),
    ("stars", _L), ("repo_id", _L), ("topics", T.ArrayType(_S)),
)
GRAPH_EDGES = _schema(("src", _L), ("dst", _L))
CARSEAT_STORES = _schema(
    ("store_id", _L), ("sales", _D), ("comp_price", _I), ("income", _I),
    ("advertising", _I), ("population", _I), ("price", _I), ("shelve_loc", _S),
    ("age", _I), ("education", _I), ("urban", _S), ("us", _S), ("in_train", _B),
)
PLAYER_SEASONS = _schema(
    ("player_id", _L), ("at_bat", _I), ("hits", _I), ("hm_run", _I), ("runs", _I),
    ("rbi", _I), ("walks", _I), ("years", _I), ("c_at_bat", _I), ("c_hits", _I),
    ("c_hm_run", _I), ("c_runs", _I), ("c_rbi", _I), ("c_walks", _I), ("league", _S),
    ("division", _S), ("put_outs", _I), ("assists", _I), ("errors", _I),
    ("salary", _D), ("new_league", _S),
)
# Mail features: 18 word frequencies, 6 character frequencies and 3 capital-run statistics.
MAIL_WORDS = (
    "offer", "free", "money", "credit", "order", "win", "meeting", "project", "report",
    "remove", "address", "business", "internet", "receive", "you", "your", "re", "edu",
)
MAIL_CHARS = ("semicolon", "paren", "bracket", "bang", "dollar", "hash")
MAIL_FEATURES = (
    [f"word_freq_{w}" for w in MAIL_WORDS]
    + [f"char_freq_{c}" for c in MAIL_CHARS]
    + ["capital_run_avg", "capital_run_longest", "capital_run_total"]
)
MAIL_MESSAGES = _schema(
    ("msg_id", _L),
    *[(name, _D) for name in MAIL_FEATURES[:-2]],
    ("capital_run_longest", _I), ("capital_run_total", _I), ("is_spam", _I),
)

SCHEMAS: dict[str, T.StructType] = {
    "ip_trace": IP_TRACE,
    "block_log": BLOCK_LOG,
    "corpus_lines": CORPUS_LINES,
    "sort_records": SORT_RECORDS,
    "tracts": TRACTS,
    "repos": REPOS,
    "graph_edges": GRAPH_EDGES,
    "carseat_stores": CARSEAT_STORES,
    "player_seasons": PLAYER_SEASONS,
    "mail_messages": MAIL_MESSAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
