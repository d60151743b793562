"""Packet-trace jobs: loading with validation, TCP fan-out, and the firewall log.

The firewall log is the inner join of trace rows with their connection's
``Blocked`` verdicts. Verdicts are first reduced to one row per connection
with a multiplicity, so the join's build side is small per key and a
repeated verdict still multiplies the output as a join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.network import dot_components, ipv4_host, payload_bytes, strip_port
from quarry.functions.parsing import escape_field, unescape_field
from quarry.operators.ranking import last_through, rank_rows, top_k
from quarry.plans.common import output_folder, publish
from quarry.sources.readers import read_fields
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import IP_TRACE, read_table, table_path

TRACE_COLUMNS = [f.name for f in IP_TRACE.fields]


def trace_validation(trace: DataFrame) -> DataFrame:
    """Tag each trace row with the first failed check, or NULL when the row is valid."""
    reason = (
        F.when(F.col("connection_id").isNull(), F.lit("null connection_id"))
        .when(F.col("protocol").isNull(), F.lit("null protocol"))
        .when(F.col("source").isNull() | (dot_components(F.col("source")) < 4), F.lit("source has fewer than four components"))
        .when(F.col("destination").isNull() | (dot_components(F.col("destination")) < 4), F.lit("destination has fewer than four components"))
    )
    return trace.withColumn("reason", reason)


def load_ip_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the trace with its declared schema; write valid rows as a table and the rest to quarantine.

    One scan and one write: rows are routed by a ``status`` partition column,
    so the clean table is ``status=clean`` and the quarantine ``status=quarantine``.
    """
    folder = output_folder(spark, "load_ip_trace", out_dir)
    trace = spark.read.schema(IP_TRACE).parquet(table_path(data_dir, "ip_trace"))
    tagged = trace_validation(trace).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    tagged.write.partitionBy("status").parquet(f"{folder}/trace")
    return spark.read.schema(tagged.schema).parquet(f"{folder}/trace").where("status = 'clean'").select(*TRACE_COLUMNS)


def address_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port-stripped and host-only forms of each trace row's source and destination."""
    trace = read_table(spark, data_dir, "ip_trace")
    return trace.select(
        "source", "destination",
        strip_port(F.col("source")).alias("source_stripped"),
        strip_port(F.col("destination")).alias("destination_stripped"),
        ipv4_host(F.col("source")).alias("source_host"),
        ipv4_host(F.col("destination")).alias("destination_host"),
    )


def tcp_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port-stripped (source, destination) of TCP packets (protocol exactly ``tcp``)."""
    trace = read_table(spark, data_dir, "ip_trace")
    return trace.where(F.col("protocol") == "tcp").select(
        strip_port(F.col("source")).alias("source"), strip_port(F.col("destination")).alias("destination")
    )


def tcp_fanout(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Batch job: the ``k`` TCP source hosts reaching the most distinct destination hosts.

    The distinct count is planned as an aggregate on (source, destination)
    followed by a count per source, so a scanning host that sends a large
    share of all packets is spread over many reducers.
    """
    folder = output_folder(spark, "tcp_fanout", out_dir)
    fanout = tcp_host_pairs(spark, data_dir).groupBy("source").agg(
        F.count_distinct("destination").alias("n_destinations")
    )
    best = top_k(fanout, [F.col("n_destinations").desc(), F.col("source").asc()], k)
    result = best.select("rank", "source", "n_destinations")
    return publish(spark, result, folder, lambda d: F.concat_ws("\t", "source", "n_destinations"), order=[F.col("rank")])


def tcp_fanout_approx(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct destination hosts per TCP source, from sketches of at most 2 to the power ``log_size`` bytes.

    A source with few destinations has a small sketch that counts nearly exactly.
    """
    return tcp_host_pairs(spark, data_dir).groupBy("source").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("destination", log_size)), F.lit(0)).alias("n_destinations_est")
    )


def _packets(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    trace = read_table(spark, data_dir, "ip_trace").select("time", "connection_id", "source", "destination")
    judged = read_table(spark, data_dir, "block_log").select("connection_id").distinct()
    return trace.join(judged, "connection_id", how).select("time", "connection_id", "source", "destination")


def packets_with_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows whose connection has any entry in the verdict log."""
    return _packets(spark, data_dir, "left_semi")


def packets_without_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows whose connection has no entry in the verdict log; those without a connection are among them."""
    return _packets(spark, data_dir, "left_anti")


def firewall_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: packets of each source host, and how many of them the firewall never judged.

    The packets without a verdict are written as a table of their own.
    """
    folder = output_folder(spark, "firewall_coverage", out_dir)
    unjudged = publish(spark, packets_without_verdict(spark, data_dir), f"{folder}/unjudged")
    rows = read_table(spark, data_dir, "ip_trace").select("source", F.lit(0).alias("u")).unionByName(unjudged.select("source", F.lit(1).alias("u")))
    counts = rows.groupBy(ipv4_host(F.col("source")).alias("source")).agg(
        F.count_if(F.col("u") == 0).alias("n_packets"), F.count_if(F.col("u") == 1).alias("n_unjudged"))
    return counts.withColumn("share", F.col("n_unjudged") / F.col("n_packets"))


PACKET_FIELDS = ("time", "connection_id", "source", "s", "destination", "protocol", "data")


def write_packet_lines(trace: DataFrame, path: str) -> None:
    """One line per packet, its fields separated by single spaces; ``data`` comes last and may hold spaces."""
    texts = [escape_field(F.col(c).cast("string"), " " if c == "data" else "").alias(c) for c in PACKET_FIELDS]
    write_delimited(trace.select(*texts), path, " ")


def host_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: packets and payload bytes that each host sent and received, from a trace in text files."""
    path = f"{output_folder(spark, 'host_traffic', out_dir)}/packets"
    write_packet_lines(read_table(spark, data_dir, "ip_trace"), path)
    fields = {c: (PACKET_FIELDS.index(c), "string") for c in ("source", "destination", "data")}
    packets = read_fields(spark, path, fields, pattern=" ", limit=len(PACKET_FIELDS)).select(*[unescape_field(F.col(c)).alias(c) for c in fields])
    size, none = F.coalesce(payload_bytes(F.col("data")), F.lit(0)), F.lit(0).cast("long")
    totals = ("packets_sent", "bytes_sent", "packets_received", "bytes_received")

    def side(address: str, *values: Column) -> Column:
        return F.struct(ipv4_host(F.col(address)).alias("host"), *[v.cast("long").alias(t) for v, t in zip(values, totals)])

    sides = F.array(side("source", F.lit(1), size, none, none), side("destination", none, none, F.lit(1), size))
    return packets.select(F.inline(sides)).groupBy("host").agg(*[F.sum(t).alias(t) for t in totals])


def packets_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall leaks: packets captured while the newest verdict of their connection was ``Blocked``.

    Packets and verdicts of a connection are laid in order of time, so each packet looks back at one verdict and no pairs
    are formed. A busy connection is spread over tasks by time.
    """
    none = lambda kind: F.lit(None).cast(kind)
    log = read_table(spark, data_dir, "block_log").where("connection_id is not null and logged_at is not null").select(
        "connection_id", F.col("logged_at").alias("at"), F.lit(0).alias("is_packet"), "action", F.struct("logged_at", "action").alias("verdict"),
        none("string").alias("time"), none("string").alias("source"), none("string").alias("destination"))
    trace = read_table(spark, data_dir, "ip_trace").where("connection_id is not null and captured_at is not null").select(
        "connection_id", F.col("captured_at").alias("at"), F.lit(1).alias("is_packet"), none("string").alias("action"),
        none(log.schema["verdict"].dataType).alias("verdict"), "time", "source", "destination")
    placed = last_through(log.unionByName(trace), ["connection_id"], ["at", "is_packet", "action"], "verdict")
    return placed.where("is_packet = 1 and last.action = 'Blocked'").select(
        "time", "connection_id", "source", "destination", F.col("at").alias("captured_at"), F.col("last.logged_at").alias("blocked_at"))


def blocked_verdicts(block_log: DataFrame) -> DataFrame:
    """Connections with a verdict spelled exactly ``Blocked``, with the number of such verdicts."""
    return (
        block_log.where((F.col("action") == "Blocked") & F.col("connection_id").isNotNull())
        .groupBy("connection_id")
        .agg(F.count(F.lit(1)).alias("n_blocked"))
    )


def blocked_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows joined with each of their connection's ``Blocked`` verdicts."""
    trace = read_table(spark, data_dir, "ip_trace").select("time", "connection_id", "source", "destination")
    verdicts = blocked_verdicts(read_table(spark, data_dir, "block_log"))
    joined = trace.join(verdicts, "connection_id", "inner")
    return joined.select(
        "time", "connection_id", "source", "destination",
        F.explode(F.array_repeat(F.lit("Blocked"), F.col("n_blocked").cast("int"))).alias("action"),
    )


def _firewall(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    folder = output_folder(spark, "firewall_log", out_dir)
    log = publish(
        spark, blocked_trace(spark, data_dir), f"{folder}/log",
        lambda d: F.concat_ws(" ", "time", "connection_id", "source", "destination", "action"),
    )
    per_source = log.groupBy("source").agg(F.count_distinct("connection_id").alias("n"))
    ranked = rank_rows(per_source, [("n", "desc"), ("source", "asc")]).select("rank", "source", "n")
    summary = publish(spark, ranked, f"{folder}/by_source", lambda d: F.concat_ws("\t", "source", "n"), order=[F.col("rank")])
    return log, summary


def firewall_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: the firewall log (trace rows of blocked connections), with its per-source summary."""
    return _firewall(spark, data_dir, out_dir)[0]


def blocked_connections_by_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct blocked connections per raw source (port kept), ranked by count."""
    return _firewall(spark, data_dir, out_dir)[1]


def _firewall_hosts(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    folder = output_folder(spark, "firewall_log_hosts", out_dir)
    hosts = blocked_trace(spark, data_dir).select(
        "time", "connection_id", ipv4_host(F.col("source")).alias("source"),
        ipv4_host(F.col("destination")).alias("destination"), "action",
    )
    log = publish(
        spark, hosts, f"{folder}/log",
        lambda d: F.concat_ws(" ", "time", "connection_id", "source", "destination", "action"),
        order=[F.col("connection_id")],
    )
    per_host = log.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    ranked = rank_rows(per_host, [("n", "desc"), ("source", "asc")]).select("rank", "n", "source")
    summary = publish(
        spark, ranked, f"{folder}/by_host",
        lambda d: F.format_string("(%d,%s)", F.col("n"), F.col("source")), order=[F.col("rank")],
    )
    return log, summary


def firewall_log_hosts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: blocked trace rows with host-only addresses, reported in connection-id order."""
    return _firewall_hosts(spark, data_dir, out_dir)[0]


def blocked_rows_by_host(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blocked trace rows per host-only source, ranked by count."""
    return _firewall_hosts(spark, data_dir, out_dir)[1]


# Reference SQL (DuckDB dialect) for the network jobs.
_BLOCKED_JOIN_SQL = """
SELECT t.time, t.connection_id, t.source, t.destination, b.action
FROM ip_trace t JOIN block_log b ON t.connection_id = b.connection_id
WHERE b.action = 'Blocked'
"""

FIREWALL_LOG_SQL = _BLOCKED_JOIN_SQL

BLOCKED_CONNECTIONS_BY_SOURCE_SQL = f"""
WITH log AS ({_BLOCKED_JOIN_SQL}),
g AS (SELECT source, count(DISTINCT connection_id) AS n FROM log GROUP BY source)
SELECT CAST(row_number() OVER (ORDER BY n DESC, source) AS INTEGER) AS rank, source, n FROM g
"""

_HOST_SQL = "CASE WHEN len(string_split({c}, '.')) > 4 THEN array_to_string(string_split({c}, '.')[1:4], '.') ELSE {c} END"

FIREWALL_LOG_HOSTS_SQL = f"""
SELECT time, connection_id, {_HOST_SQL.format(c='source')} AS source,
       {_HOST_SQL.format(c='destination')} AS destination, action
FROM ({_BLOCKED_JOIN_SQL})
"""

BLOCKED_ROWS_BY_HOST_SQL = f"""
WITH g AS (SELECT source, count(*) AS n FROM ({FIREWALL_LOG_HOSTS_SQL}) GROUP BY source)
SELECT CAST(row_number() OVER (ORDER BY n DESC, source) AS INTEGER) AS rank, n, source FROM g
"""

_STRIP_SQL = "regexp_replace({c}, '\\.[0-9]+:?$', '')"

ADDRESS_FORMS_SQL = f"""
SELECT source, destination, {_STRIP_SQL.format(c='source')} AS source_stripped,
       {_STRIP_SQL.format(c='destination')} AS destination_stripped,
       {_HOST_SQL.format(c='source')} AS source_host, {_HOST_SQL.format(c='destination')} AS destination_host
FROM ip_trace
"""

TCP_FANOUT_SQL = f"""
WITH p AS (SELECT {_STRIP_SQL.format(c='source')} AS source, {_STRIP_SQL.format(c='destination')} AS destination
           FROM ip_trace WHERE protocol = 'tcp'),
g AS (SELECT source, count(DISTINCT destination) AS n_destinations FROM p GROUP BY source)
SELECT CAST(row_number() OVER (ORDER BY n_destinations DESC, source) AS INTEGER) AS rank, source, n_destinations
FROM g ORDER BY rank LIMIT 10
"""

LOAD_IP_TRACE_SQL = """
SELECT * FROM ip_trace
WHERE connection_id IS NOT NULL AND protocol IS NOT NULL
  AND len(string_split(source, '.')) >= 4 AND len(string_split(destination, '.')) >= 4
"""

PACKETS_WITH_VERDICT_SQL = """
SELECT time, connection_id, source, destination FROM ip_trace
WHERE connection_id IN (SELECT connection_id FROM block_log WHERE connection_id IS NOT NULL)
"""

PACKETS_WITHOUT_VERDICT_SQL = """
SELECT time, connection_id, source, destination FROM ip_trace t
WHERE NOT EXISTS (SELECT 1 FROM block_log b WHERE b.connection_id = t.connection_id)
"""

PACKETS_AFTER_BLOCK_SQL = """
WITH v AS (SELECT connection_id, logged_at, CASE WHEN bool_or(action IS NOT NULL) THEN max(action) END AS action
           FROM block_log WHERE connection_id IS NOT NULL GROUP BY ALL)
SELECT t.time, t.connection_id, t.source, t.destination, t.captured_at, v.logged_at AS blocked_at
FROM ip_trace t ASOF JOIN v ON t.connection_id = v.connection_id AND t.captured_at >= v.logged_at
WHERE v.action = 'Blocked'
"""

PAYLOAD_SQL = "coalesce(TRY_CAST(regexp_extract(data, '^([0-9]+)( |$)', 1) AS BIGINT), 0)"

HOST_TRAFFIC_SQL = f"""
WITH p AS (SELECT {_HOST_SQL.format(c='source')} AS source, {_HOST_SQL.format(c='destination')} AS destination, {PAYLOAD_SQL} AS size
           FROM ip_trace),
sides AS (SELECT source AS host, 1 AS sent, size AS sent_size, 0 AS got, 0 AS got_size FROM p
          UNION ALL SELECT destination, 0, 0, 1, size FROM p)
SELECT host, CAST(sum(sent) AS BIGINT) AS packets_sent, CAST(sum(sent_size) AS BIGINT) AS bytes_sent,
       CAST(sum(got) AS BIGINT) AS packets_received, CAST(sum(got_size) AS BIGINT) AS bytes_received
FROM sides GROUP BY host
"""
