"""A keyed table that micro-batches upsert into, stored as a base snapshot plus per-batch deltas.

Each batch writes only its changed rows (one per key) as a delta, so a batch
costs in proportion to its changes, not to the table. When the deltas have
half as many rows as the base, the table is compacted, too: the batch
writes a new base snapshot holding exactly one row per key. A reader takes the
newest committed base and the deltas committed after it, and keeps each key's
row from the latest batch, so it always sees exactly one row per key with its
newest value.

A commit record per batch names the base and the deltas that it builds on, so
a batch reads one record only. Re-running a batch after a restart reads the
same previous commit, takes the same decision and rewrites the same folder
with the same rows, so replays leave the table unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT = "batch_id long, base long, deltas array<long>, base_rows long, delta_rows long"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], compact_every: int = 50, compact_share: float = 0.5):
        """Compaction comes after ``compact_every`` batches at the latest, which bounds the folders that a read merges."""
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every
        self.compact_share = compact_share

    def _commit(self, spark: SparkSession, batch_id: int | None = None, before: int | None = None) -> Row | None:
        """The record of a batch, or else the newest one (older than ``before``)."""
        name = "" if batch_id is None else f"/{batch_id}"
        try:
            found = spark.read.schema(COMMIT).option("recursiveFileLookup", "true").json(f"{self.path}/_commits{name}")
        except AnalysisException:
            return None
        found = found.where("batch_id is not null")
        return (found if before is None else found.where(F.col("batch_id") < before)).orderBy(F.desc("batch_id")).first()

    def _as_of(self, spark: SparkSession, commit: Row) -> DataFrame:
        table = spark.read.parquet(f"{self.path}/base/v={commit['base']}")
        if not commit["deltas"]:
            return table
        cols = table.columns
        stacked = table.withColumn("_batch", F.lit(commit["base"]).cast("long"))
        for b in commit["deltas"]:
            stacked = stacked.unionByName(
                spark.read.parquet(f"{self.path}/delta/batch={b}").select(*cols).withColumn("_batch", F.lit(b).cast("long"))
            )
        value_cols = [c for c in cols if c not in self.keys]
        newest = stacked.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_row")
        )
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*cols)

    def read(self, spark: SparkSession, schema: str | None = None, as_of: int | None = None) -> DataFrame:
        """The table as of the newest committed batch (or ``as_of``); empty with ``schema`` when nothing is committed."""
        commit = self._commit(spark, as_of)
        if commit is None:
            if schema is None:
                raise ValueError(f"no committed version in {self.path}")
            return spark.createDataFrame([], schema)
        return self._as_of(spark, commit)

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's rows (one per key), commit the batch, and return the rows as written.

        The folders of ``batch_id`` belong to this table; a replay of the batch
        after a restart replaces them with identical content.
        """
        spark = changes.sparkSession
        last = self._commit(spark, batch_id - 1) or self._commit(spark, before=batch_id)
        delta, base = f"{self.path}/delta/batch={batch_id}", f"{self.path}/base/v={batch_id}"
        changes.write.mode("overwrite").parquet(delta)
        written = spark.read.schema(changes.schema).parquet(delta)
        rows = written.count()
        if (last is None or batch_id - last["base"] >= self.compact_every
                or last["delta_rows"] + rows > self.compact_share * last["base_rows"]):
            merged = written
            if last is not None:
                old, new = self._as_of(spark, last), written.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
                same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys]
                merged = old.join(new, same, "left_anti").unionByName(written)
            merged.write.mode("overwrite").parquet(base)
            record = (batch_id, batch_id, [], spark.read.schema(changes.schema).parquet(base).count(), 0)
        else:
            record = (batch_id, last["base"], [*last["deltas"], batch_id], last["base_rows"], last["delta_rows"] + rows)
        spark.createDataFrame([record], COMMIT).coalesce(1).write.mode("overwrite").json(f"{self.path}/_commits/{batch_id}")
        return written
