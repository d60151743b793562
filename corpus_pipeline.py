"""Prepares a document collection for training: clean, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, data_dir) and returns documents. ``run`` writes
what a stage keeps and reads it again for the next one, so a lost executor
costs no more than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import add_leaks
from quarry.llm.mixing import cyclic_weights, mix_sources
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.quality import fit_quality_rules, judge_quality
from quarry.llm.sharding import assign_shards
from quarry.sources.storage import job_folder
from quarry.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return judge_quality(docs, fit_quality_rules(docs)).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return add_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    copies = mix_sources(docs, cyclic_weights(docs)).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot in a global shuffle."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs, folder = read_table(spark, data_dir, "documents"), job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
