"""Shared plumbing of the batch jobs: publishing a result to tables and text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.sources.sinks import write_lines, write_table
from quarry.sources.storage import job_folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else job_folder(spark, job)


def publish(
    spark: SparkSession,
    df: DataFrame,
    folder: str,
    line: Callable[[DataFrame], Column] | None = None,
    order: list[Column] | None = None,
    text_name: str = "text",
) -> DataFrame:
    """Materialize ``df`` once as Parquet, write its text report, return the stored table.

    The report is written from the stored table, so the result is computed a
    single time. With ``order`` the report's part files, read in name order,
    follow that order.
    """
    table = write_table(df, f"{folder}/table")
    if line is not None:
        report = table.orderBy(*order) if order else table
        write_lines(report, f"{folder}/{text_name}", line(report))
    return table
