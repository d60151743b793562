"""Run one job from the command line.

    spark-submit --py-files quarry.zip quarry/__main__.py JOB DATA_DIR [--out OUT_DIR] [--show N]
    python -m quarry JOB DATA_DIR --master "local[8]"

JOB is the name of a job function in ``quarry.plans`` or ``quarry.streaming.jobs``
taking (spark, data_dir). Without --out, outputs go under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quarry.plans import (
    catalog_jobs,
    graph_jobs,
    network_jobs,
    player_models,
    salary_models,
    sort_jobs,
    spam_models,
    store_models,
    text_jobs,
)
from quarry.streaming import jobs as streaming_jobs

MODULES = [text_jobs, network_jobs, catalog_jobs, graph_jobs, sort_jobs, store_models, player_models,
           salary_models, spam_models, streaming_jobs]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(description="Run one quarry job")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="output folder for jobs that write files")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"quarry-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    fn = available_jobs()[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters and args.out else {}
    fn(spark, args.data_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
