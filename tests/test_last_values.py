"""The newest value before each row, where one key has most of the rows; ranges with a file of their own."""

from __future__ import annotations

import glob
import random

import pytest

from quarry.operators.ranking import last_through
from quarry.plans.sort_jobs import range_partitioned_sort


@pytest.mark.parametrize("ranges", [1, 7])
def test_last_through_equals_a_walk_over_the_rows(spark, ranges):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 1, 1, 1, 1, 2, 3]), at, rng.choice([None] * 30 + ["x", "y"])) for at in range(600)]
    expected, newest = [], {}
    for key, at, value in rows:
        newest[key] = value or newest.get(key)
        expected.append((key, at, value, newest[key]))
    rng.shuffle(rows)
    found = last_through(spark.createDataFrame(rows, "key int, at int, value string"), ["key"], ["at"], "value", num_partitions=ranges)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected
    assert last_through(found.drop("last").limit(0), ["key"], ["at"], "value").count() == 0


def test_each_range_is_one_file(spark, sf, scratch_dir):
    range_partitioned_sort(spark, sf, out_dir=scratch_dir)
    assert [len(glob.glob(f"{scratch_dir}/**/ranges/bucket={i}/*.parquet", recursive=True)) for i in range(10)] == [1] * 10
    tasks = {f.rsplit("part-", 1)[1][:5] for f in glob.glob(f"{scratch_dir}/**/ranges/bucket=*/*.parquet", recursive=True)}
    assert len(tasks) == 10
