"""The chain of corpus stages over a small made-up collection."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run
from tests.llm.texts import prose


def test_each_stage_takes_effect_and_keeps_the_rest(spark, scratch_dir):
    rng = random.Random(12)
    clean = [(i, prose(rng, 150), "en", ["a", "b"][i % 2]) for i in range(60)]
    item = prose(rng, 60)  # the same vocabulary, or the quality rules would already reject it as odd
    copies = [(100 + i, clean[0][1], "en", "a") for i in range(3)]
    leaks = [(200, f"{prose(rng, 60)} {item} {prose(rng, 60)}", "en", "a"), (201, item.rsplit(" ", 1)[0], "en", "b")]
    short = [(300, "too short", "en", "a"), (301, None, "en", None), (302, "", None, "b")]
    docs = spark.createDataFrame([*clean, *copies, *leaks, *short], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept, left = docs, []
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    whole = {r[0] for r in clean}
    assert left[0] == whole | {100, 101, 102, 200, 201}
    assert left[1] == whole | {200, 201} and left[2] == whole

    sharded = run(spark, scratch_dir)
    assert {r.doc_id for r in sharded.select("doc_id").collect()} <= whole
    assert {"shard", "slot"} <= set(sharded.columns)
