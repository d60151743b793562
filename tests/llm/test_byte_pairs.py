"""Byte-pair encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from quarry.llm.byte_pairs import SPLIT_PATTERN, decode, document_byte_pairs, encode, merge_table, read_ranks, round_trip, WordEncoder
from tests.llm.texts import SCHEMA, collection


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(4)
    return ["<|endoftext|> it's 'll  \n\n x", " " * 3000, "a" * 999, "haha" * 200 + "h", "\n \n\t  y  ", "漢字かな" * 300, "😀🏽‍ é é",
            "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABC0123") for _ in range(5000)), "0123456789" * 100,
            "".join(chr(rng.choice((0x61, 0xE9, 0x4E00, 0x1F600)) + rng.randrange(20)) for _ in range(3000)), "\u0000�▁"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rows = collection(5) + [(1000 + i, t, "x", "y", 0, "s", 0) for i, t in enumerate(odd_texts())]
    rows.append((2000, " ".join(odd_texts() * 60), "x", "y", 0, "s", 0))  # longer than one block
    docs = spark.createDataFrame(rows, SCHEMA.replace("size int", "Ids int")).repartition(3)
    found = decode(encode(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode_ordinary(r.text or "") and r.bytes == (r.text or "").encode()
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_round_trip_equals_both_steps_and_needs_one_process(spark, ranks, scratch_dir):
    rows = collection(5) + [(1000 + i, t, "x", "y", 0, "s", 0) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, SCHEMA.replace("size int", "Ids int")).repartition(3)
    found, expected = round_trip(docs, ranks), decode(encode(docs, ranks), ranks)
    assert found.columns == expected.columns
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    docs.select("doc_id", "text").write.parquet(f"{scratch_dir}/documents.parquet")
    plan = document_byte_pairs(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_joined_windows_equal_the_encoding_of_the_whole(ranks, library):
    rng, words = random.Random(6), WordEncoder(ranks, merge_table(ranks))
    for size in range(1, 9):
        for unit in (2, 3, 5, 50, 2000):
            piece = "".join(rng.choice("abcehinorst"[:size + 2]) for _ in range(unit))
            word = (piece * 2000)[:rng.randrange(257, 2000)]
            assert words.encode_long(word.encode()) == library.encode_ordinary(word)
