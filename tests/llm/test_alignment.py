"""Token alignment against a byte-by-byte version that encodes whole texts."""

from __future__ import annotations

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import alignment
from quarry.llm.alignment import align_tokenizers
from tests.llm.test_byte_pairs import odd_texts
from tests.llm.texts import SCHEMA, collection

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def bytes_of(first, second, text):
    """For each byte of space+text the place and id of both its tokens, or None where the tokens don't spell it."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    code = alignment.byte_characters()
    spelled_a = [bytes(code[c] for c in first.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
        return None
    spread = lambda ids, spelled: [(place, i) for place, (i, s) in enumerate(zip(ids, spelled)) for _ in s]
    return list(zip(spread(a, spelled_a), spread(b, spelled_b)))


def expected(texts):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    cut = [bytes_of(first, second, t or "") for t in texts]
    links = [list(dict.fromkeys(c)) if c else [] for c in cut]
    counts = Counter((b, a) for some in links for (_, a), (_, b) in some)
    highest = Counter()
    for (b, _), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for some in links:
        groups: list[tuple[dict, dict]] = []
        for a, b in some:
            if not groups or (a[0] not in groups[-1][0] and b[0] not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][a[0]], groups[-1][1][b[0]] = a[1], b[1]
        n = [counts[b, a] for (_, a), (_, b) in some]
        out.append((len({a for a, _ in some}), len({b for _, b in some}), len(groups), len(some),
                    sum(highest[b[1]] == c for (_, b), c in zip(some, n)), sum(n),
                    ";".join("|".join(",".join(map(str, side.values())) for side in g) for g in groups)))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA.replace("Shard string", "N_A string")).repartition(5)
    found = align_tokenizers(docs, *FILES)
    assert found.columns == ["doc_id", "lang", "source", "size", "packed", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    ids = [(r[0], r[2], r[3], r[4], r[6]) for r in rows]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(i + e) for i, e in zip(ids, expected([r[1] for r in rows])))


def test_alignment_equals_brute_force(spark):
    rows = collection(9) + [(1000 + i, t, "x", "y", 0, "s", 0) for i, t in enumerate([*odd_texts(), "tail ", "two  spaces   here \n x", "▁", "a ▁b"])]
    check(spark, rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_many_small_runs_merged_in_steps(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    rows = collection(10, 30)
    check(spark, rows)


def test_scores_of_many_runs_are_one_row_a_document_before_any_shuffle(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_RECORDS", 50)
    plans, link_scores = [], alignment.link_scores

    def watched(runs, width):
        assert runs.select("run").distinct().count() > 32
        scores = link_scores(runs, width)
        plans.append(scores._jdf.queryExecution().executedPlan().toString())
        return scores

    monkeypatch.setattr(alignment, "link_scores", watched)
    check(spark, collection(12, 60) + [(2000 + i, t, "x", "y", 0, "s", 0) for i, t in enumerate([None, "", "again again", "again again"])])
    assert len(plans) == 1 and "hashpartitioning(row" not in plans[0]
