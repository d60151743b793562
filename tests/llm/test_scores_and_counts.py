"""Quality rules, word pieces, toxicity and secret scan."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality import BITS, GramModel, count_grams, fit_quality_rules, judge_quality
from quarry.llm.secrets import find_candidates, scan_secrets
from quarry.llm.token_counts import count_pieces
from quarry.llm.toxicity import score_toxicity
from tests.llm.texts import SCHEMA, collection, prose, words


def counts(text: str | None) -> tuple[int, ...]:
    w, t = words(text), text or ""
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    times = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 3)}
    lines = [x for x in t.split("\n") if words(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_brute_force(spark):
    rows = collection(7) + [(900, "a b # c\na b # c\n\n \n<x> | &", "en", "b", 0, "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    judged = judge_quality(docs, fit_quality_rules(docs))
    found = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    expected = [(r[0], *(c := counts(r[1])), c[0] < 50 or 100 * c[4] > 50 * c[0]) for r in rows]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found)


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(200)), "en") for i in range(200)]
    rows += [(1000 + i, " ".join("".join(rng.choice("QXZJKV#%0183") for _ in range(6)) for _ in range(100)), "en") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_quality(docs, fit_quality_rules(docs)).where("kept").collect()}
    assert kept == set(range(200))
    none = docs.limit(0)
    assert judge_quality(none, fit_quality_rules(none)).count() == 0


def test_rare_languages_have_their_own_band(spark):
    rng = random.Random(18)
    vocabulary = {x: ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(300)]
                  for x, letters in {"en": "etaoinshr", "el": "αβγδεζηθ", "ka": "აბგდევზთ"}.items()}
    text = lambda x: " ".join(rng.choice(vocabulary[x]) for _ in range(60))
    rows = [(i, text("en"), "en") for i in range(30_000)] + [(40_000 + i, text("el"), "el") for i in range(25)]
    rows += [(50_000 + i, text("ka"), "ka") for i in range(2)]  # too few for quartiles
    noise = " ".join("".join(rng.choice("QXZJKV#%0183") for _ in range(6)) for _ in range(100))
    docs = spark.createDataFrame([*rows, (60_000, noise, "el")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_quality(docs, fit_quality_rules(docs)).where("kept and lang != 'en'").select("doc_id").collect()}
    assert kept == {r[0] for r in rows if r[2] != "en"}


def test_probabilities_of_a_context_add_up(spark):
    rng = np.random.default_rng(9)
    step = 1 + (1 << BITS) + (1 << 2 * BITS)
    codes, n = np.unique(rng.integers(0, 9, 3000) * step << BITS | rng.integers(0, 64, 3000), return_counts=True)
    model = GramModel.fit(spark.createDataFrame(list(zip(codes.tolist(), n.tolist())), "gram long, n long"))
    for context in (int(codes[0]) >> BITS, int(codes[-1]) >> BITS, 2**46 - 1):
        every = model.logs(spark.range(context << BITS, (context + 1) << BITS).toDF("gram"))
        assert every.count() == 1 << BITS
        assert abs(every.agg(F.sum(F.exp("log"))).first()[0] - 1) < 1e-6


def test_letters_of_all_scripts_stay_apart(spark):
    rng = random.Random(21)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(rng.randrange(0, 90))) for _ in range(400)] + [None, "", "жук", "ДОМ дом"]
    found = count_grams(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)).collect()
    expected = Counter(t[i:i + 4].replace(" ", "\0") for t in texts if t for i in range(len(t) - 3))
    # The code of a run is its characters one after another; a space counts as 0.
    assert {(r.gram % 2**64).to_bytes(8, "big").decode("utf-16-be"): r.n for r in found} == expected


def test_rare_runs_count_like_frequent_ones(spark):
    docs = spark.createDataFrame(collection(22), SCHEMA).repartition(3)
    other = docs.withColumn("text", F.concat("text", F.lit(" Übung 漢字仮名"))).unionByName(docs)  # with runs that the model has never seen
    results = []
    for most in (1 << 20, 200, 0):
        rules = fit_quality_rules(docs, common_runs=most)
        assert len(rules.common.value[0]) <= most
        judged = [r for rows in (docs, other) for r in judge_quality(rows, rules).collect()]
        results.append(sorted((str(r.doc_id), str(r.text), str(r.lang), r.kept, round(r.bits or 0, 6)) for r in judged))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 3 * docs.count()


def test_pieces_equal_greedy_search(spark):
    rng = random.Random(10)
    pieces = {"▁", "▁w", "▁sp", *("".join(rng.choice("w0123é") for _ in range(rng.randrange(1, 6))) for _ in range(150))}
    known = {p.encode() for p in pieces} | {bytes([b]) for b in range(256)}

    def greedy(word: str) -> int:
        left, n = f"▁{word}".encode(), 0
        while left:
            size = next(k for k in range(len(left), 0, -1) if left[:k] in known)
            left, n = left[size:], n + 1
        return n

    rows = collection(11)
    found = count_pieces(spark.createDataFrame(rows, SCHEMA), sorted(p.encode() for p in pieces)).collect()
    expected = [(r[0], len(words(r[1])), sum(map(greedy, words(r[1])))) for r in rows]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.n_words, r.n_pieces)) for r in found)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(12)
    bad = ["vexgrub", "snarfool", "dretch"]  # invented insults
    rows = []
    for i in range(600):
        text = prose(rng, 60).split()
        toxic = i % 4 == 0
        if toxic:
            text[rng.randrange(60)] = rng.choice(bad)
        rows.append((i, " ".join(text), ["en", "fr"][i % 2 if i % 3 else 0], int(toxic), "taken"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, toxicity string")
    scored = score_toxicity(docs.drop("toxic"), docs.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.95
    odd = spark.createDataFrame([(1, None, None), (2, "", "xx"), (2, "", "xx")], "doc_id long, text string, lang string")
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(odd, docs).collect())
    assert score_toxicity(odd, docs.limit(0)).count() == 3
    assert score_toxicity(odd.limit(0), docs).count() == 0


def test_thresholds_come_from_all_labels(spark):
    rng = random.Random(20)
    # In English one in three texts with the word "grim" is labelled toxic, in Icelandic each; all texts are made up.
    texts = [prose(rng, 20, 30) + (" grim" if i % 3 == 0 else "") for i in range(900)]
    texts = [r.text for r in spark.createDataFrame([(t,) for t in texts], "text string").orderBy(F.xxhash64("text")).collect()]
    rows = [(t, "en" if i < 850 else "is", int("grim" in t and (i >= 850 or rng.random() < 0.3))) for i, t in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "text string, lang string, toxic int")
    scored = score_toxicity(labelled.where("lang = 'is'"), labelled, sample=800).collect()
    assert len(scored) == 50 and np.mean([r.toxic == ("grim" in r.text) for r in scored]) > 0.9


def test_secrets_are_told_from_digests(spark):
    rng = random.Random(13)
    draw = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))  # made-up credentials and digests
    labelled = [(i, "src", f'x token = "{draw(40)}" y' if i % 2 else f"in commit {draw(40)} by", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(labelled, "doc_id long, source string, text string, label int")
    rows = [(1, "a", f'my token = "{draw(40)}" and commit {draw(40)} here', 0), (2, None, None, 0), (3, "a", "", 0), (4, "a", "plain words", 0),
            (None, "a", f'{prose(rng, 3000)} token = "{draw(40)}"', 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, score int")
    found = scan_secrets(docs, labelled).collect()
    assert sorted(((r.doc_id, r.number, r.is_secret) for r in found), key=str) == [(1, 0, True), (1, 1, False), (None, 0, True)]
    assert all(r.is_secret and r.score is None for r in scan_secrets(docs, labelled.limit(0)).collect())
    assert scan_secrets(docs.limit(0), labelled).count() == 0


def test_assigned_and_short_secrets_are_found(spark):
    rng = random.Random(19)
    draw = lambda n: "".join(rng.choice("0123456789abcdefGHJKLMNP") for _ in range(n))  # made-up credentials
    forms = ["AWS_SECRET_ACCESS_KEY={}", 'AWS_SECRET_ACCESS_KEY="{}"', "token={}", "password = '{}'", "the password is '{}'"]
    labelled = [(i, "src", forms[i % 5].format(draw(40 if i % 5 < 3 else 13)), 1) for i in range(300)]
    labelled += [(1000 + i, "src", ["in commit {} by", "commit={}", "revision: {}"][i % 3].format(draw(40 if i % 3 else 12)), 0) for i in range(300)]
    secrets = [draw(40), draw(40), draw(40) + "==", "Tr0ub4dor3xyz", "Tr0ub4dor3xyz"]
    rows = [(i, "a", f"see {form.format(secret)} here") for i, (form, secret) in enumerate(zip(forms, secrets))]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string"),
                         spark.createDataFrame(labelled, "doc_id long, source string, text string, label int")).collect()
    assert sorted((r.doc_id, r.candidate) for r in found if r.is_secret) == list(enumerate(secrets))


def test_neighbours_include_other_candidates(spark):
    text = "secret " + " ".join("x" * 20 for _ in range(2)) + " " + "commit=" + "0" * 40 + " end"  # made up
    docs = spark.createDataFrame([(1, "a", text)], "doc_id long, source string, text string")
    found = find_candidates(docs, []).orderBy("number").collect()
    assert [(r.candidate[0], r.named_secret, r.named_digest, r.assigned) for r in found] == [("x", 1, 1, 0), ("x", 1, 1, 0), ("0", 1, 1, 1)]
