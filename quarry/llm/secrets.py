"""Secret scan in DataFrame operations: a broad pattern finds candidates, a random forest removes false positives.

The forest sees length, changes between kinds of characters, how much of the
candidate is made of the collection's common words, what the path looks like,
and the words around it. It learns from labelled findings. Runs of 20 characters
are candidates anywhere; shorter values are where they are assigned to
something, or stand in quotes after a word such as "password".
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import draw_texts
from quarry.sources.storage import cut_lineage

LETTER = "[A-Za-z0-9+/_-]"
SECRET_NAMES = "token|secret|passw|api|auth|key|credential"
ASSIGNED = "(?<=[=:\\s\"'])(?<=[=:][ \\t]{0,3}[\"']?)"
NAMED = f"(?<=[\"'])(?<=(?i:{SECRET_NAMES})[^\"'\\n]{{0,20}}[\"'])"
VALUE = "[A-Za-z0-9+/_!@#$%^*~.-]{8,}(?<![.])"
# An equals sign belongs to a candidate only as padding at its end, not where a value follows.
PADDING = f"(?:={{1,2}}(?![\"']?[={LETTER[1:]}))?"
CANDIDATE = f"(?:(?:{ASSIGNED}|{NAMED}){VALUE}|(?<!{LETTER}){LETTER}{{20,}}+){PADDING}"
# Characters looked at in front of a candidate and behind it.
NEIGHBOURHOOD = 60
# Pieces of text, candidates of 8 characters or more and what is between them, that surely fill a neighbourhood.
PIECES = 2 * (NEIGHBOURHOOD // 8 + 1)
CHANGES = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
FEATURES = ("length", "changes", "digits", "dictionary", "test_path", "assigned", "quoted", "is_name", "named_secret", "named_digest")
COMMON_WORDS = 200
# Labelled findings that the forest is fitted on at most.
SAMPLE = 20_000


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent words of 3 to 12 letters in all texts, ties by code point."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{3,12}+(?!\p{L})"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()]


def find_candidates(docs: DataFrame, dictionary: list[str], *keep: str) -> DataFrame:
    """(doc_id, ``keep``, number, candidate, and the features) for each candidate in ``docs`` (doc_id, source, text).

    ``number`` counts a document's candidates from 0. Null and empty texts have none. ``source`` is taken for the path.
    """
    between, found = F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    rows = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "source", *keep, between.alias("between"), found.alias("found"))

    def ends(piece: Column) -> Column:
        """What neighbours can see of a piece."""
        seen = F.concat(F.left(piece, F.lit(NEIGHBOURHOOD)), F.right(piece, F.lit(NEIGHBOURHOOD)))
        return F.when(F.length(piece) > 2 * NEIGHBOURHOOD, seen).otherwise(piece)

    def neighbours(candidate: Column, number: Column) -> Column:
        own = 2 * number + 2  # its place among the pieces, from 1
        start = F.greatest(F.lit(1), own - PIECES)
        front, behind = F.slice("pieces", start, own - start), F.slice("pieces", own + 1, F.lit(PIECES))
        return F.struct(candidate.alias("candidate"), F.lower(F.right(F.array_join(front, ""), F.lit(NEIGHBOURHOOD))).alias("front"),
                        F.lower(F.left(F.array_join(behind, ""), F.lit(NEIGHBOURHOOD))).alias("behind"))

    pieces = F.flatten(F.transform("between", lambda x, i: F.array(ends(x), ends(F.coalesce(F.get("found", i), F.lit(""))))))
    rows = rows.select("doc_id", "source", *keep, "found", pieces.alias("pieces"))
    rows = rows.select("doc_id", "source", *keep, F.posexplode(F.transform("found", neighbours)).alias("number", "at"))
    rows = rows.select("doc_id", "source", *keep, "number", "at.*")
    size = F.length("candidate")
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    around = F.concat_ws(" ", "front", "behind")
    return rows.select(
        "doc_id", *keep, "number", "candidate", size.cast("double").alias("length"),
        (F.regexp_count("candidate", F.lit(CHANGES)) / size).alias("changes"),
        (F.regexp_count("candidate", F.lit("[0-9]")) / size).alias("digits"),
        (1 - F.length(F.regexp_replace(F.lower("candidate"), known, "")) / size).alias("dictionary"),
        F.coalesce(F.lower("source").rlike("test|example|sample|fixture|lock"), F.lit(False)).cast("double").alias("test_path"),
        F.col("front").rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
        F.col("behind").rlike("^[\"']").cast("double").alias("quoted"),
        F.col("behind").rlike("^[\"']?[ \\t]*[=:][ \\t]*[^\\s=:]").cast("double").alias("is_name"),
        around.rlike(SECRET_NAMES).cast("double").alias("named_secret"),
        around.rlike("commit|sha|md5|digest|checksum|hash|uuid|revision").cast("double").alias("named_digest"))


def fit_filter(findings: DataFrame) -> RandomForestClassificationModel:
    """The forest for candidates with features and ``label`` (1: a secret, 0: a false positive)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=6, seed=9)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings))


def scan_secrets(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, number, candidate, score, is_secret) for each candidate in ``docs``; ``number`` counts them in a document.

    ``labelled`` (doc_id, source, text, label) has texts whose candidates are all secrets (1) or all false positives (0);
    the name that a secret is assigned to counts as a false positive.
    The forest is fitted on at most ``sample`` of these texts, drawn by a hash. Without candidates of both
    kinds nothing can be told apart: then every candidate counts as a secret, with a null score. Repeated rows are
    reported each. Further columns play no part.
    """
    dictionary = common_words(docs)
    drawn = draw_texts(labelled.where("label is not null").select("doc_id", "source", "text", "label"), sample).repartition("text")
    findings = cut_lineage(find_candidates(drawn.withColumn("label", F.col("label").cast("double")), dictionary, "label"))
    findings = findings.withColumn("label", F.when(F.col("is_name") == 1, 0.0).otherwise(F.col("label")))
    candidates = find_candidates(docs, dictionary)
    if findings.select("label").distinct().count() < 2:
        return candidates.select("doc_id", "number", "candidate", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    scored = fit_filter(findings).transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("doc_id", "number", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))
