"""Secrets in texts, with false findings removed by a random forest.

Candidates are values assigned to names such as password, secret, token or key,
of any length and with any signs; runs that begin like a known kind of access key;
and other long runs of letters, digits and ``+ / _ -`` with a digit in them.
Most are not secrets (order numbers, hashes, card numbers), so a forest trained on
labelled findings judges each one by its length, its changes between kinds of
characters, how much of it is dictionary words, the path it was found under, and
the words next to it. Words and paths enter as the share of true findings among
the labelled ones next to them, pulled towards the overall share when rare.

The dictionary holds the words that stand next to candidates, over all texts.

Null and empty texts have no findings; a null path is a path like any other.
Repeated rows give repeated findings. If the labelled findings are all true, all
false or none, there is nothing to learn and every finding scores their share of
true ones, or 1 without any.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.llm.common import materialize

_NAME = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|key)[A-Za-z0-9_.-]{0,32}[\"'\])]{0,2}\s{0,8}(?::=|=>|={1,3}|:)\s{0,8}"
_AFTER_SIGN = r"(?<=[=:>]\s{0,8}[\"']?)"  # quickly rules out most places
_ASSIGNED = "|".join(
    [
        rf"(?<={_NAME}\")[^\"\r\n]+(?=\")",
        rf"(?<={_NAME}')[^'\r\n]+(?=')",
        rf"(?<={_NAME}[\"']?)[^\s\"'=:>][^\s\"']*(?<![.,;)\]}}])",
    ]
)
_KNOWN = r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|[rs]k_live_|[rs]k_test_|sk-|npm_|hf_|AIza)[A-Za-z0-9_-]{16,}"
_LONG = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
CANDIDATE = rf"{_AFTER_SIGN}(?:{_ASSIGNED})|(?<![A-Za-z0-9+/_-])(?:{_KNOWN}|{_LONG})"
CHANGES = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
FEATURES = ["length", "changes", "digits", "kinds", "coverage", "path_rate", "most_telling", "least_telling"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate: ``doc_id``, ``path``, ``place`` (word number), ``finding``
    and ``near``, up to four words next to it in lower case."""
    word = lambda i: F.get(F.col("words"), i)
    # The same text with a mark before each finding tells in which words they begin.
    marked = F.regexp_replace(F.translate("text", "\1", "\2"), CANDIDATE, "\1$0")
    marks = F.transform(F.split(marked, r"\s+"), lambda w, i: F.array_repeat(i, F.regexp_count(w, F.lit("\1"))))
    around = lambda i, finding: F.array(
        word(i - 2), word(i - 1), F.regexp_extract(word(i), r"^(.*?)[=:]", 1), word(i + F.regexp_count(finding, F.lit(r"\s+")) + 1)
    )
    letters = lambda w: F.lower(F.regexp_replace(w, r"[^\p{L}]", ""))
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(path_col), F.lit("")).alias("path"))
        .where(F.col("text").rlike(CANDIDATE))
        .select(
            "doc_id",
            "path",
            F.split("text", r"\s+").alias("words"),
            F.flatten(marks).alias("place"),
            F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("finding"),
        )
        .withColumn("c", F.arrays_zip("place", "finding"))
        .select("doc_id", "path", F.explode(F.transform("c", lambda c: c.withField("near", around(c["place"], c["finding"])))).alias("c"))
        .select(
            "doc_id",
            "path",
            F.col("c.place").alias("place"),
            F.col("c.finding").alias("finding"),
            F.array_distinct(F.filter(F.transform("c.near", letters), lambda w: F.length(w) > 1)).alias("near"),
        )
    )


def _rates(labelled: DataFrame, column: Column, name: str, overall: float) -> DataFrame:
    """The share of true findings per value, as if ten more had the overall share."""
    return (
        labelled.select(column.alias(name), "label")
        .groupBy(name)
        .agg(((F.sum("label") + 10 * overall) / (F.count(F.lit(1)) + 10)).alias(f"{name}_rate"))
    )


def _features(candidates: DataFrame, labelled: DataFrame, dictionary: DataFrame, overall: float) -> DataFrame:
    """The candidates, which have a ``key`` of their own, with their ``FEATURES``."""
    text = F.col("finding")
    near = (
        candidates.select("key", F.explode_outer("near").alias("word"))
        .join(_rates(labelled, F.explode("near"), "word", overall), "word", "left")
        .groupBy("key")
        .agg(F.max("word_rate").alias("most_telling"), F.min("word_rate").alias("least_telling"))
    )
    covered = (
        candidates.select("key", F.explode_outer(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
        .join(dictionary.withColumn("known", F.lit(True)), "word", "left")
        .groupBy("key")
        .agg(F.sum(F.when(F.col("known"), F.length("word")).otherwise(0)).alias("covered"))
    )
    return (
        candidates.join(near, "key")
        .join(covered, "key")
        .join(_rates(labelled, F.col("path"), "path", overall), "path", "left")
        .withColumns(
            {
                "length": F.length(text),
                "coverage": F.col("covered") / F.length(text),
                "changes": F.regexp_count(text, F.lit(CHANGES)) / F.length(text),
                "digits": F.regexp_count(text, F.lit("[0-9]")) / F.length(text),
                "kinds": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
            }
        )
        .fillna(overall, ["path_rate", "most_telling", "least_telling"])
    )


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str = "source",
    most_labelled: int = 20_000,
    trees: int = 30,
) -> DataFrame:
    """Score every candidate in ``docs``: ``doc_id``, ``place``, ``finding``, ``score``
    (0 to 1) and ``is_secret``. ``labelled`` has the columns of
    ``find_candidates`` and ``label`` (1 for true findings); up to
    ``most_labelled`` of its rows, chosen by a hash, are used."""
    key = F.monotonically_increasing_id()
    found = find_candidates(docs, id_col, text_col, path_col)
    candidates = materialize(found.withColumn("key", key), "secret-candidates")
    chosen = labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id", "place", "finding")).limit(most_labelled)
    chosen = materialize(chosen.select("finding", "path", "near", "label").withColumn("key", key), "labelled-findings")
    true, total = chosen.agg(F.sum("label"), F.count(F.lit(1))).first()
    overall = true / total if total else 1.0
    if overall in (0.0, 1.0):
        scored = candidates.withColumn("score", F.lit(overall))
    else:
        dictionary = candidates.select(F.explode("near").alias("word")).where(F.length("word") >= 4).distinct()
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        training = materialize(_features(chosen, chosen, dictionary, overall), "secret-training")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, labelCol="label")
        model = forest.fit(assembler.transform(training))
        judged = model.transform(assembler.transform(_features(candidates, chosen, dictionary, overall)))
        scored = judged.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "place", "finding", "score", (F.col("score") >= 0.5).alias("is_secret"))
