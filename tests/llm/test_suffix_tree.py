import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelake.llm.suffix_tree import SMOOTHING, score_texts

# Made-up texts; documents 5, 6 and 9 are held out.
TEXTS = {
    1: "the cat sat on the mat", 2: "The cat sat on the hat", 3: "the cat sat on a mat and the cat sat on the hat", 4: "a dog sat on the cat",
    5: "the cat sat on the mat again", 6: "mat the on sat cat the", 7: None, 8: " \n\t", 9: "", 10: "the cat sat on the mat", 11: "x " * 3000,
}
HELD_OUT = "doc_id in (5, 6, 9)"


def slow_scores(texts, held_out, depth, least_gain):
    """The tree as plain dictionaries."""
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    train = [t for i, t in tokens.items() if i not in held_out]
    after = {}
    for t in train:
        for i, word in enumerate(t):
            for k in range(min(i, depth) + 1):
                after.setdefault(tuple(t[i - k : i]), Counter())[word] += 1
    first = after[()]
    kept = set()

    def chance(before, word):
        if not before:
            return (first[word] + 1) / (sum(first.values()) + len(first) + 1)
        shorter = chance(before[1:], word)
        if before not in kept:
            return shorter
        n = sum(after[before].values())
        return (after[before][word] + n**SMOOTHING * shorter) / (n + n**SMOOTHING)

    for length in range(1, depth + 1):
        for before in [c for c in after if len(c) == length]:
            n = sum(after[before].values())
            if n > 1:
                gain = 0
                for word, times in after[before].items():
                    shorter = chance(before[1:], word)
                    gain += times * math.log((times - 1 + n**SMOOTHING * shorter) / (n - 1 + n**SMOOTHING) / shorter)
                if gain >= least_gain:
                    kept.add(before)
    score = lambda t, k: sum(math.log10(chance(tuple(t[max(0, i - k) : i]), word)) for i, word in enumerate(t))
    assert any(len(c) == depth for c in kept)
    return {i: (len(t), sum(first[w] > 0 for w in t), sum(first.values()), score(t, 0), score(t, depth)) for i, t in tokens.items()}


@pytest.mark.parametrize(("depth", "least_gain"), [(1, 0.5), (2, 0.5), (3, 0.1)])
def test_equals_a_tree_of_dictionaries(spark, depth, least_gain):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in score_texts(docs, F.expr(HELD_OUT), depth, least_gain).collect()}
    want = slow_scores(TEXTS, {5, 6, 9}, depth, least_gain)
    assert found.keys() == want.keys()
    for i, (n, known, total, base, score) in want.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i in (5, 6, 9), n, known, total)
        assert row.base_score == pytest.approx(base) and row.score == pytest.approx(score, rel=1e-5)
    assert found[5].score > found[6].score  # familiar order of words


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(True)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3, 3]
    assert all((r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0) for r in rows)
    assert score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_held_out_texts_of_a_corpus_gain(spark, sf001):
    from procurelake.llm.suffix_tree import document_scores

    total = document_scores(spark, sf001).where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > 0.95 * total.base
