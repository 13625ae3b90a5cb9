import os
import random

import numpy as np
import pyarrow as pa

from procurelake.llm.toxicity import (
    GAP, choose_landmarks, closest, document_toxicity, fit_toxicity, landmark_kernel, score_toxicity, similarities, split_words,
)


def slow_kernel(a, b):
    """Shared sequences of three letters within five, counted one by one."""

    def profile(word):
        out, word = {}, "^" + word
        for i in range(len(word)):
            for k in range(i + 2, min(i + 5, len(word))):
                for j in range(i + 1, k):
                    key = word[i] + word[j] + word[k]
                    out[key] = out.get(key, 0) + GAP ** (k - i - 2)
        return out

    x, y = profile(a), profile(b)
    norm = lambda p: sum(v * v for v in p.values()) ** 0.5
    return sum(v * y.get(k, 0) for k, v in x.items()) / (norm(x) * norm(y))


def test_kernel_matches_plain_counting():
    words, marks = ["idiot", "idliot", "diotidiot", "banana", "word"], ["idiot", "banana"]
    found = similarities(split_words(pa.array(words)), landmark_kernel(marks))
    expected = np.array([[slow_kernel(w, m) for m in marks] for w in words])
    assert np.allclose(found, np.where(expected < 0.55, 0, expected), atol=1e-5)


def made_up_texts(n, insult):
    """Made-up sentences; every toxic one holds an insult."""
    rng = random.Random(4)
    words = ["stone", "river", "cloud", "motion", "radio", "crown", "plain", "idea", "patient", "a", "of"]
    return [" ".join([*rng.choices(words, k=20), *([rng.choice(["idiot", "clown"])] if insult else [])]) for _ in range(n)]


def test_hidden_insults_and_odd_rows(spark):
    model = fit_toxicity(made_up_texts(40, True), made_up_texts(40, False))
    texts = ["you idiot", "an id-i.ot here", "what an i d i o t", "CLOWN!", "a clowwn", "river of stone", None, "", "plain " * 30_000, "plain " * 30_000 + "idiot"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.score for r in score_toxicity(docs, model).collect()}
    assert [found[i] >= 0.7 for i in range(len(texts))] == [True] * 5 + [False] * 4 + [True]
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert {r.score for r in score_toxicity(docs, fit_toxicity([], ["clean"])).collect()} == {0.0}


def test_rare_insults_and_shared_beginnings_become_landmarks():
    toxic = [f"{t} scum clown" for t in made_up_texts(60, False)]
    toxic += [f"{t} wretch" for t in made_up_texts(6, False)]  # in 1 of 12 toxic texts
    toxic += [f"zarqu{'aeiouxyz'[i]} {t} zarqu{'bcdfghjk'[i]}on" for i, t in enumerate(made_up_texts(8, False))]
    found = choose_landmarks(toxic, made_up_texts(900, False), most=20)
    assert {("scum", False), ("clown", False), ("wretch", False)} <= set(found)
    assert ("zarqu", True) in found
    assert not {word for word, _ in found} & {"stone", "river", "of"}


def test_two_closest_words_match_plain_maxima():
    texts = ["idiot banana idiots", "word", "", "banana banan", "idiot"]
    kernel = landmark_kernel(["idiot", "banana"])
    words = split_words(pa.array(texts))
    found = closest(words, np.arange(len(words.ends)), words.text, kernel, len(texts))
    for row, text in zip(found, texts, strict=True):
        for i, mark in enumerate(["idiot", "banana"]):
            values = [v if v >= 0.55 else 0 for v in (slow_kernel(w, mark) for w in text.split())]
            assert np.allclose([row[i], row[2 + i]], sorted([*values, 0, 0])[:-3:-1], atol=1e-5)


def test_held_out_precision_and_recall(spark, sf001):
    for size, least in (("sf0.01", 0.8), ("sf0.1", 0.9)):
        labels = spark.read.parquet(f"{os.path.dirname(sf001)}/{size}/labels.parquet").select("doc_id", "toxic")
        rows = document_toxicity(spark, f"{os.path.dirname(sf001)}/{size}").join(labels, "doc_id").where("held_out").collect()
        caught = sum(r.predicted and r.toxic for r in rows)
        assert caught >= 0.9 * sum(r.predicted for r in rows)
        assert caught >= least * sum(r.toxic for r in rows)
