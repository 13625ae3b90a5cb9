import random
import re

import pytest

from procurelake.llm import jaccard_join
from procurelake.llm.jaccard_join import drop_similar_documents, similar_documents


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def brute_force(rows, words, percent):
    sets = [shingles(t, words) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if label[j] < label[i] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i], changed = label[j], True
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label, strict=True))


def made_up_rows():
    """Variants of a few random texts, from one to many changed words, in groups
    that hang together through chains; plus copies and odd rows."""
    rng = random.Random(8)
    texts = []
    for size in (4, 12, 60, 200, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(30):
            texts.append(" ".join(base))
            base = list(base) if rng.random() < 0.7 else base
            for _ in range(rng.randrange(0, 1 + size // 40)):
                base[rng.randrange(size)] = f"v{rng.randrange(3000)}"
    texts += [None, "", " \t", "one", "One", "two words", "é É", texts[70].upper(), "long " * 40_000]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(3, texts[3])]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string").repartition(4)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect())
    expected = brute_force(rows, words, percent)
    assert found == expected
    assert 10 < len({r[2] for r in expected}) < 150


def test_one_of_each_component_stays(spark):
    rows = [(5, "a b c d e f"), (2, "A b c d e f"), (9, None), (None, "a b c d e f"), (None, "alone"), (5, "another text under a known number")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_similar_documents(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2], rows[4], rows[5]}
    assert similar_documents(docs.limit(0)).count() == 0


def test_candidates_of_a_large_group_stay_few(spark, monkeypatch):
    """Long variants of one text, all near the limit of similarity, share many blocks."""
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(3000)], []
    for _ in range(120):
        changed = list(base)
        for place in rng.sample(range(3000), 30):
            changed[place] = f"v{rng.random()}"
        texts.append(" ".join(changed))
    compared = []
    verify = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: (compared.append(pairs.count()), verify(pairs, *rest))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.component_id for r in similar_documents(docs).collect()} == {0}
    assert sum(compared) < 10 * len(texts)


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_fewer_words_than_a_shingle_in_a_whole_batch(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
    assert [tuple(r) for r in similar_documents(docs).collect()] == [(1, 1, 1)]
