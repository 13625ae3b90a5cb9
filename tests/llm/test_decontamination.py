import random
import re

import numpy as np
import pytest

from procurelake.llm.decontamination import find_passages
from procurelake.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_index_finds_every_place():
    rng = np.random.default_rng(5)
    text = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in (1, 30, 7, 200, 30)])
    index = FMIndex(text, 3, sample=4)
    phrases = rng.integers(1, 4, (60, 4))
    lengths = rng.integers(1, 5, 60)
    low, high = index.search(phrases, lengths)
    for p, n, a, b in zip(phrases.tolist(), lengths.tolist(), low, high, strict=True):
        expected = [i for i in range(len(text)) if text[i : i + n].tolist() == p[:n]]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == expected


def brute_force(text, items, window):
    lower = lambda t: WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = lower(text), set(), set()
    for name, item in items:
        w = lower(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [10**9, 40])
def test_matches_brute_force(spark, block_chars):
    # Made-up words from a small vocabulary, so that chance matches abound.
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(["a", "É", "b7", "Ce", "d,", "x-y"], k=n))
    items = [(i, text(rng.randrange(2, 9))) for i in range(12)] + [(20, None), (21, ""), (22, "d"), (3, text(6))]
    texts = [text(rng.randrange(0, 60)) for _ in range(80)] + [None, "", "?!", items[0][1] + " " + items[0][1], "new " * 20_000 + items[1][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=4, block_chars=block_chars)
    rows = {r.id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found.collect()}
    assert rows == {i: brute_force(t, items, 4) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.spans for r in find_passages(docs, nothing).collect()] == [[]]
    assert find_passages(docs.limit(0), nothing).count() == 0
