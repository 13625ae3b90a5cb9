import itertools
import random

import pytest

from procurelake.llm.spelling import choose_pivots, corpus_words, near_words, spelling_variants


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(itertools.zip_longest(a, b)) if x != y), None)
    return i is not None and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[i:] == b[i + 1 :])


def made_up_words(seed, letters, n):
    draw = random.Random(seed)
    words = {"".join(draw.choices(letters, k=draw.randrange(4, 9))) for _ in range(n)}
    return {w: draw.choice([2, 3, 5, 40, 700]) for w in words}


@pytest.mark.parametrize(("seed", "letters"), [(1, "ab"), (2, "abcé"), (3, "aaaaabñ")])
def test_finds_every_near_word(spark, seed, letters):
    counts = made_up_words(seed, letters, 250)
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"))
    want = {(a, b, counts[b]) for a in counts for b in counts if one_change(a, b)}
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_keys_are_not_broadcast(spark):
    found = near_words(spark.sql("SELECT * FROM VALUES ('colour', 2L), ('colours', 3L) AS t (word, n)"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_forms_lead_to_roots(spark):
    counts = {"colours": 5, "colors": 60, "color": 900, "colon": 89, "velvet": 7, "velvets": 69}
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert tuple(rows["colours"]) == ("colours", "colors", "color", 5, 1, 60)
    assert (rows["colors"].form, rows["colors"].root, rows["colors"].n_near) == ("color", "color", 2)
    assert (rows["colon"].form, rows["colon"].root) == ("color", "color")
    assert tuple(rows["velvet"]) == ("velvet", None, "velvet", 7, 1, None)


def test_pivots_do_not_overlap():
    assert choose_pivots([(0, 3), (1, 4), (9, 0)]) == (0, 3)
    assert choose_pivots([(0, 3), (1, 4), (2, 5)]) == (3, 5)


def test_words_of_odd_texts(spark):
    texts = [(1, "Größere GRÖSSERE ñandúes!"), (2, None), (3, ""), (None, "größere×größere x" + "y" * 5000), (1, "größere")]
    found = corpus_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.word: r.n for r in found.collect()} == {"größere": 2, "grÖssere": 1, "ñandúes": 1, "größere×größere": 1, "x" + "y" * 5000: 1}
    assert spelling_variants(found.where("n > 5")).collect() == []
