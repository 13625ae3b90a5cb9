import math
import random
import re
from collections import Counter

from procurelake.llm.ranked_search import rank_documents

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_ranking(docs, queries, k):
    found = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(found), sum(n for _, _, n in found)
    df = Counter(t for _, c, _ in found for t in c)
    out = []
    for name, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, c, n in found:
            m = 50 + 50 * n * n_docs // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t])
            if score:
                scores.append((-score, i))
        out += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def random_texts(seed, n):
    """Made-up texts: few words are in most of them, many are rare."""
    draw = random.Random(seed)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(2000)]
    return [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(n)]


def search(spark, docs, queries, **options):
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = rank_documents(documents, spark.createDataFrame(queries, "item_id long, text string"), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_scoring_every_document(spark):
    docs = list(enumerate(random_texts(1, 400)))
    docs += [(1000 + i, t) for i, t in docs[:40]] + [(2000, None), (2001, ""), (2002, "!?"), (2003, "É w1 ñ" * 500)]
    queries = list(enumerate(random_texts(2, 25))) + [(90, None), (91, "..."), (92, "unheard-of"), (93, "É W1 w1")]
    assert search(spark, docs, queries, k=7) == slow_ranking(docs, queries, 7)


def test_groups_of_queries_give_the_same(spark):
    docs, queries = list(enumerate(random_texts(3, 50))), list(enumerate(random_texts(4, 8)))
    assert search(spark, docs, queries, k=3, group_bytes=300) == slow_ranking(docs, queries, 3)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a b")]) == []
    assert search(spark, [(1, "a b")], []) == []
