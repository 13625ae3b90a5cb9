import math

import numpy as np
import pyarrow as pa

from procurelake.llm.common import text_bytes
from procurelake.llm.language_id import code_lengths, document_languages, fit_context_trees, identify_languages

# Made-up sentences of two languages.
TEXTS = {"de": ["der die das und nicht schön", "über den und"], "en": ["the of and that is there", "then the end"]}


def slow_bits(texts, order, text):
    """Escape method C, byte by byte, from plain counts."""
    lower = lambda t: bytes(c + 32 if 65 <= c <= 90 else c for c in t.encode())
    every = {c for t in (x for v in TEXTS.values() for x in v) for c in lower(t)}
    kind = lambda c: c if c in every else None
    counts = {}
    for t in map(lower, texts):
        for i in range(len(t)):
            for k in range(min(i, order) + 1):
                c = counts.setdefault(t[i - k : i], {})
                c[t[i]] = c.get(t[i], 0) + 1
    total = 0.0
    t = lower(text)
    for i in range(len(t)):
        for k in range(min(i, order), -1, -1):
            if k == 0:
                c = counts.get(b"", {})
                n = c.get(t[i], 0) + 1
                total -= math.log2(n / (sum(c.values()) + 256))
                break
            c = counts.get(t[i - k : i])
            if c is None:
                continue
            if t[i] in c:
                total -= math.log2(c[t[i]] / (sum(c.values()) + len(c)))
                break
            total -= math.log2(len(c) / (sum(c.values()) + len(c)))
    return total


def test_code_lengths_match_plain_counting():
    trees = fit_context_trees(TEXTS, order=3, least=1)
    texts = ["The end", "", "nicht und über", "zzz the", "q", *TEXTS["en"]]
    found = code_lengths(trees, *text_bytes(pa.array(texts)))
    expected = [[slow_bits(TEXTS[x], 3, t) for x in ("de", "en")] for t in texts]
    assert np.allclose(found, expected, atol=1e-3)


def test_odd_rows(spark):
    rows = [(1, "the of and"), (2, None), (3, ""), (4, "12 !?"), (5, "und nicht " * 30_000), (None, "und die"), (1, "the of and")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.id or 0, r.lang_pred) for r in identify_languages(docs, fit_context_trees(TEXTS, least=1)).collect())
    assert found == [(0, "de"), (1, "en"), (1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "de")]
    assert {r.lang_pred for r in identify_languages(docs, fit_context_trees({})).collect()} == {"und"}
    assert identify_languages(docs.limit(0), fit_context_trees(TEXTS)).count() == 0


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
