import hashlib

from procurelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

# Made-up texts: case copies, accents, nulls, empties, repeated rows, a long text.
ROWS = [
    (1, "Abc É", "x"), (2, "aBC É", "y"), (3, "abc é", "z"), (4, None, None), (5, "", "x"), (5, "", "x"),
    (6, "word " * 50_000, "x"), (7, "WORD " * 50_000, "y"), (None, "abc É", "x"), (8, "only one", None),
]


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_every_row_gets_its_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, slice string")
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs).collect())
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(lower_ascii(text), []).append(i or 0)
    assert [f[:3] for f in found] == sorted((i, max(g), len(g)) for g in groups.values() for i in g)
    assert sum(f[3] for f in found) == len(groups)
    assert {f[4] for f in found} == {hashlib.sha256(t.encode()).hexdigest() for t in groups}


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, slice string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
