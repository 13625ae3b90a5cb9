import random
import zlib

import numpy as np
import pytest

from procurelake.llm.packing import fullest, pack_documents, plan_packing
from procurelake.llm.token_files import read_token_files, write_token_files
from procurelake.llm.tokens import Encoder, read_tokenizer, tokenizer_path

# Made-up texts with odd spacing, marks, digits, accents and control strings.
SIGNS = ["a", "B", "é", "'s", "'", "t", " ", "  ", "\n", "\t", ".", ",", "0", "7", "²", "<|endoftext|>", "\x1c", "\xa0", "ß", "日本", "́", "_", "x"]
TEXTS = ["".join(random.Random(i).choices(SIGNS, k=i % 60)) for i in range(400)] + [None, "", "very long " * 3000]


def plain_ids(name, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path(name))
    t.encode_special_tokens = True
    return [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_whole_text(name):
    found = Encoder(read_tokenizer(tokenizer_path(name)), most_words=500).encode(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == plain_ids(name, TEXTS)


def test_token_files_read_back(spark, tmp_dir):
    ids = [None, *range(len(TEXTS) - 2, 0, -1), 7]
    docs = spark.createDataFrame(list(zip(ids, TEXTS, strict=True)), "doc_id long, text string").repartition(5)
    shards = write_token_files(docs, tmp_dir, read_tokenizer(tokenizer_path("word_bpe_49k.json")), end_id=1)
    found = sorted((tuple(r) for r in read_token_files(shards, tmp_dir).collect()), key=lambda r: r[1])
    start, expected = 0, []
    rows = sorted(zip(ids, TEXTS, plain_ids("word_bpe_49k.json", TEXTS), strict=True), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for i, _, x in rows:
        expected.append((i, start, len(x) + 1, zlib.crc32(np.array([*x, 1], "<u4").tobytes())))
        start += len(x) + 1
    assert found == expected


def test_fullest_matches_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        room = rng.randrange(0, 80)
        chosen = fullest(sorted(counts, reverse=True), counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_plan_fills_sequences():
    histogram = {n: (n * 37) % 91 for n in range(1, 101)}
    plan = plan_packing(histogram, 100)
    used = sum(n * c for n, c in histogram.items())
    sequences = max(s for _, _, s, _ in plan.tolist()) + 1
    assert sequences <= used / 100 * 1.05 + 1


def test_pieces_are_whole_and_gapless(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(4)
    rows = pack_documents(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")), end_id=2, capacity=64).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        x = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(x) and r.start == len(texts.setdefault(r.doc_id, []))
        assert r.length == 64 or r.piece == 0
        texts[r.doc_id] += x
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [texts[i] for i in range(len(TEXTS))] == [[*x, 2] for x in plain_ids("byte_bpe_50k.json", TEXTS)]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_tables(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    assert pack_documents(docs, tokenizer, end_id=2).count() == 0
    assert read_token_files(write_token_files(docs, tmp_dir, tokenizer, end_id=1), tmp_dir).count() == 0
