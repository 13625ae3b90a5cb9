"""Log-probabilities of texts under a probabilistic suffix tree of words.

The tree predicts each word, and the end of a text, from the words before it:

1. The empty context predicts by word counts over all training texts, with one added
   to each count and one more for unknown words (``base_score``).
2. A longer context is a candidate if it occurs at least twice in training texts. It
   predicts by what followed it there, smoothed with the prediction of the context
   that is one word shorter.
3. It stays in the tree if its predictions diverge from those of the shorter context
   for the better: over all its places in training texts, each left out in turn, they
   must gain at least ``least_gain`` (natural logarithm of the probability).
4. A word's probability is that of the longest context in the tree that ends before it.

The tree grows with the corpus, so it never lies in one place. Documents are packed into
blocks. In each step a block sends its distinct keys with its own counts or gains to
the tasks that add them up, and gets back the totals over all blocks. A frequent word
costs one entry per block. Sums are split evenly by key hashes, so no task's share grows
with the corpus.

Null and empty texts consist of the end alone. Repeated rows are scored each. Without
training texts every word is equally likely. An empty table gives no rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import map_texts, materialize, mix, partitions, small_batches, table, text_bytes, word_hashes, word_spans
from procurelake.session import new_run_dir

#: A context seen n times gives the shorter one the weight of n ** SMOOTHING places,
#: about as many as a frequent context has different words after it.
SMOOTHING = 0.9
_VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_END = np.uint64(0)  # no word has this hash, but for one chance in 2 ** 64
_BLOCKS = pa.schema(
    [
        ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())),
        ("terms", pa.binary()), ("hashes", pa.binary()),
    ]
)
_ASK = "part int, block long, n int, keys binary, amounts binary"
_TOTALS = "block long, part int, n int, totals binary, kinds long, amount double"
_RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def text_blocks(docs: DataFrame, most_bytes: int = 1 << 23) -> DataFrame:
    """``docs`` (``id``, ``text``, ``held_out``) packed into rows of about
    ``most_bytes`` of text: per document its number of words, end included; for each
    word its place in ``hashes``, the block's distinct words."""

    def pack(parts: list[pa.RecordBatch], block: int) -> pa.RecordBatch:
        hashes, sizes = [], []
        for part in parts:
            data, offsets = text_bytes(part.column("text"))
            start, end, text = word_spans(data, offsets, _VISIBLE)
            upto = np.searchsorted(text, np.arange(1, part.num_rows + 1))
            hashes.append(np.insert(word_hashes(data, start, end), upto, _END))
            sizes.append(np.diff(upto, prepend=0) + 1)
        distinct, term = np.unique(np.concatenate(hashes), return_inverse=True)
        ids, held = (pa.chunked_array([p.column(c) for p in parts]).combine_chunks() for c in ("id", "held_out"))
        columns = [[block], [ids], [held], [np.concatenate(sizes)], [term.astype(np.uint32).tobytes()], [distinct.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _BLOCKS, strict=True)], schema=_BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in small_batches(batches, "text", 1 << 21):
            parts.append(batch)
            size += batch.nbytes
            if size >= most_bytes:
                yield pack(parts, block)
                block, parts, size = block + 1, [], 0
        if parts:
            yield pack(parts, block)

    schema = "block long, ids array<long>, held_out array<boolean>, sizes array<int>, terms binary, hashes binary"
    return map_texts(docs, run, schema)


class BlockModel:
    """What one block knows of the tree. ``totals`` are the answers received so far:
    counts, and which contexts gain enough. ``ask`` is then what it needs summed next, or
    None if it can score its texts."""

    def __init__(
        self, hashes: np.ndarray, terms: np.ndarray, sizes: np.ndarray, held_out: np.ndarray, totals: list[np.ndarray], unit: float, depth: int
    ) -> None:
        self.ask: tuple[np.ndarray, np.ndarray] | None = None
        text = np.repeat(np.arange(len(sizes)), sizes)
        learned = ~held_out[text]
        place_in_text = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        received = iter(totals)

        def total(keys: np.ndarray, at: np.ndarray, amounts: np.ndarray) -> np.ndarray | None:
            """For each amount the answer to its key, the one at ``at``, if known."""
            used = np.zeros(len(keys), bool)
            used[at] = True
            answer = next(received, None)
            if answer is None:
                self.ask = keys[used], np.bincount(at, amounts, len(keys))[used]
                return None
            every = np.zeros(len(keys))
            every[used] = answer
            return every[at]

        if (seen := total(hashes, terms, learned)) is None:
            return
        self.known = seen > 0
        self.base = np.log(seen + 1) - unit
        chance = np.exp(self.base)
        # Runs of words that end at each word: their keys, which one it is, how often seen.
        runs, run = hashes, terms.astype(np.int64)
        for length in range(1, depth + 1):
            # The context before a word is the run that ends at the word before.
            use = np.flatnonzero((place_in_text[1:] >= length) & (seen[:-1] > 1)) + 1
            before, times, shorter, learn = run[use - 1], seen[use - 1], chance[use], learned[use]
            longer, at = np.unique(mix(runs[before] * np.uint64(3) + hashes[terms[use]]), return_inverse=True)
            if (found := total(longer, at, learn)) is None:
                return
            weight = times**SMOOTHING
            left_out = (found - 1 + weight * shorter) / (times - 1 + weight)
            gain = np.log(np.where(learn, left_out, shorter) / shorter).astype(np.float32)
            if (enough := total(runs, before, gain)) is None:
                return
            kept = enough > 0
            chance[use[kept]] = ((found + weight * shorter) / (times + weight))[kept]
            runs, run, seen = longer, np.zeros(len(terms), np.int64), np.zeros(len(terms))
            run[use], seen[use] = at, found
        self.score = np.log(chance)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes, those of equal weight next to each other."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _split(block: int, keys: np.ndarray, amounts: np.ndarray, part_bits: int, key_bits: int) -> pa.Table:
    """A row for each part of the sorted ``keys``, told by their highest bits. Of the
    bits after these, ``key_bits`` are sent."""
    part, starts = np.unique(keys >> np.uint64(64 - part_bits), return_index=True)
    ends = np.append(starts, len(keys))[1:]
    keys = (keys << np.uint64(part_bits)) >> np.uint64(64 - key_bits)
    columns = [
        pa.array(part.astype(np.int32)), pa.array(np.full(len(part), block)), pa.array((ends - starts).astype(np.int32)),
        *(pa.array([_pack(a[s:e]) for s, e in zip(starts, ends, strict=True)], pa.binary()) for a in (keys, amounts.astype(float))),
    ]
    return pa.table(columns, ["part", "block", "n", "keys", "amounts"])


def _bucketed(blocks: DataFrame) -> DataFrame:
    """``blocks`` written in buckets, so that later joins by block don't move them. Only
    tables can have buckets; this one's entry leaves the catalog at once."""
    spark, name = blocks.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.bucketBy(partitions(spark), "block").option("path", new_run_dir(spark, "text-blocks"))
    writer.option("compression", "zstd").saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return written


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 2, least_gain: float = 3.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those that occur in training texts), ``train_tokens`` (of all training
    texts), ``base_score`` and ``score``, both log10 probabilities of the text.

    Rows where ``held_out`` is true are scored but not learned from. ``depth`` is the
    most words in a context."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    blocks = _bucketed(text_blocks(rows))
    words = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    part_bits = (words >> 21).bit_length()  # at most about two million keys a part
    totals, train_tokens, unit = None, 0, 0.0

    def model(block: pa.Table, received: pa.Table) -> BlockModel:
        received = received.sort_by([("step", "ascending"), ("part", "ascending")])
        steps = received["step"].to_numpy()
        sums = [_unpack(t, n, float) for t, n in zip(received["totals"].to_pylist(), received["n"].to_pylist(), strict=True)]
        known = [np.concatenate([s for s, k in zip(sums, steps, strict=True) if k == step] or [np.empty(0)]) for step in range(step_now)]
        hashes, terms = np.frombuffer(block["hashes"][0].as_py(), np.uint64), np.frombuffer(block["terms"][0].as_py(), np.uint32)
        sizes, held = (pc.list_flatten(block[c]).to_numpy() for c in ("sizes", "held_out"))
        return BlockModel(hashes, terms, sizes, held, known, unit, depth)

    def ask(block: pa.Table, received: pa.Table) -> pa.Table:
        # Words are told apart exactly. With 40 bits, about two in a million contexts are mistaken.
        return _split(block["block"][0].as_py(), *model(block, received).ask, part_bits, 40 if step_now else 64)

    def add_up(rows: pa.Table) -> pa.Table:
        """All blocks' entries of one part: to each block the totals of its own keys, or
        for gains whether they suffice."""
        sizes = rows["n"].to_pylist()
        keys, amounts = (
            np.concatenate([_unpack(x, n, kind) for x, n in zip(rows[c].to_pylist(), sizes, strict=True)])
            for c, kind in (("keys", np.uint64), ("amounts", float))
        )
        distinct, at = np.unique(keys, return_inverse=True)
        sums = np.bincount(at, amounts, len(distinct))
        answer = (sums >= least_gain).astype(float) if step_now and step_now % 2 == 0 else sums
        totals = [_pack(t) for t in np.split(answer[at], np.cumsum(sizes)[:-1])]
        first = np.arange(len(sizes)) == 0
        return pa.table(
            [
                rows["block"], rows["part"], rows["n"], pa.array(totals, pa.binary()),
                pa.array(np.where(first, (sums > 0).sum(), 0)), pa.array(np.where(first, sums.sum(), 0.0)),
            ],
            ["block", "part", "n", "totals", "kinds", "amount"],
        )

    def score(block: pa.Table, received: pa.Table) -> pa.Table:
        found = model(block, received)
        ids, held, sizes = (pc.list_flatten(block[c]) for c in ("ids", "held_out", "sizes"))
        starts = np.cumsum(sizes.to_numpy()) - sizes.to_numpy()
        known, base, score = (np.add.reduceat(x, starts) for x in (found.known.astype(np.int64), found.base, found.score))
        columns = [ids, held, sizes.cast(pa.int64()), known, np.full(len(known), train_tokens), base / math.log(10), score / math.log(10)]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table(columns, names)

    nothing = docs.sparkSession.createDataFrame([], "step int, " + _TOTALS)
    for step_now in range(1 + 2 * depth):
        sent = blocks.groupBy("block").cogroup((totals or nothing).groupBy("block")).applyInArrow(ask, _ASK)
        new = materialize(sent.groupBy("part").applyInArrow(add_up, _TOTALS), "totals").withColumn("step", F.lit(step_now))
        if step_now == 0:
            kinds, train_tokens = new.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("amount"), F.lit(0)).cast("long")).first()
            unit = math.log(train_tokens + kinds + 1)
        totals = totals.unionByName(new) if totals else new
    step_now = 1 + 2 * depth
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, _RESULT)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all ``documents``, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(table(spark, data_dir, "documents"), held_out)
