"""Packing documents into training sequences of a fixed length.

Minimum bin slack: each sequence takes the longest piece left, then the
combination of other pieces that fills the rest best. The combination comes from
a subset-sum table kept as a bit set: bit ``s`` says that some of the lengths
seen so far add up to ``s``. Only the number of pieces of each length matters, so
the plan is made from a histogram of at most ``capacity`` lengths, and one
combination is applied at once as often as its lengths last. The plan therefore
has the same size for any corpus.

Documents longer than a sequence are cut; the first piece takes the remainder and
the others are full. Null texts are empty and consist of the end id alone.
Repeated rows are packed once each. No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.common import map_texts, materialize, small_batches, small_side, table
from procurelake.llm.tokens import encoder, read_tokenizer, tokenizer_path

_PIECES = pa.schema(
    [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("place", pa.int64())]
)
#: More pieces of one length than this cannot occur in the keys below.
_MOST = 1 << 44


def cut_into_pieces(docs: DataFrame, capacity: int, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``id``, ``text``) and cut them: one row per piece with its
    ids. ``place`` numbers the pieces of equal length that one ``task`` made."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = np.zeros(capacity + 1, np.int64)
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, "text", 2 << 20):
            rows: list[tuple] = []
            texts = encoder(tokenizer_json).encode(batch.column("text").to_pylist())
            for doc, ids in zip(batch.column("id").to_pylist(), texts, strict=True):
                ids += end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // capacity)):
                    length = (n - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc, piece, start, length, ids[4 * start : 4 * (start + length)], task, made[length]))
                    made[length] += 1
                    start += length
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=_PIECES)

    return map_texts(docs, cut, "id long, piece int, start long, length long, ids binary, task int, place long")


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The lengths, at most ``counts`` of each, whose sum is the largest that is
    at most ``room``. ``lengths`` is in descending order."""
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        left = min(counts[length], room // length)
        some = 1
        while left > 0:  # 1, 2, 4, ... copies make up every number of copies
            take = min(some, left)
            grown = (reach | reach << take * length) & within
            if grown != reach:
                steps.append((reach, length, take))
                reach = grown
            left, some = left - take, some * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for earlier, length, take in reversed(steps):
        if not earlier >> total & 1:
            chosen += [length] * take
            total -= take * length
    return chosen


def plan_packing(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of (length, first, sequence, offset), sorted: pieces of a length
    numbered from ``first`` on go to sequences from ``sequence`` on, one each,
    at ``offset``."""
    counts = {n: c for n, c in histogram.items() if c}
    used, sequence, plan = dict.fromkeys(counts, 0), 0, []
    while counts:
        lengths = sorted(counts, reverse=True)
        longest = lengths[0]
        counts[longest] -= 1
        chosen = [longest, *fullest([n for n in lengths if n <= capacity - longest], counts, capacity - longest)]
        counts[longest] += 1
        times = min(counts[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for n in chosen:
            plan.append((n, used[n], sequence, offset))
            used[n] += times
            counts[n] -= times
            offset += n
        sequence += times
        counts = {n: c for n, c in counts.items() if c}
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), and where it
    goes: ``sequence_id`` and ``offset``."""
    clean = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = materialize(cut_into_pieces(clean, capacity, tokenizer_json, end_id), "packing-pieces")
    made = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(made.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "packing-bases")
    histogram = {r.length: r.n for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity)
    keys = plan[:, 0] * _MOST + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() * _MOST + number.to_numpy()
        row = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + key - keys[row], "offset": plan[row, 3]})

    return (
        pieces.join(small_side(bases), ["length", "task"])
        .withColumn("at", place("length", F.col("base") + F.col("place")))
        .select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids", "at.sequence_id", "at.offset")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of ``documents`` goes in sequences of 1024 tokens."""
    tokenizer = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
