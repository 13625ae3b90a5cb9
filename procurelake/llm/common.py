"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later
    steps and retries after a lost executor start from the written rows."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``most_rows`` (short)
    rows. A longer one is left to be shuffled. ``df`` should be written already."""
    return F.broadcast(df) if df.count() <= most_rows else df


def map_texts(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` in batches of at most about 8 MB. Spark's own limit of 64 MB
    is held several times over by each task, in the JVM and in Python. The limit
    stays set for the session, since Spark reads it when the result is computed."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return df.mapInArrow(function, schema)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# --- Vectorised text handling inside tasks ---------------------------------

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts after one another, A-Z lower-cased, and the
    n + 1 offsets of the texts in them. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return _LOWER[raw], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of word bytes, and the document
    it lies in. Runs never cross from one document into the next."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts_here = inside[:-1].copy()
    starts_here[1:] &= ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[first] = inside[first]
    start = np.flatnonzero(starts_here)
    ends_here = inside[:-1] & ~inside[1:]
    ends_here[offsets[1:][offsets[1:] > offsets[:-1]] - 1] |= inside[offsets[1:][offsets[1:] > offsets[:-1]] - 1]
    end = np.flatnonzero(ends_here) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash's multiplier, or of its inverse."""
    if len(_powers[kind]) < n:
        steps = np.full(2 * n, _ODD if kind == "up" else _INVERSE)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span, the same wherever it stands."""
    out = np.empty(len(start), np.uint64)
    step = 1 << 15  # pieces that stay in the processor's cache
    for i in range(0, len(start), step):
        s, e = start[i : i + step], end[i : i + step]
        lo, n = s[0], e[-1] - s[0]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data[lo : lo + n].astype(np.uint64) + np.uint64(1)) * _power("up", n), out=total[1:])
        out[i : i + step] = (total[e - lo] - total[s - lo]) * _power("down", n)[s - lo]
    return mix(out + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(at, upto - at)
            at = upto
