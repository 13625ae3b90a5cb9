"""Benchmark passages in training documents, found by full-text indexes.

A benchmark item's windows are its runs of ten consecutive words (an item of
fewer words is one window). Every shard of documents, a few megabytes of whole
texts, gets an FM-index in the task that reads it; all windows are looked up in
it by backward search, the places found are located, and overlapping ones merge
into removal spans. Words outside the benchmark's vocabulary cannot be part of a
window, so the index only holds the stretches between them that are long enough.

The benchmark is read in blocks of a bounded number of words, which tasks load
one at a time from the shared work folder; it may be of any size.

Texts are compared by their words, runs of a-z, digits and non-ASCII signs after
lower-casing A-Z. Null and empty texts have no words, and items without words no
windows. Items that share an identifier count once; a null identifier is empty
text. Repeated documents are reported once each.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import small_batches, table, text_bytes, word_hashes, word_spans
from procurelake.llm.fm_index import FMIndex
from procurelake.session import new_run_dir

_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT = pa.schema(
    [("id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))]
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word."""
    data, offsets = text_bytes(texts)
    start, end, text = word_spans(data, offsets, _WORD)
    return word_hashes(data, start, end), text


def _block(items: list[tuple[str, str]], window: int) -> dict[str, np.ndarray]:
    """The windows of some items, as rows of word numbers, and the vocabulary."""
    hashes, item = _words(pa.array([t for _, t in items], pa.string()))
    vocabulary, number = np.unique(hashes, return_inverse=True)
    size = np.bincount(item, minlength=len(items))
    first = np.concatenate([[0], np.cumsum(size)])[:-1]
    at = np.concatenate([first[i] + np.arange(max(1, size[i] - window + 1)) for i in range(len(items)) if size[i]] or [np.empty(0, np.int64)])
    length = np.minimum(size[item[at]], window)
    padded = np.concatenate([number + 1, np.zeros(window, np.int64)])
    phrases, one = np.unique(
        np.concatenate([np.where(np.arange(window) < length[:, None], padded[at[:, None] + np.arange(window)], 0), length[:, None], item[at][:, None]], 1).reshape(-1, window + 2), axis=0, return_index=True
    )
    return {
        "vocabulary": vocabulary,
        "phrases": phrases[:, :window],
        "length": phrases[:, window],
        "item": phrases[:, window + 1],
        "names": np.array([n for n, _ in items], object).astype(str),
    }


def write_blocks(benchmark: DataFrame, folder: str, window: int, block_chars: int) -> int:
    """Write the benchmark's windows in blocks of about ``block_chars`` characters."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    blocks, items, chars = 0, [], 0

    def flush() -> None:
        nonlocal blocks, items, chars
        out = io.BytesIO()
        np.savez(out, **_block(items, window))
        with store.open_output_stream(f"{path}/{blocks}.npz") as file:
            file.write(out.getvalue())
        blocks, items, chars = blocks + 1, [], 0

    for name, text in benchmark.toLocalIterator(prefetchPartitions=True):
        items.append((name or "", text or ""))
        chars += len(text or "")
        if chars >= block_chars:
            flush()
    if items:
        flush()
    return blocks


def _occurrences(hashes: np.ndarray, doc: np.ndarray, block: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and item of every place where a window occurs."""
    nothing = np.empty(0, np.int64)
    vocabulary, length = block["vocabulary"], block["length"]
    if not len(length) or not len(hashes):
        return nothing, nothing, nothing
    number = np.searchsorted(vocabulary, hashes)
    number[number == len(vocabulary)] = 0
    known = np.flatnonzero(vocabulary[number] == hashes)
    if not len(known):
        return nothing, nothing, nothing
    new_run = np.ones(len(known), bool)
    new_run[1:] = (np.diff(known) != 1) | (np.diff(doc[known]) != 0)
    run = np.cumsum(new_run) - 1
    known = known[np.bincount(run)[run] >= length.min()]
    if not len(known):
        return nothing, nothing, nothing
    new_run = np.ones(len(known), bool)
    new_run[1:] = (np.diff(known) != 1) | (np.diff(doc[known]) != 0)
    place = np.arange(len(known)) + np.cumsum(new_run) - 1  # a separator follows each run
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = number[known] + 1
    word = np.zeros(len(text), np.int64)
    word[place] = known
    index = FMIndex(text, len(vocabulary))
    low, high = index.search(block["phrases"], length)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return word[index.locate(rows)], length[phrase], block["item"][phrase]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_chars: int = 20_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_words``, ``spans`` (merged stretches of
    words to remove, counted from 0, ends excluded) and ``items`` (sorted
    identifiers of the items they come from). ``benchmark`` has ``item_id`` and
    ``text``."""
    folder = new_run_dir(docs.sparkSession, "benchmark-windows")
    blocks = write_blocks(benchmark.select(F.col("item_id").cast("string"), "text"), folder, window, block_chars)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        block = None
        for batch in small_batches(batches, "text", 8 << 20):
            hashes, doc = _words(batch.column("text"))
            size = np.bincount(doc, minlength=len(batch))
            edge = np.zeros(len(hashes) + 1, np.int64)
            items: list[set[str]] = [set() for _ in range(len(batch))]
            for b in range(blocks):
                if block is None or blocks > 1:
                    with store.open_input_file(f"{path}/{b}.npz") as file:
                        block = dict(np.load(io.BytesIO(file.read())))
                first, length, item = _occurrences(hashes, doc, block)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + length, -1)
                for d, i in np.unique(np.stack([doc[first], item], 1), axis=0).tolist():
                    items[d].add(str(block["names"][i]))
            hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
            start = np.flatnonzero(hit[1:-1] & (~hit[:-2] | (np.diff(doc, prepend=-1) != 0)))
            end = np.flatnonzero(hit[1:-1] & (~hit[2:] | (np.diff(doc, append=-1) != 0))) + 1
            before = np.cumsum(size) - size
            owner = doc[start]
            spans = pa.StructArray.from_arrays(
                [pa.array(x - before[owner], pa.int32()) for x in (start, end)], fields=list(_SPAN)
            )
            offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            columns = [
                batch.column("id"),
                pa.array(size, pa.int64()),
                pa.ListArray.from_arrays(offsets, spans),
                pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_RESULT)

    clean = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return clean.mapInArrow(search, "id long, n_words long, spans array<struct<start int, end int>>, items array<string>")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` stands in ``benchmark``, and in which items."""
    found = find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
