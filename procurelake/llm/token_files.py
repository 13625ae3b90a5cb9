"""Token ids of a corpus in flat binary files.

Documents are range-partitioned and sorted by identifier; each task encodes its
texts and writes one shard of three files: ``.ids`` (all ids, unsigned, of 16 bits
if the vocabulary allows it, else of 32: the shard table's ``id_bytes``),
``.offsets`` (where each document starts in the shard and where the last ends,
64-bit) and ``.docs`` (document identifiers, 64-bit), all little-endian. A table
of shards holds each shard's base: the ids in all shards before it, a running
sum. A document's place in the whole corpus is its shard's base plus its offset,
and readers map the files into memory.

A task that runs twice writes a second set of files under another name; the
shard table, written once from the tasks that counted, names the valid ones.
Null texts are empty, and each document ends with ``end_id``. A null identifier
sorts first and is stored as the smallest 64-bit number. Repeated identifiers
stay separate documents. No documents give an empty shard table.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.common import materialize, small_batches, table
from procurelake.llm.tokens import encoder, read_tokenizer, tokenizer_path
from procurelake.session import new_run_dir

NO_ID = np.iinfo(np.int64).min
_SHARDS = pa.schema([("shard", pa.int64()), ("file", pa.string()), ("id_bytes", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
_PLACES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` to ``folder`` (a path or URI that all executors share) and
    return the shard table: ``shard``, ``file``, ``id_bytes``, ``n_docs``, ``n_tokens``, ``base``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        file = f"shard-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
        end, n_docs, n_tokens = np.array([end_id], "<u4").tobytes(), 0, 0
        vocabulary = encoder(tokenizer_json).tokenizer.get_vocab_size()
        id_bytes = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
        out = None
        for batch in small_batches(batches, "text", 4 << 20):
            if out is None:
                out = {kind: store.open_output_stream(f"{path}/{file}.{kind}") for kind in ("ids", "offsets", "docs")}
                out["offsets"].write(np.zeros(1, "<i8").tobytes())
            ids = [x + end for x in encoder(tokenizer_json).encode(batch.column("text").to_pylist())]
            ends = n_tokens + np.cumsum([len(x) // 4 for x in ids])
            out["ids"].write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes())
            out["offsets"].write(ends.astype("<i8").tobytes())
            out["docs"].write(batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(ids), int(ends[-1])
        if out is not None:
            for stream in out.values():
                stream.close()
            row = [[TaskContext.get().partitionId()], [file], [id_bytes], [n_docs], [n_tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], schema=_SHARDS)

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    shards = materialize(
        ordered.mapInArrow(write, "shard long, file string, id_bytes long, n_docs long, n_tokens long"), "token-shards"
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is a file system of
    this machine, else read."""
    if isinstance(store, fs.LocalFileSystem):
        data = pa.memory_map(path).read_buffer()
    else:
        data = store.open_input_file(path).read_buffer()
    return np.frombuffer(data, kind)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the corpus, read from the files: ``doc_id``,
    ``start`` (ids before it), ``n_tokens`` and the crc32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            file = f"{path}/{shard['file']}"
            ids, offsets, docs = (
                _mapped(store, f"{file}.{kind}", t) for kind, t in (("ids", f"<u{shard['id_bytes']}"), ("offsets", "<i8"), ("docs", "<i8"))
            )
            for i in range(0, len(docs), 10_000):
                at = offsets[i : i + 10_001]
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                doc = docs[i : i + 10_000]
                columns = [pa.array(doc, mask=doc == NO_ID), at[:-1] + shard["base"], np.diff(at), crc]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_PLACES)

    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and read every document's place back."""
    folder = new_run_dir(spark, "token-files")
    tokenizer = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    shards = write_token_files(table(spark, data_dir, "documents"), folder, tokenizer, end_id=1)
    return read_token_files(shards, folder)
