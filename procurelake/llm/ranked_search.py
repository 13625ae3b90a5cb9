"""The best documents of a whole corpus for each query, by weighted words.

Scores are whole numbers, so that they don't depend on the order of additions. A word
that is in ``df`` of ``N`` documents weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``.
It adds its impact ``w * (10^9 tf div (1000 tf + 20 m))`` to a document that has it
``tf`` times; ``m`` is 100 for a document of mean length, half of it fixed.

1. Tasks index the documents in blocks: for the queries' words, who has them how often.
2. Counts from the index give the weights.
3. Tasks search their blocks one after the other and keep the best for each query.

The search skips what can't get among the best (MaxScore). A query's words are taken in
pairs. For each pair in use, a block's index first stores the highest joint impact on any
document with both words. A pair can't add more than that or its words' own maxima, which
is less than the sum of these. Pairs whose bounds together stay below the score to beat
are only looked up for documents that other pairs have put forward.

Queries are held in memory in groups of bounded size, and the corpus is read once for
each group. Null texts have no words: such documents are never found, and such queries
find nothing. Of equal scores the smaller identifier comes first, null last. Repeated rows
are ranked each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.common import map_texts, materialize, small_batches, table, text_bytes, word_hashes, word_spans

#: Digits, letters and everything beyond ASCII.
_IN_TERM = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_INDEX = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("term", pa.binary()), ("doc", pa.binary()), ("tf", pa.binary())])
_LAST = (1 << 63) - 1


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the text it stands in."""
    data, offsets = text_bytes(texts)
    start, end, text = word_spans(data, offsets, _IN_TERM)
    return word_hashes(data, start, end), text


def build_index(docs: DataFrame, vocabulary: np.ndarray, most_bytes: int = 1 << 23) -> DataFrame:
    """Blocks of ``docs`` (``id``, ``text``): all identifiers and numbers of terms, and
    the occurrences of terms in ``vocabulary``, which is sorted."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches, "text", most_bytes):
            hashes, text = _terms(batch.column("text"))
            term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = known[term] == hashes
            place, tf = np.unique(term[found] * batch.num_rows + text[found], return_counts=True)
            sizes = np.bincount(text, minlength=batch.num_rows)
            numbers = [x.astype(np.int32).tobytes() for x in (place // batch.num_rows, place % batch.num_rows, tf)]
            columns = [[batch.column("id")], [sizes], *([n] for n in numbers)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _INDEX, strict=True)], schema=_INDEX)

    return materialize(map_texts(docs, index, "ids array<long>, sizes array<long>, term binary, doc binary, tf binary"), "search-index")


def _documents_with(index: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for term in batch.column("term").to_pylist():
                total += np.bincount(np.frombuffer(term, np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "df"])

    out = np.zeros(terms, np.int64)
    for row in index.select("term").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[row.term] = row.df
    return out


@dataclass
class Best:
    """The highest scores so far, and whose they are."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def to_beat(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class IndexBlock:
    """Documents and impacts of each term in one block."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, weights: np.ndarray, documents: int, words: int) -> None:
        self.ids = ids
        m = 50 + 50 * sizes * documents // max(words, 1)
        tf = tf.astype(np.int64)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
        upto = np.searchsorted(term, np.arange(len(weights) + 1)).tolist()
        self.lists = [(doc[a:b], impact[a:b]) for a, b in zip(upto[:-1], upto[1:], strict=True)]
        self.highest = [int(i.max()) if len(i) else 0 for _, i in self.lists]
        self.pairs: dict[tuple[int, ...], int] = {}
        self._row = np.zeros(len(ids), np.int64)

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that the words of ``pair`` add to any document here."""
        if pair not in self.pairs:
            joint = 0
            if len(pair) == 2:
                (a, x), (b, y) = (self.lists[t] for t in pair)
                self._row[a] = x
                both = self._row[b]
                joint = int(((both + y) * (both > 0)).max(initial=0))
                self._row[a] = 0
            self.pairs[pair] = max(joint, *(self.highest[t] for t in pair))
        return self.pairs[pair]

    def search(self, pairs: list[tuple[int, ...]], best: Best) -> None:
        """Put the block's documents that belong among the ``best`` there."""
        ordered = sorted((self.bound(p), p) for p in pairs)
        below = np.cumsum([0] + [b for b, _ in ordered]).tolist()
        least = best.to_beat
        first = next((i for i, b in enumerate(below[1:]) if b >= least), None)
        if first is None:
            return
        scores = np.zeros(len(self.ids), np.int64)
        for _, pair in ordered[first:]:
            for term in pair:
                doc, impact = self.lists[term]
                scores[doc] += impact
        rest = np.flatnonzero(scores + below[first] >= least)
        scores = scores[rest]
        for i in range(first - 1, -1, -1):
            for term in ordered[i][1]:
                doc, impact = self.lists[term]
                self._row[doc] = impact
                scores += self._row[rest]
                self._row[doc] = 0
            able = scores + below[i] >= least
            rest, scores = rest[able], scores[able]
        best.add(scores, self.ids[rest])


def pair_terms(terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, ...]]:
    """A query's terms two by two, from frequent to rare, so that queries often share
    the pairs of frequent ones."""
    ordered = terms[np.lexsort((terms, weights[terms]))].tolist()
    return [tuple(ordered[i : i + 2]) for i in range(0, len(ordered), 2)]


def _search(index: DataFrame, queries: list[list[tuple[int, ...]]], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [Best(k) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes = (pc.list_flatten(batch.column(c).slice(i, 1)).to_numpy() for c in ("ids", "sizes"))
                term, doc, tf = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in ("term", "doc", "tf"))
                block = IndexBlock(ids, sizes, term, doc, tf, weights, documents, words)
                for pairs, found in zip(queries, best, strict=True):
                    block.search(pairs, found)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([getattr(b, c) for b in best]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return index.mapInArrow(run, "query long, id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, query_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text", group_bytes: int = 1 << 24
) -> DataFrame:
    """For each row of ``queries`` (``query_col``, ``text_col``) its ``k`` best documents
    with a score above 0: ``query_col``, ``rank`` from 1, ``doc_id`` and ``score``.

    At most about ``group_bytes`` of queries are held in memory at once."""
    spark = docs.sparkSession
    clean = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("name"), F.col(text_col).alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // group_bytes)
    found = asked.selectExpr("name", "1 as rank", "0L as doc_id", "0L as score").limit(0)
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(groups)) == group).toArrow().combine_chunks()
        hashes, text = _terms(rows["text"])
        vocabulary, term = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        index = build_index(clean, vocabulary)
        sizes = index.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * sizes[0] + 2) / (2 * df + 1))) for df in _documents_with(index, len(vocabulary)).tolist()])
        pairs = [pair_terms(np.unique(term[text == i]), weights) for i in range(len(rows))]
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = _search(index, pairs, weights, *sizes, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(rows)), "name": rows["name"]}))
        found = found.union(ranked.join(F.broadcast(names), "query").select("name", "rank", F.when(F.col("id") != _LAST, F.col("id")), "score"))
    return found.withColumnRenamed("name", query_col)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that have most in common with each text of ``benchmark``."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
