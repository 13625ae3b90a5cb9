"""Documents whose sets of word n-grams are nearly the same.

Two sets with a Jaccard similarity of at least ``percent`` differ in few elements,
at most a fixed share of their sizes. A parity sketch turns this into equality:
every n-gram flips bits in one block of a long bit string, so the strings of two
sets differ in at most as many blocks as the sets differ in elements. With one
more block than that number, two similar sets agree in at least one whole block.
Blocks are compared within bands of set sizes, whose limits decide how many there
are.

1. Documents with equal sets become one class.
2. In each group of classes that share a block, every class is compared with one
   hub, the class with the most copies, and links are verified on the sets.
3. In groups whose classes are not yet all connected, each class proposes its nearest
   partner in another component. This is repeated while it connects any.
4. What may still be similar across components is compared in full. Large groups are
   split over several tasks.

Outlines of the whole sets rule out nearly all pairs that are not similar, so few
sets are read and moved to verify the others.

So no link between different texts is lost, though copies are never paired with
each other. Null and empty texts have empty sets and stand alone. Repeated rows
belong to one component. A null identifier is the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import (
    map_texts,
    materialize,
    mix,
    small_batches,
    small_side,
    table,
    text_bytes,
    word_hashes,
    word_spans,
)
from procurelake.llm.components import connected

_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_SHORTEST = 8  # 64-bit numbers in an outline
_LAST = (1 << 63) - 1
_FEATURES = pa.schema(
    [("id", pa.int64()), ("row", pa.int64()), ("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("outline", pa.binary()), ("blocks", pa.list_(pa.int64()))]
)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``words`` words; a text of
    fewer words is one run."""
    data, offsets = text_bytes(texts)
    start, end, text = word_spans(data, offsets, _WORD)
    hashes = word_hashes(data, start, end)
    upto = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        n = max(0, len(hashes) - i)
        runs[:n] = mix(runs[:n] + hashes[i:])
    for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            run = np.array([b - a], np.uint64)
            for i in range(a, b):
                run = mix(run + hashes[i : i + 1])
            yield run
        else:
            yield np.empty(0, np.uint64)


def most_different(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """In how many elements two sets of ``total`` elements together may differ."""
    return total * (100 - percent) // (100 + percent)


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    with np.errstate(over="ignore"):
        return int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _parity(place: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` numbers of 64 bits; each shingle flips one bit of its place's."""
    out = np.zeros(size, np.uint64)
    np.bitwise_xor.at(out, place, np.uint64(1) << (shingles >> np.uint64(58)))
    return out


def _outline(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of one to two bits per shingle, and at least ``_SHORTEST``
    numbers. Two sets differ in no fewer shingles than their outlines in bits."""
    size = max(_SHORTEST, 1 << (len(shingles) // 32).bit_length() >> 1)
    return _parity(mix(shingles) % np.uint64(size), shingles, size)


def _fold(outline: np.ndarray, size: int) -> np.ndarray:
    """The outline that the same set has in ``size`` numbers, a power of two."""
    return np.bitwise_xor.reduce(outline.reshape(-1, size), axis=0)


def size_bands(n: int, percent: int) -> list[tuple[int, int]]:
    """Bands a set of ``n`` elements is compared in, each with its largest size. A
    band's limit is a few size ratios above the last; a set also joins the next
    band if it can be similar to sets there."""
    step = (100 / percent) ** 3
    band = int(np.log(n) / np.log(step) + 1e-9)
    limit = lambda b: int(np.ceil(step ** (b + 1)))
    while n > limit(band):
        band += 1
    while band and n <= limit(band - 1):
        band -= 1
    bands = [(band, limit(band))]
    if 100 * n >= percent * (limit(band) + 1):
        bands.append((band + 1, limit(band + 1)))
    return bands


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A key for every block of the set's parity sketch in each of its bands.

    Within a block of 64 bits a shingle flips a random half, so that blocks of few
    shingles rarely agree by chance. Blocks without a shingle agree all the time;
    they are only kept where there are few blocks. With more, two similar sets
    agree in nothing but empty blocks less than once in a million times."""
    keys = []
    for band, limit in size_bands(len(shingles), percent):
        blocks = most_different(2 * limit, percent) + 1
        place = (shingles & np.uint64(0xFFFFFFFF)) % np.uint64(blocks)
        parity = np.zeros(blocks, np.uint64)
        np.bitwise_xor.at(parity, place, mix(shingles))
        key = mix(parity + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 40)))
        keys.append(key if blocks <= 16 else key[parity != 0])
    return np.concatenate(keys)


def _features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 19):
            rows = []
            for doc, row, s in zip(*(batch.column(c).to_pylist() for c in ("id", "row")), shingle_sets(batch.column("text"), words), strict=True):
                blocks = block_keys(s, percent).view(np.int64) if len(s) else []
                rows.append((doc, row, len(s), *_digest(s), _outline(s).tobytes(), blocks))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FEATURES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=_FEATURES)

    return map_texts(docs, describe, "id long, row long, n long, d1 long, d2 long, outline binary, blocks array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose sets are similar. Sets are built
    anew from one text of each class that stands in a pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 19):
            sets = list(shingle_sets(batch.column("text"), words))
            # Another text with the same identifier belongs to another class.
            digests = zip(batch.column("d1").to_pylist(), batch.column("d2").to_pylist(), strict=True)
            right = pa.array([_digest(s) == d for s, d in zip(sets, digests, strict=True)], pa.bool_())
            columns = [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "set"]).filter(right)

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(classes.select("id", "d1", "d2", "node").join(nodes, "node", "left_semi"), "wanted-sets")
    texts = docs.join(small_side(wanted), "id").select("node", "d1", "d2", "text")
    sets = materialize(map_texts(texts, build, "node long, set binary"), "shingle-sets")
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
        .select("a", "b", "x", "y")
    )
    return materialize(map_texts(both, compare, "a long, b long"), "similar-pairs")


def _pairs_across(groups: DataFrame, percent: int, nearest: bool, most: int = 4096) -> DataFrame:
    """Pairs in a group (``key``) that lie in different components and whose outlines
    allow a link: all of them, or for each node the ``nearest``. ``groups`` has ``key``,
    ``size``, ``node``, ``label``, ``n`` and ``outline``. A group of more than ``most``
    rows is cut into parts, and every two parts meet in a task of their own."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _then_none(batches):
            if batch is not None:
                rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if rest is None or not len(rest):
                continue
            group = np.stack([rest.column(c).to_numpy() for c in ("key", "low", "high")])
            starts = np.flatnonzero(np.r_[True, (np.diff(group) != 0).any(0)])
            ends = np.append(starts[1:], len(rest))
            if batch is not None:
                starts, ends = starts[:-1], ends[:-1]  # the last group may go on
            node, label, n, part = (rest.column(c).to_numpy() for c in ("node", "label", "n", "part"))
            outlines = [np.frombuffer(o, np.uint64) for o in rest.column("outline").to_pylist()]
            found = []
            for s, e in zip(starts.tolist(), ends.tolist(), strict=True):
                low, high = group[1:, s]
                shortest = min(map(len, outlines[s:e]))
                sketch = np.stack([_fold(o, shortest) for o in outlines[s:e]])
                for i in range(s, e):
                    if part[i] != low:
                        continue
                    j = np.arange(i + 1 if low == high else s, e)
                    j = j[(label[j] != label[i]) & (part[j] == high)]
                    apart = np.bitwise_count(sketch[j - s] ^ sketch[i - s]).sum(1)
                    able = apart <= most_different(n[j] + n[i], percent)
                    j = j[able][[apart[able].argmin()]] if nearest and able.any() else j[able]
                    found.append(np.stack([np.minimum(node[i], node[j]), np.maximum(node[i], node[j])]))
            done = ends[-1] if len(ends) else 0
            rest = rest.slice(done)
            if found:
                a, b = np.unique(np.concatenate(found, 1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    parts = F.ceil(F.col("size") / most)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        groups.withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", other)
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .select("key", "low", "high", "part", "node", "label", "n", "outline")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``row``, ``text``): ``id``, ``row``, ``n`` and the
    ``first`` id and row of its component."""
    features = _features(docs, words, percent).withColumn("node", F.monotonically_increasing_id())
    rows = materialize(features, "shingle-features")
    # A class is known by one of its rows, which has its outline and blocks.
    classes = materialize(
        rows.where("n > 0")
        .groupBy("d1", "d2", "n")
        .agg(F.min(F.struct("id", "row", "node")).alias("own"), F.count(F.lit(1)).alias("copies"))
        .select("d1", "d2", "n", "own.*", "copies"),
        "shingle-classes",
    )
    nodes = small_side(classes.select("node"))
    outlined = rows.join(nodes, "node", "left_semi").select("node", "n", "outline")
    keyed = rows.select("node", "blocks").join(nodes, "node", "left_semi").select(F.explode("blocks").alias("key"), "node")
    shared = materialize(
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("a"), F.max("node").alias("b"))
        .where("size > 1"),
        "shared-blocks",
    )
    large = materialize(shared.where("size > 2").select("key", "size"), "large-groups")
    members = materialize(keyed.join(small_side(large), "key"), "block-groups")
    hubs = members.join(classes.select("node", "copies"), "node").groupBy("key").agg(F.max(F.struct("copies", "node")).alias("hub"))
    # Groups have different hubs: one that may be similar is enough for each class.
    stars = members.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a != b").distinct()
    stars = _possible(stars, outlined, percent).groupBy("a").agg(F.max("b").alias("b"))
    twos = _possible(shared.where("size = 2").select("a", "b").distinct(), outlined, percent)
    tried = materialize(stars.union(twos).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "hub-pairs")
    links = _verified(tried, docs, classes, words, percent)
    labels = connected(links)
    label = F.coalesce("label", F.col("node"))
    nearest = True
    while True:
        labelled = members.join(labels, "node", "left").select("key", "size", "node", label.alias("label"))
        open_keys = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("key")
        across = _pairs_across(labelled.join(open_keys, "key", "left_semi").join(outlined, "node"), percent, nearest)
        more = materialize(_possible(across.join(tried, ["a", "b"], "left_anti"), outlined, percent), "further-pairs")
        new = links.limit(0) if more.isEmpty() else _verified(more, docs, classes, words, percent)
        connects = not new.isEmpty()
        if connects:
            links, tried = links.union(new), tried.union(more)
            labels = connected(links)
        if not nearest:
            break
        nearest = connects

    named = classes.join(labels, "node", "left").select("d1", "d2", "n", F.struct("id", "row").alias("own"), label.alias("label"))
    first = named.groupBy("label").agg(F.min("own").alias("first"))
    component = named.join(first, "label").select("d1", "d2", "n", "first")
    return (
        rows.select("id", "row", "d1", "d2", "n")
        .join(component, ["d1", "d2", "n"], "left")
        .select("id", "row", "n", F.coalesce("first", F.struct("id", "row")).alias("first"))
    )


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, and a ``row`` key of both, since identifiers may be null or
    stand for several texts."""
    key = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), key.alias("row"), F.col(text_col).alias("text"))


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest identifier reachable over links of at least ``percent`` similarity."""
    back = lambda c: F.when(F.col(c) != _LAST, F.col(c))
    found = _components(_identified(docs, id_col, text_col), words, percent)
    return found.select(back("id").alias("doc_id"), F.col("n").alias("n_shingles"), back("first.id").alias("component_id"))


def _possible(pairs: DataFrame, outlined: DataFrame, percent: int) -> DataFrame:
    """The pairs that the outlines of the sets don't rule out."""
    x = outlined.select(F.col("node").alias("a"), F.col("n").alias("n1"), F.col("outline").alias("x"))
    y = outlined.select(F.col("node").alias("b"), F.col("n").alias("n2"), F.col("outline").alias("y"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                size = min(len(x), len(y))
                apart.append(int(np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum()))
            total = batch.column("n1").to_numpy() + batch.column("n2").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) <= most_different(total, percent)))

    both = pairs.join(x, "a").join(y, "b").select("a", "b", "n1", "n2", "x", "y")
    return map_texts(both, keep, "a long, b long")


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are not the first of their component, by
    ``doc_id`` (null is last). Rows are told apart by identifier and text, so a row stays
    if only another text under its identifier goes. Repeated rows stay together."""
    found = _components(_identified(docs, "doc_id", "text"), words, percent)
    gone = found.where("row != first.row").select("row").distinct()
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    return docs.join(gone, key == gone["row"], "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` linked by three-word shingles at 90%."""
    return similar_documents(table(spark, data_dir, "documents"), words=3, percent=90)
