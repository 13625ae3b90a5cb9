"""Language identification by prediction by partial matching.

One context tree per language counts which byte followed the last zero to four
bytes. A text's code length under a language is the number of bits an arithmetic
coder would need with those frozen counts: each byte is coded in the longest
context known to the language, and a byte new to its context costs an escape and
is coded in the next shorter one (escape method C). The language with the
shortest code wins.

The trees of all languages share their nodes, and what a byte costs after each
context is worked out once, so a task only walks tables: one step per context
length for a whole batch of texts.

Texts that are null or have no letter get ``und`` and score 0. The score is the
winner's posterior probability when all languages are equally likely beforehand.
Ties go to the language that sorts first. With no training text at all, every
text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.llm.common import map_texts, small_batches, table, text_bytes

UNDETERMINED = "und"
_RESULT = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])


@dataclass
class ContextTrees:
    """Node 0 is the empty context; ``step`` leads from a string's node and the
    next byte to the longer string's node, or to 0 where that is unknown."""

    languages: list[str]
    step: np.ndarray  # node, byte class -> node
    byte_class: np.ndarray
    bits: np.ndarray  # node, language -> bits of its last byte after the others
    escapes: np.ndarray  # node, language -> bits of escaping from it to the empty context
    order: int


def fit_context_trees(texts: dict[str, list[str]], order: int = 4, least: int = 2) -> ContextTrees:
    """Count contexts of up to ``order`` bytes. Strings of three or more bytes seen
    fewer than ``least`` times over all languages are left out."""
    languages = sorted(texts)
    if not languages:
        nothing = np.zeros((1, 0))
        return ContextTrees([], nothing, np.zeros(256, np.int64), nothing, nothing, order)
    data = [text_bytes(pa.array(texts[x], pa.string())) for x in languages]
    byte_class = np.zeros(256, np.int64)
    seen = np.unique(np.concatenate([d for d, _ in data]))
    byte_class[seen] = np.arange(1, len(seen) + 1)
    classes = len(seen) + 1

    keys, counts = [np.arange(classes, dtype=np.uint64)], []
    base = np.uint64(classes)
    grams = [byte_class[d].astype(np.uint64) for d, _ in data]
    counts.append(np.stack([np.bincount(g.astype(np.int64), minlength=classes) + 1 for g in grams], 1))
    for length in range(2, order + 2):
        found = []
        for i, (d, offsets) in enumerate(data):
            last = byte_class[d].astype(np.uint64)
            grams[i] = grams[i][: max(0, len(d) - length + 1)] * base + last[length - 1 :]
            whole = np.ones(len(grams[i]), bool)  # not across two texts
            for back in range(1, length):
                cut = offsets[1:-1] - back
                whole[cut[(cut >= 0) & (cut < len(whole))]] = False
            found.append(np.unique(grams[i][whole], return_counts=True))
        every = np.unique(np.concatenate([k for k, _ in found]))
        tally = np.zeros((len(every), len(languages)), np.int64)
        for i, (k, n) in enumerate(found):
            tally[np.searchsorted(every, k), i] = n
        often = tally.sum(1) >= (least if length > 2 else 1)
        keys.append(every[often])
        counts.append(tally[often])

    first = np.cumsum([1, *map(len, keys)])
    n_inner = first[order]  # nodes that can be contexts
    step = np.zeros((n_inner, classes), np.int32)
    step[0] = np.arange(1, classes + 1)
    bits = np.zeros((first[-1], len(languages)))
    escapes = np.zeros((first[-1], len(languages)))
    bits[1 : classes + 1] = -np.log2(counts[0] / (counts[0].sum(0) + 256 - classes))
    for length in range(2, order + 2):
        key, n = keys[length - 1], counts[length - 1]
        node = first[length - 1] + np.arange(len(key))
        parent = first[length - 2] + np.searchsorted(keys[length - 2], key // base)
        shorter = first[length - 2] + np.searchsorted(keys[length - 2], key % base ** np.uint64(length - 1))
        step[parent, (key % base).astype(np.int64)] = node
        total, kinds = np.zeros_like(bits), np.zeros_like(bits)
        np.add.at(total, parent, n)
        np.add.at(kinds, parent, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            bits[node] = np.where(n > 0, -np.log2(n / (total + kinds)[parent]), escape[parent] + bits[shorter])
        inner = np.arange(first[length - 2], first[length - 1])
        if length == 2:
            escapes[inner] = escape[inner]
        else:
            suffix = first[length - 3] + np.searchsorted(keys[length - 3], keys[length - 2] % base ** np.uint64(length - 2))
            escapes[inner] = escape[inner] + escapes[suffix]
    return ContextTrees(languages, step, byte_class, bits.astype(np.float32), escapes.astype(np.float32), order)


def code_lengths(trees: ContextTrees, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits each text needs under each language."""
    total = np.zeros((len(offsets) - 1, len(trees.languages)))
    if not len(data):
        return total
    now = trees.byte_class[data]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]

    def one_back(nodes: np.ndarray) -> np.ndarray:
        back = np.empty_like(nodes)
        back[1:] = nodes[:-1]
        back[begins] = 0  # a text starts in the empty context
        return back

    ending = trees.step[0][now]  # the node of the string of the current length that ends here
    longest, context = ending.copy(), np.zeros_like(ending)
    for length in range(2, trees.order + 2):
        back = one_back(ending)
        if length == trees.order + 1:
            deepest = one_back(longest)
        ending = np.where(back > 0, trees.step[back, now], 0)
        known = ending > 0
        longest = np.where(known, ending, longest)
        context = np.where(known, back, context)
    bits = trees.bits[longest]
    escaped = np.flatnonzero(deepest != context)
    bits[escaped] += trees.escapes[deepest[escaped]] - trees.escapes[context[escaped]]
    total[offsets[:-1] < offsets[1:]] = np.add.reduceat(bits.astype(np.float64), begins, axis=0)
    return total


def sample_texts(docs: DataFrame, per_language: int) -> dict[str, list[str]]:
    """Whole texts of up to ``per_language`` rows of each ``lang``, chosen by a
    hash of the identifier. ``docs`` has ``id``, ``text`` and ``lang``."""
    rows = docs.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    texts: dict[str, list[str]] = {}
    for row in rows.join(chosen.select("id", "lang").distinct(), ["id", "lang"], "left_semi").select("lang", "text").toLocalIterator():
        if len(texts.setdefault(row.lang, [])) < per_language:
            texts[row.lang].append(row.text)
    return texts


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``lang_pred``, ``score``, and ``bits_per_byte``,
    the code length under that language (null without a language)."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in small_batches(batches, "text", 1 << 18):
            text = batch.column("text")
            data, offsets = text_bytes(text)
            known = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score, rate = np.full(len(text), len(names) - 1), np.zeros(len(text)), np.full(len(text), np.nan)
            if model.languages and known.any():
                bits = code_lengths(model, data, offsets)[known]
                best[known] = bits.argmin(1)
                score[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                rate[known] = bits.min(1) / np.diff(offsets)[known]
            columns = [batch.column("id"), names[best], score, pa.array(rate, mask=np.isnan(rate))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)

    clean = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(clean, predict, "id long, lang_pred string, score double, bits_per_byte double")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame, per_language: int = 400) -> ContextTrees:
    """Fit trees on a bounded sample of the labelled documents not held out."""
    rows = docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang")
    return fit_context_trees(sample_texts(rows, per_language))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text in ``documents``, by models fitted on the others'
    labels: ``held_out`` rows were not used for fitting."""
    docs = table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_on_documents(docs))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "bits_per_byte")
