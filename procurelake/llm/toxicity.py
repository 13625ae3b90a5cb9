"""Toxicity scores from a subsequence string kernel.

Two words are similar when they share sequences of three letters, in order but not
necessarily adjacent; each letter in between costs a factor ``GAP``. So ``clown``
stays close to ``clowwn``; ``idliot`` is further from ``idiot`` and counts little. Signs between letters don't count at all,
and single letters in a row are read as one word (``i d i o t``).

Landmarks are taken from the labelled texts: one after the other, the word or the
common beginning of several words that tells most of the toxic texts not yet covered
from clean ones, so an insult that few texts hold is found once the frequent ones are
covered. A text's features are its two highest similarities to each landmark, whitened
by the landmarks' own kernel matrix (the Nyström method). A linear support vector
machine is trained on the features of whole labelled texts, and a logistic curve
turns its decision value into a probability.

Similarities below ``FLOOR`` count as zero. That lets a cheap upper bound rule
out nearly all words before exact kernel values are worked out.

Null and empty texts, and texts without a word like any landmark, get the score of
such texts. Without both toxic and clean training texts, every score is 0.
Repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import map_texts, small_batches, table, text_bytes, word_hashes, word_spans

GAP, FLOOR = 0.6, 0.55
#: Raises close matches over the many loose ones that long texts have.
POWER = 3
#: Words are also compared by their first letters, so many bytes of them.
BEGINNING = 6
#: Where the second and third letter stand after the first, and the weight.
_SHAPES = [(a, b, GAP ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]
_CODES = 32**3
_LETTER = np.zeros(256, np.int32)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27 + np.arange(128) % 4
_START = 31  # stands before each word's first letter, so that beginnings count
_VISIBLE = np.arange(256) > 32
_SCORES = pa.schema([("id", pa.int64()), ("score", pa.float64())])


@dataclass
class ToxicityModel:
    words: np.ndarray  # letter sequence, landmark word -> its share of the landmark's norm
    beginnings: np.ndarray  # the same for landmarks that are beginnings of words
    weights: np.ndarray  # per feature of a text
    bias: float
    slope: float
    shift: float


@dataclass
class Words:
    """Letters of all words after one another, and where each word ends."""

    letters: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def pick(self, chosen: np.ndarray, most: int | None = None) -> Words:
        """The chosen words, or only the first ``most`` letters of each."""
        sizes = self.sizes[chosen]
        starts = self.ends[chosen] - sizes
        if most is not None:
            sizes = np.minimum(sizes, most)
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return Words(self.letters[at], ends, self.text[chosen])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    start, end, text = word_spans(data, offsets, _VISIBLE)
    letters = _LETTER[data]
    so_far = np.concatenate([[0], np.cumsum(letters > 0)])
    size = so_far[end] - so_far[start]
    start, end, text, size = (x[size > 0] for x in (start, end, text, size))
    joins = np.zeros(len(size), bool)  # single letters in a row
    joins[1:] = (size[1:] == 1) & (size[:-1] == 1) & (text[1:] == text[:-1])
    last = np.append(~joins[1:], True)[: len(size)]
    ends = np.cumsum(size)[last]
    starts = np.concatenate([[0], ends])[:-1]
    return Words(np.insert(letters[letters > 0], starts, _START), ends + np.arange(1, len(ends) + 1), text[last])


def _sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every letter and shape, the three letters as one number, and the
    weight: 0 where the word ends before."""
    n = len(words.letters)
    left = np.repeat(words.ends, words.sizes) - np.arange(n)
    padded = np.concatenate([words.letters, np.zeros(4, np.int32)])
    codes, weights = np.empty((len(_SHAPES), n), np.int32), np.empty((len(_SHAPES), n), np.float32)
    for i, (a, b, weight) in enumerate(_SHAPES):
        codes[i] = (padded[:n] << 10) + (padded[a : n + a] << 5) + padded[b : n + b]
        weights[i] = np.where(left > b, np.float32(weight), np.float32(0))
    return codes, weights


def _by_word(words: Words, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, words.ends - words.sizes, axis=0) if len(words.ends) else values[:0]


def _profile(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, letter sequence and summed weight, divided by the word's norm."""
    codes, weights = _sequences(words)
    owner = np.repeat(np.arange(len(words.ends)), words.sizes)
    key, inverse = np.unique((owner * _CODES + codes)[weights > 0], return_inverse=True)
    value = np.bincount(inverse, weights[weights > 0], minlength=len(key))
    word = key // _CODES
    norm = np.sqrt(np.bincount(word, value**2, minlength=len(words.ends)))
    return word, key % _CODES, value / norm[word]


def similarities(words: Words, kernel: np.ndarray) -> np.ndarray:
    """Each word's kernel value with each landmark, from 0 to 1."""
    word, code, value = _profile(words)
    out = np.zeros((len(words.ends), kernel.shape[1]), np.float32)
    if len(word):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(kernel[code] * value[:, None].astype(np.float32), first, axis=0)
    return np.where(out < FLOOR, 0, out)


def landmark_kernel(landmarks: list[str]) -> np.ndarray:
    kernel = np.zeros((_CODES, len(landmarks)), np.float32)
    word, code, value = _profile(split_words(pa.array(landmarks, pa.string())))
    kernel[code, word] = value
    return kernel


def close_words(words: Words, kernel: np.ndarray) -> np.ndarray:
    """Numbers of the words that can reach ``FLOOR`` with some landmark, by an upper bound."""
    codes, weights = _sequences(words)
    most = kernel.max(1)
    bound = np.zeros(len(words.letters), np.float32)
    for c, w in zip(codes, weights, strict=True):
        bound += most[c] * w
    n = words.sizes
    norm = sum(weight**2 * np.maximum(n - b, 0) for _, b, weight in _SHAPES)
    return np.flatnonzero(_by_word(words, bound) >= FLOOR * np.sqrt(norm) * (norm > 0) + (norm == 0))


def closest(distinct: Words, word: np.ndarray, text: np.ndarray, kernel: np.ndarray, texts: int) -> np.ndarray:
    """Per text, its highest kernel value with each landmark, then the value of the
    next word with each. ``word`` and ``text`` tell which of the distinct words
    stands in which text, in the order of the texts."""
    out = np.zeros((2, texts, kernel.shape[1]), np.float32)
    close = close_words(distinct, kernel)
    place = np.full(len(distinct.ends), -1)
    place[close] = np.arange(len(close))
    at = place[word]
    at, text = at[at >= 0], text[at >= 0]
    if len(at):
        value = similarities(distinct.pick(close), kernel)[at]
        has, first, row = np.unique(text, return_index=True, return_inverse=True)
        out[0, has] = np.maximum.reduceat(value, first)
        top = value == out[0, text]
        count = np.cumsum(top, axis=0)
        value[top & (count - (count[first] - top[first])[row] == 1)] = 0
        out[1, has] = np.maximum.reduceat(value, first)
    return np.concatenate(out, axis=1)


def text_features(texts: pa.Array, words: np.ndarray, beginnings: np.ndarray) -> np.ndarray:
    """Per text, its closest values with landmark words, then with beginnings; last,
    its best value with any word, and with any beginning that two words share."""
    split = split_words(texts)
    spelled = word_hashes(split.letters.astype(np.uint8), split.ends - split.sizes, split.ends)
    _, one, word = np.unique(spelled, return_index=True, return_inverse=True)
    distinct, short = split.pick(one), split.pick(one, BEGINNING + 1)
    whole, begun = (closest(x, word, split.text, k, len(texts)) ** POWER for x, k in ((distinct, words), (short, beginnings)))
    return np.column_stack([whole, begun, whole.max(axis=1), begun[:, begun.shape[1] // 2 :].max(axis=1)])


def decision_values(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    return text_features(texts, model.words, model.beginnings) @ model.weights + model.bias


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights and bias (last) with the least squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve(np.eye(len(w)) + (a * c[:, None]).T @ a, (a * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and shift of P(y = 1) over x, rows counting by ``share``, with a weak pull towards 0."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (share * p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2), a.T @ (share * (y - p)) - 0.05 * w)
    return float(w[0]), float(w[1])


def _marks(text: str) -> set[tuple[str, bool]]:
    """The words of a text (``False``), and beginnings that several of its words share (``True``)."""
    words = Counter("".join(filter(str.isalpha, w)) for w in text.lower().split())
    shared = Counter()
    for word, n in words.items():
        for size in range(3, BEGINNING + 1):
            if len(word) > size and len(word[:size].encode()) <= BEGINNING:
                shared[word[:size]] += n
    return {(w, False) for w in words if len(w) > 2} | {(w, True) for w, n in shared.items() if n > 1}


def choose_landmarks(
    toxic: list[str], clean: list[str], most: int, least_texts: int = 3, odds: float = 15, covers: int = 3
) -> list[tuple[str, bool]]:
    """Words and beginnings that are at least ``odds`` times as frequent in toxic
    texts, and more often there than chance makes any of them (Chernoff's bound), each for ``least_texts`` or more toxic texts that hold fewer than
    ``covers`` earlier ones."""
    left = [_marks(t) for t in toxic]
    uncovered = Counter(m for marks in left for m in marks)
    chance = np.log(len(uncovered) + 1)
    uncovered = Counter({m: n for m, n in uncovered.items() if n >= least_texts})
    ordinary = Counter(m for t in clean for m in _marks(t) if m in uncovered)
    ratio = {m: n / len(toxic) * len(clean) / (ordinary[m] + 0.5) for m, n in uncovered.items()}
    uncovered = Counter({m: n for m, n in uncovered.items() if ratio[m] >= odds and n * (np.log(ratio[m]) - 1) >= chance})
    chosen: list[tuple[str, bool]] = []
    times = [0] * len(left)
    while uncovered and len(chosen) < most:
        best = max(uncovered, key=lambda m: (uncovered[m] * np.log(ratio[m]), len(m[0]), m))
        if uncovered[best] < least_texts:
            break
        chosen.append(best)
        for m in [m for m in uncovered if m[0].startswith(best[0]) or best[0].startswith(m[0])]:
            del uncovered[m]  # it would tell the same texts
        for i in np.flatnonzero([best in marks for marks in left]):
            times[i] += 1
            if times[i] == covers:
                uncovered.subtract(m for m in left[i] if m in uncovered)
                left[i] = set()
    return chosen


def _whitening(landmarks: list[str], kernel: np.ndarray) -> np.ndarray:
    """The inverse root of the landmarks' kernel matrix, for both values of each."""
    own = similarities(split_words(pa.array(landmarks, pa.string())), kernel) ** POWER
    values, vectors = np.linalg.eigh(own.astype(float) + 1e-3 * np.eye(len(own)))
    return np.kron(np.eye(2), vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T)


def fit_toxicity(toxic: list[str], clean: list[str], most_landmarks: int = 256, cost: float = 1.0) -> ToxicityModel:
    """Fit landmarks, machine and curve on whole texts."""
    landmarks = choose_landmarks(toxic, clean, most_landmarks) if clean else []
    if not landmarks:
        none = np.zeros((_CODES, 1), np.float32)
        return ToxicityModel(none, none, np.zeros(6), 0.0, 0.0, -np.inf)
    # A mark that no word has stands in where one kind is missing.
    kinds = [[w for w, beginning in landmarks if beginning == kind] or ["zzz"] for kind in (False, True)]
    kernels = [landmark_kernel(kind) for kind in kinds]
    texts = pa.array([*toxic, *clean], pa.string())
    x = np.concatenate([text_features(texts[i : i + 200], *kernels) for i in range(0, len(texts), 200)])
    blocks = [_whitening(kind, kernel) for kind, kernel in zip(kinds, kernels, strict=True)]
    at = len(blocks[0])
    whiten = np.eye(x.shape[1])
    whiten[:at, :at], whiten[at:-2, at:-2] = blocks
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    # Both kinds of texts count alike, however many there are.
    share = np.repeat([len(y) / 2 / len(toxic), len(y) / 2 / len(clean)], [len(toxic), len(clean)])
    w = _support_vector_machine(x @ whiten, y, cost * share)
    weights = whiten @ w[:-1]
    slope, shift = _logistic(x @ weights + w[-1], (y + 1) / 2, share)
    return ToxicityModel(*kernels, weights, float(w[-1]), slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id`` and ``score``, the probability of being toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            m = shared.value
            with np.errstate(over="ignore"):
                value = 1 / (1 + np.exp(-(m.slope * decision_values(batch.column("text"), m) + m.shift)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(value)], schema=_SCORES)

    clean = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(clean, score, "id long, score double")


def sample_labelled(docs: DataFrame, labels: DataFrame, per_label: int) -> tuple[list[str], list[str]]:
    """Whole texts of up to ``per_label`` toxic and clean documents, chosen by a
    hash of the identifier. Only the chosen identifiers are sent to the texts."""
    texts = []
    for label in (1, 0):
        ids = labels.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
        rows = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)  # identifiers may repeat
        texts.append([row.text or "" for row in rows.toLocalIterator()])
    return texts[0], texts[1]


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of the documents, whose labels are kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learned from ``labels``."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out())
    model = fit_toxicity(*sample_labelled(docs, labels, per_label=2500))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
