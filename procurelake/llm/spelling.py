"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced code point turns one into the
other. Near words are found by pivotal grams. Bigrams are ranked from rare to frequent:

- A word's *prefix* is its three rarest bigrams, with all that tie with the third.
- Its *pivots* are the two of them that don't overlap and are rarest together.

One change leaves the first pivot and all before it as they are, or the second pivot and
all after it. If the word's prefix ends no later in the ranking than its partner's, the
partner has that pivot in its own prefix. So pivots are joined with prefixes, and the
unchanged side of the word is part of the join key. So is half of the other side, since
one change can't touch both halves. Candidates are then compared in full.

A word's form is its most frequent near word, if that is ``ratio`` times as frequent.
Forms of forms lead to the word's root.

Null texts have no words. Repeated rows count each. Ties go to the word that is smallest
in code-point order. A corpus without repeated words gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import lower_ascii, materialize, table

#: 26 plain letters and 64 accented ones and signs: at most 8,100 bigrams.
_LETTER = "[A-Za-zÀ-ÿ]"
_SHORTEST = 4  # shorter words may lack three bigrams
_KEYS = "key string, word string, n long, last int"


def corpus_words(docs: DataFrame, least_length: int = 7, id_col: str = "doc_id", text_col: str = "text", thin: int | None = None) -> DataFrame:
    """Words of at least ``least_length`` letters with their number ``n`` in the corpus;
    A-Z are lower-cased.

    ``thin`` makes misspellings for trials: where it divides the checksum of identifier
    and word, that word loses one letter throughout the document."""
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"({_LETTER}{{{least_length},}})"), 1)
    words = docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))
    if thin:
        mark = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = (mark % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(mark % thin == 0, shorter).otherwise(F.col("word")).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def choose_pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams that don't overlap and have the lowest sum of ranks.
    ``grams`` has a rank and a place for each.

    From left to right, each bigram is joined with the cheapest one that ends before it."""
    ordered = sorted((place, rank) for rank, place in grams)
    pairs, cheapest, ended = [], None, 0
    for place, rank in ordered:
        while ordered[ended][0] + 2 <= place:
            gram = ordered[ended][::-1]
            cheapest = min(cheapest, gram) if cheapest else gram
            ended += 1
        if cheapest:
            pairs.append((cheapest[0] + rank, cheapest[1], place))
    return min(pairs)[1:]


def _sides(word: str, place: int, first: bool) -> tuple[str, str]:
    """The unchanged side of ``word``, with the bigram at ``place``, and the other."""
    return (word[: place + 2], word[place + 2 :]) if first else (word[place:], word[:place])


def _halves(side: str, rest: str, first: bool, size: int) -> Iterator[str]:
    """Keys for a partner whose other side has ``2 * size`` letters or one more."""
    head, mark = max(size - 1, 0), "<" if first else ">"
    yield f"{mark}{size} {side} {rest[:head]}"
    yield f"{mark}{size} {side}  {rest[len(rest) - size :] if size else ''}"


def pivot_keys(word: str, grams: list[tuple[int, int]]) -> Iterator[str]:
    for first, place in zip((True, False), choose_pivots(grams), strict=True):
        side, rest = _sides(word, place, first)
        for size in sorted({max(len(rest) + d, 0) // 2 for d in (-1, 0, 1)}):
            yield from _halves(side, rest, first, size)


def prefix_keys(word: str, grams: list[tuple[int, int]]) -> Iterator[str]:
    for _, place in grams:
        for first in (True, False):
            side, rest = _sides(word, place, first)
            yield from _halves(side, rest, first, len(rest) // 2)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``) of ``words`` (``word``, ``n``), both ways round, with
    ``near_n``. Words have at least four letters."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    counted = words.select(gram.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = {row.gram: i for i, row in enumerate(counted)}

    def keys(make):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                    grams = sorted((ranks[word[i : i + 2]], i) for i in range(len(word) - 1))
                    last = grams[2][0]
                    prefix = [g for g in grams if g[0] <= last]
                    rows += [(key, word, n, last) for key in set(make(word, prefix))]
                if rows:
                    types = [pa.string(), pa.string(), pa.int64(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["key", "word", "n", "last"])

        return words.select("word", "n").mapInArrow(run, _KEYS)

    # A word has many long keys. Spark expects them to be about as small as the words, and
    # would send all of them to every executor by way of the driver.
    a, b = keys(pivot_keys).hint("merge").alias("a"), keys(prefix_keys).hint("merge").alias("b")
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & one_change("a.word", "b.word"))
        .select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y"))
        .select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    )
    return pairs.select("p.x.word", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n")).distinct()


def one_change(a: str, b: str) -> Column:
    return (F.abs(F.length(a) - F.length(b)) <= 1) & (F.levenshtein(F.col(a), F.col(b), 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` to its end. Counts grow by a fixed factor from form to form, so
    paths are short, and each round doubles the distance covered."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if new.where("moved").isEmpty():
            return new.select("word", "root")
        roots = new.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Per row of ``words`` (``word``, ``n``): ``word``, ``form``, ``root`` (the word itself
    without a form), ``n``, ``n_near`` and ``form_n``. Words are distinct."""
    words = materialize(words.where(F.length("word") >= _SHORTEST).select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of seven or more letters that ``documents`` use at least
    twice, with one word in 31 misspelt, so that every corpus has variants to find."""
    words = corpus_words(table(spark, data_dir, "documents"), thin=31)
    return spelling_variants(words.where("n >= 2"))
