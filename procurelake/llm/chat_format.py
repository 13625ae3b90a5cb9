"""Chat training windows of a bounded number of tokens.

A running sum of turn tokens places every turn of a conversation. Turns go into
windows whole: the sum is cut into stripes of ``budget - history - system``
tokens, the turns inside a stripe form one window, and a turn that crosses a
stripe's edge gets a window of its own. So windows stay within the budget
unless one turn alone exceeds it, and no conversation is walked turn by turn.
Each window starts with the conversation's system turn and repeats the turns just
before it, up to ``history`` tokens. The loss mask covers each assistant text
once: in the window where it is new, never where it is repeated.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. In a text, ``<|``
becomes ``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), so control strings in
a text stay text and the original comes back exactly. Roles are URL-encoded.

Null texts and roles are empty, rows with a null conversation form one
conversation, and turns with equal numbers are ordered by role and text.
A conversation without a system turn simply has none. No rows give no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = r"(?s)<\|im_start\|>(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def word_pieces(text: Column) -> Column:
    """Estimated tokens of a text: one per started four letters or digits of a
    word, and one per other sign."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\s\p{L}\p{N}]")).cast("long")


def chat_windows(
    turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns per window: ``conv_id``, ``window`` (ascending in reading order),
    ``text``, ``repeated`` (how many turns at its start are repeated) and
    ``loss_spans``, the start (from 1) and length in code points of every text
    under the loss mask. ``tokens`` counts the tokens of a ``text`` column."""
    each = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    clean = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    cost = (tokens if tokens is not None else word_pieces(F.col("text"))) + 4  # the marks of a turn
    written = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"), escape(F.col("text")), F.lit(END))
    placed = (
        clean.withColumns({"cost": cost, "written": written, "body": F.char_length(escape(F.col("text")))})
        .withColumns({"place": F.row_number().over(each), "upto": F.sum("cost").over(each)})
        .withColumn("since", F.col("upto") - F.col("cost"))
        .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn(
            "system",
            F.first(F.when(F.col("is_system"), F.struct("written", "cost"))).over(each),
        )
        .withColumn("room", F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce("system.cost", F.lit(0))))
        .withColumn("stripe", F.floor(F.col("since") / F.col("room")))
        .withColumn("crosses", F.floor((F.col("upto") - 1) / F.col("room")) > F.col("stripe"))
    )
    before = Window.partitionBy("conv_id").orderBy("since").rangeBetween(-history, -1)
    within = Window.partitionBy("conv_id", "stripe", "crosses").orderBy("place")
    size = F.char_length("written")
    new = F.struct(
        "place",
        "written",
        # The text's start, counted from the first new turn of the window.
        (F.sum(size).over(within) - F.lit(len(END)) - F.col("body")).alias("begin"),
        F.when(F.col("role") == "assistant", F.col("body")).alias("loss"),
    )
    earlier = F.collect_list(F.when(~F.col("is_system"), F.struct("place", "written"))).over(before)
    return (
        placed.withColumns({"new": new, "earlier": earlier})
        .groupBy("conv_id", "stripe", "crosses")
        .agg(
            F.array_sort(F.collect_list("new")).alias("new"),
            F.min_by("earlier", "place").alias("earlier"),
            F.min_by("system.written", "place").alias("system"),
            F.min("place").alias("window"),
        )
        .withColumn("system", F.when(F.col("window") > 1, F.col("system")))
        .withColumn(
            "head", F.concat(F.coalesce("system", F.lit("")), F.array_join(F.array_sort("earlier").getField("written"), ""))
        )
        .select(
            "conv_id",
            "window",
            F.concat("head", F.array_join(F.col("new").getField("written"), "")).alias("text"),
            (F.size("earlier") + F.col("system").isNotNull().cast("int")).alias("repeated"),
            F.transform(
                F.filter("new", lambda t: t["loss"].isNotNull()),
                lambda t: F.struct(
                    (F.char_length("head") + t["begin"] + 1).cast("int").alias("start"), t["loss"].alias("length")
                ),
            ).alias("loss_spans"),
        )
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from formatted windows: per ``conv_id`` the number
    of turns, digests of all turns and of all text under the loss mask, and the
    number of code points under the mask and in the windows."""
    new_turns = F.transform(
        F.expr("slice(written, repeated + 1, greatest(size(written), 1))"),
        lambda t: F.concat(
            F.url_decode(F.substring_index(t, "\n", 1)),
            F.lit("\n"),
            unescape(F.regexp_replace(t, r"^[^\n]*\n", "")),
            F.lit("\n"),
        ),
    )
    targets = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    parts = (
        windows.withColumn("written", F.regexp_extract_all("text", F.lit(TURN), F.lit(1)))
        .select(
            "conv_id",
            F.char_length("text").cast("long").alias("chars"),
            F.struct("window", new_turns.alias("turns"), F.array_join(targets, "").alias("loss")).alias("part"),
        )
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
        .withColumns({"turns": F.flatten("parts.turns"), "loss": F.array_join("parts.loss", "")})
    )
    return parts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
