"""Null-aware column expressions for parsing and tidying raw feed values.

Every helper returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them uses a Python UDF. The regular expressions are
written so that the same text works in Java regex (Spark) and RE2 (DuckDB),
which keeps the equivalent SQL queries in step with the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, plus the four ASCII separators that Python's
# str.strip also removes, as inclusive code-point ranges: tab..carriage return,
# the separators 0x1C-0x1F, space, next line, no-break space, ogham space, the
# en quad..hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_RANGES = (
    (0x0009, 0x000D), (0x001C, 0x001F), (0x0020, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
)
# The same set as a string of characters (for Spark's native trim) and as a
# regular-expression class (for the equivalent SQL queries).
WHITE_SPACE_CHARS = "".join(chr(c) for lo, hi in WHITE_SPACE_RANGES for c in range(lo, hi + 1))
WHITE_SPACE_CLASS = "[" + "".join(
    f"\\x{{{lo:04X}}}" if lo == hi else f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in WHITE_SPACE_RANGES
) + "]"
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Date text with an optional time of day: YYYY-MM-DD, then optionally a space or
# T and HH:MM:SS.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Texts read as "false" by the active flag, compared in lower case.
FALSE_WORDS = ("false", "f", "no", "n", "0")

MONEY = "decimal(10,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's two-argument ``trim`` strips any character of a set, code point by
    code point, without a regular expression."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def normalise_id(c: Column | str) -> Column:
    """Key normalisation: strip white space, then upper-case; null stays null."""
    return F.upper(strip_ws(c))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case the first letter of each run of letters and
    lower-case the rest (``o'neil-smith 3m`` gives ``O'Neil-Smith 3M``)."""
    pieces = F.regexp_extract_all(strip_ws(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def cap(x: Column) -> Column:
        return F.when(
            x.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substr(x, F.lit(1), F.lit(1))), F.lower(F.substr(x, F.lit(2)))),
        ).otherwise(x)

    return F.array_join(F.transform(pieces, cap), "")


def nan_to_null(c: Column | str) -> Column:
    """Map floating NaN to null so it never compares above every number."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi] keeping nulls (``greatest`` would turn null into lo)."""
    col = _col(c)
    out = F.when(col.isNull(), F.lit(None))
    if lo is not None:
        out = out.when(col < lo, F.lit(lo))
    if hi is not None:
        out = out.when(col > hi, F.lit(hi))
    return out.otherwise(col)


def floor_at_zero(c: Column | str, dtype: str) -> Column:
    """Negative becomes 0; null stays null; the result has type ``dtype``."""
    col = _col(c)
    return F.when(col < 0, F.lit(0)).otherwise(col).cast(dtype)


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD[( |T)HH:MM:SS]`` naming a real calendar time becomes a
    timestamp without zone; anything else becomes null."""
    t = strip_ws(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD`` naming a real day becomes a date, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def parse_decimal_text(c: Column | str, scale: int = 2) -> Column:
    """Trimmed plain decimal text rounded half-up to ``scale`` places, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), F.round(t.try_cast("decimal(38,10)"), scale))


def to_money(c: Column | str) -> Column:
    """Floating amount to ``decimal(10,2)``; NaN and null give null."""
    return nan_to_null(c).try_cast(MONEY)


def parse_bool_flag(c: Column | str) -> Column:
    """False for the words false, f, no, n and 0 (trimmed, any case); true
    otherwise, null included."""
    word = F.lower(strip_ws(c))
    return F.coalesce(~word.isin(*FALSE_WORDS), F.lit(True))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even (0.03125 -> 0.0312)."""
    scale = float(10**places)
    return F.rint(_col(c) * scale) / scale


def round_half_up(c: Column | str, places: int) -> Column:
    """SQL ``ROUND``: round a double to ``places`` decimals, halves away from zero."""
    scale = float(10**places)
    return F.round(_col(c).cast("double") * scale, 0) / scale
