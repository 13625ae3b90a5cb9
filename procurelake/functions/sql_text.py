"""SQL spellings of the column helpers, for the equivalent SQL queries.

The equivalent queries are plain SQL over the raw feeds, kept beside each
operator and used by the tests to check the DataFrame code against an
independent engine. These helpers write the same rules as the expressions in
``procurelake.functions.expressions`` so both sides parse the same way.
"""

from __future__ import annotations

from procurelake.functions.expressions import (
    DATE_TEXT,
    DECIMAL_TEXT,
    EDGE_WHITE_SPACE,
    FALSE_WORDS,
    TIMESTAMP_TEXT,
)


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_WHITE_SPACE}', '', 'g')"


def sql_norm(x: str) -> str:
    return f"upper({sql_strip(x)})"


def sql_title(x: str) -> str:
    parts = f"regexp_extract_all({sql_strip(x)}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    cap = (
        "lambda p: CASE WHEN regexp_matches(p, '^\\p{L}') "
        "THEN upper(substr(p, 1, 1)) || lower(substr(p, 2)) ELSE p END"
    )
    return f"CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform({parts}, {cap}), '') END"


def sql_ts(x: str) -> str:
    t = sql_strip(x)
    return f"CASE WHEN regexp_matches({t}, '{TIMESTAMP_TEXT}') THEN try_cast({t} AS TIMESTAMP) END"


def sql_date(x: str) -> str:
    t = sql_strip(x)
    return f"CASE WHEN regexp_matches({t}, '{DATE_TEXT}') THEN try_cast({t} AS DATE) END"


def sql_decimal_text(x: str) -> str:
    t = sql_strip(x)
    return (
        f"CASE WHEN regexp_matches({t}, '{DECIMAL_TEXT}') "
        f"THEN try_cast(round(try_cast({t} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END"
    )


def sql_nan_null(x: str) -> str:
    return f"CASE WHEN NOT isnan({x}) THEN {x} END"


def sql_clip(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END"


def sql_floor0(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0 ELSE {x} END"


def sql_money(x: str) -> str:
    return f"CAST({sql_floor0(sql_nan_null(x))} AS DECIMAL(10,2))"


def sql_flag(x: str) -> str:
    words = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return f"coalesce(lower({sql_strip(x)}) NOT IN ({words}), true)"


def sql_round_even(x: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def sql_round(x: str, places: int) -> str:
    scale = 10**places
    return f"(round(CAST({x} AS DOUBLE) * {scale}, 0) / {scale})"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
