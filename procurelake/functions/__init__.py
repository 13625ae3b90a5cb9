"""Column-expression helpers shared by every operator."""

from procurelake.functions.expressions import (
    WHITE_SPACE_CLASS,
    clip,
    floor_at_zero,
    nan_to_null,
    normalise_id,
    parse_bool_flag,
    parse_date,
    parse_decimal_text,
    parse_timestamp,
    round_half_even,
    round_half_up,
    strip_ws,
    title_case,
    to_money,
)

__all__ = [
    "WHITE_SPACE_CLASS",
    "clip",
    "floor_at_zero",
    "nan_to_null",
    "normalise_id",
    "parse_bool_flag",
    "parse_date",
    "parse_decimal_text",
    "parse_timestamp",
    "round_half_even",
    "round_half_up",
    "strip_ws",
    "title_case",
    "to_money",
]
