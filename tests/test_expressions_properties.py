"""The column helpers against plain-Python versions of the same rules, on
generated text (made up for the test, including Unicode spaces, accents,
junk dates and malformed numbers)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from procurelake.functions import normalise_id, parse_decimal_text, parse_timestamp, strip_ws, title_case
from procurelake.functions.expressions import WHITE_SPACE_CHARS

SPACES = list(WHITE_SPACE_CHARS)
text = st.text(alphabet=st.sampled_from(SPACES + list("abcXYZ09 -'.éÖß,")), max_size=12)


def py_strip(s: str) -> str:
    return s.strip(WHITE_SPACE_CHARS)


def py_title(s: str) -> str:
    return "".join(
        p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
        for p in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", py_strip(s))
    )


def py_timestamp(s: str):
    t = py_strip(s)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?", t, flags=re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(x) if x else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def py_decimal(s: str):
    t = py_strip(s)
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", t, flags=re.ASCII):
        return None
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=40))
def test_strip_normalise_and_title_case(spark, values):
    assert run(spark, values, strip_ws) == [py_strip(v) for v in values]
    assert run(spark, values, normalise_id) == [py_strip(v).upper() for v in values]
    assert run(spark, values, title_case) == [py_title(v) for v in values]


dates = st.builds(
    lambda y, m, d, sep, h, mi, s, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{pad}"
    if sep else f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "T", "x"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", " ", " ", "\t"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(dates, text), min_size=1, max_size=40))
def test_timestamps_parse_only_real_calendar_times(spark, values):
    assert run(spark, values, parse_timestamp) == [py_timestamp(v) for v in values]


numbers = st.one_of(
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
    st.sampled_from(["abc", "N/A", "", "1,250.00", " 45.10 ", "-12.50", "12.0.1", ".5", "5.", "+3"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=40))
def test_decimal_text(spark, values):
    assert run(spark, values, parse_decimal_text) == [py_decimal(v) for v in values]


spellings = st.sampled_from(["ord1", " ORD1", "Ord1 ", "ORD2", "\tord2", "ORD3", "ord3 "])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(spellings, st.integers(1, 30), st.sampled_from(["Delivered", "Pending", None])),
                min_size=1, max_size=30))
def test_keep_first_matches_brute_force(spark, rows):
    from procurelake.operators.cleaning import clean_orders
    from procurelake.sources.schemas import RAW_SCHEMAS

    # Rows sharing a sequence number are copies of one row, as in the feed.
    first_by_seq = {}
    for spelling, seq, status in rows:
        first_by_seq.setdefault(seq, (spelling, status))
    feed = [
        (first_by_seq[seq][0], "SUP1", "PRD1", "2024-01-02", None, None, 1, 1.0, 1.0, first_by_seq[seq][1], None,
         None, seq)
        for _, seq, _ in rows
    ]
    expected = {}
    for seq in sorted(first_by_seq):
        spelling, status = first_by_seq[seq]
        expected.setdefault(spelling.strip(WHITE_SPACE_CHARS).upper(), status)
    df = spark.createDataFrame(feed, RAW_SCHEMAS["purchase_orders"]).repartition(3)
    got = {r.order_id: r.status for r in clean_orders(df).collect()}
    assert got == expected
