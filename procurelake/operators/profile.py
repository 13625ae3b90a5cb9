"""Checks before a load: what each column of the raw feeds holds, and what new thresholds
would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from procurelake.functions import parse_date, parse_timestamp, strip_ws
from procurelake.functions.expressions import DECIMAL_TEXT
from procurelake.functions.sql_text import sql_date, sql_strip, sql_ts
from procurelake.operators.enrichment import DEFAULTS, Thresholds, critical_delay, low_stock, risk_flag

PROPOSED = Thresholds(defect_rate_high=0.03, on_time_rate_low=0.80, low_stock_factor=1.5, critical_delay_days=5)
#: Texts that cleaning reads as dates, times or numbers.
_DATES, _TIMES, _NUMBERS = {"contract_start"}, {"last_updated", "order_date", "expected_date", "actual_date"}, {"unit_cost"}


def _unreadable(name: str) -> Column | None:
    if name in _DATES | _TIMES:
        return F.col(name).isNotNull() & (parse_date(name) if name in _DATES else parse_timestamp(name)).isNull()
    return ~strip_ws(name).rlike(DECIMAL_TEXT) if name in _NUMBERS else None


def _distinct(c: Column, is_float: bool) -> Column:
    """Estimated distinct values, within about 1%. Sketches take texts and skip empty
    ones, so each value gets a mark; adding zero makes both zeros one value."""
    text = F.concat(F.lit("="), (c + F.lit(0.0) if is_float else c).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, 14)), F.lit(0))


def profile_columns(feed: DataFrame, source: str) -> DataFrame:
    """One row per column of ``feed``, from one pass over it: rows, nulls, blank texts,
    distinct values (estimated to about 1%) and texts that cleaning can't read."""
    totals, rows = [F.count(F.lit(1)).alias("n_rows")], []
    for i, field in enumerate(feed.schema.fields):
        c, unreadable = F.col(field.name), _unreadable(field.name) if isinstance(field.dataType, StringType) else None
        totals += [F.count_if(c.isNull()).alias(f"nulls{i}"), _distinct(c, isinstance(field.dataType, DoubleType)).alias(f"distinct{i}")]
        blank, bad = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        if isinstance(field.dataType, StringType):
            totals.append(F.count_if(strip_ws(c) == "").alias(f"blank{i}"))
            blank = F.col(f"blank{i}")
        if unreadable is not None:
            totals.append(F.count_if(unreadable).alias(f"bad{i}"))
            bad = F.col(f"bad{i}")
        values = {"n_rows": F.col("n_rows"), "n_null": F.col(f"nulls{i}"), "n_blank": blank, "approx_distinct": F.col(f"distinct{i}"), "n_unreadable": bad}
        rows.append(F.struct(F.lit(field.name).alias("column_name"), *(v.alias(k) for k, v in values.items())))
    return feed.agg(*totals).select(F.lit(source).alias("source"), F.inline(F.array(*rows)))


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, (profile_columns(feed, name) for name, feed in feeds.items()))


def threshold_change_impact(
    suppliers: DataFrame, inventory: DataFrame, orders: DataFrame, current: Thresholds = DEFAULTS, proposed: Thresholds = PROPOSED
) -> DataFrame:
    """How many suppliers, stock rows and orders have each flag now and under the proposed
    thresholds. Every table is read once for both."""
    flags = {
        "risk_flag": (suppliers, lambda t: risk_flag("defect_rate", "on_time_rate", t)),
        "is_low_stock": (inventory, low_stock),
        "is_delayed_critical": (orders, critical_delay),
    }
    changes = [
        rows.select(F.lit(name).alias("flag"), flag(current).cast("string").alias("current_value"), flag(proposed).cast("string").alias("proposed_value"))
        .groupBy("flag", "current_value", "proposed_value").agg(F.count(F.lit(1)).alias("n_rows"))
        for name, (rows, flag) in flags.items()
    ]
    return reduce(DataFrame.union, changes)


def profile_sql(schemas: dict[str, list[tuple[str, str]]]) -> str:
    """The exact profile of feeds whose columns and types are given."""
    parts = []
    for source, columns in schemas.items():
        for name, kind in columns:
            text = kind == "string"
            bad = "NULL"
            if name in _DATES | _TIMES:
                bad = f"count_if({name} IS NOT NULL AND {(sql_date if name in _DATES else sql_ts)(name)} IS NULL)"
            elif text and name in _NUMBERS:
                bad = f"count_if(coalesce(NOT regexp_matches({sql_strip(name)}, '{DECIMAL_TEXT}'), false))"
            blank = f"count_if(coalesce({sql_strip(name)} = '', false))" if text else "0"
            parts.append(
                f"SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS n_rows, count_if({name} IS NULL) AS n_null, "
                f"{blank} AS n_blank, count(DISTINCT {name}) AS approx_distinct, {bad} AS n_unreadable FROM {source}"
            )
    return "\nUNION ALL ".join(parts)


THRESHOLD_CHANGE_IMPACT_SQL_TAIL = """, new_risk AS (
  SELECT risk_flag, CASE WHEN defect_rate > 0.03 AND on_time_rate < 0.80 THEN 'Critical' WHEN defect_rate > 0.03 THEN 'High'
                         WHEN on_time_rate < 0.80 THEN 'Medium' ELSE 'Low' END AS proposed FROM flagged_suppliers
)
SELECT 'risk_flag' AS flag, risk_flag AS current_value, proposed AS proposed_value, count(*) AS n_rows FROM new_risk GROUP BY ALL
UNION ALL SELECT 'is_low_stock', CAST(is_low_stock AS VARCHAR), CAST(coalesce(available_qty < 1.5 * safety_stock, false) AS VARCHAR), count(*)
FROM enrich_inventory GROUP BY ALL
UNION ALL SELECT 'is_delayed_critical', CAST(is_delayed_critical AS VARCHAR), CAST(coalesce(delay_days > 5, false) AS VARCHAR), count(*)
FROM enrich_orders GROUP BY ALL"""
