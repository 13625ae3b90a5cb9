"""Cleaning of the raw feeds: key normalisation, lenient parsing, clipping and
keep-first deduplication.

Deduplication keeps the row with the smallest ``ingest_seq`` per normalised key.
It is a ``row_number() = 1`` window, which Spark plans as a partial group limit
before the shuffle and a final one after it, so a hot key or a large group of
re-sent copies is cut down map-side and never lands whole in one task. That limit
sorts every row before the shuffle, so order rows pass through it only where
their id is frequent; all others are shuffled first and sorted in small parts.

Only the key is computed before that shuffle; every other column is parsed
after it, on the surviving rows, spread over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions import (
    clip,
    floor_at_zero,
    nan_to_null,
    normalise_id,
    parse_bool_flag,
    parse_date,
    parse_decimal_text,
    parse_timestamp,
    strip_ws,
    title_case,
    to_money,
)
from procurelake.functions.sql_text import (
    sql_clip,
    sql_date,
    sql_decimal_text,
    sql_flag,
    sql_floor0,
    sql_money,
    sql_nan_null,
    sql_norm,
    sql_strip,
    sql_title,
    sql_ts,
)

MONEY = "decimal(10,2)"
# A key with fewer rows than this is sorted within one task at no great cost.
FREQUENT_ROWS = 100_000

INVENTORY_COLUMNS = [
    "record_id", "product_id", "warehouse_id", "quantity_on_hand", "quantity_reserved",
    "last_updated", "batch_number", "unit_cost_snapshot",
]
ORDER_COLUMNS = [
    "order_id", "supplier_id", "product_id", "order_date", "expected_date", "actual_date",
    "quantity", "unit_price", "freight_cost", "status", "carrier",
]


def keep_first(df: DataFrame, key: str, order_by: str = "ingest_seq") -> DataFrame:
    """One row per ``key`` (nulls form one group): the row with the smallest
    ``order_by``. Rows tied on ``order_by`` must be identical copies."""
    w = Window.partitionBy(key).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def frequent_keys(df: DataFrame, key: str, least: int = FREQUENT_ROWS) -> DataFrame:
    """The values of ``key`` with about ``least`` rows or more (at most 1,000), from
    one pass with a sketch of fixed size. A null counts as an empty text."""
    top = df.select(_text_key(key).alias("key")).agg(F.expr("approx_top_k(key, 1000, 10000)").alias("top"))
    return top.select(F.inline("top")).where(F.col("count") >= least).select(F.col("item").alias("_frequent"))


def keep_first_of_many(df: DataFrame, key: str, least: int = FREQUENT_ROWS) -> DataFrame:
    """``keep_first`` by a text key for feeds that are too large to sort before their
    shuffle. Only the rows of frequent keys are cut down before it."""
    frequent = F.broadcast(frequent_keys(df, key, least))
    is_frequent = _text_key(key) == F.col("_frequent")
    others = df.join(frequent, is_frequent, "left_anti").repartition(key)
    return keep_first(others, key).unionByName(keep_first(df.join(frequent, is_frequent, "left_semi"), key))


def _text_key(key: str) -> Column:
    return F.coalesce(F.col(key), F.lit(""))


def _first_per_normalised_id(raw: DataFrame, key: str) -> DataFrame:
    """The raw row with the smallest ingest_seq per normalised ``key``; the key
    column holds the normalised value."""
    return keep_first(raw.withColumn(key, normalise_id(key)), key)


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Normalised ids, title-cased names, parsed dates and flags, clipped rates,
    one row per supplier."""
    return supplier_rows(_first_per_normalised_id(raw, "supplier_id"))


def supplier_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Row-level cleaning of supplier rows whose id is normalised already."""
    return rows.select(
        *keep,
        "supplier_id",
        title_case("supplier_name").alias("supplier_name"),
        "region",
        "tier",
        clip(nan_to_null("rating"), 0.0, 5.0).alias("rating"),
        clip(nan_to_null("on_time_rate"), 0.0, 1.0).alias("on_time_rate"),
        clip(nan_to_null("defect_rate"), 0.0, 1.0).alias("defect_rate"),
        "lead_time_days",
        parse_date("contract_start").alias("contract_start"),
        parse_bool_flag("is_active").alias("is_active"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Normalised ids, trimmed names, a valid non-negative unit cost, one row per
    product (the null id is one product)."""
    cost = parse_decimal_text("unit_cost").try_cast(MONEY)
    return _first_per_normalised_id(raw, "product_id").select(
        "product_id",
        strip_ws("product_name").alias("product_name"),
        "category",
        F.when(cost.isNull() | (cost < 0), F.lit(0)).otherwise(cost).cast(MONEY).alias("unit_cost"),
        "reorder_point",
        "safety_stock",
        "shelf_life_days",
        "weight_kg",
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Normalised keys, quantities floored at zero, parsed update time. A pure
    projection: no shuffle, every stored row kept."""
    return raw.select(
        "record_id",
        normalise_id("product_id").alias("product_id"),
        normalise_id("warehouse_id").alias("warehouse_id"),
        floor_at_zero("quantity_on_hand", "int").alias("quantity_on_hand"),
        floor_at_zero("quantity_reserved", "int").alias("quantity_reserved"),
        parse_timestamp("last_updated").alias("last_updated"),
        "batch_number",
        "unit_cost_snapshot",
    )


def typed_order_rows(raw: DataFrame, key_normalised: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-level cleaning of order feed rows (no deduplication); keeps the feed
    bookkeeping columns ``received_at`` and ``ingest_seq``, and those in ``keep``."""
    return raw.select(
        (F.col("order_id") if key_normalised else normalise_id("order_id")).alias("order_id"),
        normalise_id("supplier_id").alias("supplier_id"),
        normalise_id("product_id").alias("product_id"),
        parse_timestamp("order_date").alias("order_date"),
        parse_timestamp("expected_date").alias("expected_date"),
        parse_timestamp("actual_date").alias("actual_date"),
        floor_at_zero("quantity", "int").alias("quantity"),
        floor_at_zero(to_money("unit_price"), MONEY).alias("unit_price"),
        floor_at_zero(to_money("freight_cost"), MONEY).alias("freight_cost"),
        "status",
        "carrier",
        "received_at",
        "ingest_seq",
        *keep,
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """One row per normalised order id: the original (smallest ingest_seq)
    version, cleaned; later revisions are ignored."""
    first = keep_first_of_many(raw.withColumn("order_id", normalise_id("order_id")), "order_id")
    return typed_order_rows(first, key_normalised=True).select(*ORDER_COLUMNS)


# Equivalent SQL (DuckDB) for each cleaned table, over the raw feeds as views.
CLEAN_SUPPLIERS_CTE = f"""clean_suppliers AS (
  SELECT {sql_norm('supplier_id')} AS supplier_id,
         {sql_title('supplier_name')} AS supplier_name,
         region, tier,
         {sql_clip(sql_nan_null('rating'), 0.0, 5.0)} AS rating,
         {sql_clip(sql_nan_null('on_time_rate'), 0.0, 1.0)} AS on_time_rate,
         {sql_clip(sql_nan_null('defect_rate'), 0.0, 1.0)} AS defect_rate,
         lead_time_days,
         {sql_date('contract_start')} AS contract_start,
         {sql_flag('is_active')} AS is_active
  FROM suppliers
  QUALIFY row_number() OVER (PARTITION BY {sql_norm('supplier_id')} ORDER BY ingest_seq) = 1
)"""

CLEAN_PRODUCTS_CTE = f"""clean_products AS (
  SELECT {sql_norm('product_id')} AS product_id,
         {sql_strip('product_name')} AS product_name,
         category,
         CAST(CASE WHEN {sql_decimal_text('unit_cost')} >= 0 THEN {sql_decimal_text('unit_cost')}
                   ELSE 0 END AS DECIMAL(10,2)) AS unit_cost,
         reorder_point, safety_stock, shelf_life_days, weight_kg
  FROM products
  QUALIFY row_number() OVER (PARTITION BY {sql_norm('product_id')} ORDER BY ingest_seq) = 1
)"""

CLEAN_INVENTORY_CTE = f"""clean_inventory AS (
  SELECT record_id,
         {sql_norm('product_id')} AS product_id,
         {sql_norm('warehouse_id')} AS warehouse_id,
         CAST({sql_floor0('quantity_on_hand')} AS INTEGER) AS quantity_on_hand,
         CAST({sql_floor0('quantity_reserved')} AS INTEGER) AS quantity_reserved,
         {sql_ts('last_updated')} AS last_updated,
         batch_number, unit_cost_snapshot
  FROM inventory
)"""

TYPED_ORDER_ROWS_CTE = f"""typed_order_rows AS (
  SELECT {sql_norm('order_id')} AS order_id,
         {sql_norm('supplier_id')} AS supplier_id,
         {sql_norm('product_id')} AS product_id,
         {sql_ts('order_date')} AS order_date,
         {sql_ts('expected_date')} AS expected_date,
         {sql_ts('actual_date')} AS actual_date,
         CAST({sql_floor0('quantity')} AS INTEGER) AS quantity,
         {sql_money('unit_price')} AS unit_price,
         {sql_money('freight_cost')} AS freight_cost,
         status, carrier, received_at, ingest_seq
  FROM purchase_orders
)"""

CLEAN_ORDERS_CTE = """clean_orders AS (
  SELECT order_id, supplier_id, product_id, order_date, expected_date, actual_date,
         quantity, unit_price, freight_cost, status, carrier
  FROM typed_order_rows
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
)"""

CLEAN_SUPPLIERS_SQL = f"WITH {CLEAN_SUPPLIERS_CTE}\nSELECT * FROM clean_suppliers"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS_CTE}\nSELECT * FROM clean_products"
CLEAN_INVENTORY_SQL = f"WITH {CLEAN_INVENTORY_CTE}\nSELECT * FROM clean_inventory"
CLEAN_ORDERS_SQL = f"WITH {TYPED_ORDER_ROWS_CTE},\n{CLEAN_ORDERS_CTE}\nSELECT * FROM clean_orders"
