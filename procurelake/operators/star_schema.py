"""Projection of the curated tables onto the declared star schema.

Seven tables: three dimensions (suppliers, products, warehouses), two facts
(orders, inventory) and two monthly KPI tables, with the declared column
types, the declared defaults for absent columns and a load timestamp passed in
by the caller (so a rerun can reproduce a load exactly). Values that do not fit
a declared type become null rather than failing the load, and are reported.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Declared columns of each star-schema table: (column, type); the source column
# has the same name unless a default is given for a column the curated table
# lacks.
STAR_TABLES: dict[str, tuple[str, list[tuple[str, str]]]] = {
    "dim_suppliers": ("suppliers", [
        ("supplier_id", "string"), ("supplier_name", "string"), ("region", "string"), ("tier", "string"),
        ("rating", "decimal(3,2)"), ("on_time_rate", "decimal(5,4)"), ("defect_rate", "decimal(6,4)"),
        ("lead_time_days", "int"), ("contract_start", "date"), ("is_active", "boolean"),
        ("risk_flag", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
    ]),
    "dim_products": ("products", [
        ("product_id", "string"), ("product_name", "string"), ("category", "string"),
        ("unit_cost", "decimal(10,2)"), ("reorder_point", "int"), ("safety_stock", "int"),
        ("shelf_life_days", "int"), ("weight_kg", "decimal(8,2)"), ("created_at", "timestamp"),
    ]),
    "dim_warehouses": ("warehouses", [
        ("warehouse_id", "string"), ("city", "string"), ("capacity_units", "int"),
        ("utilization_pct", "decimal(4,3)"), ("manager", "string"), ("updated_at", "timestamp"),
    ]),
    "fact_orders": ("orders", [
        ("order_id", "string"), ("supplier_id", "string"), ("product_id", "string"),
        ("order_date", "date"), ("expected_date", "date"), ("actual_date", "date"),
        ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("freight_cost", "decimal(10,2)"),
        ("order_value", "decimal(12,2)"), ("total_cost", "decimal(12,2)"), ("status", "string"),
        ("carrier", "string"), ("delay_days", "int"), ("is_on_time", "boolean"),
        ("is_delayed_critical", "boolean"), ("order_year", "int"), ("order_month", "int"),
        ("order_quarter", "int"), ("etl_loaded_at", "timestamp"),
    ]),
    "fact_inventory": ("inventory", [
        ("record_id", "bigint"), ("product_id", "string"), ("warehouse_id", "string"),
        ("quantity_on_hand", "int"), ("quantity_reserved", "int"), ("available_qty", "int"),
        ("stock_value", "decimal(14,2)"), ("last_updated", "timestamp"), ("batch_number", "string"),
        ("unit_cost_snapshot", "decimal(10,2)"), ("safety_stock", "int"), ("reorder_point", "int"),
        ("is_low_stock", "boolean"), ("is_stockout", "boolean"), ("etl_loaded_at", "timestamp"),
    ]),
    "kpi_supplier_monthly": ("supplier_kpis", [
        ("supplier_id", "string"), ("order_year", "int"), ("order_month", "int"), ("total_orders", "int"),
        ("total_value", "decimal(14,2)"), ("avg_delay_days", "decimal(6,2)"), ("on_time_orders", "int"),
        ("critical_delays", "int"), ("total_freight", "decimal(12,2)"), ("otif_rate", "decimal(5,4)"),
        ("supplier_name", "string"), ("region", "string"), ("tier", "string"), ("risk_flag", "string"),
    ]),
    "kpi_delivery_monthly": ("delivery_kpis", [
        ("order_year", "int"), ("order_month", "int"), ("total_orders", "int"), ("delivered", "int"),
        ("delayed", "int"), ("cancelled", "int"), ("avg_delay_days", "decimal(6,2)"),
        ("total_order_value", "decimal(14,2)"), ("delivery_rate", "decimal(5,4)"),
        ("cancellation_rate", "decimal(5,4)"),
    ]),
}

# Declared defaults, applied when the curated table has no such column.
DEFAULTS = {
    "is_active": True,
    "risk_flag": "Low",
    "reorder_point": 100,
    "safety_stock": 50,
    "quantity_on_hand": 0,
    "quantity_reserved": 0,
    "delay_days": 0,
}
LOAD_TIME_COLUMNS = ("created_at", "updated_at", "etl_loaded_at")


def _projection(df: DataFrame, columns: list[tuple[str, str]], stamp: Column) -> tuple[list[Column], Column]:
    """The declared columns from ``df``, and whether a row holds a value that its
    declared type can't."""
    cast, unfit = [], F.lit(False)
    for name, dtype in columns:
        if name in df.columns:
            value = F.col(name)
            unfit = unfit | (value.isNotNull() & value.try_cast(dtype).isNull())
        else:
            value = stamp if name in LOAD_TIME_COLUMNS else F.lit(DEFAULTS.get(name))
        cast.append(value.try_cast(dtype).alias(name))
    return cast, unfit


def conform_star_schema(tables: dict[str, DataFrame], loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """The seven star-schema tables from the eight curated ones."""
    stamp = F.lit(loaded_at).cast("timestamp")
    return {
        star: tables[source].select(*_projection(tables[source], columns, stamp)[0])
        for star, (source, columns) in STAR_TABLES.items()
    }


def write_star_schema(tables: dict[str, DataFrame], loaded_at: dt.datetime, folder: str) -> DataFrame:
    """Write the seven tables below ``folder``, replacing those of an earlier load.
    Returns (table_name, row_count, n_columns, n_unfit_rows) per table; rows with
    values that became null for want of room are logged as warnings too."""
    stamp = F.lit(loaded_at).cast("timestamp")
    loaded = []
    for star, (source, columns) in STAR_TABLES.items():
        cast, unfit = _projection(tables[source], columns, stamp)
        seen = Observation(star)
        counted = tables[source].observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(unfit).alias("unfit"))
        counted.select(*cast).write.mode("overwrite").parquet(f"{folder}/{star}")
        if seen.get["unfit"]:
            log.warning("%s: %d rows hold values too large for their declared type", star, seen.get["unfit"])
        loaded.append((star, seen.get["rows"], len(columns), seen.get["unfit"]))
    spark = tables["orders"].sparkSession
    return spark.createDataFrame(loaded, "table_name string, row_count long, n_columns int, n_unfit_rows long")
