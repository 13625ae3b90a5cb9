"""Declared schemas of the raw feeds and of the curated tables.

Raw feeds are read with these schemas so columns bind by name, never by
position; values that need lenient parsing (dates, money text, flags) arrive as
strings and are parsed by the cleaning operators. ``received_at`` is stored as a
wall-clock time without zone and is read as such, so lateness arithmetic
against the (zone-less) order dates never depends on the session time zone.
"""

from __future__ import annotations



def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text, which every reader and ``createDataFrame``
    accepts without a running session."""
    return " ".join(ddl.split())


RAW_SCHEMAS: dict[str, str] = {
    "suppliers": _schema(
        "supplier_id string, supplier_name string, region string, tier string, "
        "rating double, on_time_rate double, defect_rate double, lead_time_days int, "
        "contract_start string, is_active string, ingest_seq bigint"
    ),
    "products": _schema(
        "product_id string, product_name string, category string, unit_cost string, "
        "reorder_point int, safety_stock int, shelf_life_days int, weight_kg double, "
        "ingest_seq bigint"
    ),
    "inventory": _schema(
        "record_id bigint, product_id string, warehouse_id string, quantity_on_hand int, "
        "quantity_reserved int, last_updated string, batch_number string, "
        "unit_cost_snapshot double"
    ),
    "purchase_orders": _schema(
        "order_id string, supplier_id string, product_id string, order_date string, "
        "expected_date string, actual_date string, quantity int, unit_price double, "
        "freight_cost double, status string, carrier string, received_at timestamp_ntz, "
        "ingest_seq bigint"
    ),
    "warehouses": _schema(
        "warehouse_id string, city string, capacity_units int, utilization_pct double, "
        "manager string"
    ),
    "goods_receipts": _schema(
        "receipt_id bigint, order_id string, warehouse_id string, delivered_on date, "
        "delivered_quantity int"
    ),
}

#: The feeds of the nightly job. Goods receipts are read by the reports on deliveries.
SOURCE_NAMES: tuple[str, ...] = ("suppliers", "products", "inventory", "purchase_orders", "warehouses")

CLEAN_ORDER_COLUMNS = (
    "order_id string, supplier_id string, product_id string, order_date timestamp_ntz, "
    "expected_date timestamp_ntz, actual_date timestamp_ntz, quantity int, "
    "unit_price decimal(10,2), freight_cost decimal(10,2), status string, carrier string"
)

CURATED_SCHEMAS: dict[str, str] = {
    "suppliers": _schema(
        "supplier_id string, supplier_name string, region string, tier string, "
        "rating double, on_time_rate double, defect_rate double, lead_time_days int, "
        "contract_start date, is_active boolean, risk_flag string"
    ),
    "products": _schema(
        "product_id string, product_name string, category string, unit_cost decimal(10,2), "
        "reorder_point int, safety_stock int, shelf_life_days int, weight_kg double"
    ),
    "inventory": _schema(
        "record_id bigint, product_id string, warehouse_id string, quantity_on_hand int, "
        "quantity_reserved int, last_updated timestamp_ntz, batch_number string, "
        "unit_cost_snapshot double, safety_stock int, reorder_point int, "
        "unit_cost decimal(10,2), available_qty int, stock_value decimal(21,2), "
        "is_low_stock boolean, is_stockout boolean"
    ),
    "orders": _schema(
        CLEAN_ORDER_COLUMNS + ", order_value decimal(21,2), total_cost decimal(22,2), "
        "delay_days int, is_on_time boolean, is_delayed_critical boolean, order_year int, "
        "order_month int, order_quarter int"
    ),
    "warehouses": RAW_SCHEMAS["warehouses"],
    "supplier_kpis": _schema(
        "supplier_id string, order_year int, order_month int, total_orders bigint, "
        "total_value decimal(31,2), avg_delay_days double, on_time_orders bigint, "
        "critical_delays bigint, total_freight decimal(20,2), otif_rate double, "
        "supplier_name string, region string, tier string, risk_flag string"
    ),
    "inventory_kpis": _schema(
        "warehouse_id string, total_skus bigint, total_stock_value decimal(31,2), "
        "low_stock_items bigint, stockout_items bigint, avg_qty_on_hand double, "
        "stockout_pct double"
    ),
    "delivery_kpis": _schema(
        "order_year int, order_month int, total_orders bigint, delivered bigint, "
        "delayed bigint, cancelled bigint, avg_delay_days double, "
        "total_order_value decimal(31,2), delivery_rate double, cancellation_rate double"
    ),
}
