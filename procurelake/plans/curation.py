"""Chain cleaning, enrichment and aggregation into the eight curated tables.

Everything here is lazy: the returned DataFrames are logical plans that share
their upstream scans, and nothing runs until a sink or an action needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from procurelake.functions.sql_text import with_ctes
from procurelake.operators.cleaning import (
    CLEAN_INVENTORY_CTE,
    CLEAN_ORDERS_CTE,
    CLEAN_PRODUCTS_CTE,
    CLEAN_SUPPLIERS_CTE,
    TYPED_ORDER_ROWS_CTE,
    clean_inventory,
    clean_orders,
    clean_products,
    clean_suppliers,
)
from procurelake.operators.enrichment import (
    DEFAULTS,
    ENRICH_INVENTORY_CTE,
    ENRICH_ORDERS_CTE,
    FLAGGED_SUPPLIERS_CTE,
    Thresholds,
    enrich_inventory,
    enrich_orders,
    flag_suppliers,
)
from procurelake.operators.kpis import (
    DELIVERY_KPIS_CTE,
    INVENTORY_KPIS_CTE,
    SUPPLIER_KPIS_CTE,
    delivery_kpis,
    inventory_kpis,
    supplier_kpis,
)

CURATED_ORDER = (
    "suppliers", "products", "inventory", "orders", "warehouses",
    "supplier_kpis", "inventory_kpis", "delivery_kpis",
)


def curate(feeds: dict[str, DataFrame], thresholds: Thresholds = DEFAULTS) -> dict[str, DataFrame]:
    """The eight curated tables from the five raw feeds.

    suppliers are cleaned and flagged, products cleaned, inventory and orders
    cleaned and enriched, warehouses passed through unchanged, and the three KPI
    tables built from them.
    """
    suppliers = flag_suppliers(clean_suppliers(feeds["suppliers"]), thresholds)
    products = clean_products(feeds["products"])
    inventory = enrich_inventory(clean_inventory(feeds["inventory"]), products, thresholds)
    orders = enrich_orders(clean_orders(feeds["purchase_orders"]), thresholds)
    return {
        "suppliers": suppliers,
        "products": products,
        "inventory": inventory,
        "orders": orders,
        "warehouses": feeds["warehouses"],
        "supplier_kpis": supplier_kpis(orders, suppliers),
        "inventory_kpis": inventory_kpis(inventory),
        "delivery_kpis": delivery_kpis(orders),
    }


# The equivalent SQL chain of every curated table, for the tests' SQL checks.
CURATED_WITH = with_ctes(
    CLEAN_SUPPLIERS_CTE,
    FLAGGED_SUPPLIERS_CTE,
    CLEAN_PRODUCTS_CTE,
    CLEAN_INVENTORY_CTE,
    TYPED_ORDER_ROWS_CTE,
    CLEAN_ORDERS_CTE,
    ENRICH_ORDERS_CTE,
    ENRICH_INVENTORY_CTE,
    SUPPLIER_KPIS_CTE,
    INVENTORY_KPIS_CTE,
    DELIVERY_KPIS_CTE,
)
