"""procurelake: Spark jobs for procurement, stock and delivery analytics.

The library cleans, deduplicates, enriches and validates raw supplier, product,
warehouse, stock and purchase-order feeds; builds supplier, warehouse and delivery
KPI tables; answers spend, risk, stock-health and delivery reports; and publishes
curated tables to the catalog, Parquet and CSV. Every operator is a function of
DataFrames built from native Spark expressions, so one code path serves a laptop
and a cluster.
"""

__version__ = "0.1.0"
