"""Data-quality checks of the nightly job. Checks count; they never drop rows or
fail a run.

Each check is one aggregate pass. Reference-integrity checks mark each order with two
null-safe left joins against the (one-row-per-key) dimensions and count both
misses in the same pass, instead of one anti-join scan per dimension.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ISSUE_COLUMNS = ["check", "table_name", "column_name", "n_rows", "message"]


def counts_to_rows(one_row: DataFrame, labelled: list[tuple[tuple[str, ...], Column]], names: list[str]) -> DataFrame:
    """Turn one row of counts into one output row per count: ``labelled`` pairs
    label values (one per name in ``names``) with the count expression."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(labels, names)], expr.cast("bigint").alias("n"))
        for labels, expr in labelled
    ]
    return one_row.select(F.inline(F.array(*structs)))


def mark_references(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with ``_supplier_known`` / ``_product_known`` flags: a null id is
    known only when the dimension has a row whose id is null."""
    sup = suppliers.select(F.col("supplier_id").alias("_sid"), F.lit(True).alias("_supplier_known"))
    prod = products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_product_known"))
    marked = orders.join(sup, orders["supplier_id"].eqNullSafe(sup["_sid"]), "left").join(
        prod, orders["product_id"].eqNullSafe(prod["_pid"]), "left"
    )
    return marked.drop("_sid", "_pid").withColumns(
        {
            "_supplier_known": F.coalesce("_supplier_known", F.lit(False)),
            "_product_known": F.coalesce("_product_known", F.lit(False)),
        }
    )


def check_references(orders: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned orders whose supplier or product matches no cleaned dimension row."""
    marked = mark_references(orders.select("supplier_id", "product_id"), suppliers, products)
    counts = marked.agg(
        F.count_if(~F.col("_supplier_known")).alias("s"), F.count_if(~F.col("_product_known")).alias("p")
    )
    return counts_to_rows(
        counts,
        [(("orders", "supplier_id"), F.col("s")), (("orders", "product_id"), F.col("p"))],
        ["table_name", "column_name"],
    ).withColumnRenamed("n", "n_rows")


def check_nulls(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Nulls after cleaning in order date and quantity, stock product and on-hand
    quantity (repeated stock rows counted each time)."""
    o = orders.agg(
        F.count_if(F.col("order_date").isNull()).alias("a"), F.count_if(F.col("quantity").isNull()).alias("b")
    )
    i = inventory.agg(
        F.count_if(F.col("product_id").isNull()).alias("a"),
        F.count_if(F.col("quantity_on_hand").isNull()).alias("b"),
    )
    names = ["table_name", "column_name"]
    return (
        counts_to_rows(o, [(("orders", "order_date"), F.col("a")), (("orders", "quantity"), F.col("b"))], names)
        .unionByName(
            counts_to_rows(
                i, [(("inventory", "product_id"), F.col("a")), (("inventory", "quantity_on_hand"), F.col("b"))], names
            )
        )
        .withColumnRenamed("n", "n_rows")
    )


def check_negative_stock(inventory: DataFrame) -> DataFrame:
    """Stock rows (repeats included) with a negative on-hand quantity."""
    return inventory.agg(F.count_if(F.col("quantity_on_hand") < 0).cast("bigint").alias("n_rows"))


def validation_issues(
    orders: DataFrame, suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """The seven checks over cleaned tables; one row per check that found rows."""
    refs = check_references(orders, suppliers, products).withColumn("check", F.lit("unknown_reference"))
    nulls = check_nulls(orders, inventory).withColumn("check", F.lit("null_value"))
    neg = check_negative_stock(inventory).select(
        F.lit("negative_quantity").alias("check"),
        F.lit("inventory").alias("table_name"),
        F.lit("quantity_on_hand").alias("column_name"),
        "n_rows",
    )
    allc = refs.unionByName(nulls).unionByName(neg)
    return allc.where(F.col("n_rows") > 0).withColumn(
        "message",
        F.format_string(
            "%s: %s rows of %s have a problem in %s",
            F.col("check"),
            F.format_number(F.col("n_rows"), 0),
            F.col("table_name"),
            F.col("column_name"),
        ),
    ).select(*ISSUE_COLUMNS)


def log_issues(issues: DataFrame) -> list[str]:
    """Log each issue as a warning and return the messages (a handful of rows,
    one per check)."""
    messages = [r["message"] for r in issues.select("message").collect()]
    for m in messages:
        log.warning("validation: %s", m)
    return messages


def validation_issue_rows(
    orders: DataFrame, suppliers: DataFrame, products: DataFrame, inventory: DataFrame
) -> DataFrame:
    """One row per (failing row, failed check) for data owners to follow up."""
    marked = mark_references(orders.select("order_id", "supplier_id", "product_id", "order_date", "quantity"),
                             suppliers, products)
    order_issues = F.array(
        F.when(~F.col("_supplier_known"), F.lit("unknown_supplier")),
        F.when(~F.col("_product_known"), F.lit("unknown_product")),
        F.when(F.col("order_date").isNull(), F.lit("null_order_date")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
    )
    o = marked.select(
        F.lit("orders").alias("table_name"),
        F.col("order_id").alias("row_ref"),
        F.explode(F.filter(order_issues, lambda x: x.isNotNull())).alias("issue"),
    )
    stock_issues = F.array(
        F.when(F.col("product_id").isNull(), F.lit("null_product_id")),
        F.when(F.col("quantity_on_hand").isNull(), F.lit("null_quantity_on_hand")),
    )
    i = inventory.select(
        F.lit("inventory").alias("table_name"),
        F.col("record_id").cast("string").alias("row_ref"),
        F.explode(F.filter(stock_issues, lambda x: x.isNotNull())).alias("issue"),
    )
    return o.unionByName(i)


def _fk_missing(fact: DataFrame, col: str, dim: DataFrame, dim_col: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_col).alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    return fact.join(keys, fact[col] == keys[f"_{flag}_key"], "left").drop(f"_{flag}_key")


def _range_violation(c: str, lo: float | None = None, hi: float | None = None, strict_lo: bool = False) -> Column:
    col = F.col(c)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((col <= lo) if strict_lo else (col < lo))
    if hi is not None:
        bad = bad | (col > hi)
    return F.count_if(F.coalesce(bad, F.lit(False)))


def _pk(c: str) -> Column:
    return F.count(F.lit(1)) - F.count_distinct(c)


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the star schema's keys, references, not-null and range
    rules over the curated tables; one row per rule, zero counts kept."""
    s, p, w, o, i = (tables[n] for n in ("suppliers", "products", "warehouses", "orders", "inventory"))
    names = ["rule"]
    sup_rows = counts_to_rows(
        s.agg(
            _pk("supplier_id").alias("pk"),
            F.count_if(F.col("supplier_name").isNull()).alias("nn"),
            _range_violation("rating", 0.0, 5.0).alias("r1"),
            _range_violation("on_time_rate", 0.0, 1.0).alias("r2"),
            _range_violation("defect_rate", 0.0, 1.0).alias("r3"),
        ),
        [
            (("suppliers.supplier_id.pk",), F.col("pk")),
            (("suppliers.supplier_name.not_null",), F.col("nn")),
            (("suppliers.rating.range",), F.col("r1")),
            (("suppliers.on_time_rate.range",), F.col("r2")),
            (("suppliers.defect_rate.range",), F.col("r3")),
        ],
        names,
    )
    prod_rows = counts_to_rows(
        p.agg(
            _pk("product_id").alias("pk"),
            F.count_if(F.col("product_name").isNull()).alias("nn"),
            _range_violation("unit_cost", 0.0).alias("r1"),
        ),
        [
            (("products.product_id.pk",), F.col("pk")),
            (("products.product_name.not_null",), F.col("nn")),
            (("products.unit_cost.range",), F.col("r1")),
        ],
        names,
    )
    wh_rows = counts_to_rows(
        w.agg(_pk("warehouse_id").alias("pk"), _range_violation("utilization_pct", 0.0, 1.0).alias("r1")),
        [(("warehouses.warehouse_id.pk",), F.col("pk")), (("warehouses.utilization_pct.range",), F.col("r1"))],
        names,
    )
    om = _fk_missing(o.select("order_id", "supplier_id", "product_id", "order_date", "quantity", "unit_price",
                              "freight_cost"), "supplier_id", s, "supplier_id", "_s_ok")
    om = _fk_missing(om, "product_id", p, "product_id", "_p_ok")
    ord_rows = counts_to_rows(
        om.agg(
            _pk("order_id").alias("pk"),
            F.count_if(F.col("supplier_id").isNotNull() & F.col("_s_ok").isNull()).alias("fk1"),
            F.count_if(F.col("product_id").isNotNull() & F.col("_p_ok").isNull()).alias("fk2"),
            F.count_if(F.col("order_date").isNull()).alias("nn"),
            _range_violation("quantity", 0.0, strict_lo=True).alias("r1"),
            _range_violation("unit_price", 0.0).alias("r2"),
            _range_violation("freight_cost", 0.0).alias("r3"),
        ),
        [
            (("orders.order_id.pk",), F.col("pk")),
            (("orders.supplier_id.fk",), F.col("fk1")),
            (("orders.product_id.fk",), F.col("fk2")),
            (("orders.order_date.not_null",), F.col("nn")),
            (("orders.quantity.range",), F.col("r1")),
            (("orders.unit_price.range",), F.col("r2")),
            (("orders.freight_cost.range",), F.col("r3")),
        ],
        names,
    )
    im = _fk_missing(i.select("record_id", "product_id", "warehouse_id"), "product_id", p, "product_id", "_p_ok")
    im = _fk_missing(im, "warehouse_id", w, "warehouse_id", "_w_ok")
    inv_rows = counts_to_rows(
        im.agg(
            _pk("record_id").alias("pk"),
            F.count_if(F.col("product_id").isNotNull() & F.col("_p_ok").isNull()).alias("fk1"),
            F.count_if(F.col("warehouse_id").isNotNull() & F.col("_w_ok").isNull()).alias("fk2"),
        ),
        [
            (("inventory.record_id.pk",), F.col("pk")),
            (("inventory.product_id.fk",), F.col("fk1")),
            (("inventory.warehouse_id.fk",), F.col("fk2")),
        ],
        names,
    )
    return (
        sup_rows.unionByName(prod_rows)
        .unionByName(wh_rows)
        .unionByName(ord_rows)
        .unionByName(inv_rows)
        .withColumnRenamed("n", "n_violations")
    )


CHECK_REFERENCES_SQL_TAIL = """SELECT 'orders' AS table_name, 'supplier_id' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows
FROM clean_orders o WHERE NOT EXISTS (
  SELECT 1 FROM clean_suppliers s WHERE s.supplier_id IS NOT DISTINCT FROM o.supplier_id)
UNION ALL
SELECT 'orders', 'product_id', CAST(count(*) AS BIGINT)
FROM clean_orders o WHERE NOT EXISTS (
  SELECT 1 FROM clean_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)"""

CHECK_NULLS_SQL_TAIL = """SELECT 'orders' AS table_name, 'order_date' AS column_name,
       CAST(count_if(order_date IS NULL) AS BIGINT) AS n_rows FROM clean_orders
UNION ALL SELECT 'orders', 'quantity', CAST(count_if(quantity IS NULL) AS BIGINT) FROM clean_orders
UNION ALL SELECT 'inventory', 'product_id', CAST(count_if(product_id IS NULL) AS BIGINT) FROM clean_inventory
UNION ALL SELECT 'inventory', 'quantity_on_hand', CAST(count_if(quantity_on_hand IS NULL) AS BIGINT)
FROM clean_inventory"""

CHECK_NEGATIVE_STOCK_SQL = (
    "SELECT CAST(count_if(quantity_on_hand < 0) AS BIGINT) AS n_rows FROM inventory"
)

AUDIT_CONSTRAINTS_SQL_TAIL = """SELECT 'suppliers.supplier_id.pk' AS rule,
       CAST(count(*) - count(DISTINCT supplier_id) AS BIGINT) AS n_violations FROM flagged_suppliers
UNION ALL SELECT 'suppliers.supplier_name.not_null', count_if(supplier_name IS NULL) FROM flagged_suppliers
UNION ALL SELECT 'suppliers.rating.range', count_if(rating < 0 OR rating > 5) FROM flagged_suppliers
UNION ALL SELECT 'suppliers.on_time_rate.range', count_if(on_time_rate < 0 OR on_time_rate > 1) FROM flagged_suppliers
UNION ALL SELECT 'suppliers.defect_rate.range', count_if(defect_rate < 0 OR defect_rate > 1) FROM flagged_suppliers
UNION ALL SELECT 'products.product_id.pk', count(*) - count(DISTINCT product_id) FROM clean_products
UNION ALL SELECT 'products.product_name.not_null', count_if(product_name IS NULL) FROM clean_products
UNION ALL SELECT 'products.unit_cost.range', count_if(unit_cost < 0) FROM clean_products
UNION ALL SELECT 'warehouses.warehouse_id.pk', count(*) - count(DISTINCT warehouse_id) FROM warehouses
UNION ALL SELECT 'warehouses.utilization_pct.range', count_if(utilization_pct < 0 OR utilization_pct > 1)
  FROM warehouses
UNION ALL SELECT 'orders.order_id.pk', count(*) - count(DISTINCT order_id) FROM enrich_orders
UNION ALL SELECT 'orders.supplier_id.fk', count_if(supplier_id IS NOT NULL
  AND supplier_id NOT IN (SELECT supplier_id FROM flagged_suppliers WHERE supplier_id IS NOT NULL))
  FROM enrich_orders
UNION ALL SELECT 'orders.product_id.fk', count_if(product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL))
  FROM enrich_orders
UNION ALL SELECT 'orders.order_date.not_null', count_if(order_date IS NULL) FROM enrich_orders
UNION ALL SELECT 'orders.quantity.range', count_if(quantity <= 0) FROM enrich_orders
UNION ALL SELECT 'orders.unit_price.range', count_if(unit_price < 0) FROM enrich_orders
UNION ALL SELECT 'orders.freight_cost.range', count_if(freight_cost < 0) FROM enrich_orders
UNION ALL SELECT 'inventory.record_id.pk', count(*) - count(DISTINCT record_id) FROM enrich_inventory
UNION ALL SELECT 'inventory.product_id.fk', count_if(product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL))
  FROM enrich_inventory
UNION ALL SELECT 'inventory.warehouse_id.fk', count_if(warehouse_id IS NOT NULL
  AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL))
  FROM enrich_inventory"""

VALIDATION_ISSUE_ROWS_SQL_TAIL = """SELECT 'orders' AS table_name, o.order_id AS row_ref, 'unknown_supplier' AS issue
FROM clean_orders o WHERE NOT EXISTS (
  SELECT 1 FROM clean_suppliers s WHERE s.supplier_id IS NOT DISTINCT FROM o.supplier_id)
UNION ALL SELECT 'orders', o.order_id, 'unknown_product' FROM clean_orders o WHERE NOT EXISTS (
  SELECT 1 FROM clean_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
UNION ALL SELECT 'orders', order_id, 'null_order_date' FROM clean_orders WHERE order_date IS NULL
UNION ALL SELECT 'orders', order_id, 'null_quantity' FROM clean_orders WHERE quantity IS NULL
UNION ALL SELECT 'inventory', CAST(record_id AS VARCHAR), 'null_product_id' FROM clean_inventory
  WHERE product_id IS NULL
UNION ALL SELECT 'inventory', CAST(record_id AS VARCHAR), 'null_quantity_on_hand' FROM clean_inventory
  WHERE quantity_on_hand IS NULL"""
