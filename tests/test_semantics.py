"""Edge rules on small rows built here (all ids and values are made up):
rounding modes, tie-breakers, null groups and checks before and after
cleaning."""

from __future__ import annotations

import datetime as dt

from procurelake.operators import kpis, quality, reports
from procurelake.operators.cleaning import clean_inventory, clean_orders, clean_products, clean_suppliers
from procurelake.operators.enrichment import enrich_inventory, enrich_orders, flag_suppliers
from procurelake.sources.schemas import RAW_SCHEMAS


def _order(i, supplier="SUP1", product="PRD1", order_date="2023-05-01", expected="2023-05-10",
           actual="2023-05-10", qty=10, price=1.0, status="Delivered"):
    return (f"ORD{i:05d}", supplier, product, order_date, expected, actual, qty, price, 5.0, status, "Kite",
            dt.datetime(2023, 5, 2), i)


def _orders(spark, rows):
    return enrich_orders(clean_orders(spark.createDataFrame(rows, RAW_SCHEMAS["purchase_orders"])))


def _suppliers(spark):
    raw = spark.createDataFrame(
        [("SUP1", "kite co", "North", "Preferred", 4.0, 0.9, 0.01, 5, "2020-01-01", "True", 1)],
        RAW_SCHEMAS["suppliers"],
    )
    return flag_suppliers(clean_suppliers(raw))


def _products(spark):
    raw = spark.createDataFrame(
        [("PRD1", "Bolt", "Hardware", "2.00", 100, 10, None, 1.0, 1),
         ("PRD2", "Nut", "Hardware", "1.00", 100, 10, None, 1.0, 2),
         ("PRD3", "Gear", "Drives", "5.00", 100, 10, None, 1.0, 3)],
        RAW_SCHEMAS["products"],
    )
    return clean_products(raw)


def test_ratio_rounding_differs_between_kpi_table_and_report(spark):
    rows = [_order(1)] + [_order(i, actual="2023-05-12") for i in range(2, 33)]
    orders = _orders(spark, rows)
    sk = kpis.supplier_kpis(orders, _suppliers(spark)).first()
    assert sk.total_orders == 32 and sk.otif_rate == 0.0312
    top = reports.top_suppliers_by_value(orders, _suppliers(spark), year=2023).first()
    assert top.otif_rate == 0.0313


def test_top_open_critical_orders_break_ties_by_id(spark):
    rows = [_order(i, actual="2023-05-20", status="In Transit") for i in range(60, 0, -1)]
    got = reports.critical_delayed_orders(_orders(spark, rows), _suppliers(spark), _products(spark), k=50)
    ids = [r.order_id for r in got.collect()]
    assert ids == [f"ORD{i:05d}" for i in range(1, 51)]


def test_undated_orders_leave_kpis_but_form_a_null_group_in_carrier_spend(spark):
    orders = _orders(spark, [_order(1), _order(2, order_date="TBD")])
    assert kpis.delivery_kpis(orders).first().total_orders == 1
    groups = {(r.order_year, r.order_quarter) for r in reports.carrier_spend(orders).collect()}
    assert groups == {(2023, 2), (None, None)}


def test_negative_stock_counts_before_cleaning_only(spark):
    raw = spark.createDataFrame(
        [(1, "PRD1", "WH01", -4, 0, "2024-01-01", None, None), (2, "PRD1", "WH01", 3, 0, None, None, None),
         (2, "PRD1", "WH01", 3, 0, None, None, None)],
        RAW_SCHEMAS["inventory"],
    )
    assert quality.check_negative_stock(raw).first().n_rows == 1
    assert quality.check_negative_stock(clean_inventory(raw)).first().n_rows == 0


def test_turnover_weights_and_zero_average(spark):
    products = _products(spark)
    orders = _orders(spark, [_order(1, qty=10), _order(2, qty=30), _order(3, product="PRD3", qty=7)])
    stock = spark.createDataFrame(
        [(1, "PRD1", "WH01", 100, 0, None, None, None), (2, "PRD1", "WH02", 300, 0, None, None, None),
         (3, "PRD3", "WH01", 0, 0, None, None, None)],
        RAW_SCHEMAS["inventory"],
    )
    inv = enrich_inventory(clean_inventory(stock), products)
    got = {r.category: r for r in reports.inventory_turnover(products, orders, inv).collect()}
    hw = got["Hardware"]
    # PRD1: 2 orders x 2 stock rows; PRD2 has neither and adds only to the count.
    assert (hw.product_count, hw.total_units_ordered, hw.avg_qty_on_hand, hw.inventory_turnover) == (
        2, 80.0, 200.0, 0.4)
    assert got["Drives"].inventory_turnover is None


def test_star_schema_defaults_fill_absent_columns_only(spark):
    from procurelake.operators.star_schema import conform_star_schema
    from procurelake.plans.curation import curate

    raw = {
        "suppliers": spark.createDataFrame(
            [("SUP1", "kite co", "North", None, 4.0, 0.9, 0.01, 5, "2020-01-01", None, 1)], RAW_SCHEMAS["suppliers"]),
        "products": spark.createDataFrame([("PRD1", "Bolt", None, "2.00", None, None, None, 1.0, 1)],
                                          RAW_SCHEMAS["products"]),
        "inventory": spark.createDataFrame([(1, "PRD1", "WH01", 5, 1, None, None, None)], RAW_SCHEMAS["inventory"]),
        "purchase_orders": spark.createDataFrame([_order(1)], RAW_SCHEMAS["purchase_orders"]),
        "warehouses": spark.createDataFrame([("WH01", "Harbour", 100, 0.5, None)], RAW_SCHEMAS["warehouses"]),
    }
    tables = curate(raw)
    tables["suppliers"] = tables["suppliers"].drop("risk_flag")
    loaded = dt.datetime(2024, 12, 31, 23, 0, 0)
    star = conform_star_schema(tables, loaded)
    s = star["dim_suppliers"].first()
    assert s.risk_flag == "Low" and s.is_active is True and s.created_at == loaded
    p = star["dim_products"].first()
    # Present columns keep their nulls; only absent ones take the defaults.
    assert p.reorder_point is None and p.safety_stock is None
    assert dict(star["fact_orders"].dtypes)["order_date"] == "date"
