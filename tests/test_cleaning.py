"""Cleaning and enrichment on small rows built here, with the dirty values the
feeds carry: padded and lower-case ids, Unicode spaces, junk numbers and dates,
NaN rates, repeated rows and revisions. All names and values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from procurelake.functions import (
    normalise_id,
    parse_bool_flag,
    parse_timestamp,
    round_half_even,
    round_half_up,
    title_case,
)
from procurelake.operators.analytics import kpi_scorecard
from procurelake.operators.approximate import heavy_hitter_products
from procurelake.operators.cleaning import clean_inventory, clean_orders, clean_products, clean_suppliers
from procurelake.operators.enrichment import enrich_inventory, enrich_orders, flag_suppliers
from procurelake.operators.planning import warehouse_rebalancing_candidates
from procurelake.operators.reports import inventory_turnover
from procurelake.sources.schemas import RAW_SCHEMAS

NAN = float("nan")


def test_expression_helpers(spark):
    rows = [
        (" lief-3 ", "o'neil-smith 3m", "2023-02-30", " no ", 0.03125),
        ("\tAb ", "  ÉLAN  corp ", "2023-01-05T10:11:12", None, 0.00015),
        (None, None, "2023-01-05 24:00:00", "n/a", 2.5),
        ("x", "", " 2024-12-31 ", "0", -2.5),
    ]
    df = spark.createDataFrame(rows, "i string, n string, t string, f string, x double")
    out = df.select(
        normalise_id("i").alias("i"),
        title_case("n").alias("n"),
        parse_timestamp("t").alias("t"),
        parse_bool_flag("f").alias("f"),
        round_half_even("x", 4).alias("e"),
        round_half_up("x", 0).alias("u"),
    ).collect()
    assert [r.i for r in out] == ["LIEF-3", "AB", None, "X"]
    assert [r.n for r in out] == ["O'Neil-Smith 3M", "Élan  Corp", None, ""]
    assert [r.t for r in out] == [None, dt.datetime(2023, 1, 5, 10, 11, 12), None, dt.datetime(2024, 12, 31)]
    assert [r.f for r in out] == [False, True, True, False]
    assert out[0].e == 0.0312
    assert [r.u for r in out][2:] == [3.0, -3.0]


def _df(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_clean_suppliers_keeps_first_and_clips(spark):
    late_copy = ("LIEF-7", "Nordwind Revised", "Fjord", None, 1.0, 0.1, 0.9, 60, "2019-05-05", "0", 90)
    rows = [
        late_copy,
        ("\u00a0lief-7\t", "nordwind ÖL & gas", "Fjord", "Preferred", 5.8, 1.15, 0.02, 21, "2021-11-30", "Y", 12),
        ("k9", "d'arcy-lumen 2go", None, None, 2.4, 0.41, 0.031, 33, "2022-13-01", "n/a", 13),
        ("K10", None, "Delta", None, None, NAN, None, None, None, " no", 14),
        late_copy,
    ]
    out = {r.supplier_id: r for r in flag_suppliers(clean_suppliers(_df(spark, "suppliers", rows))).collect()}
    assert sorted(out) == ["K10", "K9", "LIEF-7"]
    first = out["LIEF-7"]
    assert (first.supplier_name, first.rating, first.on_time_rate) == ("Nordwind Öl & Gas", 5.0, 1.0)
    assert first.contract_start is not None and first.is_active is True
    assert (out["K9"].supplier_name, out["K9"].contract_start) == ("D'Arcy-Lumen 2Go", None)
    assert (out["K10"].on_time_rate, out["K10"].is_active) == (None, False)


def test_risk_bounds_are_strict(spark):
    on_the_limits = [("edge", "limits", None, None, 1.0, 0.70, 0.05, 1, None, None, 1)]
    assert flag_suppliers(clean_suppliers(_df(spark, "suppliers", on_the_limits))).first().risk_flag == "Low"


def test_clean_products_cost_rules(spark):
    costs = {"7.125": "7.13", "-0.40": "0.00", "3,000": "0.00", "\t12.5 ": "12.50", "": "0.00", "N/A": "0.00", None: "0.00"}
    rows = [(f"bolt{i}", f" size {i}", None, c, 5, None, None, None, i) for i, c in enumerate(costs)]
    rows += [(None, "first without id", None, "1", 1, 1, None, None, 50), (None, "second", None, "2", 1, 1, None, None, 51)]
    out = {r.product_id: r for r in clean_products(_df(spark, "products", rows)).collect()}
    assert [out[f"BOLT{i}"].unit_cost for i in range(len(costs))] == [Decimal(c) for c in costs.values()]
    assert out["BOLT3"].product_name == "size 3"
    assert out[None].product_name == "first without id"


def _order(order_id, seq, **given):
    """A plain order on time; ``given`` replaces single columns."""
    row = {
        "supplier": "K9", "product": "BOLT1", "ordered": "2024-05-06", "expected": "2024-05-20", "actual": "2024-05-18",
        "quantity": 8, "price": 2.25, "freight": 4.5, "status": "Delivered", "carrier": "Kite",
    }
    return (order_id, *(row | given).values(), dt.datetime(2024, 5, 7), seq)


def _orders(spark):
    return _df(spark, "purchase_orders", [
        _order("a-1 ", 30, status="Cancelled", freight=77.0),
        _order("A-1", 10),
        _order("late", 11, actual="2024-06-03 08:00:00"),
        _order("open", 12, actual=None, status="Pending"),
        _order("odd", 13, quantity=-2, price=NAN, freight=-1.0),
        _order("undated", 14, ordered="31/12/2024", quantity=None),
    ])


def test_clean_and_enrich_orders(spark):
    out = {r.order_id: r for r in enrich_orders(clean_orders(_orders(spark))).collect()}
    assert sorted(out) == ["A-1", "LATE", "ODD", "OPEN", "UNDATED"]
    first = out["A-1"]
    assert (first.status, first.order_value, first.total_cost) == ("Delivered", Decimal("18.00"), Decimal("22.50"))
    assert (first.order_year, first.order_month, first.order_quarter, first.is_on_time) == (2024, 5, 2, True)
    assert (out["LATE"].delay_days, out["LATE"].is_on_time) == (14, False)
    assert (out["OPEN"].delay_days, out["OPEN"].is_delayed_critical) == (None, False)
    odd = out["ODD"]
    assert (odd.quantity, odd.unit_price, odd.freight_cost, odd.total_cost) == (0, None, Decimal("0.00"), None)
    assert (out["UNDATED"].order_date, out["UNDATED"].order_year, out["UNDATED"].quantity) == (None, None, None)


def test_enrich_inventory_null_safe_product_match(spark):
    products = clean_products(_df(spark, "products", [
        ("bolt1", "bolt", None, "0.75", 40, 25, None, None, 1),
        (None, "without id", None, "9", 6, 4, None, None, 2),
    ]))
    twice = (73, None, "WH08", -1, None, "soon", None, None)
    inv = clean_inventory(_df(spark, "inventory", [
        (70, " BOLT1", "wh07", 64, 4, "2024-02-29", None, None),
        (71, "nut5", "WH07", 11, 2, "2024-02-29 06:30:00", None, None),
        (72, "bolt1", "WH08\t", 0, 0, "2024-03-01", None, None),
        twice,
        twice,
    ]))
    out = sorted(enrich_inventory(inv, products).collect(), key=lambda r: r.record_id)
    assert [r.record_id for r in out] == [70, 71, 72, 73, 73]
    assert (out[0].warehouse_id, out[0].available_qty, out[0].stock_value) == ("WH07", 60, Decimal("45.00"))
    assert (out[1].available_qty, out[1].stock_value) == (9, Decimal("0.00"))
    assert (out[2].is_stockout, out[2].is_low_stock) == (True, True)
    assert (out[3].quantity_on_hand, out[3].safety_stock, out[3].available_qty, out[3].last_updated) == (0, 4, None, None)


def test_cleaning_is_idempotent_on_ids(spark):
    df = clean_orders(_orders(spark))
    again = df.select(normalise_id("order_id").alias("x"), "order_id").where(F.col("x") != F.col("order_id"))
    assert again.count() == 0


def test_stock_delivered_twice_counts_once_for_transfers(spark):
    products = clean_products(_df(spark, "products", [("bolt1", "bolt", None, "1", 1, 5, None, None, 1)]))
    donor = (2, "BOLT1", "WH02", 20, 0, None, None, None)
    rows = [(1, "BOLT1", "WH01", 0, 0, None, None, None), donor, donor]
    found = warehouse_rebalancing_candidates(enrich_inventory(clean_inventory(_df(spark, "inventory", rows)), products))
    assert [(r.warehouse_id, r.max_surplus, r.best_donor) for r in found.collect()] == [("WH01", 15, "WH02")]


def test_reports_survive_empty_and_huge_feeds(spark):
    orders = enrich_orders(clean_orders(_orders(spark)))
    products = clean_products(_df(spark, "products", [("bolt1", "bolt", "Fasteners", "1", 1, 5, None, None, 1)]))
    stock = enrich_inventory(clean_inventory(_df(spark, "inventory", [(1, "BOLT1", "WH01", 4, 0, None, None, None)])), products)
    suppliers = flag_suppliers(clean_suppliers(_df(spark, "suppliers", [])))
    assert {r.met for r in kpi_scorecard(orders.limit(0), stock.limit(0), suppliers).collect()} == {False}
    assert heavy_hitter_products(orders.withColumn("quantity", F.lit(0))).count() == 0
    many = orders.limit(1).withColumn("quantity", F.lit(2 * 10**13))
    wide = stock.crossJoin(spark.range(1_000_000)).drop("id")
    assert inventory_turnover(products, many, wide).first().total_units_ordered == 2e19
