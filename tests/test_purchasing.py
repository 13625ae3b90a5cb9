"""Deliveries, master data and purchasing reports on a few hand-worked rows. All orders,
suppliers and receipts here are made up."""

from __future__ import annotations

import datetime as dt

from procurelake import jobs
from procurelake.operators import dashboard, purchasing, receipts, versions
from procurelake.operators.cleaning import clean_orders, clean_products, clean_suppliers
from procurelake.operators.enrichment import enrich_orders, flag_suppliers
from procurelake.operators.profile import profile_sql
from procurelake.sources.schemas import RAW_SCHEMAS
from tests.helpers import duck, duck_rows, spark_rows


def feed(spark, name, rows, **usual):
    """Rows of a raw feed; columns left out are null or have their ``usual`` value."""
    columns = [c.split()[0] for c in RAW_SCHEMAS[name].split(", ")]
    full = [{**usual, "ingest_seq": i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in full], RAW_SCHEMAS[name])


def orders(spark, rows):
    usual = {"order_date": "2024-03-01", "status": "Delivered", "quantity": 10, "unit_price": 2.0, "supplier_id": "S1", "product_id": "P1"}
    return enrich_orders(clean_orders(feed(spark, "purchase_orders", rows, **usual)))


def test_receipts_tell_how_each_order_arrived(spark):
    ordered = orders(spark, [{"order_id": i} for i in ("FULL", "PART", "OVER", "NONE")] + [{"order_id": "ASK", "quantity": None}])
    day = dt.date(2024, 3, 9)
    rows = [
        (1, " full ", "WH01", day, 6), (2, "FULL", "WH01", None, 4), (2, "FULL", "WH01", None, 4),  # delivered twice by the feed
        (3, "part", "WH01", day, 10), (4, "PART", "WH01", day, -1), (5, "OVER", "WH01", day, 11), (6, "LOST", "WH01", day, 3),
        (7, "ASK", "WH01", day, 1), (8, None, "WH01", day, 5), (9, "FULL", "WH01", day, None),
    ]
    received = receipts.clean_receipts(spark.createDataFrame(rows, RAW_SCHEMAS["goods_receipts"]))
    found = {r.order_id: (r.n_receipts, r.received_units, r.returned_units, r.last_delivered_on, r.match_state) for r in receipts.match_receipts(ordered, received).collect()}
    assert found == {
        "FULL": (3, 10, 0, day, "matched"), "PART": (2, 10, 1, day, "short"), "OVER": (1, 11, 0, day, "surplus"),
        "NONE": (0, 0, 0, None, "not_received"), "ASK": (1, 1, 0, day, "unchecked"), "LOST": (1, 3, 0, day, "unknown_order"),
    }
    assert {r.receipt_id for r in receipts.incomplete_receipts(received).collect()} == {8, 9}
    suppliers = clean_suppliers(feed(spark, "suppliers", [{"supplier_id": "S1", "supplier_name": "acme"}]))
    assert [tuple(r) for r in receipts.otif_in_full(ordered, received, suppliers).collect()] == [("S1", 2024, 3, "Acme", 5, 5, 2, 2, 0.4, False)]


def test_only_real_changes_make_a_version(spark):
    rows = [
        {"supplier_id": "s1", "supplier_name": "acme", "tier": "A"}, {"supplier_id": " S1", "supplier_name": "ACME ", "tier": "A"},
        {"supplier_id": "S1", "supplier_name": "acme", "tier": None}, {"supplier_id": "S1", "supplier_name": "acme", "tier": None, "ingest_seq": 2},
        {"supplier_id": "S2"}, {"supplier_id": "S1", "supplier_name": "acme", "tier": "A"},
    ]
    history = versions.supplier_history(feed(spark, "suppliers", rows).orderBy("supplier_name", "tier"))
    found = sorted(tuple(r) for r in history.select("supplier_id", "version", "from_seq", "to_seq", "is_current").collect())
    assert found == [("S1", 1, 0, 2, False), ("S1", 2, 2, 5, False), ("S1", 3, 5, None, True), ("S2", 1, 4, None, True)]


def test_revisions_move_kpis_between_months(spark):
    rows = [
        {"order_id": "A", "order_date": "2024-01-05", "status": "Pending"}, {"order_id": "B", "order_date": "2024-01-06", "status": "Delivered"},
        {"order_id": " a", "order_date": "2024-02-05", "status": "Delivered", "expected_date": "2024-02-06", "actual_date": "2024-02-09"},
    ]
    found = {r.order_month: r for r in versions.restated_delivery_kpis(feed(spark, "purchase_orders", rows)).collect()}
    january, february = found[1], found[2]
    assert (january.first_orders, january.latest_orders, january.first_delivery_rate, january.latest_delivery_rate, january.revised_orders) == (2, 1, 0.5, 1.0, 1)
    assert (february.first_orders, february.first_delivered, february.latest_orders, february.latest_avg_delay_days, february.revised_orders) == (None, None, 1, 3.0, 0)


def test_cube_keeps_totals_apart_from_unknown_regions(spark):
    rows = [{"order_id": "A"}, {"order_id": "B", "supplier_id": "S9"}, {"order_id": "C", "order_date": "2023-01-01", "status": "Cancelled"}, {"order_id": "D", "order_date": "?"}]
    suppliers = clean_suppliers(feed(spark, "suppliers", [{"supplier_id": "S1", "region": "North"}]))
    found = {tuple(r)[:4]: (r.total_orders, r.n_suppliers, r.cancellation_rate) for r in dashboard.filter_cube(orders(spark, rows), suppliers).collect()}
    assert found == {
        (False, 2024, False, "North"): (1, 1, 0), (False, 2024, False, None): (1, 1, 0), (False, 2023, False, "North"): (1, 1, 1),
        (False, 2024, True, None): (2, 2, 0), (False, 2023, True, None): (1, 1, 1),
        (True, None, False, "North"): (2, 1, 0.5), (True, None, False, None): (1, 1, 0), (True, None, True, None): (3, 2, 1 / 3),
    }


def test_running_total_over_many_ranges(spark):
    values = [(f"k{i:03}", (i * 7) % 50) for i in range(300)]
    found = purchasing.with_running_total(spark.createDataFrame(values, "key string, value long"), "value", "key").collect()
    total = 0
    for rank, (key, value) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        row = next(r for r in found if r["rank"] == rank)
        assert (row.key, row.before) == (key, total)
        total += value


def test_products_are_classed_and_savings_found(spark):
    rows = [{"order_id": f"A{i}", "product_id": "P1", "order_date": f"2024-0{i}-01", "unit_price": 4.0} for i in (1, 2, 3)]
    rows += [{"order_id": f"B{i}", "product_id": "P1", "order_date": f"2024-0{i}-02", "unit_price": 3.0, "supplier_id": "S2"} for i in (1, 2, 3)]
    rows += [{"order_id": "C", "product_id": "P2", "unit_price": 1.0}, {"order_id": "D", "product_id": "P3"}]
    placed = orders(spark, rows)
    products = clean_products(feed(spark, "products", [{"product_id": "P1"}, {"product_id": "P2"}]))
    classes = {r.product_id: tuple(r)[2:] for r in purchasing.product_abc_xyz(placed, products).collect()}
    assert classes == {"P1": (1, 210 / 220, "A", 0.0, "X"), "P2": (2, 1.0, "C", 1.414214, "Z")}
    suppliers = flag_suppliers(clean_suppliers(feed(spark, "suppliers", [{"supplier_id": "S1"}, {"supplier_id": "S2"}])))
    (saving,) = purchasing.sourcing_savings(placed, suppliers, products).collect()
    assert (saving.product_id, saving.best_supplier_id, saving.best_price, saving.potential_saving) == ("P1", "S2", 3.0, 30.0)


def test_repeated_orders_within_a_week(spark):
    days = {"A": "2024-03-01", "B": "2024-03-01", "C": "2024-03-08", "D": "2024-03-16", "E": "2024-03-17"}
    rows = [{"order_id": i, "order_date": d, "quantity": 9 if i == "E" else 10} for i, d in days.items()] + [{"order_id": "a"}]
    found = purchasing.double_order_suspects(orders(spark, rows)).select("order_id", "earlier_order_id", "days_apart")
    assert sorted(map(tuple, found.collect())) == [("B", "A", 0), ("C", "B", 7)]


def test_profile_equals_exact_counts(spark, odd):
    names = ("suppliers", "products", "inventory", "purchase_orders", "warehouses")
    schemas = {n: [tuple(c.split()) for c in RAW_SCHEMAS[n].split(", ")] for n in names}
    want = {r[:2]: r[2:] for r in duck_rows(duck(odd), profile_sql(schemas))}
    found = {r[:2]: r[2:] for r in spark_rows(jobs.source_profile(spark, odd))}
    assert found.keys() == want.keys()
    for key, (rows, nulls, blank, distinct, bad) in want.items():
        assert (rows, nulls, blank, bad) == (*found[key][:3], found[key][4]), key
        assert abs(found[key][3] - distinct) <= 0.05 * distinct, key


def test_product_forecast_beats_last_year(spark, sf001):
    curated = jobs._curated(spark, sf001)
    units = {(r.product_id, r.order_year, r.order_month): r.u or 0 for r in curated["orders"].groupBy("product_id", "order_year", "order_month").agg({"quantity": "sum"}).toDF("product_id", "order_year", "order_month", "u").collect()}
    rows = [r for r in jobs.demand_forecast_by_product(spark, sf001).collect() if r.order_year == 2024]
    actual = [units.get((r.product_id, 2024, r.order_month), 0) for r in rows]
    error = sum(abs(r.forecast_units - a) for r, a in zip(rows, actual, strict=True))
    naive = sum(abs(units.get((r.product_id, 2023, r.order_month), 0) - a) for r, a in zip(rows, actual, strict=True))
    assert error < 0.9 * naive and abs(sum(r.forecast_units for r in rows) / sum(actual) - 1) < 0.2
