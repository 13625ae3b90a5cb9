"""Every job that has equivalent SQL returns exactly the SQL's rows and columns,
on the sample tables and on the copy with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from procurelake import jobs
from tests.helpers import data_root, duck, duck_columns, duck_rows, same_multiset, spark_rows

# Jobs whose equivalent SQL is the manifest of a run that writes files; they are
# covered in test_sinks.py so this module stays free of side effects.
WRITERS = {
    "etl_full_run", "publish_tables", "export_csv", "export_parquet", "reload_exports",
    "etl_restart_after_failure", "orders_upsert_latest", "streaming_orders_upsert",
    "streaming_delivery_kpis", "streaming_supplier_kpis", "streaming_critical_alerts",
    "streaming_stock_positions", "incremental_kpi_refresh",
}
READ_ONLY = sorted(n for n in jobs.EQUIVALENT_SQL if n not in WRITERS)


@pytest.mark.parametrize("name", READ_ONLY)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, which):
    data_dir = f"{data_root()}/{which}"
    con = duck(data_dir)
    sql = jobs.EQUIVALENT_SQL[name]
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == duck_columns(con, sql)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want)
    assert same_multiset(got, want)


@pytest.mark.parametrize(
    "name",
    ["delivery_trend", "warehouse_health", "carrier_spend", "available_years", "monthly_volume",
     "warehouse_stockout_ranking", "top_suppliers_by_otif", "table_preview", "top_suppliers_by_value",
     "critical_delayed_orders", "supplier_risk_summary", "risk_distribution", "available_regions"],
)
def test_ordered_reports_keep_reference_order(spark, sf001, name):
    con = duck(sf001)
    assert spark_rows(getattr(jobs, name)(spark, sf001)) == duck_rows(con, jobs.EQUIVALENT_SQL[name])
