"""Plan checks: filters reach the scan, the fact plan stays JVM-side and has no
Cartesian product, and no window runs without a partition key over fact rows."""

import os

from mercato.plans import reports
from mercato.sources.tables import new_work_dir, write_clustered
from mercato.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_prune_partitions(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    path = new_work_dir(spark, "test-plans") + "/fct"
    write_clustered(wh.fct_sales_line, path, "sale_date", ["store_id"])
    fact = spark.read.parquet(path)
    plan = _plan(reports.month_by_region(fact))
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "2025-02-01" in plan
    lookup = reports.customer_history(fact, spark.createDataFrame([("C000000001",)], "customer_id string"))
    assert "PushedFilters: [IsNotNull(customer_id)" in _plan(lookup)


def test_fact_plan_is_jvm_side_without_cartesian_products(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(wh.fct_sales_line)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
    # every window over fact-sized data is partitioned by a key
    for line in plan.splitlines():
        if "Window [" in line:
            assert ", [], [" not in line


def test_approximate_distinct_customers_within_bounds(spark, data_dir):
    from mercato.warehouse import Warehouse as W

    fact = W(spark, os.path.join(data_dir, "sf0.1")).fct_sales_line
    exact = {(r.store_id, r.sale_month): r.customers for r in reports.monthly_customers(fact).collect()}
    approx = {(r.store_id, r.sale_month): r.customers for r in reports.monthly_customers(fact, approx=True).collect()}
    assert exact.keys() == approx.keys()
    errs = [abs(approx[k] - v) / v for k, v in exact.items() if v >= 100]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
