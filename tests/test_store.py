"""Versioned tables and the stored warehouse, over small rows and the smallest landed tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato import jobs, nightly
from mercato.sources.store import TableStore
from mercato.sources.tables import new_work_dir
from mercato.warehouse import Warehouse

DAY = dt.date(2025, 2, 1)


def days(spark, *rows):
    return spark.createDataFrame([(DAY + dt.timedelta(days=d) if d is not None else None, v) for d, v in rows], "day date, v int")


def values(df):
    return sorted(r["v"] for r in df.collect())


def test_readers_see_published_versions_only(spark):
    store = TableStore(spark, new_work_dir(spark, "test-store"))
    assert store.snapshot() == (0, {})
    first = store.write("t", days(spark, (0, 1), (1, 2), (1, 3), (None, 4)), "day")
    store.publish(first, store.write("other", spark.range(3)), source="here")
    new = store.write("t", days(spark, (1, 20), (2, 30), (3, 40)), "day")
    assert values(store.read("t")) == [1, 2, 3, 4]
    later = store.publish(new, only_parts=[DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2), None])
    assert values(store.read("t")) == [1, 20, 30]
    assert (later, store.source(), store.read("other").count()) == (2, "here", 3)
    assert values(store.read("t", snapshot=1)) == [1, 2, 3, 4]
    store.restore(1)
    assert values(store.read("t")) == [1, 2, 3, 4]
    assert store.read("t").where(F.col("day").isNull()).count() == 1
    store.publish(store.write("t", days(spark), "day"))
    assert store.read("t").count() == 0 and store.read("t").columns == ["day", "v"]


def test_broken_contract_leaves_the_version_before(spark, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "test-contract"))
    monkeypatch.setattr(nightly, "CONTRACTS", {"t": ([("day", "date"), ("v", "int")], ["v"])})
    store.publish(store.write("t", days(spark, (0, 1))))
    for rows in (days(spark, (0, None)), days(spark, (0, 1)).withColumn("v", F.col("v").cast("long")), days(spark, (0, 1)).drop("day")):
        with pytest.raises(nightly.BrokenContract):
            nightly.enforce_contracts(store, {"t": store.write("t", rows)})
    assert values(store.read("t")) == [1]


def test_unreconciled_store_days_are_an_error(spark):
    report = spark.createDataFrame([("OK",), ("MISSING",)], "status string")
    nightly.require_reconciled(report.where("status = 'OK'"))
    with pytest.raises(nightly.UnreconciledStoreDays, match="1 MISSING"):
        nightly.require_reconciled(report)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    root = new_work_dir(spark, "test-warehouse")
    return base, root, jobs.build_warehouse(spark, base, root)


def test_reports_from_stored_tables_equal_those_from_the_feeds(spark, stored):
    base, root, summary = stored
    assert summary.count() == 13
    names = ["weekly_store_sales", "category_margin", "fct_attribution", "reconcile_pos", "closing_balance", "dim_customer"]
    raw = {name: getattr(jobs, name)(spark, base) for name in names}
    spark.conf.set(jobs.STORE_SETTING, root)
    try:
        read = {name: getattr(jobs, name)(spark, base) for name in names}
    finally:
        spark.conf.unset(jobs.STORE_SETTING)
    for name in names:
        assert read[name].exceptAll(raw[name]).count() == raw[name].exceptAll(read[name]).count() == 0
    plan = read["weekly_store_sales"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(sale_date" in plan


def test_rebuilt_dates_follow_corrections_and_can_be_taken_back(spark, stored):
    base, root, _ = stored
    store, wh = TableStore(spark, root), Warehouse(spark, base)
    before, number = store.read("fct_sales_line"), store.snapshot()[0]
    dearer = wh.stg_pos_lines.withColumn("unit_price", (F.col("unit_price") + 1).cast("decimal(12,2)"))
    wh.use("stg_pos_lines", dearer)
    report = nightly.rebuild_sales_dates(wh, store, DAY, DAY + dt.timedelta(days=2)).collect()
    assert len(report) == 3 and all(r["rows_before"] == r["rows_after"] and r["net_before"] != r["net_after"] for r in report)
    changed = store.read("fct_sales_line").exceptAll(before).select("sale_date", "sales_channel").distinct().collect()
    assert {r["sale_date"] for r in changed} == {r["sale_date"] for r in report} and {r["sales_channel"] for r in changed} == {"STORE"}
    store.restore(number)
    assert store.read("fct_sales_line").exceptAll(before).count() == 0
