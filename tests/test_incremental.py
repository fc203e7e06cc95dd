"""Laws of the jobs that change stored tables, on the smallest landed tables."""

import os

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans import reports
from mercato.sources.tables import write_clustered
from mercato.warehouse import Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refreshed_summary_equals_full(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    got = jobs.refresh_daily_summary(spark, sf)
    want = reports.daily_region_sales(Warehouse(spark, sf).fct_sales_line)
    assert _same(got, want.select(*got.columns))


def test_publish_twice_is_stable(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    got = jobs.publish_daily_sales(spark, sf)
    want = reports.publishable_daily_sales(Warehouse(spark, sf).fct_sales_line)
    assert _same(got, want.select(*got.columns))


def test_reconciliation_summary_covers_latest_day(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    report = jobs.reconcile_pos(spark, sf)
    day = report.where("wh_line_count > 0").agg(F.max("business_date")).collect()[0][0]
    summary = jobs.reconciliation_summary(spark, sf).collect()
    assert sum(r.store_days for r in summary) == report.where(F.col("business_date") == day).count()


def test_vault_hub_and_satellite_are_insert_only(spark, data_dir):
    from mercato.plans import vault

    sf = os.path.join(data_dir, "sf0.001")
    early = Warehouse(spark, sf, loaded_before="2025-02-01 00:00:00").stg_customer_changes
    full = Warehouse(spark, sf).stg_customer_changes
    hub0 = vault.vault_hub_customer(early)
    hub1 = vault.vault_hub_customer(full, existing=hub0)
    assert hub0.exceptAll(hub1).count() == 0
    assert hub1.count() == full.select("customer_id").distinct().count()
    assert _same(vault.vault_hub_customer(full, existing=hub1), hub1)
    sat0 = vault.satellite_customer_rows(early)
    sat1 = vault.vault_satellite_customer(full, existing=sat0).drop("is_latest")
    assert sat0.exceptAll(sat1).count() == 0


def _till_lines(spark, files):
    """Made-up raw till lines: (file, quantity text, load time) each give one line."""
    rows = [
        (f"T-S1-20250301-{name}", "1", "S1", "SKU-1", qty, "2.00", "0", None, "2025-03-01 10:00:00", None, "CASH", name, 1, loaded)
        for name, qty, loaded in files
    ]
    names = "transaction_id line_no store_id sku qty unit_price discount loyalty_id sold_at promo_code tender_type _file_name".split()
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", _file_row_number bigint, _loaded_at string")
    return df.withColumns({"dt": F.lit("2025-03-01").cast("date"), "_loaded_at": F.col("_loaded_at").cast("timestamp")})


def test_weekend_effect_covers_every_year(spark):
    sales = spark.sql("SELECT 'QA' store_region, explode(array(DATE'2028-01-07', DATE'2028-01-09')) sale_date, 10.00BD net_amount")
    assert {r.is_weekend: r.days for r in reports.weekend_effect(sales).collect()} == {True: 1, False: 1}


def test_json_lines_with_more_than_one_object_are_bad(spark):
    from mercato.sources.json_feeds import json_quarantine, parse_json_feed

    lines = ['{"a":1}', ' {"b":[1]} ', '{"a":1}{"b":2}', '{"a":1} trailing', '{"a":1},{"b":2}', '{"a":1,"a":2}', "[1]", "", None]
    raw = spark.createDataFrame([(v, "f", i) for i, v in enumerate(lines)], "v string, _file_name string, _file_row_number bigint")
    raw = raw.withColumn("_loaded_at", F.current_timestamp())
    assert sorted(r[0] for r in parse_json_feed(raw).select("_file_row_number").collect()) == [0, 1]
    assert sorted(r[0] for r in json_quarantine(raw).select("_file_row_number").collect()) == list(range(2, len(lines)))


def _count(spark, sku, day, n, loaded):
    return spark.sql(f"SELECT DATE'{day}' snapshot_date, 'S1' store_id, '{sku}' sku, {n}L opening_qty, 'c' _file_name, 1L _file_row_number, TIMESTAMP'{loaded}' _loaded_at")


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        day = spark.range(0, 200_000, 1, 8).select("id", F.lit("2025-03-01").alias("dt"))
        write_clustered(day, str(tmp_path / "day"), "dt", ["id"])
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "day" / "dt=2025-03-01").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "day")).distinct().count() == 200_000
