import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.forecast import forecast_demand, publish_forecast
from mercato.sources.store import TableStore
from mercato.warehouse import Warehouse

CUTOFF = dt.date(2025, 3, 17)


def sales(spark, rows):
    return spark.createDataFrame(rows, "sales_channel string, store_id string, product_sk string, sale_date date, quantity long")


def test_forecast_is_level_times_weekday_pattern(spark):
    products = spark.createDataFrame([("P", "Food"), ("N", None)], "product_sk string, category string")
    days = [CUTOFF - dt.timedelta(i) for i in range(28)]
    # made-up sales: 10 units on Mondays and 5 on other days, a store with returns only, and rows to leave out
    rows = [("STORE", "S1", "P", d, 10 if d.weekday() == 0 else 5) for d in days] + [
        ("STORE", "S2", "P", CUTOFF, -3), ("STORE", None, "P", CUTOFF, 99), ("STORE", "S1", "N", CUTOFF, 99),
        ("ONLINE", "S1", "P", CUTOFF, 99), ("STORE", "S1", "P", None, 99),
    ]
    later = [("STORE", "S1", "P", CUTOFF + dt.timedelta(1), 500), ("STORE", "S3", "P", CUTOFF + dt.timedelta(1), 5)]
    first, second = (forecast_demand(sales(spark, r), products, CUTOFF).collect() for r in (rows, rows + later))
    assert sorted(first) == sorted(second)
    units = {(r["store_id"], r["forecast_date"]): r["units_forecast"] for r in first}
    assert len(first) == len(units) == 28 and {d for _, d in units} == {CUTOFF + dt.timedelta(i) for i in range(1, 15)}
    assert all(u == 0 for (store, _), u in units.items() if store == "S2")
    for (store, day), u in units.items():
        if store == "S1":  # the other store's returns lower the chain's Monday from 40 to 37 units
            assert u == pytest.approx(40 / 7 * 7 * (37 if day.weekday() == 0 else 20) / 157)


def test_no_sales_give_no_forecast(spark):
    products = spark.createDataFrame([("P", "Food")], "product_sk string, category string")
    assert forecast_demand(sales(spark, []), products, CUTOFF).count() == 0


def test_a_later_run_replaces_its_own_cutoff_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([("S1", "Food", CUTOFF, 1.0)], "store_id string, category string, forecast_date date, units_forecast double")
    publish_forecast(rows, store, CUTOFF)
    publish_forecast(rows, store, CUTOFF - dt.timedelta(7))
    again = publish_forecast(rows.withColumn("units_forecast", F.lit(2.0)), store, CUTOFF)
    assert [r["units_forecast"] for r in again.collect()] == [2.0]
    assert sorted(r["units_forecast"] for r in store.read("demand_forecast").collect()) == [1.0, 2.0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    wh = Warehouse(spark, base)
    daily = wh.fct_sales_line.where("sales_channel = 'STORE'").join(wh.dim_product.select("product_sk", "category"), "product_sk")
    daily = daily.groupBy("store_id", "category", "sale_date").agg(F.sum("quantity").cast("double").alias("units"))
    actual = {(r["store_id"], r["category"], r["sale_date"]): r["units"] for r in daily.collect()}
    rows = jobs.demand_forecast(spark, base, CUTOFF).collect()
    error = naive = total = 0.0
    for store, category, day, units in rows:
        sold = actual.get((store, category, day), 0.0)
        week_before = day - dt.timedelta(7 if day <= CUTOFF + dt.timedelta(7) else 14)
        error, naive, total = error + abs(units - sold), naive + abs(actual.get((store, category, week_before), 0.0) - sold), total + sold
    assert rows and error <= naive
    assert abs(sum(r["units_forecast"] for r in rows) - total) <= 0.25 * total
