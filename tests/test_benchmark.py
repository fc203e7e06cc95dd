from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.plans.benchmark import benchmark_dimensions, generate_sales


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_benchmark_has_the_wanted_rows_and_every_key_resolves(spark, rows):
    stores = spark.createDataFrame([("S1", "N", "PHYSICAL"), ("S2", "N", "PHYSICAL"), ("ONLINE", None, "ONLINE")], "store_id string, region string, store_type string")
    products = spark.createDataFrame(
        [(f"K{i}", f"P{i}", "Food", Decimal("2.50"), Decimal("1.00"), i != 3) for i in range(9)] + [("-1", None, None, None, None, True)],
        "product_sk string, sku string, category string, list_price decimal(10,2), unit_cost decimal(10,2), is_current boolean",
    )
    numbered = benchmark_dimensions(stores, products)
    sales = generate_sales(*numbered, rows)
    assert sales.count() == sales.select("transaction_id").distinct().count() == rows
    assert sales.where("store_id is null or sku is null or net_amount is null or cost_amount is null").count() == 0
    assert sales.exceptAll(generate_sales(*numbered, rows)).count() == 0
    if rows > 1000:
        assert sales.agg(F.count_distinct("store_id"), F.count_distinct("sku")).first() == (2, 8)
