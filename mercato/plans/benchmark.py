"""Benchmark sales of any size, for timing table layouts and queries.

Every attribute is a hash of the row's number, so the same size and seed give the same
data, generated in parallel. Stores and products come from the dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.joins import attach_scalars
from mercato.operators.ranking import global_position


def benchmark_dimensions(dim_store: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Physical stores and current products, each numbered from 0 without gaps."""
    stores = dim_store.where(F.col("store_type") == "PHYSICAL").select("store_id", "region")
    stores = stores.withColumn("store_no", F.row_number().over(Window.orderBy("store_id")).cast("long") - 1)
    products = dim_product.where(F.col("is_current") & (F.col("product_sk") != "-1")).select("sku", "category", "list_price", "unit_cost")
    products = global_position(products, F.col("sku")).withColumn("product_no", F.col("_pos") - 1)
    return stores, products.select("product_no", "sku", "category", "list_price", "unit_cost")


def generate_sales(
    stores: DataFrame, products: DataFrame, rows: int, seed: int = 0,
    start: dt.date = dt.date(2024, 1, 1), days: int = 730, customers: int = 2_000_000,
) -> DataFrame:
    """Exactly ``rows`` sales of the numbered ``stores`` and ``products``; none if either is empty."""

    def pick(salt: int, n: int | Column) -> Column:
        """A whole number from 0 to under ``n``, drawn by the row's number."""
        return F.pmod(F.xxhash64("id", F.lit(seed), F.lit(salt)), F.lit(n) if isinstance(n, int) else n)

    sales = attach_scalars(stores.sparkSession.range(rows), stores.agg(F.count("*").alias("n_stores")))
    sales = attach_scalars(sales, products.agg(F.count("*").alias("n_products"))).select(
        "id",
        pick(1, F.nullif("n_stores", F.lit(0))).alias("store_no"),
        pick(2, F.nullif("n_products", F.lit(0))).alias("product_no"),
        F.date_add(F.lit(start), pick(3, days).cast("int")).alias("sale_date"),
        (pick(4, 5) + 1).cast("decimal(10,2)").alias("quantity"),
        F.concat(F.lit("C"), F.lpad(pick(5, customers).cast("string"), 9, "0")).alias("customer_id"),
    )
    return sales.join(stores, "store_no").join(products, "product_no").select(
        F.concat(F.lit("B-"), F.col("id").cast("string")).alias("transaction_id"),
        "sale_date", "store_id", "sku", "category", "customer_id", "quantity",
        (F.col("quantity") * F.col("list_price")).cast("decimal(14,2)").alias("net_amount"),
        (F.col("quantity") * F.col("unit_cost")).cast("decimal(14,2)").alias("cost_amount"),
    )
