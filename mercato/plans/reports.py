"""Reports and the benchmark query set over the sales fact.

Date ranges are passed as bounds, never as a function of the column, so the
filter reaches the Parquet scan (and partition pruning on ``sale_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.money import ratio_pct
from mercato.operators.joins import attach_scalars, member_join


def _d(x) -> F.Column:
    return F.lit(x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x)))


def daily_margin(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("sale_date", "store_region").agg(
        F.sum("net_amount").alias("_net"), F.sum("margin_amount").alias("_margin")
    )
    return g.select(
        "sale_date", "store_region",
        F.col("_net").cast("decimal(18,2)").alias("net_sales"),
        ratio_pct(F.col("_margin"), F.col("_net"), 1).cast("decimal(18,1)").alias("margin_pct"),
    )


def sales_by_tier(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    lines = fact.select("customer_sk", "transaction_id", "net_amount")
    j = member_join(lines, dim_customer.select("customer_sk", "loyalty_tier"), "customer_sk", "transaction_id")
    return j.groupBy("loyalty_tier").agg(
        F.count_distinct("transaction_id").alias("baskets"), F.sum("net_amount").cast("decimal(18,2)").alias("net_sales")
    )


def weekend_effect(fact: DataFrame, region: str = "QA") -> DataFrame:
    """Mean net sales of a region's weekend days and weekdays. The weekend comes from
    the date itself, so no sale falls outside a calendar's range."""
    weekend = (6, 7) if region == "QA" else (7, 1)  # Friday and Saturday, or Saturday and Sunday
    daily = fact.where(F.col("store_region") == region).groupBy("sale_date").agg(F.sum("net_amount").alias("_net"))
    days = daily.where("sale_date is not null").withColumn("is_weekend", F.dayofweek("sale_date").isin(*weekend))
    return days.groupBy("is_weekend").agg(
        F.avg("_net").cast("decimal(22,6)").alias("avg_daily_net"), F.count(F.lit(1)).alias("days")
    )


def store_daily_rank(lines: DataFrame) -> DataFrame:
    net = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    g = lines.where(F.col("quantity") > 0).groupBy("sale_date", "store_id").agg(
        F.sum(net).cast("decimal(18,2)").alias("net_sales"), F.count_distinct("transaction_id").alias("baskets")
    )
    w = Window.partitionBy("sale_date").orderBy(F.col("net_sales").desc())
    return g.withColumn("day_rank", F.rank().over(w).cast("int"))


def busiest_store(fact: DataFrame) -> F.Column:
    """Store with the most fact rows (ties: smallest id), as a one-row DataFrame."""
    return (
        fact.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "store_id").limit(1).select(F.col("store_id").alias("_store"))
    )


def store_kpis(fact: DataFrame, store: str | None = None, days: int = 30) -> DataFrame:
    as_of = fact.agg(F.max("sale_date").alias("_asof"))
    chosen = busiest_store(fact) if store is None else fact.sparkSession.createDataFrame([(store,)], "_store string")
    rows = (
        fact.transform(lambda d: attach_scalars(d, as_of)).transform(lambda d: attach_scalars(d, chosen))
        .where((F.col("store_id") == F.col("_store")) & (F.col("sale_date") > F.date_sub(F.col("_asof"), days)))
    )
    aggs = [
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"),
        F.sum("margin_amount").cast("decimal(18,2)").alias("margin"),
        F.count_distinct("transaction_id").alias("baskets"),
    ]
    daily = rows.groupBy("store_id", "sale_date").agg(*aggs)
    total = rows.groupBy("store_id").agg(*aggs).withColumn("sale_date", F.lit(None).cast("date"))
    return daily.unionByName(total.select(*daily.columns))


def weekly_store_sales(fact: DataFrame, lo="2025-03-03", hi="2025-03-31") -> DataFrame:
    rows = fact.where((F.col("sale_date") >= _d(lo)) & (F.col("sale_date") < _d(hi)))
    return rows.groupBy("store_id", F.trunc("sale_date", "week").alias("week_start")).agg(
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales")
    )


def month_by_region(fact: DataFrame, month: str = "2025-02") -> DataFrame:
    start = dt.date.fromisoformat(f"{month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = fact.where((F.col("sale_date") >= _d(start)) & (F.col("sale_date") < _d(end)))
    return rows.groupBy("store_region").agg(F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"))


def category_margin(fact: DataFrame, dim_product: DataFrame, lo="2025-03-24", hi="2025-03-30") -> DataFrame:
    rows = fact.where(F.col("sale_date").between(_d(lo), _d(hi))).select("product_sk", "net_amount", "cost_amount")
    j = rows.join(dim_product.select("product_sk", "category"), "product_sk", "inner")
    return j.groupBy("category").agg(
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"),
        F.sum(F.col("net_amount") - F.col("cost_amount")).cast("decimal(18,2)").alias("margin"),
    )


def customer_history(fact: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Every sales line of the given customers (one ``customer_id`` column), by date."""
    return (
        fact.join(F.broadcast(customer_ids.select("customer_id").distinct()), "customer_id", "left_semi")
        .select("transaction_id", "line_no", "sale_date", "store_id", "sku", "quantity", "net_amount")
        .orderBy("sale_date", "transaction_id", "line_no")
    )


def monthly_customers(fact: DataFrame, since="2025-01-01", approx: bool = False, rsd: float = 0.02) -> DataFrame:
    rows = fact.where(F.col("sale_date") >= _d(since))
    agg = F.approx_count_distinct("customer_id", rsd) if approx else F.count_distinct("customer_id")
    return rows.groupBy("store_id", F.trunc("sale_date", "month").alias("sale_month")).agg(agg.alias("customers"))


def daily_region_sales(fact: DataFrame, since="2025-01-01") -> DataFrame:
    rows = fact.where(F.col("sale_date") >= _d(since))
    return rows.groupBy("sale_date", "store_region").agg(
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"), F.count(F.lit(1)).alias("lines")
    )


def pricing_summary(lineitem: DataFrame, ship_before="1998-09-02") -> DataFrame:
    rows = lineitem.where(F.col("l_shipdate") < F.lit(dt.date.fromisoformat(ship_before) + dt.timedelta(days=1)))
    return rows.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").cast("double").alias("sum_qty"),
        F.sum("l_extendedprice").cast("double").alias("sum_base_price"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("sum_disc_price"),
        F.count(F.lit(1)).alias("count_order"),
    )


def closing_balance(inventory_fact: DataFrame) -> DataFrame:
    """Semi-additive: closing stock summed only on the latest snapshot date."""
    as_of = inventory_fact.agg(F.max("snapshot_date").alias("as_of_date"))
    rows = inventory_fact.join(F.broadcast(as_of), F.col("snapshot_date") == F.col("as_of_date"))
    return rows.groupBy("store_region", "as_of_date").agg(
        F.sum("closing_qty").cast("decimal(22,2)").alias("closing_qty"), F.count(F.lit(1)).alias("skus")
    ).select("store_region", "as_of_date", "closing_qty", "skus")


def publishable_daily_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("sale_date", "store_id", "store_region", "sales_channel").agg(
        F.sum("net_amount").cast("decimal(18,2)").alias("net_sales"),
        F.sum("margin_amount").cast("decimal(18,2)").alias("margin"),
        F.count(F.lit(1)).alias("lines"),
    )


def low_stock(live: DataFrame, dim_product: DataFrame, store: str | None = None, threshold: int = 10) -> DataFrame:
    if store is None:
        chosen = live.agg(F.min("store_id").alias("_store"))
    else:
        chosen = live.sparkSession.createDataFrame([(store,)], "_store string")
    rows = live.transform(lambda d: attach_scalars(d, chosen)).where((F.col("store_id") == F.col("_store")) & (F.col("on_hand") <= threshold))
    cur = dim_product.where(F.col("is_current") & (F.col("product_sk") != "-1")).select("sku", "product_name", "category")
    return rows.join(cur, "sku", "left").select("store_id", "sku", "product_name", "category", "on_hand").orderBy(
        "on_hand", "sku"
    )


def best_seller_reviews(
    fact: DataFrame, dim_product: DataFrame, reviews: DataFrame, scores: DataFrame, store: str | None = None, days: int = 30, k: int = 20
) -> DataFrame:
    as_of = fact.agg(F.max("sale_date").alias("_asof"))
    chosen = busiest_store(fact) if store is None else fact.sparkSession.createDataFrame([(store,)], "_store string")
    rows = (
        fact.transform(lambda d: attach_scalars(d, as_of)).transform(lambda d: attach_scalars(d, chosen))
        .where((F.col("store_id") == F.col("_store")) & (F.col("sale_date") > F.date_sub(F.col("_asof"), days)))
    )
    top = (
        rows.groupBy("sku").agg(F.sum("quantity").cast("decimal(18,2)").alias("units"))
        .orderBy(F.col("units").desc(), "sku").limit(k)
    )
    cur = dim_product.where(F.col("is_current") & (F.col("product_sk") != "-1")).select("sku", "product_name")
    counts = reviews.groupBy("sku").agg(F.count(F.lit(1)).alias("reviews"))
    sent = scores.groupBy("sku").agg(F.avg("sentiment").alias("avg_sentiment"))
    return (
        top.join(cur, "sku", "left").join(counts, "sku", "left").join(sent, "sku", "left")
        .select("sku", "product_name", "units", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_sentiment")
    )


# Independent SQL (DuckDB dialect, tables registered under their names) stating what
# pricing_summary returns; tests compare the job with it.
PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       sum(l_quantity)::DOUBLE AS sum_qty,
       sum(l_extendedprice)::DOUBLE AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount))::DOUBLE AS sum_disc_price,
       count(*) AS count_order
FROM lineitem
WHERE CAST(l_shipdate AS DATE) <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
"""


def _staged_lines_cte() -> str:
    from mercato.sources.landing import STAGE_POS_LINES_SQL

    return f"stg AS ({STAGE_POS_LINES_SQL})"


STORE_DAILY_RANK_SQL = "WITH " + _staged_lines_cte() + """
SELECT sale_date, store_id, net_sales, baskets,
       rank() OVER (PARTITION BY sale_date ORDER BY net_sales DESC)::INT AS day_rank
FROM (SELECT sale_date, store_id, sum(quantity * unit_price - discount_amount)::DECIMAL(18,2) AS net_sales,
             count(DISTINCT transaction_id) AS baskets
      FROM stg WHERE quantity > 0 GROUP BY ALL)
"""


def _on_fact(select: str) -> str:
    from mercato.plans.facts import FCT_SALES_LINE_CTES

    return "WITH " + FCT_SALES_LINE_CTES + select


DAILY_MARGIN_SQL = _on_fact("""
SELECT sale_date, store_region, sum(net_amount)::DECIMAL(18,2) AS net_sales,
       round(100 * sum(net_amount - cost_amount) / nullif(sum(net_amount), 0), 1)::DECIMAL(18,1) AS margin_pct
FROM fact GROUP BY ALL
""")

DAILY_REGION_SALES_SQL = _on_fact("""
SELECT sale_date, store_region, sum(net_amount)::DECIMAL(18,2) AS net_sales, count(*) AS lines
FROM fact WHERE sale_date >= DATE '2025-01-01' GROUP BY ALL
""")

WEEKLY_STORE_SALES_SQL = _on_fact("""
SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, sum(net_amount)::DECIMAL(18,2) AS net_sales
FROM fact WHERE sale_date >= DATE '2025-03-03' AND sale_date < DATE '2025-03-31' GROUP BY ALL
""")

MONTH_BY_REGION_SQL = _on_fact("""
SELECT store_region, sum(net_amount)::DECIMAL(18,2) AS net_sales
FROM fact WHERE sale_date >= DATE '2025-02-01' AND sale_date < DATE '2025-03-01' GROUP BY ALL
""")

MONTHLY_CUSTOMERS_SQL = _on_fact("""
SELECT store_id, date_trunc('month', sale_date)::DATE AS sale_month, count(DISTINCT customer_id) AS customers
FROM fact WHERE sale_date >= DATE '2025-01-01' GROUP BY ALL
""")
