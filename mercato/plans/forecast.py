"""Daily demand by store and category for the coming days.

A forecast is the series' own level, its mean daily units over the last weeks, times the
chain's weekday pattern. Single series sell too little to show a weekday pattern of their
own; the whole chain's is stable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import attach_scalars
from mercato.sources.store import TableStore
from mercato.sources.tables import materialize

TABLE = "demand_forecast"


def forecast_demand(fact: DataFrame, dim_product: DataFrame, cutoff: dt.date, days: int = 14, weeks: int = 4) -> DataFrame:
    """Units for every store and category sold up to ``cutoff`` and each of the next ``days``.

    Learns from store sales up to the cutoff only. A series that began within the last
    ``weeks`` weeks has its mean over the days since, a week at least. Returns outweighing
    sales count as no demand.
    """
    last = F.lit(cutoff)
    sold = fact.where((F.col("sales_channel") == "STORE") & (F.col("sale_date") <= last) & F.col("store_id").isNotNull())
    sold = sold.join(dim_product.select("product_sk", "category"), "product_sk").where(F.col("category").isNotNull())
    age = F.date_diff(last, F.col("sale_date"))
    recent = F.when(age < 7 * weeks, F.col("quantity").cast("double"))
    # weekday k falls k days after the cutoff, 7 days after that, and so on
    by_weekday = [F.coalesce(F.sum(F.when(F.pmod(-age, F.lit(7)) == k, recent)), F.lit(0.0)).alias(f"units_{k}") for k in range(7)]
    series = materialize(sold.groupBy("store_id", "category").agg(*by_weekday, F.max(age).alias("oldest")))
    units = [F.col(f"units_{k}") for k in range(7)]
    pattern = series.agg(F.array(*(F.greatest(F.sum(u), F.lit(0.0)) for u in units)).alias("pattern"))
    observed = F.greatest(F.lit(7), F.least(F.lit(7 * weeks), F.col("oldest") + 1))
    level = F.greatest(F.lit(0.0), sum(units[1:], units[0]) / observed)
    ahead = attach_scalars(series.withColumn("level", level), pattern).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    total = F.aggregate("pattern", F.lit(0.0), lambda a, b: a + b)
    factor = F.when(total > 0, F.get("pattern", F.col("ahead") % 7) * 7 / total).otherwise(1.0)
    return ahead.select(
        "store_id", "category", F.date_add(last, F.col("ahead")).alias("forecast_date"), (F.col("level") * factor).alias("units_forecast")
    )


def publish_forecast(forecast: DataFrame, store: TableStore, cutoff: dt.date) -> DataFrame:
    """Store a forecast in place of any earlier one with the same ``cutoff``; those of other
    cutoffs stay. Returns the stored rows of this cutoff."""
    version = store.write(TABLE, forecast.withColumn("learned_to", F.lit(cutoff)), split_by="learned_to")
    store.publish(version, only_parts=[str(cutoff)])
    return store.read(TABLE).where(F.col("learned_to") == F.lit(cutoff)).drop("learned_to")
