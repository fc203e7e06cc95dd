"""Nested web-analytics events: flatten, export, sessions, traffic revenue and parameter profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.web import event_param
from mercato.sources.tables import gathered, materialize


def flatten_events(hits: DataFrame) -> DataFrame:
    """The twelve flat columns of an export (one row per event)."""
    return hits.select(
        F.to_date("event_date", "yyyyMMdd").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_name", "user_pseudo_id",
        event_param("event_params", "ga_session_id", "int_value").alias("session_id"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_campaign"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_usd"),
    )


def export_events(hits: DataFrame, path: str) -> None:
    """Write the flat export as Snappy Parquet under dt=<event_date> folders."""
    flat = flatten_events(hits).withColumn("dt", F.col("event_date"))
    gathered(flat, "dt").write.mode("overwrite").option("compression", "snappy").partitionBy("dt").parquet(path)


def web_sessions(hits: DataFrame) -> DataFrame:
    s = hits.select(
        "user_pseudo_id", "event_timestamp", "event_name",
        event_param("event_params", "ga_session_id", "int_value").alias("session_id"),
        "traffic_source",
    )
    return s.groupBy("user_pseudo_id", "session_id").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("session_start"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.max("traffic_source.source").alias("source"),
        F.max("traffic_source.medium").alias("medium"),
        F.max("traffic_source.name").alias("campaign"),
    )


def traffic_revenue(hits: DataFrame, lo: str = "20250101", hi: str = "20250131") -> DataFrame:
    rows = hits.where(F.col("event_date").between(lo, hi))
    return rows.groupBy(
        F.to_date("event_date", "yyyyMMdd").alias("event_day"), F.col("traffic_source.medium").alias("medium")
    ).agg(
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.round(F.sum("ecommerce.purchase_revenue_in_usd"), 2).alias("revenue_usd"),
    )


def param_frequency(hits: DataFrame) -> DataFrame:
    return (
        hits.select("event_name", F.explode("event_params").alias("p"))
        .groupBy("event_name", F.col("p.key").alias("param_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def flatten_event_params(hits: DataFrame) -> DataFrame:
    return hits.select(
        "user_pseudo_id", "event_timestamp", "event_name", F.posexplode_outer("event_params").alias("param_index", "p")
    ).select(
        "user_pseudo_id", "event_timestamp", "event_name",
        F.col("param_index").cast("int").alias("param_index"),
        F.col("p.key").alias("param_key"),
        F.col("p.value.string_value").alias("string_value"),
        F.col("p.value.int_value").alias("int_value"),
        F.col("p.value.double_value").alias("double_value"),
    )


# Independent SQL (DuckDB dialect) for the web jobs; tests compare the jobs with it.
PARAM_FREQUENCY_SQL = """
SELECT event_name, p.key AS param_key, count(*) AS n
FROM (SELECT event_name, unnest(event_params) AS p FROM web_hits)
GROUP BY ALL
"""

TRAFFIC_REVENUE_SQL = """
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_day, traffic_source.medium AS medium,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       round(sum(ecommerce.purchase_revenue_in_usd), 2) AS revenue_usd
FROM web_hits
WHERE event_date BETWEEN '20250101' AND '20250131'
GROUP BY ALL
"""


FUNNEL = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def checkout_funnel(hits: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Visits that reach each step on the way to a purchase, by device category.

    A visit reaches a step if it has an event for it no earlier than the earliest time at
    which it reached the step before. Only that time is carried from step to step, so a
    visit of any length is reduced before it is shuffled. Every device category has all steps.
    """
    visit = F.struct("user_pseudo_id", event_param("event_params", "ga_session_id", "int_value").alias("session_id"), F.col("device.category").alias("device"))
    events = hits.where(F.col("event_name").isin(*steps)).select(visit.alias("visit"), "event_name", F.col("event_timestamp").alias("at"))
    reached, counts = None, None
    for number, name in enumerate(steps, 1):
        step = events.where(F.col("event_name") == name)
        if reached is not None:
            step = step.join(reached, "visit").where(F.col("at") >= F.col("reached_at"))
        reached = materialize(step.groupBy("visit").agg(F.min("at").alias("reached_at")))
        count = reached.groupBy("visit.device").agg(F.count("*").alias("visits")).withColumn("step", F.lit(number))
        counts = count if counts is None else counts.unionByName(count)
    names = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_name")) for i, name in enumerate(steps, 1)))
    grid = hits.select(F.col("device.category").alias("device_category")).distinct().select("device_category", F.inline(names))
    same = grid["device_category"].eqNullSafe(counts["device"]) & (grid["step"] == counts["step"])
    rows = grid.join(counts, same, "left").select(grid["device_category"], grid["step"], "event_name", F.coalesce("visits", F.lit(0)).alias("visits"))
    before = F.lag("visits").over(Window.partitionBy("device_category").orderBy("step"))
    return rows.withColumn("share_of_previous", F.col("visits") / F.nullif(before, F.lit(0)))
