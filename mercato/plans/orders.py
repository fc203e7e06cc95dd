"""Online orders as wholes: their fulfilment milestones and one JSON document each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import normalise_email, upper_trim
from mercato.operators.joins import salted_key

# Statuses that set a milestone, and the column that holds its date.
MILESTONES = {
    "SHIPPED": "shipped_date",
    "DELIVERED": "delivered_date",
    "CANCELLED": "cancelled_date",
    "RETURNED": "returned_date",
}


def fct_order_fulfilment(order_lines: DataFrame, identity: DataFrame) -> DataFrame:
    """One row per order with the date on which the feed first reported each status.

    Takes every landed copy of a line, since a later copy overwrites the status of
    the one before. A status that is sent again moves no date.
    """
    rows = order_lines.withColumn("status", upper_trim("order_status"))
    newest = F.struct("_loaded_at", "_file_name", "_file_row_number")
    reported = [F.to_date(F.min(F.when(F.col("status") == s, F.col("_loaded_at")))).alias(c) for s, c in MILESTONES.items()]
    orders = rows.groupBy("order_id").agg(
        F.max_by(F.struct("status", normalise_email("customer_email").alias("email")), newest).alias("last"),
        F.count_distinct("order_line").alias("lines"),
        F.to_date(F.min("ordered_at")).alias("placed_date"),
        *reported,
    )
    customers = identity.where("identifier_type = 'EMAIL'").groupBy("identifier_value").agg(F.min("customer_id").alias("customer_id"))
    keyed = orders.withColumn("email_key", salted_key(F.col("last.email"), F.col("order_id")))
    return keyed.join(customers, F.col("email_key") == F.col("identifier_value"), "left").select(
        "order_id",
        "customer_id",
        F.col("last.status").alias("current_status"),
        "lines",
        "placed_date",
        *MILESTONES.values(),
        F.date_diff("delivered_date", "placed_date").alias("days_to_deliver"),
    )


def order_documents(lines: DataFrame) -> DataFrame:
    """One JSON object per order with its lines nested in line order; missing values have no key."""
    amount = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    line = F.struct(
        "order_line", "order_status", "web_customer_id",
        F.struct("sku", F.col("quantity").alias("qty"), F.col("unit_price").alias("price")).alias("item"),
    )
    orders = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(amount).cast("decimal(18,2)").alias("order_total"),
        F.array_sort(F.collect_list(line)).alias("sorted"),
    )
    first = F.col("sorted")[0]
    doc = F.struct(
        "order_id",
        F.lit("web").alias("channel"),
        first["order_status"].alias("status"),
        F.struct(first["web_customer_id"].alias("id")).alias("customer"),
        F.col("sorted.item").alias("items"),
    )
    return orders.select("order_id", "item_count", "order_total", F.to_json(doc).alias("doc"))
