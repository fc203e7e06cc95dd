"""One profile for each known customer, over every channel the customer uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchases(fact: DataFrame) -> DataFrame:
    """Net sales by channel, number of purchases and their first and last day, by customer."""
    bought = F.col("quantity") > 0
    net = {c: F.sum(F.when(F.col("sales_channel") == c, F.col("net_amount"))).cast("decimal(18,2)") for c in ("STORE", "ONLINE")}
    return fact.where(F.col("customer_id") != "-1").groupBy("customer_id").agg(
        net["STORE"].alias("store_net"),
        net["ONLINE"].alias("online_net"),
        F.count_distinct(F.when(bought, F.struct("sales_channel", "transaction_id"))).alias("purchases"),
        F.min(F.when(bought, F.col("sale_date"))).alias("first_purchase"),
        F.max(F.when(bought, F.col("sale_date"))).alias("last_purchase"),
    )


def marketing_touches(touches: DataFrame) -> DataFrame:
    """Number of touches and the latest one's channel, by customer. Of touches at the same
    time, the one with the smallest id counts; touches without a time come before all others."""
    earliness = F.coalesce(-F.unix_micros(F.col("touched_at").cast("timestamp")), F.lit(2**63 - 1))
    return touches.groupBy("customer_id").agg(
        F.count("*").alias("touches"), F.min_by("channel", F.struct(earliness, "touchpoint_id")).alias("last_touch_channel")
    )


def customer_360(identity: DataFrame, dim_customer: DataFrame, fact: DataFrame, touches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every customer of the identity map with master data, purchases, touches and reviews.

    Each source is reduced to one row for a customer before it is joined, so busy customers
    cost no more than others and all joins share one partitioning by customer. Customers
    without activity have sums and counts of 0.
    """
    known = identity.select("customer_id").distinct()
    master = dim_customer.where("is_current").select(
        "customer_id", "customer_source", "segment", "loyalty_tier", "marketing_consent"
    ).dropDuplicates(["customer_id"])
    stars = F.when(F.col("rating").between(1, 5), F.col("rating"))
    written = reviews.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("reviews"), F.avg(stars).alias("avg_rating")
    )
    profile = known
    for part in (master, purchases(fact), marketing_touches(touches), written):
        profile = profile.join(part, "customer_id", "left")
    zero = F.lit(0)
    return profile.select(
        "customer_id", "customer_source", "segment", "loyalty_tier", "marketing_consent",
        *(F.coalesce(c, zero.cast("decimal(18,2)")).alias(c) for c in ("store_net", "online_net")),
        F.coalesce("purchases", zero.cast("long")).alias("purchases"), "first_purchase", "last_purchase",
        F.coalesce("touches", zero.cast("long")).alias("touches"), "last_touch_channel",
        F.coalesce("reviews", zero.cast("long")).alias("reviews"), "avg_rating",
    )
