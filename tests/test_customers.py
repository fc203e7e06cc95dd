import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from mercato import jobs
from mercato.plans.customers import customer_360
from mercato.warehouse import Warehouse


def test_profile_joins_all_sources(spark):
    # made-up customers: one busy, one guest without activity, one with returns only
    identity = spark.createDataFrame([("C1", "EMAIL"), ("C1", "LOYALTY_ID"), ("G1", "EMAIL"), ("C2", "EMAIL")], "customer_id string, identifier_type string")
    dim = spark.createDataFrame(
        [("C1", "CRM", "OLD", "GOLD", True, False), ("C1", "CRM", "VIP", "GOLD", True, True), ("G1", "GUEST", "GUEST", None, False, True), ("C2", "CRM", None, None, None, True)],
        "customer_id string, customer_source string, segment string, loyalty_tier string, marketing_consent boolean, is_current boolean",
    )
    day = dt.date(2025, 1, 1)
    fact = spark.createDataFrame(
        [
            ("C1", "STORE", "T1", Decimal(2), Decimal("5.50"), day), ("C1", "STORE", "T1", Decimal(1), None, day),
            ("C1", "ONLINE", "T1", Decimal(1), Decimal("3.00"), day + dt.timedelta(2)), ("C1", "STORE", None, Decimal(1), Decimal("1.00"), None),
            ("C2", "STORE", "T2", Decimal(-1), Decimal("-4.00"), day), ("-1", "STORE", "T3", Decimal(1), Decimal("9.00"), day),
        ],
        "customer_id string, sales_channel string, transaction_id string, quantity decimal(10,2), net_amount decimal(14,2), sale_date date",
    )
    noon = dt.datetime(2025, 1, 1, 12)
    touches = spark.createDataFrame(
        [("C1", "t2", noon, "email"), ("C1", "t1", noon, "search"), ("C1", "t0", noon - dt.timedelta(1), "social"), ("C1", "t3", None, "display")],
        "customer_id string, touchpoint_id string, touched_at timestamp, channel string",
    )
    reviews = spark.createDataFrame([("C1", 5), ("C1", 9), ("C2", None), (None, 1)], "customer_id string, rating long")
    found = {r["customer_id"]: tuple(r)[1:] for r in customer_360(identity, dim, fact, touches, reviews).collect()}
    assert found == {
        "C1": ("CRM", "VIP", "GOLD", True, Decimal("6.50"), Decimal("3.00"), 3, day, day + dt.timedelta(2), 4, "search", 2, 5.0),
        "G1": ("GUEST", "GUEST", None, False, Decimal("0.00"), Decimal("0.00"), 0, None, None, 0, None, 0, None),
        "C2": ("CRM", None, None, None, Decimal("-4.00"), Decimal("0.00"), 0, None, None, 0, None, 1, None),
    }


def test_profiles_add_up_to_the_fact(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        profiles = jobs.customer_360(spark, base).cache()
        n, distinct, net = profiles.agg(F.count("*"), F.count_distinct("customer_id"), F.sum(F.col("store_net") + F.col("online_net"))).first()
        assert n == distinct == Warehouse(spark, base).identity.select("customer_id").distinct().count()
        assert net == Warehouse(spark, base).fct_sales_line.where("customer_id != '-1'").agg(F.sum("net_amount")).first()[0]
