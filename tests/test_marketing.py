import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.plans import marketing

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def _pairs(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", T0, Decimal("100.00")), ("O2", "C2", T0, Decimal("50.00"))],
        "order_id string, customer_id string, ordered_at timestamp_ntz, order_net decimal(14,2)",
    )
    touches = spark.createDataFrame(
        [
            ("E-email", "C1", T0 - dt.timedelta(hours=26), "email", "EMAIL-2025-10"),
            ("E-search", "C1", T0 - dt.timedelta(hours=3), "paid_search", "GS-1"),
            ("E-old", "C1", T0 - dt.timedelta(days=8), "email", "EMAIL-2025-09"),
            ("E-after", "C1", T0 + dt.timedelta(minutes=1), "email", "EMAIL-2025-11"),
        ],
        "touchpoint_id string, customer_id string, touched_at timestamp_ntz, channel string, campaign_id string",
    )
    return marketing.order_touchpoints(orders, touches)


def test_order_touchpoints_window(spark):
    p = _pairs(spark).orderBy("order_id", "touched_at").collect()
    assert [(r.order_id, r.touchpoint_id) for r in p] == [("O1", "E-email"), ("O1", "E-search"), ("O2", None)]
    assert p[0].hours_before_order == 26.0 and p[2].channel == "unattributed"


def test_last_click_golden(spark):
    r = {x.order_id: x for x in marketing.attribution_last_click(_pairs(spark)).collect()}
    assert r["O1"].channel == "paid_search" and r["O1"].attributed_revenue == Decimal("100.00")
    assert r["O1"].credit == Decimal("1.000000")
    assert r["O2"].channel == "unattributed" and r["O2"].attributed_revenue == Decimal("50.00")


def test_time_decay_golden(spark):
    r = {x.touchpoint_id: x for x in marketing.attribution_time_decay(_pairs(spark)).where("order_id = 'O1'").collect()}
    assert r["E-email"].credit == Decimal("0.417722") and r["E-email"].attributed_revenue == Decimal("41.77")
    assert r["E-search"].credit == Decimal("0.582278") and r["E-search"].attributed_revenue == Decimal("58.23")


def test_linear_rounding_loses_cents(spark):
    orders = spark.createDataFrame([("O3", "C3", T0, Decimal("100.00"))], "order_id string, customer_id string, ordered_at timestamp_ntz, order_net decimal(14,2)")
    touches = spark.createDataFrame(
        [(f"E{i}", "C3", T0 - dt.timedelta(hours=i + 1), "email", None) for i in range(3)],
        "touchpoint_id string, customer_id string, touched_at timestamp_ntz, channel string, campaign_id string",
    )
    rows = marketing.attribution_linear(marketing.order_touchpoints(orders, touches)).collect()
    assert {r.credit for r in rows} == {Decimal("0.333333")}
    assert {r.attributed_revenue for r in rows} == {Decimal("33.33")}


def test_credits_sum_to_one(spark):
    fact = marketing.fct_attribution(_pairs(spark))
    sums = fact.groupBy("attribution_model", "order_id").agg(F.sum("credit").alias("s")).collect()
    assert all(abs(float(r.s) - 1) <= 0.001 for r in sums)


def test_basket_pairs_matches_brute_force(spark):
    import itertools
    import random

    random.seed(3)
    rows = []
    for b in range(300):
        skus = random.sample([f"S{i:02d}" for i in range(30)], random.randint(1, 8))
        skus += ["S00"] * random.randint(0, 2)  # repeated lines of the same SKU in a basket
        for n, s in enumerate(skus):
            rows.append((f"T{b}", n, s, Decimal("1.00"), dt.date(2025, 3, 30)))
    rows.append(("T-old", 0, "S01", Decimal("1.00"), dt.date(2025, 1, 1)))
    rows.append(("T-old", 1, "S02", Decimal("1.00"), dt.date(2025, 1, 1)))
    df = spark.createDataFrame(rows, "transaction_id string, line_no int, sku string, quantity decimal(10,2), sale_date date")
    counts = {}
    by_basket = {}
    for t, _, s, _, d in rows:
        if d > dt.date(2025, 3, 16):
            by_basket.setdefault(t, set()).add(s)
    for skus in by_basket.values():
        for a, b in itertools.combinations(sorted(skus), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [((r.sku_a, r.sku_b), r.baskets) for r in marketing.basket_pairs(df, start_items=2).collect()]
    assert got == expected
