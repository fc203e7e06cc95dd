import datetime as dt
from decimal import Decimal

from mercato.plans import quality

D = dt.date(2025, 3, 1)


def test_reconcile_goldens(spark):
    control = spark.createDataFrame(
        [(D, "S1", 1, 1, Decimal("1000.00")), (D, "S2", 1, 1, Decimal("1000.00")), (D, "S3", 1, 1, Decimal("1000.00")), (D, "S4", 0, 0, Decimal("0.00"))],
        "business_date date, store_id string, txn_count bigint, line_count bigint, net_amount decimal(14,2)",
    )
    fact = spark.createDataFrame(
        [("STORE", "T1", D, "S1", Decimal("1005.00")), ("STORE", "T2", D, "S2", Decimal("1005.01")), ("STORE", "T9", D, "S9", Decimal("5.00"))],
        "sales_channel string, transaction_id string, sale_date date, store_id string, net_amount decimal(14,2)",
    )
    got = {r.store_id: r.status for r in quality.reconcile_pos(control, fact).collect()}
    assert got == {"S1": "OK", "S2": "MISMATCH", "S3": "MISSING", "S4": "MISSING"}


def test_arrival_check_counts_distinct_stores(spark):
    control = spark.createDataFrame([(D, "S1"), (D, "S1"), (D, "S2")], "business_date date, store_id string")
    loaded = spark.createDataFrame([("S1", dt.datetime(2025, 3, 1, 10))], "store_id string, sold_at timestamp_ntz")
    r = quality.arrival_check(control, loaded).collect()[0]
    assert (r.expected, r.arrived, r.ready, r.missing_stores) == (2, 1, False, ["S2"])
